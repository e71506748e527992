"""Fast softmax numerators, using only operations that NumPy vectorizes on every CPU.

Without AVX-512, NumPy's ``exp2`` falls back to a scalar loop, which takes longer than the matrix
multiplications of a small network.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.introspect import opt_func_info

# Clip exponents to this magnitude so softmax can skip the pass that finds the maximum.
MAX_EXPONENT = np.float32(40)
# Adding this rounds a float32 to an integer, stored in the low bits of the sum.
ROUNDING_OFFSET = np.float32(1.5 * 2**23)
MANTISSA_BITS = 23
# Coefficients of a cubic proportional to 2**x on [-1/2, 1/2], omitting the leading 1.
CUBIC_COEFFICIENTS = np.float32([4.39738, 12.56553, 18.12394])
# Three arrays of this length fit in the CPU cache.
VALUES_PER_BATCH = 50_000
EXP2_IS_VECTORIZED = any(
    not loop["current"].startswith("baseline")
    for loop in opt_func_info("^exp2$", "float32").get("exp2", {}).values()
)


def scaled_exp2_inplace(exponents: np.ndarray) -> np.ndarray:
    """Overwrite a contiguous array with values proportional to ``2 ** exponents``.

    For float32, the relative error is at most 1e-4.
    """
    if EXP2_IS_VECTORIZED or exponents.dtype != np.float32:
        return np.exp2(
            exponents.clip(-MAX_EXPONENT, MAX_EXPONENT, out=exponents), out=exponents
        )
    flat = exponents.ravel()
    buffers = np.empty((2, VALUES_PER_BATCH), np.float32)
    c2, c1, c0 = CUBIC_COEFFICIENTS
    for start in range(0, len(flat), VALUES_PER_BATCH):
        batch = flat[start : start + VALUES_PER_BATCH]
        rounded, cubic = buffers[:, : len(batch)]
        batch.clip(-MAX_EXPONENT, MAX_EXPONENT, out=batch)
        np.add(batch, ROUNDING_OFFSET, out=rounded)
        batch -= np.subtract(rounded, ROUNDING_OFFSET, out=cubic)
        np.add(batch, c2, out=cubic)
        cubic *= batch
        cubic += c1
        batch *= cubic
        batch += c0
        bits = batch.view(np.int32)
        exponent_bits = rounded.view(np.int32)
        exponent_bits <<= MANTISSA_BITS
        bits += exponent_bits
    return exponents
