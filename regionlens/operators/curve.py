"""Z-order (Morton) sort keys. Points adjacent in this order are usually close in space."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CURVE_COLUMNS = ["_curve0", "_curve1", "_curve2"]
# A z-score is bounded by the square root of its group size. Each axis covers +/-2^22 in 63-bit
# fixed point. The origin is offset by 1/3 so constant values avoid a discontinuity in the curve.
FRACTION_BITS = 40
MAX_COORDINATE = 2**22 - 1
ORIGIN = 2**62 + 2**FRACTION_BITS // 3
# Shifts and masks that spread 21 bits to every third position for interleaving.
BIT_SPREAD_MASKS = {
    32: 0x001F00000000FFFF,
    16: 0x001F0000FF0000FF,
    8: 0x100F00F00F00F00F,
    4: 0x10C30C30C30C30C3,
    2: 0x1249249249249249,
}


def with_z_order_key(df: DataFrame, axis_exprs: Sequence[str]) -> DataFrame:
    """Add ``CURVE_COLUMNS``, the Z-order key of three SQL expressions, non-decreasing in each axis."""
    clamped = [
        f"least(greatest({axis}, {-MAX_COORDINATE}), {MAX_COORDINATE})"
        for axis in axis_exprs
    ]
    fixed_point = [f"floor({axis} * {2**FRACTION_BITS}) + {ORIGIN}" for axis in clamped]
    bit_chunks = {
        f"{key_col}_{axis}": F.expr(f"shiftright({value}, {shift}) & {2**21 - 1}")
        for key_col, shift in zip(CURVE_COLUMNS, (42, 21, 0))
        for axis, value in enumerate(fixed_point)
    }
    df = df.withColumns(bit_chunks)
    for shift, mask in BIT_SPREAD_MASKS.items():
        spread_bits = {
            name: F.expr(f"({name} | shiftleft({name}, {shift})) & {mask}")
            for name in bit_chunks
        }
        df = df.withColumns(spread_bits)
    interleaved = {
        key_col: F.expr(f"{key_col}_0 + 2 * {key_col}_1 + 4 * {key_col}_2")
        for key_col in CURVE_COLUMNS
    }
    return df.withColumns(interleaved).drop(*bit_chunks)
