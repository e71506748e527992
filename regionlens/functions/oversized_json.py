"""Executor-side fallback parsing for JSON bodies that exceed the size limits of Spark's parser.

Spark rejects more than 1,000 levels of nesting, 1,000 digits in a number or 50,000 characters in
a key. Such bodies are rewritten so that they parse and yield the same records.
"""

from __future__ import annotations

import json
from typing import Any, NoReturn

import pyarrow as pa

# Shorter bodies cannot exceed any of the limits.
MIN_BODY_BYTES = 1_000
# Only three levels are read: the array, its records and each record's region object.
MAX_READ_DEPTH = 3
MAX_KEY_LENGTH = 8_000


def rewrite_bodies(bodies: pa.Array) -> pa.Array:
    """Rewrite valid bodies with numbers as strings and nesting pruned to ``MAX_READ_DEPTH``."""
    return pa.array(
        [body and _shrink_json(body) for body in bodies.to_pylist()], pa.string()
    )


def _shrink_json(body: str) -> str | None:
    try:
        value = json.loads(
            body, parse_int=str, parse_float=str, parse_constant=_reject_constant
        )
    except (ValueError, RecursionError):
        return None
    return json.dumps(_prune_to_depth(value, MAX_READ_DEPTH))


def _prune_to_depth(value: Any, depth: int) -> Any:
    if isinstance(value, list):
        return [_prune_to_depth(element, depth - 1) for element in value if depth]
    if isinstance(value, dict):
        return {
            _shorten_key(key): _prune_to_depth(item, depth - 1)
            for key, item in value.items()
            if depth
        }
    return value


def _shorten_key(key: str) -> str:
    """Strip, then truncate, an oversized key. It can match a field only if it is mostly padding."""
    if len(key) > MAX_KEY_LENGTH:
        key = key.strip()
    return key if len(key) <= MAX_KEY_LENGTH else f"{key[:MAX_KEY_LENGTH]}..."


def _reject_constant(constant: str) -> NoReturn:
    raise ValueError(f"{constant} is not JSON")
