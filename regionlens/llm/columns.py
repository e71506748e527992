"""Column expressions shared by several operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW_COLUMN = "row"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def named(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col(f"`{name.replace('`', '``')}`")


def encode_utf8(text_col: str) -> Column:
    """Encode a text column as UTF-8 bytes; null becomes empty bytes."""
    return F.coalesce(named(text_col).cast("binary"), F.lit(b""))


def word_count(text_col: str) -> Column:
    """Count words delimited by ASCII whitespace; 0 for null."""
    return F.zeroifnull(F.regexp_count(named(text_col), F.lit(WORD_PATTERN))).cast(
        "long"
    )


def hash_uniform(*values: Column) -> Column:
    """Hash ``values`` to a deterministic pseudo-random number in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*values), 12) + 0.5) / 2.0**52


def in_fold(key_col: str, num_folds: int, fold: int) -> Column:
    """Return whether the key string's CRC-32 modulo ``num_folds`` is ``fold``; false for null."""
    return (
        F.crc32(named(key_col).cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def packed(rows: DataFrame, /, **columns: Column) -> DataFrame:
    """Nest each input row in a struct and add working columns, avoiding name collisions."""
    row_struct = F.struct(*map(named, rows.columns)).alias(ROW_COLUMN)
    return rows.select(
        row_struct, *(column.alias(name) for name, column in columns.items())
    )


def unpack_rows(rows: DataFrame, /, *added_cols: str) -> DataFrame:
    """Flatten the struct built by :func:`packed`, keeping the working columns in ``added_cols``."""
    names = [
        name
        for name in rows.schema[ROW_COLUMN].dataType.names
        if name.lower() not in added_cols
    ]
    return rows.select(
        *(F.col(ROW_COLUMN)[name].alias(name) for name in names), *added_cols
    )
