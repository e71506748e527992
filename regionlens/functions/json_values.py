"""Column expressions for JSON with an unknown schema, built on Spark's variant type."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from regionlens.schemas import TEXT

JSON_OBJECT_TYPE = "map<string,variant>"

# A variant preserves a number's value but not its formatting. The first pattern finds numbers that
# would be reformatted ("10.50", "2e3"); the second matches a complete string or number token.
LOSSY_NUMBER_PATTERN = r":\s*+-?\d++(?:\.\d*0\b|(?:\.\d++)?[eE])"
STRING_OR_NUMBER_PATTERN = (
    r'"((?:[^"\\]++|\\.)*+)"'
    r"|(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+[,\]}])"
)
TEXT_CASTABLE_TYPES = ["STRING", "BIGINT", "DECIMAL", "DOUBLE"]


def parse_with_checksum(body: Column) -> Column:
    """Parse ``body`` wrapped in a JSON array of the form ``[body, hash of body]``.

    Spark's parser ignores anything after the first value. The hash is the second element only if
    the body is exactly one value, which :func:`has_valid_checksum` verifies.
    """
    return _parse_wrapped(body, F.xxhash64(body))


def parse_with_checksum_preserving_numbers(body: Column) -> Column:
    """Like :func:`parse_with_checksum`, but preserve the original digits of every number.

    This matters when a dot is the thousands separator: 10.50 and 10.5 are different amounts.
    """
    needs_quotes = body.rlike(LOSSY_NUMBER_PATTERN) & is_valid_json(body)
    quoted = F.when(
        needs_quotes, F.regexp_replace(body, STRING_OR_NUMBER_PATTERN, '"$1$2"')
    )
    return _parse_wrapped(quoted.otherwise(body), F.xxhash64(body))


def has_valid_checksum(parsed: Column, body: Column) -> Column:
    """Return whether the checksum matches, i.e. ``body`` is one complete JSON value; never null."""
    return F.try_variant_get(parsed, "$[1]", "bigint").eqNullSafe(F.xxhash64(body))


def unwrap_json(parsed: Column, body: Column) -> Column:
    """Extract the JSON value from its checksum wrapper; null if ``body`` is not valid JSON."""
    return F.when(
        has_valid_checksum(parsed, body), F.try_variant_get(parsed, "$[0]", "variant")
    )


def is_valid_json(body: Column) -> Column:
    """Return whether ``body`` is exactly one strict JSON value, ignoring whitespace; never null."""
    return has_valid_checksum(parse_with_checksum(body), body)


def as_object_array(value: Column) -> Column:
    """Convert a JSON array or a single object to an array of maps; null for any other value.

    Non-object elements become null, so positions are preserved.
    """
    single_object = value.try_cast(JSON_OBJECT_TYPE)
    return F.coalesce(
        value.try_cast(f"array<{JSON_OBJECT_TYPE}>"),
        F.when(single_object.isNotNull(), F.array(single_object)),
    )


def key_matches(key: Column, *names: str, any_case: bool = False) -> Column:
    """Return whether the trimmed object key is one of ``names``."""
    choices = "|".join(map(re.escape, names))
    padding = r"\p{IsWhite_Space}*+"
    return key.rlike(rf"\A{padding}(?{'i' if any_case else ''}:{choices}){padding}\z")


def get_field(record: Column, name: str, any_case: bool = False) -> Column:
    """Look up ``name`` exactly, falling back to the first key accepted by :func:`key_matches`."""
    matches = F.map_filter(
        record, lambda key, _: key_matches(key, name, any_case=any_case)
    )
    return F.coalesce(record[name], F.get(F.map_values(matches), 0))


def scalar_text(value: Column) -> Column:
    """Cast a JSON string or number to text; null for booleans, arrays, objects and null."""
    type_name = F.substring_index(F.schema_of_variant(value), "(", 1)
    return F.when(type_name.isin(TEXT_CASTABLE_TYPES), value.cast(TEXT))


def _parse_wrapped(text: Column, checksum: Column) -> Column:
    return F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), checksum.cast(TEXT), F.lit("]"))
    )
