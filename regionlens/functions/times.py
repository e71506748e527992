"""Helpers for timezone-naive timestamps, independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from regionlens.schemas import TEXT, TIMESTAMP


def now() -> datetime:
    """Return the current UTC time as a naive datetime, matching warehouse timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def time_literal(time: datetime) -> Column:
    """Return a timestamp literal."""
    return F.lit(time.isoformat()).cast(TIMESTAMP)


def iso_time(time: Column) -> Column:
    """Format a timestamp as ISO 8601."""
    return F.translate(time.cast(TEXT), " ", "T")


def format_compact_time(time: Column) -> Column:
    """Format a timestamp as yyyyMMdd_HHmmss.

    ``date_format`` would convert through the session time zone and shift times in a DST gap.
    """
    return F.translate(F.substring_index(time.cast(TEXT), ".", 1), " -:", "_")


def month_number(time: Column) -> Column:
    """Return the month of a timestamp or ISO string as a yyyyMM integer."""
    day = time.cast("date")
    return 100 * F.year(day) + F.month(day)
