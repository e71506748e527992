"""Arithmetic on population and GDP."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from regionlens.schemas import DOUBLE

THOUSAND = 1e3
MILLION = 1e6


def per_capita(gdp_in_thousands: Column, population: Column) -> Column:
    """Return GDP per capita as an unrounded double; null if the population is 0."""
    return F.try_divide(gdp_in_thousands.cast(DOUBLE) * THOUSAND, population)


def percentage(part: Column, whole: Column) -> Column:
    """Return ``part`` as a percentage of ``whole``; null if ``whole`` is 0."""
    return F.try_divide(part.cast(DOUBLE), whole.cast(DOUBLE)) * 100


def total(values: Column | str) -> Column:
    """Sum the values, returning 0 if they are all null."""
    return F.coalesce(F.sum(values), F.lit(0))


def round_half_even(value: Column, decimals: int = 0) -> Column:
    """Scale by a power of ten, round to the nearest integer with ties to even, and scale back.

    This matches NumPy. ``bround`` works on decimal digits and differs on values like 0.15.
    """
    scale = 10.0**decimals
    return F.rint(value * scale) / scale


def scale_to_unit(value: Column, unit: float, decimals: int | None = None) -> Column:
    """Divide ``value`` by ``unit`` as a double, rounding only if ``decimals`` is given."""
    scaled = value.cast(DOUBLE) / unit
    return scaled if decimals is None else round_half_even(scaled, decimals)


def finite(value: Column) -> Column:
    """Cast ``value`` to double, replacing NaN and infinite values with null."""
    double = value.try_cast(DOUBLE)
    return F.when(F.abs(double) < float("inf"), double)
