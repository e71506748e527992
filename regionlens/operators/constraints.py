"""Table constraint validation. Parquet enforces no constraints, so loads validate before commit."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regionlens.functions.measures import total
from regionlens.operators.rows import union_all


class ConstraintViolation(ValueError):
    """Raised when rows violate constraints. ``violations`` maps constraint names to row counts."""

    def __init__(self, violations: dict[str, int]):
        super().__init__(
            ", ".join(
                f"{name}: {row_count} rows" for name, row_count in violations.items()
            )
        )
        self.violations = violations


@dataclass(frozen=True)
class NotNull:
    """Require all of ``columns`` to be non-null."""

    name: str
    columns: Sequence[str]

    def broken(self) -> Column:
        """Return a predicate that is true for rows violating the constraint."""
        return reduce(or_, map(F.isnull, self.columns))


@dataclass(frozen=True)
class MaxLength:
    """Require a string to have at most ``limit`` characters. Nulls are allowed."""

    name: str
    column: str
    limit: int

    def broken(self) -> Column:
        """Return a predicate that is true for rows violating the constraint."""
        return F.length(self.column) > self.limit


@dataclass(frozen=True)
class Unique:
    """Require ``columns`` to form a unique key. Every row with a duplicated key is a violation."""

    name: str
    columns: Sequence[str]

    def offending_values(self, df: DataFrame) -> DataFrame:
        """Return each duplicated key with its row ``count``, ignoring keys that contain nulls."""
        counts = df.dropna(subset=list(self.columns)).groupBy(*self.columns).count()
        return counts.filter("count > 1")


@dataclass(frozen=True)
class ForeignKey:
    """Require non-null values to exist in the column of the same name in ``parent``."""

    name: str
    column: str
    parent: DataFrame

    def offending_values(self, df: DataFrame) -> DataFrame:
        """Return each key missing from the parent table with its row ``count``."""
        counts = df.dropna(subset=self.column).groupBy(self.column).count()
        return counts.join(self.parent, self.column, "left_anti")


RowConstraint = NotNull | MaxLength
Constraint = RowConstraint | Unique | ForeignKey


def count_violations(df: DataFrame, constraints: Sequence[Constraint]) -> DataFrame:
    """Return one row per constraint with ``constraint_name``, ``violations`` and ``passed``.

    All row-level constraints are evaluated in a single scan.
    """
    violation_counts = [
        constraint.offending_values(df).select(
            F.lit(constraint.name).alias("constraint_name"),
            total("count").alias("violations"),
        )
        for constraint in constraints
        if not isinstance(constraint, RowConstraint)
    ]
    row_constraints = [
        constraint
        for constraint in constraints
        if isinstance(constraint, RowConstraint)
    ]
    if row_constraints:
        wide_df = df.agg(
            *(
                F.count_if(constraint.broken()).alias(constraint.name)
                for constraint in row_constraints
            )
        )
        violation_counts.append(
            wide_df.unpivot([], wide_df.columns, "constraint_name", "violations")
        )
    return union_all(violation_counts).withColumn("passed", F.col("violations") == 0)


def enforce_constraints(df: DataFrame, constraints: Sequence[Constraint]) -> None:
    """Raise :class:`ConstraintViolation` if any row violates a constraint."""
    failures = count_violations(df, constraints).filter("NOT passed").collect()
    if failures:
        raise ConstraintViolation(
            {row.constraint_name: row.violations for row in failures}
        )


def with_rejection_reason(
    batch_df: DataFrame,
    target_df: DataFrame,
    key_col: str,
    constraints: Sequence[Constraint],
) -> DataFrame:
    """Add ``reason``: the constraints a row would violate if upserted into ``target_df``, or null.

    A row fails a unique constraint if any other key has the same value, in the batch or the
    target. This makes the result independent of row order.
    """
    flagged_df, reasons = batch_df, []
    for constraint in constraints:
        match_flag = F.lit(True).alias(constraint.name)
        if isinstance(constraint, Unique):
            combined_df = union_all(
                df.select(key_col, *constraint.columns) for df in (batch_df, target_df)
            )
            conflict_flags_df = combined_df.groupBy(*constraint.columns).agg(
                (F.min(key_col) < F.max(key_col)).alias("several")
            )
            conflicts_df = conflict_flags_df.filter("several").select(
                *constraint.columns, match_flag
            )
            flagged_df = flagged_df.join(conflicts_df, list(constraint.columns), "left")
            is_violation = F.col(constraint.name)
        elif isinstance(constraint, ForeignKey):
            flagged_df = flagged_df.join(
                constraint.parent.select(constraint.column, match_flag),
                constraint.column,
                "left",
            )
            is_violation = F.isnotnull(constraint.column) & F.isnull(constraint.name)
        else:
            is_violation = constraint.broken()
        reasons.append(F.when(is_violation, constraint.name))
    reason = F.nullif(F.concat_ws(",", *reasons), F.lit(""))
    return flagged_df.select(*batch_df.columns, reason.alias("reason"))
