"""Cluster centres as scalar columns, with expressions for nearest-centre assignment.

Unlike arrays, scalar columns keep the generated code allocation-free and small enough for the JVM
to compile. Missing centres have infinite coordinates.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionlens.clustering.features import FEATURES

MISSING_CENTRE_EXPR = "double('inf')"


class CentreColumns:
    """Coordinate column names for ``k`` centres: ``of[j]`` for centre j, ``names`` for all."""

    def __init__(self, k: int):
        self.of = [[f"_centre{j}_{feature}" for feature in FEATURES] for j in range(k)]
        self.names = list(chain(*self.of))
        self.costs = [f"_cost{j}" for j in range(k)]

        squared_diffs = [
            [f"({z} - {c}) * ({z} - {c})" for z, c in zip(FEATURES, centre_cols)]
            for centre_cols in self.of
        ]
        when_clauses = " ".join(
            f"WHEN {cost} THEN {j}" for j, cost in enumerate(self.costs)
        )
        self._steps = [
            [
                F.expr(f"{' + '.join(terms)} AS {name}")
                for terms, name in zip(squared_diffs, self.costs)
            ],
            [F.expr(f"least({', '.join(self.costs)}, NULL) AS cost")],
            [F.expr(f"CASE cost {when_clauses} ELSE -1 END AS cluster")],
        ]

    def unpack(self, df: DataFrame) -> DataFrame:
        """Replace the ``centres`` array with one scalar column per coordinate."""
        coord_exprs = [
            f"coalesce(get(centres, {j})[{axis}], {MISSING_CENTRE_EXPR}) AS {name}"
            for j, centre_cols in enumerate(self.of)
            for axis, name in enumerate(centre_cols)
        ]
        return df.selectExpr("* EXCEPT (centres)", *coord_exprs)

    def with_costs(self, points: DataFrame) -> DataFrame:
        """Add the columns named in ``costs``, holding the squared distance to each centre."""
        return points.select("*", *self._steps[0])

    def with_nearest(self, points: DataFrame) -> DataFrame:
        """Add the nearest ``cluster`` (lowest ID on ties) and its squared distance as ``cost``."""
        for step in self._steps:
            points = points.select("*", *step)
        return points


def explode_centres(df: DataFrame) -> DataFrame:
    """Explode ``centres`` into one row per centre, with ``cluster`` and ``FEATURES`` columns."""
    exploded_df = df.select("*", F.posexplode("centres").alias("cluster", "_centre"))
    feature_exprs = {name: F.col("_centre")[axis] for axis, name in enumerate(FEATURES)}
    return exploded_df.withColumns(feature_exprs).drop("centres", "_centre")
