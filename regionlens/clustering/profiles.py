"""Socioeconomic profiles: clusters of states, labelled by GDP per capita."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regionlens.clustering.features import (
    MEASURES,
    fit_scales,
    is_complete,
    standardize,
    with_z_scores,
)
from regionlens.clustering.kmeans import KMeans
from regionlens.functions.labels import NO_CLUSTER_ID, SINGLE_PROFILE, profile_name
from regionlens.functions.measures import finite
from regionlens.model.facts import RANK_COLUMN, PER_CAPITA_COLUMN, with_ranking
from regionlens.operators.joins import LookupTable
from regionlens.operators.rows import require_columns
from regionlens.runtime.actions import run_concurrently
from regionlens.schemas import VINTAGE_COLUMNS

PROFILE_COLUMNS = ["cluster", "perfil_cluster"]


@dataclass(frozen=True)
class ProfileModel:
    """Fitted scaling statistics and cluster centres for each group's profiles."""

    scales: LookupTable
    centres: LookupTable
    kmeans: KMeans

    @classmethod
    def fit(
        cls,
        facts: DataFrame,
        group: Sequence[str] = VINTAGE_COLUMNS,
        kmeans: KMeans = KMeans(),
        weight: str | None = None,
    ) -> ProfileModel:
        """Fit on each group's complete facts. ``weight`` is an optional frequency weight column."""
        scales = fit_scales(facts, group, weight)
        points = standardize(facts, scales).withColumn("weight", F.expr(weight or "1"))
        return cls(scales, kmeans.fit(points, group), kmeans)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, group: Sequence[str] = ()
    ) -> ProfileModel:
        """Load a saved model, using the ``group`` columns as join keys for scoring.

        If ``group`` is empty, the model must have been fitted on one group and applies to all facts.
        """
        model_df = spark.read.parquet(path)
        size, k = model_df.agg(F.count("*"), F.max(F.size("centres"))).first()
        if size > 1 and not group:
            raise ValueError(
                f"the model has {size} groups; name the columns that choose one"
            )
        kmeans = KMeans(k=k or 1)
        return cls(
            LookupTable(model_df.select(*group, "scales.*"), group, size),
            LookupTable(
                model_df.select(*group, "centres"), group, size, kmeans.row_bytes
            ),
            kmeans,
        )

    def save(self, path: str) -> None:
        """Write each group's scaling statistics, centres and profile names to a new Parquet table."""
        group = self.scales.on
        scale_cols = [name for name in self.scales.table.columns if name not in group]
        self.centres.attach(self.scales.table).select(
            *group,
            F.struct(*scale_cols).alias("scales"),
            "centres",
            F.transform("centres", lambda _, cluster: profile_name(cluster)).alias(
                "names"
            ),
        ).write.parquet(path)

    def members(self, facts: DataFrame) -> DataFrame:
        """Return the complete facts with scaling statistics, z-scores, ``cluster`` and ``cost``."""
        points = standardize(facts.drop(*PROFILE_COLUMNS), self.scales)
        return self.kmeans.assign(points, self.centres)

    def score(self, facts: DataFrame) -> DataFrame:
        """Add ``cluster``, ``perfil_cluster`` and the ``distance`` to the centre to every fact.

        Incomplete facts and facts with no matching centres are not assigned a profile.
        ``n_trained`` is the number of facts the group's profiles were fitted on.
        """
        facts = facts.drop(*PROFILE_COLUMNS)
        scaled_df = with_z_scores(self.scales.attach(facts, "left"))
        assigned_df = self.kmeans.assign(scaled_df, self.centres, "left")
        is_scorable = is_complete()
        return assigned_df.select(
            *facts.columns,
            F.when(is_scorable, F.col("cluster"))
            .otherwise(NO_CLUSTER_ID)
            .alias("cluster"),
            F.when(is_scorable, F.sqrt("cost")).alias("distance"),
            F.zeroifnull("n_facts").alias("n_trained"),
        ).withColumn("perfil_cluster", profile_name(F.col("cluster")))


def rank_and_cluster(
    facts: DataFrame,
    group: Sequence[str] = VINTAGE_COLUMNS,
    kmeans: KMeans = KMeans(),
    weight: str | None = None,
    size: int | None = None,
) -> DataFrame:
    """Add ``ranking_pib_per_capita``, ``cluster`` and ``perfil_cluster`` within each group.

    A group with fewer than two complete facts cannot be clustered, so all its facts share a single
    profile. ``facts`` is read several times, so materialize it if it is expensive to compute.
    Passing its row count as ``size`` saves one pass.
    """
    require_columns(facts, MEASURES, "clustering")
    facts = facts.drop(RANK_COLUMN, *PROFILE_COLUMNS).withColumn(
        PER_CAPITA_COLUMN, finite(F.col(PER_CAPITA_COLUMN))
    )
    model, ranked_df = run_concurrently(
        facts.sparkSession,
        lambda: ProfileModel.fit(facts, group, kmeans, weight),
        lambda: with_ranking(facts, group, size),
    )
    has_too_few_facts = F.col("n_trained") < 2
    return model.score(ranked_df).select(
        *ranked_df.columns,
        F.when(has_too_few_facts, 0).otherwise(F.col("cluster")).alias("cluster"),
        F.when(has_too_few_facts, SINGLE_PROFILE)
        .otherwise(F.col("perfil_cluster"))
        .alias("perfil_cluster"),
    )
