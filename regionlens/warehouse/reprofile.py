"""Recompute ratios, ranks and profiles for facts that were written with measures only."""

from __future__ import annotations

from regionlens.clustering.kmeans import KMeans
from regionlens.clustering.profiles import rank_and_cluster
from regionlens.model.facts import with_per_capita
from regionlens.schemas import VINTAGE_COLUMNS, Vintage
from regionlens.warehouse.store import Warehouse, list_vintages


def reprofile(warehouse: Warehouse, kmeans: KMeans = KMeans()) -> list[Vintage]:
    """Rank and cluster each vintage that has a fact without a profile, and return those vintages.

    Legacy schemas, backfills and streaming upserts all leave such facts. One changed fact can
    affect any other's rank, so its whole vintage is recomputed. Measures, ids and load timestamps
    are preserved.
    """
    table = warehouse.set_up().facts
    stale_vintages = list_vintages(table.read().filter("perfil_cluster IS NULL"))
    if stale_vintages:
        profiled_df = rank_and_cluster(
            with_per_capita(table.read(stale_vintages)), VINTAGE_COLUMNS, kmeans
        )
        table.commit(table.stage(profiled_df))
    return stale_vintages
