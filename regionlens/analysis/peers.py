"""Exact k-nearest-neighbour search on population, GDP and GDP per capita, without a cross join.

Facts are range-partitioned along a Z-order curve into tiles of bounded size. A local search in each
fact's own tile gives an upper bound on its search radius. Only the few facts whose radius overlaps
other tiles are replicated to them, so shuffles per fact do not grow with data size or density.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regionlens.analysis import tile_search
from regionlens.analysis.tile_search import (
    find_nearest_neighbours,
    estimate_search_radii,
)
from regionlens.clustering.features import FEATURES, fit_scales, standardize
from regionlens.operators.curve import CURVE_COLUMNS, with_z_order_key
from regionlens.operators.joins import LookupTable
from regionlens.operators.ordering import POSITION_COLUMN, get_top_n_per_group
from regionlens.operators.rows import union_all
from regionlens.operators.slicing import RangeSlices
from regionlens.runtime.scratch import materialize_with_count, materialize
from regionlens.runtime.session import get_shuffle_partitions
from regionlens.runtime.shipping import pickle_modules_by_value
from regionlens.schemas import VINTAGE_COLUMNS

pickle_modules_by_value(tile_search)

TILE_ROWS = 100_000
ID_COLUMNS = ["id_fato", "id_estado"]
PEER_STRUCT_EXPR = (
    "struct(0D AS distance, id_fato AS peer_id_fato, id_estado AS peer_id_estado)"
)


def find_nearest_peers(
    facts: DataFrame, num_peers: int = 5, group_cols: Sequence[str] = VINTAGE_COLUMNS
) -> DataFrame:
    """Find each complete fact's ``num_peers`` nearest neighbours within its group.

    Distance is Euclidean on the z-scores. ``place`` is 1-based, and ties are broken by the lowest
    ``id_fato``.
    """
    group_cols, point_key, k = list(group_cols), [*group_cols, *FEATURES], num_peers + 1
    points_df = materialize(
        standardize(facts, fit_scales(facts, group_cols)).select(
            *ID_COLUMNS, *point_key
        )
    )
    # Cap duplicate points at k candidates: a search needs only the fact itself and its peers.
    capped_df = get_top_n_per_group(points_df, k, ["id_fato"], point_key)
    is_at_cap = F.count("*").over(Window.partitionBy(*point_key)) == k
    candidates_df, row_count = materialize_with_count(
        capped_df.withColumn("_crowded", is_at_cap)
    )
    duplicate_peers = F.expr(
        f"sort_array(collect_list({PEER_STRUCT_EXPR})) AS _nearest"
    )
    duplicate_lookup = LookupTable.of(
        candidates_df.filter("_crowded").groupBy(point_key).agg(duplicate_peers),
        point_key,
        56 * k,
    )

    neighbour_dfs = [
        duplicate_lookup.attach(points_df),
        *_search_candidates(candidates_df, row_count, k, group_cols),
    ]
    peers_expr = (
        f"slice(filter(_nearest, peer -> peer.peer_id_fato != id_fato), 1, {num_peers})"
    )
    return (
        union_all(
            [df.select(*ID_COLUMNS, *group_cols, "_nearest") for df in neighbour_dfs]
        )
        .selectExpr("*", f"posexplode({peers_expr}) AS (earlier, peer)")
        .selectExpr(
            *ID_COLUMNS,
            *group_cols,
            "earlier + 1 AS place",
            "peer.peer_id_fato",
            "peer.peer_id_estado",
            "peer.distance",
        )
    )


def _search_candidates(
    candidates_df: DataFrame, row_count: int, k: int, group_cols: list[str]
) -> list[DataFrame]:
    """Return single-tile and cross-tile ``_nearest`` results for facts not flagged ``_crowded``."""
    slices = RangeSlices(
        with_z_order_key(candidates_df, FEATURES),
        CURVE_COLUMNS,
        group_cols,
        size=row_count,
        max_rows=TILE_ROWS,
    )

    def with_tile(df: DataFrame, name: str, offset_expr: str = "") -> DataFrame:
        return slices.with_task(
            with_z_order_key(df, [z + offset_expr for z in FEATURES]), name
        )

    tile_key = ["_tile", *group_cols]
    fact_cols = [*ID_COLUMNS, *group_cols, *FEATURES, POSITION_COLUMN]
    num_partitions = max(
        get_shuffle_partitions(candidates_df.sparkSession), row_count // TILE_ROWS + 1
    )
    tiled_df = with_tile(candidates_df, "_tile").repartitionById(
        num_partitions, "_tile"
    )
    local_df = _search_tiles(tiled_df, None, tile_key, fact_cols, k).withColumn(
        "_radius", F.expr(f"coalesce(get(_nearest, {k - 1}).distance, double('inf'))")
    )
    for name, sign in (("_first", "-"), ("_last", "+")):
        local_df = with_tile(local_df, name, f" {sign} _radius * (1 + 1e-9)").drop(
            *CURVE_COLUMNS
        )
    local_df = materialize(local_df)

    boundary_df = local_df.filter("_first < _last")
    replicated_df = _replicate_to_nearby_tiles(
        boundary_df, with_tile(candidates_df, "_tile"), tile_key
    )
    cross_tile_df = _search_tiles(
        with_tile(candidates_df, "_tile")
        .select(*tile_key, *ID_COLUMNS, *FEATURES)
        .repartition(num_partitions, *tile_key),
        replicated_df.select("_tile", *fact_cols, "_radius").repartition(
            num_partitions, *tile_key
        ),
        tile_key,
        fact_cols,
        k,
    )
    top_k = F.slice(F.sort_array(F.flatten(F.collect_list("_nearest"))), 1, k)
    combined_df = union_all(
        [df.select(*fact_cols, "_nearest") for df in (boundary_df, cross_tile_df)]
    )
    return [
        local_df.filter("_first = _last"),
        combined_df.groupBy(fact_cols).agg(top_k.alias("_nearest")),
    ]


def _replicate_to_nearby_tiles(
    boundary_df: DataFrame, candidates_df: DataFrame, tile_key: list[str]
) -> DataFrame:
    """Replicate each fact to every other ``_tile`` whose bounding box is within its radius."""
    bound_exprs = [
        F.expr(f"{agg}({z}) AS _{agg}_{z}") for z in FEATURES for agg in ("min", "max")
    ]
    bounding_boxes = LookupTable.of(
        candidates_df.groupBy(tile_key).agg(*bound_exprs), tile_key
    )
    other_tiles = F.explode(F.expr("array_remove(sequence(_first, _last), _tile)"))
    squared_distance = " + ".join(
        f"power(greatest(_min_{z} - {z}, {z} - _max_{z}, 0), 2)" for z in FEATURES
    )
    within_radius = f"sqrt({squared_distance}) <= _radius * (1 + 1e-9)"
    return bounding_boxes.attach(boundary_df.withColumn("_tile", other_tiles)).filter(
        within_radius
    )


def _search_tiles(
    candidates_df: DataFrame,
    queries_df: DataFrame | None,
    tile_key: list[str],
    fact_cols: list[str],
    k: int,
) -> DataFrame:
    """Find the ``_nearest`` candidates for each query point within its tile.

    If ``queries_df`` is None, the candidates not flagged ``_crowded`` are the query points.
    """
    output_cols = ["_tile", *fact_cols]
    source_df = candidates_df if queries_df is None else queries_df
    schema = source_df.selectExpr(
        *output_cols, f"array({PEER_STRUCT_EXPR}) AS _nearest"
    ).schema.toNullable()

    def to_coordinates(table: pa.Table) -> np.ndarray:
        return np.array([table[z].to_numpy() for z in FEATURES])

    def search_tile(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        if not queries.num_rows:
            return pa.table({})
        candidates, radii = candidates.sort_by("id_fato"), queries["_radius"].to_numpy()
        query_idx, peer_idx, distances = find_nearest_neighbours(
            to_coordinates(queries), radii, to_coordinates(candidates), k
        )
        columns = [
            pa.array(distances),
            *(candidates[name].combine_chunks().take(peer_idx) for name in ID_COLUMNS),
        ]
        peers = pa.StructArray.from_arrays(
            columns, ["distance", *(f"peer_{name}" for name in ID_COLUMNS)]
        )
        offsets = np.searchsorted(query_idx, np.arange(queries.num_rows + 1))
        peer_lists = pa.ListArray.from_arrays(offsets, peers)
        return queries.select(output_cols).append_column("_nearest", peer_lists)

    def search_local_tile(candidates: pa.Table) -> pa.Table:
        candidates = candidates.sort_by([(name, "ascending") for name in CURVE_COLUMNS])
        queries = candidates.append_column(
            "_radius", pa.array(estimate_search_radii(to_coordinates(candidates), k))
        )
        return search_tile(queries.filter(pc.invert(queries["_crowded"])), candidates)

    if queries_df is None:
        return candidates_df.groupBy(tile_key).applyInArrow(search_local_tile, schema)
    return (
        queries_df.groupBy(tile_key)
        .cogroup(candidates_df.groupBy(tile_key))
        .applyInArrow(search_tile, schema)
    )
