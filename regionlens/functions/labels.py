"""Names of profiles, snapshots and bundles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from regionlens.functions.times import format_compact_time

# Profile names as they appear in the fact table and the reports.
PROFILE_FORMAT = "perfil_%d_por_pib_per_capita"
SINGLE_PROFILE = "perfil_unico"
NO_PROFILE = "sem_cluster"
NO_CLUSTER_ID = -1


def profile_name(cluster: Column) -> Column:
    """Return the profile name of a zero-based cluster; profile 1 has the lowest GDP per capita."""
    return F.when(cluster >= 0, F.format_string(PROFILE_FORMAT, cluster + 1)).otherwise(
        NO_PROFILE
    )


def json_file_name(*parts: Column, time: Column) -> Column:
    """The non-null parts and the time, joined by underscores: pib_2023_20250102_030405.json."""
    return F.concat(F.concat_ws("_", *parts, format_compact_time(time)), F.lit(".json"))
