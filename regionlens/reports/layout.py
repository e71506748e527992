"""Grouping, label and tie-breaker columns for reports built from an analytic table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

# Facts from the file route have no key, so this column is a temporary key while a job runs.
ROW_ID_COLUMN = "_row_id"


@dataclass(frozen=True)
class ReportLayout:
    """Reports are built per ``group``. ``label`` identifies a fact; ``ties`` lists tie-breakers."""

    group: Sequence[str] = ()
    label: str = "id_fato"
    ties: Sequence[str] = ("id_estado", "id_fato")


WAREHOUSE_LAYOUT = ReportLayout()
ALPHABETICAL_LAYOUT = ReportLayout(ties=("sigla", "id_fato"))


def build_file_layout(group_columns: Sequence[str] = ()) -> ReportLayout:
    """Build the report layout for the file route's analytic table."""
    return ReportLayout(
        group_columns, "codigo_estado", ("codigo_estado", ROW_ID_COLUMN)
    )
