"""Readers for the raw releases and the stored warehouse tables."""

from hearth.sources.tables import read_table, table_path
from hearth.sources.wide import read_wide, month_columns, WIDE_ID_COLUMNS
from hearth.sources.census import read_census, CENSUS_AREA_LSADS

__all__ = [
    "read_table", "table_path", "read_wide", "month_columns", "WIDE_ID_COLUMNS",
    "read_census", "CENSUS_AREA_LSADS",
]
