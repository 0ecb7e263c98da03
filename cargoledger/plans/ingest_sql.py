"""Reference SQL (DuckDB dialect) for header detection and listing date checks."""

from __future__ import annotations

from cargoledger.plans.container_breakdown_sql import _trim, _ts

_MARKERS = "['Container #', 'No. of Cont.', 'INCO', 'Origin', 'Dest.', 'Pack Mode', 'Consignor Name']"

HEADER_BY_KEY_SQL = f"""
SELECT source_file,
       coalesce(min(source_row) FILTER (WHERE list_contains(list_transform(cells, lambda c: {_trim('c')}), 'Shipment')),
                0) AS header_row
FROM listing_sheets GROUP BY source_file
"""

HEADER_BY_MARKERS_SQL = f"""
WITH counted AS (
  SELECT source_file, source_row,
         len(list_distinct(list_filter(list_transform(cells, lambda c: {_trim('c')}),
                                       lambda c: list_contains({_MARKERS}, c)))) AS markers
  FROM listing_sheets
)
SELECT source_file, coalesce(min(source_row) FILTER (WHERE markers >= 3), 0) AS header_row,
       CAST(coalesce(arg_min(markers, source_row) FILTER (WHERE markers >= 3), 0) AS INTEGER) AS markers
FROM counted GROUP BY source_file
"""


def _unparsed(col: str) -> str:
    return (f"count(*) FILTER (WHERE {col} IS NOT NULL AND {_trim(col)} <> '' AND ({_ts(col)}) IS NULL)")


def _blank(col: str) -> str:
    return f"count(*) FILTER (WHERE {col} IS NULL OR {_trim(col)} = '')"


def _dates(listing: str, table: str, where: str, cols: list[str]) -> str:
    parts = [
        f"SELECT '{listing}' AS listing, '{c}' AS date_column, {_unparsed(c)} AS unparsed, {_blank(c)} AS blank "
        f"FROM {table} WHERE {where}"
        for c in cols
    ]
    return "\nUNION ALL\n".join(parts)


UNPARSED_LISTING_DATES_SQL = (
    _dates("shipment_listing", "shipment_listing", "regexp_matches(shipment_job, '^[A-Za-z]{1,3}[0-9]')",
           ["etd", "eta", "atd", "ata"])
    + "\nUNION ALL\n"
    + _dates("container_listing", "container_listing", f"regexp_full_match({_trim('job')}, '[A-Za-z][0-9]{{6,}}')",
             ["etd", "eta", "ata"])
)
