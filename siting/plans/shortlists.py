"""Ranked shortlists of counties, regions and stations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siting.operators.ordering import remaining_ascending, sort_rows, top_k

STATION_LIST_COLUMNS = [
    "id", "station_name", "city", "county", "state", "latitude", "longitude",
    "ev_level2_evse_num", "ev_dc_fast_num", "ev_network",
]


def top_counties_by_ports(summary: DataFrame, n: int = 10) -> DataFrame:
    """Counties with the most ports; ties by county, null last."""
    return top_k(summary, [("ports_total", "desc", "last"), ("county", "asc", "last")], n)


def bottom_counties_by_ports(summary: DataFrame, n: int = 10) -> DataFrame:
    """Counties with the fewest ports, zero and below included; ties by county, null last."""
    return top_k(summary, [("ports_total", "asc", "last"), ("county", "asc", "last")], n)


def top_counties_by_share(summary: DataFrame, n: int = 10) -> DataFrame:
    """Counties with ports and the highest rounded DCFC share."""
    with_ports = summary.where(F.col("ports_total") > 0)
    return top_k(with_ports, [("dcfc_share", "desc", "last"), ("county", "asc", "last")], n)


def bottom_counties_by_share(summary: DataFrame, n: int = 10) -> DataFrame:
    """Counties with ports and the lowest rounded DCFC share, zero included."""
    with_ports = summary.where(F.col("ports_total") > 0)
    return top_k(with_ports, [("dcfc_share", "asc", "last"), ("county", "asc", "last")], n)


def regions_without_dcfc(region_summary: DataFrame) -> DataFrame:
    """Regions with no DCFC ports, most Level 2 ports first."""
    return sort_rows(region_summary.where(F.col("dcfc_ports") == 0), [("level2_ports", "desc", "last")])


def upgrade_candidates(stations: DataFrame, min_level2: int = 8) -> DataFrame:
    """Station rows with no DCFC and at least ``min_level2`` Level 2 ports, most Level 2 first.

    Ties are free; sorting them by id and the other columns lets the range
    partitioner split a common port count over many tasks. The sort reads its
    input twice, so the few columns it needs are checkpointed first.
    """
    rows = stations.where((F.col("ev_dc_fast_num") == 0) & (F.col("ev_level2_evse_num") >= min_level2))
    keys = [("ev_level2_evse_num", "desc", "last"), ("id", "asc", "first")]
    keys += remaining_ascending(STATION_LIST_COLUMNS, [k for k, _, _ in keys])
    return sort_rows(rows.select(*STATION_LIST_COLUMNS).checkpoint(), keys)


def lagging_regions(region_summary: DataFrame, min_ports: int = 50, max_share: float = 0.2) -> DataFrame:
    """Regions with many ports and a low but non-zero rounded DCFC share."""
    rows = region_summary.where(
        (F.col("ports_total") >= min_ports) & (F.col("dcfc_share") > 0) & (F.col("dcfc_share") <= max_share)
    )
    return sort_rows(rows, [("dcfc_share", "asc", "last"), ("ports_total", "desc", "last")])


def top_stations_by_dcfc(stations: DataFrame, n: int = 200) -> DataFrame:
    """Station rows with DCFC ports, most first; ties by id then every other column."""
    rows = stations.where(F.col("ev_dc_fast_num") > 0).select(*STATION_LIST_COLUMNS)
    keys = [("ev_dc_fast_num", "desc", "last"), ("id", "asc", "first")]
    keys += remaining_ascending(STATION_LIST_COLUMNS, [k for k, _, _ in keys])
    return top_k(rows, keys, n)


def top_stations_by_ports(stations: DataFrame, n: int = 200) -> DataFrame:
    """Station rows by Level 2 plus DCFC ports, most first; ties by id then every other column."""
    cols = STATION_LIST_COLUMNS + ["total_ports"]
    rows = stations.select(
        *STATION_LIST_COLUMNS, (F.col("ev_level2_evse_num") + F.col("ev_dc_fast_num")).alias("total_ports")
    )
    keys = [("total_ports", "desc", "last"), ("id", "asc", "first")]
    keys += remaining_ascending(cols, [k for k, _, _ in keys])
    return top_k(rows, keys, n)
