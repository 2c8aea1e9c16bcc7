"""Each station, summary and supply query equals its DuckDB statement on the given tables."""

from __future__ import annotations

import duckdb
import pytest

from siting import catalog
from siting.plans import oracle_sql as oracle
from tests.conftest import rows_as_bag

CASES = {
    "clean_stations": (catalog.clean_stations, oracle.CLEAN_STATIONS),
    "filter_open_stations": (catalog.filter_open_stations, oracle.FILTER_OPEN_STATIONS),
    "parse_station_numbers": (catalog.parse_station_numbers, oracle.PARSE_STATION_NUMBERS),
    "normalize_place_names": (catalog.normalize_place_names, oracle.NORMALIZE_PLACE_NAMES),
    "quarantine_unmappable_stations": (catalog.quarantine_unmappable_stations, oracle.QUARANTINE_UNMAPPABLE_STATIONS),
    "ports_table": (catalog.ports_table, oracle.PORTS_TABLE),
    "dedupe_stations": (catalog.dedupe_stations, oracle.DEDUPE_STATIONS),
    "stations_in_map_extent": (catalog.stations_in_map_extent, oracle.STATIONS_IN_MAP_EXTENT),
    "duplicate_station_report": (catalog.duplicate_station_report, oracle.DUPLICATE_STATION_REPORT),
    "csv_round_trip_stations": (catalog.csv_round_trip_stations, oracle.CSV_ROUND_TRIP_STATIONS),
    "county_summary": (catalog.county_summary, oracle.COUNTY_SUMMARY),
    "region_summary": (catalog.region_summary, oracle.REGION_SUMMARY),
    "overview_kpis": (catalog.overview_kpis, oracle.OVERVIEW_KPIS),
    "deduped_county_summary": (catalog.deduped_county_summary, oracle.DEDUPED_COUNTY_SUMMARY),
    "deduped_region_summary": (catalog.deduped_region_summary, oracle.DEDUPED_REGION_SUMMARY),
    "sql_county_kpis": (catalog.sql_county_kpis, oracle.SQL_COUNTY_KPIS),
    "sql_top_share": (catalog.sql_top_share, oracle.SQL_TOP_SHARE),
    "sql_kpi_report": (catalog.sql_kpi_report, oracle.SQL_COUNTY_KPIS),
    "top_counties_by_ports": (catalog.top_counties_by_ports, oracle.TOP_COUNTIES_BY_PORTS),
    "bottom_counties_by_ports": (catalog.bottom_counties_by_ports, oracle.BOTTOM_COUNTIES_BY_PORTS),
    "top_counties_by_share": (catalog.top_counties_by_share, oracle.TOP_COUNTIES_BY_SHARE),
    "bottom_counties_by_share": (catalog.bottom_counties_by_share, oracle.BOTTOM_COUNTIES_BY_SHARE),
    "regions_without_dcfc": (catalog.regions_without_dcfc, oracle.REGIONS_WITHOUT_DCFC),
    "upgrade_candidates": (catalog.upgrade_candidates, oracle.UPGRADE_CANDIDATES),
    "lagging_regions": (catalog.lagging_regions, oracle.LAGGING_REGIONS),
    "top_stations_by_dcfc": (catalog.top_stations_by_dcfc, oracle.TOP_STATIONS_BY_DCFC),
    "top_stations_by_ports": (catalog.top_stations_by_ports, oracle.TOP_STATIONS_BY_PORTS),
    "county_supply": (catalog.county_supply, oracle.COUNTY_SUPPLY),
    "supply_vs_demand": (catalog.supply_vs_demand, oracle.SUPPLY_VS_DEMAND),
    "siting_scores": (catalog.siting_scores, oracle.SITING_SCORES),
    "deduped_siting_scores": (catalog.deduped_siting_scores, oracle.DEDUPED_SITING_SCORES),
    "top_siting_counties": (catalog.top_siting_counties, oracle.TOP_SITING_COUNTIES),
    "busy_candidates": (catalog.busy_candidates, oracle.BUSY_CANDIDATES),
    "busy_watchlist": (catalog.busy_watchlist, oracle.BUSY_WATCHLIST),
    "deduped_busy_watchlist": (catalog.deduped_busy_watchlist, oracle.DEDUPED_BUSY_WATCHLIST),
    "fill_missing_county": (catalog.fill_missing_county, oracle.FILL_MISSING_COUNTY),
    "filled_county_summary": (catalog.filled_county_summary, oracle.FILLED_COUNTY_SUMMARY),
    "unmatched_station_zips": (catalog.unmatched_station_zips, oracle.UNMATCHED_STATION_ZIPS),
    "zip_crosswalk_conflicts": (catalog.zip_crosswalk_conflicts, oracle.ZIP_CROSSWALK_CONFLICTS),
    "rejected_ev_count_rows": (catalog.rejected_ev_count_rows, oracle.REJECTED_EV_COUNT_ROWS),
    "station_kpis_job": (catalog.station_kpis_job, oracle.CLEAN_STATIONS),
    "county_siting_job": (catalog.county_siting_job, oracle.SITING_SCORES),
    "station_busy_job": (catalog.station_busy_job, oracle.BUSY_CANDIDATES),
    "explode_station_pages": (catalog.explode_station_pages, oracle.EXPLODE_STATION_PAGES),
    "json_round_trip_pages": (catalog.json_round_trip_pages, oracle.EXPLODE_STATION_PAGES),
    "ingest_station_pages": (catalog.ingest_station_pages, oracle.INGEST_STATION_PAGES),
    "malformed_page_quarantine": (catalog.malformed_page_quarantine, oracle.MALFORMED_PAGE_QUARANTINE),
    "fetch_run_audit": (catalog.fetch_run_audit, oracle.FETCH_RUN_AUDIT),
    "merge_station_snapshots": (catalog.merge_station_snapshots, oracle.MERGE_STATION_SNAPSHOTS),
    "station_snapshot_changes": (catalog.station_snapshot_changes, oracle.STATION_SNAPSHOT_CHANGES),
    "county_insights_job": (catalog.county_insights_job, oracle.COUNTY_INSIGHTS_JOB),
    "opportunity_insights_job": (catalog.opportunity_insights_job, oracle.OPPORTUNITY_INSIGHTS_JOB),
    "refresh_all_outputs": (catalog.refresh_all_outputs, oracle.REFRESH_ALL_OUTPUTS),
    "stream_region_summary": (catalog.stream_region_summary, oracle.STREAM_REGION_SUMMARY),
}

ORDERED = {
    "top_counties_by_ports", "bottom_counties_by_ports", "top_counties_by_share", "bottom_counties_by_share",
    "sql_top_share", "top_stations_by_dcfc", "top_stations_by_ports", "top_siting_counties", "busy_watchlist",
    "deduped_busy_watchlist",
}


def _duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in ("stations_raw", "station_pages", "zip_crosswalk", "county_dim", "ev_counts"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


@pytest.fixture(scope="module")
def duck_odd(odd_dir):
    return _duck(odd_dir)


@pytest.fixture(scope="module")
def duck_small(small_dir):
    return _duck(small_dir)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_dirty_tables(spark, odd_dir, duck_odd, name):
    make, sql = CASES[name]
    got = make(spark, odd_dir).collect()
    expected = duck_odd.execute(sql).fetchall()
    if name in ORDERED:
        assert [tuple(r) for r in got] == [tuple(r) for r in expected]
    else:
        assert rows_as_bag(got) == rows_as_bag(expected)


@pytest.mark.parametrize("name", ["clean_stations", "region_summary", "siting_scores", "busy_watchlist"])
def test_matches_sql_on_small_scale(spark, small_dir, duck_small, name):
    make, sql = CASES[name]
    assert rows_as_bag(make(spark, small_dir).collect()) == rows_as_bag(duck_small.execute(sql).fetchall())
