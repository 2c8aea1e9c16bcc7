"""Entry points over a folder of input tables: one function per query.

Each function takes a SparkSession and the folder holding the Parquet
tables (``stations_raw``, ``station_pages``, ``zip_crosswalk``,
``county_dim``, ``ev_counts``) and returns a DataFrame. Queries that also
write outputs or keep progress have a lasting folder for each input (see
``siting.sources.outputs.lasting_dir``), so a later session finds, extends and
replaces what an earlier one wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from siting.plans import access, history, jobs, kpis, shortlists, sites, snapshots, stations as st, supply
from siting.sources import pages as pg
from siting.sources import tables as tb
from siting.sources.outputs import lasting_dir, new_version, read_csv_typed, read_output, write_csv, write_output


def output_dir(spark: SparkSession, data_dir: str, query: str) -> str:
    return lasting_dir(spark, data_dir, query)


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.clean_stations(tb.stations_raw(spark, data_dir))


def _geo(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return tb.zip_crosswalk(spark, data_dir), tb.county_dim(spark, data_dir)


# Stations and cleaning


def clean_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean(spark, data_dir)


def filter_open_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.filter_open_stations(tb.stations_raw(spark, data_dir))


def parse_station_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.parse_station_numbers(tb.stations_raw(spark, data_dir))


def normalize_place_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.normalize_place_names(tb.stations_raw(spark, data_dir))


def quarantine_unmappable_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    out = output_dir(spark, data_dir, "quarantine_unmappable_stations")
    return jobs.quarantine_unmappable_job(spark, tb.stations_raw(spark, data_dir), out)


def repair_locations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = output_dir(spark, data_dir, "repair_locations_job")
    return jobs.repair_locations_job(spark, tb.stations_raw(spark, data_dir), out)


def connector_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return access.connector_gaps(st.dedupe_stations(_clean(spark, data_dir)))


def ports_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.ports_table(_clean(spark, data_dir))


def dedupe_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.dedupe_stations(_clean(spark, data_dir))


def stations_in_map_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.stations_in_map_extent(_clean(spark, data_dir))


def duplicate_station_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.duplicate_station_report(tb.stations_raw(spark, data_dir))


def csv_round_trip_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    path = f"{output_dir(spark, data_dir, 'csv_round_trip_stations')}/{new_version()}"
    write_csv(_clean(spark, data_dir), path)
    return read_csv_typed(spark, path)


# Summaries and shortlists


def county_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.county_summary(_clean(spark, data_dir))


def region_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.region_summary(_clean(spark, data_dir))


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.overview_kpis(_clean(spark, data_dir))


def distinct_stations_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.distinct_stations_by_region(_clean(spark, data_dir))


def deduped_county_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.county_summary(st.dedupe_stations(_clean(spark, data_dir)))


def deduped_region_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.region_summary(st.dedupe_stations(_clean(spark, data_dir)))


def sql_county_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.sql_county_kpis(spark, _clean(spark, data_dir))


def sql_top_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.sql_top_share(spark, _clean(spark, data_dir))


def sql_kpi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.sql_kpi_report(spark, _clean(spark, data_dir), output_dir(spark, data_dir, "sql_kpi_report"))


def top_counties_by_ports(spark: SparkSession, data_dir: str) -> DataFrame:
    return shortlists.top_counties_by_ports(kpis.county_summary(_clean(spark, data_dir)))


def bottom_counties_by_ports(spark: SparkSession, data_dir: str) -> DataFrame:
    return shortlists.bottom_counties_by_ports(kpis.county_summary(_clean(spark, data_dir)))


def top_counties_by_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return shortlists.top_counties_by_share(kpis.county_summary(_clean(spark, data_dir)))


def bottom_counties_by_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return shortlists.bottom_counties_by_share(kpis.county_summary(_clean(spark, data_dir)))


def regions_without_dcfc(spark: SparkSession, data_dir: str) -> DataFrame:
    return shortlists.regions_without_dcfc(kpis.region_summary(_clean(spark, data_dir)))


def upgrade_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return shortlists.upgrade_candidates(_clean(spark, data_dir))


def lagging_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    return shortlists.lagging_regions(kpis.region_summary(_clean(spark, data_dir)))


def top_stations_by_dcfc(spark: SparkSession, data_dir: str) -> DataFrame:
    return shortlists.top_stations_by_dcfc(_clean(spark, data_dir))


def top_stations_by_ports(spark: SparkSession, data_dir: str) -> DataFrame:
    return shortlists.top_stations_by_ports(_clean(spark, data_dir))


# Supply against demand


def _supply(spark: SparkSession, data_dir: str, dedupe: bool = False) -> DataFrame:
    stations = _clean(spark, data_dir)
    if dedupe:
        stations = st.dedupe_stations(stations)
    return supply.county_supply(stations, *_geo(spark, data_dir))


def _scores(spark: SparkSession, data_dir: str, dedupe: bool = False) -> DataFrame:
    demand = supply.supply_vs_demand(
        _supply(spark, data_dir, dedupe), tb.ev_counts(spark, data_dir), tb.county_dim(spark, data_dir)
    )
    # Scoring reads the county table twice (bounds, then rows); checkpoint the
    # small table so the station scan behind it runs once.
    return supply.siting_scores(demand.checkpoint())


def county_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    return _supply(spark, data_dir)


def supply_vs_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return supply.supply_vs_demand(
        _supply(spark, data_dir), tb.ev_counts(spark, data_dir), tb.county_dim(spark, data_dir)
    )


def siting_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scores(spark, data_dir)


def deduped_siting_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scores(spark, data_dir, dedupe=True)


def top_siting_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    return supply.top_siting_counties(_scores(spark, data_dir))


def busy_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return supply.busy_candidates(_clean(spark, data_dir), *_geo(spark, data_dir))


def busy_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    return supply.busy_watchlist(_clean(spark, data_dir), *_geo(spark, data_dir))


def deduped_busy_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    return supply.busy_watchlist(st.dedupe_stations(_clean(spark, data_dir)), *_geo(spark, data_dir))


def busy_weight_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return supply.busy_weight_comparison(st.dedupe_stations(_clean(spark, data_dir)))


def county_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return supply.county_coverage_gaps(_scores(spark, data_dir, dedupe=True))


def fill_missing_county(spark: SparkSession, data_dir: str) -> DataFrame:
    return supply.fill_missing_county(_clean(spark, data_dir), *_geo(spark, data_dir))


def filled_county_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.county_summary(supply.fill_missing_county(_clean(spark, data_dir), *_geo(spark, data_dir)))


def unmatched_station_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    return supply.unmatched_station_zips(_clean(spark, data_dir), *_geo(spark, data_dir))


def zip_crosswalk_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return supply.zip_crosswalk_conflicts(*_geo(spark, data_dir))


def rejected_ev_count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return supply.rejected_ev_count_rows(tb.ev_counts(spark, data_dir), tb.county_dim(spark, data_dir))


# Fetch pages and refresh runs


def explode_station_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return pg.explode_station_pages(tb.station_pages(spark, data_dir))


def ingest_station_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.ingest_pages_job(spark, tb.station_pages(spark, data_dir), output_dir(spark, data_dir, "ingest_station_pages"))


def malformed_page_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    out = output_dir(spark, data_dir, "malformed_page_quarantine")
    return jobs.malformed_page_job(spark, tb.station_pages(spark, data_dir), out)


def fetch_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshots.fetch_run_audit(tb.station_pages(spark, data_dir))


def merge_station_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    out = output_dir(spark, data_dir, "merge_station_snapshots")
    return snapshots.merge_station_snapshots(spark, tb.station_pages(spark, data_dir), out)


def station_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshots.station_snapshot_changes(tb.station_pages(spark, data_dir))


def station_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.station_history_job(
        spark, tb.station_pages(spark, data_dir), output_dir(spark, data_dir, "station_history_job")
    )


def network_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    runs = history.run_numbers(tb.station_pages(spark, data_dir))
    return history.network_reliability(station_history_job(spark, data_dir), runs)


def coverage_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    coverage = history.coverage_history(
        station_history_job(spark, data_dir),
        history.run_numbers(tb.station_pages(spark, data_dir)),
        *_geo(spark, data_dir),
        tb.ev_counts(spark, data_dir),
    )
    out = output_dir(spark, data_dir, "coverage_history_job")
    write_output(coverage, out, "coverage_history")
    return read_output(spark, out, "coverage_history")


def busy_score_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.busy_score_backtest(tb.station_pages(spark, data_dir))


def public_supply_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return access.public_supply(
        station_history_job(spark, data_dir),
        tb.station_pages(spark, data_dir),
        *_geo(spark, data_dir),
        tb.ev_counts(spark, data_dir),
    )


def fast_charger_backup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    backups = sites.fast_charger_backup(station_history_job(spark, data_dir))
    out = output_dir(spark, data_dir, "fast_charger_backup_job")
    return jobs.ranked_output(spark, backups, out, "fast_charger_backup", sites.BACKUP_ORDER)


def json_round_trip_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    path = f"{output_dir(spark, data_dir, 'json_round_trip_pages')}/{new_version()}"
    pg.sink_station_pages(pg.explode_station_pages(tb.station_pages(spark, data_dir)), path)
    return pg.scan_station_pages(spark, path)


# Jobs


def station_kpis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.station_kpis_job(spark, tb.stations_raw(spark, data_dir), output_dir(spark, data_dir, "station_kpis_job"))


def county_insights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.county_insights_job(spark, _clean(spark, data_dir), output_dir(spark, data_dir, "county_insights_job"))


def opportunity_insights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    # Five lists read the cleaned stations; clean them once.
    stations = _clean(spark, data_dir).checkpoint()
    return jobs.opportunity_insights_job(spark, stations, output_dir(spark, data_dir, "opportunity_insights_job"))


def county_siting_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.county_siting_job(
        spark,
        _clean(spark, data_dir),
        *_geo(spark, data_dir),
        tb.ev_counts(spark, data_dir),
        output_dir(spark, data_dir, "county_siting_job"),
    )


def station_busy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    stations = _clean(spark, data_dir).checkpoint()
    return jobs.station_busy_job(spark, stations, *_geo(spark, data_dir), output_dir(spark, data_dir, "station_busy_job"))


def refresh_all_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.refresh_all_outputs(
        spark,
        tb.station_pages(spark, data_dir),
        *_geo(spark, data_dir),
        tb.ev_counts(spark, data_dir),
        output_dir(spark, data_dir, "refresh_all_outputs"),
    )


def publish_outputs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    # Six tables are built from the cleaned stations; clean them once.
    stations = _clean(spark, data_dir).checkpoint()
    out = output_dir(spark, data_dir, "publish_outputs_job")
    return jobs.publish_outputs_job(spark, stations, *_geo(spark, data_dir), tb.ev_counts(spark, data_dir), out)


def upgrade_site_plan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    stations = st.dedupe_stations(_clean(spark, data_dir)).select(*sites.SITE_COLUMNS).checkpoint()
    geo = _geo(spark, data_dir)
    demand = supply.supply_vs_demand(supply.county_supply(stations, *geo), tb.ev_counts(spark, data_dir), geo[1])
    plan = sites.upgrade_site_plan(stations, supply.siting_scores(demand.checkpoint()), *geo)
    out = output_dir(spark, data_dir, "upgrade_site_plan_job")
    return jobs.ranked_output(spark, plan, out, "upgrade_site_plan", sites.SITE_PLAN_ORDER)


def raw_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.raw_snapshot_job(spark, tb.station_pages(spark, data_dir), output_dir(spark, data_dir, "raw_snapshot_job"))


# Streams over the page table


def _page_source(data_dir: str) -> str:
    """A pattern for the page table, whether it is one file or a folder of part files."""
    return f"{data_dir}/station_pages.parque[t]"


def _stream_dirs(spark: SparkSession, data_dir: str, query: str) -> tuple[str, str]:
    # A stream follows files by name, so a page table kept as one file counts as a new source once rewritten.
    run = lasting_dir(spark, tb.table_path(data_dir, "station_pages"), query, by_file=True)
    return f"{run}/out", f"{run}/checkpoint"


def stream_station_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    from siting.streaming import pages as streams

    return streams.stream_station_pages(spark, _page_source(data_dir), *_stream_dirs(spark, data_dir, "stream_station_pages"))


def stream_region_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    from siting.streaming import pages as streams

    return streams.stream_region_summary(spark, _page_source(data_dir), *_stream_dirs(spark, data_dir, "stream_region_summary"))


def greedy_dcfc_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    return supply.greedy_dcfc_allocation(_scores(spark, data_dir))
