"""Batch jobs that write named outputs and return what they produced.

Every job takes its inputs as DataFrames and an output folder. Outputs are
committed as new versions (see ``siting.sources.outputs``), so a rerun or a
restart after a stop ends with the same current outputs. Intermediate
results used by several outputs are checkpointed to the cluster's
checkpoint folder once, instead of being recomputed per output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from siting.functions import to_number
from siting.operators.columns import require_columns
from siting.operators.ordering import sort_columns, sort_rows
from siting.plans import kpis, shortlists, stations as st, supply
from siting.sources.outputs import CSV_OPTIONS, publish, read_output, write_output
from siting.sources.pages import (
    ingest_station_pages,
    ingest_parsed_pages,
    malformed_page_quarantine,
    parse_pages,
    quarantine_parsed_pages,
)
from siting.sources.raw import read_raw_snapshots, save_raw_snapshots
from siting.sources.schemas import RAW_STATION_COLUMNS, STATION_FIELDS

COUNTY_LISTS = {
    "top10_ports_total": (shortlists.top_counties_by_ports, [("ports_total", "desc", "last"), ("county", "asc", "last")]),
    "bottom10_ports_total": (
        shortlists.bottom_counties_by_ports,
        [("ports_total", "asc", "last"), ("county", "asc", "last")],
    ),
    "top10_dcfc_share": (shortlists.top_counties_by_share, [("dcfc_share", "desc", "last"), ("county", "asc", "last")]),
    "bottom10_dcfc_share": (
        shortlists.bottom_counties_by_share,
        [("dcfc_share", "asc", "last"), ("county", "asc", "last")],
    ),
}

OPPORTUNITY_LISTS = [
    "opportunity_regions_zero_dcfc_sorted_by_level2",
    "opportunity_stations_level2_no_dcfc_8plus",
    "opportunity_regions_low_dcfc_share_high_ports",
    "likely_busy_top_stations_by_dcfc_ports",
    "likely_busy_top_stations_by_total_ports",
]

def _counts(spark: SparkSession, pairs: list[tuple[str, int]], name_col: str) -> DataFrame:
    schema = T.StructType([T.StructField(name_col, T.StringType()), T.StructField("row_count", T.LongType())])
    return spark.createDataFrame(pairs, schema)


def _write_and_count(spark: SparkSession, df: DataFrame, out_dir: str, name: str, fmt: str) -> int:
    write_output(df, out_dir, name, fmt)
    return read_output(spark, out_dir, name, fmt).count()


def station_kpis_job(spark: SparkSession, raw: DataFrame, out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Clean raw stations and write stations_ca, ports_ca and the county and region summaries.

    The cleaned stations are written first and the other three outputs are
    built from that written table, so cleaning runs once.
    """
    text = raw.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in raw.columns])
    write_output(st.clean_stations(text), out_dir, "stations_ca", fmt)
    stations = read_output(spark, out_dir, "stations_ca", fmt, schema=_clean_schema() if fmt == "csv" else None)
    write_output(st.ports_table(stations), out_dir, "ports_ca", fmt)
    write_output(kpis.county_summary(stations), out_dir, "ev_summary_by_county", fmt)
    write_output(kpis.region_summary(stations), out_dir, "ev_summary_by_region", fmt)
    return stations


def _clean_schema():
    from siting.sources.schemas import CLEAN_STATIONS

    return CLEAN_STATIONS


def _positioned(df: DataFrame, keys) -> DataFrame:
    # Applied to at most n rows (a top-k result), so one ordered partition is fine.
    return df.withColumn("position", F.row_number().over(Window.orderBy(*sort_columns(keys))))


def county_insights_job(spark: SparkSession, stations: DataFrame, out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Write the four county shortlists and return them tagged with list name and position."""
    summary = kpis.county_summary(stations).checkpoint()
    parts = []
    for name, (make, keys) in COUNTY_LISTS.items():
        ranked = make(summary, 10)
        write_output(ranked, out_dir, name, fmt)
        listed = _positioned(read_output(spark, out_dir, name, fmt) if fmt == "parquet" else ranked, keys)
        parts.append(
            listed.select(
                F.lit(name).alias("list_name"),
                F.col("position").cast("int").alias("position"),
                "county", "level2_ports", "dcfc_ports", "ports_total", "dcfc_share",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def opportunity_insights_job(
    spark: SparkSession, stations: DataFrame, out_dir: str, fmt: str = "parquet"
) -> DataFrame:
    """Write the five triage lists and return each list's row count."""
    regions = kpis.region_summary(stations).checkpoint()
    lists: dict[str, Callable[[], DataFrame]] = {
        OPPORTUNITY_LISTS[0]: lambda: shortlists.regions_without_dcfc(regions),
        OPPORTUNITY_LISTS[1]: lambda: shortlists.upgrade_candidates(stations),
        OPPORTUNITY_LISTS[2]: lambda: shortlists.lagging_regions(regions),
        OPPORTUNITY_LISTS[3]: lambda: shortlists.top_stations_by_dcfc(stations),
        OPPORTUNITY_LISTS[4]: lambda: shortlists.top_stations_by_ports(stations),
    }
    counts = [(name, _write_and_count(spark, make(), out_dir, name, fmt)) for name, make in lists.items()]
    return _counts(spark, counts, "list_name")


def county_siting_job(
    spark: SparkSession,
    stations: DataFrame,
    crosswalk: DataFrame,
    county_dim: DataFrame,
    ev_counts: DataFrame,
    out_dir: str,
    fmt: str = "parquet",
) -> DataFrame:
    """Validate EV-count headers, score counties, and write all scores and the top ten."""
    supply.validated_ev_counts(ev_counts)
    demand = supply.supply_vs_demand(supply.county_supply(stations, crosswalk, county_dim), ev_counts, county_dim)
    scores = supply.siting_scores(demand.checkpoint()).checkpoint()
    write_output(scores, out_dir, "ev_county_supply_vs_demand", fmt)
    write_output(supply.top_siting_counties(scores), out_dir, "siting_score_top10_counties", fmt)
    return read_output(spark, out_dir, "ev_county_supply_vs_demand", fmt) if fmt == "parquet" else scores


def station_busy_job(
    spark: SparkSession,
    stations: DataFrame,
    crosswalk: DataFrame,
    county_dim: DataFrame,
    out_dir: str,
    fmt: str = "parquet",
) -> DataFrame:
    """Validate station columns, write the ranked busy list and the top 25, return the ranked list."""
    require_columns(stations, supply.BUSY_REQUIRED, "cleaned stations")
    ranked = supply.busy_candidates(stations, crosswalk, county_dim)
    write_output(ranked, out_dir, "station_busy_candidates", fmt)
    write_output(supply.busy_watchlist(stations, crosswalk, county_dim), out_dir, "station_busy_top25", fmt)
    if fmt != "parquet":
        return ranked
    keys = supply.BUSY_ORDER + [("county", "asc", "last")]
    keys += [(c, "asc", "first") for c in supply.BUSY_COLUMNS if c not in {k for k, _, _ in keys}]
    return read_output(spark, out_dir, "station_busy_candidates").orderBy(*sort_columns(keys))


def sql_kpi_report(spark: SparkSession, stations: DataFrame, out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Run both SQL statements over ``stations_ca``; write the top-share list, return county totals."""
    kpis.register_stations(stations)
    write_output(spark.sql(kpis.SQL_TOP_SHARE.format(n=10)), out_dir, "sql_top_share", fmt)
    return spark.sql(kpis.SQL_COUNTY_KPIS)


def quarantine_unmappable_job(spark: SparkSession, raw: DataFrame, out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Write the raw rows cleaning drops for missing coordinates and return them."""
    write_output(st.quarantine_unmappable_stations(raw), out_dir, "unmappable_stations", fmt)
    return read_output(spark, out_dir, "unmappable_stations", fmt)


def repair_locations_job(spark: SparkSession, raw: DataFrame, out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Write the raw station table with repaired coordinates; return each row's id, coordinates and their source."""
    write_output(st.repair_locations(raw), out_dir, "repaired_stations", fmt)
    repaired = read_output(spark, out_dir, "repaired_stations", fmt)
    return repaired.select("id", *[to_number(c).alias(c) for c in ("latitude", "longitude")], "location_source")


def malformed_page_job(spark: SparkSession, pages: DataFrame, out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Write the pages that give no station records, with their reason and body."""
    write_output(malformed_page_quarantine(pages), out_dir, "quarantined_pages", fmt)
    return read_output(spark, out_dir, "quarantined_pages", fmt)


def ingest_pages_job(spark: SparkSession, pages: DataFrame, out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Quarantine pages without records and write the flat station table; return the flat table.

    Bodies are parsed once: the parsed pages are kept on executor disk while
    both outputs are written (a lost executor's share is parsed again from
    the pages), instead of parsing every body once per output.
    """
    full = parse_pages(pages)
    # Only quarantined pages keep their body text; good pages keep the parsed stations.
    parsed = full.select(
        *[c for c in full.columns if c != "body"],
        F.when(F.col("__reason").isNotNull(), F.col("body")).alias("body"),
    ).persist(StorageLevel.DISK_ONLY)
    try:
        write_output(quarantine_parsed_pages(parsed), out_dir, "quarantined_pages", fmt)
        write_output(ingest_parsed_pages(parsed), out_dir, "flat_stations", fmt)
    finally:
        parsed.unpersist()
    return read_output(spark, out_dir, "flat_stations", fmt)


def flat_as_raw(flat: DataFrame, fuel: str = "ELEC") -> DataFrame:
    """The flat station table as a raw station file: every field as decimal text."""
    return flat.select(
        *[F.col(c).cast("string").alias(c) for c in STATION_FIELDS], F.lit(fuel).alias("fuel_type_code")
    ).select(*RAW_STATION_COLUMNS)


def refresh_all_outputs(
    spark: SparkSession,
    pages: DataFrame,
    crosswalk: DataFrame,
    county_dim: DataFrame,
    ev_counts: DataFrame,
    out_dir: str,
    fmt: str = "parquet",
) -> DataFrame:
    """Ingest the latest run's pages and rebuild every output from them; return row counts."""
    latest = pages.agg(F.max("run_started_at")).collect()[0][0]
    run_pages = pages.where(F.col("run_started_at") == F.lit(latest))
    write_output(ingest_station_pages(run_pages), out_dir, "flat_stations", fmt)
    flat = read_output(spark, out_dir, "flat_stations", fmt)
    stations = station_kpis_job(spark, flat_as_raw(flat), out_dir, fmt)
    county_insights_job(spark, stations, out_dir, fmt)
    opportunity_insights_job(spark, stations, out_dir, fmt)
    county_siting_job(spark, stations, crosswalk, county_dim, ev_counts, out_dir, fmt)
    station_busy_job(spark, stations, crosswalk, county_dim, out_dir, fmt)
    names = (
        ["flat_stations", "stations_ca", "ports_ca", "ev_summary_by_county", "ev_summary_by_region"]
        + list(COUNTY_LISTS)
        + OPPORTUNITY_LISTS
        + ["ev_county_supply_vs_demand", "siting_score_top10_counties", "station_busy_candidates", "station_busy_top25"]
    )
    counts = [(n, read_output(spark, out_dir, n, fmt).count()) for n in names]
    return _counts(spark, counts, "output_name")


def ranked_output(spark: SparkSession, ranked: DataFrame, out_dir: str, name: str, order) -> DataFrame:
    """Write a sorted table and return it as written, in the same order."""
    write_output(ranked, out_dir, name)
    return sort_rows(read_output(spark, out_dir, name), order)


def _port_totals(spark: SparkSession, out_dir: str, name: str) -> tuple[str, int, int, int]:
    """Rows, Level 2 ports and DCFC ports of a published table, read by its name alone."""
    table = spark.read.options(**CSV_OPTIONS).csv(f"{out_dir}/{name}")
    if "level" in table.columns:  # a row per port
        level2, dcfc = ((F.col("level") == kind).cast("long") for kind in ("Level2", "DCFC"))
    else:
        columns = ("level2_ports", "dcfc_ports") if "dcfc_ports" in table.columns else ("ev_level2_evse_num", "ev_dc_fast_num")
        level2, dcfc = (F.col(c).cast("long") for c in columns)
    rows, l2, dc = table.agg(F.count(F.lit(1)), *[F.coalesce(F.sum(c), F.lit(0)) for c in (level2, dcfc)]).first()
    return name, rows, l2, dc


def publish_outputs_job(
    spark: SparkSession,
    stations: DataFrame,
    crosswalk: DataFrame,
    county_dim: DataFrame,
    ev_counts: DataFrame,
    out_dir: str,
) -> DataFrame:
    """Publish the six dashboard tables as headed CSV at ``<out_dir>/<name>`` and compare their port totals.

    Each table replaces the earlier one of its name whole, and only once it is
    complete. Returns one row per table, taken from the table as reopened:
    output_name, row_count, level2_ports, dcfc_ports, and ports_difference, by
    how many ports it departs from stations_ca. The summaries must show 0;
    elsewhere the difference counts ports lost for want of a county or counted
    under several.
    """
    demand = supply.supply_vs_demand(supply.county_supply(stations, crosswalk, county_dim), ev_counts, county_dim)
    tables = {
        "stations_ca": stations,
        "ports_ca": st.ports_table(stations),
        "ev_summary_by_county": kpis.county_summary(stations),
        "ev_summary_by_region": kpis.region_summary(stations),
        "ev_county_supply_vs_demand": supply.siting_scores(demand.checkpoint()),
        "station_busy_candidates": supply.busy_candidates(stations, crosswalk, county_dim),
    }
    for name, table in tables.items():
        publish(table, out_dir, name)
    totals = [_port_totals(spark, out_dir, name) for name in tables]
    baseline = sum(totals[0][2:])
    schema = "output_name string, row_count bigint, level2_ports bigint, dcfc_ports bigint, ports_difference bigint"
    return spark.createDataFrame([(*row, row[2] + row[3] - baseline) for row in totals], schema)


def raw_snapshot_job(spark: SparkSession, pages: DataFrame, out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Save each run's records as received, rebuild the flat station table from what was saved, write and return it."""
    save_raw_snapshots(spark, pages, out_dir)
    write_output(read_raw_snapshots(spark, out_dir), out_dir, "flat_stations", fmt)
    return read_output(spark, out_dir, "flat_stations", fmt)
