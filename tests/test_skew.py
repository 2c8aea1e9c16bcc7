"""Hot keys: one id, one ZIP and one city holding a large share of made-up rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from siting.plans import jobs, stations as st
from siting.sources.outputs import read_output
from siting.sources.schemas import RAW_STATION_COLUMNS


def _hot_raw(spark, n=30000):
    """Made-up raw rows: a third share id 1 (as repeated pages), half sit in ZIP 95364 / city San Arbelo."""
    ids = F.when(F.col("k") % 3 == 0, F.lit(1)).otherwise(F.col("k"))
    hot = F.col("k") % 2 == 0
    return spark.range(n).withColumnRenamed("id", "k").select(
        ids.cast("string").alias("id"),
        F.concat(F.lit("Site "), ids.cast("string")).alias("station_name"),
        F.lit("E").alias("status_code"),
        F.lit("AmpWay").alias("ev_network"),
        F.lit(None).cast("string").alias("ev_network_web"),
        F.when(hot, F.lit(" SAN arbelo")).otherwise(F.concat(F.lit("Town "), (F.col("k") % 50).cast("string"))).alias("city"),
        F.lit(None).cast("string").alias("county"),
        F.lit("CA").alias("state"),
        F.when(hot, F.lit("95364")).otherwise(F.lpad((F.col("k") % 40).cast("string"), 5, "9")).alias("zip"),
        F.lit("37.5").alias("latitude"),
        F.lit("-121.0").alias("longitude"),
        (F.col("k") % 3).cast("string").alias("ev_dc_fast_num"),
        (F.col("k") % 5).cast("string").alias("ev_level2_evse_num"),
        F.lit("J1772").alias("ev_connector_types"),
        F.lit(None).cast("string").alias("access_days_time"),
        F.lit(None).cast("string").alias("facility_type"),
        F.lit(None).cast("string").alias("station_phone"),
        F.lit("ELEC").alias("fuel_type_code"),
    ).select(*RAW_STATION_COLUMNS)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_hot_id_collapses_before_the_shuffle(spark):
    clean = st.clean_stations(_hot_raw(spark))
    deduped = st.dedupe_stations(clean)
    plan = _plan(deduped)
    # A partial aggregate sits below the exchange, so the hot id leaves each task as one row.
    assert "partial_min" in plan
    rows = {r.id: r for r in deduped.collect()}
    assert len(rows) == clean.select("id").distinct().count()
    assert rows[1].station_name == "Site 1"


def test_jobs_write_csv_exports(spark, tmp_path):
    raw = _hot_raw(spark, 3000)
    out = str(tmp_path / "csv")
    stations = jobs.station_kpis_job(spark, raw, out, fmt="csv")
    assert stations.count() == st.clean_stations(raw).count()
    summary = read_output(spark, out, "ev_summary_by_region", fmt="csv")
    assert summary.columns == ["region", "level2_ports", "dcfc_ports", "ports_total", "dcfc_share"]
    counts = jobs.opportunity_insights_job(spark, stations, out, fmt="csv")
    assert counts.count() == 5
