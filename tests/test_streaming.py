"""Streams over pages landing in several files: same rows as batch, and a restart resumes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from siting import catalog
from siting.plans import snapshots
from siting.plans.stations import clean_stations
from siting.sources import tables
from siting.sources.outputs import committed_versions
from siting.sources.pages import ingest_station_pages, malformed_page_quarantine
from siting.sources.schemas import STATION_PAGES
from siting.streaming import pages as streams
from tests.conftest import rows_as_bag


def _land(pages, folder: str, parts: int, which) -> None:
    """Write the selected pages into ``folder`` as several files, in no particular order."""
    chosen = pages.where(which)
    chosen.repartition(parts, F.xxhash64("page_id")).write.mode("errorifexists").parquet(folder)


def test_stream_ingest_equals_batch_and_survives_restart(spark, mid_dir, tmp_path):
    pages = tables.station_pages(spark, mid_dir)
    landing = tmp_path / "landing"
    first_half = F.xxhash64("page_id") % 2 == 0
    _land(pages, f"{landing}/a", 3, first_half)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    # First run sees only the first files; the second run, after more land, resumes.
    streams.stream_station_pages(spark, f"{landing}/*", out, ck, files_per_batch=1, file_pattern="*.parquet")
    _land(pages, f"{landing}/b", 4, ~first_half)
    got = streams.stream_station_pages(spark, f"{landing}/*", out, ck, files_per_batch=2, file_pattern="*.parquet")
    expected = ingest_station_pages(pages)
    assert rows_as_bag(got.collect()) == rows_as_bag(expected.collect())
    quarantined = streams.streamed_quarantine(spark, out)
    assert rows_as_bag(quarantined.collect()) == rows_as_bag(malformed_page_quarantine(pages).collect())


def test_region_state_runs_on_spark_operators_alone(spark, small_dir):
    plan = streams.latest_contributions(tables.station_pages(spark, small_dir))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Pandas" not in plan and "Arrow" not in plan


def test_a_batch_that_runs_again_changes_nothing(spark, small_dir, tmp_path):
    pages, out = tables.station_pages(spark, small_dir), str(tmp_path)
    early = F.col("run_started_at") < F.lit("2026-06-01").cast("timestamp")
    rules = ("ELEC", "CA", "E")
    streams.update_region_summary(spark, pages.where(~early), out, 0, *rules)
    for _ in range(2):
        streams.update_region_summary(spark, pages.where(early), out, 1, *rules)
    got = streams.region_summary_from_totals(spark, out)
    streams.update_region_summary(spark, pages, f"{out}/once", 0, *rules)
    once = streams.region_summary_from_totals(spark, f"{out}/once")
    assert rows_as_bag(got.collect()) == rows_as_bag(once.collect()) != []


def test_later_calls_take_up_earlier_progress(spark, small_dir):
    # Each call stands for a new session: nothing but the data folder is handed over.
    for query, table in (("stream_region_summary", streams.STATIONS), ("merge_station_snapshots", snapshots.CURRENT_TABLE)):
        first = getattr(catalog, query)(spark, small_dir).collect()
        stream = catalog._stream_dirs(spark, small_dir, query)[0]
        out = stream if query.startswith("stream") else catalog.output_dir(spark, small_dir, query)
        written = committed_versions(spark, out, table)
        assert written and rows_as_bag(getattr(catalog, query)(spark, small_dir).collect()) == rows_as_bag(first)
        assert committed_versions(spark, out, table) == written


def test_merge_starts_anew_when_pages_change(spark, tmp_path):
    run = dt.datetime(2026, 1, 5)
    page = lambda k, zip_code: (k, run, 0, run, 200, f'{{"fuel_stations": [{{"id": {k}, "zip": "{zip_code}"}}]}}')
    steps = [[page(1, "a")], [page(1, "a"), page(2, "b")], [page(1, "c"), page(2, "b")], [page(2, "b")]]
    for rows in steps:
        got = snapshots.merge_station_snapshots(spark, spark.createDataFrame(rows, STATION_PAGES), str(tmp_path))
        assert sorted(r.zip for r in got.collect()) == sorted(r[5].split('"')[-2] for r in rows)
