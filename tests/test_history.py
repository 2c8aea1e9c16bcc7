"""Station history against a plain replay of all runs, extended run by run and rebuilt, and the reports built on it."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from siting import catalog
from siting.plans import history as hs
from siting.plans import supply
from siting.plans.snapshots import fetch_run_audit
from siting.plans.stations import clean_stations
from siting.sources import tables
from siting.sources.outputs import committed_versions
from siting.sources.schemas import STATION_PAGES
from tests.conftest import rows_as_bag
from tests.test_pages import _py_records

RUNS = [dt.datetime(2026, month, 5, 6) for month in (1, 4, 7, 10, 12)]


def _replay(pages) -> list[tuple]:
    """The history by its definition: every station followed through every run, one at a time."""
    complete = {r.run_started_at: r.complete for r in fetch_run_audit(pages).collect()}
    latest: dict = {}
    for page, station in _py_records(pages):
        key = (page.fetched_at, page.page_id)
        of_run = latest.setdefault(page.run_started_at, {})
        if station["id"] is not None and (station["id"] not in of_run or key > of_run[station["id"]][0]):
            of_run[station["id"]] = key, tuple(station[c] for c in hs.HISTORY_FIELDS)
    out = []
    for i in {i for of_run in latest.values() for i in of_run}:
        version = None
        for run in sorted(complete):
            found = latest.get(run, {}).get(i)
            if version and (found is None and complete[run] or found and found[1] != version[1]):
                out.append((i, version[0], run, *version[1]))
                version = None
            if found and version is None:
                version = run, found[1]
        if version:
            out.append((i, version[0], None, *version[1]))
    return out


def _made_up_pages(spark, seed: int = 3):
    """Random small runs: stations come, change, leave and return, and some runs lose a page or report no total."""
    rng, rows, state = random.Random(seed), [], {}
    for k, run in enumerate(RUNS):
        for i in range(12):
            if rng.random() < 0.5:
                state[i] = {"id": i, "fuel_type_code": "ELEC", "state": "CA", "status_code": rng.choice("ETP"), "zip": "90001",
                            "ev_network": rng.choice(["A", "B", None]), "ev_dc_fast_num": rng.choice([None, 1, 2]),
                            "latitude": 35.0, "longitude": -118.5}
            elif rng.random() < 0.3:
                state.pop(i, None)
        stations = list(state.values())
        lost = rng.random() < 0.5
        for n, part in enumerate((stations[::2], stations[1::2])):
            if not (lost and n):
                total = {} if k == 2 else {"total_results": len(stations)}
                body = json.dumps({**total, "fuel_stations": part + part[:1]})
                rows.append((10 * k + n, run, 200 * n, run + dt.timedelta(minutes=n), 200, body))
        rows.append((10 * k + 5, run, 400, run, 503, None))
    return spark.createDataFrame(rows, STATION_PAGES)


@pytest.mark.parametrize("seed", range(3))
def test_extending_equals_replay_and_rebuild(spark, tmp_path, seed):
    pages = _made_up_pages(spark, seed).cache()
    late = F.col("page_id") == 10  # of the second run, known only at the end
    for last in (0, 2, 4):
        got = hs.station_history_job(spark, pages.where((F.col("run_started_at") <= RUNS[last]) & ~late), str(tmp_path))
    assert rows_as_bag(got.collect()) == rows_as_bag(_replay(pages.where(~late)))
    got = hs.station_history_job(spark, pages, str(tmp_path))
    assert rows_as_bag(got.collect()) == rows_as_bag(_replay(pages))
    assert rows_as_bag(got.collect()) == rows_as_bag(hs.extend_history(None, pages).collect())
    written = len(committed_versions(spark, str(tmp_path), hs.HISTORY))
    hs.station_history_job(spark, pages, str(tmp_path))
    assert len(committed_versions(spark, str(tmp_path), hs.HISTORY)) == written  # nothing new, nothing done


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_history_of_given_pages(spark, data_root, folder):
    pages = tables.station_pages(spark, f"{data_root}/{folder}")
    got = catalog.station_history_job(spark, f"{data_root}/{folder}")
    assert rows_as_bag(got.collect()) == rows_as_bag(_replay(pages))


def test_no_pages(spark, tmp_path):
    assert hs.station_history_job(spark, spark.createDataFrame([], STATION_PAGES), str(tmp_path)).count() == 0


def _valid(rows, run):
    return [r for r in rows if r.valid_from <= run and (r.valid_to is None or r.valid_to > run)]


def test_reliability_equals_a_count_over_all_runs(spark):
    pages = _made_up_pages(spark)
    history = hs.extend_history(None, pages).cache()
    rows, expected = history.collect(), {}
    for run in RUNS:
        for r in _valid(rows, run):
            if r.status_code in "ET":
                counts = expected.setdefault(r.ev_network, Counter())
                counts["all"] += 1
                counts["out"] += r.status_code == "T"
                if run == RUNS[-1] and r.status_code == "T":
                    counts["now"] += 1
                    counts["ports"] += r.ev_dc_fast_num or 0
    got = hs.network_reliability(history, hs.run_numbers(pages)).collect()
    wanted = [(n, c["all"], c["out"], c["out"] / c["all"], c["now"], c["ports"]) for n, c in expected.items()]
    assert rows_as_bag(got) == rows_as_bag(wanted)


def _scores_run_by_run(spark, history, runs, geo, ev) -> list[tuple]:
    rows, before = [], {}
    for run in runs:
        valid = history.where((F.col("valid_from") <= run) & (F.col("valid_to").isNull() | (F.col("valid_to") > run)))
        open_rows = valid.where("fuel_type_code = 'ELEC' AND state = 'CA' AND status_code = 'E'")
        raw = open_rows.select("id", *[F.col(c).cast("string").alias(c) for c in hs.HISTORY_FIELDS])
        demand = supply.supply_vs_demand(supply.county_supply(clean_stations(raw), *geo), ev, geo[1])
        now = {}
        for r in supply.siting_scores(demand).collect():
            now[r.county, r.ev_count] = r.ports_total, r.ports_per_1000_evs
            old = before.get((r.county, r.ev_count))
            rows.append((run, *r, *((None, None) if old is None else (r.ports_total - old[0], r.ports_per_1000_evs - old[1]))))
        before = now
    return rows


def test_coverage_equals_scores_computed_run_by_run(spark, odd_dir):
    pages = tables.station_pages(spark, odd_dir)
    history = catalog.station_history_job(spark, odd_dir)
    geo = tables.zip_crosswalk(spark, odd_dir), tables.county_dim(spark, odd_dir)
    runs = sorted(r[0] for r in pages.select("run_started_at").distinct().collect())
    got = catalog.coverage_history_job(spark, odd_dir)
    assert rows_as_bag(got.collect()) == rows_as_bag(_scores_run_by_run(spark, history, runs, geo, tables.ev_counts(spark, odd_dir)))


def test_a_run_without_stations_has_every_county(spark):
    # Made up: the second run reports no stations at all, completely.
    one = '{"total_results": 1, "fuel_stations": [{"id": 1, "fuel_type_code": "ELEC", "state": "CA", "status_code": "E",' \
          '"zip": "90001", "latitude": 35, "longitude": -118, "ev_level2_evse_num": 4}]}'  # fmt: skip
    bodies = [one, '{"total_results": 0, "fuel_stations": []}', one]
    pages = spark.createDataFrame([(k, RUNS[k], 0, RUNS[k], 200, b) for k, b in enumerate(bodies)], STATION_PAGES)
    geo = spark.createDataFrame([("90001", "06001")], "zip string, county_fips string"), spark.createDataFrame(
        [("06001", "Alba"), ("06003", "Brea")], "county_fips string, county string"
    )
    ev = spark.createDataFrame([("Alba", "1000"), ("Brea", "10"), ("Brea", "10")], "county string, ev_count string")
    got = hs.coverage_history(hs.extend_history(None, pages), hs.run_numbers(pages), *geo, ev).collect()
    alba = sorted((r.run_started_at, r.ports_total, r.ports_change, r.coverage_change) for r in got if r.county == "Alba")
    assert alba == [(RUNS[0], 4, None, None), (RUNS[1], 0, -4, -4.0), (RUNS[2], 4, 4, 4.0)]
    assert len(got) == 9 and all(r.ports_change in (None, 0) for r in got if r.county == "Brea")
