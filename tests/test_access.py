"""Connector gaps, repaired locations, public supply and the back-test of busy scores against plain Python."""

from __future__ import annotations

import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from siting import catalog
from siting.functions import null_if_token, to_number
from siting.plans import access, history as hs, stations as st, supply
from siting.sources import tables
from siting.sources.outputs import read_output
from siting.sources.schemas import RAW_STATION_COLUMNS, STATION_PAGES
from tests.conftest import rows_as_bag
from tests.test_history import RUNS, _made_up_pages
from tests.test_pages import _py_records


def test_connector_gaps(spark):
    # Made-up stations: case, order, blanks and repeats in the list must not matter.
    rows = [("A", "J1772,CHADEMO"), ("A", " chademo , j1772,J1772,,"), ("A", ""), ("B", "TESLA"), (None, "tesla"), (None, "")]
    got = access.connector_gaps(spark.createDataFrame(rows, "region string, ev_connector_types string")).collect()
    expected = [
        ("A", "j1772", 2, 3, 2 / 3), ("A", "chademo", 2, 3, 2 / 3), ("A", "tesla", 0, 3, 0.0),
        ("B", "j1772", 0, 1, 0.0), ("B", "chademo", 0, 1, 0.0), ("B", "tesla", 1, 1, 1.0),
        (None, "j1772", 0, 2, 0.0), (None, "chademo", 0, 2, 0.0), (None, "tesla", 1, 2, 0.5),
    ]
    assert rows_as_bag(got) == rows_as_bag(expected)


def test_connector_gaps_of_given_stations(spark, odd_dir):
    found, sizes, types = Counter(), Counter(), set()
    for r in st.dedupe_stations(catalog.clean_stations(spark, odd_dir)).collect():
        named = {c.strip().lower() for c in r.ev_connector_types.split(",")} - {""}
        sizes[r.region] += 1
        types |= named
        found.update((r.region, c) for c in named)
    expected = [(r, c, found[r, c], n, found[r, c] / n) for r, n in sizes.items() for c in types]
    assert rows_as_bag(catalog.connector_gaps(spark, odd_dir).collect()) == rows_as_bag(expected)


def _raw(spark, rows):
    """Raw rows with an id, coordinates and a ZIP; the other columns are null."""
    given = spark.createDataFrame(rows, "id string, latitude string, longitude string, zip string")
    return given.select(*[c if c in given.columns else F.lit(None).cast("string").alias(c) for c in RAW_STATION_COLUMNS])


def test_repaired_locations(spark):
    # Made-up rows: one for each way to lose a station on the map.
    rows = [
        ("a", "34.50", "-118.0", "90001"), ("b", "35", "-119", "90001"), ("sign", "34", "118.5", "90001"),
        ("swapped", "-118.25", "34.25", None), ("zip", "NA", "-118", "90001"), ("far", "0", "0", "90001"),
        ("space", "", "", " 90001"), ("no zip", None, None, None), ("token", None, None, "NA"), ("also token", "33", "-117", "NA"),
    ]
    got = {r.id: (r.latitude, r.longitude, r.location_source) for r in st.repair_locations(_raw(spark, rows)).collect()}
    none = (None, None, "none")
    assert got == {
        "a": ("34.50", "-118.0", "given"), "b": ("35", "-119", "given"), "sign": ("34.0", "-118.5", "sign"),
        "swapped": ("34.25", "-118.25", "swapped"), "zip": ("34.75", "-118.5", "zip"), "far": ("34.75", "-118.5", "zip"),
        "space": none, "no zip": none, "token": none, "also token": ("33", "-117", "given"),
    }


def test_repaired_table_is_written_whole(spark, odd_dir):
    raw = tables.stations_raw(spark, odd_dir)
    got = catalog.repair_locations_job(spark, odd_dir).collect()
    out = read_output(spark, catalog.output_dir(spark, odd_dir, "repair_locations_job"), "repaired_stations")
    others = [c for c in RAW_STATION_COLUMNS if c not in ("latitude", "longitude")]
    assert rows_as_bag(out.select(others).collect()) == rows_as_bag(raw.select(others).collect())

    inside = lambda a, b: a is not None and b is not None and 32 <= a <= 42 and -125 <= b <= -114
    rows = raw.select("id", null_if_token("zip"), to_number("latitude"), to_number("longitude")).collect()
    places = defaultdict(list)
    for _, code, *place in rows:
        if inside(*place):
            places[code].append(place)
    middles = {code: tuple(map(statistics.median, zip(*p))) for code, p in places.items() if code}
    expected = []
    for i, code, a, b in rows:
        tried = {"given": (a, b), "sign": (a, b and -b), "swapped": (b, a), "zip": middles.get(code, (None, None))}
        source = next((s for s, place in tried.items() if inside(*place)), "none")
        expected.append((i, *tried.get(source, (None, None)), source))
    assert rows_as_bag(got) == rows_as_bag(expected)
    # Cleaning keeps all repaired rows, and repeating the table moves none.
    assert st.clean_stations(out).count() == sum(r.location_source != "none" for r in got)
    twice = st.repair_locations(raw.unionByName(raw)).select("id", "latitude", "longitude", "location_source")
    assert rows_as_bag(twice.collect()) == rows_as_bag(2 * out.select(twice.columns).collect())


def _public_by_record(pages) -> set:
    latest = {}
    for page, station in _py_records(pages):
        key = (page.run_started_at, page.fetched_at, page.page_id)
        if station["id"] is not None and (station["id"] not in latest or key > latest[station["id"]][0]):
            latest[station["id"]] = key, station["access_code"] == "public"
    return {i for i, (_, public) in latest.items() if public}


def test_public_supply_equals_two_separate_scorings(spark, mid_dir):
    pages = tables.station_pages(spark, mid_dir)
    geo, ev = (tables.zip_crosswalk(spark, mid_dir), tables.county_dim(spark, mid_dir)), tables.ev_counts(spark, mid_dir)
    now = catalog.station_history_job(spark, mid_dir).where("valid_to IS NULL")
    raw = st.filter_open_stations(now.select("id", *[F.col(c).cast("string").alias(c) for c in hs.HISTORY_FIELDS])).checkpoint()
    public = _public_by_record(pages)
    assert 0 < len(public) < raw.count() * 2
    scored = []
    for rows in (raw, raw.where(F.col("id").isin(list(public)))):
        scores = supply.siting_scores(supply.supply_vs_demand(supply.county_supply(st.clean_stations(rows), *geo), ev, geo[1]))
        scored.append(sorted(scores.select("county", "ev_count", "ports_total", "ports_per_1000_evs", "siting_score").collect()))
    expected = [(a[0], a[1], a[2], b[2], a[3], b[3], a[4], b[4]) for a, b in zip(*scored, strict=True)]
    assert rows_as_bag(catalog.public_supply_job(spark, mid_dir).collect()) == rows_as_bag(expected)


def _backtest(pages, watched: int) -> list[tuple]:
    latest = defaultdict(dict)
    for page, s in _py_records(pages):
        key = (page.fetched_at, page.page_id)
        of_run = latest[page.run_started_at]
        if s["id"] is not None and (s["id"] not in of_run or key > of_run[s["id"]][0]):
            of_run[s["id"]] = key, s
    runs, out = sorted({r[0] for r in pages.select("run_started_at").collect()}), []
    for run, after in zip(runs, runs[1:]):
        rows = []
        for i, (_, s) in latest[run].items():
            then = latest[after].get(i, (None, {}))[1].get("status_code")
            if (s["fuel_type_code"], s["state"], s["status_code"]) == ("ELEC", "CA", "E") and then in ("E", "T"):
                fast, slow = s["ev_dc_fast_num"] or 0, s["ev_level2_evse_num"] or 0
                rows.append((-(1.5 * fast + 0.25 * slow), -fast, -fast - slow, i, then == "T"))
        rows.sort()
        failed, fine = ([-r[0] for r in rows if r[4] == t] for t in (True, False))
        won = sum((a > b) + (a == b) / 2 for a in failed for b in fine)
        share = won / (len(failed) * len(fine)) if failed and fine else None
        out.append((run, len(rows), len(failed), sum(r[4] for r in rows[:watched]), share))
    return out


@pytest.mark.parametrize("seed", range(2))
def test_backtest_equals_all_pairs(spark, seed):
    pages = _made_up_pages(spark, seed)
    assert rows_as_bag(hs.busy_score_backtest(pages, 2).collect()) == rows_as_bag(_backtest(pages, 2))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_backtest_of_given_pages(spark, data_root, folder):
    pages = tables.station_pages(spark, f"{data_root}/{folder}")
    got = catalog.busy_score_backtest_job(spark, f"{data_root}/{folder}").collect()
    assert rows_as_bag(got) == rows_as_bag(_backtest(pages, 25))


def test_backtest_without_a_later_run(spark):
    pages = spark.createDataFrame([(1, RUNS[0], 0, RUNS[0], 200, '{"fuel_stations": []}')], STATION_PAGES)
    assert hs.busy_score_backtest(pages).count() == 0
