"""Fetch pages: parsing rules on made-up pages, and brute-force Python checks on the given pages."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from siting.plans import snapshots
from siting.sources import tables
from siting.sources.pages import (
    EXPLODED_COLUMNS,
    explode_station_pages,
    ingest_station_pages,
    malformed_page_quarantine,
    scan_station_pages,
    sink_station_pages,
)
from siting.sources.schemas import PAGE_STATION_TYPES, STATION_PAGES
from tests.conftest import rows_as_bag

RUN1 = dt.datetime(2026, 1, 5, 6, 0)
RUN2 = dt.datetime(2026, 4, 6, 6, 0)


def _station(i, **kw):
    base = {
        "id": i, "station_name": f"Site {i}", "fuel_type_code": "ELEC", "status_code": "E", "state": "CA",
        "city": "San Arbelo", "zip": "95364", "latitude": 37.5, "longitude": -121.25,
        "ev_dc_fast_num": None, "ev_level2_evse_num": 2, "ev_connector_types": ["J1772", "CHADEMO"],
    }
    base.update(kw)
    return base


def _made_up_pages(spark):
    # Every page below is invented for the test, including the broken ones.
    good = json.dumps(
        {
            "total_results": 5,
            "fuel_stations": [
                _station(1),
                _station(2, ev_connector_types="J1772", station_name='Café "Nord"\nLot', extra_key=1),
                _station(3, ev_connector_types=None, fuel_type_code="LPG"),
                _station(4, ev_connector_types=[], state=" CA"),
            ],
        },
        ensure_ascii=True,
    )
    partial = json.dumps({"fuel_stations": [{"id": 5, "status_code": "E"}]})
    rows = [
        (1, RUN1, 0, RUN1, 200, good),
        (2, RUN1, 200, RUN1, 200, partial),
        (3, RUN1, 400, RUN1, 429, '{"error":{"code":"OVER_RATE_LIMIT"}}'),
        (4, RUN1, 400, RUN1, 503, None),
        (5, RUN1, 600, RUN1, 200, '{"errors":["Service is under maintenance"]}'),
        (6, RUN1, 800, RUN1, 200, None),
        (7, RUN1, 800, RUN1, 200, good[: len(good) // 2]),
        (8, RUN1, 1000, RUN1, 200, '{"total_results":5,"fuel_stations":[]}'),
        (9, RUN1, 1200, RUN1, 200, "[1, 2]"),
    ]
    return spark.createDataFrame(rows, STATION_PAGES)


def test_explode_made_up_pages(spark):
    got = explode_station_pages(_made_up_pages(spark)).collect()
    by_id = {r.id: r for r in got}
    assert sorted(by_id) == [1, 2, 3, 4, 5]
    assert by_id[1].ev_connector_types == "J1772,CHADEMO"
    assert by_id[2].ev_connector_types == "J1772"
    assert by_id[2].station_name == 'Café "Nord"\nLot'
    assert by_id[3].ev_connector_types is None
    assert by_id[4].ev_connector_types == ""
    assert by_id[5].latitude is None and by_id[5].station_name is None
    assert by_id[1].latitude == 37.5 and by_id[1].ev_level2_evse_num == 2 and by_id[1].ev_dc_fast_num is None


def test_ingest_keeps_open_electric_stations_of_the_state(spark):
    got = ingest_station_pages(_made_up_pages(spark)).collect()
    assert sorted(r.id for r in got) == [1, 2]
    assert {r.run_started_at for r in got} == {RUN1}


def test_quarantine_reasons(spark):
    got = {r.page_id: r.reason for r in malformed_page_quarantine(_made_up_pages(spark)).collect()}
    assert got == {3: "http_error", 4: "http_error", 5: "no_stations", 6: "no_body", 7: "bad_json", 9: "bad_json"}


def test_only_whole_json_objects_are_accepted(spark):
    # Bodies made up for the test: each is an object spoilt in one way, or sound with odd elements.
    good = '{"total_results": 1, "fuel_stations": [{"id": 1, "zip": "90001"}]}'
    bodies = {
        1: good, 2: f" {good}\n", 3: good + "]<html>", 4: good + "}<html>", 5: good + good, 6: good + ', {"id": 2}',
        7: good.replace('"', "'"), 8: good.replace('"90001"', "NaN"), 9: '{"fuel_stations": [1, null, {"id": 3}, "{x"]}',
        10: '{"fuel_stations": [null]}', 11: '{"fuel_stations": null}', 12: "null", 13: "", 14: '"text"',
    }
    pages = spark.createDataFrame([(i, RUN1, 0, RUN1, 200, b) for i, b in bodies.items()], STATION_PAGES)
    reasons = {r.page_id: r.reason for r in malformed_page_quarantine(pages).collect()}
    assert reasons == {**dict.fromkeys([3, 4, 5, 6, 7, 8, 12, 13, 14], "bad_json"), 11: "no_stations"}
    rows = sorted((r.page_id, r.id) for r in explode_station_pages(pages).collect())
    assert rows == [(1, 1), (2, 1), (9, 3)]
    audit = snapshots.fetch_run_audit(pages).first()
    assert (audit.ok_pages, audit.records, audit.distinct_ids) == (4, 1 + 1 + 4 + 1, 2)


# Brute force: the same rules written with Python's json module over collected pages.

_TEXT = {n for n, t in PAGE_STATION_TYPES if t.typeName() == "string"}


def _py_value(name, v):
    if v is None:
        return None
    if name == "ev_connector_types":
        return ",".join(v) if isinstance(v, list) else v
    if name in _TEXT:
        return v if isinstance(v, str) else json.dumps(v)
    if name in ("latitude", "longitude"):
        return float(v)
    return int(v)


def _py_pages(pages):
    out = []
    for p in pages.collect():
        obj = None
        if p.http_status == 200 and p.body is not None:
            try:
                obj = json.loads(p.body)
            except ValueError:
                obj = None
        ok = isinstance(obj, dict) and isinstance(obj.get("fuel_stations"), list)
        out.append((p, obj if isinstance(obj, dict) else None, ok))
    return out


def _py_records(pages):
    rows = []
    for p, obj, ok in _py_pages(pages):
        if ok:
            for s in obj["fuel_stations"]:
                rows.append((p, {n: _py_value(n, s.get(n)) for n, _ in PAGE_STATION_TYPES}))
    return rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def real_pages(spark, data_root, request):
    return tables.station_pages(spark, f"{data_root}/{request.param}")


def test_explode_matches_python(spark, real_pages):
    expected = [tuple([p.page_id] + [s[n] for n in EXPLODED_COLUMNS[1:]]) for p, s in _py_records(real_pages)]
    assert rows_as_bag(explode_station_pages(real_pages).collect()) == rows_as_bag(expected)


def test_ingest_matches_python(spark, real_pages):
    from siting.sources.pages import INGESTED_COLUMNS

    expected = [
        tuple([p.page_id, p.run_started_at] + [s[n] for n in INGESTED_COLUMNS[2:]])
        for p, s in _py_records(real_pages)
        if s["fuel_type_code"] == "ELEC" and s["state"] == "CA" and s["status_code"] == "E"
    ]
    assert rows_as_bag(ingest_station_pages(real_pages).collect()) == rows_as_bag(expected)


def test_fetch_run_audit_matches_python(spark, real_pages):
    runs = {}
    for p, obj, ok in _py_pages(real_pages):
        r = runs.setdefault(p.run_started_at, {"pages": 0, "ok": 0, "records": 0, "ids": set(), "totals": [], "bodies": set()})
        r["pages"] += 1
        if ok:
            r["ok"] += 1
            r["records"] += len(obj["fuel_stations"])
            r["ids"].update(s.get("id") for s in obj["fuel_stations"] if s.get("id") is not None)
            if obj.get("total_results") is not None:
                r["totals"].append(int(obj["total_results"]))
            r["bodies"].add(p.body)
    expected = []
    for run, r in runs.items():
        total = max(r["totals"]) if r["totals"] else None
        complete = None if total is None else len(r["ids"]) >= total
        expected.append((run, r["pages"], r["ok"], r["records"], len(r["ids"]), total, r["ok"] - len(r["bodies"]), complete))
    assert rows_as_bag(snapshots.fetch_run_audit(real_pages).collect()) == rows_as_bag(expected)


def _py_latest(pages):
    """Per id the record from the latest run, then latest fetch."""
    best = {}
    for p, s in _py_records(pages):
        if s["id"] is None:
            continue
        key = (p.run_started_at, p.fetched_at)
        if s["id"] not in best or key > best[s["id"]][0]:
            best[s["id"]] = (key, s)
    return best


def test_odd_bodies(spark):
    # Made-up bodies, each with one oddity.
    bodies = [
        json.dumps({"fuel_stations": [_station(1, ev_dc_fast_num=4.0, ev_level2_evse_num=2.5)]}),
        '{"fuel_stations":[{"id":2}]}<html>error</html>',
        '{"error":1} trailing',
        '{"fuel_stations":[1, null, {"id":5, "fuel_type_code":"ELEC", "state":"CA", "status_code":"E"}]}',
        '{"fuel_stations":"none"}',
        '{"fuel_stations":[]},{"fuel_stations":[]}',
    ]
    pages = spark.createDataFrame([(k, RUN1, 0, RUN1, 200, b) for k, b in enumerate(bodies)], STATION_PAGES)
    found = {r.id: (r.page_id, r.ev_dc_fast_num, r.ev_level2_evse_num) for r in explode_station_pages(pages).collect()}
    assert found == {1: (0, 4, None), 5: (3, None, None)}
    assert sorted(r.id for r in ingest_station_pages(pages).collect()) == [1, 5]
    reasons = {r.page_id: r.reason for r in malformed_page_quarantine(pages).collect()}
    assert reasons == {1: "bad_json", 2: "bad_json", 4: "no_stations", 5: "bad_json"}


def test_late_runs_and_retried_pages_are_merged(spark, tmp_path):
    # Made-up pages: the newer run comes first, then the older one, then a retried page of the newer one.
    def page(k, run, *ids):
        body = json.dumps({"fuel_stations": [_station(i, city=f"City {k}") for i in ids]})
        return (k, run, 0, run + dt.timedelta(minutes=k), 200, body)

    arriving = [page(1, RUN2, 1), page(2, RUN1, 1, 7), page(3, RUN2, 9, 7)]
    for n in range(1, 4):
        pages = spark.createDataFrame(arriving[:n], STATION_PAGES)
        merged = snapshots.merge_station_snapshots(spark, pages, str(tmp_path / "late"))
    assert {r.id: (r.last_run, r.city) for r in merged.collect()} == {1: (RUN2, "City 1"), 7: (RUN2, "City 3"), 9: (RUN2, "City 3")}


def test_merge_one_run_at_a_time_equals_all_at_once(spark, real_pages, tmp_path):
    merged = snapshots.merge_station_snapshots(spark, real_pages, str(tmp_path / "current"))
    at_once = snapshots.current_stations(real_pages)
    assert rows_as_bag(merged.collect()) == rows_as_bag(at_once.collect())
    expected = [
        tuple([i, key[0]] + [s[c] for c in snapshots.SNAPSHOT_FIELDS]) for i, (key, s) in _py_latest(real_pages).items()
    ]
    assert rows_as_bag(merged.collect()) == rows_as_bag(expected)
    # A rerun with no new runs leaves the table as it is.
    again = snapshots.merge_station_snapshots(spark, real_pages, str(tmp_path / "current"))
    assert rows_as_bag(again.collect()) == rows_as_bag(merged.collect())


def test_run_without_good_pages_removes_everything(spark):
    # Made-up pages: run 1 lists two stations, every page of run 2 failed, run 3 lists one again.
    run3 = dt.datetime(2026, 7, 6, 6, 0)
    body = json.dumps({"fuel_stations": [_station(1), _station(2)]})
    rows = [
        (1, RUN1, 0, RUN1, 200, body),
        (2, RUN2, 0, RUN2, 503, None),
        (3, run3, 0, run3, 200, json.dumps({"fuel_stations": [_station(1)]})),
    ]
    got = sorted(
        (r.run_started_at, r.id, r.change) for r in snapshots.station_snapshot_changes(spark.createDataFrame(rows, STATION_PAGES)).collect()
    )
    assert got == [(RUN2, 1, "removed"), (RUN2, 2, "removed"), (run3, 1, "added")]


def test_snapshot_changes_match_python(spark, real_pages):
    per_run = {}
    for p, s in _py_records(real_pages):
        if s["id"] is None:
            continue
        run = per_run.setdefault(p.run_started_at, {})
        cur = run.get(s["id"])
        if cur is None or p.fetched_at > cur[0]:
            run[s["id"]] = (p.fetched_at, (s["status_code"], s["ev_level2_evse_num"], s["ev_dc_fast_num"]))
    order = sorted({p.run_started_at for p in real_pages.collect()})
    expected = []
    for before_run, after_run in zip(order, order[1:]):
        before, after = per_run.get(before_run, {}), per_run.get(after_run, {})
        for i in set(before) | set(after):
            b = before[i][1] if i in before else (None, None, None)
            a = after[i][1] if i in after else (None, None, None)
            if i not in before:
                change = "added"
            elif i not in after:
                change = "removed"
            elif a != b:
                change = "changed"
            else:
                continue
            expected.append((after_run, i, change, b[0], a[0], b[1], a[1], b[2], a[2]))
    got = snapshots.station_snapshot_changes(real_pages).collect()
    assert rows_as_bag(got) == rows_as_bag(expected)


def test_json_envelopes_round_trip(spark, real_pages, tmp_path):
    records = explode_station_pages(real_pages)
    sink_station_pages(records, str(tmp_path / "envelopes"))
    back = scan_station_pages(spark, str(tmp_path / "envelopes"))
    assert back.columns == records.columns
    assert rows_as_bag(back.collect()) == rows_as_bag(records.collect())


def test_page_parsing_stays_in_the_jvm(spark, real_pages):
    plan = ingest_station_pages(real_pages)._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan
    assert "from_json" in plan and F.col("page_id") is not None


def test_scan_pretty_printed_snapshot(spark, tmp_path):
    # A made-up saved snapshot: one indented document with two records.
    doc = {"fuel_stations": [{"id": 9, "station_name": "Élan", "latitude": 37.0}, {"id": 10, "ev_connector_types": ["A", "B"]}]}
    path = tmp_path / "snapshot.json"
    path.write_text(json.dumps(doc, indent=2, ensure_ascii=False), encoding="utf-8")
    rows = {r.id: r for r in scan_station_pages(spark, str(path), multi_line=True).collect()}
    assert rows[9].station_name == "Élan" and rows[9].latitude == 37.0 and rows[10].ev_connector_types == "A,B"


@pytest.mark.parametrize("make", [explode_station_pages, ingest_station_pages, snapshots.fetch_run_audit,
                                  snapshots.station_snapshot_changes, snapshots.current_stations])
def test_each_body_is_parsed_once(spark, mid_dir, make):
    plan = make(tables.station_pages(spark, mid_dir))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json(StructField(page,") == 1
