"""Coverage gaps and busy places under several weightings, against hand-written and brute-force results."""

from __future__ import annotations

from fractions import Fraction

from siting import catalog
from siting.operators.ordering import with_rank
from siting.plans import stations as st
from siting.plans import supply

DEMAND = "county string, level2_ports bigint, dcfc_ports bigint, ports_total bigint, ev_count bigint"


def test_coverage_gaps_by_hand(spark):
    # Made-up counties: 30 ports for 3,000 EVs, so 10 per 1,000; E repeats, D has no EVs.
    rows = [("A", 20, 0, 20, 1000), ("B", 2, 2, 4, 1001), ("C", 2, 0, 2, 399), ("D", 5, 0, 5, 0)]
    rows += [("E", 2, 0, 2, 300)] * 2
    gaps = supply.county_coverage_gaps(supply.siting_scores(spark.createDataFrame(rows, DEMAND))).collect()
    assert [(r.gap_rank, r.county, r.ports_needed) for r in gaps] == [
        (1, "D", 0), (2, "B", 7), (3, "C", 2), (4, "E", 1), (4, "E", 1), (6, "A", 0),
    ]
    assert {r.statewide_ports_per_1000_evs for r in gaps} == {10.0}


def test_coverage_gaps_without_evs(spark):
    rows = spark.createDataFrame([("A", 1, 0, 1, 0)], DEMAND)
    (row,) = supply.county_coverage_gaps(supply.siting_scores(rows)).collect()
    assert (row.gap_rank, row.ports_needed, row.statewide_ports_per_1000_evs) == (1, 0, 0.0)


def test_coverage_gaps_are_least_whole_numbers(spark, mid_dir):
    rows = catalog.county_coverage_gaps(spark, mid_dir).collect()
    ports, evs = (sum(r[c] for r in rows if r.ev_count > 0) for c in ("ports_total", "ev_count"))
    for r in rows:
        target = Fraction(ports * r.ev_count, evs)
        assert r.ports_needed == (max(0, -(-target.numerator // target.denominator) - r.ports_total) if r.ev_count > 0 else 0)
        ahead = [o for o in rows if (o.ports_per_1000_evs, -o.ports_needed) < (r.ports_per_1000_evs, -r.ports_needed)]
        assert r.gap_rank == 1 + len(ahead)
    assert [(r.gap_rank, r.county) for r in rows] == sorted((r.gap_rank, r.county) for r in rows)


def test_busy_places_equal_a_full_sort(spark, small_dir):
    stations = st.dedupe_stations(catalog.clean_stations(spark, small_dir)).checkpoint()
    weightings = ((1.5, 0.25), (1.0, 0.0), (1.0, 1.0), (3.0, 0.5))
    got = supply.busy_weight_comparison(stations, weightings, n=10).collect()
    everyone = stations.select("id", "ev_dc_fast_num", "ev_level2_evse_num").collect()
    places = []
    for fast, slow in weightings:
        order = sorted(everyone, key=lambda r: (-(fast * r[1] + slow * r[2]), -r[1], -(r[1] + r[2]), r[0] is not None, r[0] or 0))
        places.append({r[0]: k for k, r in enumerate(order, 1)})
    leading = {i for p in places for i, k in p.items() if k <= 10}
    expected = {(w, i): p[i] for w, p in enumerate(places, 1) for i in leading}
    assert {(r.weighting, r.id): r.busy_rank for r in got} == expected and len(got) == len(expected)
    # Doubled weights leave every place as it is.
    assert {r.id: r.busy_rank for r in got if r.weighting == 1} == {r.id: r.busy_rank for r in got if r.weighting == 4}


def test_rank_over_range_partitions(spark):
    rows = spark.range(500).selectExpr("id % 37 as k")
    values = [i % 37 for i in range(500)]
    for r in with_rank(rows, [("k", "desc", "last")], "place").distinct().collect():
        assert r.place == 1 + sum(v > r.k for v in values)


def test_a_leading_station_without_numeric_id_is_listed(spark):
    # Made-up stations: the one without an id leads, ahead of an equal one with an id.
    schema = "id long, station_name string, city string, ev_level2_evse_num bigint, ev_dc_fast_num bigint"
    rows = [(None, "no id", "A", 1, 9), (1, "equal", "A", 1, 9), (2, "small", "A", 1, 1)]
    got = supply.busy_weight_comparison(spark.createDataFrame(rows, schema), [(1.5, 0.25), (1.0, 1.0)], n=2).collect()
    assert sorted((r.weighting, r.busy_rank, r.station_name) for r in got) == [
        (1, 1, "no id"), (1, 2, "equal"), (2, 1, "no id"), (2, 2, "equal"),
    ]
