"""Greedy DCFC allocation against the definition applied step by step with the scoring plan."""

from __future__ import annotations

from pyspark.sql import functions as F

from siting import catalog
from siting.plans import supply


def _step_by_step(spark, demand, budget):
    """Brute force: rescore the whole table with the scoring plan after every single addition."""
    picks = []
    current = demand
    for step in range(1, budget + 1):
        scored = supply.siting_scores(current)
        best = supply.top_siting_counties(scored, 1).collect()[0]
        picks.append((step, best["county"], best["siting_score"]))
        bump = F.col("county") == F.lit(best["county"])
        current = current.select(
            "county", "level2_ports",
            F.when(bump, F.col("dcfc_ports") + 1).otherwise(F.col("dcfc_ports")).alias("dcfc_ports"),
            F.when(bump, F.col("ports_total") + 1).otherwise(F.col("ports_total")).alias("ports_total"),
            "ev_count",
        )
        current = spark.createDataFrame(current.collect(), current.schema)
    return picks


def test_allocation_matches_rescoring_each_step(spark, small_dir):
    demand = catalog.supply_vs_demand(spark, small_dir)
    demand = spark.createDataFrame(demand.collect(), demand.schema)
    expected = _step_by_step(spark, demand, 6)
    got = supply.greedy_dcfc_allocation(supply.siting_scores(demand), budget=6).orderBy("step").collect()
    assert [(r.step, r.county) for r in got] == [(s, c) for s, c, _ in expected]
    assert all(abs(r.score - s) < 1e-12 for r, (_, _, s) in zip(got, expected))


def test_allocation_edge_rows(spark):
    # Made-up county rows: one without EVs (largest gap), two identical ones.
    rows = [("B", 1, 0, 1, 0), ("A", 5, 1, 6, 100), ("C", 5, 1, 6, 100), ("D", 50, 10, 60, 1000)]
    demand = spark.createDataFrame(
        rows, "county string, level2_ports bigint, dcfc_ports bigint, ports_total bigint, ev_count bigint"
    )
    expected = _step_by_step(spark, demand, 4)
    got = supply.greedy_dcfc_allocation(supply.siting_scores(demand), budget=4).orderBy("step").collect()
    assert [(r.step, r.county) for r in got] == [(s, c) for s, c, _ in expected]
    assert supply.greedy_dcfc_allocation(supply.siting_scores(demand), budget=0).count() == 0


def test_first_pick_is_top_county(spark, small_dir):
    scores = catalog.siting_scores(spark, small_dir)
    first = supply.greedy_dcfc_allocation(scores, budget=1).collect()[0]
    top = supply.top_siting_counties(scores, 1).collect()[0]
    assert (first.step, first.county) == (1, top.county)
    assert abs(first.score - top.siting_score) < 1e-12
