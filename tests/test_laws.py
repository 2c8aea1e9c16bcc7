"""Invariants the queries promise, checked on the given tables and on made-up rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from siting import catalog
from siting.plans import jobs, shortlists, stations as st, supply
from siting.sources import tables
from siting.sources.outputs import committed_versions, read_output
from tests.conftest import rows_as_bag


@pytest.fixture(scope="module")
def raw(spark, mid_dir):
    return tables.stations_raw(spark, mid_dir)


def test_ports_rows_equal_positive_counts(spark, raw):
    clean = st.clean_stations(raw)
    expected = clean.select(
        F.sum(F.greatest("ev_level2_evse_num", F.lit(0)) + F.greatest("ev_dc_fast_num", F.lit(0)))
    ).collect()[0][0]
    assert st.ports_table(clean).count() == expected


def test_port_expansion_of_large_and_negative_counts(spark):
    # Made-up station rows: counts around the chunk size, zero and negative.
    rows = [(1, 2500, 3), (2, 0, 0), (3, -4, 1), (4, 1024, 1025)]
    df = spark.createDataFrame(rows, "id bigint, ev_level2_evse_num bigint, ev_dc_fast_num bigint")
    df = df.select(
        "*", *[F.lit(None).cast("string").alias(c) for c in ("ev_network", "county", "city", "state")],
        F.lit(1.0).alias("latitude"), F.lit(2.0).alias("longitude"),
    )
    got = {(r.station_id, r.level): r.n for r in st.ports_table(df).groupBy("station_id", "level").agg(F.count("*").alias("n")).collect()}
    assert got == {(1, "Level2"): 2500, (1, "DCFC"): 3, (3, "DCFC"): 1, (4, "Level2"): 1024, (4, "DCFC"): 1025}


def test_dedupe_is_idempotent_and_ignores_repetition(spark, raw):
    clean = st.clean_stations(raw)
    once = st.dedupe_stations(clean)
    assert rows_as_bag(st.dedupe_stations(once).collect()) == rows_as_bag(once.collect())
    tripled = st.dedupe_stations(clean.unionByName(clean).unionByName(clean))
    assert rows_as_bag(tripled.collect()) == rows_as_bag(once.collect())
    assert once.count() == clean.select("id").distinct().count()


def test_siting_scores_bounded_and_scale_free(spark, mid_dir):
    scores = catalog.siting_scores(spark, mid_dir)
    lo, hi = scores.agg(F.min("siting_score"), F.max("siting_score")).collect()[0]
    assert 0.0 <= lo <= hi <= 1.0
    demand = catalog.supply_vs_demand(spark, mid_dir)
    scaled = demand.select(
        "county", *[(F.col(c) * 7).alias(c) for c in ("level2_ports", "dcfc_ports", "ports_total")], "ev_count"
    )
    a = {(r.county, r.ev_count): (r.dcfc_share, r.siting_score) for r in supply.siting_scores(demand).collect()}
    b = {(r.county, r.ev_count): (r.dcfc_share, r.siting_score) for r in supply.siting_scores(scaled).collect()}
    assert a.keys() == b.keys()
    assert all(abs(a[k][0] - b[k][0]) < 1e-12 and abs(a[k][1] - b[k][1]) < 1e-12 for k in a)


def test_identical_counties_score_point_six(spark):
    # Made-up demand rows that are all alike.
    rows = [("A", 1, 1, 2, 10), ("B", 1, 1, 2, 10)]
    demand = spark.createDataFrame(
        rows, "county string, level2_ports bigint, dcfc_ports bigint, ports_total bigint, ev_count bigint"
    )
    assert {r.siting_score for r in supply.siting_scores(demand).collect()} == {0.6}


def test_shortlists_stable_under_repartitioning(spark, raw, mid_dir):
    clean = st.clean_stations(raw)
    shuffled = clean.repartition(7, F.rand(seed=3))
    for make in (shortlists.top_stations_by_dcfc, shortlists.top_stations_by_ports):
        assert [tuple(r) for r in make(clean).collect()] == [tuple(r) for r in make(shuffled).collect()]
    crosswalk, county_dim = tables.zip_crosswalk(spark, mid_dir), tables.county_dim(spark, mid_dir)
    a = supply.busy_watchlist(clean, crosswalk, county_dim).collect()
    b = supply.busy_watchlist(shuffled, crosswalk, county_dim).collect()
    assert [tuple(r) for r in a] == [tuple(r) for r in b]


def test_jobs_rerun_to_same_outputs(spark, raw, tmp_path):
    out = str(tmp_path / "out")
    first = jobs.station_kpis_job(spark, raw, out)
    names = ["stations_ca", "ports_ca", "ev_summary_by_county", "ev_summary_by_region"]
    snap = {n: rows_as_bag(read_output(spark, out, n).collect()) for n in names}
    jobs.station_kpis_job(spark, raw, out)
    for n in names:
        assert len(committed_versions(spark, out, n)) == 2
        assert rows_as_bag(read_output(spark, out, n).collect()) == snap[n]
    assert first.count() == len(snap["stations_ca"])
    ports = sum(max(r[12], 0) + max(r[11], 0) for r in snap["stations_ca"])
    assert len(snap["ports_ca"]) == ports


def test_missing_columns_fail_before_writing(spark, mid_dir, tmp_path):
    ev = tables.ev_counts(spark, mid_dir).withColumnRenamed("ev_count", "vehicles")
    with pytest.raises(ValueError, match="ev_count"):
        jobs.county_siting_job(
            spark, catalog.clean_stations(spark, mid_dir), tables.zip_crosswalk(spark, mid_dir),
            tables.county_dim(spark, mid_dir), ev, str(tmp_path / "out"),
        )
    assert not (tmp_path / "out").exists()
    with pytest.raises(ValueError, match="zip"):
        jobs.station_busy_job(
            spark, catalog.clean_stations(spark, mid_dir).drop("zip"), tables.zip_crosswalk(spark, mid_dir),
            tables.county_dim(spark, mid_dir), str(tmp_path / "out2"),
        )


def test_headers_are_trimmed_and_lowercased(spark, mid_dir):
    ev = tables.ev_counts(spark, mid_dir).toDF(" County ", "EV_Count")
    demand = supply.supply_vs_demand(catalog.county_supply(spark, mid_dir), ev, tables.county_dim(spark, mid_dir))
    assert demand.count() == catalog.supply_vs_demand(spark, mid_dir).count()


def test_csv_round_trip_keeps_awkward_text(spark, tmp_path):
    from siting.sources.outputs import read_csv_typed, write_csv
    from siting.sources.schemas import CLEAN_STATIONS

    # A made-up station row with every awkward kind of text.
    values = [
        7, 'Quote "A", comma', "E", " padded ", "tab\there", "Piñon\nValle", None, "CA", "01234",
        1e-4, -121.123456789, 0, 12, "", "multi\r\nline", "x", "+1 (555) 010-0000", "Piñon Valle",
    ]
    df = spark.createDataFrame([tuple(values)], CLEAN_STATIONS)
    write_csv(df, str(tmp_path / "csv"))
    back = read_csv_typed(spark, str(tmp_path / "csv")).collect()[0]
    expected = list(values)
    expected[13] = None  # empty text reads back as null
    assert list(back) == expected


def test_plans_use_top_k_and_pushdown(spark, mid_dir):
    top = catalog.top_stations_by_ports(spark, mid_dir)
    assert "TakeOrderedAndProject" in top._jdf.queryExecution().executedPlan().toString()
    opened = catalog.filter_open_stations(spark, mid_dir)
    plan = opened._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(fuel_type_code)" in plan or "EqualTo(fuel_type_code,ELEC)" in plan
    summary = catalog.county_summary(spark, mid_dir)
    scan = summary._jdf.queryExecution().executedPlan().toString()
    assert "station_name" not in scan.split("ReadSchema:")[1].split("\n")[0]
    for name in ("clean_stations", "region_summary", "busy_candidates", "county_supply", "dedupe_stations"):
        text = getattr(catalog, name)(spark, mid_dir)._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in text, name
        assert "SinglePartition" not in text or name == "region_summary", name


def test_csv_strings_null_out_tokens(spark, tmp_path):
    from siting.sources.outputs import scan_csv_strings

    # A made-up headed CSV file with token cells and a quoted multi-line value.
    (tmp_path / "in.csv").write_text('id,city,ev_count\n1,N/A,"12,685"\n2,"two\nlines",NaN\n3,,x\n', encoding="utf-8")
    rows = [tuple(r) for r in scan_csv_strings(spark, str(tmp_path / "in.csv")).orderBy("id").collect()]
    assert rows == [("1", None, "12,685"), ("2", "two\nlines", None), ("3", None, "x")]
