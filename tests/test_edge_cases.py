"""Hand-written edge cases on tiny made-up tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from siting.plans import shortlists, stations as st, supply
from siting.sources.schemas import CLEAN_STATIONS, RAW_STATION_COLUMNS

_CLEAN_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in CLEAN_STATIONS.fields)


def _stations(spark, rows):
    """Cleaned station rows from (id, county, zip, level2, dcfc) tuples; other fields fixed."""
    full = [
        (i, f"S{i}", "E", "Net", None, "Town", county, "CA", z, 37.0, -121.0, dc, l2, "", None, None, None,
         county or "Town")
        for i, county, z, l2, dc in rows
    ]
    return spark.createDataFrame(full, _CLEAN_DDL)


def _dims(spark):
    crosswalk = spark.createDataFrame(
        [("90001", "06001"), ("90002", "06001"), ("90002", "06003"), ("90003", "6001"), ("90004", "06999")],
        "zip string, county_fips string",
    )
    county_dim = spark.createDataFrame(
        [("06001", "Vermar Lake"), ("06003", "Santa Date"), ("06005", "San Cassi")], "county_fips string, county string"
    )
    return crosswalk, county_dim


def test_upgrade_threshold(spark):
    df = _stations(spark, [(1, None, None, 8, 0), (2, None, None, 7, 0), (3, None, None, 9, 1)])
    assert [r.id for r in shortlists.upgrade_candidates(df).collect()] == [1]


def test_lagging_region_bounds(spark):
    regions = spark.createDataFrame(
        [("A", 40, 10, 50, 0.2), ("B", 39, 10, 49, 0.2041), ("C", 60, 0, 60, 0.0), ("D", 90, 10, 100, 0.1)],
        "region string, level2_ports bigint, dcfc_ports bigint, ports_total bigint, dcfc_share double",
    )
    assert [r.region for r in shortlists.lagging_regions(regions).collect()] == ["D", "A"]


def test_zip_fan_out_and_unknown_codes(spark):
    crosswalk, county_dim = _dims(spark)
    df = _stations(spark, [(1, None, "90002", 2, 1), (2, None, "90003", 5, 0), (3, None, None, 1, 0), (4, "Own", "90004", 1, 1)])
    got = {r.county: (r.level2_ports, r.dcfc_ports, r.ports_total) for r in supply.county_supply(df, crosswalk, county_dim).collect()}
    assert got == {"Vermar Lake": (2, 1, 3), "Santa Date": (2, 1, 3)}
    busy = {(r.station_name, r.county) for r in supply.busy_candidates(df, crosswalk, county_dim).collect()}
    assert busy == {("S1", "Vermar Lake"), ("S1", "Santa Date"), ("S2", None), ("S3", None), ("S4", None)}


def test_busy_score_example(spark):
    crosswalk, county_dim = _dims(spark)
    df = _stations(spark, [(1, None, "90001", 338, 12)])
    row = supply.busy_candidates(df, crosswalk, county_dim).collect()[0]
    assert (row.total_ports, row.likely_busy_score, row.county) == (350, 102.5, "Vermar Lake")


def test_demand_rows_and_zero_evs(spark):
    crosswalk, county_dim = _dims(spark)
    df = _stations(spark, [(1, None, "90001", 4, 1)])
    # Made-up EV counts: padded and cased names, a bad count, a non-county and a county without EVs.
    ev = spark.createDataFrame(
        [(" VERMAR LAKE\t", "1,000"), ("santa date", " 250.9 "), ("Out of State", "5"), ("San Cassi", "0")],
        "county string, ev_count string",
    )
    demand = supply.supply_vs_demand(supply.county_supply(df, crosswalk, county_dim), ev, county_dim)
    got = {r.county: (r.ports_total, r.ev_count) for r in demand.collect()}
    assert got == {" VERMAR LAKE\t": (5, 0), "santa date": (0, 250), "San Cassi": (0, 0)}
    scores = {r.county: r for r in supply.siting_scores(demand).collect()}
    assert scores[" VERMAR LAKE\t"].ports_per_1000_evs == 0.0 and scores["San Cassi"].ports_per_1000_evs == 0.0
    assert scores["santa date"].siting_score == 0.6 * 1.0 + 0.4 * 1.0


def test_missing_ev_count_column_names_it(spark):
    ev = spark.createDataFrame([("A", "1")], "county string, vehicles string")
    try:
        supply.validated_ev_counts(ev)
    except ValueError as exc:
        assert "ev_count" in str(exc)
    else:
        raise AssertionError("expected a ValueError")


def test_dedupe_keeps_null_ids_apart_from_real_ones(spark):
    df = _stations(spark, [(1, "B", None, 1, 0), (1, "A", None, 1, 0), (1, "A", None, 1, 0), (2, None, None, 3, 3)])
    got = {r.id: r.county for r in st.dedupe_stations(df).collect()}
    assert got == {1: "A", 2: None}


def test_raw_columns_missing_or_extra(spark):
    # Made-up raw rows without the connector column and with an extra one.
    raw = spark.createDataFrame([("1", "35.5", "-120.5", " 3 ", "x", "kept?")], "id string, latitude string, longitude string, ev_level2_evse_num string, ev_dc_fast_num string, extra string")
    clean = st.clean_stations(raw)
    assert clean.columns == [f.name for f in CLEAN_STATIONS.fields]
    row = clean.collect()[0]
    assert (row.ev_level2_evse_num, row.ev_dc_fast_num, row.ev_connector_types, row.region) == (3, 0, "", None)


def test_quarantine_reasons_for_coordinates(spark):
    rows = [
        ("1", "NaN", "-120"), ("2", "35", "n/a"), ("3", "", None), ("4", " 35 ", "-120 "),
    ]
    raw = spark.createDataFrame(rows, "id string, latitude string, longitude string")
    for c in RAW_STATION_COLUMNS:
        if c not in raw.columns:
            raw = raw.withColumn(c, F.lit(None).cast("string"))
    got = {r.id: r.reason for r in st.quarantine_unmappable_stations(raw).collect()}
    assert got == {"1": "latitude", "2": "longitude", "3": "both"}
    assert st.clean_stations(raw).count() == 1
