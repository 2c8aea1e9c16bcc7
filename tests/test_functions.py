"""Edge cases of the column expressions, on small rows made up for each test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from siting.functions import (
    join_connectors,
    name_key,
    normalize_city,
    normalize_county,
    rounded_share,
    to_count,
    to_number,
)


def _one_col(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_to_number_accepts_only_decimal_text(spark):
    values = [" 4 ", "1e2", "abc", "1,000", "NaN", "1d", "\t-1.5\n", ".5", "5.", "+2", "1e400", "0x10", "", None]
    got = [r[0] for r in _one_col(spark, values).select(to_number("v")).collect()]
    assert got == [4.0, 100.0, None, None, None, None, -1.5, 0.5, 5.0, 2.0, None, None, None, None]


def test_to_count_truncates_and_defaults_to_zero(spark):
    values = [None, "2.7", "-2.7", "4.0", "1e1", "x", " 7 ", "-1"]
    got = [r[0] for r in _one_col(spark, values).select(to_count("v")).collect()]
    assert got == [0, 2, -2, 4, 10, 0, 7, -1]


def test_county_rule(spark):
    values = [" los angeles COUNTY ", "Kern  County", "County", " ", "N/A", " San Arbelo county\t", None, "Piñon valle"]
    got = [r[0] for r in _one_col(spark, values).select(normalize_county("v")).collect()]
    assert got == ["Los Angeles", "Kern", "County", None, None, "San Arbelo", None, "Piñon Valle"]


def test_city_rule_capitalises_letter_runs(spark):
    values = ["o'brien", "winston-salem", "McFARLAND", "29th st", "", "  ", "san arbelo county", "NA"]
    got = [r[0] for r in _one_col(spark, values).select(normalize_city("v")).collect()]
    assert got == ["O'Brien", "Winston-Salem", "Mcfarland", "29Th St", None, None, "San Arbelo County", None]


def test_name_key_trims_and_lowercases(spark):
    got = [r[0] for r in _one_col(spark, ["  Vasale Lake\t", "ARBELO", "Del Urro County"]).select(name_key("v")).collect()]
    assert got == ["vasale lake", "arbelo", "del urro county"]


@pytest.mark.parametrize(
    "part,whole,expected",
    [(0, 0, 0.0), (1, 32, 0.0312), (17, 800, 0.0213), (57, 800, 0.0712), (1, 3, 0.3333), (5, 0, 0.0)],
)
def test_rounded_share_half_even(spark, part, whole, expected):
    df = spark.createDataFrame([(part, whole)], "a bigint, b bigint")
    assert df.select(rounded_share("a", "b")).collect()[0][0] == expected


def test_join_connectors(spark):
    values = ['["A","B"]', "[]", "A", "CHADEMO,J1772COMBO", None]
    got = [r[0] for r in _one_col(spark, values).select(join_connectors("v")).collect()]
    assert got == ["A,B", "", "A", "CHADEMO,J1772COMBO", None]


def test_expressions_stay_in_the_jvm(spark):
    df = _one_col(spark, ["x"]).select(normalize_county("v"), to_count("v"), normalize_city(F.col("v")))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
