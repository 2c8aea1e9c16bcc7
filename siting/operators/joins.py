"""Joins against dimensions.

No join here carries a broadcast hint: Spark broadcasts a side whose size in
bytes it finds to be under ``spark.sql.autoBroadcastJoinThreshold``, when it
plans or at run time, and shuffles both sides otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def zip_counties(crosswalk: DataFrame, county_dim: DataFrame, keep_unknown: bool) -> DataFrame:
    """``(zip, county_fips, county)`` per crosswalk row, the name looked up by exact code.

    With ``keep_unknown`` a code missing from ``county_dim`` keeps its row
    with a null name; otherwise that row is dropped. Repeated crosswalk rows
    stay repeated.
    """
    names = county_dim.select("county_fips", "county")
    how = "left" if keep_unknown else "inner"
    return crosswalk.select("zip", "county_fips").join(names, "county_fips", how).select(
        "zip", "county_fips", "county"
    )
