"""Where single sites stand to each other: upgrades far from fast charging, and backups for fast chargers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siting.functions import name_key
from siting.operators.nearest import with_nearest
from siting.operators.ordering import sort_rows
from siting.plans.stations import stations_in_map_extent
from siting.plans.supply import lowest_known_county

# What the site plan and the county scores need of a station.
SITE_COLUMNS = ["id", "station_name", "city", "zip", "latitude", "longitude", "ev_level2_evse_num", "ev_dc_fast_num"]
SITE_PLAN_ORDER = [("siting_score", "desc", "last"), ("distance_km", "desc", "last"), ("id", "asc", "first")]
BACKUP_ORDER = [("out_of_service", "desc", "last"), ("backup_km", "desc", "first"), ("id", "asc", "first")]


def upgrade_site_plan(
    stations: DataFrame, scores: DataFrame, crosswalk: DataFrame, county_dim: DataFrame, min_level2: int = 8
) -> DataFrame:
    """Level 2 sites without fast charging, those of high-scoring counties and far from a fast charger first.

    ``stations`` are deduplicated cleaned stations, ``scores`` the siting
    scores of the same stations. A site's county is that of its ZIP. The
    stations are read several times, so they should be checkpointed.
    """
    inside = stations_in_map_extent(stations).select(*SITE_COLUMNS)
    candidates = inside.where((F.col("ev_dc_fast_num") == 0) & (F.col("ev_level2_evse_num") >= min_level2))
    of_county = scores.groupBy(name_key("county").alias("key")).agg(F.max("siting_score").alias("siting_score"))
    counties = lowest_known_county(crosswalk, county_dim)
    counties = counties.join(of_county, name_key("county") == F.col("key"), "left").drop("key")
    placed = with_nearest(candidates, inside.where("ev_dc_fast_num > 0")).join(counties, "zip", "left")
    plan = placed.select(
        "id", "station_name", "city", "county", "latitude", "longitude", F.col("ev_level2_evse_num").alias("level2_ports"),
        "siting_score", F.col("nearest_id").alias("nearest_dcfc_id"), "distance_km",
    )
    return sort_rows(plan, SITE_PLAN_ORDER)


def fast_charger_backup(history: DataFrame) -> DataFrame:
    """For every fast charger of the latest run, the nearest other one that is open; those out of service first."""
    now = history.where(F.col("valid_to").isNull() & (F.col("fuel_type_code") == "ELEC") & (F.col("state") == "CA"))
    chargers = stations_in_map_extent(now.where("status_code IN ('E', 'T') AND ev_dc_fast_num > 0")).select(
        "id", "station_name", "city", "ev_network", F.col("ev_dc_fast_num").alias("dcfc_ports"),
        (F.col("status_code") == "T").alias("out_of_service"), "latitude", "longitude",
    ).checkpoint()
    found = with_nearest(chargers, chargers.where("NOT out_of_service"), other=True)
    backups = found.select(
        "id", "station_name", "city", "ev_network", "dcfc_ports", "out_of_service",
        F.col("nearest_id").alias("backup_id"), F.col("distance_km").alias("backup_km"),
    )
    return sort_rows(backups, BACKUP_ORDER)
