"""What drivers can use: connectors by region, and charging open to the public."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siting.functions import null_if_token, share_or_zero, strip_space
from siting.plans import supply
from siting.plans.history import HISTORY_FIELDS
from siting.plans.stations import station_contribution
from siting.sources.pages import all_page_records


def connector_gaps(stations: DataFrame) -> DataFrame:
    """For every region and connector type, how many of the region's stations have the connector; 0 where none has.

    ``stations`` are deduplicated cleaned stations. They are counted once, per
    region and connector; a row without connector counts all of the region's
    stations. Everything after that works on this small table.
    """
    named = F.transform(F.split("ev_connector_types", ","), lambda c: F.lower(strip_space(c)))
    connectors = F.array_distinct(F.filter(named, lambda c: c != ""))
    either = F.explode(F.array_append(connectors, F.lit(None).cast("string"))).alias("connector")
    counts = stations.select("region", either).groupBy("region", "connector").agg(F.count(F.lit(1)).alias("n")).checkpoint()

    regions = counts.where("connector IS NULL").select("region", F.col("n").alias("region_stations"))
    types = counts.where("connector IS NOT NULL").select("connector").distinct()
    found = counts.select(F.col("region").alias("__region"), F.col("connector").alias("__connector"), "n")
    # The result has a row for every region and connector, so this product is no larger than what is asked for.
    pairs = regions.crossJoin(types)
    same = F.col("region").eqNullSafe(F.col("__region")) & (F.col("connector") == F.col("__connector"))
    return pairs.join(found, same, "left").select(
        "region", "connector", F.coalesce("n", F.lit(0).cast("bigint")).alias("stations"), "region_stations",
        share_or_zero(F.coalesce("n", F.lit(0)), "region_stations").alias("station_share"),
    )


def public_stations(pages: DataFrame) -> DataFrame:
    """``id`` of every station that is open to the public by its record in the latest run that holds it."""
    # Ordered as in the station history, so both speak of the same record.
    newest = F.max(F.struct("run_started_at", "fetched_at", "page_id", F.struct(*HISTORY_FIELDS), "access_code"))
    latest = all_page_records(pages).where(F.col("id").isNotNull()).groupBy("id").agg(newest["access_code"].alias("access_code"))
    return latest.where("access_code = 'public'").select("id")


def public_supply(
    history: DataFrame, pages: DataFrame, crosswalk: DataFrame, county_dim: DataFrame, ev_counts: DataFrame
) -> DataFrame:
    """Siting scores of today's stations, all of them beside the public ones alone.

    Both are scored by the same plan, each scaled within itself, as two groups
    of one table; ports are summed once per ZIP and group.
    """
    now = history.where(F.col("valid_to").isNull())
    text = now.select(*[F.col(c).cast("string").alias(c) for c in ["id"] + HISTORY_FIELDS], F.col("id").alias("__id"))
    public = public_stations(pages).select(F.col("id").alias("__id"), F.lit(True).alias("public"))
    counted = station_contribution(text).where("counted").join(public, "__id", "left")
    both = F.when(F.col("public"), F.array(F.lit("all"), F.lit("public"))).otherwise(F.array(F.lit("all")))
    stations = counted.select(
        F.explode(both).alias("scope"), null_if_token("zip").alias("zip"),
        F.col("level2").alias("ev_level2_evse_num"), F.col("dcfc").alias("ev_dc_fast_num"),
    )
    by = ["scope"]
    ev = supply.validated_ev_counts(ev_counts).withColumn("scope", F.explode(F.array(F.lit("all"), F.lit("public"))))
    demand = supply.supply_vs_demand(supply.county_supply(stations, crosswalk, county_dim, by), ev, county_dim, by)

    # EV-count rows may repeat; repeats have equal values, so numbering them is enough to pair the two scores.
    repeats = Window.partitionBy("scope", "county", "ev_count").orderBy("county")
    scores = supply.siting_scores(demand.checkpoint(), by=by).withColumn("copy", F.row_number().over(repeats))
    of = lambda scope, column: F.max(F.when(F.col("scope") == scope, F.col(column)))
    return scores.groupBy("county", "ev_count", "copy").agg(
        of("all", "ports_total").alias("ports_total"),
        of("public", "ports_total").alias("public_ports"),
        of("all", "ports_per_1000_evs").alias("ports_per_1000_evs"),
        of("public", "ports_per_1000_evs").alias("public_ports_per_1000_evs"),
        of("all", "siting_score").alias("siting_score"),
        of("public", "siting_score").alias("public_siting_score"),
    ).drop("copy")
