"""Supply against demand: ZIP-derived counties, EV counts, siting scores and busy stations."""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siting.functions import (
    name_key,
    positive_ratio,
    to_count,
    to_number,
    weighted_score,
)
from siting.operators.columns import normalize_headers, require_columns, select_renamed
from siting.operators.joins import zip_counties
from siting.operators.ordering import remaining_ascending, sort_rows, top_k, with_rank
from siting.operators.stats import minmax_normalize

SUPPLY_COLUMNS = ["county", "level2_ports", "dcfc_ports", "ports_total"]
SITING_COLUMNS = SUPPLY_COLUMNS + ["ev_count", "ports_per_1000_evs", "dcfc_share", "siting_score"]
BUSY_COLUMNS = [
    "station_name", "city", "zip", "county", "level2_ports", "dcfc_ports", "total_ports", "likely_busy_score",
]
BUSY_REQUIRED = ["station_name", "city", "zip", "ev_level2_evse_num", "ev_dc_fast_num"]
EV_REQUIRED = ["county", "ev_count"]

# Siting score weights: coverage gap against demand size.
W_GAP, W_DEMAND = 0.6, 0.4
# Busy score weights: DC fast ports against Level 2 ports.
W_DCFC, W_LEVEL2 = 1.5, 0.25
PORT_NAMES = {"ev_level2_evse_num": "level2_ports", "ev_dc_fast_num": "dcfc_ports"}


def county_supply(
    stations: DataFrame, crosswalk: DataFrame, county_dim: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Port sums per county named by the stations' ZIP codes, apart for each value of ``by``.

    Stations are summed per ZIP first, so the join sees one row per ZIP
    however many stations share it (and however skewed), then each ZIP's
    totals go to every county the crosswalk lists for it. Stations whose
    ZIP has no known county drop out; their own county is ignored.
    """
    per_zip = (
        stations.where(F.col("zip").isNotNull())
        .groupBy(*by, "zip")
        .agg(
            F.sum("ev_level2_evse_num").alias("l2"),
            F.sum("ev_dc_fast_num").alias("dc"),
        )
    )
    counties = zip_counties(crosswalk, county_dim, keep_unknown=False)
    sums = per_zip.join(counties, "zip").groupBy(*by, "county").agg(
        F.sum("l2").cast("bigint").alias("level2_ports"),
        F.sum("dc").cast("bigint").alias("dcfc_ports"),
    )
    return sums.withColumn("ports_total", F.col("level2_ports") + F.col("dcfc_ports"))


def validated_ev_counts(ev_counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """EV counts with trimmed, lower-cased headers; raises when county or ev_count is missing."""
    ev = normalize_headers(ev_counts)
    return require_columns(ev, EV_REQUIRED, "ev_counts").select(*by, "county", "ev_count")


def supply_vs_demand(
    supply: DataFrame, ev_counts: DataFrame, county_dim: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """One row per EV-count row naming a known county, with its supply or zeros.

    Names match trimmed and lower-cased; the county keeps its spelling from
    the EV table; counts that are not numbers become 0. Both tables may hold
    further columns ``by``, which must match too.
    """
    ev = validated_ev_counts(ev_counts, by).withColumn("__key", name_key("county"))
    known = county_dim.select(F.lower("county").alias("__key")).distinct()
    kept = ev.join(known, "__key", "left_semi")
    keyed_supply = supply.select(
        *by,
        F.lower("county").alias("__key"),
        F.col("level2_ports").alias("__l2"),
        F.col("dcfc_ports").alias("__dc"),
        F.col("ports_total").alias("__tot"),
    )
    joined = kept.join(keyed_supply, [*by, "__key"], "left")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        *by,
        "county",
        F.coalesce("__l2", zero).alias("level2_ports"),
        F.coalesce("__dc", zero).alias("dcfc_ports"),
        F.coalesce("__tot", zero).alias("ports_total"),
        to_count("ev_count").alias("ev_count"),
    )


def siting_scores(
    demand: DataFrame, w_gap: float = W_GAP, w_demand: float = W_DEMAND, by: Sequence[str] = ()
) -> DataFrame:
    """Coverage per 1,000 EVs, unrounded DCFC share and the siting score per county row.

    ``score = w_gap * (1 - m(coverage)) + w_demand * m(ev_count)`` with
    ``m`` the min-max scaling over all rows, or over each group of ``by`` (0 for
    a constant column). A county without EVs has coverage 0, so the largest gap.
    """
    metrics = demand.select(
        *by,
        *[c for c in SUPPLY_COLUMNS + ["ev_count"]],
        positive_ratio("ports_total", "ev_count", 1000.0).alias("ports_per_1000_evs"),
        positive_ratio("dcfc_ports", "ports_total").alias("dcfc_share"),
    )
    scaled = minmax_normalize(metrics, ["ports_per_1000_evs", "ev_count"], by=by)
    score = weighted_score([(w_gap, F.lit(1.0) - F.col("ports_per_1000_evs_norm")), (w_demand, F.col("ev_count_norm"))])
    return scaled.select(*by, *SITING_COLUMNS[:-1], score.alias("siting_score"))


def top_siting_counties(scores: DataFrame, n: int = 10) -> DataFrame:
    """Highest siting scores; ties by county, then every other column ascending, null first."""
    keys = [("siting_score", "desc", "last"), ("county", "asc", "last")]
    keys += remaining_ascending(SITING_COLUMNS, [k for k, _, _ in keys])
    return top_k(scores, keys, n)


def _busy_rows(
    stations: DataFrame, crosswalk: DataFrame, county_dim: DataFrame, w_dcfc: float, w_level2: float
) -> DataFrame:
    require_columns(stations, BUSY_REQUIRED, "stations")
    counties = zip_counties(crosswalk, county_dim, keep_unknown=True).select("zip", "county")
    narrow = select_renamed(stations, {"id": "id", "station_name": "station_name", "city": "city", "zip": "zip"} | PORT_NAMES)
    joined = narrow.join(counties, "zip", "left")
    return joined.select(
        "id", "station_name", "city", "zip", "county", "level2_ports", "dcfc_ports",
        (F.col("level2_ports") + F.col("dcfc_ports")).alias("total_ports"),
        weighted_score([(w_dcfc, "dcfc_ports"), (w_level2, "level2_ports")]).alias("likely_busy_score"),
    )


BUSY_ORDER = [("likely_busy_score", "desc", "last"), ("dcfc_ports", "desc", "last"), ("total_ports", "desc", "last")]

# Ties of the busy order are free, so the full ranking also sorts on id and
# county: many stations share a score, and without these keys the range
# partitioner would send every row of a common score to one task.
BUSY_SPREAD = BUSY_ORDER + [("id", "asc", "first"), ("county", "asc", "last")]


def busy_candidates(
    stations: DataFrame, crosswalk: DataFrame, county_dim: DataFrame, w_dcfc: float = W_DCFC, w_level2: float = W_LEVEL2
) -> DataFrame:
    """Every station row (once per county its ZIP lists) ranked by the likely-busy score.

    The county comes from the ZIP crosswalk only; a station without a match
    keeps one row with a null county. The sort reads its input twice (to find
    ranges, then to sort), so the narrow rows are checkpointed first.
    """
    return sort_rows(_busy_rows(stations, crosswalk, county_dim, w_dcfc, w_level2).checkpoint(), BUSY_SPREAD).select(*BUSY_COLUMNS)


def busy_watchlist(
    stations: DataFrame,
    crosswalk: DataFrame,
    county_dim: DataFrame,
    n: int = 25,
    w_dcfc: float = W_DCFC,
    w_level2: float = W_LEVEL2,
) -> DataFrame:
    """The first ``n`` busy candidates; ties by id, county (null last), then the other columns."""
    keys = BUSY_ORDER + [("id", "asc", "first"), ("county", "asc", "last")]
    keys += remaining_ascending(BUSY_COLUMNS, [k for k, _, _ in keys])
    return top_k(_busy_rows(stations, crosswalk, county_dim, w_dcfc, w_level2), keys, n).select(*BUSY_COLUMNS)


def busy_weight_comparison(
    stations: DataFrame,
    weightings: Sequence[tuple[float, float]] = ((W_DCFC, W_LEVEL2), (1.0, 0.0), (1.0, 1.0)),
    n: int = 25,
) -> DataFrame:
    """The place of each leading station under every ``(DCFC weight, Level 2 weight)``.

    A station leads when it is among the first ``n`` by score, DCFC ports,
    total ports (all descending) and id under at least one weighting. Ids
    must be unique. Stations that tie on all but the id have the same two
    port counts, so a place is counted from the totals per pair of counts and
    the lower ids within the pair; the stations are never sorted as a whole.
    """
    narrow = select_renamed(stations, {"id": "id", "station_name": "station_name", "city": "city"} | PORT_NAMES).checkpoint()

    def scored(df: DataFrame, place: int) -> DataFrame:
        w_dcfc, w_level2 = map(float, weightings[place])
        return df.select(
            F.lit(place + 1).alias("weighting"), F.lit(w_dcfc).alias("dcfc_weight"), F.lit(w_level2).alias("level2_weight"), "*",
            weighted_score([(w_dcfc, "dcfc_ports"), (w_level2, "level2_ports")]).alias("likely_busy_score"),
            (F.col("dcfc_ports") + F.col("level2_ports")).alias("total_ports"),
        )

    def under_each(df: DataFrame) -> DataFrame:
        return functools.reduce(DataFrame.unionByName, [scored(df, k) for k in range(len(weightings))])

    order = BUSY_ORDER + [("id", "asc", "first")]
    leading = [top_k(scored(narrow, k), order, n).select("id") for k in range(len(weightings))]
    # At most n stations per weighting, so what derives from them can be broadcast.
    leaders = functools.reduce(DataFrame.union, leading).withColumnRenamed("id", "leader")
    listed = narrow.join(F.broadcast(leaders), F.col("id").eqNullSafe(F.col("leader")), "left_semi").checkpoint()

    pairs = under_each(narrow.groupBy("level2_ports", "dcfc_ports").agg(F.count(F.lit(1)).alias("stations")))
    keys = [k for k, _, _ in BUSY_ORDER]
    ahead = F.struct(*[F.col(f"p.{k}") for k in keys]) > F.struct(*[F.col(f"s.{k}") for k in keys])
    places = (
        under_each(listed).alias("s")
        .join(pairs.alias("p"), (F.col("s.weighting") == F.col("p.weighting")) & ahead, "left")
        .groupBy("s.weighting", "s.id")
        .agg(F.coalesce(F.sum("stations"), F.lit(0)).alias("better"))
    )
    lower = (
        narrow.alias("o")
        .join(F.broadcast(listed.select("id", "level2_ports", "dcfc_ports")).alias("s"), ["level2_ports", "dcfc_ports"])
        .where(F.col("o.id").isNull() & F.col("s.id").isNotNull() | (F.col("o.id") < F.col("s.id")))
        .groupBy("s.id")
        .agg(F.count(F.lit(1)).alias("lower"))
    )
    # A station without a numeric id is one of the listed, so ids are matched with null equal to null.
    same_place = (F.col("r.weighting") == F.col("p.weighting")) & F.col("r.id").eqNullSafe(F.col("p.id"))
    ranked = (
        under_each(listed).alias("r")
        .join(places.alias("p"), same_place)
        .join(lower.alias("l"), F.col("r.id").eqNullSafe(F.col("l.id")), "left")
        .select("r.*", "better", "lower")
    )
    rank = F.lit(1) + F.col("better") + F.coalesce("lower", F.lit(0))
    return ranked.select(
        "weighting", "dcfc_weight", "level2_weight", rank.cast("bigint").alias("busy_rank"),
        "id", "station_name", "city", "level2_ports", "dcfc_ports", "likely_busy_score",
    )


def county_coverage_gaps(scores: DataFrame) -> DataFrame:
    """Counties by ports per 1,000 EVs, with the ports each needs to reach the coverage of the whole state.

    The state's coverage counts the rows with EVs. A county's need is worked
    out in whole numbers, so no rounding adds or saves a port; counties
    without EVs need none. Equal gaps share a rank.
    """
    with_evs = F.col("ev_count") > 0
    totals = scores.where(with_evs).agg(F.sum("ports_total").alias("__p"), F.sum("ev_count").alias("__e"))
    wide = {c: F.col(c).cast("decimal(18,0)") for c in ("__p", "__e", "ev_count")}
    reach = F.ceil(wide["__p"] * wide["ev_count"] / wide["__e"])
    # The quotient is rounded to a few decimals, so settle the last port by multiplying back.
    needed = wide["__p"] * wide["ev_count"]
    enough = (reach - 1).cast("decimal(18,0)") * wide["__e"] >= needed
    short = reach.cast("decimal(18,0)") * wide["__e"] < needed
    target = (reach - enough.cast("int") + short.cast("int")).cast("bigint")
    gaps = scores.crossJoin(F.broadcast(totals)).select(
        "county", "ports_total", "ev_count", "ports_per_1000_evs",
        F.coalesce(positive_ratio("__p", "__e", 1000.0), F.lit(0.0)).alias("statewide_ports_per_1000_evs"),
        F.when(with_evs, F.greatest(target - F.col("ports_total"), F.lit(0))).otherwise(0).cast("bigint").alias("ports_needed"),
    )
    ranked = with_rank(gaps, [("ports_per_1000_evs", "asc", "first"), ("ports_needed", "desc", "last")], "gap_rank")
    columns = ["gap_rank", *gaps.columns]
    return sort_rows(ranked, [("gap_rank", "asc", "first"), ("county", "asc", "first")]).select(columns)


def lowest_known_county(crosswalk: DataFrame, county_dim: DataFrame) -> DataFrame:
    """``(zip, county)``: per ZIP the known county with the lowest code, as text."""
    known = zip_counties(crosswalk, county_dim, keep_unknown=False)
    best = known.groupBy("zip").agg(F.min(F.struct("county_fips", "county")).alias("__c"))
    return best.select("zip", F.col("__c.county").alias("county"))


def fill_missing_county(stations: DataFrame, crosswalk: DataFrame, county_dim: DataFrame) -> DataFrame:
    """Stations without a county take their ZIP's county (lowest code); region follows."""
    fill = lowest_known_county(crosswalk, county_dim).withColumnRenamed("county", "__zip_county")
    cols = stations.columns
    joined = stations.join(fill, "zip", "left")
    county = F.coalesce(F.col("county"), F.col("__zip_county"))
    out = joined.withColumn("county", county).withColumn("region", F.coalesce("county", "city"))
    return out.select(*cols)


def unmatched_station_zips(stations: DataFrame, crosswalk: DataFrame, county_dim: DataFrame) -> DataFrame:
    """ZIPs (null one group) whose stations get no known county, with row and port counts."""
    known_zips = zip_counties(crosswalk, county_dim, keep_unknown=False).select("zip").distinct()
    lost = stations.join(known_zips, "zip", "left_anti")
    return lost.groupBy("zip").agg(
        F.count(F.lit(1)).cast("bigint").alias("stations"),
        F.sum(F.col("ev_level2_evse_num") + F.col("ev_dc_fast_num")).cast("bigint").alias("ports_total"),
    )


def zip_crosswalk_conflicts(crosswalk: DataFrame, county_dim: DataFrame) -> DataFrame:
    """ZIPs listed under more than one distinct code: the codes, row count and known codes."""
    codes = county_dim.select(F.col("county_fips").alias("__code")).distinct()
    per_code = crosswalk.groupBy("zip", "county_fips").agg(F.count(F.lit(1)).alias("n"))
    flagged = per_code.join(codes, per_code.county_fips == codes.__code, "left").select(
        "zip", "county_fips", "n", F.col("__code").isNotNull().cast("int").alias("is_known")
    )
    per_zip = flagged.groupBy("zip").agg(
        F.array_sort(F.collect_list("county_fips")).alias("codes"),
        F.sum("n").cast("bigint").alias("rows"),
        F.sum("is_known").cast("int").alias("known"),
    )
    return per_zip.where(F.size("codes") > 1)


def rejected_ev_count_rows(ev_counts: DataFrame, county_dim: DataFrame) -> DataFrame:
    """EV-count rows the demand join drops (unknown county) or counts as zero (bad count)."""
    ev = validated_ev_counts(ev_counts).withColumn("__key", name_key("county"))
    known = county_dim.select(F.lower("county").alias("__known")).distinct()
    joined = ev.join(known, ev["__key"] == known["__known"], "left")
    reason = F.when(F.col("__known").isNull(), "unknown_county").when(to_number("ev_count").isNull(), "bad_count")
    return joined.select("county", "ev_count", reason.alias("reason")).where(F.col("reason").isNotNull())


# Largest county table the sequential allocation accepts. The table has one
# row per county with EV counts (58 for one state, about 3,200 nationally),
# so the bound holds whatever the station volume.
ALLOCATION_MAX_COUNTIES = 100_000

ALLOCATION_SCHEMA = "step int, county string, score double"


def greedy_dcfc_allocation(
    scores: DataFrame, budget: int = 100, w_gap: float = W_GAP, w_demand: float = W_DEMAND
) -> DataFrame:
    """Place ``budget`` new DCFC ports one at a time, each on the county scoring highest after the last.

    Every step rescales coverage with the new minimum and maximum, so each
    pick depends on all earlier ones and the loop is inherently sequential.
    It runs over the county table (one row per county, checked against
    ``ALLOCATION_MAX_COUNTIES``) inside one vectorised pandas task; the
    station data never reaches it, only the per-county scores Spark built.
    """
    import numpy as np
    import pandas as pd

    if budget < 0:
        raise ValueError("budget must not be negative")
    if scores.limit(ALLOCATION_MAX_COUNTIES + 1).count() > ALLOCATION_MAX_COUNTIES:
        raise ValueError(f"greedy allocation takes at most {ALLOCATION_MAX_COUNTIES} county rows")

    def allocate(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("county", kind="stable", na_position="last").reset_index(drop=True)
        ports = pdf["ports_total"].to_numpy(dtype="float64").copy()
        evs = pdf["ev_count"].to_numpy(dtype="float64")
        ev_lo, ev_hi = evs.min(), evs.max()
        ev_norm = (evs - ev_lo) / (ev_hi - ev_lo) if ev_hi > ev_lo else np.zeros_like(evs)
        has_evs = evs > 0
        safe_evs = np.where(has_evs, evs, 1.0)
        steps, counties, picked = [], [], []
        for step in range(1, budget + 1):
            cov = np.where(has_evs, ports / safe_evs * 1000.0, 0.0)
            lo, hi = cov.min(), cov.max()
            cov_norm = (cov - lo) / (hi - lo) if hi > lo else np.zeros_like(cov)
            score = w_gap * (1.0 - cov_norm) + w_demand * ev_norm
            best = int(np.argmax(score))
            steps.append(step)
            counties.append(pdf.at[best, "county"])
            picked.append(float(score[best]))
            ports[best] += 1.0
        return pd.DataFrame({"step": pd.Series(steps, dtype="int32"), "county": counties, "score": picked})

    narrow = scores.select("county", "ports_total", "ev_count")
    if budget == 0:
        return narrow.sparkSession.createDataFrame([], ALLOCATION_SCHEMA)
    return narrow.groupBy(F.lit(0).alias("__all")).applyInPandas(allocate, ALLOCATION_SCHEMA)
