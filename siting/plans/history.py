"""Station history: one row per version of a station, and the reports that follow it from run to run.

A version is a stretch of refresh runs over which a station's record keeps all
its values. It ends at the first run that holds the station with other values,
or that lacks it although its fetch was complete; a run that lost pages closes
no station.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siting.functions import null_if_token, weighted_score
from siting.operators.columns import normalize_headers
from siting.plans import supply
from siting.plans.snapshots import SNAPSHOT_FIELDS, audit_parsed_pages, page_differences, page_marks
from siting.plans.stations import station_contribution
from siting.sources.outputs import committed_versions, read_output, write_output
from siting.sources.pages import page_records, parse_pages

HISTORY_FIELDS = ["fuel_type_code"] + [c for c in SNAPSHOT_FIELDS if c != "fuel_type_code"]
HISTORY_COLUMNS = ["id", "valid_from", "valid_to"] + HISTORY_FIELDS
HISTORY = "station_history"
KNOWN_PAGES = "known_pages"


def records_by_run(parsed: DataFrame) -> DataFrame:
    """``(run_started_at, id, record)``: each station's last fetched record in every run of the parsed pages."""
    records = page_records(parsed, ["page_id", "run_started_at", "fetched_at"]).where(F.col("id").isNotNull())
    return records.groupBy("run_started_at", "id").agg(
        F.max(F.struct("fetched_at", "page_id", F.struct(*HISTORY_FIELDS).alias("record")))["record"].alias("record")
    )


def extend_history(history: DataFrame | None, pages: DataFrame, since=None) -> DataFrame:
    """The history after the runs in ``pages``, which must hold all pages of all runs from ``since`` on.

    ``history`` covers the runs before; what it says of later ones is dropped
    first: versions begun since then go, and versions ended since then are open
    again. So a new run, a late page of an old run and a rebuild (no history)
    all take the same steps and end in the same table. Closed versions are
    copied as they are; only open ones and the new records are shuffled, by
    station.
    """
    # Bodies are parsed once; of their text only equality matters from here on.
    parsed = parse_pages(pages).withColumn("body", F.sha2("body", 256)).checkpoint()
    seen = records_by_run(parsed).select("id", F.col("run_started_at").alias("run"), F.lit(None).cast("timestamp").alias("begun"), "record")
    closed = None
    if history is not None:
        before = history.where(F.col("valid_from") < F.lit(since))
        ended = F.coalesce(F.col("valid_to") < F.lit(since), F.lit(False))
        closed = before.where(ended).select(*HISTORY_COLUMNS)
        # An open version stands for a sighting just before the new runs.
        held = before.where(~ended).select(
            "id", F.lit(None).cast("timestamp").alias("run"), F.col("valid_from").alias("begun"),
            F.struct(*HISTORY_FIELDS).alias("record"),
        )
        seen = seen.unionByName(held)

    versions = _versions(seen, _next_complete(audit_parsed_pages(parsed)))
    return versions if closed is None else closed.unionByName(versions)


def _next_complete(audit: DataFrame) -> DataFrame:
    """``(run, closing)`` for every run and for the time before all of them: the first complete run after it."""
    runs = audit.select(F.col("run_started_at").alias("run"), "complete")
    runs = runs.unionByName(runs.sparkSession.createDataFrame([(None, None)], runs.schema))
    # A row per refresh run, so one ordered partition is fine.
    later = Window.orderBy(F.desc_nulls_last("run")).rowsBetween(Window.unboundedPreceding, -1)
    return runs.select("run", F.min(F.when(F.col("complete"), F.col("run"))).over(later).alias("closing"))


def _versions(seen: DataFrame, closing: DataFrame) -> DataFrame:
    """Join the sightings (id, run, begun, record) of each station into versions.

    A station has at most one sighting per run, so its window stays small
    however often pages repeat.
    """
    order = Window.partitionBy("id").orderBy(F.asc_nulls_first("run"))
    rows = seen.alias("s").join(closing.alias("c"), F.col("s.run").eqNullSafe(F.col("c.run")), "left")
    rows = rows.select("id", "s.run", "begun", "record", "closing").select(
        "*",
        F.row_number().over(order).alias("place"),
        F.lead("run").over(order).alias("next_run"),
        F.lag("record").over(order).alias("record_before"),
        F.lag("closing").over(order).alias("closing_before"),
    )
    # A complete run at which the station is seen closes nothing, hence the strict comparison.
    goes_on = F.col("record").eqNullSafe(F.col("record_before")) & ~F.coalesce(
        F.col("closing_before") < F.col("run"), F.lit(False)
    )
    starts = (F.col("place") == 1) | ~goes_on
    numbered = rows.withColumn("version", F.sum(starts.cast("int")).over(order))
    ends = F.least("closing", "next_run")  # what ends the version after its last sighting; least skips nulls
    return (
        numbered.groupBy("id", "version")
        .agg(
            F.min(F.coalesce("begun", "run")).alias("valid_from"),
            F.max(F.struct("place", ends.alias("valid_to")))["valid_to"].alias("valid_to"),
            F.max(F.struct("place", "record"))["record"].alias("record"),
        )
        .select("id", "valid_from", "valid_to", *[F.col(f"record.{c}").alias(c) for c in HISTORY_FIELDS])
    )


def station_history_job(spark: SparkSession, pages: DataFrame, out_dir: str) -> DataFrame:
    """Bring the written station history under ``out_dir`` up to date with ``pages`` and return it.

    Pages are compared with those known from earlier calls by a hash. Work
    begins at the earliest run with a new, changed or vanished page; runs
    before it are not parsed again, and without a difference nothing is
    written. The list of known pages is written after the history, so a job
    stopped in between repeats its step with the same result.
    """
    marks, history, since = page_marks(pages), None, None
    if committed_versions(spark, out_dir, KNOWN_PAGES):
        known = read_output(spark, out_dir, KNOWN_PAGES)
        history = read_output(spark, out_dir, HISTORY)
        differing = page_differences(marks, known)
        since = differing.agg(F.min("run_started_at")).first()[0]
        if since is None:
            return history
        pages = pages.where(F.col("run_started_at") >= F.lit(since))
    write_output(extend_history(history, pages, since), out_dir, HISTORY)
    write_output(marks, out_dir, KNOWN_PAGES)
    return read_output(spark, out_dir, HISTORY)


def run_numbers(pages: DataFrame) -> DataFrame:
    """``(run, number)``: the refresh runs in time order, from 1. One row per run, from the page metadata."""
    runs = pages.select(F.col("run_started_at").alias("run")).distinct()
    return runs.select("run", F.row_number().over(Window.orderBy("run")).alias("number"))


def network_reliability(history: DataFrame, runs: DataFrame) -> DataFrame:
    """Per charging network: how often its stations were out of service over all runs, and what is out now.

    A version counts once for every run it spans. That number is the
    difference of two run numbers, so no row per version and run is made.
    Open (``E``) and unavailable (``T``) electric stations of the state count.
    """
    status, last = F.col("status_code"), runs.agg(F.max("number").alias("last"))
    observed = history.where((F.col("fuel_type_code") == "ELEC") & (F.col("state") == "CA") & status.isin("E", "T"))
    # The ends of versions are runs; their numbers come from a table with a row per run.
    first = runs.select(F.col("run").alias("valid_from"), F.col("number").alias("first"))
    after = runs.select(F.col("run").alias("valid_to"), F.col("number").alias("after"))
    spans = observed.join(first, "valid_from").join(after, "valid_to", "left").crossJoin(F.broadcast(last))
    is_out = status == "T"
    is_out_now = is_out & F.col("valid_to").isNull()
    count = (F.coalesce("after", F.col("last") + 1) - F.col("first")).cast("bigint")
    ports = sum(F.coalesce(F.col(c), F.lit(0)) for c in ("ev_level2_evse_num", "ev_dc_fast_num"))
    nothing = F.lit(0).cast("bigint")
    totals = spans.groupBy("ev_network").agg(
        F.sum(count).alias("observations"),
        F.sum(F.when(is_out, count).otherwise(nothing)).alias("outages"),
        F.sum(is_out_now.cast("bigint")).alias("stations_out"),
        F.sum(F.when(is_out_now, ports).otherwise(nothing)).alias("ports_out"),
    )
    share = F.col("outages") / F.col("observations")
    return totals.select("ev_network", "observations", "outages", share.alias("outage_share"), "stations_out", "ports_out")


def coverage_history(
    history: DataFrame, runs: DataFrame, crosswalk: DataFrame, county_dim: DataFrame, ev_counts: DataFrame
) -> DataFrame:
    """The siting scores of every refresh run, and how ports and coverage changed since the run before.

    A version adds its ports to its county at the run where it begins and
    takes them away at the run where it ends; totals at a run are the sum of
    all such steps up to it. So the work follows the number of versions, not
    versions times runs, and only a county table per run is ever scored.
    """
    text = history.select("valid_from", "valid_to", *[F.col(c).cast("string").alias(c) for c in ["id"] + HISTORY_FIELDS])
    counted = station_contribution(text).where("counted")
    changes = counted.select(
        null_if_token("zip").alias("zip"),
        F.explode(F.array(*[
            F.struct(F.col(at).alias("run_started_at"), *[(sign * F.col(a)).alias(b) for a, b in
                     (("level2", "ev_level2_evse_num"), ("dcfc", "ev_dc_fast_num"))])
            for at, sign in (("valid_from", 1), ("valid_to", -1))
        ])).alias("step"),
    ).select("zip", "step.*").where(F.col("run_started_at").isNotNull())
    by = ["run_started_at"]
    steps = supply.county_supply(changes, crosswalk, county_dim, by)
    # The result has a row per run and EV-count row, so this product is no larger than what is asked for.
    each_run = normalize_headers(ev_counts).crossJoin(F.broadcast(runs.select(F.col("run").alias(by[0]))))
    demand = supply.supply_vs_demand(steps, each_run, county_dim, by)

    # EV-count rows may repeat; repeats have equal values, so numbering them is enough to tell them apart.
    repeats = Window.partitionBy(*by, "county", "ev_count").orderBy("county")
    row = Window.partitionBy("county", "ev_count", "copy").orderBy(*by)
    totals = demand.withColumn("copy", F.row_number().over(repeats)).select(
        *by, "county", "ev_count", *[F.sum(c).over(row).alias(c) for c in ("level2_ports", "dcfc_ports", "ports_total")]
    )
    # Scores read the county table twice (bounds, then rows).
    scores = supply.siting_scores(totals.checkpoint(), by=by).withColumn("copy", F.row_number().over(repeats))
    changed = {"ports_change": "ports_total", "coverage_change": "ports_per_1000_evs"}
    return scores.select(
        *by, *supply.SITING_COLUMNS, *[(F.col(c) - F.lag(c).over(row)).alias(name) for name, c in changed.items()]
    )


def busy_score_backtest(pages: DataFrame, watched: int = 25) -> DataFrame:
    """For every refresh run but the last, whether high likely-busy scores foretold outages in the next run.

    Counts the stations open in the run and open or out of service in the
    next, and the outages among them, in all and among the ``watched`` first.
    ``concordance`` is the chance that a station that went out had the higher
    score than one that stayed open, ties counting half. It comes from counts
    per score, so no pairs of stations are made.
    """
    next_run = Window.orderBy("run")  # a row per refresh run
    runs = run_numbers(pages).select("run", F.lead("run").over(next_run).alias("next_run")).where("next_run IS NOT NULL")
    records = records_by_run(parse_pages(pages)).select("id", F.col("run_started_at").alias("run"), "record.*")
    order = Window.partitionBy("id").orderBy("run")  # at most one row per run
    followed = records.select(
        "*", F.lead("run").over(order).alias("seen_next"), F.lead("status_code").over(order).alias("status_next")
    )
    was_open = (F.col("fuel_type_code") == "ELEC") & (F.col("state") == "CA") & (F.col("status_code") == "E")
    dcfc, level2 = (F.coalesce(c, F.lit(0).cast("bigint")) for c in ("ev_dc_fast_num", "ev_level2_evse_num"))
    tested = (
        followed.where(was_open & F.col("status_next").isin("E", "T"))
        .join(runs, "run")
        .where("seen_next = next_run")
        .select(
            "run", "id", dcfc.alias("dcfc"), (dcfc + level2).alias("ports"), (F.col("status_next") == "T").cast("bigint").alias("out"),
            weighted_score([(supply.W_DCFC, dcfc), (supply.W_LEVEL2, level2)]).alias("score"),
        )
        .checkpoint()
    )
    first = Window.partitionBy("run").orderBy(F.desc("score"), F.desc("dcfc"), F.desc("ports"), "id")
    watchlist = tested.withColumn("place", F.row_number().over(first)).where(F.col("place") <= watched)
    watchlist = watchlist.groupBy("run").agg(F.sum("out").alias("watchlist_outages"))

    per_score = tested.groupBy("run", "score").agg(F.count(F.lit(1)).alias("n"), F.sum("out").alias("out"))
    lower = Window.partitionBy("run").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    still_open = F.col("n") - F.col("out")
    beaten = F.coalesce(F.sum(still_open).over(lower), F.lit(0)) + still_open / 2
    totals = per_score.withColumn("won", F.col("out") * beaten).groupBy("run").agg(
        F.sum("n").alias("stations"), F.sum("out").alias("outages"), F.sum("won").alias("won")
    )
    pairs = F.col("outages").cast("double") * (F.col("stations") - F.col("outages"))
    none = F.lit(0).cast("bigint")
    return runs.join(totals, "run", "left").join(watchlist, "run", "left").select(
        F.col("run").alias("run_started_at"),
        *[F.coalesce(c, none).alias(c) for c in ("stations", "outages", "watchlist_outages")],
        F.when(pairs > 0, F.col("won") / pairs).alias("concordance"),
    )
