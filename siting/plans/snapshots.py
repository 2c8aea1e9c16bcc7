"""Refresh runs over time: run audits, the current station table and run-to-run changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siting.sources.outputs import committed_versions, read_output, write_output
from siting.sources.pages import all_page_records, parse_pages, whole_number
from siting.sources.schemas import STATION_FIELDS

SNAPSHOT_FIELDS = ["station_name", "fuel_type_code"] + [c for c in STATION_FIELDS if c not in ("id", "station_name")]
CURRENT_COLUMNS = ["id", "last_run"] + SNAPSHOT_FIELDS
CURRENT_TABLE = "current_stations"
MERGED_PAGES = "merged_pages"


def fetch_run_audit(pages: DataFrame) -> DataFrame:
    """Per refresh run: pages, good pages, records, distinct ids, reported total, repeats, completeness.

    Bodies are parsed once; each page contributes its distinct ids as a
    bounded array, and one aggregate per run counts everything. Repeated
    bodies are compared by SHA-256 digest instead of shuffling the text.
    Page ids are taken as unique, as the page table promises.
    """
    return audit_parsed_pages(parse_pages(pages))


def audit_parsed_pages(parsed: DataFrame) -> DataFrame:
    """``fetch_run_audit`` over pages already run through ``parse_pages``; ``body`` may be any digest of the text."""
    # A good page is one whose body parsed to a station array (see page_records).
    ok = F.col("__json.fuel_stations").isNotNull()
    per_page = parsed.select(
        "run_started_at",
        "page_id",
        ok.alias("ok"),
        F.when(ok, F.col("__json.n_records")).alias("n_records"),
        F.when(ok, whole_number(F.col("__json.total_results"))).alias("total"),
        F.when(ok, F.sha2("body", 256)).alias("digest"),
        F.when(ok, F.array_distinct(F.transform("__json.fuel_stations", lambda s: whole_number(s["id"])))).alias("ids"),
    )
    rows = per_page.select("*", F.posexplode_outer("ids").alias("pos", "station_id"))
    # Page ids are unique, so each page is counted on its first exploded row;
    # only station ids and body digests need distinct counts.
    first = F.col("pos").isNull() | (F.col("pos") == 0)
    per_run = rows.groupBy("run_started_at").agg(
        F.sum(first.cast("long")).alias("pages"),
        F.sum((first & F.col("ok")).cast("long")).alias("ok_pages"),
        F.coalesce(F.sum(F.when(first, F.col("n_records"))), F.lit(0)).cast("bigint").alias("records"),
        F.count_distinct("station_id").cast("bigint").alias("distinct_ids"),
        F.max("total").alias("reported_total"),
        F.count_distinct(F.when(first, F.col("digest"))).cast("bigint").alias("distinct_bodies"),
    )
    return per_run.select(
        "run_started_at",
        "pages",
        "ok_pages",
        "records",
        "distinct_ids",
        "reported_total",
        (F.col("ok_pages") - F.col("distinct_bodies")).alias("repeated_pages"),
        F.when(F.col("reported_total").isNotNull(), F.col("distinct_ids") >= F.col("reported_total")).alias(
            "complete"
        ),
    )


def latest_per_station(records: DataFrame, keys: list[str]) -> DataFrame:
    """Per station id the record with the greatest ``keys`` (compared in order).

    ``max`` over a struct led by the keys is an aggregate with a partial
    step, so repeated stations collapse before the shuffle.
    """
    fields = [c for c in records.columns if c not in keys and c != "id"]
    best = records.groupBy("id").agg(F.max(F.struct(*keys, *fields)).alias("__r"))
    return best.select("id", *[F.col(f"__r.{c}").alias(c) for c in keys + fields])


def _run_records(pages: DataFrame) -> DataFrame:
    recs = all_page_records(pages).where(F.col("id").isNotNull())
    return recs.select(
        "id", F.col("run_started_at").alias("last_run"), F.col("fetched_at").alias("last_fetched_at"), *SNAPSHOT_FIELDS
    )


def page_mark() -> Column:
    """A hash that tells a page from every other and from its own earlier content."""
    return F.xxhash64("page_id", "run_started_at", "fetched_at", "http_status", "body")


def page_marks(pages: DataFrame) -> DataFrame:
    """``(run_started_at, mark)`` per page: what a job remembers of the pages it has taken in."""
    return pages.select("run_started_at", page_mark().alias("mark"))


def page_differences(marks: DataFrame, known: DataFrame) -> DataFrame:
    """Marks that are not in both tables equally often; ``side`` is above 0 for new pages and below 0 for vanished ones."""
    sides = marks.withColumn("side", F.lit(1)).unionByName(known.withColumn("side", F.lit(-1)))
    return sides.groupBy("run_started_at", "mark").agg(F.sum("side").alias("side")).where("side <> 0")


def merge_run(current: DataFrame | None, run: DataFrame) -> DataFrame:
    """Upsert one run's stations into the current table by id; later runs win, nothing is deleted."""
    both = run if current is None else current.unionByName(run)
    return latest_per_station(both, ["last_run", "last_fetched_at"]).select(
        "id", "last_run", "last_fetched_at", *SNAPSHOT_FIELDS
    )


def merge_station_snapshots(spark: SparkSession, pages: DataFrame, out_dir: str) -> DataFrame:
    """Merge all pages not merged before into the current station table under ``out_dir``.

    Pages are told apart by a hash, so a run that arrives late and a retried
    page of an older run count too; a station keeps its latest record in
    whatever order runs arrive. The list of merged pages is written after the
    table: a job that stops in between merges those pages again, which changes
    nothing. Without new pages nothing is written. If a merged page has
    changed or gone, the table is built anew from what is there. Returns the
    current table, one row per id.
    """
    marks, current = page_marks(pages), None
    if committed_versions(spark, out_dir, MERGED_PAGES):
        differing = page_differences(marks, read_output(spark, out_dir, MERGED_PAGES)).checkpoint()
        if differing.isEmpty():
            return read_output(spark, out_dir, CURRENT_TABLE).select(*CURRENT_COLUMNS)
        if differing.where("side < 0").isEmpty():
            current = read_output(spark, out_dir, CURRENT_TABLE)
            new = differing.select("mark").distinct()
            pages = pages.withColumn("mark", page_mark()).join(new, "mark", "left_semi").drop("mark")
    write_output(merge_run(current, _run_records(pages)), out_dir, CURRENT_TABLE)
    write_output(marks, out_dir, MERGED_PAGES)
    return read_output(spark, out_dir, CURRENT_TABLE).select(*CURRENT_COLUMNS)


def current_stations(pages: DataFrame) -> DataFrame:
    """The current table computed in one pass: per id the latest run, then latest fetch."""
    return merge_run(None, _run_records(pages)).select(*CURRENT_COLUMNS)


def station_snapshot_changes(pages: DataFrame) -> DataFrame:
    """Stations added, removed, or with changed status or port counts between consecutive runs.

    Each station's state in a run (its record from the run's latest fetch)
    is emitted twice: as the "after" side of its own run and as the "before"
    side of the next run. One aggregate per (run, station) then pairs the
    two sides, so the pages are parsed once and shuffled once.
    """
    recs = all_page_records(pages).where(F.col("id").isNotNull())
    per_run = recs.groupBy("run_started_at", "id").agg(
        F.max(F.struct("fetched_at", "status_code", "ev_level2_evse_num", "ev_dc_fast_num")).alias("__r")
    )
    # One row per run, from the page metadata (no body parse): a handful of
    # timestamps, so ordering them in one partition is cheap.
    order = Window.orderBy("run_started_at")
    runs = pages.select("run_started_at").distinct().select(
        "run_started_at",
        F.lag("run_started_at").over(order).alias("prev_run"),
        F.lead("run_started_at").over(order).alias("next_run"),
    )
    state = per_run.join(F.broadcast(runs), "run_started_at").select(
        "id",
        "run_started_at",
        "prev_run",
        "next_run",
        F.struct(
            F.col("__r.status_code").alias("status"),
            F.col("__r.ev_level2_evse_num").alias("level2"),
            F.col("__r.ev_dc_fast_num").alias("dcfc"),
        ).alias("values"),
    )
    sides = F.array(
        F.struct(
            F.when(F.col("prev_run").isNotNull(), F.col("run_started_at")).alias("run"),
            F.lit(False).alias("before"),
            F.col("values").alias("values"),
        ),
        F.struct(F.col("next_run").alias("run"), F.lit(True).alias("before"), F.col("values").alias("values")),
    )
    emitted = state.select("id", F.explode(sides).alias("__side")).where(F.col("__side.run").isNotNull())
    paired = emitted.groupBy(F.col("__side.run").alias("run_started_at"), "id").agg(
        F.max(F.when(F.col("__side.before"), F.col("__side.values"))).alias("b"),
        F.max(F.when(~F.col("__side.before"), F.col("__side.values"))).alias("a"),
    )
    differs = (
        ~F.col("b.status").eqNullSafe(F.col("a.status"))
        | ~F.col("b.level2").eqNullSafe(F.col("a.level2"))
        | ~F.col("b.dcfc").eqNullSafe(F.col("a.dcfc"))
    )
    change = F.when(F.col("b").isNull(), "added").when(F.col("a").isNull(), "removed").when(differs, "changed")
    out = paired.select(
        "run_started_at",
        "id",
        change.alias("change"),
        F.col("b.status").alias("status_before"),
        F.col("a.status").alias("status_after"),
        F.col("b.level2").alias("level2_before"),
        F.col("a.level2").alias("level2_after"),
        F.col("b.dcfc").alias("dcfc_before"),
        F.col("a.dcfc").alias("dcfc_after"),
    )
    return out.where(F.col("change").isNotNull())
