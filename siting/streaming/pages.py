"""Continuous ingest of fetch pages and a live region summary.

Both jobs read the landing folder as a file stream with the declared page
schema, process whatever has arrived (``availableNow``) and keep their
progress in a checkpoint folder, so a stopped job restarts where it left
off. Pages may arrive in any order and batching, late retries included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siting.functions import rounded_share
from siting.plans.stations import station_contribution
from siting.sources.outputs import committed_versions, new_version, read_output, write_output
from siting.sources.pages import (
    INGESTED_COLUMNS,
    QUARANTINE_COLUMNS,
    page_records,
    parse_pages,
    split_pages,
)
from siting.sources.schemas import STATION_FIELDS, STATION_PAGES

# Files taken per micro-batch; bounds the work of one batch on a large backlog.
FILES_PER_BATCH = 64


def read_page_stream(
    spark: SparkSession, source: str, files_per_batch: int = FILES_PER_BATCH, file_pattern: str | None = None
) -> DataFrame:
    """The landing folder as a page stream with a declared schema; ``file_pattern`` picks its files by name."""
    reader = spark.readStream.schema(STATION_PAGES).option("maxFilesPerTrigger", files_per_batch)
    if file_pattern is not None:
        reader = reader.option("pathGlobFilter", file_pattern)
    return reader.parquet(source)


def stream_station_pages(
    spark: SparkSession,
    source: str,
    out_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    file_pattern: str | None = None,
) -> DataFrame:
    """Append each accepted page's flat station rows exactly once; quarantine the rest.

    One query parses each page once and writes both its kept station rows
    and, for a page without records, the quarantined page, to
    ``<out_dir>/ingested`` partitioned by ``kind`` (``station`` or
    ``quarantine``). Spark's file sink commits each batch whole and only
    once, even across a restart. Returns the flat station rows read back.
    """
    pages = read_page_stream(spark, source, files_per_batch, file_pattern)
    query = (
        split_pages(pages)
        .writeStream.format("parquet")
        .partitionBy("kind")
        .option("path", f"{out_dir}/ingested")
        .option("checkpointLocation", f"{checkpoint_dir}/ingested")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return streamed_stations(spark, out_dir)


def streamed_stations(spark: SparkSession, out_dir: str) -> DataFrame:
    """The flat station rows the stream has committed."""
    return spark.read.parquet(f"{out_dir}/ingested").where(F.col("kind") == "station").select(*INGESTED_COLUMNS)


def streamed_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """The quarantined pages the stream has committed."""
    return spark.read.parquet(f"{out_dir}/ingested").where(F.col("kind") == "quarantine").select(*QUARANTINE_COLUMNS)


# Per station: the key of its latest record and what that record adds to the summary.
STATION_STATE = ["run_started_at", "fetched_at", "counted", "region", "level2", "dcfc"]
STATIONS = "region_stations"
REGION_TOTALS = "region_totals"
TOTALS_SCHEMA = "region string, level2_ports bigint, dcfc_ports bigint"


def latest_contributions(pages: DataFrame, fuel: str = "ELEC", state: str = "CA", status: str = "E") -> DataFrame:
    """Per station in ``pages``, its latest record's key and what that record adds to the region summary."""
    records = page_records(parse_pages(pages), ["run_started_at", "fetched_at"]).where(F.col("id").isNotNull())
    as_text = records.select(
        "id", "run_started_at", "fetched_at",
        *[F.col(c).cast("string").alias(c) for c in STATION_FIELDS if c != "id"], "fuel_type_code",
    )
    return _latest(station_contribution(as_text, fuel, state, status).select("id", *STATION_STATE))


def _latest(stations: DataFrame) -> DataFrame:
    best = stations.groupBy("id").agg(F.max(F.struct(*STATION_STATE)).alias("__s"))
    return best.select("id", *[F.col(f"__s.{c}").alias(c) for c in STATION_STATE])


def _batch_of(path: str) -> int:
    return int(path.rsplit("/", 1)[-1].split("-", 1)[0])


def update_region_summary(
    spark: SparkSession, pages: DataFrame, out_dir: str, batch_id: int, fuel: str, state: str, status: str
) -> None:
    """Bring the stations up to date with one batch of pages and commit them with the region totals.

    The stations come from the newest version that an earlier batch committed,
    so a batch that runs again after a failure ends in the same tables.
    """
    stations = latest_contributions(pages, fuel, state, status)
    earlier = [p for p in committed_versions(spark, out_dir, STATIONS) if _batch_of(p) < batch_id]
    if earlier:
        stations = _latest(spark.read.parquet(earlier[-1]).unionByName(stations))
    version = f"{batch_id:012d}-{new_version()}"
    written = write_output(stations, out_dir, STATIONS, version=version)
    totals = spark.read.parquet(written).where("counted").groupBy("region").agg(
        F.sum("level2").alias("level2_ports"), F.sum("dcfc").alias("dcfc_ports")
    )
    write_output(totals, out_dir, REGION_TOTALS, version=version)


def stream_region_summary(
    spark: SparkSession,
    source: str,
    out_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    file_pattern: str | None = None,
    fuel: str = "ELEC",
    state: str = "CA",
    status: str = "E",
) -> DataFrame:
    """Keep the region summary of the current open stations up to date as pages stream in.

    A station updated by a later run counts with its latest values only; one
    whose latest record is not open, or cannot be mapped, drops out. Every
    micro-batch reduces its records to one per station, merges them into the
    stored stations (a narrow row each) and commits both the stations and the
    region totals as new versions under ``out_dir``. All of it runs on Spark's
    own operators. Returns the newest summary.
    """
    query = (
        read_page_stream(spark, source, files_per_batch, file_pattern)
        .writeStream.foreachBatch(
            lambda pages, batch_id: update_region_summary(spark, pages, out_dir, batch_id, fuel, state, status)
        )
        .option("checkpointLocation", f"{checkpoint_dir}/region_summary")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return region_summary_from_totals(spark, out_dir)


def region_summary_from_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """The region summary columns from the newest committed region totals."""
    if committed_versions(spark, out_dir, REGION_TOTALS):
        totals = read_output(spark, out_dir, REGION_TOTALS)
    else:
        totals = spark.createDataFrame([], TOTALS_SCHEMA)
    out = totals.select(
        "region",
        F.col("level2_ports").alias("level2_ports"),
        F.col("dcfc_ports").alias("dcfc_ports"),
        (F.col("level2_ports") + F.col("dcfc_ports")).alias("ports_total"),
    )
    out = out.withColumn("dcfc_share", rounded_share("dcfc_ports", "ports_total"))
    return out.orderBy(F.col("ports_total").desc_nulls_last())
