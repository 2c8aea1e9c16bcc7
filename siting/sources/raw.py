"""Raw snapshots: each refresh run's station records exactly as the feed sent them.

A run's snapshot is the folder ``<out_dir>/raw_snapshots/run=<start>``, the
start in microseconds since 1970 in UTC. Its files hold one JSON document
``{"fuel_stations": [...]}`` per line, one for each page. Records keep every
key the feed sent, known or not, so fields that the flat table ignores today
can still be read later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from siting.sources.outputs import _fs, new_version, put_back, put_in_place
from siting.sources.pages import parse_pages, typed_station_fields
from siting.sources.schemas import PAGE_STATION_TEXT, STATION_FIELDS

SNAPSHOTS = "raw_snapshots"
SNAPSHOT_COLUMNS = ["run_started_at"] + STATION_FIELDS


def raw_envelopes(pages: DataFrame) -> DataFrame:
    """``(run, value)``: one line of JSON per accepted page with a station array, elements that are objects only.

    Line breaks between the tokens of a page become spaces; inside a JSON text
    they are always escaped.
    """
    accepted = parse_pages(pages).where(F.col("__json.fuel_stations").isNotNull())
    elements = F.from_json("body", "fuel_stations array<string>")["fuel_stations"]
    objects = F.filter(elements, lambda e: F.json_object_keys(e).isNotNull())
    line = F.concat(F.lit('{"fuel_stations": ['), F.array_join(objects, ", "), F.lit("]}"))
    return accepted.select(F.unix_micros("run_started_at").alias("run"), F.translate(line, "\r\n", "  ").alias("value"))


def save_raw_snapshots(spark: SparkSession, pages: DataFrame, out_dir: str) -> None:
    """Save the snapshot of every run in ``pages``, each replacing that run's earlier one whole.

    ``pages`` must hold all pages of the runs it has. Snapshots of other runs
    stay as they are, so a refresh saves its own run without touching the rest.
    """
    out_dir, version = out_dir.rstrip("/"), new_version()
    staged = f"{out_dir}/_staging/{SNAPSHOTS}/{version}"
    # Rows of a run stay in the tasks that parsed them: a file per task and run, no shuffle.
    raw_envelopes(pages).write.mode("errorifexists").partitionBy("run").option("encoding", "UTF-8").text(staged)
    fs, folder = _fs(spark, staged)
    for status in fs.listStatus(folder):
        run = status.getPath().getName()
        if run.startswith("run="):
            name = f"{SNAPSHOTS}/{run}"
            put_back(spark, out_dir, name)
            put_in_place(spark, f"{staged}/{run}", f"{out_dir}/{name}", f"{out_dir}/_replaced/{name}/{version}")


def read_raw_snapshots(spark: SparkSession, out_dir: str) -> DataFrame:
    """The flat station table from the saved snapshots alone: one row per record, repeats included."""
    schema = T.StructType(
        [T.StructField("fuel_stations", T.ArrayType(PAGE_STATION_TEXT)), T.StructField("run", T.LongType())]
    )
    path = f"{out_dir.rstrip('/')}/{SNAPSHOTS}"
    fs, folder = _fs(spark, path)
    saved = spark.read.schema(schema).json(path) if fs.exists(folder) else spark.createDataFrame([], schema)
    records = saved.select(F.timestamp_micros("run").alias("run_started_at"), F.explode("fuel_stations").alias("__s"))
    return records.select("run_started_at", *typed_station_fields(F.col("__s"))).select(*SNAPSHOT_COLUMNS)
