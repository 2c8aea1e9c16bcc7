"""Fetch pages: parsing, acceptance, flattening, quarantine and JSON envelopes.

A page row holds the raw response text of one feed request. Parsing uses a
declared schema (no inference) and reads every station field as text; JSON
numbers and lists arrive as their JSON text and are cast afterwards, so a
single odd value never voids a whole page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from siting.functions import join_connectors
from siting.sources.schemas import (
    ENVELOPE,
    PAGE_BODY,
    PAGE_STATION_FIELDS,
    PAGE_STATION_TEXT,
    PAGE_STATION_TYPES,
    STATION_FIELDS,
)

PAGE_COLUMNS = ["page_id", "run_started_at", "request_offset", "fetched_at", "http_status"]
EXPLODED_COLUMNS = ["page_id"] + PAGE_STATION_FIELDS
INGESTED_COLUMNS = ["page_id", "run_started_at"] + STATION_FIELDS
QUARANTINE_COLUMNS = ["page_id", "run_started_at", "request_offset", "http_status", "reason", "body"]

# A key that no page holds, placed after the page's own object.
_END = "end of page"
PARSED_BODY = T.StructType([T.StructField("page", PAGE_BODY), T.StructField(_END, T.BooleanType())])


def parse_pages(pages: DataFrame) -> DataFrame:
    """Page metadata plus ``__json`` (parsed body), ``__accepted`` and ``__reason``.

    A page is accepted when its status is 200 and its body is a JSON object.
    ``__reason`` is null for a page that yields a station array (empty
    allowed) and otherwise names the first problem: ``http_error``,
    ``no_body``, ``bad_json`` or ``no_stations``.

    The body is parsed as a value inside a larger object that ends with a key
    of its own: text after the body's object hides that key, which makes the
    page ``bad_json``. Single quotes and ``NaN``, which are no JSON, do too. A
    station array with elements that are no objects is read again, element by
    element. Those give no station, but ``n_records`` counts all elements.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    wrapped = F.concat(F.lit('{"page":'), F.col("body"), F.lit(f',"{_END}":true}}'))
    parsed = F.from_json(wrapped, PARSED_BODY, strict)
    elements = F.from_json("body", "fuel_stations array<string>", strict)["fuel_stations"]
    objects = F.filter(elements, lambda e: F.json_object_keys(e).isNotNull())
    one_by_one = F.transform(objects, lambda e: F.from_json(e, PAGE_STATION_TEXT))
    page = F.when(F.col(f"__page.{_END}"), F.col("__page.page"))
    stations = F.coalesce(F.array_compact(page["fuel_stations"]), F.when(page.isNotNull(), one_by_one))
    n_records = F.coalesce(F.array_size(page["fuel_stations"]), F.when(page.isNotNull(), F.array_size(elements)))

    has_array = F.col("__json.fuel_stations").isNotNull()
    is_object = F.col("__json").isNotNull()
    ok_status = F.col("http_status") == 200
    body_present = F.col("body").isNotNull()
    reason = (
        F.when(~ok_status | F.col("http_status").isNull(), F.lit("http_error"))
        .when(~body_present, F.lit("no_body"))
        .when(~is_object, F.lit("bad_json"))
        .when(~has_array, F.lit("no_stations"))
    )
    with_page = pages.withColumn("__page", F.when(ok_status & body_present, parsed))
    fields = {"total_results": page["total_results"], "n_records": n_records, "fuel_stations": stations}
    with_json = with_page.withColumn(
        "__json", F.when(page.isNotNull(), F.struct(*[c.alias(name) for name, c in fields.items()]))
    ).drop("__page")
    return with_json.withColumn("__accepted", ok_status & body_present & is_object).withColumn("__reason", reason)


def whole_number(text: Column) -> Column:
    """JSON number text as a bigint, also when written like ``4.0``; null for other values."""
    exact = text.try_cast("decimal(38,9)")
    return F.coalesce(text.try_cast("bigint"), F.when(exact == F.floor(exact), exact.try_cast("bigint")))


def typed_station_fields(record: Column) -> list[Column]:
    """Cast the text fields of a parsed station object to their declared types."""
    out = []
    for name, dtype in PAGE_STATION_TYPES:
        field = record[name]
        if name == "ev_connector_types":
            out.append(join_connectors(field).alias(name))
        elif dtype.typeName() == "string":
            out.append(field.alias(name))
        elif dtype.typeName() == "long":
            out.append(whole_number(field).alias(name))
        else:
            out.append(field.try_cast(dtype).alias(name))
    return out


def page_records(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """One row per station object of each accepted page, page columns ``keep`` first.

    No filter on the page: ``__json`` is only parsed for status-200 pages
    with a body, and only a JSON object yields a station array, so the
    generator alone keeps exactly the accepted pages' stations. The outer
    generator plus a test on its position (null only for the filler row of
    a page without stations) avoids the filters Spark would otherwise infer
    below a plain explode; like a filter on the reject reason, those would
    repeat the parse of every body.
    """
    exploded = parsed.select(*keep, F.posexplode_outer("__json.fuel_stations").alias("__pos", "__s"))
    stations = exploded.where(F.col("__pos").isNotNull())
    return stations.select(*keep, *typed_station_fields(F.col("__s")))


def explode_station_pages(pages: DataFrame) -> DataFrame:
    """All station records of accepted pages, every known field, no filtering."""
    return page_records(parse_pages(pages), ["page_id"]).select(*EXPLODED_COLUMNS)


def ingest_station_pages(
    pages: DataFrame, fuel: str = "ELEC", state: str = "CA", status: str = "E"
) -> DataFrame:
    """The flat station table: open electric stations of the state, one row per station per page."""
    return ingest_parsed_pages(parse_pages(pages), fuel, state, status)


def ingest_parsed_pages(
    parsed: DataFrame, fuel: str = "ELEC", state: str = "CA", status: str = "E"
) -> DataFrame:
    """``ingest_station_pages`` over pages already run through ``parse_pages``."""
    records = page_records(parsed, ["page_id", "run_started_at"])
    kept = records.where(
        (F.col("fuel_type_code") == fuel) & (F.col("state") == state) & (F.col("status_code") == status)
    )
    return kept.select(*INGESTED_COLUMNS)


def split_pages(pages: DataFrame, fuel: str = "ELEC", state: str = "CA", status: str = "E") -> DataFrame:
    """Flat station rows and quarantined pages from one parse, tagged by ``kind``.

    ``kind`` is ``station`` for a kept station of an accepted page (columns
    as ``ingest_station_pages``) and ``quarantine`` for a page without
    station records (columns as ``malformed_page_quarantine``); the other
    kind's columns are null. The filter sits above the outer generator and
    mixes page and station columns, so Spark cannot push it below the parse.
    """
    parsed = parse_pages(pages)
    pages_out = parsed.select(
        *PAGE_COLUMNS,
        F.col("__reason").alias("reason"),
        F.when(F.col("__reason").isNotNull(), F.col("body")).alias("body"),
        F.col("__json.fuel_stations").alias("__stations"),
    )
    exploded = pages_out.select(
        *PAGE_COLUMNS, "reason", "body", F.posexplode_outer("__stations").alias("__pos", "__s")
    )
    is_station = F.col("__pos").isNotNull()
    kept = (
        is_station
        & (F.col("__s.fuel_type_code") == fuel)
        & (F.col("__s.state") == state)
        & (F.col("__s.status_code") == status)
    )
    rows = exploded.where(F.coalesce(kept, F.lit(False)) | (~is_station & F.col("reason").isNotNull()))
    typed = zip(PAGE_STATION_FIELDS, typed_station_fields(F.col("__s")))
    station_fields = [c for name, c in typed if name in STATION_FIELDS]
    return rows.select(
        F.when(is_station, F.lit("station")).otherwise(F.lit("quarantine")).alias("kind"),
        *PAGE_COLUMNS,
        "reason",
        "body",
        *station_fields,
    )


def all_page_records(pages: DataFrame) -> DataFrame:
    """Every station record of accepted pages with its page's run and fetch time, unfiltered."""
    records = page_records(parse_pages(pages), ["page_id", "run_started_at", "fetched_at"])
    return records


def malformed_page_quarantine(pages: DataFrame) -> DataFrame:
    """Pages that give no station records, with the first reason and the body unchanged."""
    return quarantine_parsed_pages(parse_pages(pages))


def quarantine_parsed_pages(parsed: DataFrame) -> DataFrame:
    """``malformed_page_quarantine`` over pages already run through ``parse_pages``."""
    return parsed.where(F.col("__reason").isNotNull()).select(
        "page_id", "run_started_at", "request_offset", "http_status", F.col("__reason").alias("reason"), "body"
    )


def sink_station_pages(records: DataFrame, path: str) -> None:
    """Save flattened station records as JSON envelopes ``{"fuel_stations": [...]}``, one per page and line.

    Every record keeps its ``page_id``. A page holds at most one feed page of
    records, so every group is bounded by the feed's page size. Pages as the
    feed sent them are saved by ``siting.sources.raw.save_raw_snapshots``.
    """
    envelopes = records.groupBy("page_id").agg(F.collect_list(F.struct(*EXPLODED_COLUMNS)).alias("fuel_stations"))
    envelopes.select("fuel_stations").write.mode("errorifexists").option("encoding", "UTF-8").json(path)


def scan_station_pages(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read saved envelopes with a declared schema and flatten them to one row per record.

    Envelopes written by ``sink_station_pages`` hold one per line; set
    ``multi_line`` for a pretty-printed snapshot saved as one document.
    """
    env = spark.read.schema(ENVELOPE).option("multiLine", "true" if multi_line else "false").json(path)
    records = env.select(F.explode("fuel_stations").alias("__s"))
    return records.select(F.col("__s.page_id").cast("bigint").alias("page_id"), *typed_station_fields(F.col("__s"))).select(*EXPLODED_COLUMNS)
