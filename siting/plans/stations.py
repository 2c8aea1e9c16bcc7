"""Station-level plans: filtering, cleaning, parsing, expansion and deduplication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siting.functions import (
    normalize_city,
    normalize_county,
    null_if_token,
    to_count,
    to_number,
)
from siting.operators.columns import conform_columns, union_tagged
from siting.operators.rows import drop_null_rows, filter_all, repeat_labelled
from siting.sources.schemas import CLEAN_STATIONS, RAW_STATION_COLUMNS, STATION_FIELDS

CLEAN_COLUMNS = [f.name for f in CLEAN_STATIONS.fields]

# State map extent used by the dashboards, bounds included.
MAP_LATITUDE = (32.0, 42.0)
MAP_LONGITUDE = (-125.0, -114.0)


def filter_open_stations(raw: DataFrame, fuel: str = "ELEC", state: str = "CA", status: str = "E") -> DataFrame:
    """Raw rows that are electric, in the state and open; exact text, null matches nothing."""
    raw = conform_columns(raw, RAW_STATION_COLUMNS)
    return filter_all(raw, [F.col("fuel_type_code") == fuel, F.col("state") == state, F.col("status_code") == status])


def _parsed_coordinates(raw: DataFrame) -> DataFrame:
    return raw.select(
        "*",
        to_number(null_if_token("latitude")).alias("__lat"),
        to_number(null_if_token("longitude")).alias("__lon"),
    )


def clean_stations(raw: DataFrame) -> DataFrame:
    """Typed, mappable station rows with normalised place names and a region.

    Missing-value tokens read as null in every column; coordinates and port
    counts are parsed by the number rule; rows without coordinates are
    dropped; counts default to 0; county and city are trimmed and title
    cased (county also loses a `` county`` suffix); region is county, else
    city. Repeated rows stay.
    """
    raw = _parsed_coordinates(conform_columns(raw, STATION_FIELDS))
    county = normalize_county("county")
    city = normalize_city("city")
    out = drop_null_rows(raw, ["__lat", "__lon"]).select(
        null_if_token("id").try_cast("bigint").alias("id"),
        null_if_token("station_name").alias("station_name"),
        null_if_token("status_code").alias("status_code"),
        null_if_token("ev_network").alias("ev_network"),
        null_if_token("ev_network_web").alias("ev_network_web"),
        city.alias("city"),
        county.alias("county"),
        null_if_token("state").alias("state"),
        null_if_token("zip").alias("zip"),
        F.col("__lat").alias("latitude"),
        F.col("__lon").alias("longitude"),
        to_count(null_if_token("ev_dc_fast_num")).alias("ev_dc_fast_num"),
        to_count(null_if_token("ev_level2_evse_num")).alias("ev_level2_evse_num"),
        F.coalesce(null_if_token("ev_connector_types"), F.lit("")).alias("ev_connector_types"),
        null_if_token("access_days_time").alias("access_days_time"),
        null_if_token("facility_type").alias("facility_type"),
        null_if_token("station_phone").alias("station_phone"),
    )
    return out.withColumn("region", F.coalesce("county", "city"))


def station_contribution(raw: DataFrame, fuel: str = "ELEC", state: str = "CA", status: str = "E") -> DataFrame:
    """What each raw row adds to the region summary, by the cleaning rules, without dropping rows.

    Adds ``counted`` (open, electric, in the state and mappable), ``region``,
    ``level2`` and ``dcfc``: the same values ``clean_stations`` and
    ``region_summary`` would give the row. Used where a row's effect must be
    known even when it stops counting.
    """
    raw = _parsed_coordinates(raw)
    is_open = (
        (F.col("fuel_type_code") == fuel) & (F.col("state") == state) & (F.col("status_code") == status)
    )
    mappable = F.col("__lat").isNotNull() & F.col("__lon").isNotNull()
    return raw.select(
        "*",
        F.coalesce(is_open & mappable, F.lit(False)).alias("counted"),
        F.coalesce(normalize_county("county"), normalize_city("city")).alias("region"),
        to_count(null_if_token("ev_level2_evse_num")).alias("level2"),
        to_count(null_if_token("ev_dc_fast_num")).alias("dcfc"),
    ).drop("__lat", "__lon")


def quarantine_unmappable_stations(raw: DataFrame) -> DataFrame:
    """The raw rows cleaning drops for missing coordinates, unchanged, with the reason."""
    raw = _parsed_coordinates(conform_columns(raw, RAW_STATION_COLUMNS))
    lat_missing, lon_missing = F.col("__lat").isNull(), F.col("__lon").isNull()
    reason = (
        F.when(lat_missing & lon_missing, "both").when(lat_missing, "latitude").otherwise("longitude")
    )
    return raw.where(lat_missing | lon_missing).select(*RAW_STATION_COLUMNS, reason.alias("reason"))


def parse_station_numbers(raw: DataFrame) -> DataFrame:
    """Coordinates and port counts of every raw row by the cleaning number rules; no row dropped."""
    raw = conform_columns(raw, RAW_STATION_COLUMNS)
    return raw.select(
        "id",
        to_number(null_if_token("latitude")).alias("latitude"),
        to_number(null_if_token("longitude")).alias("longitude"),
        to_count(null_if_token("ev_dc_fast_num")).alias("ev_dc_fast_num"),
        to_count(null_if_token("ev_level2_evse_num")).alias("ev_level2_evse_num"),
    )


def normalize_place_names(raw: DataFrame) -> DataFrame:
    """Every distinct raw city and county spelling, what cleaning makes of it, and its row count.

    Counting happens first (partial aggregation absorbs frequent names), so
    the normalisation runs once per distinct spelling, not once per row.
    """
    raw = conform_columns(raw, RAW_STATION_COLUMNS)
    spellings = {}
    for kind, normalize in (("city", normalize_city), ("county", normalize_county)):
        counts = raw.groupBy(F.col(kind).alias("raw")).agg(F.count(F.lit(1)).alias("rows"))
        spellings[kind] = counts.select("raw", normalize("raw").alias("normalized"), "rows")
    return union_tagged(spellings, "kind")


def ports_table(stations: DataFrame) -> DataFrame:
    """One row per charging port: Level 2 ports then DCFC ports of every cleaned row."""
    narrow = stations.select(
        F.col("id").alias("station_id"),
        "ev_network", "county", "city", "state", "latitude", "longitude",
        "ev_level2_evse_num", "ev_dc_fast_num",
    )
    ports = repeat_labelled(
        narrow,
        [("Level2", F.col("ev_level2_evse_num")), ("DCFC", F.col("ev_dc_fast_num"))],
        "level",
    )
    return ports.select("station_id", "level", "ev_network", "county", "city", "state", "latitude", "longitude")


def dedupe_stations(stations: DataFrame) -> DataFrame:
    """One cleaned row per station id: the least row, comparing columns in order.

    Comparison is column by column after ``id``, ascending, null first,
    numbers by value and text by code point, which is exactly Spark's
    ordering of a struct. ``min`` of that struct is an aggregate with a
    map-side partial step, so an id repeated millions of times collapses
    before the shuffle instead of landing in one task. The rule is
    idempotent and ignores how often a row repeats.
    """
    rest = [c for c in CLEAN_COLUMNS if c != "id"]
    best = stations.groupBy("id").agg(F.min(F.struct(*rest)).alias("__row"))
    return best.select("id", *[F.col(f"__row.{c}").alias(c) for c in rest])


def stations_in_map_extent(
    stations: DataFrame,
    latitude: tuple[float, float] = MAP_LATITUDE,
    longitude: tuple[float, float] = MAP_LONGITUDE,
) -> DataFrame:
    """Cleaned rows inside the map extent, bounds included."""
    return stations.where(
        F.col("latitude").between(latitude[0], latitude[1]) & F.col("longitude").between(longitude[0], longitude[1])
    )


def repair_locations(raw: DataFrame) -> DataFrame:
    """Every raw row with coordinates inside the map extent, where any can be found, and their ``location_source``.

    Tried in turn: the row's own coordinates (``given``), the longitude with
    its sign changed (``sign``), both exchanged (``swapped``), and the middle
    of the row's ZIP (``zip``): the medians of its ``given`` rows. Otherwise
    both are null (``none``). Coordinates stay text, as given where they were
    right, and all other columns are unchanged, so the result can be cleaned
    like the raw table. A median counts equal coordinates together, so it
    holds the distinct places of a ZIP, not its rows.
    """
    rows = _parsed_coordinates(conform_columns(raw, RAW_STATION_COLUMNS))
    lat, lon = F.col("__lat"), F.col("__lon")

    def point(latitude: Column, longitude: Column, source: str, as_text: tuple[Column, Column] | None = None) -> Column:
        text = as_text or (latitude.cast("string"), longitude.cast("string"))
        inside = latitude.between(*MAP_LATITUDE) & longitude.between(*MAP_LONGITUDE)
        return F.when(inside, F.struct(text[0].alias("latitude"), text[1].alias("longitude"), F.lit(source).alias("source")))

    own = point(lat, lon, "given", (F.col("latitude"), F.col("longitude")))
    found = F.coalesce(own, point(lat, -lon, "sign"), point(lon, lat, "swapped"))
    rows = rows.withColumn("__found", found).withColumn("__zip", null_if_token("zip"))
    given = rows.where((F.col("__found.source") == "given") & F.col("__zip").isNotNull())
    middles = given.groupBy("__zip").agg(F.median("__lat").alias("__mid_lat"), F.median("__lon").alias("__mid_lon"))
    placed = rows.join(middles, "__zip", "left").withColumn(
        "__found", F.coalesce("__found", point(F.col("__mid_lat"), F.col("__mid_lon"), "zip"))
    )
    moved = {c: F.col(f"__found.{c}").alias(c) for c in ("latitude", "longitude")}
    return placed.select(
        *[moved.get(c, F.col(c)) for c in RAW_STATION_COLUMNS],
        F.coalesce("__found.source", F.lit("none")).alias("location_source"),
    )


def duplicate_station_report(raw: DataFrame) -> DataFrame:
    """Ids occurring in more than one raw row: copies, and distinct versions among them.

    Rows are first counted per exact 18-column value (null equal to null),
    which collapses repeated pages map-side; the per-id totals follow.
    """
    raw = conform_columns(raw, RAW_STATION_COLUMNS)
    per_version = raw.groupBy(*RAW_STATION_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    per_id = per_version.groupBy("id").agg(
        F.sum("n").cast("bigint").alias("copies"), F.count(F.lit(1)).cast("bigint").alias("versions")
    )
    return per_id.where(F.col("copies") > 1)
