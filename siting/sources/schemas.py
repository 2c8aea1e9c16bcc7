"""Column lists and Spark schemas of the inputs and outputs."""

from __future__ import annotations

from pyspark.sql import types as T

# The 17 station fields a fetch keeps, in file order.
STATION_FIELDS = [
    "id", "station_name", "status_code", "ev_network", "ev_network_web",
    "city", "county", "state", "zip", "latitude", "longitude",
    "ev_dc_fast_num", "ev_level2_evse_num", "ev_connector_types",
    "access_days_time", "facility_type", "station_phone",
]

# The raw station file: the 17 fields plus the fuel code, all text.
RAW_STATION_COLUMNS = STATION_FIELDS + ["fuel_type_code"]
RAW_STATIONS = T.StructType([T.StructField(c, T.StringType()) for c in RAW_STATION_COLUMNS])

# Cleaned stations: typed fields plus the region.
CLEAN_STATIONS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("station_name", T.StringType()),
        T.StructField("status_code", T.StringType()),
        T.StructField("ev_network", T.StringType()),
        T.StructField("ev_network_web", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("county", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("zip", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("ev_dc_fast_num", T.LongType()),
        T.StructField("ev_level2_evse_num", T.LongType()),
        T.StructField("ev_connector_types", T.StringType()),
        T.StructField("access_days_time", T.StringType()),
        T.StructField("facility_type", T.StringType()),
        T.StructField("station_phone", T.StringType()),
        T.StructField("region", T.StringType()),
    ]
)

# Every field of a station object in a fetch page, with its final type.
PAGE_STATION_TYPES = [
    ("id", T.LongType()),
    ("station_name", T.StringType()),
    ("fuel_type_code", T.StringType()),
    ("status_code", T.StringType()),
    ("access_code", T.StringType()),
    ("ev_network", T.StringType()),
    ("ev_network_web", T.StringType()),
    ("city", T.StringType()),
    ("county", T.StringType()),
    ("state", T.StringType()),
    ("zip", T.StringType()),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
    ("ev_dc_fast_num", T.LongType()),
    ("ev_level1_evse_num", T.LongType()),
    ("ev_level2_evse_num", T.LongType()),
    ("ev_connector_types", T.StringType()),
    ("access_days_time", T.StringType()),
    ("facility_type", T.StringType()),
    ("station_phone", T.StringType()),
    ("updated_at", T.StringType()),
    ("date_last_confirmed", T.StringType()),
]
PAGE_STATION_FIELDS = [name for name, _ in PAGE_STATION_TYPES]

# Station objects are parsed with every field as text: a JSON number or list
# then arrives as its JSON text and is cast afterwards, so one odd value
# never voids the page.
PAGE_STATION_TEXT = T.StructType([T.StructField(n, T.StringType()) for n in PAGE_STATION_FIELDS])
PAGE_BODY = T.StructType(
    [
        T.StructField("total_results", T.StringType()),
        T.StructField("fuel_stations", T.ArrayType(PAGE_STATION_TEXT)),
    ]
)

STATION_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("run_started_at", T.TimestampType()),
        T.StructField("request_offset", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

# Saved page envelopes: every record holds its page id beside the station's fields.
ENVELOPE = T.StructType(
    [
        T.StructField(
            "fuel_stations",
            T.ArrayType(T.StructType([T.StructField("page_id", T.StringType()), *PAGE_STATION_TEXT.fields])),
        )
    ]
)

ZIP_CROSSWALK = T.StructType([T.StructField("zip", T.StringType()), T.StructField("county_fips", T.StringType())])
COUNTY_DIM = T.StructType([T.StructField("county_fips", T.StringType()), T.StructField("county", T.StringType())])
EV_COUNTS = T.StructType([T.StructField("county", T.StringType()), T.StructField("ev_count", T.StringType())])
