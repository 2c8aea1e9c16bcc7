"""DuckDB SQL stating what the station queries return, used to test the Spark plans.

Each constant is a complete DuckDB query over the input tables registered
as views under their own names (``stations_raw``, ``zip_crosswalk``,
``county_dim``, ``ev_counts``). They are written independently of the
Spark plans, expression by expression from the cleaning and scoring rules,
so a test comparing the two catches a slip in either.
"""

from __future__ import annotations

# White space as Python's str.strip() sees it, in RE2 syntax.
_WS = r"[\t\n\x0b\x0c\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_NUM = rf"{_WS}*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?{_WS}*"
_TOKENS = "('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA')"


def _nt(c: str) -> str:
    return f"(CASE WHEN {c} IN {_TOKENS} THEN NULL ELSE {c} END)"


def _strip(c: str) -> str:
    return f"regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g')"


def _num(c: str) -> str:
    v = f"TRY_CAST({_strip(c)} AS DOUBLE)"
    return f"(CASE WHEN regexp_full_match({c}, '{_NUM}') AND isfinite({v}) THEN {v} END)"


def _count(c: str) -> str:
    return f"COALESCE(TRY_CAST(trunc({_num(c)}) AS BIGINT), 0)"


def _title(c: str) -> str:
    runs = rf"regexp_extract_all({c}, '(\p{{L}}+|\P{{L}}+)', 1)"
    fix = r"CASE WHEN regexp_matches(x, '^\p{L}') THEN upper(substr(x, 1, 1)) || lower(substr(x, 2)) ELSE x END"
    return f"array_to_string(list_transform({runs}, lambda x: {fix}), '')"


def _place(c: str) -> str:
    s = _strip(c)
    return f"(CASE WHEN {s} <> '' THEN {_title(s)} END)"


def _city(c: str) -> str:
    return _place(_nt(c))


def _county(c: str) -> str:
    return _place(f"regexp_replace({_strip(_nt(c))}, '(?i) county$', '')")


CLEAN_STATIONS = f"""
SELECT id, station_name, status_code, ev_network, ev_network_web, city, county, state, zip,
       latitude, longitude, ev_dc_fast_num, ev_level2_evse_num, ev_connector_types,
       access_days_time, facility_type, station_phone, COALESCE(county, city) AS region
FROM (
  SELECT TRY_CAST({_nt('id')} AS BIGINT) AS id,
         {_nt('station_name')} AS station_name,
         {_nt('status_code')} AS status_code,
         {_nt('ev_network')} AS ev_network,
         {_nt('ev_network_web')} AS ev_network_web,
         {_city('city')} AS city,
         {_county('county')} AS county,
         {_nt('state')} AS state,
         {_nt('zip')} AS zip,
         {_num(_nt('latitude'))} AS latitude,
         {_num(_nt('longitude'))} AS longitude,
         {_count(_nt('ev_dc_fast_num'))} AS ev_dc_fast_num,
         {_count(_nt('ev_level2_evse_num'))} AS ev_level2_evse_num,
         COALESCE({_nt('ev_connector_types')}, '') AS ev_connector_types,
         {_nt('access_days_time')} AS access_days_time,
         {_nt('facility_type')} AS facility_type,
         {_nt('station_phone')} AS station_phone
  FROM stations_raw
) t
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
"""

_WITH_CLEAN = f"WITH clean AS ({CLEAN_STATIONS})"

_CLEAN_COLS = (
    "id, station_name, status_code, ev_network, ev_network_web, city, county, state, zip, latitude, longitude, "
    "ev_dc_fast_num, ev_level2_evse_num, ev_connector_types, access_days_time, facility_type, station_phone, region"
)


def _summary(key: str, source: str = "clean") -> str:
    return f"""
SELECT {key}, level2_ports, dcfc_ports, ports_total,
       CASE WHEN ports_total = 0 THEN 0.0
            ELSE round_even(CAST(dcfc_ports AS DOUBLE) / ports_total * 10000, 0) / 10000 END AS dcfc_share
FROM (SELECT {key}, CAST(SUM(ev_level2_evse_num) AS BIGINT) AS level2_ports,
             CAST(SUM(ev_dc_fast_num) AS BIGINT) AS dcfc_ports,
             CAST(SUM(ev_level2_evse_num) + SUM(ev_dc_fast_num) AS BIGINT) AS ports_total
      FROM {source} GROUP BY {key}) s
"""


COUNTY_SUMMARY = f"{_WITH_CLEAN} {_summary('county')} ORDER BY ports_total DESC"
REGION_SUMMARY = f"{_WITH_CLEAN} {_summary('region')} ORDER BY ports_total DESC"

_DEDUPED = f"""
{_WITH_CLEAN}, deduped AS (
  SELECT {_CLEAN_COLS} FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY
      station_name ASC NULLS FIRST, status_code ASC NULLS FIRST, ev_network ASC NULLS FIRST,
      ev_network_web ASC NULLS FIRST, city ASC NULLS FIRST, county ASC NULLS FIRST, state ASC NULLS FIRST,
      zip ASC NULLS FIRST, latitude ASC NULLS FIRST, longitude ASC NULLS FIRST, ev_dc_fast_num ASC NULLS FIRST,
      ev_level2_evse_num ASC NULLS FIRST, ev_connector_types ASC NULLS FIRST, access_days_time ASC NULLS FIRST,
      facility_type ASC NULLS FIRST, station_phone ASC NULLS FIRST, region ASC NULLS FIRST) AS rn
    FROM clean) d WHERE rn = 1)
"""

DEDUPE_STATIONS = f"{_DEDUPED} SELECT * FROM deduped"
DEDUPED_COUNTY_SUMMARY = f"{_DEDUPED} {_summary('county', 'deduped')} ORDER BY ports_total DESC"
DEDUPED_REGION_SUMMARY = f"{_DEDUPED} {_summary('region', 'deduped')} ORDER BY ports_total DESC"

OVERVIEW_KPIS = f"""
{_WITH_CLEAN}
SELECT level2_ports, dcfc_ports, ports_total,
       CASE WHEN ports_total = 0 THEN 0.0 ELSE CAST(dcfc_ports AS DOUBLE) / ports_total END AS dcfc_share
FROM (SELECT CAST(COALESCE(SUM(ev_level2_evse_num), 0) AS BIGINT) AS level2_ports,
             CAST(COALESCE(SUM(ev_dc_fast_num), 0) AS BIGINT) AS dcfc_ports,
             CAST(COALESCE(SUM(ev_level2_evse_num), 0) + COALESCE(SUM(ev_dc_fast_num), 0) AS BIGINT) AS ports_total
      FROM clean) s
"""

SQL_COUNTY_KPIS = f"""
{_WITH_CLEAN}
SELECT county, level2_ports, dcfc_ports, ports_total,
       CASE WHEN ports_total = 0 THEN 0.0 ELSE CAST(dcfc_ports AS DOUBLE) / ports_total END AS dcfc_share
FROM (SELECT county, CAST(SUM(ev_level2_evse_num) AS BIGINT) AS level2_ports,
             CAST(SUM(ev_dc_fast_num) AS BIGINT) AS dcfc_ports,
             CAST(SUM(ev_level2_evse_num + ev_dc_fast_num) AS BIGINT) AS ports_total
      FROM clean GROUP BY county) s
ORDER BY ports_total DESC
"""

SQL_TOP_SHARE = f"""
SELECT * FROM ({SQL_COUNTY_KPIS}) k WHERE ports_total > 0
ORDER BY dcfc_share DESC NULLS LAST, county ASC NULLS LAST LIMIT 10
"""


def _top(order: str, where: str = "TRUE", n: int = 10) -> str:
    return f"SELECT * FROM ({COUNTY_SUMMARY}) s WHERE {where} ORDER BY {order} LIMIT {n}"


TOP_COUNTIES_BY_PORTS = _top("ports_total DESC, county ASC NULLS LAST")
BOTTOM_COUNTIES_BY_PORTS = _top("ports_total ASC, county ASC NULLS LAST")
TOP_COUNTIES_BY_SHARE = _top("dcfc_share DESC, county ASC NULLS LAST", "ports_total > 0")
BOTTOM_COUNTIES_BY_SHARE = _top("dcfc_share ASC, county ASC NULLS LAST", "ports_total > 0")

REGIONS_WITHOUT_DCFC = f"SELECT * FROM ({REGION_SUMMARY}) r WHERE dcfc_ports = 0 ORDER BY level2_ports DESC"
LAGGING_REGIONS = f"""
SELECT * FROM ({REGION_SUMMARY}) r
WHERE ports_total >= 50 AND dcfc_share > 0 AND dcfc_share <= 0.2
ORDER BY dcfc_share ASC, ports_total DESC
"""

_STATION_LIST = "id, station_name, city, county, state, latitude, longitude, ev_level2_evse_num, ev_dc_fast_num, ev_network"
_STATION_TIES = (
    "id ASC, station_name ASC NULLS FIRST, city ASC NULLS FIRST, county ASC NULLS FIRST, state ASC NULLS FIRST, "
    "latitude ASC NULLS FIRST, longitude ASC NULLS FIRST, ev_level2_evse_num ASC NULLS FIRST, "
    "ev_network ASC NULLS FIRST"
)

UPGRADE_CANDIDATES = f"""
{_WITH_CLEAN}
SELECT {_STATION_LIST} FROM clean WHERE ev_dc_fast_num = 0 AND ev_level2_evse_num >= 8
ORDER BY ev_level2_evse_num DESC
"""

TOP_STATIONS_BY_DCFC = f"""
{_WITH_CLEAN}
SELECT {_STATION_LIST} FROM clean WHERE ev_dc_fast_num > 0
ORDER BY ev_dc_fast_num DESC, {_STATION_TIES} LIMIT 200
"""

TOP_STATIONS_BY_PORTS = f"""
{_WITH_CLEAN}
SELECT {_STATION_LIST}, ev_level2_evse_num + ev_dc_fast_num AS total_ports FROM clean
ORDER BY total_ports DESC, {_STATION_TIES}, ev_dc_fast_num ASC LIMIT 200
"""

FILTER_OPEN_STATIONS = """
SELECT * FROM stations_raw WHERE fuel_type_code = 'ELEC' AND state = 'CA' AND status_code = 'E'
"""

PARSE_STATION_NUMBERS = f"""
SELECT id, {_num(_nt('latitude'))} AS latitude, {_num(_nt('longitude'))} AS longitude,
       {_count(_nt('ev_dc_fast_num'))} AS ev_dc_fast_num, {_count(_nt('ev_level2_evse_num'))} AS ev_level2_evse_num
FROM stations_raw
"""

QUARANTINE_UNMAPPABLE_STATIONS = f"""
SELECT id, station_name, status_code, ev_network, ev_network_web, city, county, state, zip, latitude, longitude,
       ev_dc_fast_num, ev_level2_evse_num, ev_connector_types, access_days_time, facility_type, station_phone,
       fuel_type_code,
       CASE WHEN lat IS NULL AND lon IS NULL THEN 'both' WHEN lat IS NULL THEN 'latitude' ELSE 'longitude' END
         AS reason
FROM (SELECT *, {_num(_nt('latitude'))} AS lat, {_num(_nt('longitude'))} AS lon FROM stations_raw) t
WHERE lat IS NULL OR lon IS NULL
"""

NORMALIZE_PLACE_NAMES = f"""
SELECT 'city' AS kind, city AS raw, {_city('city')} AS normalized, COUNT(*) AS rows FROM stations_raw GROUP BY city
UNION ALL
SELECT 'county', county, {_county('county')}, COUNT(*) FROM stations_raw GROUP BY county
"""

PORTS_TABLE = f"""
{_WITH_CLEAN}
SELECT id AS station_id, 'Level2' AS level, ev_network, county, city, state, latitude, longitude
FROM clean, range(ev_level2_evse_num) r
UNION ALL
SELECT id, 'DCFC', ev_network, county, city, state, latitude, longitude
FROM clean, range(ev_dc_fast_num) r
"""

STATIONS_IN_MAP_EXTENT = f"""
{_WITH_CLEAN}
SELECT * FROM clean WHERE latitude BETWEEN 32 AND 42 AND longitude BETWEEN -125 AND -114
"""

DUPLICATE_STATION_REPORT = """
SELECT id, CAST(SUM(n) AS BIGINT) AS copies, CAST(COUNT(*) AS BIGINT) AS versions
FROM (SELECT id, station_name, status_code, ev_network, ev_network_web, city, county, state, zip, latitude,
             longitude, ev_dc_fast_num, ev_level2_evse_num, ev_connector_types, access_days_time, facility_type,
             station_phone, fuel_type_code, COUNT(*) AS n
      FROM stations_raw
      GROUP BY ALL) v
GROUP BY id HAVING SUM(n) > 1
"""

DISTINCT_STATIONS_BY_REGION = f"""
{_WITH_CLEAN}
SELECT region, COUNT(*) AS station_rows, COUNT(DISTINCT id) AS distinct_ids FROM clean GROUP BY region
"""

# Supply against demand.

_ZIP_COUNTY = """
zc AS (SELECT x.zip, x.county_fips, d.county FROM zip_crosswalk x JOIN county_dim d ON x.county_fips = d.county_fips)
"""


def _supply(source: str) -> str:
    return f"""
SELECT zc.county, CAST(SUM(s.ev_level2_evse_num) AS BIGINT) AS level2_ports,
       CAST(SUM(s.ev_dc_fast_num) AS BIGINT) AS dcfc_ports,
       CAST(SUM(s.ev_level2_evse_num) + SUM(s.ev_dc_fast_num) AS BIGINT) AS ports_total
FROM {source} s JOIN zc ON s.zip = zc.zip
GROUP BY zc.county
"""


COUNTY_SUPPLY = f"{_WITH_CLEAN}, {_ZIP_COUNTY} {_supply('clean')}"

_EV = f"""
ev AS (SELECT county, ev_count, lower({_strip('county')}) AS k FROM ev_counts
       WHERE lower({_strip('county')}) IN (SELECT lower(county) FROM county_dim))
"""


def _demand(supply_sql: str) -> str:
    return f"""
SELECT ev.county, COALESCE(sp.level2_ports, 0) AS level2_ports, COALESCE(sp.dcfc_ports, 0) AS dcfc_ports,
       COALESCE(sp.ports_total, 0) AS ports_total, {_count('ev.ev_count')} AS ev_count
FROM ev LEFT JOIN ({supply_sql}) sp ON ev.k = lower(sp.county)
"""


def _scores(demand_sql: str) -> str:
    return f"""
SELECT county, level2_ports, dcfc_ports, ports_total, ev_count, ports_per_1000_evs, dcfc_share,
       0.6 * (1 - CASE WHEN max(ports_per_1000_evs) OVER () > min(ports_per_1000_evs) OVER ()
                       THEN (ports_per_1000_evs - min(ports_per_1000_evs) OVER ())
                            / (max(ports_per_1000_evs) OVER () - min(ports_per_1000_evs) OVER ())
                       ELSE 0 END)
     + 0.4 * CASE WHEN max(ev_count) OVER () > min(ev_count) OVER ()
                  THEN (CAST(ev_count AS DOUBLE) - min(ev_count) OVER ())
                       / (max(ev_count) OVER () - min(ev_count) OVER ())
                  ELSE 0 END AS siting_score
FROM (SELECT *,
             CASE WHEN ev_count > 0 THEN CAST(ports_total AS DOUBLE) / ev_count * 1000 ELSE 0.0 END
               AS ports_per_1000_evs,
             CASE WHEN ports_total > 0 THEN CAST(dcfc_ports AS DOUBLE) / ports_total ELSE 0.0 END AS dcfc_share
      FROM ({demand_sql}) d) m
"""


SUPPLY_VS_DEMAND = f"{_WITH_CLEAN}, {_ZIP_COUNTY}, {_EV} {_demand(_supply('clean'))}"
SITING_SCORES = f"{_WITH_CLEAN}, {_ZIP_COUNTY}, {_EV} {_scores(_demand(_supply('clean')))}"
DEDUPED_SITING_SCORES = f"{_DEDUPED}, {_ZIP_COUNTY}, {_EV} {_scores(_demand(_supply('deduped')))}"
TOP_SITING_COUNTIES = f"""
SELECT * FROM ({SITING_SCORES}) s
ORDER BY siting_score DESC, county ASC NULLS LAST, level2_ports, dcfc_ports, ports_total, ev_count,
         ports_per_1000_evs, dcfc_share
LIMIT 10
"""


def _busy(source: str) -> str:
    return f"""
SELECT s.id, s.station_name, s.city, s.zip, zc.county, s.ev_level2_evse_num AS level2_ports,
       s.ev_dc_fast_num AS dcfc_ports, s.ev_level2_evse_num + s.ev_dc_fast_num AS total_ports,
       1.5 * CAST(s.ev_dc_fast_num AS DOUBLE) + 0.25 * CAST(s.ev_level2_evse_num AS DOUBLE) AS likely_busy_score
FROM {source} s
LEFT JOIN (SELECT x.zip, d.county FROM zip_crosswalk x LEFT JOIN county_dim d ON x.county_fips = d.county_fips) zc
  ON s.zip = zc.zip
"""


_BUSY_COLS = "station_name, city, zip, county, level2_ports, dcfc_ports, total_ports, likely_busy_score"
_BUSY_ORDER = "likely_busy_score DESC, dcfc_ports DESC, total_ports DESC"
_WATCH_ORDER = (
    f"{_BUSY_ORDER}, id ASC, county ASC NULLS LAST, station_name ASC NULLS FIRST, city ASC NULLS FIRST, "
    "zip ASC NULLS FIRST, level2_ports ASC"
)

BUSY_CANDIDATES = f"{_WITH_CLEAN} SELECT {_BUSY_COLS} FROM ({_busy('clean')}) b ORDER BY {_BUSY_ORDER}"
BUSY_WATCHLIST = f"{_WITH_CLEAN} SELECT {_BUSY_COLS} FROM ({_busy('clean')}) b ORDER BY {_WATCH_ORDER} LIMIT 25"
DEDUPED_BUSY_WATCHLIST = (
    f"{_DEDUPED} SELECT {_BUSY_COLS} FROM ({_busy('deduped')}) b ORDER BY {_WATCH_ORDER} LIMIT 25"
)

_FILLED = f"""
{_WITH_CLEAN}, {_ZIP_COUNTY},
lowest AS (SELECT zip, arg_min(county, county_fips) AS zcounty FROM zc GROUP BY zip),
filled AS (
  SELECT id, station_name, status_code, ev_network, ev_network_web, city,
         COALESCE(c.county, l.zcounty) AS county, state, c.zip, latitude, longitude, ev_dc_fast_num,
         ev_level2_evse_num, ev_connector_types, access_days_time, facility_type, station_phone,
         COALESCE(c.county, l.zcounty, city) AS region
  FROM clean c LEFT JOIN lowest l ON c.zip = l.zip)
"""

FILL_MISSING_COUNTY = f"{_FILLED} SELECT * FROM filled"
FILLED_COUNTY_SUMMARY = f"{_FILLED} {_summary('county', 'filled')} ORDER BY ports_total DESC"

UNMATCHED_STATION_ZIPS = f"""
{_WITH_CLEAN}, {_ZIP_COUNTY}
SELECT zip, COUNT(*) AS stations, CAST(SUM(ev_level2_evse_num + ev_dc_fast_num) AS BIGINT) AS ports_total
FROM clean WHERE zip IS NULL OR zip NOT IN (SELECT zip FROM zc)
GROUP BY zip
"""

ZIP_CROSSWALK_CONFLICTS = """
SELECT zip, list_sort(list(DISTINCT county_fips)) AS codes, COUNT(*) AS rows,
       CAST(COUNT(DISTINCT CASE WHEN county_fips IN (SELECT county_fips FROM county_dim) THEN county_fips END)
            AS INTEGER) AS known
FROM zip_crosswalk GROUP BY zip HAVING COUNT(DISTINCT county_fips) > 1
"""

REJECTED_EV_COUNT_ROWS = f"""
SELECT county, ev_count, reason FROM (
  SELECT county, ev_count,
         CASE WHEN lower({_strip('county')}) NOT IN (SELECT lower(county) FROM county_dim) THEN 'unknown_county'
              WHEN {_num('ev_count')} IS NULL THEN 'bad_count' END AS reason
  FROM ev_counts) r
WHERE reason IS NOT NULL
"""

# Headed CSV keeps every value except that empty text reads back as null.
CSV_ROUND_TRIP_STATIONS = f"""
{_WITH_CLEAN}
SELECT id, NULLIF(station_name, '') AS station_name, NULLIF(status_code, '') AS status_code,
       NULLIF(ev_network, '') AS ev_network, NULLIF(ev_network_web, '') AS ev_network_web,
       NULLIF(city, '') AS city, NULLIF(county, '') AS county, NULLIF(state, '') AS state, NULLIF(zip, '') AS zip,
       latitude, longitude, ev_dc_fast_num, ev_level2_evse_num, NULLIF(ev_connector_types, '') AS ev_connector_types,
       NULLIF(access_days_time, '') AS access_days_time, NULLIF(facility_type, '') AS facility_type,
       NULLIF(station_phone, '') AS station_phone, NULLIF(region, '') AS region
FROM clean
"""

# Fetch pages, parsed with DuckDB's JSON functions.

_PAGE_TEXT = [
    "station_name", "fuel_type_code", "status_code", "access_code", "ev_network", "ev_network_web", "city",
    "county", "state", "zip",
]
_PAGE_TAIL_TEXT = ["access_days_time", "facility_type", "station_phone", "updated_at", "date_last_confirmed"]


def _page_fields(j: str) -> str:
    text = ", ".join(f"{j}->>'{c}' AS {c}" for c in _PAGE_TEXT)
    tail = ", ".join(f"{j}->>'{c}' AS {c}" for c in _PAGE_TAIL_TEXT)
    conn = (
        f"CASE json_type({j}, '$.ev_connector_types') WHEN 'ARRAY' "
        f"THEN array_to_string(CAST(json_extract({j}, '$.ev_connector_types') AS VARCHAR[]), ',') "
        f"WHEN 'NULL' THEN NULL ELSE {j}->>'ev_connector_types' END AS ev_connector_types"
    )
    return (
        f"TRY_CAST({j}->>'id' AS BIGINT) AS id, {text}, "
        f"TRY_CAST({j}->>'latitude' AS DOUBLE) AS latitude, TRY_CAST({j}->>'longitude' AS DOUBLE) AS longitude, "
        f"TRY_CAST({j}->>'ev_dc_fast_num' AS BIGINT) AS ev_dc_fast_num, "
        f"TRY_CAST({j}->>'ev_level1_evse_num' AS BIGINT) AS ev_level1_evse_num, "
        f"TRY_CAST({j}->>'ev_level2_evse_num' AS BIGINT) AS ev_level2_evse_num, {conn}, {tail}"
    )


_GOOD_PAGES = """
good AS (
  SELECT page_id, timezone('UTC', run_started_at) AS run_started_at, timezone('UTC', fetched_at) AS fetched_at, body
  FROM station_pages
  WHERE CASE WHEN http_status = 200 AND body IS NOT NULL AND json_valid(body)
             THEN json_type(body) = 'OBJECT' AND json_type(body, '$.fuel_stations') IS NOT DISTINCT FROM 'ARRAY'
             ELSE FALSE END),
recs AS (
  SELECT page_id, run_started_at, fetched_at, unnest(CAST(json_extract(body, '$.fuel_stations') AS JSON[])) AS j
  FROM good),
stations AS (SELECT page_id, run_started_at, fetched_at, {fields} FROM recs)
"""

_WITH_PAGE_STATIONS = "WITH " + _GOOD_PAGES.format(fields=_page_fields("j"))

EXPLODE_STATION_PAGES = f"""
{_WITH_PAGE_STATIONS}
SELECT page_id, id, station_name, fuel_type_code, status_code, access_code, ev_network, ev_network_web, city,
       county, state, zip, latitude, longitude, ev_dc_fast_num, ev_level1_evse_num, ev_level2_evse_num,
       ev_connector_types, access_days_time, facility_type, station_phone, updated_at, date_last_confirmed
FROM stations
"""

INGEST_STATION_PAGES = f"""
{_WITH_PAGE_STATIONS}
SELECT page_id, run_started_at, id, station_name, status_code, ev_network, ev_network_web, city, county, state,
       zip, latitude, longitude, ev_dc_fast_num, ev_level2_evse_num, ev_connector_types, access_days_time,
       facility_type, station_phone
FROM stations WHERE fuel_type_code = 'ELEC' AND state = 'CA' AND status_code = 'E'
"""

MALFORMED_PAGE_QUARANTINE = """
SELECT page_id, run_started_at, request_offset, http_status, reason, body FROM (
  SELECT page_id, timezone('UTC', run_started_at) AS run_started_at, request_offset, http_status, body,
         CASE WHEN http_status IS NULL OR http_status <> 200 THEN 'http_error'
              WHEN body IS NULL THEN 'no_body'
              WHEN NOT json_valid(body) THEN 'bad_json'
              WHEN json_type(body) <> 'OBJECT' THEN 'bad_json'
              WHEN json_type(body, '$.fuel_stations') IS DISTINCT FROM 'ARRAY' THEN 'no_stations' END AS reason
  FROM station_pages) q
WHERE reason IS NOT NULL
"""

FETCH_RUN_AUDIT = f"""
WITH pages AS (
  SELECT timezone('UTC', run_started_at) AS run_started_at, page_id, body,
         CASE WHEN http_status = 200 AND body IS NOT NULL AND json_valid(body)
              THEN json_type(body) = 'OBJECT' AND json_type(body, '$.fuel_stations') IS NOT DISTINCT FROM 'ARRAY'
              ELSE FALSE END AS ok
  FROM station_pages),
{_GOOD_PAGES.format(fields=_page_fields("j"))},
per_run AS (
  SELECT run_started_at, COUNT(*) AS pages, COUNT(*) FILTER (WHERE ok) AS ok_pages,
         COALESCE(SUM(CASE WHEN ok THEN json_array_length(CASE WHEN ok THEN body END, '$.fuel_stations') END), 0)
           AS records,
         MAX(CASE WHEN ok THEN TRY_CAST((CASE WHEN ok THEN body END)->>'total_results' AS BIGINT) END)
           AS reported_total,
         COUNT(DISTINCT CASE WHEN ok THEN body END) AS distinct_bodies
  FROM pages GROUP BY run_started_at),
ids AS (SELECT run_started_at, COUNT(DISTINCT id) AS distinct_ids FROM stations GROUP BY run_started_at)
SELECT p.run_started_at, p.pages, p.ok_pages, CAST(p.records AS BIGINT) AS records,
       COALESCE(i.distinct_ids, 0) AS distinct_ids, p.reported_total,
       p.ok_pages - p.distinct_bodies AS repeated_pages,
       CASE WHEN p.reported_total IS NULL THEN NULL ELSE COALESCE(i.distinct_ids, 0) >= p.reported_total END
         AS complete
FROM per_run p LEFT JOIN ids i ON p.run_started_at = i.run_started_at
"""

MERGE_STATION_SNAPSHOTS = f"""
{_WITH_PAGE_STATIONS}
SELECT id, run_started_at AS last_run, station_name, fuel_type_code, status_code, ev_network, ev_network_web,
       city, county, state, zip, latitude, longitude, ev_dc_fast_num, ev_level2_evse_num, ev_connector_types,
       access_days_time, facility_type, station_phone
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY run_started_at DESC, fetched_at DESC) AS rn
      FROM stations WHERE id IS NOT NULL) s
WHERE rn = 1
"""

STATION_SNAPSHOT_CHANGES = f"""
{_WITH_PAGE_STATIONS},
state AS (
  SELECT run_started_at, id, status_code, ev_level2_evse_num, ev_dc_fast_num FROM (
    SELECT *, row_number() OVER (PARTITION BY run_started_at, id ORDER BY fetched_at DESC) AS rn
    FROM stations WHERE id IS NOT NULL) s WHERE rn = 1),
runs AS (SELECT run_started_at, lag(run_started_at) OVER (ORDER BY run_started_at) AS prev_run
         FROM (SELECT DISTINCT timezone('UTC', run_started_at) AS run_started_at FROM station_pages) r),
after_side AS (
  SELECT s.* FROM state s JOIN runs r ON r.run_started_at = s.run_started_at WHERE r.prev_run IS NOT NULL),
before_side AS (
  SELECT r.run_started_at AS next_run, s.* FROM state s JOIN runs r ON r.prev_run = s.run_started_at),
pairs AS (
  SELECT COALESCE(a.run_started_at, b.next_run) AS run_started_at, a.id AS a_id, b.id AS b_id,
         b.status_code AS status_before, a.status_code AS status_after,
         b.ev_level2_evse_num AS level2_before, a.ev_level2_evse_num AS level2_after,
         b.ev_dc_fast_num AS dcfc_before, a.ev_dc_fast_num AS dcfc_after
  FROM after_side a FULL OUTER JOIN before_side b ON a.run_started_at = b.next_run AND a.id = b.id)
SELECT run_started_at, id, change, status_before, status_after, level2_before, level2_after, dcfc_before, dcfc_after
FROM (SELECT run_started_at, COALESCE(a_id, b_id) AS id,
             CASE WHEN b_id IS NULL THEN 'added' WHEN a_id IS NULL THEN 'removed'
                  WHEN status_before IS DISTINCT FROM status_after OR level2_before IS DISTINCT FROM level2_after
                       OR dcfc_before IS DISTINCT FROM dcfc_after THEN 'changed' END AS change,
             status_before, status_after, level2_before, level2_after, dcfc_before, dcfc_after
      FROM pairs) c
WHERE change IS NOT NULL
"""

# Jobs and streams composed from the statements above.

COUNTY_INSIGHTS_JOB = f"""
SELECT list_name, CAST(position AS INTEGER) AS position, county, level2_ports, dcfc_ports, ports_total, dcfc_share
FROM (
  SELECT 'top10_ports_total' AS list_name, row_number() OVER (ORDER BY ports_total DESC, county ASC NULLS LAST)
           AS position, * FROM ({TOP_COUNTIES_BY_PORTS}) a
  UNION ALL
  SELECT 'bottom10_ports_total', row_number() OVER (ORDER BY ports_total ASC, county ASC NULLS LAST), *
  FROM ({BOTTOM_COUNTIES_BY_PORTS}) b
  UNION ALL
  SELECT 'top10_dcfc_share', row_number() OVER (ORDER BY dcfc_share DESC, county ASC NULLS LAST), *
  FROM ({TOP_COUNTIES_BY_SHARE}) c
  UNION ALL
  SELECT 'bottom10_dcfc_share', row_number() OVER (ORDER BY dcfc_share ASC, county ASC NULLS LAST), *
  FROM ({BOTTOM_COUNTIES_BY_SHARE}) d
) lists
"""

_OPPORTUNITY_LISTS = {
    "opportunity_regions_zero_dcfc_sorted_by_level2": REGIONS_WITHOUT_DCFC,
    "opportunity_stations_level2_no_dcfc_8plus": UPGRADE_CANDIDATES,
    "opportunity_regions_low_dcfc_share_high_ports": LAGGING_REGIONS,
    "likely_busy_top_stations_by_dcfc_ports": TOP_STATIONS_BY_DCFC,
    "likely_busy_top_stations_by_total_ports": TOP_STATIONS_BY_PORTS,
}


def _row_counts(outputs: dict[str, str], name_col: str) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS {name_col}, CAST(COUNT(*) AS BIGINT) AS row_count FROM ({sql}) o{i}"
        for i, (name, sql) in enumerate(outputs.items())
    )


OPPORTUNITY_INSIGHTS_JOB = _row_counts(_OPPORTUNITY_LISTS, "list_name")

_LATEST_PAGES = (
    "(SELECT * FROM station_pages WHERE run_started_at = (SELECT max(run_started_at) FROM station_pages))"
)
_LATEST_FLAT = INGEST_STATION_PAGES.replace("FROM station_pages\n", f"FROM {_LATEST_PAGES} latest\n", 1)

_FLAT_AS_RAW = f"""
stations_raw AS (
  SELECT CAST(id AS VARCHAR) AS id, station_name, status_code, ev_network, ev_network_web, city, county, state,
         zip, CAST(latitude AS VARCHAR) AS latitude, CAST(longitude AS VARCHAR) AS longitude,
         CAST(ev_dc_fast_num AS VARCHAR) AS ev_dc_fast_num, CAST(ev_level2_evse_num AS VARCHAR) AS ev_level2_evse_num,
         ev_connector_types, access_days_time, facility_type, station_phone, 'ELEC' AS fuel_type_code
  FROM ({_LATEST_FLAT}) f)
"""

REFRESH_ALL_OUTPUTS = f"""
WITH {_FLAT_AS_RAW}
{_row_counts({
    "flat_stations": _LATEST_FLAT,
    "stations_ca": CLEAN_STATIONS,
    "ports_ca": PORTS_TABLE,
    "ev_summary_by_county": COUNTY_SUMMARY,
    "ev_summary_by_region": REGION_SUMMARY,
    "top10_ports_total": TOP_COUNTIES_BY_PORTS,
    "bottom10_ports_total": BOTTOM_COUNTIES_BY_PORTS,
    "top10_dcfc_share": TOP_COUNTIES_BY_SHARE,
    "bottom10_dcfc_share": BOTTOM_COUNTIES_BY_SHARE,
    **_OPPORTUNITY_LISTS,
    "ev_county_supply_vs_demand": SITING_SCORES,
    "siting_score_top10_counties": TOP_SITING_COUNTIES,
    "station_busy_candidates": BUSY_CANDIDATES,
    "station_busy_top25": BUSY_WATCHLIST,
}, "output_name")}
"""

STREAM_REGION_SUMMARY = f"""
WITH stations_raw AS (
  SELECT CAST(id AS VARCHAR) AS id, station_name, status_code, ev_network, ev_network_web, city, county, state,
         zip, CAST(latitude AS VARCHAR) AS latitude, CAST(longitude AS VARCHAR) AS longitude,
         CAST(ev_dc_fast_num AS VARCHAR) AS ev_dc_fast_num, CAST(ev_level2_evse_num AS VARCHAR) AS ev_level2_evse_num,
         ev_connector_types, access_days_time, facility_type, station_phone, fuel_type_code
  FROM ({MERGE_STATION_SNAPSHOTS}) m
  WHERE fuel_type_code = 'ELEC' AND state = 'CA' AND status_code = 'E')
SELECT * FROM ({REGION_SUMMARY}) r
"""
