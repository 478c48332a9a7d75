"""DuckDB SQL fragments shared by multiple queries."""

from __future__ import annotations

HAS_VALID_COORDINATES = "lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180"
SQUARED_DISTANCE = "(lat - clat) * (lat - clat) + (lon - clon) * (lon - clon)"
HAVERSINE_KM = """2 * 6371 * asin(sqrt(least(1, pow(sin(radians(lat - clat) / 2), 2)
    + cos(radians(lat)) * cos(radians(clat)) * pow(sin(radians(lon - clon) / 2), 2))))"""


def build_nearest_center_sql(relation: str, centers_table: str = "centers") -> str:
    """Build a subquery that adds the nearest centre's columns to each row of ``relation``."""
    return f"""(
    SELECT * EXCLUDE (best), best.cid, best.clat, best.clon
    FROM (
        SELECT *, (
            SELECT min({{'distance': {SQUARED_DISTANCE}, 'cid': cid, 'clat': clat, 'clon': clon}})
            FROM {centers_table}) AS best
        FROM {relation}))"""


def _parse_timestamp_sql(expr: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
    matches_format = f"regexp_full_match({expr}, '{pattern}')"
    return f"CASE WHEN {matches_format} AND {expr} >= '0001' THEN try_cast({expr} AS TIMESTAMP) END"


def _parse_decimal_sql(expr: str) -> str:
    matches_format = (
        f"regexp_full_match({expr}, ' *[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)? *')"
    )
    number = f"try_cast(trim({expr}) AS DOUBLE)"
    return f"CASE WHEN {matches_format} AND isfinite({number}) THEN {number} END"


_TYPED_FIELDS = f"{_parse_timestamp_sql('f[1]')} AS dt, {_parse_decimal_sql('f[2]')} AS lat, {_parse_decimal_sql('f[3]')} AS lon"

VALID_PICKUPS = f"(SELECT * FROM pickups WHERE {HAS_VALID_COORDINATES})"
LABELLED_PICKUPS = build_nearest_center_sql(VALID_PICKUPS)
TIMESTAMPED_PICKUPS = f"(SELECT * FROM {LABELLED_PICKUPS} WHERE dt IS NOT NULL)"

FILE_ROWS = f"""(
    SELECT file_name, {_TYPED_FIELDS}, nullif(f[4], '') AS base
    FROM (
        SELECT file_name, [
            CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS f
        FROM pickup_lines
        WHERE line_no <> 1 AND trim(line_text, ' ') <> ''))"""

VALID_LINES = f"""(
    SELECT {_TYPED_FIELDS}, f[4] AS base
    FROM (SELECT string_split(line_text, ',') AS f FROM pickup_lines WHERE line_no <> 1)
    WHERE len(f) = 4 AND {HAS_VALID_COORDINATES})"""

PARSED_RECORDS = f"""(
    SELECT *, CASE
        WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
        WHEN f IS NULL THEN 'encoding'
        WHEN coalesce(rdt, '') = '' THEN 'fields'
        WHEN lat IS NULL OR lon IS NULL THEN 'number'
        WHEN NOT ({HAS_VALID_COORDINATES}) THEN 'range' END AS reason
    FROM (
        SELECT *, {_TYPED_FIELDS}, f[4] AS base, f[5] AS rdt
        FROM (SELECT *, string_split(try(decode(msg_value)), ',') AS f FROM topic_records)))"""
VALID_MESSAGES = f"(SELECT * FROM {PARSED_RECORDS} WHERE reason IS NULL)"
ENRICHED_MESSAGES = f"(SELECT *, cid || '_' || rdt AS _id FROM {build_nearest_center_sql(VALID_MESSAGES)})"

TRIPS_WITH_SENT_AT = """(
    SELECT *, make_timestamp(sent_ms * 1000) AS sent_at
    FROM (
        SELECT *, CASE WHEN regexp_full_match(_id, '[0-9]+_9223370[0-9]{12}')
            THEN 9223372036854775807 - right(_id, 19)::BIGINT END AS sent_ms
        FROM stored_trips))"""
