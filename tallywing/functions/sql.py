"""Shared DuckDB SQL fragments used to build each package's ``sql`` module.

Those modules hold simple reference queries, brute force where that is clearest, which the tests
compare against the Spark results. They are never run on Spark.
"""

_DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)"
NUMBER_PATTERN = _DECIMAL + "([eE][+-]?[0-9]+)?"


def trimmed(text: str) -> str:
    """Build SQL that strips leading and trailing ASCII whitespace."""
    return rf"regexp_replace({text}, '^[ \t-\r]+|[ \t-\r]+$', '', 'g')"


def number(text: str) -> str:
    """Build SQL that parses a numeric string as a double."""
    is_numeric = f"regexp_full_match({trimmed(text)}, '{NUMBER_PATTERN}')"
    return f"CASE WHEN {is_numeric} THEN TRY_CAST({trimmed(text)} AS DOUBLE) END"


def parse_iso_date(text: str) -> str:
    """Build SQL that parses a date in strict yyyy-MM-dd format."""
    matches_format = (
        rf"regexp_full_match({text}, '\d{{4}}-\d\d-\d\d') AND {text} >= '0001'"
    )
    return f"CASE WHEN {matches_format} THEN TRY_CAST({text} AS DATE) END"


def parse_us_date(text: str) -> str:
    """Build SQL that parses a date in strict MM/dd/yyyy format."""
    matches_format = (
        rf"regexp_full_match({text}, '\d\d/\d\d/\d{{4}}') AND {text}[7:] >= '0001'"
    )
    return f"CASE WHEN {matches_format} THEN try_strptime({text}, '%m/%d/%Y')::DATE END"


def share(numerator: str, denominator: str) -> str:
    """Build SQL for a ratio that defaults to 0 unless the denominator is positive."""
    return f"CASE WHEN {denominator} > 0 THEN coalesce({numerator}, 0) / {denominator} ELSE 0 END::DOUBLE"


def great_circle_km(x1: str, y1: str, x2: str, y2: str) -> str:
    """Build SQL for the haversine distance in km."""
    return f"""2 * 6371.0088 * asin(sqrt(least(1, pow(sin(radians({y2} - {y1}) / 2), 2)
        + cos(radians({y1})) * cos(radians({y2})) * pow(sin(radians({x2} - {x1}) / 2), 2))))"""


def build_point_in_polygon_sql(points: str) -> str:
    """Build an ``x, y, zipcode`` subquery that matches points to ZIP areas by ray casting."""
    return f"""(
    SELECT x, y, zipcode
    FROM (SELECT DISTINCT x, y FROM {points} WHERE isfinite(x) AND isfinite(y))
    JOIN (SELECT *, min(x1) OVER area AS west, max(x1) OVER area AS east,
                 unnest(generate_series(floor(64 * least(y1, y2))::BIGINT,
                                        floor(64 * greatest(y1, y2))::BIGINT)) AS strip
          FROM {EDGES} WINDOW area AS (PARTITION BY zipcode))
        ON floor(64 * y) = strip AND x BETWEEN west AND east
            AND y BETWEEN least(y1, y2) AND greatest(y1, y2)
    GROUP BY ALL
    HAVING count_if((y1 > y) <> (y2 > y) AND x < x1 + (x2 - x1) * (y - y1) / (y2 - y1)) % 2 = 1
        OR bool_or((x2 - x1) * (y - y1) = (y2 - y1) * (x - x1)
                   AND x BETWEEN least(x1, x2) AND greatest(x1, x2)))"""


VALID_POINT = "(x BETWEEN -180 AND 180 AND y BETWEEN -90 AND 90)"
IS_ELIGIBLE = "category IN ('species', 'form', 'issf', 'slash')"
IN_SEASON = "observation_date BETWEEN DATE '2015-02-21' AND DATE '2015-05-22'"
IN_PREVIOUS_SEASON = "observation_date BETWEEN DATE '2014-02-21' AND DATE '2014-05-22'"

BIRD_COUNT = rf"""CASE
    WHEN observation_count = 'X' THEN 1
    WHEN observation_count IS NULL THEN 0
    WHEN regexp_full_match({trimmed("observation_count")}, '{_DECIMAL}') THEN TRY_CAST(
        regexp_replace({trimmed("observation_count")}, '\..*', '.0') AS INTEGER)
    END"""
TOTAL_BIRDS = f"coalesce(sum({BIRD_COUNT}), 0)::BIGINT"
TOTAL_MALLARDS = (
    f"coalesce(sum({BIRD_COUNT}) FILTER (common_name = 'Mallard'), 0)::BIGINT"
)
MALLARD_SHARE = share(TOTAL_MALLARDS, TOTAL_BIRDS)

ZIP_RATIOS = f"""(
    SELECT zipcode, {MALLARD_SHARE} AS ratio
    FROM observations WHERE zipcode IS NOT NULL GROUP BY zipcode)"""

EDGES = """(
    SELECT zipcode, ring[n].x AS x1, ring[n].y AS y1, ring[n + 1].x AS x2, ring[n + 1].y AS y2
    FROM (SELECT zipcode, ring, unnest(range(1, len(ring))) AS n
          FROM (SELECT zcta5ce10 AS zipcode, unnest(rings) AS ring FROM zip_areas)))"""

# Includes self-pairs: every area is adjacent to itself.
ADJACENT_ZIPS = f"""(
    SELECT DISTINCT a.zipcode, b.zipcode AS other
    FROM {EDGES} a JOIN {EDGES} b USING (x1, y1))"""

RANGE_REQUESTS = f"""(
    FROM (SELECT request_id, x_min, y_min, x_max, y_max,
                 {parse_us_date("start_date")} AS first_day, {parse_us_date("end_date")} AS last_day
          FROM report_requests WHERE job_name = 'range-report')
    WHERE first_day IS NOT NULL AND last_day IS NOT NULL
      AND isfinite(x_min) AND isfinite(y_min) AND isfinite(x_max) AND isfinite(y_max))"""
IN_DATE_RANGE = "observation_date BETWEEN first_day AND last_day"
IN_BOX = "x BETWEEN x_min AND x_max AND y BETWEEN y_min AND y_max"

SIGHTING_COLUMNS = (
    "x, y, global_unique_identifier, category, common_name, scientific_name, observation_count, "
    "observation_date"
)
LATEST_CHANGES = """(
    FROM observation_changes WHERE change_kind IN ('upsert', 'delete')
    QUALIFY row_number() OVER (
        PARTITION BY global_unique_identifier
        ORDER BY last_edited_date DESC, change_id DESC) = 1)"""
