"""DuckDB SQL equivalents of the ingest queries."""

from tallywing.functions.sql import (
    BIRD_COUNT,
    TOTAL_BIRDS,
    NUMBER_PATTERN,
    VALID_POINT,
    parse_iso_date,
    number,
    trimmed,
)
from tallywing.sources.exports import HEADER_LINE

_RECORDS = rf"""(
    SELECT file_name, line_no, [
        nullif(CASE WHEN field[2] = '"'
                    THEN regexp_replace(
                        regexp_extract(field, '^,"((?:[^"\\]|\\.)*)', 1), '\\(["\\])', '\1', 'g')
                    ELSE field[2:] END, '')
        FOR field IN regexp_extract_all(',' || line_text, ',(?:"(?:[^"\\]|\\.)*"?|[^,]*)')
    ] AS fields
    FROM export_lines
    WHERE line_no > 1 AND line_text <> '{HEADER_LINE}' AND {trimmed("line_text")} <> '')"""

CSV_INGEST = f"""
SELECT file_name, line_no, {number("fields[1]")} AS x, {number("fields[2]")} AS y,
       fields[3] AS global_unique_identifier, fields[5] AS category, fields[6] AS common_name,
       fields[7] AS scientific_name, fields[8] AS observation_count,
       {parse_iso_date("fields[10]")} AS observation_date,
       CASE WHEN len(fields) <> 13 THEN 'field_count'
            WHEN (fields[1] IS NOT NULL AND x IS NULL) OR (fields[2] IS NOT NULL AND y IS NULL)
                THEN 'coordinate'
            WHEN fields[10] IS NOT NULL AND observation_date IS NULL THEN 'date' END AS problem
FROM {_RECORDS}
"""

CSV_SCHEMA_INFERENCE = rf"""
WITH columns AS (
    SELECT file_name, unnest(split(line_text, ',')) AS column_name, unnest(range(1, 14)) AS place
    FROM export_lines WHERE line_no = 1
), texts AS (
    SELECT file_name, column_name, fields[place] AS text,
           regexp_full_match(text, '[+-]?\d+') AS is_whole,
           {parse_iso_date("text[:10]")} IS NOT NULL AS starts_with_day
    FROM columns LEFT JOIN {_RECORDS} USING (file_name)
)
SELECT file_name, column_name, count(text) AS value_count,
       CASE count(text)
           WHEN 0 THEN 'string'
           WHEN count_if(is_whole AND TRY_CAST(text AS INTEGER) IS NOT NULL) THEN 'int'
           WHEN count_if(is_whole AND TRY_CAST(text AS BIGINT) IS NOT NULL) THEN 'bigint'
           WHEN count_if(regexp_full_match(text, '{NUMBER_PATTERN}')) THEN 'double'
           WHEN count_if(starts_with_day AND length(text) = 10) THEN 'date'
           WHEN count_if(starts_with_day AND regexp_full_match(
               text[11:], '( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')) THEN 'timestamp'
           ELSE 'string' END AS inferred_type
FROM texts GROUP BY file_name, column_name
"""

NORMALIZE_COUNTS = f"""
SELECT global_unique_identifier, observation_count, {BIRD_COUNT} AS bird_count FROM observations
"""

VALIDATE_OBSERVATIONS = f"""
SELECT global_unique_identifier,
       {VALID_POINT} IS NOT TRUE AS bad_point,
       {parse_iso_date("observation_date")} IS NULL AS bad_date,
       ({BIRD_COUNT} >= 0) IS NOT TRUE AS bad_count,
       ({trimmed("common_name")} <> '' AND {trimmed("scientific_name")} <> '') IS NOT TRUE
           AS bad_name
FROM raw_observations WHERE bad_point OR bad_date OR bad_count OR bad_name
"""

LATEST_OBSERVATION_VERSIONS = """
SELECT global_unique_identifier, x, y, category, common_name, scientific_name, observation_count,
       observation_date, count(*) OVER (PARTITION BY global_unique_identifier) AS delivered_rows
FROM raw_observations
QUALIFY 1 = row_number() OVER (
    PARTITION BY global_unique_identifier
    ORDER BY last_edited_date DESC, observation_count DESC, observation_date DESC,
             common_name DESC, scientific_name DESC, category DESC, x DESC, y DESC)
"""

NAME_VARIANTS = rf"""
SELECT common_name,
       first(common_name) OVER (
           PARTITION BY trim(regexp_replace(
               lower(nfc_normalize(common_name)), '[ \t-\r\xa0]+', ' ', 'g'))
           ORDER BY count(*) DESC, common_name) AS usual_name,
       count(*) AS row_count, {TOTAL_BIRDS} AS birds
FROM observations WHERE common_name IS NOT NULL GROUP BY common_name
QUALIFY common_name <> usual_name
"""
