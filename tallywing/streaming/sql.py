"""DuckDB reference SQL for the final output of the streaming jobs, computed over all input."""

from tallywing.functions.sql import (
    TOTAL_BIRDS,
    IN_BOX,
    IN_DATE_RANGE,
    MALLARD_SHARE,
    TOTAL_MALLARDS,
    RANGE_REQUESTS,
    SIGHTING_COLUMNS,
    LATEST_CHANGES,
    build_point_in_polygon_sql,
    parse_iso_date,
)

_PARSED_RAW_OBSERVATIONS = f"""(
    SELECT * REPLACE ({parse_iso_date("observation_date")} AS observation_date) FROM raw_observations)"""

STREAM_PREPARE_OBSERVATIONS = f"""
SELECT DISTINCT {SIGHTING_COLUMNS}, zipcode
FROM {_PARSED_RAW_OBSERVATIONS} JOIN {build_point_in_polygon_sql("raw_observations")} USING (x, y)
"""

STREAM_ZIP_SPECIES_RATIO = f"""
SELECT zipcode, {TOTAL_BIRDS} AS total_birds, {TOTAL_MALLARDS} AS species_birds, {MALLARD_SHARE} AS ratio
FROM raw_observations JOIN {build_point_in_polygon_sql("raw_observations")} USING (x, y) GROUP BY zipcode
"""

STREAM_SPECIES_WEEKLY_COUNTS = f"""
SELECT date_trunc('week', observation_date)::DATE AS week_start, common_name,
       count(*) AS row_count, {TOTAL_BIRDS} AS birds,
       count(*) FILTER (last_edited_date::DATE - observation_date > 30) AS late_rows
FROM {_PARSED_RAW_OBSERVATIONS} WHERE observation_date IS NOT NULL GROUP BY 1, 2
"""

STREAM_RANGE_WATCH = f"""
SELECT request_id, count(*) AS row_count, min(observation_date) AS first_date,
       max(observation_date) AS last_date
FROM {_PARSED_RAW_OBSERVATIONS} JOIN {RANGE_REQUESTS} ON {IN_DATE_RANGE} AND {IN_BOX} GROUP BY request_id
"""

STREAM_APPLY_CHANGES = f"""
SELECT common_name, count(*) AS row_count, {TOTAL_BIRDS} AS birds
FROM (SELECT common_name, observation_count
      FROM observations ANTI JOIN {LATEST_CHANGES} USING (global_unique_identifier)
      UNION ALL
      SELECT common_name, observation_count FROM {LATEST_CHANGES} WHERE change_kind = 'upsert')
GROUP BY common_name
"""

STREAM_FIRST_SIGHTINGS = """
SELECT zipcode, common_name, min(observation_date) AS first_date,
       first(global_unique_identifier ORDER BY observation_date, global_unique_identifier)
           AS first_identifier,
       max(observation_date) AS last_date
FROM observations
WHERE zipcode IS NOT NULL AND common_name IS NOT NULL AND observation_date IS NOT NULL
GROUP BY zipcode, common_name
"""
