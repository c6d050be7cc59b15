"""DuckDB SQL reference queries for the exact reports, using their default parameters."""

from tallywing.functions.sql import (
    BIRD_COUNT,
    TOTAL_BIRDS,
    IN_BOX,
    IN_DATE_RANGE,
    IN_SEASON,
    IN_PREVIOUS_SEASON,
    MALLARD_SHARE,
    TOTAL_MALLARDS,
    RANGE_REQUESTS,
    share,
    parse_us_date,
)

_OBSERVATIONS_WITH_ZIPCODE = "(FROM observations WHERE zipcode IS NOT NULL)"

ZIP_SPECIES_RATIO = f"""
SELECT zipcode, count(*) AS row_count, {TOTAL_BIRDS} AS total_birds, {TOTAL_MALLARDS} AS species_birds,
       {MALLARD_SHARE} AS ratio
FROM {_OBSERVATIONS_WITH_ZIPCODE} GROUP BY zipcode
"""

ZIP_TOTALS = f"""
SELECT zipcode, count(*) AS row_count, count(*) - count({BIRD_COUNT}) AS unreadable_rows,
       sum({BIRD_COUNT})::BIGINT AS total_observations, {TOTAL_MALLARDS} AS species_observations
FROM {_OBSERVATIONS_WITH_ZIPCODE} GROUP BY zipcode
"""

ALL_SPECIES_ZIP_RATIOS = f"""
SELECT zipcode, common_name, birds, zip_birds, {share("birds", "zip_birds")} AS ratio,
       rank() OVER (PARTITION BY zipcode ORDER BY birds DESC)::INTEGER AS species_rank
FROM (SELECT zipcode, common_name, {TOTAL_BIRDS} AS birds FROM {_OBSERVATIONS_WITH_ZIPCODE} GROUP BY ALL)
JOIN (SELECT zipcode, {TOTAL_BIRDS} AS zip_birds FROM {_OBSERVATIONS_WITH_ZIPCODE} GROUP BY ALL) USING (zipcode)
"""

ZIP_RATIO_BY_MONTH = f"""
WITH monthly AS (
    SELECT zipcode, date_trunc('month', observation_date)::DATE AS month_start,
           {TOTAL_BIRDS} AS total_birds, {TOTAL_MALLARDS} AS species_birds, {MALLARD_SHARE} AS ratio
    FROM {_OBSERVATIONS_WITH_ZIPCODE} WHERE observation_date IS NOT NULL GROUP BY 1, 2
)
SELECT this.*, earlier.ratio AS ratio_year_before
FROM monthly this LEFT JOIN monthly earlier
  ON earlier.zipcode = this.zipcode AND earlier.month_start = this.month_start - INTERVAL 1 YEAR
"""

ZIP_RATIO_CHANGE = f"""
SELECT zipcode, earlier_ratio, later_ratio, later_ratio - earlier_ratio AS ratio_change
FROM (SELECT zipcode, {MALLARD_SHARE} AS earlier_ratio
      FROM {_OBSERVATIONS_WITH_ZIPCODE} WHERE {IN_PREVIOUS_SEASON} GROUP BY zipcode)
FULL JOIN (SELECT zipcode, {MALLARD_SHARE} AS later_ratio
           FROM {_OBSERVATIONS_WITH_ZIPCODE} WHERE {IN_SEASON} GROUP BY zipcode) USING (zipcode)
"""

EXTENT_STATS = """
SELECT min(x) AS min_x, max(x) AS max_x, min(y) AS min_y, max(y) AS max_y,
       min(observation_date) AS min_date, max(observation_date) AS max_date, count(*) AS row_count
FROM observations
"""

ZIP_TIME_ROLLUP = f"""
SELECT area_level, area_code, observation_year, count(*) AS row_count, {TOTAL_BIRDS} AS birds,
       count(DISTINCT common_name) AS name_count
FROM (SELECT *, year(observation_date)::INTEGER AS observation_year,
             unnest(['zip', 'prefix', 'all']) AS area_level,
             unnest([zipcode, zipcode[:3], 'all']) AS area_code
      FROM {_OBSERVATIONS_WITH_ZIPCODE} WHERE observation_date IS NOT NULL)
GROUP BY area_level, area_code, ROLLUP (observation_year)
"""

ZIP_COVERAGE = f"""
SELECT coalesce(zipcode, zcta5ce10) AS zipcode,
       CASE WHEN zcta5ce10 IS NULL THEN 'no_boundary'
            WHEN count(global_unique_identifier) = 0 THEN 'unvisited' ELSE 'mapped' END AS status,
       count(global_unique_identifier) AS row_count,
       count(DISTINCT observation_date) AS survey_days, max(observation_date) AS last_date,
       CASE WHEN aland10 > 0 THEN {TOTAL_BIRDS} * 1e6 / aland10 END AS birds_per_km2
FROM {_OBSERVATIONS_WITH_ZIPCODE} seen FULL JOIN zip_areas ON zipcode = zcta5ce10
GROUP BY seen.zipcode, zcta5ce10, aland10
"""

BATCH_RANGE_REPORTS = f"""
SELECT request_id, x, y, global_unique_identifier, observation_date
FROM observations JOIN {RANGE_REQUESTS} ON {IN_DATE_RANGE} AND {IN_BOX}
"""

BATCH_SPECIES_COUNTS = f"""
SELECT request_id, common_name, sum({BIRD_COUNT})::BIGINT AS num_observations,
       rank() OVER (PARTITION BY request_id ORDER BY num_observations DESC NULLS LAST)::INTEGER
           AS species_rank
FROM observations
JOIN (SELECT request_id, {parse_us_date("start_date")} AS first_day, {parse_us_date("end_date")} AS last_day
      FROM report_requests WHERE job_name = 'time-analysis') ON {IN_DATE_RANGE}
GROUP BY request_id, common_name
"""

BATCH_ZIP_RATIOS = f"""
SELECT request_id, zipcode,
       {share(f"sum({BIRD_COUNT}) FILTER (common_name = species_name)", TOTAL_BIRDS)} AS ratio
FROM {_OBSERVATIONS_WITH_ZIPCODE} JOIN report_requests ON job_name = 'zipcode-ratio' AND species_name IS NOT NULL
GROUP BY request_id, zipcode
"""

EMPTY_REPORT_DIAGNOSIS = f"""
SELECT request_id, rows_in_dates, rows_in_box,
       CASE WHEN first_day > last_day OR x_min > x_max OR y_min > y_max THEN 'reversed'
            WHEN rows_in_dates = 0 AND rows_in_box = 0 THEN 'both'
            WHEN rows_in_dates = 0 THEN 'dates'
            WHEN rows_in_box = 0 THEN 'box' ELSE 'combination' END AS cause
FROM (SELECT *, (SELECT count(*) FROM observations WHERE {IN_DATE_RANGE}) AS rows_in_dates,
             (SELECT count(*) FROM observations WHERE {IN_BOX}) AS rows_in_box
      FROM {RANGE_REQUESTS} ANTI JOIN ({BATCH_RANGE_REPORTS}) USING (request_id))
"""

REFUSED_REQUESTS = f"""
WITH checks AS (
    SELECT request_id, job_name, unnest([
        {{place: 0, argument: 'job_name', needed: true, given: true,
          usable: job_name IN ('range-report', 'time-analysis', 'zipcode-ratio')}},
        (1, 'species_name', job_name = 'zipcode-ratio', species_name IS NOT NULL, true),
        (2, 'start_date', job_name <> 'zipcode-ratio', start_date IS NOT NULL,
         {parse_us_date("start_date")} IS NOT NULL),
        (3, 'end_date', job_name <> 'zipcode-ratio', end_date IS NOT NULL,
         {parse_us_date("end_date")} IS NOT NULL),
        (4, 'x_min', job_name = 'range-report', x_min IS NOT NULL, isfinite(x_min)),
        (5, 'y_min', job_name = 'range-report', y_min IS NOT NULL, isfinite(y_min)),
        (6, 'x_max', job_name = 'range-report', x_max IS NOT NULL, isfinite(x_max)),
        (7, 'y_max', job_name = 'range-report', y_max IS NOT NULL, isfinite(y_max))
    ], recursive := true) FROM report_requests
)
SELECT request_id, job_name,
       CASE WHEN place = 0 THEN 'unknown job' WHEN given THEN 'malformed argument'
            ELSE 'missing argument' END AS reason, argument
FROM checks WHERE needed AND (given AND usable) IS NOT TRUE
QUALIFY place = min(place) OVER (PARTITION BY request_id)
"""

APPROX_COUNT_QUANTILES = f"""
SELECT common_name, n AS counted_rows, sizes[(50 * n + 99) // 100] AS p50,
       sizes[(90 * n + 99) // 100] AS p90, sizes[(99 * n + 99) // 100] AS p99, sizes[n] AS max_size
FROM (SELECT common_name, count(*) AS n, list(size ORDER BY size) AS sizes
      FROM (SELECT *, {BIRD_COUNT} AS size FROM observations)
      WHERE common_name IS NOT NULL AND observation_count <> 'X' AND size > 0 GROUP BY common_name)
"""

UNUSUAL_FLOCK_SIZES = f"""
SELECT global_unique_identifier, common_name, {BIRD_COUNT} AS bird_count,
       p99, max_size, counted_rows
FROM raw_observations JOIN ({APPROX_COUNT_QUANTILES}) USING (common_name)
WHERE bird_count > 3 * p99::BIGINT
"""
