"""DuckDB reference SQL for the ecology queries with their default parameters."""

from tallywing.functions.sql import (
    BIRD_COUNT,
    TOTAL_BIRDS,
    IN_SEASON,
    IN_PREVIOUS_SEASON,
    TOTAL_MALLARDS,
    VALID_POINT,
    build_point_in_polygon_sql,
    parse_iso_date,
    share,
)

_VISIT_OBSERVATIONS = (
    f"(FROM observations WHERE {VALID_POINT} AND observation_date IS NOT NULL)"
)
_ZIP_PROFILES = f"""
    SELECT zipcode, common_name, {TOTAL_BIRDS} AS own FROM observations
    WHERE zipcode IS NOT NULL AND common_name IS NOT NULL"""

ZIP_DIVERSITY = f"""
SELECT zipcode, count(*) AS richness, sum(own)::BIGINT AS birds, abs(sum(p * ln(p))) AS shannon,
       first(common_name ORDER BY own DESC, common_name) AS top_species
FROM (SELECT *, own / sum(own) OVER (PARTITION BY zipcode) AS p
      FROM ({_ZIP_PROFILES} AND category = 'species' GROUP BY ALL HAVING own > 0))
GROUP BY zipcode
"""

SIMILAR_ZIPS = f"""
WITH profiles AS (
    SELECT *, sqrt(sum(own::DOUBLE * own) OVER (PARTITION BY zipcode)) AS norm
    FROM ({_ZIP_PROFILES} GROUP BY ALL HAVING own > 0)
), cosines AS (
    SELECT a.zipcode, b.zipcode AS similar_zipcode,
           sum(a.own::DOUBLE * b.own) / (a.norm * b.norm) AS similarity
    FROM profiles a JOIN profiles b ON a.common_name = b.common_name AND a.zipcode <> b.zipcode
    GROUP BY a.zipcode, b.zipcode, a.norm, b.norm
)
SELECT zipcode,
       row_number() OVER (
           PARTITION BY zipcode ORDER BY round(similarity, 9) DESC, similar_zipcode)::INTEGER
           AS similar_rank,
       similar_zipcode, similarity
FROM cosines QUALIFY similar_rank <= 5
"""

SPECIES_RANGE_CHANGE = f"""
WITH seen AS (
    SELECT zipcode, common_name, bool_or({IN_PREVIOUS_SEASON}) AS earlier,
           bool_or({IN_SEASON}) AS later
    FROM observations GROUP BY ALL HAVING earlier OR later
)
SELECT common_name, count(*) FILTER (earlier AND later) AS kept_zips,
       count(*) FILTER (NOT earlier) AS gained_zips, count(*) FILTER (NOT later) AS lost_zips
FROM seen
WHERE common_name IS NOT NULL AND zipcode IN (
    SELECT zipcode FROM seen WHERE earlier INTERSECT SELECT zipcode FROM seen WHERE later)
GROUP BY common_name
"""

SPECIES_MONTHLY_CENTRES = f"""
SELECT common_name, month(observation_date)::INTEGER AS month_of_year, sum(own)::BIGINT AS birds,
       sum(x * own) / sum(own) AS centre_x, sum(y * own) / sum(own) AS centre_y
FROM (SELECT *, {BIRD_COUNT} AS own FROM {_VISIT_OBSERVATIONS})
WHERE common_name IS NOT NULL AND own > 0 GROUP BY 1, 2
"""

SPECIES_ROLLING_COUNTS = f"""
WITH daily AS (
    SELECT common_name, observation_date, {TOTAL_BIRDS} AS day_birds FROM observations
    WHERE common_name IS NOT NULL AND observation_date IS NOT NULL GROUP BY ALL
), summed AS (
    SELECT *, sum(day_birds) OVER (
               PARTITION BY common_name ORDER BY observation_date
               RANGE INTERVAL 90 DAYS PRECEDING)::BIGINT AS window_birds,
           sum(day_birds) OVER (
               ORDER BY observation_date RANGE INTERVAL 90 DAYS PRECEDING) AS all_birds
    FROM daily
)
SELECT * EXCLUDE (all_birds), {share("window_birds", "all_birds")} AS window_share FROM summed
"""

SPECIES_COOCCURRENCE = f"""
WITH presence AS (
    SELECT *, count(*) OVER (PARTITION BY common_name) AS own_visits
    FROM (SELECT DISTINCT x, y, observation_date, common_name FROM {_VISIT_OBSERVATIONS}
          WHERE category = 'species' AND common_name IS NOT NULL)
)
SELECT a.common_name AS name_a, b.common_name AS name_b, count(*) AS shared_visits,
       count(*) * (SELECT count(DISTINCT (x, y, observation_date)) FROM presence)
           / (a.own_visits * b.own_visits) AS lift
FROM presence a JOIN presence b USING (x, y, observation_date)
WHERE a.common_name < b.common_name
GROUP BY a.common_name, b.common_name, a.own_visits, b.own_visits
"""

SPECIES_YEARLY_TREND = f"""
WITH visits AS (
    SELECT year(observation_date) AS year, list(DISTINCT common_name) AS names
    FROM {_VISIT_OBSERVATIONS} GROUP BY x, y, observation_date
), presence AS (
    SELECT common_name, year, list_contains(names, common_name)::INTEGER AS present
    FROM visits JOIN (SELECT DISTINCT common_name FROM {_VISIT_OBSERVATIONS}) ON common_name IS NOT NULL
)
SELECT common_name, sum(present)::BIGINT AS present_visits, avg(present) AS reporting_rate,
       CASE WHEN min(year) < max(year) THEN round(regr_slope(present, year), 10) END AS yearly_trend
FROM presence GROUP BY common_name
"""

SPECIES_SEASON_DATES = """
SELECT common_name, observation_year, row_count, days[(row_count + 9) // 10] AS early_date,
       days[(row_count + 1) // 2] AS median_date, days[(9 * row_count + 9) // 10] AS late_date
FROM (SELECT common_name, year(observation_date)::INTEGER AS observation_year,
             count(*) AS row_count, list(observation_date ORDER BY observation_date) AS days
      FROM observations WHERE common_name IS NOT NULL AND observation_date IS NOT NULL GROUP BY ALL)
"""


def _build_checklist_mode_sql(columns: str, predicate: str) -> str:
    return f"""(
    SELECT checklist_id, {columns} FROM sightings WHERE {predicate} GROUP BY checklist_id, {columns}
    QUALIFY 1 = row_number() OVER (PARTITION BY checklist_id ORDER BY count(*) DESC, {columns}))"""


OUTING_DETECTIONS = f"""
WITH sightings AS (
    SELECT *, {parse_iso_date("observation_date")} AS real_day FROM raw_observations
    QUALIFY checklist_id IS NOT NULL AND 1 = row_number() OVER (
        PARTITION BY global_unique_identifier
        ORDER BY last_edited_date DESC, observation_count DESC, observation_date DESC,
                 common_name DESC, scientific_name DESC, category DESC, x DESC, y DESC,
                 checklist_id DESC, observer_id DESC)
)
SELECT checklist_id, observer_id, real_day AS observation_date, x, y, zipcode,
       name_count, is_present, species_birds
FROM (SELECT checklist_id, count(DISTINCT common_name) AS name_count, {TOTAL_MALLARDS} AS species_birds,
             count(*) FILTER (common_name = 'Mallard') > 0 AS is_present
      FROM sightings GROUP BY checklist_id)
LEFT JOIN {_build_checklist_mode_sql("observer_id", "observer_id IS NOT NULL")} USING (checklist_id)
LEFT JOIN {_build_checklist_mode_sql("real_day", "real_day IS NOT NULL")} USING (checklist_id)
LEFT JOIN {_build_checklist_mode_sql("x, y", VALID_POINT)} USING (checklist_id)
LEFT JOIN (SELECT x, y, min(zipcode) AS zipcode FROM {build_point_in_polygon_sql("sightings")} GROUP BY x, y)
    USING (x, y)
"""
