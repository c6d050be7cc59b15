"""DuckDB reference SQL for the geography queries with their default parameters."""

from tallywing.functions.sql import (
    EDGES,
    IN_DATE_RANGE,
    RANGE_REQUESTS,
    ADJACENT_ZIPS,
    VALID_POINT,
    ZIP_RATIOS,
    build_point_in_polygon_sql,
    great_circle_km,
)

SPATIAL_JOIN_ZIP = f"""
SELECT global_unique_identifier, x, y, zipcode
FROM raw_observations JOIN {build_point_in_polygon_sql("raw_observations")} USING (x, y)
"""

NEAREST_ZIP_FOR_UNMATCHED = f"""
WITH outside AS (
    SELECT x, y, count(*) AS row_count
    FROM raw_observations ANTI JOIN {build_point_in_polygon_sql("raw_observations")} USING (x, y)
    WHERE {VALID_POINT} GROUP BY x, y
), feet AS (
    SELECT *, greatest(0, least(1, ((x - x1) * (x2 - x1) + (y - y1) * (y2 - y1))
                                   / ((x2 - x1) * (x2 - x1) + (y2 - y1) * (y2 - y1)))) AS along,
           x - x1 - along * (x2 - x1) AS east, y - y1 - along * (y2 - y1) AS north
    FROM outside JOIN {EDGES} ON (x1, y1) <> (x2, y2)
), distances AS (
    SELECT x, y, row_count, zipcode, sqrt(min(east * east + north * north)) AS distance
    FROM feet GROUP BY x, y, row_count, zipcode
    QUALIFY distance <= min(distance) OVER (PARTITION BY x, y) + 1e-9
)
SELECT x, y, row_count, min(zipcode) AS zipcode, min(distance) AS distance_degrees
FROM distances GROUP BY ALL
"""

_GROUP_BY_NAME_AND_POINT = (
    f"WHERE {VALID_POINT} AND common_name IS NOT NULL GROUP BY common_name, x, y"
)

NEAREST_KNOWN_SIGHTING = f"""
SELECT common_name, new.x, new.y, row_count,
       min({great_circle_km("new.x", "new.y", "known.x", "known.y")})
           FILTER (known.x IS NOT NULL) AS distance_km,
       coalesce(distance_km > 50, true) AS out_of_range
FROM (SELECT common_name, x, y, count(*) AS row_count FROM raw_observations {_GROUP_BY_NAME_AND_POINT}) new
LEFT JOIN (SELECT common_name, x, y FROM observations {_GROUP_BY_NAME_AND_POINT}) known USING (common_name)
GROUP BY common_name, new.x, new.y, row_count
"""

NEAREST_OBSERVATIONS = f"""
WITH centres AS (
    SELECT *, (x_min + x_max) / 2 AS centre_x, (y_min + y_max) / 2 AS centre_y
    FROM {RANGE_REQUESTS} WHERE abs(centre_x) <= 180 AND abs(centre_y) <= 90
), places AS (
    SELECT request_id, x, y, count(*) AS row_count,
           round({great_circle_km("centre_x", "centre_y", "x", "y")}, 6) AS distance_km
    FROM centres JOIN observations ON {IN_DATE_RANGE} WHERE {VALID_POINT}
    GROUP BY request_id, centre_x, centre_y, x, y
)
SELECT request_id,
       row_number() OVER (PARTITION BY request_id ORDER BY distance_km, x, y)::INTEGER
           AS place_rank,
       x, y, distance_km, row_count
FROM places QUALIFY place_rank <= 10
"""

ZIP_RATIO_HOTSPOTS = f"""
WITH rated AS (
    SELECT zipcode, ratio, count(*) OVER () AS n, avg(ratio) OVER () AS mean,
           stddev_pop(ratio) OVER () AS deviation, count(DISTINCT ratio) OVER () AS levels
    FROM {ZIP_RATIOS} JOIN zip_areas ON zipcode = zcta5ce10
), around AS (
    SELECT touching.zipcode, count(*) AS k, sum(ratio) AS total
    FROM {ADJACENT_ZIPS} touching JOIN rated ON other = rated.zipcode GROUP BY ALL
)
SELECT zipcode, ratio, k::INTEGER AS group_size,
       CASE WHEN k < n AND levels > 1
            THEN (total - k * mean) / (deviation * sqrt(k * (n - k) / (n - 1))) END AS z_score
FROM rated JOIN around USING (zipcode)
"""
