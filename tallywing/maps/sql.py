"""DuckDB SQL equivalents of the map queries with their default parameters."""

from tallywing.functions.sql import (
    TOTAL_BIRDS,
    EDGES,
    MALLARD_SHARE,
    VALID_POINT,
    ZIP_RATIOS,
    build_point_in_polygon_sql,
)
from tallywing.reports.sql import ALL_SPECIES_ZIP_RATIOS

CHOROPLETH_CLASSES = f"""
SELECT *, min(ratio) OVER legend AS class_min, max(ratio) OVER legend AS class_max
FROM (SELECT common_name, zipcode, ratio,
             (1 + 5 * (rank() OVER (PARTITION BY common_name ORDER BY ratio) - 1)
                  // count(*) OVER (PARTITION BY common_name))::INTEGER AS colour_class
      FROM ({ALL_SPECIES_ZIP_RATIOS})
      WHERE common_name IS NOT NULL AND birds > 0 AND zip_birds > 0)
WINDOW legend AS (PARTITION BY common_name, colour_class)
"""

CHOROPLETH_RASTER = f"""
WITH boxes AS (
    SELECT range(floor(min(x1) * 64)::BIGINT, ceil(max(x1) * 64)::BIGINT) AS across,
           range(floor(min(y1) * 64)::BIGINT, ceil(max(y1) * 64)::BIGINT) AS upward
    FROM {EDGES} GROUP BY zipcode
), centres AS (
    SELECT x, (unnest(upward) + 0.5::DOUBLE) / 64 AS y
    FROM (SELECT (unnest(across) + 0.5::DOUBLE) / 64 AS x, upward FROM boxes)
)
SELECT floor(x * 64)::INTEGER AS pixel_x, floor(y * 64)::INTEGER AS pixel_y, zipcode, ratio
FROM (SELECT x, y, min(zipcode) AS zipcode FROM {build_point_in_polygon_sql("centres")} GROUP BY x, y)
LEFT JOIN {ZIP_RATIOS} USING (zipcode)
"""

OBSERVATION_TILE_COUNTS = f"""
SELECT zoom::INTEGER AS zoom, floor(2 ** zoom * (x + 180) / 360)::INTEGER AS tile_x,
       floor(2 ** zoom * (1 - ln(tan(radians(y)) + 1 / cos(radians(y))) / pi()) / 2)::INTEGER
           AS tile_y,
       count(*) AS row_count, {TOTAL_BIRDS} AS birds, count(DISTINCT common_name) AS name_count
FROM (SELECT *, unnest(range(15)) AS zoom FROM observations
      WHERE x >= -180 AND x < 180 AND y BETWEEN -85 AND 85)
GROUP BY 1, 2, 3
"""

SPECIES_DENSITY_SURFACE = f"""
WITH nodes AS (
    SELECT *, (floor(y * 32) + unnest(range(-4, 6)))::INTEGER AS node_y
    FROM (SELECT x, y, common_name, (floor(x * 32) + unnest(range(-4, 6)))::INTEGER AS node_x
          FROM observations WHERE {VALID_POINT})
), weights AS (
    SELECT *, sqrt((node_x / 32 - x) ** 2 + (node_y / 32 - y) ** 2) AS distance,
           (1 - (distance / 0.1) ** 2) ** 2 AS weight
    FROM nodes WHERE distance < 0.1
)
SELECT node_x, node_y, sum(weight) AS all_weight,
       coalesce(sum(weight) FILTER (common_name = 'Mallard'), 0) AS species_weight
FROM weights GROUP BY node_x, node_y HAVING all_weight >= 0.001
"""

ADAPTIVE_DENSITY_GRID = f"""
WITH points AS (
    SELECT x, y, common_name, row_number() OVER () AS point_no, count(*) OVER () AS total
    FROM observations WHERE {VALID_POINT}
), cells AS (
    SELECT *, floor(x / (256 / 2 ** cell_depth))::INTEGER AS cell_x,
           floor(y / (256 / 2 ** cell_depth))::INTEGER AS cell_y
    FROM (SELECT *, unnest(range(21))::INTEGER AS cell_depth FROM points)
    QUALIFY cell_depth = 20
         OR count(*) OVER (PARTITION BY cell_depth, cell_x, cell_y) <= greatest(50, total / 2000)
)
SELECT cell_depth, cell_x, cell_y, count(*) AS row_count,
       count(*) FILTER (common_name = 'Mallard') AS species_rows
FROM (FROM cells QUALIFY cell_depth = min(cell_depth) OVER (PARTITION BY point_no))
GROUP BY ALL
"""

ZIP_PREFIX_RATIO_LAYER = f"""
WITH edges AS (SELECT zipcode[:3] AS zip_prefix, * FROM {EDGES}),
sizes AS (
    SELECT zip_prefix, count(DISTINCT zipcode) AS area_count,
           sum((x2 - x1) * (y1 + y2) / 2) AS planar_area
    FROM edges GROUP BY zip_prefix
), outlines AS (
    SELECT zip_prefix, sum(sqrt(pow(x2 - x1, 2) + pow(y2 - y1, 2))) AS outline_length
    FROM edges a ANTI JOIN edges b ON a.zip_prefix = b.zip_prefix
        AND a.x1 = b.x2 AND a.y1 = b.y2 AND a.x2 = b.x1 AND a.y2 = b.y1
    GROUP BY zip_prefix
), shares AS (
    SELECT zipcode[:3] AS zip_prefix, {MALLARD_SHARE} AS ratio FROM observations GROUP BY 1
)
FROM sizes JOIN outlines USING (zip_prefix) LEFT JOIN shares USING (zip_prefix)
"""
