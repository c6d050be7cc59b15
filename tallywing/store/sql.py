"""DuckDB reference SQL for the store maintenance queries."""

from tallywing.functions.sql import (
    TOTAL_BIRDS,
    MALLARD_SHARE,
    SIGHTING_COLUMNS,
    LATEST_CHANGES,
    build_point_in_polygon_sql,
)

MERGE_OBSERVATION_CHANGES = f"""
SELECT {SIGHTING_COLUMNS}, zipcode
FROM observations ANTI JOIN {LATEST_CHANGES} USING (global_unique_identifier)
UNION ALL
SELECT {SIGHTING_COLUMNS}, zipcode
FROM {LATEST_CHANGES} JOIN {build_point_in_polygon_sql("observation_changes")} USING (x, y)
WHERE change_kind = 'upsert'
"""

_TOTALS = f"SELECT zipcode, {TOTAL_BIRDS} AS birds, {MALLARD_SHARE} AS ratio"

REFRESH_ZIP_SPECIES_RATIO = f"""
SELECT zipcode, coalesce(old.birds, 0) AS birds_before, coalesce(new.birds, 0) AS birds_after,
       coalesce(old.ratio, 0) AS ratio_before, coalesce(new.ratio, 0) AS ratio_after
FROM ({_TOTALS} FROM observations GROUP BY zipcode) old
FULL JOIN ({_TOTALS} FROM ({MERGE_OBSERVATION_CHANGES}) GROUP BY zipcode) new USING (zipcode)
WHERE zipcode IS NOT NULL
"""
