"""DuckDB SQL equivalents of the core report jobs, using their default parameters."""

from tallywing.functions.sql import BIRD_COUNT, IN_SEASON

SPECIES_COUNTS_IN_RANGE = f"""
SELECT common_name, sum({BIRD_COUNT})::BIGINT AS num_observations
FROM observations WHERE {IN_SEASON} GROUP BY common_name
"""

RANGE_REPORT = f"""
SELECT x, y, global_unique_identifier, observation_date
FROM observations WHERE {IN_SEASON} AND x BETWEEN -120 AND -118 AND y BETWEEN 34 AND 36
"""
