"""DuckDB SQL equivalents of the classifier's deterministic steps."""

from tallywing.functions.sql import IS_ELIGIBLE

NAME_TOKENS = rf"""
WITH names AS (
    SELECT row_no, category, unnest(['common', 'scientific']) AS name_field,
           unnest([coalesce(common_name, ''), coalesce(scientific_name, '')]) AS name
    FROM (SELECT *, row_number() OVER () AS row_no FROM observations WHERE {IS_ELIGIBLE})
), tokens AS (
    SELECT *, unnest(regexp_split_to_array(regexp_replace(lower(name), '[ \t-\r]+$', ''),
                                           '[ \t-\r]')) AS token
    FROM names WHERE NOT regexp_full_match(name, '[ \t-\r]+')
)
SELECT name_field, token, category, count(*) AS occurrences, count(DISTINCT row_no) AS row_count
FROM tokens GROUP BY ALL
"""

CATEGORY_LABEL_INDEX = f"""
SELECT category, (row_number() OVER (ORDER BY count(*) DESC, category) - 1)::DOUBLE AS label,
       count(*) AS row_count, count(*) / sum(count(*)) OVER () AS row_share
FROM observations WHERE {IS_ELIGIBLE} GROUP BY category
"""
