"""Expressions for parsing the free-text count column and computing sums and ratios from it."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallywing.functions.text import DECIMAL_PATTERN

PRESENT_NOT_COUNTED = "X"


def bird_count(column: str = "observation_count") -> Column:
    """Parse a free-text count as an integer, returning null if it is invalid.

    ``X`` maps to 1 and null maps to 0. Decimals are truncated and must fit in 32 bits.
    Nearly all counts are short digit strings, which take a fast path that skips the regex.
    """
    return F.expr(rf"""CASE
        WHEN {column} IS NULL THEN 0
        WHEN {column} = '{PRESENT_NOT_COUNTED}' THEN 1
        WHEN octet_length({column}) BETWEEN 1 AND 9
            AND trim(LEADING '0123456789' FROM {column}) = ''
            THEN try_cast({column} AS INT)
        WHEN {column} RLIKE r'\A\s*{DECIMAL_PATTERN}\s*\z'
            THEN try_cast(double(regexp_extract({column}, r'[+-]?([0-9]+|\.[0-9])', 0)) AS INT)
        END""")


def birds() -> Column:
    """Return the bird count as a bigint for aggregation, treating invalid counts as 0."""
    return F.coalesce(bird_count(), F.lit(0)).cast("bigint")


def is_species(species: str) -> Column:
    """Check whether ``common_name`` matches ``species`` exactly."""
    return F.col("common_name") == F.lit(species)


def species_bird_count(species: str) -> Column:
    """Return the bird count for rows of the given species, and 0 for all other rows."""
    return F.when(is_species(species), birds()).otherwise(0)


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the original column name."""
    return [F.sum(column).alias(column) for column in columns]


def sum_where(condition: Column, value: Column) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if none match."""
    return F.coalesce(F.sum(F.when(condition, value)), F.lit(0))


def share(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` if the denominator is positive, otherwise 0."""
    return F.when(
        F.sign(denominator) > 0, F.try_divide(numerator, denominator)
    ).otherwise(0.0)
