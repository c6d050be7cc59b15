"""Column expressions over the words and lines of a text."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    The optimizer may inline a named column into a lambda, where it is recomputed for each element,
    making the cost quadratic in the text length. A lambda's own argument is never recomputed.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def split_words(text: Column) -> Column:
    """Split text into words; null yields an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def split_lines(text: Column) -> Column:
    """Split text on line feeds; null yields one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def has_word(text: Column) -> Column:
    """Return whether the text contains a non-whitespace character."""
    return text.rlike(WORD_PATTERN)


def index_range(start: Column | int, stop: Column) -> Column:
    """Return the integers in ``[start, stop)``; unlike ``sequence``, this never counts down."""
    start = F.lit(start)
    return F.when(start < stop, F.sequence(start, stop - 1)).otherwise(F.array())
