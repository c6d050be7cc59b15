"""Strict parsing of user-entered text. Invalid values become null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regular expressions for the accepted formats. In Java, \s matches ASCII whitespace only.
DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
NUMBER_PATTERN = DECIMAL_PATTERN + r"(?:[eE][+-]?[0-9]+)?"
ISO_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
US_DATE_PATTERN = r"([0-9]{2})/([0-9]{2})/([0-9]{4})"
TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string, including any trailing newline, matches the pattern."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_blank(text: Column) -> Column:
    """Check whether the string is null, empty or only ASCII whitespace."""
    # Strings that sort at or after "!" start with a non-whitespace character, so skip the regex.
    return text.isNull() | ((text < "!") & matches(text, r"\s*"))


def strip(text: Column) -> Column:
    """Strip leading and trailing ASCII whitespace; Spark's ``trim`` only removes spaces."""
    return F.btrim(text, F.lit(" \t\n\v\f\r"))


def parse_number(text: Column) -> Column:
    """Parse decimal or scientific notation as a double. ``NaN``, ``1,5`` and ``1d`` give null."""
    return F.when(matches(text, rf"\s*{NUMBER_PATTERN}\s*"), text.try_cast("double"))


def parse_iso_day(text: Column) -> Column:
    """Parse a date in strict yyyy-MM-dd format."""
    return F.when(matches(text, ISO_DATE_PATTERN), text.try_cast("date"))


def parse_us_date(text: Column) -> Column:
    """Parse a date in strict MM/dd/yyyy format."""
    return F.when(
        matches(text, US_DATE_PATTERN),
        parse_iso_day(F.regexp_replace(text, US_DATE_PATTERN, "$3-$1-$2")),
    )
