"""Test parsing of user-entered counts, numbers, dates and job arguments."""

from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallywing.functions.counts import bird_count
from tallywing.functions.text import parse_iso_day, parse_number, parse_us_date
from tallywing.parameters import ArgumentError, BoundingBox, DateRange
from tallywing.sources.tables import create_small_df
from tests import brute_force
from tests.odd_tables import EDGE_CASE_DATE_STRINGS


def evaluate(spark, expression, texts):
    df = create_small_df(
        spark, [{"text": text} for text in texts], "text string"
    ).repartition(1)
    return dict(df.select("text", expression).collect())


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_count_parsing_is_independent_of_ansi_mode(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    valid = {"X": 1, None: 0, "12": 12, "2.7": 2, ".5": 0, "-3.9": -3, "7.": 7, "+4": 4}
    valid |= {" 6 ": 6, "6 ": 6}
    edge_cases = {"0" * 50 + "7": 7, "1." + "9" * 50: 1, "-2147483648.9": -(2**31)}
    invalid = [
        "x",
        "X ",
        "",
        ".",
        "-",
        "1e3",
        "1,000",
        "2147483648",
        "6\x00",
        "6\xa0",
        "٣",
    ]
    expected = valid | edge_cases | dict.fromkeys(invalid)
    assert evaluate(spark, bird_count("text"), expected) == expected


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text("0129+-. \teX,", max_size=12), min_size=100, max_size=200))
def test_parsers_match_reference_implementation_on_random_text(spark, texts):
    counts = evaluate(spark, bird_count("text"), texts)
    assert counts == {text: brute_force.bird_count(text) for text in texts}
    numbers = evaluate(spark, parse_number(F.col("text")), texts)
    assert numbers == {text: brute_force.number(text) for text in texts}


def test_date_parsers_accept_only_valid_dates_in_exact_format(spark):
    iso_cases = dict.fromkeys([*EDGE_CASE_DATE_STRINGS, "2015-02-29", "2015-03-04\n"])
    iso_cases["2016-02-29"] = date(2016, 2, 29)
    assert evaluate(spark, parse_iso_day(F.col("text")), iso_cases) == iso_cases
    us_cases = dict.fromkeys(["2/1/2015", "02/30/2015", "2015-02-01"]) | {
        "02/01/2015": date(2015, 2, 1)
    }
    assert evaluate(spark, parse_us_date(F.col("text")), us_cases) == us_cases


@pytest.mark.parametrize(
    "text", [None, "", "2/1/2015", "02/30/2015", "2015-02-01", "01/01/0000"]
)
def test_rejects_malformed_date_arguments(text):
    with pytest.raises(ArgumentError):
        DateRange.parse("01/01/2015", text)


@pytest.mark.parametrize("text", [None, "", "west", "nan", "inf", "1,5"])
def test_rejects_malformed_coordinates(text):
    with pytest.raises(ArgumentError):
        BoundingBox.parse("-120", "34", text, "36")


def test_year_before_clamps_leap_day_to_february_28():
    leap_range = DateRange.parse("02/01/2016", "02/29/2016")
    assert leap_range.year_before() == DateRange(date(2015, 2, 1), date(2015, 2, 28))
