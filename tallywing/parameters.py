"""Job parameters, argument parsing, and default values for the named queries."""

from __future__ import annotations

import math
import posixpath
import re
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


class ArgumentError(ValueError):
    """Raised when a job receives invalid arguments."""


def parse_date_argument(text: str) -> date:
    """Parse a zero-padded MM/dd/yyyy date."""
    match = re.fullmatch(r"([0-9]{2})/([0-9]{2})/([0-9]{4})", text or "")
    if match is None:
        raise ArgumentError(f"expected a date as MM/dd/yyyy, got {text!r}")
    month, day, year = map(int, match.groups())
    try:
        return date(year, month, day)
    except ValueError:
        raise ArgumentError(f"{text!r} is not a day of the calendar") from None


def parse_coordinate(text: str) -> float:
    """Parse a coordinate as a finite float."""
    try:
        value = float(text)
    except (TypeError, ValueError):
        raise ArgumentError(f"expected a number, got {text!r}") from None
    if not math.isfinite(value):
        raise ArgumentError(f"expected a finite number, got {text!r}")
    return value


def validate_output_path(output: str | None, *inputs: str | None) -> None:
    """Reject an output folder that equals or contains an input path, which it would overwrite."""

    def normalize_folder(path: str) -> str:
        absolute = (
            posixpath.normpath(path) if "://" in path else posixpath.abspath(path)
        )
        return absolute.removeprefix("file:").rstrip("/") + "/"

    for path in filter(None, inputs):
        if output and normalize_folder(path).startswith(normalize_folder(output)):
            raise ArgumentError(f"writing to {output} would replace the input {path}")


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range. The range is empty if ``start`` is after ``end``."""

    start: date
    end: date

    @classmethod
    def parse(cls, start: str, end: str) -> DateRange:
        """Parse a range from two MM/dd/yyyy dates."""
        return cls(parse_date_argument(start), parse_date_argument(end))

    def contains(self, date_col: str = "observation_date") -> Column:
        """Return a range predicate on a date column that can be pushed down to the Parquet scan."""
        return F.col(date_col).between(self.start, self.end)

    def year_before(self) -> DateRange:
        """Return the range shifted back one year, mapping February 29 to February 28."""

        def subtract_year(day: date) -> date:
            is_leap_day = (day.month, day.day) == (2, 29)
            return date(day.year - 1, day.month, 28 if is_leap_day else day.day)

        return DateRange(subtract_year(self.start), subtract_year(self.end))


@dataclass(frozen=True)
class BoundingBox:
    """An inclusive longitude/latitude bounding box. The box is empty if a min exceeds its max."""

    x_min: float
    y_min: float
    x_max: float
    y_max: float

    @classmethod
    def parse(cls, x_min: str, y_min: str, x_max: str, y_max: str) -> BoundingBox:
        """Parse a bounding box from four finite coordinates."""
        return cls(*map(parse_coordinate, (x_min, y_min, x_max, y_max)))

    def contains(self, x: str = "x", y: str = "y") -> Column:
        """Return a predicate for points inside the box. Null and NaN coordinates never match."""
        return F.col(x).between(self.x_min, self.x_max) & F.col(y).between(
            self.y_min, self.y_max
        )


DEFAULT_SPECIES = "Mallard"
DEFAULT_DATES = DateRange(date(2015, 2, 21), date(2015, 5, 22))
DEFAULT_BOX = BoundingBox(-120.0, 34.0, -118.0, 36.0)
