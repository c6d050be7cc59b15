"""Parsing of CSV sighting exports, from files or from the ``export_lines`` archive table.

Every field is read as a string with an explicit schema and converted afterwards. Schema inference
would need an extra pass over the data and let a single malformed value change a column's type.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tallywing.functions.text import is_blank, parse_iso_day, parse_number
from tallywing.parameters import ArgumentError
from tallywing.sources.folders import HadoopPath, escape_glob
from tallywing.sources.tables import SIGHTING_COLUMNS

# Header fields of an export file.
EXPORT_FIELDS = (
    "x",
    "y",
    "GLOBAL UNIQUE IDENTIFIER",
    "LAST EDITED DATE",
    "CATEGORY",
    "COMMON NAME",
    "SCIENTIFIC NAME",
    "OBSERVATION COUNT",
    "LOCALITY",
    "OBSERVATION DATE",
    "OBSERVER ID",
    "CHECKLIST ID",
    "SPECIES COMMENTS",
)
HEADER_LINE = ",".join(EXPORT_FIELDS)
FIELD_BY_COLUMN = {field.lower().replace(" ", "_"): field for field in EXPORT_FIELDS}
SIGHTING_FIELDS = tuple(FIELD_BY_COLUMN[column] for column in SIGHTING_COLUMNS)

# Corrupt record column: the CSV parser stores the raw line here if its field count is wrong.
MALFORMED_FIELD = "_misshapen"

_PARSERS = {"x": parse_number, "y": parse_number, "observation_date": parse_iso_day}


def _text_schema(fields: Sequence[str]) -> StructType:
    return StructType([StructField(field, StringType()) for field in fields])


def parse_sighting_columns(get_field: Callable[[str], Column]) -> list[Column]:
    """Return the eight typed sighting columns. ``get_field`` maps a header name to its raw text."""
    return [
        _PARSERS.get(column, lambda text: text)(
            get_field(FIELD_BY_COLUMN[column])
        ).alias(column)
        for column in SIGHTING_COLUMNS
    ]


def read_exports(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read CSV exports as typed records, with each record's file URI in ``source_file``.

    Fields are resolved by header name, so they may be reordered or include extras as long as all
    input files share the same header. Blank lines and repeated headers are skipped.
    """
    paths = [paths] if isinstance(paths, str) else paths
    header = _read_header(spark, paths)
    if missing := [
        field
        for field in SIGHTING_FIELDS
        if field.lower() not in map(str.lower, header)
    ]:
        raise ArgumentError(f"the CSV header lacks {', '.join(missing)}")
    raw_df = spark.read.schema(_text_schema(header)).csv(
        paths, header=True, enforceSchema=False, recursiveFileLookup=True
    )
    is_header_row = reduce(
        and_, (F.col(field).eqNullSafe(field) for field in SIGHTING_FIELDS)
    )
    return raw_df.where(~is_header_row).select(
        *parse_sighting_columns(F.col),
        F.col("_metadata.file_path").alias("source_file"),
    )


def _read_header(spark: SparkSession, paths: list[str]) -> Sequence[str]:
    """Read the header from a single file to avoid listing all input files twice."""
    files = filter(None, (HadoopPath(spark, path).first_data_file() for path in paths))
    if (first_file := next(files, None)) is None:
        return EXPORT_FIELDS
    return spark.read.csv(escape_glob(first_file), header=True).columns or EXPORT_FIELDS


def is_record() -> Column:
    """Return a predicate that excludes headers and blank lines from ``export_lines``."""
    line = F.col("line_text")
    return (F.col("line_no") > 1) & (line != HEADER_LINE) & ~is_blank(line)


def split_fields(line: Column) -> Column:
    """Parse a CSV line into a struct of strings named by the header, plus ``MALFORMED_FIELD``."""
    schema = _text_schema([*EXPORT_FIELDS, MALFORMED_FIELD]).toDDL()
    return F.from_csv(line, schema, {"columnNameOfCorruptRecord": MALFORMED_FIELD})
