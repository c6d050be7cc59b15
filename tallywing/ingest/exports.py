"""Line-level processing of CSV exports: record parsing and schema inference."""

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tallywing.functions.text import TIME_PATTERN, ISO_DATE_PATTERN, NUMBER_PATTERN
from tallywing.plans.joins import lookup_join
from tallywing.plans.staging import stage
from tallywing.results import JobResult, timed
from tallywing.sources.exports import (
    EXPORT_FIELDS,
    FIELD_BY_COLUMN,
    MALFORMED_FIELD,
    is_record,
    split_fields,
    parse_sighting_columns,
)
from tallywing.sources.folders import HadoopPath, resolve_output_folder
from tallywing.sources.tables import read_table, write_table

# Candidate column types, narrowest first. A set of types is encoded as a bitmask of these values.
_TYPE_BITS = {"int": 1, "bigint": 2, "double": 4, "date": 8, "timestamp": 16}


def read_numbered_lines(spark: SparkSession, exports: str) -> DataFrame:
    """Read CSV files into the line archive schema: ``file_name, line_no, line_text``.

    Each task numbers the lines of the file blocks it reads; only per-block counts are shuffled.
    """
    block_key = ["file_name", "file_block_start"]
    lines = stage(
        spark.read.text(exports, recursiveFileLookup=True).selectExpr(
            "_metadata.file_path AS file_name",
            "_metadata.file_block_start",
            "monotonically_increasing_id() AS serial",
            "value AS line_text",
        )
    ).frame
    block_stats = lines.groupBy(*block_key).agg(
        F.count("*").alias("length"), F.max("serial").alias("last")
    )
    running_total = F.sum("length").over(
        Window.partitionBy("file_name").orderBy("file_block_start")
    )
    offsets = stage(
        block_stats.select(*block_key, (running_total - F.col("last")).alias("shift"))
    )
    with_offsets = lookup_join(lines, offsets, block_key)
    return with_offsets.selectExpr(
        "file_name", "serial + shift AS line_no", "line_text"
    )


def parse_records(lines: DataFrame) -> DataFrame:
    """Parse lines into typed sighting columns, adding the error and raw line to bad records."""
    fields = F.col("fields")

    def failed_to_parse(column: str) -> Column:
        return fields[FIELD_BY_COLUMN[column]].isNotNull() & F.col(column).isNull()

    parse_error = (
        F.when(fields[MALFORMED_FIELD].isNotNull(), "field_count")
        .when(failed_to_parse("x") | failed_to_parse("y"), "coordinate")
        .when(failed_to_parse("observation_date"), "date")
    )
    return (
        lines.where(is_record())
        .withColumn("fields", split_fields(F.col("line_text")))
        .select("*", *parse_sighting_columns(fields.getField))
        .withColumn("problem", parse_error)
        .withColumn(
            "damaged_line", F.when(F.col("problem").isNotNull(), F.col("line_text"))
        )
        .drop("fields", "line_text")
    )


@timed
def ingest_lines(lines: DataFrame, folder: str) -> JobResult:
    """Parse lines once, write all rows to ``records`` and copy malformed ones to ``damaged``."""
    input_metrics = Observation()
    observed_df = lines.observe(
        input_metrics,
        F.count("*").alias("lines"),
        F.sum(F.octet_length("line_text") + 1).alias("bytes"),
    )
    records = write_table(parse_records(observed_df), f"{folder}/records")
    malformed = write_table(
        records.frame.where(F.col("problem").isNotNull()), f"{folder}/damaged"
    )
    details = {
        "damaged_records": malformed.row_count,
        "csv_bytes": input_metrics.get["bytes"] or 0,
        "parquet_bytes": HadoopPath(
            lines.sparkSession, f"{folder}/records"
        ).byte_count(),
    }
    result_df = records.frame.drop("damaged_line")
    return JobResult(result_df, input_metrics.get["lines"], records.row_count, details)


@timed
def ingest_exports(spark: SparkSession, exports: str, output: str) -> JobResult:
    """Convert CSV files to typed Parquet and save malformed lines separately for repair."""
    return ingest_lines(read_numbered_lines(spark, exports), output)


def _compatible_type_mask(column: str) -> Column:
    """Return the bitmask of types that a value is compatible with, or null for a null value.

    Most values are words or short integers, which take a fast path that skips the regexes.
    """

    def mask(*types: str) -> int:
        return sum(_TYPE_BITS[name] for name in types)

    as_integer = f"try_cast({column} AS DECIMAL(38, 0))"
    return F.expr(rf"""CASE
        WHEN {column} < '+' OR {column} >= ':' THEN {mask()}
        WHEN octet_length({column}) <= 9 AND trim(LEADING '0123456789' FROM {column}) = ''
            THEN {mask("int", "bigint", "double")}
        WHEN {column} RLIKE r'\A{ISO_DATE_PATTERN}(?: {TIME_PATTERN})?\z' THEN CASE
            WHEN try_cast({column} AS DATE) IS NULL THEN {mask()}
            WHEN octet_length({column}) = 10 THEN {mask("date", "timestamp")}
            ELSE {mask("timestamp")} END
        WHEN NOT {column} RLIKE r'\A{NUMBER_PATTERN}\z' THEN {mask()}
        WHEN contains({column}, '.') OR contains(lower({column}), 'e') THEN {mask("double")}
        WHEN {as_integer} BETWEEN {-(2**31)} AND {2**31 - 1} THEN {mask("int", "bigint", "double")}
        WHEN {as_integer} BETWEEN {-(2**63)} AND {2**63 - 1} THEN {mask("bigint", "double")}
        WHEN {column} IS NOT NULL THEN {mask("double")}
        END""")


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type compatible with all values of each column in each file.

    Masks are combined with a ``bit_and`` aggregate, so a file of any size is profiled in parallel.
    """
    values = F.array(*(F.col("fields")[field] for field in EXPORT_FIELDS))
    candidate_types = (
        F.when(F.col("fits").bitwiseAND(bit) > 0, name)
        for name, bit in _TYPE_BITS.items()
    )
    return (
        lines.withColumn(
            "fields", split_fields(F.when(is_record(), F.col("line_text")))
        )
        .select("file_name", F.posexplode(values).alias("place", "text"))
        .groupBy("file_name", "place", _compatible_type_mask("text").alias("fits"))
        .agg(F.count("text").alias("value_count"))
        .groupBy("file_name", "place")
        .agg(F.sum("value_count").alias("value_count"), F.bit_and("fits").alias("fits"))
        .select(
            "file_name",
            F.get(F.lit(list(EXPORT_FIELDS)), "place").alias("column_name"),
            "value_count",
            F.coalesce(*candidate_types, F.lit("string")).alias("inferred_type"),
        )
    )


def csv_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert the exports to typed Parquet, flagging malformed records instead of dropping them."""
    lines = read_table(spark, data_dir, "export_lines")
    return ingest_lines(lines, resolve_output_folder(spark, output, "ingest")).rows


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each export file to help detect schema drift."""
    return infer_column_types(read_table(spark, data_dir, "export_lines"))
