"""CSV writers that include a header and overwrite existing output."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tallywing.sources.folders import OwnedFolder, HadoopPath

_SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def write_csv(df: DataFrame, folder: str, header: bool = True) -> int:
    """Write one file per partition and return the row count."""
    observation = Observation()
    # Disable trimming: names that differ only in leading or trailing whitespace are distinct.
    df.observe(observation, F.count("*").alias("rows")).write.csv(
        folder,
        mode="overwrite",
        header=header,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    return observation.get["rows"]


def write_csv_report(
    report_df: DataFrame, folder: str, order_by: tuple[Column, ...] = (), parts: int = 1
) -> None:
    """Write a report of any size as one file or ``parts`` files, globally sorted by ``order_by``.

    Even for a single file, rows are computed, sorted and formatted in parallel. Only the final
    concatenation of the part files is sequential.
    """
    if parts > 1:
        partitioned_df = (
            report_df.repartitionByRange(parts, *order_by)
            if order_by
            else report_df.repartition(parts)
        )
        write_csv(
            (
                partitioned_df.sortWithinPartitions(*order_by)
                if order_by
                else partitioned_df
            ),
            folder,
        )
        return
    spark = report_df.sparkSession
    scratch_folder = OwnedFolder.scratch(spark)
    try:
        write_csv(
            report_df.orderBy(*order_by) if order_by else report_df,
            str(scratch_folder),
            header=False,
        )
        # Use a regular Spark write to overwrite existing output with a header-only file.
        report_df.limit(0).write.option(_SUCCESS_MARKER_SETTING, False).csv(
            folder, "overwrite", header=True
        )
        (output_file,) = _list_part_files(HadoopPath(spark, folder))
        output_file.write_joined(
            output_file.read_text(), _list_part_files(scratch_folder)
        )
        HadoopPath(spark, f"{folder}/_SUCCESS").write_text("")
    finally:
        scratch_folder.discard()


def _list_part_files(folder: HadoopPath) -> list[HadoopPath]:
    """List Spark's part files, sorted by part number."""
    return [
        folder / name
        for name in sorted(folder.names(), key=lambda name: (len(name), name))
    ]
