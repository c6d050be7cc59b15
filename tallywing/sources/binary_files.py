"""Sink for binary formats that Spark cannot write natively. Each task writes its own files."""

import posixpath
import uuid
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tallywing.sources.folders import HadoopPath


class BinaryFile(NamedTuple):
    """An output file: its relative path, content chunks and contribution to the record count."""

    name: str
    chunks: Iterable[bytes]
    records: int = 1


PartitionEncoder = Callable[[Iterator[pa.RecordBatch]], Iterator[BinaryFile]]


def write_binary_files(df: DataFrame, encoder: PartitionEncoder, folder: str) -> int:
    """Write the files that ``encoder`` yields for each partition and return the record count.

    The files are created during a regular Spark write in overwrite mode, which outputs a JSON
    manifest of them. As with any other sink, existing output is replaced and ``_SUCCESS`` marks
    completion. Each file is written to a temporary path and then renamed, so task retries are safe.
    """
    uri = HadoopPath(df.sparkSession, folder).uri().replace("s3a://", "s3://", 1)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(uri)
        for name, chunks, records in encoder(batches):
            target_path = f"{root}/{name}"
            parent_dir = posixpath.dirname(target_path)
            temp_path = f"{parent_dir}/.{uuid.uuid4().hex}"
            file_system.create_dir(parent_dir)
            with file_system.open_output_stream(temp_path) as stream:
                byte_count = sum(map(stream.write, chunks))
            file_system.move(temp_path, target_path)
            yield pa.record_batch(
                {"file": [name], "bytes": [byte_count], "records": [records]}
            )

    manifest_df = df.mapInArrow(
        write_partition, "file string, bytes bigint, records bigint"
    )
    observation = Observation()
    manifest_df.observe(observation, F.sum("records").alias("records")).write.json(
        folder, "overwrite"
    )
    return observation.get["records"] or 0
