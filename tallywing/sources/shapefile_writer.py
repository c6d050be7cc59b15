"""Shapefile writer for polygon layers, following the published format specification.

The file headers contain totals, so these are aggregated in Spark first. Each task can then stream
its shapes to a file without buffering them in memory.
"""

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywing.functions.arrow import arrow_to_rings
from tallywing.functions.geometry import shape_bounds
from tallywing.parameters import ArgumentError
from tallywing.sources.binary_files import BinaryFile, write_binary_files
from tallywing.sources.shapefile import (
    HEADER_BYTES,
    NULL_SHAPE,
    POLYGON,
    RECORD_HEADER_BYTES,
)

_MOST_BYTES = 2**31 - 1
_WGS84 = (
    'GEOGCS["GCS_WGS_1984",DATUM["D_WGS_1984",SPHEROID["WGS_1984",6378137,298.257223563]],'
    'PRIMEM["Greenwich",0],UNIT["Degree",0.017453292519943295]]'
)
# Spark type -> (dBASE type, field width or None if derived from the data, decimal places).
_FIELD_TYPES = {
    "string": (b"C", None, 0),
    "bigint": (b"N", 20, 0),
    "double": (b"N", 24, 15),
}
_EXTENT = ("min_x", "min_y", "max_x", "max_y")


def write_shapefile(layer: DataFrame, folder: str, parts: int = 1) -> int:
    """Write ``rings`` as geometry and the other columns as attributes; return the record count.

    Writes ``parts`` shapefiles in parallel, overwriting existing output. Data that exceeds the
    format's limits is rejected before anything is overwritten.
    """
    attributes = {name: dtype for name, dtype in layer.dtypes if name != "rings"}
    if unsupported := [
        name
        for name, dtype in attributes.items()
        if len(name) > 10 or dtype not in _FIELD_TYPES
    ]:
        raise ValueError(f"a shapefile cannot hold the attributes {unsupported}")
    partition_expr = F.pmod(F.hash(*attributes), F.lit(parts))
    stats_rows = (
        layer.groupBy(partition_expr.alias("_part"))
        .agg(*_header_aggregates(attributes))
        .collect()
    )
    partition_stats = {row["_part"]: row.asDict() for row in stats_rows}
    if (
        largest_file_bytes := max((row["_bytes"] for row in stats_rows), default=0)
    ) > _MOST_BYTES:
        raise ArgumentError(
            f"a shapefile cannot hold {largest_file_bytes} bytes; ask for more parts"
        )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[BinaryFile]:
        partition_id = TaskContext.get().partitionId()
        return _encode_files(
            f"part-{partition_id:05d}",
            batches,
            attributes,
            partition_stats.get(partition_id, {}),
        )

    partitioned_df = layer.repartitionById(parts, partition_expr).sortWithinPartitions(
        *attributes
    )
    return write_binary_files(
        partitioned_df if stats_rows else layer.repartition(1), encode_partition, folder
    )


def _header_aggregates(attributes: dict[str, str]) -> list[Column]:
    content_size_sql = "if(array_size(rings) > 0, 44 + 4L * size(rings) + 16L * size(flatten(rings)), 4)"
    bounds = shape_bounds("rings")
    agg_funcs = (F.min, F.min, F.max, F.max)
    return [
        F.count("*").alias("_records"),
        F.expr(
            f"{HEADER_BYTES} + sum({RECORD_HEADER_BYTES} + {content_size_sql}) AS _bytes"
        ),
        *(
            agg_func(bounds[name]).alias(f"_{name}")
            for name, agg_func in zip(_EXTENT, agg_funcs)
        ),
        *(
            F.max(F.octet_length(F.col(name).cast("string"))).alias(name)
            for name in attributes
        ),
    ]


def _encode_files(
    stem: str,
    batches: Iterator[pa.RecordBatch],
    attributes: dict[str, str],
    stats: dict,
) -> Iterator[BinaryFile]:
    """Stream the .shp file first, buffering the small .shx and .dbf files to yield afterwards."""
    record_count = stats.get("_records", 0)
    extent = [stats.get(f"_{name}") or 0.0 for name in _EXTENT]
    fields = {name: _FIELD_TYPES[dtype] for name, dtype in attributes.items()}
    widths = {
        name: width or stats.get(name) or 1 for name, (_, width, _) in fields.items()
    }

    def encode_header(byte_count: int) -> bytes:
        prefix = struct.pack(">i20xi", 9994, byte_count // 2)
        return prefix + struct.pack("<ii4d32x", 1000, POLYGON, *extent)

    def encode_field(name: str, value: object) -> bytes:
        pad = bytes.ljust if attributes[name] == "string" else bytes.rjust
        return pad(b"" if value is None else str(value).encode(), widths[name])

    shx_chunks = [encode_header(HEADER_BYTES + RECORD_HEADER_BYTES * record_count)]
    dbf_sizes = record_count, 33 + 32 * len(fields), 1 + sum(widths.values())
    dbf_chunks = [struct.pack("<4BIHH20x", 3, 70, 1, 1, *dbf_sizes)]
    for name, (type_code, _, decimals) in fields.items():
        dbf_chunks.append(
            struct.pack(
                "<11sc4xBB14x", name.encode(), type_code, widths[name], decimals
            )
        )
    dbf_chunks.append(b"\r")

    def iter_shp_chunks() -> Iterator[bytes]:
        yield encode_header(stats.get("_bytes", HEADER_BYTES))
        offset = HEADER_BYTES
        for batch in batches:
            for rings, row in zip(
                batch["rings"], batch.select(list(attributes)).to_pylist()
            ):
                content = _encode_shape(arrow_to_rings(rings))
                yield struct.pack(">ii", len(shx_chunks), len(content) // 2) + content
                shx_chunks.append(struct.pack(">ii", offset // 2, len(content) // 2))
                dbf_chunks.append(
                    b" " + b"".join(encode_field(*item) for item in row.items())
                )
                offset += RECORD_HEADER_BYTES + len(content)

    yield BinaryFile(f"{stem}.shp", iter_shp_chunks(), record_count)
    sidecars = {
        "shx": shx_chunks,
        "dbf": [*dbf_chunks, b"\x1a"],
        "cpg": [b"UTF-8"],
        "prj": [_WGS84.encode()],
    }
    yield from (
        BinaryFile(f"{stem}.{extension}", chunks, 0)
        for extension, chunks in sidecars.items()
    )


def _encode_shape(rings: list[np.ndarray] | None) -> bytes:
    if not rings:
        return struct.pack("<i", NULL_SHAPE)
    vertices = np.concatenate(rings).astype("<f8")
    ring_offsets = np.cumsum([0, *map(len, rings[:-1])]).astype("<i4")
    extent = *vertices.min(axis=0), *vertices.max(axis=0)
    shape_header = struct.pack("<i4dii", POLYGON, *extent, len(rings), len(vertices))
    return shape_header + ring_offsets.tobytes() + vertices.tobytes()
