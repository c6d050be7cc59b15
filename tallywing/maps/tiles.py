"""Render a species share choropleth as a pyramid of PNG tiles in the ``zoom/x/y`` scheme.

Spark runs the scan conversion for all zoom levels at once: edges are intersected with scanlines,
and the crossings are paired into spans. Each tile is then rendered from its own spans only. Areas
do not overlap, so a tile has no more spans than pixels, even when it covers the whole layer.
"""

import json
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywing.functions.arrow import expand_ranges
from tallywing.functions.geometry import clamp, mercator_x, mercator_y
from tallywing.maps.choropleth import CLASS_COUNT
from tallywing.operators.topology import explode_edges
from tallywing.parameters import DEFAULT_SPECIES
from tallywing.plans.concurrency import repartition_areas
from tallywing.plans.joins import lookup_join
from tallywing.plans.staging import stage
from tallywing.reports.shares import compute_zip_ratios
from tallywing.sources.binary_files import BinaryFile, write_binary_files
from tallywing.sources.folders import HadoopPath, resolve_output_folder
from tallywing.sources.layers import read_current_layer
from tallywing.sources.tables import read_observations

TILE_PIXELS = 256
# Colours by palette index. The classes are ColorBrewer blues from light to dark.
PALETTE = (
    "#000000",  # outside all areas; transparent
    "#ffffff",  # outline
    "#d0d0d0",  # area without observations
    "#eff3ff",  # share of zero
    "#c6dbef",
    "#9ecae1",
    "#6baed6",
    "#3182bd",
    "#08519c",
)
_OUTLINE = 1
_UNVISITED = 2
_ABSENT = 3
_FIRST_CLASS = 4


def render_share_map(
    observations: DataFrame,
    areas: DataFrame,
    species: str,
    max_zoom: int,
    outlines_from: int,
) -> tuple[DataFrame, list[dict]]:
    """Return the tiles that overlap an area, each with its ``png``, and the colour legend."""
    quantiles = [step / CLASS_COUNT for step in range(1, CLASS_COUNT + 1)]
    ratio = F.col("ratio")
    area_ratios = stage(
        areas.join(compute_zip_ratios(observations, species), "zipcode", "left").select(
            "area_id", "ratio"
        ),
        limits=F.percentile_approx(F.when(ratio > 0, ratio), quantiles),
    )
    class_breaks = area_ratios.figures["limits"] or []
    colour = (
        F.when(ratio.isNull(), _UNVISITED)
        .when(ratio <= 0, _ABSENT)
        .otherwise(
            sum(
                ((ratio > limit).cast("int") for limit in class_breaks[:-1]),
                _FIRST_CLASS,
            )
        )
    )
    spans = lookup_join(
        _compute_scanline_spans(areas, max_zoom), area_ratios, ["area_id"]
    )
    tiles = (
        spans.withColumn("colour", colour)
        .withColumn("tile_x", _explode_tile_range(F.col("first"), F.col("beyond") - 1))
        .withColumn("tile_y", _explode_tile_range(F.col("row"), F.col("row")))
        .drop("ratio")
        .groupBy("zoom", "tile_x", "tile_y")
        .applyInArrow(
            lambda key, tile_spans: _render_tile(key, tile_spans, outlines_from),
            "zoom int, tile_x int, tile_y int, area_count int, area_pixels int, png binary",
        )
    )
    legend = [
        {"colour": PALETTE[_UNVISITED], "meaning": "no sightings"},
        {"colour": PALETTE[_ABSENT], "meaning": f"no {species}"},
    ] + [
        {
            "colour": shade,
            "meaning": f"{species} up to {limit:.1%} of birds",
            "up_to": limit,
        }
        for shade, limit in zip(PALETTE[_FIRST_CLASS:], class_breaks)
    ]
    return tiles, legend


def _compute_scanline_spans(areas: DataFrame, max_zoom: int) -> DataFrame:
    """Return the spans ``[first, beyond)`` of pixels centred inside an area, per zoom and row."""
    projected = explode_edges(repartition_areas(areas), "area_id").withColumns(
        {name: mercator_x(clamp(F.col(name), -180.0, 180.0)) for name in ("x1", "x2")}
        | {name: mercator_y(clamp(F.col(name), -85.0, 85.0)) for name in ("y1", "y2")}
    )
    x1, y1, x2, y2 = map(F.col, ("x1", "y1", "x2", "y2"))
    map_pixels = F.col("map_pixels")

    def ceil_to_pixel(position: Column) -> Column:
        return F.ceil(position * map_pixels - 0.5).cast("int")

    top = ceil_to_pixel(F.least(y1, y2))
    bottom = ceil_to_pixel(F.greatest(y1, y2))
    crossing = x1 + (x2 - x1) * F.try_divide(
        (F.col("row") + 0.5) / map_pixels - y1, y2 - y1
    )
    return (
        projected.withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(max_zoom))))
        .withColumn("map_pixels", TILE_PIXELS * F.pow(2, "zoom"))
        .withColumn("row", F.explode(F.when(top < bottom, F.sequence(top, bottom - 1))))
        .groupBy("zoom", "area_id", "row")
        .agg(F.sort_array(F.collect_list(ceil_to_pixel(crossing))).alias("crossings"))
        .withColumn(
            "entry", F.explode(F.sequence(F.lit(0), F.size("crossings") - 2, F.lit(2)))
        )
        .withColumn("first", F.get("crossings", "entry"))
        .withColumn("beyond", F.get("crossings", F.col("entry") + 1))
        .where(F.col("first") < F.col("beyond"))
        .drop("crossings", "entry")
    )


def _explode_tile_range(first_pixel: Column, last_pixel: Column) -> Column:
    """Explode a pixel range into tile indices; tiles have a trailing 1 px buffer for outlines."""
    tiles = (
        F.floor(pixel / TILE_PIXELS).cast("int")
        for pixel in (first_pixel - 1, last_pixel)
    )
    return F.explode(F.sequence(*(F.greatest(tile, F.lit(0)) for tile in tiles)))


def _render_tile(
    key: tuple[pa.Scalar, ...], spans: pa.Table, outlines_from: int
) -> pa.Table:
    zoom, tile_x, tile_y = (part.as_py() for part in key)
    padded_size = TILE_PIXELS + 1
    starts, stops = (
        (spans[name].to_numpy() - tile_x * TILE_PIXELS).clip(0, padded_size)
        for name in ("first", "beyond")
    )
    row_start = (spans["row"].to_numpy() - tile_y * TILE_PIXELS) * padded_size
    span_indices, pixel_indices = expand_ranges(row_start + starts, row_start + stops)

    def rasterise(values: np.ndarray) -> np.ndarray:
        pixels = np.zeros(padded_size * padded_size, np.int32)
        pixels[pixel_indices] = values[span_indices]
        return pixels.reshape(padded_size, padded_size)

    padded_ids = rasterise(
        spans["area_id"].combine_chunks().dictionary_encode().indices.to_numpy() + 1
    )
    area_ids = padded_ids[:-1, :-1]
    image = rasterise(spans["colour"].to_numpy())[:-1, :-1]
    if zoom >= outlines_from:
        image[(area_ids != padded_ids[1:, :-1]) | (area_ids != padded_ids[:-1, 1:])] = (
            _OUTLINE
        )
    metadata = {
        "zoom": zoom,
        "tile_x": tile_x,
        "tile_y": tile_y,
        "area_count": np.count_nonzero(np.bincount(area_ids.ravel())[1:]),
        "area_pixels": np.count_nonzero(area_ids),
    }
    columns = {name: pa.array([value], pa.int32()) for name, value in metadata.items()}
    return pa.table(columns | {"png": [_encode_png(image)]})


def _encode_png(image: np.ndarray) -> bytes:
    """Encode an image as a palette PNG in which index 0 is transparent."""

    def encode_chunk(chunk_type: bytes, data: bytes) -> bytes:
        body = chunk_type + data
        return struct.pack(">I", len(data)) + body + struct.pack(">I", zlib.crc32(body))

    unfiltered_rows = np.pad(image.astype(np.uint8), ((0, 0), (1, 0)))
    chunks = {
        b"IHDR": struct.pack(">IIBBBBB", TILE_PIXELS, TILE_PIXELS, 8, 3, 0, 0, 0),
        b"PLTE": bytes.fromhex("".join(colour[1:] for colour in PALETTE)),
        b"tRNS": b"\0",
        b"IDAT": zlib.compress(unfiltered_rows.tobytes()),
        b"IEND": b"",
    }
    return b"\x89PNG\r\n\x1a\n" + b"".join(
        encode_chunk(*entry) for entry in chunks.items()
    )


def write_tiles(tiles: DataFrame, legend: list[dict], folder: str) -> None:
    """Write ``zoom/x/y.png`` and ``legend.json`` for a web map, overwriting existing output."""

    def iter_tile_files(batches: Iterator[pa.RecordBatch]) -> Iterator[BinaryFile]:
        for batch in batches:
            for tile in batch.to_pylist():
                yield BinaryFile(
                    "{zoom}/{tile_x}/{tile_y}.png".format(**tile), [tile["png"]]
                )

    write_binary_files(tiles, iter_tile_files, folder)
    HadoopPath(tiles.sparkSession, f"{folder}/legend.json").write_text(
        json.dumps(legend, indent=2)
    )


def choropleth_image_tiles(
    spark: SparkSession,
    data_dir: str,
    species: str = DEFAULT_SPECIES,
    max_zoom: int = 9,
    outlines_from: int = 6,
    output: str | None = None,
) -> DataFrame:
    """Render one species' share map as zoomable image tiles with area outlines and a legend.

    Outlines are omitted below zoom ``outlines_from``, where they would hide small areas' colours.
    """
    observations = read_observations(spark, data_dir)
    areas = read_current_layer(spark, data_dir)
    tiles, legend = render_share_map(
        observations, areas, species, max_zoom, outlines_from
    )
    tiles = stage(tiles).frame
    write_tiles(tiles, legend, resolve_output_folder(spark, output, "share-tiles"))
    return tiles
