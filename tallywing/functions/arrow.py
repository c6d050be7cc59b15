"""Arrow/NumPy conversions and array utilities for use inside executor tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def chunk_batches(
    batches: Iterable[pa.RecordBatch], chunk_size: int = 25
) -> Iterator[list[pa.RecordBatch]]:
    """Yield batches in chunks, for reductions whose accumulator is larger than a single batch."""
    chunk = []
    for batch in batches:
        chunk.append(batch)
        if len(chunk) == chunk_size:
            yield chunk
            chunk = []
    if chunk:
        yield chunk


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the ranges ``[starts[i], stops[i])`` into parallel arrays of ``i`` and value."""
    lengths = stops - starts
    range_idx = np.repeat(np.arange(len(lengths)), lengths)
    return (
        range_idx,
        np.arange(len(range_idx)) + (stops - np.cumsum(lengths))[range_idx],
    )


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(is_start)


def arrow_to_path(vertices: pa.StructArray) -> np.ndarray:
    """Convert an array of ``(x, y)`` structs to a NumPy array of shape (vertices, 2)."""
    return np.column_stack([vertices.field(axis).to_numpy() for axis in "xy"])


def arrow_to_rings(shape: pa.ListScalar) -> list[np.ndarray] | None:
    """Return the rings of a shape as NumPy arrays, or None for a null shape."""
    return (
        [arrow_to_path(ring.values) for ring in shape.values]
        if shape.is_valid
        else None
    )


def arrow_to_edges(shapes: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start point and end point of every edge in a ``rings`` column."""
    rings = shapes.flatten()
    points = arrow_to_path(rings.flatten())
    lengths = rings.value_lengths().to_numpy()
    ring_to_row = np.repeat(np.arange(len(shapes)), shapes.value_lengths().fill_null(0))
    ring_idx, vertex_idx = expand_ranges(np.zeros_like(lengths), lengths)
    next_idx = (
        np.arange(len(points)) - vertex_idx + (vertex_idx + 1) % lengths[ring_idx]
    )
    return ring_to_row[ring_idx], points, points[next_idx]


def paths_to_arrow(paths: list[np.ndarray]) -> pa.ListArray:
    """Convert paths to an Arrow column with one array of ``(x, y)`` structs per path."""
    points = np.concatenate([np.empty((0, 2)), *paths])
    vertices = pa.StructArray.from_arrays([points[:, 0], points[:, 1]], ["x", "y"])
    return pa.ListArray.from_arrays(
        _lengths_to_offsets([len(path) for path in paths]), vertices
    )


def rings_to_arrow(shapes: list[list[np.ndarray] | None]) -> pa.ListArray:
    """Convert shapes to an Arrow ``rings`` column with one row per shape."""
    return pa.ListArray.from_arrays(
        _lengths_to_offsets([len(shape or ()) for shape in shapes]),
        paths_to_arrow([ring for shape in shapes for ring in shape or ()]),
        mask=pa.array([shape is None for shape in shapes], pa.bool_()),
    )


def _lengths_to_offsets(lengths: list[int]) -> pa.Array:
    return pa.array(np.cumsum([0, *lengths]), pa.int32())
