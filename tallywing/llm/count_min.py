"""A count-min sketch that is sharded so that its width can scale with the corpus.

Each item maps to one shard and to one cell in each row of that shard. A block of documents touches
few cells, so its sketch is sent as delta-encoded cell indices. Counts saturate at two, which is
enough to detect duplicates.
"""

import numpy as np
import pyarrow as pa

from tallywing.functions.arrow import expand_ranges, find_run_starts
from tallywing.llm.corpus import lengths_to_offsets
from tallywing.llm.words import from_byte_buffer, to_byte_buffer, mix_hashes

# With eight cells per item in each of two rows, about one unique item in seventy is overestimated.
ITEMS_PER_SHARD = 2**20
_SKETCH_DEPTH = 2
_COLUMN_BITS = 23
_SHARD_CELLS = _SKETCH_DEPTH << _COLUMN_BITS

# A delta takes one 16-bit unit. If it exceeds 15 bits, a unit with the top bit set precedes it.
_UNIT_BITS = 15
_CONTINUATION_BIT = 1 << _UNIT_BITS


class BlockSketch:
    """A count-min sketch of one block's items, independent of their order."""

    def __init__(self, hashes: np.ndarray, shard_count: int):
        shard = (mix_hashes(hashes) % np.uint64(shard_count)).astype(np.int64)
        row = np.arange(_SKETCH_DEPTH)[:, None]
        column = (hashes.view(np.int64) >> (row * _COLUMN_BITS)) & (
            (1 << _COLUMN_BITS) - 1
        )
        self._cells_of_items = shard * _SHARD_CELLS + (row << _COLUMN_BITS) + column

    def parts(self) -> tuple[np.ndarray, pa.Array]:
        """Return the block's shard ids in ascending order and its encoded counts for each."""
        cells, counts = np.unique(self._cells_of_items, return_counts=True)
        shard, cell = np.divmod(cells, _SHARD_CELLS)
        shard_starts = find_run_starts(shard)
        return shard[shard_starts], _delta_encode(2 * cell + (counts > 1), shard_starts)

    def estimated_repeated(self, bitmaps: pa.ChunkedArray) -> np.ndarray:
        """Flag items whose cells all count two or more, given the result bitmaps for ``parts``."""
        cells, cell_indices = np.unique(self._cells_of_items, return_inverse=True)
        lengths = np.diff(find_run_starts(cells // _SHARD_CELLS), append=len(cells))
        is_repeated = np.unpackbits(to_byte_buffer(bitmaps)[0])[
            _compute_bit_positions(lengths)[0]
        ]
        return is_repeated[cell_indices].reshape(_SKETCH_DEPTH, -1).all(axis=0)


def merge_and_query(partial_sketches: pa.ChunkedArray) -> pa.Array:
    """Merge a shard's partial sketches; return a bitmap for each of its cells that reach two."""
    entries, lengths = _delta_decode(partial_sketches)
    cells, counts = entries >> 1, (entries & 1) + 1
    merged = np.zeros(_SHARD_CELLS, np.uint32)
    np.add.at(merged, cells, counts.astype(np.uint32))
    bit_positions, offsets = _compute_bit_positions(lengths)
    bits = np.zeros(8 * offsets[-1], bool)
    bits[bit_positions] = merged[cells] > 1
    return from_byte_buffer(np.packbits(bits), offsets)


def _compute_bit_positions(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bit positions and byte offsets of byte-aligned rows with the given bit lengths."""
    offsets = lengths_to_offsets((lengths + 7) // 8)
    return expand_ranges(8 * offsets[:-1], 8 * offsets[:-1] + lengths)[1], offsets


def _delta_encode(values: np.ndarray, row_starts: np.ndarray) -> pa.Array:
    deltas = np.diff(values, prepend=0)
    deltas[row_starts] = values[row_starts]
    is_wide = deltas >= _CONTINUATION_BIT
    offsets = lengths_to_offsets(1 + is_wide)
    units = np.empty(offsets[-1], "<u2")
    units[offsets[1:] - 1] = deltas & (_CONTINUATION_BIT - 1)
    units[offsets[:-1][is_wide]] = deltas[is_wide] >> _UNIT_BITS | _CONTINUATION_BIT
    return from_byte_buffer(units, 2 * offsets[np.append(row_starts, len(values))])


def _delta_decode(encoded: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = to_byte_buffer(encoded)
    units = data.view("<u2").astype(np.int32)
    offsets = offsets // 2
    is_last = units < _CONTINUATION_BIT
    prefix_sums = lengths_to_offsets(
        np.where(is_last, units, (units - _CONTINUATION_BIT) << _UNIT_BITS)
    )
    lengths = np.diff(lengths_to_offsets(is_last)[offsets])
    return (
        prefix_sums[1:][is_last] - np.repeat(prefix_sums[offsets[:-1]], lengths),
        lengths,
    )
