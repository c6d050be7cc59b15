"""Vectorized splitting and hashing of text batches, for use on executors."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from tallywing.functions.arrow import expand_ranges
from tallywing.llm.corpus import list_lengths, lengths_to_offsets

# Odd multipliers for mixing the bits of a hash, as in SplitMix64.
_HASH_MULTIPLIERS = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


class WordBatch(NamedTuple):
    """The words in a batch of texts, indexed consecutively across the whole batch."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first_of_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> WordBatch:
        """Find the start and end byte offsets of each word. Null texts have no words."""
        data, offsets = to_byte_buffer(texts)
        in_word = _is_word_byte(data)
        is_continuation = np.zeros(len(data) + 1, bool)
        is_continuation[1:-1] = in_word[1:] & in_word[:-1]
        is_continuation[offsets] = False
        starts = np.flatnonzero(in_word & ~is_continuation[:-1])
        ends = np.flatnonzero(in_word & ~is_continuation[1:]) + 1
        return cls(data, offsets, starts, ends, np.searchsorted(starts, offsets))

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.first_of_text)

    def encoded(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct words and each word's code."""
        return _dictionary_encode(
            self.data[_is_word_byte(self.data)],
            lengths_to_offsets(self.ends - self.starts),
        )

    def hashes(self, num_hashes: int = 1) -> list[np.ndarray]:
        """Return one or two independent 64-bit hashes of each word."""
        distinct, codes = self.encoded()
        digests = b"".join(
            map(xxhash.xxh3_128_digest, distinct.to_numpy(zero_copy_only=False))
        )
        return [
            np.frombuffer(digests, "<u8")[half::2][codes] for half in range(num_hashes)
        ]

    def windows(self, window_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each sliding window within a text."""
        first_words = self.first_of_text[:-1]
        return expand_ranges(
            first_words, first_words + np.maximum(self.counts() - window_size + 1, 0)
        )


class FragmentBatch(NamedTuple):
    """A batch of texts split losslessly into fragments that can be tokenized independently."""

    distinct: pa.Array
    codes: np.ndarray
    first_of_text: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, find_splits: Callable[[np.ndarray], np.ndarray]
    ) -> FragmentBatch:
        """Split before each byte flagged by ``find_splits``, which may inspect adjacent bytes."""
        data, offsets = to_byte_buffer(texts)
        is_split = np.append(find_splits(data), True)
        # Clear the flag on each text's last byte, as it was computed from the next text's first byte.
        is_split[offsets - 1] = False
        is_split[offsets] = True
        split_points = np.flatnonzero(is_split)
        return cls(
            *_dictionary_encode(data, split_points),
            np.searchsorted(split_points, offsets),
        )

    def spelled(self, distinct_fragment_ids: pa.ListArray) -> pa.ListArray:
        """Assemble each text's token ids from the token ids of the distinct fragments."""
        fragment_ids = distinct_fragment_ids.take(self.codes)
        offsets = lengths_to_offsets(list_lengths(fragment_ids))[self.first_of_text]
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), fragment_ids.flatten()
        )


def to_byte_buffer(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return string or binary values as one byte buffer plus offsets, treating nulls as empty."""
    binary = values.cast(pa.large_binary()).fill_null(b"")
    if isinstance(binary, pa.ChunkedArray):
        binary = binary.combine_chunks()
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a byte buffer and offsets; the inverse of ``to_byte_buffer``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def rolling_reduce(
    values: np.ndarray,
    window_size: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window by repeatedly combining two smaller windows, which may overlap."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = combine(values[:-step], values[step:])
        current_size += step
    return values


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return a combined hash for each sliding window of ``window_size`` hashes."""
    return rolling_reduce(
        hashes,
        window_size,
        lambda left, right: mix_hashes(left * _HASH_MULTIPLIERS[0] + right),
    )


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Mix the bits of each hash so that every output bit depends on many input bits."""
    mixed = (hashes ^ (hashes >> np.uint64(32))) * _HASH_MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(29)
    return mixed


def find_consecutive_runs(
    group_ids: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive positions within a group."""
    is_run_start = np.ones(len(positions), bool)
    is_run_start[1:] = (np.diff(positions) != 1) | (np.diff(group_ids) != 0)
    run_starts = np.flatnonzero(is_run_start)
    return run_starts, np.diff(run_starts, append=len(positions))


def _is_word_byte(data: np.ndarray) -> np.ndarray:
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def _dictionary_encode(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    encoded = from_byte_buffer(data, offsets).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()
