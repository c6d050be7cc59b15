"""Word shingle sets for texts, and a global shingle ordering that puts rare shingles first."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywing.functions.arrow import expand_ranges, find_run_starts
from tallywing.llm.corpus import ColumnBatch, map_partitions, lengths_to_offsets
from tallywing.llm.words import WordBatch, window_hashes

# Token layout, high to low: 4 reserved bits, 6 bits of inverted shingle length, then the hash.
_HASH_BITS = 54
_LENGTH_BITS = 6
_FREQUENCY_LEVELS = 16
_NUM_BUCKETS = 2**21


def build_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted tokens, concatenated, and the set sizes.

    ASCII letters are lowercased. A text with fewer than ``shingle_size`` words yields one shingle,
    and a text with no words yields none.
    """
    words = WordBatch.of(pc.ascii_lower(texts))
    (hashes,) = words.hashes()
    first_word = words.first_of_text[:-1]
    word_counts = words.counts()
    shingle_counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    text_idx, start = expand_ranges(first_word, first_word + shingle_counts)
    span = np.minimum(word_counts, shingle_size)[text_idx]

    tokens = np.empty(len(start), np.uint64)
    tokens[span == shingle_size] = window_hashes(hashes, shingle_size)[
        start[span == shingle_size]
    ]
    for short_idx in np.flatnonzero(span < shingle_size):
        padded = np.pad(
            hashes[start[short_idx] :][: span[short_idx]],
            (0, shingle_size - span[short_idx]),
        )
        (tokens[short_idx],) = window_hashes(padded, shingle_size)

    byte_offsets = lengths_to_offsets(words.ends - words.starts)
    inverted_length = np.maximum(
        2**_LENGTH_BITS - 1 - (byte_offsets[start + span] - byte_offsets[start]), 0
    )
    tokens = tokens >> np.uint64(64 - _HASH_BITS) | (
        inverted_length << _HASH_BITS
    ).view(np.uint64)
    _sort_segments(tokens, shingle_counts)
    distinct_idx = find_run_starts(tokens, text_idx)
    return tokens[distinct_idx], np.bincount(
        text_idx[distinct_idx], minlength=len(word_counts)
    )


def build_frequency_table(texts: DataFrame, shingle_size: int) -> np.ndarray:
    """Build a fixed-size table of approximate shingle frequency levels, indexed by hash bucket.

    Each task counts all of its shingles and emits only the buckets well above the mean. The table
    only affects performance: any shingle ordering produces the same similar pairs.
    """

    def find_frequent_buckets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[ColumnBatch]:
        counts = np.zeros(_NUM_BUCKETS, np.int64)
        for batch in batches:
            np.add.at(
                counts,
                _bucket_index(build_shingle_sets(batch["text"], shingle_size)[0]),
                1,
            )
        buckets = np.flatnonzero(counts > 2 * counts.mean() + 8)
        yield {"cell": buckets, "uses": counts[buckets]}

    bucket_counts = map_partitions(
        texts.select("text"), find_frequent_buckets, "cell int, uses long"
    )
    level = F.least(F.log2(F.sum("uses")) / 2, F.lit(_FREQUENCY_LEVELS - 1)).cast(
        "byte"
    )
    levels = bucket_counts.groupBy("cell").agg(level.alias("level")).toArrow()
    table = np.zeros(_NUM_BUCKETS, np.uint8)
    table[levels["cell"].to_numpy()] = levels["level"].to_numpy()
    return table


def select_rarest_tokens(
    tokens: np.ndarray,
    sizes: np.ndarray,
    prefix_lengths: np.ndarray,
    frequency_table: np.ndarray,
) -> np.ndarray:
    """Return the ``prefix_lengths`` rarest tokens of each set, preferring longer ones on ties."""
    level = frequency_table[_bucket_index(tokens)].astype(np.uint64)
    ranked = tokens | level << np.uint64(_HASH_BITS + _LENGTH_BITS)
    _sort_segments(ranked, sizes)
    set_starts = lengths_to_offsets(sizes)[:-1]
    return ranked[expand_ranges(set_starts, set_starts + prefix_lengths)[1]].view(
        np.int64
    )


def _bucket_index(tokens: np.ndarray) -> np.ndarray:
    return tokens.view(np.int64) & (_NUM_BUCKETS - 1)


def _sort_segments(values: np.ndarray, lengths: np.ndarray) -> None:
    offsets = lengths_to_offsets(lengths).tolist()
    for start, end in zip(offsets, offsets[1:]):
        values[start:end].sort()
