"""Selective joins of large rows, such as texts, with a table that matches only some of them."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywing.llm.corpus import join_lookup, is_broadcastable
from tallywing.plans.staging import StagedTable

# Maximum number of 64-bit words in the filter table: 16 MiB including their indexes.
_FILTER_WORDS = 2**20
_BITS_PER_KEY = 3
# Above this many keys, the false positive rate would exceed 50%.
_MAX_FILTER_KEYS = 32 * _FILTER_WORDS


def bloom_join(df: DataFrame, table: StagedTable, on: str = "doc_id") -> DataFrame:
    """Inner join on an integer key that must not be skewed. Null keys never match.

    If the table is too large to broadcast, a Bloom filter of its keys is broadcast instead, so few
    unmatched rows are shuffled. The join that follows is exact regardless of table size.
    """
    if not is_broadcastable(table) and table.row_count <= _MAX_FILTER_KEYS:
        df = apply_bloom_filter(df, table.frame, on)
    return join_lookup(df, table, on=on)


def apply_bloom_filter(
    df: DataFrame, keys: DataFrame, on: str, filter_words: int = _FILTER_WORDS
) -> DataFrame:
    """Keep the rows whose key is in ``keys``, plus some false positives, without shuffling ``df``.

    Uses a blocked Bloom filter: each key sets a few bits within a single word.
    """
    key_hash = F.xxhash64(F.col(on).cast("long"))
    word_idx = F.shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % filter_words
    shifts = (
        F.shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), shift) for shift in shifts
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom_filter = keys.groupBy(word_idx.alias("_place")).agg(
        F.bit_or(mask).alias("_word")
    )
    might_contain = (word_idx == F.col("_place")) & (
        F.col("_word").bitwiseAND(mask) == mask
    )
    return df.join(F.broadcast(bloom_filter), might_contain, "left_semi")
