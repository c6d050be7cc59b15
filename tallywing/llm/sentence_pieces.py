"""SentencePiece encoding of documents using a relational lattice, and decoding back to text."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywing.functions.arrow import chunk_batches
from tallywing.llm.corpus import (
    ColumnBatch,
    join_lookup,
    is_broadcastable,
    keeps_other_columns,
    map_batches,
    map_partitions,
    deduplicate_by_id,
    working_steps,
)
from tallywing.llm.piece_lattice import segment_words
from tallywing.llm.piece_model import PieceCodec, PieceModel
from tallywing.plans.staging import stage

COMMON_WORDS_MAX_BYTES = 16 * 2**20
MAX_LATTICE_WORD_BYTES = 128
_WORDS_PER_TASK = 25_000
_ROW_OVERHEAD_BYTES = 8


@keeps_other_columns
def encode_pieces(
    docs: DataFrame, model_path: str, common_bytes: int = COMMON_WORDS_MAX_BYTES
) -> DataFrame:
    """Add an ``ids`` column with the token ids the SentencePiece library produces for each text.

    Texts are split into *words* at boundaries no piece can span, and ``piece_lattice`` segments
    each distinct word once. The most frequent words and their ids, up to ``common_bytes`` in total,
    are then broadcast. Only the remaining rare words are joined, so frequent words cannot become
    hot keys. The fold over a word is quadratic, so the occasional word longer than
    ``MAX_LATTICE_WORD_BYTES`` falls back to the library, which produces the same ids.

    Null text yields null ids, and empty text an empty array. Invalid UTF-8 is replaced with U+FFFD.
    Rows with a null ``doc_id`` are dropped, and duplicate ids keep the row with the greatest text.
    Other columns pass through unless they are named ``ids``.
    """

    def with_text(codec: PieceCodec, texts: pa.Array, ids: pa.ListArray) -> ColumnBatch:
        return {"text": texts}

    encoded = _encode_documents(
        docs, model_path, common_bytes, with_text, "text string"
    )
    return encoded.select(*docs.columns, "ids")


def encode_and_verify(
    docs: DataFrame, model_path: str, common_bytes: int = COMMON_WORDS_MAX_BYTES
) -> DataFrame:
    """Return ``doc_id, ids, round_trips``, checking that the ids decode to the original text.

    The task that assembles the ids also decodes them. This needs one Python worker per core, versus
    two when chaining ``encode_pieces`` and ``decode_pieces``, and avoids sending the texts back.

    Ids and edge cases match ``encode_pieces``. Null text counts as a successful round trip, and
    text with invalid UTF-8 is compared after replacement. Other columns are ignored.
    """

    def verify(codec: PieceCodec, texts: pa.Array, ids: pa.ListArray) -> ColumnBatch:
        decoded = codec.decode(ids)
        return {
            "round_trips": pc.equal(decoded, texts.cast(decoded.type)).fill_null(True)
        }

    texts = docs.select("doc_id", "text")
    return _encode_documents(
        texts, model_path, common_bytes, verify, "round_trips boolean"
    )


def decode_pieces(
    df: DataFrame, model_path: str, ids_col: str = "ids", output_col: str = "decoded"
) -> DataFrame:
    """Decode the token ids in ``ids_col`` into ``output_col``, replacing that column if it exists.

    A null array decodes to null. Control pieces are skipped, null or out-of-vocabulary ids decode
    to the unknown piece's symbol, and byte pieces that form invalid UTF-8 decode to U+FFFD. Does
    not shuffle.
    """
    codec = PieceCodec(PieceModel.load(model_path))
    aliased = df.toDF(*(f"column_{index}" for index in range(len(df.columns))))
    ids_alias = aliased.columns[df.columns.index(ids_col)]
    name_map = {
        new: old for new, old in zip(aliased.columns, df.columns) if old != output_col
    }
    decoded = map_batches(
        aliased,
        lambda batch: {"text": codec.decode(batch[ids_alias])},
        "text binary",
        list(name_map),
    )
    return decoded.select(
        *(F.col(new).alias(old) for new, old in name_map.items()),
        F.make_valid_utf8(F.col("text").cast("string")).alias(output_col),
    )


def _encode_documents(
    docs: DataFrame,
    model_path: str,
    common_bytes: int,
    compute_extra_columns: Callable[[PieceCodec, pa.Array, pa.ListArray], ColumnBatch],
    extra_schema: str,
) -> DataFrame:
    """Replace ``text`` with ``ids`` and the columns returned by ``compute_extra_columns``."""
    spark = docs.sparkSession
    model = PieceModel.load(model_path)
    codec = PieceCodec(model)
    docs = deduplicate_by_id(docs).withColumn("text", F.make_valid_utf8("text"))
    with working_steps(spark) as stage_result:
        segmented = stage(segment_words(_count_words(docs, codec), model)).frame
        is_common = F.col("uses") >= _find_frequency_cutoff(segmented, common_bytes)
        common = spark.sparkContext.broadcast(
            segmented.where(is_common).drop("uses").toArrow()
        )
        rare = stage_result(
            _collect_rare_words_by_document(
                docs, codec, common, segmented.where(~is_common)
            )
        )

    passthrough_cols = [name for name in docs.columns if name != "text"]
    needs_shuffle = not is_broadcastable(rare)
    if needs_shuffle:
        # Compress before the shuffle: Spark's own codec would leave the texts 50% larger.
        docs = map_batches(docs, _compress, "text binary", passthrough_cols)

    def encode_batch(batch: pa.RecordBatch) -> ColumnBatch:
        texts = _decompress(batch["text"]) if needs_shuffle else batch["text"]
        ids = _assemble_token_ids(codec, texts, common.value, batch["rare"].flatten())
        return {"ids": ids} | compute_extra_columns(codec, texts, ids)

    schema = f"ids array<int>, {extra_schema}"
    return map_batches(
        join_lookup(docs, rare, "left"), encode_batch, schema, passthrough_cols
    )


def _count_words(docs: DataFrame, codec: PieceCodec) -> DataFrame:
    """Return word counts as ``word, uses``, partitioned so each task's lattices fit in memory."""

    def count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = codec.words(batch["text"])
        batch_counts = pa.record_batch(
            {"word": words.distinct, "uses": np.bincount(words.codes)}
        )
        return batch_counts.filter(_fits_lattice(words.distinct))

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for chunk in chunk_batches(map(count_batch, batches), 8):
            grouped = pa.Table.from_batches(chunk).group_by("word", use_threads=False)
            for sums in grouped.aggregate([("uses", "sum")]).to_batches():
                yield {"word": sums["word"], "uses": sums["uses_sum"]}

    partial_counts = map_partitions(
        docs.select("text"), count_partition, "word string, uses long"
    )
    word_counts = stage(partial_counts.groupBy("word").agg(F.sum("uses").alias("uses")))
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, word_counts.row_count // _WORDS_PER_TASK)
    # Grouping the lattice edges sorts them by word, which is fast on presorted input.
    return word_counts.frame.repartition(num_partitions, "word").sortWithinPartitions(
        "word"
    )


def _find_frequency_cutoff(segmented: DataFrame, max_bytes: int) -> float:
    """Return a frequency cutoff such that all words at or above it fit in ``max_bytes``."""
    row_bytes = F.octet_length("word") + 4 * F.size("ids") + _ROW_OVERHEAD_BYTES
    # Bucketing by half powers of two yields at most 128 buckets.
    histogram = segmented.groupBy(F.floor(2 * F.log2("uses"))).agg(
        F.min("uses"), F.sum(row_bytes)
    )
    cutoff, total_bytes = float("inf"), 0
    for _, min_frequency, bucket_bytes in sorted(histogram.collect(), reverse=True):
        total_bytes += bucket_bytes
        cutoff = min_frequency if total_bytes <= max_bytes else cutoff
    return cutoff


def _collect_rare_words_by_document(
    docs: DataFrame, codec: PieceCodec, common_words: Broadcast, rare_words: DataFrame
) -> DataFrame:
    def extract_rare_words(batch: pa.RecordBatch) -> ColumnBatch:
        words = codec.words(batch["text"])
        is_rare = _lookup_word_indices(words.distinct, common_words.value["word"]) < 0
        positions = np.flatnonzero(
            (is_rare & _fits_lattice(words.distinct))[words.codes]
        )
        text_idx = np.searchsorted(words.first_of_text, positions, "right") - 1
        text_idx, codes = np.divmod(
            np.unique(text_idx << 32 | words.codes[positions]), 2**32
        )
        return {
            "doc_id": batch["doc_id"].take(text_idx),
            "word": words.distinct.take(codes),
        }

    doc_words = map_batches(
        docs.select("doc_id", "text"), extract_rare_words, "doc_id long, word string"
    )
    with_ids = doc_words.join(rare_words, "word")
    return with_ids.groupBy("doc_id").agg(
        F.collect_list(F.struct("word", "ids")).alias("rare")
    )


def _compress(batch: pa.RecordBatch) -> ColumnBatch:
    compress = zstandard.ZstdCompressor(level=1).compress
    texts = batch["text"].cast(pa.binary()).to_pylist()
    return {"text": [text and compress(text) for text in texts]}


def _decompress(texts: pa.Array) -> pa.Array:
    decompress = zstandard.ZstdDecompressor().decompress
    return pa.array(
        [text and decompress(text) for text in texts.to_pylist()], pa.string()
    )


def _assemble_token_ids(
    codec: PieceCodec,
    texts: pa.Array,
    common_words: pa.Table,
    rare_words: pa.StructArray,
) -> pa.ListArray:
    """Build each text's token ids from those of the common words and the batch's rare words."""
    words = codec.words(texts)
    oversized = words.distinct.filter(~_fits_lattice(words.distinct))
    sources = [
        common_words.columns,
        rare_words.flatten(),
        [oversized, codec.segment_long(oversized.to_pylist())],
    ]
    schema = pa.schema({"word": pa.large_binary(), "ids": pa.list_(pa.int32())})
    lookup = pa.concat_tables(
        pa.table(columns, schema.names).cast(schema) for columns in sources
    )
    ids_per_word = (
        lookup["ids"]
        .combine_chunks()
        .take(_lookup_word_indices(words.distinct, lookup["word"]))
    )
    ids = codec.merge_unknown(words.spelled(ids_per_word))
    return pa.ListArray.from_arrays(ids.offsets, ids.values, mask=texts.is_null())


def _fits_lattice(words: pa.Array) -> np.ndarray:
    return pc.binary_length(words).to_numpy() <= MAX_LATTICE_WORD_BYTES


def _lookup_word_indices(words: pa.Array, table: pa.ChunkedArray) -> np.ndarray:
    """Return each distinct word's index in ``table``, or -1. Hashes the smaller side, ``words``."""
    matches = (
        pc.index_in(table.cast(words.type), words).fill_null(len(words)).to_numpy()
    )
    indices = np.full(len(words) + 1, -1)
    indices[matches] = np.arange(len(matches))
    return indices[:-1]
