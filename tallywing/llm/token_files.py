"""Parquet storage for a tokenized corpus, laid out for column pruning and predicate pushdown.

``tokens/`` has one row per document, sorted by ``doc_id`` within and across files. Token ids are
stored in a list column next to narrow metadata columns, which can be read without scanning it. Row
groups and pages are small, and Parquet page indexes store each page's ``doc_id`` range, so a filter
on ``doc_id`` decodes only the matching pages. ``shards/`` has one row per file, giving its offset
range in the global token stream.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallywing.llm.corpus import (
    ColumnBatch,
    join_lookup,
    list_lengths,
    map_partitions,
    lengths_to_offsets,
    deduplicate_by_id,
)
from tallywing.llm.tokenizing import broadcast_encoder
from tallywing.plans.staging import stage

_TOKENS_SCHEMA = "doc_id long, shard long, offset long, n_tokens long, ids array<int>"
_SHARDS_SCHEMA = "shard long, shard_start long, shard_end long"


@dataclass(frozen=True)
class TokenLayout:
    """Parquet storage settings for token ids, using ``dictionary`` or ``delta`` encoding."""

    encoding: str = "dictionary"
    row_group_bytes: int = 16 * 2**20
    page_bytes: int = 512 * 2**10
    documents_per_page: int = 128
    compression: str = "zstd"

    def writer_options(self) -> dict[str, str | int | bool]:
        """Return the Spark Parquet writer options for this layout."""
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(
                f"the encoding must be dictionary or delta, not {self.encoding!r}"
            )
        return {
            "compression": self.compression,
            # Parquet v2 delta-encodes every integer column that is not dictionary-encoded.
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": self.encoding == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.documents_per_page,
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": self.documents_per_page,
        }


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    layout: TokenLayout = TokenLayout(),
) -> None:
    """Tokenize each document, append ``end_id``, and write the result under ``path``.

    ``path`` must not already contain token files. The texts are shuffled once, to range-partition
    them by ``doc_id``; token ids are never shuffled. Each task computes offsets within its own
    shard, so the global running sum only needs one total per shard.

    Null or empty text yields only the end id, and empty input produces files with no rows. Rows
    with a null ``doc_id`` are dropped, and duplicate ids keep the row with the greatest text.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    encode = broadcast_encoder(spark, tokenizer_path, end_id)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        shard, next_offset = None, 0
        for batch in batches:
            shard = batch["doc_id"][0] if shard is None else shard
            ids = encode(batch["text"])
            offsets = next_offset + lengths_to_offsets(list_lengths(ids))
            next_offset = offsets[-1]
            yield {
                "doc_id": batch["doc_id"],
                "shard": pa.repeat(shard, batch.num_rows),
                "offset": offsets[:-1],
                "n_tokens": list_lengths(ids),
                "ids": ids,
            }

    texts = deduplicate_by_id(docs.select("doc_id", "text"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    writer = map_partitions(ordered, tokenize, _TOKENS_SCHEMA).write.options(
        **layout.writer_options()
    )
    writer.parquet(f"{path}/tokens")

    totals = (
        _read_tokens(spark, path).groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    )
    running_totals = totals.withColumn(
        "shard_end", F.sum("total").over(Window.orderBy("shard"))
    )
    shards = running_totals.selectExpr(
        "shard", "shard_end - total AS shard_start", "shard_end"
    )
    shards.write.parquet(f"{path}/shards")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``doc_id, start, n_tokens, ids``, where ``start`` is the global token offset."""
    return _add_global_offsets(_read_tokens(spark, path), _read_shards(spark, path))


def read_token_range(
    spark: SparkSession, path: str, range_start: int, range_end: int
) -> DataFrame:
    """Like ``read_token_files``, but sliced to the token offsets ``[range_start, range_end)``.

    The required shards and documents are found from the metadata, then applied as filters that are
    pushed down to the Parquet indexes.
    """

    def build_min_max_filter(df: DataFrame, column: str) -> Column:
        return F.col(column).between(*df.select(F.min(column), F.max(column)).first())

    overlaps = (F.col("shard_end") > range_start) & (F.col("shard_start") < range_end)
    shards = _read_shards(spark, path).where(overlaps)
    candidates = _add_global_offsets(
        _read_tokens(spark, path).where(build_min_max_filter(shards, "shard")), shards
    )
    doc_start = F.col("start")
    slice_start = F.greatest(doc_start, F.lit(range_start))
    length = F.least(doc_start + F.col("n_tokens"), F.lit(range_end)) - slice_start
    return candidates.where(
        build_min_max_filter(candidates.where(length > 0), "doc_id")
    ).select(
        "doc_id",
        slice_start.alias("start"),
        length.alias("n_tokens"),
        F.slice(
            "ids", (slice_start - doc_start + 1).cast("int"), length.cast("int")
        ).alias("ids"),
    )


def _read_tokens(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_TOKENS_SCHEMA).parquet(f"{path}/tokens")


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SHARDS_SCHEMA).parquet(f"{path}/shards")


def _add_global_offsets(tokens: DataFrame, shards: DataFrame) -> DataFrame:
    joined = join_lookup(tokens, stage(shards), on="shard")
    return joined.selectExpr(
        "doc_id", "shard_start + offset AS start", "n_tokens", "ids"
    )
