"""Queries that run the corpus operators with standard settings on the tables in a data directory.

The directory contains ``documents.parquet`` (``doc_id, text``), ``labels.parquet``
(``doc_id, toxic``) and ``embeddings.parquet`` (``vec_id, embedding``). Vocabulary files are loaded
from ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment variable.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywing.llm.corpus import map_batches
from tallywing.llm.expressions import split_words
from tallywing.llm.jaccard_join import near_duplicate_classes
from tallywing.llm.line_dedup import remove_repeated_chunks
from tallywing.llm.packing import pack_documents
from tallywing.llm.quality import apply_quality_rules
from tallywing.llm.sentence_pieces import encode_and_verify
from tallywing.llm.substring_dedup import remove_repeated_substrings
from tallywing.llm.suffix_dedup import remove_repeated_passages
from tallywing.llm.token_files import read_token_files, write_token_files
from tallywing.llm.tokenizing import pack_token_ids, get_vocabulary_path
from tallywing.llm.top_k import quantize, top_inner_products
from tallywing.llm.toxicity import fit_toxicity_model, score_toxicity
from tallywing.sources.folders import resolve_output_folder
from tallywing.sources.tables import table_path

BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
TOXICITY_THRESHOLD = 0.5
HOLDOUT_PREDICATE = "crc32(CAST(doc_id AS string)) % 5 = 0"


def read_corpus_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read all columns of a table in the data directory."""
    return spark.read.parquet(table_path(data_dir, table))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    return near_duplicate_classes(
        _read_texts(spark, data_dir), shingle_words=3, threshold=0.9
    )


def token_file_digests(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files and read back each one's location, length and checksum."""
    output_dir = resolve_output_folder(spark, output, "token-files")
    tokenizer_path = get_vocabulary_path(BYTE_BPE_FILE, tokenizer_dir)
    write_token_files(
        _read_texts(spark, data_dir), output_dir, tokenizer_path, end_id=2
    )
    stored = read_token_files(spark, output_dir)
    metadata_cols = stored.drop("ids").columns
    return _replace_ids_with_checksum(
        map_batches(
            stored,
            lambda batch: {"ids": pack_token_ids(batch["ids"])},
            "ids binary",
            metadata_cols,
        )
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five other vectors by integer inner product for every fiftieth vector id."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize(F.col("embedding")).alias("vector"))
    return top_inner_products(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with duplicate chunks of lines removed."""
    return remove_repeated_chunks(_read_texts(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, whether it is kept, and how much cleaning removes."""
    evaluated = apply_quality_rules(_read_texts(spark, data_dir))
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    n_removed_lines = F.size("removed_lines").cast("long").alias("n_removed_lines")
    return evaluated.select(
        "doc_id", *metric_cols, "base_failed", "kept", "lost_chars", n_removed_lines
    )


def documents_without_repeated_passages(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return each document with duplicate passages of 50 or more words removed."""
    deduplicated = remove_repeated_passages(_read_texts(spark, data_dir), min_words=50)
    n_removed_spans = F.size("removed_spans").cast("long").alias("n_removed_spans")
    return deduplicated.select(
        "doc_id", "text", "n_words", "n_removed", n_removed_spans
    )


def repeated_substring_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word windows; return each document's word counts and a digest of the rest."""
    deduplicated = remove_repeated_substrings(_read_texts(spark, data_dir), window=35)
    digest = F.sha2(F.array_join(split_words(F.col("text")), " "), 256).alias(
        "kept_sha256"
    )
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def sentence_piece_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    model_path = get_vocabulary_path(PIECE_MODEL_FILE, tokenizer_dir)
    return encode_and_verify(_read_texts(spark, data_dir), model_path).selectExpr(
        "doc_id",
        "CAST(coalesce(array_size(ids), 0) AS long) AS n_pieces",
        "ids",
        "round_trips",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the 20% holdout set's labels."""
    docs = _read_texts(spark, data_dir)
    train_labels = read_corpus_table(spark, data_dir, "labels").where(
        ~F.expr(HOLDOUT_PREDICATE)
    )
    return score_toxicity(docs, fit_toxicity_model(docs, train_labels)).select(
        "doc_id",
        F.expr(HOLDOUT_PREDICATE).alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def packed_piece_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1024-token sequences and return each piece's position and checksum."""
    tokenizer_path = get_vocabulary_path(BYTE_BPE_FILE, tokenizer_dir)
    return _replace_ids_with_checksum(
        pack_documents(_read_texts(spark, data_dir), tokenizer_path, end_id=0)
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir).select("doc_id", "text")


def _replace_ids_with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")
