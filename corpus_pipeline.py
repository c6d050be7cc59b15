"""Pipeline that turns raw documents into packed training sequences.

Toxic documents are filtered out first. The corpus is then deduplicated at three levels: line chunks,
whole documents and long passages. The result is tokenized and packed. Each stage consumes the full
output of the previous one, and every stage except the last preserves the document schema.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT
"""

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywing.llm.corpus import join_lookup, keeps_other_columns, deduplicate_by_id
from tallywing.llm.jaccard_join import near_duplicate_classes
from tallywing.llm.line_dedup import remove_repeated_chunks
from tallywing.llm.packing import pack_documents
from tallywing.llm.queries import (
    BYTE_BPE_FILE,
    HOLDOUT_PREDICATE,
    TOXICITY_THRESHOLD,
    read_corpus_table,
)
from tallywing.llm.suffix_dedup import remove_repeated_passages
from tallywing.llm.tokenizing import get_vocabulary_path
from tallywing.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from tallywing.plans.staging import stage, staging_scope
from tallywing.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``."""
    train_labels = read_corpus_table(spark, sf_dir, "labels").where(
        ~F.expr(HOLDOUT_PREDICATE)
    )
    return _filter_toxic_docs(docs, fit_toxicity_model(docs, train_labels))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate line chunks, keeping the first occurrence, and drop fully removed documents."""
    return _refresh_char_count(_deduplicate_lines(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (5-word shingles, Jaccard >= 0.8)."""
    return _deduplicate_similar_docs(docs)


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate long passages, keeping the first occurrence, and drop fully removed documents."""
    return _refresh_char_count(_deduplicate_passages(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and return segments with their positions in 1024-token sequences."""
    return pack_documents(docs, get_vocabulary_path(BYTE_BPE_FILE), end_id=0)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", drop_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed segments.

    Each stage's output is materialized as Parquet in the shared staging directory, so losing an
    executor recomputes at most part of one stage. Null and empty texts pass through all stages and
    are packed as an end token. Rows with a null ``doc_id`` are dropped, and the remaining rows are
    deduplicated by ``doc_id``.
    """
    docs = read_corpus_table(spark, sf_dir)
    *cleaning_stages, (_, final_stage) = STAGES
    with staging_scope() as stage_result:
        for _, transform in cleaning_stages:
            docs = stage(transform(spark, docs, sf_dir)).frame
        return stage_result(final_stage(spark, docs, sf_dir)).frame


def main() -> None:
    """Run the pipeline on a data directory and write the packed segments to a new directory."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("DATA_DIR")
    parser.add_argument("OUTPUT")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.DATA_DIR).write.parquet(
        arguments.OUTPUT
    )


@keeps_other_columns
def _filter_toxic_docs(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    return (
        score_toxicity(docs, model)
        .where(F.col("score") < TOXICITY_THRESHOLD)
        .select(docs.columns)
    )


@keeps_other_columns
def _deduplicate_lines(docs: DataFrame) -> DataFrame:
    deduplicated = remove_repeated_chunks(docs)
    return deduplicated.where(
        _is_not_fully_removed("n_removed_lines", "n_lines")
    ).select(docs.columns)


@keeps_other_columns
def _deduplicate_similar_docs(docs: DataFrame) -> DataFrame:
    clusters = near_duplicate_classes(docs, shingle_words=5, threshold=0.8)
    duplicate_ids = stage(clusters.where("doc_id != component_id").select("doc_id"))
    return join_lookup(deduplicate_by_id(docs), duplicate_ids, "left_anti").select(
        docs.columns
    )


@keeps_other_columns
def _deduplicate_passages(docs: DataFrame) -> DataFrame:
    deduplicated = remove_repeated_passages(docs)
    return deduplicated.where(_is_not_fully_removed("n_removed", "n_words")).select(
        docs.columns
    )


def _is_not_fully_removed(removed_col: str, total_col: str) -> Column:
    return (F.col(removed_col) == 0) | (F.col(removed_col) < F.col(total_col))


def _refresh_char_count(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from the text, if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


if __name__ == "__main__":
    main()
