"""Test the corpus pipeline on a synthetic corpus in which each stage has something to remove."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tallywing.llm.queries import read_corpus_table
from tallywing.sources.tables import table_path
from tests.llm.corpora import (
    assert_packed,
    index_by_doc_id,
    apply_random_edits,
    generate_text,
    reference_token_ids,
)
from tests.support import records

CONFLICTING_COLUMNS = dict.fromkeys(("score", "n_words", "n_lines"), pa.string())
DOCUMENTS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "n_chars": pa.int64()}
    | CONFLICTING_COLUMNS
)
LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})


def write_dataset(folder, texts, labels):
    doc_rows = [
        {"doc_id": doc_id, "text": text, "n_chars": len(text or ""), "score": "own"}
        for doc_id, text in texts
    ]
    pq.write_table(
        pa.Table.from_pylist(doc_rows, DOCUMENTS_SCHEMA),
        table_path(folder, "documents"),
    )
    label_rows = [
        {"doc_id": doc_id, "toxic": toxic} for doc_id, toxic in labels.items()
    ]
    pq.write_table(
        pa.Table.from_pylist(label_rows, LABELS_SCHEMA), table_path(folder, "labels")
    )
    return str(folder)


@pytest.fixture(scope="module")
def planted(tmp_path_factory):
    """Return a synthetic data directory and the expected texts after each cleaning stage."""
    rng = random.Random(8)
    toxic_texts = {
        n: f"{generate_text(rng, 77)} you stupid idiot" for n in range(100, 160)
    }
    texts = {n: generate_text(rng, 80) for n in range(100)} | {200: None, 201: ""}
    page = "\n".join(generate_text(rng, 5) for _ in range(9))
    article = generate_text(rng, 300)
    prefix = generate_text(rng, 90)
    passage = generate_text(rng, 60)
    texts |= {
        300: page,
        301: page,
        400: article,
        401: apply_random_edits(rng, article, 2),
    }
    texts |= {
        500: f"{generate_text(rng, 90)} {passage}",
        501: f"{prefix} {passage}",
        502: passage,
    }
    labels = {n: int(n in toxic_texts) for n in range(20, 150)}
    rows = [*texts.items(), *toxic_texts.items(), (7, texts[7]), (None, "no id")]

    def drop_doc(texts_by_id, dropped_id):
        return {
            doc_id: text for doc_id, text in texts_by_id.items() if doc_id != dropped_id
        }

    expected_by_stage = [texts, drop_doc(texts, 301)]
    expected_by_stage.append(drop_doc(expected_by_stage[-1], 401))
    expected_by_stage.append(drop_doc(expected_by_stage[-1], 502) | {501: f"{prefix} "})
    return (
        write_dataset(tmp_path_factory.mktemp("corpus"), rows, labels),
        expected_by_stage,
    )


def test_each_stage_removes_expected_text_and_preserves_schema(
    spark, planted, tmp_path
):
    folder, expected_by_stage = planted
    docs = read_corpus_table(spark, folder)
    input_dtypes = docs.dtypes
    for (name, run_stage), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        run_stage(spark, docs, folder).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        rows = index_by_doc_id(
            docs.dropna(subset="doc_id").distinct() if name == "toxicity" else docs
        )
        assert docs.dtypes == input_dtypes
        assert {doc_id: row["text"] for doc_id, row in rows.items()} == expected
        assert all(row["score"] == "own" for row in rows.values())
        assert all(
            (row["n_chars"] or 0) == len(row["text"] or "") for row in rows.values()
        )


def test_pipeline_packs_cleaned_documents(spark, planted, byte_bpe):
    folder, expected_by_stage = planted
    pieces = records(corpus_pipeline.run(spark, folder))
    assert_packed(pieces, reference_token_ids(expected_by_stage[-1], byte_bpe, 0), 1024)


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_dataset(tmp_path, [], {})).collect() == []
