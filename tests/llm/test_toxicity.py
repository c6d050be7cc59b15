"""Tests for toxicity feature extraction and the classifier's held-out accuracy.

The toxic texts in this module are synthetic test data.
"""

import random
import shutil
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallywing.llm import queries
from tallywing.llm.toxicity import ToxicitySettings, fit_toxicity_model, score_toxicity
from tallywing.llm.toxicity_features import FEATURE_NAMES, extract_dense_features
from tallywing.sources.tables import table_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    documents,
    assign_doc_ids,
    generate_text,
    read_texts,
    words,
)
from tests.support import read_table_rows

LABELS_SCHEMA = "doc_id long, toxic int"
LEXICON = pa.table({"term": ["grobnik", "zarf"], "toxic": [50, 1], "clean": [0, 0]})
TOXIC_WORDS = ("grobnik", "zarfle", "snerk", "vulpog")


def features(texts, training_labels=None):
    rows = extract_dense_features(
        pa.array(texts, pa.string()), LEXICON, 0.1, training_labels
    )
    return [dict(zip(FEATURE_NAMES, row, strict=True)) for row in rows]


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_extracts_expected_features_from_handwritten_texts():
    texts = [
        "YOU are a Grobnik, grobnik! m0r0n i.d.i.o.t 42",
        "a b c d you",
        "idiot",
        None,
        " ",
    ]
    toxic, clean, single_word, null, blank = features(texts)
    assert (
        toxic["insult_density"]
        == toxic["obfuscation_rate"]
        == toxic["word_0.7_density"]
        == 2 / 8
    )
    assert (toxic["insult_variety"], toxic["word_0.7_variety"]) == (2, 1)
    assert toxic["second_person_proximity"] == toxic["capitals_rate"] == 1 / 8
    assert (toxic["punctuation_rate"], toxic["exclamation_rate"]) == (2 / 8, 1 / 8)
    assert (
        clean["second_person_rate"] == 1 / 5
        and single_word["second_person_proximity"] == 0
    )
    assert not any(null.values()) and not any(blank.values())


def test_training_features_use_leave_one_out_term_counts():
    assert features(["zarf"])[0]["word_0.1_density"] == 1
    assert features(["zarf"], np.array([True]))[0]["word_0.1_density"] == 0


def test_fitted_model_scores_unseen_and_edge_case_texts(spark, as_if_large):
    rng = random.Random(7)

    def make_text(toxic, length=40):
        return " ".join(
            [
                generate_text(rng, length, 300),
                *rng.choices(TOXIC_WORDS, k=toxic * length // 12),
            ]
        )

    labels = {doc_id: int(doc_id % 4 == 0) for doc_id in range(400)}
    texts = {doc_id: make_text(toxic) for doc_id, toxic in labels.items()} | {
        400: None,
        401: "",
    }
    edge_case_labels = [
        (None, 1),
        (1, None),
        (2, 7),
        (4, 1),
        (400, 0),
        (401, 1),
        (999, 1),
    ]
    labels_df = spark.createDataFrame(
        [*labels.items(), *edge_case_labels], LABELS_SCHEMA
    )
    settings = ToxicitySettings(max_fit_rows=300, tree_count=3)
    model = fit_toxicity_model(documents(spark, texts), labels_df, settings)
    assert set(TOXIC_WORDS) <= set(model.lexicon.terms["term"].to_pylist())

    toxic_texts = [
        make_text(1),
        make_text(1).upper(),
        make_text(1).replace("o", "0"),
        make_text(1, 60_000),
    ]
    unseen_texts = assign_doc_ids(
        [*EDGE_CASE_TEXTS, make_text(0), make_text(0, 60_000), *toxic_texts]
    )
    for row in index_by_doc_id(
        score_toxicity(documents(spark, unseen_texts), model)
    ).values():
        assert 0 <= row["score"] <= 1 and (row["score"] >= 0.5) == (
            row["text"] in toxic_texts
        )
        assert words(row["text"]) or row["score"] == 0
    # Deliberately invalid UTF-8, plus column names that collide with MLlib's output columns.
    invalid_utf8_df = spark.sql(
        "SELECT 1L AS doc_id, CAST(X'61FF2062' AS string) AS text"
    )
    colliding_df = invalid_utf8_df.withColumns(
        dict.fromkeys(("features", "prediction", "score"), F.lit("x"))
    )
    assert score_toxicity(colliding_df, model).drop("text").first()[:3] == (1, "x", "x")


@pytest.mark.parametrize("size", ["small", "large"])
def test_in_memory_lexicon_limit_does_not_change_results(spark, at_size):
    rng = random.Random(3)
    labels = {doc_id: doc_id % 2 for doc_id in range(120)}
    texts = {
        n: f"{generate_text(rng, 9, 40)} {rng.choice(TOXIC_WORDS) if n % 2 else 'w0'}"
        for n in labels
    }
    labels_df = spark.createDataFrame(list(labels.items()), LABELS_SCHEMA)
    test_df = documents(
        spark,
        [
            *enumerate([*EDGE_CASE_TEXTS, *TOXIC_WORDS, *TOXIC_WORDS]),
            *[(None, texts[1])] * 2,
        ],
    )

    def compute_features_and_scores(**overrides):
        settings = ToxicitySettings(tree_count=2, **overrides)
        model = fit_toxicity_model(documents(spark, texts), labels_df, settings)
        results = model.lexicon.add_features(test_df), score_toxicity(test_df, model)
        return [sorted(result.collect(), key=repr) for result in results]

    assert (
        compute_features_and_scores(max_lexicon_terms=2)
        == compute_features_and_scores()
    )


@pytest.mark.parametrize("labels", [[], [(1, 1)], [(1, 0), (9, 1)]])
def test_scores_are_zero_when_a_class_is_missing(spark, labels):
    docs_df = documents(spark, {1: "you idiot", 2: "good morning"})
    model = fit_toxicity_model(docs_df, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert [row.score for row in score_toxicity(docs_df, model).collect()] == [0, 0]


def test_fits_with_one_example_per_class(spark):
    docs_df = documents(spark, {1: "you idiot", 2: "good morning"})
    labels_df = spark.createDataFrame([(1, 1), (2, 0)], LABELS_SCHEMA)
    model = fit_toxicity_model(docs_df, labels_df, ToxicitySettings(tree_count=2))
    rows = index_by_doc_id(score_toxicity(docs_df, model))
    assert rows[1]["score"] > 0.5 > rows[2]["score"]


def test_toxicity_scores_are_accurate_on_held_out_set_without_leakage(
    spark, sample_dir, tmp_path
):
    labels = read_table_rows(sample_dir, "labels")
    flipped = [
        label | {"toxic": label["toxic"] ^ is_held_out(label["doc_id"])}
        for label in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped), table_path(tmp_path, "labels"))
    shutil.copy(table_path(sample_dir, "documents"), tmp_path)
    rows = index_by_doc_id(queries.toxicity_scores(spark, sample_dir))
    assert rows == index_by_doc_id(queries.toxicity_scores(spark, str(tmp_path)))
    assert rows.keys() == read_texts(sample_dir).keys()
    assert all(row["held_out"] == is_held_out(doc_id) for doc_id, row in rows.items())
    assert all(row["predicted"] == (row["score"] >= 0.5) for row in rows.values())
    held_out = [
        rows[label["doc_id"]] | label
        for label in labels
        if is_held_out(label["doc_id"])
    ]
    assert np.mean([row["predicted"] == row["toxic"] for row in held_out]) > 0.92
