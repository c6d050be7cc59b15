"""Test every operator on empty tables, null and duplicate IDs, and conflicting column names."""

import pytest
from pyspark.sql import functions as F

from tallywing.llm.jaccard_join import near_duplicate_classes
from tallywing.llm.line_dedup import remove_repeated_chunks
from tallywing.llm.packing import pack_documents
from tallywing.llm.quality import apply_quality_rules
from tallywing.llm.queries import BYTE_BPE_FILE, PIECE_MODEL_FILE
from tallywing.llm.sentence_pieces import encode_and_verify, encode_pieces
from tallywing.llm.substring_dedup import remove_repeated_substrings
from tallywing.llm.suffix_dedup import remove_repeated_passages
from tallywing.llm.token_files import read_token_files, write_token_files
from tallywing.llm.tokenizing import get_vocabulary_path
from tallywing.llm.toxicity import score_toxicity
from tallywing.sources.folders import resolve_output_folder
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, documents
from tests.support import assert_same_rows


def token_files(docs):
    folder = resolve_output_folder(docs.sparkSession, None, "token-files")
    write_token_files(docs, folder, get_vocabulary_path(BYTE_BPE_FILE), 2)
    return read_token_files(docs.sparkSession, folder)


ROW_WISE_OPERATORS = {
    "quality": apply_quality_rules,
    "toxicity": lambda docs: score_toxicity(docs, None),
}
REWRITE_OPERATORS = {
    "lines": remove_repeated_chunks,
    "passages": lambda docs: remove_repeated_passages(docs, 3),
    "substrings": lambda docs: remove_repeated_substrings(docs, 3),
    "pieces": lambda docs: encode_pieces(docs, get_vocabulary_path(PIECE_MODEL_FILE)),
}
SUMMARY_OPERATORS = {
    "classes": near_duplicate_classes,
    "round_trips": lambda docs: encode_and_verify(
        docs, get_vocabulary_path(PIECE_MODEL_FILE)
    ),
    "token_files": token_files,
    "packing": lambda docs: pack_documents(docs, get_vocabulary_path(BYTE_BPE_FILE), 0),
}
OPERATORS = ROW_WISE_OPERATORS | REWRITE_OPERATORS | SUMMARY_OPERATORS
TEXTS = [(1, "a b c\nd e f"), (2, "a b c\nd e f"), (3, "p q r\ns t u"), (4, None)]


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_empty_tables_and_blank_texts(spark, name):
    assert OPERATORS[name](documents(spark, {})).collect() == []
    blank_result = OPERATORS[name](documents(spark, {1: None, 2: "", 3: " "}))
    assert sorted(row.doc_id for row in blank_result.collect()) == [1, 2, 3]


@pytest.mark.parametrize("name", OPERATORS)
def test_null_or_duplicate_ids_and_conflicting_columns_do_not_affect_result(
    spark, name
):
    edge_case_rows = [
        *TEXTS,
        TEXTS[2],
        (3, "a lesser text"),
        (3, None),
        (4, None),
        (None, "p q r\ns t u"),
    ]
    baseline = OPERATORS[name](
        documents(spark, edge_case_rows if name in ROW_WISE_OPERATORS else TEXTS)
    )
    extra_cols = (F.lit(column).alias(column) for column in CONFLICTING_COLUMN_NAMES)
    result = OPERATORS[name](documents(spark, edge_case_rows).select("*", *extra_cols))
    assert_same_rows(result.select(baseline.columns).collect(), baseline.collect())
    passthrough_cols = (
        []
        if name in SUMMARY_OPERATORS
        else [c for c in CONFLICTING_COLUMN_NAMES if c.lower() not in baseline.columns]
    )
    assert sorted(result.columns) == sorted([*baseline.columns, *passthrough_cols])
    assert list(result.first()[2 : 2 + len(passthrough_cols)]) == passthrough_cols
