"""Tests for tokenizer parity with the reference library, and token file round trips and layout."""

import random
from functools import cache
from itertools import accumulate, chain
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from tallywing.llm import queries
from tallywing.llm.token_files import (
    TokenLayout,
    read_token_files,
    read_token_range,
    write_token_files,
)
from tallywing.llm.tokenizing import CachingEncoder, get_vocabulary_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    crc32,
    documents,
    library_encoder,
    assign_doc_ids,
    generate_text,
    read_texts,
    reference_token_ids,
)
from tests.support import list_data_files, get_physical_plan

EDGE_CASE_CHARS = st.sampled_from(
    list("  \n\n\t\r\x0b\x1c\x85\xa0  　'stlA1.-é×÷ȿā\x01’梦😀")
)


@cache
def encoder(path):
    return CachingEncoder(Path(path).read_text("utf-8"))


def stored_rows(ids_by_doc, column="ids", digest=list):
    starts = accumulate(map(len, ids_by_doc.values()), initial=0)
    return {
        doc_id: {"start": start, "n_tokens": len(token_ids), column: digest(token_ids)}
        for (doc_id, token_ids), start in zip(ids_by_doc.items(), starts)
    }


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    return assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            generate_text(rng, 80_000),
            *(generate_text(rng, 90) for _ in range(500)),
        ]
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(deadline=None, max_examples=300)
@example(["ends in\n\n", "the next text"])
@given(
    st.lists(st.none() | st.text(EDGE_CASE_CHARS, max_size=30) | st.text(max_size=30))
)
def test_per_word_encoding_matches_full_text_encoding(name, batch):
    path = get_vocabulary_path(name)
    token_ids = encoder(path).encode(pa.array(batch, pa.string()))
    assert token_ids.to_pylist() == [library_encoder(path)(text) for text in batch]


@pytest.mark.parametrize(
    "size, encoding, stored_as",
    [
        ("large", "dictionary", "RLE_DICTIONARY"),
        ("small", "delta", "DELTA_BINARY_PACKED"),
    ],
)
def test_token_files_round_trip_with_expected_order_and_layout(
    spark, at_size, byte_bpe, tmp_path, texts, encoding, stored_as
):
    layout = TokenLayout(
        encoding, row_group_bytes=2**14, page_bytes=2**12, documents_per_page=8
    )
    write_token_files(documents(spark, texts), str(tmp_path), byte_bpe, 2, layout)
    ids_by_doc = reference_token_ids(texts, byte_bpe, 2)
    assert index_by_doc_id(read_token_files(spark, str(tmp_path))) == stored_rows(
        ids_by_doc
    )

    files = [
        pq.ParquetFile(path)
        for path in list_data_files(tmp_path / "tokens", ".parquet")
    ]
    assert [
        doc_id
        for file in files
        for doc_id in file.read(["doc_id"])["doc_id"].to_pylist()
    ] == list(ids_by_doc)
    row_groups = [
        file.metadata.row_group(i) for file in files for i in range(file.num_row_groups)
    ]
    assert len(row_groups) > len(files)
    assert all(
        g.column(0).has_column_index and g.column(4).has_offset_index
        for g in row_groups
    )
    assert any(stored_as in group.column(4).encodings for group in row_groups)
    assert encoding == "dictionary" or not any(
        g.column(4).has_dictionary_page for g in row_groups
    )


def test_supports_range_reads_pushdown_and_column_pruning(
    spark, as_if_large, byte_bpe, tmp_path, texts
):
    output_dir = str(tmp_path)
    write_token_files(documents(spark, texts), output_dir, byte_bpe, 2)
    all_tokens = list(
        chain.from_iterable(reference_token_ids(texts, byte_bpe, 2).values())
    )
    for start, stop in [
        (0, 1),
        (777, 60_000),
        (len(all_tokens) - 3, 10**9),
        (10**8, 10**9),
    ]:
        rows = (
            read_token_range(spark, output_dir, start, stop).orderBy("start").collect()
        )
        assert [token for row in rows for token in row.ids] == all_tokens[start:stop]
    plan = get_physical_plan(
        read_token_files(spark, output_dir).where("doc_id = 0").drop("ids")
    )
    assert "EqualTo(doc_id,0)" in plan and "ids:" not in plan
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(documents(spark, {}), output_dir, byte_bpe, 2)


def test_token_file_digests_match_reference_tokenizer(spark, byte_bpe, small_dir):
    expected = stored_rows(
        reference_token_ids(read_texts(small_dir), byte_bpe, 2), "ids_crc32", crc32
    )
    assert index_by_doc_id(queries.token_file_digests(spark, small_dir)) == expected
