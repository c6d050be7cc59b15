"""Test the DataFrame-based lattice tokenizer against the SentencePiece library."""

import random
import struct
from itertools import product

import pytest
from sentencepiece import SentencePieceProcessor

from tallywing.llm import queries
from tallywing.llm.piece_lattice import segment_words
from tallywing.llm.piece_model import PieceModel
from tallywing.llm.sentence_pieces import (
    decode_pieces,
    encode_and_verify,
    encode_pieces,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    documents,
    assign_doc_ids,
    generate_text,
    read_texts,
)
from tests.support import get_physical_plan

UNIGRAM, BPE, WORD = 1, 2, 3


def write_model(path, model_type, scores):
    """Write a synthetic model with the given pieces, no byte fallback and collapsed whitespace."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    pieces = [encode_field(1, b"<unk>") + b"\x18\x02"]
    pieces += [
        encode_field(1, piece.encode()) + struct.pack("<Bf", 0x15, score)
        for piece, score in scores.items()
    ]
    fields = [
        *(encode_field(1, piece) for piece in pieces),
        encode_field(2, bytes([0x18, model_type])),
    ]
    path.write_bytes(b"".join(fields) + encode_field(3, encode_field(1, b"identity")))
    return str(path)


def assert_matches_sentencepiece(spark, texts, model_path, **options):
    processor = SentencePieceProcessor(model_file=model_path)
    rows = index_by_doc_id(
        decode_pieces(
            encode_pieces(documents(spark, texts), model_path, **options), model_path
        )
    )
    assert rows.keys() == texts.keys()
    for doc_id, text in texts.items():
        ids = None if text is None else processor.encode(text)
        decoded = processor.decode(ids) if ids else text and ""
        assert rows[doc_id] == {"text": text, "ids": ids, "decoded": decoded}


@pytest.mark.parametrize("size, common_bytes", [("small", 0), ("large", 5000)])
def test_pretrained_bpe_model_matches_sentencepiece(
    spark, at_size, piece_model, common_bytes
):
    rng = random.Random(common_bytes)
    pieces = list(PieceModel.load(piece_model).pieces())
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 40_000),
        "=" * 500,
        " " * 300,
        "梦" * 200,
        "\U0001f9a4๛",
    ]
    texts += [char * n + "x" for char in " -.a" for n in range(1, 40)]
    texts += ["".join(rng.choices(pieces, k=40)) for _ in range(200)]
    texts += ["".join(rng.choices("eeetttaaoinsr h", k=200)) for _ in range(100)]
    assert_matches_sentencepiece(
        spark, assign_doc_ids(texts), piece_model, common_bytes=common_bytes
    )


@pytest.mark.parametrize("model_type, seed", [(BPE, 0), (BPE, 1), (UNIGRAM, 2)])
def test_models_with_random_and_tied_scores_match_sentencepiece(
    spark, tmp_path, model_type, seed
):
    rng = random.Random(seed)
    candidate_pieces = [
        "".join(letters) for n in range(2, 6) for letters in product("ab▁", repeat=n)
    ]
    pieces = [
        "a",
        "b",
        "▁",
        *(piece for piece in candidate_pieces if rng.random() < 0.6),
    ]
    scores = {piece: -rng.randrange(1, 25) for piece in pieces}
    model_path = write_model(tmp_path / "pieces.model", model_type, scores)
    texts = [
        "".join(rng.choices("aaaabbbb c", k=rng.randrange(30))) for _ in range(1500)
    ]
    assert_matches_sentencepiece(
        spark, assign_doc_ids([*texts, "ab " * 100]), model_path
    )


@pytest.mark.parametrize("size, python_steps", [("small", 1), ("large", 2)])
def test_encode_and_verify_reports_round_trip_status(
    spark, at_size, piece_model, python_steps
):
    processor = SentencePieceProcessor(model_file=piece_model)
    texts = assign_doc_ids(EDGE_CASE_TEXTS)
    verified_df = encode_and_verify(
        documents(spark, texts), piece_model, common_bytes=100
    )
    # The second MapInArrow, if any, runs before a shuffle, so no task holds two Python workers.
    assert get_physical_plan(verified_df).count("MapInArrow") == python_steps
    assert index_by_doc_id(verified_df) == {
        doc_id: {
            "ids": None if text is None else processor.encode(text),
            "round_trips": not text or processor.decode(processor.encode(text)) == text,
        }
        for doc_id, text in texts.items()
    }
    assert verified_df.where("NOT round_trips").count() == 1


def test_rejects_unsupported_model_type(tmp_path):
    with pytest.raises(ValueError, match="unigram or BPE"):
        PieceModel.load(write_model(tmp_path / "words.model", WORD, {"a": -1}))


def test_decodes_edge_case_token_ids(spark, piece_model):
    processor = SentencePieceProcessor(model_file=piece_model)
    incomplete_utf8_id = processor.piece_to_id("<0xC3>")
    hello_ids = processor.encode("Hello")
    edge_case_ids = [
        None,
        [],
        [1, *hello_ids, 2],
        [*hello_ids, incomplete_utf8_id],
        [*hello_ids, None],
        [*hello_ids, 10**6],
    ]
    df = spark.createDataFrame(
        [(ids, "x") for ids in edge_case_ids], "ids array<int>, decoded string"
    )
    decoded = [row.decoded for row in decode_pieces(df, piece_model).collect()]
    assert decoded == [None, "", "Hello", "Hello�", "Hello ⁇ ", "Hello ⁇ "]


def test_segmentation_uses_broadcast_join_and_no_python_udfs(spark, piece_model):
    words_df = (
        spark.range(3).selectExpr("concat(' bird', id) AS word").repartition(2, "word")
    )
    plan = get_physical_plan(segment_words(words_df, PieceModel.load(piece_model)))
    assert "BroadcastHashJoin" in plan and plan.count("Exchange hashpartitioning") == 1
    assert "Python" not in plan and "MapInArrow" not in plan


def test_query_matches_sentencepiece_and_round_trips(spark, piece_model, sample_dir):
    processor = SentencePieceProcessor(model_file=piece_model)
    ids = {
        doc_id: processor.encode(text)
        for doc_id, text in read_texts(sample_dir).items()
    }
    assert index_by_doc_id(queries.sentence_piece_round_trips(spark, sample_dir)) == {
        doc_id: {"n_pieces": len(token_ids), "ids": token_ids, "round_trips": True}
        for doc_id, token_ids in ids.items()
    }
