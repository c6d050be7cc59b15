"""Small test corpora and assertion helpers. All texts are synthetic."""

import random
import re
import zlib
from functools import cache

import duckdb
import numpy as np
from tokenizers import Tokenizer

from tallywing.sources.tables import create_small_df, table_path
from tests.brute_force import group_rows
from tests.support import assert_same_rows, records, read_table_rows, to_tuples

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "ONE",
    "two words",
    "  Two\twords\n",
    "no\xa0break space \x85 and \x1c stay in their words",
    "Élan élan 梦 😀 \x00 nul ▁ <|endoftext|> <s>",
    "it's  we'll\n\n\nthey'RE 12.5%  \n x",
    "\n\n",
    "same " * 200,
    "tick tock " * 90,
    "x" * 3000,
    None,
]
# Names that collide with the operators' output or intermediate columns, or that need quoting.
CONFLICTING_COLUMN_NAMES = [
    *"count n_words N_REMOVED score ids start end kept features label marks removed size".split(),
    *["group", "length", "other_1", "rare", "a.b", "with space"],
]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng, num_words, vocabulary=5000):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def apply_random_edits(rng, text, num_edits):
    tokens = text.split(" ")
    for _ in range(num_edits):
        tokens[rng.randrange(len(tokens))] = f"e{rng.randrange(10**6)}"
    return " ".join(tokens)


def assign_doc_ids(texts, seed=0):
    """Return the texts keyed by shuffled, sparse document IDs, some of them negative."""
    ids = random.Random(seed).sample(range(-len(texts), 9 * len(texts)), len(texts))
    return {doc_id * 2**33: text for doc_id, text in zip(ids, texts)}


def read_texts(data_dir):
    return {
        row["doc_id"]: row["text"] for row in read_table_rows(data_dir, "documents")
    }


def documents(spark, texts, num_partitions=3):
    """Create a DataFrame from a ``{doc_id: text}`` dictionary or ``(doc_id, text)`` pairs."""
    pairs = texts.items() if isinstance(texts, dict) else texts
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in pairs]
    return create_small_df(spark, rows, "doc_id long, text string").repartition(
        num_partitions
    )


def index_by_doc_id(df):
    """Collect the rows into a dictionary keyed by ``doc_id``, which must be unique."""
    rows = records(df)
    assert len({row["doc_id"] for row in rows}) == len(rows)
    return {row.pop("doc_id"): row for row in rows}


@cache
def library_encoder(path):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def reference_token_ids(texts, path, eos_id):
    """Encode each full text directly with ``tokenizers`` and append EOS, in ``doc_id`` order."""
    return {
        doc_id: [*library_encoder(path)(texts[doc_id]), eos_id]
        for doc_id in sorted(texts)
    }


def crc32(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def assert_packed(pieces, ids, capacity):
    """Assert that every token is in exactly one piece and return each sequence's token count."""
    assert _sum_contiguous_pieces(pieces, "doc_id", "start") == {
        doc_id: len(token_ids) for doc_id, token_ids in ids.items()
    }
    for piece in pieces:
        token_ids = ids[piece["doc_id"]]
        expected_ids = token_ids[piece["start"] : piece["start"] + piece["length"]]
        assert piece["doc_tokens"] == len(token_ids)
        assert crc32(expected_ids) == (
            zlib.crc32(piece["ids"]) if "ids" in piece else piece["ids_crc32"]
        )
    sequence_lengths = _sum_contiguous_pieces(pieces, "sequence_id", "offset")
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= capacity
    )
    return [sequence_lengths[sequence_id] for sequence_id in sorted(sequence_lengths)]


def assert_matches_sql(df, data_dir, query):
    connection = duckdb.connect()
    for table in ("documents", "embeddings"):
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{table_path(data_dir, table)}'"
        )
    actual = df.toArrow()
    expected = connection.sql(query).to_arrow_table()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(to_tuples(actual), to_tuples(expected))


def _sum_contiguous_pieces(pieces, group_col, offset_col):
    totals = {}
    for key, group in group_rows(pieces, group_col).items():
        totals[key] = 0
        for piece in sorted(group, key=lambda piece: piece[offset_col]):
            assert piece[offset_col] == totals[key] and piece["length"] > 0
            totals[key] += piece["length"]
    return totals
