"""Test quality metrics against a pure-Python reference and quality rules on handwritten pages."""

import random
from collections import Counter

from tallywing.llm import queries
from tallywing.llm.quality import QualityRules, apply_quality_rules
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    documents,
    assign_doc_ids,
    generate_text,
    read_texts,
    words,
)
from tests.support import get_physical_plan, read_table_rows

# A synthetic web page.
ARTICLE_LINES = [
    "The marsh filled with geese during the first cold week of October, as it does every year.",
    "",
    "Volunteers counted them from the dyke at dawn and again shortly before the light had gone.",
    'One of them said: "I have never seen so many at once." Others agreed',
    "Most of the birds had moved on to the coast by the time the lake froze over in December.",
]
BOILERPLATE_LINES = {
    "Home | News | Birds | Contact": "navigation",
    "Start > Reports > Autumn": "navigation",
    "This site uses cookies.": "boilerplate",
    "<div>### $$$ win.</div>": "symbols",
    "BUY OUR NEW GUIDE TODAY!": "shouting",
    "win win win win now.": "stutter",
    "Read more": "punctuation",
}


def compute_expected_metrics(text):
    tokens = words(text)
    windows = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    counts = Counter(windows)
    repeated_positions = {
        start + n
        for start, window in enumerate(windows)
        if counts[window] > 1
        for n in range(8)
    }
    non_blank_lines = [line for line in (text or "").split("\n") if words(line)]
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(non_blank_lines) - len(set(non_blank_lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(tokens) < 20
        or 100 * len(repeated_positions) > 30 * len(tokens),
    }


def assert_metrics_match(rows, texts):
    assert rows.keys() == texts.keys()
    for doc_id, row in rows.items():
        assert compute_expected_metrics(texts[doc_id]).items() <= row.items()
        assert not (row["kept"] and row["base_failed"])


def test_metrics_match_reference_for_edge_case_and_long_texts(spark):
    rng = random.Random(2)
    phrase = generate_text(rng, 9)
    long_text = generate_text(rng, 100_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "a\n \na\n \na \nb\r\nb\r\n",
        f"{long_text} {long_text}",
        "a.\n" * 40_000,
    ]
    texts += [
        f"{phrase} {generate_text(rng, gap)}\n{phrase}" for gap in (0, 1, 41, 42, 43)
    ]
    texts += [
        generate_text(rng, size, vocabulary=2) + "."
        for size in (7, 8, 9, 19, 20, 60, 200)
    ]
    texts = assign_doc_ids(texts)
    assert_metrics_match(
        index_by_doc_id(apply_quality_rules(documents(spark, texts))), texts
    )


def test_removes_failing_lines_and_reports_reasons(spark):
    row = index_by_doc_id(
        apply_quality_rules(
            documents(spark, {1: "\n".join([*BOILERPLATE_LINES, *ARTICLE_LINES])})
        )
    )[1]
    assert row["text"] == "\n".join(ARTICLE_LINES) and row["kept"]
    removal_reasons = [(line["number"], line["fault"]) for line in row["removed_lines"]]
    assert removal_reasons == list(enumerate(BOILERPLATE_LINES.values()))
    assert row["lost_chars"] == sum(
        len(word) for line in BOILERPLATE_LINES for word in words(line)
    )


def test_rejects_document_when_removed_text_exceeds_threshold(spark):
    sentence = " ".join(f"a{n:02}" for n in range(19)) + " zz."
    texts = {1: f"{sentence}\n{'x' * 40}", 2: f"{sentence}\n{'x' * 41}", 3: None}
    rows = index_by_doc_id(
        apply_quality_rules(
            documents(spark, texts), QualityRules(boilerplate_phrases=())
        )
    )
    assert [
        (rows[doc_id]["base_failed"], rows[doc_id]["kept"], rows[doc_id]["text"])
        for doc_id in texts
    ] == [
        (False, True, sentence),
        (False, False, sentence),
        (True, False, None),
    ]


def test_query_uses_no_shuffle_or_python_udfs_and_agrees_with_labels(spark, sample_dir):
    result = queries.quality_verdicts(spark, sample_dir)
    assert not any(
        node in get_physical_plan(result)
        for node in ("Exchange", "Python", "Arrow", "Pandas")
    )
    rows = index_by_doc_id(result)
    assert_metrics_match(rows, read_texts(sample_dir))
    labelled_rows = [
        rows[label["doc_id"]] | label for label in read_table_rows(sample_dir, "labels")
    ]
    label_matches = [
        row["kept"] == row["quality"] for row in labelled_rows if not row["base_failed"]
    ]
    assert sum(label_matches) >= 0.98 * len(label_matches)
