"""Quality rules that filter a document line by line and then decide whether to keep it.

All rules run as a single projection of DataFrame expressions, with no shuffle or Python UDFs.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywing.llm.corpus import keeps_other_columns
from tallywing.llm.expressions import let, split_lines, index_range, split_words

# Lowercase phrases that identify a short line as web page boilerplate.
BOILERPLATE_PHRASES = (
    "accept cookies",
    "all rights reserved",
    "back to top",
    "click here",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "released under",
    "skip to content",
    "subscribe to our",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_MENU_SEPARATOR_PATTERN = r"[|•·›]|\s[>/](?=\s)"
_SENTENCE_END_PATTERN = r"""[.!?…]["'”’»)\]]*(\s|$)|[。！？]"""


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level and document-level quality checks."""

    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    boilerplate_max_words: int = 20
    max_separators_per_word: float = 0.2
    max_symbols_per_word: float = 0.5
    shouting_min_words: int = 4
    max_echoes_per_word: float = 0.5
    max_lost_percent: int = 40
    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30


@keeps_other_columns
def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Remove lines that violate a rule from ``text`` and flag whether to keep each document.

    See ``first_line_violation`` for the line rules. Adds these columns, all computed on the
    original text:

    - ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (duplicate
      lines with at least one word) and ``n_repeat_words`` (words in repeated n-grams);
    - ``base_failed``: the document has too few words or too many repeated words;
    - ``removed_lines`` (line numbers and violations) and ``lost_chars`` (their ``word_chars``);
    - ``kept``: the base checks pass and at most ``max_lost_percent`` of ``word_chars`` was removed.

    Rows are evaluated independently, so duplicate rows and null ids are preserved. Null text stays
    null; like empty text, it has no words and ``kept`` is false. Cost is roughly linear in text
    length. Other columns pass through unless their names collide with an output column.
    """
    text = F.col("text")
    lines = F.transform(
        split_lines(text), lambda line, index: _evaluate_line(line, index, rules)
    )
    metrics = let(lines, lambda evaluated_lines: _measures(evaluated_lines, rules))
    # Use a generator so the metrics are computed once, however many later expressions use them.
    metrics_df = docs.select("*", F.inline(F.array(metrics)))
    n_words = F.col("n_words")
    n_repeats = F.col("n_repeat_words")
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeats > rules.max_repeat_percent * n_words
    )
    exceeds_max_loss = 100 * F.col("lost_chars") > rules.max_lost_percent * F.col(
        "word_chars"
    )
    result_columns = {
        "text": F.when(text.isNotNull(), F.col("cleaned")),
        "base_failed": base_failed,
        "kept": ~base_failed & ~exceeds_max_loss,
    }
    return metrics_df.withColumns(result_columns).drop("cleaned")


def first_line_violation(
    line: Column, words: Column, n_symbols: Column, rules: QualityRules
) -> Column:
    """Return the name of the first rule the line violates, or null if there is none.

    The rules, in order, are ``navigation`` (links delimited by menu separators), ``boilerplate``
    (a short line with a boilerplate phrase), ``symbols`` (markup or noise), ``shouting`` (all
    uppercase), ``stutter`` (too many consecutive duplicate words) and ``punctuation`` (no
    sentence-ending punctuation). A line without words always passes.
    """
    n_words = F.size(words)
    max_repeats = n_words * rules.max_echoes_per_word
    adjacent_repeats = F.filter(
        words, lambda word, index: word == F.get(words, index - 1)
    )
    has_many_duplicates = n_words - F.size(F.array_distinct(words)) > max_repeats
    n_separators = F.regexp_count(line, F.lit(_MENU_SEPARATOR_PATTERN))
    is_menu = n_separators > F.greatest(
        F.lit(1), n_words * rules.max_separators_per_word
    )
    phrases = F.array(*map(F.lit, rules.boilerplate_phrases)).cast("array<string>")
    has_phrase = let(
        F.lower(line), lambda lower: F.exists(phrases, lambda p: lower.contains(p))
    )
    is_uppercase = ~line.rlike(r"[\p{Ll}\p{Lo}]") & line.rlike(r"\p{Lu}")
    return (
        F.when(n_words == 0, None)
        .when(is_menu, "navigation")
        .when((n_words <= rules.boilerplate_max_words) & has_phrase, "boilerplate")
        .when(n_symbols > n_words * rules.max_symbols_per_word, "symbols")
        .when((n_words >= rules.shouting_min_words) & is_uppercase, "shouting")
        .when(has_many_duplicates & (F.size(adjacent_repeats) > max_repeats), "stutter")
        .when(~line.rlike(_SENTENCE_END_PATTERN), "punctuation")
    )


def repeated_word_count(words: Column, ngram_size: int) -> Column:
    """Count the words covered by n-grams of ``ngram_size`` words that occur more than once.

    Most texts take the fast path, where all n-gram hashes are distinct and the count is zero.
    Otherwise the n-grams themselves are sorted and compared with their neighbours.
    """
    starts = index_range(0, F.size(words) - ngram_size + 1)

    def get_ngram(items: Column, start: Column) -> list[Column]:
        # Inside a lambda, slice would copy the whole array for each n-gram.
        return [items[start + offset] for offset in range(ngram_size)]

    def count_distinct_ngrams(hashes: Column) -> Column:
        ngram_hashes = F.transform(
            starts, lambda start: F.xxhash64(*get_ngram(hashes, start))
        )
        return F.size(F.array_distinct(ngram_hashes))

    def build_ngram_struct(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *get_ngram(words, start)).alias("text"),
            start.alias("start"),
        )

    def find_repeat_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            prev_text, next_text = (
                F.get(ngrams, index + offset)["text"] for offset in (-1, 1)
            )
            return ngram["text"].eqNullSafe(prev_text) | ngram["text"].eqNullSafe(
                next_text
            )

        return F.sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_covered_words(repeat_starts: Column) -> Column:
        gaps = F.transform(
            repeat_starts, lambda start, index: F.get(repeat_starts, index + 1) - start
        )
        return _array_sum(
            F.transform(gaps, lambda gap: F.least(gap, F.lit(ngram_size)))
        )

    word_hashes = F.transform(words, lambda word: F.xxhash64(word))
    all_distinct = let(word_hashes, count_distinct_ngrams) == F.size(starts)
    sorted_ngrams = F.sort_array(F.transform(starts, build_ngram_struct))
    return F.when(all_distinct, 0).otherwise(
        let(let(sorted_ngrams, find_repeat_starts), count_covered_words)
    )


def _evaluate_line(line: Column, line_number: Column, rules: QualityRules) -> Column:
    def build_result(features: Column) -> Column:
        words = features["words"]
        n_symbols = features["symbols"]
        return F.struct(
            line_number.alias("number"),
            line.alias("text"),
            words.alias("words"),
            n_symbols.alias("symbols"),
            F.length(F.concat_ws("", words)).alias("chars"),
            first_line_violation(line, words, n_symbols, rules).alias("fault"),
        )

    symbol_count = F.regexp_count(line, F.lit(_SYMBOL_PATTERN))
    return let(
        F.struct(split_words(line).alias("words"), symbol_count.alias("symbols")),
        build_result,
    )


def _measures(lines: Column, rules: QualityRules) -> Column:
    words = F.flatten(lines["words"])
    n_repeats = let(
        words, lambda doc_words: repeated_word_count(doc_words, rules.repeat_window)
    )
    lines_with_words = F.filter(lines, lambda line: line["chars"] > 0)["text"]
    failed = F.filter(lines, lambda line: line["fault"].isNotNull())
    passed = F.filter(lines, lambda line: line["fault"].isNull())
    violations = F.transform(
        failed, lambda line: line.dropFields("text", "words", "symbols", "chars")
    )
    return F.struct(
        F.size(words).cast("long").alias("n_words"),
        _array_sum(lines["chars"]).alias("word_chars"),
        _array_sum(lines["symbols"]).alias("n_symbols"),
        (F.size(lines_with_words) - F.size(F.array_distinct(lines_with_words)))
        .cast("long")
        .alias("n_dup_lines"),
        n_repeats.alias("n_repeat_words"),
        violations.alias("removed_lines"),
        _array_sum(failed["chars"]).alias("lost_chars"),
        F.array_join(passed["text"], "\n").alias("cleaned"),
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)
