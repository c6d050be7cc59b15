"""Dense feature extraction for the toxicity classifier, vectorized over batches of whole texts."""

from __future__ import annotations

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallywing.functions.arrow import find_run_starts
from tallywing.llm.words import WordBatch

# Common insults, which are matched even if no labelled document contains them.
INSULTS = (
    "asshole bastard bitch connard cretin dumbass dummkopf fuck idiot idiota imbecile jerk moron "
    "shit stupid"
).split()
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = (
    "you your youre yours yourself du dich dir dein deine tu toi vous votre tú usted ustedes"
).split()
# Maps lookalike characters used to evade filters to the letters they replace.
HOMOGLYPHS = dict(zip("013457@$!", "oieastasi"))

LIFT_LEVELS = (0.1, 0.25, 0.45, 0.7)
_STEM_LENGTH = 5
_PROXIMITY_WINDOW = 3
_CONFIDENCE = 2.0
_OUTER_PUNCTUATION = string.punctuation + "“”‘’«»¿¡…"

_WORD_SETS = (
    "insult",
    *(f"{kind}_{level}" for kind in ("word", "stem") for level in LIFT_LEVELS),
)
FEATURE_NAMES = (
    *(
        f"{word_set}_{metric}"
        for word_set in _WORD_SETS
        for metric in ("density", "variety")
    ),
    "second_person_rate",
    "second_person_proximity",
    "capitals_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
    "log_words",
)


def lift(toxic_count, clean_count, toxic_share: float):
    """Score how strongly a term indicates toxicity, given its document frequency in each class.

    The score is 0 when the Wilson lower bound of the term's toxic rate equals the base rate
    ``toxic_share``, and is at most 1. The counts may be arrays or Spark columns.
    """
    total = toxic_count + clean_count + 1e-9
    z = _CONFIDENCE
    lower_bound = (
        toxic_count
        + z**2 / 2
        - z * (toxic_count / total * clean_count + z**2 / 4) ** 0.5
    ) / (total + z**2)
    return (lower_bound - toxic_share) / (1 - toxic_share)


class TermBatch(NamedTuple):
    """The words in a batch of texts, each mapped to two terms: its normalized form and its stem."""

    text_of_word: np.ndarray
    written: pa.Array
    written_of_word: np.ndarray
    is_disguised: np.ndarray
    terms: pa.Array
    terms_of_word: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TermBatch:
        """Split the texts into words, then normalize and stem each distinct surface form."""
        words = WordBatch.of(texts)
        surface_forms, codes = words.encoded()
        surface_forms = _decode_utf8(surface_forms)
        normalized, is_obfuscated = _deobfuscate(
            pc.utf8_trim(pc.utf8_lower(surface_forms), _OUTER_PUNCTUATION)
        )
        stems = pc.utf8_replace_slice(normalized, _STEM_LENGTH, 2**31, "*")
        terms = pa.concat_arrays([normalized, stems]).dictionary_encode()
        text_idx = np.repeat(np.arange(len(texts)), words.counts())
        term_idx = terms.indices.to_numpy().reshape(2, -1).take(codes, axis=1)
        return cls(
            text_idx, surface_forms, codes, is_obfuscated, terms.dictionary, term_idx
        )

    def uses(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (text index, term index) pairs in the batch."""
        return _distinct_pairs(self.text_of_word, self.terms_of_word)

    def document_counts(self, is_toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the number of toxic texts and of clean texts that contain each term."""
        text_idx, term_idx = self.uses()
        class_masks = (is_toxic[text_idx], ~is_toxic[text_idx])
        return tuple(
            np.bincount(term_idx[mask], minlength=len(self.terms))
            for mask in class_masks
        )

    def words_among(self, normalized_forms: list[str]) -> np.ndarray:
        """Return the indices of the words whose normalized form is in ``normalized_forms``."""
        is_match = _to_bool_array(pc.is_in(self.terms, pa.array(normalized_forms)))
        return np.flatnonzero(is_match[self.terms_of_word[0]])


def extract_dense_features(
    texts: pa.Array,
    lexicon: pa.Table,
    toxic_share: float,
    labels: np.ndarray | None = None,
) -> np.ndarray:
    """Return one row of ``FEATURE_NAMES`` per text, all zeros for a text without words.

    ``lexicon`` holds the ``toxic`` and ``clean`` document counts of each ``term``. If the texts
    were used to build it, pass their boolean ``labels`` (true for toxic). Each text's own
    contribution is then subtracted from the counts (leave-one-out) to prevent target leakage.
    """
    batch = TermBatch.of(texts)
    text_idx = batch.text_of_word
    surface_forms = batch.written
    word_counts = np.bincount(text_idx, minlength=len(texts))

    def compute_rate(words: np.ndarray) -> np.ndarray:
        return np.bincount(text_idx[words], minlength=len(texts)) / np.maximum(
            word_counts, 1
        )

    insults = batch.words_among(INSULTS)
    pronouns = batch.words_among(SECOND_PERSON)
    lexicon_hits = list(_iter_lexicon_hits(batch, lexicon, toxic_share, labels))
    features = []
    for words, term_idx in [(insults, batch.terms_of_word[0]), *lexicon_hits]:
        hit_text_idx, _ = _distinct_pairs(text_idx[words], term_idx[words])
        features += [
            compute_rate(words),
            np.bincount(hit_text_idx, minlength=len(texts)),
        ]

    offensive = np.union1d(insults, lexicon_hits[0][0])
    features += [
        compute_rate(pronouns),
        compute_rate(offensive[_is_near(offensive, pronouns, text_idx)]),
    ]
    style_masks = (
        _to_bool_array(pc.utf8_is_upper(surface_forms))
        & (pc.utf8_length(surface_forms).to_numpy() > 2),
        _to_bool_array(
            pc.not_equal(pc.utf8_trim(surface_forms, _OUTER_PUNCTUATION), surface_forms)
        ),
        _to_bool_array(pc.ends_with(surface_forms, "!")),
        batch.is_disguised,
    )
    features += [compute_rate(mask[batch.written_of_word]) for mask in style_masks]
    return np.column_stack([*features, np.log1p(word_counts)])


def _iter_lexicon_hits(
    batch: TermBatch, lexicon: pa.Table, toxic_share: float, labels: np.ndarray | None
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (matching word indices, term index of every word) for each term type and lift level."""
    lexicon_idx = pc.index_in(batch.terms, lexicon["term"]).fill_null(-1).to_numpy()
    for term_idx in batch.terms_of_word:
        matched_words = np.flatnonzero(lexicon_idx[term_idx] >= 0)
        row_idx = lexicon_idx[term_idx[matched_words]]
        toxic = lexicon["toxic"].to_numpy()[row_idx]
        clean = lexicon["clean"].to_numpy()[row_idx]
        if labels is not None:
            is_toxic = labels[batch.text_of_word[matched_words]]
            toxic, clean = toxic - is_toxic, clean - ~is_toxic
        term_lift = lift(toxic, clean, toxic_share)
        yield from (
            (matched_words[term_lift >= level], term_idx) for level in LIFT_LEVELS
        )


def _deobfuscate(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Replace homoglyphs and strip punctuation; return the words and a mask of obfuscated ones."""
    is_non_alpha = pc.invert(pc.utf8_is_alpha(words))
    non_alpha = words.filter(is_non_alpha)
    is_obfuscated = np.zeros(len(words), bool)
    pattern = rf"\pL[{''.join(HOMOGLYPHS)}*]+\pL|\pL[._-]\pL[._-]\pL"
    is_obfuscated[_to_bool_array(is_non_alpha)] = _to_bool_array(
        pc.match_substring_regex(non_alpha, pattern)
    )
    normalized = non_alpha
    for homoglyph, letter in HOMOGLYPHS.items():
        normalized = pc.replace_substring(normalized, homoglyph, letter)
    normalized = pc.if_else(
        pc.match_substring_regex(non_alpha, r"\pL"), normalized, non_alpha
    )
    normalized = pc.replace_substring_regex(normalized, "[[:punct:]]", "")
    return pc.replace_with_mask(words, is_non_alpha, normalized), is_obfuscated


def _is_near(
    words: np.ndarray, targets: np.ndarray, text_idx: np.ndarray
) -> np.ndarray:
    """Return whether each word has a target within ``_PROXIMITY_WINDOW`` words in the same text."""
    words, targets = (
        positions + text_idx[positions] * _PROXIMITY_WINDOW
        for positions in (words, targets)
    )
    window_start = np.searchsorted(targets, words - _PROXIMITY_WINDOW)
    return window_start < np.searchsorted(targets, words + _PROXIMITY_WINDOW, "right")


def _distinct_pairs(
    text_idx: np.ndarray, term_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(text_idx << 32 | term_idx, axis=None)
    return np.divmod(pairs[find_run_starts(pairs)], 2**32)


def _decode_utf8(words: pa.Array) -> pa.Array:
    """Decode binary values as strings, replacing invalid UTF-8 with U+FFFD."""
    try:
        return words.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([word.decode(errors="replace") for word in words.to_pylist()])


def _to_bool_array(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)
