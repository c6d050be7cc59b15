"""Encode text as token ids using a Hugging Face ``tokenizers`` vocabulary file."""

import os
from collections.abc import Callable, Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from tallywing.llm.corpus import to_list_array, list_lengths, lengths_to_offsets
from tallywing.llm.words import FragmentBatch, from_byte_buffer, to_byte_buffer

ID_TYPE = np.dtype("<u4")
_MAX_CACHE_SIZE = 650_000
_MAX_CACHED_WORD_BYTES = 48
_WORDS_PER_TEXT = 200
# A byte that appears in no BPE merge, and its token.
_SEPARATOR, _SEPARATOR_TOKEN = b"\x01", "ā"
# Matches the UTF-8 bytes of an optional space followed by Latin letters up to U+023F.
_LATIN_WORD_PATTERN = (
    r"^ ?([A-Za-z]|\xC3[\x80-\x96\x98-\xB6\xB8-\xBF]|[\xC4-\xC8][\x80-\xBF])+$"
)
# UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


def get_vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to $TOKENIZER_DIR."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"]) / name)


def broadcast_encoder(
    spark: SparkSession, path: str, eos_id: int
) -> Callable[[pa.Array], pa.Array]:
    """Return an executor-side function that tokenizes each text and appends ``eos_id``.

    The file is read on the driver and broadcast, so executors need no local copy. Null texts are
    treated as empty. No special tokens are added, and any in the input are encoded as plain text.
    """
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(path).read_text("utf-8")}
    )

    def encode(texts: pa.Array) -> pa.ListArray:
        # Workers reuse the broadcast value across tasks, which preserves the encoder's cache.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = CachingEncoder(broadcast.value["definition"])
        ids = broadcast.value["encoder"].encode(texts)
        lengths = list_lengths(ids)
        ids_with_eos = np.insert(ids.flatten().to_numpy(), np.cumsum(lengths), eos_id)
        return to_list_array(ids_with_eos, lengths + 1)

    return encode


def pack_token_ids(ids: pa.ListArray) -> pa.Array:
    """Serialize each list of token ids as little-endian unsigned 32-bit integers."""
    flat_ids = ids.flatten().to_numpy().astype(ID_TYPE)
    return from_byte_buffer(
        flat_ids, ID_TYPE.itemsize * lengths_to_offsets(list_lengths(ids))
    )


def unpack_token_ids(packed: pa.Array) -> pa.ListArray:
    """Deserialize the output of ``pack_token_ids`` into lists of token ids."""
    data, offsets = to_byte_buffer(packed)
    return to_list_array(data.view("<i4"), np.diff(offsets) // ID_TYPE.itemsize)


class CachingEncoder:
    """Tokenizer wrapper that caches token ids per distinct word without changing the output.

    A byte-level BPE tokenizer pre-tokenizes with a fixed regex and only merges within each piece,
    so text can be split wherever that regex is guaranteed to split. Other tokenizers bypass the
    cache and encode whole texts.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._unsplit = Tokenizer(self._tokenizer.model)
        self._unsplit.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        self._can_cut = _is_plain_byte_bpe(self._tokenizer)
        self._remembered: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        if not self._can_cut:
            return _encode_batch(
                self._tokenizer,
                _to_object_array(from_byte_buffer(*to_byte_buffer(texts))),
            )
        fragments = FragmentBatch.of(texts, _find_safe_split_points)
        cache_lookups = list(
            map(self._remembered.get, _to_object_array(fragments.distinct))
        )
        cached_ids = pa.array(cache_lookups, pa.large_binary())
        is_miss = cached_ids.is_null()
        misses = fragments.distinct.filter(is_miss)
        new_ids = self._spell(misses)
        self._remember(
            misses, new_ids, np.bincount(fragments.codes)[_to_object_array(is_miss)]
        )
        return fragments.spelled(
            unpack_token_ids(pc.replace_with_mask(cached_ids, is_miss, new_ids))
        )

    def _spell(self, fragments: pa.Array) -> pa.Array:
        """Encode fragments as packed token ids.

        Single words need no pre-tokenization, so they are batched into separator-delimited texts.
        """
        is_word = pc.match_substring_regex(fragments, _LATIN_WORD_PATTERN)
        words, non_words = (
            _to_object_array(fragments.filter(mask))
            for mask in (is_word, pc.invert(is_word))
        )
        starts = range(0, len(words), _WORDS_PER_TEXT)
        joined = [
            _SEPARATOR.join(words[start : start + _WORDS_PER_TEXT]) + _SEPARATOR
            for start in starts
        ]
        ids = _encode_batch(self._unsplit, joined).flatten().to_numpy()
        ends = np.flatnonzero(ids == self._tokenizer.token_to_id(_SEPARATOR_TOKEN))
        word_ids = to_list_array(np.delete(ids, ends), np.diff(ends, prepend=-1) - 1)
        all_ids = pa.concat_arrays(
            [_encode_batch(self._tokenizer, non_words), word_ids]
        )
        return pack_token_ids(all_ids).take(
            np.argsort(np.argsort(_to_object_array(is_word), kind="stable"))
        )

    def _remember(
        self, fragments: pa.Array, packed_ids: pa.Array, counts: np.ndarray
    ) -> None:
        if len(self._remembered) > _MAX_CACHE_SIZE:
            self._remembered.clear()
        # Most new words never recur, so a nearly full cache only admits those repeated in the batch.
        min_count = 1 if len(self._remembered) < 0.8 * _MAX_CACHE_SIZE else 2
        is_short = pc.binary_length(fragments).to_numpy() <= _MAX_CACHED_WORD_BYTES
        should_cache = is_short & (counts >= min_count)
        keys_and_values = (
            _to_object_array(column.filter(should_cache))
            for column in (fragments, packed_ids)
        )
        self._remembered.update(zip(*keys_and_values))


def _is_plain_byte_bpe(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, BPE)
        and not (
            model.ignore_merges
            or model.continuing_subword_prefix
            or model.end_of_word_suffix
        )
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
        and [token for token in tokenizer.get_vocab() if _SEPARATOR_TOKEN in token]
        == [_SEPARATOR_TOKEN]
    )


def _encode_batch(tokenizer: Tokenizer, texts: Iterable[bytes]) -> pa.ListArray:
    decoded = [text.decode(errors="replace") for text in texts]
    encodings = tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
    return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))


def _to_object_array(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes before which the pre-tokenizer regex is guaranteed to split.

    The last whitespace character before a word starts a new piece, and is a piece of its own unless
    it is a plain space. An ASCII digit or punctuation mark after an ASCII letter also starts one.
    """
    is_split = np.zeros(len(data), bool)
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    is_split[1:] = is_letter[:-1] & (~is_letter & (data > 0x20) & (data < 0x7F))[1:]
    spaces = np.flatnonzero(((data == 0x20) | (data == 0x0A) | (data == 0x09))[:-1])
    next_bytes = data[spaces + 1]
    spaces = spaces[
        (next_bytes > 0x20)
        & ~np.isin(next_bytes, _UNICODE_SPACE_LEAD_BYTES, kind="sort")
    ]
    is_split[spaces] = True
    is_split[spaces[data[spaces] != 0x20] + 1] = True
    return is_split
