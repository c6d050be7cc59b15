"""Loading of a SentencePiece model as a piece table, plus pre- and post-processing for segmentation.

The model's whitespace symbol is represented here as a plain space.
"""

from __future__ import annotations

from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from tallywing.llm.corpus import to_list_array, list_lengths, lengths_to_offsets
from tallywing.llm.words import FragmentBatch, from_byte_buffer, to_byte_buffer

_SPACE_SYMBOL = "▁"
# Field numbers and enum values from the model file's protobuf schema.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TYPE, _MODEL_TYPE, _CHARACTER_MAP, _ADDS_PREFIX, _SQUEEZES_SPACES = 3, 3, 2, 3, 4
_NORMAL, _USER_DEFINED, _UNUSED = 1, 4, 5
_UNIGRAM, _BPE = 1, 2

# A boundary symbol's lifetime packs four fields into one integer; see ``_compute_boundary_lifetimes``.
RANK_BITS = 18
_INFINITE_RANK = 2**RANK_BITS - 1
SINGLE_CHAR_LIFETIME = 1 << 3 * RANK_BITS | _INFINITE_RANK << RANK_BITS | _INFINITE_RANK


@dataclass(frozen=True)
class PieceModel:
    """A unigram or BPE model, with what its file says about the preparation of a text."""

    proto: bytes
    is_bpe: bool
    adds_prefix: bool
    is_plain: bool
    normal_ids: np.ndarray

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Load a model file, rejecting word models, character models and user-defined pieces."""
        proto = Path(path).read_bytes()
        fields = _parse_protobuf_fields(proto)
        trainer_spec, normalizer_spec = (
            dict(
                _parse_protobuf_fields(
                    b"".join(value for number, value in fields if number == spec_field)
                )
            )
            for spec_field in (_TRAINER, _NORMALIZER)
        )
        pieces = (
            dict(_parse_protobuf_fields(value))
            for number, value in fields
            if number == _PIECES
        )
        piece_types = np.array([piece.get(_PIECE_TYPE, _NORMAL) for piece in pieces])
        model_type = trainer_spec.get(_MODEL_TYPE, _UNIGRAM)
        if (
            model_type not in (_UNIGRAM, _BPE)
            or np.isin(piece_types, (_USER_DEFINED, _UNUSED)).any()
        ):
            raise ValueError(f"{path} is not a unigram or BPE model of ordinary pieces")
        return cls(
            proto,
            is_bpe=model_type == _BPE,
            adds_prefix=bool(normalizer_spec.get(_ADDS_PREFIX, 1)),
            is_plain=not normalizer_spec.get(_CHARACTER_MAP)
            and not normalizer_spec.get(_SQUEEZES_SPACES, 1),
            normal_ids=np.flatnonzero(piece_types == _NORMAL),
        )

    def processor(self) -> SentencePieceProcessor:
        """Return a SentencePiece processor for this model."""
        return SentencePieceProcessor(model_proto=self.proto)

    def verbatim_processor(self) -> SentencePieceProcessor:
        """Return a processor for already normalized text.

        Normalization is disabled by appending protobuf fields, which override earlier ones.
        """
        overrides = [
            _CHARACTER_MAP << 3 | 2,
            0,
            _ADDS_PREFIX << 3,
            0,
            _SQUEEZES_SPACES << 3,
            0,
        ]
        normalizer_spec = bytes([_NORMALIZER << 3 | 2, len(overrides), *overrides])
        return SentencePieceProcessor(model_proto=self.proto + normalizer_spec)

    def pieces(self) -> dict[str, tuple[int, float]]:
        """Return the id and score of each piece that can match text."""
        processor = self.processor()
        ids = self.normal_ids.tolist()
        texts = (
            piece.replace(_SPACE_SYMBOL, " ") for piece in processor.id_to_piece(ids)
        )
        return dict(zip(texts, zip(ids, processor.get_score(ids))))

    def piece_table(self) -> pa.Table:
        """Return ``piece, id`` rows with a unigram ``score``, or a BPE ``rank`` and boundary lifetimes."""
        pieces = self.pieces()
        ids, scores = zip(*pieces.values())
        columns = {"piece": list(pieces), "id": pa.array(ids, pa.int32())}
        if not self.is_bpe:
            return pa.table(columns | {"score": scores})
        ranks = 1 + np.unique(np.negative(scores), return_inverse=True)[1]
        if ranks.max() >= _INFINITE_RANK:
            raise ValueError(
                f"a BPE model may have at most {_INFINITE_RANK - 1} distinct scores"
            )
        rank_by_piece = dict(zip(pieces, ranks.tolist()))
        left, right = zip(
            *(_compute_boundary_lifetimes(piece, rank_by_piece) for piece in pieces)
        )
        return pa.table(
            columns | {"rank": ranks, "left": left, "right": right}
        ).drop_null()

    def byte_ids(self) -> list[int] | None:
        """Return the id of each byte, or None if the model does not use byte fallback."""
        processor = self.processor()
        ids = processor.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])
        return ids if all(processor.is_byte(ids)) else None


class PieceCodec:
    """Task-side helper that splits texts into words, post-processes ids and decodes them to text."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._processor = model.processor()
        self._is_cut = np.ones((256, 256), bool)
        self._is_cut[:, 0x80:0xC0] = False
        piece_bytes = np.frombuffer(
            b"\xff".join(map(str.encode, model.pieces())), np.uint8
        )
        self._is_cut[piece_bytes[:-1], piece_bytes[1:]] = False
        self._surfaces = pa.array(
            map(self._surface, range(len(self._processor))), pa.binary()
        )

    def words(self, texts: pa.Array) -> FragmentBatch:
        """Normalize texts and split them between characters that are never adjacent in a piece."""
        texts = texts.fill_null("")
        if not self._model.is_plain:
            texts = pa.array(
                [self._processor.normalize(text) for text in texts.to_pylist()]
            )
        elif self._model.adds_prefix:
            prefixed = pc.binary_replace_slice(texts, 0, 0, " ")
            texts = pc.if_else(pc.equal(texts, ""), texts, prefixed)
        return FragmentBatch.of(
            pc.replace_substring(texts, _SPACE_SYMBOL, " "), self._cuts
        )

    def segment_long(self, words: list[bytes]) -> pa.ListArray:
        """Encode normalized words that are too long for a lattice with the SentencePiece library."""
        ids = words and self._model.verbatim_processor().encode(words, num_threads=1)
        return pa.array(ids, pa.list_(pa.int32()))

    def merge_unknown(self, ids: pa.ListArray) -> pa.ListArray:
        """Collapse each run of consecutive unknown ids into one."""
        flat_ids = ids.flatten().to_numpy()
        offsets = lengths_to_offsets(list_lengths(ids))
        unknown_indices = np.flatnonzero(flat_ids == self._processor.unk_id())
        drop_indices = np.setdiff1d(
            unknown_indices[1:][np.diff(unknown_indices) == 1], offsets
        )
        lengths = np.diff(offsets - np.searchsorted(drop_indices, offsets))
        return to_list_array(np.delete(flat_ids, drop_indices), lengths)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text bytes, treating out-of-vocabulary ids as unknown."""
        unk_id = self._processor.unk_id()
        offsets = lengths_to_offsets(list_lengths(ids))
        flat_ids = ids.flatten().fill_null(unk_id).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._surfaces)), flat_ids, unk_id
        )
        data, byte_offsets = to_byte_buffer(self._surfaces.take(flat_ids))
        texts = from_byte_buffer(data, byte_offsets[offsets])
        if self._model.adds_prefix:
            unprefixed = pc.binary_replace_slice(texts, 0, 1, b"")
            texts = pc.if_else(pc.starts_with(texts, " "), unprefixed, texts)
        return pc.if_else(ids.is_valid(), texts, None)

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        byte_pairs = data.astype(np.uint16)
        byte_pairs[1:] |= byte_pairs[:-1] << 8
        return self._is_cut.ravel()[byte_pairs]

    def _surface(self, piece_id: int) -> bytes:
        piece = self._processor.id_to_piece(piece_id)
        if self._processor.is_byte(piece_id):
            return bytes.fromhex(piece[3:5])
        if self._processor.is_unknown(piece_id) or self._processor.is_control(piece_id):
            return self._processor.decode([piece_id]).encode()
        return piece.replace(_SPACE_SYMBOL, " ").encode()


def _compute_boundary_lifetimes(
    piece: str, ranks: dict[str, int]
) -> tuple[list[int] | None, list[int] | None]:
    """Return the lifetimes of the successive symbols at a piece's left and right boundaries.

    BPE builds a piece by applying merges in a fixed order; *time* is the worst (highest) merge rank
    so far. A lifetime packs the symbol's length, the time it is created, the time it is merged into
    a longer symbol, and the worst rank merged in between. Returns ``(None, None)`` if BPE cannot
    build the piece.
    """
    symbols = list(piece)
    time = 0
    lifetimes = ([], [])
    start_times, worst_ranks = [0, 0], [0, 0]
    while True:
        merge_ranks = [
            ranks.get(a + b, _INFINITE_RANK) for a, b in zip(symbols, symbols[1:])
        ] or [_INFINITE_RANK]
        pos = merge_ranks.index(rank := min(merge_ranks))
        if rank == _INFINITE_RANK and len(symbols) > 1:
            return None, None
        time = max(time, rank)
        for side, lifetime_ends in enumerate((pos == 0, pos + 2 >= len(symbols))):
            worst_ranks[side] = max(worst_ranks[side], rank)
            if lifetime_ends:
                fields = worst_ranks[side], time, start_times[side], len(symbols[-side])
                lifetimes[side].append(
                    sum(field << RANK_BITS * n for n, field in enumerate(fields))
                )
                start_times[side], worst_ranks[side] = time, 0
        if len(symbols) == 1:
            return lifetimes
        symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]


def _parse_protobuf_fields(message: bytes) -> list[tuple[int, int | bytes]]:
    """Parse a protobuf message into ``(field number, value)`` pairs."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        start = offset
        while message[offset] >= 0x80:
            offset += 1
        offset += 1
        return sum(
            (byte & 0x7F) << 7 * i for i, byte in enumerate(message[start:offset])
        )

    fields = []
    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            fields.append((field_number, read_varint()))
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            fields.append((field_number, message[offset : offset + size]))
            offset += size
    return fields
