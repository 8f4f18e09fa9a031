"""Parse a SentencePiece model into a table of piece costs, and split text at boundaries that no piece spans."""

from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from conclave.errors import InvalidData
from conclave.llm.words import strings_from_buffers, raw
from conclave.runtime.tasks import to_list_array

SPACE_MARK = "▁"
UNKNOWN_TEXT = " ⁇ "
UNKNOWN_PENALTY = 10.0

# A merge key packs the rank, end position and length, with this many possible values for each of the last two.
# Keys sort in the order in which byte-pair encoding (BPE) applies merges.
POSITIONS = 256

# Field numbers and enum values from the model's protobuf schema.
PIECES, TRAINER, NORMALIZER = 1, 2, 3
PIECE_TYPE, USER_DEFINED = 3, 4
MODEL_TYPE, UNIGRAM, BPE, SPACE_AS_SUFFIX = 3, 1, 2, 24
CHARACTER_MAP, DUMMY_PREFIX, REMOVE_EXTRA_SPACES = 2, 3, 4


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the number and value of each field in a serialized protobuf message."""
    position = 0

    def read_varint() -> int:
        nonlocal position
        start = position
        while message[position] & 0x80:
            position += 1
        position += 1
        return sum(
            (byte & 0x7F) << 7 * i for i, byte in enumerate(message[start:position])
        )

    while position < len(message):
        field, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            position += size
            yield field, message[position - size : position]


def _byte_boundary_codes(data: np.ndarray) -> np.ndarray:
    """Encode each byte boundary from its two bytes, plus the next if the second starts a multibyte character."""
    codes = data[1:].astype(np.int32) << 8 | data[:-1]
    before_multibyte = np.flatnonzero(data[1:] >= 0xC0)
    codes[before_multibyte] |= (data[before_multibyte + 2] & 0x3F).astype(
        np.int32
    ) << 16
    return codes


class PieceModel:
    """A unigram or BPE model. Pieces are stored with plain spaces instead of ``SPACE_MARK``."""

    def __init__(self, content: bytes):
        self.processor = processor = SentencePieceProcessor(model_proto=content)
        self.content = content
        sections = dict(_fields(content))
        self.trainer, normalizer = (
            dict(_fields(sections.get(field, b""))) for field in (TRAINER, NORMALIZER)
        )
        self.is_bpe = self.trainer.get(MODEL_TYPE) == BPE
        self.adds_space = bool(normalizer.get(DUMMY_PREFIX, 1))
        self.rewrites = bool(
            normalizer.get(CHARACTER_MAP) or normalizer.get(REMOVE_EXTRA_SPACES, 1)
        )

        self.ids, self.byte_ids, surfaces = {}, {}, []
        for token_id, piece in enumerate(
            processor.id_to_piece(list(range(len(processor))))
        ):
            if processor.is_byte(token_id):
                self.byte_ids[int(piece[1:-1], 16)] = token_id
                surfaces.append(bytes.fromhex(piece[3:5]))
            elif processor.is_control(token_id) or processor.is_unknown(token_id):
                surfaces.append(
                    UNKNOWN_TEXT.encode() if processor.is_unknown(token_id) else b""
                )
            else:
                surfaces.append(piece.replace(SPACE_MARK, " ").encode())
                if not processor.is_unused(token_id):
                    self.ids[surfaces[-1].decode()] = token_id
        self.surfaces = pa.array(surfaces, pa.binary())

    def check_supported(self) -> None:
        piece_types = (
            dict(_fields(value)).get(PIECE_TYPE)
            for field, value in _fields(self.content)
            if field == PIECES
        )
        if self.trainer.get(MODEL_TYPE, UNIGRAM) not in (
            UNIGRAM,
            BPE,
        ) or self.trainer.get(SPACE_AS_SUFFIX):
            raise ValueError(
                "only unigram and byte-pair models with spaces before their words are supported"
            )
        if USER_DEFINED in piece_types:
            raise ValueError("models with user-defined symbols are not supported")

    @cached_property
    def costs(self) -> dict[str, float] | dict[str, list[int]]:
        """Cost per piece: its negated score or, for BPE, the keys of the merges that build it from characters."""
        costs = {
            piece: -self.processor.get_score(token_id)
            for piece, token_id in self.ids.items()
        }
        if not self.is_bpe:
            return costs
        ranks = dict(
            zip(costs, np.unique(list(costs.values()), return_inverse=True)[1].tolist())
        )
        return {
            piece: merges
            for piece in costs
            if (merges := _trace_bpe_merges(piece, ranks)) is not None
        }

    @cached_property
    def _inseparable(self) -> np.ndarray:
        """Lookup table by byte boundary code: true if the boundary falls inside a character or any piece."""
        is_internal = np.zeros((64, 256, 256), bool)
        is_internal[0, 0x80:0xC0] = True
        data, offsets = raw(pa.array(list(self.ids), pa.string()))
        is_internal.put(np.delete(_byte_boundary_codes(data), offsets[1:-1] - 1), True)
        return is_internal.ravel()

    def normalize(self, texts: pa.Array) -> pa.Array:
        if self.rewrites:
            normalized = [
                self.processor.normalize(text).replace(SPACE_MARK, " ")
                for text in texts.to_pylist()
            ]
            return pa.array(normalized, pa.string())
        prefixed = pc.binary_replace_slice(texts, 0, 0, " ")
        return (
            pc.if_else(pc.equal(texts, ""), texts, prefixed)
            if self.adds_space
            else texts
        )

    def split(self, texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
        """Normalize texts and split them into words that can be segmented independently with the same result."""
        data, offsets = raw(self.normalize(texts))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._inseparable.take(_byte_boundary_codes(data))
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return strings_from_buffers(data, boundaries), np.diff(
            np.searchsorted(boundaries, offsets)
        )

    @cached_property
    def _verbatim(self) -> SentencePieceProcessor:
        """Processor for already normalized text. Relies on appended protobuf fields overriding earlier ones."""
        identity_normalizer = bytes(
            [
                CHARACTER_MAP << 3 | 2,
                0,
                DUMMY_PREFIX << 3,
                0,
                REMOVE_EXTRA_SPACES << 3,
                0,
            ]
        )
        override = (
            bytes([NORMALIZER << 3 | 2, len(identity_normalizer)]) + identity_normalizer
        )
        return SentencePieceProcessor(model_proto=self.content + override)

    def encode_words(self, words: pa.StringArray) -> pa.ListArray:
        return pa.array(
            [self._verbatim.encode(word) for word in words.to_pylist()],
            pa.list_(pa.int32()),
        )

    def spell(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token ids to the bytes of its normalized text."""
        flat_ids = ids.flatten()
        if (
            flat_ids.null_count
            or len(flat_ids)
            and not 0
            <= pc.min(flat_ids).as_py()
            <= pc.max(flat_ids).as_py()
            < len(self.surfaces)
        ):
            raise InvalidData(f"ids must lie between 0 and {len(self.surfaces) - 1}")
        lengths = pc.fill_null(pc.list_value_length(ids), 0).to_numpy()
        return pc.binary_join(to_list_array(self.surfaces.take(flat_ids), lengths), b"")


def _trace_bpe_merges(piece: str, ranks: dict[str, int]) -> list[int] | None:
    """Return the keys of the BPE merges that build the piece from its characters, or None if it is unreachable."""
    boundaries, keys = list(range(len(piece) + 1)), []
    while len(boundaries) > 2:
        candidates = [
            (
                (ranks[piece[start:end]] * POSITIONS + end) * POSITIONS + end - start,
                middle,
            )
            for start, middle, end in zip(boundaries, boundaries[1:], boundaries[2:])
            if piece[start:end] in ranks
        ]
        if not candidates:
            return None
        key, middle = min(candidates)
        keys.append(key)
        boundaries.remove(middle)
    if keys != sorted(keys):
        raise ValueError(
            f"piece {piece!r} outranks its own parts, which no trained byte-pair model does"
        )
    return keys


@lru_cache(maxsize=2)
def load_model(content: bytes) -> PieceModel:
    """Parse the model and cache it for reuse by tasks on the same worker."""
    return PieceModel(content)
