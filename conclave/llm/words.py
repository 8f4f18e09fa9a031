"""Vectorized word splitting and word/n-gram hashing for Arrow columns, without creating a Python object per word."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 1 << 20
LONG_WORD_BYTES = 64

# SplitMix64 constants.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def places(counts: np.ndarray) -> np.ndarray:
    """Return each element's index within its run, given the lengths of consecutive runs."""
    return np.arange(counts.sum()) - np.repeat(counts_to_offsets(counts)[:-1], counts)


def raw(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets, in the ``counts_to_offsets`` format."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def strings_from_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield row-aligned slices with about ``target_bytes`` of ``text`` each, to limit the size of derived arrays."""
    for batch in batches:
        byte_offsets = raw(batch["text"])[1][:-1] + np.arange(batch.num_rows)
        boundaries = [
            0,
            *(np.flatnonzero(np.diff(byte_offsets // target_bytes)) + 1),
            batch.num_rows,
        ]
        for start, end in zip(boundaries, boundaries[1:]):
            yield batch.slice(start, end - start)


def not_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace (space, tab, LF, VT, FF or CR)."""
    return (data != 0x20) & (data - np.uint8(0x09) > 4)


def _mix(values: np.ndarray) -> np.ndarray:
    for shift, multiplier in zip((30, 27), MIX_MULTIPLIERS):
        values ^= values >> np.uint64(shift)
        values *= multiplier
    values ^= values >> np.uint64(31)
    return values


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    hashes = lengths.astype(np.uint64) * GOLDEN_RATIO_64
    active_idx = np.flatnonzero(lengths <= LONG_WORD_BYTES)
    for offset in range(0, LONG_WORD_BYTES, 8):
        remaining = lengths[active_idx] - offset
        chunks = uint64_view[starts[active_idx] + offset] << (
            8 * np.maximum(8 - remaining, 0)
        ).astype(np.uint64)
        hashes[active_idx] = _mix(hashes[active_idx] ^ chunks)
        active_idx = active_idx[remaining > 8]
    for i in np.flatnonzero(lengths > LONG_WORD_BYTES):
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : starts[i] + lengths[i]])
    return hashes


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string, deterministic across machines."""
    data, offsets = raw(strings)
    return _hash_spans(data, offsets[:-1], np.diff(offsets))


class Words(NamedTuple):
    """Byte spans of the words in a batch of texts, with the word count of each text."""

    data: np.ndarray
    inside: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array,
        is_word_byte: Callable[[np.ndarray], np.ndarray] = not_space,
    ) -> "Words":
        data, offsets = raw(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
        )
        word_mask = is_word_byte(data)
        boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
        starts = boundaries[::2].copy()
        return cls(
            data,
            word_mask,
            starts,
            boundaries[1::2] - starts,
            np.diff(np.searchsorted(starts, offsets)),
        )

    def hashes(self) -> np.ndarray:
        return _hash_spans(self.data, self.starts, self.lengths)

    def strings(self) -> pa.StringArray:
        return strings_from_buffers(
            self.data[self.inside], counts_to_offsets(self.lengths)
        )


def hash_ngrams(word_hashes: np.ndarray, counts: np.ndarray, order: int) -> np.ndarray:
    """Hash the n-gram ending at each word, left-padding n-grams at the start of a text."""
    text_starts = counts_to_offsets(counts)[:-1][counts > 0]
    hashes = word_hashes
    for _ in range(order - 1):
        prefix_hashes = np.roll(hashes, 1)
        prefix_hashes[text_starts] = GOLDEN_RATIO_64
        hashes = prefix_hashes * MIX_MULTIPLIERS[0] + word_hashes
    return hashes
