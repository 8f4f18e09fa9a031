"""TF-IDF passage vectors and latent semantic analysis by randomised SVD (Halko, Martinsson and Tropp, 2011)."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from conclave.llm.corpus import total
from conclave.llm.words import Words, counts_to_offsets, places, raw, slice_batches
from conclave.runtime.tasks import to_matrix

STRIDE = 16
PASSAGE_WORDS = 2 * STRIDE
# Words are hashed into a fixed number of terms, which bounds the size of every broadcast table. Term 0 is padding.
TERMS = 1 << 18
OVERSAMPLING = 10

# In UTF-8, the no-break space and the Latin-1 symbols start with C2; dashes, quotes and other spaces with E2 80.
LATIN_SYMBOL_LEAD_BYTE = 0xC2
PUNCTUATION_PREFIX_BYTES = 0xE2, 0x80

# Tokenization rules for scripts without spaces. Each Chinese or Japanese character is a word, while Thai, Lao, Tibetan,
# Burmese and Khmer are split after their vowel signs and syllable marks.
UNSPACED_SCRIPT_REPLACEMENTS = {
    r"[\x{3000}-\x{3004}\x{3008}-\x{3020}\x{30FB}\x{FF01}-\x{FF0F}\x{FF1A}-\x{FF20}]": " ",
    r"[\p{Han}\p{Hiragana}\p{Katakana}]": r" \0 ",
    r"[\x{0E30}-\x{0E39}\x{0EB0}-\x{0EB9}\x{0F0B}\x{102B}-\x{1032}\x{17B6}-\x{17C5}]": r"\0 ",
}


def _alphanumeric_mask(data: np.ndarray) -> np.ndarray:
    mask = (
        ((data | 0x20) - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
        | (data >= 0x80)
    )
    symbol_starts = np.flatnonzero(data == LATIN_SYMBOL_LEAD_BYTE)
    punct_starts = np.flatnonzero(data == PUNCTUATION_PREFIX_BYTES[0])
    mask[symbol_starts[:, None] + np.arange(2)] = False
    mask[
        punct_starts[data[punct_starts + 1] == PUNCTUATION_PREFIX_BYTES[1], None]
        + np.arange(3)
    ] = False
    return mask


def hash_normalized_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return nonzero hashes of the lowercased alphanumeric tokens, and the token count of each text."""
    data, _ = raw(texts)
    if np.any((data >= 0xE0) & (data != PUNCTUATION_PREFIX_BYTES[0])):
        for pattern, replacement in UNSPACED_SCRIPT_REPLACEMENTS.items():
            texts = pc.replace_substring_regex(texts, pattern, replacement)
    words = Words.of(pc.utf8_lower(texts), _alphanumeric_mask)
    return words.hashes() | np.uint64(1), words.counts


def to_term_ids(word_hashes: np.ndarray) -> np.ndarray:
    return np.maximum(
        (word_hashes >> np.uint64(65 - TERMS.bit_length())).astype(np.int32),
        word_hashes != 0,
    )


def distinct_terms(word_hashes: np.ndarray) -> np.ndarray:
    """Return each row's term ids with duplicates replaced by padding, so repeated words cannot inflate similarity."""
    terms = np.sort(to_term_ids(word_hashes), axis=1)
    terms[:, 1:] *= terms[:, 1:] != terms[:, :-1]
    return terms


class Strides(NamedTuple):
    """Texts as zero-padded rows of ``STRIDE`` words. A passage is two consecutive rows, so passages overlap by half.

    An empty row follows each text, so no passage spans two texts.
    """

    words: np.ndarray
    text_of_row: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Strides":
        word_hashes, word_counts = hash_normalized_words(texts)
        row_counts = -(-word_counts // STRIDE) + 1
        padded = np.zeros(row_counts.sum() * STRIDE, np.uint64)
        padded[
            np.repeat(counts_to_offsets(row_counts)[:-1] * STRIDE, word_counts)
            + places(word_counts)
        ] = word_hashes
        return cls(
            padded.reshape(-1, STRIDE),
            np.repeat(np.arange(len(word_counts)), row_counts),
        )


def compute_idf(texts_df: DataFrame) -> np.ndarray:
    """Compute each term's IDF, treating every ``STRIDE`` words of ``text`` as a document. Padding gets an IDF of 0."""

    def count_document_frequencies(batch: pa.RecordBatch) -> np.ndarray:
        counts = np.zeros(TERMS, np.int64)
        for chunk in slice_batches([batch]):
            terms = distinct_terms(Strides.of(chunk["text"]).words)
            counts[1:] += np.bincount(terms.ravel(), minlength=TERMS)[1:]
            counts[0] += np.count_nonzero(terms.any(axis=1))
        return counts

    # Index 0, the padding term, holds the total number of non-empty strides.
    counts = total(texts_df, count_document_frequencies, (TERMS,))
    idf = np.log((counts[0] + 1) / (counts + 1)) + 1
    idf[0] = 0
    return idf.astype(np.float32)


def randomized_svd(
    passages_df: DataFrame,
    n_features: int,
    rank: int,
    power_steps: int = 1,
    seed: int = 0,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the top singular values and right singular vectors (as columns) of a sparse matrix A.

    A has ``n_features`` columns, and each row is stored as ``columns`` and ``values`` lists of length ``PASSAGE_WORDS``.
    Tasks multiply their rows locally and return only partial sums of about ``n_features * rank`` values.
    """
    sc = passages_df.sparkSession.sparkContext

    def multiply_by_gram_matrix(basis: np.ndarray) -> np.ndarray:
        broadcast_basis = sc.broadcast(basis)

        def compute_partial_product(batch: pa.RecordBatch) -> np.ndarray:
            entries = list(
                zip(
                    to_matrix(batch["columns"]).T,
                    to_matrix(batch["values"]).T[:, :, None],
                )
            )
            projected = sum(
                values * broadcast_basis.value[columns] for columns, values in entries
            )
            product = np.zeros_like(broadcast_basis.value)
            for columns, values in entries:
                np.add.at(product, columns, values * projected)
            return product

        product = total(passages_df, compute_partial_product, basis.shape)
        broadcast_basis.destroy()
        return product

    basis = np.random.default_rng(seed).normal(
        size=(n_features, min(n_features, rank + OVERSAMPLING))
    )
    for _ in range(power_steps):
        basis = np.linalg.qr(multiply_by_gram_matrix(basis))[0]
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ multiply_by_gram_matrix(basis))
    top_indices = np.flatnonzero(eigenvalues > 1e-9 * eigenvalues[-1])[::-1][:rank]
    return np.sqrt(eigenvalues[top_indices]), basis @ eigenvectors[:, top_indices]
