"""Detect verbatim or paraphrased benchmark items in documents using latent semantic retrieval.

1. Compute IDF weights over all corpus and benchmark passages. A word counts once per benchmark passage, and once
   per half of a document passage.
2. Fit the latent space with a randomized SVD of the benchmark's TF-IDF passages. The corpus is not used for this:
   its leading components are its most common topics, onto which a rare test item projects to nearly zero.
3. Project every document passage into that space and compare it with the benchmark passages by cosine similarity.
4. Verify each candidate by the longest common subsequence (LCS) of words, both unweighted and weighted, so that
   stop words alone never produce a match. A lower threshold applies if the item's answer appears nearby.
5. Treat a long shared word n-gram as a match wherever it occurs in the item. N-grams are looked up by hash,
   independently of the latent space and of the item's passage boundaries.
6. Look up items shorter than ``MIN_WORDS`` words in the same way, as a single n-gram (see ``SearchConfig``).

Case and punctuation are ignored, and scripts without spaces are tokenized into characters or syllables. No text is
shuffled. The benchmark is split into index shards (``Shelf``) with a bounded number of passages. Each has its own
latent space, so the rank is sufficient for any benchmark size. Each corpus scan searches as many shards as fit in
the broadcast size limit.

Null and empty texts never match. Each row is searched independently and must fit in one task, and other columns are
ignored. Rows with the same id share their matches. Rows and items with a null id cannot be reported and are
skipped. An empty benchmark produces no matches, and an empty corpus produces no rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnotnull,
    lit,
    pmod,
    when,
    xxhash64,
)

from conclave.llm.corpus import sanitize_text, texts, exclude_ids
from conclave.llm.latent import (
    PASSAGE_WORDS,
    STRIDE,
    TERMS,
    Strides,
    distinct_terms,
    compute_idf,
    hash_normalized_words,
    randomized_svd,
    to_term_ids,
)
from conclave.llm.words import counts_to_offsets, hash_ngrams, places, slice_batches
from conclave.runtime.scratch import Scratch
from conclave.runtime.tasks import (
    map_batches,
    map_partitions,
    to_matrix,
    to_record_batch,
)
from conclave.runtime.workspace import create_small_dataframe

MIN_WORDS = 5
MIN_PHRASE_WORDS = 3
CLOSING_WORDS = 5
MAX_ANSWER_DISTANCE = 3 * PASSAGE_WORDS
BATCH_ROWS = 512
CANDIDATE_BATCH_SIZE = 2048

_MATCH_SCHEMA = "doc_id long, item_id long, passage int, cosine double, overlap double, answer_found boolean, route string"


@dataclass(frozen=True)
class SearchConfig:
    """Configuration for the contamination search.

    ``candidate_cosine`` is the candidate threshold, relative to the cosine of a verbatim copy in the same context.
    ``overlap`` is the fraction of a benchmark passage that must match in order; ``overlap_with_answer`` applies if
    the answer is nearby. Without the answer, at least ``common_words`` words must match, or all of a shorter passage.
    An exact n-gram of ``run_words`` words matches regardless of overlap if its distinct words have a total weight of
    at least ``run_weight * run_words`` times its passage's mean word weight. These weights are squared, as in a cosine.

    An item of three or four words matches wherever it appears verbatim, if its words carry at least ``phrase_bits``
    bits of information. Shorter or more common items occur by chance, so they must match the entire text.
    ``scan_bytes`` limits the total size of the index shards broadcast for one scan.
    """

    rank: int = 192
    shelf_passages: int = 2048
    candidate_cosine: float = 0.35
    overlap: float = 0.6
    overlap_with_answer: float = 0.5
    common_words: int = 11
    seed: int = 0
    run_words: int = 13
    run_weight: float = 0.5
    phrase_bits: float = 16.0
    scan_bytes: int = 256 << 20


def _split_passages(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    """Split items evenly into passages of at most ``PASSAGE_WORDS`` words with 50% overlap.

    Returns ``item_id, passage, words, reach, answer``. ``reach`` is the passage extended to the end of the last
    n-gram that starts in it.
    """

    def pad(words: np.ndarray, extra: int = 0) -> np.ndarray:
        return np.pad(words, (0, PASSAGE_WORDS + extra - len(words))).view(np.int64)

    def tokenize(column: pa.Array) -> list[np.ndarray]:
        words, counts = hash_normalized_words(column)
        return np.split(words, counts_to_offsets(counts)[1:-1])

    def split_items(batch: pa.RecordBatch):
        for item_id, words, answer in zip(
            batch["item_id"].to_numpy(),
            tokenize(batch["text"]),
            tokenize(batch["answer"]),
        ):
            if len(words):
                offsets = counts_to_offsets(
                    [
                        len(part)
                        for part in np.array_split(
                            words, -(-len(words) // PASSAGE_WORDS)
                        )
                    ]
                )
                offsets = np.union1d(offsets, (offsets[:-1] + offsets[1:]) // 2)
                spans, extra = (
                    list(zip(offsets, offsets[2:])) or [(0, 1)],
                    ngram_size - 1,
                )
                answer = (
                    answer[-PASSAGE_WORDS:]
                    if len(answer)
                    else words[2 * CLOSING_WORDS :][-CLOSING_WORDS:]
                )
                yield to_record_batch(
                    item_id=np.full(len(spans), item_id),
                    passage=np.arange(len(spans), dtype=np.int32),
                    words=np.array([pad(words[start:end]) for start, end in spans]),
                    reach=np.array(
                        [pad(words[start : end + extra], extra) for start, end in spans]
                    ),
                    answer=np.tile(pad(answer), (len(spans), 1)),
                )

    answer = sanitize_text("answer") if "answer" in benchmark.columns else lit("")
    items = benchmark.select(
        col("item_id").cast("long"),
        sanitize_text().alias("text"),
        answer.alias("answer"),
    )
    schema = "item_id long, passage int, words array<long>, reach array<long>, answer array<long>"
    return map_batches(items.dropna(subset="item_id").distinct(), split_items, schema)


def weighted_lcs_scores(
    passages: np.ndarray, word_weights: np.ndarray, regions: np.ndarray
) -> np.ndarray:
    """Return the maximum total weight of a common word subsequence for each row's passage and region."""
    scores = np.zeros((len(regions), regions.shape[1] + 1), np.float32)
    for word, weight in zip(passages.T[:, :, None], word_weights.T[:, :, None]):
        match_scores = (scores[:, :-1] + weight) * (regions == word)
        scores[:, 1:] = np.maximum.accumulate(
            np.maximum(scores[:, 1:], match_scores), axis=1
        )
    return scores[:, -1]


def _hash_ngrams(words: np.ndarray, length: int) -> np.ndarray:
    """Hash the n-gram starting at each word of the flattened array."""
    return hash_ngrams(words.ravel(), np.array([words.size]), length)[length - 1 :]


class Runs(NamedTuple):
    """Index of fixed-length n-grams: their sorted hashes and the benchmark passages they start in."""

    length: int
    hashes: np.ndarray
    passages: np.ndarray

    @classmethod
    def of(
        cls,
        reach: np.ndarray,
        passages: np.ndarray,
        starts: np.ndarray | int,
        length: int,
    ) -> "Runs":
        hashes = _hash_ngrams(reach, length)[passages * reach.shape[1] + starts]
        order = np.argsort(hashes)
        return cls(length, hashes[order], passages[order])

    def find(self, strides: Strides) -> tuple[np.ndarray, np.ndarray]:
        """Return the start row and benchmark passage for every occurrence of an indexed n-gram."""
        hashes = _hash_ngrams(strides.words, self.length)
        lower_bounds = np.searchsorted(self.hashes, hashes)
        starts = np.flatnonzero(self.hashes.take(lower_bounds, mode="clip") == hashes)
        counts = (
            np.searchsorted(self.hashes, hashes[starts], "right") - lower_bounds[starts]
        )
        return (
            np.repeat(starts // STRIDE, counts),
            self.passages[np.repeat(lower_bounds[starts], counts) + places(counts)],
        )


def _select_exact_match_ngrams(
    words: np.ndarray, reach: np.ndarray, weights: np.ndarray, search: SearchConfig
) -> list[Runs]:
    """Build exact-match indexes for long n-grams that meet the weight threshold and for entire short items."""
    ngrams = sliding_window_view(reach, search.run_words, axis=1)
    lengths = np.count_nonzero(words, axis=1)
    passages, starts = np.nonzero(ngrams[:, :, -1])
    mean_weights = weights[to_term_ids(words)].sum(axis=1) / lengths
    ngram_weights = weights[distinct_terms(ngrams[passages, starts])].sum(axis=1)
    meets_threshold = (
        ngram_weights >= search.run_weight * search.run_words * mean_weights[passages]
    )
    indexes = [
        Runs.of(
            reach, passages[meets_threshold], starts[meets_threshold], search.run_words
        )
    ]
    indexes += [
        Runs.of(reach, np.flatnonzero(lengths == length), 0, length)
        for length in range(1, MIN_WORDS)
    ]
    return [index for index in indexes if len(index.hashes)]


class Shelf(NamedTuple):
    """A benchmark index shard, broadcast to tasks: passages with their latent space and n-gram indexes."""

    items: np.ndarray
    numbers: np.ndarray
    words: np.ndarray
    answers: np.ndarray
    weights: np.ndarray
    column_of_term: np.ndarray
    term_vectors: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    runs: list[Runs]

    @classmethod
    def of(
        cls, passages: DataFrame, weights: np.ndarray, search: SearchConfig
    ) -> "Shelf | None":
        table = passages.toArrow()
        if not table.num_rows:
            return None
        words, reach, answers = (
            to_matrix(table[name]).view(np.uint64)
            for name in ("words", "reach", "answer")
        )
        terms = distinct_terms(words)
        vocabulary = np.union1d(terms, [0])
        column_of_term = np.zeros(TERMS, np.int32)
        column_of_term[vocabulary] = np.arange(len(vocabulary))
        column_weights = weights[vocabulary]

        def to_unit_vectors(batch: pa.RecordBatch):
            columns = np.searchsorted(
                vocabulary, distinct_terms(to_matrix(batch["words"]).view(np.uint64))
            )
            values = column_weights[columns].astype(np.float64)
            yield to_record_batch(
                columns=columns,
                values=values / np.linalg.norm(values, axis=1, keepdims=True),
            )

        with Scratch(passages.sparkSession, "latent-space") as scratch:
            tfidf = scratch.table(
                map_batches(
                    passages,
                    to_unit_vectors,
                    "columns array<long>, values array<double>",
                )
            )
            basis = randomized_svd(
                tfidf, len(vocabulary), search.rank, seed=search.seed
            )[1]
        term_vectors = (column_weights[:, None] * basis).astype(np.float32)
        norms = np.linalg.norm(weights[terms], axis=1)
        vectors = (
            sum(term_vectors[columns] for columns in column_of_term[terms].T)
            / norms[:, None]
        )
        passage_keys = table["item_id"].to_numpy(), table["passage"].to_numpy()
        # An infinite norm excludes short items from cosine-based retrieval.
        norms[np.count_nonzero(words, axis=1) < MIN_WORDS] = np.inf
        latent = term_vectors, vectors.astype(np.float32), norms.astype(np.float32)
        ngram_indexes = _select_exact_match_ngrams(
            words, reach, np.square(weights), search
        )
        return cls(
            *passage_keys,
            words,
            answers,
            weights,
            column_of_term,
            *latent,
            ngram_indexes,
        )

    @property
    def nbytes(self) -> int:
        return sum(
            getattr(field, "nbytes", 0)
            for fields in (self, *self.runs)
            for field in fields
        )

    def shared_runs(self, strides: Strides) -> np.ndarray:
        """Return the sorted (row, passage) pairs where a shared n-gram starts, as ``row * num_passages + passage``."""
        pair_keys = (
            rows * len(self.items) + passages
            for rows, passages in (index.find(strides) for index in self.runs)
        )
        return np.unique(np.concatenate([np.zeros(0, np.int64), *pair_keys]))

    def candidates(
        self, strides: Strides, min_relative_cosine: float, runs: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of candidate pairs that are similar by cosine or listed in ``runs``, as arrays of document
        passage start rows, benchmark passages, cosines, similarity flags and shared n-gram flags.
        """
        terms = distinct_terms(strides.words)
        squared_norms = np.square(self.weights[terms]).sum(axis=1)
        norms = np.sqrt(squared_norms[:-1] + squared_norms[1:])
        columns = self.column_of_term[terms]
        # Projection retains only part of each benchmark passage's norm. Rescale so an exact copy has cosine 1.
        projected_norms = np.maximum(np.linalg.norm(self.vectors, axis=1), 1e-6)
        targets = (self.vectors / projected_norms[:, None] ** 2).T
        for start in range(0, len(norms), BATCH_ROWS):
            rows = columns[start : start + BATCH_ROWS + 1]
            stride_vectors = np.zeros((len(rows), len(targets)), np.float32)
            for column in rows.T:
                stride_vectors += self.term_vectors.take(column, axis=0)
            latent = stride_vectors[:-1] + stride_vectors[1:]
            batch_norms = norms[start : start + BATCH_ROWS]
            products = latent @ targets
            candidate_rows = np.flatnonzero(
                products.max(axis=1) >= min_relative_cosine * self.norms.min()
            )
            candidate_rows = candidate_rows[squared_norms[start + candidate_rows] > 0]
            # A copy's cosine is the benchmark passage norm divided by the document passage norm, which cancels here.
            row, passage = np.nonzero(
                products[candidate_rows] >= min_relative_cosine * self.norms
            )
            offset = start * len(self.items)
            ngram_pairs = (
                runs[slice(*np.searchsorted(runs, [offset, offset + products.size]))]
                - offset
            )
            pairs = np.union1d(
                similar_pairs := candidate_rows[row] * len(self.items) + passage,
                ngram_pairs,
            )
            row, passage = np.divmod(pairs, len(self.items))
            cosines = products[row, passage] / np.maximum(
                batch_norms[row],
                np.linalg.norm(latent[row], axis=1) / projected_norms[passage],
            )
            yield start + row, passage, cosines, np.isin(pairs, similar_pairs), np.isin(
                pairs, ngram_pairs
            )

    def overlaps(
        self, strides: Strides, rows: np.ndarray, passages: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each candidate's LCS length and the smaller of its unweighted and weighted overlap ratios."""
        words = self.words[passages]
        lengths = np.count_nonzero(words, axis=1)
        offsets = np.arange(-PASSAGE_WORDS, 2 * PASSAGE_WORDS)
        regions = _words_at_offsets(strides, rows, offsets)
        regions[
            (offsets < -lengths[:, None])
            | (offsets >= PASSAGE_WORDS + lengths[:, None])
        ] = 0
        word_weights = self.weights[to_term_ids(words)]
        lcs_lengths = weighted_lcs_scores(words, words != 0, regions)
        return lcs_lengths, np.minimum(
            lcs_lengths / lengths,
            weighted_lcs_scores(words, word_weights, regions)
            / word_weights.sum(axis=1),
        )

    def answered(
        self, strides: Strides, rows: np.ndarray, passages: np.ndarray
    ) -> np.ndarray:
        """Return whether the item's answer appears verbatim within ``MAX_ANSWER_DISTANCE`` words of each candidate."""
        regions = _words_at_offsets(
            strides,
            rows,
            np.arange(-MAX_ANSWER_DISTANCE, MAX_ANSWER_DISTANCE + 2 * PASSAGE_WORDS),
        )
        answers = self.answers[passages][:, None, :]
        word_matches = (
            sliding_window_view(regions, PASSAGE_WORDS, axis=1) == answers
        ) | (answers == 0)
        return word_matches.all(axis=2).any(axis=1) & (answers[:, 0, 0] != 0)

    def beyond_chance(
        self, strides: Strides, rows: np.ndarray, passages: np.ndarray, min_bits: float
    ) -> np.ndarray:
        """Return whether each candidate passage is too long or rare to match by chance, or spans the entire text."""
        words = self.words[passages]
        lengths = np.count_nonzero(words, axis=1)
        # IDF = 1 + log(total strides / strides containing the word).
        bits = (
            self.weights[to_term_ids(words)].sum(axis=1)
            + lengths * (np.log(STRIDE) - 1)
        ) / np.log(2)
        text_lengths = np.bincount(
            strides.text_of_row, np.count_nonzero(strides.words, axis=1)
        )[strides.text_of_row[rows]]
        return (
            (lengths >= MIN_WORDS)
            | ((lengths >= MIN_PHRASE_WORDS) & (bits >= min_bits))
            | (lengths == text_lengths)
        )

    def matches(
        self, doc_ids: pa.Array, strides: Strides, search: SearchConfig
    ) -> Iterator[pa.RecordBatch]:
        ngram_pairs = self.shared_runs(strides)
        candidates = [
            np.concatenate(parts)
            for parts in zip(
                *self.candidates(strides, search.candidate_cosine, ngram_pairs)
            )
        ]
        for start in range(
            0, len(candidates[0]) if candidates else 0, CANDIDATE_BATCH_SIZE
        ):
            rows, passages, cosines, is_similar, shares_ngram = (
                array[start : start + CANDIDATE_BATCH_SIZE] for array in candidates
            )
            lcs_lengths, overlaps = self.overlaps(strides, rows, passages)
            min_lengths = np.minimum(
                search.common_words, np.count_nonzero(self.words[passages], axis=1)
            )
            is_copy = (overlaps >= search.overlap) & (lcs_lengths >= min_lengths)
            answer_found = overlaps >= search.overlap_with_answer
            answer_found[answer_found] = self.answered(
                strides, rows[answer_found], passages[answer_found]
            )
            is_match = (is_copy | answer_found | shares_ngram) & self.beyond_chance(
                strides, rows, passages, search.phrase_bits
            )
            yield to_record_batch(
                doc_id=doc_ids.take(strides.text_of_row[rows]),
                item_id=self.items[passages],
                passage=self.numbers[passages],
                cosine=cosines.astype(np.float64).round(4),
                overlap=overlaps.astype(np.float64).round(4),
                answer_found=answer_found,
                route=np.where(
                    is_similar & (is_copy | answer_found), "retrieval", "lookup"
                ),
            ).filter(is_match)


def _words_at_offsets(
    strides: Strides, rows: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the words at ``offsets`` from the start of each row, with 0 for positions outside the row's text."""
    positions = rows[:, None] * STRIDE + offsets
    clipped = positions.clip(0, strides.words.size - 1)
    same_text = (positions == clipped) & (
        strides.text_of_row[clipped // STRIDE] == strides.text_of_row[rows, None]
    )
    return strides.words.ravel()[clipped] * same_text


def _iter_index_batches(
    passages: DataFrame, weights: np.ndarray, search: SearchConfig
) -> Iterator[list[Shelf]]:
    """Yield index shards in batches of at most ``scan_bytes``. A shard that exceeds the limit gets its own batch."""
    num_shards, batch = -(-passages.count() // search.shelf_passages), []
    for shard_id in range(num_shards):
        shard_passages = passages.filter(
            pmod(xxhash64("item_id", "passage", "words"), lit(num_shards)) == shard_id
        )
        if shard := Shelf.of(shard_passages, weights, search):
            if batch and sum(s.nbytes for s in (*batch, shard)) > search.scan_bytes:
                yield batch
                batch = []
            batch.append(shard)
    if batch:
        yield batch


def _best() -> list[Column]:
    return [
        F.max(name).alias(name)
        for name in ("overlap", "cosine", "answer_found", "route")
    ]


def find_matches(
    docs: DataFrame, benchmark: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return ``doc_id, item_id, n_passages, overlap, cosine, answer_found, route`` per matching document and item.

    ``benchmark`` has ``item_id``, ``text`` and optionally ``answer``. If an item has no answer, its last
    ``CLOSING_WORDS`` words are used instead. ``overlap`` and ``cosine`` are the maxima over the item's passages.
    ``route`` is ``retrieval`` for a verified latent space match, and ``lookup`` if only the n-gram lookup found it.
    """
    spark = docs.sparkSession
    corpus = texts(docs).dropna(subset="doc_id")
    with Scratch(spark, "decontamination") as scratch:
        passages = scratch.table(_split_passages(benchmark, search.run_words))
        weights = compute_idf(
            corpus.select("text").union(benchmark.select(sanitize_text()))
        )
        match_dfs = [create_small_dataframe(_MATCH_SCHEMA, [])]
        for broadcast_shards in map(
            spark.sparkContext.broadcast, _iter_index_batches(passages, weights, search)
        ):

            def scan_partition(batches, broadcast_shards=broadcast_shards):
                for batch in slice_batches(batches):
                    strides = Strides.of(batch["text"])
                    for shard in broadcast_shards.value:
                        yield from shard.matches(batch["doc_id"], strides, search)

            match_dfs.append(
                scratch.table(map_partitions(corpus, scan_partition, _MATCH_SCHEMA))
            )
            broadcast_shards.destroy()
        pairs = reduce(DataFrame.union, match_dfs).groupBy("doc_id", "item_id")
        return scratch.result(
            pairs.agg(count_distinct("passage").alias("n_passages"), *_best())
        )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return ``doc_id, contaminated, n_items`` and the maximum ``overlap, cosine, answer_found, route`` for each row.

    Rows with a null id are not searched, so their ``contaminated`` flag is null.
    """
    matches = (
        find_matches(docs, benchmark, search)
        .groupBy("doc_id")
        .agg(count("*").alias("n_items"), *_best())
    )
    contaminated = when(isnotnull("doc_id"), isnotnull("n_items")).alias("contaminated")
    flagged = (
        docs.select("doc_id")
        .join(matches, "doc_id", "left")
        .select("doc_id", contaminated, *matches.columns[1:])
    )
    return flagged.fillna(
        {"n_items": 0, "overlap": 0.0, "cosine": 0.0, "answer_found": False}
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return the rows that match no benchmark item, unchanged. Rows with a null id are not searched, so are dropped."""
    return exclude_ids(
        docs.filter(isnotnull("doc_id")),
        find_matches(docs, benchmark, search).select("doc_id"),
    )
