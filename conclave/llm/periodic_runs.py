"""Detect consecutively repeated word sequences (periodic runs) using block convolution.

A *run* is a maximal span of words with smallest period q whose length is at least ``min_words`` and at least
``min_repeats`` times q. Words are split on ASCII whitespace and compared exactly.

1. At each dyadic scale, split the text into blocks small enough that any run with a period at that scale must contain
   a full block and its repetition.
2. Use a number-theoretic transform to compute the squared differences between each block and every position in the
   window that follows it. Each match *seeds* a run whose period is the match's distance from the block.
3. Extend the seeds in both directions. Hashes only bound the search; runs are verified word by word.

The worst-case cost for n words is O(n log² n). Rows are processed independently in a single map, so there is no
shuffle and ids may be null or duplicated. Other columns are ignored, and each text must fit in a single task. A null
text is treated as empty and has no runs. Empty input returns no rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, coalesce, get, when

from conclave.functions.draws import splitmix64
from conclave.llm import ntt
from conclave.llm.corpus import sanitize_text, texts
from conclave.llm.words import (
    GOLDEN_RATIO_64,
    Words,
    counts_to_offsets,
    strings_from_buffers,
    places,
    slice_batches,
)
from conclave.runtime.tasks import (
    batch_function,
    map_partitions,
    to_list_array,
    to_record_batch,
)

BATCH_CELLS = 1 << 14

_RESULT_SCHEMA = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


@dataclass(frozen=True)
class RunRule:
    """Minimum word count and number of repeats for a span to qualify as a run."""

    min_words: int = 24
    min_repeats: int = 3

    def __post_init__(self):
        if self.min_repeats < 2:
            raise ValueError(
                f"a run repeats at least twice, not {self.min_repeats} times"
            )

    def least_length(self, period):
        return np.maximum(self.min_words, self.min_repeats * period)

    def scales(self, word_count: int) -> Iterator[tuple[int, int]]:
        """Yield ``(period_offset, block_size)`` pairs, each covering the ``block_size`` periods after the offset."""
        period_offset = 0
        while self.least_length(period_offset + 1) <= word_count:
            # Minimum number of words in such a run that recur one period later.
            min_overlap = (
                int(self.least_length(period_offset + 1))
                * (self.min_repeats - 1)
                // self.min_repeats
            )
            block_size = min(
                1 << ((min_overlap + 1) // 2).bit_length() - 1, ntt.LONGEST // 2
            )
            yield period_offset, block_size
            period_offset += block_size


class Stretches(NamedTuple):
    """Word spans from ``starts`` to ``ends`` (exclusive) that repeat every ``periods`` words."""

    starts: np.ndarray
    ends: np.ndarray
    periods: np.ndarray

    def take(self, mask: np.ndarray) -> "Stretches":
        return Stretches(*(values[mask] for values in self))


class EncodedTexts:
    """Concatenated texts whose words are dictionary-encoded as integers."""

    def __init__(self, words: np.ndarray, counts: np.ndarray):
        self.words = words
        self.counts = counts
        self.edges = counts_to_offsets(counts)
        self.residues = ntt.reduce_mod_prime(words.astype(np.float64))

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.edges, positions, side="right") - 1

    def seeds(
        self, period_offset: int, block_size: int, thresholds: RunRule
    ) -> Stretches:
        """Return spans from each block through its matches, keeping the first of adjacent blocks with equal periods."""
        block_counts = np.where(
            self.counts >= thresholds.least_length(period_offset + 1),
            (self.counts - period_offset - 1) // block_size,
            0,
        )
        starts = np.repeat(self.edges[:-1], block_counts) + block_size * places(
            block_counts
        )
        offsets = np.arange(2 * block_size)[:, None]
        batch_size = max(1, BATCH_CELLS // (2 * block_size))
        is_match = np.empty((block_size, len(starts)), bool)
        for i in range(0, len(starts), batch_size):
            indices = offsets + starts[i : i + batch_size]
            windows = self.residues.take(indices + (period_offset + 1), mode="clip")
            is_match[:, i : i + batch_size] = (
                ntt.squared_differences(self.residues[indices[:block_size]], windows)[
                    :block_size
                ]
                == 0
            )

        shift, block = np.nonzero(is_match)
        candidates = Stretches(
            starts[block],
            starts[block] + block_size + period_offset + 1 + shift,
            period_offset + 1 + shift,
        )
        candidates = candidates.take(
            candidates.ends <= self.edges[self.text_at(candidates.starts) + 1]
        )
        candidates = candidates.take(
            self._might_repeat(candidates.starts, block_size, candidates.periods)
        )
        is_continuation = np.zeros(len(candidates.starts), bool)
        is_continuation[1:] = (np.diff(candidates.starts) == block_size) & (
            np.diff(candidates.periods) == 0
        )
        return candidates.take(~is_continuation)

    @cached_property
    def _fingerprints(self) -> tuple[np.ndarray, np.ndarray]:
        """Powers of the hash base and polynomial hashes of all prefixes, modulo 2**64."""
        powers = np.cumulative_prod(
            np.full(len(self.words), GOLDEN_RATIO_64), include_initial=True
        )
        return powers, np.cumulative_sum(
            splitmix64(self.words) * powers[:-1], include_initial=True
        )

    def _might_repeat(
        self, starts: np.ndarray, lengths, periods: np.ndarray
    ) -> np.ndarray:
        """Check by hash whether each span recurs a period later. May give false positives but no false negatives."""
        if not len(starts):
            return np.zeros(0, bool)
        (powers, prefix_hashes), shifted_starts = self._fingerprints, starts + periods
        span_hashes = prefix_hashes[starts + lengths] - prefix_hashes[starts]
        return (
            span_hashes * powers[periods]
            == prefix_hashes[shifted_starts + lengths] - prefix_hashes[shifted_starts]
        )

    def reach(self, seeds: Stretches) -> Stretches:
        """Find outer bounds for the periodic span around each seed using binary search."""

        def find_max_extension(limits: np.ndarray, predicate) -> np.ndarray:
            low, high = np.zeros_like(limits), limits
            while (low < high).any():
                middle = (low + high + 1) // 2
                is_match = predicate(middle)
                low = np.where(is_match, middle, low)
                high = np.where(is_match, high, middle - 1)
            return low

        (starts, ends, periods), text_indices = seeds, self.text_at(seeds.starts)
        left = find_max_extension(
            starts - self.edges[text_indices],
            lambda n: self._might_repeat(starts - n, n, periods),
        )
        right = find_max_extension(
            self.edges[text_indices + 1] - ends,
            lambda n: self._might_repeat(ends - periods, n, periods),
        )
        return Stretches(starts - left, ends + right, periods)

    def runs(self, thresholds: RunRule) -> Stretches:
        """Return all runs, ordered by start and then period."""
        period_by_span = {}
        for period_offset, block_size in thresholds.scales(self.counts.max(initial=0)):
            bounds = self.reach(self.seeds(period_offset, block_size, thresholds))
            bounds = bounds.take(
                bounds.ends - bounds.starts >= thresholds.least_length(bounds.periods)
            )
            # Periods are visited in ascending order, so each span is recorded with its smallest period.
            for start, end, period in zip(*(values.tolist() for values in bounds)):
                if (start, end) not in period_by_span:
                    for run in self._confirmed(
                        start, end, period, thresholds.least_length(period)
                    ):
                        period_by_span.setdefault(run, period)
        sorted_runs = sorted(
            (start, period, end) for (start, end), period in period_by_span.items()
        )
        starts, periods, ends = np.array(sorted_runs, np.int64).reshape(-1, 3).T
        return Stretches(starts, ends, periods)

    def _confirmed(
        self, start: int, end: int, period: int, min_length: int
    ) -> list[tuple[int, int]]:
        """Return spans of at least ``min_length`` words within the bounds that repeat exactly with this period."""
        mismatches = start + np.flatnonzero(
            self.words[start : end - period] != self.words[start + period : end]
        )
        breaks = [start - 1, *mismatches.tolist(), end - period]
        return [
            (prev + 1, stop + period)
            for prev, stop in zip(breaks, breaks[1:])
            if stop + period - prev > min_length
        ]


def _find_batch_runs(batch: pa.RecordBatch, thresholds: RunRule) -> pa.RecordBatch:
    tokenized = Words.of(batch["text"])
    words = tokenized.strings()
    sequences = EncodedTexts(
        words.dictionary_encode().indices.to_numpy(), tokenized.counts
    )
    (starts, ends, periods), offsets = sequences.runs(thresholds), sequences.edges

    text_indices = sequences.text_at(starts)
    runs = pa.StructArray.from_arrays(
        [starts - offsets[text_indices], ends - starts, periods],
        ["start", "length", "period"],
    )
    coverage_deltas = np.bincount(
        starts + periods, minlength=len(words) + 1
    ) - np.bincount(ends, minlength=len(words) + 1)
    keep_mask = np.cumsum(coverage_deltas[:-1]) == 0
    return to_record_batch(
        doc_id=batch["doc_id"],
        n_words=tokenized.counts,
        runs=to_list_array(runs, np.bincount(text_indices, minlength=batch.num_rows)),
        collapsed=pc.binary_join(
            to_list_array(
                words.filter(keep_mask), np.diff(counts_to_offsets(keep_mask)[offsets])
            ),
            " ",
        ),
    )


def find_runs(docs: DataFrame, thresholds: RunRule = RunRule()) -> DataFrame:
    """Return ``doc_id, n_words, runs, collapsed`` for each row.

    ``runs`` lists ``start, length, period`` in words, ordered by start and then period; runs may overlap and nest.
    ``collapsed`` drops the words after the first period of each run and joins the rest with single spaces.
    """
    return map_partitions(
        texts(docs),
        lambda batches: (
            _find_batch_runs(batch, thresholds) for batch in slice_batches(batches)
        ),
        _RESULT_SCHEMA,
    )


def _collapse_repeated_words(column: pa.Array, thresholds: RunRule) -> pa.StringArray:
    """Remove each run's repeated words and their leading whitespace. Return null for texts without a run."""
    tokenized = Words.of(column)
    sequences = EncodedTexts(
        tokenized.strings().dictionary_encode().indices.to_numpy(), tokenized.counts
    )
    (starts, ends, periods), word_ends = (
        sequences.runs(thresholds),
        tokenized.starts + tokenized.lengths,
    )
    coverage_deltas = np.zeros(len(tokenized.data), np.int32)
    np.add.at(coverage_deltas, word_ends[starts + periods - 1], 1)
    np.add.at(coverage_deltas, word_ends[ends - 1], -1)
    keep_mask = np.cumsum(coverage_deltas, dtype=np.int32) == 0
    # ``Words`` appends a space to each text.
    offsets = counts_to_offsets(pc.binary_length(column).to_numpy() + 1)
    keep_mask[offsets[1:] - 1] = False
    has_run = np.bincount(sequences.text_at(starts), minlength=len(column)) > 0
    return pc.if_else(
        has_run,
        strings_from_buffers(
            tokenized.data[keep_mask], counts_to_offsets(keep_mask)[offsets]
        ),
        None,
    )


def remove_repeats(docs: DataFrame, thresholds: RunRule = RunRule()) -> DataFrame:
    """Collapse each run in ``text`` to its first period, keeping all rows and columns.

    Keeps the same words as ``collapsed``, but preserves line breaks and indentation. Texts without runs are unchanged.
    """

    def collapse_batch(column: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _collapse_repeated_words(batch["text"], thresholds)
                for batch in slice_batches([to_record_batch(text=column)])
            ]
        )

    return docs.withColumn(
        "text",
        coalesce(
            batch_function(docs.sparkSession, collapse_batch, "string")(
                sanitize_text()
            ),
            "text",
        ),
    )


def most_repeated_run(runs: Column) -> Column:
    """Return the run with the highest exact length-to-period ratio (the first on ties), or null if there are none."""

    def max_by_repeats(best: Column, run: Column) -> Column:
        return when(
            run["length"] * best.period > best["length"] * run.period, run
        ).otherwise(best)

    return aggregate(runs, get(runs, 0), max_by_repeats)
