"""Compute candidate split thresholds from a summary of all rows, and bin feature values by those thresholds.

Each feature is summarized as a list of *buckets*: value ranges with exact row counts. The first pass samples the
*split candidates* that bound the buckets, and the second counts the rows at and between them. Both passes merge
partial results in an order-independent way, so the thresholds do not depend on partitioning.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession

from conclave.functions.draws import splitmix64
from conclave.learners.training import TrainingSet
from conclave.runtime.tasks import (
    aggregate,
    to_batch_rdd,
    batch_function,
    to_matrix,
    to_bytes,
)

SAMPLES_PER_BIN = 8
BINS_PER_GAP_THRESHOLD = 16


def _sample_split_candidates(
    values: np.ndarray, hashes: np.ndarray, num_bins: int
) -> np.ndarray:
    """Sample distinct candidates from sorted values and return them with their minimum row hashes.

    Keeps the ``num_bins`` lowest and highest values, plus those with the smallest hashes. Every row is hashed, so
    candidate density follows row density, and a frequent value is almost certain to be sampled.
    """
    starts = np.flatnonzero(np.append(True, values[1:] != values[:-1]))
    candidates = np.array([values[starts], np.minimum.reduceat(hashes, starts)])
    sample_size = SAMPLES_PER_BIN * num_bins
    if len(starts) <= sample_size:
        return candidates
    is_sampled = candidates[1] < np.partition(candidates[1], sample_size)[sample_size]
    is_sampled[:num_bins] = is_sampled[-num_bins:] = True
    return candidates[:, is_sampled]


def _merge_split_candidates(
    first: np.ndarray, second: np.ndarray, num_bins: int
) -> np.ndarray:
    combined = np.hstack([first, second])
    return _sample_split_candidates(
        *combined[:, np.argsort(combined[0], kind="stable")], num_bins
    )


def _cells(values: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Return the count, min and max of the sorted values at each candidate and between adjacent candidates."""
    edges = np.column_stack(
        [np.searchsorted(values, candidates, side) for side in ("left", "right")]
    ).ravel()
    counts = np.diff(edges)
    mins = values.take(edges[:-1], mode="clip")
    maxs = values.take(edges[1:] - 1, mode="clip")
    return np.array(
        [counts, np.where(counts, mins, np.inf), np.where(counts, maxs, -np.inf)]
    )


def _merge_bucket_stats(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return np.array(
        [
            first[0] + second[0],
            np.minimum(first[1], second[1]),
            np.maximum(first[2], second[2]),
        ]
    )


def _select_equal_frequency_splits(counts: np.ndarray, num_splits: int) -> np.ndarray:
    """Return the indices of up to ``num_splits`` gaps between buckets that divide the rows evenly.

    A bucket with at least twice the target bin size uses only the two splits that isolate it, leaving the remaining
    splits for the other buckets.
    """
    top_counts = np.sort(counts)[::-1][: (num_splits + 1) // 2]
    bin_sizes = (counts.sum() - np.cumsum(top_counts) + top_counts) / (
        num_splits - 2 * np.arange(len(top_counts))
    )
    cum_weights = np.cumulative_sum(
        np.minimum(counts / bin_sizes.min(), 2), include_initial=True
    )
    edges = np.interp(
        (np.arange(num_splits) + 0.5) * cum_weights[-1] / num_splits,
        cum_weights,
        np.arange(len(cum_weights)),
    )
    return np.rint(edges).astype(int).clip(1, len(counts) - 1) - 1


def _select_thresholds(bucket_stats: np.ndarray, num_bins: int) -> np.ndarray:
    """Select ``num_bins - 1`` thresholds from the gaps between buckets, repeating thresholds as needed.

    With few buckets, every gap gets a threshold. Otherwise most thresholds are equal-frequency splits, and some are
    reserved for the widest gaps and the two outermost ones. These isolate rare outliers that would otherwise share a
    bin with frequent values.
    """
    counts, mins, maxs = bucket_stats[:, bucket_stats[0] > 0]
    if len(counts) == 1:
        return np.full(num_bins - 1, maxs[0])
    lower = maxs[:-1]
    upper = mins[1:]
    gaps = np.arange(len(counts) - 1)
    if len(gaps) >= num_bins:
        widths = upper / 2 - lower / 2
        widths[[0, -1]] = np.inf
        widest = np.argsort(-widths, kind="stable")[
            : num_bins // BINS_PER_GAP_THRESHOLD
        ]
        gaps = np.union1d(
            widest, _select_equal_frequency_splits(counts, num_bins - 1 - len(widest))
        )
    midpoints = np.clip(lower / 2 + upper / 2, lower, np.nextafter(upper, -np.inf))
    return midpoints[gaps[np.arange(num_bins - 1) * len(gaps) // (num_bins - 1)]]


def compute_bin_thresholds(
    training: TrainingSet, scopes: Sequence[str], num_bins: int
) -> np.ndarray:
    """Return ``num_bins - 1`` ascending thresholds for each scope and feature."""
    width = training.width
    thresholds = np.zeros((len(scopes) * training.width, num_bins - 1))
    scope_exprs = (f"{scope} AS scope{i}" for i, scope in enumerate(scopes))
    batches = to_batch_rdd(training.rows.selectExpr("row_id", "features", *scope_exprs))

    def iter_sorted_features(batch: pa.RecordBatch):
        """Yield the key, sorted values and matching row hashes for each scope and feature."""
        hashes = splitmix64(batch["row_id"].to_numpy()).astype(np.float64)
        scope_masks = [
            column.to_numpy(zero_copy_only=False) for column in batch.columns[2:]
        ]
        # Adding 0 turns -0.0 into 0.0.
        for feature, values in enumerate(to_matrix(batch["features"], width).T + 0.0):
            order = np.argsort(values)
            for scope, in_scope in enumerate(scope_masks):
                if len(rows := order[in_scope[order]]):
                    yield scope * width + feature, values[rows], hashes[rows]

    def sample_candidates(batch: pa.RecordBatch):
        return (
            (key, _sample_split_candidates(values, hashes, num_bins))
            for key, values, hashes in iter_sorted_features(batch)
        )

    def compute_bucket_stats(batch: pa.RecordBatch):
        return (
            (key, _cells(values, candidates[key]))
            for key, values, _ in iter_sorted_features(batch)
        )

    candidate_bytes = 8 * len(thresholds) * (SAMPLES_PER_BIN + 2) * num_bins
    candidates = aggregate(
        batches,
        sample_candidates,
        2 * candidate_bytes,
        lambda a, b: _merge_split_candidates(a, b, num_bins),
        lambda sample: sample[0],
    )
    thresholds_by_key = aggregate(
        batches,
        compute_bucket_stats,
        6 * candidate_bytes,
        _merge_bucket_stats,
        lambda stats: _select_thresholds(stats, num_bins),
    )
    for key, feature_thresholds in thresholds_by_key.items():
        thresholds[key] = feature_thresholds
    return thresholds.reshape(len(scopes), width, -1)


def bin_features(spark: SparkSession, thresholds: np.ndarray) -> Column:
    """Encode one byte per threshold set and feature: the bin index, or number of thresholds the value exceeds."""

    def bin_batch(vectors: pa.Array) -> pa.Array:
        features = to_matrix(vectors, thresholds.shape[1]).T
        return to_bytes(
            np.column_stack(
                [
                    np.searchsorted(*pair)
                    for threshold_set in thresholds
                    for pair in zip(threshold_set, features)
                ]
            )
        )

    return batch_function(spark, bin_batch, "binary")("features")
