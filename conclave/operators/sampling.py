"""Row and feature sampling for ensemble members.

A row sample is represented as a column of draw counts, so the rows are never copied.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    count_if,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from conclave.errors import InvalidData
from conclave.functions.arrays import array_literal, index_range, gather
from conclave.functions.draws import derive_seed, poisson_counts, random_key
from conclave.operators.ranks import RankedClasses
from conclave.operators.validation import is_valid_weight, quote_identifier
from conclave.runtime.tasks import map_groups, to_matrix, to_arrow

BUCKET_ROWS = 200_000
MIN_BUCKETS = 8
MAX_BUCKETS = 1 << 21

Size = int | float


def validate_size(size: Size) -> None:
    """Raise ``ValueError`` unless ``size`` is a positive count or a fraction in (0, 1]."""
    is_count = isinstance(size, int) and not isinstance(size, bool) and size > 0
    if not (is_count or (isinstance(size, float) and 0 < size <= 1)):
        raise ValueError(
            f"a size must be a positive count or a fraction in (0, 1], got {size!r}"
        )


def resolve_size(size: Size, available: int) -> int:
    """Convert a count or fraction to a sample size of at least 1, capped at ``available``."""
    validate_size(size)
    requested = (
        size
        if isinstance(size, int)
        else max(1, math.floor(Fraction(str(size)) * available))
    )
    return min(requested, available)


def bootstrap_draws(
    rows: DataFrame, members: int, size: Size = 1.0, seed: int = 42
) -> Column:
    """Return an array column of per-member draw counts for sampling with replacement.

    The counts are Poisson-distributed (Oza and Russell 2001), so rows are sampled independently and each sample has
    the requested size in expectation.
    """
    validate_size(size)
    rate = size / max(rows.count(), 1) if isinstance(size, int) else size
    return poisson_counts(seed, "bootstrap", members, rate)


def subsample_draws(
    rows: DataFrame, members: int, size: Size, seed: int = 42
) -> Column:
    """Return an array of per-member 0/1 indicators. Each member samples exactly ``size`` rows without replacement."""
    member_rows = rows.select("row_id", explode(index_range(members)).alias("member"))
    ranked = RankedClasses(
        member_rows, "member", random_key(seed, "subsample", col("member"))
    )
    cutoff_keys = ranked.keys_at(
        [[resolve_size(size, available) - 1] for available in ranked.sizes]
    )
    return transform(
        array_literal([key for (key,) in cutoff_keys], "array<bigint>"),
        lambda cutoff, member: (random_key(seed, "subsample", member) <= cutoff).cast(
            "int"
        ),
    )


def filter_members_by_draw(draws: Column, drawn: bool) -> Column:
    """Return the members for which the row is in-bag (if ``drawn``) or out-of-bag, in ascending order."""
    return array_compact(
        transform(draws, lambda count, member: when((count > 0) == drawn, member))
    )


def with_multinomial_samples(
    rows: DataFrame,
    weights: Sequence[str],
    seeds: Sequence[int],
    row_count: int,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` with the draw counts of one exact multinomial sample per SQL weight expression and seed.

    Each sample's size equals the number of rows with a non-null weight. Draws are first allocated
    across hash buckets by total weight, then across the rows within each bucket.
    """
    bucket_count = min(max(MIN_BUCKETS, -(-row_count // BUCKET_ROWS)), MAX_BUCKETS)
    bucketed_df = rows.select(
        "*",
        pmod(random_key(0, "bucket"), lit(bucket_count)).alias("_bucket"),
        expr(f"CAST(array({', '.join(weights)}) AS array<double>)").alias("_weights"),
    )
    aggregates = [
        expr(f"{name}(_weights[{i}])")
        for name in ("count", "sum")
        for i in range(len(weights))
    ]
    stats = bucketed_df.groupBy("_bucket").agg(*aggregates).toArrow()
    totals = np.zeros((2 * len(weights), bucket_count))
    totals[:, stats["_bucket"].to_numpy()] = np.nan_to_num(
        [column.to_numpy() for column in stats.columns[1:]]
    )
    bucket_sizes, bucket_weights = np.split(totals, 2)
    if not np.all(bucket_weights.sum(axis=1) > 0):
        raise InvalidData("the weights sum to 0, so no row can be drawn")
    bucket_draws = _allocate_draws(
        bucket_sizes.sum(axis=1).astype(np.int64), bucket_weights, seeds, "buckets"
    )

    def sample_bucket(group):
        group, bucket = group.sort_by("row_id"), group["_bucket"][0].as_py()
        row_weights = np.nan_to_num(to_matrix(group["_weights"])).T
        draws = _allocate_draws(bucket_draws[:, bucket], row_weights, seeds, bucket)
        return group.drop_columns(["_bucket", "_weights"]).append_column(
            output_col, to_arrow(draws.T)
        )

    schema = StructType([*rows.schema, StructField(output_col, ArrayType(LongType()))])
    return map_groups(bucketed_df, ["_bucket"], sample_bucket, schema)


def _allocate_draws(
    sample_sizes: np.ndarray,
    weight_matrix: np.ndarray,
    seeds: Sequence[int],
    salt: int | str,
) -> np.ndarray:
    counts = np.zeros(weight_matrix.shape, np.int64)
    for sample_counts, sample_size, weights, seed in zip(
        counts, sample_sizes, weight_matrix, seeds
    ):
        if sample_size:
            rng = np.random.default_rng(derive_seed(seed, salt))
            sample_counts[weights > 0] = rng.multinomial(
                sample_size, weights[weights > 0] / weights.sum()
            )
    return counts


def resample_by_weight(
    rows: DataFrame, weight: str = "weight", seed: int = 42
) -> DataFrame:
    """Add ``chance``, the row's sampling probability, and ``draws``, its count in a weighted bootstrap sample of size n."""
    count, valid_count, total_weight = rows.agg(
        F.count("*"), count_if(is_valid_weight(weight)), F.sum(weight)
    ).first()
    if valid_count < count:
        raise InvalidData(f"{weight} must be finite and not negative")
    sampled_df = with_multinomial_samples(
        rows, [quote_identifier(weight)], [seed], count, "draws"
    )
    return sampled_df.withColumns(
        {"chance": col(weight) / total_weight, "draws": col("draws")[0]}
    )


def sample_features(
    width: int, members: int, size: Size, replace=False, seed: int = 42
) -> list[tuple[int, ...]]:
    """Sample feature indices for each member: distinct and sorted, or in draw order when sampling with replacement."""
    count = resolve_size(size, width)
    rngs = (
        np.random.default_rng(derive_seed(seed, "features", member))
        for member in range(members)
    )
    samples = (rng.choice(width, count, replace=replace).tolist() for rng in rngs)
    return [tuple(columns if replace else sorted(columns)) for columns in samples]


def project_members(rows: DataFrame, features: Sequence[Sequence[int]]) -> DataFrame:
    """Explode each row into one row per member, with its ``feature_indexes`` and their ``projected`` values."""
    per_member = posexplode(array_literal(features, "array<array<int>>")).alias(
        "member", "feature_indexes"
    )
    return rows.select("*", per_member).withColumn(
        "projected", gather(col("features"), col("feature_indexes"))
    )
