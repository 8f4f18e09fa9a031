"""Deterministic random values generated by hashing a seed and the row id.

Unlike ``rand``, a hash returns the same value regardless of partitioning, row order or
task retries.
"""

import hashlib
import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    lit,
    shiftrightunsigned,
    transform,
    when,
    xxhash64,
)

from conclave.functions.arrays import index_range


def derive_seed(*parts: object) -> int:
    """Derive a seed by hashing ``parts``, so that different inputs give independent seeds."""
    digest = hashlib.blake2b(":".join(map(str, parts)).encode(), digest_size=8).digest()
    return int.from_bytes(digest, "big") >> 1


def random_key(seed: int, salt: str, stream: Column | None = None) -> Column:
    """Return a random 64-bit sort key per row. Hashing a single bigint is one-to-one, so keys never collide."""
    stream = lit(0) if stream is None else stream
    return xxhash64(lit(derive_seed(seed, salt)), stream, col("row_id").cast("bigint"))


def uniform(seed: int, salt: str, stream: Column | None = None) -> Column:
    """Return a uniform random value in [0, 1) per row."""
    return shiftrightunsigned(random_key(seed, salt, stream), 11) / float(1 << 53)


def poisson_cdf(rate: float) -> np.ndarray:
    """Return the Poisson CDF, truncated where it is indistinguishable from 1 in double precision."""
    counts = range(math.ceil(rate + 10 * math.sqrt(rate) + 10))
    return np.cumsum(
        [math.exp(k * math.log(rate) - rate - math.lgamma(k + 1)) for k in counts]
    )


def poisson_counts(seed: int, salt: str, stream_count: int, rate: float) -> Column:
    """Return an array of independent Poisson counts per row."""
    cdf = poisson_cdf(rate).tolist()

    def invert_cdf(u):
        cases = when(u < cdf[0], 0)
        for k, threshold in enumerate(cdf[1:], 1):
            cases = cases.when(u < threshold, k)
        return cases.otherwise(len(cdf))

    return transform(
        transform(
            index_range(stream_count), lambda stream: uniform(seed, salt, stream)
        ),
        invert_cdf,
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash each integer, for random sampling inside a task (SplitMix64; Steele, Lea and Flood 2014)."""
    state = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    state = (state ^ (state >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ (state >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return state ^ (state >> np.uint64(31))
