"""Exact per-class order statistics, without sorting or shuffling the input rows.

A window partitioned by class would send a whole class to one task. Instead, each pass builds a histogram of
the key range containing the target rank and narrows that range to one bucket. Four passes are enough for
a trillion hashed keys. The resulting keys serve as boundaries that split the table with a simple comparison.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, inline

from conclave.functions.arrays import array_literal
from conclave.operators.labels import summarize_classes

BUCKET_BITS = 14

_SEARCHES_TYPE = (
    "array<array<struct<search:int, rank:bigint, low:bigint, high:bigint, shift:int>>>"
)


@dataclass
class _RankSearch:
    """State of a search for the key at ``rank`` among a class's ``size`` keys in the range ``[low, high]``."""

    group: int
    rank: int
    size: int
    low: int
    high: int

    @property
    def shift(self) -> int:
        is_small = self.size <= 1 << BUCKET_BITS
        return (
            0 if is_small else max(0, (self.high - self.low).bit_length() - BUCKET_BITS)
        )


class RankedClasses:
    """Ranks the rows of each class by a bigint ``key``, which must be unique within the class."""

    def __init__(self, rows: DataFrame, label: str, key: Column):
        self.classes, self._ranges = summarize_classes(
            rows, label, F.min(key), F.max(key)
        )
        self.sizes = [key_range.size for key_range in self._ranges]
        self._rows, self._key, self._group = (
            rows,
            key,
            self.classes.index_of(col(label)),
        )

    def keys_at(self, ranks: Sequence[Sequence[int]]) -> list[list[int]]:
        """Return the keys at the given zero-based ranks for each class. Ranks past the end of a class are skipped."""
        searches = [
            _RankSearch(group, rank, size, low, high)
            for group, (_, size, low, high) in enumerate(self._ranges)
            for rank in ranks[group]
            if rank < size
        ]
        while pending := [search for search in searches if search.low < search.high]:
            self._narrow(pending)
        keys = [[] for _ in self.sizes]
        for search in searches:
            keys[search.group].append(search.low)
        return keys

    def part(self, start_ranks: Sequence[Sequence[int]]) -> Column:
        """Return each row's zero-based split index, given the ranks at which each class starts a new split."""
        boundaries = array_literal(self.keys_at(start_ranks), "array<array<bigint>>")[
            self._group
        ]
        return F.size(F.filter(boundaries, lambda boundary: boundary <= self._key))

    def _narrow(self, searches: list[_RankSearch]) -> None:
        by_class = [[] for _ in self.sizes]
        for search_id, search in enumerate(searches):
            by_class[search.group].append(
                {**asdict(search), "search": search_id, "shift": search.shift}
            )
        cumulative_window = Window.partitionBy("search").orderBy("low")
        buckets = (
            self._rows.select(
                self._key.alias("key"),
                inline(array_literal(by_class, _SEARCHES_TYPE)[self._group]),
            )
            .filter("key BETWEEN low AND high")
            .groupBy("search", "rank", expr("shiftright(key, shift)"))
            .agg(
                count("*").alias("size"),
                F.min("key").alias("low"),
                F.max("key").alias("high"),
            )
            .withColumn(
                "rank",
                col("rank") + col("size") - F.sum("size").over(cumulative_window),
            )
        )
        for bucket in buckets.filter("rank >= 0 AND rank < size").collect():
            search = searches[bucket.search]
            search.rank, search.size, search.low, search.high = (
                bucket.rank,
                bucket.size,
                bucket.low,
                bucket.high,
            )
