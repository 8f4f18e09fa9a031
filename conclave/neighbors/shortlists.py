"""Reuse the candidates from one larger k-NN search to answer the same queries against different row samples."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    coalesce,
    col,
    collect_list,
    explode,
    inline,
    least,
    lit,
    sequence,
)

from conclave.functions.arrays import array_literal
from conclave.neighbors.cells import keep_nearest
from conclave.neighbors.index import NeighborIndex
from conclave.runtime.joins import HotKeys
from conclave.runtime.scratch import settled

PLACES_PER_NEIGHBOR = 10


class Shortlists(NamedTuple):
    """Each row's nearest neighbors in the full dataset, itself included, as ``row_id, neighbor_id, distance``."""

    edges: DataFrame
    popular: HotKeys

    @classmethod
    def of(cls, full_index: NeighborIndex, k: int) -> "Shortlists":
        def materialize_edges(pairs: DataFrame) -> DataFrame:
            return settled(pairs.select("row_id", "neighbor_id", "distance"))

        edges = full_index.stored_pairs(
            full_index.rows, array(lit(0)), PLACES_PER_NEIGHBOR * k, materialize_edges
        )
        return cls(edges, HotKeys(edges, ["neighbor_id"], "row_id"))

    def drawn(self, index: NeighborIndex, members: Sequence[int], k: int) -> DataFrame:
        """Return the shortlisted neighbors sampled by the given members, repeated once per draw up to k times."""
        slots = index.rows.select(
            col("row_id").alias("neighbor_id"), "target", inline("slots")
        )
        slots = slots.filter(
            array_contains(array_literal(list(members), "array<int>"), col("member"))
        )
        copy_number = explode(sequence(lit(1), least("copies", lit(k))))
        return (
            self.popular.join(self.edges, slots)
            .withColumn("copies", copy_number)
            .drop("copies")
        )


def complete_shortlists(
    drawn: DataFrame,
    index: NeighborIndex,
    queries: DataFrame,
    members: Column,
    k: int,
    store: Callable,
) -> DataFrame:
    """Return the same neighbors as ``index.pairs``, searching the index only for queries with fewer than k candidates.

    ``store`` materializes the neighbors. No other intermediate search data is left on disk.
    """
    shortlisted = store(keep_nearest(drawn, k))
    completed = shortlisted.filter(col("neighbor_rank") == k).select("row_id", "member")
    completed_members = completed.groupBy("row_id").agg(
        collect_list("member").alias("_done")
    )
    pending = queries.select("row_id", "features", members.alias("_open")).join(
        completed_members, "row_id", "left"
    )
    pending = pending.withColumn(
        "_open", coalesce(array_except("_open", "_done"), "_open")
    ).filter("size(_open) > 0")
    if pending.drop("features").isEmpty():
        return shortlisted
    fallback_pairs = index.stored_pairs(pending, col("_open"), k, store)
    return shortlisted.join(completed, ["row_id", "member"], "semi").unionByName(
        fallback_pairs
    )
