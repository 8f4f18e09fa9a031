"""Nearest-neighbour index over the rows of one or more ensemble members."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial, reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    expr,
    first,
    flatten,
    inline_outer,
    lit,
    posexplode_outer,
    size,
    sort_array,
    struct,
    transform,
)

from conclave.functions.distances import Metric
from conclave.learners.training import Sample, TrainingSet
from conclave.neighbors.block import NEIGHBOR_FIELDS, Block
from conclave.neighbors.cells import CellIndex, Geometry, fit_pivots
from conclave.operators.scaling import FeatureView
from conclave.runtime.joins import BROADCAST_BYTES, HotKeys, attach_by_member
from conclave.runtime.scratch import Scratch, settled
from conclave.runtime.tasks import (
    batch_function,
    flatten_with_parent_indices,
    to_validated_matrix,
    restore_request_order,
    to_matrix,
    to_list_array,
    group_indices_by_value,
)

# Up to this many stored rows, broadcasting them is cheaper than shuffling the queries to cells.
BROADCAST_ROWS = 100_000
# Each member stores its own points in the cells. Above this total size, members are processed in batches.
LAYOUT_BYTES = 256 << 20
# Over-fetch factor for a search shared by many members. It is applied again for queries left with too few neighbours.
SHARED_PLACES = 4

_NEIGHBORS_TYPE = f"array<struct<{NEIGHBOR_FIELDS}>>"
_SLOT_TEMPLATE = "named_struct('member', {}, 'copies', int(least({}, 2147483647)), 'weight', double({}))"


def _take_first_k_draws(k: int, near: pa.ListArray, members: pa.ListArray) -> pa.Array:
    """For each query and requested member, take its k top-ranked sampled rows from ``near``, counting repeats."""
    candidates = pa.RecordBatch.from_struct_array(near.flatten())
    candidate_idx = np.repeat(
        np.arange(len(candidates)), np.diff(candidates["slots"].offsets)
    )
    member, copies, weight = (
        field.to_numpy() for field in candidates["slots"].flatten().flatten()
    )
    key = (
        np.repeat(np.arange(len(near)), np.diff(near.offsets))[candidate_idx] << 32
        | member
    )
    order = np.lexsort((candidates["neighbor_rank"].to_numpy()[candidate_idx], key))
    slot_idx = np.repeat(order, np.minimum(copies[order], k))

    query_idx, requested_members = flatten_with_parent_indices(members)
    starts, ends = (
        np.searchsorted(key[slot_idx], query_idx << 32 | requested_members, side)
        for side in ("left", "right")
    )
    counts = np.minimum(ends - starts, k)
    slot_idx = slot_idx[
        np.repeat(starts - (np.cumsum(counts) - counts), counts)
        + np.arange(counts.sum())
    ]
    columns = {
        name: candidates[name].take(candidate_idx[slot_idx])
        for name in ("neighbor_id", "distance", "target")
    }
    neighbors = pa.StructArray.from_arrays(
        [*columns.values(), pa.array(weight[slot_idx])], [*columns, "weight"]
    )
    return to_list_array(to_list_array(neighbors, counts), np.diff(members.offsets))


def _explode_neighbors(neighbor_lists: DataFrame) -> DataFrame:
    """Explode ``row_id``, ``members`` and the per-member neighbour lists in ``found`` into one row per neighbour."""
    # The outer generators keep the optimizer from running the search a second time to test for emptiness.
    by_member = neighbor_lists.select(
        "row_id", inline_outer(arrays_zip("members", "found"))
    )
    ranked = by_member.select(
        "row_id", col("members").alias("member"), posexplode_outer("found")
    )
    return ranked.filter("pos IS NOT NULL").selectExpr(
        "row_id", "member", "col.*", "pos + 1 AS neighbor_rank"
    )


def attach_neighbors(
    queries: DataFrame, pairs: DataFrame, members: Column, output: str
) -> DataFrame:
    """Add an ``output`` column with each query's neighbours from ``pairs``, as one list per requested member."""
    neighbor = struct("neighbor_id", "distance", "target", "weight").alias("neighbor")
    sorted_neighbors = sort_array(collect_list(struct("neighbor_rank", neighbor)))[
        "neighbor"
    ]
    neighbor_lists = pairs.groupBy("row_id", "member").agg(
        sorted_neighbors.alias("result")
    )
    nulls_as_empty = transform(
        output, lambda neighbors: coalesce(neighbors, array().cast(_NEIGHBORS_TYPE))
    )
    return attach_by_member(queries, neighbor_lists, members, output).withColumn(
        output, nulls_as_empty
    )


class _LocalIndex:
    """A small in-memory index used within a task. Caches the last requested member's block for later batches."""

    def __init__(self, table: pa.Table, geometry: Geometry):
        self.ids = table["row_id"].to_numpy()
        self.targets = table["target"].to_numpy()
        self.features = to_matrix(table["features"], geometry.width)
        slots = table["slots"].combine_chunks()
        self.holder = slots.value_parent_indices().to_numpy()
        self.owner, self.copies, self.weights = (
            field.to_numpy() for field in slots.flatten().flatten()
        )
        self.geometry, self.last = geometry, {}

    def block(self, member: int) -> Block:
        if member not in self.last:
            slot_idx = np.flatnonzero(self.owner == member)
            rows = self.holder[slot_idx]
            columns = (
                self.ids[rows],
                self.geometry.points(member, self.features[rows]),
                self.targets[rows],
            )
            self.last = {
                member: Block(*columns, self.copies[slot_idx], self.weights[slot_idx])
            }
        return self.last[member]


@dataclass(eq=False)
class NeighborIndex:
    """An index over ``row_id, features, target, slots``; a slot holds one member's sample count and weight for the row.

    Neighbours are exact and ordered by distance, then id. A small table is broadcast to avoid shuffling the
    queries. Otherwise both sides are shuffled to cells. Indexes whose features are stored separately, such as
    those of all boosting rounds, share one ``vectors`` table and store only the other columns. ``alike`` is true
    if the members differ only in how they sample the same points.
    """

    stored: DataFrame
    row_count: int
    slot_count: int
    width: int
    views: list[FeatureView]
    metric: Metric
    vectors: DataFrame | None = None
    alike: bool = False

    @property
    def rows(self) -> DataFrame:
        return (
            self.stored
            if self.vectors is None
            else self.vectors.join(self.stored.hint("shuffle_hash"), "row_id")
        )

    def _written(self) -> "NeighborIndex":
        """Materialise the rows. The counts start as upper bounds and are recomputed unless they allow a broadcast."""
        self.stored = settled(self.stored)
        if not self.small:
            self.row_count, self.slot_count = self.stored.selectExpr(
                "count(*)", "ifnull(sum(size(slots)), 0)"
            ).first()
        return self

    @classmethod
    def build(
        cls,
        training: TrainingSet,
        samples: Sequence[Sample],
        metric: Metric,
        standardize: bool,
    ):
        slots = ", ".join(
            _SLOT_TEMPLATE.format(i, sample.count, sample.weight)
            for i, sample in enumerate(samples)
        )
        feature_cols = ["features"] if training.vectors is None else []
        rows = training.rows.selectExpr(
            "row_id",
            *feature_cols,
            "double(target) AS target",
            f"filter(array({slots}), s -> s.copies > 0) AS slots",
        )
        views = training.views(samples, standardize)
        max_rows = training.row_count
        metric.check_width(len(views[0].columns))
        sizes = max_rows, max_rows * len(samples), training.width
        same_points = len({(sample.scope, sample.columns) for sample in samples}) == 1
        return cls(
            rows.filter("size(slots) > 0"),
            *sizes,
            views,
            metric,
            training.vectors,
            same_points,
        )._written()

    @classmethod
    def combine(cls, indexes: Sequence["NeighborIndex"]) -> "NeighborIndex":
        """Merge the indexes into one that has all their members and stores each row's features once."""
        parts = []
        for index, offset in zip(
            indexes, accumulate((len(index.views) for index in indexes), initial=0)
        ):
            renumbered = _SLOT_TEMPLATE.format(
                f"s.member + {offset}", "s.copies", "s.weight"
            )
            parts.append(
                index.stored.withColumn(
                    "slots", expr(f"transform(slots, s -> {renumbered})")
                )
            )
        agg_exprs = *map(first, parts[0].columns[1:-1]), flatten(collect_list("slots"))
        rows = (
            reduce(DataFrame.union, parts)
            .groupBy("row_id")
            .agg(*agg_exprs)
            .toDF(*parts[0].columns)
        )
        views = [view for index in indexes for view in index.views]
        max_counts = sum(index.row_count for index in indexes), sum(
            index.slot_count for index in indexes
        )
        return cls(
            rows,
            *max_counts,
            indexes[0].width,
            views,
            indexes[0].metric,
            indexes[-1].vectors,
        )._written()

    @property
    def small(self) -> bool:
        estimated_bytes = self.row_count * (8 * self.width + 24) + 24 * self.slot_count
        return self.row_count <= BROADCAST_ROWS and estimated_bytes <= BROADCAST_BYTES

    @cached_property
    def _cells(self) -> dict[int, CellIndex]:
        """Cell indexes cached by k for reuse in later searches, such as a stream's next micro-batch."""
        return {}

    def geometry(self) -> Geometry:
        return Geometry(self.width, self.views, self.metric)

    def pairs(
        self, queries: DataFrame, members: Column, k: int, exclude_self: bool = False
    ) -> DataFrame:
        """Return ``row_id, member, neighbor_rank`` with each neighbour's id, distance, target and weight."""
        queries = queries.select(
            col("row_id").cast("bigint"), "features", members.alias("members")
        )
        if not self.small:
            if self._searched_together:
                return self._search_together(queries, k, exclude_self)
            if self._members_at_once < len(self.views):
                return self._search_in_turns(queries, k, exclude_self)
            if k not in self._cells:
                self._cells[k] = CellIndex(
                    self.rows, self.row_count, self.geometry(), k
                )
            return self._cells[k].search(queries, exclude_self)
        return _explode_neighbors(
            self.attach(queries, col("members"), k, "found", exclude_self)
        )

    def stored_pairs(
        self, queries: DataFrame, members: Column, k: int, store: Callable
    ) -> DataFrame:
        """Return ``pairs`` materialised by ``store``, without caching the cell index for later searches."""
        if self.small:
            return store(self.pairs(queries, members, k))
        queries = queries.select(
            col("row_id").cast("bigint"), "features", members.alias("members")
        )
        return self._search_in_turns(queries, k, False, store)

    def close(self) -> None:
        """Destroy the broadcast table, invalidating earlier lazy searches. The next search recreates it."""
        if broadcast_index := vars(self).pop("_whole", None):
            broadcast_index.destroy()

    @property
    def _members_at_once(self) -> int:
        point_bytes = 8 * self.slot_count * len(self.views[0].columns)
        return max(1, LAYOUT_BYTES * len(self.views) // max(point_bytes, 1))

    @property
    def _searched_together(self) -> bool:
        """Whether the members' points overlap enough that one larger shared search is cheaper than one per member."""
        return self.alike and self.slot_count > self.row_count * max(
            SHARED_PLACES, len(self.views) / 2
        )

    def _search_together(
        self, queries: DataFrame, k: int, exclude_self: bool
    ) -> DataFrame:
        """Search all rows once, then take each member's k nearest sampled rows from the shared candidates.

        Queries with too few candidates are retried with more, then fall back to a per-member search, so results are exact.
        """
        # Ids may not be unique, so the weight field carries a hash of the row's slots as an extra join key.
        hashed = self.stored.withColumn(
            "slots", expr(f"array({_SLOT_TEMPLATE.format(0, 1, 'hash(slots)')})")
        )
        shared_index = replace(
            self, stored=hashed, slot_count=self.row_count, views=self.views[:1]
        )
        slots = self.stored.selectExpr(
            "row_id AS neighbor_id", "double(hash(slots)) AS weight", "slots"
        ).distinct()
        candidate_list = collect_list(
            struct("neighbor_rank", "neighbor_id", "distance", "target", "slots")
        ).alias("near")
        top_k_udf = batch_function(
            queries.sparkSession,
            partial(_take_first_k_draws, k),
            f"array<{_NEIGHBORS_TYPE}>",
        )
        parts = []
        with Scratch(queries.sparkSession, "shortlists") as scratch:
            pending = scratch.table(
                queries.filter("size(members) > 0").dropDuplicates(["row_id"])
            )
            for num_candidates in k * SHARED_PLACES, k * SHARED_PLACES**2:
                shared_queries = pending.withColumn("members", array(lit(0)))
                candidates = shared_index._search_in_turns(
                    shared_queries, num_candidates, exclude_self, scratch.table
                )
                by_query = (
                    HotKeys(candidates, ["neighbor_id", "weight"], "row_id")
                    .join(candidates, slots)
                    .groupBy("row_id")
                )
                by_query = by_query.agg(candidate_list).join(
                    pending.drop("features"), "row_id"
                )
                by_query = by_query.withColumns(
                    {"found": top_k_udf("near", "members"), "places": size("near")}
                )
                by_query = settled(by_query.drop("near"))
                needs_retry = expr(
                    f"places = {num_candidates} AND exists(found, own -> size(own) < {k})"
                )
                parts.append(_explode_neighbors(by_query.filter(~needs_retry)))
                pending = scratch.table(
                    pending.join(by_query.filter(needs_retry), "row_id", "semi")
                )
                if pending.isEmpty():
                    break
            else:
                parts.append(
                    self._search_in_turns(pending, k, exclude_self).select(
                        parts[0].columns
                    )
                )
        return reduce(DataFrame.union, parts)

    def _search_in_turns(
        self, queries: DataFrame, k: int, exclude_self: bool, store: Callable = settled
    ) -> DataFrame:
        """Build and search a temporary cell index for each batch of members, keeping only the resulting neighbours."""
        spark = queries.sparkSession
        batch_size = self._members_at_once
        results = []
        geometry = fit_pivots(self.rows, self.row_count, self.geometry())

        def filter_members(
            rows: DataFrame, array_col: str, member: str, start: int
        ) -> DataFrame:
            filtered = expr(
                f"filter({array_col}, one -> {member} BETWEEN {start} AND {start + batch_size - 1})"
            )
            return rows.withColumn(array_col, filtered).filter(size(array_col) > 0)

        with Scratch(spark, "queries") as scratch:
            queries = scratch.table(queries)
            for start in range(0, len(self.views), batch_size):
                batch_queries = filter_members(queries, "members", "one", start)
                if results and batch_queries.isEmpty():
                    continue
                with Scratch(spark, "cells") as cell_scratch:
                    stored = filter_members(self.rows, "slots", "one.member", start)
                    cell_index = CellIndex(
                        stored, self.row_count, geometry, k, store=cell_scratch.table
                    )
                    results.append(
                        store(cell_index.search(batch_queries, exclude_self))
                    )
        return reduce(DataFrame.union, results)

    def attach(
        self,
        queries: DataFrame,
        members: Column,
        k: int,
        output: str,
        exclude_self=False,
    ) -> DataFrame:
        """Add an ``output`` column with one neighbour list per requested member."""
        if self.small:
            query_id = col("row_id").cast("bigint") if exclude_self else lit(0)
            return queries.withColumn(
                output,
                self._broadcast_search(k, exclude_self)("features", members, query_id),
            )
        return attach_neighbors(
            queries, self.pairs(queries, members, k, exclude_self), members, output
        )

    @cached_property
    def _whole(self):
        """The full table, broadcast once and reused by all searches."""
        local_index = _LocalIndex(
            self.rows.toArrow().sort_by("row_id"), self.geometry()
        )
        return self.rows.sparkSession.sparkContext.broadcast(local_index)

    def _broadcast_search(self, k: int, exclude_self: bool):
        broadcast_index = self._whole
        geometry = self.geometry()

        def search_batch(vectors, member_lists, query_ids):
            features, (row_idx, members), results = (
                to_validated_matrix(vectors, geometry.width),
                flatten_with_parent_indices(member_lists),
                [],
            )
            for member, indices in group_indices_by_value(members):
                points = geometry.points(member, features[row_idx[indices]])
                excluded_ids = (
                    query_ids.to_numpy()[row_idx[indices]] if exclude_self else None
                )
                query_idx, _, columns = broadcast_index.value.block(member).search(
                    points, k, geometry.metric, excluded_ids
                )
                neighbors = pa.StructArray.from_arrays(
                    list(columns.values()), list(columns)
                )
                results.append(
                    (
                        indices,
                        to_list_array(
                            neighbors, np.bincount(query_idx, minlength=len(indices))
                        ),
                    )
                )
            return restore_request_order(results, member_lists)

        return batch_function(
            self.rows.sparkSession, search_batch, f"array<{_NEIGHBORS_TYPE}>"
        )
