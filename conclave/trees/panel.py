"""Distributed scoring with fitted forests."""

import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property, lru_cache, partial, reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    element_at,
    explode,
    expr,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from conclave.functions.arrays import argmax, divide_elements, let, settle_ties
from conclave.functions.draws import splitmix64
from conclave.learners.panel import Panel, build_result_struct
from conclave.runtime.joins import attach_by_member, cogroup_packed_batches
from conclave.runtime.parcels import (
    PACKED_BATCH_SCHEMA,
    map_to_packed_batches,
    pack,
    unpack,
)
from conclave.runtime.scratch import Scratch, settled
from conclave.runtime.tasks import (
    batch_function,
    flatten_with_parent_indices,
    to_validated_matrix,
    from_bytes,
    map_batches,
    map_groups,
    to_matrix,
    to_list_array,
    group_indices_by_value,
    to_record_batch,
    to_arrow,
    to_bytes,
    to_fixed_size_list,
)
from conclave.runtime.workspace import checkpoint
from conclave.trees.growth import MAX_TOP_NODES, max_entries_per_pass
from conclave.trees.nodes import (
    NODE_SCHEMA,
    ROUTING_COLUMNS,
    SHARD_SCHEMA,
    BootstrapSampler,
    TreeRouter,
    nodes_to_shards,
    shards_to_nodes,
    pack_shard,
    unpack_shards,
)
from conclave.trees.splits import NODE_BITS, NODE_MASK, find_key_indices

BROADCAST_BYTES = 128 << 20
VISITOR_ROWS = 500_000

_LEAF_SCHEMA = "row_id bigint, tree int, leaf bigint, value array<double>"


def get_forest_output_names(class_count: int) -> tuple[str, ...]:
    return (
        ("choice", "probabilities", "voters") if class_count else ("estimate", "voters")
    )


def _compute_threshold_ranks(
    thresholds: np.ndarray | None, features: np.ndarray
) -> np.ndarray:
    """Count the feature thresholds each value exceeds. Routing needs only this rank, which fits in one or two bytes."""
    if thresholds is None:
        return features
    return np.column_stack(list(map(np.searchsorted, thresholds, features.T))).astype(
        np.min_scalar_type(thresholds.shape[1])
    )


def _build_rank_router(thresholds: np.ndarray | None, nodes: pa.Table) -> TreeRouter:
    """Build a router for rows encoded by ``_compute_threshold_ranks``."""
    router = TreeRouter(nodes)
    for feature, indices in (
        group_indices_by_value(router.feature) if thresholds is not None else ()
    ):
        router.threshold[indices] = np.searchsorted(
            thresholds[feature], router.threshold[indices]
        )
    return router


def _group_trees_by_load(loads: np.ndarray, max_trees: int) -> list[range]:
    """Group up to ``max_trees`` consecutive trees with a total load of at most 1. Oversized trees get their own group."""
    groups = []
    start = 0
    cumulative_load = np.append(0, np.cumsum(loads))
    while start < len(loads):
        stop = (
            int(
                np.searchsorted(
                    cumulative_load, cumulative_load[start] + 1, side="right"
                )
            )
            - 1
        )
        groups.append(range(start, min(max(stop, start + 1), start + max_trees)))
        start = groups[-1].stop
    return groups


def _count_occurrences(rows: DataFrame, number: Column, length: int) -> np.ndarray:
    """Count the occurrences of each integer in ``range(length)``."""
    counts = rows.select(number.alias("number")).groupBy("number").count().toArrow()
    return np.bincount(counts["number"].to_numpy(), counts["count"].to_numpy(), length)


def _select_requests(rows: DataFrame, members: Column) -> DataFrame:
    return rows.select(
        col("row_id").cast("bigint"), "features", members.alias("members")
    )


def _leaf_columns(keys: np.ndarray, values: np.ndarray) -> dict:
    return {"leaf": keys & NODE_MASK, "value": to_fixed_size_list(values)}


def _build_leaf_batch(
    ids: np.ndarray, keys: np.ndarray, values: np.ndarray
) -> pa.RecordBatch:
    return to_record_batch(
        row_id=ids,
        tree=(keys >> NODE_BITS).astype(np.int32),
        leaf=keys & NODE_MASK,
        value=values,
    )


def _group_by_request(
    found: pa.RecordBatch, trees: int
) -> tuple[pa.RecordBatch, np.ndarray, dict]:
    """Return the records sorted by row and tree, plus the start offset and key of each (row, member) group."""
    found = found.take(
        np.lexsort((found["tree"].to_numpy(), found["row_id"].to_numpy()))
    )
    ids = found["row_id"].to_numpy()
    member = found["tree"].to_numpy() // trees
    starts = np.flatnonzero(
        np.append(True, (ids[1:] != ids[:-1]) | (member[1:] != member[:-1]))
    )
    return found, starts, {"row_id": ids[starts], "member": member[starts]}


def _accumulate_leaf_values(
    sums: np.ndarray, request_idx: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Add leaf values to each request's sums in input order, keeping the leaf count in the last column."""
    for column, addends in zip(sums.T, (*values.T, 1.0)):
        np.add.at(column, request_idx, addends)
    return sums


@lru_cache(maxsize=16)
def _build_output_column(leaf_sums: str, class_count: int) -> Column:
    """Map each array of leaf sums to a result struct. Cached because boosting reuses the expression every round."""

    def build_result(sums):
        vote_count = coalesce(element_at(sums, -1), lit(0)).cast("int")
        mean = when(
            vote_count > 0,
            divide_elements(F.slice(sums, 1, class_count or 1), vote_count),
        )
        if not class_count:
            return build_result_struct(estimate=mean[0], voters=vote_count)
        return let(
            settle_ties(mean),
            lambda p: build_result_struct(
                choice=argmax(p), probabilities=p, voters=vote_count
            ),
        )

    return transform(leaf_sums, build_result)


class _BroadcastForest:
    """Broadcast payload for a small forest. Shards stay compressed until a task uses them."""

    def __init__(self, table: pa.Table):
        self.table = table

    @cached_property
    def router(self) -> TreeRouter:
        is_sharded = "nodes" in self.table.column_names
        return TreeRouter(
            pa.concat_tables(unpack_shards(self.table, ROUTING_COLUMNS))
            if is_sharded
            else self.table
        )


@dataclass(eq=False)
class ForestPanel(Panel):
    """A panel that stores the trees of all members in one node table.

    Unpruned trees grow with the data, so the table is broadcast only while it is small. Otherwise, rows are routed
    through the top levels of the trees and shuffled to the shards holding the subtrees, in passes of at most ``wave``
    trees. Features are shuffled as their ranks within ``cuts``, the sets of candidate split thresholds.
    """

    nodes: DataFrame | pa.Table
    node_count: int
    bootstrap: BootstrapSampler
    wave: int
    width: int
    class_count: int
    cuts: np.ndarray | None = None

    @property
    def size(self) -> int:
        return len(self.bootstrap.seeds)

    @property
    def outputs(self):
        return get_forest_output_names(self.class_count)

    @property
    def tree_count(self) -> int:
        return self.size * self.bootstrap.trees

    @property
    def map_only(self) -> bool:
        return self.node_count <= self._broadcast_nodes

    @property
    def _broadcast_nodes(self) -> int:
        return BROADCAST_BYTES // (36 + 8 * self._value_count)

    @property
    def _value_count(self) -> int:
        return self.class_count or 1

    @property
    def _in_shards(self) -> bool:
        return isinstance(self.nodes, DataFrame) and "nodes" in self.nodes.columns

    @cached_property
    def _whole(self):
        def repack_for_routing(shards):
            for nodes in unpack_shards(shards, ROUTING_COLUMNS):
                # A full traversal always ends at a leaf, so internal node values are never read.
                values = (
                    to_matrix(nodes["value"])
                    * (nodes["feature"].to_numpy() < 0)[:, None]
                )
                nodes = pa.concat_batches(nodes.drop_columns("value").to_batches())
                yield pack_shard(nodes.append_column("value", to_arrow(values)))

        if isinstance(self.nodes, pa.Table):
            table = self.nodes.select(ROUTING_COLUMNS)
        else:
            table = map_batches(
                self._shards, repack_for_routing, SHARD_SCHEMA
            ).toArrow()
        return SparkSession.active().sparkContext.broadcast(_BroadcastForest(table))

    @cached_property
    def _shards(self) -> DataFrame:
        return (
            self.nodes
            if self._in_shards
            else settled(nodes_to_shards(self.node_table()))
        )

    @cached_property
    def _tops(self) -> tuple[DataFrame, np.ndarray]:
        """The nodes in the top levels of the trees, and their count per tree."""
        top_nodes = checkpoint(
            shards_to_nodes(self._shards, ROUTING_COLUMNS, only_top=True).repartition(
                "tree"
            )
        )
        return top_nodes, _count_occurrences(top_nodes, col("tree"), self.tree_count)

    def node_table(self, *columns: str) -> DataFrame:
        """Return the nodes with the given columns, or all columns by default."""
        if self._in_shards:
            return shards_to_nodes(self.nodes, list(columns))
        in_memory = isinstance(self.nodes, pa.Table)
        nodes = (
            SparkSession.active().createDataFrame(self.nodes, NODE_SCHEMA)
            if in_memory
            else self.nodes
        )
        return nodes.select(*columns) if columns else nodes

    def feature_weights(self) -> np.ndarray:
        """Return feature importances: impurity decrease normalized per tree and averaged over each member's trees."""
        splits = self.node_table("tree", "feature", "gain").filter("gain > 0")
        gains = splits.groupBy("tree", "feature").agg(F.sum("gain").alias("gain"))
        importances = gains.withColumn(
            "share", col("gain") / F.sum("gain").over(Window.partitionBy("tree"))
        )
        member = expr(f"tree div {self.bootstrap.trees}")
        weights = np.zeros((self.size, self.width))
        for member_idx, feature, importance in (
            importances.groupBy(member, "feature").sum("share").collect()
        ):
            weights[member_idx, feature] = importance
        return weights / np.maximum(weights.sum(axis=1, keepdims=True), 1)

    def score(
        self, rows: DataFrame, members: Column, output: str, out_of_bag: bool = False
    ) -> DataFrame:
        sum_leaves = self._sum_by_broadcast if self.map_only else self._sum_by_shuffle
        rows = sum_leaves(rows, members, output, False if out_of_bag else None)
        return rows.withColumn(output, _build_output_column(output, self.class_count))

    def _sum_by_broadcast(
        self, rows: DataFrame, members: Column, output: str, drawn: bool | None
    ) -> DataFrame:
        forest_bc = self._whole
        bootstrap = self.bootstrap
        width = self.width
        sum_width = self._value_count + 1

        def sum_batch(vectors, member_lists, ids):
            features, (row, member) = to_validated_matrix(
                vectors, width
            ), flatten_with_parent_indices(member_lists)
            router = forest_bc.value.router
            sums = np.zeros((len(row), sum_width))
            for request_idx, leaf, _ in router.walks(
                bootstrap, features, ids.to_numpy(), row, member, drawn
            ):
                _accumulate_leaf_values(sums, request_idx, router.value[leaf])
            return to_list_array(
                to_list_array(sums.ravel(), np.full(len(row), sum_width)),
                np.diff(member_lists.offsets),
            )

        sum_udf = batch_function(rows.sparkSession, sum_batch, "array<array<double>>")
        return rows.withColumn(
            output, sum_udf("features", members, lit(0) if drawn is None else "row_id")
        )

    def _sum_by_shuffle(
        self, rows: DataFrame, members: Column, output: str, drawn: bool | None
    ) -> DataFrame:
        trees = self.bootstrap.trees

        def append_count(keys, values):
            return {
                "sums": to_fixed_size_list(
                    np.column_stack([values, np.ones(len(keys))])
                )
            }

        def sum_by_request(packed):
            records, starts, requests = _group_by_request(unpack(packed), trees)
            return requests, np.add.reduceat(to_matrix(records["sums"]), starts)

        def compute_partial_sums(packed):
            requests, sums = sum_by_request(packed)
            key = np.full(len(sums), packed["key"][0].as_py())
            tree = requests["member"] * trees
            return pack(
                to_record_batch(
                    key=key,
                    row_id=requests["row_id"],
                    tree=tree,
                    sums=to_fixed_size_list(sums),
                )
            )

        def merge_partial_sums(packed):
            # Sum in pass order so that identical rows get identical floating-point results.
            requests, sums = sum_by_request(packed.sort_by("turn"))
            return to_record_batch(**requests, result=sums)

        partial_sums = self._visit(
            rows, members, drawn, append_count, compute_partial_sums
        )
        results = map_groups(
            partial_sums,
            ["key"],
            merge_partial_sums,
            "row_id bigint, member int, result array<double>",
        )
        return attach_by_member(rows, results, members, output)

    def leaves(self, rows: DataFrame, members: Column) -> DataFrame:
        """Return ``row_id, tree, leaf, value`` for every tree of the listed members."""

        def unpack_leaves(packed):
            for records in (unpack(packed.slice(i, 1)) for i in range(len(packed))):
                yield records.drop_columns("value").append_column(
                    "value", to_arrow(to_matrix(records["value"]))
                )

        if not self.map_only:
            return map_batches(
                self._visit(rows, members, None, _leaf_columns),
                unpack_leaves,
                _LEAF_SCHEMA,
            )
        forest_bc = self._whole
        bootstrap = self.bootstrap
        width = self.width

        def route_to_leaves(batch):
            features = to_validated_matrix(batch["features"], width)
            ids = batch["row_id"].to_numpy()
            router, (row, member) = forest_bc.value.router, flatten_with_parent_indices(
                batch["members"]
            )
            for request_idx, leaf, _ in router.walks(
                bootstrap, features, ids, row, member, None
            ):
                yield _build_leaf_batch(
                    ids[row[request_idx]], router.keys[leaf], router.value[leaf]
                )

        return map_batches(
            _select_requests(rows, members), route_to_leaves, _LEAF_SCHEMA
        )

    def member_leaves(self, rows: DataFrame, members: Column) -> DataFrame:
        """Return ``row_id, member, leaves, values``, with both arrays ordered by tree."""
        trees = self.bootstrap.trees
        if self.map_only:
            member = expr(f"int(tree div {trees}) AS member")
            sorted_leaves = sort_array(
                collect_list(struct("tree", "leaf", "value"))
            ).alias("reached")
            grouped = (
                self.leaves(rows, members).groupBy("row_id", member).agg(sorted_leaves)
            )
            return grouped.selectExpr(
                "row_id", "member", "reached.leaf AS leaves", "reached.value AS values"
            )

        def collect_leaves(packed):
            records, starts, requests = _group_by_request(unpack(packed), trees)
            lengths = np.diff(starts, append=len(records))
            values = to_arrow(to_matrix(records["value"]))
            return to_record_batch(
                **requests,
                leaves=to_list_array(records["leaf"], lengths),
                values=to_list_array(values, lengths),
            )

        schema = "row_id bigint, member int, leaves array<bigint>, values array<array<double>>"
        return map_groups(
            self._visit(rows, members, None, _leaf_columns),
            ["key"],
            collect_leaves,
            schema,
        )

    def _visit(
        self,
        rows: DataFrame,
        members: Column,
        drawn: bool | None,
        build_columns: Callable,
        combiner=None,
    ):
        """Route rows to their leaves in the shards, returning packed batches keyed by bounded buckets of row ids.

        Each record has ``row_id``, ``tree`` and the columns from ``build_columns(leaf keys, leaf values)``. If given,
        ``combiner`` pre-aggregates each bucket's batches within a pass (the ``turn`` column).
        """
        spark, bootstrap, width, (top_nodes, top_sizes) = (
            rows.sparkSession,
            self.bootstrap,
            self.width,
            self._tops,
        )
        thresholds = None if self.cuts is None else np.sort(np.hstack(self.cuts))
        rank_dtype = _compute_threshold_ranks(thresholds, np.zeros((1, width))).dtype
        pass_results = []

        def encode_ranks(batch):
            ranks = to_bytes(
                _compute_threshold_ranks(
                    thresholds, to_validated_matrix(batch["features"], width)
                ).view(np.uint8)
            )
            yield to_record_batch(
                row_id=batch["row_id"], ranks=ranks, members=batch["members"]
            )

        def route_to_shards(router_bc, batch):
            ranks = from_bytes(batch["ranks"]).view(rank_dtype)
            ids = batch["row_id"].to_numpy()
            router, (row, member) = router_bc.value, flatten_with_parent_indices(
                batch["members"]
            )
            for request_idx, end_node, _ in router.walks(
                bootstrap, ranks, ids, row, member, drawn
            ):
                row_idx = row[request_idx]
                start_keys = router.keys[end_node]
                yield to_record_batch(
                    key=router.shard[end_node],
                    row_id=ids[row_idx],
                    ranks=to_fixed_size_list(ranks[row_idx]),
                    start=start_keys,
                )

        def route_within_shard(bucket_count, packed, shard):
            router = _build_rank_router(
                thresholds, next(unpack_shards(shard, ROUTING_COLUMNS))
            )
            records = unpack(packed)
            ids = records["row_id"].to_numpy()
            start_nodes = find_key_indices(router.keys, records["start"].to_numpy())
            leaf = router.descend(
                to_matrix(records["ranks"]), np.arange(len(ids)), start_nodes
            )
            columns = {
                "row_id": ids,
                "tree": (router.keys[leaf] >> NODE_BITS).astype(np.int32),
            }
            columns |= build_columns(router.keys[leaf], router.value[leaf])
            return pack(
                to_record_batch(
                    key=splitmix64(ids) % np.uint64(bucket_count), **columns
                )
            )

        with Scratch(spark, "visitors") as scratch:
            ranked_df = map_batches(
                _select_requests(rows, members),
                encode_ranks,
                "row_id bigint, ranks binary, members array<int>",
            )
            ranked_df = scratch.table(ranked_df)
            request_counts = _count_occurrences(
                ranked_df, explode("members"), self.size
            )
            rows_per_tree = np.repeat(request_counts, bootstrap.trees) * (
                math.exp(-bootstrap.rate) if drawn is False else 1
            )
            max_entries = max_entries_per_pass(
                int(request_counts.max()), width * rank_dtype.itemsize
            )
            shuffle_sizes = np.maximum(rows_per_tree, self.node_count / self.tree_count)
            passes = _group_trees_by_load(
                np.maximum(top_sizes / MAX_TOP_NODES, shuffle_sizes / max_entries),
                self.wave,
            )
            max_results = (
                max(
                    max_entries,
                    request_counts.sum() + len(passes) * request_counts.max(),
                )
                if combiner
                else np.inf
            )
            bucket_count = (
                int(min(max_results, rows_per_tree.sum()) // VISITOR_ROWS)
                + spark.sparkContext.defaultParallelism
            )
            for pass_idx, trees in enumerate(passes):
                pass_nodes = top_nodes.filter(col("tree").between(trees[0], trees[-1]))
                router_bc = spark.sparkContext.broadcast(
                    _build_rank_router(thresholds, pass_nodes.toArrow())
                )
                shards = self._shards.filter(
                    f"last_tree >= {trees[0]} AND first_tree <= {trees[-1]}"
                )
                with Scratch(spark, "visits") as pass_scratch:
                    routed_df = pass_scratch.table(
                        map_to_packed_batches(
                            ranked_df, partial(route_to_shards, router_bc)
                        )
                    )
                    cogroup_fn = partial(route_within_shard, bucket_count)
                    result_df = cogroup_packed_batches(
                        routed_df,
                        shards.withColumn("key", col("shard")),
                        cogroup_fn,
                        PACKED_BATCH_SCHEMA,
                        VISITOR_ROWS,
                    )
                    result_df = (
                        map_groups(result_df, ["key"], combiner, PACKED_BATCH_SCHEMA)
                        if combiner
                        else result_df
                    )
                    pass_results.append(
                        settled(result_df).withColumn("turn", lit(pass_idx))
                    )
                router_bc.destroy()
        return reduce(DataFrame.union, pass_results)

    @classmethod
    def combine(cls, panels):
        seeds = np.concatenate([panel.bootstrap.seeds for panel in panels])
        cuts = [panel.cuts for panel in panels]
        combined = replace(
            panels[0],
            node_count=sum(panel.node_count for panel in panels),
            bootstrap=replace(panels[0].bootstrap, seeds=seeds),
            cuts=(
                None
                if any(panel_cuts is None for panel_cuts in cuts)
                else np.unique(np.concatenate(cuts), axis=0)
            ),
            out_of_bag=None,
        )
        panel_offsets = zip(
            panels, accumulate((panel.tree_count for panel in panels), initial=0)
        )
        if combined.map_only and all(
            isinstance(panel.nodes, pa.Table) for panel in panels
        ):
            parts = (
                p.nodes.set_column(
                    0, "tree", pa.array(p.nodes["tree"].to_numpy() + offset)
                )
                for p, offset in panel_offsets
            )
            return replace(combined, nodes=pa.concat_tables(parts))
        strides = {"shard": 1 << NODE_BITS, "first_tree": 1, "last_tree": 1}
        parts = (
            panel._shards.withColumns(
                {name: col(name) + offset * stride for name, stride in strides.items()}
            )
            for panel, offset in panel_offsets
        )
        return replace(combined, nodes=reduce(DataFrame.union, parts))
