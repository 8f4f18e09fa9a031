"""Train many trees at once on a distributed table (based on Panda, Herbach, Basu and Bayardo 2009).

The top of every tree grows one level per pass: tasks build partial histograms, and Spark merges them by node. Once a
node has few enough rows, they are shuffled to a single task that finishes its subtree. Every tree needs its own copy
of the rows for that, so the shuffle runs in several passes, and each pass's shuffle data is released before the next.
Subtrees are written directly to a table; only top nodes are collected to the driver, for as many trees at a time as
``MAX_TOP_NODES`` allows. All passes read one byte per feature (see ``cuts``).
"""

from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession

from conclave.errors import FitError
from conclave.functions.draws import splitmix64
from conclave.learners.training import TrainingSet
from conclave.runtime.parcels import map_to_packed_batches, unpack
from conclave.runtime.scratch import settled
from conclave.runtime.tasks import (
    aggregate,
    to_batch_rdd,
    from_bytes,
    joined_batches,
    map_groups,
    to_matrix,
    group_indices_by_value,
    to_record_batch,
    to_fixed_size_list,
)
from conclave.runtime.workspace import checkpoint
from conclave.trees.nodes import (
    NODE_SCHEMA,
    SHARD_SCHEMA,
    BootstrapSampler,
    TreeRouter,
    nodes_to_shards,
    shards_to_nodes,
    pack_shard,
)
from conclave.trees.pruning import prune, prune_across_shards
from conclave.trees.splits import (
    NODE_BITS,
    NODE_MASK,
    SplitCriteria,
    decide,
    build_histogram,
    left_child,
    find_key_indices,
    merge_histograms,
)

MAX_SUBTREE_ROWS = 250_000
MAX_SUBTREE_BYTES = 512 << 20
SUBTREES_PER_TREE = 2000
SUBTREE_VALUES = 700_000
ENTRIES_PER_SHARD = 500_000
ENTRIES_PER_STEP = 60_000
MAX_TOP_NODES = 500_000
HISTOGRAM_NODES = 64
# Merging a histogram costs the same regardless of row count, so each one covers about this many bytes of input.
HISTOGRAM_BYTES = 8 << 20
# Each pass shuffles this many uncompressed bytes or this many copies of the table, whichever is larger.
SHUFFLE_PASS_BYTES = 1 << 30
SHUFFLE_PASS_COPIES = 4
# Trees up to this depth are finished by histogram passes, which is cheaper than shuffling their rows.
SHALLOW_TREE_DEPTH = 4


@dataclass(eq=False)
class TreeTrainingContext:
    """Training state shared by all tasks. ``columns``, ``cut_set`` and ``mass`` have one entry per ensemble member."""

    rules: SplitCriteria
    bootstrap: BootstrapSampler
    tried: int
    columns: np.ndarray
    cuts: np.ndarray
    cut_set: np.ndarray
    mass: np.ndarray

    def member(self, nodes: np.ndarray) -> np.ndarray:
        return (nodes["key"] >> NODE_BITS) // self.bootstrap.trees

    def candidates(self, nodes: np.ndarray) -> np.ndarray:
        """Return each node's next candidate features, from a permutation that depends only on the node."""
        num_features = self.columns.shape[1]
        seeds = splitmix64(
            self.bootstrap.tree_seeds(nodes["key"] >> NODE_BITS)
            + splitmix64(nodes["key"] & NODE_MASK)
        )
        permutations = np.argsort(
            splitmix64(seeds[:, None] ^ splitmix64(np.arange(num_features))), axis=1
        )
        positions = (
            nodes["attempt"][:, None] * self.tried + np.arange(self.tried)
        ) % num_features
        return self.columns[
            self.member(nodes)[:, None],
            np.take_along_axis(permutations, positions, axis=1),
        ]

    def decide(
        self, nodes: np.ndarray, candidates: np.ndarray, found: np.ndarray
    ) -> np.ndarray:
        return decide(self.rules, nodes, candidates, found, self.columns.shape[1])

    def table(
        self, nodes: np.ndarray, shard: int, top: np.ndarray | bool
    ) -> pa.RecordBatch:
        stats = nodes["stats"].T
        with np.errstate(invalid="ignore"):
            return to_record_batch(
                tree=(nodes["key"] >> NODE_BITS).astype(np.int32),
                node=nodes["key"] & NODE_MASK,
                feature=nodes["feature"].copy(),
                threshold=self.cuts[
                    self.cut_set[self.member(nodes)], nodes["feature"], nodes["bin"]
                ],
                value=self.rules.value(stats).T,
                shard=np.full(len(nodes), shard),
                top=np.full(len(nodes), top),
                gain=nodes["gain"].copy(),
                row_count=stats[-1].astype(np.int64),
                weight=self.rules.weight(stats),
                impurity=self.rules.impurity(stats),
            )

    def arrivals(self, closed: list[np.ndarray], nodes: np.ndarray):
        """Return a function that yields ``binned, row, node, weight`` for a batch's sampled rows that reach ``nodes``."""
        all_nodes = np.concatenate([*closed, nodes])
        table = self.table(all_nodes, 0, True).drop_columns("threshold")
        router = TreeRouter(
            table.append_column(
                "threshold", pa.array(all_nodes["bin"].astype(np.uint8))
            )
        )
        node_indices = find_key_indices(nodes["key"], router.keys)
        members = np.unique(self.member(nodes))

        def route_batch(batch):
            weights = to_matrix(batch["masses"])
            row_ids = batch["row_id"].to_numpy()
            binned = list(
                map(
                    np.ascontiguousarray,
                    np.hsplit(from_bytes(batch["bins"]), len(self.cuts)),
                )
            )
            for member in members:
                member_weights = weights[:, self.mass[member]]
                member_bins = binned[self.cut_set[member]]
                rows = np.flatnonzero(member_weights > 0)
                traversals = router.walks(
                    self.bootstrap,
                    member_bins,
                    row_ids,
                    rows,
                    np.full(len(rows), member),
                    drawn=True,
                )
                for request, end, sample_counts in traversals:
                    matched = np.flatnonzero(node_indices[end] >= 0)
                    if len(matched):
                        row = rows[request[matched]]
                        yield member_bins, row, node_indices[
                            end[matched]
                        ], member_weights[row] * sample_counts[matched]

        return route_batch


def _sort_by_key(nodes: np.ndarray) -> np.ndarray:
    return nodes[np.argsort(nodes["key"])]


def _split_by_histograms(
    batches: RDD, context: TreeTrainingContext, closed, nodes
) -> np.ndarray:
    criteria = context.rules
    candidates = context.candidates(nodes)
    route_batch = context.arrivals(closed, nodes)
    bins_per_node = context.tried * criteria.bins

    def iter_histogram_chunks(batch):
        target = batch["target"].to_numpy()
        for binned, row, node, weight in route_batch(batch):
            histogram = build_histogram(
                criteria, candidates, binned, target, row, node, weight
            )
            groups, starts = np.unique(
                histogram[0].astype(np.int64) // (bins_per_node * HISTOGRAM_NODES),
                return_index=True,
            )
            yield from zip(groups.tolist(), np.hsplit(histogram, starts[1:]))

    def build_partial_histograms(batch):
        # Trees are processed in order and share no histogram bins, so a group's chunks can simply be concatenated.
        for group, chunks in groupby(iter_histogram_chunks(batch), itemgetter(0)):
            yield group, np.hstack([chunk for _, chunk in chunks])

    split_results = aggregate(
        batches,
        build_partial_histograms,
        result_bytes=len(nodes) * bins_per_node * (nodes["stats"].shape[1] + 1) * 8,
        merge=merge_histograms,
        finish=lambda found: context.decide(nodes, candidates, found),
    )
    return np.concatenate([nodes[:0], *split_results.values()])


def _finish_subtrees(
    context: TreeTrainingContext, nodes, binned, target, row, node, weight
) -> np.ndarray:
    closed = []
    while len(nodes):
        candidates = context.candidates(nodes)
        histogram = build_histogram(
            context.rules, candidates, binned, target, row, node, weight
        )
        split_results = context.decide(nodes, candidates, histogram)
        parents = split_results[: len(nodes)]
        nodes = _sort_by_key(split_results[split_results["open"]])
        closed.append(split_results[~split_results["open"]])

        keys = parents["key"][:, None]
        feature = parents["feature"].copy()
        next_indices = find_key_indices(
            nodes["key"],
            np.where(
                feature[:, None] >= 0, left_child(keys) + np.arange(2), keys
            ).ravel(),
        )
        values = binned.take(row * binned.shape[1] + np.maximum(feature, 0).take(node))
        node = next_indices.take(2 * node + (values > parents["bin"].copy().take(node)))
        active = np.flatnonzero(node >= 0)
        row = row.take(active)
        node = node.take(active)
        weight = weight.take(active)
    return np.concatenate(closed)


def max_entries_per_pass(row_count: int, width: int) -> int:
    """Return the number of (row, tree) pairs to shuffle in one pass."""
    return max(SHUFFLE_PASS_BYTES // (width + 20), SHUFFLE_PASS_COPIES * row_count, 1)


def _shuffle_to_shards(
    rows: DataFrame, route_batch, shard_ids: np.ndarray
) -> DataFrame:
    """Pack the binned rows that reach each node, with their weights, into batches keyed by the node's shard."""

    def key_by_shard(batch):
        target = batch["target"].to_numpy()
        for binned, row, node, weight in route_batch(batch):
            bins = to_fixed_size_list(binned[row])
            node_indices = node.astype(np.int32)
            yield to_record_batch(
                key=shard_ids[node],
                bins=bins,
                target=target[row],
                node=node_indices,
                weight=weight,
            )

    return map_to_packed_batches(rows, key_by_shard)


def _grow_shards(
    rows: DataFrame,
    context: TreeTrainingContext,
    closed,
    nodes,
    shard_ids: np.ndarray,
    store,
) -> DataFrame:
    """Grow the subtrees rooted at ``nodes`` in one shuffle pass and return the stored shards."""
    criteria = context.rules
    first_shard = int(shard_ids[0])

    def grow_shard(packed_batches):
        shard = unpack(packed_batches)
        shard = shard.take(np.argsort(shard["node"].to_numpy(), kind="stable"))
        binned = to_matrix(shard["bins"])
        target = shard["target"].to_numpy()
        weight = shard["weight"].to_numpy()
        row = np.arange(len(shard))
        node = shard["node"].to_numpy().astype(np.intp)
        boundaries = np.unique(
            np.append(np.searchsorted(node, node[::ENTRIES_PER_STEP]), len(node))
        )
        subtree_nodes = []
        for chunk in map(slice, boundaries, boundaries[1:]):
            first, last = node[chunk][[0, -1]]
            args = binned, target, row[chunk], node[chunk] - first, weight[chunk]
            subtree_nodes.append(
                _finish_subtrees(context, nodes[first : last + 1], *args)
            )
        subtree_nodes = np.concatenate(subtree_nodes)
        table = context.table(
            subtree_nodes,
            packed_batches["key"][0].as_py(),
            find_key_indices(nodes["key"], subtree_nodes["key"]) >= 0,
        )
        if criteria.max_leaf_nodes:
            return pack_shard(prune(table, criteria.max_leaf_nodes, 0.0))
        return pack_shard(
            prune(table, None, criteria.ccp_alpha * subtree_nodes["root_weight"])
            if criteria.ccp_alpha
            else table
        )

    routing_nodes = [
        group[np.isin(group["key"] >> NODE_BITS, nodes["key"] >> NODE_BITS)]
        for group in closed
    ]
    packed_df = _shuffle_to_shards(
        rows, context.arrivals(routing_nodes, nodes), shard_ids
    )
    packed_df = packed_df.selectExpr("*", f"int(key - {first_shard}) AS task")
    partitioned_df = packed_df.repartitionById(
        int(shard_ids[-1]) - first_shard + 1, "task"
    )
    return store(map_groups(partitioned_df, ["task"], grow_shard, SHARD_SCHEMA))


def _grow_subtrees(
    rows: DataFrame,
    context: TreeTrainingContext,
    closed,
    nodes,
    first_shard: int,
    training: TrainingSet,
):
    """Shuffle the rows of small nodes into size-bounded shards, several per pass, and grow their subtrees there."""
    row_counts = nodes["stats"][:, -1]
    cores = rows.sparkSession.sparkContext.defaultParallelism
    shard_count = max(
        min(cores, int(row_counts.sum() // ENTRIES_PER_STEP) + 2),
        int(row_counts.sum() // ENTRIES_PER_SHARD) + 1,
    )
    shard_ids = (
        (np.cumsum(row_counts) - row_counts / 2) * shard_count // row_counts.sum()
    ).astype(np.int64)
    shard_dfs = []
    entries_per_pass = max_entries_per_pass(training.row_count, training.width)
    for _, indices in group_indices_by_value(
        shard_ids // (cores * -(-entries_per_pass // (cores * ENTRIES_PER_SHARD)))
    ):
        # Routing needs both children of a node, even when they are processed in different passes.
        other_nodes = [*closed, np.delete(nodes, indices)]
        shard_dfs.append(
            _grow_shards(
                rows,
                context,
                other_nodes,
                nodes[indices],
                first_shard + shard_ids[indices],
                training.store,
            )
        )
    return reduce(DataFrame.union, shard_dfs)


def _checkpoint_top_nodes(spark: SparkSession, top: pa.RecordBatch) -> DataFrame:
    return checkpoint(
        spark.createDataFrame(
            pa.Table.from_batches([pack_shard(top)]), SHARD_SCHEMA
        ).coalesce(1)
    )


def _grow_tree_batch(
    rows: DataFrame,
    context: TreeTrainingContext,
    trees: np.ndarray,
    subtree_row_limit: int,
    training: TrainingSet,
):
    """Grow a batch of trees. Return its stored shards (in-memory nodes if it has no subtrees) and top node count."""
    spark, criteria = rows.sparkSession, context.rules
    batches = to_batch_rdd(rows).mapPartitions(partial(joined_batches, HISTOGRAM_BYTES))
    nodes = criteria.nodes(trees << NODE_BITS)
    closed = []
    subtree_roots = []
    while len(nodes):
        split_results = _split_by_histograms(
            batches, context, closed + subtree_roots, nodes
        )
        is_small = (split_results["stats"][:, -1] <= subtree_row_limit) & (
            criteria.max_depth > SHALLOW_TREE_DEPTH
        )
        closed.append(split_results[~split_results["open"]])
        subtree_roots.append(split_results[split_results["open"] & is_small])
        nodes = _sort_by_key(split_results[split_results["open"] & ~is_small])
        if (
            top_count := sum(map(len, [*closed, *subtree_roots, nodes]))
        ) > 2 * MAX_TOP_NODES:
            raise FitError(
                "the trees are too large; limit them by max_samples, max_depth or min_samples_leaf"
            )

    top_shard = int(trees[0]) << NODE_BITS
    subtree_roots = _sort_by_key(np.concatenate(subtree_roots))
    top = context.table(np.concatenate(closed), top_shard, True)
    subtrees_df = (
        _grow_subtrees(rows, context, closed, subtree_roots, top_shard + 1, training)
        if len(subtree_roots)
        else None
    )
    if subtrees_df is None:
        leaf_penalty = criteria.ccp_alpha * np.concatenate(closed)["root_weight"]
        top = (
            prune(top, criteria.max_leaf_nodes, leaf_penalty)
            if criteria.max_leaf_nodes or criteria.ccp_alpha
            else top
        )
        return pa.Table.from_batches([top]), top_count
    if not (criteria.ccp_alpha or criteria.max_leaf_nodes):
        return (
            subtrees_df.union(_checkpoint_top_nodes(spark, top))
            if len(top)
            else subtrees_df
        ), top_count
    subtrees_df = shards_to_nodes(subtrees_df)
    if not criteria.max_leaf_nodes:
        top_nodes = np.concatenate([*closed, subtree_roots])
        table = context.table(top_nodes, top_shard, True)
        leaf_penalty = criteria.ccp_alpha * top_nodes["root_weight"]
        top, subtrees_df = prune_across_shards(
            table, leaf_penalty, subtree_roots["key"], subtrees_df
        )
    nodes_df = subtrees_df.union(
        spark.createDataFrame(pa.Table.from_batches([top]), NODE_SCHEMA).coalesce(1)
    )
    if criteria.max_leaf_nodes:
        # Each subtree is already pruned to the same leaf limit, which bounds the size of a tree here.
        nodes_df = map_groups(
            nodes_df, ["tree"], lambda tree: _prune_tree(tree, criteria), NODE_SCHEMA
        )
    return settled(nodes_to_shards(nodes_df)), top_count


def _compute_work_limits(
    training: TrainingSet, context: TreeTrainingContext, trees: int
) -> tuple[int, int]:
    """Return the row limit for growing a subtree in one task, and the maximum number of trees in the first batch.

    With few trees, nodes stay distributed until every core can get a subtree large enough to justify a task. With
    billions of rows, the limit rises as far as task memory allows, to keep the number of top nodes from growing. Each
    level has at most row_count / subtree_row_limit nodes over the limit, which bounds the top node count of even the
    most unbalanced tree.
    """
    row_count = training.row_count
    depth = context.rules.max_depth
    rows_per_task = (
        trees * row_count // (2 * training.spark.sparkContext.defaultParallelism)
    )
    default_limit = min(
        MAX_SUBTREE_ROWS, max(rows_per_task, SUBTREE_VALUES // context.tried)
    )
    max_rows_in_memory = MAX_SUBTREE_BYTES // (training.width + 40 + 24 * context.tried)
    subtree_row_limit = max(
        default_limit, min(row_count // SUBTREES_PER_TREE, max_rows_in_memory)
    )
    top_nodes_per_tree = (
        min(2 << depth, 3 + 2 * depth * (row_count // subtree_row_limit))
        if depth > SHALLOW_TREE_DEPTH
        else 2 << depth
    )
    return subtree_row_limit, max(1, MAX_TOP_NODES // top_nodes_per_tree)


def grow_forest(
    rows: DataFrame, training: TrainingSet, context: TreeTrainingContext
) -> tuple[DataFrame | pa.Table, int]:
    """Grow all members' trees from ``row_id, bins, target, masses``. Return the nodes and the largest tree batch size.

    Batches after the first are sized from the top node counts observed so far. A forest that fits in one batch and has
    only top nodes stays in memory. Any other forest is written to the shared directory as shards.
    """
    trees = np.arange(len(context.mass) * context.bootstrap.trees)
    subtree_row_limit, batch_size = _compute_work_limits(training, context, len(trees))
    shard_dfs, batch_sizes, top_count = [], [], 0
    while len(tree_batch := trees[sum(batch_sizes) : sum(batch_sizes) + batch_size]):
        nodes, batch_top_count = _grow_tree_batch(
            rows, context, tree_batch, subtree_row_limit, training
        )
        if len(tree_batch) == len(trees):
            return nodes, len(trees)
        in_memory = isinstance(nodes, pa.Table)
        shard_dfs.append(
            settled(nodes_to_shards(training.spark.createDataFrame(nodes, NODE_SCHEMA)))
            if in_memory
            else nodes
        )
        batch_sizes.append(len(tree_batch))
        top_count += batch_top_count
        batch_size = max(1, MAX_TOP_NODES * sum(batch_sizes) // max(top_count, 1))
    return reduce(DataFrame.union, shard_dfs), max(batch_sizes)


def _prune_tree(tree: pa.RecordBatch, criteria: SplitCriteria) -> pa.RecordBatch:
    return prune(
        tree,
        criteria.max_leaf_nodes,
        criteria.ccp_alpha * tree["weight"].to_numpy().max(),
    )
