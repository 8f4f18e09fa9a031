"""Post-pruning of fully grown trees.

A node's split depends only on its own rows, so a tree grown best-first is a subtree of the fully grown
tree and can be selected from its nodes afterwards.
"""

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from conclave.runtime.tasks import map_batches, group_indices_by_value, to_record_batch
from conclave.trees.nodes import NODE_SCHEMA, node_keys
from conclave.trees.splits import NODE_MASK, left_child, find_key_indices


def prune(
    nodes: pa.RecordBatch,
    max_leaves: int | None,
    penalty: np.ndarray | float,
    subtree_gain=0.0,
) -> pa.RecordBatch:
    """Limit each (sub)tree to ``max_leaves`` best-first, then apply cost-complexity pruning with ``penalty`` per leaf.

    ``subtree_gain`` is the net gain of the subtrees that are stored elsewhere and represented by placeholder leaves.
    """
    order = np.argsort(node_keys(nodes))
    nodes, penalty, net_gain = nodes.take(order), *(
        np.broadcast_to(x, len(order))[order] for x in (penalty, subtree_gain)
    )
    keys = node_keys(nodes)
    gain = nodes["gain"].to_numpy()
    feature = nodes["feature"].to_numpy()
    is_split = feature >= 0
    left = find_key_indices(keys, left_child(keys))
    reachable = np.ones(len(keys), bool)
    reachable[left[is_split]] = reachable[left[is_split] + 1] = False
    levels = [
        idx for _, idx in group_indices_by_value(np.frexp((keys & NODE_MASK) + 1)[1])
    ]

    if max_leaves:
        is_split = _select_splits_best_first(
            np.flatnonzero(reachable & is_split), is_split, left, gain, max_leaves
        )
    if penalty.any():
        for level in reversed(levels):
            idx = level[is_split[level]]
            net_gain[idx] = np.maximum(
                gain[idx]
                - penalty[idx]
                + net_gain[left[idx]]
                + net_gain[left[idx] + 1],
                0,
            )
        is_split = is_split & (net_gain > 0)
    for level in levels:
        idx = level[is_split[level] & reachable[level]]
        reachable[left[idx]] = reachable[left[idx] + 1] = True
    return _retain_splits(nodes, is_split).filter(pa.array(reachable))


def _retain_splits(nodes: pa.RecordBatch, is_split: np.ndarray) -> pa.RecordBatch:
    for name, leaf_default in ("feature", np.int32(-1)), ("gain", 0.0):
        values = np.where(is_split, nodes[name].to_numpy(), leaf_default)
        nodes = nodes.set_column(
            nodes.schema.get_field_index(name), name, pa.array(values)
        )
    return nodes


def _find_root_indices(keys: np.ndarray, roots: np.ndarray) -> np.ndarray:
    """Return the index of each node's subtree root in the sorted ``roots``."""
    keys, root_idx = keys.copy(), find_key_indices(roots, keys)
    while len(unresolved := np.flatnonzero(root_idx < 0)):
        keys[unresolved] -= (keys[unresolved] & NODE_MASK) // 2 + 1
        root_idx[unresolved] = find_key_indices(roots, keys[unresolved])
    return root_idx


def prune_across_shards(
    top_nodes: pa.RecordBatch,
    penalty: np.ndarray,
    roots: np.ndarray,
    subtrees: DataFrame,
) -> tuple[pa.RecordBatch, DataFrame]:
    """Finish pruning trees whose subtrees are already pruned, without loading a whole tree into one task.

    ``top_nodes`` ends with the subtree ``roots`` as placeholder leaves. Only each subtree's net gain is needed.
    """
    root_penalties = penalty[-len(roots) :]

    def compute_net_gains(batch):
        splits = batch.filter(batch["feature"].to_numpy() >= 0)
        root_idx = _find_root_indices(node_keys(splits), roots)
        yield to_record_batch(
            root=root_idx, profit=splits["gain"].to_numpy() - root_penalties[root_idx]
        )

    gain_by_root = (
        map_batches(subtrees, compute_net_gains, "root bigint, profit double")
        .groupBy("root")
        .sum("profit")
        .toArrow()
    )
    subtree_gain = np.zeros(top_nodes.num_rows)
    subtree_gain[gain_by_root["root"].to_numpy() - len(roots)] = gain_by_root.column(
        1
    ).to_numpy()
    top_nodes = prune(top_nodes, None, penalty, subtree_gain)
    reachable = np.isin(roots, node_keys(top_nodes))
    retained_df = map_batches(
        subtrees,
        lambda batch: [
            batch.filter(reachable[_find_root_indices(node_keys(batch), roots)])
        ],
        NODE_SCHEMA,
    )
    return (
        top_nodes.filter(find_key_indices(roots, node_keys(top_nodes)) < 0),
        retained_df,
    )


def _select_splits_best_first(
    roots, is_split, left, gain, max_leaves: int
) -> np.ndarray:
    selected = np.zeros(len(is_split), bool)
    for root in roots.tolist():
        heap, leaf_count = [(-gain[root], root)], 1
        while heap and leaf_count < max_leaves:
            _, node = heapq.heappop(heap)
            selected[node], leaf_count = True, leaf_count + 1
            for child in left[node], left[node] + 1:
                if is_split[child]:
                    heapq.heappush(heap, (-gain[child], child))
    return selected
