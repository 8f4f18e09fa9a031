"""Task-local split finding: build histograms of binned rows per open node and select the best splits.

A node's key is ``tree << 32 | node``, where the root is 0 and node n has the children 2n + 1 and 2n + 2.
Its statistics are a weight per class (classification), or the weight, weighted sum and weighted sum of squares
of the target (regression), followed in both cases by the row count.
"""

from dataclasses import dataclass

import numpy as np

NODE_BITS = 32
NODE_MASK = (1 << NODE_BITS) - 1
MAX_DEPTH = 30
# Up to this many statistics per entry and candidate, a dense histogram is faster than finding non-empty cells first.
DENSE_STATISTICS = 2


def left_child(key: np.ndarray) -> np.ndarray:
    return key + (key & NODE_MASK) + 1


def find_key_indices(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return each key's index in ``sorted_keys``, or -1 if it is missing."""
    if not len(sorted_keys):
        return np.full(len(keys), -1)
    indices = np.searchsorted(sorted_keys, keys)
    return np.where(sorted_keys.take(indices, mode="clip") == keys, indices, -1)


def _x_log_x(values: np.ndarray) -> np.ndarray:
    return values * np.log2(np.maximum(values, 1e-300))


@dataclass(frozen=True)
class SplitCriteria:
    """Split quality measures and constraints. The first axis of a statistics array indexes the statistic.

    ``min_samples_split`` and ``min_samples_leaf`` have one entry per member, since they may be given as fractions of
    its row count. ``trees`` is the number of trees per member.
    """

    criterion: str
    class_count: int
    bins: int
    max_depth: int
    trees: int
    min_samples_split: tuple[int, ...]
    min_samples_leaf: tuple[int, ...]
    min_weight_fraction_leaf: float
    min_impurity_decrease: float
    ccp_alpha: float
    max_leaf_nodes: int | None

    def nodes(self, keys: np.ndarray) -> np.ndarray:
        """Create open nodes with zeroed statistics and no split."""
        fields = [
            ("key", "i8"),
            ("open", "?"),
            ("attempt", "i4"),
            ("feature", "i4"),
            ("bin", "i4"),
            ("gain", "f8"),
        ]
        nodes = np.zeros(
            len(keys),
            [
                *fields,
                ("root_weight", "f8"),
                ("stats", "f8", (self.class_count or 3) + 1),
            ],
        )
        nodes["key"], nodes["open"], nodes["feature"] = keys, True, -1
        return nodes

    def weight(self, stats: np.ndarray) -> np.ndarray:
        return stats[: self.class_count or 1].sum(axis=0)

    def value(self, stats: np.ndarray) -> np.ndarray:
        """Return the class proportions for classification, or the mean target for regression."""
        return (
            stats[: self.class_count] if self.class_count else stats[1:2]
        ) / self.weight(stats)

    def impurity(self, stats: np.ndarray) -> np.ndarray:
        value = self.value(stats)
        if self.criterion == "gini":
            return 1 - np.square(value).sum(axis=0)
        if self.criterion == "entropy":
            return np.abs(_x_log_x(value).sum(axis=0))
        variance = stats[2] / stats[0] - np.square(value[0])
        return np.where(variance > 1e-14 * np.square(value[0]), variance, 0.0)

    def gain(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the weighted impurity decrease of a split."""
        left_weight = self.weight(left)
        right_weight = self.weight(right)
        if self.criterion == "entropy":
            left = left[: self.class_count]
            right = right[: self.class_count]
            class_term = (
                _x_log_x(left) + _x_log_x(right) - _x_log_x(left + right)
            ).sum(axis=0)
            return np.maximum(
                class_term
                + _x_log_x(left_weight + right_weight)
                - _x_log_x(left_weight)
                - _x_log_x(right_weight),
                0,
            )
        return (
            np.square(self.value(left) - self.value(right)).sum(axis=0)
            * left_weight
            * right_weight
            / (left_weight + right_weight)
        )

    def least_sizes(self, nodes: np.ndarray) -> np.ndarray:
        """Return ``min_samples_split`` and ``min_samples_leaf`` for each node."""
        return np.array([self.min_samples_split, self.min_samples_leaf])[
            :, (nodes["key"] >> NODE_BITS) // self.trees
        ]

    def worth_splitting(self, nodes: np.ndarray) -> np.ndarray:
        stats = nodes["stats"].T
        under_max_depth = nodes["key"] & NODE_MASK < (1 << self.max_depth) - 1
        min_split, min_leaf = self.least_sizes(nodes)
        has_enough_rows = stats[-1] >= np.maximum(min_split, 2 * min_leaf)
        # A node's weighted impurity is an upper bound on the gain of its subtree.
        cost = self.impurity(stats) * self.weight(stats) / nodes["root_weight"]
        return (
            under_max_depth
            & has_enough_rows
            & (cost > 0)
            & (cost >= max(self.min_impurity_decrease, self.ccp_alpha))
        )


def _compact(cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique cells and inverse indices, using a lookup table when that is faster than sorting."""
    low, high = cells.min(), cells.max()
    if high - low > 32 * len(cells):
        return np.unique(cells, return_inverse=True)
    cells = cells - low
    seen = np.zeros(high - low + 1, bool)
    seen[cells] = True
    nonempty = np.flatnonzero(seen)
    position = np.empty(len(seen), np.intp)
    position[nonempty] = np.arange(len(nonempty))
    return nonempty + low, position[cells]


def _build_dense_histogram(
    criteria: SplitCriteria, candidates, first: int, binned, labels, start, node, weight
) -> np.ndarray:
    """Dense ``build_histogram`` for few nodes with many entries. ``candidates`` and ``node`` are relative to node ``first``."""
    (node_count, candidate_count), stat_count = (
        candidates.shape,
        criteria.class_count or 3,
    )
    histogram = np.empty((stat_count + 1, node_count, candidate_count, criteria.bins))
    size = node_count * criteria.bins
    offset = node * criteria.bins
    if criteria.class_count:
        offset += labels.astype(np.intp) * size
    addends = (
        [weight]
        if criteria.class_count
        else [weight * labels**power for power in range(3)]
    )
    output_count = criteria.class_count or 1
    shape = (-1, node_count, criteria.bins)
    for slot, features in enumerate(np.ascontiguousarray(candidates.T)):
        cells = offset + binned.take(
            start + (features.take(node) if node_count > 1 else features[0])
        )
        histogram[:-1, :, slot] = np.concatenate(
            [np.bincount(cells, addend, output_count * size) for addend in addends]
        ).reshape(shape)
        histogram[-1, :, slot] = (
            np.bincount(cells, minlength=output_count * size).reshape(shape).sum(axis=0)
        )
    nonempty = np.flatnonzero(histogram[-1])
    return np.vstack(
        [
            first * candidate_count * criteria.bins + nonempty,
            histogram.reshape(stat_count + 1, -1).take(nonempty, axis=1),
        ]
    )


def build_histogram(
    criteria: SplitCriteria, candidates, binned, target, row, node, weight
) -> np.ndarray:
    """Aggregate statistics per non-empty (node, candidate, bin) cell. The first row holds the ascending cell ids.

    Entry i assigns row ``row[i]`` of ``binned`` and ``target`` to ``node[i]`` with ``weight[i]``.
    """
    candidate_count = candidates.shape[1]
    start = row * binned.shape[1]
    labels = target.take(row)
    first, last = int(node.min()), int(node.max())
    if (last - first + 1) * criteria.bins * (
        criteria.class_count or 3
    ) <= DENSE_STATISTICS * len(row):
        return _build_dense_histogram(
            criteria,
            candidates[first : last + 1],
            first,
            binned,
            labels,
            start,
            node - first,
            weight,
        )
    cells = np.empty((candidate_count, len(row)), np.int64)
    for slot, features in enumerate(np.ascontiguousarray(candidates.T)):
        np.add(
            (node * candidate_count + slot) * criteria.bins,
            binned.take(start + features.take(node)),
            out=cells[slot],
        )
    cells, inverse = _compact(cells.ravel())
    size = len(cells)
    if criteria.class_count:
        class_cells = (
            inverse.reshape(candidate_count, -1) + labels.astype(np.intp) * size
        ).ravel()
        sums = np.bincount(
            class_cells, np.tile(weight, candidate_count), criteria.class_count * size
        ).reshape(-1, size)
    else:
        sums = [
            np.bincount(inverse, np.tile(weight * labels**power, candidate_count), size)
            for power in range(3)
        ]
    return np.vstack([cells, *sums, np.bincount(inverse, minlength=size)])


def merge_histograms(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    if np.array_equal(first[0], second[0]):
        return np.vstack([first[0], first[1:] + second[1:]])
    cells, inverse = _compact(np.append(first[0], second[0]).astype(np.int64))
    return np.vstack(
        [
            cells,
            *(
                np.bincount(inverse, stat, len(cells))
                for stat in np.hstack([first[1:], second[1:]])
            ),
        ]
    )


def _find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    starts = np.flatnonzero(np.diff(values, prepend=-1))
    return starts, np.diff(starts, append=len(values))


def _find_best_splits(
    criteria: SplitCriteria,
    parents: np.ndarray,
    stats: np.ndarray,
    candidate_runs,
    node_runs,
) -> np.ndarray:
    """Return the cell to split after for each node, or -1 if no split is valid. Ties go to the first split."""
    (starts, lengths), (node_starts, node_lengths) = candidate_runs, node_runs
    weight = criteria.weight(parents["stats"].T)
    # All nodes share one cumulative sum. Normalize each node's sums by its weight and center its targets on its
    # mean, so that rounding errors from high-weight nodes don't affect low-weight ones.
    normalized = stats / np.repeat(weight, node_lengths)
    normalized[-1] = stats[-1]
    if not criteria.class_count:
        normalized[1] -= normalized[0] * np.repeat(
            parents["stats"][:, 1] / weight, node_lengths
        )
    cumulative = np.cumsum(normalized, axis=1)
    left = cumulative - np.repeat(
        cumulative[:, starts] - normalized[:, starts], lengths, axis=1
    )
    right = np.repeat(cumulative[:, starts + lengths - 1], lengths, axis=1) - cumulative
    min_weight = np.repeat(
        criteria.min_weight_fraction_leaf
        * parents["root_weight"]
        / weight
        * (1 - 1e-9),
        node_lengths,
    )
    is_valid = np.minimum(left[-1], right[-1]) >= np.repeat(
        criteria.least_sizes(parents)[1], node_lengths
    )
    is_valid &= np.minimum(criteria.weight(left), criteria.weight(right)) > min_weight
    with np.errstate(all="ignore"):
        gain = np.where(is_valid, criteria.gain(left, right), -1.0)
    is_best = gain >= np.repeat(
        np.maximum.reduceat(gain, node_starts), node_lengths
    ) - 1e-7 * np.abs(gain)
    best = np.minimum.reduceat(
        np.where(is_best, np.arange(len(gain)), len(gain) - 1), node_starts
    )
    return np.where(is_valid[best], best, -1)


def decide(
    criteria: SplitCriteria,
    nodes: np.ndarray,
    candidates: np.ndarray,
    found: np.ndarray,
    choices: int,
) -> np.ndarray:
    """Split the nodes covered by the histogram ``found``, and return them followed by their children.

    A node with no valid split among its candidates stays open to retry with the next of its ``choices`` features.
    """
    stats, (candidate_idx, bins), candidate_count = (
        found[1:],
        np.divmod(found[0].astype(np.int64), criteria.bins),
        candidates.shape[1],
    )
    (starts, lengths), node_runs = _find_runs(candidate_idx), _find_runs(
        candidate_idx // candidate_count
    )
    parents = nodes[candidate_idx[starts[::candidate_count]] // candidate_count]
    parents["stats"] = np.add.reduceat(stats, starts, axis=1)[:, ::candidate_count].T
    is_root = parents["key"] & NODE_MASK == 0
    parents["root_weight"][is_root] = criteria.weight(parents["stats"][is_root].T)

    best_cells = _find_best_splits(
        criteria, parents, stats, (starts, lengths), node_runs
    )
    is_splittable = criteria.worth_splitting(parents)
    parents["attempt"] += 1
    parents["open"] = (
        is_splittable
        & (best_cells < 0)
        & (parents["attempt"] * candidate_count < choices)
    )
    split_idx = np.flatnonzero(is_splittable & (best_cells >= 0))
    if not len(split_idx):
        return parents

    split_cells = best_cells[split_idx]
    run_idx = np.searchsorted(starts, split_cells, side="right") - 1
    edges = np.column_stack(
        [starts[run_idx], split_cells + 1, starts[run_idx] + lengths[run_idx]]
    ).ravel()
    child_stats = np.add.reduceat(stats[:, : edges[-1]], edges[:-1], axis=1)
    gain = criteria.gain(child_stats[:, 0::3], child_stats[:, 1::3])
    meets_min_gain = (
        gain >= criteria.min_impurity_decrease * parents["root_weight"][split_idx]
    )
    split_idx = split_idx[meets_min_gain]
    split_cells = split_cells[meets_min_gain]

    parents["feature"][split_idx], parents["gain"][split_idx] = (
        candidates.take(candidate_idx[split_cells]),
        gain[meets_min_gain],
    )
    parents["bin"][split_idx] = (bins[split_cells] + bins[split_cells + 1] - 1) // 2
    children = criteria.nodes(
        (left_child(parents["key"][split_idx]) + np.arange(2)[:, None]).ravel()
    )
    children["stats"] = np.hstack(
        [
            child_stats[:, 0::3][:, meets_min_gain],
            child_stats[:, 1::3][:, meets_min_gain],
        ]
    ).T
    children["root_weight"] = np.tile(parents["root_weight"][split_idx], 2)
    children["open"] = criteria.worth_splitting(children)
    return np.concatenate([parents, children])
