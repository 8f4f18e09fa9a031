"""Schema and storage format of a forest's node table, and row routing through a subset of its nodes."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from conclave.functions.draws import poisson_cdf, splitmix64
from conclave.runtime.tasks import (
    map_batches,
    map_groups,
    to_matrix,
    group_indices_by_value,
    to_record_batch,
)
from conclave.trees.splits import NODE_BITS, left_child, find_key_indices

ROUTING_BATCH_PAIRS = 1 << 16

# ``feature`` is -1 for leaves. ``shard`` identifies the size-bounded group of subtrees that a node is stored with,
# and ``top`` flags the nodes from the tree root down to the roots of those subtrees.
NODE_SCHEMA = (
    "tree int, node bigint, feature int, threshold double, value array<double>, shard bigint, "
    "top boolean, gain double, row_count bigint, weight double, impurity double"
)
ROUTING_COLUMNS = ["tree", "node", "feature", "threshold", "value", "shard"]
# A large forest is stored as one row per shard, with ``nodes`` serialized as compressed Parquet.
SHARD_SCHEMA = (
    "shard bigint, first_tree int, last_tree int, node_count bigint, nodes binary"
)
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "use_dictionary": ["tree", "feature", "threshold", "row_count", "weight"],
    "column_encoding": {"node": "DELTA_BINARY_PACKED"},
    "write_statistics": False,
}


def node_keys(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    return (
        table["tree"].to_numpy().astype(np.int64) << NODE_BITS
        | table["node"].to_numpy()
    )


def pack_shard(nodes: pa.RecordBatch) -> pa.RecordBatch:
    """Serialize a shard's nodes into one row. Changing that row's shard and tree IDs also renumbers its nodes."""
    # Split nodes and leaves populate different columns, so they compress better when grouped separately.
    nodes = nodes.take(
        np.lexsort(
            (
                node_keys(nodes),
                nodes["feature"].to_numpy() < 0,
                nodes["tree"].to_numpy(),
            )
        )
    )
    trees = nodes["tree"].to_numpy()
    sink = pa.BufferOutputStream()
    relative_nodes = nodes.drop_columns("shard").set_column(
        0, "tree", pa.array(trees - trees[0])
    )
    pq.write_table(pa.Table.from_batches([relative_nodes]), sink, **_PARQUET_OPTIONS)
    metadata = {
        "first_tree": trees[:1],
        "last_tree": trees[-1:],
        "node_count": np.array([len(trees)]),
    }
    return to_record_batch(
        shard=nodes["shard"][:1],
        **metadata,
        nodes=pa.array([sink.getvalue().to_pybytes()])
    )


def unpack_shards(
    shards: pa.Table | pa.RecordBatch, columns: list[str]
) -> Iterator[pa.Table]:
    """Deserialize each stored shard and yield the requested columns of its nodes."""
    for shard, first_tree, payload in zip(
        shards["shard"].to_numpy(), shards["first_tree"].to_numpy(), shards["nodes"]
    ):
        parquet_file = pq.ParquetFile(pa.BufferReader(payload.as_buffer()))
        nodes = parquet_file.read(
            ["tree", *(name for name in columns if name not in ("tree", "shard"))],
            use_threads=False,
        )
        nodes = nodes.set_column(
            0, "tree", pa.array(nodes["tree"].to_numpy() + first_tree)
        )
        yield nodes.append_column("shard", pa.array(np.full(len(nodes), shard))).select(
            columns
        )


def nodes_to_shards(nodes: DataFrame) -> DataFrame:
    return map_groups(nodes, ["shard"], pack_shard, SHARD_SCHEMA)


def sum_gains_by_feature(shards: DataFrame) -> DataFrame:
    """Aggregate each shard to one node per tree and feature with the total gain. The result cannot route rows."""

    def sum_gains(batch):
        for nodes in unpack_shards(batch, ["tree", "feature", "shard", "gain"]):
            sums = nodes.group_by(
                ["tree", "feature", "shard"], use_threads=False
            ).aggregate([("gain", "sum")])
            group_keys = {
                name: sums[name].to_numpy() for name in ("tree", "feature", "shard")
            }
            yield pack_shard(
                to_record_batch(
                    **group_keys,
                    node=np.arange(len(sums)),
                    top=np.zeros(len(sums), bool),
                    gain=sums["gain_sum"].to_numpy()
                )
            )

    return map_batches(shards, sum_gains, SHARD_SCHEMA)


def shards_to_nodes(
    shards: DataFrame, columns: list[str] | None = None, only_top: bool = False
) -> DataFrame:
    """Deserialize stored shards into a node table, optionally selecting a subset of columns."""
    fields = {field.split()[0]: field for field in NODE_SCHEMA.split(", ")}
    columns = columns or list(fields)

    def unpack(batch):
        for nodes in unpack_shards(batch, list(dict.fromkeys([*columns, "top"]))):
            yield from (nodes.filter(nodes["top"]) if only_top else nodes).select(
                columns
            ).to_batches(ROUTING_BATCH_PAIRS)

    return map_batches(shards, unpack, ", ".join(fields[name] for name in columns))


@dataclass(eq=False)
class BootstrapSampler:
    """Samples rows for each tree. Member m's tree IDs start at ``m * trees``; a ``rate`` of None selects all rows."""

    trees: int
    seeds: np.ndarray
    rate: float | None

    def tree_seeds(self, trees: np.ndarray) -> np.ndarray:
        member, tree_index = np.divmod(trees, self.trees)
        return splitmix64(self.seeds[member] ^ splitmix64(tree_index))

    def copies(self, trees: np.ndarray, row_ids: np.ndarray) -> np.ndarray:
        """Return Poisson sample counts with shape (trees, rows). They are recomputed on demand and never stored."""
        if self.rate is None:
            return np.ones((len(trees), len(row_ids)), np.uint8)
        draws = (
            splitmix64(self.tree_seeds(trees)[:, None] ^ splitmix64(row_ids))
            >> np.uint64(40)
        ).astype(np.float32)
        counts = np.zeros(draws.shape, np.uint8)
        for cumulative_prob in poisson_cdf(self.rate)[:12]:
            counts += draws >= np.float32(cumulative_prob * (1 << 24))
        return counts


class TreeRouter:
    """Routes rows through nodes sorted by key, stopping at a leaf or a node whose children are stored elsewhere."""

    def __init__(self, table: pa.Table | pa.RecordBatch):
        keys = node_keys(table)
        order = np.argsort(keys)
        self.keys = keys[order]
        self.value = to_matrix(table["value"], None if len(keys) else 1)[order]
        self.feature, self.threshold, self.shard = (
            table[name].to_numpy()[order] for name in ("feature", "threshold", "shard")
        )
        self.left = np.where(
            self.feature >= 0, find_key_indices(self.keys, left_child(self.keys)), -1
        )

    def descend(
        self, features: np.ndarray, row: np.ndarray, start: np.ndarray
    ) -> np.ndarray:
        """Route each ``features[row[i]]`` from the node at index ``start[i]`` and return its final node index."""
        end, pending = start.copy(), np.arange(len(start))
        current, offset = start, row * features.shape[1]
        while True:
            left = self.left.take(current)
            active = np.flatnonzero(left >= 0)
            if len(active) < len(current):
                end[pending] = current
                pending, current, offset, left = (
                    values.take(active) for values in (pending, current, offset, left)
                )
            if not len(active):
                return end
            current = left + (
                features.take(offset + self.feature.take(current))
                > self.threshold.take(current)
            )

    def walks(
        self,
        bootstrap: BootstrapSampler,
        features,
        row_ids,
        row,
        member,
        drawn: bool | None,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Route each (``row``, ``member``) request through its member's trees and yield ``request, end, sample_counts``.

        ``drawn`` selects the trees for which the row is in-bag (True) or out-of-bag (False); None selects all trees.
        """
        for member_id, requests in group_indices_by_value(member):
            trees = member_id * bootstrap.trees + np.arange(bootstrap.trees)
            roots = find_key_indices(self.keys, trees << NODE_BITS)
            trees = trees[roots >= 0]
            roots = roots[roots >= 0]
            batch_size = max(1, ROUTING_BATCH_PAIRS // len(requests))
            for start in range(0, len(trees), batch_size):
                tree_batch = trees[start : start + batch_size]
                if drawn is None:
                    sample_counts = np.ones((len(tree_batch), len(requests)), np.uint8)
                else:
                    sample_counts = bootstrap.copies(tree_batch, row_ids[row[requests]])
                tree_idx, request_idx = np.nonzero(
                    sample_counts == 0 if drawn is False else sample_counts > 0
                )
                if len(request_idx):
                    request = requests[request_idx]
                    yield request, self.descend(
                        features, row[request], roots[start + tree_idx]
                    ), sample_counts[tree_idx, request_idx]
