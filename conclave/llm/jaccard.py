"""Exact Jaccard similarity self-join on documents' word n-grams, using prefix trees.

1. Deduplicate identical shingle sets, so any number of exact copies costs the same as one.
2. Prune sets with too many singleton shingles (found in no other set) to reach the threshold. Counting singletons in
   one hash range eliminates most sets at a fraction of the shuffle cost. All other sets remain candidates.
3. Sort each candidate's shingles in a global order, rarest first. Matching sets must share a shingle in their short
   *prefixes* (prefix filtering), which exclude boilerplate because it is frequent.
4. Assign each prefix shingle a *leader*: the smallest set id with that shingle in its prefix. A set is replicated once
   for each of its few leaders instead of once per shingle. Skewed leader groups are split into bounded blocks.
5. Each task builds a trie from one block and probes it with another (see ``set_trie``). The block pair is a *tile*.

Nothing is sampled or capped. Shingles are identified by hash: 64 bits across the corpus, 56 within a task.

Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle width yields one shingle; a
null text or one without words yields none and never matches. Null and duplicate ids are handled by
``deduplicate_by_id``. Other columns are ignored, each text must fit in one task, and empty input produces no rows.
"""

from collections.abc import Callable
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    log2,
    pmod,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)

from conclave.errors import require_positive
from conclave.llm import set_trie
from conclave.llm.components import connected_components
from conclave.llm.corpus import deduplicate_by_id, texts, filter_by_ids, exclude_ids
from conclave.llm.words import (
    Words,
    counts_to_offsets,
    hash_ngrams,
    places,
    slice_batches,
)
from conclave.runtime.scratch import Scratch
from conclave.runtime.tasks import (
    map_groups,
    map_partitions,
    to_list_array,
    to_record_batch,
)

BLOCK_SETS = 256
BLOCK_SHINGLES = 500_000
SCREENING_MARGIN = 0.15
HASH_BITS = 56


class SimilarityJoinResult(NamedTuple):
    """``pairs`` has ``left_id, right_id, overlap, jaccard`` for matching sets; ``members`` maps each ``doc_id`` to its
    ``n_shingles`` and ``set_id``, the smallest document id with the same shingle set.
    """

    pairs: DataFrame
    members: DataFrame


def shingle_sets(
    column: pa.Array, width: int, hash_fraction: float = 1.0
) -> pa.ListArray:
    """Return each text's sorted, distinct shingle hashes within the lowest ``hash_fraction`` of the hash space."""
    words = Words.of(pc.ascii_lower(column))
    hashes = hash_ngrams(words.hashes(), words.counts, width)
    mask = places(words.counts) >= np.repeat(
        np.minimum(words.counts, width) - 1, words.counts
    )
    mask &= hashes <= min(int(hash_fraction * 2**64), 2**64 - 1)
    hashes = hashes[mask].view(np.int64)
    offsets = counts_to_offsets(mask)[counts_to_offsets(words.counts)]
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        hashes[start:end].sort()
    is_new = np.ones(len(hashes) + 1, bool)
    is_new[1:-1] = hashes[1:] != hashes[:-1]
    is_new[offsets] = True
    return to_list_array(
        hashes[is_new[:-1]], np.diff(counts_to_offsets(is_new)[offsets])
    )


def _find_tile_pairs(tile: pa.RecordBatch, threshold: Fraction) -> np.ndarray:
    """Return a tile's distinct matching pairs as a 3 x N array: two rows of tile indices and one of overlaps."""
    keys, elements = np.unique(tile["keys"].flatten().to_numpy(), return_inverse=True)
    elements, sizes = (
        np.split(elements, counts_to_offsets(np.diff(tile["keys"].offsets))[1:-1]),
        tile["size"].to_numpy(),
    )
    is_owned = np.zeros(len(keys), bool)
    is_owned[np.searchsorted(keys, tile["owned"].flatten().to_numpy())] = True
    blocks = tile["block"].to_numpy()
    build_rows, probe_rows = (
        np.flatnonzero(blocks == tile[side][0].as_py()) for side in ("first", "second")
    )
    sides = (
        set_trie.EncodedSets([elements[row] for row in rows], sizes[rows])
        for rows in (build_rows, probe_rows)
    )
    build_idx, probe_idx, overlaps = np.vstack(
        [np.empty((0, 3), np.int64), *set_trie.join(*sides, threshold, is_owned)]
    ).T
    pairs = np.array([build_rows[build_idx], probe_rows[probe_idx], overlaps])
    return pairs[:, pairs[0] < pairs[1]] if build_rows[0] == probe_rows[0] else pairs


def _build_pair_batch(tile: pa.RecordBatch, pairs: np.ndarray) -> pa.RecordBatch:
    ids = tile["set_id"].to_numpy()[pairs[:2]]
    sizes = tile["size"].to_numpy()[pairs[:2]]
    jaccard = pairs[2] / (sizes.sum(axis=0) - pairs[2])
    return to_record_batch(
        left_id=ids.min(axis=0),
        right_id=ids.max(axis=0),
        overlap=pairs[2],
        jaccard=jaccard,
    )


def _build_star_edges(tile: pa.RecordBatch, pairs: np.ndarray) -> pa.RecordBatch:
    """Reduce pairs to one row per matched set, with its component root in this tile and its matching document count."""
    src, dst = pairs[:2].ravel(), pairs[1::-1].ravel()
    roots = np.arange(tile.num_rows)
    while np.any(roots[src] != roots[dst]):
        np.minimum.at(roots, roots[src], roots[dst])
        roots = roots[roots]
    link_counts = np.bincount(
        src, tile["copies"].to_numpy()[dst], tile.num_rows
    ).astype(np.int64)
    ids = tile["set_id"].to_numpy()
    has_links = link_counts > 0
    return to_record_batch(
        set_id=ids[has_links],
        other_id=ids[roots[has_links]],
        links=link_counts[has_links],
    )


class _SimilarityJoin:
    """Stages of the similarity self-join. The input documents must have unique ids."""

    def __init__(self, docs: DataFrame, width: int, threshold: float, scratch: Scratch):
        require_positive(width=width, threshold=threshold)
        if threshold > 1:
            raise ValueError(f"threshold must not exceed 1, got {threshold}")
        self.docs = texts(docs)
        self.width = width
        self.store = scratch.table
        self.threshold = Fraction(threshold).limit_denominator(1_000_000)
        self.members = self._members()

    def _least_overlap(self, size: Column) -> Column:
        """Return the minimum overlap a set of this size needs to match any other: ``ceil(size * threshold)``."""
        numerator = self.threshold.numerator
        denominator = self.threshold.denominator
        return call_function(
            "div", size * numerator + denominator - 1, lit(denominator)
        )

    def _suffices(self, overlap: Column, size: Column, other_size: Column) -> Column:
        numerator = self.threshold.numerator
        denominator = self.threshold.denominator
        return (
            overlap.cast("long") * (numerator + denominator)
            >= (size + other_size) * numerator
        )

    def _shingles(self, docs: DataFrame, hash_fraction: float = 1.0) -> DataFrame:
        width = self.width

        def compute_shingles(batches):
            for batch in slice_batches(batches):
                yield to_record_batch(
                    set_id=batch["doc_id"],
                    shingles=shingle_sets(batch["text"], width, hash_fraction),
                )

        return map_partitions(
            docs, compute_shingles, "set_id long, shingles array<long>"
        )

    def _members(self) -> DataFrame:
        """Group identical shingle sets and return ``doc_id, size, set_id, copies`` for every document."""
        width = self.width

        def compute_fingerprints(batches):
            for batch in slice_batches(batches):
                sets = shingle_sets(batch["text"], width)
                offsets = sets.offsets.to_numpy().astype(np.int64)
                hashes_per_doc = np.split(sets.values.to_numpy(), offsets[1:-1])
                digests = pa.array(
                    [xxhash.xxh3_128_digest(hashes) for hashes in hashes_per_doc],
                    pa.binary(),
                )
                yield to_record_batch(
                    doc_id=batch["doc_id"], size=np.diff(offsets), digest=digests
                )

        fingerprints = self.store(
            map_partitions(
                self.docs, compute_fingerprints, "doc_id long, size long, digest binary"
            )
        )
        groups = (
            fingerprints.filter("size > 0")
            .groupBy("digest")
            .agg(F.min("doc_id").alias("least"), count("*").alias("n"))
        )
        members = fingerprints.join(
            self.store(groups.filter("n > 1")), "digest", "left"
        )
        return self.store(
            members.selectExpr(
                "doc_id", "size", "nvl(least, doc_id) AS set_id", "nvl(n, 1) AS copies"
            )
        )

    def _screened(self) -> DataFrame:
        """Return the candidate sets left after pruning those with too many singleton shingles in one hash range."""
        is_canonical = col("doc_id") == col("set_id")
        canonical_docs = exclude_ids(
            self.docs, self.members.filter(~is_canonical).select("doc_id")
        )
        partial_sets = self._shingles(
            canonical_docs, float(1 - self.threshold) + SCREENING_MARGIN
        )
        by_shingle = partial_sets.select(
            "set_id", explode("shingles").alias("shingle")
        ).groupBy("shingle")
        by_shingle = by_shingle.agg(
            F.min("set_id").alias("set_id"), count("*").alias("sets")
        )
        singleton_counts = (
            by_shingle.filter("sets = 1")
            .groupBy("set_id")
            .agg(count("*").alias("private"))
        )
        sets = self.members.filter(is_canonical & (col("size") > 0)).join(
            singleton_counts, "set_id", "left"
        )
        max_overlap = col("size") - coalesce("private", lit(0))
        return self.store(
            sets.filter(max_overlap >= self._least_overlap(col("size"))).select(
                "set_id", "size", "copies"
            )
        )

    def _ordered(self) -> DataFrame:
        """Return ``set_id, size, copies`` and sorted ``keys``: shared shingle hashes prefixed by frequency bucket."""
        sets = self._screened()
        postings = self.store(
            self._shingles(filter_by_ids(self.docs, sets.select("set_id")))
        )
        postings = postings.select("set_id", explode("shingles").alias("shingle"))
        shared = postings.groupBy("shingle").count().filter("count > 1")
        shared = self.store(
            shared.select(
                "shingle", least(floor(3 * log2("count")), lit(127)).alias("class")
            )
        )
        key = shiftleft("class", HASH_BITS).bitwiseOR(
            shiftrightunsigned("shingle", 64 - HASH_BITS)
        )
        keyed = (
            postings.join(shared, "shingle")
            .select("set_id", key.alias("key"))
            .repartition("set_id")
        )
        ordered = (
            keyed.groupBy("set_id")
            .agg(sort_array(collect_list("key")).alias("keys"))
            .join(sets, "set_id")
        )
        return self.store(
            ordered.filter(F.size("keys") >= self._least_overlap(col("size")))
        )

    def seats(self) -> DataFrame:
        """Return one row per set and ``leader``, with that leader's prefix keys (``owned``) and ``blocks`` count."""
        ordered = self._ordered()
        prefix = F.slice(
            "keys",
            1,
            (F.size("keys") - self._least_overlap(col("size")) + 1).cast("int"),
        )
        prefixes = ordered.select(
            "set_id", F.size("keys").alias("shared"), explode(prefix).alias("key")
        )
        leaders = prefixes.groupBy("key").agg(
            F.min("set_id").alias("leader"), count("*").alias("sets")
        )
        assigned_keys = prefixes.join(
            self.store(leaders.filter("sets > 1").drop("sets")), "key"
        )
        assignments = self.store(
            assigned_keys.groupBy("leader", "set_id", "shared").agg(
                collect_list("key").alias("owned")
            )
        )
        return self.store(
            assignments.join(self._block_counts(assignments), "leader").join(
                ordered, "set_id"
            )
        )

    def _block_counts(self, assignments: DataFrame) -> DataFrame:
        """Return the number of ``blocks`` needed for the sets assigned to each ``leader``."""
        load = least(
            greatest(col("shared") / BLOCK_SHINGLES, lit(1 / BLOCK_SETS)), lit(1.0)
        )
        return self.store(
            assignments.groupBy("leader").agg(ceil(F.sum(load)).alias("blocks"))
        )

    def hub_links(self, assignments: DataFrame) -> DataFrame:
        """Return ``leader, set_id, hub`` for sets in a skewed group that match its most representative set, the hub."""
        skewed = assignments.filter("blocks > 1")
        hub_rank = struct(
            col("shared") - col("size"), col("keys")[0], "set_id", "size", "keys"
        )
        hubs = self.store(skewed.groupBy("leader").agg(F.max(hub_rank).alias("hub")))
        matches_hub = self._suffices(
            F.size(array_intersect("keys", "hub.keys")), col("size"), col("hub.size")
        )
        return self.store(
            skewed.join(hubs, "leader")
            .filter(matches_hub)
            .selectExpr("leader", "set_id", "hub.set_id hub")
        )

    def tiles(self, skewed: DataFrame, hub_edges: DataFrame | None) -> DataFrame:
        """Replicate each assignment once per block pair that could contain a match.

        Sets in ``hub_edges`` get negative block ids and are not compared with each other. The rest are packed into as
        few blocks as possible, so a hub-connected set is shuffled once per such block, regardless of group size.
        """
        block = pmod(xxhash64("set_id"), col("blocks"))
        if hub_edges is not None:
            skewed = skewed.join(hub_edges, ["leader", "set_id"], "left")
            skewed = skewed.join(
                self._block_counts(skewed.filter("hub IS NULL")).toDF(
                    "leader", "loose"
                ),
                "leader",
            )
            block = when(
                isnull("hub"), pmod(xxhash64("set_id"), col("loose"))
            ).otherwise(-1 - block)
        skewed = skewed.withColumn("block", block)
        block_bounds = self.store(
            skewed.groupBy("leader", "block").agg(F.min("size"), F.max("shared"))
        )
        probe_blocks = block_bounds.toDF(
            "leader", "second", "other_size", "other_shared"
        ).filter("second >= 0")
        pairs = (
            block_bounds.toDF("leader", "first", "size", "shared")
            .join(probe_blocks, "leader")
            .filter("first <= second")
        )
        pairs = pairs.filter(
            self._suffices(
                least("shared", "other_shared"), col("size"), col("other_size")
            )
        )
        pairs = pairs.selectExpr(
            "leader",
            "first",
            "second",
            "explode(array_distinct(array(first, second))) AS block",
        )
        return skewed.join(pairs, ["leader", "block"])

    def walk(
        self,
        assignments: DataFrame,
        build_output: Callable,
        schema: str,
        hub_edges: DataFrame | None = None,
    ) -> DataFrame:
        """Join each tile and materialize ``build_output(tile, pairs)``, skipping pairs connected by ``hub_edges``."""
        threshold = self.threshold
        columns = ["leader", "first", "second", "block", "set_id", "size", "copies"]
        single_block = assignments.filter("blocks = 1").withColumns(
            dict.fromkeys(["first", "second", "block"], lit(0))
        )
        tiles = [single_block, self.tiles(assignments.filter("blocks > 1"), hub_edges)]
        tiles = DataFrame.union(*(df.select(*columns, "keys", "owned") for df in tiles))
        return self.store(
            map_groups(
                tiles,
                columns[:3],
                lambda t: build_output(t, _find_tile_pairs(t, threshold)),
                schema,
            )
        )


def similar_pairs(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> SimilarityJoinResult:
    """Return all matching pairs of distinct sets and each set's documents. Output is quadratic in near duplicates."""
    with Scratch(docs.sparkSession, "jaccard") as scratch:
        join = _SimilarityJoin(deduplicate_by_id(docs), width, threshold, scratch)
        pairs = join.walk(
            join.seats(),
            _build_pair_batch,
            "left_id long, right_id long, overlap long, jaccard double",
        )
        members = join.members.selectExpr("doc_id", "size AS n_shingles", "set_id")
        return SimilarityJoinResult(scratch.result(pairs), scratch.result(members))


def _compute_duplicate_groups(
    docs: DataFrame, width: int, threshold: float, count_links: bool
) -> DataFrame:
    with Scratch(docs.sparkSession, "jaccard") as scratch:
        join = _SimilarityJoin(docs, width, threshold, scratch)
        assignments = join.seats()
        hub_edges = None if count_links else join.hub_links(assignments)
        star_edges = join.walk(
            assignments,
            _build_star_edges,
            "set_id long, other_id long, links long",
            hub_edges,
        )
        edges = star_edges.select("set_id", "other_id")
        roots = connected_components(
            edges if count_links else edges.union(hub_edges.drop("leader")), scratch
        )
        groups = join.members.join(roots.toDF("set_id", "root"), "set_id", "left")
        columns = ["doc_id", "size AS n_shingles", "nvl(root, set_id) AS component_id"]
        if count_links:
            link_counts = scratch.table(
                star_edges.groupBy("set_id").agg(F.sum("links").alias("links"))
            )
            groups = scratch.table(groups).join(link_counts, "set_id", "left")
            columns.append("nvl(links, 0) + copies - 1 AS n_links")
        return scratch.result(groups.selectExpr(*columns))


def near_duplicate_groups(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, count_links: bool = False
) -> DataFrame:
    """Return ``doc_id, n_shingles`` and ``component_id``, the smallest id in each document's connected component.

    Matching pairs are never shuffled. In a large group of near duplicates, sets that match its most representative
    member are not compared with each other. ``count_links`` adds ``n_links``, the number of directly matching
    documents, which requires those comparisons.
    """
    return _compute_duplicate_groups(
        deduplicate_by_id(docs), width, threshold, count_links
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return the row with the smallest id in each near-duplicate group, unchanged."""
    docs = deduplicate_by_id(docs)
    return exclude_ids(
        docs,
        _compute_duplicate_groups(docs, width, threshold, False)
        .filter("doc_id != component_id")
        .select("doc_id"),
    )
