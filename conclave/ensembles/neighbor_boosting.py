"""Boosted k-nearest-neighbour classification by reweighting the neighbours' votes.

The neighbour graph never changes, so the search runs once. Each round only joins the current weights
to the edges of rows whose neighbours have mixed labels, and checkpoints its own weights once.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    floor,
    inline_outer,
    lit,
    map_from_arrays,
    posexplode,
    sort_array,
    struct,
    transform,
)

from conclave.ensembles.boosting import BoostedPanel, BoostingHistory
from conclave.errors import FitError, require_positive
from conclave.functions.arrays import array_literal, let, weighted_vote_counts
from conclave.functions.distances import Metric
from conclave.learners.base import Learner
from conclave.learners.knn import DISTANCE_EPSILON, first_top_voted_class
from conclave.learners.panel import Panel, build_result_struct
from conclave.learners.training import Sample, TrainingSet
from conclave.neighbors.index import NeighborIndex
from conclave.neighbors.joins import MetricLike
from conclave.runtime.joins import HotKeys, attach_by_member
from conclave.runtime.workspace import checkpoint

_NEIGHBOR_KEYS = ["member", "neighbor_id"]
_ROW_KEYS = ["row_id", "member"]


def _collect_neighbor_votes(
    edges: DataFrame, hot_keys: HotKeys, weights: DataFrame
) -> DataFrame:
    """Collect the ranked neighbours of each row and member, along with their per-round ``weights``."""
    weighted_edges = hot_keys.join(
        edges, weights.selectExpr("member", "row_id AS neighbor_id", "weights")
    )
    neighbor = struct(
        "neighbor_rank",
        "distance",
        col("target").cast("int").alias("target"),
        "weights",
    )
    return weighted_edges.groupBy(*_ROW_KEYS).agg(
        sort_array(collect_list(neighbor)).alias("ballot")
    )


def _predict_round_class(round_index: Column | int, class_count: int) -> Column:
    targets = col("ballot.target")
    votes = transform(
        "ballot",
        lambda neighbor: neighbor.weights[round_index]
        / (neighbor.distance + DISTANCE_EPSILON),
    )
    return let(
        weighted_vote_counts(targets, votes, class_count),
        lambda counts: first_top_voted_class(targets, counts),
    )


@dataclass(eq=False)
class ReweightedNeighbors(Panel):
    """A k-NN panel in which member ``m * rounds + r`` is index member m with the ``weights`` of round r."""

    index: NeighborIndex
    weights: DataFrame
    k: int
    rounds: int
    class_count: int

    outputs = ("choice",)
    map_only = False

    @property
    def size(self) -> int:
        return len(self.index.views) * self.rounds

    def score(self, rows: DataFrame, members: Column, output: str) -> DataFrame:
        def to_index_member(member):
            return floor(member / self.rounds).cast("int")

        index_members = array_distinct(transform(members, to_index_member))
        edges = checkpoint(self.index.pairs(rows, index_members, self.k))
        round_classes = transform(
            col("ballot")[0].weights,
            lambda _, i: _predict_round_class(i, self.class_count),
        )
        predictions = _collect_neighbor_votes(
            edges, HotKeys(edges, _NEIGHBOR_KEYS, "row_id"), self.weights
        ).withColumn("result", round_classes)

        def build_result(member):
            return build_result_struct(
                choice=map_from_arrays(index_members, output)[to_index_member(member)][
                    member % self.rounds
                ]
            )

        return attach_by_member(rows, predictions, index_members, output).withColumn(
            output, transform(members, build_result)
        )


@dataclass(eq=False)
class NeighborBoost(Learner):
    """SAMME boosting over the ``k`` nearest neighbours, with each vote counting weight / (distance + 1e-8).

    A training row is excluded from its own neighbours; otherwise it would dominate the vote and never be
    misclassified. Ties are broken in favour of the nearest tied neighbour.
    """

    k: int = 3
    metric: MetricLike = "euclidean"
    standardize: bool = False
    rounds: int = 50
    learning_rate: float = 1.0

    def check_settings(self):
        require_positive(k=self.k, rounds=self.rounds, learning_rate=self.learning_rate)
        Metric.of(self.metric)

    def fit_samples(
        self, training: TrainingSet, samples: Sequence[Sample]
    ) -> BoostedPanel:
        deduplicated = [
            replace(sample, copies=f"int({sample.count} > 0)", weight=sample.mass)
            for sample in samples
        ]
        index = NeighborIndex.build(
            training, deduplicated, Metric.of(self.metric), self.standardize
        )
        neighbors_df = index.attach(
            index.rows, col("slots.member"), self.k, "found", exclude_self=True
        )
        exploded_df = checkpoint(
            neighbors_df.select(
                "row_id", "target", inline_outer(arrays_zip("slots", "found"))
            ).selectExpr("row_id", "slots.member", "target", "found", "slots.weight")
        )
        mixed_label_df = exploded_df.filter(
            "size(array_distinct(found.target)) > 1"
        ).select(*_ROW_KEYS, posexplode("found"))
        edges = checkpoint(
            mixed_label_df.selectExpr(*_ROW_KEYS, "pos AS neighbor_rank", "col.*")
        )
        hot_keys = HotKeys(edges, _NEIGHBOR_KEYS, "row_id")
        state = exploded_df.selectExpr(
            *_ROW_KEYS, "target", "weight", "int(get(found, 0).target) AS choice"
        )

        counts = training.class_counts(samples)
        histories = [
            BoostingHistory("samme", self.learning_rate, int(np.count_nonzero(count)))
            for count in counts
        ]
        factors = [(1.0, 1.0)] * len(samples)
        round_dfs = []
        weight = col("weight")
        is_misclassified = ~col("choice").eqNullSafe(col("target"))
        for round_index in range(self.rounds):
            votes = _collect_neighbor_votes(
                edges, hot_keys, state.withColumn("weights", array(weight))
            )
            predictions = votes.select(
                *_ROW_KEYS,
                _predict_round_class(0, training.class_count).alias("winner"),
            )
            state = state.join(predictions, _ROW_KEYS, "left").withColumn(
                "choice", coalesce("winner", "choice")
            )
            checkpointed_df = checkpoint(state.drop("winner"))
            round_dfs.append(
                checkpointed_df.select(
                    *_ROW_KEYS,
                    struct(lit(round_index).alias("round"), weight).alias("entry"),
                )
            )
            weight_sums = (
                checkpointed_df.groupBy("member")
                .agg(F.sum(weight), F.sum(weight * is_misclassified.cast("int")))
                .collect()
            )
            for member, total_weight, error_weight in weight_sums:
                if not total_weight > 0:
                    raise FitError("no row has a positive weight")
                if factors[member]:
                    factors[member] = histories[member].record(
                        member * self.rounds + round_index, error_weight / total_weight
                    )
            if not any(factors):
                break
            factor = array_literal(
                [pair or (1, 1) for pair in factors], "array<array<double>>"
            )[col("member")]
            state = checkpointed_df.withColumn(
                "weight", weight * factor[is_misclassified.cast("int")]
            )

        weights_by_round = sort_array(collect_list("entry")).weight.alias("weights")
        weights = checkpoint(
            reduce(DataFrame.union, round_dfs).groupBy(*_ROW_KEYS).agg(weights_by_round)
        )
        base_panel = ReweightedNeighbors(
            index, weights, self.k, self.rounds, training.class_count
        )
        return BoostedPanel(base_panel, training.class_count, histories, sharp=True)
