"""Nearest-neighbour classification and regression. The model is the table of training rows."""

from collections.abc import Callable, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, replace
from functools import lru_cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, get, transform, when, zip_with

from conclave.errors import require_choice, require_positive
from conclave.functions.arrays import (
    argmax,
    let,
    normalize,
    weighted_vote_counts,
    total,
)
from conclave.functions.distances import Metric
from conclave.learners.base import Learner
from conclave.learners.panel import Panel, build_result_struct
from conclave.learners.training import Sample, TrainingSet, distinct, members_in_scope
from conclave.neighbors.index import NeighborIndex, attach_neighbors
from conclave.neighbors.shortlists import Shortlists, complete_shortlists
from conclave.runtime.scratch import Scratch

DISTANCE_EPSILON = 1e-8

Weighting = str | Callable[[Column], Column]


def vote_weights(neighbors: Column, weighting: Weighting) -> Column:
    """Return each neighbour's vote weight: its row weight times its distance weight."""

    def compute_weight(neighbor):
        if callable(weighting):
            return neighbor.weight * weighting(neighbor.distance)
        if weighting == "guarded":
            return neighbor.weight / (neighbor.distance + DISTANCE_EPSILON)
        if weighting == "distance":
            exact_match_weight = when(
                neighbor.distance == 0, neighbor.weight
            ).otherwise(0.0)
            return when(neighbors[0].distance == 0, exact_match_weight).otherwise(
                neighbor.weight / neighbor.distance
            )
        return neighbor.weight

    return transform(neighbors, compute_weight)


def first_top_voted_class(labels: Column, vote_counts: Column) -> Column:
    """Return the first class in ``labels`` that has the highest vote count."""
    return get(
        F.filter(labels, lambda label: vote_counts[label] == array_max(vote_counts)), 0
    )


def mean_target(neighbors: Column, weighting: Weighting) -> Column:
    weights = normalize(vote_weights(neighbors, weighting))
    return total(
        zip_with(weights, neighbors.target, lambda weight, target: weight * target)
    )


@lru_cache(maxsize=16)
def _build_outputs(
    neighbor_lists: str, weighting: Weighting, ties: str, class_count: int
) -> Column:
    """Build the outputs for each neighbour list. Cached because boosting needs the same expression in every round."""

    def predict(neighbors):
        if not class_count:
            return build_result_struct(
                estimate=mean_target(neighbors, weighting), neighbors=neighbors
            )
        labels = neighbors.target.cast("array<int>")

        def classify(votes):
            prediction = (
                first_top_voted_class(labels, votes)
                if ties == "nearest"
                else argmax(votes)
            )
            return build_result_struct(
                choice=prediction,
                probabilities=normalize(votes),
                tallies=votes,
                neighbors=neighbors,
            )

        return let(
            weighted_vote_counts(
                labels, vote_weights(neighbors, weighting), class_count
            ),
            classify,
        )

    return transform(neighbor_lists, predict)


@dataclass(eq=False)
class NeighborPanel(Panel):
    index: NeighborIndex
    k: int
    weighting: Weighting
    ties: str
    class_count: int

    @property
    def size(self) -> int:
        return len(self.index.views)

    @property
    def outputs(self):
        return (
            ("choice", "probabilities", "tallies", "neighbors")
            if self.class_count
            else ("estimate", "neighbors")
        )

    @property
    def map_only(self) -> bool:
        return self.index.small

    def score(self, rows: DataFrame, members: Column, output: str) -> DataFrame:
        return self.vote(self.index.attach(rows, members, self.k, output), output)

    def vote(self, rows: DataFrame, output: str) -> DataFrame:
        """Replace the neighbour lists in the ``output`` column with their predictions."""
        return rows.withColumn(
            output, _build_outputs(output, self.weighting, self.ties, self.class_count)
        )

    @classmethod
    def combine(cls, panels):
        return replace(
            panels[0], index=NeighborIndex.combine([panel.index for panel in panels])
        )


@dataclass(eq=False)
class NearestNeighbors(Learner):
    """Predicts class probabilities as the vote shares among the ``k`` nearest training rows.

    ``weighting``  ``uniform``; ``distance`` for 1 / distance, where only zero-distance neighbours vote if there are
                   any; ``guarded`` for 1 / (distance + 1e-8); or a function from a distance column to weights
    ``metric``     ``euclidean``, ``manhattan``, ``chebyshev``, ``cosine``, a ``Metric``, or a function
    ``ties``       break ties between classes by the ``smallest`` label or the label of the ``nearest`` neighbour

    Row weights scale the votes. They don't affect which rows are nearest.
    """

    k: int = 5
    weighting: Weighting = "uniform"
    metric: Metric | str | Callable = "euclidean"
    standardize: bool = False
    ties: str = "smallest"

    iterative = False

    def check_settings(self):
        require_positive(k=self.k)
        require_choice("tie rule", self.ties, ("smallest", "nearest"))
        if not callable(self.weighting):
            require_choice(
                "weighting", self.weighting, ("uniform", "distance", "guarded")
            )
        Metric.of(self.metric)

    @property
    def search_key(self) -> tuple:
        """Key shared by learners that use the same neighbour search and differ only in ``k`` or voting settings."""
        return type(self), Metric.of(self.metric), self.standardize, self.weight_col

    def fit_samples(
        self, training: TrainingSet, samples: Sequence[Sample]
    ) -> NeighborPanel:
        index = NeighborIndex.build(
            training, samples, Metric.of(self.metric), self.standardize
        )
        return NeighborPanel(
            index, self.k, self.weighting, self.ties, training.class_count
        )

    @contextmanager
    def score_fitted(
        self,
        training: TrainingSet,
        samples: Sequence[Sample],
        panel: NeighborPanel,
        output: str,
    ):
        """Score the training set. If it is too large to broadcast, search once and filter by each round's sample."""
        index = panel.index
        members = members_in_scope(samples)
        if index.small:
            with closing(index):
                yield panel.score(training.rows, members, output)
            return

        def build_shortlists(uncached):
            full_indexes = (
                NeighborIndex.build(training, [sample], index.metric, self.standardize)
                for sample in uncached
            )
            return [Shortlists.of(full_index, self.k) for full_index in full_indexes]

        scopes, scope_ids = distinct(
            [Sample(sample.scope, columns=sample.columns) for sample in samples]
        )
        shortlists = training.remembered(
            ("shortlists", index.metric, self.standardize, self.k),
            scopes,
            build_shortlists,
        )
        sampled = (
            candidates.drawn(
                index,
                [member for member, i in enumerate(scope_ids) if i == scope_id],
                self.k,
            )
            for scope_id, candidates in enumerate(shortlists)
        )
        with Scratch(training.spark, "neighbors") as scratch:
            pairs = complete_shortlists(
                reduce(DataFrame.union, sampled),
                index,
                training.rows,
                members,
                self.k,
                scratch.table,
            )
            yield panel.vote(
                attach_neighbors(training.rows, pairs, members, output), output
            )


@dataclass(eq=False)
class NearestNeighborsRegressor(NearestNeighbors):
    """Predicts the weighted mean label of the ``k`` nearest training rows."""

    regression = True
