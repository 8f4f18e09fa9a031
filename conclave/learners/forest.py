"""Decision trees and random forests (Breiman 2001)."""

import math
from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import dataclass, replace
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zip_with

from conclave.errors import FitError, require_choice, require_positive
from conclave.functions.arrays import array_literal
from conclave.functions.draws import derive_seed
from conclave.learners.base import Learner
from conclave.learners.panel import Panel
from conclave.learners.training import Sample, TrainingSet, distinct, members_in_scope
from conclave.learners.turns import LazyPanel, exceeds_node_limit
from conclave.operators.labels import ClassWeight
from conclave.operators.sampling import Size, validate_size, resolve_size
from conclave.runtime.workspace import cached
from conclave.trees.cuts import bin_features, compute_bin_thresholds
from conclave.trees.growth import TreeTrainingContext, grow_forest
from conclave.trees.nodes import BootstrapSampler
from conclave.trees.panel import ForestPanel, get_forest_output_names
from conclave.trees.splits import MAX_DEPTH, SplitCriteria


@dataclass(eq=False)
class RandomForest(Learner):
    """Averages the leaf class probabilities of ``trees`` trees, each grown on its own bootstrap sample.

    ``criterion``              ``gini`` or ``entropy``
    ``max_features``           features considered per split: ``sqrt``, ``log2``, a count or a fraction
    ``max_depth``              None means 30, the maximum that node IDs support
    ``min_samples_split``      minimum rows required to split a node, as a count or a fraction (rounded up)
    ``min_samples_leaf``       minimum rows per leaf, as a count or a fraction (rounded up)
    ``max_samples``            the expected size of a bootstrap sample, as a count or a fraction
    ``max_leaf_nodes``         keep only the best splits, equivalent to best-first growth
    ``min_impurity_decrease``  minimum gain per split, with impurity weighted by the node's fraction of the rows
    ``ccp_alpha``              minimum gain per additional leaf, in the same unit (cost-complexity pruning)
    ``bins``                   bins per feature, computed from all rows; their edges are the candidate thresholds
    ``oob``                    also compute out-of-bag predictions for the training rows
    """

    trees: int = 100
    criterion: str = "gini"
    max_features: str | Size = "sqrt"
    max_depth: int | None = None
    min_samples_split: Size = 2
    min_samples_leaf: Size = 1
    min_weight_fraction_leaf: float = 0.0
    max_leaf_nodes: int | None = None
    min_impurity_decrease: float = 0.0
    ccp_alpha: float = 0.0
    bootstrap: bool = True
    max_samples: Size = 1.0
    class_weight: ClassWeight = None
    bins: int = 128
    oob: bool = False
    seed: int = 42

    def check_settings(self):
        require_choice(
            "criterion",
            self.criterion,
            ("squared_error",) if self.regression else ("gini", "entropy"),
        )
        require_positive(trees=self.trees)
        for size in self.max_samples, self.min_samples_split, self.min_samples_leaf:
            validate_size(size)
        if self.max_features not in ("sqrt", "log2"):
            validate_size(self.max_features)
        if self.max_depth is not None and not 1 <= self.max_depth <= MAX_DEPTH:
            raise ValueError(
                f"max_depth must lie from 1 to {MAX_DEPTH}, got {self.max_depth}"
            )
        if not 2 <= self.bins <= 256:
            raise ValueError(f"bins must lie from 2 to 256, got {self.bins}")
        if self.max_leaf_nodes is not None and self.max_leaf_nodes < 2:
            raise ValueError(
                f"max_leaf_nodes must be at least 2, got {self.max_leaf_nodes}"
            )
        if self.oob and not self.bootstrap:
            raise ValueError("without bootstrap samples no row is out of bag")
        if self.regression and self.class_weight:
            raise ValueError("a regression has no classes to weigh")

    def most_nodes(self, row_count: int) -> int:
        if (
            self.max_leaf_nodes
            or isinstance(self.max_samples, int)
            or isinstance(self.min_samples_leaf, float)
        ):
            return 0
        return (
            self.trees
            * 2
            * min(
                row_count // self.min_samples_leaf, 1 << (self.max_depth or MAX_DEPTH)
            )
        )

    def _cuts(
        self, training: TrainingSet, samples: Sequence[Sample]
    ) -> tuple[str, np.ndarray, list[int]]:
        """Return the bin column name, the bin thresholds for each scope, and each sample's scope index."""
        scopes, scope_indices = distinct([sample.scope for sample in samples])
        thresholds = training.remembered(
            ("cuts", self.bins),
            scopes,
            lambda uncached: compute_bin_thresholds(training, uncached, self.bins),
        )
        return (
            f"_bins_{derive_seed(self.bins, *scopes)}",
            np.array(thresholds),
            scope_indices,
        )

    def prepared(self, training: TrainingSet, samples: Sequence[Sample]) -> TrainingSet:
        bins_col, thresholds, _ = self._cuts(training, samples)
        if bins_col in training.rows.columns:
            return training
        return training.with_rows(
            training.rows.withColumn(bins_col, bin_features(training.spark, thresholds))
        )

    def fit_samples(
        self, training: TrainingSet, samples: Sequence[Sample]
    ) -> ForestPanel:
        bins_col, thresholds, scope_indices = self._cuts(training, samples)
        df, weight_indices = self._weighted(
            self.prepared(training, samples), samples, f"{bins_col} AS bins"
        )
        columns = [sample.columns or range(training.width) for sample in samples]
        seeds = np.array(
            [derive_seed(self.seed, "forest", sample.seed) for sample in samples],
            np.uint64,
        )
        sampler = BootstrapSampler(self.trees, seeds, self._rate(training, samples))
        criteria = self._rules(training, samples)
        member_arrays = map(
            np.array, (columns, thresholds, scope_indices, weight_indices)
        )
        with nullcontext() if bins_col in training.rows.columns else cached(df):
            nodes, batch_size = grow_forest(
                df,
                training,
                TreeTrainingContext(
                    criteria, sampler, self._tried(len(columns[0])), *member_arrays
                ),
            )
        node_count = (
            nodes.num_rows
            if isinstance(nodes, pa.Table)
            else nodes.agg(F.sum("node_count")).first()[0]
        )
        if not node_count:
            raise FitError("no tree drew a row of positive weight")
        panel = ForestPanel(
            nodes,
            node_count,
            sampler,
            batch_size,
            training.width,
            training.class_count,
            thresholds,
        )
        if self.oob:
            members = members_in_scope(samples)
            panel.keep_out_of_bag(
                panel.score(training.rows, members, "results", out_of_bag=True), members
            )
        return panel

    def fit_briefly(self, training: TrainingSet, samples: Sequence[Sample]) -> Panel:
        if not exceeds_node_limit(self, training, samples):
            return self.fit_panel(training, samples)
        out_of_bag = (
            LazyPanel(self, training, samples).of_each(
                lambda _, panel: panel.out_of_bag
            )
            if self.oob
            else None
        )
        outputs = get_forest_output_names(training.class_count)
        return LazyPanel(
            replace(self, oob=False), training, samples, outputs, out_of_bag=out_of_bag
        )

    def _weighted(
        self, training: TrainingSet, samples: Sequence[Sample], bins_sql: str
    ) -> tuple[DataFrame, list[int]]:
        df, weight_indices = training.weighted(samples, bins_sql)
        if self.class_weight is None:
            return df, weight_indices
        class_counts = training.class_counts(
            [samples[weight_indices.index(i)] for i in range(max(weight_indices) + 1)]
        )
        class_weights = np.transpose(
            [
                training.classes.weights(self.class_weight, counts)
                for counts in class_counts
            ]
        )
        factors = array_literal(class_weights, "array<array<double>>")[col("target")]
        return (
            df.withColumn(
                "masses", zip_with("masses", factors, lambda w, factor: w * factor)
            ),
            weight_indices,
        )

    def _rate(self, training: TrainingSet, samples: Sequence[Sample]) -> float | None:
        if not self.bootstrap:
            return None
        if isinstance(self.max_samples, float):
            return self.max_samples
        sizes = training.scope_sizes(samples)
        return min(1.0, self.max_samples * len(sizes) / sum(sizes))

    def _tried(self, feature_count: int) -> int:
        counts_by_strategy = {
            "sqrt": math.isqrt(feature_count),
            "log2": max(1, feature_count.bit_length() - 1),
        }
        return counts_by_strategy.get(self.max_features) or resolve_size(
            self.max_features, feature_count
        )

    def _rules(self, training: TrainingSet, samples: Sequence[Sample]) -> SplitCriteria:
        def to_row_counts(size: Size) -> tuple[int, ...]:
            if isinstance(size, int):
                return (size,) * len(samples)
            return tuple(
                math.ceil(Fraction(str(size)) * row_count)
                for row_count in training.scope_sizes(samples)
            )

        return SplitCriteria(
            criterion=self.criterion,
            class_count=training.class_count,
            bins=self.bins,
            max_depth=min(
                self.max_depth or MAX_DEPTH, (self.max_leaf_nodes or MAX_DEPTH + 1) - 1
            ),
            trees=self.trees,
            min_samples_split=to_row_counts(self.min_samples_split),
            min_samples_leaf=to_row_counts(self.min_samples_leaf),
            min_weight_fraction_leaf=self.min_weight_fraction_leaf,
            min_impurity_decrease=self.min_impurity_decrease,
            ccp_alpha=self.ccp_alpha,
            max_leaf_nodes=self.max_leaf_nodes,
        )


@dataclass(eq=False)
class RandomForestRegressor(RandomForest):
    """Averages the leaf means of trees that minimise squared error."""

    criterion: str = "squared_error"

    regression = True


@dataclass(eq=False)
class DecisionTree(RandomForest):
    """A single tree trained on all rows, considering every feature at each split."""

    trees: int = 1
    max_features: str | Size = 1.0
    bootstrap: bool = False
    bins: int = 256
