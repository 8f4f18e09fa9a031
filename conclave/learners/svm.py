"""One-vs-one support vector machines with optional probability calibration."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql.functions import col, explode, expr, flatten, lit, pmod, transform

from conclave.errors import require_choice, require_positive, warn_unconverged
from conclave.functions.arrays import array_literal, index_range
from conclave.functions.draws import derive_seed, random_key, uniform
from conclave.functions.kernels import KERNELS, Kernel, KernelMap
from conclave.learners.base import Learner
from conclave.learners.hinge import (
    PairProblem,
    FeatureSpace,
    count_cacheable_spaces,
    fit_machines,
    fits_one_task,
)
from conclave.learners.newton import LogisticProblem, maximize_likelihood
from conclave.learners.panel import SCORE_BATCH_ROWS, CompactPanel, Outputs
from conclave.learners.training import Sample, TrainingSet, distinct, members_in_scope
from conclave.operators.moments import Moments
from conclave.operators.scaling import FeatureView
from conclave.runtime.tasks import to_matrix, group_indices_by_value
from conclave.runtime.workspace import fresh_name


def class_pairs(class_count: int) -> list[tuple[int, int]]:
    """Return all (lower, upper) class index pairs in lexicographic order."""
    return [
        (lower, upper)
        for lower in range(class_count)
        for upper in range(lower + 1, class_count)
    ]


@dataclass(eq=False)
class SvmMember:
    """A model with one binary SVM per class pair. A positive margin is a vote for the higher class index."""

    space: int
    known: np.ndarray
    machines: np.ndarray
    objectives: np.ndarray
    converged: bool = True
    sigmoids: np.ndarray | None = None

    def decide(self, margins: np.ndarray) -> Outputs:
        lower, upper = (
            np.eye(len(self.known))[class_indices]
            for class_indices in np.triu_indices(len(self.known), 1)
        )
        votes = (margins > 0) @ upper + (margins <= 0) @ lower
        margin_sums = margins @ (upper - lower)
        decisions = (
            margins
            if len(self.known) == 2
            else votes + margin_sums / (3 * (np.abs(margin_sums) + 1))
        )
        outputs = {
            "choice": votes.argmax(axis=1),
            "margins": margins,
            "votes": votes,
            "decisions": decisions,
        }
        if self.sigmoids is not None:
            outputs["probabilities"] = self._couple(
                margins * self.sigmoids[:, 0] + self.sigmoids[:, 1]
            )
            outputs["choice"] = outputs["probabilities"].argmax(axis=1)
        return outputs

    def _couple(self, log_odds: np.ndarray) -> np.ndarray:
        """Estimate class probabilities by pairwise coupling (Wu, Lin and Weng 2004)."""
        lower, upper = np.triu_indices(len(self.known), 1)
        pairwise_probs = np.zeros((len(log_odds), len(self.known), len(self.known)))
        pairwise_probs[:, upper, lower] = np.clip(
            np.exp(-np.logaddexp(0, -log_odds)), 1e-7, 1 - 1e-7
        )
        pairwise_probs[:, lower, upper] = 1 - pairwise_probs[:, upper, lower]
        pairwise_probs = pairwise_probs[:, self.known][:, :, self.known]
        num_known = self.known.sum()

        system = np.ones((len(log_odds), num_known + 1, num_known + 1))
        system[:, :num_known, :num_known] = -pairwise_probs * pairwise_probs.transpose(
            0, 2, 1
        )
        system[:, range(num_known), range(num_known)] = np.square(pairwise_probs).sum(
            axis=1
        )
        system[:, num_known, num_known] = 0
        class_probs = np.zeros((len(log_odds), len(self.known)))
        class_probs[:, self.known] = np.maximum(
            np.linalg.solve(system, np.eye(num_known + 1)[-1])[:, :num_known], 0
        )
        return class_probs / class_probs.sum(axis=1, keepdims=True)


@dataclass(eq=False)
class SvmPanel(CompactPanel):
    spaces: list[FeatureSpace]

    costly = True

    @property
    def outputs(self):
        calibrated = self.members[0].sigmoids is not None
        return (
            "choice",
            "margins",
            "votes",
            "decisions",
            *(["probabilities"] if calibrated else []),
        )

    def predict(self, features, row_indices, member):
        space_indices = np.array([model.space for model in self.members])
        for space_idx, request_indices in group_indices_by_value(space_indices[member]):
            for _, chunk in group_indices_by_value(
                row_indices[request_indices] // SCORE_BATCH_ROWS
            ):
                # Members in the same feature space share a kernel, so evaluate it once per row.
                batch_indices = request_indices[chunk]
                unique_rows, inverse_indices = np.unique(
                    row_indices[batch_indices], return_inverse=True
                )
                member_groups = list(group_indices_by_value(member[batch_indices]))
                coefficients = np.vstack(
                    [
                        self.members[member_idx].machines
                        for member_idx, _ in member_groups
                    ]
                )
                margins = np.hsplit(
                    self.spaces[space_idx].margins(features[unique_rows], coefficients),
                    len(member_groups),
                )
                for (member_idx, indices), member_margins in zip(
                    member_groups, margins
                ):
                    yield batch_indices[indices], self.members[member_idx].decide(
                        member_margins[inverse_indices[indices]]
                    )

    @classmethod
    def combine(cls, panels):
        members = [
            (panel.spaces[member.space], member)
            for panel in panels
            for member in panel.members
        ]
        spaces, space_indices = distinct([space for space, _ in members])
        return cls(
            panels[0].width,
            [replace(m, space=idx) for (_, m), idx in zip(members, space_indices)],
            spaces,
        )


@dataclass(eq=False)
class KernelLearner(Learner):
    """Minimizes ``c`` times the total weighted hinge loss plus half the squared coefficient norm, per class pair.

    ``kernel``  ``linear``, ``rbf``, ``poly`` or ``sigmoid``
    ``gamma``   a number, ``auto`` for 1 / n_features, or ``scale`` for 1 / (n_features * feature matrix variance)
    """

    c: float = 1.0
    kernel: str = "rbf"
    gamma: float | str = "scale"
    degree: int = 3
    standardize: bool = True

    def check_settings(self):
        require_choice("kernel", self.kernel, KERNELS)
        require_positive(c=self.c, degree=self.degree)
        if isinstance(self.gamma, str):
            require_choice("gamma", self.gamma, ("scale", "auto"))
        else:
            require_positive(gamma=self.gamma)

    def kernel_for(self, view: FeatureView, pooled_moments: Moments) -> Kernel:
        variance = (
            np.mean(pooled_moments.variance[view.columns] / view.scale**2)
            + view(pooled_moments.mean[None]).var()
        )
        num_features = len(view.columns)
        gamma_presets = {
            "auto": 1 / num_features,
            "scale": 1 / (num_features * float(variance)) if variance else 1.0,
        }
        return Kernel(
            self.kernel, float(gamma_presets.get(self.gamma, self.gamma)), self.degree
        )


@dataclass(eq=False)
class SupportVectorMachine(KernelLearner):
    """A ``KernelLearner`` whose cost and model size are governed by the landmark count rather than the row count.

    ``landmarks``    number of training rows used to approximate a non-linear kernel; more is slower but more accurate
    ``probability``  whether to fit a sigmoid per class pair on out-of-fold margins (Platt scaling; Platt 1999)
    ``tol``          relative tolerance on the gap between the objective and its minimum
    ``max_iter``     maximum passes over the data. A fit stopped by this limit warns and is not marked ``converged``.
    """

    probability: bool = False
    calibration_folds: int = 5
    landmarks: int = 256
    tol: float = 2e-3
    max_iter: int = 200
    seed: int = 42

    def check_settings(self):
        super().check_settings()
        require_positive(landmarks=self.landmarks, tol=self.tol)
        if self.calibration_folds < 2 or self.max_iter < 2:
            raise ValueError("calibration_folds and max_iter must be at least 2")

    def fit_samples(self, training: TrainingSet, samples: Sequence[Sample]) -> SvmPanel:
        if not self.probability:
            return self._fit_pairs(training, samples)
        # Assign folds by row ID so that all bootstrap copies of a row land in the same fold.
        fold_col = fresh_name("calibration")
        num_folds = self.calibration_folds
        fold_expr = pmod(random_key(self.seed, "calibration"), lit(num_folds)).cast(
            "int"
        )
        training = training.with_rows(training.rows.withColumn(fold_col, fold_expr))
        fold_samples = [
            sample.drawn(f"int({fold_col} != {held_out})")
            for sample in samples
            for held_out in range(num_folds)
        ]
        combined_panel = self._fit_pairs(training, [*samples, *fold_samples])
        final_panel = replace(
            combined_panel, members=combined_panel.members[: len(samples)]
        )
        fold_panel = replace(
            combined_panel, members=combined_panel.members[len(samples) :]
        )
        out_of_fold_members = transform(
            index_range(len(samples)), lambda idx: idx * num_folds + col(fold_col)
        )
        scored_df = fold_panel.score(training.rows, out_of_fold_members, "features")
        _calibrate(
            final_panel,
            training.with_rows(
                scored_df.withColumn("features", flatten("features.margins"))
            ),
            samples,
        )
        return final_panel

    def _located(
        self, training: TrainingSet, samples: Sequence[Sample]
    ) -> tuple[dict[str, Sample], list, list[int]]:
        """Resolve a feature space for each distinct (scope, columns) subset among the samples.

        Return the subsets keyed by design matrix column name, their feature spaces, and each sample's space index.
        """
        subsets, space_indices = distinct(
            [Sample(sample.scope, columns=sample.columns) for sample in samples]
        )
        settings = (
            "space",
            self.kernel,
            self.gamma,
            self.degree,
            self.standardize,
            self.landmarks,
            self.seed,
        )
        spaces = training.remembered(
            settings, subsets, lambda missing: self._spaces(training, missing)
        )
        return (
            {f"_design_{derive_seed(*settings, subset)}": subset for subset in subsets},
            spaces,
            space_indices,
        )

    def prepared(self, training: TrainingSet, samples: Sequence[Sample]) -> TrainingSet:
        """Precompute each scope's design matrix for reuse across passes and rounds, if they all fit in the cache."""
        subsets, spaces, _ = self._located(training, samples)
        cache_capacity = count_cacheable_spaces(
            training.spark, training.row_count, spaces
        )
        if fits_one_task(training.row_count, spaces) or len(spaces) > cache_capacity:
            return training
        design_cols = {
            name: space.stored_design(
                training.spark, expr(f"if({subset.scope}, features, NULL)")
            )
            for (name, subset), space in zip(subsets.items(), spaces)
        }
        return training.with_rows(training.rows.withColumns(design_cols))

    def _fit_pairs(self, training: TrainingSet, samples: Sequence[Sample]) -> SvmPanel:
        subsets, spaces, space_indices = self._located(training, samples)
        design_exprs = (
            f"{name} AS design{i}"
            for i, name in enumerate(subsets)
            if name in training.rows.columns
        )
        weighted_df, weight_indices = training.weighted(
            samples, "features", *design_exprs
        )
        class_masks = [counts > 0 for counts in training.class_counts(samples)]
        pairs = class_pairs(training.class_count)
        problems = [
            PairProblem(space_idx, weight_idx, lower, upper)
            for space_idx, weight_idx, has_class in zip(
                space_indices, weight_indices, class_masks
            )
            for lower, upper in pairs
            if has_class[lower] and has_class[upper]
        ]
        solutions = fit_machines(
            weighted_df,
            training.row_count,
            spaces,
            problems,
            self.c,
            self.tol,
            self.max_iter,
        )
        warn_unconverged(
            "support vector machines", [solution.converged for solution in solutions]
        )

        members, solutions = [], iter(solutions)
        for space_idx, has_class in zip(space_indices, class_masks):
            coefficients = np.zeros((len(pairs), spaces[space_idx].size))
            objectives = np.zeros(len(pairs))
            converged = np.ones(len(pairs), bool)
            for i, (lower, upper) in enumerate(pairs):
                if has_class[lower] and has_class[upper]:
                    coefficients[i], objectives[i], converged[i] = next(solutions)
                else:
                    coefficients[i, 0] = float(has_class[upper]) - float(
                        has_class[lower]
                    )
            members.append(
                SvmMember(
                    space_idx,
                    has_class,
                    coefficients,
                    objectives,
                    bool(converged.all()),
                )
            )
        return SvmPanel(training.width, members, spaces)

    def _spaces(
        self, training: TrainingSet, subsets: Sequence[Sample]
    ) -> list[FeatureSpace]:
        views = training.views(subsets, self.standardize)
        moments = training.moments(subsets)
        landmark_candidates = training.remembered(
            ("landmarks", self.landmarks, self.seed),
            [subset.scope for subset in subsets],
            lambda scopes: self._draw_landmarks(training, scopes),
        )
        spaces = []
        for view, stats, candidates in zip(views, moments, landmark_candidates):
            points = view(candidates)
            points = points[
                np.sort(np.unique(points, axis=0, return_index=True)[1])[
                    : self.landmarks
                ]
            ]
            spaces.append(
                FeatureSpace(
                    view,
                    KernelMap.around(self.kernel_for(view, stats.pooled()), points),
                )
            )
        return spaces

    def _draw_landmarks(
        self, training: TrainingSet, scopes: Sequence[str]
    ) -> list[np.ndarray]:
        """Sample landmark candidates for each scope, oversampling to allow for duplicates.

        Classes are sampled in proportion to the square root of their size.
        """
        subsets = [Sample(scope) for scope in scopes]
        sqrt_counts = np.sqrt(
            [stats.weight[:, 0] for stats in training.moments(subsets)]
        )
        # Scale the random sort keys so that at most about t rows per scope have a key below t.
        key_scales = array_literal(
            sqrt_counts * sqrt_counts.sum(axis=1, keepdims=True), "array<array<double>>"
        )
        sort_key = (
            uniform(self.seed, "landmark") * key_scales[col("scope")][col("target")]
        )
        scoped_df = training.rows.withColumn(
            "scope", explode(members_in_scope(subsets))
        )
        sampled_df = scoped_df.select(
            "scope", "features", sort_key.alias("turn")
        ).filter(f"turn < {3 * self.landmarks + 64}")
        table = sampled_df.toArrow().sort_by("turn")
        features = to_matrix(table["features"], training.width)
        return [features[table["scope"].to_numpy() == i] for i in range(len(scopes))]


def _calibrate(
    panel: SvmPanel, margins: TrainingSet, samples: Sequence[Sample]
) -> None:
    """Fit a Platt scaling sigmoid for each binary SVM, updating ``panel`` in place.

    The features of ``margins`` are out-of-fold margins, ordered by member and then by class pair.
    """
    weighted_df, weight_indices = margins.weighted(samples)
    pairs = class_pairs(margins.class_count)
    problems = []
    margin_view = FeatureView.unscaled(len(samples) * len(pairs))
    no_penalty = np.zeros(1)
    for weight_idx, counts in zip(weight_indices, margins.class_counts(samples)):
        for lower, upper in pairs:
            targets = np.zeros((len(counts), 1))
            weights = np.zeros(len(counts))
            targets[lower], targets[upper] = 1 / (counts[lower] + 2), 1 - 1 / (
                counts[upper] + 2
            )
            weights[[lower, upper]] = 1
            problems.append(
                LogisticProblem(
                    margin_view.only([len(problems)]),
                    weight_idx,
                    targets,
                    weights,
                    no_penalty,
                    no_penalty,
                )
            )
    solutions = maximize_likelihood(weighted_df, problems, tol=1e-6, max_iter=100)
    warn_unconverged("calibrations", [solution.converged for solution in solutions])
    sigmoids = [
        (solution.coefficients.item(), solution.intercepts.item())
        for solution in solutions
    ]
    for member, member_sigmoids in zip(
        panel.members, np.reshape(sigmoids, (len(samples), len(pairs), 2))
    ):
        member.sigmoids = member_sigmoids
