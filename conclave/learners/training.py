"""Validated, cached training data and the sample definitions used to fit models on it."""

import threading
from collections.abc import Callable, Hashable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass, field, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, isnotnull, lit

from conclave.errors import InvalidData
from conclave.operators.labels import Classes, summarize_classes
from conclave.operators.moments import Moments, measure
from conclave.operators.scaling import FeatureView
from conclave.operators.validation import (
    feature_array,
    is_finite,
    is_valid_vector,
    is_valid_weight,
)
from conclave.runtime.blas import single_threaded
from conclave.runtime.scratch import settled
from conclave.runtime.workspace import SPLIT_BYTES, cached, checkpoint

MIN_TASK_ROWS = 2500
SHORT_TASK_BYTES = 4 << 20
COMPILED_SAMPLES = 32


@dataclass(frozen=True)
class Sample:
    """The training sample for one model, defined by SQL expressions over the training table.

    ``scope``    predicate selecting the rows available to the model; scaling, bins and landmarks are fitted on these
    ``copies``   number of times an in-scope row was sampled
    ``weight``   weight of each copy
    ``columns``  indices of the features to use, or None for all
    ``seed``     distinguishes this model's random draws from those of the other members
    """

    scope: str = "true"
    copies: str = "1"
    weight: str = "1D"
    columns: tuple[int, ...] | None = None
    seed: int = 0

    @property
    def count(self) -> str:
        return f"if({self.scope}, {self.copies}, 0)"

    @property
    def mass(self) -> str:
        return f"if({self.scope}, {self.copies} * {self.weight}, 0D)"

    def within(self, predicate: str) -> "Sample":
        return replace(self, scope=f"({self.scope} AND {predicate})")

    def drawn(self, multiplier: str) -> "Sample":
        return replace(self, copies=f"{self.copies} * {multiplier}")


def distinct(values: Sequence[Hashable]) -> tuple[list, list[int]]:
    """Return the distinct values in first-seen order, and each input value's index into that list."""
    index_by_value = {value: i for i, value in enumerate(dict.fromkeys(values))}
    return list(index_by_value), [index_by_value[value] for value in values]


def _array_sql(expressions: Sequence[str]) -> str:
    # Codegen for many expressions would exceed the JVM method size limit. A higher-order function bypasses codegen.
    array_expr = f"array({', '.join(expressions)})"
    return (
        f"transform({array_expr}, own -> own)"
        if len(expressions) > COMPILED_SAMPLES
        else array_expr
    )


def members_in_scope(samples: Sequence[Sample]) -> Column:
    """Return an array column with the indices of the samples whose scope includes the row."""
    elements_sql = ", ".join(
        f"if({sample.scope}, {i}, NULL)" for i, sample in enumerate(samples)
    )
    return expr(f"array_compact(array({elements_sql}))")


@dataclass(eq=False)
class TrainingSet:
    """Training data with columns ``row_id, features, target``, where ``target`` is a class index or regression value.

    ``vectors`` is set by ``anchored`` to a DataFrame of row IDs and features that remains valid after fitting.
    ``store`` materializes the trees fitted on this data, and so determines their lifetime.
    """

    rows: DataFrame
    classes: Classes | None
    row_count: int
    width: int
    partitions: int
    vectors: DataFrame | None = None
    store: Callable[[DataFrame], DataFrame] = settled
    _known: dict = field(default_factory=dict)
    _locks: dict = field(default_factory=dict)

    @classmethod
    @contextmanager
    def open(
        cls,
        input_df: DataFrame,
        regression=False,
        weight_cols: Sequence[str] = (),
        keep_cols: Sequence[str] = (),
        cache=True,
    ) -> Iterator["TrainingSet"]:
        """Validate ``row_id, features, label`` in one pass and cache the rows for the duration of the context."""
        extra_cols = list(dict.fromkeys([*weight_cols, *keep_cols]))
        if missing_cols := [
            name
            for name in ("row_id", "features", "label", *extra_cols)
            if name not in input_df.columns
        ]:
            raise InvalidData(f"the training table lacks {', '.join(missing_cols)}")
        df = input_df.select(
            col("row_id").cast("bigint"),
            feature_array(input_df).alias("features"),
            "label",
            *extra_cols,
        )
        classes, class_sizes, num_features, num_partitions = _profile_training_data(
            df, regression, weight_cols
        )
        row_count = sum(class_sizes)
        stats_cache = {("class counts", Sample().count): np.array(class_sizes, float)}
        target = (
            col("label").cast("double")
            if regression
            else classes.index_of(col("label"))
        )
        df = df.select("row_id", "features", target.alias("target"), *extra_cols)

        # Large inputs keep their partitioning. Small ones are repartitioned: they may arrive as a single partition,
        # and with very few rows the overhead of extra tasks outweighs the added parallelism.
        num_cores = input_df.sparkSession.sparkContext.defaultParallelism
        size_bytes = 8 * num_features * row_count
        if size_bytes < num_cores * SPLIT_BYTES:
            num_partitions = max(2, min(num_cores, -(-row_count // MIN_TASK_ROWS)))
            df = df.repartition(num_partitions, "row_id").sortWithinPartitions("row_id")
        if cache and size_bytes < num_cores * SHORT_TASK_BYTES:
            # Query planning dominates such short passes, so checkpoint to truncate the lineage. ``coalesce`` only
            # clears the sort order metadata, since Spark can't always cache a checkpoint that has it.
            df = checkpoint(df.coalesce(num_partitions))
        with single_threaded(), cached(df) if cache else nullcontext():
            yield cls(
                df, classes, row_count, num_features, num_partitions, _known=stats_cache
            )

    @property
    def spark(self) -> SparkSession:
        return self.rows.sparkSession

    @property
    def class_count(self) -> int:
        return len(self.classes) if self.classes else 0

    def with_rows(self, df: DataFrame) -> "TrainingSet":
        """Return a copy backed by ``df``, which must hold the same rows but may have additional columns."""
        return replace(self, rows=df)

    @contextmanager
    def anchored(
        self, prepare: Callable[["TrainingSet"], "TrainingSet"]
    ) -> Iterator["TrainingSet"]:
        """Checkpoint the rows, apply ``prepare``, then partition by ``row_id`` and cache the result.

        Per-round state can then live in a separate narrow table and be ``joined`` without shuffling the training rows.
        """
        training = prepare(self.with_rows(checkpoint(self.rows)))
        # Repartition last: Spark loses the partitioning across a Python UDF and would shuffle for every join.
        with cached(
            self.by_id(training.rows).sortWithinPartitions("row_id")
        ) as cached_df:
            # Materialize the cache, since Spark only knows its partitioning once it is populated.
            cached_df.count()
            yield replace(
                training, rows=cached_df, vectors=cached_df.select("row_id", "features")
            )

    def by_id(self, df: DataFrame) -> DataFrame:
        return df.repartition(self.partitions, "row_id")

    def joined(self, narrow_df: DataFrame) -> "TrainingSet":
        """Join ``narrow_df`` (one row per ``row_id``) to the rows from ``anchored``. Only ``narrow_df`` is shuffled."""
        return self.with_rows(self.rows.join(narrow_df.hint("shuffle_hash"), "row_id"))

    def label(self) -> Column:
        target = col("target")
        return (self.classes.label_at(target) if self.classes else target).alias(
            "label"
        )

    def remembered(
        self,
        namespace: Hashable,
        keys: Sequence[Hashable],
        compute: Callable[[list], Sequence],
    ) -> list:
        """Return one small (model-sized) result per key, memoized and shared across learners."""
        with self._locks.setdefault(namespace, threading.Lock()):
            if missing_keys := [
                key
                for key in dict.fromkeys(keys)
                if (namespace, key) not in self._known
            ]:
                self._known.update(
                    zip(
                        ((namespace, key) for key in missing_keys),
                        compute(missing_keys),
                        strict=True,
                    )
                )
            return [self._known[namespace, key] for key in keys]

    def moments(self, samples: Sequence[Sample]) -> list[Moments]:
        """Return unweighted per-class feature statistics for each sample's scope."""
        target = "target" if self.classes else "0"

        def compute(scopes):
            return measure(self.rows, scopes, self.width, target, self.class_count or 1)

        return self.remembered("moments", [sample.scope for sample in samples], compute)

    def class_counts(self, samples: Sequence[Sample]) -> list[np.ndarray]:
        """Return the per-class row counts of each sample, including repeated draws."""

        def compute(count_exprs):
            exploded_df = self.rows.selectExpr(
                "target", f"posexplode({_array_sql(count_exprs)}) AS (part, copies)"
            )
            counts = np.zeros((len(count_exprs), self.class_count))
            for expr_idx, target, copies in (
                exploded_df.groupBy("part", "target").sum("copies").collect()
            ):
                counts[expr_idx, target] = copies
            return counts

        return self.remembered(
            "class counts", [sample.count for sample in samples], compute
        )

    def views(
        self, samples: Sequence[Sample], standardize: bool, shift: str | None = None
    ) -> list[FeatureView]:
        """Return each sample's feature view. Scaling is fitted on the scope, so ensemble members share it."""
        if standardize or shift:
            full_views = [
                FeatureView.fitted(stats.pooled(), standardize, shift)
                for stats in self.moments(samples)
            ]
        else:
            full_views = [FeatureView.unscaled(self.width)] * len(samples)
        return [view.only(sample.columns) for view, sample in zip(full_views, samples)]

    def scope_sizes(self, samples: Sequence[Sample]) -> list[int]:
        def compute(scopes):
            return self.rows.selectExpr(
                *(f"count_if({scope})" for scope in scopes)
            ).first()

        return self.remembered(
            "scope sizes", [sample.scope for sample in samples], compute
        )

    def weighted(
        self, samples: Sequence[Sample], features: str = "features", *extra_exprs: str
    ) -> tuple[DataFrame, list]:
        """Return a ``row_id, features, target, masses`` DataFrame and the index of each sample's weight in ``masses``."""
        weight_exprs, weight_indices = distinct([sample.mass for sample in samples])
        return (
            self.rows.selectExpr(
                "row_id",
                features,
                *extra_exprs,
                "target",
                f"{_array_sql(weight_exprs)} AS masses",
            ),
            weight_indices,
        )


def _profile_training_data(
    df: DataFrame, regression: bool, weight_cols: Sequence[str]
) -> tuple[Classes | None, list[int], int, int]:
    """Return the classes, class sizes, feature count and partition count. Raise ``InvalidData`` if validation fails."""
    checks = {
        "no row_id": isnotnull("row_id"),
        "null, NaN or infinite features": is_valid_vector("features"),
    }
    checks |= {
        f"a {name} that is not a finite number of 0 or more": is_valid_weight(name)
        for name in weight_cols
    }
    if regression:
        checks["a label that is not a finite number"] = is_finite("label")
    checked_df = df.select(
        lit(0).alias("label") if regression else "label",
        array(*checks.values()).alias("passed"),
        expr("size(features) AS width"),
        expr("spark_partition_id() AS part"),
    )
    failure_counts_sql = ", ".join(
        f"count_if(passed[{i}] IS NOT TRUE)" for i in range(len(checks))
    )
    agg_exprs = (
        f"array({failure_counts_sql}) AS faults",
        "array(min(width), max(width)) AS widths",
        "max(part) AS last_part",
    )
    classes, groups = summarize_classes(checked_df, "label", *map(expr, agg_exprs))
    if not groups:
        raise InvalidData("the training table is empty")
    for violation, count in zip(
        checks, np.sum([group.faults for group in groups], axis=0)
    ):
        if count:
            raise InvalidData(f"{count} training rows have {violation}")
    vector_lengths = {length for group in groups for length in group.widths}
    if len(vector_lengths) > 1:
        raise InvalidData(
            f"feature vectors differ in length, from {min(vector_lengths)} to {max(vector_lengths)}"
        )
    num_partitions = max(group.last_part for group in groups) + 1
    return (
        None if regression else classes,
        [group.size for group in groups],
        vector_lengths.pop(),
        num_partitions,
    )
