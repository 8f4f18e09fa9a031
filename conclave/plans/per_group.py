"""Train one model per group, such as per device, with a shared fallback model for small or unseen groups.

There may be millions of groups, with heavily skewed sizes. If the learner supports it (see ``Learner.fits_in_task``),
all groups within ``TASK_BYTES`` are trained in a single job, one group at a time per task, and their models are
serialized to a table column. Other groups each get a distributed fit and a directory. A saved version contains

    shared/   the fallback model, trained on all rows
    groups/   one row per trained group: ``group, fit_count, classes, number`` and, for small groups, the ``model``
    large/    the remaining models, by group number
"""

import json
from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import ml
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    isnotnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    struct,
    to_json,
)

from conclave.errors import require_positive
from conclave.functions.arrays import array_literal
from conclave.learners.base import Learner, Model
from conclave.learners.external import as_learner
from conclave.operators.labels import Classes
from conclave.operators.validation import feature_array, quote_identifier
from conclave.runtime import files
from conclave.runtime.joins import SLICE_ROWS, join_lookup, visit_blocks
from conclave.runtime.scratch import Scratch
from conclave.runtime.tasks import (
    to_validated_matrix,
    map_groups,
    to_matrix,
    to_record_batch,
)
from conclave.runtime.workspace import checkpoint, run_concurrently
from conclave.sources import model_store

TASK_BYTES = 32 << 20
GROUPS_PER_TASK = 1000


def _fit_in_tasks(
    rows: DataFrame, learner: Learner, label_type: str, num_partitions: int
) -> DataFrame:
    """Fit each group within a task and return ``number, model``. Requires ``_number`` and ``_classes`` columns."""

    def fit_group(group: pa.RecordBatch) -> pa.RecordBatch:
        group, classes = group.sort_by("row_id"), Classes(
            tuple(group["_classes"][0].as_py()), label_type
        )
        arrays = (
            to_matrix(group["features"]),
            group["target"].to_numpy(),
            group["weight"].to_numpy(),
        )
        model_bytes = model_store.to_bytes(learner.fit_arrays(*arrays, classes))
        return to_record_batch(
            number=group["_number"][:1], model=pa.array([model_bytes])
        )

    weight_expr = f"double({quote_identifier(learner.weight_col) if learner.weight_col else 1}) AS weight"
    target_expr = "array_position(_classes, label) - 1 AS target"
    rows = rows.selectExpr(
        "_number", "_classes", "row_id", "features", target_expr, weight_expr
    )
    return map_groups(
        rows.repartition(num_partitions, "_number"),
        ["_number"],
        fit_group,
        "number bigint, model binary",
    )


def _map_large_groups(
    rows: DataFrame, work: Callable[[int, DataFrame], object]
) -> list:
    """Call ``work(number, rows)`` per group. Rows are partitioned by ``_number`` once to enable partition pruning."""
    group_ids = sorted(
        group_id for (group_id,) in rows.select("_number").distinct().collect()
    )
    if not group_ids:
        return []
    with Scratch(rows.sparkSession, "groups") as scratch:
        partitioned_df = scratch.partitioned(rows, "_number")
        return run_concurrently(
            rows.sparkSession,
            lambda group_id: work(
                group_id, partitioned_df.filter(col("_number") == group_id)
            ),
            group_ids,
        )


def train_per_group(
    df: DataFrame, by: str, estimator: ml.Estimator, path: str, least_rows: int = 50
) -> None:
    """Fit and save the shared model, plus one model for each value of ``by`` with at least ``least_rows`` rows.

    For classification, a group also needs at least two classes. Each group model is trained only on that group's
    rows. Rows where ``by`` is null are used only for the shared model.
    """
    require_positive(least_rows=least_rows)
    spark = df.sparkSession
    learner = as_learner(estimator)
    versions = files.Versions(df.sparkSession, path)
    shared_model = learner.fit(df)
    version_dir = versions.begin()
    shared_model.save(f"{version_dir}/shared")

    train_df = df.withColumns(
        {"_group": col(quote_identifier(by)), "features": feature_array(df)}
    )
    classes = (
        sort_array(collect_set("label"))
        if shared_model.classes
        else lit(None).cast("array<double>")
    )
    stats_df = checkpoint(
        train_df.groupBy("_group").agg(
            count("*").alias("_fit_count"), classes.alias("_classes")
        )
    )
    groups_df = stats_df.filter(
        f"_group IS NOT NULL AND _fit_count >= {least_rows} AND ifnull(array_size(_classes), 2) > 1"
    )
    groups_df = checkpoint(
        groups_df.withColumn("_number", monotonically_increasing_id())
    )
    train_df = join_lookup(
        train_df,
        groups_df,
        "_group",
        "row_id",
        octet_length(to_json(struct("_group", "_classes"))),
    )

    can_fit_in_task = bool(shared_model.classes) and learner.fits_in_task(
        shared_model.width, len(shared_model.classes)
    )
    is_small = col("_fit_count") <= (
        TASK_BYTES // (8 * shared_model.width) if can_fit_in_task else 0
    )
    _map_large_groups(
        train_df.filter(~is_small),
        lambda group_id, group_df: learner.fit(group_df).save(
            f"{version_dir}/large/{group_id}"
        ),
    )
    manifest_df = groups_df.toDF("group", "fit_count", "classes", "number")
    if can_fit_in_task:
        num_partitions = max(
            spark.sparkContext.defaultParallelism, groups_df.count() // GROUPS_PER_TASK
        )
        models_df = _fit_in_tasks(
            train_df.filter(is_small),
            learner,
            shared_model.classes.data_type,
            num_partitions,
        )
        manifest_df = manifest_df.join(models_df, "number", "left")
    else:
        manifest_df = manifest_df.withColumn("model", lit(None).cast("binary"))
    manifest_df.write.parquet(f"{version_dir}/groups")

    metadata = {"by": by, "fit_count": stats_df.agg(F.sum("_fit_count")).first()[0]}
    files.write_bytes(spark, f"{version_dir}/facts.json", json.dumps(metadata).encode())
    versions.finish(version_dir)


class GroupModels:
    """The latest version of the models saved to a directory by ``train_per_group``."""

    def __init__(self, spark: SparkSession, path: str):
        self.folder = files.Versions(spark, path).latest()
        if self.folder is None:
            raise FileNotFoundError(f"no saved models in {path}")
        metadata = json.loads(files.read_bytes(spark, f"{self.folder}/facts.json"))
        self.by = metadata["by"]
        self.fit_count = metadata["fit_count"]
        self.shared, self.groups = Model.load(
            f"{self.folder}/shared"
        ), spark.read.parquet(f"{self.folder}/groups")

    def model_for(self, group) -> Model:
        """Return the model for ``group``, falling back to the shared model if it has none."""
        group_row = self.groups.filter(col("group") == lit(group)).first()
        if group_row is None or group_row.model is None:
            return (
                self.shared
                if group_row is None
                else Model.load(f"{self.folder}/large/{group_row.number}")
            )
        classes = Classes(tuple(group_row.classes), self.shared.classes.data_type)
        return Model(
            self.shared.learner,
            model_store.from_bytes(group_row.model),
            classes,
            self.shared.width,
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Score each row with its group's model, falling back to the shared model.

        Returns ``row_id``, ``own_model`` (whether the group has its own model), the ``fit_count`` and ``classes`` of
        the model used, the class ``probabilities`` if the learner provides them, and the ``prediction``.
        """
        input_df = df.select(
            "row_id",
            feature_array(df).alias("features"),
            col(quote_identifier(self.by)).alias("group"),
        )
        lookup_df = self.groups.selectExpr(
            "group", "fit_count", "number AS _number", "model IS NOT NULL AS is_small"
        )
        input_df = join_lookup(
            input_df,
            lookup_df,
            "group",
            "row_id",
            octet_length(col("group").cast("string")),
        )

        def score_large_group(group_id: int, group_df: DataFrame) -> DataFrame:
            return checkpoint(
                _score_rows(Model.load(f"{self.folder}/large/{group_id}"), group_df)
            )

        fallback_df = input_df.filter("is_small IS NULL").withColumn(
            "fit_count", lit(self.fit_count).cast("bigint")
        )
        scored_dfs = [
            _score_rows(self.shared, fallback_df),
            *_map_large_groups(input_df.filter("NOT is_small"), score_large_group),
        ]
        if self.shared.classes:
            scored_dfs.append(self._scored_in_tasks(input_df.filter("is_small")))
        return reduce(DataFrame.union, scored_dfs)

    def _scored_in_tasks(self, rows: DataFrame) -> DataFrame:
        """Score small groups within tasks, applying each model to its group's rows in bounded batches."""
        num_features = self.shared.width

        def score_batch(
            batch: pa.RecordBatch, model_batch: pa.RecordBatch
        ) -> pa.RecordBatch:
            predictor = model_store.from_bytes(model_batch["model"][0].as_py())
            num_rows = batch.num_rows
            predict_args = (
                to_validated_matrix(batch["features"], num_features),
                np.arange(num_rows),
                np.zeros(num_rows, int),
            )
            predictions = [chunk for _, chunk in predictor.predict(*predict_args)]
            outputs = {
                name: np.concatenate([chunk[name] for chunk in predictions])
                for name in ("probabilities", "choice")
            }
            metadata = {
                name: model_batch[name].take(predict_args[2])
                for name in ("fit_count", "classes")
            }
            return to_record_batch(row_id=batch["row_id"], **metadata, **outputs)

        features_df = rows.selectExpr(
            "_number AS number", "bigint(row_id) AS row_id", "features"
        )
        models_df = self.groups.filter("model IS NOT NULL").select(
            "number", "fit_count", "classes", "model"
        )
        base_schema = f"row_id bigint, fit_count bigint, classes array<{self.shared.classes.data_type}>"
        schema = f"{base_schema}, probabilities array<double>, choice bigint"
        scored_df = visit_blocks(
            features_df, models_df, "number", score_batch, schema, SLICE_ROWS
        )
        return scored_df.selectExpr(
            "row_id",
            "true",
            "fit_count",
            "classes",
            "probabilities",
            "classes[int(choice)]",
        )


def _score_rows(model: Model, rows: DataFrame) -> DataFrame:
    scored_df = model.transform(rows)
    null_array = lit(None).cast("array<double>")
    classes = (
        array_literal(model.classes.labels, f"array<{model.classes.data_type}>")
        if model.classes
        else null_array
    )
    return scored_df.select(
        "row_id",
        isnotnull("_number").alias("own_model"),
        "fit_count",
        classes.alias("classes"),
        (
            "probabilities"
            if "probabilities" in scored_df.columns
            else null_array.alias("probabilities")
        ),
        "prediction",
    )
