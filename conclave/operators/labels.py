"""Label encoding and class weights."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    monotonically_increasing_id,
    octet_length,
    spark_partition_id,
)

from conclave.errors import InvalidData, require_choice
from conclave.functions.arrays import array_literal
from conclave.runtime.joins import join_lookup
from conclave.runtime.workspace import checkpoint

MAX_CLASSES = 10_000

ClassWeight = str | Mapping[object, float] | None


@dataclass(frozen=True)
class Classes:
    """The labels of a classification problem in ascending order. Strings sort by code point."""

    labels: tuple
    data_type: str

    def __len__(self) -> int:
        return len(self.labels)

    def _column(self) -> Column:
        return array_literal(self.labels, f"array<{self.data_type}>")

    def index_of(self, label: Column) -> Column:
        return (array_position(self._column(), label) - 1).cast("int")

    def label_at(self, index: Column) -> Column:
        return self._column()[index]

    def weights(self, class_weight: ClassWeight, counts: np.ndarray) -> np.ndarray:
        """Return one weight per class: the mapped value (default 1), or for ``balanced``, weights that equalize totals."""
        if isinstance(class_weight, Mapping):
            return np.array(
                [float(class_weight.get(label, 1.0)) for label in self.labels]
            )
        require_choice("class weighting", class_weight, (None, "balanced"))
        if class_weight is None:
            return np.ones(len(self))
        return counts.sum() / np.maximum(np.count_nonzero(counts) * counts, 1)


def summarize_classes(
    df: DataFrame, label: str, *aggregates: Column
) -> tuple[Classes, list[Row]]:
    """Return the classes in a DataFrame and one row per class with its ``size`` and the given aggregates."""
    grouped = df.groupBy(col(label).alias("label")).agg(
        count("*").alias("size"), *aggregates
    )
    class_stats = grouped.orderBy("label").limit(MAX_CLASSES + 1).collect()
    if len(class_stats) > MAX_CLASSES:
        raise InvalidData(
            f"{label} has more than {MAX_CLASSES} distinct values; is it a class label?"
        )
    labels = tuple(row.label for row in class_stats)
    if None in labels:
        raise InvalidData(f"{label} must not be null")
    if not all(
        isinstance(v, int | str) or (isinstance(v, float) and v.is_integer())
        for v in labels
    ):
        raise InvalidData(f"{label} must hold classes: whole numbers, text or booleans")
    return Classes(labels, grouped.schema["label"].dataType.simpleString()), class_stats


def with_class_weights(
    df: DataFrame, rules: Mapping[str, ClassWeight], label: str = "label"
) -> DataFrame:
    """Add one weight column per entry of ``rules``, without shuffling the input rows."""
    classes, class_stats = summarize_classes(df, label)
    counts = np.array([row.size for row in class_stats])
    index = classes.index_of(col(label))
    return df.withColumns(
        {
            name: array_literal(classes.weights(rule, counts))[index]
            for name, rule in rules.items()
        }
    )


def class_dictionary(df: DataFrame, label: str) -> DataFrame:
    """Return the distinct labels with their ``position`` in ascending order. There is no cardinality limit."""
    distinct_df = df.select(col(label).alias("entry")).dropna().distinct()
    # The sort range-partitions the labels, so global positions can be derived from the partition sizes.
    sorted_df = checkpoint(
        distinct_df.orderBy("entry").select(
            "entry",
            spark_partition_id().alias("part"),
            monotonically_increasing_id().alias("serial"),
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("part").agg(F.min("serial"), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1].part + 1 if partition_stats else 1)
    running_count = 0
    for partition_id, first_id, size in partition_stats:
        offsets[partition_id], running_count = (
            running_count - first_id,
            running_count + size,
        )
    position = col("serial") + array_literal(offsets, "array<bigint>")[col("part")]
    return sorted_df.select("entry", position.cast("int").alias("position"))


def _map_with_dictionary(
    df: DataFrame,
    dictionary: DataFrame,
    key_col: str,
    join_key: str,
    value_col: str,
    output_col: str,
):
    entry_bytes = octet_length(col("entry").cast("string")).alias("_bytes")
    lookup_df = dictionary.select(
        col(key_col).alias(join_key), col(value_col).alias(output_col), entry_bytes
    )
    return join_lookup(df, lookup_df, join_key, "row_id", col("_bytes")).drop("_bytes")


def encode(
    df: DataFrame, dictionary: DataFrame, label: str, output_col: str
) -> DataFrame:
    """Add a column with each label's position in the dictionary. Null and unknown labels map to null."""
    return _map_with_dictionary(df, dictionary, "entry", label, "position", output_col)


def decode(
    df: DataFrame, dictionary: DataFrame, index_col: str, output_col: str
) -> DataFrame:
    """Add a column that maps each index back to its label in the dictionary."""
    return _map_with_dictionary(
        df, dictionary, "position", index_col, "entry", output_col
    )
