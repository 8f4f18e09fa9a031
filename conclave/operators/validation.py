"""Label and feature column detection, and row-level validation of learner input."""

from collections.abc import Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    exists,
    expr,
    get,
    isnan,
    isnull,
    lit,
    size,
    when,
    zip_with,
)
from pyspark.sql.types import BooleanType, NumericType

from conclave.errors import InvalidData
from conclave.functions.arrays import array_literal

# Training file schema: candidate label columns in order of preference, and the number of features.
LABEL_COLUMNS = ("label_num", "Label")
FEATURE_COUNT = 39

INFINITY = float("inf")


def quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def is_finite(column: Column | str) -> Column:
    """Return true for finite values, false for infinities and NaN (which Spark sorts above infinity), null for null."""
    return F.abs(column) < INFINITY


def is_valid_weight(column: str) -> Column:
    return is_finite(column) & (col(column) >= 0)


def is_valid_vector(vector: str, width: int | None = None) -> Column:
    """Check that all elements are finite and that the length equals ``width``, if given. The result is never null."""
    # ``array_contains`` returns null when there is no match and an element is null, so no per-element lambda is needed.
    finite_check = f"array_max({quote_identifier(vector)}) < double('inf') AND NOT array_contains({quote_identifier(vector)}, double('-inf'))"
    length_check = (
        "true" if width is None else f"size({quote_identifier(vector)}) = {width}"
    )
    return expr(f"({length_check} AND {finite_check}) IS TRUE")


def vector_validation_status(
    vector: str, width: int, nonnegative: bool = False
) -> Column:
    """Return a vector's first validation failure, or ``ok`` if it passes every check."""
    status = (
        when(isnull(vector), "null_vector")
        .when(size(vector) != width, "wrong_length")
        .when(exists(vector, isnull), "null_cell")
        .when(isnan(array_max(vector)), "nan")
        .when(~is_valid_vector(vector), "infinite")
    )
    return (
        status.when(array_min(vector) < 0, "negative") if nonnegative else status
    ).otherwise("ok")


def count_by_validation_status(
    rows: DataFrame, vector: str, width: int, key: str = "row_id", nonnegative=False
) -> DataFrame:
    """Return the row count and minimum key for each validation status."""
    status = vector_validation_status(vector, width, nonnegative).alias("verdict")
    return rows.groupBy(status).agg(
        F.count("*").alias("row_count"), F.min(key).alias("first_id")
    )


def find_label_column(columns: Sequence[str]) -> str:
    """Return the label column name. Matching is case-sensitive, unlike Spark's column resolution."""
    for name in LABEL_COLUMNS:
        if name in columns:
            return name
    raise InvalidData(f"no label column: expected {' or '.join(LABEL_COLUMNS)}")


def disambiguate_label_column(df: DataFrame, label: str) -> DataFrame:
    """Rename columns that differ from the label column only in case, to avoid ambiguous references."""
    return df.toDF(
        *(
            f"{c}_" if c != label and c.lower() == label.lower() else c
            for c in df.columns
        )
    )


def find_feature_columns(
    columns: Sequence[str], count: int = FEATURE_COUNT
) -> list[str]:
    """Return the first ``count`` column names, excluding label columns and ``row_id``."""
    feature_cols = [name for name in columns if name not in (*LABEL_COLUMNS, "row_id")][
        :count
    ]
    if len(feature_cols) < count:
        raise InvalidData(
            f"expected {count} feature columns, found {len(feature_cols)}"
        )
    return feature_cols


def assemble_features(df: DataFrame, feature_cols: Sequence[str]) -> Column:
    """Combine the feature columns into an array of doubles."""
    column_types = {field.name: field.dataType for field in df.schema}
    for name in feature_cols:
        if not isinstance(column_types.get(name), NumericType | BooleanType):
            raise InvalidData(
                f"feature column {name} is {'not numeric' if name in column_types else 'missing'}"
            )
    return expr(
        f"array({', '.join(f'double({quote_identifier(name)})' for name in feature_cols)})"
    )


def feature_array(df: DataFrame) -> Column:
    """Return the ``features`` column as an array of doubles, converting ``pyspark.ml`` vectors if necessary."""
    if isinstance(df.schema["features"].dataType, VectorUDT):
        return vector_to_array("features")
    return col("features").cast("array<double>")


def validate_table(
    df: DataFrame, feature_cols: Sequence[str] | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Validate each row of a wide table, returning ``row_id, features, label, bad_cells, first_bad, status``.

    The status is ``bad_feature``, ``no_label`` or ``ok``. Values are neither imputed nor clipped.
    """
    label = find_label_column(df.columns)
    df = disambiguate_label_column(df, label)
    feature_cols = list(feature_cols or find_feature_columns(df.columns))
    assembled_df = df.select(
        "row_id",
        assemble_features(df, feature_cols).alias("features"),
        col(label).alias("label"),
        *keep,
    )

    feature_names = array_literal(feature_cols, "array<string>")
    flagged_names = zip_with(
        "features",
        feature_names,
        lambda value, name: when(~is_finite(value).eqNullSafe(True), name),
    )
    invalid_features = when(~is_valid_vector("features"), array_compact(flagged_names))
    status = when(col("_bad").isNotNull(), "bad_feature").when(
        isnull("label"), "no_label"
    )
    validation_cols = {
        "bad_cells": coalesce(array_size("_bad"), lit(0)),
        "first_bad": get("_bad", 0),
        "status": status.otherwise("ok"),
    }
    return (
        assembled_df.withColumn("_bad", invalid_features)
        .withColumns(validation_cols)
        .drop("_bad")
    )
