"""Input validation, ingestion, label encoding and feature scaling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from conclave.operators import labels
from conclave.operators.scaling import (
    FeatureView,
    compute_feature_statistics,
    fit_standardizer,
)
from conclave.operators.validation import FEATURE_COUNT, count_by_validation_status
from conclave.plans.loading import load_csv_lines, load_table
from conclave.queries import tables
from conclave.runtime.workspace import new_shared_path, spread
from conclave.sources.csv_lines import infer_columns


def training_table_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the wide table into training and quarantine tables and return each row's validation status."""
    load_result = load_table(
        tables.read(spark, sf_dir, "train_rows"),
        new_shared_path(spark, "load"),
        tables.MEASUREMENT_COLUMNS,
    )
    valid_df = load_result.training.read().selectExpr(
        "row_id", "'ok' AS status", "0 AS bad_cells", "features"
    )
    quarantined_df = load_result.quarantine.read().select(
        "row_id", "status", "bad_cells", "first_bad"
    )
    return quarantined_df.unionByName(valid_df, allowMissingColumns=True)


def training_csv_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load raw CSV lines into training and quarantine tables and return each line's validation status."""
    load_result = load_csv_lines(
        spread(tables.read(spark, sf_dir, "csv_lines")),
        new_shared_path(spark, "ingest"),
    )
    valid_df = load_result.training.read().withColumn("status", lit("ok"))
    return load_result.quarantine.read().drop("line_text").unionByName(valid_df)


def training_csv_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer column types and roles for each raw CSV file to preview how it would be loaded."""
    return infer_columns(spread(tables.read(spark, sf_dir, "csv_lines")))


def validate_feature_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each table's feature vectors by validation status, with an example ID per status."""
    checks = {
        "binary_rows": {"vector": "features", "width": tables.BINARY_WIDTH},
        "count_rows": {
            "vector": "counts",
            "width": tables.COUNT_WIDTH,
            "nonnegative": True,
        },
        "regression_rows": {"vector": "features", "width": tables.REGRESSION_WIDTH},
        "score_requests": {
            "vector": "features",
            "width": FEATURE_COUNT,
            "key": "request_id",
        },
    }
    status_counts = {
        name: count_by_validation_status(tables.read(spark, sf_dir, name), **check)
        for name, check in checks.items()
    }
    return tables.union_with_source("table_name", status_counts)


def encode_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode text and numeric labels as indexes into their sorted classes, then decode the text labels."""
    labels_df = tables.read(spark, sf_dir, "train_rows").select(
        "row_id", "label", "label_num"
    )
    text_classes, numeric_classes = (
        labels.class_dictionary(labels_df, column) for column in ("label", "label_num")
    )
    encoded_df = labels.encode(
        labels.encode(labels_df, text_classes, "label", "text_index"),
        numeric_classes,
        "label_num",
        "number_index",
    )
    decoded_df = labels.decode(encoded_df, text_classes, "text_index", "decoded_label")
    return decoded_df.select("row_id", "text_index", "number_index", "decoded_label")


def standardize_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Standardize test features using the training set's mean and standard deviation."""
    train_df, test_df = tables.load_measurements(spark, sf_dir)
    return test_df.select(
        "row_id", fit_standardizer(train_df, FEATURE_COUNT).column().alias("scaled")
    )


def nonnegative_shift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shift test features to be non-negative for count models, using global and per-feature training minima."""
    train_df, test_df = tables.binary(spark, sf_dir)
    stats = compute_feature_statistics(train_df, tables.BINARY_WIDTH)
    views = {
        shift: FeatureView.fitted(stats, standardize=False, shift=shift)
        for shift in ("global", "feature")
    }
    return test_df.select(
        "row_id",
        *(view.column().alias(f"{shift}_shifted") for shift, view in views.items()),
    )


def class_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each row a balanced class weight and an explicit weight that upweights the two rarest classes."""
    weight_specs = {"balanced_weight": "balanced", "listed_weight": {7: 3.0, 10: 5.0}}
    weighted_df = labels.with_class_weights(
        tables.read_training_rows(spark, sf_dir), weight_specs
    )
    return weighted_df.selectExpr("row_id", "label AS label_num", *weight_specs)
