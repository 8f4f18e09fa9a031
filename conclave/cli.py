"""Command-line interface. Run ``python -m conclave JOB ...`` or pass ``__main__.py`` to ``spark-submit``."""

import argparse
import json
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count

from conclave.ensembles.best_rounds import first_rounds
from conclave.errors import InvalidData
from conclave.inspection.structure import summary
from conclave.learners.base import Model
from conclave.operators.splits import with_folds
from conclave.operators.validation import (
    FEATURE_COUNT,
    assemble_features,
    find_feature_columns,
)
from conclave.plans import per_group, presets, workflow
from conclave.plans.comparison import compare_models, compare_raw_files
from conclave.plans.deployment import score_to_table, train_from_csv
from conclave.plans.loading import load_annotated_csv, load_csv_lines
from conclave.plans.round_validation import RoundValidation
from conclave.plans.tuning import search_settings
from conclave.runtime.session import build_session
from conclave.sources.csv_lines import infer_columns
from conclave.sources.csv_records import read_records
from conclave.sources.keyed_table import MANY_BUCKETS, KeyedTable
from conclave.streaming.feed import FeedJob, read_requests
from conclave.streaming.monitoring import DailyMetricsJob
from conclave.streaming.scoring import StreamingScoringJob
from conclave.streaming.statistics import IncrementalNaiveBayesJob

OPTIONS = {
    "input": {"help": "a file or folder to read"},
    "model": {"help": "the folder of a saved model"},
    "output": {"help": "the folder for results; run again with the same one to resume"},
    "--schema": {
        "help": "the CSV's columns as DDL, such as 'a double, label_num int'; by default none is needed"
    },
    "--columns": {
        "nargs": "+",
        "help": "the feature columns; by default the first that are no label or id",
    },
    "--feature-count": {"type": int, "default": FEATURE_COUNT},
    "--models": {
        "nargs": "+",
        "default": [],
        "help": "roster entries or presets; by default the full roster",
    },
    "--preset": {"default": "gaussian_nb"},
    "--grid": {
        "type": json.loads,
        "required": True,
        "help": 'the values per setting, such as {"k": [3, 5]}',
    },
    "--score": {
        "help": "such as accuracy, log_loss or roc_auc; by default macro_f1, or r2 for a regressor"
    },
    "--folds": {"type": int, "default": 5},
    "--seed": {"type": int, "default": 42},
    "--strict": {"action": "store_true", "help": "fail if any line is unusable"},
    "--keep": {
        "type": json.loads,
        "default": {},
        "help": 'with --columns, more to load, such as {"note": "string"}',
    },
    "--label": {"default": "label_num", "help": "the column to predict"},
    "--by": {
        "required": True,
        "help": "the column whose values get models of their own",
    },
    "--least-rows": {
        "type": int,
        "default": 50,
        "help": "the rows that a group needs for a model of its own",
    },
    "--stop-after": {
        "type": int,
        "help": "the last round of this run; a later one goes on from there",
    },
    "--rounds": {"type": int, "required": True, "help": "how many rounds to keep"},
    "--every": {
        "help": "keep running at this interval, such as '1 minute', rather than stop when caught up"
    },
}


def compare(spark: SparkSession, args) -> DataFrame:
    """Rank classifiers on a training CSV and save the best model."""
    candidates = presets.roster(*args.models)
    return compare_models(
        spark,
        args.input,
        args.output,
        args.schema,
        args.columns,
        candidates,
        args.folds,
        args.seed,
    )


def compare_files(spark: SparkSession, args) -> DataFrame:
    """Rank classifiers on a folder of CSV files with different headers, resolving label_num and --columns by name."""
    if not args.columns:
        raise ValueError("name the features with --columns")
    candidates = presets.roster(*args.models)
    return compare_raw_files(
        spark, args.input, args.output, args.columns, candidates, args.folds, args.seed
    )


def tune(spark: SparkSession, args) -> DataFrame:
    """Tune a preset by cross-validated grid search on a Parquet table (row_id, features, label); save the best."""
    df = spark.read.parquet(args.input)
    search_result = search_settings(
        presets.preset(args.preset), args.grid, df, args.folds, args.score, args.seed
    )
    search_result.model.save(args.output)
    return search_result.trials


def columns(spark: SparkSession, args) -> DataFrame:
    """Infer the column types and roles of raw CSV files, upsert them into a table, and count by role and type."""
    table = KeyedTable(spark, args.output, ["file_id", "position"])
    table.upsert(infer_columns(read_records(spark, args.input), args.feature_count))
    return (
        table.read()
        .groupBy("role", "inferred_type")
        .count()
        .orderBy("role", "inferred_type")
    )


def ingest(spark: SparkSession, args) -> DataFrame:
    """Load raw CSV files into a training table, and count the quarantined lines."""
    if args.columns:
        load_result = load_annotated_csv(
            spark, args.input, args.output, args.columns, args.keep, args.strict
        )
    else:
        load_result = load_csv_lines(
            read_records(spark, args.input),
            args.output,
            args.feature_count,
            args.strict,
        )
    return load_result.quarantine.read().groupBy("status").count()


def train(spark: SparkSession, args) -> DataFrame:
    """Fit a preset on raw CSV files and save it as OUTPUT/model."""
    model_path = train_from_csv(
        spark, args.input, args.output, presets.preset(args.preset), args.feature_count
    )
    return summary(Model.load(model_path))


def describe(spark: SparkSession, args) -> DataFrame:
    """Show a summary of a saved model."""
    return summary(Model.load(args.model))


def score(spark: SparkSession, args) -> DataFrame:
    """Score a Parquet table that has row_id and either a features array or the model's feature columns."""
    df = spark.read.parquet(args.input)
    if args.columns:
        df = df.withColumn("features", assemble_features(df, args.columns))
    elif "features" not in df.columns and not Model.load(args.model).feature_names:
        raise InvalidData(
            "the model does not know its features' names; list them in order with --columns"
        )
    return score_to_table(args.model, df, args.output).groupBy("status").count()


def validate_rounds(spark: SparkSession, args) -> DataFrame:
    """Cross-validate each round of a boosted preset on a Parquet table (row_id, features, label)."""
    folds_df = with_folds(spark.read.parquet(args.input), args.folds, args.seed)
    scores = RoundValidation(spark, args.output, presets.preset(args.preset)).run(
        folds_df, args.stop_after
    )
    return (
        scores.groupBy("round_no")
        .agg(count("*").alias("folds"), avg("macro_f1").alias("mean_f1"))
        .orderBy(1)
    )


def keep_rounds(spark: SparkSession, args) -> DataFrame:
    """Truncate a boosted model to the given number of rounds and save it."""
    truncated_model = first_rounds(Model.load(args.model), args.rounds)
    truncated_model.save(args.output)
    return summary(truncated_model)


def train_workflow(spark: SparkSession, args) -> DataFrame:
    """Fit imputation, scaling and a preset on a wide Parquet table with row_id, and save them as one pipeline."""
    df = spark.read.parquet(args.input)
    feature_cols = args.columns or find_feature_columns(df.drop(args.label).columns)
    stages = [
        *workflow.build_impute_and_scale_stages(feature_cols),
        presets.preset(args.preset),
    ]
    return summary(
        workflow.train_workflow(stages, df, args.output, args.label).stages[-1]
    )


def score_workflow(spark: SparkSession, args) -> DataFrame:
    """Score the raw rows of a Parquet table with a saved pipeline."""
    return (
        workflow.score_workflow(args.model, spark.read.parquet(args.input), args.output)
        .groupBy()
        .count()
    )


def train_groups(spark: SparkSession, args) -> DataFrame:
    """Fit a preset per group, plus a global fallback model, on a Parquet table (row_id, features, label)."""
    df = spark.read.parquet(args.input)
    learner = presets.preset(args.preset)
    per_group.train_per_group(df, args.by, learner, args.output, args.least_rows)
    return per_group.GroupModels(spark, args.output).groups.selectExpr(
        "count(*) AS models", "sum(fit_count) AS rows"
    )


def score_groups(spark: SparkSession, args) -> DataFrame:
    """Score each row of a Parquet table with its group's saved model, falling back to the global model."""
    predictions = KeyedTable(spark, args.output, ["row_id"], MANY_BUCKETS)
    predictions.upsert(
        per_group.GroupModels(spark, args.model).transform(
            spark.read.parquet(args.input)
        )
    )
    return predictions.read().groupBy("own_model").count()


def _run_streaming_job(job: FeedJob, spark: SparkSession, args) -> None:
    job.start(read_requests(spark, args.input), args.every).awaitTermination()


def score_feed(spark: SparkSession, args) -> None:
    """Score a stream of requests into a table with one row per request."""
    _run_streaming_job(StreamingScoringJob(spark, args.model, args.output), spark, args)


def monitor_feed(spark: SparkSession, args) -> DataFrame | None:
    """Track a model's daily metrics on the labelled requests in a stream."""
    job = DailyMetricsJob(spark, args.model, args.output)
    _run_streaming_job(job, spark, args)
    return job.scores.read()


def learn_feed(spark: SparkSession, args) -> None:
    """Incrementally train naive Bayes on a stream, and save it as OUTPUT/model once caught up."""
    job = IncrementalNaiveBayesJob(spark, args.output, args.feature_count)
    _run_streaming_job(job, spark, args)
    job.model().save(f"{args.output}/model")


JOBS = {
    compare: "input output --schema --columns --models --folds --seed",
    compare_files: "input output --columns --models --folds --seed",
    tune: "input output --preset --grid --score --folds --seed",
    columns: "input output --feature-count",
    ingest: "input output --feature-count --columns --keep --strict",
    train: "input output --preset --feature-count",
    describe: "model",
    score: "model input output --columns",
    validate_rounds: "input output --preset --folds --seed --stop-after",
    keep_rounds: "model output --rounds",
    train_workflow: "input output --preset --columns --label",
    score_workflow: "model input output",
    train_groups: "input output --by --preset --least-rows",
    score_groups: "model input output",
    score_feed: "model input output --every",
    monitor_feed: "model input output --every",
    learn_feed: "input output --feature-count --every",
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="conclave", description="Train, compare and apply classifiers on Spark."
    )
    parser.add_argument(
        "--master", help="such as 'local[8]'; by default what spark-submit was given"
    )
    subparsers = parser.add_subparsers(required=True)
    for job, options in JOBS.items():
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in options.split():
            subparser.add_argument(option, **OPTIONS[option])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("conclave").setLevel(logging.INFO)
    result_df = args.job(
        SparkSession.getActiveSession() or build_session(master=args.master), args
    )
    if result_df is not None:
        result_df.show(result_df.count(), truncate=False)
