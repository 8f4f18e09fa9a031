"""Building small inputs and comparing tables."""

import io
import re
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark import RDD
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Ids with gaps, beyond 32 bits, so that nothing can mistake them for positions.
ID_STEP = 3_000_000_007


def make_features_df(
    features, labels=None, partitions: int = 3, **columns
) -> DataFrame:
    """Rows of ``row_id, features`` and any other columns; row i has the id ``i * ID_STEP``."""
    vectors = pa.array(list(features), pa.list_(pa.float64()))
    content = {"row_id": np.arange(len(features)) * ID_STEP, "features": vectors}
    content |= columns if labels is None else {"label": labels, **columns}
    return SparkSession.active().createDataFrame(pa.table(content)).coalesce(partitions)


def make_blobs(
    rows: int, classes: int = 3, width: int = 4, spread: float = 1.0, seed: int = 0
):
    """Overlapping clouds of uneven sizes, with labels from 0."""
    random = np.random.default_rng(seed)
    shares = np.arange(classes, 0, -1)
    labels = random.choice(classes, rows, p=shares / shares.sum())
    return (
        1.5 * random.normal(size=(classes, width))[labels]
        + spread * random.normal(size=(rows, width)),
        labels,
    )


def to_sorted_pandas(rows: DataFrame, *keys: str) -> pd.DataFrame:
    return (
        rows.toArrow()
        .to_pandas()
        .sort_values(list(keys or ["row_id"]), ignore_index=True)
    )


def stack(lists) -> np.ndarray:
    """A column of (nested) lists as one array."""
    return np.array(
        [
            stack(item) if getattr(item, "dtype", None) == object else item
            for item in lists
        ]
    )


@contextmanager
def session_settings(settings: dict[str, str]):
    conf = SparkSession.active().conf
    before = {name: conf.get(name) for name in settings}
    for name, value in settings.items():
        conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            conf.set(name, value)


def physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def count_shuffles_with_column(column: str, action) -> int:
    """How many shuffles carry a column, in the first and final plans of all that an action stores or collects."""
    plans = io.StringIO()

    def explained(run):
        def run_and_explain(rows, *arguments):
            result = run(rows, *arguments)
            with redirect_stdout(plans):
                rows.explain("formatted")
            return result

        return run_and_explain

    with pytest.MonkeyPatch.context() as patch:
        kind = type(SparkSession.active().range(0))
        for name in "checkpoint", "collect", "toArrow":
            patch.setattr(kind, name, explained(getattr(kind, name)))
        action()
    return len(
        set(
            re.findall(
                rf"\) Exchange\nInput .*\b{column}#.*\nArguments: .*plan_id=(\d+)",
                plans.getvalue(),
            )
        )
    )


@contextmanager
def losing_executors():
    """Before every action, drop what executors hold: cached blocks and shuffle output. Only the shared folder stays.

    Yields a list that gains the name of each such action.
    """
    spark, actions = SparkSession.active(), []
    context = spark.sparkContext._jsc
    blocks = context.env().blockManager().master()
    shuffles = context.env().mapOutputTracker()

    def after_loss(run):
        def lose_and_run(*arguments, **options):
            shuffles.removeOutputsOnExecutor(context.env().executorId())
            for number in context.getPersistentRDDs().keySet().toArray():
                blocks.removeRdd(number, True)
            actions.append(run.__name__)
            return run(*arguments, **options)

        return lose_and_run

    kinds = {
        type(spark.range(0)): "checkpoint collect count toArrow",
        RDD: "collect",
        DataFrameWriter: "parquet",
    }
    with pytest.MonkeyPatch.context() as patch:
        for kind, names in kinds.items():
            for name in names.split():
                patch.setattr(kind, name, after_loss(getattr(kind, name)))
        yield actions


def run_sql(sql: str, folder: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Equal up to row order and rounding."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows > 0
    inexact = [
        f.name
        for f in actual.schema
        if pa.types.is_floating(f.type) or pa.types.is_list(f.type)
    ]
    order = [(name, "ascending") for name in actual.column_names if name not in inexact]
    actual, expected = actual.sort_by(order), expected.sort_by(order)
    for name in actual.column_names:
        got, wanted = actual[name], expected[name]
        if name not in inexact:
            assert got.to_pylist() == wanted.to_pylist(), name
            continue
        if pa.types.is_list(got.type):
            assert (
                pc.list_value_length(got).to_pylist()
                == pc.list_value_length(wanted).to_pylist()
            ), name
            got = pc.list_flatten(got)
            wanted = pc.list_flatten(wanted)
        assert got.is_null().equals(wanted.is_null()), name
        np.testing.assert_allclose(
            got.to_numpy(), wanted.to_numpy(), rtol=1e-7, atol=1e-12, err_msg=name
        )


def uses_query(query):
    """Marks a test whose ``table`` or ``result`` fixture is to hold the result of a query."""
    return pytest.mark.query.with_args(query)
