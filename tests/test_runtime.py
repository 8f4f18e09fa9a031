from types import SimpleNamespace

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from conclave.runtime import blas, files, joins, tasks, workspace
from conclave.runtime.scratch import SHUFFLE_CLEANUP_CONF, Scratch
from tests.support import physical_plan, session_settings


@pytest.mark.parametrize(
    "result_bytes", [16, 64 << 20, 1 << 30], ids=["one level", "two levels", "by key"]
)
def test_aggregation_strategies_return_same_sums(spark, result_bytes):
    def compute_partial_sums(batch):
        ids = batch["id"].to_numpy()
        return (
            (parity, np.array([np.sum(ids[ids % 2 == parity])])) for parity in (0, 1)
        )

    batches = tasks.to_batch_rdd(spark.range(100, numPartitions=7))
    actual = tasks.aggregate(
        batches, compute_partial_sums, result_bytes, finish=np.negative
    )
    assert {key: value.item() for key, value in actual.items()} == {0: -2450, 1: -2500}


def test_aggregate_merges_in_partition_order_and_finalizes_on_executors(spark):
    def finalize(total):
        return total, TaskContext.get() is not None

    rdd = spark.sparkContext.parallelize(range(70), 70)
    actual = tasks.aggregate(
        rdd, lambda number: [(number % 2, [number])], 1 << 20, finish=finalize
    )
    assert actual == {parity: (list(range(parity, 70, 2)), True) for parity in (0, 1)}


def test_hot_key_is_salted_without_losing_rows(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "SLICE_ROWS", 100)
    skewed_df = spark.range(3000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 50 END AS key"
    )
    lookup_df = spark.range(40).selectExpr("id AS key", "-id AS name")
    joined_rows = joins.join_lookup(skewed_df, lookup_df, "key", "id", lit(8)).collect()
    assert sorted(row.id for row in joined_rows) == list(range(3000))
    assert all(
        row.name == (-row.key if row.key is not None and row.key < 40 else None)
        for row in joined_rows
    )
    salt_counts_df = (
        joins.HotKeys(skewed_df, ["key"], "id")
        .deal(skewed_df)
        .groupBy("key", "_slice")
        .count()
    )
    assert salt_counts_df.agg(F.max("count")).first()[0] < 150


def test_small_lookup_table_is_broadcast(spark):
    joined_df = joins.join_lookup(
        spark.range(9), spark.range(3).withColumn("name", lit("a")), "id", "id", lit(1)
    )
    assert "BroadcastHashJoin" in physical_plan(
        joined_df
    ) and "hashpartitioning" not in physical_plan(joined_df)


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(cluster_session)


def test_bucketed_scratch_tables_join_without_shuffle_and_are_cleaned_up(spark):
    with Scratch(spark, "test") as scratch, session_settings(
        {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        left_df, right_df = (
            scratch.bucketed(spark.range(size), "id") for size in (9, 5)
        )
        assert (
            "Exchange" not in physical_plan(left_df.join(right_df, "id"))
            and not spark.catalog.listTables()
        )
        result_df = scratch.result(left_df.join(right_df, "id"))
        scratch_files = left_df.inputFiles()
    assert result_df.count() == 5 and not any(
        files.exists(spark, path) for path in scratch_files
    )
    assert spark.conf.get(SHUFFLE_CLEANUP_CONF) == "false"


def test_blas_thread_count_is_restored_when_last_context_exits():
    original_threads = blas.threads().get()
    first_context = blas.single_threaded()
    second_context = blas.single_threaded()
    first_context.__enter__()
    with pytest.raises(ZeroDivisionError), second_context:
        first_context.__exit__(None, None, None)
        assert blas.threads().get() == 1
        raise ZeroDivisionError
    assert blas.threads().get() == original_threads
