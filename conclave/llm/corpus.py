"""Helpers for the documents table: text sanitization, array aggregation, and filtering and deduplication by id."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    isnotnull,
    lit,
    make_valid_utf8,
    md5,
    row_number,
    struct,
    to_json,
)

from conclave.runtime.joins import broadcast_if_small
from conclave.runtime.tasks import map_partitions, to_record_batch
from conclave.runtime.workspace import checkpoint, fresh_name, spread


def sanitize_text(column: str | Column = "text") -> Column:
    """Cast a column to string, replacing nulls with an empty string and invalid UTF-8 bytes with U+FFFD."""
    column = col(column) if isinstance(column, str) else column
    return coalesce(make_valid_utf8(column.cast("string")), lit(""))


def texts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select only ``doc_id``, sanitized ``text`` and ``extra_columns``, to avoid name collisions in operators."""
    return spread(
        docs.select(
            col("doc_id").cast("long").alias("doc_id"),
            sanitize_text().alias("text"),
            *extra_columns
        )
    )


def total(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum the fixed-shape arrays that ``batch_fn`` returns for all batches. Each task emits only its nonzero cells."""

    def sum_partition(batches):
        partial_sum = np.ravel(sum(map(batch_fn, batches))).astype(np.float64)
        yield to_record_batch(
            cell=np.flatnonzero(partial_sum), value=partial_sum[partial_sum != 0]
        )

    cell_sums = (
        map_partitions(df, sum_partition, "cell long, value double")
        .groupBy("cell")
        .sum("value")
        .toArrow()
    )
    return np.bincount(
        cell_sums["cell"].to_numpy(), cell_sums.column(1).to_numpy(), np.prod(shape)
    ).reshape(shape)


def _join_on_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    join_key = fresh_name("listed")
    return docs.join(
        broadcast_if_small(ids.toDF(join_key)), col("doc_id") == col(join_key), how
    )


def filter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Keep the documents listed in ``ids``, a materialized single-column table. Text is shuffled only if it is large."""
    return _join_on_ids(docs, ids, "left_semi")


def exclude_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The other documents, those without an id included."""
    return _join_on_ids(docs, ids, "left_anti")


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, for operators that refer to documents by id.

    Rows with a null id are dropped. Among rows with the same id, the one whose text sorts last is kept.
    If the ids are already unique, the check reads only the id column.
    """
    docs = docs.filter(isnotnull("doc_id"))
    duplicate_ids = docs.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    if not duplicate_ids.count():
        return docs
    duplicate_ids = checkpoint(duplicate_ids)
    rank_col = fresh_name("place")
    window = Window.partitionBy("doc_id").orderBy(
        desc("text"), md5(to_json(struct("*")))
    )
    deduplicated = (
        filter_by_ids(docs, duplicate_ids)
        .withColumn(rank_col, row_number().over(window))
        .filter(col(rank_col) == 1)
    )
    return exclude_ids(docs, duplicate_ids).union(deduplicated.drop(rank_col))
