"""Skew-resistant joins for data where one key accounts for a large share of the rows."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    map_from_entries,
    pmod,
    sequence,
    struct,
    transform,
    xxhash64,
)

from conclave.runtime.tasks import map_cogroups
from conclave.runtime.workspace import checkpoint

BROADCAST_BYTES = 64 << 20
ROW_BYTES = 64
SLICE_ROWS = 100_000


def broadcast_if_small(df: DataFrame, row_bytes: Column | int = 0) -> DataFrame:
    """Add a broadcast hint if the estimated size is within ``BROADCAST_BYTES``.

    Estimating the size triggers a job, so pass a materialized DataFrame. ``row_bytes`` is the size of a row's
    variable-width values.
    """
    estimated_bytes = (
        df.agg(F.sum(coalesce(lit(row_bytes), lit(0)) + ROW_BYTES)).first()[0] or 0
    )
    return broadcast(df) if estimated_bytes <= BROADCAST_BYTES else df


class HotKeys:
    """Detects keys with too many rows for one task and salts them into smaller slices.

    ``salt_by`` is an expression that distinguishes rows with the same key. The salt is derived from its hash, so a
    retried task assigns every row to the same slice. Each row is weighted as ``size`` rows.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: list[str],
        salt_by: str | Column,
        slice_rows: int | None = None,
        size=1,
    ):
        self.keys, self.identity = keys, salt_by
        # Tracking keys by hash keeps the hot key table fixed-width and also handles skew on null keys.
        self.code = xxhash64(
            *(col(key).cast(rows.schema[key].dataType) for key in keys)
        ).alias("_code")
        num_slices = ceil(F.sum(lit(size)) / (slice_rows or SLICE_ROWS)).cast("int")
        hot_keys_df = checkpoint(
            rows.groupBy(self.code)
            .agg(num_slices.alias("_slices"))
            .filter("_slices > 1")
        )
        self.count = hot_keys_df.count()
        self.hot = (
            broadcast(hot_keys_df)
            if self.count * ROW_BYTES <= BROADCAST_BYTES
            else hot_keys_df
        )

    def _with_slice(
        self, rows: DataFrame, salt_fn: Callable[[Column], Column]
    ) -> DataFrame:
        if not self.count:
            return rows.withColumn("_slice", lit(0))
        joined_df = rows.select("*", self.code).join(self.hot, "_code", "left")
        return joined_df.withColumn(
            "_slice", salt_fn(coalesce("_slices", lit(1)))
        ).drop("_code", "_slices")

    def deal(self, rows: DataFrame) -> DataFrame:
        """Salt the skewed side by assigning each row to one slice of its key."""
        return self._with_slice(
            rows,
            lambda num_slices: pmod(xxhash64(self.identity), num_slices).cast("int"),
        )

    def repeat(self, rows: DataFrame) -> DataFrame:
        """Replicate each row of the non-skewed side across all slices of its key."""
        return self._with_slice(
            rows, lambda num_slices: explode(sequence(lit(0), num_slices - 1))
        )

    def join(self, rows: DataFrame, other: DataFrame, how: str = "inner") -> DataFrame:
        if not self.count:
            return rows.join(other, self.keys, how)
        return (
            self.deal(rows)
            .join(self.repeat(other), [*self.keys, "_slice"], how)
            .drop("_slice")
        )


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, key: str, salt_by: str, entry_bytes: Column
) -> DataFrame:
    """Left join a lookup table with unique keys, using a broadcast join if it is small and a salted join otherwise."""
    lookup_df = checkpoint(lookup_df)
    estimated_bytes = (
        lookup_df.agg(F.sum(coalesce(entry_bytes, lit(0)) + ROW_BYTES)).first()[0] or 0
    )
    if estimated_bytes <= BROADCAST_BYTES:
        return rows.join(broadcast(lookup_df), key, "left")
    return HotKeys(rows, [key], salt_by).join(rows, lookup_df, "left")


def visit_blocks(
    visitors: DataFrame,
    blocks: DataFrame,
    key: str,
    function: Callable,
    schema: str,
    slice_rows: int,
) -> DataFrame:
    """Cogroup ``visitors`` with size-bounded ``blocks`` and apply ``function`` to about ``slice_rows`` at a time."""
    hot_keys = HotKeys(visitors, [key], "row_id", slice_rows)
    keys = [key, "_slice"]
    return map_cogroups(
        hot_keys.deal(visitors), hot_keys.repeat(blocks), keys, function, schema
    )


def cogroup_packed_batches(
    packed_df: DataFrame,
    blocks: DataFrame,
    function: Callable,
    schema: str,
    slice_rows: int,
) -> DataFrame:
    """Like ``visit_blocks``, but the left side is a materialized DataFrame of packed batches."""
    hot_keys = HotKeys(packed_df, ["key"], "content", slice_rows, col("size"))
    return map_cogroups(
        hot_keys.deal(packed_df),
        hot_keys.repeat(blocks),
        ["key", "_slice"],
        function,
        schema,
    )


def attach_by_member(
    rows: DataFrame, results: DataFrame, members: Column, output: str
) -> DataFrame:
    """Add an ``output`` array with the result for each of ``members``, from ``results`` (row_id, member, result)."""
    result_by_member = map_from_entries(collect_list(struct("member", "result")))
    grouped_df = results.groupBy("row_id").agg(result_by_member.alias(output))
    member_results = transform(members, lambda member: col(output)[member])
    return rows.join(grouped_df, "row_id", "left").withColumn(output, member_results)
