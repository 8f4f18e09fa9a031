"""Sequential fitting for models too large to store together: each is fitted, used and released before the next."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_list,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    struct,
    transform,
)

from conclave.learners.base import Learner
from conclave.learners.panel import Panel
from conclave.learners.training import Sample, TrainingSet
from conclave.runtime.scratch import Scratch, settled
from conclave.runtime.workspace import fresh_name

# Forests whose combined node count may exceed this limit are fitted sequentially, unless they must be retained.
NODES_AT_ONCE = 200_000_000


def exceeds_node_limit(
    learner: Learner, training: TrainingSet, samples: Sequence[Sample]
) -> bool:
    return len(samples) * learner.most_nodes(training.row_count) > NODES_AT_ONCE


@dataclass(eq=False)
class LazyPanel(Panel):
    """A panel that refits its members on every use instead of storing them. Valid only while the training set is open."""

    learner: Learner
    training: TrainingSet
    samples: Sequence[Sample]
    outputs: tuple[str, ...] = ()

    map_only = False

    @property
    def size(self) -> int:
        return len(self.samples)

    def of_each(self, func: Callable[[int, Panel], DataFrame]) -> DataFrame:
        """Fit each member, call ``func(index, panel)``, and union the results with the index in a ``member`` column.

        ``func`` must materialize its result, since the member's scratch storage is released afterwards.
        """
        member_dfs = []
        for member_idx, sample in enumerate(self.samples):
            with Scratch(self.training.spark, "member") as scratch:
                panel = self.learner.fit_panel(
                    replace(self.training, store=scratch.table), [sample]
                )
                member_dfs.append(
                    func(member_idx, panel).withColumn("member", lit(member_idx))
                )
        return reduce(DataFrame.union, member_dfs)

    def score(self, rows: DataFrame, members: Column, output: str) -> DataFrame:
        join_key, members_col, result_map_col = map(
            fresh_name, ("number", "asked", "found")
        )

        def score_member(member_idx: int, panel: Panel) -> DataFrame:
            requests_df = rows.filter(array_contains(members_col, member_idx)).select(
                col(join_key).alias("row_id"), "features"
            )
            scored_df = panel.score(requests_df, array(lit(0)), "results")
            return settled(
                scored_df.selectExpr(f"row_id AS {join_key}", "results[0] AS result")
            )

        with Scratch(self.training.spark, "requests") as scratch:
            # Row IDs may not be unique, so join the results back on a surrogate key.
            rows = scratch.table(
                rows.withColumns(
                    {join_key: monotonically_increasing_id(), members_col: members}
                )
            )
            results_by_member = map_from_entries(
                collect_list(struct("member", "result"))
            ).alias(result_map_col)
            scored_df = rows.join(
                self.of_each(score_member).groupBy(join_key).agg(results_by_member),
                join_key,
                "left",
            )
            results = transform(
                members_col, lambda member_idx: col(result_map_col)[member_idx]
            )
            return settled(
                scored_df.withColumn(output, results).drop(
                    join_key, members_col, result_map_col
                )
            )
