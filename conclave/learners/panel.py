"""Panels: collections of models fitted in a single call, with one member model per sample."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field, replace
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    concat,
    inline_outer,
    map_from_arrays,
    struct,
    transform,
)

from conclave.functions.arrays import gather
from conclave.runtime.scratch import settled
from conclave.runtime.tasks import (
    batch_function,
    flatten_with_parent_indices,
    to_validated_matrix,
    restore_request_order,
    chunked_batch_function,
    group_indices_by_value,
    to_arrow,
)
from conclave.runtime.workspace import fresh_name

SCORE_BATCH_ROWS = 2048
# Larger panels are scored in chunks, so a task holds results for ``SCORE_RESULTS`` (row, member) pairs at a time.
SMALL_PANEL_SIZE = 10
SCORE_RESULTS = 32_768

OUTPUT_TYPES = {
    "choice": "int",
    "probabilities": "array<double>",
    "log_probabilities": "array<double>",
    "decisions": "array<double>",
    "margins": "array<double>",
    "votes": "array<int>",
}

Outputs = dict[str, np.ndarray]


@dataclass(eq=False)
class Panel(ABC):
    """Fitted members, numbered from 0 in the order of their samples.

    A member's result for a row is a struct of ``outputs``. It always has ``choice``, a class index, or for
    a regression ``estimate``. ``out_of_bag`` holds such results for training rows, if they were asked for.
    """

    out_of_bag: DataFrame | None = field(default=None, kw_only=True)

    @property
    @abstractmethod
    def size(self) -> int: ...

    @property
    @abstractmethod
    def outputs(self) -> tuple[str, ...]: ...

    @abstractmethod
    def score(self, rows: DataFrame, members: Column, output: str) -> DataFrame:
        """Add an ``output`` column with the predictions of the models listed in each row's ``members`` array."""

    @property
    def map_only(self) -> bool:
        """Whether scoring needs no shuffle and can therefore run directly on a streaming DataFrame."""
        return True

    @property
    def costly(self) -> bool:
        """Whether scoring a row is much more expensive than shuffling it."""
        return True

    @property
    def tree_count(self) -> int:
        return 0

    @property
    def voter_count(self) -> int:
        """The number of base models in the first member."""
        return 1

    def feature_weights(self) -> np.ndarray | None:
        """Return each member's importances for the original features, or None if the learner provides none."""
        return None

    def keep_out_of_bag(self, scored_df: DataFrame, members: Column) -> None:
        """Store the ``results`` of ``members`` on training rows in ``out_of_bag`` as ``row_id, target, member, result``."""
        field_names = [
            name
            for name in ("choice", "estimate", "probabilities", "voters")
            if name in self.outputs
        ]
        results = transform(
            "results",
            lambda result: build_result_struct(
                **{name: result[name] for name in field_names}
            ),
        )
        pairs = arrays_zip(members.alias("member"), results.alias("result"))
        self.out_of_bag = settled(
            scored_df.select("row_id", "target", inline_outer(pairs)).dropna(
                subset="member"
            )
        )

    @classmethod
    def combine(cls, panels: Sequence["Panel"]) -> "Panel":
        """Concatenate panels into one, preserving member order."""
        return ChainedPanel(list(panels))


def build_result_struct(**outputs: Column) -> Column:
    return struct(*(column.alias(name) for name, column in outputs.items()))


def to_struct_array(found: Outputs, names: Sequence[str]) -> pa.StructArray:
    typed_arrays = (
        found[name].astype("i4" if "int" in OUTPUT_TYPES[name] else "f8")
        for name in names
    )
    return pa.StructArray.from_arrays(
        [to_arrow(values) for values in typed_arrays], names
    )


def struct_type(names: Sequence[str]) -> str:
    return f"struct<{', '.join(f'{name} {OUTPUT_TYPES[name]}' for name in names)}>"


@dataclass(eq=False)
class CompactPanel(Panel):
    """A panel of models whose size is independent of the training row count. They are serialized with the task."""

    width: int
    members: list

    @property
    def size(self) -> int:
        return len(self.members)

    @property
    def costly(self) -> bool:
        return self.size > 1

    def predict(
        self, features, row_indices: np.ndarray, member: np.ndarray
    ) -> Iterator[tuple[np.ndarray, Outputs]]:
        """Score the requested (row, member) pairs in batches, yielding request indices and their outputs."""
        for member_idx, request_indices in group_indices_by_value(member):
            for start in range(0, len(request_indices), SCORE_BATCH_ROWS):
                batch_indices = request_indices[start : start + SCORE_BATCH_ROWS]
                yield batch_indices, self.members[member_idx].predict(
                    features[row_indices[batch_indices]]
                )

    def score(self, rows: DataFrame, members: Column, output: str) -> DataFrame:
        def score_batch(vectors, member_lists):
            predictions = self.predict(
                to_validated_matrix(vectors, self.width),
                *flatten_with_parent_indices(member_lists),
            )
            return restore_request_order(
                [
                    (indices, to_struct_array(outputs, self.outputs))
                    for indices, outputs in predictions
                ],
                member_lists,
            )

        return_type = f"array<{struct_type(self.outputs)}>"
        if self.size <= SMALL_PANEL_SIZE:
            score_udf = batch_function(rows.sparkSession, score_batch, return_type)
        else:
            score_udf = chunked_batch_function(
                rows.sparkSession,
                score_batch,
                return_type,
                max(1, SCORE_RESULTS // self.size),
            )
        return rows.withColumn(output, score_udf("features", members))

    @classmethod
    def combine(cls, panels):
        return replace(
            panels[0], members=[member for panel in panels for member in panel.members]
        )


@dataclass(eq=False)
class ChainedPanel(Panel):
    """Panels that can't share computation and are scored sequentially."""

    parts: list[Panel]

    @property
    def size(self) -> int:
        return sum(part.size for part in self.parts)

    @property
    def outputs(self):
        return self.parts[0].outputs

    @property
    def map_only(self) -> bool:
        return all(part.map_only for part in self.parts)

    @property
    def tree_count(self) -> int:
        return sum(part.tree_count for part in self.parts)

    def feature_weights(self):
        weights = [part.feature_weights() for part in self.parts]
        return None if weights[0] is None else np.concatenate(weights)

    def score(self, rows, members, output):
        result_cols = [fresh_name("part") for _ in self.parts]
        members_by_part = []
        for part, result_col, offset in zip(
            self.parts, result_cols, accumulate((p.size for p in self.parts), initial=0)
        ):
            members_by_part.append(
                F.filter(
                    members,
                    lambda member: member.between(offset, offset + part.size - 1),
                )
            )
            rows = part.score(
                rows,
                transform(members_by_part[-1], lambda member: member - offset),
                result_col,
            )
        results_by_member = map_from_arrays(
            concat(*members_by_part), concat(*result_cols)
        )
        return rows.withColumn(output, gather(results_by_member, members)).drop(
            *result_cols
        )


def log_softmax(scores: np.ndarray) -> np.ndarray:
    shifted = scores - scores.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


def outputs_from_log_scores(scores: np.ndarray) -> Outputs:
    """Compute prediction outputs from unnormalized log probabilities."""
    log_probs = log_softmax(scores)
    probabilities = np.exp(log_probs)
    return {
        "choice": probabilities.argmax(axis=1),
        "probabilities": probabilities,
        "log_probabilities": log_probs,
    }
