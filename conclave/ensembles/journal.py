"""Checkpoint completed boosting rounds to a directory so that an interrupted fit can resume.

Each round is a numbered subdirectory that is ignored until it is marked complete. It holds the round's models and
errors. Row weights have one entry per training row, so they are saved only every ``WEIGHTS_EVERY`` rounds. Shared data,
such as kernel landmarks or neighbour features, is written once, with the first round that uses it.
"""

import warnings
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from conclave.learners.panel import Panel
from conclave.runtime import files
from conclave.sources import model_store

WEIGHTS_EVERY = 10


@dataclass(eq=False)
class BoostingRound:
    """One round's model, error and weight growth factor for each active sample."""

    panel: Panel
    errors: list[float]
    growths: list[float]


@dataclass(eq=False)
class Journal:
    """Log of completed rounds, persisted only if ``versions`` is set. ``weights`` is as of ``weighed_rounds``."""

    versions: files.Versions | None = None
    rounds: list[BoostingRound] = field(default_factory=list)
    weighed_rounds: int = 0
    weights: DataFrame | None = None
    _written: list = field(default_factory=list)

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> "Journal":
        journal = cls(files.Versions(spark, folder))
        completed_paths = dict(journal.versions.finished())
        while path := completed_paths.get(len(journal.rounds)):
            journal.rounds.append(model_store.read(spark, path, journal._written))
            if files.exists(spark, f"{path}/weights"):
                journal.weighed_rounds, journal.weights = len(
                    journal.rounds
                ), spark.read.parquet(f"{path}/weights")
        return journal

    def add(self, finished: BoostingRound, weights: DataFrame) -> None:
        self.rounds.append(finished)
        if self.versions is None:
            return
        path = self.versions.begin(len(self.rounds) - 1)
        try:
            model_store.write(self.versions.spark, finished, path, self._written)
        except model_store.NotStorable as exc:
            warnings.warn(
                f"this fit goes on, but could not resume after a stop: {exc}",
                stacklevel=2,
            )
            self.versions = None
            return
        if len(self.rounds) % WEIGHTS_EVERY == 0:
            weights.write.parquet(f"{path}/weights")
        self.versions.finish(path)
