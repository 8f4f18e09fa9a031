"""Stratified train/test splits and folds with exact sizes, computed without shuffling the table."""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.types import IntegralType

from conclave.errors import InvalidData
from conclave.functions.draws import random_key
from conclave.operators.labels import Classes, summarize_classes
from conclave.operators.ranks import RankedClasses
from conclave.operators.validation import quote_identifier
from conclave.runtime.workspace import cached


def _allocate_proportionally(total: int, sizes: list[int]) -> list[int]:
    """Allocate ``total`` in proportion to ``sizes`` using the largest remainder method."""
    shares = [divmod(total * size, sum(sizes)) for size in sizes]
    by_remainder = sorted(range(len(sizes)), key=lambda i: -shares[i][1])
    rounded_up = set(by_remainder[: total - sum(quotient for quotient, _ in shares)])
    return [quotient + (i in rounded_up) for i, (quotient, _) in enumerate(shares)]


def with_holdout_split(
    df: DataFrame, test_share: float = 0.2, seed: int = 42, label: str = "label"
) -> DataFrame:
    """Add ``side``: ``test`` for a stratified random sample of ``ceil(test_share * n)`` rows, otherwise ``train``."""
    if not 0 < test_share < 1:
        raise ValueError(f"test_share must lie between 0 and 1, got {test_share}")
    ranked = RankedClasses(df, label, random_key(seed, "holdout"))
    test_counts = _allocate_proportionally(
        math.ceil(Fraction(str(test_share)) * sum(ranked.sizes)), ranked.sizes
    )
    split_index = ranked.part([[count] for count in test_counts])
    return df.withColumn("side", when(split_index == 0, "test").otherwise("train"))


def holdout(
    df: DataFrame, test_share=0.2, seed: int = 42, label: str = "label"
) -> tuple[DataFrame, DataFrame]:
    """Return the training and test sets of a stratified split, each with all input columns."""
    split_df = with_holdout_split(df, test_share, seed, label)
    return split_df.filter("side = 'train'").drop("side"), split_df.filter(
        "side = 'test'"
    ).drop("side")


def stratified_fold(
    df: DataFrame, folds: int = 5, seed: int | None = 42, label: str = "label"
) -> Column:
    """Return an expression for each row's zero-based fold number.

    With a seed, folds are assigned randomly and their sizes differ by at most 1, overall and within each class.
    With ``seed=None``, each class is split into contiguous ranges in ``row_id`` order.
    """
    if folds < 2:
        raise ValueError(f"cross-validation needs at least two folds, got {folds}")
    # Cache the keys: finding fold boundaries takes several passes, and the input may be expensive to recompute.
    with cached(df.select(*dict.fromkeys(["row_id", label]))) as keys_df:
        return _assign_fold(keys_df, folds, seed, label)


def _assign_fold(df: DataFrame, folds: int, seed: int | None, label: str) -> Column:
    if seed is None:
        ranked = RankedClasses(df, label, col("row_id").cast("bigint"))
        return ranked.part(
            [
                [-(-fold * size // folds) for fold in range(1, folds)]
                for size in ranked.sizes
            ]
        )

    ranked = RankedClasses(df, label, random_key(seed, "fold"))
    boundaries = []
    for size, offset in zip(ranked.sizes, accumulate(ranked.sizes, initial=0)):
        # Assign each class's remainder rows round-robin, continuing from where the previous class ended.
        fold_sizes = [
            size // folds + ((fold - offset) % folds < size % folds)
            for fold in range(folds - 1)
        ]
        boundaries.append(list(accumulate(fold_sizes)))
    return ranked.part(boundaries)


def with_folds(
    df: DataFrame, folds: int = 5, seed: int | None = 42, label: str = "label"
) -> DataFrame:
    return df.withColumn("fold", stratified_fold(df, folds, seed, label))


@dataclass(frozen=True)
class Folds:
    """The distinct fold numbers in an integer column, in ascending order."""

    column: str
    numbers: tuple[int, ...]

    @classmethod
    def of(cls, df: DataFrame, column: str = "fold") -> "Folds":
        if not isinstance(df.schema[column].dataType, IntegralType):
            raise InvalidData(f"{column} must hold whole numbers")
        numbers = summarize_classes(df, column)[0].labels
        if len(numbers) < 2:
            raise InvalidData(
                f"cross-validation needs at least two folds with rows, got {len(numbers)}"
            )
        return cls(column, numbers)

    def training_sides(self) -> list[str]:
        """Return one SQL predicate per fold, selecting the training rows (all rows outside that fold)."""
        return [
            f"{quote_identifier(self.column)} != {number}" for number in self.numbers
        ]

    def position(self) -> Column:
        """Return the index of each row's fold in ``numbers``, or -1 if it is not found."""
        return Classes(self.numbers, "bigint").index_of(col(self.column))


def split_by_fold(df: DataFrame, fold: int) -> tuple[DataFrame, DataFrame]:
    """Return the training and validation sets for one fold."""
    return df.filter(col("fold") != fold), df.filter(col("fold") == fold)
