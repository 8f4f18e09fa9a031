"""Column expressions on arrays of scores."""

import json
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_repeat,
    coalesce,
    exp,
    expr,
    from_json,
    lit,
    log,
    rint,
    size,
    spark_partition_id,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

TIE_MARGIN = 1e-12


def array_literal(values, data_type: str = "array<double>") -> Column:
    """Build an array literal of any depth, sent as one JSON string and constant-folded by the optimizer."""
    items = values.tolist() if isinstance(values, np.ndarray) else values
    return from_json(lit(json.dumps(items)), data_type)


def array_literal_sql(numbers, data_type: str) -> str:
    """Return a numeric ``array_literal`` as SQL. Inside loops, SQL text is much faster to build than columns."""
    items = numbers.tolist() if isinstance(numbers, np.ndarray) else numbers
    return f"from_json('{json.dumps(items)}', '{data_type}')"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``body`` refers to it."""
    return transform(array(value), lambda x: body(x))[0]


def prevent_inlining(value: Column) -> Column:
    """Wrap ``value`` so that the optimizer cannot inline it into downstream expressions.

    Spark fails to plan a Python UDF whose argument contains nested lambdas, so such a value must be computed as
    a separate column before a model scores it.
    """
    return when(spark_partition_id() >= 0, value)


def index_range(count: int) -> Column:
    return expr(f"sequence(0, {count - 1})")


def argmax(values: Column) -> Column:
    """Return the zero-based index of the first occurrence of the maximum."""
    return let(values, lambda v: (array_position(v, array_max(v)) - 1).cast("int"))


def total(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, value: acc + value)


def divide_elements(values: Column, divisor: Column) -> Column:
    return let(
        divisor,
        lambda denominator: transform(
            values, lambda value: try_divide(value, denominator)
        ),
    )


def normalize(values: Column) -> Column:
    """Divide the values by their sum, or return a uniform distribution if the sum is 0."""

    def divide_by_sum(v):
        uniform = transform(v, lambda _: 1 / size(v))
        return let(
            total(v),
            lambda sum_: when(sum_ == 0, uniform).otherwise(divide_elements(v, sum_)),
        )

    return let(values, divide_by_sum)


def softmax(scores: Column) -> Column:
    def exponentiate(v):
        return let(
            array_max(v),
            lambda max_score: transform(v, lambda score: exp(score - max_score)),
        )

    return normalize(let(scores, exponentiate))


def vector_sum(vectors: Column) -> Column:
    """Return the element-wise sum of a list of equal-length arrays, or null for an empty list."""

    def add(acc, vector):
        return when(acc.isNull(), vector).otherwise(
            zip_with(acc, vector, lambda a, b: a + b)
        )

    return aggregate(vectors, lit(None).cast("array<double>"), add)


def vector_mean(vectors: Column) -> Column:
    return let(vectors, lambda v: divide_elements(vector_sum(v), size(v)))


def weighted_vote_counts(choices: Column, weights: Column, class_count: int) -> Column:
    """Return the total vote weight for each class index."""
    votes = zip_with(
        choices, weights, lambda c, w: struct(c.alias("choice"), w.alias("weight"))
    )

    def add_vote(acc, vote):
        return transform(
            acc,
            lambda sum_, i: when(i == vote.choice, sum_ + vote.weight).otherwise(sum_),
        )

    return aggregate(votes, array_repeat(lit(0.0), class_count), add_vote)


def settle_ties(scores: Column) -> Column:
    """Equalize top scores that differ only by floating-point error, such as 0.2 + 0.4 and 0.6."""

    def snap_to_max(v, max_score):
        return transform(
            v,
            lambda s: when(
                s >= max_score - TIE_MARGIN, rint(max_score * 1e14) / 1e14
            ).otherwise(s),
        )

    return let(
        scores, lambda v: let(array_max(v), lambda max_score: snap_to_max(v, max_score))
    )


def zero_below(values: Column | str, threshold: float) -> Column:
    return transform(
        values, lambda value: when(value < threshold, 0.0).otherwise(value)
    )


def log_elements(values: Column, offset: float = 0.0) -> Column:
    """Compute ``ln(value + offset)`` element-wise, with negative infinity where SQL would return null."""
    return transform(
        values, lambda value: coalesce(log(value + offset), lit(float("-inf")))
    )


def gather(values: Column, indices: Column) -> Column:
    """Return the values at the given indices, in that order. Indices may repeat."""
    return let(values, lambda v: transform(indices, lambda index: v[index]))
