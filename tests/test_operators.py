import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr, lit

from conclave import InvalidData
from conclave.operators import labels, metrics, ranks, sampling, splits, validation
from conclave.operators.scaling import FeatureView, compute_feature_statistics
from conclave.runtime.workspace import create_small_dataframe
from tests.support import (
    make_features_df,
    to_sorted_pandas,
    physical_plan,
    session_settings,
    stack,
)

NAN, INF = float("nan"), float("inf")


@pytest.fixture
def uneven(spark):
    """Return imbalanced data with a 90% majority class, a single-row class and IDs spanning the 64-bit range."""
    label = "CASE WHEN id = 7 THEN 'lone' WHEN id % 10 = 0 THEN 'rare' ELSE 'common' END AS label"
    row_id = "if(id % 7 = 0, (id - 250) * 36000000000000000, id) AS row_id"
    return spark.range(503, numPartitions=3).selectExpr(row_id, label)


def test_ordered_folds_are_exact_with_multi_pass_ranking(uneven, monkeypatch):
    monkeypatch.setattr(ranks, "BUCKET_BITS", 4)
    folds_pdf = to_sorted_pandas(splits.with_folds(uneven, seed=None))
    by_class = folds_pdf.groupby("label").row_id
    assert (
        folds_pdf.fold.tolist()
        == (5 * by_class.cumcount() // by_class.transform("size")).tolist()
    )


def test_random_folds_are_stratified_and_independent_of_partitioning(uneven):
    folds_df = splits.with_folds(uneven)
    assert "Exchange" not in physical_plan(folds_df)
    baseline = to_sorted_pandas(folds_df)
    sizes = pd.crosstab(baseline.label, baseline.fold).to_numpy()
    assert np.ptp(sizes, axis=1).max() <= 1 and np.ptp(sizes.sum(axis=0)) <= 1
    assert baseline.equals(to_sorted_pandas(splits.with_folds(uneven.repartition(5))))
    assert not baseline.equals(to_sorted_pandas(splits.with_folds(uneven, seed=1)))
    assert [split_df.count() for split_df in splits.split_by_fold(folds_df, 2)] == [
        503 - sizes[:, 2].sum(),
        sizes[:, 2].sum(),
    ]


def test_holdout_size_is_free_of_rounding_error(spark):
    df = spark.range(100).selectExpr("id AS row_id", "id % 3 AS label", "-id AS other")
    train_df, test_df = splits.holdout(df, test_share=0.07)
    assert (train_df.count(), test_df.count(), test_df.columns) == (93, 7, df.columns)


@pytest.mark.parametrize(
    ("size", "expected"), [(0.8, 31), (1.0, 39), (1, 1), (100, 39), (0.01, 1)]
)
def test_resolve_size_accepts_counts_and_fractions(size, expected):
    assert sampling.resolve_size(size, 39) == expected


@pytest.mark.parametrize("size", ["sqrt", None, True, 0, 1.5, -1])
def test_sample_features_rejects_invalid_sizes(size):
    with pytest.raises(ValueError, match="count or a fraction"):
        sampling.sample_features(39, 10, size)


def test_sampling_respects_requested_size(uneven):
    draw_cols = sampling.subsample_draws(uneven, 3, 17).alias(
        "once"
    ), sampling.bootstrap_draws(uneven, 3, 200).alias("any")
    draws_pdf = to_sorted_pandas(uneven.select("row_id", *draw_cols))
    assert stack(draws_pdf["once"]).sum(axis=0).tolist() == [17] * 3
    np.testing.assert_allclose(stack(draws_pdf["any"]).sum(axis=0), 200, atol=60)


def test_weighted_resampling_is_deterministic_and_rejects_zero_total_weight(uneven):
    weighted_df = uneven.withColumn(
        "weight",
        expr("CASE label WHEN 'lone' THEN 900D WHEN 'rare' THEN 2D ELSE 0D END"),
    )
    resampled = to_sorted_pandas(sampling.resample_by_weight(weighted_df))
    assert resampled.draws.equals(
        to_sorted_pandas(sampling.resample_by_weight(weighted_df.repartition(2))).draws
    )
    assert (
        resampled.draws.sum() == 503
        and 420 < resampled.draws.max() < 480
        and not resampled.draws[resampled.weight == 0].any()
    )
    with pytest.raises(InvalidData, match="sum to 0"):
        sampling.resample_by_weight(uneven.withColumn("weight", lit(0.0)))


def test_classification_scores_use_union_of_true_and_predicted_labels():
    pairs = zip([0, 0, 0, 1, 1, 2, None], [0, 0, 1, 1, 3, 1, 9])
    scored_df = create_small_dataframe("label int, prediction int", pairs)
    scores = metrics.classification_scores(scored_df).first()
    assert (scores.row_count, scores.label_count, scores.accuracy) == (6, 4, 0.5)
    assert scores.macro_f1 == pytest.approx(0.3)
    assert metrics.confusion_matrix(scored_df).count() == 16


def test_r2_with_constant_or_too_few_labels():
    rows = (
        [("exact", 2.0, 2.0)] * 2
        + [("off", 2.0, 3.0)] * 2
        + [("few", 1.0, 1.0), ("few", NAN, 1.0)]
    )
    scores_df = metrics.regression_scores(
        create_small_dataframe("kind string, label double, prediction double", rows),
        ["kind"],
    )
    assert {row.kind: row.r2 for row in scores_df.collect()} == {
        "exact": 1,
        "off": 0,
        "few": None,
    }


def test_vector_validation_status_reports_first_failed_check():
    vectors = {
        "null_vector": None,
        "wrong_length": [],
        "null_cell": [NAN, None],
        "nan": [INF, NAN],
        "infinite": [-INF, 1.0],
        "negative": [-1.0, 1.0],
        "ok": [-0.0, 1e308],
    }
    df = create_small_dataframe("expected string, v array<double>", vectors.items())
    statuses = df.select(
        "expected", validation.vector_validation_status("v", 2, nonnegative=True)
    ).collect()
    assert all(expected == actual for expected, actual in statuses)


def test_scaling_keeps_constants_exact_and_shifts_clamp_at_zero():
    stats = compute_feature_statistics(
        make_features_df([[1, 0.1], [3, 0.1], [-1, 0.1], [5, 0.1]]), 2
    )
    views = [
        FeatureView.fitted(stats, *options)
        for options in ((True, None), (False, "global"), (False, "feature"))
    ]
    scaled, shifted_globally, shifted_per_feature = (
        make_features_df([[-9, 0.1]]).select(*(view.column() for view in views)).first()
    )
    assert scaled == [pytest.approx(-11 / 5**0.5), 0]
    assert (shifted_globally, shifted_per_feature) == ([0, 0.1 + 1 + 1e-8], [0, 1e-8])


def test_class_dictionary_sorts_by_code_point_across_partitions():
    names = ["", " a", "10", "2", "A", "a", "é", "é", "～", "\U0001f600"]
    df = create_small_dataframe(
        "row_id bigint, label string", enumerate([*names[::-1], "a", None])
    )
    with session_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        dictionary = labels.class_dictionary(df, "label")
    encoded_df = labels.encode(df, dictionary, "label", "index").select(
        "label", "index"
    )
    assert dict(encoded_df.collect()) == {None: None} | {
        name: i for i, name in enumerate(names)
    }
