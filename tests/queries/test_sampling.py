from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from conclave.queries import sampling
from tests.support import uses_query, stack


@uses_query(sampling.stratified_holdout)
def test_holdout_takes_20_percent_of_each_class(result, labelled):
    assert result.row_id.tolist() == labelled.row_id.tolist()
    test_size = -(-len(result) // 5)
    split_counts = pd.crosstab(result.label_num, result.side)
    assert split_counts.test.sum() == test_size
    assert (
        abs(split_counts.test - split_counts.sum(axis=1) * test_size / len(result)) < 1
    ).all()


@uses_query(sampling.stratified_kfold)
def test_folds_are_balanced_overall_and_per_class(result, labelled):
    assert result.row_id.tolist() == labelled.row_id.tolist()
    fold_counts = pd.crosstab(result.label_num, result.fold).to_numpy()
    assert fold_counts.shape[1] == 5
    assert (
        np.ptp(fold_counts, axis=1).max() <= 1 and np.ptp(fold_counts.sum(axis=0)) <= 1
    )
    assert np.mean(np.diff(result.fold) == 0) == pytest.approx(
        0.2, abs=2 / np.sqrt(len(result))
    )


@uses_query(sampling.bootstrap_rows)
def test_bootstrap_samples_are_independent_and_full_size(result, labelled):
    draws = stack(result.draws)
    std_error = 1 / np.sqrt(len(labelled))
    assert draws.shape == (len(labelled), 10)
    np.testing.assert_allclose(draws.mean(axis=0), 1, atol=5 * std_error)
    for draw_count in 0, 1:
        np.testing.assert_allclose(
            (draws == draw_count).mean(axis=0), np.exp(-1), atol=3 * std_error
        )
    for draws_a, draws_b in combinations(draws.T, 2):
        assert np.mean(draws_a + draws_b == 0) == pytest.approx(
            np.exp(-2), abs=3 * std_error
        )


@uses_query(sampling.subsample_rows)
def test_subsamples_contain_exactly_half_of_rows(result, labelled):
    membership = np.array(
        [np.bincount(members, minlength=10) for members in result.members]
    )
    assert (
        membership.max() == 1
        and membership.sum(axis=0).tolist() == [len(labelled) // 2] * 10
    )
    overlap_counts = (membership.T @ membership)[np.triu_indices(10, 1)]
    np.testing.assert_allclose(
        overlap_counts, len(labelled) / 4, atol=2 * np.sqrt(len(labelled))
    )


@uses_query(sampling.weighted_resample)
def test_resampling_is_proportional_to_weights(result, labelled):
    valid_pdf = labelled[
        np.isfinite(labelled.sample_weight) & (labelled.sample_weight >= 0)
    ]
    np.testing.assert_allclose(
        result.chance, valid_pdf.sample_weight / valid_pdf.sample_weight.sum()
    )
    assert (
        result.draws.sum() == len(valid_pdf)
        and not result.draws[result.chance == 0].any()
    )
    for column in "label_num", "sample_weight":
        totals = result.groupby(valid_pdf[column].to_numpy())[["chance", "draws"]].sum()
        assert (
            abs(totals.draws - len(valid_pdf) * totals.chance)
            <= 5 + 5 * np.sqrt(len(valid_pdf) * totals.chance)
        ).all()
    expected_unsampled = np.sum((1 - result.chance) ** len(valid_pdf))
    assert np.sum(result.draws == 0) == pytest.approx(
        expected_unsampled, abs=3 * np.sqrt(len(valid_pdf))
    )


@uses_query(sampling.member_feature_projection)
def test_projects_feature_subset_per_ensemble_member(result, wide):
    by_member = result.groupby(["mode", "member"])
    assert by_member.ngroups == 20
    for (mode, _), group in by_member:
        (feature_indices,) = np.unique(stack(group.feature_indexes), axis=0)
        assert len(feature_indices) == 31 and (np.diff(feature_indices) > 0).all() == (
            mode == "subspace"
        )
        np.testing.assert_array_equal(
            stack(group.projected), wide.new[:, feature_indices]
        )
