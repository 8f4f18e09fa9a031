"""Tests for resuming boosting after an interruption between rounds. All failures are simulated."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from conclave import (
    AdaBoost,
    NaiveBayes,
    NearestNeighbors,
    Redrawn,
    RoundValidation,
    preset,
)
from conclave.ensembles import journal
from conclave.plans.presets import MODEL_PRESETS
from tests.support import make_features_df, to_sorted_pandas

BOOSTED_MODELS = [
    name for name in MODEL_PRESETS.values() if name.startswith("adaboost")
]


@pytest.fixture(scope="module")
def folded():
    points = np.random.default_rng(0).normal(size=(240, 3))
    return make_features_df(
        points[:, :2],
        np.square(points).sum(axis=1) + points[:, 0] > 2.5,
        fold=np.arange(240) % 2,
    )


@pytest.fixture
def fits(monkeypatch):
    """Return a helper that records a learner class's `fit_samples` calls and can inject a failure into one."""

    def spy_on_fits(learner_cls, crash_at=None):
        calls, original_fit = [], learner_cls.fit_samples

        def fit_samples_spy(self, training, samples):
            calls.append(len(samples))
            if len(calls) == crash_at:
                raise ConnectionError("the cluster is gone")
            return original_fit(self, training, samples)

        monkeypatch.setattr(learner_cls, "fit_samples", fit_samples_spy)
        return calls

    return spy_on_fits


@pytest.mark.parametrize("name", BOOSTED_MODELS)
def test_resume_skips_completed_rounds_and_matches_uninterrupted_run(
    spark, tmp_path, monkeypatch, folded, fits, name
):
    monkeypatch.setattr(journal, "WEIGHTS_EVERY", 2)
    learner = preset(name, rounds=4)
    expected = to_sorted_pandas(
        RoundValidation(spark, f"{tmp_path}/whole", learner).run(folded),
        "fold",
        "round_no",
    )
    assert expected.round_no.max() == 4

    calls = fits(type(learner.base))
    assert RoundValidation(spark, f"{tmp_path}/stopped", learner).run(
        folded, 3
    ).count() == sum(expected.round_no <= 3)
    resumed_df = RoundValidation(spark, f"{tmp_path}/stopped", learner).run(folded)
    pd.testing.assert_frame_equal(
        to_sorted_pandas(resumed_df, "fold", "round_no"), expected, rtol=1e-12
    )
    assert len(calls) == 4


def test_resume_refits_partially_written_round_and_rejects_changed_inputs(
    spark, tmp_path, folded, fits
):
    learner = AdaBoost(NaiveBayes(), rounds=2)
    calls = fits(NaiveBayes)
    job = RoundValidation(spark, str(tmp_path), learner)
    expected = sorted(job.run(folded).collect())
    last_round_dir = max((tmp_path / "rounds").iterdir())
    (last_round_dir / "_SUCCESS").unlink()
    (last_round_dir / "model.json").write_text("{")
    assert sorted(job.run(folded).collect()) == expected and len(calls) == 3

    mtimes = {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")}
    job.run(folded)
    assert {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")
    } == mtimes and len(calls) == 3
    for modified_df in folded.where("row_id > 0"), folded.withColumn(
        "fold", 1 - folded.fold
    ):
        with pytest.raises(ValueError, match="other rows"):
            job.run(modified_df)
    with pytest.raises(ValueError, match="other settings"):
        RoundValidation(spark, str(tmp_path), replace(learner, learning_rate=0.5)).run(
            folded
        )


def test_unserializable_rounds_are_fitted_with_warning(spark, tmp_path, folded):
    learner = AdaBoost(
        Redrawn(NearestNeighbors(weighting=lambda distance: 1 / (1 + distance))),
        rounds=1,
    )
    with pytest.warns(UserWarning, match="could not resume"):
        assert RoundValidation(spark, str(tmp_path), learner).run(folded).count() == 2
