import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline, PipelineModel

from conclave import (
    Bagging,
    GroupModels,
    LogisticRegression,
    MeanFiller,
    Model,
    NaiveBayes,
    train_per_group,
)
from conclave.plans import per_group
from tests import brute_force
from tests.support import make_blobs, make_features_df, to_sorted_pandas, stack

POINTS, LABELS = make_blobs(70, width=2)


@pytest.fixture
def raw() -> pd.DataFrame:
    return pd.DataFrame(
        {"row_id": range(70), "a": POINTS[:, 0], "b": POINTS[:, 1], "label": LABELS}
    )


def test_unfitted_pipeline_round_trips_and_overwrite_keeps_previous_model_version(
    tmp_path,
):
    Pipeline(
        stages=[MeanFiller(["a"]), Bagging(NaiveBayes(alpha=2.0), members=3)]
    ).save(f"{tmp_path}/plan")
    imputer, learner = Pipeline.load(f"{tmp_path}/plan").getStages()
    assert (imputer.getInputCols(), learner.members, learner.base.alpha) == (
        ["a"],
        3,
        2,
    )

    model = NaiveBayes().fit(make_features_df(POINTS, LABELS))
    model.write().save(path := f"{tmp_path}/model")
    with pytest.raises(FileExistsError):
        model.write().save(path)
    model.named(["a", "b"]).write().overwrite().save(path)
    assert (
        Model.load(path).feature_names == ("a", "b")
        and len(list(tmp_path.glob("model/*/model.json"))) == 2
    )


def test_imputation_uses_mean_of_finite_values_and_preserves_constant_columns(spark):
    rows = [
        (1.0, 0.1, None),
        (np.inf, 0.1, np.nan),
        (3.0, 0.1, -np.inf),
        (None, None, None),
    ]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    imputed_rows = MeanFiller(["a", "b", "c"]).fit(df).transform(df).collect()
    assert [list(row.features) for row in imputed_rows] == [
        [a, 0.1, 0] for a in (1, 2, 3, 2)
    ]
    assert [row.filled_count for row in imputed_rows] == [1, 2, 1, 3]


@pytest.fixture(scope="module")
def devices():
    """Return skewed device data: one device with half the rows, two small, one too small, one single-class, and null keys."""
    device_ids = np.repeat(
        np.array(["busy", "a", "b", "rare", "stuck", None]), [150, 40, 40, 10, 30, 30]
    )
    points, labels = make_blobs(300, width=2, spread=2)
    labels[device_ids == "stuck"], labels[device_ids == "b"] = 0, np.maximum(
        labels[device_ids == "b"], 1
    )
    return points, np.array(["x", "y", "é"])[labels], device_ids


@pytest.mark.parametrize(
    "learner, method",
    [
        (LogisticRegression, brute_force.logistic_probabilities),
        (NaiveBayes, brute_force.gaussian_posteriors),
    ],
)
def test_each_device_uses_own_model_or_global_fallback(
    spark, tmp_path, monkeypatch, devices, learner, method
):
    monkeypatch.setattr(per_group, "TASK_BYTES", 100 * 16)
    (points, labels, device_ids), weights = devices, 1.0 + np.arange(300) % 3
    train_df = make_features_df(points, labels, device=device_ids, weight=weights)
    train_per_group(
        train_df, "device", learner(weight_col="weight"), str(tmp_path), least_rows=30
    )

    query_device_ids = np.where(np.arange(300) % 50 == 0, "unseen", device_ids)
    models = GroupModels(spark, str(tmp_path))
    predictions = to_sorted_pandas(
        models.transform(make_features_df(points, device=query_device_ids))
    )
    assert dict(models.groups.selectExpr("group", "model IS NULL").collect()) == {
        "busy": True,
        "a": False,
        "b": False,
    }
    for device_id in set(query_device_ids):
        has_own_model = device_id in ("busy", "a", "b")
        train_mask = (device_ids == device_id) | (not has_own_model)
        actual = predictions[query_device_ids == device_id]
        expected = method(
            points[train_mask],
            labels[train_mask],
            points[query_device_ids == device_id],
            weights[train_mask],
        )
        classes = np.unique(labels[train_mask])
        model_metadata = zip(
            actual.own_model, actual.fit_count, actual.classes.map(tuple)
        )
        assert set(model_metadata) == {(has_own_model, sum(train_mask), tuple(classes))}
        np.testing.assert_allclose(stack(actual.probabilities), expected, atol=1e-4)
        assert actual.prediction.tolist() == classes[expected.argmax(axis=1)].tolist()
    assert [
        len(models.model_for(device_id).classes) for device_id in ("b", "busy", None)
    ] == [2, 3, 3]
