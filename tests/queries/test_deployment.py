import numpy as np
import pandas as pd

from conclave.queries import deployment
from conclave.queries.tables import MEASUREMENT_COLUMNS
from tests import brute_force
from tests.support import uses_query, stack


@uses_query(deployment.workflow_save_and_score)
def test_loaded_workflow_imputes_scales_and_predicts(result, labelled, folder):
    test_pdf = pd.read_parquet(f"{folder}/test_rows.parquet").sort_values("row_id")
    x_train, x_test = (
        pdf[list(MEASUREMENT_COLUMNS)].replace([np.inf, -np.inf], np.nan)
        for pdf in (labelled, test_pdf)
    )
    assert result.row_id.tolist() == test_pdf.row_id.tolist()
    assert result.filled_count.tolist() == x_test.isna().sum(axis=1).tolist()

    means = x_train.mean()
    mins = x_train.min()
    ranges = (x_train.max() - x_train.min()).replace(0, np.inf)
    x_train, x_test = (
        ((pdf.fillna(means) - mins) / ranges).to_numpy() for pdf in (x_train, x_test)
    )
    probs = brute_force.neighbor_shares(x_train, labelled.label_num.to_numpy(), x_test)
    assert (
        result.prediction.tolist()
        == np.unique(labelled.label_num)[probs.argmax(axis=1)].tolist()
    )
    np.testing.assert_allclose(result.confidence, probs.max(axis=1))


@uses_query(deployment.models_by_source)
def test_scores_with_per_device_model_or_global_fallback(result, wide):
    devices = (
        wide.fitted.groupby("source_id")
        .label.agg(["size", "nunique"])
        .query("size >= 50 and nunique > 1")
        .index
    )
    assert result.row_id.tolist() == wide.scored.row_id.tolist()
    assert result.own_model.tolist() == wide.scored.source_id.isin(devices).tolist()
    device_masks = [
        (wide.fitted.source_id == device, wide.scored.source_id == device)
        for device in devices
    ]
    for train_mask, test_mask in [
        *device_masks,
        (wide.fitted.row_id.notna(), ~result.own_model),
    ]:
        if len(group := result[test_mask.to_numpy()]):
            x, y = wide.x[train_mask], wide.y[train_mask]
            assert set(zip(group.fit_count, group.classes.map(tuple))) == {
                (len(y), tuple(np.unique(y)))
            }
            expected = brute_force.logistic_probabilities(x, y, wide.new[test_mask])
            np.testing.assert_allclose(stack(group.probabilities), expected, atol=0.01)
            assert (
                group.prediction.tolist()
                == np.unique(y)[stack(group.probabilities).argmax(axis=1)].tolist()
            )
