import numpy as np
import pandas as pd
import pytest

from conclave import Model, regularization_path
from tests import brute_force
from tests.support import make_blobs, make_features_df, to_sorted_pandas, stack

POINTS, LABELS = make_blobs(60, width=2)


def write_csv(path, label_col, *extra_lines):
    pdf = pd.DataFrame({"a": POINTS[:, 0], label_col: LABELS, "b": POINTS[:, 1]})
    path.write_text(
        pdf.to_csv(index=False) + "".join(f"{line}\n" for line in extra_lines)
    )
    return str(path)


def test_regularization_path_uses_custom_strengths_folds_and_scorer():
    df = make_features_df(POINTS, LABELS, site=np.arange(60) % 2)
    path = to_sorted_pandas(
        regularization_path(df, strengths=[10, 1e-6], folds="site", scorer="macro_f1"),
        "c_index",
        "fold",
    )
    assert path.is_best.tolist() == [True, True, False, False]
    predictions = brute_force.logistic_probabilities(
        POINTS[1::2], LABELS[1::2], POINTS[::2], 10.0
    ).argmax(axis=1)
    assert path.score[0] == pytest.approx(
        brute_force.macro_f1(LABELS[::2], predictions)
    )
