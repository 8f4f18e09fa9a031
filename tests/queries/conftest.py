"""Fixtures that load and clean the input tables as NumPy arrays, without Spark."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pytest

from tests import brute_force


@dataclass
class TrainTestData:
    """Training features and labels (``x``, ``y``) and test features (``new``), sorted by ``row_id``."""

    fitted: pd.DataFrame
    scored: pd.DataFrame

    def __post_init__(self):
        self.x, self.y = np.stack(self.fitted.features), np.array(
            self.fitted.label.tolist()
        )
        self.new, self.classes = np.stack(self.scored.features), np.unique(self.y)
        self.labelled = self.scored.label.notna().to_numpy()
        self.truth = np.array(self.scored.label.dropna().tolist())

    def accuracy(self, predictions) -> float:
        return np.mean(np.asarray(predictions)[self.labelled] == self.truth)

    @cached_property
    def neighbor_vote(self) -> np.ndarray:
        return self.classes[
            brute_force.neighbor_shares(self.x, self.y, self.new).argmax(axis=1)
        ]

    def assert_keeps_up(
        self, predictions, margin: float, noise_scale: float = 1
    ) -> None:
        """Assert that test accuracy is no worse than an unweighted 5-NN baseline, within a tolerance."""
        tolerance = margin + noise_scale / np.sqrt(len(self.truth))
        assert (
            self.accuracy(predictions) >= self.accuracy(self.neighbor_vote) - tolerance
        )

    def probabilities(self, result: pd.DataFrame) -> np.ndarray:
        """Return the predicted probabilities, asserting that each test row has one valid distribution."""
        probs = np.stack(result.probabilities)
        assert result.row_id.tolist() == self.scored.row_id.tolist()
        assert probs.shape[1] == len(self.classes) and probs.min() >= 0
        np.testing.assert_allclose(probs.sum(axis=1), 1)
        return probs

    def likeliest(self, result: pd.DataFrame) -> np.ndarray:
        """Like ``probabilities``, but also assert that each prediction is the argmax class (the first on ties)."""
        probs = self.probabilities(result)
        assert result.prediction.tolist() == self.classes[probs.argmax(axis=1)].tolist()
        return probs


def _filter_valid_rows(pdf: pd.DataFrame, num_features: int) -> pd.DataFrame:
    is_valid = [
        vector is not None and len(vector) == num_features and np.isfinite(vector).all()
        for vector in pdf.features
    ]
    return pdf[is_valid].sort_values("row_id", ignore_index=True)


def _read_wide_table(path: str, columns: list[str]) -> pd.DataFrame:
    pdf = pd.read_parquet(path)
    return _filter_valid_rows(
        pdf.assign(features=list(pdf[columns].to_numpy()), label=pdf.label_num),
        len(columns),
    )


def _split_train_test(pdf: pd.DataFrame) -> TrainTestData:
    return TrainTestData(pdf[~pdf.held_out & pdf.label.notna()], pdf[pdf.held_out])


@pytest.fixture(scope="session")
def wide(folder) -> TrainTestData:
    columns = [f"f{i:02d}" for i in range(39)]
    train_pdf, test_pdf = (
        _read_wide_table(f"{folder}/{split}_rows.parquet", columns)
        for split in ("train", "test")
    )
    return TrainTestData(train_pdf.dropna(subset="label"), test_pdf)


@pytest.fixture(scope="session")
def labelled(folder) -> pd.DataFrame:
    return (
        pd.read_parquet(f"{folder}/train_rows.parquet")
        .dropna(subset="label_num")
        .sort_values("row_id")
    )


@pytest.fixture(scope="session")
def binary(folder) -> TrainTestData:
    return _split_train_test(
        _filter_valid_rows(pd.read_parquet(f"{folder}/binary_rows.parquet"), 12)
    )


@pytest.fixture(scope="session")
def counts(folder) -> TrainTestData:
    pdf = _filter_valid_rows(
        pd.read_parquet(f"{folder}/count_rows.parquet").rename(
            columns={"counts": "features"}
        ),
        32,
    )
    return _split_train_test(pdf[pdf.features.map(min) >= 0])


@pytest.fixture(scope="session")
def numeric(folder) -> TrainTestData:
    pdf = _filter_valid_rows(pd.read_parquet(f"{folder}/regression_rows.parquet"), 8)
    return _split_train_test(
        pdf.assign(label=pdf.target_value.where(np.isfinite(pdf.target_value)))
    )


@pytest.fixture(scope="session")
def plane(folder) -> TrainTestData:
    points = _read_wide_table(f"{folder}/plane_points.parquet", ["x1", "x2"]).dropna(
        subset="label"
    )
    return TrainTestData(points, points)
