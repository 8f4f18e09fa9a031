"""Test streaming recovery: each job crashes after writing its second micro-batch, before the commit, and is restarted."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException

from conclave import NaiveBayes
from conclave.streaming.feed import read_requests
from conclave.streaming.monitoring import DailyMetricsJob
from conclave.streaming.scoring import StreamingScoringJob
from conclave.streaming.statistics import IncrementalNaiveBayesJob
from tests import brute_force
from tests.support import (
    make_blobs,
    make_features_df,
    to_sorted_pandas,
    session_settings,
    stack,
)

POINTS, LABELS = make_blobs(60, width=2, spread=2)
POINTS[:, 1] += 250_000
DAYS = np.arange(60) % 2
POSTERIORS = brute_force.gaussian_posteriors(POINTS, LABELS, POINTS)


@pytest.fixture(scope="module")
def model_path(tmp_path_factory):
    path = str(tmp_path_factory.mktemp("model"))
    NaiveBayes().fit(make_features_df(POINTS, LABELS)).save(path)
    return path


@pytest.fixture
def crash_and_resume(spark, tmp_path):
    """Yield a crash-and-restart runner over three overlapping input files that each span both days.

    Request 60 has a feature vector that is too short.
    """
    event_times = pd.Timestamp("2025-03-03 23:59:59", tz="UTC") + pd.to_timedelta(
        [*DAYS, 0], "s"
    )
    requests = pd.DataFrame(
        {
            "request_id": range(61),
            "measured_at": event_times.as_unit("us"),
            "received_at": event_times.as_unit("us"),
            "features": [*POINTS, [1.0]],
            "label_num": np.int32([*LABELS, 0]),
        }
    )
    (tmp_path / "feed").mkdir()
    for file_index, ids in enumerate(
        [[*range(25), 3], range(20, 45), [0, 60, 60, *range(40, 60)]]
    ):
        requests.iloc[list(ids)].to_parquet(
            tmp_path / "feed" / f"{file_index}.parquet", index=False
        )

    def run(make_job):
        stream_df = read_requests(spark, f"{tmp_path}/feed", files_per_batch=1)
        failing_job = make_job(f"{tmp_path}/out")
        process_batch = failing_job.absorb

        def process_batch_and_crash(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            if batch_id == 1:
                raise RuntimeError("a crash, made up for the test")

        failing_job.absorb = process_batch_and_crash
        with pytest.raises(StreamingQueryException, match="a crash"):
            failing_job.catch_up(stream_df)
        resumed_job = make_job(f"{tmp_path}/out")
        resumed_job.catch_up(stream_df)
        return resumed_job

    with session_settings({"spark.sql.session.timeZone": "Asia/Tokyo"}):
        yield run


def test_every_request_is_scored_exactly_once(spark, model_path, crash_and_resume):
    job = crash_and_resume(
        lambda output_path: StreamingScoringJob(spark, model_path, output_path)
    )
    predictions = to_sorted_pandas(job.predictions.read(), "request_id")
    assert predictions.status.tolist() == ["scored"] * 60 + ["rejected"]
    assert set(predictions.received_on) == {date(2025, 3, 3), date(2025, 3, 4)}
    assert len(job.predictions.read().inputFiles()) == 2
    np.testing.assert_allclose(predictions.confidence[:60], POSTERIORS.max(axis=1))
    assert [
        (row.request_id, row.reason) for row in job.quarantine.read().collect()
    ] == [(60, "wrong_length")]


def test_late_and_duplicate_requests_count_once_by_event_date(
    spark, model_path, crash_and_resume
):
    metrics = to_sorted_pandas(
        crash_and_resume(
            lambda output_path: DailyMetricsJob(spark, model_path, output_path)
        ).scores.read(),
        "day",
    )
    assert metrics.day.tolist() == [
        date(2025, 3, 3),
        date(2025, 3, 4),
    ] and metrics.row_count.tolist() == [30, 30]
    expected = [
        brute_force.macro_f1(
            LABELS[DAYS == day], POSTERIORS[DAYS == day].argmax(axis=1)
        )
        for day in (0, 1)
    ]
    np.testing.assert_allclose(metrics.macro_f1, expected)


def test_incremental_statistics_match_batch_fit(spark, crash_and_resume):
    model = crash_and_resume(
        lambda output_path: IncrementalNaiveBayesJob(spark, output_path, width=2)
    ).model()
    np.testing.assert_allclose(
        stack(
            to_sorted_pandas(model.transform(make_features_df(POINTS))).probabilities
        ),
        POSTERIORS,
    )
