from dataclasses import replace

from pyspark.sql.functions import array, lit, sequence

from conclave import NaiveBayes
from conclave.learners import panel
from tests.support import make_blobs, make_features_df


def test_large_ensemble_scores_rows_in_bounded_batches(monkeypatch):
    df = make_features_df(*make_blobs(400, spread=3)).coalesce(1)
    base_panel = NaiveBayes().fit(df).panel
    (member,), member_count = base_panel.members, 50

    class BatchLimitedMember:
        def predict(self, features):
            if len(features) > 30:
                raise MemoryError
            return member.predict(features)

    monkeypatch.setattr(panel, "SCORE_RESULTS", 30 * member_count)
    large_panel = replace(base_panel, members=[BatchLimitedMember()] * member_count)
    actual = (
        large_panel.score(df, sequence(lit(0), lit(member_count - 1)), "results")
        .orderBy("row_id")
        .collect()
    )
    expected = (
        base_panel.score(df, array(lit(0)), "results").orderBy("row_id").collect()
    )
    assert [row.results for row in actual] == [
        row.results * member_count for row in expected
    ]
