from pyspark.sql.functions import lit

from conclave import RandomForest
from conclave.learners.training import Sample, TrainingSet
from conclave.runtime.workspace import cached
from tests.support import make_blobs, make_features_df, session_settings


def test_joining_weights_does_not_shuffle_prepared_rows():
    with (
        session_settings({"spark.sql.adaptive.enabled": "false"}),
        TrainingSet.open(make_features_df(*make_blobs(200))) as training_set,
        training_set.anchored(
            lambda data: RandomForest().prepared(data, [Sample()])
        ) as partitioned_set,
        cached(
            partitioned_set.by_id(
                training_set.rows.select("row_id", lit(1.0).alias("weight"))
            )
        ) as weights_df,
    ):
        weights_df.count()
        joined_df = partitioned_set.joined(weights_df).rows
        plan_above_cache = (
            joined_df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .split("InMemoryRelation")[0]
        )
        assert "Exchange" not in plan_above_cache and joined_df.count() == 200
