"""SparkSession defaults tuned for jobs with many short passes. The library also works with any other session."""

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    name: str = "conclave", master: str | None = None, **settings: str
) -> SparkSession:
    builder = SparkSession.builder.appName(name)
    return (
        (builder.master(master) if master else builder)
        .config(map=DEFAULT_SPARK_CONF | settings)
        .getOrCreate()
    )
