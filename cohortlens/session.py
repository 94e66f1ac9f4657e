"""Spark session setup with the recommended configuration. The jobs also run in any other session."""

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let Spark clean up its checkpoint files once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming queries keep state for every key they have seen, which would outgrow the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Capturing the Python call site of every column expression accounts for much of the planning time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # No job adds artifacts to its session. Without isolation, generated code is compiled once instead of per stream.
    "spark.sql.artifact.isolation.enabled": "false",
    # Query plans and error messages can expose patient data.
    "spark.ui.enabled": "false",
}

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings and any overrides. ``master`` defaults to spark-submit's."""
    builder = SparkSession.builder.appName("cohortlens").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder if master is None else builder.master(master)).getOrCreate()


def limit_arrow_batch_size(spark: SparkSession, megabytes: int = 4) -> None:
    """Cap Arrow batches sent to Python at ``megabytes`` instead of 64 MB, unless the session already sets a limit.

    Both the JVM and the Python worker hold several batches at once, outside the executor heap.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, f"{megabytes}m")


def is_local(spark: SparkSession) -> bool:
    """Return whether the session is in local mode, where all tasks run in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"
