"""SparkSession setup with defaults tuned for the jobs. The jobs also run on any other session."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Keeps streaming state on disk rather than on the executors' heaps.
_ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
ARROW_BATCH_BYTES = 4 * 2**20
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def build_session(
    local_cores: int | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session on ``local_cores`` threads, or on the cluster configured by ``spark-submit``."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_STATE_STORE_PROVIDER,
        # Recording a Python call site for every expression takes longer than planning a job.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    if local_cores:
        defaults["spark.master"] = f"local[{local_cores}]"
        defaults["spark.sql.shuffle.partitions"] = str(local_cores)
    return (
        SparkSession.builder.appName("newsloom")
        .config(map=defaults | (settings or {}))
        .getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count. Passing it explicitly stops AQE coalescing small but costly partitions."""
    config_key = "spark.sql.shuffle.partitions"
    if is_local(spark) and spark.conf.get(config_key, None) is None:
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(config_key))


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to ``ARROW_BATCH_BYTES``, unless the session already sets a limit.

    An executor and its Python workers hold several copies of each batch, all of them off-heap.
    """
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, str(ARROW_BATCH_BYTES))
