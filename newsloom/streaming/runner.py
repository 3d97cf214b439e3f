"""Helpers for running file-source streaming queries and backfilling them from tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from newsloom import storage


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger interval and micro-batch size limit for a file stream.

    Without an ``interval`` such as ``"1 minute"``, the query processes all available files and stops. ``max_bytes``
    splits a backlog into micro-batches, which limits how much is reprocessed after a failure.
    """

    interval: str | None = None
    max_bytes: int = 2**40


AVAILABLE_NOW = TriggerConfig()


def read_file_stream(
    spark: SparkSession, landing_dir: str, schema: str, trigger: TriggerConfig
) -> DataFrame:
    """Read the Parquet files in ``landing_dir`` and its subdirectories as a stream with an explicit schema."""
    # Raise maxFileAge: by default Spark ignores files modified more than a week before the newest one.
    options = {
        "maxBytesPerTrigger": str(trigger.max_bytes),
        "maxFileAge": "36500d",
        "recursiveFileLookup": "true",
    }
    return spark.readStream.schema(schema).options(**options).parquet(landing_dir)


def start(
    stream: DataFrame,
    publish: Callable[[DataFrame, str], object],
    output_dir: str,
    trigger: TriggerConfig,
) -> StreamingQuery:
    """Start a query that calls ``publish`` with each micro-batch's new or updated rows and its batch name.

    The batch name is stable across replays. The checkpoint (progress and state) is stored in ``output_dir``,
    alongside the output tables it belongs to.
    """

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        publish(batch_df, f"batch_{batch_id}")

    trigger_options = (
        {"processingTime": trigger.interval}
        if trigger.interval
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(publish_batch)
        .trigger(**trigger_options)
    )
    return writer.option("checkpointLocation", f"{output_dir}/progress").start()


def commit_replayed_state(batch_df: DataFrame) -> None:
    """Write a replayed micro-batch of a stateful query to the noop sink, committing its state without republishing."""
    batch_df.write.format("noop").mode("append").save()


def _write_delivery(
    df: DataFrame, landing_dir: str, delivery_index: int, n_deliveries: int
) -> None:
    """Atomically write one hash partition of ``df`` under a deterministic name, unless it already exists."""
    spark = df.sparkSession
    delivery_name = f"history-{delivery_index + 1}-of-{n_deliveries}"
    existing_names = [
        name
        for name in storage.list_names(spark, landing_dir)
        if name.startswith("history-")
    ]
    if not all(name.endswith(f"-of-{n_deliveries}") for name in existing_names):
        raise ValueError(
            f"{landing_dir} was begun with another number of deliveries: {existing_names[0]}"
        )
    if delivery_name not in existing_names:
        delivery_df = df.where(
            pmod(xxhash64(*df.columns), lit(n_deliveries)) == delivery_index
        )
        storage.publish_atomically(
            spark, f"{landing_dir}/{delivery_name}", delivery_df.write.parquet
        )


def backfill(
    start_stream: Callable[..., StreamingQuery],
    tables_by_dir: Mapping[str, DataFrame],
    n_deliveries: int,
) -> None:
    """Copy whole tables into their landing directories in ``n_deliveries`` parts, running the stream after each.

    Every row is written exactly once and unchanged, but not in event-time order. Each directory supports a single
    backfill: rerunning after an interruption or after completion writes only the missing parts. ``start_stream``
    is called with the landing directories as positional arguments.
    """
    if n_deliveries < 1:
        raise ValueError("n_deliveries must be at least 1")
    for delivery_index in range(n_deliveries):
        for landing_dir, df in tables_by_dir.items():
            _write_delivery(df, landing_dir, delivery_index, n_deliveries)
        start_stream(*tables_by_dir).awaitTermination()
