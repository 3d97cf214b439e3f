"""Incremental aggregations over file streams: word counts, hourly fetch counts and a matrix product."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, window
from pyspark.sql.streaming import StreamingQuery

from newsloom import schemas
from newsloom.operators import sparse
from newsloom.operators.words import count_words
from newsloom.sources.batch_table import BatchTable
from newsloom.storage import materialize
from newsloom.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    commit_replayed_state,
    read_file_stream,
    start,
)

_WORD_COUNTS_SCHEMA = "split string, word string, count bigint"
_HOURLY_COUNT_COLUMNS = ("n_fetches", "n_failed", "n_http_errors")
_HOURLY_COUNTS_SCHEMA = "profile string, window_start timestamp, n_fetches bigint, n_failed bigint, n_http_errors bigint"


def _sum_word_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("split", "word").agg(F.sum("count").alias("count"))


class RunningWordCounts:
    """Maintains cumulative word counts per corpus split in ``table``. Each micro-batch writes only its own counts."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self._spark, self._output_dir = spark, output_dir
        self.table = BatchTable(
            spark, f"{output_dir}/counts", _WORD_COUNTS_SCHEMA, _sum_word_counts
        )

    def _publish(self, texts: DataFrame, batch_name: str) -> None:
        self.table.add(batch_name, count_words(texts, "split"))

    def start(
        self, landing_dir: str, trigger: TriggerConfig = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Start or resume the streaming query over the corpus files in ``landing_dir``."""
        texts = read_file_stream(
            self._spark, landing_dir, schemas.REVIEWS_SCHEMA, trigger
        ).select("split", "text")
        return start(texts, self._publish, self._output_dir, trigger)


def _get_latest_hourly_counts(hours: DataFrame) -> DataFrame:
    """Return the latest counts per profile and hour. Counts never decrease, so the maximum is the latest value."""
    return hours.groupBy("profile", "window_start").agg(
        *(F.max(name).alias(name) for name in _HOURLY_COUNT_COLUMNS)
    )


class HourlyFetchCounts:
    """Maintains counts of fetches, failures and HTTP errors per profile and UTC hour of fetch time in ``table``.

    Rows are deduplicated, and late rows update their hourly window. This requires keeping every fetch ID in the
    state store. Setting ``max_lateness``, such as ``"7 days"``, adds a watermark that bounds the state and drops
    rows that arrive later than that.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, max_lateness: str | None = None
    ):
        self._spark = spark
        self._output_dir = output_dir
        self._max_lateness = max_lateness
        self.table = BatchTable(
            spark,
            f"{output_dir}/hours",
            _HOURLY_COUNTS_SCHEMA,
            _get_latest_hourly_counts,
        )

    def _publish(self, hours: DataFrame, batch_name: str) -> None:
        if not self.table.add(batch_name, hours):
            commit_replayed_state(hours)

    def start(
        self, landing_dir: str, trigger: TriggerConfig = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Start or resume the streaming query over the page files in ``landing_dir``."""
        fetches = read_file_stream(
            self._spark, landing_dir, schemas.FETCHES_SCHEMA, trigger
        ).select(
            "fetch_id",
            "fetched_at",
            "profile",
            "status",
            col("html").isNull().alias("failed"),
        )
        if self._max_lateness:
            fetches = fetches.withWatermark("fetched_at", self._max_lateness)
        hourly_counts = (
            fetches.dropDuplicates(["fetch_id", "fetched_at"])
            .groupBy("profile", window("fetched_at", "1 hour"))
            .agg(
                count("*").alias("n_fetches"),
                count_if("failed").alias("n_failed"),
                count_if(col("status") >= 400).alias("n_http_errors"),
            )
            .select(
                "profile",
                col("window.start").alias("window_start"),
                *_HOURLY_COUNT_COLUMNS,
            )
        )
        return start(hourly_counts, self._publish, self._output_dir, trigger)


class RunningProduct:
    """Maintains the product of a matrix A and a static ``right`` matrix in ``table`` as additive updates to A arrive.

    The product is linear in A, so each micro-batch multiplies only its own entries and adds the result.
    """

    def __init__(self, spark: SparkSession, output_dir: str, right: DataFrame):
        self._spark, self._output_dir = spark, output_dir
        self._right = materialize(sparse.cells(right), "right-matrix")
        self.table = BatchTable(
            spark, f"{output_dir}/product", schemas.ENTRIES_SCHEMA, sparse.cells
        )

    def _publish(self, entries: DataFrame, batch_name: str) -> None:
        self.table.add(batch_name, sparse.multiply(sparse.cells(entries), self._right))

    def start(
        self, landing_dir: str, trigger: TriggerConfig = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Start or resume the streaming query over the matrix entry files in ``landing_dir``."""
        return start(
            read_file_stream(self._spark, landing_dir, schemas.ENTRIES_SCHEMA, trigger),
            self._publish,
            self._output_dir,
            trigger,
        )
