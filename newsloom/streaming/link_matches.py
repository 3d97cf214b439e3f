"""Match links from incoming index pages to subsequent article fetches."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, sequence, unix_micros
from pyspark.sql.streaming import StreamingQuery

from newsloom import schemas
from newsloom.functions.arithmetic import floor_divide
from newsloom.operators.bloom import BloomFilter
from newsloom.operators.links import get_followed_links, extract_link_lists
from newsloom.operators.next_fetch import join_next_fetch
from newsloom.operators.pages import filter_with_response
from newsloom.profiles import PROFILES, Profile
from newsloom.sources.batch_table import BatchTable
from newsloom.storage import cached
from newsloom.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_file_stream,
    start,
)

# `pos` is a link's position on its index page and is null for article fetches. `at` is in epoch microseconds.
_EVENTS_SCHEMA = "url string, at bigint, fetch_id bigint, pos int, day bigint"
_MATCHES_SCHEMA = "url string, at bigint, fetch_id bigint, pos int, page struct<at: bigint, fetch_id: bigint>"
_MICROSECONDS_PER_DAY = timedelta(days=1) // timedelta(microseconds=1)


def _get_earliest_matches(matches: DataFrame) -> DataFrame:
    return matches.groupBy("url", "at", "fetch_id", "pos").agg(
        F.min("page").alias("page")
    )


class LinkMatches:
    """Matches each followed link to the earliest fetch of its URL that has a response and is within ``max_wait``.

    Either side may arrive first and arbitrarily late, so a stream-stream join could never evict state. Instead,
    both sides are appended to a narrow event log, and each micro-batch recomputes matches only for its own URLs
    and time ranges.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        max_wait: timedelta = timedelta(hours=1),
        profiles: Sequence[Profile] = PROFILES,
    ):
        self._spark = spark
        self._output_dir = output_dir
        self._profiles = profiles
        self._wait = max_wait // timedelta(microseconds=1)
        self._events = BatchTable(
            spark, f"{output_dir}/events", _EVENTS_SCHEMA, sort_by=["day"]
        )
        self._matches = BatchTable(
            spark, f"{output_dir}/matches", _MATCHES_SCHEMA, _get_earliest_matches
        )

    def _nearby(self, events: DataFrame) -> DataFrame:
        """Return logged events that share a URL with a row of ``events`` and are in the same or an adjacent time bucket."""
        time_bucket = floor_divide("at", max(self._wait, 1))
        affected_keys = events.select(
            "url", explode(sequence(time_bucket - 1, time_bucket + 1)).alias("slot")
        ).distinct()
        day_range = sequence(
            *(
                floor_divide(col("at") + offset, _MICROSECONDS_PER_DAY)
                for offset in (-self._wait, self._wait)
            )
        )
        # Collects at most one value per calendar day. The log is sorted by day, so the scan skips all other days.
        days = [
            day for (day,) in events.select(explode(day_range)).distinct().collect()
        ]
        logged_events = (
            self._events.read()
            .where(col("day").isin(days))
            .withColumn("slot", time_bucket)
        )
        return (
            BloomFilter(affected_keys, "url", "slot")
            .possible(logged_events)
            .join(affected_keys, ["url", "slot"], "left_semi")
        )

    def _publish(self, events: DataFrame, batch_name: str) -> None:
        with cached(events):
            self._events.add(
                batch_name,
                events.withColumn("day", floor_divide("at", _MICROSECONDS_PER_DAY)),
            )
            with cached(self._nearby(events).select(*events.columns)) as candidates:
                is_link = col("pos").isNotNull()
                matches = join_next_fetch(
                    candidates.where(is_link), candidates.where(~is_link), self._wait
                )
                self._matches.add(batch_name, _get_earliest_matches(matches))

    def start(
        self,
        index_landing_dir: str,
        article_landing_dir: str,
        trigger: TriggerConfig = AVAILABLE_NOW,
    ) -> StreamingQuery:
        """Start or resume the streaming query over the index and article landing directories."""
        fetched_at_micros = unix_micros("fetched_at")
        index_pages, article_pages = (
            filter_with_response(
                read_file_stream(
                    self._spark, landing_dir, schemas.FETCHES_SCHEMA, trigger
                )
            ).withColumn("at", fetched_at_micros)
            for landing_dir in (index_landing_dir, article_landing_dir)
        )
        links = get_followed_links(
            extract_link_lists(
                index_pages.select("fetch_id", "at", "profile", "html"), self._profiles
            )
        )
        fetches = article_pages.select("url", "at", "fetch_id")
        events = links.drop("profile").unionByName(fetches, allowMissingColumns=True)
        return start(events, self._publish, self._output_dir, trigger)

    def read(self) -> DataFrame:
        """Return the links matched so far as ``(index_fetch_id, pos, url, page_fetch_id, wait_ms)``."""
        return self._matches.read().select(
            col("fetch_id").alias("index_fetch_id"),
            "pos",
            "url",
            col("page.fetch_id").alias("page_fetch_id"),
            expr("(page.at - at) div 1000").alias("wait_ms"),
        )
