"""Resumable crawls: after an interruption at any point, committed periods are neither lost nor duplicated."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from newsloom import schemas, storage
from newsloom.operators.articles import get_rejected_pages
from newsloom.operators.crawl import Crawl
from newsloom.sources.article_store import pages_to_documents

_TABLE_SCHEMAS = {
    "articles": f"{schemas.COLLECTED_ARTICLE_SCHEMA}, period date, index_url string, pos int",
    "quarantine": "fetch_id bigint, profile string, url string, reason string, period date",
    "periods": "index_url string, period date",
}


class CrawlJournal:
    """Commits crawl results one period at a time, oldest first, and keeps all its state under ``path``.

    Rescanning the pages for every period would be too expensive, so extraction and commit are separate steps. A
    *run* extracts all new periods in one pass and stages the output by period, not yet visible to readers. Each
    period is then committed with its own marker file, which publishes its articles and rejected pages atomically.
    Empty periods are committed too. After a restart, commits resume without rereading any pages.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path

    def _runs(self) -> list[str]:
        """List the directories of the runs that were fully written."""
        run_dirs = (
            f"{self._path}/runs/{name}"
            for name in storage.list_names(self._spark, f"{self._path}/runs")
        )
        return [
            run_dir
            for run_dir in run_dirs
            if storage.exists(self._spark, f"{run_dir}/days")
        ]

    def _waiting(self, run_dir: str) -> list[date]:
        """Return a run's uncommitted periods. Commits are ordered, so a binary search finds the first one."""
        days = list(
            map(
                date.fromisoformat,
                storage.read_text(self._spark, f"{run_dir}/days").split(),
            )
        )
        n_committed = bisect_left(
            days,
            True,
            key=lambda day: not storage.exists(
                self._spark, f"{run_dir}/committed/{day}"
            ),
        )
        return days[n_committed:]

    def _written(self, run_dir: str, table: str) -> DataFrame:
        df = self._spark.read.schema(_TABLE_SCHEMAS[table]).parquet(
            f"{run_dir}/{table}"
        )
        return schemas.enforce_schema(df, _TABLE_SCHEMAS[table], table)

    def _union(self, table: str, dfs: list[DataFrame]) -> DataFrame:
        return reduce(
            DataFrame.union,
            dfs,
            schemas.empty_table(self._spark, _TABLE_SCHEMAS[table]),
        )

    def _committed(self, table: str) -> DataFrame:
        cutoffs = {
            run_dir: min(self._waiting(run_dir), default=date.max)
            for run_dir in self._runs()
        }
        return self._union(
            table,
            [
                self._written(run_dir, table).where(col("period") < cutoff)
                for run_dir, cutoff in cutoffs.items()
            ],
        )

    def articles(self) -> DataFrame:
        """Return the committed articles, each with the ``period``, ``index_url`` and ``pos`` of its source link."""
        return self._committed("articles")

    def quarantine(self) -> DataFrame:
        """Return the distinct quarantined pages of all committed periods."""
        return self._committed("quarantine").drop("period").distinct()

    def finished(self) -> DataFrame:
        """Return the committed periods. Each ``index_url`` identifies a site and a ``period``."""
        return self._committed("periods")

    def unseen(self, periods: DataFrame) -> DataFrame:
        """Return the ``periods`` that no run has extracted yet."""
        extracted_periods = self._union(
            "periods", [self._written(run_dir, "periods") for run_dir in self._runs()]
        )
        return periods.join(extracted_periods, "index_url", "left_anti")

    def extract(self, crawl: Crawl) -> None:
        """Stage a new run for a crawl of :meth:`unseen` periods. Does nothing if the crawl has no periods."""
        # Safe to collect: at most one value per calendar day, regardless of the number of sites.
        days = sorted(
            row.period for row in crawl.periods.select("period").distinct().collect()
        )
        if not days:
            return
        run_dir = f"{self._path}/runs/{len(storage.list_names(self._spark, f'{self._path}/runs')):08d}"
        crawl.periods.select("index_url", "period").write.parquet(f"{run_dir}/periods")
        documents = pages_to_documents(crawl.articles, "period", "index_url", "pos")
        partition_cols = ("collection", "period")
        documents.hint("rebalance", *partition_cols).write.partitionBy(
            *partition_cols
        ).parquet(f"{run_dir}/articles")
        get_rejected_pages(crawl.pages, "period").write.parquet(f"{run_dir}/quarantine")
        storage.write_text(self._spark, f"{run_dir}/days", "\n".join(map(str, days)))

    def commit(
        self,
        before: date = date.max,
        deliver: Callable[[DataFrame], None] | None = None,
    ) -> int:
        """Commit the extracted periods that start earlier than ``before``, and return the number committed.

        ``deliver`` is called with each period's articles just before its commit. Delivery is at-least-once: an
        interruption repeats at most one call.
        """
        pending = sorted(
            (day, run_dir)
            for run_dir in self._runs()
            for day in self._waiting(run_dir)
            if day < before
        )
        for day, run_dir in pending:
            if deliver:
                deliver(self._written(run_dir, "articles").where(col("period") == day))
            storage.create_marker(self._spark, f"{run_dir}/committed/{day}")
        return len(pending)
