"""A Parquet table that commits named batches exactly once, for jobs that may fail at any point."""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from newsloom import schemas, storage

COMMITS_DIR = "_commits"


@dataclass(frozen=True)
class BatchTable:
    """A table in which each batch gets its own directory and becomes visible once a numbered commit file lists it.

    A failed write is therefore never read, a replayed batch is skipped, and nothing is overwritten or
    deleted. The table expects one writer at a time.

    With ``merge`` the table is keyed and merge-on-read: ``merge`` reduces rows to one per key, for example by
    summing them or keeping the latest. Batches must already contain one row per key.

    The cost of a write depends on the batch size, not the history length. Only the latest commit is read, and
    compaction is tiered: ``fold_every`` directories at one level are compacted into one at the next. A table of
    ``n`` batches thus has O(log n) active directories, and each row is rewritten O(log n) times in total.
    """

    spark: SparkSession
    path: str
    schema: str
    merge: Callable[[DataFrame], DataFrame] | None = None
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    fold_every: int = 16

    def _commit_path(self, version: int) -> str:
        return f"{self.path}/{COMMITS_DIR}/{version:012d}"

    def _name_path(self, batch_name: str) -> str:
        return f"{self.path}/_batches/named-{quote(batch_name, safe='')}"

    def n_batches(self) -> int:
        """Return the number of committed batches, using binary search to avoid listing the commit files."""

        def is_commit_missing(version: int) -> bool:
            return not storage.exists(self.spark, self._commit_path(version))

        upper_bound = 0
        while not is_commit_missing(upper_bound):
            upper_bound = 2 * upper_bound + 1
        return bisect_left(range(upper_bound), True, key=is_commit_missing)

    def _head(self, n_batches: int) -> dict:
        """Read the last of ``n_batches`` commits: its ``batch`` name and the ``levels`` of the active directories."""
        if not n_batches:
            return {"batch": None, "levels": {}}
        head = json.loads(
            storage.read_text(self.spark, self._commit_path(n_batches - 1))
        )
        if head["schema"] != self.schema:
            raise schemas.SchemaError(
                f"{self.path} holds {head['schema']}, not {self.schema}"
            )
        return head

    def _rows(self, data_dirs: Sequence[str]) -> DataFrame:
        if not data_dirs:
            return schemas.empty_table(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return schemas.enforce_schema(
            reader.parquet(*(f"{self.path}/{name}" for name in data_dirs)),
            self.schema,
            self.path,
        )

    def batches(self) -> list[str]:
        """Return the committed batch names, oldest first. This is the only method that reads the full commit log."""
        return [self._head(version + 1)["batch"] for version in range(self.n_batches())]

    def read(self) -> DataFrame:
        """Read a snapshot of the table as of the latest commit. Later batches do not affect the returned DataFrame."""
        data_dirs = list(self._head(self.n_batches())["levels"])
        return (
            self.merge(self._rows(data_dirs))
            if self.merge and len(data_dirs) > 1
            else self._rows(data_dirs)
        )

    def unused_folders(self) -> list[str]:
        """List directories superseded by compaction or never committed. Safe to delete while no job uses the table."""
        active_dirs = self._head(self.n_batches())["levels"]
        names = storage.list_names(self.spark, self.path)
        return [
            f"{self.path}/{name}"
            for name in names
            if name.startswith("attempt=") and name not in active_dirs
        ]

    def add(self, batch_name: str, df: DataFrame) -> bool:
        """Commit ``df`` unless ``batch_name`` is already committed. Return whether the batch was added."""
        version = self.n_batches()
        head = self._head(version)
        if batch_name == head["batch"] or storage.exists(
            self.spark, self._name_path(batch_name)
        ):
            return False
        levels = self._write(
            schemas.enforce_schema(df, self.schema, f"batch {batch_name}", exact=True),
            head["levels"],
        )
        # The previous batch's marker is deferred until now, so the commit file is the only step that applies a batch.
        if version and not storage.exists(self.spark, self._name_path(head["batch"])):
            storage.create_marker(self.spark, self._name_path(head["batch"]))
        commit = {"batch": batch_name, "levels": levels, "schema": self.schema}
        storage.write_text(self.spark, self._commit_path(version), json.dumps(commit))
        return True

    def _write(self, df: DataFrame, levels: dict[str, int]) -> dict[str, int]:
        """Write ``df``, compacting any levels that it fills, and return the updated directory-to-level mapping."""
        target_level = 0
        while list(levels.values()).count(target_level) >= max(self.fold_every - 1, 1):
            target_level += 1
        if target_level:
            df = df.unionByName(
                self._rows(
                    [name for name, level in levels.items() if level < target_level]
                )
            )
            df = self.merge(df) if self.merge else df
        if self.sort_by:
            df = df.sortWithinPartitions(*self.partition_by, *self.sort_by)
        attempt_dir = f"attempt=a{uuid.uuid4().hex}"
        df.write.partitionBy(*self.partition_by).parquet(f"{self.path}/{attempt_dir}")
        return {
            name: level for name, level in levels.items() if level >= target_level
        } | {attempt_dir: target_level}
