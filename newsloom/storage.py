"""Shared storage utilities: scratch directories, materialized intermediates and file system helpers."""

from __future__ import annotations

import tempfile
import uuid
from collections import deque
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from functools import cache

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from newsloom.session import is_local


@cache
def _get_local_scratch_root() -> str:
    return tempfile.mkdtemp(prefix="newsloom-")


def _get_shared_scratch_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not (root or is_local(spark)):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return (root or _get_local_scratch_root()).rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """An unused path under ``spark.checkpoint.dir``. Only a local session may leave that setting out."""
    return f"{_get_shared_scratch_root(spark)}/{spark.sparkContext.applicationId}/{label}-{uuid.uuid4().hex}"


def save(frame: DataFrame, path: str) -> DataFrame:
    """Write ``frame`` as a new Parquet table and read it back. Fails if the path already exists."""
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def materialize(frame: DataFrame, label: str) -> DataFrame:
    """Write ``frame`` to shared scratch storage and read it back, truncating lineage and surviving executor loss."""
    return save(frame, new_scratch_path(frame.sparkSession, label))


def _save_with_metrics(
    frame: DataFrame, path: str, aggregates: dict[str, Column]
) -> tuple[DataFrame, dict]:
    if not aggregates:
        return save(frame, path), {}
    observation = Observation()
    observed_df = frame.observe(
        observation, *(agg_expr.alias(name) for name, agg_expr in aggregates.items())
    )
    return save(observed_df, path), observation.get


def materialize_with_metrics(
    frame: DataFrame, label: str, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Like :func:`materialize`, but also return global aggregates computed in the same pass."""
    return _save_with_metrics(
        frame, new_scratch_path(frame.sparkSession, label), aggregates
    )


class IterationCheckpoints:
    """Checkpoints of an iterative job. Only the latest ``keep`` are retained, to bound scratch storage usage."""

    def __init__(self, label: str, keep: int = 1):
        self._label = label
        self._keep = keep
        self._written = deque()

    def write(self, frame: DataFrame, **aggregates: Column) -> tuple[DataFrame, dict]:
        """Write a checkpoint like :func:`materialize_with_metrics`, deleting the oldest one beyond ``keep``.

        DataFrames that read a deleted checkpoint must not be used afterwards.
        """
        path = new_scratch_path(frame.sparkSession, self._label)
        result = _save_with_metrics(frame, path, aggregates)
        self._written.append(path)
        if len(self._written) > self._keep:
            fs, expired_path = _resolve_hadoop_path(
                frame.sparkSession, self._written.popleft()
            )
            fs.delete(expired_path, True)
        return result


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for the duration of the ``with`` block. Lost partitions are recomputed from lineage."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def iter_file_sizes(spark: SparkSession, path: str) -> Iterator[int]:
    """Yield the size in bytes of each file under a path or glob, listing the files lazily."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    for status in fs.globStatus(hadoop_path):
        files = fs.listFiles(status.getPath(), True)
        while files.hasNext():
            yield files.next().getLen()


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. This is atomic on both file systems and object stores."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, False).close()


def publish_atomically(
    spark: SparkSession, path: str, write: Callable[[str], None]
) -> None:
    """Call ``write`` with a hidden staging path, then rename it to ``path``, which must not exist yet.

    Readers never see partial output. This holds for a single file on any storage, and for a directory only
    where renames are atomic, as on HDFS.
    """
    staging_path = f"{path.rpartition('/')[0]}/_unfinished-{uuid.uuid4().hex}"
    write(staging_path)
    (fs, source), (_, target) = _resolve_hadoop_path(
        spark, staging_path
    ), _resolve_hadoop_path(spark, path)
    if fs.exists(target) or not fs.rename(source, target):
        raise OSError(f"could not publish {path}; is another writer at work?")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file."""

    def write_staging_file(staging_path: str) -> None:
        fs, hadoop_path = _resolve_hadoop_path(spark, staging_path)
        with closing(fs.create(hadoop_path, False)) as stream:
            stream.write(text.encode())

    publish_atomically(spark, path, write_staging_file)


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()
