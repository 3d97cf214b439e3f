"""Salted joins for skewed data, where one join key holds a large share of the rows.

Keys are counted first, with map-side combining. Only keys that would overload a task are salted, and if
there are none a regular join is used. Counting scans the inputs an extra time, so callers should materialise
inputs that are expensive to compute.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    sqrt,
    try_divide,
    xxhash64,
)

from newsloom.session import get_shuffle_partitions

ROWS_PER_TASK = 2_000_000
# A key with fewer rows is never worth salting.
_LEAST_HOT_ROWS = 1_000
# Caps the broadcast list of salted keys. Less frequent keys are joined unsalted, with the same result.
MAX_SALTED_KEYS = 10_000
# Salt buckets are hash-partitioned, so several small buckets per task balance better than one large bucket.
_PIECES_PER_TASK = 4


def _find_hot_keys(
    key_loads: DataFrame, rows_per_task: int, min_hot_load: int
) -> DataFrame | None:
    """Return the hot keys with their number of salt buckets in ``_pieces``, or ``None`` if there are none.

    A key is hot if its ``_load`` exceeds ``rows_per_task``, or both ``min_hot_load`` and the mean load per partition.
    """
    spark = key_loads.sparkSession
    observation = Observation()
    min_hot_load = min(min_hot_load, rows_per_task)
    candidates = key_loads.observe(observation, F.sum("_load").alias("load")).where(
        col("_load") > min_hot_load
    )
    hot_keys = candidates.orderBy(desc("_load")).limit(MAX_SALTED_KEYS).toArrow()
    if not hot_keys.num_rows:
        return None
    threshold = min(
        rows_per_task,
        max(min_hot_load, observation.get["load"] / get_shuffle_partitions(spark)),
    )
    hot_keys = hot_keys.filter(pc.field("_load") > threshold)
    n_salts = ceil(col("_load") / threshold * _PIECES_PER_TASK)
    return (
        spark.createDataFrame(hot_keys).withColumn("_pieces", n_salts)
        if hot_keys.num_rows
        else None
    )


def _deterministic_salt(df: DataFrame, n_salts_col: str) -> Column:
    """Return a salt that is stable across task retries. Hashing the partition ID also spreads duplicate rows."""
    return pmod(
        xxhash64(spark_partition_id(), *df.columns), coalesce(n_salts_col, lit(1))
    )


def _explode_salts(n_salts_col: str) -> Column:
    return explode(sequence(lit(0).cast("bigint"), coalesce(n_salts_col, lit(1)) - 1))


class SaltedRows:
    """The many side of a many-to-one join, salted once and reusable across lookups.

    As a context manager it also persists the rows partitioned by join key, so that an iterative job shuffles
    only the side that changes. Partitions lost to executor failure are recomputed from ``rows``.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], rows_per_task: int | None = None
    ):
        self._keys = list(keys)
        self._join_keys = list(keys)
        self._rows = rows
        key_loads = rows.groupBy(*keys).agg(count("*").alias("_load"))
        self._heavy = _find_hot_keys(
            key_loads, rows_per_task or ROWS_PER_TASK, _LEAST_HOT_ROWS
        )
        if self._heavy is not None:
            self._rows = self._salted(rows, _deterministic_salt(rows, "_pieces"))
            self._join_keys.append("_salt")

    def _salted(self, df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = df.join(broadcast(self._heavy), self._keys, "left")
        return with_salt_counts.select(*df.columns, salt.alias("_salt"))

    def __enter__(self) -> SaltedRows:
        partitioned = self._rows.repartition(
            get_shuffle_partitions(self._rows.sparkSession), *self._join_keys
        )
        self._rows = partitioned.sortWithinPartitions(*self._join_keys).persist()
        return self

    def __exit__(self, *_exc_info) -> None:
        self._rows.unpersist()

    def lookup(self, table: DataFrame, how: str = "inner") -> DataFrame:
        """Join the rows to ``table``, which should have few rows per key."""
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"a salted lookup cannot be a {how} join")
        if self._heavy is not None:
            table = self._salted(table, _explode_salts("_pieces"))
        return self._rows.join(table, self._join_keys, how).drop("_salt")


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a many-to-one join, salting hot keys to spread their rows over several tasks."""
    return SaltedRows(rows, keys).lookup(table, how)


def grid_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    rows_per_task: int | None = None,
) -> DataFrame:
    """Run a many-to-many inner join, salting both sides to partition each hot key's output into a 2D grid.

    The grid dimensions are proportional to the key's row count on each side, which minimises row replication.
    """
    keys = list(keys)
    tagged = left.select(*keys, lit(True).alias("_left")).union(
        right.select(*keys, lit(False))
    )
    n_left, n_right = (
        count_if(side).cast("double") for side in (col("_left"), ~col("_left"))
    )
    key_loads = tagged.groupBy(*keys).agg(
        (n_left * n_right).alias("_load"), try_divide(n_left, n_right).alias("_aspect")
    )
    hot_keys = _find_hot_keys(
        key_loads, rows_per_task or ROWS_PER_TASK, _LEAST_HOT_ROWS**2
    )
    if hot_keys is None:
        return left.join(right, keys)

    n_grid_rows = least("_pieces", ceil(sqrt(col("_pieces") * col("_aspect"))))
    grid = broadcast(
        hot_keys.select(
            *keys,
            n_grid_rows.alias("_down"),
            ceil(col("_pieces") / n_grid_rows).alias("_across"),
        )
    )
    salted_keys = [*keys, "_down_salt", "_across_salt"]
    n_partitions = get_shuffle_partitions(left.sparkSession)

    def salt_and_repartition(
        df: DataFrame, split_dim: str, replicate_dim: str
    ) -> DataFrame:
        salts = _deterministic_salt(df, split_dim).alias(
            f"{split_dim}_salt"
        ), _explode_salts(replicate_dim).alias(f"{replicate_dim}_salt")
        return (
            df.join(grid, keys, "left")
            .select(*df.columns, *salts)
            .repartition(n_partitions, *salted_keys)
        )

    return (
        salt_and_repartition(left, "_down", "_across")
        .join(salt_and_repartition(right, "_across", "_down"), salted_keys)
        .drop(*salted_keys[-2:])
    )
