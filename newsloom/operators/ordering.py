"""Skew-resistant ranking, latest-row and lag operations that never send a whole table or group to one task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    desc,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    shiftright,
    struct,
    xxhash64,
)

from newsloom.session import get_shuffle_partitions
from newsloom.storage import materialize

FETCH_ORDER = ("fetched_at", "fetch_id")
# monotonically_increasing_id stores a row's position within its partition in this many low bits.
_POSITION_BITS = 33


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows per group with a 1-based ``rank``, or the global top ``k`` if there are no groups.

    No task receives a whole group. For small ``k``, Spark applies the limit before the shuffle, so each task emits
    at most ``k`` rows per group. For larger ``k``, the limit is first applied to salted subgroups.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    def take_top_k(rows: DataFrame, *keys: Column | str) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return rows.withColumn("rank", rank).where(col("rank") <= k)

    spark = df.sparkSession
    if not group_cols:
        df = df.orderBy(*order_by).limit(k)
    elif k > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        df = take_top_k(
            df, *group_cols, pmod(xxhash64("*"), lit(get_shuffle_partitions(spark)))
        )
    return take_top_k(df, *group_cols)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = FETCH_ORDER
) -> DataFrame:
    """Return the latest row for each key according to ``order_by``."""
    return top_k_per_group(df, keys, [desc(column) for column in order_by], 1).drop(
        "rank"
    )


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 0
) -> DataFrame:
    """Assign consecutive global row numbers according to ``order_by``.

    Rows are range-partitioned, numbered within each partition and materialized. Only the partition sizes are
    collected to the driver, to convert local row numbers into global ones.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = materialize(
        sorted_df.withColumn("_place", monotonically_increasing_id()), "numbered"
    )
    partition_id = shiftright("_place", _POSITION_BITS).cast("int")
    partition_sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=start,
    )
    offset = get(lit(list(offsets)).cast("array<bigint>"), partition_id)
    return indexed_df.withColumn(
        output_col, offset + col("_place").bitwiseAND(2**_POSITION_BITS - 1)
    ).drop("_place")


def with_previous_row(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = FETCH_ORDER
) -> DataFrame:
    """Add the preceding row of the same key as the struct ``previous``, dropping the first row of each key.

    ``lag`` would send all rows of a key to one task. A self-join on consecutive global row numbers avoids that skew.
    """
    numbered_df = number_rows(df, [*keys, *order_by], "_number")
    previous = struct(*df.columns).alias("previous")
    previous_df = numbered_df.select(
        *keys, (col("_number") + 1).alias("_number"), previous
    )
    return numbered_df.join(previous_df, [*keys, "_number"]).drop("_number")
