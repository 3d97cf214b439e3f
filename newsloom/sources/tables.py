"""Read input tables and write staging tables partitioned by period."""

from __future__ import annotations

from itertools import islice

from pyspark.sql import DataFrame, SparkSession

from newsloom import schemas, storage
from newsloom.session import get_shuffle_partitions

_SMALL_INPUT_BYTES_PER_CORE = 8 * 2**20


def repartition_small_input(df: DataFrame, path: str) -> DataFrame:
    """Repartition an input that is too small to split well, so that parsing or tokenising it uses every core.

    Larger inputs are returned unchanged, without a shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    sizes = list(islice(storage.iter_file_sizes(df.sparkSession, path), cores))
    return (
        df.repartition(cores)
        if len(sizes) < cores and sum(sizes) < cores * _SMALL_INPUT_BYTES_PER_CORE
        else df
    )


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of the input table ``name`` under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read an input table and validate its schema. Set ``spread`` to repartition small inputs for costly row work."""
    path = get_table_path(data_dir, name)
    df = schemas.enforce_schema(
        spark.read.parquet(path), schemas.TABLE_SCHEMAS[name], name
    )
    return repartition_small_input(df, path) if spread else df


def cluster_by_period(df: DataFrame, key: str) -> DataFrame:
    """Range-partition by ``period`` and ``key``, so a small period yields one file and a large one spans many tasks."""
    return df.repartitionByRange(get_shuffle_partitions(df.sparkSession), "period", key)


def write_partitioned_by_period(clustered_df: DataFrame, path: str) -> None:
    """Write a new table partitioned by ``period``. Expects the output of :func:`cluster_by_period`."""
    clustered_df.write.partitionBy("period").parquet(path)


def restage_by_period(clustered_df: DataFrame, path: str) -> DataFrame:
    """Write the table with :func:`write_partitioned_by_period` and read it back with its original schema."""
    write_partitioned_by_period(clustered_df, path)
    return clustered_df.sparkSession.read.schema(clustered_df.schema).parquet(path)
