"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
)

from newsloom.operators.skew import lookup
from newsloom.storage import IterationCheckpoints


def _find_min_neighbours(
    edges: DataFrame, checkpoints: IterationCheckpoints
) -> tuple[DataFrame, bool]:
    """Return the minimum of each node and its neighbours as ``lowest``, and whether the graph converged to stars."""
    endpoints = edges.select(explode(array("node", "parent")).alias("node"), "parent")
    min_neighbours = endpoints.groupBy("node").agg(
        F.min("parent").alias("lowest"), count("*").alias("degree")
    )
    n_unconverged = count_if((col("lowest") < col("node")) & (col("degree") > 1))
    min_neighbours, metrics = checkpoints.write(min_neighbours, tangled=n_unconverged)
    return min_neighbours, not metrics["tangled"]


def _large_star(edges: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    """Replace each edge's parent with the minimum node in that parent's neighbourhood."""
    parents = min_neighbours.select(col("node").alias("parent"), "lowest")
    return lookup(edges, parents, ["parent"]).select(
        "node", col("lowest").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its other parents to its minimum parent."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("lowest"))
    other_parents = (
        edges.join(min_parents, "node")
        .where(col("parent") != col("lowest"))
        .select("parent", "lowest")
    )
    return min_parents.union(other_parents).toDF("node", "parent")


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component, given an edge list of two integer columns.

    Roots, null nodes and nodes with only self-loops are omitted. The number of iterations is logarithmic in the
    component size. Each iteration is checkpointed to shared storage, and nothing is collected to the driver.
    """
    edges = edge_list.select(
        greatest(*edge_list.columns).alias("node"),
        least(*edge_list.columns).alias("parent"),
    )
    edges = edges.where(col("node") != col("parent"))
    checkpoints = IterationCheckpoints("stars", keep=2)
    while True:
        edges, _ = checkpoints.write(edges.distinct())
        min_neighbours, converged = _find_min_neighbours(edges, checkpoints)
        if converged:
            return edges.withColumnRenamed("parent", "root")
        edges = _small_star(_large_star(edges, min_neighbours))


def relabel(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their roots from :func:`connected_components`."""
    joined = lookup(
        df,
        roots.select(col("node").alias(column), col("root").alias("_root")),
        [column],
        "left",
    )
    return joined.withColumn(column, coalesce("_root", column)).select(*df.columns)
