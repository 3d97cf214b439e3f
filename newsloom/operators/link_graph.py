"""Build and analyze the link graph of crawled pages.

The iterative algorithms use 64-bit node IDs rather than URLs, and checkpoint each iteration to shared storage.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    zeroifnull,
)

from newsloom.functions.markup import ElementQuery, Selector
from newsloom.operators.ordering import FETCH_ORDER, latest_per_key
from newsloom.operators.pages import filter_with_response, hrefs, parse
from newsloom.operators.skew import SaltedRows, lookup
from newsloom.storage import IterationCheckpoints, materialize, materialize_with_metrics

_LEVELS_PER_COMPACTION = 16


def extract_outgoing_links(fetches: DataFrame) -> DataFrame:
    """Return ``(node, url, targets)`` for each URL's latest page. Targets are distinct and exclude self-links."""
    parsed = parse(
        filter_with_response(fetches).select("url", *FETCH_ORDER, "html"),
        anchors=ElementQuery(Selector("a"), ("href",)),
    )
    targets = array_except(hrefs(col("page.anchors")), array("url"))
    latest_pages = latest_per_key(
        parsed.select("url", *FETCH_ORDER, targets.alias("targets")), ["url"]
    )
    return materialize(
        latest_pages.select(
            monotonically_increasing_id().alias("node"), "url", "targets"
        ),
        "nodes",
    )


def _build_edges(pages: DataFrame) -> DataFrame:
    """Build ``(node, target)`` edges for the links whose target is in ``pages``."""
    links = pages.select("node", explode("targets").alias("url"))
    return materialize(
        lookup(links, pages.select("url", col("node").alias("target")), ["url"]).drop(
            "url"
        ),
        "edges",
    )


def page_rank(
    pages: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Run PageRank on the output of :func:`extract_outgoing_links` and return ``(url, n_in, score)``.

    Dangling nodes distribute their score evenly. Each score is a base score common to all nodes plus the
    contributions ``received`` over incoming links, so only the contributions need a DataFrame. Scores sum to 1,
    so the base score is derived from the mass that was not propagated along links.
    """
    edges = _build_edges(pages)
    n_nodes = max(pages.count(), 1)
    weights = edges.groupBy("node").agg((damping / F.count("*")).alias("weight"))
    base_score = 1 / n_nodes
    contributions = pages.select("node", lit(0.0).alias("received")).limit(0)
    checkpoints = IterationCheckpoints("scores")
    with SaltedRows(lookup(edges, weights, ["node"]), ["node"]) as salted_edges:
        for _ in range(iterations):
            contribution_sum = F.sum(
                (base_score + zeroifnull("received")) * col("weight")
            )
            next_contributions = (
                salted_edges.lookup(contributions, "left")
                .groupBy("target")
                .agg(contribution_sum)
                .toDF("node", "received")
            )
            contributions, metrics = checkpoints.write(
                next_contributions, passed=F.sum("received")
            )
            base_score = (1 - (metrics["passed"] or 0.0)) / n_nodes
    in_degrees = edges.groupBy("target").count().toDF("node", "n_in")
    ranked = pages.join(contributions, "node", "left").join(in_degrees, "node", "left")
    return ranked.select(
        "url",
        zeroifnull("n_in").alias("n_in"),
        (base_score + zeroifnull("received")).alias("score"),
    )


def compute_depths(pages: DataFrame, seeds: DataFrame) -> DataFrame:
    """Compute ``(url, depth)`` by breadth-first search. Depth is 1 for ``seeds`` and null for unreachable pages."""
    frontier = pages.join(seeds.distinct().hint("merge"), "url", "left_semi").select(
        "node"
    )
    visited = frontier.limit(0).withColumn("depth", lit(0))
    with SaltedRows(_build_edges(pages), ["node"]) as salted_edges:
        for depth in count(1):
            level, metrics = materialize_with_metrics(
                frontier.withColumn("depth", lit(depth)), "level", n=F.count("*")
            )
            if not metrics["n"]:
                break
            visited = visited.unionByName(level)
            if depth % _LEVELS_PER_COMPACTION == 0:
                visited = materialize(visited, "reached")
            neighbors = salted_edges.lookup(level.select("node"), "left_semi").select(
                col("target").alias("node")
            )
            # Unlike an anti-join, groupBy combines the links to a popular page map-side, before the shuffle.
            by_node = neighbors.unionByName(visited, allowMissingColumns=True).groupBy(
                "node"
            )
            frontier = by_node.agg(F.min("depth").alias("depth")).where(
                col("depth").isNull()
            )
    return pages.join(visited, "node", "left").select("url", "depth")
