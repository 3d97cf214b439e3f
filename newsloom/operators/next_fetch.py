"""Forward as-of join that matches each link to the next fetch of its URL within a time limit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, desc, explode, lit, struct, when

from newsloom.functions.arithmetic import floor_divide
from newsloom.operators.skew import lookup

_SLICES_PER_WAIT = 64


def _find_next_fetch_in_slice(
    links: DataFrame, fetches: DataFrame, slice_length: int
) -> DataFrame:
    """Return each URL's distinct timestamps with ``near``, the next fetch in the same time ``slice``."""
    fetch = when(col("fetch_id").isNotNull(), struct("at", "fetch_id"))
    return (
        links.select("url", "at", lit(True).alias("is_link"))
        .unionByName(fetches.select("url", "at", "fetch_id"), allowMissingColumns=True)
        .groupBy("url", "at")
        .agg(F.max("is_link").alias("is_link"), F.min("fetch_id").alias("fetch_id"))
        .withColumn("slice", floor_divide("at", slice_length))
        .withColumn(
            "near",
            F.min(fetch).over(Window.partitionBy("url", "slice").orderBy(desc("at"))),
        )
    )


def _find_next_fetch_across_slices(events: DataFrame) -> DataFrame:
    """Return each URL's slices with ``far``, the first fetch in a later slice that may be within the time limit.

    A span covers the maximum wait, so that fetch is in the slice's own span or the next one. Each slice is
    therefore replicated into the preceding span.
    """
    slice_span = floor_divide("slice", _SLICES_PER_WAIT)
    later_slices = (
        Window.partitionBy("url", "span")
        .orderBy(desc("slice"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        events.groupBy("url", "slice")
        .agg(F.min("near").alias("first"))
        .withColumn("span", explode(array(slice_span, slice_span - 1)))
        .withColumn("far", F.min("first").over(later_slices))
        .where(col("span") == slice_span)
    )


def join_next_fetch(links: DataFrame, fetches: DataFrame, max_wait: int) -> DataFrame:
    """Join ``links`` ``(url, at, ...)`` to their next fetch ``(url, at, fetch_id)`` within ``max_wait``, as ``page``.

    Unmatched links are dropped. A range join would pair every link to a popular URL with every fetch of it.
    Instead, each distinct timestamp looks ahead within its own short time slice, and then only at the first fetch
    of each later slice. The cost is linear, and no window partition holds more than one slice of a URL's events.
    """
    events = _find_next_fetch_in_slice(
        links, fetches, max(1, -(-max_wait // _SLICES_PER_WAIT))
    )
    link_events = events.where("is_link").join(
        _find_next_fetch_across_slices(events), ["url", "slice"]
    )
    next_fetches = link_events.select(
        "url", "at", coalesce("near", "far").alias("page")
    )
    return lookup(
        links, next_fetches.where(col("page.at") - col("at") <= max_wait), ["url", "at"]
    )
