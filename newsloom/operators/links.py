"""Extract links from index pages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_size,
    coalesce,
    col,
    create_map,
    explode,
    least,
    lit,
    posexplode,
    when,
)

from newsloom.functions.markup import ElementQuery, extract_elements
from newsloom.operators.ordering import FETCH_ORDER, with_previous_row
from newsloom.operators.pages import (
    filter_with_response,
    hrefs,
    deduplicate_fetches,
    with_parsed,
)
from newsloom.profiles import PROFILES, Profile, get_profile_value, matches_profiles


def extract_link_lists(
    index_pages: DataFrame, profiles: Sequence[Profile] = PROFILES
) -> DataFrame:
    """Replace ``html`` with ``links`` (in document order, duplicates kept) and ``n_followed``, their capped count."""
    page_columns = {profile: f"_page_{index}" for index, profile in enumerate(profiles)}

    def extract_anchors(profile: Profile) -> Column:
        anchor_query = ElementQuery(
            profile.link, ("href",), within=profile.link_container
        )
        return extract_elements(
            when(col("profile") == profile.name, col("html")), anchors=anchor_query
        )

    link_cap = get_profile_value(
        profiles, lambda profile: lit(profile.link_cap).cast("int")
    )
    pages = index_pages.where(matches_profiles(profiles))
    return (
        with_parsed(
            pages,
            {
                column: extract_anchors(profile)
                for profile, column in page_columns.items()
            },
        )
        .withColumn(
            "links",
            get_profile_value(
                profiles, lambda profile: hrefs(col(page_columns[profile])["anchors"])
            ),
        )
        .withColumn(
            "n_followed", least(coalesce(array_size("links"), lit(0)), link_cap)
        )
        .drop(*page_columns.values())
    )


def extract_fetched_link_lists(
    index_pages: DataFrame, profiles: Sequence[Profile] = PROFILES
) -> DataFrame:
    """Apply :func:`extract_link_lists` to fetches with a response, deduplicate, and rename ``url`` to ``index_url``."""
    fetches = filter_with_response(index_pages).select(
        *FETCH_ORDER, col("url").alias("index_url"), "profile", "period", "html"
    )
    return deduplicate_fetches(extract_link_lists(fetches, profiles))


def explode_links(link_lists: DataFrame) -> DataFrame:
    """Explode :func:`extract_link_lists` output to one row per link, with ``pos``, ``url`` and a ``followed`` flag."""
    links = link_lists.select("*", posexplode("links").alias("pos", "url"))
    return links.withColumn("followed", col("pos") < col("n_followed")).drop(
        "links", "n_followed"
    )


def get_followed_links(link_lists: DataFrame) -> DataFrame:
    """Return the rows of :func:`explode_links` that are within each page's link cap."""
    return explode_links(link_lists).where("followed").drop("followed")


def detect_link_changes(
    index_pages: DataFrame, profiles: Sequence[Profile] = PROFILES
) -> DataFrame:
    """Return the links ``added`` or ``removed`` between consecutive successful fetches of an index page."""
    link_lists = extract_fetched_link_lists(
        index_pages.where(col("status") == 200), profiles
    )
    fetch_pairs = with_previous_row(
        link_lists.select("index_url", *FETCH_ORDER, "links"), ["index_url"]
    )
    current = col("links")
    previous = col("previous.links")
    changes = create_map(
        lit("added"),
        array_except(current, previous),
        lit("removed"),
        array_except(previous, current),
    )
    urls_by_change = fetch_pairs.select(
        "fetch_id", "index_url", explode(changes).alias("change", "urls")
    )
    return urls_by_change.select(
        "fetch_id", "index_url", explode("urls").alias("url"), "change"
    )
