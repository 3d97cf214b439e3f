"""Site profiles: link discovery and article extraction settings for each type of site."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, when

from newsloom.functions.markup import Selector

# A Spark row is limited to 2 GB, and an article row contains both the untrimmed and the trimmed text.
MAX_BODY_BYTES = 10**9


@dataclass(frozen=True, kw_only=True)
class Profile:
    """Base settings shared by all site types. ``name`` is also the articles' target collection.

    ``index_url`` may use ``{host}``, ``{year}``, ``{month}`` (march), ``{Month}`` (March) and ``{day}``.
    ``link_cap`` is the maximum number of links followed per index page; ``None`` means no limit.
    Text before the last ``script_end`` and from the last ``trailer`` on is trimmed; an empty marker trims nothing.
    """

    name: str
    period: Literal["month", "day"]
    index_url: str
    link: Selector = Selector("a")
    link_container: Selector | None = None
    link_cap: int | None = None
    script_end: str = "});"
    trailer: str = "Editors' Recommendations"

    def __post_init__(self) -> None:
        if self.period not in ("month", "day"):
            raise ValueError(f"period must be month or day, not {self.period!r}")
        if self.link_cap is not None and self.link_cap < 0:
            raise ValueError("link_cap must not be negative")


@dataclass(frozen=True, kw_only=True)
class JsonLdProfile(Profile):
    """A site with monthly archives whose pages embed the article in a JSON-LD script."""

    name: str = "jsonld"
    period: Literal["month", "day"] = "month"
    index_url: str = "https://{host}/archive/articles/{year}/{month}"
    link_container: Selector | None = Selector("main", {"class": "MonthPage"})
    link_cap: int | None = 50
    sections: tuple[str, ...] = ("news", "politics")


@dataclass(frozen=True, kw_only=True)
class MetaProfile(Profile):
    """A site with daily sitemaps whose articles are extracted from ``meta`` tags and paragraphs.

    Thousands of unclosed paragraphs can expand a small page into a body larger than ``max_body_bytes``. Such a page
    is rejected, never truncated. Lower the limit for memory-constrained executors.
    """

    name: str = "meta"
    period: Literal["month", "day"] = "day"
    index_url: str = "https://{host}/site-map/articles/{year}/{Month}/{day}/"
    link: Selector = Selector("a", {"class": "SiteMapArticleList-link"})
    title: Selector = Selector("meta", {"property": "og:title"})
    author: Selector = Selector("meta", {"name": "author"})
    date: Selector = Selector("meta", {"itemprop": "dateCreated"})
    paywall: Selector = Selector(
        "a", {"class": "ProPill-proPillLink", "data-type": "pro-button"}
    )
    start_marker: str | None = "MainContent"
    type_label: str = "Business Article"
    max_body_bytes: int = MAX_BODY_BYTES


JSONLD = JsonLdProfile()
META = MetaProfile()
PROFILES = (JSONLD, META)


def matches_profiles(profiles: Sequence[Profile]) -> Column:
    """Return a predicate that is true when the ``profile`` column matches one of ``profiles``."""
    return col("profile").isin([profile.name for profile in profiles])


def get_profile_value(
    profiles: Sequence[Profile], value_fn: Callable[[Profile], Column]
) -> Column:
    """Return ``value_fn(profile)`` for the profile matching each row's ``profile`` column, or null if none does."""
    return coalesce(
        *(
            when(col("profile") == profile.name, value_fn(profile))
            for profile in profiles
        )
    )
