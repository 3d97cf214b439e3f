"""Extract article records from pages in one scan, with one parse per page and no shuffle.

Malformed pages never fail the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    get,
    length,
    lit,
    size,
    struct,
    when,
)

from newsloom.functions import jsonld
from newsloom.functions.dates import parse_iso_date, parse_zoned_date
from newsloom.functions.markup import ElementQuery, extract_elements
from newsloom.functions.text import delete_line_feeds, drop_before_last, drop_from_last
from newsloom.operators.pages import (
    PARAGRAPH_QUERY,
    body_bytes,
    body_text,
    parse,
    with_parsed,
)
from newsloom.profiles import (
    PROFILES,
    JsonLdProfile,
    MetaProfile,
    Profile,
    get_profile_value,
    matches_profiles,
)

# Placeholder values for fields that are missing from the page.
NO_AUTHOR = "No author found"
NO_TITLE = "No title found"
NO_DATE = "No date found"

# Reasons that mark a page as invalid (rejected) rather than out of scope (filtered).
REJECTION_REASONS = (
    "broken_json",
    "bad_author",
    "bad_date",
    "null_headline",
    "oversized",
)

_JSONLD_QUERIES = {
    "script": ElementQuery(jsonld.SCRIPT_SELECTOR, text="raw", first=True)
}


def _build_meta_queries(profile: MetaProfile) -> dict[str, ElementQuery]:
    return {
        "title": ElementQuery(profile.title, ("content",), first=True),
        "author": ElementQuery(profile.author, ("content",), first=True),
        "date": ElementQuery(profile.date, ("content",), first=True),
        "paywall": ElementQuery(profile.paywall, first=True),
    }


def _to_struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


def _with_expensive_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column through a generator so that it is evaluated only once.

    Predicate pushdown through a projection duplicates the expression, but a generator blocks the pushdown.
    """
    return df.withColumn(name, explode(array(value)))


def _read_jsonld(df: DataFrame, column: str) -> DataFrame:
    """Replace the parsed page in ``column`` with the fields of its JSON-LD script."""
    page = col(column)
    script = get(page["script"], 0)["text"]
    parsed = _to_struct(
        script=script,
        object=jsonld.parse_strict_object(script),
        authors=jsonld.get_typed_value(script, "author"),
    )
    fields = _to_struct(
        state=when(page["script"].isNull(), "no_script")
        .when(page["object"].isNull(), "broken")
        .otherwise("ok"),
        author=jsonld.extract_first_author(page["authors"], NO_AUTHOR),
        **{
            name: jsonld.field(page["script"], page["object"], key)
            for name, key in jsonld.FIELD_KEYS.items()
        },
    )
    return _with_expensive_column(
        _with_expensive_column(df, column, parsed), column, fields
    )


def _extract_meta_tags(page: Column) -> dict[str, Column]:
    title, author, date = (
        get(page[name], 0)["content"] for name in ("title", "author", "date")
    )
    return {
        "title": delete_line_feeds(coalesce(title, lit(NO_TITLE))),
        "author": delete_line_feeds(coalesce(author, lit(NO_AUTHOR))),
        "date": when(date.isNull(), NO_DATE).otherwise(parse_zoned_date(date)),
        "paywalled": size(page["paywall"]) > 0,
    }


def read_jsonld_fields(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with a ``fields`` struct: the state, author and raw values of the first JSON-LD script."""
    return _read_jsonld(parse(pages, **_JSONLD_QUERIES), "page").withColumnRenamed(
        "page", "fields"
    )


def read_meta_fields(pages: DataFrame, profile: MetaProfile) -> DataFrame:
    """Replace ``html`` with ``title``, ``author``, ``date`` (null if malformed) and ``paywalled``."""
    return (
        parse(pages, **_build_meta_queries(profile))
        .withColumns(_extract_meta_tags(col("page")))
        .drop("page")
    )


def _build_jsonld_draft(fields: Column, profile: JsonLdProfile) -> dict[str, Column]:
    date = parse_iso_date(fields["published"])
    reason = (
        when(fields["state"] == "no_script", "no_script")
        .when(fields["state"] == "broken", "broken_json")
        .when(
            fields["section"].isNull()
            | ~fields["section"].isin(list(profile.sections)),
            "other_section",
        )
        .when(fields["body"].isNull() | (fields["body"] == ""), "empty_body")
        .when(fields["author"].isNull(), "bad_author")
        .when(date.isNull(), "bad_date")
        .when(fields["headline"].isNull(), "null_headline")
        .otherwise("ok")
    )
    return dict(
        reason=reason,
        date=date,
        author=delete_line_feeds(fields["author"]),
        title=delete_line_feeds(fields["headline"]),
        type=delete_line_feeds(fields["section"]),
        url=fields["url"],
        body=fields["body"],
    )


def _build_meta_draft(page: Column, profile: MetaProfile) -> dict[str, Column]:
    tags = _extract_meta_tags(page)
    paragraphs = page["paragraphs"]
    within_size_limit = (
        body_bytes(paragraphs, profile.start_marker) <= profile.max_body_bytes
    )
    reason = (
        when(size(paragraphs["elements"]) == 0, "no_paragraphs")
        .when(tags["paywalled"], "paywalled")
        .when(tags["date"].isNull(), "bad_date")
        .when(~within_size_limit, "oversized")
        .otherwise("ok")
    )
    return dict(
        reason=reason,
        date=tags["date"],
        author=tags["author"],
        title=tags["title"],
        type=delete_line_feeds(lit(profile.type_label)),
        url=col("url"),
        body=when(within_size_limit, body_text(paragraphs, profile.start_marker)),
    )


def _with_drafts(
    pages: DataFrame, profiles: Sequence[Profile], with_body: bool
) -> DataFrame:
    """Replace ``html`` with a ``draft`` struct: the reason code and untrimmed fields, using each row's profile."""
    page_columns = {profile: f"_page_{index}" for index, profile in enumerate(profiles)}

    def parse_html(profile: Profile) -> Column:
        html = when(col("profile") == profile.name, col("html"))
        if isinstance(profile, JsonLdProfile):
            return extract_elements(html, **_JSONLD_QUERIES)
        return extract_elements(
            html, paragraphs=PARAGRAPH_QUERY, **_build_meta_queries(profile)
        )

    def build_draft(profile: Profile) -> Column:
        build_fields = (
            _build_jsonld_draft
            if isinstance(profile, JsonLdProfile)
            else _build_meta_draft
        )
        fields = build_fields(col(page_columns[profile]), profile)
        return _to_struct(
            **(fields if with_body else fields | {"body": lit(None).cast("string")})
        )

    df = with_parsed(
        pages, {column: parse_html(profile) for profile, column in page_columns.items()}
    )
    df = df.withColumn(
        "_answered",
        get_profile_value(profiles, lambda p: col(page_columns[p]).isNotNull()),
    )
    for profile, column in page_columns.items():
        if isinstance(profile, JsonLdProfile):
            df = _read_jsonld(df, column)
    df = _with_expensive_column(
        df, "draft", when(col("_answered"), get_profile_value(profiles, build_draft))
    )
    return df.drop("_answered", *page_columns.values())


def classify_pages(
    pages: DataFrame, profiles: Sequence[Profile] = PROFILES, with_body: bool = True
) -> DataFrame:
    """Classify pages (``url``, ``profile``, ``html``, ...) by their profile's rules, dropping rows of other profiles.

    ``html`` is replaced with:

    - ``outcome``: ``kept``, ``filtered`` (out of scope) or ``rejected`` (invalid), and its ``reason``;
    - ``body``: the untrimmed text, or null if the page is filtered or ``with_body`` is False;
    - ``details``: ``(date, author, title, type, url)`` if the page is kept.

    Filters take precedence over rejections, so an out-of-scope page with a bad date is filtered, not rejected.
    """
    draft = col("draft")
    reason = coalesce(draft["reason"], lit("no_response"))
    outcome = (
        when(reason == "ok", "kept")
        .when(reason.isin(*REJECTION_REASONS), "rejected")
        .otherwise("filtered")
    )
    output_columns = {
        "outcome": outcome,
        "reason": reason,
        "body": when(outcome != "filtered", draft["body"]),
        "details": when(reason == "ok", draft.dropFields("reason", "body")),
    }
    return (
        _with_drafts(pages.where(matches_profiles(profiles)), profiles, with_body)
        .withColumns(output_columns)
        .drop("draft")
    )


def with_records(
    classified_pages: DataFrame, profiles: Sequence[Profile] = PROFILES
) -> DataFrame:
    """Replace ``details`` from :func:`classify_pages` with a ``record`` struct that adds the trimmed ``txt``."""
    front_trimmed = get_profile_value(
        profiles, lambda profile: drop_before_last(col("body"), profile.script_end)
    )
    txt = get_profile_value(
        profiles, lambda profile: drop_from_last(col("_rest"), profile.trailer)
    )
    record = col("details").withField("txt", txt)
    return (
        classified_pages.withColumn("_rest", front_trimmed)
        .withColumn("record", record)
        .drop("details", "_rest")
    )


def extract_articles(
    pages: DataFrame, profiles: Sequence[Profile] = PROFILES
) -> DataFrame:
    """Replace ``html`` with ``outcome``, ``reason``, ``body`` and ``record`` (null unless the page is kept)."""
    return with_records(classify_pages(pages, profiles), profiles)


def kept(classified_pages: DataFrame) -> DataFrame:
    """Return the classified pages that produce an article record."""
    return classified_pages.where(col("outcome") == "kept")


def get_rejected_pages(classified_pages: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the rejected pages as rows for a quarantine table."""
    return classified_pages.where(col("outcome") == "rejected").select(
        "fetch_id", "profile", "url", "reason", *extra_columns
    )


def measure_trimming(bodies: DataFrame, profile: Profile) -> DataFrame:
    """Replace ``body`` with ``txt``, the raw length ``n_raw`` and the lengths removed, ``n_front`` and ``n_back``."""
    trimmed = bodies.withColumn(
        "_rest", drop_before_last(col("body"), profile.script_end)
    )
    trimmed = trimmed.withColumn("txt", drop_from_last(col("_rest"), profile.trailer))
    raw_len, rest_len, txt_len = (length(column) for column in ("body", "_rest", "txt"))
    return trimmed.withColumns(
        {"n_raw": raw_len, "n_front": raw_len - rest_len, "n_back": rest_len - txt_len}
    ).drop("body", "_rest")
