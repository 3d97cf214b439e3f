"""Queryable views of raw pages. Pages are parsed map-side, so ``html`` is never shuffled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    get,
    inline,
    lit,
    posexplode,
    struct,
    transform,
    when,
)

from newsloom.functions import jsonld
from newsloom.functions.markup import ElementQuery, Selector, extract_elements
from newsloom.profiles import MAX_BODY_BYTES
from newsloom.session import limit_arrow_batches
from newsloom.sources.tables import cluster_by_period

# Unclosed paragraphs nest, so their total text can be quadratic in the page size. Build the text only when needed.
PARAGRAPH_QUERY = ElementQuery(Selector("p"), ("id",), text="runs")


def filter_with_response(fetches: DataFrame) -> DataFrame:
    """Keep the fetches that received a response, including HTTP error pages."""
    return fetches.where(col("html").isNotNull())


def deduplicate_fetches(df: DataFrame) -> DataFrame:
    """Deduplicate by ``fetch_id``. Apply after extraction to shuffle the results rather than whole pages."""
    return df.dropDuplicates(["fetch_id"])


def deduplicate_fetches_by_period(df: DataFrame) -> DataFrame:
    """Deduplicate fetches and cluster them by period for staging, in a single shuffle."""
    return cluster_by_period(df, "fetch_id").dropDuplicates(["period", "fetch_id"])


def with_parsed(pages: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Replace ``html`` with ``columns`` built by :func:`extract_elements`, limiting the Arrow batch size."""
    limit_arrow_batches(pages.sparkSession)
    return pages.withColumns(columns).drop("html")


def parse(pages: DataFrame, **queries: ElementQuery) -> DataFrame:
    """Replace ``html`` with a ``page`` struct of the elements that match ``queries``."""
    return with_parsed(pages, {"page": extract_elements("html", **queries)})


def first_text(elements: Column) -> Column:
    """Return the text of the first element, or ``''`` if there is none."""
    return coalesce(get(elements, 0)["text"], lit(""))


def hrefs(anchors: Column) -> Column:
    """Return the anchors' ``href`` values in document order, skipping anchors without one."""
    return array_compact(anchors["href"])


def paragraph_text(runs: Column, paragraph: Column) -> Column:
    """Build a paragraph's text from its slice of the shared text ``runs``."""
    return array_join(
        F.slice(runs, paragraph["first_run"] + 1, paragraph["n_runs"]), ""
    )


def flag_body_paragraphs(paragraphs: Column, start_marker: str | None) -> Column:
    """Add an ``in_body`` flag to each paragraph.

    The body is the non-marker paragraphs after the first one whose id is ``start_marker``, or all paragraphs if
    ``start_marker`` is None.
    """

    def flag_paragraphs(marker_position: Column) -> Column:
        def flag_paragraph(paragraph: Column, index: Column) -> Column:
            is_after_marker = (
                (marker_position > 0)
                & (index >= marker_position)
                & ~paragraph["id"].eqNullSafe(start_marker)
            )
            return paragraph.withField(
                "in_body", lit(True) if start_marker is None else is_after_marker
            )

        return transform(paragraphs["elements"], flag_paragraph)

    # Bind the marker position as a lambda variable so it is computed once per page rather than once per paragraph.
    return transform(
        array(array_position(paragraphs["elements"]["id"], start_marker or "")),
        flag_paragraphs,
    )[0]


def _filter_body_paragraphs(paragraphs: Column, start_marker: str | None) -> Column:
    return F.filter(
        flag_body_paragraphs(paragraphs, start_marker),
        lambda p: p["in_body"] & (p["n_runs"] > 0),
    )


def body_bytes(paragraphs: Column, start_marker: str | None) -> Column:
    """Compute the size of :func:`body_text` in bytes without building the text."""
    return aggregate(
        _filter_body_paragraphs(paragraphs, start_marker),
        lit(-1).cast("bigint"),
        lambda acc, p: acc + p["n_bytes"] + 1,
    )


def body_text(paragraphs: Column, start_marker: str | None) -> Column:
    """Join the non-empty body paragraphs with newlines."""
    texts = transform(
        _filter_body_paragraphs(paragraphs, start_marker),
        lambda p: paragraph_text(paragraphs["runs"], p),
    )
    return array_join(texts, "\n")


def extract_first_texts(pages: DataFrame, **selectors: Selector) -> DataFrame:
    """Extract one column per named selector, containing the unstripped text of its first match or ``''``."""
    parsed = parse(
        pages,
        **{
            name: ElementQuery(selector, text="raw", first=True)
            for name, selector in selectors.items()
        },
    )
    return parsed.withColumns(
        {name: first_text(col("page")[name]) for name in selectors}
    ).drop("page")


def extract_paragraph_rows(pages: DataFrame, start_marker: str) -> DataFrame:
    """Return ``(fetch_id, pos, text, in_body)`` for every paragraph of the deduplicated fetches."""
    parsed = deduplicate_fetches(parse(pages, paragraphs=PARAGRAPH_QUERY))
    exploded = posexplode(
        flag_body_paragraphs(col("page.paragraphs"), start_marker)
    ).alias("pos", "paragraph")
    text = paragraph_text(col("runs"), col("paragraph")).alias("text")
    paragraphs = parsed.select("fetch_id", "page.paragraphs.runs", exploded)
    return paragraphs.select("fetch_id", "pos", text, "paragraph.in_body")


def extract_element_rows(pages: DataFrame) -> DataFrame:
    """Return ``(fetch_id, kind, pos, name, value)`` for each anchor, meta tag, paragraph and JSON-LD script.

    Fetches are deduplicated.
    """
    parsed = parse(
        pages,
        a=ElementQuery(Selector("a"), ("class", "href")),
        meta=ElementQuery(
            Selector("meta"), ("property", "name", "itemprop", "content")
        ),
        p=PARAGRAPH_QUERY,
        jsonld=ElementQuery(jsonld.SCRIPT_SELECTOR, text="raw"),
    )

    def normalize_elements(
        kind: str,
        field_path: str,
        name_attrs: tuple[str, ...],
        value_field: str | None = None,
    ) -> Column:
        def to_struct(element: Column, pos: Column) -> Column:
            name = coalesce(
                *(element[attribute] for attribute in name_attrs),
                lit(None).cast("string"),
            )
            fields = {
                "kind": lit(kind),
                "pos": pos,
                "name": name,
                "value": lit(None),
                "paragraph": lit(None),
            }
            fields |= (
                {"value": element[value_field]}
                if value_field
                else {"paragraph": element}
            )
            return struct(*(column.alias(field) for field, column in fields.items()))

        return transform(f"page.{field_path}", to_struct)

    elements = concat(
        normalize_elements("a", "a", ("class",), "href"),
        normalize_elements("meta", "meta", ("property", "name", "itemprop"), "content"),
        normalize_elements("p", "p.elements", ("id",)),
        normalize_elements("jsonld", "jsonld", (), "text"),
    )
    value = coalesce("value", paragraph_text(col("runs"), col("paragraph"))).alias(
        "value"
    )
    rows = deduplicate_fetches(parsed).select(
        "fetch_id", "page.p.runs", inline(elements)
    )
    return rows.select("fetch_id", "kind", "pos", "name", value)


def preview_extraction(
    pages: DataFrame, container: Selector, title: Selector, start_marker: str | None
) -> DataFrame:
    """Extract ``title``, ``links`` and untrimmed ``txt`` from any site's pages, for testing selectors on a new site.

    Text that is too large for a Spark row is returned as null rather than truncated.
    """
    parsed = parse(
        pages,
        title=ElementQuery(title, text="raw", first=True),
        anchors=ElementQuery(Selector("a"), ("href",), within=container),
        paragraphs=PARAGRAPH_QUERY,
    )
    paragraphs = col("page.paragraphs")
    columns = {
        "title": first_text(col("page.title")),
        "links": hrefs(col("page.anchors")),
        "txt": when(
            body_bytes(paragraphs, start_marker) <= MAX_BODY_BYTES,
            body_text(paragraphs, start_marker),
        ),
    }
    return parsed.withColumns(columns).drop("page")
