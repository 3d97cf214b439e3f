"""Slow, single-process reference implementation of page extraction and crawling, using standard library parsers."""

import json
import re
from collections import Counter, namedtuple
from datetime import datetime, timedelta
from functools import cache, cached_property
from html.parser import HTMLParser

import pyarrow.parquet as pq

Record = namedtuple("Record", "date author title type url txt")
Link = namedtuple("Link", "host profile period index_url pos url")
REJECTION_REASONS = ("broken_json", "bad_author", "bad_date", "null_headline")


def words(text):
    return re.findall(r"\w+", text or "")


def top_ten_words(texts):
    counts = Counter(word for text in texts for word in words(text))
    return [
        (rank, *pair)
        for rank, pair in enumerate(
            sorted(counts.items(), key=lambda p: (-p[1], p[0]))[:10], 1
        )
    ]


class Node:
    def __init__(self, tag, attrs):
        self.tag = tag
        self.attrs = {name: value or "" for name, value in attrs}
        self.children = []

    def all(self, tag, css_class=None, **attrs):
        matches = []
        for child in self.children:
            if isinstance(child, Node):
                classes = [None, *child.attrs.get("class", "").split()]
                if (
                    child.tag == tag
                    and css_class in classes
                    and attrs.items() <= child.attrs.items()
                ):
                    matches.append(child)
                matches += child.all(tag, css_class, **attrs)
        return matches

    def first(self, tag, css_class=None, **attrs):
        return next(iter(self.all(tag, css_class, **attrs)), Node(None, []))

    def runs(self):
        for child in self.children:
            if isinstance(child, str):
                yield child
            elif child.tag not in ("script", "style"):
                yield from child.runs()

    def text(self):
        return "".join(self.runs())

    def stripped(self):
        return "".join(text_node.strip() for text_node in self.runs())

    def hrefs(self, css_class=None):
        return [
            anchor.attrs["href"]
            for anchor in self.all("a", css_class)
            if "href" in anchor.attrs
        ]


class TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.path = [Node(None, [])]

    def handle_starttag(self, tag, attrs):
        node = Node(tag, attrs)
        self.path[-1].children.append(node)
        if tag not in ("meta", "link", "br", "img", "hr", "input"):
            self.path.append(node)

    def handle_endtag(self, tag):
        depths = [depth for depth, node in enumerate(self.path) if node.tag == tag]
        if depths:
            del self.path[depths[-1] :]
        self.handle_comment("")

    def handle_comment(self, data):
        self.path[-1].children.append(Node(None, []))

    handle_decl = handle_pi = unknown_decl = handle_comment

    def parse_comment(self, start, report=True):
        """Find the end of a comment per the HTML standard, which some versions of html.parser do not follow."""
        terminators = [
            (self.rawdata.find(delimiter, start + offset), len(delimiter))
            for delimiter, offset in (("-->", 2), ("--!>", 4))
        ]
        self.handle_comment("")
        return min(
            (pos + length for pos, length in terminators if pos >= 0),
            default=len(self.rawdata),
        )

    def handle_data(self, data):
        siblings = self.path[-1].children
        siblings.append(
            siblings.pop() + data
            if siblings and isinstance(siblings[-1], str)
            else data
        )


@cache
def tree(html):
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.path[0]


def trim_body_in_stages(body):
    _, marker, tail = body.rpartition("});")
    remainder = marker + tail
    return remainder, remainder.rpartition("Editors' Recommendations")[0] or remainder


def parse_jsonld(html):
    script = tree(html).first("script", type="application/ld+json")
    if not script.tag:
        return "no_script", None
    try:
        value = json.loads(script.text(), parse_constant=int)
    except ValueError:
        return "broken", None
    return ("ok", value) if isinstance(value, dict) else ("broken", None)


def get_json_text(document, key):
    value = document.get(key, "")
    return (
        value
        if value is None or isinstance(value, str)
        else json.dumps(value, separators=(",", ":"))
    )


def parse_day(value, pattern):
    try:
        return (
            datetime.fromisoformat(value).strftime("%Y/%m/%d")
            if re.fullmatch(pattern, value or "")
            else None
        )
    except ValueError:
        return None


def _assess_jsonld_page(html):
    status, document = parse_jsonld(html)
    if status != "ok":
        return {"broken": "broken_json"}.get(status, status), None
    keys = ("articleSection", "articleBody", "headline", "url", "datePublished")
    section, body, title, url, published = (
        get_json_text(document, key) for key in keys
    )
    match document.get("author") or [{"name": "No author found"}]:
        case [dict() as first_author, *_]:
            name = first_author.get("name", "")
        case _:
            name = None
    day = parse_day(published, r"\d{4}-\d\d-\d\d.*")
    failures = {
        "other_section": section not in ("news", "politics"),
        "empty_body": not body,
        "bad_author": not isinstance(name, str),
        "bad_date": not day,
        "null_headline": title is None,
    }
    if any(failures.values()):
        return next(filter(failures.get, failures)), None
    return "ok", Record(
        day,
        name.strip().replace("\n", ""),
        title.replace("\n", ""),
        section,
        url,
        trim_body_in_stages(body)[1],
    )


def parse_meta_tags(html):
    page = tree(html)
    title = page.first("meta", property="og:title").attrs.get(
        "content", "No title found"
    )
    author = page.first("meta", name="author").attrs.get("content", "No author found")
    created = page.first("meta", itemprop="dateCreated").attrs.get("content")
    day = (
        "No date found"
        if created is None
        else parse_day(created, r"[\d-]{10}T[\d:]{8}(Z|[+-]\d\d:?\d\d)")
    )
    paywalled = bool(
        page.all("a", "ProPill-proPillLink", **{"data-type": "pro-button"})
    )
    return title.replace("\n", ""), author.replace("\n", ""), day, paywalled


def parse_paragraphs(html):
    paragraphs = tree(html).all("p")
    marker_positions = [
        pos for pos, p in enumerate(paragraphs) if p.attrs.get("id") == "MainContent"
    ]
    start = min(marker_positions, default=len(paragraphs))
    return [
        (pos, p.stripped(), pos > start and pos not in marker_positions)
        for pos, p in enumerate(paragraphs)
    ]


def _assess_meta_page(html, url):
    title, author, day, paywalled = parse_meta_tags(html)
    failures = {
        "no_paragraphs": not parse_paragraphs(html),
        "paywalled": paywalled,
        "bad_date": not day,
    }
    if any(failures.values()):
        return next(filter(failures.get, failures)), None
    body = extract_untrimmed_body(html, "meta")
    return "ok", Record(
        day, author, title, "Business Article", url, trim_body_in_stages(body)[1]
    )


def extract_untrimmed_body(html, profile):
    if profile == "jsonld":
        status, document = parse_jsonld(html)
        return get_json_text(document, "articleBody") if status == "ok" else None
    return "\n".join(
        text for _, text, in_body in parse_paragraphs(html) if in_body and text
    )


def stored_record(row):
    metadata = row.metadata or {}
    return Record(
        row.date, *map(metadata.get, ("author", "title", "type", "url")), row.txt
    )


def get_record_month(record):
    """Return the record's month as ``YYYY/MM``, or ``None`` if its date is invalid."""
    day = parse_day(
        (record.date or "").replace("-", "?").replace("/", "-"), r"\d{4}-\d\d-\d\d"
    )
    return day and day[:7]


def assess_fetch(fetch, profile=None):
    """Return ``(reason, record)`` for a fetch. The record is ``None`` unless the reason is ``"ok"``."""
    if fetch.html is None:
        return "no_response", None
    return (
        _assess_jsonld_page(fetch.html)
        if (profile or fetch.profile) == "jsonld"
        else _assess_meta_page(fetch.html, fetch.url)
    )


def extract_listed_links(html, profile):
    page = tree(html)
    return (
        page.first("main", "MonthPage").hrefs()
        if profile == "jsonld"
        else page.hrefs("SiteMapArticleList-link")
    )


def extract_followed_links(html, profile):
    return extract_listed_links(html, profile)[: 50 if profile == "jsonld" else None]


def get_answered_fetches(fetches, *profiles):
    """Return the fetches that have a response, deduplicated by fetch ID and sorted oldest first."""
    fetches_by_id = {
        f.fetch_id: f
        for f in fetches
        if f.html is not None and (not profiles or f.profile in profiles)
    }
    return sorted(fetches_by_id.values(), key=lambda f: (f.fetched_at, f.fetch_id))


class ReferenceTables:
    """Loads a directory's tables as lists of named tuples and derives the expected crawl results."""

    def __init__(self, data_dir):
        self.folder = data_dir

    def __getattr__(self, name):
        if name.startswith("_"):
            raise AttributeError(name)
        table = pq.read_table(f"{self.folder}/{name}.parquet")
        row_type = namedtuple(name, table.column_names)
        setattr(self, name, [row_type(**row) for row in table.to_pylist()])
        return getattr(self, name)

    @cached_property
    def current_indexes(self):
        return {fetch.url: fetch for fetch in get_answered_fetches(self.index_pages)}

    @cached_property
    def current_articles(self):
        return {fetch.url: fetch for fetch in get_answered_fetches(self.article_pages)}

    @cached_property
    def kept(self):
        """``(fetch, record)`` for every accepted row, including duplicates, oldest first."""
        fetches = sorted(self.article_pages, key=lambda f: (f.fetched_at, f.fetch_id))
        return [
            (f, record)
            for f in fetches
            if f.profile in ("jsonld", "meta") and (record := assess_fetch(f)[1])
        ]

    @cached_property
    def periods(self):
        periods = set()
        for host, profile, start_date, end_date in self.sites:
            for day in (
                start_date + timedelta(n)
                for n in range((end_date - start_date).days + 1)
            ):
                if profile == "jsonld":
                    month = f"{day:%Y/%B}".lower()
                    periods.add(
                        (
                            host,
                            profile,
                            day.replace(day=1),
                            f"https://{host}/archive/articles/{month}",
                        )
                    )
                elif profile == "meta":
                    periods.add(
                        (
                            host,
                            profile,
                            day,
                            f"https://{host}/site-map/articles/{day:%Y/%B}/{day.day}/",
                        )
                    )
        return periods

    @cached_property
    def links(self):
        return [
            Link(host, profile, period, index_url, pos, url)
            for host, profile, period, index_url in self.periods
            if index_url in self.current_indexes
            for pos, url in enumerate(
                extract_followed_links(self.current_indexes[index_url].html, profile)
            )
        ]

    @cached_property
    def linked_pages(self):
        """``(fetch, link profile, reason)`` for each page targeted by a followed link."""
        page_profile_pairs = {
            (self.current_articles.get(link.url), link.profile) for link in self.links
        }
        return [
            (page, profile, assess_fetch(page, profile)[0])
            for page, profile in page_profile_pairs
            if page
        ]

    @cached_property
    def crawled(self):
        link_page_pairs = [
            (link, self.current_articles[link.url])
            for link in self.links
            if link.url in self.current_articles
        ]
        return [
            (link, record)
            for link, page in link_page_pairs
            if (record := assess_fetch(page, link.profile)[1])
        ]
