"""Extract elements from HTML that may be malformed.

Spark has no lenient HTML parser, so this step runs as a Python UDF. It only extracts page content;
all link and article rules are native Spark expressions over its output.

Elements nest as written: a new ``p`` does not close an open one, an end tag closes everything opened since
its start tag, and an unmatched end tag is ignored. Comments, scripts and styles are not parsed for elements or text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from html import unescape
from itertools import islice
from typing import Literal

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

# Characters of HTML to parse before flushing results to Arrow. Python objects use many times more memory.
_CHUNK_CHARS = 2**18
# HTML elements that never have content.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset({"script", "style"})
_LEAF_TAGS = _VOID_TAGS | _RAW_TEXT_TAGS
_TAG_NAME = r"[a-z][^\s/>]*+"
_TAG_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NUMERIC_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(init=False, unsafe_hash=True)
class Selector:
    """A tag with required attribute values. Names are case-insensitive, and ``class`` matches any of its tokens."""

    tag: str
    required: tuple[tuple[str, str], ...]

    def __init__(self, tag: str, attributes: Mapping[str, str] | None = None):
        self.tag = tag.lower()
        self.required = tuple(
            (name.lower(), value) for name, value in (attributes or {}).items()
        )

    def accepts(self, attributes: Mapping[str, str]) -> bool:
        """Return whether ``attributes`` contains all the required values."""
        for name, expected in self.required:
            value = attributes.get(name)
            if value != expected and not (
                name == "class" and value and expected in value.split()
            ):
                return False
        return True


@dataclass(frozen=True)
class ElementQuery:
    """Specifies the elements to match and the attributes and text to extract from them.

    ``text="raw"`` returns all text inside the element. This duplicates the text of nested elements, so use ``"runs"``
    for tags that may nest deeply: it returns each stripped text run between tags once, plus each element's run range.
    ``within`` limits the search to the first element matching that selector. ``first`` returns only the first match.
    """

    selector: Selector
    attributes: tuple[str, ...] = ()
    text: Literal["raw", "runs"] | None = None
    within: Selector | None = None
    first: bool = False


def _decode_entities(text: str) -> str:
    if "&" not in text:
        return text
    # Python rejects integers with thousands of digits. Truncating to eight still exceeds the maximum code point.
    return unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text))


def _compile_token_pattern(only_tags: frozenset[str] | None) -> re.Pattern:
    """Compile a regex matching a text run and the markup after it. It never backtracks, so parsing takes linear time.

    With ``only_tags``, other tags are consumed as part of the run, so the Python loop skips most of the page.
    """
    skipped_tag_pattern = ""
    if only_tags:
        tag_names = "|".join(map(re.escape, sorted(only_tags | _RAW_TEXT_TAGS)))
        skipped_tag_pattern = (
            rf"| <(?!/?(?:{tag_names})[\s/>]) /? {_TAG_NAME} {_TAG_ATTRIBUTES} >"
        )
    pattern = rf"""
        (?P<run> (?: [^<]++ | <(?![a-z/!?]) {skipped_tag_pattern} )*+ )
        (?: < (?: (?P<closing>/) | (?=(?P<raw_tag>script|style)[\s/>]) )?+ (?P<tag>{_TAG_NAME}) (?P<rest>{_TAG_ATTRIBUTES}) >
            (?(raw_tag) (?: (?<=/>) | (?P<raw_text> (?: [^<]++ | <(?!/(?P=raw_tag)[\s/>]) )*+ ) ) )
          | <!-- (?: -?> | .*? (?:--!?>|\Z) )
          | <[!?/] [^>]*+ >?
          | (?P<unfinished>.*) )"""
    return re.compile(pattern, re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII)


@dataclass(slots=True)
class _Element:
    """A parsed element spanning the page's text runs ``[start, end)``. ``end`` is ``None`` if it is never closed."""

    attributes: dict[str, str]
    raw_text: str
    start: int
    end: int | None = None

    def holds(self, other: _Element) -> bool:
        return self.start < other.start and (self.end is None or other.start < self.end)

    def text(self, runs: list[str]) -> str:
        return self.raw_text or "".join(
            map(_decode_entities, runs[self.start : self.end])
        )


def _encode_text_runs(
    elements: Iterable[_Element], attributes: Sequence[str], runs: list[str]
) -> tuple[list, list]:
    """Return ``(*attributes, first_run, n_runs, n_bytes)`` per element, and the elements' non-empty stripped runs."""
    records = []
    stripped_runs = []
    offsets = {}
    n_bytes = 0
    for element in elements:
        end = len(runs) if element.end is None else element.end
        if element.start not in offsets:
            for run_index in range(element.start, end):
                offsets[run_index] = len(stripped_runs), n_bytes
                if text := _decode_entities(runs[run_index]).strip():
                    stripped_runs.append(text)
                    n_bytes += len(text.encode())
            offsets[end] = len(stripped_runs), n_bytes
        (first_run, first_byte), (end_run, end_byte) = (
            offsets[element.start],
            offsets[end],
        )
        values = map(element.attributes.get, attributes)
        records.append((*values, first_run, end_run - first_run, end_byte - first_byte))
    return records, stripped_runs


class PageParser:
    """Evaluates a fixed list of element queries against HTML pages."""

    def __init__(self, queries: Sequence[ElementQuery]):
        self._picks = tuple(queries)
        self._tags = frozenset(
            selector.tag
            for query in queries
            for selector in (query.selector, query.within)
            if selector
        )
        needs_nesting = any(
            query.within or (query.text and query.selector.tag not in _RAW_TEXT_TAGS)
            for query in queries
        )
        self._tokens = _compile_token_pattern(None if needs_nesting else self._tags)

    def _scan(self, html: str) -> tuple[dict[str, list[_Element]], list[str]]:
        """Return the elements of each queried tag in document order, and the page's text runs."""
        elements = {tag: [] for tag in self._tags}
        runs = []
        stack = []
        open_counts = defaultdict(int)
        for (
            run,
            closing,
            _,
            tag,
            attr_text,
            raw_text,
            unfinished,
        ) in self._tokens.findall(html):
            runs.append(run + unfinished)
            tag = tag.lower()
            if tag and not closing:
                element = None
                if tag in elements:
                    attributes = {
                        name.lower(): _decode_entities(a or b or c)
                        for name, a, b, c in _ATTRIBUTE.findall(attr_text)
                    }
                    element = _Element(attributes, raw_text, len(runs))
                    elements[tag].append(element)
                stack.append((tag, element))
                open_counts[tag] += 1
                # A trailing slash makes the tag self-closing unless it is part of an unquoted attribute value.
                closing = tag in _LEAF_TAGS or (
                    attr_text[-1:] == "/" and _ATTRIBUTE.sub("_", attr_text)[-1] == "/"
                )
            while closing and open_counts[tag]:
                closed_tag, element = stack.pop()
                open_counts[closed_tag] -= 1
                if element:
                    element.end = len(runs)
                closing = closed_tag != tag
        return elements, runs

    def read(self, html: str) -> tuple:
        """Return each query's result for one page, using the schema described in :func:`extract_elements`."""
        elements, runs = self._scan(html)

        def iter_matches(selector: Selector) -> Iterator[_Element]:
            return (
                element
                for element in elements[selector.tag]
                if selector.accepts(element.attributes)
            )

        def evaluate_query(query: ElementQuery) -> list | tuple:
            matches = iter_matches(query.selector)
            if query.within:
                container = next(iter_matches(query.within), None)
                matches = filter(container.holds, matches) if container else ()
            matches = islice(matches, 1 if query.first else None)
            if query.text == "runs":
                return _encode_text_runs(matches, query.attributes, runs)
            return [
                (
                    *map(match.attributes.get, query.attributes),
                    query.text and match.text(runs),
                )
                for match in matches
            ]

        return tuple(map(evaluate_query, self._picks))


def _arrow_type(query: ElementQuery) -> pa.DataType:
    attribute_fields = [(name, pa.string()) for name in query.attributes]
    if query.text != "runs":
        return pa.list_(pa.struct([*attribute_fields, ("text", pa.string())]))
    element_type = pa.struct(
        [
            *attribute_fields,
            ("first_run", pa.int32()),
            ("n_runs", pa.int32()),
            ("n_bytes", pa.int64()),
        ]
    )
    return pa.struct(
        [("elements", pa.list_(element_type)), ("runs", pa.list_(pa.string()))]
    )


def _parse_pages(
    parser: PageParser, pages: pa.Array, arrow_type: pa.DataType
) -> pa.Array:
    """Parse a batch of complete pages, converting the results to Arrow in chunks."""
    chunks, results, n_chars = [], [], 0
    for page in pages:
        html = page.as_py()
        results.append(None if html is None else parser.read(html))
        n_chars += len(html or "")
        if n_chars >= _CHUNK_CHARS:
            chunks.append(pa.array(results, arrow_type))
            results, n_chars = [], 0
    return pa.concat_arrays([*chunks, pa.array(results, arrow_type)])


def extract_elements(html: Column | str, **queries: ElementQuery) -> Column:
    """Parse each page once into a struct with an ``array<struct<*attributes, text>>`` per named query.

    ``text="runs"`` returns ``struct<elements: array<struct<*attributes, first_run, n_runs, n_bytes>>, runs>`` instead.
    Missing attributes are null, and a null page gives a null struct. Filter pages before this step: the UDF is
    marked non-deterministic so that Catalyst never duplicates it, which also blocks predicate pushdown.
    """
    parser = PageParser(list(queries.values()))
    arrow_type = pa.struct(
        (name, _arrow_type(query)) for name, query in queries.items()
    )

    def read_pages(pages: pa.Array) -> pa.Array:
        return _parse_pages(parser, pages, arrow_type)

    return arrow_udf(read_pages, from_arrow_type(arrow_type)).asNondeterministic()(html)
