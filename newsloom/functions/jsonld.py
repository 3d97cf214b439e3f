"""Read the article fields of a JSON-LD script with Spark's JSON parser."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    concat,
    from_json,
    get,
    json_object_keys,
    lit,
    regexp_replace,
    size,
    substr,
    when,
)

from newsloom.functions.markup import Selector
from newsloom.functions.text import strip_whitespace

SCRIPT_SELECTOR = Selector("script", {"type": "application/ld+json"})
# Maps article field names to their schema.org keys.
FIELD_KEYS = {
    "section": "articleSection",
    "headline": "headline",
    "published": "datePublished",
    "url": "url",
    "body": "articleBody",
}

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL = "_end_of_script"
# JSON values that count as "no author", in the format returned by get_typed_value.
_EMPTY_VALUES = ('"', "[]", "{}", "false", "0", "0.0")


def parse_strict_object(script: Column) -> Column:
    """Parse the keys in :data:`FIELD_KEYS` into a struct, or return null unless the script is exactly one JSON object.

    Duplicate keys resolve to the last value, and non-string values are returned as compact JSON text.
    ``from_json`` ignores content after the first value, so the script is wrapped in a two-element array with a
    sentinel. Trailing content is detected because the sentinel is then no longer the second element.
    """
    fields = ", ".join(f"{key}: string" for key in (*FIELD_KEYS.values(), _SENTINEL))
    wrapped = concat(lit("["), script, lit(f',{{"{_SENTINEL}":""}}]'))
    parsed = from_json(wrapped, f"array<struct<{fields}>>", _STRICT_JSON_OPTIONS)
    validated = F.filter(
        array(parsed),
        lambda items: (size(items) == 2) & get(items, 1)[_SENTINEL].isNotNull(),
    )
    return get(get(validated, 0), 0)


def _lacks_key(json: Column, key: str) -> Column:
    return ~array_contains(json_object_keys(json), key)


def field(script: Column, parsed: Column, key: str) -> Column:
    """Return a field of a :func:`parse_strict_object` result: ``''`` if the key is missing, null for JSON null."""
    return when(
        parsed.isNotNull(), coalesce(parsed[key], when(_lacks_key(script, key), ""))
    )


def get_typed_value(json: Column, key: str) -> Column:
    """Return the value of ``key`` as text, prefixing strings with a quote to distinguish ``"7"`` from ``7``."""
    marked_json = regexp_replace(json, rf'("{key}"\s*:\s*")', r'$1\\"')
    return from_json(marked_json, f"{key} string", _STRICT_JSON_OPTIONS)[key]


def extract_first_author(authors: Column, default: str) -> Column:
    """Return the first author's stripped name, given the :func:`get_typed_value` result for the ``author`` key.

    Returns ``default`` if there are no authors and ``''`` if the first author has no name. Returns null if the
    value is not a list starting with an object, or if the name is not a string.
    """
    first_author = get(from_json(authors, "array<string>"), 0)
    name = coalesce(
        get_typed_value(first_author, "name"),
        when(_lacks_key(first_author, "name"), '"'),
    )
    return when(authors.isNull() | authors.isin(*_EMPTY_VALUES), default).when(
        authors.startswith("[{") & name.startswith('"'),
        strip_whitespace(substr(name, lit(2))),
    )
