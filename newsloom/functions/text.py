"""Text tokenisation and cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    substring,
    substring_index,
    when,
)

# Java's \w is ASCII-only, and its Unicode variant matches combining marks but not numbers such as a superscript 2.
WORD_PATTERN = r"[\p{L}\p{N}_]+"
# Unicode whitespace, including no-break spaces. Spark's trim removes only U+0020 by default.
_WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def words(text: Column | str) -> Column:
    """Tokenise text into maximal runs of Unicode letters, numbers and underscores, preserving case."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def strip_whitespace(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(_WHITESPACE))


def delete_line_feeds(text: Column) -> Column:
    """Delete line feeds without inserting a space. Carriage returns are preserved."""
    return replace(text, lit("\n"), lit(""))


def _substring_from_last(text: Column, marker: str) -> Column:
    return concat(lit(marker), substring_index(text, marker, -1))


def drop_before_last(text: Column, marker: str) -> Column:
    """Drop the text before the last ``marker``, keeping the marker. Used to strip leftover script from articles."""
    return (
        when(text.contains(marker), _substring_from_last(text, marker)).otherwise(text)
        if marker
        else text
    )


def drop_from_last(text: Column, marker: str) -> Column:
    """Truncate the text at the last ``marker``, unless the result would be empty. Used to strip article footers."""
    prefix_length = length(text) - length(_substring_from_last(text, marker))
    return when(
        text.contains(marker) & (prefix_length > 0), substring(text, 1, prefix_length)
    ).otherwise(text)
