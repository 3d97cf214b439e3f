"""Test tokenization and span hashing against regex-based reference tokenizers."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from newsloom.llm import texts
from newsloom.llm.texts import TokenizedTexts
from tests.llm.corpora import alphanumeric_words, lower_ascii, spaced_words

TEXTS = st.lists(st.text("aAbé😀1 \t\n\x0b\x1c\x85 _-", max_size=20), max_size=6)


def get_words_per_text(tokenized):
    words = tokenized.vocabulary.take(tokenized.codes).to_pylist()
    return [
        words[start:end] for start, end in zip(tokenized.bounds, tokenized.bounds[1:])
    ]


@settings(max_examples=200, deadline=None, database=None)
@given(TEXTS)
def test_tokenization_rules_match_reference_regexes(column):
    def tokenize(rule):
        return get_words_per_text(
            TokenizedTexts.split(pa.array(column, pa.string()), rule)
        )

    assert tokenize(texts.SPACED) == [spaced_words(text) for text in column]
    assert tokenize(texts.SPACED_LOWER) == [
        spaced_words(lower_ascii(text)) for text in column
    ]
    assert tokenize(texts.ALPHANUMERIC) == [alphanumeric_words(text) for text in column]


@settings(max_examples=200, deadline=None, database=None)
@given(TEXTS, TEXTS, st.integers(1, 4))
def test_span_hashes_are_equal_iff_words_are_equal(first_column, second_column, width):
    seen = set()
    for column in (first_column, second_column):
        tokenized = TokenizedTexts.split(pa.array(column, pa.string()), texts.SPACED)
        _, starts, ends = tokenized.windows(width, short_texts=True)
        windows = [
            tuple(words[start : start + width])
            for words in map(spaced_words, column)
            for start in range(max(len(words) - width + 1, bool(words)))
        ]
        seen.update(zip(windows, tokenized.span_hashes(starts, ends), strict=True))
    assert (
        len(seen)
        == len({window for window, _ in seen})
        == len({span_hash for _, span_hash in seen})
    )


def test_slice_by_budget_covers_input_without_splitting_elements():
    assert list(texts.slice_by_budget(np.array([4, 4, 4, 30, 0, 1]), 10)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 6),
    ]
    assert list(texts.slice_by_budget(np.zeros(0, int), 10)) == []


def test_replaces_invalid_utf8_bytes(spark):
    malformed_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS string) AS text")
    assert texts.select_id_and_text(malformed_df).first() == (1, "a�b")
