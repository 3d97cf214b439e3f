"""Test the positional index against a brute-force n-gram scan of every document."""

from collections import defaultdict

import pytest

from newsloom.llm import positional_index
from newsloom.llm.decontamination import detect_contamination
from newsloom.llm.positional_index import PositionalIndex
from tests.compare import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    alphanumeric_words,
    documents,
    generate_text,
    with_clashing_columns,
)

QUESTION = (
    "Which of the following planets has the most moons, and by how many does it lead?"
)
ROWS = [
    *enumerate(
        [*EDGE_CASE_TEXTS, *(generate_text(n * 3, n, vocabulary=4) for n in range(30))]
    )
]
ROWS += [
    (50, f"{generate_text(40_000, 1)} {QUESTION.upper()}"),
    (51, QUESTION[:50]),
    (52, QUESTION[50:]),
    (None, QUESTION),
]
ROWS += [(53, f"{QUESTION} -- {QUESTION}")] * 2
ITEMS = [(n, generate_text(4 + n, 100 + n, vocabulary=4)) for n in range(12)]
ITEMS += [
    (20, QUESTION),
    (20, QUESTION),
    (21, "One!"),
    (21, "日本語"),
    (None, "12 34"),
    (22, None),
    (23, ""),
    (24, "?"),
]


def create_benchmark_df(spark, items):
    return with_clashing_columns(
        spark.createDataFrame(items, "item_id bigint, text string")
    )


def get_ngrams(text, ngram_size):
    words = alphanumeric_words(text)
    return {
        tuple(words[start : start + ngram_size])
        for start in range(max(len(words) - ngram_size + 1, bool(words)))
    }


def brute_force_contamination(rows, items, ngram_size):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        for ngram in get_ngrams(text, ngram_size):
            item_ids_by_ngram[ngram].add(item_id)
    for doc_id, text in rows:
        words = alphanumeric_words(text)
        matched_positions = set()
        matched_item_ids = set()
        for length in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - length + 1):
                if (ngram := tuple(words[start : start + length])) in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids_by_ngram[ngram]
        yield doc_id, len(words), len(matched_positions), sorted(
            map(str, matched_item_ids - {None})
        ), bool(matched_positions)


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("index") / "postings")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(positional_index, "SEGMENT_BYTES", 500)
        PositionalIndex.build(documents(spark, ROWS), path)
    return PositionalIndex.load(spark, path)


def test_documents_can_be_reconstructed_from_postings(index):
    rows = index.postings.collect()
    terms = {
        (row.segment, position): row.term
        for row in rows
        if row.term is not None
        for position in row.positions
    }
    reconstructed = [
        (doc_id, [terms[row.segment, position] for position in range(start, end)])
        for row in rows
        for doc_id, start, end in zip(row.doc_ids, row.positions, row.positions[1:])
    ]
    assert sorted(reconstructed, key=repr) == sorted(
        ((doc_id, alphanumeric_words(text)) for doc_id, text in ROWS), key=repr
    )


@pytest.mark.parametrize(("width", "block_bytes"), [(10, 2**20), (5, 100), (1, 2**20)])
def test_contamination_matches_brute_force(
    spark, index, monkeypatch, width, block_bytes
):
    monkeypatch.setattr(positional_index, "ITEM_BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(positional_index, "_CANDIDATES_AT_ONCE", 200)
    assert_rows(
        detect_contamination(index, create_benchmark_df(spark, ITEMS), width),
        brute_force_contamination(ROWS, ITEMS, width),
    )


def count_min_gaps(ngram, words):
    """Return the minimum number of intervening words across all in-order matches of ``ngram`` in ``words``."""
    gaps = []
    for start in (n for n, word in enumerate(words) if word == ngram[0]):
        remaining_positions = iter(range(start, len(words)))
        positions = [
            next((n for n in remaining_positions if words[n] == word), None)
            for word in ngram
        ]
        gaps += [] if None in positions else [positions[-1] + 1 - start - len(ngram)]
    return min(gaps, default=len(words) + 99)


@pytest.mark.parametrize("slop", [1, 3])
def test_proximity_search_matches_brute_force(spark, index, slop):
    items = [*ITEMS[2:9], (20, QUESTION.replace("following ", ""))]
    actual_gaps = {}
    for match in index.search(create_benchmark_df(spark, items), 7, slop).collect():
        key = match.doc_id, int(match.item_id)
        actual_gaps[key] = min(actual_gaps.get(key, slop), match.gaps)
    expected_gaps = {
        (doc_id, item_id): min(
            count_min_gaps(ngram, words) for ngram in get_ngrams(item_text, 7)
        )
        for doc_id, words in (
            (doc_id, alphanumeric_words(text)) for doc_id, text in ROWS
        )
        for item_id, item_text in items
    }
    assert (
        actual_gaps
        == {key: gaps for key, gaps in expected_gaps.items() if gaps <= slop}
        and slop in actual_gaps.values()
    )


def test_proximity_match_span_includes_intervening_words(spark, index):
    matches = index.search(
        create_benchmark_df(spark, [(1, "which the planets")]), 10, slop=2
    ).where("doc_id = 51")
    assert_rows(matches, [(51, "1", 0, 5, 2)])


def test_handles_empty_benchmark_or_corpus(spark, index):
    assert_rows(
        detect_contamination(index, create_benchmark_df(spark, [])),
        brute_force_contamination(ROWS, [], 10),
    )
    assert (
        detect_contamination(
            PositionalIndex.build(documents(spark, [])),
            create_benchmark_df(spark, ITEMS),
        ).collect()
        == []
    )
