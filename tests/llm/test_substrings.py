"""Test substring deduplication against brute-force counting of sliding windows."""

from collections import Counter
from itertools import groupby

import pytest

from newsloom.llm.substrings import remove_repeated_passages
from tests.compare import assert_rows, get_query_plan
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text, spaced_words


def brute_force_substring_dedup(rows, width):
    tokenized_docs = [(doc_id, spaced_words(text)) for doc_id, text in rows]
    counts = Counter(
        tuple(words[n : n + width])
        for _, words in tokenized_docs
        for n in range(len(words) - width + 1)
    )
    for doc_id, words in tokenized_docs:
        starts = [
            n
            for n in range(len(words) - width + 1)
            if counts[tuple(words[n : n + width])] > 1
        ]
        removed = {start + offset for start in starts for offset in range(width)}
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(words)), removed.__contains__)
            if is_removed
        ]
        cleaned_text = " ".join(
            word for n, word in enumerate(words) if n not in removed
        )
        yield doc_id, len(words), len(removed), [
            (run[0], run[-1] + 1) for run in runs
        ], cleaned_text


@pytest.mark.parametrize(
    ("width", "block_bytes"), [(1, 2**22), (4, 3_000), (35, 50_000)]
)
def test_substring_dedup_matches_brute_force(spark, width, block_bytes):
    passage = generate_text(50, 1)
    texts = [
        *EDGE_CASE_TEXTS,
        passage.upper(),
        passage.replace(" ", "\t\n"),
        "again " * 40,
    ]
    texts.append(f"{generate_text(35, 2)} x {generate_text(35, 2)}")
    texts += [
        f"{generate_text(n % 7, 10 + n)} {passage} {generate_text(n % 5, 200 + n)}"
        for n in range(60)
    ]
    texts += [generate_text(n, n, vocabulary=6) for n in range(40)] + [
        f"{generate_text(30_000, 3)} {passage} {generate_text(30_000, 4)}"
    ]
    rows = [
        *enumerate(texts),
        (None, generate_text(40, 5)),
        (500, generate_text(36, 6)),
        (500, generate_text(36, 6)),
    ]
    assert_rows(
        remove_repeated_passages(documents(spark, rows), width, block_bytes),
        brute_force_substring_dedup(rows, width),
    )


def test_windows_do_not_cross_document_boundaries(spark):
    rows = [(1, "a b"), (2, "c d"), (3, "a b c d")]
    assert [
        row.n_removed
        for row in remove_repeated_passages(documents(spark, rows, 1), 3).collect()
    ] == [0, 0, 0]


def test_empty_input_returns_empty_result(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_text_shuffle_is_reused_across_both_passes(spark, tmp_path):
    documents(spark, [(1, "a b c")]).write.parquet(f"{tmp_path}/docs")
    cleaned_df = remove_repeated_passages(spark.read.parquet(f"{tmp_path}/docs"), 2)
    cleaned_df.collect()
    assert "ReusedExchange" in get_query_plan(cleaned_df)
