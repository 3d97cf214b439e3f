"""Test token counts against tiktoken, bucket boundaries against exhaustive search, and batch invariants."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from newsloom.llm.packing import find_optimal_boundaries, pack_batches
from newsloom.llm.token_counts import SPLIT_PATTERN, count_tokens, read_ranks
from tests.compare import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)


def test_token_counts_match_full_text_encoding(spark):
    rng = random.Random(0)
    fragments = [
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        " ",
        " ",
        "'s",
        "'",
        "the",
        "é",
        "日本",
        "😀",
        "42",
        "?!",
        "<|endoftext|>",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(50_000, 1),
        *("".join(rng.choices(fragments, k=25)) for _ in range(1_000)),
    ]
    rows = [*enumerate(texts), (None, "no id"), (5, "one")]
    encoding = tiktoken.Encoding(
        "whole", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(), special_tokens={}
    )
    expected = [
        (doc_id, len(encoding.encode_ordinary(text or ""))) for doc_id, text in rows
    ]
    assert_rows(count_tokens(documents(spark, rows)), expected)


def test_read_ranks_requires_tokenizer_dir(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        read_ranks()


def compute_padded_size(histogram, boundaries):
    return sum(
        count * min(b for b in boundaries if b >= length)
        for length, count in histogram.items()
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 10**12), min_size=1, max_size=9),
    st.integers(1, 5),
)
def test_boundaries_minimize_padding(histogram, n_buckets):
    *shorter_lengths, max_length = sorted(histogram)
    candidates = [
        (*subset, max_length)
        for size in range(n_buckets)
        for subset in combinations(shorter_lengths, size)
    ]
    boundaries = find_optimal_boundaries(histogram, n_buckets)
    assert tuple(boundaries) in candidates
    assert compute_padded_size(histogram, boundaries) == min(
        compute_padded_size(histogram, candidate) for candidate in candidates
    )


def create_lengths_df(spark, rows, n_partitions):
    df = spark.createDataFrame(rows, "doc_id bigint, n_tokens bigint").repartition(
        n_partitions
    )
    return with_clashing_columns(df)


def test_packs_every_token_exactly_once_within_budget(spark):
    rng = random.Random(1)
    rows = [
        *enumerate(
            [
                None,
                0,
                -3,
                64,
                128,
                129,
                5_000,
                *[20] * 300,
                *(rng.randint(1, 90) for _ in range(400)),
            ]
        )
    ]
    rows += [(None, 7), (900, 9), (900, 9)]
    packed = pack_batches(
        create_lengths_df(spark, rows, 3), max_length=64, n_buckets=4, token_budget=300
    ).collect()

    expected = [
        (doc_id, n // 64, n, min(64, size - n))
        for doc_id, size in rows
        for n in range(0, size or 0, 64)
    ]
    expected += [(doc_id, 0, 0, 0) for doc_id in (0, 1, 2)]
    assert Counter(tuple(row[:4]) for row in packed) == Counter(expected)
    assert all(row[4:] == (None,) * 4 for row in packed if not row.n_tokens)

    batched_rows = [row for row in packed if row.n_tokens]
    boundaries = find_optimal_boundaries(
        Counter(row.n_tokens for row in batched_rows), 4
    )
    batches = defaultdict(list)
    for row in batched_rows:
        assert (
            row.padded_length
            == boundaries[row.bucket]
            == min(b for b in boundaries if b >= row.n_tokens)
        )
        batches[row.batch_id, row.padded_length].append(row.slot)
    assert sorted(batch_id for batch_id, _ in batches) == list(range(len(batches)))
    last_batch_ids = {length: batch_id for batch_id, length in sorted(batches)}
    for (batch_id, length), slots in batches.items():
        assert sorted(slots) == list(range(len(slots))) and len(slots) * length <= 300
        assert len(slots) == 300 // length or batch_id == last_batch_ids[length]

    assert_rows(
        pack_batches(create_lengths_df(spark, rows[::-1], 7), 64, 4, 300), packed
    )


def test_empty_input_and_null_text(spark):
    assert pack_batches(count_tokens(documents(spark, []))).collect() == []
    assert_rows(
        pack_batches(count_tokens(documents(spark, [(1, None)]))),
        [(1, 0, 0, 0, None, None, None, None)],
    )
