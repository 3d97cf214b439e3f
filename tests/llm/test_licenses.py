"""Test the license join against a brute-force comparison of every block with every template."""

import random
import re
from itertools import pairwise

import pytest

from newsloom.llm.license_templates import LICENSE_NAMES, TEMPLATES
from newsloom.llm.licenses import scan_licenses
from tests.compare import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    alphanumeric_words,
    documents,
    generate_text,
)


def brute_force_license_matches(
    rows, templates=TEMPLATES, names=LICENSE_NAMES, percent=80
):
    template_bigrams = [
        (label, set(pairwise(alphanumeric_words(text)))) for label, text in templates
    ]
    for doc_id, text in rows:
        words = alphanumeric_words(text)
        tokenized_names = [(name.split(), label) for name, label in names.items()]
        mentions = sorted(
            (n, label)
            for name, label in tokenized_names
            for n in range(len(words))
            if words[n : n + len(name)] == name
        )
        blocks = [
            set(pairwise(alphanumeric_words(block)))
            for block in re.split(r"\n[ \t\r]*\n", text or "")
        ]
        notices = {
            (n, label, len(block & bigrams) / len(bigrams))
            for n, block in enumerate(blocks)
            for label, bigrams in template_bigrams
            if 100 * len(block & bigrams) >= percent * len(bigrams)
        }
        labels = sorted({match[1] for match in [*mentions, *notices]})
        score = max(
            (containment for _, _, containment in notices), default=0.5 * bool(mentions)
        )
        yield doc_id, len(words), mentions, sorted(notices), labels, score


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_candidate_filters_have_no_false_negatives(spark, percent):
    templates = [
        (f"t{n % 9}", generate_text(2 + n, n, vocabulary=5)) for n in range(16)
    ]
    names = {"w0 w1 w0": "long", "w4": "short"}
    rng = random.Random(percent)
    blocks = [
        generate_text(rng.randint(0, 30), 100 + n, vocabulary=6) for n in range(400)
    ]
    rows = [
        (n, rng.choice(["\n\n", "\r\n \r\n", "\n"]).join(blocks[n : n + 4]))
        for n in range(0, 400, 4)
    ]
    expected = list(brute_force_license_matches(rows, templates, names, percent))
    assert_rows(
        scan_licenses(documents(spark, rows), templates, names, percent / 100), expected
    )
    assert any(notices for _, _, _, notices, _, _ in expected)


def test_real_notices_and_edge_cases(spark):
    reworded_notice = (
        "# Permission is hereby granted, free of charge, to anyone obtaining a copy\n# of this software and associated"
        "\n# documentation files (the 'Software'), to deal in the Software without restriction"
    )
    texts = [
        reworded_notice,
        "Licensed under CC BY-NC 4.0.",
        "the MIT\n\nlicense",
        "ends with mit",
        "license starts",
        "cc",
    ]
    texts += [
        f"{generate_text(50_000, 1)} GNU General Public License, version 3",
        *EDGE_CASE_TEXTS,
        *(text for _, text in TEMPLATES),
    ]
    rows = [*enumerate(texts), (None, texts[1]), (0, reworded_notice)]
    result_df = scan_licenses(documents(spark, rows, 1))
    assert_rows(result_df, brute_force_license_matches(rows))
    labels = {row.doc_id: row.labels for row in result_df.collect()}
    expected = [
        ["mit"],
        ["cc-by", "cc-by-nc-4.0"],
        ["mit"],
        [],
        [],
        [],
        ["gpl", "gpl-3.0"],
    ]
    assert [labels[n] for n in range(7)] == expected


def test_empty_inputs(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
    assert_rows(
        scan_licenses(documents(spark, [(1, "mit license")]), (), {}),
        [(1, 2, [], [], [], 0.0)],
    )
    with pytest.raises(ValueError, match="two words"):
        scan_licenses(documents(spark, []), [("short", "word")])
