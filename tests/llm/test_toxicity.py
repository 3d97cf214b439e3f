"""Test text normalization and toxicity lexicon matching and fitting. All insults are synthetic test data."""

import math
import random
import re

import pytest

from newsloom.llm.folding import TextNormalizer
from newsloom.llm.toxicity import REJECT_THRESHOLD, Lexicon, fit_lexicon, score_toxicity
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)


@pytest.mark.parametrize(
    ("written", "folded"),
    [
        ("You IDIOT!!!", "you idiot"),
        ("1d10t, 5tup1d l0$er", "idiot stupid loser"),
        ("іdіоt ΜΟRОΝ", "idiot moron"),
        ("ｉｄｉｏｔ 𝐬𝐜𝐮𝐦", "idiot scum"),
        ("id​i­ot s̶cum", "idiot scum"),
        ("sh!t a$$ !wow! trash$$$", "shit ass wow trash"),
        ("room 455 costs $5", "room 455 costs 5"),
        ("café—ÉTÉ 日本", "café été 日本"),
    ],
)
def test_text_normalization(written, folded):
    assert TextNormalizer().fold(written) == (f" {folded} ", len(folded.split()))


def collect_toxicity_scores(spark, texts, lexicon=Lexicon()):
    return sorted(
        score_toxicity(documents(spark, list(enumerate(texts))), lexicon).collect()
    )


def test_hits_and_scores_match_per_entry_regex_search(spark):
    lexicon = Lexicon(
        {"ab": 1.0, "ab*": 0.5, "b a": 2.0, "ba": 0.25},
        exceptions=["ab c", "c b a"],
        bias=-2.0,
    )
    rng = random.Random(0)
    texts = [
        " ".join(rng.choices(["a", "b", "c", "ab", "aba", "ba", "cab"], k=n % 40))
        for n in range(300)
    ]

    def find_spans(phrase, text):
        pattern = re.escape(phrase.removesuffix("*")) + (
            "" if phrase.endswith("*") else r"\b"
        )
        return [match.span(1) for match in re.finditer(rf"\b(?=({pattern}))", text)]

    for text, row in zip(
        texts, collect_toxicity_scores(spark, texts, lexicon), strict=True
    ):
        exception_spans = [
            span for phrase in lexicon.exceptions for span in find_spans(phrase, text)
        ]
        counts = {
            entry: sum(
                not any(low <= a and b <= high for low, high in exception_spans)
                for a, b in find_spans(entry, text)
            )
            for entry in lexicon.weights
        }
        weighted_sum = sum(
            lexicon.weights[entry] * count for entry, count in counts.items()
        )
        assert row.hits == {entry: count for entry, count in counts.items() if count}
        assert row.score == pytest.approx(
            1 / (1 + math.exp(2 - weighted_sum / (1 + len(text.split()) / 100)))
        )


def test_detects_obfuscated_abuse_without_false_positives(spark):
    abusive = [
        "You w0rthl3ss іdіоt",
        f"{generate_text(50_000, 1)}{' stupid moron' * 600}",
    ]
    benign = [
        "Put it in the trash can.",
        "Scumbled oxymorons",
        f"idiot {generate_text(3_000, 2)}",
        *EDGE_CASE_TEXTS,
    ]
    rejected = [
        row.score >= REJECT_THRESHOLD
        for row in collect_toxicity_scores(spark, abusive + benign)
    ]
    assert rejected == [True] * len(abusive) + [False] * len(benign)


def test_edge_cases_and_empty_inputs(spark):
    scored_rows = score_toxicity(
        documents(spark, [(None, None), (1, ""), (1, "")])
    ).collect()
    assert [(row.n_words, row.hits, round(row.score, 3)) for row in scored_rows] == [
        (0, {}, 0.018)
    ] * 3
    assert collect_toxicity_scores(spark, []) == []
    assert (
        collect_toxicity_scores(spark, ["idiot"], Lexicon({"?": 9.0}, ()))[0].hits == {}
    )


def create_labels_df(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "doc_id bigint, toxic int")
    )


def test_learned_stem_generalizes_to_unseen_words(spark):
    def make_text(n):
        return generate_text(60, n, vocabulary=3_000) + (
            f" grumz{'abcdefg'[n % 7]} grumzo{'xyz'[n % 3]}" if n % 5 == 0 else ""
        )

    rows = [
        *((n, make_text(n)) for n in range(400)),
        (400, None),
        (None, "x"),
        (0, make_text(0)),
    ]
    mislabelled_id = 1
    labels = [(n, int(n % 5 == 0 or n == mislabelled_id)) for n in range(401)] + [
        (None, 1),
        (2, None),
        (999, 1),
        (0, 1),
    ]
    lexicon = fit_lexicon(
        documents(spark, rows), create_labels_df(spark, labels), per_class=250
    )
    eval_texts = [
        f"{make_text(1_001)} GRUMZING grumzers",
        "what a pathetic loser",
        make_text(mislabelled_id),
    ]
    eval_texts += map(make_text, range(1_001, 1_005))
    assert [
        row.score >= REJECT_THRESHOLD
        for row in collect_toxicity_scores(spark, eval_texts, lexicon)
    ] == [True] * 2 + [False] * 5


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, 1)]])
def test_fit_returns_default_lexicon_when_a_class_is_missing(spark, labels):
    assert (
        fit_lexicon(documents(spark, [(1, "text")]), create_labels_df(spark, labels))
        == Lexicon()
    )


def test_digit_one_matches_i_or_l_but_letters_remain_distinct(spark):
    # These obfuscated insults are synthetic test data.
    cases = {
        "you 1oser": {"loser": 1},
        "ki11 yourse1f, k111 yourself": {"kill yourself": 2},
        "é 日本 1mbec11es and a c!own": {"imbecile*": 1, "clown": 1},
        "a circus c1own": {},
        "ioser ciown klll yourself": {},
        "fail fall fall": {"fail": 1, "fall": 2},
        "fa1l": {"fail": 1, "fall": 1},
        "room 111": {},
    }
    lexicon = Lexicon(
        dict.fromkeys(
            ["loser", "kill yourself", "imbecile*", "clown", "fail", "fall", "ill"], 6.0
        )
    )
    scored_rows = (
        score_toxicity(documents(spark, list(enumerate(cases))), lexicon)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.hits for row in scored_rows] == list(cases.values())
