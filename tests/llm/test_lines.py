"""Test line-level deduplication against a brute-force reference implementation."""

from collections import defaultdict

from pyspark.sql.functions import col

from newsloom.llm.lines import drop_common_lines
from newsloom.operators import skew
from tests.compare import assert_rows, get_query_plan
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, lower_ascii

FOOTER = "Subscribe to our newsletter for more of this"


def brute_force_line_dedup(rows):
    def normalize(line):
        return lower_ascii(line.strip(" \t\n\x0b\x0c\r"))

    doc_lines = [(doc_id, (text or "").split("\n")) for doc_id, text in rows]
    doc_ids_by_line = defaultdict(set)
    for doc_id, lines in doc_lines:
        for line in lines:
            doc_ids_by_line[normalize(line)] |= {doc_id} - {None}
    canonical_ids = {
        line: max(ids)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 40 and len(ids) >= 5
    }
    for doc_id, lines in doc_lines:
        retained_lines = [
            line
            for line in lines
            if canonical_ids.get(normalize(line), doc_id) == doc_id
        ]
        yield doc_id, len(lines), len(lines) - len(retained_lines), "\n".join(
            retained_lines
        )


def test_line_dedup_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 5_000)
    texts = [
        *EDGE_CASE_TEXTS,
        FOOTER,
        f"\x0b {FOOTER.upper()}\r\n\nend\n",
        f" {FOOTER}",
        f"{FOOTER}\nx\n" * 20_000,
    ]
    texts += [
        f"{'é' * 39}\n{'😀' * 40}\n{'É' if n else 'é'}{'Z' * 39}\nshort"
        for n in range(5)
    ]
    texts += ["four documents hold this line, and twice each\n" * 2] * 4
    rows = [
        *enumerate(texts),
        (None, FOOTER),
        (24, texts[-1]),
        (3, f"other\n{FOOTER}"),
        (99, f"{FOOTER}\n{FOOTER}"),
    ]
    assert_rows(
        drop_common_lines(documents(spark, rows)).drop("original"),
        brute_force_line_dedup(rows),
    )


def test_preserves_original_row_and_uses_no_python_udfs(spark):
    docs = documents(spark, [(1, None), (2, FOOTER)])
    cleaned_df = drop_common_lines(docs)
    assert sorted(cleaned_df.select(col("original.*")).collect()) == sorted(
        docs.collect()
    )
    assert not any(
        keyword in get_query_plan(cleaned_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_empty_input_returns_empty_result(spark):
    assert drop_common_lines(documents(spark, [])).collect() == []
