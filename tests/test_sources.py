"""Test readers, writers, URL fetching and the CLI."""

import fcntl
import io
import json
import re
import time
import urllib.error
import urllib.request
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from newsloom import cli, schemas, storage
from newsloom.plans import words
from newsloom.sources import fetch
from newsloom.sources.article_store import ArticleStore
from newsloom.sources.batch_table import BatchTable
from newsloom.sources.corpus import read_corpus, write_corpus
from tests.compare import assert_rows, collect_rows

RECORD = ("2024/01/01", ("A", "", None, "u"), "text", "meta")


def test_fetch_retries_records_failures_and_limits_concurrency(spark, tmp_path):
    lock_paths = [tmp_path / f"slot{n}" for n in range(2)]

    def transport(request, attempt):
        if request["url"] == "0" or (request["url"] == "1" and attempt < 3):
            raise TimeoutError
        if request["url"] == "2":
            raise ConnectionResetError
        for lock_path in lock_paths * 2:
            with lock_path.open("w") as lock_file:
                try:
                    fcntl.flock(lock_file, fcntl.LOCK_EX | fcntl.LOCK_NB)
                except BlockingIOError:
                    continue
                time.sleep(0.02)
                return 200, b"page"
        return 429, b"too many at once"

    requests_df = spark.range(80).select((col("id") % 40).cast("string").alias("url"))
    responses_df = fetch.fetch_urls(
        requests_df, transport, f"{tmp_path}/pages", max_concurrency=2
    )
    retried_rows = [
        ("0", 3, None, "timeout"),
        ("1", 3, 200, None),
        ("2", 3, None, "connection"),
    ]
    first_attempt_rows = [(str(n), 1, 200, None) for n in range(3, 40)]
    assert_rows(
        responses_df.select("url", "attempts", "status", "error"),
        retried_rows + first_attempt_rows,
    )


def test_http_transport_returns_error_pages_and_rejects_other_schemes(monkeypatch):
    def raise_not_found(request, timeout):
        raise urllib.error.HTTPError(
            request.full_url, 404, "", {}, io.BytesIO(request.full_url.encode())
        )

    monkeypatch.setattr(urllib.request, "urlopen", raise_not_found)
    assert fetch.HttpTransport()({"url": "https://a.example/é?x=%20"}, 1) == (
        404,
        b"https://a.example/%C3%A9?x=%20",
    )
    with pytest.raises(fetch.FetchFailure, match="bad_url"):
        fetch.HttpTransport()({"url": "file:///local/file"}, 1)
    with pytest.raises(fetch.FetchFailure, match="too_large"):
        fetch.HttpTransport(max_bytes=10)({"url": "https://a.example/"}, 1)


def test_article_store_appends_and_rejects_schema_mismatches(spark, tmp_path):
    batch_df = spark.createDataFrame([RECORD], schemas.COLLECTED_ARTICLE_SCHEMA)
    store = ArticleStore(spark, f"{tmp_path}/store")
    store.append(batch_df.limit(0))
    assert not (tmp_path / "store").exists() and store.read().isEmpty()
    store.append(batch_df)
    store.append(batch_df)
    files = set(tmp_path.rglob("*"))
    store.append(batch_df.limit(0))
    assert set(tmp_path.rglob("*")) == files
    for invalid_df in (
        batch_df.drop("txt"),
        batch_df.withColumn("txt", lit(1)),
        batch_df.withColumn("more", lit(1)),
    ):
        with pytest.raises(schemas.SchemaError):
            store.append(invalid_df)
    assert_rows(store.read(), [RECORD] * 2)
    batch_df.drop("txt").write.partitionBy("collection").parquet(f"{tmp_path}/other")
    with pytest.raises(schemas.SchemaError):
        ArticleStore(spark, f"{tmp_path}/other").append(batch_df)


def test_json_documents_preserve_key_order_and_nulls(spark, tmp_path):
    ArticleStore(spark, str(tmp_path), "json").append(
        spark.createDataFrame([RECORD], schemas.COLLECTED_ARTICLE_SCHEMA)
    )
    document = {
        "date": "2024/01/01",
        "metaData": {"author": "A", "title": "", "type": None, "URL": "u"},
        "txt": "text",
    }
    (output_file,) = tmp_path.glob("collection=meta/*.json")
    assert output_file.read_text() == json.dumps(document, separators=(",", ":")) + "\n"


def test_batch_table_is_idempotent_and_compacts_batches(spark, tmp_path):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    table = BatchTable(
        spark, str(tmp_path), "id bigint, n bigint", sum_by_id, fold_every=2
    )
    batch_ids = ["a", "", "b-c/d", "a", "é", "f"]
    batch_df = spark.range(3).withColumn("n", lit(1).cast("bigint"))
    assert [table.add(batch_id, batch_df) for batch_id in batch_ids] == [
        True,
        True,
        True,
        False,
        True,
        True,
    ]
    assert table.batches() == ["a", "", "b-c/d", "é", "f"]
    # With a compaction factor of 2, the first four batches share one directory and the fifth has its own.
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) == 2
    assert len(table.unused_folders()) == 3
    with pytest.raises(Exception, match="halfway"):
        table.add(
            "g", batch_df.withColumn("n", expr("if(id < 2, n, raise_error('halfway'))"))
        )
    assert_rows(table.read(), [(n, 5) for n in range(3)])


def test_batch_table_append_avoids_listing_history_and_limits_directory_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        storage,
        "list_names",
        lambda *_: pytest.fail("a batch must not list the table's history"),
    )
    table = BatchTable(spark, str(tmp_path), "id bigint", fold_every=3)
    for batch_id in range(13):
        table.add(str(batch_id), spark.range(batch_id, batch_id + 1, numPartitions=1))
    assert not table.add("2", spark.range(5))
    assert_rows(table.read(), [(batch_id,) for batch_id in range(13)])
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) == 3
    with pytest.raises(schemas.SchemaError):
        BatchTable(spark, str(tmp_path), "other string").read()


def test_only_latest_iteration_checkpoints_are_retained(spark):
    checkpoints = storage.IterationCheckpoints("kept-steps", keep=2)
    dfs = [checkpoints.write(spark.range(size))[0] for size in range(1, 5)]
    assert (
        len(
            list(Path(storage.new_scratch_path(spark, "x")).parent.glob("kept-steps-*"))
        )
        == 2
    )
    assert [df.count() for df in dfs[2:]] == [3, 4]


def test_text_corpus_preserves_leading_byte_order_mark(spark, tmp_path):
    texts = [("\ufefffirst",), ("\ufeffsecond",), ("third",)]
    write_corpus(
        spark.createDataFrame(texts, "text string").coalesce(1), f"{tmp_path}/c", "text"
    )
    assert_rows(read_corpus(spark, f"{tmp_path}/c", "text"), texts)


@pytest.mark.parametrize("file_format", ["parquet", "json", "csv"])
def test_read_corpus_rejects_missing_text_column(spark, tmp_path, file_format):
    write_corpus(
        spark.createDataFrame([("a b",)], "body string"),
        f"{tmp_path}/c",
        file_format,
        "body",
    )
    assert collect_rows(read_corpus(spark, f"{tmp_path}/c", file_format, "body")) == [
        ("a b",)
    ]
    with pytest.raises(
        schemas.SchemaError, match="text should be string but is missing"
    ):
        read_corpus(spark, f"{tmp_path}/c", file_format)


def test_unknown_format_and_non_string_text_column_are_rejected(spark, odd_dir):
    with pytest.raises(ValueError, match="unknown corpus format"):
        read_corpus(spark, odd_dir, "xml")
    with pytest.raises(schemas.SchemaError, match="label should be string but is int"):
        words.corpus_top_words(spark, odd_dir, text_column="label")


def test_frequency_table_is_written_in_rank_order(spark, data_dir, tmp_path):
    words.corpus_word_frequencies(spark, data_dir, output_dir=str(tmp_path))
    ranks = [
        rank
        for part in sorted(tmp_path.glob("*/*.parquet"))
        for rank in pq.read_table(part)["rank"].to_pylist()
    ]
    assert ranks and ranks == list(range(1, len(ranks) + 1))


def test_scratch_path_uses_checkpoint_dir_and_requires_it_on_a_cluster(spark):
    assert storage.new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.new_scratch_path(cluster_session, "x")


def test_cli_runs_job_and_writes_result(spark, odd_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda cores: spark)
    cli.main(["corpus_top_words", odd_dir, "--k", "2", "--result", f"{tmp_path}/top"])
    assert_rows(spark.read.parquet(f"{tmp_path}/top"), [(1, "the", 6), (2, "The", 2)])
