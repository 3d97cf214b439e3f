"""Test that salted joins and global row numbering give correct results and spread hot keys across partitions."""

import pytest
from pyspark.sql.functions import col, desc, spark_partition_id, when

from newsloom.operators import bloom, skew, words
from newsloom.operators.ordering import number_rows, top_k_per_group, with_previous_row
from newsloom.plans import matrices, models
from newsloom.plans.words import document_term_matrix
from tests.compare import assert_rows, collect_rows, get_shuffled_columns


@pytest.fixture
def wide(spark):
    """Return a session with partition coalescing and automatic broadcast joins disabled, to simulate large inputs."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 16)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


def create_skewed_df(session, n_rows, value_col):
    """Create a DataFrame in which half of the rows have key 0 and a few have a null key."""
    key = when(col("id") % 2 == 0, 0).when(col("id") % 25 != 0, col("id") % 40)
    return session.range(n_rows).select(key.alias("key"), col("id").alias(value_col))


def max_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(wide, how):
    skewed_df = create_skewed_df(wide, 2000, "n")
    lookup_df = wide.range(20).select(col("id").alias("key"), "id")
    assert_rows(
        skew.SaltedRows(skewed_df, ["key"], 30).lookup(lookup_df, how),
        collect_rows(skewed_df.join(lookup_df, "key", how)),
    )


def test_salted_lookup_reduces_partition_skew(wide):
    skewed_df = create_skewed_df(wide, 2000, "n")
    lookup_df = wide.range(40).toDF("key")
    assert max_partition_fraction(skewed_df.join(lookup_df, "key")) > 0.5
    assert (
        max_partition_fraction(
            skew.SaltedRows(skewed_df, ["key"], 30).lookup(lookup_df)
        )
        < 0.2
    )


def test_lookup_salts_keys_above_mean_partition_size_by_default(wide):
    assert (
        max_partition_fraction(
            skew.lookup(
                create_skewed_df(wide, 40_000, "n"), wide.range(40).toDF("key"), ["key"]
            )
        )
        < 0.2
    )


@pytest.mark.parametrize("n_words", [1, bloom.FILTER_BLOCKS])
def test_bloom_joins_are_exact_regardless_of_filter_saturation(
    wide, monkeypatch, n_words
):
    monkeypatch.setattr(bloom, "FILTER_BLOCKS", n_words)
    skewed_df = create_skewed_df(wide, 500, "n")
    keys_df = wide.range(-90, 90, 3).select(col("id").cast("int").alias("key"))
    assert_rows(
        bloom.bloom_semi_join(skewed_df, keys_df, "key"),
        collect_rows(skewed_df.join(keys_df, "key", "left_semi")),
    )
    assert_rows(
        bloom.bloom_anti_join(skewed_df, keys_df, "key"),
        collect_rows(skewed_df.join(keys_df, "key", "left_anti")),
    )


def test_bloom_filter_has_low_false_positive_rate(wide):
    assert (
        1_000
        <= bloom.BloomFilter(wide.range(1_000), "id")
        .possible(wide.range(100_000))
        .count()
        < 1_010
    )


def test_grid_join_matches_unsalted_join_and_reduces_skew(wide):
    left_df = create_skewed_df(wide, 400, "l")
    right_df = create_skewed_df(wide, 90, "r")
    joined_df = skew.grid_join(left_df, right_df, ["key"], 100)
    assert_rows(joined_df, collect_rows(left_df.join(right_df, "key")))
    assert max_partition_fraction(joined_df) < 0.2


def test_grid_join_includes_keys_beyond_salted_key_limit(wide, monkeypatch):
    monkeypatch.setattr(skew, "MAX_SALTED_KEYS", 2)
    left_df = create_skewed_df(wide, 200, "l")
    right_df = create_skewed_df(wide, 90, "r")
    assert_rows(
        skew.grid_join(left_df, right_df, ["key"], 5),
        collect_rows(left_df.join(right_df, "key")),
    )


def test_rows_are_numbered_across_partitions(wide):
    numbered_df = number_rows(wide.range(1000), [desc("id")], "number", start=1)
    assert_rows(numbered_df, [(n, 1000 - n) for n in range(1000)])


def test_with_previous_row_crosses_partition_boundaries(wide):
    df = wide.range(500).select((col("id") % 2).alias("key"), "id")
    assert_rows(
        with_previous_row(df, ["key"], ["id"]),
        [(n % 2, n, (n % 2, n - 2)) for n in range(2, 500)],
    )


@pytest.mark.parametrize(
    "job",
    [matrices.sparse_gram_matrix, matrices.power_iteration, models.review_sentiment],
)
def test_salting_does_not_change_job_output(spark, odd_dir, monkeypatch, job):
    expected = collect_rows(job(spark, odd_dir))
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 1)
    assert_rows(job(spark, odd_dir), expected)


@pytest.mark.parametrize("job", [document_term_matrix, models.review_sentiment])
def test_words_beyond_broadcast_limit_are_counted(spark, odd_dir, monkeypatch, job):
    expected = sorted(collect_rows(job(spark, odd_dir)))
    monkeypatch.setattr(words, "COMMON_WORDS", 2)
    assert sorted(collect_rows(job(spark, odd_dir))) == expected


def test_large_top_k_uses_two_stage_salted_ranking(wide):
    df = wide.range(30_000).withColumn("hot", col("id") >= 10)
    top_k_df = top_k_per_group(df, ["hot"], [desc("id")], 1_500)
    assert_rows(
        top_k_df,
        [
            (n, n >= 10, (30_000 if n >= 10 else 10) - n)
            for n in [*range(10), *range(28_500, 30_000)]
        ],
    )
    assert (
        len(get_shuffled_columns(top_k_per_group(df, ["hot"], [desc("id")], 1_500)))
        == 2
    )
