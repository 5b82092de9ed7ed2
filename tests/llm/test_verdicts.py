"""Test applying copy counts to duplicate rows that share the same ID and text."""

from collections import Counter

from pyspark.sql.functions import lit, spark_partition_id

from tests.rows import values
from tickfold.llm.corpus import apply_copy_counts, row_key


def make_duplicate_documents(spark, n_rows: int, n_partitions: int):
    df = spark.range(n_rows, numPartitions=n_partitions)
    return df.selectExpr(
        "cast(null AS bigint) AS doc_id", "'the same' AS text", "id AS extra"
    )


def taken(docs_df, n_rows: int):
    return apply_copy_counts(
        docs_df, row_key("text"), docs_df.select(row_key("text")), lit(n_rows)
    )


def test_skewed_duplicate_group_is_downsampled_across_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    sampled_df = taken(make_duplicate_documents(session, 6000, 6).drop("extra"), 4000)
    rows_per_partition = Counter(values(sampled_df.select(spark_partition_id())))
    assert rows_per_partition.total() == 4000
    assert max(rows_per_partition.values()) < 2000


def test_upsampling_is_independent_of_partitioning(spark):
    first, second = (
        Counter(values(taken(make_duplicate_documents(spark, 50, n), 70), "extra"))
        for n in (1, 7)
    )
    assert first == second
    assert Counter(first.values()) == {1: 30, 2: 20}
