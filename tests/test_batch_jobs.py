"""Tests for batch job outputs and idempotency."""

from tests.compare import assert_same_rows
from tests.rows import values
from tickfold.jobs.latest import merge_latest_changes
from tickfold.jobs.upkeep import compact_history
from tickfold.jobs.validation import reject_messages, validate_snapshots


def test_merge_latest_changes_is_idempotent(spark, odd_feed, odd_dir, tmp_path):
    first, second = (
        merge_latest_changes(spark, odd_dir, str(tmp_path)) for _ in range(2)
    )
    assert set(values(second, "action")) == {("unchanged",)}
    assert_same_rows(
        second.drop("action", "old_price"), first.drop("action", "old_price")
    )
    null_key_seqs = {row[:1] for row in odd_feed["tick_batches"] if row[2] is None}
    assert values(spark.read.parquet(f"{tmp_path}/rejects"), "tick_seq") == sorted(
        null_key_seqs
    )


def test_compaction_accounts_for_all_rows_and_partitions_by_day(
    spark, odd_feed, odd_dir, tmp_path
):
    compacted = values(
        compact_history(spark, odd_dir, str(tmp_path)), "dates", "n_copies"
    )
    n_rejects = spark.read.parquet(f"{tmp_path}/rejects").count()
    assert sum(n for _, n in compacted) + n_rejects == len(odd_feed["price_history"])
    partitions = {path.name for path in tmp_path.glob("history/*/quote_day=*")}
    assert partitions == {f"quote_day={ts.date()}" for ts, _ in compacted}


def test_dead_letters_preserve_raw_payloads(spark, odd_feed, odd_dir, tmp_path):
    n_rejects = reject_messages(spark, odd_dir, str(tmp_path)).count()
    dead_letters = values(
        spark.read.parquet(f"{tmp_path}/dead_letters").drop("reason", "commit")
    )
    assert len(dead_letters) == n_rejects and set(dead_letters) < set(
        odd_feed["quote_messages"]
    )
