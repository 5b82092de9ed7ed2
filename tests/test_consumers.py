"""Micro-batch tests for both consumers: upserts, auditing, start offsets and failure policies."""

import os

import pytest

from tests.rows import (
    at,
    make_dataframe,
    append_table_file,
    make_message,
    quote,
    values,
)
from tickfold.jobs.latest import upsert_latest_past_failures
from tickfold.schemas import HISTORY
from tickfold.sinks.index import KeyedTable
from tickfold.streaming.runner import BatchPipeline, Job, process_batch


def make_tick_message(offset, asset, minute, price, volume):
    payload = quote(
        asset, price, at(minutes=minute), total_volume=volume, market_cap=10 * price
    )
    return make_message(offset, payload, f"crypto_{asset}")


BATCHES = [
    [
        make_tick_message(0, "bitcoin", 10, 100, 10),
        make_tick_message(1, "ethereum", 10, 20, 5),
        make_tick_message(2, "bitcoin", 15, 101, 11),
    ],
    [
        make_tick_message(3, "bitcoin", 15, 101, 11),
        make_tick_message(4, "ethereum", 15, 21, None),
        make_tick_message(5, "solana", 15, 3, None),
    ],
    [make_tick_message(6, "bitcoin", 5, 99, 9), make_message(7, b"not json")],
]
EXPECTED_BY_ARRIVAL = [
    ("bitcoin", at(minutes=5), 99, 9, 990),
    ("ethereum", at(minutes=15), 21, 5, 210),
    ("solana", at(minutes=15), 3, None, 30),
]


class FlakyIndex(KeyedTable):
    """A KeyedTable that raises ConnectionError on its second upsert."""

    n_calls = 0

    def upsert(self, *args):
        self.n_calls += 1
        if self.n_calls == 2:
            raise ConnectionError("index is read-only")
        super().upsert(*args)


@pytest.fixture
def job(tmp_path):
    return Job.at(tmp_path / "job")


def get_attempt_outcomes(spark, job):
    attempts = values(
        job.audit(spark).read(), "recorded_at", "batch_id", "n_rows", "status"
    )
    return [attempt[1:] for attempt in attempts]


def test_every_tick_is_applied_rejected_or_quarantined(
    spark, odd_feed, odd_dir, tmp_path
):
    upsert_latest_past_failures(spark, odd_dir, str(tmp_path))
    errors = {batch_id: error for batch_id, _, error in odd_feed["batch_runs"] if error}
    ticks = {row[:3] for row in odd_feed["tick_batches"]}

    quarantine, rejects, outcomes = (
        spark.read.parquet(f"{tmp_path}/{name}")
        for name in ("quarantine", "rejects", "batch_outcomes")
    )
    assert values(quarantine, "tick_seq", "batch_id", "error") == sorted(
        (seq, batch_id, errors[batch_id])
        for seq, batch_id, _ in ticks
        if batch_id in errors
    )
    assert values(rejects, "tick_seq") == sorted(
        (seq,)
        for seq, batch_id, asset in ticks
        if batch_id not in errors and asset is None
    )
    assert dict(values(outcomes, "batch_id", "status")) == {
        batch_id: "failed" if batch_id in errors else "written"
        for _, batch_id, _ in ticks
    }


def test_batch_redelivered_in_later_run_has_one_outcome(spark, odd_feed, tmp_path):
    for name, rows in odd_feed.items():
        append_table_file(tmp_path, name, rows)
    upsert_latest_past_failures(spark, tmp_path, f"{tmp_path}/out")
    append_table_file(tmp_path, "tick_batches", odd_feed["tick_batches"][:100])
    upsert_latest_past_failures(spark, tmp_path, f"{tmp_path}/out")
    outcomes = spark.read.parquet(f"{tmp_path}/out/batch_outcomes")
    assert values(outcomes, "batch_id") == sorted(
        {row[1:2] for row in odd_feed["tick_batches"]}
    )


def test_empty_batch_is_audited_but_not_written(spark, job):
    write_calls = []
    pipeline = BatchPipeline(lambda *args: write_calls.append(args))
    process_batch(make_dataframe(spark, HISTORY, []), 4, "token", job, pipeline)
    assert write_calls == []
    assert get_attempt_outcomes(spark, job) == [(4, 0, "empty")]


def test_unreadable_batch_raises_despite_quarantine_policy(spark, tmp_path):
    job = Job.at(tmp_path, on_error="quarantine")
    unreadable_df = spark.range(1).selectExpr("raise_error('disk is gone') AS currency")
    with pytest.raises(Exception, match="disk is gone"):
        process_batch(unreadable_df, 0, "token", job, BatchPipeline(print))
    assert get_attempt_outcomes(spark, job) == [(0, None, "failed")]
