"""Test publishing of API responses and ticks. All malformed response bodies are synthetic."""

import itertools
import json
import os
import re

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows
from tests.rows import at, append_table_file, quote, setting, make_tick, values
from tickfold.jobs.publish import (
    encode_ticks,
    publish_snapshots,
    publish_watchlists_stream,
)
from tickfold.operators.decoding import decode_messages
from tickfold.operators.ranges import MAX_ROWS_SETTING
from tickfold.sinks.tables import AppendTable
from tickfold.sources.tables import read_table
from tickfold.streaming import runner
from tickfold.workspace import cached


def parse_json_array(body):
    try:
        parsed = json.loads(body)
    except (TypeError, ValueError):
        return None
    return parsed if isinstance(parsed, list) else None


def expected_messages(snapshots, should_publish):
    return {
        (snapshot_id, index): ("crypto_" + item["id"], json.dumps(item))
        for snapshot_id, collector_id, _, body in snapshots
        for index, item in enumerate(parse_json_array(body) or [])
        if isinstance(item, dict) and isinstance(item.get("id"), str)
        if should_publish(collector_id, item["id"])
    }


def collect_messages(df):
    rows = values(df, "snapshot_id", "item_index", "topic", "payload")
    messages = {
        (s, index): (topic, json.dumps(json.loads(text)))
        for s, index, topic, text in rows
    }
    assert len(messages) == len(rows)
    return messages


def test_each_collector_publishes_its_own_watchlist(spark, data_dir):
    snapshots = values(read_table(spark, data_dir, "market_snapshots"))
    watchlist_entries = set(values(read_table(spark, data_dir, "watchlists")))
    expected = expected_messages(snapshots, lambda *entry: entry in watchlist_entries)
    assert collect_messages(publish_watchlists_stream(spark, data_dir)) == expected


def test_backfilled_topics_decode_to_original_ticks_in_order(spark, data_dir, tmp_path):
    ticks_df = read_table(spark, data_dir, "tick_batches").drop("batch_id").distinct()
    encode_ticks(spark, data_dir, str(tmp_path))
    encoded_df = encode_ticks(spark, data_dir, str(tmp_path))

    assert_same_rows(
        decode_messages(encoded_df).drop("topic"),
        ticks_df.dropna(subset="id"),
        exact=True,
    )
    rejects_df = spark.read.parquet(f"{tmp_path}/rejects")
    assert values(rejects_df, "tick_seq") == values(
        ticks_df.filter("id IS NULL"), "tick_seq"
    )
    log_df = spark.read.parquet(f"{tmp_path}/messages")
    by_offset = [
        (topic, seq)
        for topic, _, seq in values(log_df, "topic", "msg_offset", "tick_seq")
    ]
    assert by_offset == values(log_df, "topic", "tick_seq")


@pytest.mark.parametrize(
    "rows_per_commit, n_commits, n_counts", [(1000, 1, 1), (200, 2, 3)]
)
def test_backfill_avoids_redundant_counts_anti_joins_and_sorts(
    spark, tmp_path, monkeypatch, rows_per_commit, n_commits, n_counts
):
    assets = ["hot", "", "hot", None, "hot", "rare"]
    ticks = [make_tick(n, None, None, assets[n % 6]) for n in reversed(range(300))]
    append_table_file(tmp_path, "tick_batches", ticks + ticks[::7])
    append = AppendTable.append
    count = type(spark.range(0)).count
    plans = []
    count_calls = []

    def spy_append(self, df, token):
        if self.folder.path.endswith("messages"):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        append(self, df, token)

    def spy_count(df):
        count_calls.append(df)
        return count(df)

    monkeypatch.setattr(AppendTable, "append", spy_append)
    monkeypatch.setattr(type(spark.range(0)), "count", spy_count)
    with setting(spark, MAX_ROWS_SETTING, rows_per_commit):
        encode_ticks(spark, tmp_path, f"{tmp_path}/out")

    assert (len(plans), len(count_calls)) == (n_commits, n_counts)
    assert not any(re.search(r"LeftAnti|Sort \[.*msg_offset", plan) for plan in plans)
    assert all(plan.index("Window") < plan.index("Sort") for plan in plans)

    for file in tmp_path.glob("out/messages/commit=*/*.parquet"):
        offsets = pq.ParquetFile(file).read(["topic", "msg_offset"])
        assert offsets == offsets.sort_by(
            [("topic", "ascending"), ("msg_offset", "ascending")]
        )
    log_df = spark.read.parquet(f"{tmp_path}/out/messages")
    assert values(log_df, "topic", "msg_offset", "tick_seq") == [
        (f"crypto_{asset}", offset, n)
        for asset in ("", "hot", "rare")
        for offset, n in enumerate(n for n in range(300) if assets[n % 6] == asset)
    ]
    rejects_df = spark.read.parquet(f"{tmp_path}/out/rejects")
    assert values(rejects_df, "tick_seq") == [(n,) for n in range(3, 300, 6)]


@pytest.mark.parametrize(
    "query, table, n_rows",
    [
        (publish_snapshots, "messages", 45),
        (encode_ticks, "messages", 200),
    ],
)
def test_multi_commit_backlog_resumed_after_failure_matches_single_commit(
    spark, odd_dir, tmp_path, monkeypatch, query, table, n_rows
):
    query(spark, odd_dir, f"{tmp_path}/whole")
    append = AppendTable.append
    n_writes = itertools.count(1)

    def fail_third_append(self, df, token):
        if self.folder.path.endswith(table) and next(n_writes) == 3:
            raise ConnectionError("the store went away")
        append(self, df, token)

    monkeypatch.setattr(AppendTable, "append", fail_third_append)
    with setting(spark, MAX_ROWS_SETTING, n_rows):
        with pytest.raises(Exception, match="the store went away"):
            query(spark, odd_dir, f"{tmp_path}/parts")
        query(spark, odd_dir, f"{tmp_path}/parts")

    assert len(list(tmp_path.glob(f"parts/{table}/commit=*"))) >= 4
    for name in (table, "rejects"):
        outputs = (
            spark.read.parquet(f"{tmp_path}/{run}/{name}") for run in ("whole", "parts")
        )
        assert_same_rows(*(df.drop("commit", "broker_ts") for df in outputs))


def test_items_are_filtered_before_caching(spark, tmp_path, monkeypatch):
    cached_ids = []

    def spy_cached(df):
        cached_ids.extend(values(df, "id"))
        return cached(df)

    monkeypatch.setattr(runner, "cached", spy_cached)
    body = json.dumps([quote("bitcoin"), quote("dogecoin")])
    append_table_file(tmp_path, "market_snapshots", [(1, 0, at(), body)])
    publish_snapshots(spark, tmp_path)
    assert cached_ids == [("bitcoin",)]
