"""Tests for output and crash recovery of repair, archive, migration, merge and retirement jobs."""

import json
import math
import os
import shutil
import zlib
from collections import Counter, defaultdict
from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException
from tests.rows import (
    at,
    make_dataframe,
    append_table_file,
    make_message,
    quote,
    setting,
    values,
)
from tickfold.folder import Folder
from tickfold.jobs.archive import archive_log_to_object_store, summarize_archive
from tickfold.jobs.consensus import consensus_prices, write_consensus_prices
from tickfold.jobs.merging import merge_split_assets
from tickfold.jobs.migration import migrate_log_and_checkpoints
from tickfold.jobs.retirement import AssetRetirementJob
from tickfold.operators import joins
from tickfold.schemas import DOCUMENT, HISTORY, MESSAGE
from tickfold.sinks.index import KeyedTable
from tickfold.sinks.tables import AppendTable
from tickfold.sources.tables import read_committed, read_table
from tickfold.streaming.runner import Job


@contextmanager
def stopping_halfway(monkeypatch, n_successes):
    """Allow ``n_successes`` commits, then fail the next one after copying only its data files."""
    original_staged, commit_names = Folder.staged, []

    @contextmanager
    def failing_staged(folder, name):
        with original_staged(folder, name) as staging_dir:
            yield staging_dir
            commit_names.extend([name] * name.startswith("commit="))
            if name.startswith("commit=") and len(commit_names) > n_successes:
                ignore_markers = shutil.ignore_patterns("_*")
                shutil.copytree(
                    f"{folder.path}/{staging_dir}",
                    f"{folder.path}/{name}",
                    ignore=ignore_markers,
                )
                raise OSError("the store went away")

    with monkeypatch.context() as patch:
        patch.setattr(Folder, "staged", failing_staged)
        with pytest.raises((OSError, StreamingQueryException), match="went away"):
            yield


@pytest.fixture(params=["keyed table", "search index"])
def index(request, spark, tmp_path):
    if request.param == "search index":
        return request.getfixturevalue("search_index")
    return KeyedTable(spark, tmp_path / "index")


def test_archive_writes_messages_exactly_once_after_partial_commit(
    spark, odd_feed, tmp_path, monkeypatch
):
    messages = odd_feed["quote_messages"]
    output_dir = f"{tmp_path}/out"
    append_table_file(tmp_path, "quote_messages", messages[::2])
    before = values(archive_log_to_object_store(spark, tmp_path, output_dir))
    append_table_file(tmp_path, "quote_messages", messages[1::2])
    with stopping_halfway(monkeypatch, 0):
        archive_log_to_object_store(spark, tmp_path, output_dir)
    assert values(summarize_archive(spark, f"{output_dir}/messages")) == before

    groups = defaultdict(dict)
    for topic, partition, offset, ts, payload in messages:
        groups[topic, partition, ts.date()][offset] = payload
    expected = []
    for key, group in sorted(groups.items()):
        payloads = [payload for payload in group.values() if payload is not None]
        totals = (sum(map(metric, payloads)) for metric in (len, zlib.crc32))
        expected.append(
            (
                *key,
                len(group),
                min(group),
                max(group),
                len(group) - len(payloads),
                *totals,
            )
        )
    assert values(archive_log_to_object_store(spark, tmp_path, output_dir)) == expected
    archived = AppendTable(spark, f"{output_dir}/messages", MESSAGE).read()
    assert Counter(values(archived)) == Counter(messages)


def get_attempt_outcomes(spark, job):
    attempts = values(
        job.audit(spark).read(), "recorded_at", "batch_id", "n_rows", "status"
    )
    return [attempt[1:] for attempt in attempts]


def test_archive_audits_empty_failed_replayed_and_unreadable_batches(
    spark, tmp_path, monkeypatch
):
    job = Job.at(tmp_path / "out")

    def run_archive():
        archive_log_to_object_store(spark, tmp_path, job.records)

    path = append_table_file(tmp_path, "quote_messages", [])
    run_archive()
    assert not list(tmp_path.glob("out/messages/*"))

    append_table_file(
        tmp_path, "quote_messages", [make_message(0, None), make_message(1, b"")]
    )
    with stopping_halfway(monkeypatch, 0):
        run_archive()
    run_archive()
    for commit_file in ("1", ".1.crc"):
        os.remove(f"{job.checkpoint}/commits/{commit_file}")
    run_archive()

    # Simulate a corrupt Parquet file.
    (tmp_path / path / "damaged.parquet").write_text("no Parquet")
    with pytest.raises(StreamingQueryException):
        run_archive()

    assert get_attempt_outcomes(spark, job) == [
        (0, 0, "empty"),
        (1, 2, "failed"),
        (1, 2, "written"),
        (1, 2, "written"),
        (2, None, "failed"),
    ]
    assert read_committed(spark, job.path("messages")).count() == 2


def test_merge_writes_readable_tables_with_canonical_asset_ids(spark, tmp_path):
    raw_ids = ["gold", "gold", " GOLD", None, "Été", "été", "gold\t"]
    append_table_file(
        tmp_path, "price_history", [(asset, at(), 1.0, None, None) for asset in raw_ids]
    )
    documents = [("gold", None, 1.0, 5.0, None), ("Gold", at(), 2.0, None, None)]
    append_table_file(tmp_path, "latest_index", documents)
    append_table_file(
        tmp_path, "watchlists", [(1, "gold"), (1, "gold "), (2, "TIN"), (3, "Tin")]
    )
    summary = values(merge_split_assets(spark, tmp_path, f"{tmp_path}/out"))
    assert summary[:2] == [
        ("Tin", 2, 0, 0, 2, None, None),
        ("gold", 4, 3, 1, 1, at(), 2),
    ]

    def read_output(table_name, *columns):
        return values(read_table(spark, f"{tmp_path}/out", table_name), *columns)

    ids = [asset for (asset,) in read_output("price_history", "currency")]
    assert ids == [None, "gold", "gold", "gold", "gold\t", "Été", "été"]
    assert read_output("latest_index") == [("gold", at(), 2, None, None)]
    assert read_output("watchlists") == [(1, "gold"), (2, "Tin"), (3, "Tin")]


def set_up_retirement(spark, base_dir, index):
    rows = [("gone", at(), 1.0, None, None)] * 2 + [
        ("gone", None, math.nan, None, None)
    ]
    rows += [(None, at(), 1.0, None, None), ("live", at(), 1.0, None, None)]
    history = AppendTable(spark, base_dir / "history", HISTORY)
    history.append(make_dataframe(spark, HISTORY, rows), "batch")
    timestamps = {"gone": at(hours=1), "live": at(days=1), "undated": None}
    documents = [(asset, ts, 1.0, None, None) for asset, ts in timestamps.items()]
    index.amend(make_dataframe(spark, DOCUMENT, documents), "batch")
    return AssetRetirementJob(history, index, base_dir / "archive")


EXPECTED_RETIREMENT_REPORT = [
    ("gone", at(hours=1), True, 0, 3, 0, 1),
    ("live", at(days=1), False, 1, 0, 1, 0),
    ("undated", None, False, 0, 0, 1, 0),
]


def test_retirement_archives_delisted_asset_once(spark, index, tmp_path):
    job = set_up_retirement(spark, tmp_path, index)
    for _ in range(2):
        job.run(at(days=1))
        assert values(job.report(at(days=1))) == EXPECTED_RETIREMENT_REPORT
    assert len(job.archived_rows.tokens()) == 1


def test_retirement_recovers_from_failure_at_each_write(spark, tmp_path, monkeypatch):
    job = set_up_retirement(spark, tmp_path, KeyedTable(spark, tmp_path / "index"))
    for n_successes in (0, 1, 1, 1, 1):
        with stopping_halfway(monkeypatch, n_successes):
            job.run(at(days=1))
    job.run(at(days=1))
    assert values(job.report(at(days=1))) == EXPECTED_RETIREMENT_REPORT


def test_consensus_uses_latest_price_per_collector_and_records_dissent(spark, tmp_path):
    votes = [(1, 500), (1, 100), (2, 100.5), (3, 120), (4, "100")]
    responses = [
        (n, collector, at(seconds=n), json.dumps([quote("a", price)]))
        for n, (collector, price) in enumerate(votes)
    ]
    append_table_file(tmp_path, "market_snapshots", responses)
    prices = consensus_prices(spark, tmp_path, f"{tmp_path}/out")
    assert values(prices) == [("a", at(), 3, 100.5, 1, "agreed")]
    dissent = read_committed(spark, f"{tmp_path}/out/dissent")
    assert values(dissent, "collector_id", "snapshot_id", "price") == [(3, 3, 120)]


def test_consensus_joins_votes_only_for_hot_keys_and_keys_with_dissent(
    spark, tmp_path, monkeypatch
):
    votes = [
        ("calm", at(minutes=5 * n), c, n, 100.0 + c / 10)
        for n in range(1000)
        for c in (1, 2)
    ]
    votes += [("crowded", at(), c, c, 100.0 if c else 200.0) for c in range(500)]
    votes += [
        ("split", at(), c, c, price) for c, price in enumerate([50.0, 100.0, 100.0])
    ]
    schema = (
        "currency string, slot_start timestamp, collector_id bigint, snapshot_id bigint, "
        "price double"
    )
    original_size_in_bytes = joins.size_in_bytes
    lookups = []

    def spy_size_in_bytes(df):
        lookups.append([currency for (currency,) in values(df, "currency")])
        return original_size_in_bytes(df)

    monkeypatch.setattr(joins, "size_in_bytes", spy_size_in_bytes)
    prices = write_consensus_prices(make_dataframe(spark, schema, votes), str(tmp_path))

    hot_keys, dissent_keys = lookups
    assert "crowded" in hot_keys and len(hot_keys) < 100
    assert dissent_keys == ["crowded", "split"]
    assert Counter(values(prices, "currency", "n_votes", "n_dissenting")) == {
        ("calm", 2, 0): 1000,
        ("crowded", 500, 1): 1,
        ("split", 3, 1): 1,
    }


@pytest.mark.parametrize("broadcast_limit", [joins.DEFAULT_BROADCAST_LIMIT, 0])
def test_invalid_and_duplicate_responses_do_not_mask_dissent(
    spark, tmp_path, broadcast_limit
):
    # The malformed bodies and extreme prices are synthetic.
    bodies = [
        json.dumps([quote("a", price)]) for price in (1e-300, 1, 1e100, 1e100, 1e100)
    ]
    bodies += [
        None,
        "",
        "[]",
        "[{",
        json.dumps([quote(None, 1), quote("a"), quote("a", -1)]),
    ]
    responses = [(n, n, at(), body) for n, body in enumerate(bodies)] * 2
    responses += [
        (20, 1, None, bodies[1]),
        (21, None, at(), json.dumps([quote("b", 5)])),
    ]
    append_table_file(tmp_path, "market_snapshots", responses)
    with setting(spark, joins.BROADCAST_LIMIT_SETTING, broadcast_limit):
        prices = consensus_prices(spark, tmp_path, f"{tmp_path}/out")
    assert values(prices) == [
        ("a", at(), 5, 1e100, 1, "agreed"),
        ("b", at(), 1, 5, 0, "single"),
    ]
    assert values(read_committed(spark, f"{tmp_path}/out/dissent")) == [
        ("a", at(), 1, 1, 1, 1e100)
    ]


def test_consensus_without_votes_writes_empty_tables(spark, tmp_path):
    append_table_file(tmp_path, "market_snapshots", [(1, 1, at(), "[]")])
    assert consensus_prices(spark, tmp_path, f"{tmp_path}/out").isEmpty()
    assert read_committed(spark, f"{tmp_path}/out/dissent").isEmpty()
