"""Tests for the CLI, run against the shared test SparkSession."""

import json

import pytest

from tests.rows import at, append_table_file, make_message, quote, values
from tickfold import cli
from tickfold.catalog import find_queries
from tickfold.plans.index_health import reconcile_sinks
from tickfold.plans.market import market_board
from tickfold.sinks.database import DatabaseTable, in_process_database
from tickfold.sinks.index import KeyedTable


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    return lambda command: cli.main(command.split())


@pytest.fixture
def poll(tmp_path):
    """Return a function that writes one response with the given prices to the landing directory."""
    (tmp_path / "landing").mkdir()

    def write_response(poll_id, **prices):
        body = [
            quote(asset, price, at(minutes=5 * poll_id))
            for asset, price in prices.items()
        ]
        (tmp_path / "landing" / f"{poll_id}.json").write_text(json.dumps(body))

    return write_response


def test_publish_history_and_latest_run_in_sequence(spark, run, poll, tmp_path):
    poll(1, bitcoin=100, solana=3, dogecoin=1)
    poll(2, bitcoin=101)
    offsets = append_table_file(
        tmp_path, "consumer_offsets", [("history", "crypto_bitcoin", 0, 0, at())]
    )
    url = in_process_database(spark)
    log = tmp_path / "log"

    run(
        f"publish --source {tmp_path}/landing --layout files --target {log} --checkpoint {log}-1"
    )
    run(f"history --source {log} --target {url} --start {offsets} --checkpoint {log}-2")
    run(f"latest --source {log} --target {tmp_path}/index --checkpoint {log}-3")

    assert values(DatabaseTable(spark, url).read(), "currency", "price") == [
        ("bitcoin", 101)
    ]
    documents = KeyedTable(spark, tmp_path / "index").read()
    assert values(documents, "currency", "price") == [("bitcoin", 101), ("solana", 3)]


def test_chain_is_idempotent(spark, run, poll, tmp_path):
    path_args = " ".join(
        f"--{n} {tmp_path}/{n}" for n in ("log", "history", "index", "folder")
    )
    chain_cmd = (
        f"--prefix coin. chain --source {tmp_path}/landing --layout files {path_args}"
    )
    run(chain_cmd)
    poll(1, bitcoin=100, tether=1)
    run(chain_cmd)
    run(chain_cmd)
    assert values(spark.read.parquet(f"{tmp_path}/history"), "price") == [(100,)]
    assert values(KeyedTable(spark, tmp_path / "index").read(), "price") == [
        (1,),
        (100,),
    ]


def test_reports_read_chain_output(spark, run, poll, tmp_path, capsys):
    index = f"{tmp_path}/latest_index.parquet"
    sink_args = f"--history {tmp_path}/price_history.parquet --index {index}"
    path_args = (
        f"--source {tmp_path}/landing --log {tmp_path}/log --folder {tmp_path}/jobs"
    )
    for poll_id in (1, 2):
        poll(poll_id, bitcoin=100 + poll_id, solana=poll_id)
        run(
            f"chain --layout files --history-assets bitcoin solana {path_args} {sink_args}"
        )

    prices = values(market_board(spark, tmp_path), "currency", "price")
    assert prices == [("bitcoin", 102), ("solana", 2)]
    statuses = values(
        reconcile_sinks(spark, tmp_path), "currency", "quoted_at", "status"
    )
    assert statuses == [
        (asset, at(minutes=10), "same") for asset in ("bitcoin", "solana")
    ]

    capsys.readouterr()
    run(f"superseded --table {index}")
    (old_version,) = capsys.readouterr().out.splitlines()
    assert old_version.startswith(f"{index}/commit=0000000000")


def test_chain_writes_history_for_selected_assets(spark, run, poll, tmp_path):
    poll(1, bitcoin=100, solana=3, tether=1)
    path_args = " ".join(
        f"--{n} {tmp_path}/{n}" for n in ("log", "history", "index", "folder")
    )
    run(
        f"chain --source {tmp_path}/landing --layout files {path_args} --history-assets solana tether"
    )
    assert values(spark.read.parquet(f"{tmp_path}/history"), "price") == [(1,), (3,)]


@pytest.mark.parametrize(
    "selection, topics",
    [
        ("--assets", ["crypto_bitcoin", "crypto_dogecoin"]),
        ("--watchlists {}", ["crypto_dogecoin"]),
    ],
)
def test_publish_selects_all_or_watchlisted_assets(
    spark, run, poll, tmp_path, selection, topics
):
    poll(1, bitcoin=100, dogecoin=1)
    watchlists = append_table_file(
        tmp_path, "watchlists", [(0, "dogecoin"), (1, "bitcoin")]
    )
    path_args = f"--source {tmp_path}/landing --target {tmp_path}/log --checkpoint {tmp_path}/job"
    run(f"publish --layout files {path_args} {selection.format(watchlists)}")
    assert values(spark.read.parquet(f"{tmp_path}/log"), "topic") == [
        (name,) for name in topics
    ]


def test_latest_and_replay_support_event_time_order_and_null_overwrite(
    spark, run, tmp_path
):
    newest = quote("bitcoin", 101, at(hours=1))
    late = quote("bitcoin", 99, at(), market_cap=5)
    log = append_table_file(
        tmp_path, "quote_messages", [make_message(0, newest), make_message(1, late)]
    )
    upsert_args = "--order event-time --nulls overwrite"
    latest_cmd = f"latest --source {log} --on-error quarantine {upsert_args}"
    run(f"{latest_cmd} --target {tmp_path}/direct --checkpoint {tmp_path}/good")
    run(f"{latest_cmd} --target {log} --checkpoint {tmp_path}/bad")
    run(
        f"replay --records {tmp_path}/bad-records --index {tmp_path}/replayed {upsert_args}"
    )
    for name in ("direct", "replayed"):
        documents = KeyedTable(spark, tmp_path / name).read()
        assert values(documents, "price", "market_cap") == [(101, None)]


def test_bot_reads_fan_out_output(spark, run, tmp_path):
    log = append_table_file(
        tmp_path,
        "quote_messages",
        [make_message(0, quote("new", 2, at()), "crypto_new")],
    )
    sink_args = f"--history {tmp_path}/history --index {tmp_path}/index"
    run(f"fan-out --source {log} {sink_args} --checkpoint {tmp_path}/progress")
    run(f"bot {sink_args} --folder {tmp_path}/bot --as-of {at(minutes=40).isoformat()}")
    decisions = spark.read.parquet(f"{tmp_path}/bot/decisions")
    (decision,) = values(decisions, "decided_at", "currency", "action")
    assert decision == (at(minutes=30), "new", "skip")


def test_replay_writes_quarantined_batches_to_valid_target(spark, run, tmp_path):
    log = append_table_file(
        tmp_path, "quote_messages", [make_message(0, quote("bitcoin", 100))]
    )
    run(
        f"latest --source {log} --target {log} --checkpoint {tmp_path}/job --on-error quarantine"
    )
    run(f"replay --records {tmp_path}/job-records --index {tmp_path}/index")
    assert values(KeyedTable(spark, tmp_path / "index").read(), "price") == [(100,)]


def test_load_ingests_archived_files_for_all_assets(spark, run, poll, tmp_path):
    poll(1, bitcoin=100, dogecoin=1)
    output_args = f"--target {tmp_path}/history --rejects {tmp_path}/rejects"
    run(f"load --source {tmp_path}/landing --layout files {output_args}")
    history = spark.read.parquet(f"{tmp_path}/history")
    assert values(history, "snapshot_id", "currency") == [
        (1, "bitcoin"),
        (1, "dogecoin"),
    ]


def test_query_runs_by_name(spark, run, odd_dir, tmp_path):
    run(
        f"query audit_batches --data {odd_dir} --out {tmp_path}/out --save {tmp_path}/result"
    )
    saved, written = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("result", "out/audit")
    )
    assert values(saved) == values(written.drop("commit")) != []


def test_list_prints_all_queries_with_descriptions(run, capsys):
    run("list")
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == sorted(find_queries())
    assert all(line.endswith(".") for line in lines)
