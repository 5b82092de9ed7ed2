"""Run the feed's jobs and reports.

A message log is a directory or kafka://HOST:PORT. A history is a directory or a jdbc: URL. An index
is a directory or an Elasticsearch http(s):// URL. Connector options, including credentials, are
read from the JSON file passed as --options, under the keys files, kafka, jdbc and elasticsearch.
"""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone
from pathlib import Path

from pyspark.sql import SparkSession

from tickfold.catalog import find_queries, writes_output
from tickfold.commits import CommitListing
from tickfold.folder import Folder
from tickfold.jobs.archive import start_archiver
from tickfold.jobs.chain import run_pipeline, start_fan_out
from tickfold.jobs.healing import repair_index
from tickfold.jobs.history import History, start_history_job
from tickfold.jobs.latest import MESSAGE_ORDERS, start_latest_job
from tickfold.jobs.publish import start_publisher
from tickfold.jobs.repair import load_snapshots, replay
from tickfold.jobs.retirement import AssetRetirementJob
from tickfold.models.bot import run_bot
from tickfold.operators.batches import PREVIEW_ROWS
from tickfold.operators.messages import committed_offsets
from tickfold.schemas import (
    BASE_ASSET,
    DEFAULT_ASSETS,
    HISTORY,
    HISTORY_TOPICS,
    LATEST_TOPICS,
    SINK_NAME,
    TABLES,
    TOPIC_PREFIX,
)
from tickfold.session import build_session
from tickfold.sinks.database import DatabaseTable
from tickfold.sinks.index import Index, KeyedTable, SearchIndex
from tickfold.sinks.periods import superseded_periods
from tickfold.sinks.tables import AppendTable
from tickfold.sources.messages import Broker, MessageLog, MessageTable
from tickfold.sources.snapshots import Landing
from tickfold.sources.tables import read_committed, read_files
from tickfold.streaming.consumer import Subscription
from tickfold.streaming.runner import Job, await_queries


@dataclass(frozen=True)
class StoreFactory:
    """Creates sources and sinks from command-line paths and URLs."""

    spark: SparkSession
    options: Mapping[str, Mapping[str, str]]
    name: str = SINK_NAME
    prefix: str = TOPIC_PREFIX

    def landing(self, path: str, layout: str) -> Landing:
        """Return the landing zone for API responses at ``path``."""
        return Landing(path, layout, self.options.get("files", {}))

    def log(self, uri: str) -> MessageLog:
        """Return a Kafka broker for a kafka:// URL, otherwise a message table."""
        if uri.startswith("kafka://"):
            servers = uri.removeprefix("kafka://")
            return Broker(servers, self.options.get("kafka", {}), self.prefix)
        return MessageTable(uri, self.options.get("files", {}))

    def history(self, uri: str) -> History:
        """Return a database table for a JDBC URL, otherwise a Parquet table."""
        if uri.startswith("jdbc:"):
            return DatabaseTable(
                self.spark, uri, self.name, self.options.get("jdbc", {})
            )
        return AppendTable(self.spark, uri, HISTORY)

    def index(self, uri: str) -> Index:
        """Return an Elasticsearch index for an HTTP(S) URL, otherwise a keyed Parquet table."""
        if uri.startswith(("http://", "https://")):
            return SearchIndex(uri, self.name, self.options.get("elasticsearch", {}))
        return KeyedTable(self.spark, uri)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Job failures propagate so that a scheduler can detect them and retry."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in sorted(find_queries().items()):
            print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tickfold").setLevel(logging.INFO)
    options = json.loads(args.options.read_text()) if args.options else {}
    spark = build_session(f"tickfold {args.command}")
    args.run(StoreFactory(spark, options, args.sink_name, args.prefix), args)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(prog="tickfold", description=__doc__)
    parser.add_argument("--options", type=Path, help="JSON file with connector options")
    parser.add_argument(
        "--prefix", default=TOPIC_PREFIX, help="what topic names start with"
    )
    parser.add_argument(
        "--sink-name", default=SINK_NAME, help="database table or search index"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *required: str
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        sub.set_defaults(run=handler)
        for option in required:
            sub.add_argument(f"--{option}", required=True)
        return sub

    publish = add_command("publish", _cmd_publish, "source", "target")
    history = add_command("history", _history, "source", "target")
    latest = add_command("latest", _cmd_latest, "source", "target")
    fan_out = add_command("fan-out", _cmd_fan_out, "source", "history", "index")
    chain = add_command(
        "chain", _cmd_chain, "source", "log", "history", "index", "folder"
    )
    load = add_command("load", _load, "source", "target", "rejects")
    repair = add_command("replay", _cmd_replay, "records", "index")
    archive = add_command("archive", _cmd_archive, "source", "target")
    add_command("heal", _cmd_heal, "history", "index")
    retire = add_command("retire", _retire, "history", "index", "archive")
    bot = add_command("bot", _cmd_bot, "history", "index", "folder")
    add_command("superseded", _superseded, "table")
    query = add_command("query", _cmd_query, "data")
    subparsers.add_parser("list", help="List the ready-made queries.")

    for sub in (publish, chain, load):
        sub.add_argument("--layout", choices=["table", "files"], default="table")
    filters = publish.add_mutually_exclusive_group()
    filters.add_argument(
        "--assets", nargs="*", default=DEFAULT_ASSETS, help="name none for all ids"
    )
    filters.add_argument(
        "--watchlists", help="table of the ids that each collector publishes"
    )
    chain.add_argument(
        "--assets", nargs="+", default=DEFAULT_ASSETS, help="ids to publish"
    )
    chain.add_argument(
        "--history-assets", nargs="+", default=[BASE_ASSET], help="ids to append"
    )
    for sub in (latest, repair):
        sub.add_argument(
            "--order", choices=MESSAGE_ORDERS, default="arrival", help="what is last"
        )
        sub.add_argument("--nulls", choices=["keep", "overwrite"], default="keep")
    for sub in (publish, history, latest, fan_out, archive):
        sub.add_argument(
            "--checkpoint", required=True, help="folder for the job's progress"
        )
        sub.add_argument(
            "--records", help="folder for audit and rejects (CHECKPOINT-records)"
        )
        sub.add_argument(
            "--every", help="keep running at this interval, such as '5 minutes'"
        )
        sub.set_defaults(on_error="fail")
    for sub, topics in (
        (history, HISTORY_TOPICS),
        (latest, LATEST_TOPICS),
        (fan_out, None),
    ):
        sub.add_argument(
            "--topics", nargs="*", default=topics, help="name none for all topics"
        )
        sub.add_argument(
            "--start", default="earliest", help="earliest, latest or an offsets table"
        )
    history.add_argument(
        "--preview", type=int, default=PREVIEW_ROWS, help="rows shown per batch"
    )
    latest.add_argument("--on-error", choices=["fail", "quarantine"], default="fail")
    bot.add_argument("--as-of", type=_parse_timestamp, help="ISO time, UTC if no zone")
    retire.add_argument(
        "--cutoff",
        type=_parse_timestamp,
        required=True,
        help="ISO time, UTC if no zone",
    )
    query.add_argument("name", choices=sorted(find_queries()), metavar="NAME")
    query.add_argument("--out", help="folder for the tables that the query writes")
    query.add_argument(
        "--save", help="new folder for the result; without it, rows are shown"
    )
    return parser


def _parse_timestamp(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed.replace(tzinfo=parsed.tzinfo or timezone.utc)


def _job(args: argparse.Namespace) -> Job:
    records_dir = args.records or f"{args.checkpoint.rstrip('/')}-records"
    return Job(args.checkpoint, records_dir, args.every, args.on_error)


def _build_subscription(stores: StoreFactory, args: argparse.Namespace) -> Subscription:
    starting_offsets = args.start
    if starting_offsets not in ("earliest", "latest"):
        offset_commits = read_files(
            stores.spark, starting_offsets, TABLES["consumer_offsets"]
        )
        starting_offsets = committed_offsets(offset_commits, consumer=args.command)
    return Subscription(stores.log(args.source), args.topics or None, starting_offsets)


def _cmd_publish(stores: StoreFactory, args: argparse.Namespace) -> None:
    """Publish landed responses as one message per asset."""
    source = stores.landing(args.source, args.layout)
    target = stores.log(args.target)
    publish_kwargs = {"asset_ids": args.assets or None, "prefix": args.prefix}
    if args.watchlists:
        watchlists = read_files(stores.spark, args.watchlists, TABLES["watchlists"])
        publish_kwargs |= {"asset_ids": None, "watchlists": watchlists}
    await_queries(
        start_publisher(stores.spark, source, target, _job(args), **publish_kwargs)
    )


def _history(stores: StoreFactory, args: argparse.Namespace) -> None:
    """Append messages to the price history."""
    subscription = _build_subscription(stores, args)
    target = stores.history(args.target)
    await_queries(
        start_history_job(stores.spark, subscription, target, _job(args), args.preview)
    )


def _cmd_latest(stores: StoreFactory, args: argparse.Namespace) -> None:
    """Upsert messages into the latest-quote index."""
    subscription = _build_subscription(stores, args)
    target = stores.index(args.target)
    order = MESSAGE_ORDERS[args.order]
    await_queries(
        start_latest_job(
            stores.spark, subscription, target, _job(args), order, args.nulls
        )
    )


def _cmd_fan_out(stores: StoreFactory, args: argparse.Namespace) -> None:
    """Read the message log once and write to both the history and the index."""
    history = stores.history(args.history)
    index = stores.index(args.index)
    await_queries(
        start_fan_out(
            stores.spark, _build_subscription(stores, args), history, index, _job(args)
        )
    )


def _cmd_chain(stores: StoreFactory, args: argparse.Namespace) -> None:
    """Publish landed responses, consume them into the history and the index, then exit."""
    run_pipeline(
        stores.spark,
        stores.landing(args.source, args.layout),
        stores.log(args.log),
        stores.history(args.history),
        stores.index(args.index),
        args.folder,
        asset_ids=args.assets,
        history_ids=args.history_assets,
        prefix=args.prefix,
    )


def _load(stores: StoreFactory, args: argparse.Namespace) -> None:
    """Load archived responses directly into a history table."""
    archive = stores.landing(args.source, args.layout)
    load_snapshots(stores.spark, archive, args.target, args.rejects)


def _cmd_replay(stores: StoreFactory, args: argparse.Namespace) -> None:
    """Replay the latest-quote job's quarantined batches into its index."""
    quarantine = read_committed(stores.spark, f"{args.records}/quarantine")
    index = stores.index(args.index)
    ledger = f"{args.records}/replayed"
    replay(quarantine, index, MESSAGE_ORDERS[args.order], ledger, args.nulls).show(
        truncate=False
    )


def _cmd_archive(stores: StoreFactory, args: argparse.Namespace) -> None:
    """Append raw messages from all topics to a long-term archive."""
    await_queries(
        start_archiver(stores.spark, stores.log(args.source), args.target, _job(args))
    )


def _cmd_heal(stores: StoreFactory, args: argparse.Namespace) -> None:
    """Repair missing, stale and null-timestamp index documents from the history."""
    documents = repair_index(
        stores.history(args.history).read(), stores.index(args.index)
    )
    documents.groupBy("action").count().show()


def _retire(stores: StoreFactory, args: argparse.Namespace) -> None:
    """Move the assets last seen before a cutoff from both sinks to an archive."""
    history = AppendTable(stores.spark, args.history, HISTORY)
    retirement_job = AssetRetirementJob(history, stores.index(args.index), args.archive)
    retirement_job.run(args.cutoff)
    retirement_job.report(args.cutoff).filter("retired").show(truncate=False)


def _cmd_bot(stores: StoreFactory, args: argparse.Namespace) -> None:
    """Compute the bot's decisions for the last completed 30-minute window."""
    history = stores.history(args.history)
    index = stores.index(args.index)
    as_of = args.as_of or datetime.now(timezone.utc)
    run_bot(history.read(), index.read(), args.folder, as_of).show(truncate=False)


def _superseded(stores: StoreFactory, args: argparse.Namespace) -> None:
    """List table directories that new readers no longer need, for manual cleanup."""
    folder = Folder(stores.spark, args.table)
    for name in [*CommitListing(folder).superseded(), *superseded_periods(folder)]:
        print(f"{folder.path}/{name}")


def _cmd_query(stores: StoreFactory, args: argparse.Namespace) -> None:
    """Run a built-in query against a directory of feed tables."""
    query = find_queries()[args.name]
    output_kwargs = {"out_dir": args.out} if writes_output(query) else {}
    result = query(stores.spark, args.data, **output_kwargs)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=False)
