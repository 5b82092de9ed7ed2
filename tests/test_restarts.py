"""Test that streaming results are independent of input batching, arrival order and restarts."""

import glob
import itertools
import os
import random
from contextlib import contextmanager
from unittest import mock

import pytest

from tests.compare import assert_same_rows, run_sql_statement
from tests.rows import at, append_table_file, make_tick, values
from tickfold.folder import Folder
from tickfold.models.anomalies import score_tick_anomalies
from tickfold.sinks import periods
from tickfold.sources.tables import stream_table
from tickfold.streaming.alerts import PriceAlerts
from tickfold.streaming.candles import stream_half_hour_candles
from tickfold.streaming.lateness import LateTickRouter
from tickfold.streaming.market_total import stream_market_total
from tickfold.streaming.runner import Job, await_queries

OUTAGE_MESSAGE = "the store went away"


class WriteFailureInjector:
    """Fail the next write to each table under a watched directory, after its files are staged."""

    def __init__(self):
        self.watched = set()
        self._failed = set()

    def patch(self):
        original_staged = Folder.staged

        def fail_once(folder, name):
            is_target = name.startswith("commit=") and folder.path.startswith(
                tuple(self.watched)
            )
            if is_target and folder.path not in self._failed:
                self._failed.add(folder.path)
                return _fail_after_staging(original_staged(folder, name))
            return original_staged(folder, name)

        return mock.patch.object(Folder, "staged", fail_once)


@contextmanager
def _fail_after_staging(staging):
    with staging as staging_dir:
        yield staging_dir
        raise OSError(OUTAGE_MESSAGE)


def split_into_three_batches(rows, table):
    """Shuffle rows into three batches. For ticks, the last batch redelivers some earlier rows."""
    rows = random.Random(1).sample(rows, len(rows))
    first_end = len(rows) // 3
    second_end = 2 * len(rows) // 3
    duplicates = rows[20:90] if table == "tick_batches" else []
    return rows[:first_end], rows[first_end:second_end], duplicates + rows[second_end:]


def remove_last_checkpoint_commit(out_dir):
    """Delete each checkpoint's last commit to simulate a crash after writing to the sink."""
    for commits_dir in glob.glob(f"{out_dir}/**/checkpoint/commits", recursive=True):
        last_batch_id = max(
            int(name) for name in os.listdir(commits_dir) if name.isdigit()
        )
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            os.remove(f"{commits_dir}/{name}")


def test_market_totals_are_revised_when_older_batches_arrive(
    spark, odd_feed, odd_dir, tmp_path
):
    for batch in split_into_three_batches(odd_feed["tick_batches"], "tick_batches"):
        append_table_file(tmp_path, "tick_batches", batch)
        totals_df = stream_market_total(spark, tmp_path, f"{tmp_path}/out")
    assert_same_rows(totals_df, run_sql_statement("stream_market_total", odd_dir))


def test_all_ticks_are_scored_when_assets_arrive_separately(
    spark, odd_feed, odd_dir, tmp_path
):
    append_table_file(tmp_path, "price_history", odd_feed["price_history"])
    for is_bitcoin in (True, False):
        ticks = [
            tick
            for tick in odd_feed["tick_batches"]
            if (tick[2] == "bitcoin") == is_bitcoin
        ]
        append_table_file(tmp_path, "tick_batches", ticks)
        scored_df = score_tick_anomalies(spark, tmp_path, f"{tmp_path}/out")
    assert_same_rows(scored_df, run_sql_statement("score_tick_anomalies", odd_dir))


def test_late_tick_retracts_only_invalidated_alerts(spark, tmp_path):
    alerts = PriceAlerts(spark, Job.at(tmp_path / "job"))
    for prices_by_seq, expected in [
        ({1: 100, 4: 103, 5: 110}, [(4, 100), (5, 103)]),
        ({2: 101.5}, [(5, 103)]),
        ({3: 100}, [(4, 100), (5, 103)]),
    ]:
        ticks = [
            make_tick(n, at(minutes=n), price) for n, price in prices_by_seq.items()
        ]
        append_table_file(tmp_path, "tick_batches", ticks)
        await_queries(alerts.start(stream_table(spark, tmp_path, "tick_batches")))
        assert values(alerts.read(), "tick_seq", "previous_price") == expected
    assert values(alerts.alerts.withdrawn.read(), "tick_seq") == [(4,)]


def test_each_tick_is_routed_to_one_table_with_out_of_order_batches(
    spark, odd_feed, tmp_path
):
    router = LateTickRouter(spark, Job.at(tmp_path / "job"))
    ticks = odd_feed["tick_batches"]
    for is_first_load in (True, False):
        append_table_file(
            tmp_path,
            "tick_batches",
            [row for row in ticks if (row[1] % 10 == 5) == is_first_load],
        )
        await_queries(router.start(stream_table(spark, tmp_path, "tick_batches")))
    late_seqs = set(
        run_sql_statement("stream_divert_late_ticks", tmp_path)["tick_seq"].to_pylist()
    )
    on_time_seqs = {row[0] for row in ticks} - late_seqs
    for table, expected in ((router.late, late_seqs), (router.timely, on_time_seqs)):
        assert [seq for (seq,) in values(table.read(), "tick_seq")] == sorted(expected)
