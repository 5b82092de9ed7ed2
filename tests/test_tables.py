"""Test atomic, idempotent writes to Parquet tables, and the shared working directory."""

import os
import re
from types import SimpleNamespace

import pytest

from tests.rows import at, make_dataframe, values
from tickfold import workspace
from tickfold.commits import CommitListing, token_of
from tickfold.functions.clock import DAY
from tickfold.sinks import periods, tables
from tickfold.sinks.periods import PeriodTable, superseded_periods
from tickfold.sinks.records import RecordLog
from tickfold.sinks.tables import AppendTable, VersionedTable
from tickfold.sources.tables import read_files

DAY_ROW_SCHEMA = "time timestamp, n bigint"


def make_failing_df(spark):
    return spark.range(0, 8, 1, 4).selectExpr(
        "if(id = 7, raise_error('disk full'), id) AS id"
    )


def test_append_is_idempotent_per_token(spark, tmp_path):
    table = AppendTable(spark, tmp_path / "with space, and comma", "id bigint")
    assert values(table.read()) == []
    for token, n_rows in [("a-0", 2), ("a-0", 5), ("a-1", 1)]:
        table.append(spark.range(n_rows), token)
    assert values(table.read()) == [(0,), (0,), (1,)]
    assert values(table.read("a-1")) == [(0,)]
    assert table.tokens() == ["a-0", "a-1"]


def test_append_deduplicates_on_unique_key(spark, tmp_path):
    table = AppendTable(spark, tmp_path, "id bigint", unique_by="id")
    table.append(spark.range(0, 10, 2), "even")
    table.append(spark.range(3, 7), "middle")
    assert values(table.read("middle")) == [(3,), (5,)]


def test_read_around_prunes_old_commits_outside_batch_range(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "COMMITS_PER_RANGE_UPDATE", 2)
    table = AppendTable(spark, tmp_path, "id bigint", unique_by="id")
    for start in range(0, 50, 10):
        table.append(spark.range(start, start + 12, 1, 1), f"from_{start}")
    assert values(table.read()) == [(n,) for n in range(52)]

    pruned_df = table.read_around(spark.range(15, 18), "id")
    assert values(pruned_df) == [(15,), (16,), (17,)]
    assert sorted(
        re.search(r"from_\d+", file)[0] for file in pruned_df.inputFiles()
    ) == [
        "from_10",
        "from_40",
    ]


def test_read_rejects_directory_with_unmanaged_files(spark, tmp_path):
    (tmp_path / "part-0.parquet").touch()
    with pytest.raises(ValueError, match="did not write"):
        AppendTable(spark, tmp_path, "id bigint").read()


def test_failed_append_leaves_no_files(spark, tmp_path):
    with pytest.raises(Exception, match="disk full"):
        AppendTable(spark, tmp_path, "id bigint").append(make_failing_df(spark), "a")
    assert os.listdir(tmp_path) == []


def test_failed_replace_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, tmp_path.as_uri(), "id bigint")
    table.replace(spark.range(1), "old")
    with pytest.raises(Exception, match="disk full"):
        table.replace(make_failing_df(spark), "new")
    assert values(table.read()) == [(0,)]


@pytest.mark.parametrize("lost", ["part-00001*", "_holds-*", "*"])
@pytest.mark.parametrize("kind", [AppendTable, VersionedTable])
def test_incomplete_commit_is_ignored_and_rewritten_on_retry(
    spark, tmp_path, kind, lost
):
    table = kind(spark, tmp_path, "id bigint")
    write = table.append if kind is AppendTable else table.replace
    write(spark.range(1), "first")
    write(spark.range(1, 5, 1, 2), "second")
    # Simulate an object store failure while copying the second commit to its final path.
    for file in tmp_path.glob(f"*-second/{lost}"):
        file.unlink()
    assert table.tokens() == ["first"]
    assert (
        values(table.read())
        == values(read_files(spark, tmp_path, "id bigint"))
        == [(0,)]
    )

    write(spark.range(1, 5, 1, 2), "second")
    expected = [(n,) for n in range(0 if kind is AppendTable else 1, 5)]
    assert (
        values(table.read())
        == values(read_files(spark, tmp_path, "id bigint"))
        == expected
    )
    assert token_of(CommitListing(table.folder).superseded()[-1]) == "second"


def test_rewrite_replaces_rows_but_retains_commit_tokens(spark, tmp_path):
    table = AppendTable(spark, tmp_path, "id bigint")
    table.append(spark.range(4), "batch-0")
    table.rewrite(table.read().filter("id > 1"), "rewrite")
    for token in ("batch-0", "batch-1"):
        table.append(spark.range(9, 10), token)
    assert values(table.read()) == [(2,), (3,), (9,)]


def test_writer_removes_only_its_own_old_versions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "VERSIONS_KEPT", 2)
    VersionedTable(spark, tmp_path, "id bigint").replace(spark.range(1), "earlier-run")
    table = VersionedTable(spark, tmp_path, "id bigint")
    for token in "abc":
        table.replace(table.read().selectExpr("id + 1 AS id"), token)
    assert table.tokens() == ["earlier-run", "b", "c"]
    assert values(table.read()) == [(3,)]


def test_daily_table_overwrites_only_specified_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(periods, "VERSIONS_KEPT", 1)
    table = PeriodTable(spark, tmp_path, DAY_ROW_SCHEMA, "time", DAY)
    table.replace(
        make_dataframe(spark, DAY_ROW_SCHEMA, [(at(days=day), 1) for day in range(3)]),
        "a",
        set(),
    )
    first_day, second_day, third_day = sorted(table.periods())

    updates_df = make_dataframe(
        spark, DAY_ROW_SCHEMA, [(at(days=1, hours=23), 2), (at(days=5), 2)]
    )
    assert table.periods_touched_by(updates_df) == {second_day}
    with pytest.raises(ValueError, match="not being replaced"):
        table.replace(updates_df, "b", {third_day})
    table.replace(updates_df, "b", {second_day, third_day})
    replaced = [name.rpartition("=")[2] for name in superseded_periods(table.folder)]
    assert replaced == [str(second_day), str(third_day)]
    table.replace(make_dataframe(spark, DAY_ROW_SCHEMA, []), "c", set())

    assert values(table.read()) == [
        (at(), 1),
        (at(days=1, hours=23), 2),
        (at(days=5), 2),
    ]
    assert [path.name for path in tmp_path.glob("*-a/period_no=*")] == [
        f"period_no={first_day}"
    ]


def test_record_log_returns_latest_record(spark, tmp_path):
    log = RecordLog(spark, tmp_path / "log")
    assert log.last() is None
    for n in range(3):
        log.add({"n": n})
    assert log.last() == {"n": 2}
    assert values(log.read("n bigint"), "n") == [(0,), (1,), (2,)]


def test_output_defaults_to_unique_path_in_shared_dir(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir")
    first_dir, second_dir = (
        workspace.resolve_output_dir(spark, None, "job") for _ in range(2)
    )
    assert first_dir.startswith(shared_dir) and first_dir != second_dir
    assert workspace.resolve_output_dir(spark, "/chosen", "job") == "/chosen"


def test_cluster_without_shared_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
