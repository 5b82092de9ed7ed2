"""Tests for connectors, using an in-process database and fakes for the broker and search index."""

import json
import math
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from tests.rows import at, make_dataframe, values
from tests.stand_ins import sent
from tickfold.schemas import DOCUMENT, HISTORY
from tickfold.sinks.database import DatabaseTable, in_process_database
from tickfold.sinks.index import SearchIndex


@pytest.fixture
def database(spark):
    return DatabaseTable(spark, in_process_database(spark), connections=3)


def test_database_preserves_strings_timestamps_duplicates_and_nulls(spark, database):
    rows = [
        (None, None, None, None, None),
        ("a" * 40_000, at(microseconds=1), 1e-8, 2.0, 3.0),
        ("é ", at(days=9), 1.0, 2.0, 3.0),
        ("é ", at(days=9), 1.0, 2.0, 3.0),
    ]
    database.append(make_dataframe(spark, HISTORY, rows), "first")
    database.append(
        make_dataframe(spark, HISTORY, [("😀", at(), math.nan, math.inf, 0.0)]),
        "second",
    )
    assert values(database.read()) == [*rows, ("😀", at(), None, None, 0.0)]


def test_database_append_is_atomic_and_idempotent(spark, database):
    batch = make_dataframe(
        spark, HISTORY, [("a", at(), float(n), 1.0, 1.0) for n in range(4)]
    )
    failing_expr = expr("if(price = 3, raise_error('connection reset'), price)")
    with pytest.raises(Exception, match="connection reset"):
        database.append(batch.repartition(3).withColumn("price", failing_expr), "batch")
    assert database.read().count() == 0

    database.append(batch, "batch")
    database.append(batch, "batch")
    assert database.read().count() == 4
    catalog = spark.read.jdbc(database.url, "sys.systables").filter("tabletype = 'T'")
    assert values(catalog, "tablename") == [("CRYPTO_DATA",), ("CRYPTO_DATA_LOADS",)]


def test_rows_staged_twice_by_task_retry_are_loaded_once(spark, database, monkeypatch):
    original_insert = DatabaseTable._insert
    staging_tables = []

    def duplicate_first_insert(self, df, table):
        original_insert(self, df if staging_tables else df.union(df), table)
        staging_tables.append(table)

    monkeypatch.setattr(DatabaseTable, "_insert", duplicate_first_insert)
    database.append(
        make_dataframe(spark, HISTORY, [("a", at(), 1.0, 1.0, 1.0)]), "batch"
    )
    assert (len(staging_tables), database.read().count()) == (2, 1)


def test_outlier_timestamp_does_not_skew_read_partitions(spark, database):
    timestamps = [None, at(days=-19_900), *(at(minutes=7 * n) for n in range(898))]
    database.append(
        make_dataframe(spark, HISTORY, [("a", ts, 1.0, 1.0, 1.0) for ts in timestamps]),
        "batch",
    )
    partition_sizes = database.read().groupBy(spark_partition_id()).count()
    assert [size for (size,) in values(partition_sizes, "count")] == pytest.approx(
        [300] * 3, abs=5
    )


def test_database_is_configured_from_session_conf():
    # The password is a dummy value.
    settings = {
        "url": "jdbc:postgresql://db/quotes",
        "table": "prices",
        "password": "made-up",
    }
    conf = SimpleNamespace(
        getAll={f"spark.tickfold.jdbc.{k}": v for k, v in settings.items()}
    )
    table = DatabaseTable.from_session(SimpleNamespace(conf=conf))
    assert (table.url, table.table) == ("jdbc:postgresql://db/quotes", "prices")
    assert table.options == {"password": "made-up"}
    assert "made-up" not in repr(table)


def test_jdbc_url_is_required_on_cluster():
    with pytest.raises(RuntimeError, match="spark.tickfold.jdbc.url"):
        in_process_database(
            SimpleNamespace(sparkContext=SimpleNamespace(master="yarn"))
        )


def test_search_index_upserts_one_document_per_currency(spark, stand_in, tmp_path):
    options = {"file": str(tmp_path / "sent")}
    index = SearchIndex("http://search", options=options, connector=stand_in)
    quotes = [(2, "a", None, 2.0, None, None), (1, "a", None, 1.0, 5.0, None)]
    index.upsert(make_dataframe(spark, f"n bigint, {DOCUMENT}", quotes), "token", ["n"])

    assert sent(tmp_path / "sent") == [
        {
            "currency": "a",
            "timestamp": None,
            "price": 2.0,
            "volume": 5.0,
            "market_cap": None,
        }
    ]
    write_opts = index.write_options()
    assert write_opts["es.resource"] == "crypto_data"
    assert (write_opts["es.write.operation"], write_opts["es.mapping.id"]) == (
        "upsert",
        "currency",
    )


def test_search_index_upsert_ignores_non_finite_values(spark, stand_in, tmp_path):
    options = {"file": str(tmp_path / "sent")}
    index = SearchIndex("http://search", options=options, connector=stand_in)
    quotes = [(1, "a", None, 1.0, None, None), (2, "a", None, math.nan, math.inf, 3.0)]
    index.upsert(make_dataframe(spark, f"n bigint, {DOCUMENT}", quotes), "token", ["n"])
    assert sent(tmp_path / "sent") == [
        {
            "currency": "a",
            "timestamp": None,
            "price": 1.0,
            "volume": None,
            "market_cap": 3.0,
        }
    ]
