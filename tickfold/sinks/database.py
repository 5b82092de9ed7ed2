"""JDBC sink that stores the price history in a relational database."""

import math
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, unix_millis, xxhash64

from tickfold.functions.numbers import finite_or_null
from tickfold.operators.quotes import QUOTE_KEY, QUOTE_VALUES
from tickfold.schemas import HISTORY, SINK_NAME
from tickfold.sinks.tables import new_write_token
from tickfold.sources.tables import empty_table
from tickfold.workspace import scratch_folder

SETTINGS_PREFIX = "spark.tickfold.jdbc."

# Losing an executor just after its commit leaves duplicate staged rows, so staging is retried.
LOAD_ATTEMPTS = 3


@dataclass(frozen=True)
class DatabaseTable:
    """A JDBC table, created on first use. ``options`` holds credentials and other JDBC options.

    History rows have no primary key, so a plain JDBC append would duplicate them on a task retry or
    batch replay. Instead, up to ``connections`` tasks write to a staging table, and one transaction
    copies the rows to the target and records their idempotency token in ``<table>_loads``. Batches
    over ``rows_per_commit`` rows are loaded in chunks, each with its own transaction and token.
    """

    spark: SparkSession = field(repr=False)
    url: str = field(repr=False)
    table: str = SINK_NAME
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    rows_per_call: int = 10_000
    rows_per_commit: int = 2_000_000

    @classmethod
    def from_session(cls, spark: SparkSession) -> "DatabaseTable":
        """The table named by the ``spark.tickfold.jdbc.*`` settings: url, table and JDBC options.

        A session that runs in one process and names no database gets a private one in memory.
        """
        settings = {
            name.removeprefix(SETTINGS_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(SETTINGS_PREFIX)
        }
        url = settings.pop("url", None) or in_process_database(spark)
        return cls(spark, url, settings.pop("table", SINK_NAME), settings)

    def append(self, df: DataFrame, token: str) -> None:
        """Insert the five history columns, skipping chunks already loaded under ``token``.

        Only PostgreSQL supports NaN and infinities; other databases store them as null.
        """
        history = df.select(*QUOTE_KEY, *QUOTE_VALUES)
        if not self.url.startswith("jdbc:postgresql:"):
            history = history.withColumns(
                {name: finite_or_null(name) for name in QUOTE_VALUES}
            )

        self._create(self.table, HISTORY)
        self._create(
            self._ledger, "token string", createTableColumnTypes="token VARCHAR(99)"
        )
        n_chunks = math.ceil(history.count() / self.rows_per_commit)
        if n_chunks <= 1:
            self._load(history, token)
            return
        # Assign chunks by row hash so that a retry splits the batch the same way.
        chunked = history.withColumn(
            "chunk", pmod(xxhash64(*history.columns), lit(n_chunks))
        )
        with scratch_folder(self.spark) as path:
            chunked.hint("rebalance", "chunk").write.partitionBy("chunk").parquet(path)
            chunks = self.spark.read.schema(chunked.schema).parquet(path)
            for i in range(n_chunks):
                self._load(
                    chunks.filter(col("chunk") == i).drop("chunk"), f"{token}-{i}"
                )

    def read(self) -> DataFrame:
        """Read the table in parallel, partitioned into ``dates`` ranges with similar row counts."""
        self._create(self.table, HISTORY)
        options = self._options()
        dates_col = self._quoted("dates")
        bounds = self._balanced_points()
        if not bounds:
            return self.spark.read.jdbc(self.url, self.table, properties=options)
        predicates = [
            f"{dates_col} < {bounds[0]} OR {dates_col} IS NULL",
            *(
                f"{dates_col} >= {low} AND {dates_col} < {high}"
                for low, high in pairwise(bounds)
            ),
            f"{dates_col} >= {bounds[-1]}",
        ]
        return self.spark.read.jdbc(
            self.url, self.table, predicates=predicates, properties=options
        )

    def _load(self, chunk: DataFrame, token: str) -> None:
        """Insert a chunk atomically, unless ``token`` has already been committed."""
        with self._connect() as connection:
            if self._is_loaded(connection, token):
                return
            n_rows = chunk.count()
            for _ in range(LOAD_ATTEMPTS):
                with self._staging_table(connection) as staging:
                    self._insert(chunk, staging)
                    if self._copy_over(connection, staging) == n_rows:
                        self._commit(connection, token)
                        return
        raise RuntimeError(
            f"could not stage exactly {n_rows} rows; none of them was loaded"
        )

    def _balanced_points(self) -> list[str]:
        """Return ``dates`` quantiles, interpolated from daily counts, as sorted JDBC literals."""
        dates_col = self._quoted("dates")
        dated = (
            f"SELECT CAST({dates_col} AS DATE) AS d, {dates_col} AS t FROM {self.table}"
        )
        query = f"SELECT MIN(t) AS low, MAX(t) AS high, COUNT(t) AS n FROM ({dated}) x GROUP BY d"
        stats = self.spark.read.load(
            format="jdbc", **self._options(query=query)
        ).filter("n > 0")
        ranges = sorted(
            stats.select(unix_millis("low"), unix_millis("high"), "n").collect()
        )
        if not ranges:
            return []
        timestamps = [ts for low, high, _ in ranges for ts in (low, high)]
        cumulative_counts = np.cumsum(
            [count for *_, n in ranges for count in (0, int(n))]
        )
        target_ranks = np.linspace(0, cumulative_counts[-1], self.connections + 1)[1:-1]
        java_timestamp = self.spark._jvm.java.sql.Timestamp
        bounds = np.interp(target_ranks, cumulative_counts, timestamps)
        return sorted(
            {f"{{ts '{java_timestamp(int(bound)).toString()}'}}" for bound in bounds}
        )

    @property
    def _ledger(self) -> str:
        return f"{self.table}_loads"

    def _options(self, **overrides: str) -> dict[str, str]:
        sizes = dict.fromkeys(("batchsize", "fetchsize"), str(self.rows_per_call))
        defaults = {"url": self.url, "numPartitions": str(self.connections), **sizes}
        return defaults | dict(self.options) | overrides

    def _quoted(self, column: str) -> str:
        quote_char = (
            "`" if self.url.startswith(("jdbc:mysql:", "jdbc:mariadb:")) else '"'
        )
        return f"{quote_char}{column}{quote_char}"

    def _create(self, table: str, schema: str, **options: str) -> None:
        """Create a table if it does not exist, letting Spark map the schema to database types."""
        writer = empty_table(self.spark, schema).write
        writer.save(
            format="jdbc", mode="ignore", **self._options(dbtable=table, **options)
        )

    @contextmanager
    def _connect(self) -> Iterator[JavaObject]:
        properties = self.spark._jvm.java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, value)
        manager = self.spark._jvm.java.sql.DriverManager
        with closing(manager.getConnection(self.url, properties)) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection
            finally:
                connection.rollback()

    def _is_loaded(self, connection: JavaObject, token: str) -> bool:
        statement = connection.prepareStatement(
            f"SELECT 1 FROM {self._ledger} WHERE {self._quoted('token')} = ?"
        )
        statement.setString(1, token)
        found = statement.executeQuery().next()
        connection.rollback()
        return found

    @contextmanager
    def _staging_table(self, connection: JavaObject) -> Iterator[str]:
        """Yield a new staging table. On exit, roll back uncommitted changes and drop the table."""
        staging = f"{self.table}_{new_write_token()[:16]}"
        self._create(staging, HISTORY)
        try:
            yield staging
        finally:
            connection.rollback()
            connection.createStatement().executeUpdate(f"DROP TABLE {staging}")
            connection.commit()

    def _insert(self, history: DataFrame, table: str) -> None:
        history.write.save(format="jdbc", mode="append", **self._options(dbtable=table))

    def _copy_over(self, connection: JavaObject, staging: str) -> int:
        columns = ", ".join(map(self._quoted, (*QUOTE_KEY, *QUOTE_VALUES)))
        return connection.createStatement().executeLargeUpdate(
            f"INSERT INTO {self.table} ({columns}) SELECT {columns} FROM {staging}"
        )

    def _commit(self, connection: JavaObject, token: str) -> None:
        statement = connection.prepareStatement(
            f"INSERT INTO {self._ledger} VALUES (?)"
        )
        statement.setString(1, token)
        statement.executeUpdate()
        connection.commit()


def in_process_database(spark: SparkSession) -> str:
    """Return the URL of a new embedded Derby database, visible only to this process."""
    if spark.sparkContext.master.split("[")[0] != "local":
        raise RuntimeError(
            f"set {SETTINGS_PREFIX}url to a database that all executors can reach"
        )
    # Derby would otherwise leave a log file in the working directory.
    system = spark._jvm.java.lang.System
    system.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return f"jdbc:derby:memory:{new_write_token()};create=true"
