"""Parquet tables with atomic, idempotent writes.

Every write is one commit (see ``tickfold.commits``). Readers never see a partial write, and a write
whose token is already committed is skipped, which makes micro-batches safe to replay.
"""

import uuid
from collections.abc import Callable, Sequence
from contextlib import suppress

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, concat, count, lit
from pyspark.sql.types import StructType

from tickfold.commits import COMMIT_PREFIX, CommitListing, token_of
from tickfold.folder import Folder
from tickfold.operators.joins import Lookup
from tickfold.sources.tables import empty_table, read_committed

# Number of its own versions that a running writer retains for in-flight readers.
VERSIONS_KEPT = 10

# Number of commits between updates to the per-commit min/max statistics.
COMMITS_PER_RANGE_UPDATE = 32


def new_write_token() -> str:
    """Generate a unique token for a write outside a micro-batch."""
    return uuid.uuid4().hex


class _EmptyWriteError(Exception):
    """Raised to abort a write that has no rows."""


class Table:
    """Base class for tables stored as a folder of commits that share one schema."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def tokens(self) -> list[str]:
        """Return the tokens of the committed writes, oldest first."""
        return [token_of(name) for name in CommitListing(self.folder).complete]

    def holds(self, token: str) -> bool:
        """Return whether the write with this token has been committed."""
        return token in self.tokens()

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        return self._scan(*CommitListing(self.folder).current())

    def _scan(self, *names: str) -> DataFrame:
        if not names:
            return empty_table(self.spark, self.schema)
        return self._load(names).selectExpr(
            *(f"`{name}`" for name in self.schema.names)
        )

    def _load(self, names: Sequence[str]) -> DataFrame:
        """Load the rows under the named folders, including the ``commit`` partition column."""
        reader = self.spark.read.schema(self.schema).option(
            "basePath", self.folder.path
        )
        return reader.parquet(*(f"{self.folder.path}/{name}" for name in names))

    def _write(
        self,
        rows: DataFrame,
        token: str,
        full: bool = False,
        partition_by: Sequence[str] = (),
        before_commit: Callable[[], None] | None = None,
    ) -> str:
        with CommitListing(self.folder).adding(token, full) as (name, path):
            rows.select(self.schema.names).write.partitionBy(*partition_by).parquet(
                path
            )
            if before_commit:
                before_commit()
        return name


class AppendTable(Table):
    """A table that is written by appending rows.

    With ``unique_by``, incoming rows are deduplicated against earlier writes on those columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        unique_by: str | Sequence[str] = (),
    ):
        super().__init__(spark, path, schema)
        self.unique_by = [unique_by] if isinstance(unique_by, str) else list(unique_by)

    def append(
        self,
        rows: DataFrame,
        token: str,
        before_commit: Callable[[], None] | None = None,
    ) -> None:
        """Append the table's columns from ``rows``, unless ``token`` is already committed.

        ``before_commit`` runs once the files are written. If it raises, nothing is committed.
        """
        if not self.holds(token):
            new_rows = self.without_stored(rows, *self.unique_by)
            self._write(new_rows, token, before_commit=before_commit)

    def append_and_count(self, rows: DataFrame, token: str) -> int:
        """Append ``rows`` and count them in the same pass. Empty input creates no commit."""
        if self.holds(token):
            return rows.count()
        observation = Observation()

        def raise_if_empty() -> None:
            if not observation.get["n_rows"]:
                raise _EmptyWriteError

        with suppress(_EmptyWriteError):
            self.append(
                rows.observe(observation, count("*").alias("n_rows")),
                token,
                raise_if_empty,
            )
        return observation.get["n_rows"]

    def rewrite(self, rows: DataFrame, token: str) -> None:
        """Overwrite the table with ``rows``. Earlier tokens still count as committed."""
        if not self.holds(token):
            self._write(rows, token, full=True)

    def read(self, token: str | None = None) -> DataFrame:
        """Read the whole table, or only the rows written with ``token``."""
        if token is None:
            return super().read()
        (name,) = (
            name
            for name in CommitListing(self.folder).complete
            if token_of(name) == token
        )
        return self._scan(name)

    def without_stored(self, rows: DataFrame, *key: str) -> DataFrame:
        """Drop rows whose ``key`` is already stored. Its first column should increase over time."""
        if not key or not self.tokens():
            return rows
        return rows.join(
            self.read_around(rows, key[0]).select(*key), list(key), "left_anti"
        )

    def read_around(self, rows: DataFrame, column: str) -> DataFrame:
        """Read the stored rows whose ``column`` is within its min/max range in ``rows``.

        Incoming rows are mostly newer than stored ones, so only the last few commits are scanned.
        """
        low, high = (rows.agg(agg_fn(column)).scalar() for agg_fn in (F.min, F.max))
        commits = CommitListing(self.folder)
        names = commits.complete
        n_indexed = len(names) - len(names) % COMMITS_PER_RANGE_UPDATE
        candidates = set(names[n_indexed:])
        if n_indexed:
            ranges = self._ranges(column, names[:n_indexed])
            overlapping = ranges.filter((col("low") <= high) & (col("high") >= low))
            candidates.update(overlapping.agg(collect_list("name")).first()[0])
        commits_to_scan = (name for name in commits.current() if name in candidates)
        return self._scan(*commits_to_scan).filter(col(column).between(low, high))

    def _ranges(self, column: str, names: list[str]) -> DataFrame:
        """Update and read the side table of per-commit min/max statistics for ``column``."""
        data_type = self.schema[column].dataType.simpleString()
        path = f"{self.folder.path}/_ranges_of_{column}"
        ranges = VersionedTable(
            self.spark, path, f"name string, low {data_type}, high {data_type}"
        )
        n_indexed = max(map(int, ranges.tokens()), default=0)
        if n_indexed < len(names):
            name = concat(lit(COMMIT_PREFIX), "commit")
            new_ranges = (
                self._load(names[n_indexed:])
                .groupBy(name)
                .agg(F.min(column), F.max(column))
            )
            ranges.replace(ranges.read().union(new_ranges), str(len(names)))
        return ranges.read()


class RevisableTable(AppendTable):
    """An append table that supports retractions, for results that late data can invalidate.

    No files are rewritten. The ``_withdrawn`` folder records the ``key`` of each retracted row and
    the commit it was ``written_in``. Consumers of the appended rows must also apply these retractions.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str, key: str
    ):
        super().__init__(spark, path, schema)
        self._key = key
        retraction_schema = StructType([self.schema[key]]).add("written_in", "string")
        self.withdrawn = AppendTable(spark, f"{path}/_withdrawn", retraction_schema)

    def revise(self, rows: DataFrame, token: str, judged_again: DataFrame) -> None:
        """Append ``rows``, replacing the stored rows whose keys appear in ``judged_again``.

        Unchanged rows are left in place, so only the differences are written.
        """
        names = CommitListing(self.folder).current()
        if names and not self.holds(token):
            rows = rows.select(self.schema.names)
            keys = Lookup(judged_again.select(self._key), [self._key])
            existing = keys.join(self._load(names), "left_semi")
            stale = existing.select(rows.columns).exceptAll(rows)
            retractions = existing.join(stale, self._key, "left_semi")
            self.withdrawn.append(
                retractions.withColumnRenamed("commit", "written_in"), token
            )
            rows = rows.exceptAll(existing.select(rows.columns))
        self.append(rows, token)

    def _load(self, names: Sequence[str]) -> DataFrame:
        """Load rows, applying a retraction only once its revision's rows are also committed."""
        rows = super()._load(names)
        committed_tokens = set(self.tokens())
        valid_commits = [
            n
            for n in CommitListing(self.withdrawn.folder).complete
            if token_of(n) in committed_tokens
        ]
        if not valid_commits:
            return rows
        retractions = self.withdrawn._scan(*valid_commits).withColumnRenamed(
            "written_in", "commit"
        )
        return rows.join(retractions, [self._key, "commit"], "left_anti")


class VersionedTable(Table):
    """A table that each write fully overwrites. A version stays valid until the next commits."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        super().__init__(spark, path, schema)
        self._own_versions: list[str] = []

    def replace(
        self, rows: DataFrame, token: str, partition_by: Sequence[str] = ()
    ) -> None:
        """Overwrite the table with ``rows``, unless ``token`` is already committed."""
        if self.holds(token):
            return
        self._own_versions.append(self._write(rows, token, True, partition_by))
        if len(self._own_versions) > VERSIONS_KEPT:
            self.folder.remove(self._own_versions.pop(0))

    def read_as_written(self) -> DataFrame:
        """Read the latest version with all its columns, including any not in the table schema."""
        return (
            read_committed(self.spark, self.folder.path)
            if self.tokens()
            else self.read()
        )


def append_to_side_table(
    rows: DataFrame, path: str, token: str, identity: str | Sequence[str] = ()
) -> None:
    """Append to a side table such as rejects or quarantine, deduplicating on ``identity`` if given."""
    table = AppendTable(rows.sparkSession, path, rows.schema, identity)
    table.append(rows.dropDuplicates(table.unique_by) if identity else rows, token)


def save_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` as the latest version of the table at ``path`` and read it back."""
    table = VersionedTable(rows.sparkSession, path, rows.schema)
    table.replace(rows, new_write_token(), partition_by)
    return table.read()
