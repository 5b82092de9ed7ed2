"""A time-partitioned table whose write cost depends only on the partitions a write affects."""

import json
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set
from pyspark.sql.types import StructType

from tickfold.commits import CommitListing, number_of
from tickfold.folder import Folder
from tickfold.functions.clock import period_no
from tickfold.sinks.tables import VERSIONS_KEPT, Table

# A period spread across this many commits should be compacted into one.
MAX_PARTS = 32

_PERIOD = "period_no"
_MANIFEST_FILE = "_periods.json"


class PeriodTable(Table):
    """A table partitioned on the ``time`` column into periods of ``width`` microseconds.

    Periods are numbered from the epoch. Each commit has a manifest mapping periods to commits.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        time: str,
        width: int,
    ):
        super().__init__(spark, path, schema)
        self._period = period_no(time, width)
        self._own_commits: set[str] = set()
        self._superseded: list[list[str]] = []

    def periods(self) -> set[int]:
        """Return the non-empty periods."""
        return set(_commits_by_period(self.folder))

    def periods_touched_by(self, rows: DataFrame) -> set[int]:
        """Return the stored periods that any of ``rows`` fall into."""
        stored = self.periods()
        return stored and stored & set(rows.agg(collect_set(self._period)).first()[0])

    def scattered_periods(self) -> set[int]:
        """Return the periods that are fragmented enough to need compaction."""
        period_commits = _commits_by_period(self.folder)
        return {
            period
            for period, names in period_commits.items()
            if len(names) >= MAX_PARTS
        }

    def read(self, periods: Collection[int] | None = None) -> DataFrame:
        """Read the current rows of the given periods, or of all periods by default."""
        period_commits = _commits_by_period(self.folder)
        return self._scan(
            *_period_folders(
                period_commits, period_commits if periods is None else periods
            )
        )

    def replace(self, rows: DataFrame, token: str, periods: Collection[int]) -> None:
        """Overwrite the given periods with ``rows``, unless ``token`` is already committed."""
        self._commit(rows, token, periods, may_append=False)

    def append(
        self, rows: DataFrame, token: str, overwrite_periods: Collection[int] = ()
    ) -> None:
        """Like ``replace``, but append any rows that fall outside ``overwrite_periods``."""
        self._commit(rows, token, overwrite_periods, may_append=True)

    def _commit(
        self,
        rows: DataFrame,
        token: str,
        overwrite_periods: Collection[int],
        may_append: bool,
    ) -> None:
        if self.holds(token):
            return
        commits = CommitListing(self.folder)
        period_commits = _commits_by_period(self.folder)
        retained = period_commits.keys() - overwrite_periods
        manifest = {
            period: list(map(number_of, period_commits[period])) for period in retained
        }
        with commits.adding(token) as (name, path):
            output_df = rows.select(*self.schema.names, self._period.alias(_PERIOD))
            output_df.hint("rebalance", _PERIOD).write.partitionBy(_PERIOD).parquet(
                path
            )
            commit_folder = Folder(self.spark, path)
            for period in (
                int(partition.split("=")[1])
                for partition in commit_folder.names(_PERIOD)
            ):
                if period in manifest and not may_append:
                    raise ValueError(
                        "rows fall in stored periods that are not being replaced"
                    )
                manifest.setdefault(period, []).append(number_of(name))
            commit_folder.write_text(_MANIFEST_FILE, json.dumps(manifest))
        self._own_commits.add(name)
        self._retire(_period_folders(period_commits, overwrite_periods))

    def _retire(self, replaced_folders: list[str]) -> None:
        """Delete the folders that this writer created and replaced ``VERSIONS_KEPT`` writes ago."""
        self._superseded.append(
            [f for f in replaced_folders if f.split("/")[0] in self._own_commits]
        )
        if len(self._superseded) > VERSIONS_KEPT:
            for name in self._superseded.pop(0):
                self.folder.remove(name)


def superseded_periods(folder: Folder) -> list[str]:
    """List the partition folders superseded by later commits. Empty for other table types."""
    names = CommitListing(folder).complete
    if not names or not folder.holds(f"{names[-1]}/{_MANIFEST_FILE}"):
        return []
    period_commits = _commits_by_period(folder)
    stored = {
        f"{name}/{partition}"
        for name in names
        for partition in folder.child(name).names(_PERIOD)
    }
    return sorted(stored - set(_period_folders(period_commits, period_commits)))


def _commits_by_period(folder: Folder) -> dict[int, list[str]]:
    names = {number_of(name): name for name in CommitListing(folder).complete}
    if not names:
        return {}
    manifest = json.loads(folder.read_text(f"{names[max(names)]}/{_MANIFEST_FILE}"))
    return {
        int(period): [names[n] for n in numbers] for period, numbers in manifest.items()
    }


def _period_folders(
    period_commits: dict[int, list[str]], periods: Collection[int]
) -> list[str]:
    return [
        f"{name}/{_PERIOD}={period}"
        for period in periods
        for name in period_commits.get(period, ())
    ]
