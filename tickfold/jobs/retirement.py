"""Archive assets that are no longer quoted, since upserts never delete their documents."""

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from tickfold.operators.joins import Lookup
from tickfold.schemas import DOCUMENT, HISTORY
from tickfold.sinks.index import Index, KeyedTable
from tickfold.sinks.tables import AppendTable, VersionedTable, new_write_token
from tickfold.sources.tables import read_table, read_indexed_documents
from tickfold.workspace import materialize, resolve_output_dir

DEFAULT_CUTOFF = datetime(2025, 4, 1, tzinfo=timezone.utc)


class AssetRetirementJob:
    """Moves all history rows and index documents of stale assets to an archive under ``folder``.

    A run first saves a plan listing the assets to retire. Every later step uses that plan's write
    token, so the next run completes an interrupted one without data loss or duplicates.
    """

    def __init__(self, history: AppendTable, index: Index, folder: str):
        self._history, self._index = history, index
        self._plans = VersionedTable(
            history.spark, f"{folder}/plans", "currency string"
        )
        self.archived_rows = AppendTable(
            history.spark, f"{folder}/history", history.schema
        )
        self.archived_documents = AppendTable(
            history.spark, f"{folder}/documents", DOCUMENT
        )

    def run(self, cutoff: datetime) -> None:
        """Retire assets whose latest timestamp across history and index is before ``cutoff``."""
        self._finish_plan()
        last_seen = _summarize_last_seen(
            rows=self._history.read(), documents=self._index.read()
        )
        stale_assets = materialize(last_seen.filter(col("last_seen") < cutoff))
        if not stale_assets.isEmpty():
            self._plans.replace(stale_assets, new_write_token())
            self._finish_plan()

    def report(self, cutoff: datetime) -> DataFrame:
        """Return each asset's last-seen time and its live and archived row and document counts."""
        tables = {
            "n_live_rows": self._history,
            "n_archived_rows": self.archived_rows,
            "n_live_documents": self._index,
            "n_archived_documents": self.archived_documents,
        }
        is_retired = (col("last_seen") < cutoff).eqNullSafe(True).alias("retired")
        last_seen = _summarize_last_seen(
            **{name: table.read() for name, table in tables.items()}
        )
        return last_seen.select("currency", "last_seen", is_retired, *tables)

    def _finish_plan(self) -> None:
        """Apply any pending plan. Only archived records are deleted, so later arrivals are kept."""
        tokens = self._plans.tokens()
        if not tokens or self._history.holds(token := tokens[-1]):
            return
        stale_lookup = Lookup(self._plans.read(), ["currency"])
        history = self._history.read()
        documents = self._index.read()
        rows_to_archive = stale_lookup.join(history, "left_semi").select(
            history.columns
        )
        self.archived_rows.append(rows_to_archive, token)
        self.archived_documents.append(stale_lookup.join(documents, "left_semi"), token)

        self._index.delete(
            documents.intersect(self.archived_documents.read(token)), token
        )
        late_rows = rows_to_archive.exceptAll(self.archived_rows.read(token))
        self._history.rewrite(
            stale_lookup.join(history, "left_anti").unionByName(late_rows), token
        )


def retire_delisted_assets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Move the assets last seen before a cutoff from copies of both sinks to an archive."""
    folder = resolve_output_dir(spark, out_dir, "retirement")
    history = AppendTable(spark, f"{folder}/history", HISTORY)
    history.append(read_table(spark, data_dir, "price_history"), "copy")
    index = KeyedTable(spark, f"{folder}/index")
    index.seed(read_indexed_documents(spark, data_dir))
    job = AssetRetirementJob(history, index, f"{folder}/archive")
    job.run(cutoff)
    return job.report(cutoff)


def _summarize_last_seen(**tables: DataFrame) -> DataFrame:
    """Return each currency's latest timestamp overall and a row count named after each table."""
    labelled = (
        df.withColumnRenamed("timestamp", "dates").select(
            "currency", "dates", lit(name)
        )
        for name, df in tables.items()
    )
    occurrences = reduce(DataFrame.union, labelled).toDF("currency", "dates", "table")
    counts = (count_if(col("table") == name).alias(name) for name in tables)
    valid_rows = occurrences.dropna(subset="currency")
    return valid_rows.groupBy("currency").agg(
        F.max("dates").alias("last_seen"), *counts
    )
