"""The latest-quote index: one document per currency, kept up to date by upserts."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, struct, timestamp_millis
from pyspark.sql.types import StructType

from tickfold.functions.numbers import finite_or_null
from tickfold.operators.latest import (
    DOCUMENT_KEY,
    DOCUMENT_VALUES,
    SET_BY,
    Nulls,
    latest_by_key,
)
from tickfold.operators.quotes import QUOTE_VALUES
from tickfold.schemas import DOCUMENT, SINK_NAME
from tickfold.sinks.tables import VersionedTable
from tickfold.workspace import materialize


class KeyedTable:
    """A Parquet-backed index.

    It stores the sort position of the record that set each value, so upserts are idempotent and can
    be applied out of order. All upserts into one table must use the same ``order_by`` and ``nulls``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._documents = VersionedTable(spark, path, DOCUMENT)
        self._with_positions: VersionedTable | None = None

    def seed(self, documents: DataFrame) -> None:
        """Initialize the index with a copy of ``documents``, unless it already exists."""
        if not self._documents.tokens():
            self._documents.replace(documents, "seed")

    def upsert(
        self,
        quotes: DataFrame,
        token: str,
        order_by: Sequence[str],
        nulls: Nulls = "keep",
    ) -> None:
        """Atomically upsert ``quotes``, which must all have a non-null currency."""
        if self._with_positions is None:
            self._with_positions = self._view(latest_by_key(quotes, order_by).schema)
        table = self._with_positions
        table.replace(
            latest_by_key(quotes, order_by, nulls=nulls, stored=table.read()), token
        )

    def amend(self, documents: DataFrame, token: str) -> None:
        """Overwrite stored values with the non-null values of ``documents`` (one per currency)."""
        stored = self._documents.read_as_written()
        updates = documents.select(DOCUMENT_KEY, struct(*DOCUMENT_VALUES).alias("new"))
        merged_cols = {name: coalesce(f"new.{name}", name) for name in DOCUMENT_VALUES}
        merged = stored.join(updates, DOCUMENT_KEY, "full").withColumns(merged_cols)
        self._view(stored.schema).replace(merged, token)

    def delete(self, keys: DataFrame, token: str) -> None:
        """Delete the document for each ``currency`` in ``keys``."""
        stored = self._documents.read_as_written()
        self._view(stored.schema).replace(
            stored.join(keys, DOCUMENT_KEY, "left_anti"), token
        )

    def read(self) -> DataFrame:
        """Return the current documents."""
        return self._documents.read()

    def read_with_positions(self, order_schema: str) -> DataFrame:
        """Return the current documents with ``set_by``, given the ordering columns' DDL schema."""
        fields = ", ".join(
            f"`{name}` struct<{order_schema}>" for name in DOCUMENT_VALUES
        )
        return self._view(f"{DOCUMENT}, {SET_BY} struct<{fields}>").read()

    def _view(self, schema: StructType | str) -> VersionedTable:
        return VersionedTable(
            self._documents.spark, self._documents.folder.path, schema
        )


@dataclass(frozen=True)
class SearchIndex:
    """An Elasticsearch index, accessed through the Spark connector.

    Each batch is first reduced to one document per currency to avoid concurrent writes to a hot
    document. Elasticsearch merges the non-null fields in batch order.
    """

    nodes: str
    index: str = SINK_NAME
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connector: str = "es"

    def write_options(self, nulls: Nulls = "keep") -> dict[str, str]:
        """Return the connector options for an upsert keyed by currency."""
        return {
            "es.nodes": self.nodes,
            "es.resource": self.index,
            "es.mapping.id": DOCUMENT_KEY,
            "es.write.operation": "upsert",
            "es.spark.dataframe.write.null": str(nulls == "overwrite").lower(),
            **self.options,
        }

    def upsert(
        self,
        quotes: DataFrame,
        token: str,
        order_by: Sequence[str],
        nulls: Nulls = "keep",
    ) -> None:
        """Upsert a batch's documents. The write is idempotent, so ``token`` is not stored.

        NaN and infinities become null: Elasticsearch rejects them, so every retry would fail too.
        """
        self.amend(
            latest_by_key(_nullify_non_finite(quotes), order_by, nulls=nulls),
            token,
            nulls,
        )

    def amend(self, documents: DataFrame, token: str, nulls: Nulls = "keep") -> None:
        """Merge ``documents`` (one per currency) into the stored documents."""
        writer = (
            _nullify_non_finite(documents).select(DOCUMENT_KEY, *DOCUMENT_VALUES).write
        )
        writer.save(format=self.connector, mode="append", **self.write_options(nulls))

    def delete(self, keys: DataFrame, token: str) -> None:
        """Delete the document for each ``currency`` in ``keys``."""
        options = self.write_options() | {"es.write.operation": "delete"}
        keys.select(DOCUMENT_KEY).write.save(
            format=self.connector, mode="append", **options
        )

    def read(self) -> DataFrame:
        """Return a materialized snapshot of the documents, unaffected by later writes.

        Without an explicit mapping, Elasticsearch stores timestamps as the epoch milliseconds sent
        by the connector and omits fields that have only ever been null.
        """
        spark = SparkSession.active()
        endpoint = {"es.nodes": self.nodes, "es.resource": self.index}
        options = (
            endpoint | {"es.index.read.missing.as.empty": "true"} | dict(self.options)
        )
        stored = spark.read.load(format=self.connector, **options)
        if dict(stored.dtypes).get("timestamp") == "bigint":
            stored = stored.withColumn("timestamp", timestamp_millis("timestamp"))
        return materialize(stored.to(StructType.fromDDL(DOCUMENT)))


def _nullify_non_finite(quotes: DataFrame) -> DataFrame:
    return quotes.withColumns({name: finite_or_null(name) for name in QUOTE_VALUES})


Index = KeyedTable | SearchIndex
