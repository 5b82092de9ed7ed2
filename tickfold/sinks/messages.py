"""Publishers that write routed messages to a Kafka cluster or a Parquet message table.

Publishers scan their input several times, so it should be cached or materialized. Passing
``size_hint``, an upper bound on the row count, avoids an extra pass to count the messages.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, struct, to_json, zeroifnull

from tickfold.operators.cuts import as_integer
from tickfold.operators.joins import Lookup
from tickfold.operators.messages import PARTITION_KEY, end_offsets
from tickfold.operators.series import Series, preceding_sum
from tickfold.schemas import OFFSETS, SENT_ORDER
from tickfold.sinks.tables import AppendTable, VersionedTable
from tickfold.sources.messages import Broker, MessageLog, MessageTable
from tickfold.workspace import materialize


class BrokerPublisher:
    """Publishes messages to Kafka with at-least-once delivery.

    Each task sends its partition in order, but tasks run in parallel, so a busy topic's backlog can
    interleave. Every record therefore carries its sort key in the ``sent_order`` header, which
    consumers use to order upserts. For consumers that ignore the header, each topic's latest
    message is still sent last.
    """

    def __init__(self, broker: Broker):
        self._broker = broker

    def unpublished(self, df: DataFrame, *key_cols: str) -> DataFrame:
        """Return ``df`` unchanged, since the broker cannot be queried for published messages."""
        return df

    def write_messages(
        self,
        messages: DataFrame,
        token: str,
        order_by: Sequence[str],
        size_hint: int | None = None,
    ) -> None:
        """Send each ``payload`` to its ``topic`` without a key, and wait for acknowledgement."""
        sort_cols = ["topic", *order_by]
        max_positions = messages.groupBy("topic").agg(
            F.max(struct(*order_by)).alias("end")
        )
        latest = Lookup(materialize(max_positions.select("topic", "end.*")), sort_cols)
        self._send(latest.join(messages, "left_anti").orderBy(sort_cols), order_by)
        self._send(latest.join(messages, "left_semi"), order_by)

    def _send(self, messages: DataFrame, order_by: Sequence[str]) -> None:
        sort_key = to_json(array(*(as_integer(messages, name) for name in order_by)))
        header = struct(
            lit(SENT_ORDER).alias("key"), sort_key.cast("binary").alias("value")
        )
        value = col("payload").cast("binary").alias("value")
        records = messages.select("topic", value, array(header).alias("headers"))
        options = self._broker.connection_options()
        records.write.save(format=self._broker.connector, mode="append", **options)


class TablePublisher:
    """Appends messages to a Parquet log exactly once, with per-topic offsets starting at 0.

    Files are sorted rather than partitioned by topic: with thousands of assets, partitioning would
    create thousands of small files per batch. Readers of a single topic skip the others using
    Parquet dictionaries and page indexes.
    """

    def __init__(self, spark: SparkSession, table: MessageTable):
        self._log = AppendTable(spark, table.path, table.schema)
        self._ends = VersionedTable(spark, f"{table.path}/_end_offsets", OFFSETS)
        self._log.folder.create()

    def unpublished(self, df: DataFrame, *key_cols: str) -> DataFrame:
        """Return the rows of ``df`` that match no message in the log on ``key_cols``."""
        return self._log.without_stored(df, *key_cols)

    def write_messages(
        self,
        messages: DataFrame,
        token: str,
        order_by: Sequence[str],
        size_hint: int | None = None,
    ) -> None:
        """Append messages (``topic``, ``broker_ts``, ``payload``); offsets follow ``order_by``."""
        if self._log.holds(token):
            return
        records = messages.withColumns(
            {
                "partition_id": lit(0).cast("long"),
                "payload": col("payload").cast("binary"),
            }
        )
        series = Series.by_quantiles(records, ["topic"], order_by, size_hint)
        numbered = series.with_running(
            self._with_last_offset(records), _no=preceding_sum(lit(1))
        )
        offset = zeroifnull(col("last_offset") + 1) + col("_no")
        # The row-numbering window already leaves each partition sorted by topic and offset.
        self._log.append(numbered.withColumn("msg_offset", offset), token)

    def _with_last_offset(self, records: DataFrame) -> DataFrame:
        """Add each topic's ``last_offset`` from a small table updated incrementally per write."""
        tokens = self._log.tokens()
        if not tokens:
            return records.withColumn("last_offset", lit(None).cast("long"))
        stored_offsets = self._ends.read().withColumnRenamed(
            "last_offset", "msg_offset"
        )
        latest_batch = self._log.read(tokens[-1]).select(stored_offsets.columns)
        self._ends.replace(
            end_offsets(stored_offsets.unionByName(latest_batch)), tokens[-1]
        )
        return Lookup(self._ends.read(), PARTITION_KEY).join(records, "left")


def publisher_for(
    spark: SparkSession, target: MessageLog
) -> BrokerPublisher | TablePublisher:
    """Create the Kafka or Parquet publisher for ``target``."""
    return (
        BrokerPublisher(target)
        if isinstance(target, Broker)
        else TablePublisher(spark, target)
    )
