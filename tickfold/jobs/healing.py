"""Repair the latest-quote index from the price history after lost writes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from tickfold.functions.numbers import finite_or_null
from tickfold.operators.quotes import priced_rows
from tickfold.schemas import SINK_NAME
from tickfold.sinks.index import Index, KeyedTable
from tickfold.sinks.tables import new_write_token
from tickfold.sources.tables import read_table, read_indexed_documents
from tickfold.workspace import materialize, resolve_output_dir


def get_latest_documents(history: DataFrame) -> DataFrame:
    """Return each currency's latest row with a valid price as an index document.

    Ties are broken by highest price, then market cap, then volume. NaN and infinities are treated
    as null.
    """
    metric_cols = (
        finite_or_null(name).alias(name) for name in ("market_cap", "volume")
    )
    latest = F.max(
        struct(col("dates").alias("timestamp"), "price", *metric_cols)
    ).alias("newest")
    return (
        priced_rows(history)
        .groupBy("currency")
        .agg(latest)
        .select("currency", "newest.*")
    )


def repair_index(history: DataFrame, index: Index) -> DataFrame:
    """Upsert a currency's latest history row if its document is missing, stale or has no timestamp.

    Returns the updated index with each document's ``action`` (inserted, refreshed or kept) and
    ``old_timestamp``. Nulls never overwrite existing values, and the repair is idempotent.
    """
    existing = index.read().selectExpr(
        "currency", "`timestamp` AS old_timestamp", "true AS stored"
    )
    upserts = materialize(
        get_latest_documents(history)
        .join(existing, "currency", "left")
        .filter("old_timestamp IS NULL OR old_timestamp < `timestamp`")
        .withColumn("action", when(col("stored"), "refreshed").otherwise("inserted"))
    )
    if not upserts.isEmpty():
        index.amend(upserts, new_write_token())
    return (
        index.read()
        .join(upserts.select("currency", "action"), "currency", "left")
        .join(existing.drop("stored"), "currency", "left")
        .fillna({"action": "kept"})
    )


def heal_index_from_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return a copy of the index with missing, stale and null-timestamp documents repaired."""
    index = KeyedTable(
        spark, f"{resolve_output_dir(spark, out_dir, 'heal')}/{SINK_NAME}"
    )
    index.seed(read_indexed_documents(spark, data_dir))
    return repair_index(read_table(spark, data_dir, "price_history"), index)
