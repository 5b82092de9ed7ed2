"""Reports on the latest-quote index: freshness, reconciliation and historical snapshots."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_distinct,
    explode,
    expr,
    lead,
    max_by,
    when,
)

from tickfold.functions.clock import HOUR, SECOND, micros_between, utc_date
from tickfold.functions.columns import all_not_null
from tickfold.operators.joins import Lookup
from tickfold.operators.latest import DOCUMENT_VALUES, SET_BY, keyed, latest_by_key
from tickfold.operators.quotes import QUOTE_KEY, to_quotes
from tickfold.sources.tables import read_table, read_indexed_documents

STALE_AFTER = 2 * HOUR


def compare_sinks(documents: DataFrame, history: DataFrame) -> DataFrame:
    """Return both latest timestamps and a reconciliation ``status`` per currency in either sink.

    The history may hold several prices at its latest timestamp; the index may match any of them.
    """
    quotes = history.filter(all_not_null(*QUOTE_KEY)).select(*QUOTE_KEY, "price")
    index_prices = Lookup(
        documents.selectExpr("currency", "price AS index_price"), ["currency"]
    )
    latest_history = (
        index_prices.join(quotes, "left")
        .groupBy("currency")
        .agg(
            expr("max(struct(dates, price <=> index_price AS agrees))").alias("newest")
        )
    )
    index = documents.selectExpr(
        "currency", "`timestamp` AS quoted_at", "true AS indexed"
    )
    return latest_history.join(index, "currency", "full").selectExpr(
        "currency",
        "newest.dates AS history_dates",
        "quoted_at",
        """CASE WHEN indexed IS NULL THEN 'only_history'
                WHEN newest IS NULL THEN 'only_index'
                WHEN quoted_at IS NULL THEN 'index_undated'
                WHEN quoted_at < newest.dates THEN 'index_behind'
                WHEN quoted_at > newest.dates THEN 'index_ahead'
                WHEN newest.agrees THEN 'same'
                ELSE 'price_differs' END AS status""",
    )


def stale_documents(
    documents: DataFrame, watchlists: DataFrame, stale_after: int = STALE_AFTER
) -> DataFrame:
    """Return the watchlist assets that lack a fresh document, with their collector counts.

    Age is relative to the latest document in the index, not to wall-clock time.
    """
    index = documents.withColumnRenamed("timestamp", "quoted_at")
    n_collectors = count_distinct("collector_id").alias("n_collectors")
    watched_assets = watchlists.groupBy("asset_id").agg(n_collectors)
    age = micros_between("quoted_at", index.agg(F.max("quoted_at")).scalar())
    status = (
        when(col("currency").isNull(), "missing")
        .when(col("quoted_at").isNull(), "undated")
        .when(age > stale_after, "stale")
    )
    return (
        watched_assets.join(index, col("asset_id") == col("currency"), "left")
        .select(
            "asset_id",
            status.alias("status"),
            "quoted_at",
            (age / SECOND).alias("age_seconds"),
            "n_collectors",
        )
        .filter(all_not_null("status"))
    )


def day_end_documents(runs: DataFrame, ticks: DataFrame) -> DataFrame:
    """Rebuild an end-of-day snapshot for each UTC day in ``runs``, starting from an empty index.

    A tick takes effect on the day its batch started; ticks from unknown batches are dropped.
    """
    batch_days = runs.select("batch_id", utc_date("started_at").alias("day"))
    quotes = keyed(to_quotes(ticks, "tick_seq", "batch_id"))
    daily_latest = latest_by_key(
        Lookup(batch_days, ["batch_id"]).join(quotes),
        ["tick_seq"],
        keys=["currency", "day"],
    )

    # Forward-fill each document until the next day on which its currency has a tick.
    window = Window.partitionBy("currency").orderBy("day")
    documents = daily_latest.withColumns(
        {
            name: max_by(name, f"{SET_BY}.{name}").over(window)
            for name in DOCUMENT_VALUES
        }
        | {"next_day": lead("day").over(window)}
    ).withColumn("days", batch_days.agg(collect_set("day")).scalar())
    valid_days = expr(
        "filter(days, d -> d >= day AND (next_day IS NULL OR d < next_day))"
    )
    return documents.select(
        explode(valid_days).alias("as_of_day"), "currency", *DOCUMENT_VALUES
    )


def reconcile_sinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each index document with the latest history rows for its currency."""
    documents = read_indexed_documents(spark, data_dir)
    history = read_table(spark, data_dir, "price_history")
    return compare_sinks(documents, history)


def stale_watched_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the watchlist assets whose document is missing, has no timestamp or is stale."""
    documents = read_indexed_documents(spark, data_dir)
    watchlists = read_table(spark, data_dir, "watchlists")
    return stale_documents(documents, watchlists)


def latest_at_day_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the index as of the end of each day on which a batch ran."""
    runs = read_table(spark, data_dir, "batch_runs")
    ticks = read_table(spark, data_dir, "tick_batches")
    return day_end_documents(runs, ticks)
