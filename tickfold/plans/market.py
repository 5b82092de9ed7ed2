"""Market-wide reports: rankings, market shares, top movers and a cap-weighted index."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    expr,
    row_number,
    struct,
    when,
    zeroifnull,
)

from tickfold.functions.clock import DAY, HOUR, micros_between, period_start, utc_date
from tickfold.functions.columns import all_not_null
from tickfold.functions.numbers import is_positive, log_ratio
from tickfold.operators.joins import Lookup
from tickfold.operators.quotes import (
    QUOTE_KEY,
    adjacent_bar_value,
    closes_with_caps,
    first_price,
    last_price,
    priced_rows,
)
from tickfold.operators.series import Series, key_total, running_rank, running_sum
from tickfold.sources.tables import read_table, read_indexed_documents
from tickfold.workspace import materialize

TOP_MOVERS = 10
INDEX_BASE_LEVEL = 100


def rank_documents(documents: DataFrame, history: DataFrame) -> DataFrame:
    """Return each document with its ``cap_rank`` (ties share a rank) and 24-hour price change.

    The reference price is the latest valid quote 24 to 48 hours before the document's timestamp.
    """
    index = documents.withColumnRenamed("timestamp", "quoted_at")
    quotes = priced_rows(history).select(*QUOTE_KEY, "price")
    reference_prices = (
        Lookup(index.select("currency", "quoted_at"), ["currency"])
        .join(quotes)
        .filter(micros_between("dates", "quoted_at").between(DAY, 2 * DAY))
        .groupBy("currency")
        .agg(last_price().alias("price_24h_ago"))
    )
    market_caps = index.filter(is_positive("market_cap")).select(
        "currency", "market_cap"
    )
    ranking = Series.by_size(market_caps, [], col("market_cap"))
    ranks = ranking.with_running(market_caps, cap_rank=running_rank())
    change = when(is_positive("price"), col("price") / col("price_24h_ago") - 1)
    return (
        index.select("currency", "price", "market_cap")
        .join(ranks.drop("market_cap"), "currency", "left")
        .join(reference_prices, "currency", "left")
        .withColumn("change_24h", change)
    )


def market_shares(history: DataFrame) -> DataFrame:
    """Return each currency's last positive market cap per UTC day as a share of the daily total."""
    market_caps = materialize(
        history.filter(all_not_null(*QUOTE_KEY) & is_positive("market_cap"))
        .groupBy(utc_date("dates").alias("quote_day"), "currency")
        .agg(F.max(struct("dates", "market_cap"))["market_cap"].alias("market_cap"))
    )
    ranking = Series.by_size(market_caps, ["quote_day"], col("market_cap"), "currency")
    ranked = ranking.with_running(
        market_caps,
        cap_rank=running_rank(),
        cap_so_far=running_sum("market_cap"),
        total_cap=key_total("market_cap"),
    )
    return ranked.selectExpr(
        "quote_day",
        "currency",
        "market_cap",
        "market_cap / total_cap AS cap_share",
        "cap_rank",
        "cap_so_far / total_cap AS cumulative_share",
    )


def top_movers(history: DataFrame, top_n: int = TOP_MOVERS) -> DataFrame:
    """Return each UTC day's ``top_n`` gainers and losers, from first to last valid price.

    Each task keeps only its local top N, so a day's assets are never all shuffled to one task.
    """
    changes = (
        priced_rows(history)
        .groupBy(utc_date("dates").alias("quote_day"), "currency")
        .agg(first_price().alias("open_price"), last_price().alias("close_price"))
        .withColumn("price_change", col("close_price") / col("open_price") - 1)
        .filter("price_change != 0")
        .withColumn("side", expr("if(price_change > 0, 'gain', 'loss')"))
    )
    window = Window.partitionBy("quote_day", "side")
    rank = row_number().over(window.orderBy(F.abs("price_change").desc(), "currency"))
    mover_columns = ("currency", "open_price", "close_price", "price_change")
    ranked = changes.select("quote_day", "side", rank.alias("place"), *mover_columns)
    return ranked.filter(col("place") <= top_n)


def market_index(history: DataFrame) -> DataFrame:
    """Compute the market's hourly growth and the compounded index level.

    Growth is the geometric mean of the price ratios of assets with a close in both the current and
    previous hour, weighted by previous market cap. Assets that enter or leave are therefore not
    constituents for that hour, which prevents discontinuities in the index.
    """
    closes = closes_with_caps(history, HOUR).withColumn(
        "before", adjacent_bar_value("close", -1)
    )
    weight = col("before.market_cap")
    mean_return = F.sum(weight * log_ratio("close.price", "before.price")) / F.sum(
        weight
    )
    hourly = closes.groupBy("bar").agg(
        count(weight).alias("n_members"), zeroifnull(mean_return).alias("log_growth")
    )
    cumulative = Series.by_number("bar").with_running(
        hourly, log_level=running_sum("log_growth")
    )
    return cumulative.select(
        period_start("bar", HOUR).alias("hour_start"),
        "n_members",
        exp("log_growth").alias("growth"),
        (INDEX_BASE_LEVEL * exp("log_level")).alias("index_level"),
    )


def market_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest price, market cap rank and 24-hour change for each indexed asset."""
    documents = read_indexed_documents(spark, data_dir)
    history = read_table(spark, data_dir, "price_history")
    return rank_documents(documents, history)


def daily_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's assets by closing market cap, with individual and cumulative shares."""
    return market_shares(read_table(spark, data_dir, "price_history"))


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each day's biggest gainers and losers. Each task keeps only its local top N."""
    return top_movers(read_table(spark, data_dir, "price_history"))


def cap_weighted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a chain-linked, cap-weighted index from the assets quoted in consecutive hours."""
    return market_index(read_table(spark, data_dir, "price_history"))
