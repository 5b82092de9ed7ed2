"""Asset-level reports: ticker symbol collisions and sudden changes in implied supply."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lower,
    min_by,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tickfold.functions.clock import DAY, epoch_day_to_date
from tickfold.functions.columns import all_not_null
from tickfold.functions.numbers import is_positive
from tickfold.operators.joins import Lookup
from tickfold.operators.latest import latest_by_key
from tickfold.operators.quotes import adjacent_bar_value, closes_with_caps
from tickfold.sources.tables import read_table
from tickfold.workspace import materialize

# Relative day-over-day change in supply above which an asset is reported.
SUPPLY_TOLERANCE = 0.05


def shared_symbols(ticks: DataFrame) -> DataFrame:
    """Return the assets that share their current symbol (case-insensitive) with another asset.

    Uses each asset's latest symbol and latest positive market cap in arrival order. ``leading_id``
    is the asset with the largest market cap for the symbol, with ties broken by lowest id.
    """
    normalized = ticks.filter(all_not_null("id")).withColumns(
        {
            "symbol": lower("symbol"),
            "market_cap": when(is_positive("market_cap"), col("market_cap")),
        }
    )
    latest = latest_by_key(
        normalized, ["tick_seq"], keys=["id"], values=["symbol", "market_cap"]
    )
    assets = materialize(
        latest.filter(all_not_null("symbol")).select("symbol", "id", "market_cap")
    )
    sort_key = struct(-zeroifnull("market_cap"), "id")
    collisions = (
        assets.groupBy("symbol")
        .agg(count("*").alias("n_assets"), min_by("id", sort_key).alias("leading_id"))
        .filter("n_assets > 1")
    )
    return Lookup(collisions, ["symbol"]).join(assets)


def find_supply_jumps(
    history: DataFrame, tolerance: float = SUPPLY_TOLERANCE
) -> DataFrame:
    """Return the UTC days on which closing supply changed by more than ``tolerance`` day over day.

    Supply is market cap divided by price. It jumps when coins are minted or burnt, or when either
    input is wrong. Both cases shift market shares without any trading.
    """
    supply = col("close.market_cap") / col("close.price")
    return (
        closes_with_caps(history, DAY)
        .withColumn("supply", supply)
        .withColumn("previous_supply", adjacent_bar_value("supply", -1))
        .select(
            "currency",
            epoch_day_to_date("bar").alias("quote_day"),
            "supply",
            "previous_supply",
        )
        .withColumn("supply_change", try_divide("supply", "previous_supply") - 1)
        .filter(F.abs("supply_change") > tolerance)
    )


def symbol_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the assets that share a ticker symbol, with the most likely match for each symbol."""
    return shared_symbols(read_table(spark, data_dir, "tick_batches"))


def supply_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the days on which an asset's market cap and price imply a sudden change in supply."""
    return find_supply_jumps(read_table(spark, data_dir, "price_history"))
