"""Backtest of a breakout strategy with a trailing stop, at the bot's trading interval."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    collect_list,
    count,
    greatest,
    isnotnull,
    lead,
    lit,
    posexplode,
    product,
    sort_array,
    struct,
    when,
)

from tickfold.functions.clock import HALF_HOUR, period_start
from tickfold.functions.numbers import log_ratio
from tickfold.operators.quotes import closes
from tickfold.sources.tables import read_table

_CLOSE = "struct<bar: bigint, close: double, is_breakout: boolean>"
_ACCOUNT = f"struct<deals: array<{_CLOSE}>, peak: double>"


@dataclass(frozen=True)
class BreakoutRule:
    """Buy above the previous ``lookback`` closes; sell once ln(close / peak) is below ``stop``."""

    lookback: int = 12
    stop: float = -0.03
    fee: float = 0.001
    width: int = HALF_HOUR

    def step(self, account: Column, bar: Column) -> Column:
        """Update the account state with one bar.

        Buys and sells alternate in ``deals``, and ``peak`` is null when no position is open.
        """
        peak = greatest(account["peak"], bar["close"])
        in_position = account["peak"].isNotNull()
        is_stopped = log_ratio(bar["close"], peak) < self.stop
        should_trade = when(in_position, is_stopped).otherwise(bar["is_breakout"])
        fills = when(should_trade, array_append(account["deals"], bar)).otherwise(
            account["deals"]
        )
        return struct(
            fills.alias("deals"), when(in_position != should_trade, peak).alias("peak")
        )


def trade_ledger(history: DataFrame, rule: BreakoutRule = BreakoutRule()) -> DataFrame:
    """Return the simulated trades for each currency; the last trade may still be open.

    Each currency starts with a cash balance of 1 and invests its full balance in every trade.
    Whether a bar triggers a buy or sell depends on all earlier fills, so each currency is processed
    sequentially. Quotes are first reduced to one row per bar, regardless of quote frequency.
    """
    lookback_window = (
        Window.partitionBy("currency").orderBy("bar").rowsBetween(-rule.lookback, -1)
    )
    is_breakout = (count("*").over(lookback_window) == rule.lookback) & (
        col("close") > F.max("close").over(lookback_window)
    )
    bars = sort_array(collect_list(struct("bar", "close", "is_breakout")))
    initial_state = struct(array(), lit(None)).cast(_ACCOUNT)
    fills = (
        closes(history, rule.width)
        .withColumn("is_breakout", is_breakout)
        .groupBy("currency")
        .agg(aggregate(bars, initial_state, rule.step)["deals"].alias("deals"))
        .select("currency", posexplode("deals").alias("deal_no", "entry"))
    )
    fill_window = Window.partitionBy("currency").orderBy("deal_no")
    trades = fills.withColumn("exit", lead("entry").over(fill_window)).filter(
        "deal_no % 2 = 0"
    )
    growth = col("exit.close") / col("entry.close") * (1 - rule.fee) ** 2
    return trades.select(
        "currency",
        count("*").over(fill_window).alias("trade_no"),
        period_start("entry.bar", rule.width).alias("entry_bar"),
        col("entry.close").alias("entry_price"),
        period_start("exit.bar", rule.width).alias("exit_bar"),
        col("exit.close").alias("exit_price"),
        when(isnotnull("exit"), product(growth).over(fill_window)).alias("exit_cash"),
    )


def backtest_trade_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the default breakout rule and return each trade with its cash balance after fees."""
    return trade_ledger(read_table(spark, data_dir, "price_history"))
