"""Test the backtest against a reference loop and the allocation against optimality conditions."""

import math

import numpy as np
import pytest

from tests.compare import assert_same_rows, run_sql_statement
from tests.rows import make_arrow_table, at, make_dataframe, values
from tickfold.models.allocation import least_risk_allocation
from tickfold.models.backtest import BreakoutRule, backtest_trade_ledger, trade_ledger
from tickfold.schemas import HISTORY
from tickfold.sources.tables import read_table

TRADE_SCHEMA = (
    "currency string, trade_no bigint, entry_bar timestamp, entry_price double, "
    "exit_bar timestamp, exit_price double, exit_cash double"
)


def reference_trades(bars, prices):
    cash, entry, peak = 1.0, None, None
    for n, (bar, price) in enumerate(zip(bars, prices)):
        if entry:
            peak = max(peak, price)
            if math.log(price / peak) < -0.03:
                cash = cash * 0.999 / entry[1] * price * 0.999
                yield *entry, bar, price, cash
                entry = None
        elif n >= 12 and price > max(prices[n - 12 : n]):
            entry, peak = (bar, price), price
    if entry:
        yield *entry, None, None, None


def test_ledger_matches_hand_calculated_trades(spark):
    prices = [5, 9, 9, 10, 20, 19.5, 15, 19.5, 20]
    history = [
        ("a", at(hours=hour), price, None, None) for hour, price in enumerate(prices)
    ]
    assert values(
        trade_ledger(make_dataframe(spark, HISTORY, history), BreakoutRule(2, fee=0.5))
    ) == [
        ("a", 1, at(hours=3), 10, at(hours=6), 15, 0.375),
        ("a", 2, at(hours=8), 20, None, None, None),
    ]


def test_ledger_matches_reference_implementation(spark, data_dir):
    quotes = (
        run_sql_statement("usable_quotes", data_dir).to_pandas().sort_values("dates")
    )
    expected = []
    for currency, asset_quotes in quotes.groupby("currency"):
        closes = asset_quotes.groupby(asset_quotes.dates.dt.floor("30min")).price.last()
        trades = reference_trades(closes.index.to_pydatetime(), list(closes))
        expected += [
            (currency, trade_no, *trade) for trade_no, trade in enumerate(trades, 1)
        ]
    assert expected
    assert_same_rows(
        backtest_trade_ledger(spark, data_dir), make_arrow_table(TRADE_SCHEMA, expected)
    )


def test_allocation_minimises_portfolio_variance(spark, data_dir):
    returns = run_sql_statement("hourly_returns", data_dir).to_pandas()
    matrix = returns.pivot(index="hour_start", columns="currency", values="log_return")
    matrix = matrix.loc[:, (matrix.count() >= 24) & matrix.fillna(0).any()]
    watchlist_entries = set(values(read_table(spark, data_dir, "watchlists")))
    allocations = least_risk_allocation(spark, data_dir).toArrow().to_pandas()
    expected_entries = sorted(
        entry for entry in watchlist_entries if entry[1] in matrix
    )
    assert (
        sorted(zip(allocations.collector_id, allocations.currency)) == expected_entries
    )

    for _, portfolio in allocations.groupby("collector_id"):
        assert list(portfolio.n_returns) == list(matrix[portfolio.currency].count())
        scaled = matrix[portfolio.currency].fillna(0).to_numpy() / np.sqrt(
            portfolio.n_returns.to_numpy()
        )
        covariance = scaled.T @ scaled * (0.9 + 0.1 * np.eye(len(portfolio)))
        weights = portfolio.weight.to_numpy()
        variance = weights @ covariance @ weights
        assert weights.min() >= 0 and weights.sum() == pytest.approx(1, abs=1e-12)
        assert list(portfolio.risk) == pytest.approx(
            [math.sqrt(variance)] * len(portfolio), rel=1e-9
        )
        assert (covariance @ weights).min() >= variance * (1 - 1e-5)
