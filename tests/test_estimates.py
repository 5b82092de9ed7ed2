"""Tests comparing approximate aggregates with exact results."""

import numpy as np
import pandas as pd
import pytest

from tests.compare import run_sql_statement
from tests.rows import values
from tickfold.plans.estimates import (
    approx_delivery_delay,
    approx_distinct_quotes,
    approx_return_tails,
    daily_sketches,
    distinct_estimates,
)
from tickfold.sources.tables import table_path


def assert_approx_quantiles(estimates, probabilities, population):
    sorted_values = np.sort(population)
    n = len(population)
    assert list(estimates) == sorted(estimates)
    for estimate, probability in zip(estimates, probabilities):
        ranks = 1 + np.flatnonzero(
            np.isclose(sorted_values, estimate, rtol=1e-12, atol=1e-15)
        )
        assert np.abs(ranks - probability * n).min() <= 0.001 * n + 1


def test_delivery_delay_quantiles_are_within_tolerance_per_topic(spark, data_dir):
    messages = (
        run_sql_statement("decoded_messages", data_dir)
        .to_pandas()
        .dropna(subset="last_updated")
    )
    delays = (
        (messages.broker_ts - messages.last_updated)
        .dt.total_seconds()
        .groupby(messages.topic)
    )
    actual = values(approx_delivery_delay(spark, data_dir))
    assert len(actual) == delays.ngroups
    for topic, n_messages, *estimates, max_delay in actual:
        population = delays.get_group(topic)
        assert (n_messages, max_delay) == (
            len(population),
            pytest.approx(population.max()),
        )
        assert_approx_quantiles(estimates, (0.5, 0.95, 0.99), population)


def test_return_quantiles_are_within_tolerance_per_day(spark, data_dir):
    returns = run_sql_statement("hourly_returns", data_dir).to_pandas()
    by_day = returns.log_return.groupby(returns.hour_start.dt.date)
    actual = values(approx_return_tails(spark, data_dir))
    assert len(actual) == by_day.ngroups
    for day, n_returns, *estimates in actual:
        assert n_returns == len(by_day.get_group(day))
        assert_approx_quantiles(
            estimates, (0.01, 0.05, 0.5, 0.95, 0.99), by_day.get_group(day)
        )


def test_distinct_counts_are_within_tolerance_at_every_grain(spark, data_dir):
    history = pd.read_parquet(table_path(data_dir, "price_history"))[
        ["currency", "dates"]
    ].dropna()
    day = history.dates.dt.floor("D")
    period_starts = {
        "day": day,
        "week": day - pd.to_timedelta(day.dt.weekday, "D"),
        "all": pd.Series(day.min(), day.index),
    }
    expected = sorted(
        (
            grain,
            start.date(),
            len(group),
            group.currency.nunique(),
            len(group.drop_duplicates()),
        )
        for grain, period in period_starts.items()
        for start, group in history.groupby(period)
    )
    actual = values(approx_distinct_quotes(spark, data_dir))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    for estimated, exact in zip(actual, expected):
        assert estimated[3:] == pytest.approx(exact[3:], rel=0.03)


def test_sketches_are_within_tolerance_at_high_cardinality(spark):
    history = spark.range(400_000).selectExpr(
        "string(id % 90000) AS currency", "timestamp_seconds(id) AS dates"
    )
    overall = distinct_estimates(daily_sketches(history)).where("grain = 'all'")
    (estimates,) = values(overall, "approx_assets", "approx_quotes")
    assert estimates == pytest.approx((90_000, 400_000), rel=0.03)
