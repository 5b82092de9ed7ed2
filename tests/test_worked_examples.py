"""Test reports against hand-calculated results, which also cross-checks their reference SQL."""

import math

import pytest

from tests.rows import at, append_table_file, values
from tickfold.catalog import find_queries
from tickfold.plans.polling import collector_scorecard

QUERIES = find_queries()


@pytest.fixture
def report(spark, tmp_path):
    def run_report(name, **tables):
        for table, rows in tables.items():
            append_table_file(tmp_path, table, rows)
        return values(QUERIES[name](spark, tmp_path))

    return run_report


def make_hourly_history(asset, prices, cap=1.0):
    return [
        (asset, at(hours=hour), price, 1.0, cap) for hour, price in enumerate(prices)
    ]


def near(expected):
    return pytest.approx(expected, rel=1e-12)


def test_max_drawdown(report):
    history = make_hourly_history(
        "a", [8, 10, 10, 5, 9, 10, 20, 10]
    ) + make_hourly_history("a", [1, math.nan, 0, 4])
    history += make_hourly_history("never back", [4, 3]) + make_hourly_history(
        "rising", [1, 1, 2]
    )
    assert report("max_drawdown", price_history=history) == [
        ("a", 0.5, 10, at(hours=1), at(hours=3), at(hours=5)),
        ("never back", 0.25, 4, at(), at(hours=1), None),
        ("rising", 0, None, None, None, None),
    ]


def test_peg_breaks(report):
    history = make_hourly_history(
        "peg", [1, 0.98, 1.05, 0.99, 1.01, 1, 1.02]
    ) + make_hourly_history("half", [1, 2])
    assert report("peg_breaks", price_history=history) == [
        ("peg", at(hours=1), at(hours=2), at(hours=3), 2, 0.98, 1.05),
        ("peg", at(hours=6), at(hours=6), None, 1, 1.02, 1.02),
    ]


def test_time_weighted_price(report):
    quotes = [
        (at(hours=20), 10),
        (at(hours=23, minutes=15), 20),
        (at(hours=23, minutes=45), 60),
    ]
    history = [("a", time, price, None, None) for time, price in quotes]
    assert report("time_weighted_price", price_history=history) == [
        ("a", at().date(), 105 * 60, near((10 * 60 + 20 * 30 + 60 * 15) / 105)),
        ("a", at(days=1).date(), 45 * 60, 60),
    ]


def test_five_minute_prices(report):
    history = [
        ("a", at(minutes=m), price, None, None)
        for m, price in ((1, 1), (4, 2), (15, 3))
    ]
    assert report("five_minute_prices", price_history=history) == [
        ("a", at(minutes=5), 2, at(minutes=4), False),
        ("a", at(minutes=10), 2, at(minutes=4), True),
        *(
            ("a", at(minutes=m), 3, at(minutes=15), m > 15)
            for m in (15, 20, 25, 30, 35, 40)
        ),
    ]


def test_missed_polls(report):
    polls = [
        (1, 1, "[{}]"),
        (1, 6, "[]"),
        (1, 7, None),
        (1, 15, "[1]"),
        (2, 24, "<html>"),
    ]
    snapshots = [
        (n, collector, at(minutes=m), body)
        for n, (collector, m, body) in enumerate(polls)
    ]
    assert report("missed_polls", market_snapshots=snapshots) == [
        (1, at(minutes=5), at(minutes=15), 2, 2),
        (1, at(minutes=20), at(minutes=25), 1, 0),
        (2, at(), at(minutes=25), 5, 1),
    ]


def test_consumer_lag(report):
    commits = {"ahead": 21, "behind": 9, "current": 20, "expired": 8, "no_log": 3}
    topics = [*commits.keys() - {"no_log"}, "no_commit"]
    log = [
        (topic, 0, offset, at(minutes=offset), None)
        for topic in topics
        for offset in (10, 20)
    ]
    offsets = [
        ("c", topic, 0, n - delta, at())
        for topic, n in commits.items()
        for delta in (0, 1)
    ]
    assert report("consumer_lag", quote_messages=log, consumer_offsets=offsets) == [
        ("c", "ahead", 0, 21, 20, 0, None, "ahead"),
        ("c", "behind", 0, 9, 20, 2, at(minutes=10), "behind"),
        ("c", "current", 0, 20, 20, 0, None, "current"),
        ("c", "expired", 0, 8, 20, 2, at(minutes=10), "expired"),
        ("c", "no_commit", 0, None, 20, 2, at(minutes=10), "no_commit"),
        ("c", "no_log", 0, 3, None, 0, None, "no_log"),
    ]


def test_cap_weighted_index(report):
    history = make_hourly_history(
        "large", [1, 16, None, 5], cap=3.0
    ) + make_hourly_history("small", [1, 1, 2], cap=1.0)
    assert report("cap_weighted_index", price_history=history) == [
        (at(), 0, 1, 100),
        (at(hours=1), 2, near(8), near(800)),
        (at(hours=2), 1, near(2), near(1600)),
        (at(hours=3), 0, 1, near(1600)),
    ]


def test_moving_average_crossings(report):
    history = make_hourly_history("a", [10] * 24 + [16, 4, 4, 22])
    assert report("moving_average_crossings", price_history=history) == [
        ("a", at(hours=26), "down", 4, near(9), near(9.75)),
        ("a", at(hours=27), "up", 22, near(11), near(10.25)),
    ]


def test_collector_scorecard(report):
    errors = [f'{{"status": {{"error_code": {code}}}}}' for code in (429, 429, 500)]
    bodies = ["[{}]", *errors, None, "<html>", "[", "[]", "7", '{"status": "down"}']
    snapshots = [(n, 1, at(minutes=n), body) for n, body in enumerate(bodies)]
    actual = report("collector_scorecard", market_snapshots=snapshots)
    assert actual == [(1, 10, 1, 2, 1, 3, 1, 2, at())]


def test_collector_outcome_counts_sum_to_response_count(spark, data_dir):
    for _, n_responses, *outcome_counts, _ in values(
        collector_scorecard(spark, data_dir)
    ):
        assert sum(outcome_counts) == n_responses
