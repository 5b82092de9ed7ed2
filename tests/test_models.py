"""Test models against NumPy reference implementations and against baselines on held-out days."""

import math

import numpy as np
import pandas as pd
import pytest

from tests.compare import run_sql_statement
from tests.rows import at, make_dataframe, append_table_file, values
from tickfold.models import clusters
from tickfold.models.bot import MAX_AGE, run_bot, run_half_hour_bot
from tickfold.models.clusters import FEATURES, cluster_assets
from tickfold.models.direction import bot_direction_forecast
from tickfold.models.factor import leading_factor, market_factor, standardised_returns
from tickfold.models.volatility import bot_volatility_forecast
from tickfold.schemas import DOCUMENT, HISTORY
from tickfold.sinks.records import RecordLog
from tickfold.sources.tables import read_table, table_path


def as_pandas(df):
    return df.toArrow().to_pandas()


def roc_auc(scores, labels):
    positives = scores[labels].to_numpy()[:, None]
    negatives = scores[~labels].to_numpy()
    return np.mean((positives > negatives) + (positives == negatives) / 2)


def train_test_split_bars(data_dir, statement, time_col, interval):
    """Pair each return with the next one and split the bars into training and test sets."""
    bars = run_sql_statement(statement, data_dir).to_pandas()
    next_bars = bars.assign(**{time_col: bars[time_col] - interval}).rename(
        columns={"log_return": "next"}
    )
    bars = bars.merge(next_bars, how="left").sort_values(["currency", time_col])
    cutoff = run_sql_statement(
        "usable_quotes", data_dir
    ).to_pandas().dates.max() - pd.Timedelta(days=2)
    return (
        bars[bars[time_col] + 2 * interval <= cutoff].dropna(),
        bars[bars[time_col] >= cutoff],
    )


def test_direction_model_beats_last_return_baseline_on_holdout(
    spark, sample_dir, tmp_path
):
    scored = as_pandas(bot_direction_forecast(spark, sample_dir, str(tmp_path)))
    scored = scored.sort_values(["currency", "bar_start"])
    train, test = train_test_split_bars(
        sample_dir, "half_hour_returns", "bar_start", pd.Timedelta("30min")
    )

    assert list(scored.bar_start) == list(test.bar_start)
    assert list(scored.last_return) == pytest.approx(list(test.log_return))
    assert list(scored.went_up) == [
        None if math.isnan(ret) else ret > 0 for ret in test.next
    ]
    assert scored.p_up.between(0, 1).all()

    labelled = scored.dropna()
    labels = labelled.went_up.astype(bool)
    model_auc = roc_auc(labelled.p_up, labels)
    assert model_auc > roc_auc(labelled.last_return, labels)
    assert RecordLog(spark, tmp_path / "model").last()["n_train"] == len(train)
    metrics = RecordLog(spark, tmp_path / "quality").last()
    assert metrics["model_auc"] == pytest.approx(model_auc, abs=1e-3)


def test_volatility_model_beats_both_baselines_on_holdout(spark, sample_dir, tmp_path):
    scored = as_pandas(bot_volatility_forecast(spark, sample_dir, str(tmp_path)))
    scored = scored.sort_values(["currency", "hour_start"])
    train, test = train_test_split_bars(
        sample_dir, "hourly_returns", "hour_start", pd.Timedelta("1h")
    )

    assert list(scored.hour_start) == list(test.hour_start)
    assert list(scored.last_move) == pytest.approx(list(test.log_return.abs()))
    assert list(scored.next_move) == pytest.approx(list(test.next.abs()), nan_ok=True)
    assert scored.forecast.between(0, math.inf, "left").all()

    def median_error(forecast):
        return (scored.next_move - forecast).abs().median()

    assert median_error(scored.forecast) < min(
        median_error(scored.last_move), median_error(train.next.abs().median())
    )
    metrics = RecordLog(spark, tmp_path / "quality").last()
    assert metrics["model_error"] == pytest.approx(
        median_error(scored.forecast), rel=0.02
    )


@pytest.mark.parametrize(
    "forecast, time, prediction",
    [
        (bot_direction_forecast, "bar_start", "p_up"),
        (bot_volatility_forecast, "hour_start", "forecast"),
    ],
)
def test_forecasts_have_no_lookahead_bias(
    spark, odd_feed, tmp_path, forecast, time, prediction
):
    cutoff = at(days=4)
    history = odd_feed["price_history"]
    altered = [
        (
            asset,
            dates,
            price * (1 + n % 3) if price and dates and dates >= cutoff else price,
            *rest,
        )
        for n, (asset, dates, price, *rest) in enumerate(history)
    ]
    results = []
    for name, rows in (("as_is", history), ("altered", altered)):
        append_table_file(tmp_path / name, "price_history", rows)
        scored = as_pandas(forecast(spark, tmp_path / name)).sort_values(
            ["currency", time]
        )
        results.append(list(scored[scored[time] < cutoff][prediction]))
    assert results[0] and results[1] == pytest.approx(results[0], rel=1e-6)


def assert_first_principal_component(result_df, data_dir):
    returns = run_sql_statement("hourly_returns", data_dir).to_pandas()
    matrix = returns.pivot(index="hour_start", columns="currency", values="log_return")
    matrix = matrix.loc[:, (matrix.count() >= 24) & (matrix.nunique() > 1)]
    z_scores = ((matrix - matrix.mean()) / matrix.std()).fillna(0).to_numpy().T
    vectors, singular_values, _ = np.linalg.svd(z_scores, full_matrices=False)

    actual = as_pandas(result_df).set_index("currency")
    assert actual.n_returns.to_dict() == matrix.count().to_dict()
    expected_loadings = vectors[:, 0] * np.sign(vectors[:, 0].sum())
    assert np.linalg.norm(actual.loading[matrix.columns] - expected_loadings) < 1e-5
    (explained_share,) = actual.explained_share.unique()
    assert explained_share == pytest.approx(
        singular_values[0] ** 2 / np.sum(z_scores**2)
    )


def test_market_factor_matches_leading_singular_vector(spark, sample_dir):
    assert_first_principal_component(market_factor(spark, sample_dir), sample_dir)


def test_market_factor_converges_with_block_size_below_hour_count(spark, odd_dir):
    matrix = standardised_returns(read_table(spark, odd_dir, "price_history"))
    assert_first_principal_component(leading_factor(matrix, block_size=5), odd_dir)


def within_cluster_sum_of_squares(points, labels):
    return ((points - points.groupby(labels).transform("mean")) ** 2).sum().sum()


def test_clusters_converge_and_are_tighter_than_market_cap_quintiles(
    spark, sample_dir, tmp_path
):
    assets = as_pandas(cluster_assets(spark, sample_dir, str(tmp_path))).set_index(
        "currency"
    )
    history = (
        pd.read_parquet(table_path(sample_dir, "price_history"))
        .drop_duplicates()
        .dropna()
    )
    measures = history.set_index("currency")[["market_cap", "volume", "price"]]
    logs = np.log(
        measures[((measures > 0) & np.isfinite(measures)).all(axis=1)]
    ).groupby("currency")
    features = logs.mean().assign(price=logs.price.std(ddof=0))[logs.size() >= 10]
    assert sorted(assets.index) == sorted(features.index)
    assets = assets.loc[features.index]
    assert assets[list(FEATURES)].to_numpy() == pytest.approx(
        features.to_numpy(), abs=1e-9
    )

    points = (features - features.mean()) / features.std(ddof=0)
    centroids = points.groupby(assets.cluster_no).mean()
    nearest = (
        ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert np.mean(nearest == assets.cluster_no) >= 0.98
    quintiles = pd.qcut(points.market_cap.rank(method="first"), 5, labels=False)
    assert within_cluster_sum_of_squares(
        points, assets.cluster_no
    ) < within_cluster_sum_of_squares(points, quintiles)
    assert np.shape(RecordLog(spark, tmp_path / "model").last()["centres"]) == (5, 3)


@pytest.mark.parametrize("n_distinct", [1, 3, 5])
def test_each_distinct_point_gets_own_cluster_despite_duplicates(
    spark, tmp_path, n_distinct
):
    volumes = [1.0] * 12 + [10.0**n for n in range(n_distinct)]
    rows = [
        (f"a{n}", at(hours=h), 2.0, v, 7.0)
        for n, v in enumerate(volumes)
        for h in range(10)
    ]
    append_table_file(
        tmp_path, "price_history", [*rows, ("a0", at(), math.nan, None, -1.0)]
    )
    assignments = set(
        values(cluster_assets(spark, tmp_path), "cluster_no", "log_volume")
    )
    assert sorted(cluster_no for cluster_no, _ in assignments) == list(
        range(n_distinct)
    )


def test_clustering_raises_when_not_converged(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(clusters, "MAX_PASSES", 1)
    with pytest.raises(RuntimeError, match="did not settle"):
        cluster_assets(spark, sample_dir)


def test_both_forecasts_generalise_to_synthetic_market(spark, tmp_path):
    """Benchmark direction against the true odds, since the last return is its only signal here."""
    rng = np.random.default_rng(11)
    rows = []
    odds = {}
    for asset in range(30):
        log_price = 0.0
        log_return = 0.0
        log_volatility = 0.0
        scale = 10 ** rng.uniform(-3, -1.5)
        for bar in range(9 * 48):
            log_volatility = 0.95 * log_volatility + rng.normal(0, 0.15)
            log_return = 0.3 * log_return + rng.normal(
                0, scale * math.exp(log_volatility)
            )
            log_price += log_return
            odds[f"a{asset}", at(minutes=30 * bar)] = (
                log_return / scale / math.exp(log_volatility)
            )
            rows.append(
                (f"a{asset}", at(minutes=30 * bar), math.exp(log_price), 1.0, 1.0)
            )
    append_table_file(tmp_path, "price_history", rows)

    direction = as_pandas(bot_direction_forecast(spark, tmp_path)).dropna()
    labels = direction.went_up.astype(bool)
    direction["odds"] = [
        odds[bar] for bar in zip(direction.currency, direction.bar_start)
    ]
    auc_gain, best_auc_gain = (
        roc_auc(direction[name], labels) - 0.5 for name in ("p_up", "odds")
    )
    assert auc_gain > 0.9 * best_auc_gain > 0.1
    moves = as_pandas(bot_volatility_forecast(spark, tmp_path)).dropna()
    predictions = (moves.forecast, moves.last_move, moves.next_move.median())
    error, *baseline_errors = (
        (moves.next_move - pred).abs().median() for pred in predictions
    )
    assert error < min(baseline_errors)


def make_trending_history(spark, n_bars):
    """Build half-hourly prices with trends that reverse every 16 bars, plus one flat asset."""
    rows, level = [], 0
    for bar in range(n_bars):
        level += -1 if bar // 16 % 2 else 1
        prices = {
            "rising": 1.01**level,
            "falling": 1.01**-level,
            "flat": 1.0,
            "stale": 1.01**level,
        }
        rows += [
            (asset, at(minutes=30 * bar), price, 1.0, 1.0)
            for asset, price in prices.items()
        ]
    return make_dataframe(spark, HISTORY, rows)


def test_bot_follows_trends_decides_once_per_bar_and_reuses_models(spark, tmp_path):
    now = at(minutes=30 * 200)
    fresh_assets = ("rising", "falling", "flat", "unknown")
    documents = [(asset, now, 1.0, None, None) for asset in fresh_assets]
    documents.append(
        ("stale", now - pd.Timedelta(microseconds=MAX_AGE + 1), 1.0, None, None)
    )
    index_df = make_dataframe(spark, DOCUMENT, documents)

    decisions = as_pandas(
        run_bot(make_trending_history(spark, 200), index_df, tmp_path)
    )
    assert dict(zip(decisions.currency, decisions.action)) == {
        "rising": "buy",
        "falling": "sell",
        "flat": "hold",
        "stale": "skip",
        "unknown": "skip",
    }
    assert list(decisions.stake > 0) == list(decisions.action.isin(["buy", "sell"]))

    for minutes_later in (29, 30):
        as_of = now + pd.Timedelta(minutes=minutes_later)
        run_bot(make_trending_history(spark, 250), index_df, tmp_path, as_of)
    runs_df = spark.read.parquet(f"{tmp_path}/decisions").groupBy("decided_at").count()
    assert values(runs_df) == [(now, 5), (at(minutes=30 * 201), 5)]
    assert RecordLog(spark, tmp_path / "direction").read("cutoff bigint").count() == 1


def test_bot_ignores_future_prices_and_outlier_timestamps(spark, tmp_path):
    now = at(minutes=30 * 200)
    history_df = make_trending_history(spark, 200)
    outlier_df = make_dataframe(spark, HISTORY, [("flat", at(days=9), 1.0, 1.0, 1.0)])
    documents = [(name, at(days=9), 77.0, None, None) for name in ("rising", "new")]
    decisions_df = run_bot(
        history_df.union(outlier_df),
        make_dataframe(spark, DOCUMENT, documents),
        tmp_path,
    )
    assert values(decisions_df, "decided_at", "currency", "price", "action") == [
        (now, "new", None, "skip"),
        (now, "rising", pytest.approx(1.01**8), "buy"),
    ]


def test_bot_returns_valid_decision_for_every_edge_case_document(
    spark, odd_feed, odd_dir
):
    decisions = as_pandas(run_half_hour_bot(spark, odd_dir))
    assert sorted(decisions.currency) == sorted(
        row[0] for row in odd_feed["latest_index"]
    )
    assert decisions.stake.between(0, 1).all()
    assert {"skip"} < set(decisions.action) <= {"buy", "sell", "hold", "skip"}
