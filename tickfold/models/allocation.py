"""Long-only minimum-variance portfolio allocation for each watchlist."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from tickfold.operators.joins import Lookup
from tickfold.operators.quotes import hourly_return_lists
from tickfold.sources.tables import read_table
from tickfold.workspace import materialize

# Fraction of each off-diagonal covariance to retain. Shrinkage stabilizes the solution.
SHRINKAGE = 0.9

_TOLERANCE = 1e-9


def min_variance_weights(history: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Return each collector's minimum-variance weights and hourly portfolio volatility (``risk``).

    Weights are non-negative and sum to 1. An asset is included if it has enough hourly returns and
    at least one is nonzero. The covariance of two assets is the dot product of their returns over
    overlapping hours, divided by the geometric mean of their ``n_returns``. A task holds one
    watchlist's asset-by-hour return matrix and never materializes the covariance matrix.
    """
    returns = materialize(
        hourly_return_lists(history).filter("exists(returns, r -> r != 0)")
    )
    watchlist_assets = watchlists.selectExpr(
        "collector_id", "asset_id AS currency"
    ).distinct()
    by_collector = (
        Lookup(returns, ["currency"]).join(watchlist_assets).groupBy("collector_id")
    )
    return by_collector.applyInArrow(
        _make_allocator(),
        "collector_id bigint, currency string, n_returns bigint, weight double, risk double",
    )


def least_risk_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the portfolio weights that minimize hourly return variance for each watchlist."""
    history = read_table(spark, data_dir, "price_history")
    return min_variance_weights(history, read_table(spark, data_dir, "watchlists"))


def _make_allocator() -> Callable[[pa.Table], pa.Table]:
    """Build the per-watchlist allocator as a closure, so executors need not import this package.

    The optimal weights are proportional to the v >= 0 that minimizes v'Sv / 2 - sum(v). Scaling
    each asset by its volatility keeps the problem well conditioned regardless of return magnitudes,
    and Nesterov's accelerated projected gradient method converges linearly.
    """

    def corr_matvec(normalized: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return (
            SHRINKAGE * (normalized @ (weights @ normalized))
            + (1 - SHRINKAGE) * weights
        )

    def minimize(normalized: np.ndarray, inv_vol: np.ndarray) -> np.ndarray:
        lipschitz = SHRINKAGE * len(normalized) + 1 - SHRINKAGE
        ratio = np.sqrt((1 - SHRINKAGE) / lipschitz)
        weights = lookahead = np.zeros(len(normalized))
        while True:
            updated = np.maximum(
                lookahead - (corr_matvec(normalized, lookahead) - inv_vol) / lipschitz,
                0,
            )
            if not lipschitz * np.linalg.norm(
                updated - lookahead
            ) > _TOLERANCE * np.linalg.norm(inv_vol):
                return updated
            weights, lookahead = updated, updated + (1 - ratio) / (1 + ratio) * (
                updated - weights
            )

    def allocate(assets: pa.Table) -> pa.Table:
        bars = assets["bars"].combine_chunks()
        hours, hour_idx = np.unique(bars.flatten(), return_inverse=True)
        returns = np.zeros((assets.num_rows, len(hours)))
        returns[bars.value_parent_indices(), hour_idx] = pc.list_flatten(
            assets["returns"]
        )
        n_returns = bars.value_lengths().to_numpy().astype(np.int64)
        norms = np.linalg.norm(returns, axis=1)
        normalized = returns / norms[:, None]
        volatility = norms / np.sqrt(n_returns)

        scaled_weights = minimize(normalized, 1 / volatility)
        scaled_weights /= np.sum(scaled_weights / volatility)
        risk = np.sqrt(scaled_weights @ corr_matvec(normalized, scaled_weights))
        return (
            assets.select(["collector_id", "currency"])
            .append_column("n_returns", [n_returns])
            .append_column("weight", [scaled_weights / volatility])
            .append_column("risk", [np.full(len(scaled_weights), risk)])
        )

    return allocate
