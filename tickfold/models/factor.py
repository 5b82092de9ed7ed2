"""Market factor: the common component that explains the most variance in hourly asset returns.

The factor is the leading singular vector of the assets-by-hours matrix A of standardised returns,
computed by subspace iteration. Rows stay distributed across executors: each pass multiplies A'A by
a block of at most ``BLOCK_SIZE`` hour-indexed vectors, and only that block is collected to the
driver. A history of at most ``BLOCK_SIZE`` hours is solved exactly in one pass.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    lit,
    posexplode,
    stddev_samp,
    struct,
    when,
)

from tickfold.functions.clock import HOUR
from tickfold.functions.numbers import has_multiple_values
from tickfold.operators.quotes import MIN_SHARED_HOURS, bar_returns
from tickfold.sources.tables import empty_table, read_table
from tickfold.workspace import materialize

BLOCK_SIZE = 256
MAX_PASSES = 200

# Convergence tolerance for the residual, relative to the gap between the top two eigenvalues.
TOLERANCE = 1e-6

_CELLS_PER_CHUNK = 4_000_000
_LOADINGS = "currency string, n_returns bigint, loading double"


def standardised_returns(history: DataFrame) -> DataFrame:
    """Return one sparse row of A per currency, with indices in ``bars`` and z-scores in ``scores``.

    Currencies with too few returns or zero variance are excluded.
    """
    return (
        bar_returns(history, HOUR)
        .groupBy("currency")
        .agg(
            count("*").alias("n_returns"),
            collect_list(struct("bar", "log_return")).alias("known"),
            avg("log_return").alias("mean"),
            when(has_multiple_values("log_return"), stddev_samp("log_return")).alias(
                "spread"
            ),
        )
        .filter((col("n_returns") >= MIN_SHARED_HOURS) & (col("spread") > 0))
        .selectExpr(
            "currency",
            "n_returns",
            "known.bar AS bars",
            "transform(known.log_return, r -> (r - mean) / spread) AS scores",
        )
    )


def leading_factor(matrix: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Return each row's ``loading`` on the leading factor, and the explained variance ratio."""
    matrix = materialize(matrix)
    entries = matrix.select(posexplode("bars").alias("place", "bar"))
    # A row of n standardised values has a sum of squares of n - 1.
    bars, sum_of_squares = entries.agg(
        collect_set("bar"), count_if(col("place") > 0)
    ).first()
    if not bars:
        return empty_table(matrix.sparkSession, f"{_LOADINGS}, explained_share double")

    hours = np.sort(bars)
    eigenvalue, eigenvector = _leading_eigenpair(matrix, hours, block_size)
    read_chunks = _make_chunk_reader(hours)
    weights = eigenvector / np.sqrt(eigenvalue)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, dense in read_chunks(batches):
            yield rows.select(["currency", "n_returns"]).append_column(
                "loading", dense @ weights
            )

    loadings = matrix.mapInArrow(project, _LOADINGS)
    return loadings.withColumn("explained_share", lit(eigenvalue / sum_of_squares))


def _leading_eigenpair(
    matrix: DataFrame, hours: np.ndarray, block_size: int
) -> tuple[float, np.ndarray]:
    """Return the top eigenvalue and eigenvector of A'A, signed so loadings sum to at least 0."""
    block = np.random.default_rng(0).standard_normal(
        (len(hours), min(len(hours), block_size))
    )
    for _ in range(MAX_PASSES):
        basis = np.linalg.qr(block).Q
        block, column_sums = _gram_multiply(matrix, hours, basis)
        eigvals, eigvecs = np.linalg.eigh(basis.T @ block)
        top_vector = basis @ eigvecs[:, -1]
        residual = np.linalg.norm(block @ eigvecs[:, -1] - eigvals[-1] * top_vector)
        if residual <= TOLERANCE * max(
            eigvals[-1] - eigvals[-2], TOLERANCE * eigvals[-1]
        ):
            return float(eigvals[-1]), (
                top_vector if column_sums @ top_vector >= 0 else -top_vector
            )
    raise RuntimeError(f"the market factor did not settle in {MAX_PASSES} passes")


def _gram_multiply(
    matrix: DataFrame, hours: np.ndarray, basis: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return A'A times ``basis`` and the column sums of A, pre-aggregating in each partition."""
    read_chunks = _make_chunk_reader(hours)
    n_cols = basis.shape[1] + 1

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(hours), n_cols))
        for _, dense in read_chunks(batches):
            total += dense.T @ np.column_stack([dense @ basis, np.ones(len(dense))])
        if total.any():
            yield pa.record_batch({"bar": hours, "sums": list(total)})

    partials = matrix.mapInArrow(multiply_partition, "bar bigint, sums array<double>")
    totals = partials.groupBy("bar").agg(Summarizer.sum(array_to_vector("sums")))
    product = np.array([sums.toArray() for _, sums in sorted(totals.collect())])
    return product[:, :-1], product[:, -1]


def _make_chunk_reader(hours: np.ndarray) -> Callable:
    """Return a function that converts sparse rows of A to dense chunks.

    It is a closure so that executors do not need to import this package.
    """
    rows_per_chunk = max(1, _CELLS_PER_CHUNK // len(hours))

    def read_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        for batch in batches:
            for start in range(0, batch.num_rows, rows_per_chunk):
                rows = batch.slice(start, rows_per_chunk)
                row_idx = np.repeat(np.arange(rows.num_rows), rows["n_returns"])
                col_idx = np.searchsorted(hours, rows["bars"].flatten())
                dense = np.zeros((rows.num_rows, len(hours)))
                dense[row_idx, col_idx] = rows["scores"].flatten()
                yield rows, dense

    return read_chunks


def market_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's market factor loading and the factor's explained variance ratio."""
    return leading_factor(
        standardised_returns(read_table(spark, data_dir, "price_history"))
    )
