"""Data quality reports on the price history: gaps, conflicting records and price outliers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_if,
    greatest,
    least,
    lower,
    min_by,
    size,
    sort_array,
    struct,
    trim,
    when,
    zeroifnull,
)

from tickfold.functions.clock import POLL_INTERVAL, SECOND, micros_between, utc_date
from tickfold.functions.columns import all_not_null
from tickfold.functions.numbers import is_positive, log_ratio, sorted_median
from tickfold.operators.joins import Lookup
from tickfold.operators.medians import exact_medians
from tickfold.operators.quotes import (
    QUOTE_KEY,
    QUOTE_VALUES,
    quote_series,
    usable_series,
)
from tickfold.sources.tables import read_table
from tickfold.workspace import materialize

# A gap must exceed both MIN_GAP and GAP_FACTOR times the asset's median quote interval.
MIN_GAP = 2 * POLL_INTERVAL
GAP_FACTOR = 3

# Spike detection uses up to this many quotes on each side and needs SPIKE_MIN_NEIGHBOURS in total.
SPIKE_WINDOW_RADIUS = 5
SPIKE_MIN_NEIGHBOURS = 4
SPIKE_LOG_GAP = 0.2


def find_gaps(history: DataFrame) -> DataFrame:
    """Return the intervals between consecutive quotes that are unusually long for the asset."""
    series = quote_series(history)
    timestamps = series.without_ties(history.filter(all_not_null(*QUOTE_KEY)))
    lagged = series.with_shifted(timestamps, gap_start=("dates", -1))
    intervals = materialize(
        lagged.withColumn("spacing", micros_between("gap_start", "dates"))
    )
    median_intervals = materialize(exact_medians(intervals, "currency", "spacing"))
    return (
        Lookup(median_intervals, ["currency"])
        .join(intervals.filter(col("spacing") > MIN_GAP))
        .filter(col("spacing") > GAP_FACTOR * col("median"))
        .select(
            "currency",
            "gap_start",
            col("dates").alias("gap_end"),
            (col("spacing") / SECOND).alias("gap_seconds"),
            (col("median") / SECOND).alias("usual_seconds"),
        )
    )


def count_quality_issues(history: DataFrame) -> DataFrame:
    """Count data quality issues by type, per currency and UTC day, including null grouping keys.

    A bad price is NaN, infinite, zero or negative. A repeat is an exact duplicate of another row. A
    conflict is a timestamp with more than one distinct price.
    """
    row_count = col("count")
    metrics = {
        "n_rows": row_count,
        "n_null_price": when(col("price").isNull(), row_count),
        "n_bad_price": when(~is_positive("price"), row_count),
        "n_null_size": when(~all_not_null("volume", "market_cap"), row_count),
        "n_repeats": row_count - 1,
    }
    counts_by_key = (
        history.groupBy(*QUOTE_KEY, *QUOTE_VALUES)
        .count()
        .groupBy(*QUOTE_KEY)
        .agg(
            *(F.sum(count).alias(name) for name, count in metrics.items()),
            (F.min("price") < F.max("price")).alias("in_conflict"),
        )
    )
    return counts_by_key.groupBy("currency", utc_date("dates").alias("quote_day")).agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in metrics),
        count_if(col("in_conflict") & all_not_null("dates")).alias("n_conflicts"),
    )


def find_spikes(history: DataFrame, threshold: float = SPIKE_LOG_GAP) -> DataFrame:
    """Return valid quotes more than ``threshold`` in log price from their neighbours' median."""
    offsets = [
        offset
        for offset in range(-SPIKE_WINDOW_RADIUS, SPIKE_WINDOW_RADIUS + 1)
        if offset
    ]
    neighbours = {
        f"neighbour_{i}": ("price", offset) for i, offset in enumerate(offsets)
    }
    # Prefilter to skip most sorts: a price close to both the min and max is close to the median.
    gap_to_min, gap_to_max = (
        log_ratio("price", fn(*neighbours)) for fn in (least, greatest)
    )
    series, quotes = usable_series(history)
    return (
        series.with_shifted(quotes, **neighbours)
        .filter((gap_to_min > threshold) | (gap_to_max < -threshold))
        .withColumn("neighbours", sort_array(array_compact(array(*neighbours))))
        .filter(size("neighbours") >= SPIKE_MIN_NEIGHBOURS)
        .select(*QUOTE_KEY, "price", sorted_median("neighbours").alias("median_price"))
        .withColumn("log_gap", log_ratio("price", "median_price"))
        .filter(F.abs("log_gap") > threshold)
    )


def find_id_variants(history: DataFrame) -> DataFrame:
    """Return each case or whitespace variant of an id with its row count and most frequent form.

    Both sinks match ids exactly, so each variant splits an asset's history and index document.
    """
    variants = (
        history.filter(all_not_null("currency"))
        .groupBy("currency")
        .agg(F.count("*").alias("n_rows"))
        .withColumn("folded", lower(trim("currency")))
    )
    canonical = variants.groupBy("folded").agg(
        min_by("currency", struct(-col("n_rows"), "currency")).alias("usual_currency"),
        F.max("n_rows").alias("n_usual_rows"),
    )
    return (
        variants.join(canonical, "folded")
        .filter("currency != usual_currency")
        .drop("folded")
    )


def history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the gaps in each asset's history, relative to its median quote interval."""
    return find_gaps(read_table(spark, data_dir, "price_history"))


def history_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the incomplete, invalid, duplicate and conflicting rows per asset and day."""
    return count_quality_issues(read_table(spark, data_dir, "price_history"))


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the prices that deviate sharply from the median of the surrounding quotes."""
    return find_spikes(read_table(spark, data_dir, "price_history"))


def asset_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ids that differ from a more frequent one only in case or surrounding spaces."""
    return find_id_variants(read_table(spark, data_dir, "price_history"))
