"""Merge duplicate assets caused by inconsistent spellings of the same id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, struct, trim

from tickfold.functions.columns import ascii_lower
from tickfold.operators.joins import Lookup
from tickfold.operators.quotes import QUOTE_VALUES
from tickfold.sinks.tables import save_table
from tickfold.sources.tables import read_table, table_path
from tickfold.workspace import materialize, resolve_output_dir


def resolve_canonical_ids(
    history: DataFrame, index: DataFrame, watchlists: DataFrame
) -> DataFrame:
    """Return each ``spelling`` in the tables with its history row count and canonical id.

    Spellings refer to the same asset if they differ only in surrounding spaces and ASCII case. The
    canonical id (``usual``) has the most history rows; ties go to the last in code point order.
    """
    occurrences = (
        history.selectExpr("currency AS spelling", "1 AS n_rows")
        .union(index.selectExpr("currency", "0"))
        .union(watchlists.selectExpr("asset_id", "0"))
    )
    counts = (
        occurrences.dropna().groupBy("spelling").agg(F.sum("n_rows").alias("n_rows"))
    )
    spellings = materialize(counts.withColumn("folded", ascii_lower(trim("spelling"))))
    canonical_id = F.max(struct("n_rows", "spelling"))["spelling"].alias("usual")
    return spellings.join(spellings.groupBy("folded").agg(canonical_id), "folded").drop(
        "folded"
    )


def merge_assets(
    history: DataFrame, index: DataFrame, watchlists: DataFrame, folder: str
) -> DataFrame:
    """Write the three tables with canonical ids to a new data folder; return a per-asset summary.

    All history rows are kept. The index keeps each asset's latest document without merging fields,
    and watchlists are deduplicated to one entry per collector and asset.
    """
    id_mapping = materialize(resolve_canonical_ids(history, index, watchlists))
    alias_lookup = Lookup(
        id_mapping.filter("spelling != usual").drop("n_rows"), ["spelling"]
    )

    def canonicalize_ids(df: DataFrame, column: str) -> DataFrame:
        joined = alias_lookup.join(df.withColumn("spelling", col(column)), "left")
        return joined.withColumn(column, coalesce("usual", column)).drop("usual")

    def save(name: str, df: DataFrame) -> DataFrame:
        return save_table(df.drop("spelling"), table_path(folder, name))

    latest_document = F.max(struct("quoted_at", "spelling", *QUOTE_VALUES)).alias(
        "newest"
    )
    documents = (
        canonicalize_ids(index, "currency").groupBy("currency").agg(latest_document)
    )
    return _summarize_assets(
        id_mapping,
        save("price_history", canonicalize_ids(history, "currency")),
        save("latest_index", documents.select("currency", "newest.*")),
        save(
            "watchlists",
            canonicalize_ids(watchlists, "asset_id").drop("spelling").distinct(),
        ),
    )


def merge_split_assets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rewrite history, index and watchlists with canonical ids; return a per-asset summary."""
    table_names = ("price_history", "latest_index", "watchlists")
    tables = (read_table(spark, data_dir, name) for name in table_names)
    return merge_assets(*tables, resolve_output_dir(spark, out_dir, "merged-assets"))


def _summarize_assets(
    id_mapping: DataFrame, history: DataFrame, index: DataFrame, watchlists: DataFrame
) -> DataFrame:
    assets = id_mapping.groupBy(col("usual").alias("currency")).agg(
        count("*").alias("n_spellings"),
        expr("sum(if(spelling != usual, n_rows, 0))").alias("n_respelt"),
    )
    history_counts = history.groupBy("currency").agg(count("*").alias("n_history_rows"))
    collector_counts = (
        watchlists.groupBy("asset_id").count().toDF("currency", "n_collectors")
    )
    for metrics in (history_counts, collector_counts, index):
        assets = assets.join(metrics, "currency", "left")
    count_cols = ["n_spellings", "n_history_rows", "n_respelt", "n_collectors"]
    return assets.fillna(0, count_cols).select(
        "currency", *count_cols, "quoted_at", "price"
    )
