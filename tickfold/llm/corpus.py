"""Read corpus tables and apply decisions computed on narrow rows to the full documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    lit,
    lpad,
    monotonically_increasing_id,
    pmod,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from tickfold.operators.joins import Lookup
from tickfold.operators.series import Series, running_rank
from tickfold.sources.tables import table_path
from tickfold.workspace import materialize

# The columns of each corpus table, stored in the data directory as <name>.parquet.
CORPUS_COLUMNS = {
    "documents": ("doc_id", "text", "lang", "source", "n_chars"),
    "labels": ("doc_id", "quality", "toxic"),
    "embeddings": ("vec_id", "embedding"),
    "pages": ("page_id", "url", "html"),
    "conversations": ("conv_id", "turn", "role", "text"),
}
_TEXT_COLUMNS = ("text", "lang", "source", "url", "html", "role")

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table with its declared columns."""
    return select_corpus_columns(
        spark.read.parquet(table_path(data_dir, table_name)), table_name
    )


def select_corpus_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Select the declared columns, casting text to string since all-null columns may be untyped."""
    return df.select(
        *(
            col(name).cast("string") if name in _TEXT_COLUMNS else name
            for name in CORPUS_COLUMNS[table_name]
        )
    )


def row_key(*content_cols: str) -> Column:
    """Build a compact binary row key from ``doc_id`` and a hash of ``content_cols``.

    The key is never null, and distinguishes rows by content when ids are null or duplicated.
    """
    content_hash = lpad(F.hex(xxhash64(*content_cols)), 16, "0")
    return unhex(concat_ws("", F.hex("doc_id"), content_hash)).alias("row_key")


def null_safe_join_key(col_name: str) -> Column:
    """Build a join key for a string column that treats null as a regular value."""
    return coalesce(concat(lit("="), col(col_name)), lit(""))


def build_lookup(df: DataFrame, *join_keys: str) -> Lookup:
    """Materialize ``df`` for joins that broadcast it when small and salt hot keys otherwise."""
    return Lookup(materialize(df), join_keys)


def apply_copy_counts(
    docs: DataFrame, key: Column, decisions: DataFrame, target_count: Column
) -> DataFrame:
    """Drop or replicate rows of ``docs`` to match each key's target count, preserving all columns.

    ``decisions`` has one row, with its ``row_key``, per row of ``docs``. The aggregate
    ``target_count`` gives the number of output rows per key. Only keys whose count changes are
    joined to the documents, so text is not shuffled unless those keys are too many to broadcast.
    """
    counts = decisions.groupBy("row_key").agg(
        count("*").alias("found"), target_count.alias("wanted")
    )
    changed_counts = materialize(counts.filter("wanted != found"))
    joined = Lookup(changed_counts, ["row_key"]).join(
        docs.select(key, struct("*").alias("row")), "left"
    )
    n_copies = expr("coalesce(cast(wanted div found AS int), 1)")
    result = joined.select("row", explode(array_repeat(lit(0), n_copies))).select("row")

    n_extra = col("wanted") % col("found")
    if not changed_counts.filter(n_extra > 0).isEmpty():
        with_remainder = joined.filter(n_extra > 0).select(
            "row_key", "row", n_extra.alias("n_extra")
        )
        result = result.union(_select_extra_copies(with_remainder))
    return result.select("row.*")


def _select_extra_copies(candidates: DataFrame) -> DataFrame:
    """Select ``n_extra`` rows per ``row_key``. Hot keys are ranked in slices to limit skew."""
    # Quantile boundaries are converted to doubles, which represent 50-bit integers exactly.
    sample_hash = pmod(xxhash64(to_json("row")), lit(2**50))
    order_cols = {"draw": sample_hash, "row_no": monotonically_increasing_id()}
    hashed = materialize(candidates.withColumns(order_cols))
    series = Series.by_quantiles(hashed, ["row_key"], list(order_cols))
    return (
        series.with_running(hashed, place=running_rank())
        .filter("place <= n_extra")
        .select("row")
    )
