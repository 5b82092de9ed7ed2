"""Filtering documents by their perplexity under an n-gram model trained on trusted text.

The full model is never collected to one machine. A text's log-probability is computed with two
sharded joins between its term counts and the model weights: one for n-grams and one for rare words.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    exp,
    floor,
    greatest,
    lit,
    log,
    percentile,
    when,
    xxhash64,
)

from tickfold.llm.corpus import (
    WORD_PATTERN,
    apply_copy_counts,
    build_lookup,
    null_safe_join_key,
    read_corpus,
    row_key,
)
from tickfold.llm.count_join import TERM_BITS, WeightLookup, sum_weights
from tickfold.llm.kneser_ney import NgramModel, train_ngram_model
from tickfold.llm.scratch import scratch_tables
from tickfold.llm.vocabulary import Vocabulary
from tickfold.operators.joins import Lookup
from tickfold.workspace import materialize

# With fewer trusted texts than this, a few low-perplexity ones could skew a language's baseline low.
_MIN_REFERENCE_TEXTS = 20


def score_perplexity(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Compute the per-word ``perplexity`` of the full ``text`` for each distinct ``row_key``."""
    ngrams = _Ngrams(model.vocabulary, model.order, model.token_weights)
    perplexity = exp(-F.sum("weight") / F.sum("n_terms"))
    with scratch_tables(docs.sparkSession) as store:
        # Materializing the n-gram sums releases their shuffle data before the second join starts.
        ngram_sums = store(sum_weights(docs, ngrams, model.weights))
        word_sums = store(
            sum_weights(docs, _RareWords(model.vocabulary), model.word_weights)
        )
        sums = ngram_sums.unionByName(
            word_sums.drop("n_terms"), allowMissingColumns=True
        )
        return materialize(sums.groupBy("row_key").agg(perplexity.alias("perplexity")))


def classify_quality(
    docs: DataFrame,
    model: NgramModel,
    quantile: float = 0.7,
    margin: float = 25.0,
    labels: DataFrame | None = None,
) -> DataFrame:
    """Classify each row of ``docs`` (doc_id, text, lang) using a per-language perplexity threshold.

    A row is kept if its perplexity is at most ``margin`` times its language's baseline: the
    perplexity ``quantile`` of the texts marked as trusted by ``labels`` (doc_id, quality, toxic).
    Untrusted texts do not affect this baseline. Texts that appear in multiple trusted rows are
    excluded from it, since a model trained on them has memorized them. For a language with few
    trusted texts, the global baseline is a lower bound. A language with none falls back to the
    quantile of its own distinct texts. Duplicates do not affect that fallback, but distinct
    low-quality texts do once their share exceeds ``1 - quantile``.

    A margin of 1 always drops the tail above the quantile; a larger margin drops only outliers and
    leaves a clean corpus unchanged. Returns, per row: doc_id, lang, perplexity, threshold, kept and
    row_key.

    Null, empty or blank texts have null perplexity and are rejected. Texts are never truncated.
    Null is treated as its own language. Duplicate rows and rows with a null id each get a result,
    and tied rows get the same result. Other columns are ignored, and empty input returns no rows.
    """
    text_hash = xxhash64("text").alias("text_hash")
    keyed = docs.select("doc_id", "lang", "text", text_hash, row_key("text", "lang"))
    scores = score_perplexity(keyed.filter(col("text").rlike(WORD_PATTERN)), model)
    scored = materialize(Lookup(scores, ["row_key"]).join(keyed.drop("text"), "left"))
    scored = scored.withColumn("lang_key", null_safe_join_key("lang"))

    with_baseline = build_lookup(
        _perplexity_baselines(scored, labels, quantile), "lang_key"
    ).join(scored)
    with_baseline = with_baseline.withColumn("threshold", margin * col("level"))
    within_threshold = (
        (col("perplexity") <= col("threshold")).eqNullSafe(True).alias("kept")
    )
    return with_baseline.select(
        "doc_id", "lang", "perplexity", "threshold", within_threshold, "row_key"
    )


def drop_low_quality(
    docs: DataFrame,
    model: NgramModel,
    labels: DataFrame | None = None,
    **options: float
) -> DataFrame:
    """Return the rows that pass ``classify_quality``, with all their columns."""
    classified = classify_quality(docs, model, labels=labels, **options)
    return apply_copy_counts(
        docs, row_key("text", "lang"), classified, count_if("kept")
    )


def trusted_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return texts marked high quality in ``labels`` (doc_id, quality, toxic), unless flagged toxic."""
    return _filter_trusted(docs.select("doc_id", "text"), labels).select("text")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on all trusted documents, then classify every document by its perplexity."""
    docs, labels = (
        read_corpus(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = train_ngram_model(trusted_texts(docs, labels))
    return classify_quality(docs, model, labels=labels).drop("row_key")


def _filter_trusted(df: DataFrame, labels: DataFrame) -> DataFrame:
    trusted_ids = labels.filter("quality = 1 AND toxic IS DISTINCT FROM 1").select(
        "doc_id"
    )
    return build_lookup(trusted_ids, "doc_id").join(df, "left_semi")


def _perplexity_baselines(
    scored: DataFrame, labels: DataFrame | None, quantile: float
) -> DataFrame:
    """Compute the baseline perplexity (``level``) for each ``lang_key``."""
    flagged = scored.withColumn("trusted", lit(False))
    if labels is not None:
        flagged = flagged.unionByName(
            _filter_trusted(scored, labels).withColumn("trusted", lit(True))
        )
    # Bin log-perplexity in steps of 0.001 so the exact quantile needs only a small histogram per task.
    texts = flagged.groupBy("lang_key", "text_hash").agg(
        (floor(log(F.min("perplexity")) * 1000) + 1).alias("step"),
        count_if("trusted").alias("n_trusted"),
    )
    reference_bin = when(col("n_trusted") == 1, col("step"))
    reference_quantile = percentile(reference_bin, quantile)
    language_stats = texts.groupBy("lang_key").agg(
        count(reference_bin).alias("n_anchors"),
        reference_quantile.alias("of_anchors"),
        percentile("step", quantile).alias("of_all"),
    )
    baseline_bin = (
        when(col("n_anchors") >= _MIN_REFERENCE_TEXTS, col("of_anchors"))
        .when(
            col("n_anchors") > 0,
            greatest("of_anchors", texts.agg(reference_quantile).scalar()),
        )
        .otherwise(col("of_all"))
    )
    return language_stats.select("lang_key", exp(baseline_bin / 1000).alias("level"))


@dataclass(frozen=True)
class _Ngrams:
    """Extracts and scores n-gram terms for ``sum_weights``."""

    vocabulary: Vocabulary
    order: int
    token_weights: np.ndarray

    @property
    def shard_bits(self) -> int:
        """Shard by the last two tokens, so all weights needed for one text position are co-located."""
        return 2 * self.vocabulary.bits

    def of(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        return self.vocabulary.ngrams(batch, self.order)

    def weigh(self, ngrams: np.ndarray, lookup_weights: WeightLookup) -> np.ndarray:
        """Sum the weights of all suffixes of each n-gram."""
        bits = self.vocabulary.bits
        total = self.token_weights[ngrams & (1 << bits) - 1]
        for length in range(2, self.order + 1):
            is_long_enough = ngrams >> (length - 1) * bits > 0
            total += lookup_weights(
                (ngrams & (1 << length * bits) - 1) * is_long_enough
            )
        return total


@dataclass(frozen=True)
class _RareWords:
    """Extracts and scores rare words for ``sum_weights``. N-grams encode only their word shape."""

    vocabulary: Vocabulary
    shard_bits: int = TERM_BITS

    def of(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        return self.vocabulary.rare_words(batch)

    def weigh(self, words: np.ndarray, lookup_weights: WeightLookup) -> np.ndarray:
        return lookup_weights(words)
