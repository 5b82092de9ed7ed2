"""Estimate an interpolated modified Kneser-Ney model (Chen and Goodman, 1998) in Spark.

    P(w | h) = (count(h w) - discount) / count(h) + backoff(h) * P(w | h without its first token)

Each order has three discounts, for counts of one, two, and three or more. Lower orders use
continuation counts (the number of distinct preceding tokens), except for n-grams that start a text.

The model is stored as one additive weight per n-gram (Heafield et al., 2012): the log ratio of its
probability to the backed-off estimate, plus the log of its own backoff weight as a context. The
log-probability of a text is then the sum over all its n-grams, which a join can compute.

Rare words are too sparse for n-grams of their own, so they share those of their word shape, as in a
class-based model (Brown et al., 1992): P(w | h) = P(shape | h) * P(w | shape). The second factor is
estimated from the rare word counts, discounted in the same way. Both tables grow with the corpus.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    lit,
    log,
    log1p,
    shiftleft,
    shiftright,
    when,
)

from tickfold.llm.arrays import count_values, split_text_batches
from tickfold.llm.count_join import BLOCK_BYTES, TERM_BITS
from tickfold.llm.scratch import scratch_tables
from tickfold.llm.vocabulary import (
    END,
    START,
    Vocabulary,
    choose_vocabulary,
    count_words,
)
from tickfold.workspace import materialize

# Standard discounts, used when an order has too little data to estimate its own.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)


@dataclass(frozen=True)
class NgramModel:
    """A Kneser-Ney language model stored as additive log weights.

    ``token_weights`` is indexed by token; ``weights`` (gram, weight) holds longer n-grams.
    ``word_weights`` (word, weight) holds each rare word's log-probability ratio to an unseen word.
    """

    vocabulary: Vocabulary
    order: int
    token_weights: np.ndarray
    weights: DataFrame
    word_weights: DataFrame


def train_ngram_model(
    texts: DataFrame, order: int = 3, vocabulary_size: int = 2**14, min_count: int = 2
) -> NgramModel:
    """Count the n-grams in the full ``text`` of every row and estimate the model from them.

    Rare words and n-grams of two or more tokens are pruned if seen fewer than ``min_count`` times:
    they still contribute to the discounts and lower orders, but their probability mass goes to the
    backoff. This stops a training text from scoring well through memorisation alone. A word is rare
    if it gets no token within ``vocabulary_size``. Empty input produces a uniform model, and null
    text is treated as empty.
    """
    if order < 2 or order * (vocabulary_size - 1).bit_length() > TERM_BITS:
        raise ValueError(
            f"order must be 2 or more, and an n-gram fit in {TERM_BITS} bits"
        )
    with scratch_tables(texts.sparkSession) as store:
        vocabulary, rare_words = choose_vocabulary(
            store(count_words(texts)), vocabulary_size
        )
        shape_terms, word_weights = _weigh_rare_words(
            rare_words, vocabulary.n_rare, min_count
        )
    uniform_prob = 1 / (vocabulary.size - END)
    partial_counts = texts.select("text").mapInArrow(
        partial(_count_ngrams, vocabulary, order), "gram long, seen long"
    )
    with scratch_tables(texts.sparkSession) as store:
        weight_terms, lower_order = [shape_terms], None
        for length, counts in _counts_by_order(
            partial_counts, order, vocabulary.bits, store
        ):
            ngrams, contexts = _apply_discounts(
                counts, vocabulary.bits, min_count if length > 1 else 1
            )
            contexts = store(contexts)
            # A context has at most one n-gram per token, which bounds the skew of this join.
            ngrams = ngrams.join(contexts, "context")
            if lower_order is None:
                ngrams = ngrams.withColumn("lower", lit(uniform_prob))
            else:
                suffix = _suffix(length - 1, vocabulary.bits)
                ngrams = ngrams.withColumn("suffix", suffix).join(lower_order, "suffix")
            backoff_prob = col("backoff") * col("lower")
            prob = col("kept") / col("total") + backoff_prob
            log_ratio = log(prob / backoff_prob)
            estimates = store(
                ngrams.select("gram", prob.alias("chance"), log_ratio.alias("gain"))
            )
            lower_order = estimates.select("gram", "chance").toDF("suffix", "lower")
            weight_terms += [
                estimates.select("gram", "gain"),
                contexts.select("context", log("backoff")),
            ]
        grouped_terms = reduce(DataFrame.union, weight_terms).groupBy("gram")
        weights = materialize(
            grouped_terms.agg(F.sum("gain").cast("float").alias("weight"))
        )

    is_unigram = col("gram") < vocabulary.size
    token_weights = _token_weights(weights.filter(is_unigram), vocabulary) + math.log(
        uniform_prob
    )
    return NgramModel(
        vocabulary, order, token_weights, weights.filter(~is_unigram), word_weights
    )


def estimate_discounts(counts_of_counts: list[int]) -> tuple[float, ...]:
    """Estimate the three discounts from the number of n-grams with counts of 1, 2, 3 and 4."""
    if not all(counts_of_counts):
        return _FALLBACK_DISCOUNTS
    n = dict(enumerate(counts_of_counts, 1))
    base = n[1] / (n[1] + 2 * n[2])
    discounts = tuple(k - (k + 1) * base * n[k + 1] / n[k] for k in (1, 2, 3))
    return discounts if min(discounts) > 0 else _FALLBACK_DISCOUNTS


def _count_ngrams(
    vocabulary: Vocabulary, order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in split_text_batches(batches, BLOCK_BYTES):
        ngrams, counts = count_values(vocabulary.ngrams(block, order)[0])
        yield pa.record_batch({"gram": ngrams, "seen": counts})


def _suffix(length: int, bits: int) -> Column:
    return col("gram") % (1 << length * bits)


def _weigh_rare_words(
    rare_words: DataFrame, n_rare: int, min_count: int
) -> tuple[DataFrame, DataFrame]:
    """Return each shape's log backoff weight and each word's log ratio to its backed-off estimate.

    Shapes back off to a uniform distribution over the rare words.
    """
    ngram = shiftleft("shape", TERM_BITS) + col("word")
    counts = rare_words.withColumns({"gram": ngram, "count": col("seen")})
    words, shapes = _apply_discounts(counts, TERM_BITS, min_count)
    shapes = materialize(shapes)
    log_ratio = log1p(col("kept") / col("total") / (col("backoff") / (n_rare + 1)))
    # Broadcast to avoid skew: there are fewer shapes than tokens, and one covers most of the words.
    weights = words.join(broadcast(shapes), "context").select(
        _suffix(1, TERM_BITS).alias("word"), log_ratio.cast("float").alias("weight")
    )
    return shapes.select("context", log("backoff")).toDF("gram", "gain"), materialize(
        weights
    )


def _counts_by_order(
    partial_counts: DataFrame,
    order: int,
    bits: int,
    store: Callable[[DataFrame], DataFrame],
) -> list[tuple[int, DataFrame]]:
    """Return adjusted (``count``) and raw (``seen``) n-gram counts per order, unigrams first."""
    counts = store(partial_counts.groupBy("gram").agg(F.sum("seen").alias("seen")))
    counts = counts.withColumn("count", col("seen"))
    higher_orders = []
    for length in range(order, 1, -1):
        is_full_length = col("gram") >= 1 << (length - 1) * bits
        higher_orders.append((length, counts.filter(is_full_length)))
        counts = store(
            counts.groupBy(_suffix(length - 1, bits).alias("gram")).agg(
                F.sum("seen").alias("seen"),
                F.sum(when(is_full_length, 1).otherwise(col("count"))).alias("count"),
            )
        )
    return [(1, counts), *reversed(higher_orders)]


def _apply_discounts(
    counts: DataFrame, bits: int, min_count: int
) -> tuple[DataFrame, DataFrame]:
    """Return the discounted n-gram counts, and each context's total count and backoff weight."""
    count = col("count")
    d1, d2, d3_plus = estimate_discounts(
        list(counts.agg(*(count_if(count == n) for n in (1, 2, 3, 4))).first())
    )
    discount = when(count == 1, d1).when(count == 2, d2).otherwise(d3_plus)
    ngrams = counts.select(
        "gram",
        "count",
        shiftright("gram", bits).alias("context"),
        when(col("seen") >= min_count, count - discount).alias("kept"),
    )
    contexts = ngrams.groupBy("context").agg(
        F.sum("count").alias("total"),
        (1 - F.sum("kept") / F.sum("count")).alias("backoff"),
    )
    return ngrams.dropna(subset="kept").drop("count"), contexts.dropna(subset="backoff")


def _token_weights(unigrams: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Build the weight array indexed by token.

    The empty context's weight is added to every token. The START weight applies once per text, so
    it is added to END.
    """
    table = unigrams.toArrow()
    weights = vocabulary.spelling_costs()
    weights[table["gram"].to_numpy()] += table["weight"].to_numpy()
    weights[END] += weights[START]
    return weights + weights[0]
