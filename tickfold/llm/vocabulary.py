"""N-gram vocabulary: frequent words get their own tokens, and rare words map to word shapes.

Only the frequent words are sent to executors. The unbounded set of rare words stays in a DataFrame.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, collect_list, desc, sort_array

from tickfold.llm.arrays import (
    count_values,
    positions_in_runs,
    run_starts,
    split_text_batches,
)
from tickfold.llm.count_join import BLOCK_BYTES, TERM_BITS
from tickfold.llm.words import Words

# A word shape encodes the character class of the first, middle and last bytes, and a length bucket.
_BYTE_KINDS = (string.ascii_uppercase, string.digits, ".", ",", string.punctuation)
_KIND_OF_BYTE = np.array(
    [
        next((n for n, chars in enumerate(_BYTE_KINDS, 1) if chr(b) in chars), 0)
        for b in range(256)
    ]
)
_N_KINDS = len(_BYTE_KINDS) + 1
_CLASS_OF_LENGTH = np.array([0, 0, 0, 1, 1, 1, 2, 2, 2, 2, 2, 2, 3])
_N_SHAPES = _N_KINDS**3 * (int(_CLASS_OF_LENGTH[-1]) + 1)

# Consecutive occurrences 3 to 8 of a word each get a repeat token; later ones reuse the last.
_N_REPEATS = 6

# Token 0 is reserved for padding, so a packed n-gram also encodes its length.
START, END = 1, 2
_FIRST_REPEAT = 3
_FIRST_SHAPE = _FIRST_REPEAT + _N_REPEATS
FIRST_WORD = _FIRST_SHAPE + _N_SHAPES


@dataclass(frozen=True)
class Vocabulary:
    """The hashes of the frequent ``words`` and the number of rare words in the training corpus.

    Case and punctuation are preserved. Long runs of the same word get special repeat tokens,
    because an n-gram model would otherwise score such text as being as likely as the word itself.
    """

    words: np.ndarray
    n_rare: int

    @property
    def size(self) -> int:
        """Vocabulary size, equal to the largest token ID plus one."""
        return FIRST_WORD + len(self.words)

    @property
    def bits(self) -> int:
        """Number of bits per token in a packed n-gram."""
        return (self.size - 1).bit_length()

    def spelling_costs(self) -> np.ndarray:
        """Return log P(word | token) for each token, assuming rare words are equally likely."""
        log_probs = np.zeros(self.size)
        log_probs[_FIRST_REPEAT:FIRST_WORD] = -math.log(self.n_rare + 1)
        return log_probs

    def tokens(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the token count per text."""
        words = Words.of(texts)
        return self._tokens(words, _hashes(words)), np.diff(words.bounds)

    def rare_words(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of words mapped to shape tokens and their count per ``text``."""
        parts = [
            self._rare_words(Words.of(chunk["text"]))
            for chunk in split_text_batches([batch])
        ]
        return tuple(map(np.concatenate, zip(*parts)))

    def ngrams(
        self, batch: pa.RecordBatch, order: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the packed n-gram ending at each token, including END, and the count per ``text``.

        The last token occupies the lowest bits. N-grams at the start of a text are shorter.
        """
        parts = [
            self._ngrams(chunk["text"], order) for chunk in split_text_batches([batch])
        ]
        return tuple(map(np.concatenate, zip(*parts)))

    def _tokens(self, words: Words, hashes: np.ndarray) -> np.ndarray:
        vocab_idx = pc.index_in(hashes, pa.array(self.words)).fill_null(-1).to_numpy()
        tokens = vocab_idx + np.int64(FIRST_WORD)
        rare_idx = np.flatnonzero(vocab_idx < 0)
        tokens[rare_idx] = _shapes(words, rare_idx)

        n_words = np.diff(words.bounds)
        runs = run_starts(hashes + np.repeat(np.arange(len(n_words)), n_words))
        repeat = positions_in_runs(np.diff(runs, append=len(hashes))) - 2
        tokens[repeat >= 0] = _FIRST_REPEAT + np.minimum(
            repeat[repeat >= 0], _N_REPEATS - 1
        )
        return tokens

    def _rare_words(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        hashes = _hashes(words)
        tokens = self._tokens(words, hashes)
        rare_idx = np.flatnonzero((tokens >= _FIRST_SHAPE) & (tokens < FIRST_WORD))
        return hashes[rare_idx], np.diff(rare_idx.searchsorted(words.bounds))

    def _ngrams(self, texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
        tokens, n_words = self.tokens(texts)
        separator = [END, *[0] * (order - 2), START]
        bounds = np.r_[0, np.cumsum(n_words)]
        stream = np.insert(
            tokens, np.repeat(bounds, order), np.tile(separator, len(bounds))
        )
        ngrams = np.zeros(len(stream) - order + 1, np.int64)
        for offset in range(order):
            ngrams <<= self.bits
            ngrams |= stream[offset : offset + len(ngrams)]
        return ngrams[stream[order - 1 :] > START], n_words + 1


def count_words(texts: DataFrame) -> DataFrame:
    """Return each distinct word's hash (``word``), shape token (``shape``) and count (``seen``)."""
    counts = texts.select("text").mapInArrow(
        _count_words, "word long, shape long, seen long"
    )
    return counts.groupBy("word").agg(
        F.min("shape").alias("shape"), F.sum("seen").alias("seen")
    )


def choose_vocabulary(counts: DataFrame, size: int) -> tuple[Vocabulary, DataFrame]:
    """Return a vocabulary of the most frequent words and the counts of out-of-vocabulary words.

    ``size`` is the maximum vocabulary size, including reserved tokens.
    """
    if size < FIRST_WORD:
        raise ValueError(f"a vocabulary needs at least {FIRST_WORD} tokens")
    frequent = (
        counts.filter("seen > 1").orderBy(desc("seen"), "word").limit(size - FIRST_WORD)
    )
    (words,) = frequent.agg(sort_array(collect_list("word"))).first()
    vocabulary = Vocabulary(np.array(words, np.int64), counts.count() - len(words))
    return vocabulary, counts.join(broadcast(frequent), "word", "left_anti")


def _hashes(words: Words) -> np.ndarray:
    return np.maximum(words.hashes() >> np.uint64(64 - TERM_BITS), 1).view(np.int64)


def _shapes(words: Words, indices: np.ndarray) -> np.ndarray:
    """Return the shape tokens of the words at ``indices``."""
    starts = words.starts[indices]
    lengths = words.lengths[indices]
    shapes = _CLASS_OF_LENGTH.take(lengths, mode="clip")
    for offset in (0, lengths // 2, lengths - 1):
        shapes = shapes * _N_KINDS + _KIND_OF_BYTE[words.data[starts + offset]]
    return _FIRST_SHAPE + shapes


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, BLOCK_BYTES):
        packed_keys = [
            _shapes(words, np.arange(len(words.starts))) << TERM_BITS | _hashes(words)
            for words in (
                Words.of(chunk["text"]) for chunk in split_text_batches([batch])
            )
        ]
        unique_keys, counts = count_values(np.concatenate(packed_keys))
        shapes, hashes = np.divmod(unique_keys, 1 << TERM_BITS)
        yield pa.record_batch({"word": hashes, "shape": shapes, "seen": counts})
