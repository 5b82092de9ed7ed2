"""Language identification with hyperdimensional vectors (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a fixed random vector of +1 and -1. An n-gram vector is the elementwise product
(binding) of its letter vectors, each rotated by its distance from the end. N-gram vectors are summed
(bundled) into text vectors, and text vectors into language prototypes. The predicted language is
the one whose prototype has the highest cosine similarity to the text.
"""

import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, make_valid_utf8, posexplode, when

from tickfold.llm.arrays import count_values, mix, run_starts, split_text_batches
from tickfold.llm.corpus import read_corpus
from tickfold.sources.tables import spread

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

_TEXT_BYTES_PER_CHUNK = 1 << 17
_NGRAM_BATCH_SIZE = 256


@dataclass(frozen=True)
class NgramEncoder:
    """Encodes texts as vectors of size ``dimensions`` using character n-grams of length ``n``."""

    n: int = 3
    dimensions: int = 2048

    def __post_init__(self):
        if not 1 <= self.n <= 4 or self.dimensions < 64 or self.dimensions % 64:
            raise ValueError(
                "n must be 1 to 4, and dimensions a positive multiple of 64"
            )

    @property
    def _letter_bits(self) -> int:
        """Bits per letter. Covers all of Unicode up to trigrams; rare letters collide in 4-grams."""
        return min(21, 64 // self.n)

    def bundle(self, texts: list[str], target_rows: np.ndarray) -> np.ndarray:
        """Sum each text's n-gram vectors into the output row given by ``target_rows``.

        Each n-gram is weighted by the square root of its relative frequency in the text, so that
        long texts and repeated words do not dominate.
        """
        ngram_counts = self._count_ngrams(texts)
        ngrams = np.concatenate([ngrams for ngrams, _ in ngram_counts])
        weights = np.concatenate(
            [np.sqrt(counts / counts.sum()) for _, counts in ngram_counts]
        )
        rows = np.repeat(target_rows, [len(counts) for _, counts in ngram_counts])

        order = np.argsort(ngrams)
        run_offsets = np.r_[run_starts(ngrams[order]), len(ngrams)]
        sums = np.zeros((target_rows.max() + 1, self.dimensions), np.float32)
        for start in range(0, len(run_offsets) - 1, _NGRAM_BATCH_SIZE):
            bounds = run_offsets[start : start + _NGRAM_BATCH_SIZE + 1]
            indices = order[bounds[0] : bounds[-1]]
            width = len(bounds) - 1
            cells = rows[indices] * width + np.repeat(np.arange(width), np.diff(bounds))
            matrix = np.bincount(cells, weights[indices], len(sums) * width).astype(
                np.float32
            )
            sums += matrix.reshape(-1, width) @ self.bind(ngrams[order[bounds[:-1]]])
        return sums

    def letter_vectors(self, letters: np.ndarray) -> np.ndarray:
        """Return each code point's random vector, bit-packed as uint64. A set bit represents -1."""
        return mix(
            letters[:, None] << np.uint64(32)
            | np.arange(self.dimensions // 64, dtype="u8")
        )

    def bind(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the vector for each n-gram. One rotation is a circular shift by 64 positions."""
        signs = np.zeros((len(ngrams), self.dimensions // 64), np.uint64)
        for shift in range(self.n):
            letters = (
                ngrams >> np.uint64(shift * self._letter_bits)
                & (1 << self._letter_bits) - 1
            )
            signs ^= np.roll(self.letter_vectors(letters), shift, axis=1)
        bits = np.unpackbits(signs.view(np.uint8), axis=1).view(np.int8)
        return (1 - 2 * bits).astype(np.float32)

    def _count_ngrams(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Count lowercased n-grams per text. Non-letters and text boundaries act as separators."""
        separator = " " * self.n
        code_points = np.frombuffer(
            separator.join(["", *texts, ""]).encode("utf-32-le"), np.uint32
        )
        symbols = np.bincount(code_points).astype(np.uint64)
        alphabet = np.flatnonzero(symbols)
        symbols[alphabet] = [
            _encode_character(chr(code)) % (1 << self._letter_bits) for code in alphabet
        ]
        letters = symbols[code_points]

        ngrams = np.zeros(len(letters) - self.n + 1, np.uint64)
        for offset in range(self.n):
            ngrams <<= np.uint64(self._letter_bits)
            ngrams |= letters[offset : offset + len(ngrams)]
        ends = np.cumsum([len(text) + self.n for text in texts])
        return [
            count_values(segment[segment > 0])
            for segment in np.split(ngrams, ends)[:-1]
        ]


@dataclass(frozen=True)
class LanguageProfiles:
    """Sorted ``languages`` and their L2-normalized prototype vectors."""

    encoder: NgramEncoder
    languages: list[str]
    prototypes: np.ndarray


def learn_profiles(
    train_df: DataFrame, encoder: NgramEncoder = NgramEncoder()
) -> LanguageProfiles:
    """Build one prototype vector per ``lang`` from the full ``text`` of its rows.

    Rows with a null language or no letters are skipped. Each task emits one vector per language.
    """
    lang = make_valid_utf8("lang").alias("lang")
    valid_df = train_df.filter(col("lang").isNotNull() & _has_letter()).select(
        _text(), lang
    )
    sums = (
        spread(valid_df)
        .mapInArrow(
            partial(_sum_vectors_by_language, encoder),
            "lang string, vector array<double>",
        )
        .select("lang", posexplode("vector"))
        .groupBy("lang", "pos")
        .agg(F.sum("col").alias("total"))
        .limit(MAX_LANGUAGES * encoder.dimensions + 1)
        .toArrow()
        .sort_by([("lang", "ascending"), ("pos", "ascending")])
    )
    if len(sums) > MAX_LANGUAGES * encoder.dimensions:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    prototypes = _l2_normalize(sums["total"].to_numpy().reshape(-1, encoder.dimensions))
    return LanguageProfiles(
        encoder, sums["lang"].unique().to_pylist(), prototypes.astype(np.float32)
    )


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Predict the language of each row of ``docs`` (doc_id, text).

    Returns, per row: doc_id, lang_pred and score (cosine similarity, clipped below at 0).

    Texts that are null, empty or contain no letters get ``und`` with score 0, as do all texts if
    ``profiles`` has no languages. Texts are never truncated, and ties go to the first language in
    sort order. Duplicate rows and rows with a null id each get a result. Other columns are ignored,
    and empty input returns no rows.
    """
    texts = docs.select("doc_id", _text())
    schema = texts.drop("text").schema.add("lang_pred", "string").add("score", "double")
    return spread(texts).mapInArrow(partial(_predict, profiles), schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on two thirds of the documents, then predict the language of every document."""
    docs = read_corpus(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions = identify_languages(docs, learn_profiles(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _text() -> Column:
    return when(_has_letter(), make_valid_utf8("text")).otherwise("").alias("text")


def _encode_character(character: str) -> int:
    return (
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LM" else 0
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-30)


def _sum_vectors_by_language(
    encoder: NgramEncoder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(partial(np.zeros, encoder.dimensions))
    for chunk in split_text_batches(batches):
        languages = chunk["lang"].dictionary_encode()
        sums = encoder.bundle(chunk["text"].to_pylist(), languages.indices.to_numpy())
        for language, vector in zip(languages.dictionary.to_pylist(), sums):
            totals[language] += vector
    if totals:
        yield pa.record_batch({"lang": list(totals), "vector": list(totals.values())})


def _predict(
    profiles: LanguageProfiles, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    labels = pa.array([*profiles.languages, UNDETERMINED])
    for chunk in split_text_batches(batches, _TEXT_BYTES_PER_CHUNK):
        vectors = profiles.encoder.bundle(
            chunk["text"].to_pylist(), np.arange(len(chunk))
        )
        similarities = _l2_normalize(vectors) @ profiles.prototypes.T
        # Append a sentinel column so argmax picks "und" for a zero vector or empty profiles.
        best_indices = np.c_[similarities, np.where(vectors.any(axis=1), -2, 2)].argmax(
            axis=1
        )
        scores = (
            similarities.max(axis=1, initial=0).clip(max=1).astype(np.float64).round(4)
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "lang_pred": labels.take(best_indices),
                "score": scores,
            }
        )
