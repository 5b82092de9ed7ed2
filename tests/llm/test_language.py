"""Test hypervectors against a reference implementation and predictions on held-out documents."""

import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.samples import documents, records, stored, with_conflicting_columns
from tests.rows import values
from tickfold.llm.language import (
    NgramEncoder,
    document_languages,
    identify_languages,
    learn_profiles,
)


def reference_text_vector(encoder: NgramEncoder, text: str) -> np.ndarray:
    def encode_char(character: str) -> np.ndarray:
        bits = encoder.letter_vectors(np.array([ord(character)], np.uint64))
        return 1 - 2 * np.unpackbits(bits.view(np.uint8)).astype(float)

    padding = "\0" * encoder.n
    letters = (
        padding + "".join(c.lower() if c.isalpha() else "\0" for c in text) + padding
    )
    counts = Counter(
        letters[n : n + encoder.n] for n in range(len(letters) - encoder.n + 1)
    )
    del counts[padding]
    total = np.zeros(encoder.dimensions)
    for ngram, count in counts.items():
        rotated = [
            np.roll(encode_char(c), 64 * shift)
            for shift, c in enumerate(reversed(ngram))
        ]
        total += np.sqrt(count / counts.total()) * np.prod(rotated, axis=0)
    return total


@pytest.mark.parametrize("n", [1, 3, 4])
def test_bundled_vectors_match_reference(n):
    encoder = NgramEncoder(n, 256)
    cjk_text = "".join(chr(0x4E00 + k * k % 900) for k in range(700))
    texts = ["Abc, abc 12 Éa", "", "7", "a", cjk_text, "cba"]
    bundles = encoder.bundle(texts, np.arange(len(texts)))
    assert np.allclose(
        bundles, [reference_text_vector(encoder, text) for text in texts], atol=1e-4
    )
    assert np.allclose(
        encoder.bundle(texts, np.zeros(len(texts), int)), bundles.sum(0), atol=1e-4
    )


def test_held_out_accuracy_on_sample(spark, sample_dir):
    languages = {doc["doc_id"]: doc["lang"] for doc in stored(sample_dir, "documents")}
    results = records(document_languages(spark, sample_dir))
    assert sorted(row["doc_id"] for row in results) == sorted(languages)
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1)
        for row in results
    )
    assert all(0 <= row["score"] <= 1 for row in results)
    correct = [
        row["lang_pred"] == languages[row["doc_id"]]
        for row in results
        if row["held_out"]
    ]
    assert np.mean(correct) >= 0.98


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (n, "same text", "leak" if zlib.crc32(b"%d" % n) % 3 == 1 else "xx")
        for n in range(20)
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert set(values(document_languages(spark, str(tmp_path)), "lang_pred")) == {
        ("xx",)
    }


def test_handles_edge_case_rows(spark):
    english = "the cat and the dog"
    greek = "η γάτα και ο σκύλος"
    training_rows = [(1, english, "en"), (2, english, "twin"), (3, greek, "el")]
    training_rows += [(4, "123", "digits"), (5, None, "none"), (6, "unlabelled", None)]
    profiles = learn_profiles(with_conflicting_columns(documents(spark, training_rows)))
    assert profiles.languages == ["el", "en", "twin"]

    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?! \u0301"),
        (4, english.upper()),
        (4, english.upper()),
    ]
    rows += [(None, "ΓΆΤΑ"), (5, "the " * 5000 + f"{greek} " * 50_000)]
    predictions = identify_languages(
        with_conflicting_columns(documents(spark, rows)), profiles
    )
    assert values(predictions.filter("doc_id < 5")) == [
        *((n, "und", 0.0) for n in (1, 2, 3)),
        *[(4, "en", 1.0)] * 2,
    ]
    assert values(predictions.filter("lang_pred = 'el'"), "doc_id") == [(None,), (5,)]


def test_handles_empty_inputs(spark):
    profiles = learn_profiles(documents(spark, []))
    assert values(identify_languages(documents(spark, [(1, "a")]), profiles)) == [
        (1, "und", 0.0)
    ]
    assert identify_languages(documents(spark, []), profiles).isEmpty()
