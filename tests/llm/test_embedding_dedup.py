"""Test learned binary codes, and compare similarity search with a brute-force reference."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.samples import (
    reference_connected_components,
    stored,
    with_conflicting_columns,
)
from tests.rows import values
from tickfold.llm.embedding_dedup import find_similar_vectors, similar_embeddings
from tickfold.llm.quantiser import Quantiser, learn_rotation, normalise_rows


def embeddings(spark, rows, dtype=pa.float32()):
    ids, vectors = zip(*rows) if rows else ((), ())
    table = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(vectors, pa.list_(dtype)),
    }
    return with_conflicting_columns(spark.createDataFrame(pa.table(table)))


def make_vectors_at_cosine(rng, unit_vectors, cosine):
    noise = rng.standard_normal(unit_vectors.shape)
    noise = normalise_rows(
        noise - unit_vectors * (noise * unit_vectors).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * noise


def brute_force_components(matrix):
    vectors = normalise_rows(matrix.astype(np.float64))
    adjacency = (vectors @ vectors.T >= 0.95) & ~np.eye(len(vectors), dtype=bool)
    roots = reference_connected_components(
        range(len(vectors)), zip(*np.nonzero(adjacency))
    )
    return [
        (n, int(adjacency[n].sum()), roots[n], roots[n] == n)
        for n in range(len(vectors))
    ]


def test_learned_rotation_reduces_quantisation_error():
    rng = np.random.default_rng(0)
    points = rng.standard_normal((2000, 16)) * np.linspace(3, 0.2, 16)
    rotation = learn_rotation(points, rng)
    assert np.allclose(rotation @ rotation.T, np.eye(16))
    rotated = (
        points @ r for r in (rotation, np.linalg.qr(rng.standard_normal((16, 16)))[0])
    )
    learned_error, random_error = (np.square(np.sign(x) - x).sum() for x in rotated)
    assert learned_error < random_error


def test_bits_are_balanced_for_vectors_with_nonzero_mean():
    sample = normalise_rows(np.random.default_rng(0).standard_normal((2000, 96)) + 0.8)
    small, large = (
        Quantiser.fit(sample, n_rows, 0.95, 0.99) for n_rows in (2000, 10**8)
    )
    bit_means = np.unpackbits(small.encode(sample)[0], axis=1).mean(axis=0)
    assert 0.4 < bit_means.min() and bit_means.max() < 0.6
    assert (
        large.substring_bits > small.substring_bits and large.n_tables > small.n_tables
    )


@pytest.mark.parametrize("length, lean", [(64, 0.0), (200, 1.0)])
def test_high_recall_and_no_false_positives_near_threshold(spark, length, lean):
    rng = np.random.default_rng(1)
    anchors = normalise_rows(rng.standard_normal((1500, length)) + lean)
    cosines = np.r_[np.full(1000, 0.9501), np.full(500, 0.9499)][:, None]
    matrix = np.r_[anchors, make_vectors_at_cosine(rng, anchors, cosines)].astype(
        np.float32
    )
    actual = values(find_similar_vectors(embeddings(spark, list(enumerate(matrix)))))
    counts, true_counts = (
        np.array(rows)[:, 1] for rows in (actual, brute_force_components(matrix))
    )
    assert (counts <= true_counts).all()
    assert counts.sum() >= 0.98 * true_counts.sum()


def test_dense_and_sparse_clusters_exceeding_block_size_match_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = normalise_rows(rng.standard_normal((3, 64)))
    clusters = [
        np.repeat(centres[:1], 150, axis=0),
        make_vectors_at_cosine(
            rng, np.repeat(centres[1:2], 150, axis=0), rng.uniform(0.98, 1, (150, 1))
        ),
        make_vectors_at_cosine(
            rng, np.repeat(centres[2:], 60, axis=0), rng.choice([0.995, 0.9], (60, 1))
        ),
        rng.standard_normal((200, 64)),
    ]
    matrix = rng.permutation(np.concatenate(clusters)).astype(np.float32)
    actual = find_similar_vectors(
        embeddings(spark, list(enumerate(matrix))), block_size=32
    )
    assert values(actual) == brute_force_components(matrix)


def test_sample_matches_brute_force(spark, sample_dir):
    rows = sorted(stored(sample_dir, "embeddings"), key=lambda row: row["vec_id"])
    ids = [row["vec_id"] for row in rows]
    expected = brute_force_components(np.array([row["embedding"] for row in rows]))
    assert values(similar_embeddings(spark, sample_dir)) == [
        (ids[n], degree, ids[root], is_root) for n, degree, root, is_root in expected
    ]


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        *[(20, [1.0, 2.0, 3.0])] * 2,
        (None, [1e300, 2e300, 3e300]),
        (21, [1e-300, 2e-300, 3e-300]),
        (22, [1.0, 2.0, 3.0, 0.0]),
        (23, [-1.0, -2.0, -3.0]),
        (24, [5.0]),
        (25, [7.0]),
    ]
    assert values(find_similar_vectors(embeddings(spark, rows, pa.float64()))) == [
        (None, 3, 20, False),
        *((n, 0, n, True) for n in range(len(invalid_vectors))),
        *[(20, 3, 20, True)] * 2,
        (21, 3, 20, False),
        (22, 0, 22, True),
        (23, 0, 23, True),
        (24, 1, 24, True),
        (25, 1, 24, False),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_similar_vectors(embeddings(spark, [])).isEmpty()
