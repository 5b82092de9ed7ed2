"""Binary codes by iterative quantisation (Gong and Lazebnik, 2011), split for multi-index hashing.

If the Hamming distance between two codes is less than their number of substrings, at least one
substring must match (Norouzi et al., 2012). Slightly more distant codes almost always have a match
too. Each substring is therefore used as the key of one hash table.
"""

import math
from dataclasses import dataclass

import numpy as np

from tickfold.llm.arrays import mix

# Number of leading code bits stored with each table entry for computing Hamming distances.
SCREEN_BITS = 256

_ROWS_PER_BUCKET = 16
_MIN_SUBSTRING_BITS = 8
_MAX_COMPONENTS = 64
_ITERATIONS = 20
_N_TRIALS = 4096


@dataclass(frozen=True)
class Quantiser:
    """Encodes a unit vector as the sign bits of ``(vector - mean) @ projection``."""

    mean: np.ndarray
    projection: np.ndarray
    substring_bits: int
    n_tables: int
    radius: int

    @classmethod
    def fit(
        cls, sample: np.ndarray, n_rows: int, threshold: float, recall: float
    ) -> "Quantiser":
        """Fit a quantiser for an index of ``n_rows`` from a ``sample`` of its unit vectors.

        Substring width grows logarithmically with ``n_rows`` to keep buckets small. Rotations from
        different random initialisations are added until the tables reach ``recall`` on synthetic
        pairs exactly at the threshold. ``radius`` is the maximum Hamming distance among those pairs.
        """
        rng = np.random.default_rng(0)
        width = max(_MIN_SUBSTRING_BITS, (n_rows // _ROWS_PER_BUCKET).bit_length())
        # Shrink the mean so the hyperplanes do not all pass through a tightly clustered sample.
        mean = sample.mean(axis=0)
        mean *= 0.8 / max(0.8, np.linalg.norm(mean))
        centred = sample - mean
        components = np.linalg.svd(centred, full_matrices=False)[2][:_MAX_COMPONENTS].T
        random_directions = rng.standard_normal((sample.shape[1], _MAX_COMPONENTS))
        components = np.linalg.qr(np.c_[components, random_directions])[0][
            :, :_MAX_COMPONENTS
        ]
        reduced = (centred @ components).astype(np.float32)

        queries = sample[rng.integers(len(sample), size=_N_TRIALS)]
        queries, neighbours = (
            (v - mean) @ components
            for v in (queries, _rotate_randomly(queries, threshold, rng))
        )
        rotations = np.empty((components.shape[1], 0))
        while True:
            rotations = np.c_[rotations, learn_rotation(reduced, rng)]
            if rotations.shape[1] < SCREEN_BITS:
                continue
            bit_flips = (queries @ rotations > 0) != (neighbours @ rotations > 0)
            matches = ~_substrings(bit_flips, width).any(axis=2)
            meets_recall = (
                np.logical_or.accumulate(matches, axis=1).mean(axis=0) >= recall
            )
            if meets_recall.any():
                radius = int(bit_flips[:, :SCREEN_BITS].sum(axis=1).max())
                return cls(
                    mean,
                    components @ rotations,
                    width,
                    int(meets_recall.argmax()) + 1,
                    radius,
                )

    def encode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each unit vector's bit-packed code prefix and its key in each hash table.

        Vectors whose dimension differs from the sample's are zero-padded and summed in blocks of
        the sample's dimension. Keys are salted with the original dimension to keep them separate.
        """
        n_rows, n_dims = unit_vectors.shape
        padded = np.pad(unit_vectors, ((0, 0), (0, -n_dims % len(self.mean))))
        resized = padded.reshape(n_rows, -1, len(self.mean)).sum(axis=1)
        bits = (resized - self.mean) @ self.projection > 0
        substrings = _substrings(bits, self.substring_bits)[:, : self.n_tables]
        values = substrings @ (
            np.uint64(1) << np.arange(self.substring_bits, dtype=np.uint64)
        )
        keys = values + mix(n_dims * self.n_tables + np.arange(self.n_tables))
        return np.packbits(bits[:, :SCREEN_BITS], axis=1), keys.view(np.int64)


def learn_rotation(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Fit a rotation by alternating sign quantisation and orthogonal Procrustes updates."""
    n_dims = points.shape[1]
    rotation = np.linalg.qr(rng.standard_normal((n_dims, n_dims)))[0].astype(
        points.dtype
    )
    for _ in range(_ITERATIONS):
        u, _, vt = np.linalg.svd(points.T @ np.sign(points @ rotation))
        rotation = u @ vt
    return rotation


def normalise_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalise non-zero rows, without overflow for any finite input."""
    scaled = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _rotate_randomly(
    unit_vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Rotate each vector in a random direction by the angle with the given ``cosine``."""
    if unit_vectors.shape[1] == 1:
        return unit_vectors
    orthogonal = rng.standard_normal(unit_vectors.shape)
    orthogonal -= unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * normalise_rows(orthogonal)


def _substrings(bits: np.ndarray, width: int) -> np.ndarray:
    return bits[:, : bits.shape[1] // width * width].reshape(len(bits), -1, width)
