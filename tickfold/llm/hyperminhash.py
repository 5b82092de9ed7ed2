"""Word shingles and their HyperMinHash sketches (Yu and Weber, 2017).

The top bits of a shingle's hash select one of 256 buckets. Each register encodes its bucket's
minimum hash as a six-bit leading-zero count followed by the next ten bits as a mantissa, using a
quarter of the 64 bits of a plain MinHash. An empty bucket's register is 0.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickfold.llm.arrays import mix, run_starts
from tickfold.llm.words import Words

BUCKET_BITS = 8
N_REGISTERS = 1 << BUCKET_BITS
MANTISSA_BITS = 10

# Probability that two non-empty registers collide for unrelated sets of equal size.
_COLLISION_PROBABILITY = 0.169919487159739 / 2**MANTISSA_BITS

_WORD_MULTIPLIER = np.uint64(0x9FB21C651E98DF25)
_FLOAT_BITS = 53


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles.

    Texts are ASCII-lowercased first. A text with fewer than ``width`` words forms a single shingle,
    and a text without words has none.
    """
    words = Words.of(pc.ascii_lower(texts))
    n_words = np.diff(words.bounds)
    pad_offsets = np.arange(len(n_words)) * width
    padded_hashes = np.zeros(len(words.starts) + len(n_words) * width, np.uint64)
    padded_hashes[np.arange(len(words.starts)) + np.repeat(pad_offsets, n_words)] = (
        words.hashes()
    )

    shingles = np.zeros(len(padded_hashes) - width + 1, np.uint64)
    for offset in range(width):
        shingles *= _WORD_MULTIPLIER
        shingles += padded_hashes[offset : offset + len(shingles)]
    shingles = mix(shingles)

    starts = words.bounds[:-1] + pad_offsets
    stops = starts + np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    sorted_shingles = (
        np.sort(shingles[start:stop]) for start, stop in zip(starts, stops)
    )
    return [hashes[run_starts(hashes)] for hashes in sorted_shingles]


def build_sketches(hash_sets: list[np.ndarray]) -> np.ndarray:
    """Build one row of registers for each sorted set of hashes."""
    hashes = np.concatenate(hash_sets)
    register_ids = np.repeat(
        np.arange(len(hash_sets)) * N_REGISTERS,
        [len(hash_set) for hash_set in hash_sets],
    )
    register_ids += (hashes >> np.uint64(64 - BUCKET_BITS)).view(np.int64)
    min_indices = run_starts(register_ids)
    remainder = hashes[min_indices] << np.uint64(BUCKET_BITS) >> np.uint64(
        64 - _FLOAT_BITS
    ) | np.uint64(1)
    fraction, n_bits = np.frexp(remainder.astype(np.float64))
    mantissa = ((2 * fraction - 1) * 2**MANTISSA_BITS).astype(np.int32)

    registers = np.zeros(len(hash_sets) * N_REGISTERS, np.uint16)
    registers[register_ids[min_indices]] = (
        _FLOAT_BITS - n_bits + 1
    ) << MANTISSA_BITS | mantissa
    return registers.reshape(-1, N_REGISTERS)


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_size: np.ndarray, right_size: np.ndarray
) -> np.ndarray:
    """Estimate row-wise Jaccard similarity from two arrays of sketches.

    The estimate is the fraction of non-empty registers that match, less expected collisions.
    """
    both_filled = (left > 0) & (right > 0)
    n_equal = np.count_nonzero((left == right) & both_filled, axis=-1)
    size_balance = 4.0 * left_size * right_size / (left_size + right_size) ** 2
    expected_collisions = (
        _COLLISION_PROBABILITY * size_balance * np.count_nonzero(both_filled, axis=-1)
    )
    return (n_equal - expected_collisions) / np.count_nonzero(left | right, axis=-1)


def band_keys(registers: np.ndarray, band_width: int) -> np.ndarray:
    """Return a 64-bit LSH key per band of ``band_width`` registers. Sketches must be non-empty."""
    n_used = N_REGISTERS - N_REGISTERS % band_width
    register_hashes = mix(_densify(registers)[:, :n_used] + (np.arange(n_used) << 32))
    return (
        register_hashes.reshape(len(registers), -1, band_width)
        .sum(axis=2)
        .view(np.int64)
    )


def _densify(registers: np.ndarray) -> np.ndarray:
    """Fill each empty bucket from the first non-empty one in its own fixed random probe sequence.

    Without densification, all short texts would collide on their empty bands (Shrivastava, 2017).
    """
    buckets = np.arange(N_REGISTERS)
    tagged_registers = registers.astype(np.int64) << BUCKET_BITS | buckets
    densified = tagged_registers.copy()
    rows, empty_buckets = np.nonzero(registers == 0)
    for probes in (
        mix(np.arange(N_REGISTERS**2)).reshape(N_REGISTERS, -1).argsort(axis=0)
    ):
        candidates = tagged_registers[rows, probes[empty_buckets]]
        is_filled = candidates >= N_REGISTERS
        densified[rows[is_filled], empty_buckets[is_filled]] = candidates[is_filled]
        rows = rows[~is_filled]
        empty_buckets = empty_buckets[~is_filled]
    return densified
