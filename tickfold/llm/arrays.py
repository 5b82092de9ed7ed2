"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

TEXT_BYTES_PER_CHUNK = 1 << 19

# Added to each row's text size, so that a byte limit also bounds the row count.
ROW_OVERHEAD_BYTES = 256


def mix(values: np.ndarray) -> np.ndarray:
    """Hash integers to uniformly distributed 64-bit values with the bijective SplitMix64 mixer."""
    bits = values.astype(np.uint64, copy=False) + _GAMMA
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        bits ^= bits >> np.uint64(shift)
        bits *= multiplier
    bits ^= bits >> np.uint64(31)
    return bits


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return np.flatnonzero(is_start)


def count_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    sorted_values = np.sort(values)
    starts = run_starts(sorted_values)
    return (
        sorted_values[starts],
        np.append(starts[1:], len(sorted_values))[: len(starts)] - starts,
    )


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's index within its run: lengths 2 and 3 give 0, 1, 0, 1, 2."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def split_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = TEXT_BYTES_PER_CHUNK
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about ``max_bytes`` of ``text``."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
        sizes += ROW_OVERHEAD_BYTES
        starts = run_starts((np.cumsum(sizes) - sizes) // max_bytes)
        for start, stop in pairwise([*starts, len(sizes)]):
            yield batch.slice(start, stop - start)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], n_rows: int
) -> Iterator[pa.Table]:
    """Concatenate consecutive batches into non-empty tables of about ``n_rows`` rows."""
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += len(batch)
        if n_buffered >= n_rows:
            yield pa.Table.from_batches(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield pa.Table.from_batches(buffer)


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches that are sorted by ``key``, so that no key spans two tables."""
    buffer = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*buffer, batch])
        last_group_start = run_starts(table[key].to_numpy())[-1]
        if last_group_start:
            yield table.slice(0, last_group_start)
        buffer = table.slice(last_group_start).to_batches()
    if buffer:
        yield pa.Table.from_batches(buffer)


def to_binary(matrix: np.ndarray) -> pa.Array:
    """Serialize each row of a matrix to a binary value."""
    return pa.array([row.tobytes() for row in matrix], pa.binary())


def from_binary(column: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Deserialize a column of equal-length binary values into a matrix, one row per value."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(len(column), -1)


def deflate(values: np.ndarray) -> bytes:
    """Compress numbers with zstd, byte-shuffled first so that unused high bytes compress well."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T
    return pa.compress(planes.tobytes(), "zstd", asbytes=True)


def inflate(packed: bytes, length: int, dtype: type) -> np.ndarray:
    """Decompress the output of ``deflate`` into an array of ``length`` numbers."""
    planes = pa.decompress(packed, length * np.dtype(dtype).itemsize, "zstd")
    return np.frombuffer(planes, np.uint8).reshape(-1, length).T.ravel().view(dtype)
