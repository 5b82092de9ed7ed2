"""Vectorized splitting and hashing of words on executors, delimited by ASCII whitespace."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickfold.llm.arrays import mix, positions_in_runs

_STRIDE_BYTES = 8
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * n) - 1 for n in range(_STRIDE_BYTES + 1)], np.uint64
)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, stored as byte offsets to avoid a Python object per word.

    The words of text ``i`` have indices from ``bounds[i]`` to ``bounds[i + 1]`` (exclusive).
    """

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split a non-empty array of texts into words. Null texts are treated as empty."""
        empty, padding = (
            pa.scalar(value, texts.type) for value in ("", " " * _STRIDE_BYTES)
        )
        padded = pc.binary_join_element_wise(texts.fill_null(empty), empty, padding)
        text_ends = np.cumsum(pc.binary_length(padded).to_numpy(), dtype=np.int64)
        data = np.frombuffer(padded.buffers()[2], np.uint8, text_ends[-1])
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        edges = np.flatnonzero(np.diff(in_word, prepend=False))
        starts = edges[::2].copy()
        return cls(
            data, starts, edges[1::2] - starts, np.r_[0, starts.searchsorted(text_ends)]
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        hashes = mix(self._eight_bytes(self.starts, self.lengths)) + self.lengths.view(
            np.uint64
        )
        long_idx = np.flatnonzero(self.lengths > _STRIDE_BYTES)
        if len(long_idx):
            n_chunks = (self.lengths[long_idx] - 1) // _STRIDE_BYTES
            word_idx = np.repeat(long_idx, n_chunks)
            offsets = _STRIDE_BYTES * (positions_in_runs(n_chunks) + 1)
            chunks = self._eight_bytes(
                self.starts[word_idx] + offsets, self.lengths[word_idx] - offsets
            )
            hashes[long_idx] += np.add.reduceat(
                mix(chunks ^ mix(offsets)), n_chunks.cumsum() - n_chunks
            )
        return hashes

    def _eight_bytes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read up to eight bytes at each offset as a uint64. Text padding keeps reads in bounds."""
        windows = np.ndarray(
            len(self.data) - _STRIDE_BYTES + 1, "<u8", self.data, strides=(1,)
        )
        return windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, _STRIDE_BYTES)]
