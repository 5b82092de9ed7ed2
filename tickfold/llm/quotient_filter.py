"""A counting quotient filter (Pandey et al., 2017) with vectorized build, decode and merge."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from tickfold.llm.arrays import positions_in_runs, run_starts

_MAX_LOAD = 0.95


@dataclass(frozen=True)
class QuotientFilter:
    """A multiset of fingerprints, each split into a quotient and a remainder.

    Remainders that share a quotient are stored as a sorted run in ``slots``, starting at the
    quotient's home slot or right after the previous run. A remainder seen more than once is
    followed by counter digits encoding ``count - 1``. ``flags`` holds three bits per slot: whether
    its quotient is occupied, whether it ends a run, and whether it holds a counter digit.
    """

    remainder_bits: int
    flags: bytes
    slots: bytes

    @classmethod
    def build(
        cls, fingerprints: np.ndarray, counts: np.ndarray, bits: int
    ) -> "QuotientFilter":
        """Build a filter from ``bits``-bit fingerprints and their counts.

        ``fingerprints`` must be non-empty, distinct and sorted in ascending order.
        """
        quotient_bits = min(int(len(fingerprints) / _MAX_LOAD).bit_length(), bits - 1)
        remainder_bits = bits - quotient_bits
        mask = (1 << remainder_bits) - 1
        quotients = fingerprints >> remainder_bits

        n_digits = -(-np.frexp(counts - 1)[1] // remainder_bits)
        packed_starts = np.cumsum(n_digits + 1) - (n_digits + 1)
        starts = np.maximum.accumulate(quotients - packed_starts) + packed_starts
        ends = starts + n_digits
        digit_idx = positions_in_runs(n_digits)
        digit_slots = np.repeat(starts, n_digits) + 1 + digit_idx

        slots = np.zeros(max(1 << quotient_bits, ends[-1] + 1), "<i8")
        slots[starts] = fingerprints & mask
        slots[digit_slots] = (
            np.repeat(counts - 1, n_digits) >> remainder_bits * digit_idx
        ) & mask
        occupied, run_end, is_digit = flags = np.zeros((3, len(slots)), bool)
        occupied[quotients] = True
        run_end[ends[run_starts(quotients) - 1]] = True
        is_digit[digit_slots] = True

        slot_bytes = slots.view(np.uint8).reshape(-1, 8)[
            :, : _bytes_for(remainder_bits)
        ]
        return cls(remainder_bits, np.packbits(flags).tobytes(), slot_bytes.tobytes())

    @classmethod
    def merge(cls, filters: Iterable["QuotientFilter"], bits: int) -> "QuotientFilter":
        """Losslessly merge filters of any size, summing the counts of matching fingerprints."""
        fingerprints, counts = map(np.concatenate, zip(*(qf.items() for qf in filters)))
        order = np.argsort(fingerprints, kind="mergesort")
        starts = run_starts(fingerprints[order])
        return cls.build(
            fingerprints[order[starts]], np.add.reduceat(counts[order], starts), bits
        )

    def items(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the fingerprints in ascending order, along with their counts."""
        width = _bytes_for(self.remainder_bits)
        slot_bytes = np.frombuffer(self.slots, np.uint8).reshape(-1, width)
        slots = np.pad(slot_bytes, ((0, 0), (0, 8 - width))).ravel().view("<i8")
        flags = np.unpackbits(np.frombuffer(self.flags, np.uint8), count=3 * len(slots))
        occupied, run_end, is_digit = flags.reshape(3, -1).astype(bool)

        quotients = np.flatnonzero(occupied)
        ends = np.flatnonzero(run_end)
        starts = np.maximum(quotients, np.r_[0, ends[:-1] + 1])
        lengths = ends + 1 - starts
        used = np.repeat(starts, lengths) + positions_in_runs(lengths)
        values = slots[used]
        heads = np.flatnonzero(~is_digit[used])

        digit_idx = np.maximum(
            positions_in_runs(np.diff(heads, append=len(used))) - 1, 0
        )
        digits = np.where(is_digit[used], values << self.remainder_bits * digit_idx, 0)
        fingerprints = (
            np.repeat(quotients, lengths)[heads] << self.remainder_bits | values[heads]
        )
        return fingerprints, np.add.reduceat(digits, heads) + 1


def _bytes_for(bits: int) -> int:
    return -(-bits // 8)
