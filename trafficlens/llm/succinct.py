"""Sorted integers in Elias-Fano form, written to files that processes map into memory."""

from __future__ import annotations

import json
import os

import numpy as np

#: Widths of the part of a number that is stored as it is. Of 24 bits, the upper 8 are an array of their own.
_LOW = {8: np.uint8, 16: np.uint16, 24: np.uint16, 32: np.uint32}


def save(path: str, arrays: dict[str, np.ndarray]) -> None:
    """Write arrays as one file, so that readers see all of it or nothing, also when tasks run twice."""
    os.makedirs(os.path.dirname(path), exist_ok=True)
    part = f"{path}.{os.getpid()}-{os.urandom(4).hex()}"
    with open(part, "wb") as file:
        head = json.dumps([(name, str(a.dtype), len(a)) for name, a in arrays.items()]).encode()
        file.write(len(head).to_bytes(8, "little") + head.ljust(-(-len(head) // 8) * 8))
        for a in arrays.values():
            file.write(a.tobytes().ljust(-(-a.nbytes // 8) * 8, b"\0"))
    os.replace(part, path)


def load(path: str) -> dict[str, np.ndarray]:
    """The arrays of a file, mapped into memory."""
    whole = np.memmap(path, np.uint8, "r").view(np.ndarray)
    size = int.from_bytes(whole[:8].tobytes(), "little")
    at, arrays = 8 + -(-size // 8) * 8, {}
    for name, dtype, length in json.loads(whole[8 : 8 + size].tobytes()):
        end = at + length * np.dtype(dtype).itemsize
        arrays[name] = whole[at:end].view(dtype)
        at += -(-(end - at) // 8) * 8
    return arrays


def _place_of_bit(words: np.ndarray, k: np.ndarray) -> np.ndarray:
    """Where the k-th set bit (from 0) of each 64-bit word is, by halving the part that holds it."""
    place, k = np.zeros(len(words), np.uint8), k.astype(np.uint8)
    for kind, half in ((np.uint64, 32), (np.uint32, 16), (np.uint16, 8), (np.uint8, 4), (np.uint8, 2), (np.uint8, 1)):
        below = np.bitwise_count(words & kind((1 << half) - 1))
        above = k >= below
        k = k - below * above
        words = words >> (above * kind(half))
        place += above * np.uint8(half)
        if half >= 8:
            words = words.astype(f"u{half // 8}")
    return place


class EliasFano:
    """Ascending distinct integers: ``rank`` counts the smaller ones, ``get`` gives the ones at some positions.

    The low bits are an array. The high bits are a bit vector with a one per
    number and a zero after each value, so the k-th zero ends the numbers whose
    high part is k.
    """

    def __init__(self, arrays: dict[str, np.ndarray], name: str) -> None:
        parts = ("low", "upper", "bits", "zeros", "ones", "head")
        self.low, self.upper, self.bits, self.zeros, self.ones, head = (arrays[f"{name}.{part}"] for part in parts)
        self.first, self.width, self.size = (int(x) for x in head)

    @staticmethod
    def arrays(values: np.ndarray, name: str) -> dict[str, np.ndarray]:
        """What ``EliasFano`` needs to hold ``values``, of which there is at least one."""
        first = int(values[0])
        values = (values - first).astype(np.uint64)
        span, n = int(values[-1]), len(values)
        width = next((w for w in _LOW if span >> w <= 8 * n), 32)
        high = (values >> np.uint64(width)).astype(np.int64)
        length = n + int(high[-1]) + 2
        ones = np.zeros(-(-length // 64) * 64, np.uint8)
        ones[high + np.arange(n)] = 1
        before = np.concatenate([[0], np.cumsum(ones.reshape(-1, 64).sum(1, dtype=np.int64))])
        parts = {
            "low": values.astype(_LOW[width]),
            "upper": (values >> np.uint64(16)).astype(np.uint8) if width == 24 else np.zeros(0, np.uint8),
            "bits": np.packbits(ones, bitorder="little").view(np.uint64),
            "zeros": (64 * np.arange(len(before)) - before).astype(np.uint32),
            "ones": before.astype(np.uint32),
            "head": np.array([first, width, n], np.int64),
        }
        return {f"{name}.{part}": array for part, array in parts.items()}

    def _low(self, places: np.ndarray) -> np.ndarray:
        return self.low[places] | self.upper[places].astype(np.uint32) << 16 if len(self.upper) else self.low[places]

    def get(self, places: np.ndarray) -> np.ndarray:
        """The numbers at positions that exist."""
        word = np.searchsorted(self.ones, places.astype(np.uint32), side="right") - 1
        high = word * 64 + _place_of_bit(self.bits[word], places - self.ones[word]) - places
        return self.first + (high << self.width | self._low(places))

    def _ends(self, high: np.ndarray) -> np.ndarray:
        """How many numbers have a high part of at most ``high``."""
        word = np.searchsorted(self.zeros, high.astype(np.uint32), side="right") - 1
        return word * 64 + _place_of_bit(~self.bits[word], high - self.zeros[word]) - high

    def _group(self, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the numbers with each high part start and end."""
        start = np.where(high > 0, self._ends(np.maximum(high - 1, 0)), 0)
        bit = start + high
        at = bit & 63
        ones = self.bits[bit >> 6] >> at.astype(np.uint64)
        # The group's ones are followed by a zero, nearly always in the same word.
        length = np.bitwise_count(ones & (ones ^ (ones + np.uint64(1))))
        end = start + length
        if len(longer := np.flatnonzero(at + length == 64)):
            end[longer] = self._ends(high[longer])
        return start, end

    def rank(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many numbers are smaller than each value, and whether the value is one of them itself."""
        if (values[1:] > values[:-1]).all():
            return self._rank(values)
        # In ascending order, searches read neighbouring places one after the other, and repeated values one time.
        order = np.argsort(values)
        ordered = values[order]
        starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])[: len(ordered)])
        found = self._rank(ordered[starts])
        times = np.diff(starts, append=len(ordered))
        rank, there = np.empty(len(values), np.int64), np.empty(len(values), bool)
        rank[order], there[order] = (np.repeat(part, times) for part in found)
        return rank, there

    def _rank(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``rank`` of ascending values."""
        relative = values - self.first
        rank, there = np.where(values < self.first, 0, self.size), np.zeros(len(values), bool)
        first, last = np.searchsorted(relative, [0, int(self.zeros[-1]) << self.width])
        if first == last:
            return rank, there
        relative = relative[first:last]
        high, low = relative >> self.width, relative & ((1 << self.width) - 1)
        start, end = self._group(high)
        size, place = end - start, start.copy()
        step = 1 << int(size.max()).bit_length() >> 1
        while step:  # go past the numbers below low that have the same high part
            open_ = np.flatnonzero(size >= step)
            probe = np.minimum(place[open_] + (step - 1), end[open_] - 1)
            less = self._low(probe) < low[open_]
            place[open_[less]] = probe[less] + 1
            step >>= 1
        rank[first:last] = place
        there[first:last] = (place < end) & (self._low(np.minimum(place, self.size - 1)) == low)
        return rank, there
