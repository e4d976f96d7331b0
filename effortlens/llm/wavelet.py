"""Wavelet matrices: token sequences as succinct bit-planes.

The symbols of a sequence are numbered in order. Plane 0 holds the top bit of every number;
the sequence is then stably split into zeros and ones, and the next plane holds the next
bit. With running counts of ones, any token can be read, counted or found without
unpacking the sequence.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

#: Bits between two stored counts.
STEP = 512


class Wavelet(NamedTuple):
    """`alphabet` has the symbols in order, `planes` packed bits, `counts` the ones before
    each STEP bits, and `zeros` the number of zeros of each plane."""

    n: int
    alphabet: np.ndarray
    planes: list[bytes]
    counts: list[bytes]
    zeros: list[int]

    @staticmethod
    def of(tokens: np.ndarray) -> Wavelet:
        used = np.zeros(int(tokens.max(initial=0)) + 1, bool)
        used[tokens] = True
        alphabet = np.flatnonzero(used).astype(np.uint32)
        number = (np.cumsum(used) - 1).astype(np.uint16 if len(alphabet) <= 1 << 16 else np.uint32)
        now, planes, counts, zeros = number[tokens], [], [], []
        for level in reversed(range(max(1, len(alphabet) - 1).bit_length())):
            bit = (now >> level & 1).astype(bool)
            packed = np.packbits(bit, bitorder="little")
            padded = np.zeros(-(-len(packed) // (STEP // 8)) * (STEP // 8), np.uint8)
            padded[:len(packed)] = packed
            ones = np.bitwise_count(padded.view(np.uint64)).reshape(-1, STEP // 64).sum(1, dtype=np.uint32)
            planes.append(packed.tobytes())
            counts.append(np.concatenate([[0], np.cumsum(ones)]).astype(np.uint32).tobytes())
            now = np.concatenate([now[~bit], now[bit]])
            zeros.append(len(bit) - int(bit.sum()))
        return Wavelet(len(tokens), alphabet, planes, counts, zeros)

    def tokens(self) -> np.ndarray:
        """The whole sequence, rebuilt from the last plane up."""
        now = np.zeros(self.n, np.uint16 if len(self.alphabet) <= 1 << 16 else np.uint32)
        for level, (plane, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros))):
            bit = np.unpackbits(np.frombuffer(plane, np.uint8), count=self.n, bitorder="little").view(bool)
            back = np.empty_like(now)
            back[~bit] = now[:zeros]
            back[bit] = now[zeros:] | now.dtype.type(1 << level)
            now = back
        return self.alphabet[now]

    def _ones(self, level: int, end: int) -> int:
        """Ones among the first `end` bits of a plane."""
        block = end // STEP
        rest = np.frombuffer(self.planes[level], np.uint8)[block * STEP // 8: -(-end // 8)]
        bits = np.unpackbits(rest, bitorder="little")[:end - block * STEP]
        return int(np.frombuffer(self.counts[level], np.uint32)[block]) + int(bits.sum())

    def access(self, i: int) -> int:
        """The token at position `i`."""
        number = 0
        for level in range(len(self.planes)):
            ones = self._ones(level, i)
            bit = self._ones(level, i + 1) - ones
            number = number << 1 | bit
            i = self.zeros[level] + ones if bit else i - ones
        return int(self.alphabet[number])

    def _path(self, token: int) -> list[int] | None:
        number = int(np.searchsorted(self.alphabet, token))
        if number == len(self.alphabet) or self.alphabet[number] != token:
            return None
        return [number >> level & 1 for level in reversed(range(len(self.planes)))]

    def rank(self, token: int, end: int) -> int:
        """How often `token` occurs among the first `end` positions."""
        path = self._path(token)
        if path is None:
            return 0
        begin = 0
        for level, bit in enumerate(path):
            low, high = self._ones(level, begin), self._ones(level, end)
            begin, end = (self.zeros[level] + low, self.zeros[level] + high) if bit else (begin - low, end - high)
        return end - begin

    def select(self, token: int, k: int) -> int:
        """The position of occurrence `k` (from 0) of `token`; IndexError if there is none."""
        if not 0 <= k < self.rank(token, self.n):
            raise IndexError(k)
        path, begin = self._path(token), 0
        for level, bit in enumerate(path):
            ones = self._ones(level, begin)
            begin = self.zeros[level] + ones if bit else begin - ones
        at = begin + k
        for level in reversed(range(len(path))):
            wanted = at - self.zeros[level] if path[level] else at
            ones = np.frombuffer(self.counts[level], np.uint32).astype(np.int64)
            before = ones if path[level] else np.minimum(np.arange(len(ones)) * STEP, self.n) - ones
            block = int(np.searchsorted(before, wanted, side="right")) - 1
            bits = np.unpackbits(np.frombuffer(self.planes[level], np.uint8)[block * STEP // 8:(block + 1) * STEP // 8], bitorder="little")
            at = block * STEP + int(np.flatnonzero(bits == path[level])[wanted - before[block]])
        return at
