"""A compressed sorted set of offsets that answers "where is the n-th one".

Offsets are grouped by all but their lowest 16 bits.  Each group is kept as
whichever of three containers takes the least room: a sorted array, a bitmap,
or runs of consecutive offsets.  Cumulative counts over the groups lead a rank
to its container, which then selects within itself.  A text of any length is
added group by group, so its offsets never stand in memory uncompressed.
"""

from __future__ import annotations

import numpy as np

CHUNK = 1 << 16
_BITMAP_BYTES = CHUNK // 8


class ArrayContainer:
    """Sorted 16-bit offsets."""

    def __init__(self, low: np.ndarray):
        self.low = low.astype(np.uint16)

    def select(self, rank: int) -> int:
        return int(self.low[rank])


class BitmapContainer:
    """One bit for each possible offset, with counts before every 64 of them."""

    def __init__(self, low: np.ndarray):
        bits = np.zeros(CHUNK, bool)
        bits[low] = True
        self.words = np.packbits(bits, bitorder="little").view(np.uint64)
        self.before = np.cumsum(np.bitwise_count(self.words), dtype=np.int64) - np.bitwise_count(self.words)

    def select(self, rank: int) -> int:
        word = int(np.searchsorted(self.before, rank, "right")) - 1
        bits = np.unpackbits(self.words[word : word + 1].view(np.uint8), bitorder="little")
        return 64 * word + int(np.flatnonzero(bits)[rank - self.before[word]])


class RunContainer:
    """First offsets of runs of consecutive ones, with counts before each run."""

    def __init__(self, low: np.ndarray, firsts: np.ndarray):
        self.starts = low[firsts].astype(np.uint16)
        self.before = firsts.astype(np.uint16)

    def select(self, rank: int) -> int:
        run = int(np.searchsorted(self.before, rank, "right")) - 1
        return int(self.starts[run]) + rank - int(self.before[run])


def container(low: np.ndarray) -> ArrayContainer | BitmapContainer | RunContainer:
    """The smallest container for sorted distinct offsets below 65,536."""
    firsts = np.flatnonzero(np.diff(low, prepend=-2) != 1)
    runs, array = 4 * len(firsts), 2 * len(low)
    if runs < min(array, _BITMAP_BYTES):
        return RunContainer(low, firsts)
    return ArrayContainer(low) if array <= _BITMAP_BYTES else BitmapContainer(low)


class OffsetSet:
    """Offsets added in ascending groups; ``select(n)`` returns the n-th smallest, from 0."""

    def __init__(self):
        self.keys: list[int] = []
        self.containers: list = []
        self.counts = [0]

    def __len__(self) -> int:
        return self.counts[-1]

    def add_chunk(self, key: int, low: np.ndarray) -> None:
        """Add the offsets ``key * 65536 + low``; keys ascend and ``low`` is sorted without repeats."""
        if len(low):
            self.keys.append(key)
            self.containers.append(container(low))
            self.counts.append(self.counts[-1] + len(low))

    def select(self, rank: int) -> int:
        if not 0 <= rank < len(self):
            raise IndexError(rank)
        at = int(np.searchsorted(self.counts, rank, "right")) - 1
        return self.keys[at] * CHUNK + self.containers[at].select(rank - self.counts[at])


def unit_boundaries(text: str) -> OffsetSet:
    """Code-point offsets at which a text may be cut: its start, its end, and
    everywhere but between two of the letters A-Z and a-z."""
    found = OffsetSet()
    for start in range(0, len(text) + 1, CHUNK):
        part = np.frombuffer(text[max(start - 1, 0) : start + CHUNK].encode("utf-32-le", "surrogatepass"), np.uint32)
        letter = np.zeros(len(part) + 2, bool)  # a non-letter before the text and after it
        letter[1:-1] = (part | 32) - np.uint32(97) < 26
        first = 1 if start else 0
        inside = letter[first:-1] & letter[first + 1 :]
        found.add_chunk(start // CHUNK, np.flatnonzero(~inside[:CHUNK]))
    return found
