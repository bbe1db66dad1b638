"""Vectorised work on the UTF-8 bytes of many texts at once.

Tasks receive Arrow batches.  ``blocks`` hands their texts out as one byte
array with row offsets, a few megabytes at a time, so that the arrays derived
from it stay small whatever the batch size.  A text longer than a block is a
block of its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 21

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


@dataclass
class Block:
    """Rows ``rows`` of a batch: text i is ``data[offsets[i]:offsets[i + 1]]``."""

    rows: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray


def blocks(batches: Iterable[pa.RecordBatch], column: str, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """The texts of ``column``, NULL counting as empty, in blocks of about ``limit`` bytes."""
    for batch in batches:
        texts = batch.column(column)
        if texts.null_count:
            texts = pc.fill_null(texts, "")
        if not len(texts):
            continue
        _, starts, values = texts.buffers()
        ends = np.frombuffer(starts, np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
        data = np.frombuffer(values, np.uint8) if values is not None else np.zeros(0, np.uint8)
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(ends, ends[first] + limit, "right")) - 1)
            yield Block(batch.slice(first, last - first), data[ends[first] : ends[last]], ends[first : last + 1] - ends[first])
            first = last


class Powers:
    """Powers of the hash base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def reach(self, n: int) -> None:
        if len(self.up) < n:
            for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
                steps = np.full(n, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps))


_POWERS = Powers()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit changes every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Sums from which ``substring_hash`` gets the hash of any substring."""
    _POWERS.reach(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _POWERS.up[: len(data)], out=sums[1:])
    return sums


def substring_hash(sums: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
    """Equal for equal substrings ``[start, end)``, wherever they stand."""
    return mix((sums[ends] - sums[starts]) * _POWERS.down[: len(sums)][starts])


_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def word_hashes(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, A-Z lower-cased, and where each text's words begin.

    A word is a longest run of bytes other than space and the control
    characters 9 to 13.
    """
    n = len(block.data)
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = ~_SPACE[block.data]
    edge = np.zeros(n + 1, bool)
    edge[block.offsets] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
    sums = prefix_sums(_LOWER[block.data])
    hashes = substring_hash(sums, starts, ends) + (ends - starts).astype(np.uint64) * _BASE
    return hashes, np.searchsorted(starts, block.offsets)


def shingle_sets(block: Block, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text of the block.

    A text with fewer than ``words`` words has its whole word sequence as its
    one shingle; a text without words has none.
    """
    hashes, firsts = word_hashes(block)
    factors = mix(np.arange(1, words + 1, dtype=np.uint64)) | np.uint64(1)
    runs = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for k in range(words):
        runs += hashes[k : k + len(runs)] * factors[k]
    runs = mix(runs)
    for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist()):
        if b - a >= words:
            yield np.unique(runs[a : b - words + 1])
        elif b > a:
            yield mix((hashes[a:b] * factors[: b - a]).sum(keepdims=True) + np.uint64(b - a))
        else:
            yield np.zeros(0, np.uint64)
