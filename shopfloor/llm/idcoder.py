"""A range coder for token ids whose probabilities come from mixed context predictions.

Ids are cut into blocks that are coded independently, each from a fresh model
and with its own checksum.  All blocks of a record advance together, one id at
a time, as the lanes of array operations.

For every id the model predicts the id that last followed the two ids before
it (order 2), the one before it (order 1), and the ids seen lately (order 0).
Which prediction holds is an event with adaptive probabilities, mixed from two
sets of counts whose weights follow their success.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

BLOCK = 4096  # ids in a block
SLOTS = 4096  # places for order-1 and order-2 predictions in each block's model
RECENT = 1024  # places for order-0 predictions

_TOP, _BOTTOM = np.uint64(1 << 48), np.uint64(1 << 32)
_WORD = np.uint64(16)
_HEAD = struct.Struct("<IIII")  # ids, ids in a block, vocabulary size, blocks


class _Model:
    """Predictions and event counts of all lanes."""

    def __init__(self, lanes: int):
        self.lane = np.arange(lanes)
        self.tables = [np.full(lanes * size, -1, np.int32) for size in (SLOTS, SLOTS, RECENT)]
        self.counts = [np.full((lanes * 8, 4), 0.5), np.full((lanes * 4, 4), 0.5)]
        self.weight = np.full(lanes, 0.5)
        self.last = np.zeros(lanes, np.int64)
        self.before = [np.zeros(lanes, np.int64), np.zeros(lanes, np.int64)]

    def frequencies(self) -> np.ndarray:
        """Integer frequencies ``[lane, event]``; events: order 2, order 1, order 0, none."""
        older, newer = self.before
        self.at = [self.lane * SLOTS + (older * 40503 + newer * 2654435761 >> 7) % SLOTS, self.lane * SLOTS + newer % SLOTS]
        self.two, self.one = self.tables[0][self.at[0]], self.tables[1][self.at[1]]
        context = (self.two >= 0) * 2 + (self.one >= 0) + 4 * (self.two == self.one)
        self.rows = [self.lane * 8 + context, self.lane * 4 + self.last]
        self.shares = [c[r] for c, r in zip(self.counts, self.rows)]
        self.shares = [s / s.sum(1, keepdims=True) for s in self.shares]
        w = self.weight[:, None]
        return (4092 * (w * self.shares[0] + (1 - w) * self.shares[1])).astype(np.uint64) + np.uint64(1)

    def update(self, event: np.ndarray, ids: np.ndarray) -> None:
        good = [s[self.lane, event] for s in self.shares]
        weight = self.weight * good[0]
        self.weight = np.clip(weight / (weight + (1 - self.weight) * good[1]), 0.02, 0.98)
        for counts, rows in zip(self.counts, self.rows):
            counts[rows, event] += 1
        self.tables[0][self.at[0]] = ids
        self.tables[1][self.at[1]] = ids
        self.tables[2][self.lane * RECENT + ids % RECENT] = ids
        self.last = event
        self.before = [self.before[1], ids]


def _details(event: np.ndarray, vocabulary: int) -> np.ndarray:
    """How many equally likely values tell the id once the event is known."""
    return np.array([1, 1, RECENT, vocabulary], np.uint64)[event]


class _Coder:
    """Carry-free range coder state of all lanes; unsigned arithmetic wraps."""

    def __init__(self, lanes: int):
        self.low = np.zeros(lanes, np.uint64)
        self.range = np.full(lanes, np.iinfo(np.uint64).max)

    def narrow(self, first, size, unit) -> None:
        self.low += first * unit
        self.range = size * unit
        while True:
            settled = (self.low ^ (self.low + self.range)) < _TOP
            tight = ~settled & (self.range < _BOTTOM)
            moved = np.flatnonzero(settled | tight)
            if not len(moved):
                return
            self.range[tight] = (~self.low[tight] + np.uint64(1)) & (_BOTTOM - np.uint64(1))
            self.shift(moved)
            self.low[moved] <<= _WORD
            self.range[moved] <<= _WORD


class _Writer(_Coder):
    def __init__(self, lanes: int, room: int):
        super().__init__(lanes)
        self.words, self.used = np.zeros((lanes, room), "<u2"), np.zeros(lanes, np.int64)

    def shift(self, moved) -> None:
        self.words[moved, self.used[moved]] = self.low[moved] >> np.uint64(48)
        self.used[moved] += 1


class _Reader(_Coder):
    def __init__(self, words: np.ndarray, starts: np.ndarray):
        super().__init__(len(starts))
        self.words, self.next = np.append(words, np.zeros(8, "<u2")).astype(np.uint64), starts.copy()
        self.code = np.zeros(len(starts), np.uint64)
        for _ in range(4):
            self.shift(np.arange(len(starts)))

    def shift(self, moved) -> None:
        self.code[moved] = (self.code[moved] << _WORD) | self.words[np.minimum(self.next[moved], len(self.words) - 1)]
        self.next[moved] += 1


def _checksums(lanes: np.ndarray, count: int) -> np.ndarray:
    """CRC-32 of each block's ids, without the padding of the last block."""
    ends = np.minimum((np.arange(len(lanes)) + 1) * lanes.shape[1], count) - np.arange(len(lanes)) * lanes.shape[1]
    return np.array([zlib.crc32(row[:end].astype("<u4").tobytes()) for row, end in zip(lanes, ends)], "<u4")


def encode(ids: np.ndarray) -> bytes:
    """One record: sizes, the length and checksum of every block, and the coded blocks."""
    if not len(ids):
        return _HEAD.pack(0, 0, 0, 0)
    steps = min(BLOCK, len(ids))
    lanes = -(-len(ids) // steps)
    vocabulary = int(ids.max()) + 1
    table = np.zeros(lanes * steps, np.int64)
    table[: len(ids)] = ids
    table = table.reshape(lanes, steps)
    # An event takes up to 12 bits, a value up to 32, and a tight range may cost a word more.
    model, out = _Model(lanes), _Writer(lanes, 4 * steps + 8)
    for now in np.ascontiguousarray(table.T):
        frequency = model.frequencies()
        known = model.tables[2][model.lane * RECENT + now % RECENT] == now
        event = np.where(now == model.two, 0, np.where(now == model.one, 1, np.where(known, 2, 3)))
        reach = np.cumsum(frequency, axis=1)
        own = frequency[model.lane, event]
        out.narrow(reach[model.lane, event] - own, own, out.range // reach[:, 3])
        total = _details(event, vocabulary)
        value = np.where(event == 3, now, np.where(event == 2, now % RECENT, 0)).astype(np.uint64)
        out.narrow(value, np.uint64(1), out.range // total)
        model.update(event, now)
    for _ in range(4):
        out.shift(model.lane)
        out.low <<= _WORD
    body = b"".join(row[:n].tobytes() for row, n in zip(out.words, out.used.tolist()))
    return _HEAD.pack(len(ids), steps, vocabulary, lanes) + out.used.astype("<u4").tobytes() + _checksums(table, len(ids)).tobytes() + body


def decode(record: bytes) -> np.ndarray:
    """The ids of a record; a block that does not match its checksum raises ``ValueError``."""
    count, steps, vocabulary, lanes = _HEAD.unpack_from(record)
    if not count:
        return np.zeros(0, np.uint32)
    used, sums = np.frombuffer(record, "<u4", 2 * lanes, _HEAD.size).reshape(2, lanes)
    words = np.frombuffer(record, "<u2", int(used.sum()), _HEAD.size + 8 * lanes)
    model, source = _Model(lanes), _Reader(words, np.cumsum(used.astype(np.int64)) - used)
    table = np.zeros((steps, lanes), np.int64)
    for row in table:
        frequency = model.frequencies()
        reach = np.cumsum(frequency, axis=1)
        unit = source.range // reach[:, 3]
        point = np.minimum((source.code - source.low) // unit, reach[:, 3] - np.uint64(1))
        event = (point[:, None] >= reach[:, :3]).sum(1)
        own = frequency[model.lane, event]
        source.narrow(reach[model.lane, event] - own, own, unit)
        unit = source.range // _details(event, vocabulary)
        value = np.where(event < 2, 0, (source.code - source.low) // unit).astype(np.uint64)
        source.narrow(value, np.uint64(1), unit)
        value = value.astype(np.int64)
        recent = model.tables[2][model.lane * RECENT + np.where(event == 2, value, 0)]
        row[:] = np.choose(event, [model.two, model.one, recent, value])
        # A damaged block may name ids that were never seen; its checksum tells.
        np.clip(row, 0, vocabulary - 1, out=row)
        model.update(event, row.copy())
    table = np.ascontiguousarray(table.T)
    if not np.array_equal(_checksums(table, count), sums):
        raise ValueError("token file: a block does not match its checksum")
    return table.reshape(-1)[:count].astype(np.uint32)
