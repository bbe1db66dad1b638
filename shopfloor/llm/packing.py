"""Packs tokenised documents into as few sequences of a fixed size as it can.

Best-two-fit: a sequence is filled greedily, longest pieces first; then its
shortest piece gives way to two unpacked ones if they fill the room more
tightly.  Only the lengths matter for that, and there are no more of them than
tokens in a sequence.  So the plan is made from the number of pieces of each
length: what the method does to one sequence is repeated for as long as the
pieces last, which gives the same sequences as packing them one by one.  The
pieces themselves stay in Spark: each gets a running number among those of its
length, and the plan says where that number goes.
"""

from __future__ import annotations

import itertools
import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from shopfloor.llm.stored import Workspace

_PIECES = "doc_id bigint, piece int, start bigint, length int, ids binary, ids_crc32 bigint, part int, nth bigint"
_PLACE = T.StructType([T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
_BATCH_BYTES = 4 << 20
_STRETCH = 1 << 16  # characters encoded at a time
_WORD_BREAK = re.compile(r"(?<=\S) (?=\S)")


@dataclass(frozen=True)
class Slot:
    """``copies`` pieces of one length, side by side from ``offset``, in each of ``times`` sequences from ``sequence``."""

    length: int
    copies: int
    offset: int
    sequence: int
    times: int


def _fill(left: np.ndarray, size: int) -> dict[int, int]:
    """Lengths and numbers of the pieces of the next sequence; ``left`` counts the unpacked pieces by length."""
    chosen: dict[int, int] = {}
    room = size
    for length in np.flatnonzero(left)[::-1].tolist():
        copies = min(int(left[length]), room // length)
        if copies:
            chosen[length] = copies
            room -= copies * length
        if not room:
            return chosen
    if sum(chosen.values()) < 2:
        return chosen
    shortest = min(chosen)
    rest = left.copy()
    for length, copies in chosen.items():
        rest[length] -= copies
    room += shortest
    # The longest unpacked piece that still fits next to each candidate.
    fits = np.maximum.accumulate(np.where(rest > 0, np.arange(len(rest)), 0))
    longer = np.flatnonzero(rest[:room] > 0)
    other = fits[np.minimum(room - longer, longer)]
    alone = (other == longer) & (rest[longer] < 2)
    other[alone] = fits[longer[alone] - 1]
    total = np.where(other > 0, longer + other, 0)
    if len(total) and total.max() > shortest:
        best = len(total) - 1 - int(np.argmax(total[::-1]))  # of equal sums the one with the longest piece
        chosen[shortest] -= 1
        for length in (int(longer[best]), int(other[best])):
            chosen[length] = chosen.get(length, 0) + 1
    return {length: copies for length, copies in chosen.items() if copies}


def plan_sequences(counts: dict[int, int], size: int) -> list[Slot]:
    """Where the pieces go, given the number of pieces of each length from 1 to ``size``."""
    left = np.zeros(size + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    slots, sequence = [], 0
    while left.any():
        chosen = _fill(left, size)
        times = min(int(left[length]) // copies for length, copies in chosen.items())
        offset = 0
        for length, copies in sorted(chosen.items(), reverse=True):
            slots.append(Slot(length, copies, offset, sequence, times))
            left[length] -= copies * times
            offset += length * copies
        sequence += times
    return slots


def stretches(text: str) -> Iterator[str]:
    """The text in parts that byte-level pair encoding treats alike alone and together, so that long texts need little memory.

    A single blank between two words begins a new pre-token.
    """
    start = 0
    while len(text) - start > _STRETCH and (found := _WORD_BREAK.search(text, start + _STRETCH)):
        yield text[start : found.start()]
        start = found.start()
    yield text[start:]


def cut_pieces(docs: DataFrame, tokenizer: str, size: int, end_id: int = 2) -> DataFrame:
    """The token ids of ``docs (doc_id, text, ...)`` in pieces of at most ``size``.

    ``end_id`` follows every document.  All pieces of a document but the first
    have ``size`` tokens.  ``nth`` numbers the pieces of one length within a
    task's ``part``, so the result must be written before it is used.
    """
    with open(tokenizer, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches) -> Iterator[pa.RecordBatch]:
        model = Tokenizer.from_str(shared.value)
        model.encode_special_tokens = True
        part = TaskContext.get().partitionId()
        seen = np.zeros(size + 1, np.int64)

        def pieces():
            for batch in batches:
                for row in range(batch.num_rows):
                    doc_id, text = (batch.column(name)[row].as_py() for name in ("doc_id", "text"))
                    found = (model.encode_batch_fast([x], add_special_tokens=False)[0].ids for x in stretches(text or ""))
                    ids = np.concatenate([*(np.array(x, "<u4") for x in found), np.array([end_id], "<u4")])
                    ends = range((len(ids) - 1) % size + 1, len(ids) + 1, size)
                    for piece, end in enumerate(ends):
                        start = max(end - size, 0) if piece else 0
                        own = ids[start:end].tobytes()
                        yield doc_id, piece, start, end - start, own, zlib.crc32(own), part, int(seen[end - start])
                        seen[end - start] += 1

        for rows in itertools.batched(pieces(), max(_BATCH_BYTES // (4 * size), 1)):
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)]
            yield pa.RecordBatch.from_arrays(columns, names)

    names = [field.split()[0] for field in _PIECES.split(", ")]
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.int64(), pa.int32(), pa.int64()]
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, _PIECES)


def _places(slots: list[Slot], spark: SparkSession) -> Callable[[Column, Column], Column]:
    """A column function from a length and a running number to a place in a sequence."""
    table = np.array([(s.length, s.copies, s.offset, s.sequence, s.times) for s in slots], np.int64).reshape(-1, 5)
    table = table[np.lexsort((table[:, 3], table[:, 0]))]
    held = np.cumsum(table[:, 1] * table[:, 4]) - table[:, 1] * table[:, 4]  # pieces before each slot, shorter lengths first
    lengths, firsts = np.unique(table[:, 0], return_index=True)
    shared = spark.sparkContext.broadcast((table, held, lengths, held[firsts]))

    @F.arrow_udf(_PLACE)
    def place(length: pa.Array, nth: pa.Array) -> pa.Array:
        table, held, lengths, firsts = shared.value
        number = nth.to_numpy(zero_copy_only=False)
        if len(number):
            number = number + firsts[np.searchsorted(lengths, length.to_numpy(zero_copy_only=False))]
        slot = np.searchsorted(held, number, "right") - 1
        size, copies, offset, sequence, _ = table[slot].T
        turn, at = np.divmod(number - held[slot], copies)
        return pa.StructArray.from_arrays([pa.array(sequence + turn), pa.array(offset + at * size)], ["sequence_id", "offset"])

    return place


def pack_documents(docs: DataFrame, tokenizer: str, size: int = 1024, end_id: int = 2) -> DataFrame:
    """``(doc_id, piece, start, length, ids, ids_crc32, sequence_id, offset)`` for each piece of ``docs (doc_id, text, ...)``.

    A document of more than ``size`` tokens is cut, its first piece being the
    short one; others stay whole.  ``start`` counts the document's tokens
    before the piece, ``offset`` the sequence's.  Every sequence is filled from
    0 without gaps.  A NULL or empty text has only ``end_id``; repeated rows
    and rows without ``doc_id`` are packed like any other, and other columns
    are ignored.  ``ids`` are little-endian unsigned 32-bit integers.
    """
    spark = docs.sparkSession
    space = Workspace(spark, "packing")
    pieces = space.save(cut_pieces(docs, tokenizer, size, end_id), "pieces")
    counts = space.save(pieces.groupBy("part", "length").agg(F.count("*").alias("count")), "counts")
    totals = counts.groupBy("length").agg(F.sum("count").alias("count")).collect()  # at most `size` rows
    place = _places(plan_sequences({row["length"]: row["count"] for row in totals}, size), spark)
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("part", "length", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    number = F.col("nth") + F.col("before")
    return (
        pieces.join(before, ["part", "length"])
        .withColumn("place", place(F.col("length"), number))
        .select("doc_id", "piece", "start", F.col("length").cast("bigint").alias("length"), "ids", "ids_crc32", "place.*")
    )
