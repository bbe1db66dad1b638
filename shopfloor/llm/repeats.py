"""Removal of repeated passages: every byte inside a string of a given length that stands elsewhere too.

Suffix arrays find the repeats, but one array cannot hold a corpus.  Texts are
therefore cut so that equal strings meet: every string of the wanted length is
filed under the smallest hash among its substrings, equal strings share that
hash, and only stretches whose hash occurs twice can hold a repeat.  Those
stretches are dealt out by hash, and each shard sorts its suffixes.  A hash
with more stretches than a shard holds, as of a footer on every page, is not
gathered: the digests of its strings are counted instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.stored import Workspace
from shopfloor.llm.suffixes import common_prefixes, suffix_array
from shopfloor.llm.textbytes import blocks, prefix_sums, substring_hash

SHARD_BYTES = 2 << 20
_STRETCHES = "text_key bigint, hash bigint, begin int, last int, inside boolean"


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """The smallest or largest of every ``width`` neighbours."""
    n = len(values)
    padded = np.concatenate((values, np.repeat(values[-1:], -n % width))).reshape(-1, width)
    ahead = pick.accumulate(padded, axis=1).ravel()
    behind = pick.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return pick(behind[: n - width + 1], ahead[width - 1 : n])


def _stretches(length: int):
    part = length // 4  # bytes of the substrings whose hashes are compared
    width = length - part + 1

    def run(batches) -> Iterator[pa.RecordBatch]:
        seen = set()  # copies of a text count once in a task
        for block in blocks(batches, "text"):
            keys = block.rows.column("text_key").to_numpy()
            fresh = np.array([k not in seen and not seen.add(k) for k in keys.tolist()])
            if len(block.data) < length or not fresh.any():
                continue
            sums = prefix_sums(block.data)
            hashes = substring_hash(sums, slice(0, len(sums) - part), slice(part, None))
            smallest = _sliding(hashes, width, np.minimum)
            text = np.repeat(np.arange(len(keys)), np.diff(block.offsets))
            fits = (text[: len(smallest)] == text[length - 1 :]) & fresh[text[: len(smallest)]]
            change = np.ones(len(smallest) + 1, bool)
            change[1:-1] = (smallest[1:] != smallest[:-1]) | (text[1 : len(smallest)] != text[: len(smallest) - 1]) | (fits[1:] != fits[:-1])
            edges = np.flatnonzero(change)
            begin, last = edges[:-1], edges[1:] - 1
            begin, last = begin[fits[begin]], last[fits[begin]]
            # A hash that is smallest at two places of one stretch tells of a repeat within it.
            reach = np.full(len(hashes) + width - 1, 0, np.uint64)
            reach[width - 1 : width - 1 + len(smallest)] = smallest
            chosen = np.flatnonzero(_sliding(reach, width, np.maximum) == hashes)
            again = chosen[1:][hashes[chosen[1:]] == hashes[chosen[:-1]]]
            inside = np.searchsorted(again, begin) < np.searchsorted(again, last + width)
            row = text[begin]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(keys[row]),
                    pa.array(smallest[begin].view(np.int64)),
                    pa.array((begin - block.offsets[row]).astype(np.int32)),
                    pa.array((last - block.offsets[row]).astype(np.int32)),
                    pa.array(inside),
                ],
                ["text_key", "hash", "begin", "last", "inside"],
            )

    return run


def _merge(begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unites intervals that overlap or touch."""
    order = np.argsort(begin, kind="stable")
    begin, end = begin[order], np.maximum.accumulate(end[order])
    first = np.append(True, begin[1:] > end[:-1]) if len(begin) else np.zeros(0, bool)
    return begin[first], end[np.append(np.flatnonzero(first)[1:] - 1, len(end) - 1)] if len(begin) else end


def _cut(length: int):
    def run(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text, parts in zip(batch.column("text_key").to_pylist(), batch.column("text"), batch.column("parts")):
                data = text.as_py().encode()
                parts = parts.values.flatten()
                shard, begin, last = (p.to_numpy() for p in parts)
                out = [[], [], []]
                for one in np.unique(shard):
                    # Within a shard every byte of a text stands once, or it would repeat itself.
                    for a, b in zip(*_merge(begin[shard == one], last[shard == one].astype(np.int64) + length)):
                        for column, value in zip(out, (int(one), int(a), data[a:b])):
                            column.append(value)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(out[0], pa.int32()), pa.array([key] * len(out[0]), pa.int64()), pa.array(out[1], pa.int32()), pa.array(out[2], pa.binary())],
                    ["shard", "text_key", "begin", "part"],
                )

    return run


def _search(length: int):
    def run(table: pa.Table) -> pa.Table:
        parts = table.column("part").to_pylist()
        sizes = np.array([len(p) for p in parts])
        data = np.frombuffer(b"".join(parts), np.uint8)
        order = suffix_array(data)
        shared = common_prefixes(data, order)
        # Suffixes that share enough stand together; those cut off by the end of their part do not count.
        group = np.cumsum(shared < length)
        ends = np.cumsum(sizes)
        part = np.repeat(np.arange(len(parts)), sizes)
        whole = ends[part[order]] - order >= length
        repeated = whole & (np.bincount(group, weights=whole)[group] > 1)
        at = np.sort(order[repeated])
        new = np.append(True, (np.diff(at) > length) | (np.diff(part[at]) != 0))[: len(at)]
        begin, end = at[new], at[np.append(np.flatnonzero(new)[1:] - 1, len(at) - 1)[: new.sum()]] + length
        row = part[begin]
        shift = table.column("begin").to_numpy()[row] - (ends - sizes)[row]
        return pa.table(
            {"text_key": table.column("text_key").to_numpy()[row], "begin": (begin + shift).astype(np.int32), "end": (end + shift).astype(np.int32)}
        )

    return run


def _strings(length: int):
    """The digest of every string of the wanted length in the parts of texts."""

    def run(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, begin, part in zip(*(batch.column(c).to_pylist() for c in ("text_key", "begin", "part"))):
                for start in range(0, len(part) - length + 1, 50_000):
                    places = range(start, min(start + 50_000, len(part) - length + 1))
                    digests = [hashlib.blake2b(part[i : i + length], digest_size=16).digest() for i in places]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([key] * len(places), pa.int64()), pa.array([begin + i for i in places], pa.int32()), pa.array(digests, pa.binary())],
                        ["text_key", "begin", "digest"],
                    )

    return run


def _remove(batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        removed, spans, digests = [], [], []
        for text, copied, found in zip(batch.column("text"), batch.column("copied").to_pylist(), batch.column("spans").to_pylist()):
            data = (text.as_py() or "").encode()
            if copied:
                begin, end = np.array([0]), np.array([len(data)])
            else:
                begin, end = _merge(*np.array([(s["begin"], s["end"]) for s in found or []], np.int64).reshape(-1, 2).T)
            kept = hashlib.sha256()
            for a, b in zip([0, *end.tolist()], [*begin.tolist(), len(data)]):
                kept.update(data[a:b])
            removed.append(int((end - begin).sum()))
            spans.append(len(begin))
            digests.append(kept.hexdigest())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("n_bytes"), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(digests, pa.string())],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
        )


def repeated_passages(docs: DataFrame, length: int = 200) -> DataFrame:
    """``(text_key, begin, end)``: the bytes of each distinct text that lie in a repeated string of ``length`` bytes.

    ``docs`` has ``text_key`` and ``text``; spans may overlap.  A text is one
    here however many copies it has; see ``remove_repeats`` for those.
    """
    space = Workspace(docs.sparkSession, "repeated-passages")
    long = docs.where(F.octet_length("text") >= length).select("text_key", "text")
    stretches = space.save(long.mapInArrow(_stretches(length), _STRETCHES), "stretches")
    place = F.xxhash64("text_key", "begin")
    twice = stretches.groupBy("hash").agg(F.min(place).alias("one"), F.max(place).alias("other"), F.max("inside").alias("within"))
    twice = twice.where("one <> other OR within").select("hash")
    candidates = space.save(stretches.join(twice, "hash").select("text_key", "hash", "begin", "last").distinct(), "candidates")
    n_bytes = F.sum(F.col("last") - F.col("begin") + length)
    common = space.save(candidates.groupBy("hash").agg(n_bytes.alias("size")).where(F.col("size") > SHARD_BYTES).select("hash"), "common")
    texts = long.groupBy("text_key").agg(F.first("text").alias("text"))

    def pieces(chosen: DataFrame, shard: Column) -> DataFrame:
        parts = chosen.groupBy("text_key").agg(F.collect_list(F.struct(shard.cast("int").alias("shard"), "begin", "last")).alias("parts"))
        return texts.join(parts, "text_key").mapInArrow(_cut(length), "shard int, text_key bigint, begin int, part binary")

    rare = candidates.join(F.broadcast(common), "hash", "left_anti")
    size = rare.agg(n_bytes).first()[0] or 0
    shards = pieces(rare, F.pmod("hash", F.lit(1 + size // SHARD_BYTES))).groupBy("shard")
    spans = shards.applyInArrow(_search(length), "text_key bigint, begin int, end int")
    if not common.isEmpty():
        often = pieces(candidates.join(F.broadcast(common), "hash", "left_semi"), F.lit(0))
        strings = often.mapInArrow(_strings(length), "text_key bigint, begin int, digest binary")
        again = space.save(strings.groupBy("digest").count().where("count > 1").select("digest"), "again")
        spans = spans.unionAll(strings.join(again, "digest").select("text_key", "begin", (F.col("begin") + length).alias("end")))
    return space.save(spans, "spans")


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept_sha256)`` for each row of ``docs (doc_id, text, ...)``.

    Every byte that lies in a string of ``length`` UTF-8 bytes which also
    starts anywhere else, in the same document or another, is removed; all are
    judged on the input.  ``n_spans`` counts the longest removed runs and the
    digest is that of the bytes left.  A text that has a copy repeats as a
    whole if it is long enough.  NULL counts as empty; repeated rows are
    copies of each other; other columns are not read.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    docs = docs.select("doc_id", text.alias("text")).withColumns({"text_key": F.xxhash64("text"), "n_bytes": F.octet_length("text").cast("bigint")})
    spans = repeated_passages(docs, length).groupBy("text_key").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))
    copies = docs.where(F.col("n_bytes") >= length).groupBy("text_key").count().where("count > 1").select("text_key", F.lit(True).alias("copied"))
    found = copies.join(spans, "text_key", "full").select("text_key", F.coalesce("copied", F.lit(False)).alias("copied"), "spans")
    return (
        docs.join(found, "text_key", "left")
        .select("doc_id", "n_bytes", "text", "copied", "spans")
        .mapInArrow(_remove, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string")
    )
