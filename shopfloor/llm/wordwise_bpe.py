"""Byte-level BPE encoding that encodes every distinct word of a corpus once, and decoding.

Texts are split into pre-tokens.  Each stretch of a few thousand texts lists
its distinct pre-tokens, dealt out by hash; equal ones of all stretches meet in
a shuffle, where one task encodes each once.  The ids travel back to the
stretches, which put them in order by position.  Words, ids and positions are
compressed on the way, as they are most of what the job writes to disk.
"""

from __future__ import annotations

import base64
import itertools
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.llm.pretokens import pretoken_starts
from shopfloor.llm.textbytes import Block, blocks, prefix_sums, substring_hash

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK_BYTES = 1 << 20  # a task holds several arrays of this length
STRETCH_BYTES = 1 << 23  # longer stretches repeat fewer words, but take more memory
FEWEST_SHARES = 64
_HEAD = "<QQ"  # numbers, bytes before compression


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary in ``path``: a line for each token with its bytes in base64 and its id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(number) for token, number in map(bytes.split, filter(bytes.strip, lines))}


def _stretches(batches) -> Iterator[tuple[int, list[Block]]]:
    """Runs of blocks with a number that is the same whenever the partition is read."""
    number, held, size = 0, [], 0
    for block in blocks(batches, "text", BLOCK_BYTES):
        if held and size + len(block.data) > STRETCH_BYTES:
            yield (held[0].rows.column("part")[0].as_py() << 32) + number, held
            number, held, size = number + 1, [], 0
        held.append(block)
        size += len(block.data)
    if held:
        yield (held[0].rows.column("part")[0].as_py() << 32) + number, held


class _Words:
    """Numbers the distinct pre-tokens of the blocks of a stretch, in each block the most frequent new ones first."""

    def __init__(self):
        self.known, self.places = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def add(self, block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Where the pre-tokens start and their numbers; which of them are the first with a new number, and their hashes."""
        starts = pretoken_starts(block)
        hashes = substring_hash(prefix_sums(block.data), starts, np.append(starts[1:], len(block.data)))
        hashes ^= np.diff(starts, append=len(block.data)).astype(np.uint64)
        own, firsts, inverse, counts = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
        new = np.flatnonzero(~np.isin(own, self.known, assume_unique=True))
        new = new[np.argsort(-counts[new], kind="stable")]
        known = np.concatenate((self.known, own[new]))
        places = np.concatenate((self.places, len(self.known) + np.arange(len(new))))
        order = np.argsort(known)
        self.known, self.places = known[order], places[order]
        return starts, self.places[np.searchsorted(self.known, own)][inverse], firsts[new], own[new]


def _pack(numbers: np.ndarray, rest: bytes = b"") -> bytes:
    """The numbers, below 2**32, and the bytes after them, compressed; bytes of equal weight stand together."""
    data = numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes() + rest
    return struct.pack(_HEAD, len(numbers), len(data)) + pa.compress(data, codec="zstd", asbytes=True)


def _unpack(packed: bytes) -> tuple[np.ndarray, bytes]:
    count, size = struct.unpack_from(_HEAD, packed)
    data = pa.decompress(packed[struct.calcsize(_HEAD) :], decompressed_size=size, codec="zstd", asbytes=True)
    numbers = np.ascontiguousarray(np.frombuffer(data, np.uint8, 4 * count).reshape(4, count).T)
    return numbers.view("<u4").ravel().astype(np.int64), data[4 * count :]


_PARTS = "stretch bigint, share int, value binary"


def _parts(stretch: list | np.ndarray, share: list | np.ndarray, value: list[bytes]) -> pa.RecordBatch:
    columns = [pa.array(stretch, pa.int64()), pa.array(share, pa.int32()), pa.array(value, pa.binary())]
    return pa.RecordBatch.from_arrays(columns, ["stretch", "share", "value"])


def _word_rows(shares: int):
    """The distinct pre-tokens of each stretch, in a row for each share of the hashes."""

    def run(batches) -> Iterator[pa.RecordBatch]:
        for number, held in _stretches(batches):
            words, found, hashes = _Words(), [], []
            for block in held:
                starts, _, firsts, new = words.add(block)
                ends = np.append(starts[1:], len(block.data))
                data = block.data.tobytes()
                found += [data[a:b] for a, b in zip(starts[firsts].tolist(), ends[firsts].tolist())]
                hashes.append(new)
            share = (np.concatenate(hashes) % np.uint64(shares)).astype(np.int64)
            order = np.argsort(share, kind="stable")
            used, begin = np.unique(share[order], return_index=True)
            values = []
            for own in np.split(order, begin[1:]) if len(order) else []:
                chosen = [found[i] for i in own.tolist()]
                values.append(_pack(np.array([len(w) for w in chosen]), b"".join(chosen)))
            yield _parts(np.full(len(used), number), used, values)

    return run


def _text_rows(shares: int):
    """What puts the words of each stretch in order, in one row."""

    def run(batches) -> Iterator[pa.RecordBatch]:
        for number, held in _stretches(batches):
            words, sizes, hashes, places, ids = _Words(), [], [], [], []
            for block in held:
                starts, own, _, new = words.add(block)
                sizes.append(np.diff(np.searchsorted(starts, block.offsets)))
                hashes.append(new)
                places.append(own)
                ids.append(block.rows.column("doc_id"))
            ids = pa.chunked_array(ids)
            sizes, hashes = np.concatenate(sizes), np.concatenate(hashes)
            numbers = ([len(sizes), len(hashes)], sizes, hashes % np.uint64(shares), *places)
            named = ids.is_valid().to_numpy().astype(np.uint8)
            rest = ids.fill_null(0).to_numpy().astype("<i8").tobytes() + named.tobytes()
            yield _parts([number], [-1], [_pack(np.concatenate([np.asarray(n, np.int64) for n in numbers]), rest)])

    return run


def _assemble(key: tuple[pa.Scalar, ...], parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The ids of every text of one stretch, from its words' ids and the words' places in the texts."""
    values = {}
    for batch in parts:
        values |= zip(batch.column("share").to_pylist(), batch.column("value").to_pylist())
    numbers, rest = _unpack(values.pop(-1))
    texts, words = numbers[:2].tolist()
    sizes, share, places = np.split(numbers[2:], [texts, texts + words])
    doc_ids, unnamed = np.frombuffer(rest, "<i8", texts), np.frombuffer(rest, np.uint8, texts, 8 * texts) == 0
    held = np.bincount(share)
    if set(values) != set(np.flatnonzero(held).tolist()):
        raise RuntimeError(f"stretch {key[0]} got words of {len(values)} shares back for {np.count_nonzero(held)}")
    # Number of ids of each word, and where they begin among all, in the order of the words' places.
    counts, data = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for number in sorted(values):
        own, _ = _unpack(values[number])
        counts.append(own[: held[number]])
        data.append(own[held[number] :])
    counts, data = np.concatenate(counts), np.concatenate(data)
    order = np.argsort(share, kind="stable")
    count, begin = np.empty(words, np.int64), np.empty(words, np.int64)
    count[order], begin[order] = counts, np.cumsum(counts) - counts
    ends = np.concatenate(([0], np.cumsum(sizes)))
    step = 1 << 16  # pre-tokens at a time, at text borders
    first = 0
    while first < texts:
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + step, "right")) - 1)
        own = places[ends[first] : ends[last]]
        per_word = count[own]
        total = np.concatenate(([0], np.cumsum(per_word)))
        ids = data[np.repeat(begin[own] - total[:-1], per_word) + np.arange(total[-1])]
        offsets = (4 * total[ends[first : last + 1] - ends[first]]).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(doc_ids[first:last], mask=unnamed[first:last]),
                pa.array(np.diff(offsets).astype(np.int64) // 4),
                pa.Array.from_buffers(pa.binary(), last - first, [None, pa.py_buffer(offsets), pa.py_buffer(ids.astype("<u4"))]),
            ],
            ["doc_id", "n_tokens", "ids"],
        )
        first = last


def encode_texts(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``(doc_id, n_tokens, ids)`` for each row of ``docs (doc_id, text, ...)``.

    ``ids`` holds the token ids as little-endian unsigned 32-bit integers,
    those that the ranks give without special tokens.  NULL and empty texts
    have none; repeated rows stay; other columns are not read.
    """
    rows = docs.select(
        F.spark_partition_id().alias("part"),
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.col("text").cast("string").alias("text"),
    )
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    shares = max(FEWEST_SHARES, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def encode(batches) -> Iterator[pa.RecordBatch]:
        codec = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=shared.value, special_tokens={})
        share, known = None, {}
        for batch in batches:
            out = []
            for own, value in zip(batch.column("share").to_pylist(), batch.column("value").to_pylist()):
                if own != share:  # sorted, so only the words of one share are held
                    share, known = own, {}
                sizes, data = _unpack(value)
                ends = np.cumsum(sizes)
                found = []
                for a, b in zip((ends - sizes).tolist(), ends.tolist()):
                    word = data[a:b]
                    if word not in known:
                        known[word] = codec.encode_ordinary(word.decode())
                    found.append(known[word])
                out.append(_pack(np.array([*map(len, found), *itertools.chain.from_iterable(found)])))
            yield _parts(batch.column("stretch"), batch.column("share"), out)

    words = rows.mapInArrow(_word_rows(shares), _PARTS).repartition("share").sortWithinPartitions("share").mapInArrow(encode, _PARTS)
    texts = rows.mapInArrow(_text_rows(shares), _PARTS)
    return words.unionAll(texts).groupBy("stretch").applyInArrow(_assemble, "doc_id bigint, n_tokens bigint, ids binary")


def decode_ids(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` with ``decoded``, the bytes that ``ids`` stand for; other columns pass through.

    The table of token bytes has the size of the vocabulary, so every task
    holds it.  NULL ``ids`` decode to NULL, empty ones to no bytes.
    """
    table = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, number in ranks.items():
        table[number] = token
    shared = encoded.sparkSession.sparkContext.broadcast(table)

    def decode(batches) -> Iterator[pa.RecordBatch]:
        token = shared.value.__getitem__
        for batch in batches:
            out = [None if v is None else b"".join(map(token, np.frombuffer(v, "<u4").tolist())) for v in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out, pa.binary())], [*batch.schema.names, "decoded"])

    kept = encoded.drop("decoded")
    return kept.mapInArrow(decode, T.StructType([*kept.schema.fields, T.StructField("decoded", T.BinaryType())]))
