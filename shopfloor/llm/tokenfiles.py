"""Token files: the ids of a corpus in document order, range-coded in checksummed blocks.

A folder holds one file for each task that wrote it; by part number they hold
the documents in ascending ``doc_id`` order.  A file is a chain of records.  A
record has its length, the number of its documents, their ids and lengths, and
the coded token ids, and ends in a newline.  Spark's own writer puts the files
in place, so a lost or repeated task leaves no partial file and any file
system that Spark writes to will do.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopfloor.llm import idcoder

_HEAD = "<II"  # bytes after this head, documents
RECORD_TOKENS = 1 << 20  # a task holds the ids of one record, in several arrays
FILE_BYTES = 32 << 20  # text that goes into one file


def write_tokens(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 2) -> None:
    """Encode ``docs (doc_id, text, ...)`` with a tokenizer file and write the ids to ``folder``.

    ``end_id`` is appended to every document; a NULL or empty text has only
    that.  Strings of special tokens in a text are ordinary text.  Documents
    stand in ``doc_id`` order, equal ids by a hash of the text, and repeated
    rows stay.  Rows without ``doc_id`` are left out.
    """
    with open(tokenizer, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def pack(doc_ids: list, sizes: list, ids: list) -> bytes:
        body = np.array(doc_ids, "<i8").tobytes() + np.array(sizes, "<u4").tobytes() + idcoder.encode(np.concatenate(ids))
        return struct.pack(_HEAD, len(body), len(doc_ids)) + body

    def run(batches) -> Iterator[pa.RecordBatch]:
        model = Tokenizer.from_str(shared.value)
        model.encode_special_tokens = True
        doc_ids, sizes, ids, total = [], [], [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, 64):
                part = batch.slice(start, 64)
                texts = [text or "" for text in part.column("text").to_pylist()]
                for doc_id, found in zip(part.column("doc_id").to_pylist(), model.encode_batch_fast(texts, add_special_tokens=False)):
                    own = np.array([*found.ids, end_id], np.int64)
                    doc_ids.append(doc_id)
                    sizes.append(len(own))
                    ids.append(own)
                    total += len(own)
                if total >= RECORD_TOKENS:
                    yield pa.RecordBatch.from_arrays([pa.array([pack(doc_ids, sizes, ids)], pa.binary())], ["value"])
                    doc_ids, sizes, ids, total = [], [], [], 0
        if ids:
            yield pa.RecordBatch.from_arrays([pa.array([pack(doc_ids, sizes, ids)], pa.binary())], ["value"])

    rows = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    files = 1 + (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // FILE_BYTES
    ordered = rows.repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    ordered.mapInArrow(run, "value binary").select(F.col("value").cast("string").alias("value")).write.text(folder)


def _records(content: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, int, int]]:
    """Document ids, their sizes, and where the coded ids begin and end, for each record of a file."""
    at = 0
    while at < len(content):
        length, docs = struct.unpack_from(_HEAD, content, at)
        at += struct.calcsize(_HEAD)
        yield np.frombuffer(content, "<i8", docs, at), np.frombuffer(content, "<u4", docs, at + 8 * docs), at + 12 * docs, at + length
        at += length + 1


def _totals(batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column("path"), batch.column("content")):
            total = sum(int(sizes.sum()) for _, sizes, _, _ in _records(content.as_py()))
            yield pa.RecordBatch.from_arrays([pa.array([path.as_py()]), pa.array([total])], ["path", "total"])


def _documents(batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column("path"), batch.column("content")):
            content, before = content.as_py(), 0
            for doc_ids, sizes, begin, end in _records(content):
                ids = idcoder.decode(content[begin:end])
                ends = np.concatenate(([0], np.cumsum(sizes.astype(np.int64))))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([path.as_py()] * len(doc_ids)),
                        pa.array(doc_ids),
                        pa.array(before + ends[:-1]),
                        pa.Array.from_buffers(
                            pa.binary(), len(doc_ids), [None, pa.py_buffer((4 * ends).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))]
                        ),
                    ],
                    ["path", "doc_id", "start", "ids"],
                )
                before += int(ends[-1])


def part_number(path: Column | str) -> Column:
    """The number in a part file's name, which has more than five digits in large folders."""
    return F.regexp_extract(path, r"part-(\d+)[^/]*$", 1).cast("bigint")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, start, ids)`` for every document in ``folder``.

    ``start`` counts the ids of all documents before it, over all files;
    ``ids`` holds little-endian unsigned 32-bit integers.  A damaged block
    raises an error.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("path", "content")
    totals = files.mapInArrow(_totals, "path string, total bigint")
    order = Window.orderBy(part_number("path")).rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    before = totals.select("path", F.coalesce(F.sum("total").over(order), F.lit(0)).alias("before"))
    found = files.mapInArrow(_documents, "path string, doc_id bigint, start bigint, ids binary")
    return found.join(before, "path").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "ids")
