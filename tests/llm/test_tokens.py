"""Token ids against the tokenizer libraries, and exact round trips."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from shopfloor.llm import idcoder, tokenfiles, wordwise_bpe


def test_ids_match_the_library_and_decode_to_the_text(spark, docs, texts):
    ranks = wordwise_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=wordwise_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(5)
    mixed = ["".join(rng.choices(" \n\t　''stmdrevlß一\U0001f60012.,", k=rng.randint(0, 12))) for _ in range(3000)]
    rows = texts + [(None, t) for t in mixed]
    found = wordwise_bpe.encode_texts(spark.createDataFrame(rows, "doc_id bigint, text string"), ranks)
    got = sorted((r.doc_id or -1, r.n_tokens, bytes(r.ids), bytes(r.decoded)) for r in wordwise_bpe.decode_ids(found, ranks).collect())
    expected = []
    for i, t in rows:
        ids = library.encode_ordinary(t or "")
        expected.append((i or -1, len(ids), np.array(ids, "<u4").tobytes(), (t or "").encode()))
    assert got == sorted(expected)


def test_words_travel_packed(spark):
    """Texts of several blocks, made up of random syllables, need less room on the way than they have bytes."""
    rng = random.Random(8)
    texts = ["".join(rng.choices(["ka", "lo", "mi ", "ten ", "sur", "ß", ", "], k=90_000)) for _ in range(12)]
    batch = pa.RecordBatch.from_pydict({"part": pa.array([0] * 12, pa.int32()), "doc_id": range(12), "text": texts})
    rows = [r for run in (wordwise_bpe._word_rows, wordwise_bpe._text_rows) for r in run(8)([batch])]
    assert sum(r.num_rows for r in rows) == 9
    assert sum(r.nbytes for r in rows) < 0.5 * sum(len(t.encode()) for t in texts)
    ranks = {bytes([b]): b for b in range(256)} | {b"ka": 256, b"lo": 257}
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").coalesce(1)
    found = wordwise_bpe.decode_ids(wordwise_bpe.encode_texts(frame, ranks), ranks).collect()
    assert sorted((r.doc_id, bytes(r.decoded).decode()) for r in found) == list(enumerate(texts))


@pytest.mark.parametrize("count", [0, 1, 2, 4095, 4096, 4097, 20000])
@pytest.mark.parametrize("kind", ["uniform", "skewed", "constant", "large"])
def test_coded_ids_round_trip(count, kind):
    rng = np.random.default_rng(count)
    ids = {
        "uniform": rng.integers(0, 50257, count),
        "skewed": rng.zipf(1.3, count) % 3000,
        "constant": np.zeros(count, int),
        "large": rng.integers(0, 2**32 - 1, count),
    }[kind]
    assert np.array_equal(idcoder.decode(idcoder.encode(ids)), ids)


def test_damaged_block_is_noticed():
    record = bytearray(idcoder.encode(np.arange(5000) % 700))
    record[-200] ^= 255
    with pytest.raises(ValueError):
        idcoder.decode(bytes(record))


def test_token_files_hold_all_documents_in_order(spark, docs, texts, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenfiles.write_tokens(docs, path, scratch)
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    expected, start = [], 0
    for i, t in sorted(texts, key=lambda r: r[0]):
        ids = [*library.encode(t or "", add_special_tokens=False).ids, 2]
        expected.append((i, start, np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert sorted((r.doc_id, r.start, bytes(r.ids)) for r in tokenfiles.read_tokens(spark, scratch).collect()) == expected


def test_part_files_are_ordered_by_number(spark):
    paths = [f"file:/part-7/part-{n:05d}-1f-c000.txt" for n in (3, 10001, 99999, 100000, 100010)]
    rows = spark.createDataFrame([(p,) for p in reversed(paths)], "path string")
    assert [r.path for r in rows.orderBy(tokenfiles.part_number("path")).collect()] == paths
