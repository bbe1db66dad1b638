"""Packed sequences: whole documents, no gaps, and the plan of a packer that fills one sequence after another."""

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from shopfloor.llm import packing


def one_by_one(lengths, size):
    """Best-two-fit over a plain list of lengths."""
    left, packed = sorted(lengths, reverse=True), []
    while left:
        own, room = [], size
        for length in list(left):
            if length <= room:
                own.append(length)
                left.remove(length)
                room -= length
        if room and len(own) > 1:
            room += own[-1]
            pairs = [(a + b, a, b) for i, a in enumerate(left) for b in left[i + 1 :] if own[-1] < a + b <= room]
            if pairs:
                _, a, b = max(pairs)
                left.remove(a)
                left.remove(b)
                left = sorted([*left, own.pop()], reverse=True)
                own += [a, b]
        packed.append(sorted(own, reverse=True))
    return packed


def planned(slots):
    found = defaultdict(list)
    for slot in slots:
        for turn in range(slot.times):
            found[slot.sequence + turn] += [slot.length] * slot.copies
    return [found[i] for i in range(len(found))]


@pytest.mark.parametrize("seed", range(12))
def test_plan_equals_packing_one_by_one(seed):
    rng = np.random.default_rng(seed)
    size = int(rng.integers(5, 60))
    lengths = rng.integers(1, int(rng.integers(2, size + 2)), int(rng.integers(0, 150))).tolist()
    assert planned(packing.plan_sequences(Counter(lengths), size)) == one_by_one(lengths, size)


@pytest.mark.parametrize("size", [16, 1024])
def test_pieces_hold_all_tokens_and_fill_sequences_without_gaps(spark, docs, texts, size):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    extra = [(None, "no id <|endoftext|>"), (None, None), (900, "word, word  \n two " * 9000)]
    rows = spark.createDataFrame([(i, t, 1, 2) for i, t in texts + extra], "doc_id bigint, text string, part int, nth int")
    found = packing.pack_documents(rows, path, size).collect()
    expected = []
    for i, t in texts + extra:
        ids = np.array([*library.encode(t or "", add_special_tokens=False).ids, 2], "<u4")
        cuts = [0, *range((len(ids) - 1) % size + 1, len(ids) + 1, size)]
        expected += [(i or -1, k, a, b - a, ids[a:b].tobytes()) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    assert sorted((r.doc_id or -1, r.piece, r.start, r.length, bytes(r.ids)) for r in found) == sorted(expected)
    sequences = defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        ends = np.cumsum([length for _, length in sorted(parts)])
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= size
    assert len(sequences) == len(one_by_one([r.length for r in found], size))


def test_no_documents_need_no_sequence(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert packing.pack_documents(spark.createDataFrame([], "doc_id bigint, text string"), path).count() == 0
