"""Suffix arrays, common prefixes and removed passages against plain versions."""

import hashlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shopfloor.llm import repeats
from shopfloor.llm.repeats import remove_repeats
from shopfloor.llm.suffixes import common_prefixes, suffix_array
from tests.llm.conftest import invented


@settings(max_examples=300, deadline=None)
@given(st.one_of(st.text("ab", min_size=1, max_size=60), st.text("abcd", min_size=1, max_size=40).map(lambda x: x * 3)))
def test_suffix_order_and_common_prefixes(text):
    data = text.encode()
    order = suffix_array(np.frombuffer(data, np.uint8))
    expected = sorted(range(len(data)), key=lambda i: data[i:])
    assert order.tolist() == expected

    def shared(a, b):
        return next((k for k, (x, y) in enumerate(zip(data[a:], data[b:])) if x != y), len(data) - max(a, b))

    assert common_prefixes(np.frombuffer(data, np.uint8), order).tolist() == [0] + [shared(a, b) for a, b in zip(expected, expected[1:])]


@pytest.mark.parametrize("shard_bytes", [repeats.SHARD_BYTES, 3000])
def test_removed_passages(docs, texts, monkeypatch, shard_bytes):
    monkeypatch.setattr(repeats, "SHARD_BYTES", shard_bytes)
    length = 200
    starts = Counter()
    data = [(i, (t or "").encode()) for i, t in texts]
    for _, t in data:
        starts.update(t[k : k + length] for k in range(len(t) - length + 1))
    expected = []
    for i, t in data:
        gone = np.zeros(len(t) + 1, int)
        for k in range(len(t) - length + 1):
            if starts[t[k : k + length]] > 1:
                gone[k] += 1
                gone[k + length] -= 1
        gone = np.cumsum(gone)[: len(t)] > 0
        kept = np.frombuffer(t, np.uint8)[~gone].tobytes()
        runs = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        expected.append((i, len(t), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest()))
    assert sorted(map(tuple, remove_repeats(docs).collect())) == sorted(expected)


def test_a_common_footer_is_not_gathered(spark, monkeypatch):
    limit = 20_000

    def bounded(data):
        assert len(data) < 5 * limit
        return suffix_array(data)

    monkeypatch.setattr(repeats, "SHARD_BYTES", limit)
    monkeypatch.setattr(repeats, "suffix_array", bounded)
    footer = "|" + invented(7, 80)[:299]
    rows = [(i, invented(1000 + i, 40) + chr(0x4E00 + i) + footer) for i in range(900)]
    found = remove_repeats(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    # The last byte of the sign before the footer is the same in every 64th text.
    assert {(r.n_removed, r.n_spans) for r in found} == {(301, 1)} and len(found) == 900
