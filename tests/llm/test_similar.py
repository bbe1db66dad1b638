"""The similarity join against a comparison of all pairs."""

import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from shopfloor.llm import similar
from shopfloor.llm.similar import drop_similar, similar_documents


def shingles(text: str | None, words: int) -> frozenset:
    found = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    return frozenset(tuple(found[k : k + words]) for k in range(max(1, len(found) - words + 1))) if found else frozenset()


def all_pairs(rows, words: int, percent: int) -> dict:
    sets = {i: shingles(t, words) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in itertools.combinations(sorted(sets), 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= percent * len(sets[a] | sets[b]):
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {i: (len(s), find(i)) for i, s in sets.items()}


@pytest.mark.parametrize("words,percent", [(4, 85), (5, 80), (2, 95)])
def test_components_match_a_comparison_of_all_pairs(docs, texts, words, percent):
    got = [tuple(r) for r in similar_documents(docs, words, percent).collect()]
    expected = all_pairs(texts, words, percent)
    assert len(got) == len(texts)
    assert {i: (n, c) for i, n, c in got} == expected


def test_one_document_of_each_group_stays(docs, texts):
    kept = drop_similar(docs)
    expected = all_pairs(texts, 5, 80)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, (_, c) in expected.items() if i == c}


def test_empty_table(docs):
    assert similar_documents(docs.limit(0)).count() == 0


def test_shortened_copies_and_popular_edits(spark):
    """Copies that lack words, share edits of each other or both, made up around one text."""
    rng = random.Random(5)
    base = [f"word{k}" for k in range(110)]
    rows = []
    for i in range(160):
        words = list(base)
        for k in rng.sample(range(0, 110, 9), rng.randint(0, 5)):
            words[k] = f"edit{k}x{rng.randint(0, 2)}"  # few choices, so that edits recur
        cut = rng.choice([0, 0, 3, 8, 15, 25])
        start = rng.choice([0, len(words) - cut])
        del words[start : start + cut]
        rows.append((i, " ".join(words)))
    found = similar_documents(spark.createDataFrame(rows, "doc_id bigint, text string"), 4, 85).collect()
    assert {i: (n, c) for i, n, c in found} == all_pairs(rows, 4, 85)


@pytest.mark.parametrize("seed", range(6))
def test_small_neighbourhoods_are_compared_whole(seed):
    rng = np.random.default_rng(seed)
    hub, nodes = set(range(60)), []
    for centre in (set(range(40, 110)), set(range(200, 260)), set(range(60))):
        nodes += [centre - set(rng.choice(60, 6).tolist()) | set(rng.choice(300, 4).tolist()) for _ in range(rng.integers(1, 9))]
    rows = [{"node": i, "size": len(n), "diff": [x - 500 for x in n - hub] + list(hub - n)} for i, n in enumerate(nodes)]
    schema = pa.schema([("node", pa.int64()), ("size", pa.int64()), ("diff", pa.list_(pa.int32()))])
    found = similar._close_nodes(80)(pa.Table.from_pylist(rows, schema)).to_pylist()

    def groups(links):
        root = list(range(len(nodes)))
        for a, b in links:
            root = [min(root[a], root[b]) if r in (root[a], root[b]) else r for r in root]
        return root

    pairs = itertools.combinations(range(len(nodes)), 2)
    assert groups((r["a"], r["b"]) for r in found) == groups(
        (a, b) for a, b in pairs if 100 * len(nodes[a] & nodes[b]) >= 80 * len(nodes[a] | nodes[b])
    )
    assert len(found) < len(nodes)


def test_a_node_unlike_all_others_links_with_none():
    alone = pa.table({"node": [1, 2], "size": [9, 9], "diff": pa.array([[1, 2, 3, 4, 5, 6], [6, 7, 8, 9, 10, 11]], pa.list_(pa.int32()))})
    assert similar._close_nodes(80)(alone).num_rows == 0


def test_small_and_large_neighbourhoods_connect_alike(docs, monkeypatch):
    expected = sorted(map(tuple, similar_documents(docs).collect()))
    monkeypatch.setattr(similar, "FEW_NODES", 2)
    assert sorted(map(tuple, similar_documents(docs).collect())) == expected
