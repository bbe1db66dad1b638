"""Fill-in-the-middle examples against a plain cut of the unit list, and exact restoration."""

import hashlib
import random
import re

import numpy as np
import pytest

from shopfloor.llm import boundaries, infilling


def plain_example(doc_id, text):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    first, last = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(part) for part in (units[:first], units[first:last], units[last:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return doc_id, len(units), "plain", None, None, text
    if h[3] % 100 < 20:
        return doc_id, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_match_plain_cuts_and_restore_the_text(spark, docs, texts):
    rng = random.Random(3)
    odd = ["a<P>b", "<M>", "< P>", "\n\n", "x" * 70000, "é" * 65536, ("ab " * 40000) + "z", None]
    odd += ["".join(rng.choices("abZ [@`{é一\U0001f600<>PSM", k=rng.randint(0, 30))) for _ in range(500)]
    rows = [(i, t, "n", 7) for i, t in texts + [(None, "no id")] + list(enumerate(odd, 1000))]
    found = infilling.fill_in_middle(spark.createDataFrame(rows, "doc_id bigint, text string, form string, first int"))
    got = found.withColumn("restored", infilling.restored_text("output", "form")).collect()
    key = lambda r: (r[0] or -1, r[5])
    assert sorted((tuple(r)[:6] for r in got), key=key) == sorted((plain_example(i, t) for i, t, _, _ in rows), key=key)
    assert sorted((r.doc_id or -1, r.restored) for r in got) == sorted((i or -1, t or "") for i, t, _, _ in rows)
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_no_documents_give_no_examples(spark):
    assert infilling.fill_in_middle(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


@pytest.mark.parametrize("kind", ["ArrayContainer", "BitmapContainer", "RunContainer"])
def test_every_container_selects_each_offset(kind):
    rng = np.random.default_rng(1)
    low = {
        "ArrayContainer": np.unique(rng.integers(0, 65536, 900)),
        "BitmapContainer": np.flatnonzero(rng.random(65536) < 0.5),
        "RunContainer": np.flatnonzero(np.arange(65536) % 5000 > 20),
    }[kind]
    made = boundaries.container(low)
    assert type(made).__name__ == kind
    assert [made.select(i) for i in range(len(low))] == low.tolist()
