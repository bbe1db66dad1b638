"""Batches of order lines against a plain walk over lines made up for the test."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest

from shopfloor.plans import stock
from shopfloor.schema import SPECS
from shopfloor.sources.tables import read_table, write_table

STOCK = {1: 10, 2: 5, 3: None, 4: 0, 5: 7}
FILLED = [(1, 1, 1, 4, 2), (2, 1, 1, 6, 2), (3, 1, 3, 900, None), (4, None, None, 1, 1), (1, 1, 1, 4, 2)]
SHORT = [(5, 1, 2, 3, 1), (6, 1, 2, 3, 1)]
BAD = [(7, 1, 5, None, 1), (8, 1, 5, 0, 1), (9, 1, 5, 1, -1), (10, 99, 5, 1, 1), (11, 1, 99, 1, 1), (12, 1, 5, 7, 0)]


def walk(lines):
    """Stock after the lines, and those that failed the first batch."""
    lines = set(lines)
    good = {x for x in lines if x[3] and x[3] > 0 and (x[4] is None or x[4] >= 0) and x[1] in (1, None) and x[2] in (*STOCK, None)}
    asked = defaultdict(int)
    for line in good:
        asked[line[2]] += line[3]
    fits = {x for x in good if STOCK.get(x[2]) is None or asked[x[2]] <= STOCK[x[2]]}
    left = dict(STOCK)
    for line in fits:
        if left.get(line[2]) is not None:
            left[line[2]] -= line[3]
    return left, {x[0] for x in lines - fits}


@pytest.mark.parametrize("lines", [FILLED, FILLED + SHORT, FILLED + BAD, FILLED + SHORT + BAD, []])
def test_batches_match_a_plain_walk(spark, scratch, lines):
    money = lambda v: None if v is None else Decimal(v)
    rows = {
        "products": [(p, "n", "c", Decimal(1), s, None) for p, s in STOCK.items()],
        "store_orders": [(1, None, None, dt.date(2025, 1, 1), None)],
        "order_items": [(*x[:4], money(x[4])) for x in lines],
    }
    for name, content in rows.items():
        write_table(spark.createDataFrame(content, SPECS[name].schema), scratch, name)
    report = stock.place_order_items(spark, scratch, f"{scratch}/out").collect()
    left, failing = walk(lines)
    assert {r.product_id: r.stock_after for r in report} == left
    written = lambda name: spark.read.parquet(f"{scratch}/out/{name}.parquet").collect()
    assert {r.order_item_id for r in written("failing_lines")} == failing
    assert [r.status for r in sorted(written("batches"))] == (["failed", "placed"] if failing else ["placed"])
    assert {r.product_id: r.stock for r in read_table(spark, f"{scratch}/out", "products").collect()} == left
    assert {r.order_item_id for r in written("order_items")} == {x[0] for x in lines} - failing
