"""Order-dependent jobs agree with a plain one-row-at-a-time walk."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

import models
from helpers import data_root
from shopfloor.plans import imports, stock


@pytest.fixture(params=["sf0.01", "odd"])
def root(request):
    return str(data_root() / request.param)


def test_workbook_import_matches_walk(spark, root):
    expected, _ = models.run(root)
    got = {r.workbook: (r.status, r.lines, r.lines_loaded) for r in imports.import_order_item_workbooks(spark, root).collect()}
    assert got == expected


def test_sequential_stock_calls_match_walk(spark, root):
    con = duckdb.connect()
    stock_now = dict(con.execute(f"SELECT product_id, stock FROM read_parquet('{root}/products.parquet')").fetchall())
    calls = con.execute(f"SELECT shipment_id, product_id, quantity FROM read_parquet('{root}/shipments.parquet') ORDER BY 1").fetchall()
    for _, pid, q in calls:
        if pid not in stock_now or stock_now[pid] is None:
            continue
        if q is None:
            stock_now[pid] = None
        elif stock_now[pid] + q >= 0:
            stock_now[pid] += q
    got = {r.product_id: r.stock for r in stock.add_product_stock_sequential(spark, root).collect()}
    assert got == stock_now
