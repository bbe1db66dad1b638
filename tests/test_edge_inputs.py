"""Inputs at the edge of what the rules allow, made up for these tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.functions.expr import parse_integer_cell, parse_money_cell
from shopfloor.operators import approx, mutations


def test_cells_that_end_in_a_newline_do_not_convert(spark):
    cells = spark.createDataFrame([("5\n",), ("5.0",)], "cell string")
    rows = cells.select(parse_integer_cell("cell", T.IntegerType()), parse_money_cell("cell")).collect()
    assert [r[0] for r in rows] == [None, 5] and [r[1] is None for r in rows] == [True, False]


def test_shipments_check_only_the_products_they_update(spark):
    products = spark.createDataFrame([(1, -5), (2, 3), (3, None)], "product_id bigint, stock int")
    shipments = spark.createDataFrame([(1, 2, 4, dt.date(2025, 1, 1))], "shipment_id bigint, product_id bigint, quantity int, shipment_date date")
    flagged = products.join(shipments.groupBy("product_id").agg(F.sum("quantity").alias("n")), "product_id", "left")
    flagged = flagged.withColumn("_new_stock", F.col("stock").cast("bigint") + F.col("n"))
    updated = mutations.checked_stock_update(flagged, products.columns)
    assert sorted(map(tuple, updated.collect())) == [(1, -5), (2, 7), (3, None)]
    with pytest.raises(mutations.RuleViolation):
        mutations.checked_stock_update(flagged.withColumn("_new_stock", F.lit(-1)), products.columns)


def test_distinct_customers_by_month(spark):
    orders = spark.createDataFrame(
        [(1, dt.date(2025, 1, 1 + i % 9), i % 700) for i in range(2000)] + [(2, dt.date(2025, 1, 1), None)],
        "store_id bigint, order_date date, customer_id bigint",
    )
    counts = {r.store_id: r.approx_customers for r in approx.approx_customers_by_store_month(orders).collect()}
    assert counts[2] == 0 and abs(counts[1] - 700) < 7
