"""Stock control jobs: shortfalls, daily history, sequential adjustments, batches of order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.operators import inventory as inv
from shopfloor.operators.relations import distinct_keyed_rows, distinct_rows
from shopfloor.session import new_output_dir
from shopfloor.sources.tables import empty_table, read_table, write_table


def stock_shortfall_lines(spark: SparkSession, root: str) -> DataFrame:
    lines = distinct_rows(read_table(spark, root, "order_items"))
    return inv.stock_shortfall(lines, read_table(spark, root, "products"))


def daily_stock_history(spark: SparkSession, root: str) -> DataFrame:
    """What each product received, sold and had left on every day on which it moved."""
    lines = distinct_rows(read_table(spark, root, "order_items"))
    products, shipments, orders = (read_table(spark, root, name) for name in ("products", "shipments", "store_orders"))
    return inv.daily_stock(products, shipments, lines, orders)


DAILY_STOCK_HISTORY_SQL = """
WITH moves AS (
  SELECT product_id, shipment_date AS day, quantity AS received, 0 AS sold FROM shipments
  UNION ALL
  SELECT i.product_id, o.order_date, 0, i.quantity
  FROM (SELECT DISTINCT * FROM order_items) i JOIN store_orders o ON o.order_id = i.order_id),
days AS (
  SELECT product_id, day, SUM(received) AS received, SUM(sold) AS sold FROM moves
  WHERE day IS NOT NULL AND received IS NOT NULL AND sold IS NOT NULL GROUP BY product_id, day)
SELECT d.product_id, d.day, CAST(d.received AS BIGINT), CAST(d.sold AS BIGINT),
       CAST(p.stock - COALESCE((SELECT SUM(l.received - l.sold) FROM days l
                                WHERE l.product_id = d.product_id AND l.day > d.day), 0) AS BIGINT) AS closing_stock
FROM days d JOIN products p ON p.product_id = d.product_id
"""


def add_product_stock_sequential(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply each shipment as one signed stock call, in shipment_id order.

    A call that would take stock below 0 fails alone and later calls still
    apply.  A NULL quantity makes the stock NULL, and NULL stock stays NULL.
    Writes the new products table and the failed calls.
    """
    out = out or new_output_dir(spark, "add_product_stock_sequential")
    products = read_table(spark, root, "products")
    calls = read_table(spark, root, "shipments").join(products.select("product_id"), "product_id", "left_semi")
    first_null = calls.where(F.col("quantity").isNull()).groupBy("product_id").agg(
        F.min("shipment_id").alias("_first_null")
    )
    counted = (
        calls.join(first_null, "product_id", "left")
        .where(F.col("_first_null").isNull() | (F.col("shipment_id") < F.col("_first_null")))
        .join(products.where(F.col("stock").isNotNull()).select("product_id"), "product_id", "left_semi")
    )
    units = counted.select(
        F.col("shipment_id").alias("unit_rank"),
        F.col("product_id").alias("resource"),
        F.lit(0).alias("line_order"),
        (-F.col("quantity").cast("bigint")).alias("demand"),
    )
    status = inv.admit_in_order(units, products.select(F.col("product_id").alias("resource"), "stock"))
    status = write_table(status, out, "call_status")
    failed = units.join(status.where(F.col("status") == inv.REJECTED), "unit_rank", "left_semi")
    write_table(
        failed.select(
            F.col("unit_rank").alias("shipment_id"), F.col("resource").alias("product_id"), (-F.col("demand")).alias("quantity")
        ),
        out,
        "failed_calls",
    )
    left = inv.remaining_stock(products, units, status).join(first_null, "product_id", "left")
    new_stock = F.when(F.col("_first_null").isNotNull(), F.lit(None)).otherwise(F.col("_left")).cast("int")
    new = left.withColumn("stock", new_stock).select(*products.columns)
    return write_table(new, out, "products")


def place_order_items(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Place the stored order lines as one batch, then, if that fails, those that can be filled as a second.

    A batch is all or nothing: one bad line, or one product that the lines
    together ask too much of, leaves order lines and stock as they were.
    Repeated rows are one line.  Returns what each product had, gave and has
    left.  Writes the placed lines as ``order_items``, the reduced
    ``products``, the outcome of each batch and the lines that failed the
    first, each with its reason.
    """
    out = out or new_output_dir(spark, "place_order_items")
    products = read_table(spark, root, "products")
    lines = distinct_keyed_rows(read_table(spark, root, "order_items"), "order_item_id")
    checked = write_table(inv.checked_lines(lines, read_table(spark, root, "store_orders"), products), out, "checked_lines")
    write_table(checked.where("reason IS NOT NULL"), out, "failing_lines")
    counts = checked.agg(F.count("*").alias("lines"), F.count("reason").alias("failing_lines")).first()
    batches = [(1, "failed" if counts.failing_lines else "placed", counts.lines, counts.failing_lines)]
    if counts.failing_lines:
        batches.append((2, "placed", counts.lines - counts.failing_lines, 0))
    write_table(spark.createDataFrame(batches, "batch int, status string, lines bigint, failing_lines bigint"), out, "batches")
    # Without the failing lines no product is short, so the second batch always goes through.
    placed = checked.where("reason IS NULL").select(lines.columns)
    placed = write_table(empty_table(spark, "order_items").unionByName(placed), out, "order_items")
    report = inv.stock_after_lines(products, placed)
    write_table(report.withColumn("stock", F.col("stock_after")).select(products.columns), out, "products")
    return report.select("product_id", F.col("stock").alias("stock_before"), "lines_placed", "quantity_placed", "stock_after")


PLACE_ORDER_ITEMS_SQL = """
WITH good AS (
  SELECT * FROM (SELECT DISTINCT * FROM order_items)
  WHERE quantity >= 1 AND (price IS NULL OR price >= 0)
    AND (order_id IS NULL OR order_id IN (SELECT order_id FROM store_orders WHERE order_id IS NOT NULL))
    AND (product_id IS NULL OR product_id IN (SELECT product_id FROM products WHERE product_id IS NOT NULL))),
asked AS (SELECT product_id, COUNT(*) AS n, SUM(quantity) AS q FROM good GROUP BY product_id)
SELECT p.product_id, p.stock AS stock_before,
       CASE WHEN a.q > p.stock THEN 0 ELSE COALESCE(a.n, 0) END AS lines_placed,
       CASE WHEN a.q > p.stock THEN 0 ELSE CAST(COALESCE(a.q, 0) AS BIGINT) END AS quantity_placed,
       CAST(CASE WHEN a.q > p.stock THEN p.stock ELSE p.stock - COALESCE(a.q, 0) END AS INT) AS stock_after
FROM products p LEFT JOIN asked a ON a.product_id = p.product_id
"""

STOCK_SHORTFALL_LINES_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_items),
r AS (
  SELECT l.order_item_id, l.product_id, l.quantity, p.stock,
         CAST(COALESCE(SUM(l.quantity) OVER (PARTITION BY l.product_id ORDER BY l.order_item_id
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS BIGINT) AS running_quantity
  FROM l LEFT JOIN products p ON p.product_id = l.product_id)
SELECT order_item_id, product_id, quantity, stock, running_quantity,
       CASE WHEN quantity IS NULL THEN 'null quantity' ELSE 'short' END AS reason
FROM r WHERE quantity IS NULL OR (stock IS NOT NULL AND running_quantity > stock)
"""
