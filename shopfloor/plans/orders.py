"""Order jobs: loading orders with their details, and what is bought together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from shopfloor.operators import reports as rep
from shopfloor.operators.integrity import quarantine_rows
from shopfloor.operators.units import checked_rows, unit_outcomes, unloaded_parents
from shopfloor.schema import SPECS
from shopfloor.session import new_output_dir
from shopfloor.sources.tables import empty_table, read_table, read_tables, write_table

SALES_TABLES = ("store_orders", "order_items", "payments")


def insert_orders_with_details(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load the stored orders into empty sales tables, each with its lines and payments or not at all.

    Returns what became of each order.  Writes the three filled tables, the
    ``violating_rows`` of refused orders with the rule that each breaks, and
    the lines and payments that belong to no order as ``orderless_<table>``.
    """
    out = out or new_output_dir(spark, "insert_orders_with_details")
    db = read_tables(spark, root, [*SALES_TABLES, "customers", "stores", "products"])
    checked = {name: write_table(checked_rows(db, name, "store_orders"), out, f"checked_{name}") for name in SALES_TABLES}
    outcomes = unit_outcomes(checked, "store_orders", "order_id").withColumnRenamed("order_items", "lines")
    outcomes = write_table(outcomes, out, "outcomes")
    left_out = write_table(unloaded_parents(checked, outcomes, "store_orders", "order_id"), out, "orders_left_out")
    unknown = left_out.where("NOT stored")
    for name, rows in checked.items():
        named = rows.where("order_id IS NOT NULL")
        fitting = named.join(left_out, "order_id", "left_anti").select(SPECS[name].column_names)
        write_table(empty_table(spark, name).unionByName(fitting), out, name)
        if name != "store_orders":
            orderless = rows.join(unknown, "order_id", "left_semi").unionByName(rows.where("order_id IS NULL"))
            write_table(orderless.select(SPECS[name].column_names), out, f"orderless_{name}")
    of_orders = {name: rows.where("order_id IS NOT NULL").join(unknown, "order_id", "left_anti") for name, rows in checked.items()}
    broken = [quarantine_rows(name, rows) for name, rows in of_orders.items()]
    write_table(reduce(DataFrame.unionByName, broken).drop("copies"), out, "violating_rows")
    return outcomes


INSERT_ORDERS_WITH_DETAILS_SQL = """
WITH o AS (
  SELECT order_id, CAST(COALESCE(total_amount < 0, FALSE)
    OR (customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers))
    OR (store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM stores)) AS INT) AS bad
  FROM store_orders),
i AS (
  SELECT order_id, COUNT(*) AS n, SUM(CAST(COALESCE(quantity < 1, FALSE) OR COALESCE(price < 0, FALSE)
    OR (product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products)) AS INT)) AS bad
  FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id),
p AS (
  SELECT order_id, COUNT(*) AS n, SUM(CAST(COALESCE(amount < 0, FALSE) OR payment_method IS NULL
    OR LENGTH(payment_method) > 50 OR payment_date IS NULL AS INT)) AS bad
  FROM (SELECT DISTINCT * FROM payments) GROUP BY order_id)
SELECT o.order_id,
       CASE WHEN o.bad + COALESCE(i.bad, 0) + COALESCE(p.bad, 0) > 0 THEN 'rejected' ELSE 'inserted' END AS status,
       COALESCE(i.n, 0) AS lines, COALESCE(p.n, 0) AS payments,
       CAST(o.bad + COALESCE(i.bad, 0) + COALESCE(p.bad, 0) AS BIGINT) AS violating_rows
FROM o LEFT JOIN i ON i.order_id = o.order_id LEFT JOIN p ON p.order_id = o.order_id
"""


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    return rep.bought_together(read_table(spark, root, "order_items"))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
n AS (SELECT product_id, COUNT(*) AS n FROM b GROUP BY product_id),
t AS (
  SELECT x.product_id AS product_a, y.product_id AS product_b, COUNT(*) AS orders_together
  FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY ALL)
SELECT product_a, product_b, orders_together,
       CAST(orders_together AS DOUBLE) * (SELECT COUNT(DISTINCT order_id) FROM b) / (CAST(na.n AS DOUBLE) * nb.n) AS lift
FROM t JOIN n na ON na.product_id = product_a JOIN n nb ON nb.product_id = product_b
"""
