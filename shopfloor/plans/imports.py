"""Order-line import jobs over decoded workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.operators import imports as imp
from shopfloor.operators.relations import distinct_rows
from shopfloor.session import new_output_dir
from shopfloor.sources.tables import read_table, write_table


def conform_import_cells(spark: SparkSession, root: str) -> DataFrame:
    return imp.conform_cells(read_table(spark, root, "order_item_imports"))


def load_import_lines_ignore_conflicts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Add converted lines whose key is new; the first of a repeated new key wins.

    Writes ``order_items`` with the added lines appended and returns the
    added lines.  Running it on its own output adds nothing.
    """
    out = out or new_output_dir(spark, "load_import_lines_ignore_conflicts")
    items = read_table(spark, root, "order_items")
    added = write_table(imp.new_lines_ignoring_conflicts(conform_import_cells(spark, root), items), out, "added_lines")
    write_table(items.unionByName(added.select(*items.columns)), out, "order_items")
    return added


def import_order_item_workbooks(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load workbooks one at a time in name order, all or nothing, checking
    stock line by line; writes order_items, products and the outcomes."""
    out = out or new_output_dir(spark, "import_order_item_workbooks")
    items = read_table(spark, root, "order_items")
    products = read_table(spark, root, "products")
    conformed = write_table(conform_import_cells(spark, root), out, "conformed_imports")
    outcome, loaded = imp.import_workbooks(conformed, items, read_table(spark, root, "store_orders"), products)
    outcome = write_table(outcome, out, "workbook_outcomes")
    loaded = write_table(loaded, out, "loaded_lines")
    write_table(items.unionByName(loaded.select(*items.columns)), out, "order_items")
    taken = loaded.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(F.sum("quantity").alias("_q"))
    new_products = products.join(taken, "product_id", "left").withColumn(
        "stock", (F.col("stock") - F.coalesce(F.col("_q"), F.lit(0))).cast("int")
    ).select(*products.columns)
    write_table(new_products, out, "products")
    return outcome.select("workbook", "status", "lines", "lines_loaded")


_CELL = "NULLIF(trim({c}), '')"

CONFORM_IMPORT_CELLS_SQL = """
WITH r AS (SELECT DISTINCT * FROM order_item_imports),
t AS (SELECT workbook, sheet_row,
        NULLIF(trim(order_item_id), '') AS a, NULLIF(trim(order_id), '') AS b, NULLIF(trim(product_id), '') AS c,
        NULLIF(trim(quantity), '') AS d, NULLIF(trim(price), '') AS e FROM r),
v AS (SELECT *,
        CASE WHEN regexp_full_match(a, '[+-]?[0-9]+(\\.0*)?') THEN TRY_CAST(regexp_extract(a, '^[+-]?[0-9]+') AS BIGINT) END AS va,
        CASE WHEN regexp_full_match(b, '[+-]?[0-9]+(\\.0*)?') THEN TRY_CAST(regexp_extract(b, '^[+-]?[0-9]+') AS BIGINT) END AS vb,
        CASE WHEN regexp_full_match(c, '[+-]?[0-9]+(\\.0*)?') THEN TRY_CAST(regexp_extract(c, '^[+-]?[0-9]+') AS BIGINT) END AS vc,
        CASE WHEN regexp_full_match(d, '[+-]?[0-9]+(\\.0*)?') THEN TRY_CAST(regexp_extract(d, '^[+-]?[0-9]+') AS INTEGER) END AS vd,
        CASE WHEN regexp_full_match(e, '[+-]?[0-9]+(\\.[0-9]*)?')
             THEN TRY_CAST(TRY_CAST(regexp_extract(e, '^[+-]?[0-9]+(\\.[0-9]{0,3})?') AS DECIMAL(38,3)) AS DECIMAL(10,2)) END AS ve
      FROM t)
SELECT workbook, sheet_row, va AS order_item_id, vb AS order_id, vc AS product_id, vd AS quantity, ve AS price,
       CASE WHEN a IS NOT NULL AND va IS NULL THEN 'order_item_id'
            WHEN b IS NOT NULL AND vb IS NULL THEN 'order_id'
            WHEN c IS NOT NULL AND vc IS NULL THEN 'product_id'
            WHEN d IS NOT NULL AND vd IS NULL THEN 'quantity'
            WHEN e IS NOT NULL AND ve IS NULL THEN 'price' END AS error
FROM v
"""

LOAD_IMPORT_LINES_IGNORE_CONFLICTS_SQL = (
    "WITH c AS (" + CONFORM_IMPORT_CELLS_SQL.replace("WITH r AS", "WITH r0 AS", 1).replace("FROM r)", "FROM r0)", 1)
    + """),
k AS (SELECT * FROM c WHERE error IS NULL AND order_item_id IS NOT NULL
      AND order_item_id NOT IN (SELECT order_item_id FROM order_items WHERE order_item_id IS NOT NULL)),
f AS (SELECT *, row_number() OVER (PARTITION BY order_item_id ORDER BY workbook, sheet_row) AS rn FROM k)
SELECT order_item_id, order_id, product_id, quantity, price, workbook, sheet_row FROM f WHERE rn = 1
"""
)
