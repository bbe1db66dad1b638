"""Table maintenance jobs: updates, deletes with their cascades, rebuilds.

Each job reads the current tables under ``root``, writes the changed tables
to a new folder under the shared job folder (or ``out``), and returns a
DataFrame read back from what it wrote.  Source folders are never written.
A job that finds a rule violation raises before writing its tables.
"""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.functions.expr import MONEY, month_label
from shopfloor.operators import mutations as mut
from shopfloor.operators.ids import assign_ids, next_id_base
from shopfloor.schema import RETAIL_TABLES, SPECS
from shopfloor.session import new_output_dir
from shopfloor.sources.tables import (
    cluster_table,
    create_tables,
    describe_tables,
    empty_table,
    read_table,
    read_tables,
    table_exists,
    table_path,
    write_table,
)

AS_OF = date(2025, 12, 31)


def _out(spark: SparkSession, job: str, out: str | None) -> str:
    return out or new_output_dir(spark, job)


def _counts(name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    b = before.agg(F.count(F.lit(1)).alias("rows_before"))
    a = after.agg(F.count(F.lit(1)).alias("rows_after"))
    return b.join(a, how="inner").select(
        F.lit(name).alias("table_name"),
        "rows_before",
        (F.col("rows_before") - F.col("rows_after")).alias("rows_removed"),
        "rows_after",
    )


def _union(frames):
    return reduce(lambda x, y: x.unionByName(y), frames)


# --- updates ----------------------------------------------------------------


def reprice_category(
    spark: SparkSession, root: str, category: str = "Electronics", factor: str = "1.10", out: str | None = None
) -> DataFrame:
    """Multiply one category's prices; a price beyond decimal(10,2) fails the write."""
    products = read_table(spark, root, "products")
    return write_table(mut.reprice_category(products, category, Decimal(factor)), _out(spark, "reprice_category", out), "products")


def price_change_report(spark: SparkSession, root: str, category: str = "Electronics", factor: str = "1.10") -> DataFrame:
    """Before and after prices of every product the repricing changes."""
    before = read_table(spark, root, "products")
    after = mut.reprice_category(before, category, Decimal(factor))
    return mut.change_report(before, after, "product_id", "price")


def raise_tenured_salaries(
    spark: SparkSession, root: str, as_of: date = AS_OF, years: int = 5, factor: str = "1.05", out: str | None = None
) -> DataFrame:
    employees = read_table(spark, root, "employees")
    new = mut.raise_tenured_salaries(employees, F.lit(as_of), years, Decimal(factor))
    return write_table(new, _out(spark, "raise_tenured_salaries", out), "employees")


def apply_shipments_to_stock(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Add every shipped quantity to stock; fails if any stock would leave 0..int."""
    products = read_table(spark, root, "products")
    flagged = mut.apply_shipments(products, read_table(spark, root, "shipments"))
    new = mut.checked_stock_update(flagged, products.columns)
    return write_table(new, _out(spark, "apply_shipments_to_stock", out), "products")


def add_hire_date_column(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    employees = spark.read.parquet(table_path(root, "employees"))
    new = mut.add_column_if_missing(employees, "hire_date", SPECS["employees"].dtype("hire_date"))
    return write_table(new, _out(spark, "add_hire_date_column", out), "employees")


def backfill_hire_dates(spark: SparkSession, root: str, dates: DataFrame, out: str | None = None) -> DataFrame:
    """Set hire dates from ``dates(employee_id, date)`` where they are still NULL."""
    employees = spark.read.parquet(table_path(root, "employees"))
    employees = mut.add_column_if_missing(employees, "hire_date", SPECS["employees"].dtype("hire_date"))
    new = mut.backfill(employees, dates.select("employee_id", F.col(dates.columns[1]).cast("date")), "employee_id", "hire_date")
    return write_table(new, _out(spark, "backfill_hire_dates", out), "employees")


# --- deletes -----------------------------------------------------------------


def _delete_with_cascade(
    spark: SparkSession, root: str, table: str, keys: DataFrame, tables: list[str], out: str
) -> tuple[dict[str, DataFrame], dict[str, DataFrame], dict[str, DataFrame]]:
    """Persist the deleted keys, then write every table the cascade reaches.

    Returns (before, after, removed keys) for the tables in ``tables``.
    """
    db = read_tables(spark, root, tables)
    keys_path = f"{out}/deleted_keys/{table}.parquet"
    keys.write.mode("errorifexists").parquet(keys_path)
    survivors, removed = mut.cascade_delete(db, table, spark.read.parquet(keys_path))
    after = {name: write_table(df, out, name) for name, df in survivors.items()}
    return db, after, removed


def delete_orders_cascade(spark: SparkSession, root: str, as_of: date = AS_OF, out: str | None = None) -> DataFrame:
    """Delete the orders dated after ``as_of`` with their lines and payments."""
    out = _out(spark, "delete_orders_cascade", out)
    orders = read_table(spark, root, "store_orders")
    keys = orders.where(F.col("order_date") > F.lit(as_of)).select("order_id")
    before, after, _ = _delete_with_cascade(spark, root, "store_orders", keys, ["store_orders", "order_items", "payments"], out)
    return _union([_counts(n, before[n], after[n]) for n in ("store_orders", "order_items", "payments")])


def purge_inactive_customers(spark: SparkSession, root: str, as_of: date = AS_OF, years: int = 2, out: str | None = None) -> DataFrame:
    """Delete customers with no order since the cutoff, with their orders,
    lines and payments; a recent order without a customer protects everyone."""
    from shopfloor.operators.relations import inactive_customers

    out = _out(spark, "purge_inactive_customers", out)
    tables = ["customers", "store_orders", "order_items", "payments"]
    customers = read_table(spark, root, "customers")
    keys = inactive_customers(customers, read_table(spark, root, "store_orders"), F.lit(as_of), years).select("customer_id")
    before, after, _ = _delete_with_cascade(spark, root, "customers", keys, tables, out)
    return _union([_counts(n, before[n], after.get(n, before[n])) for n in tables])


def cascade_delete_suppliers(spark: SparkSession, root: str, supplier_ids: DataFrame, out: str | None = None) -> DataFrame:
    """Delete suppliers, their products and those products' lines; list what goes."""
    out = _out(spark, "cascade_delete_suppliers", out)
    tables = ["suppliers", "products", "order_items"]
    _, _, removed = _delete_with_cascade(spark, root, "suppliers", supplier_ids, tables, out)
    return _union(
        [removed[n].select(F.lit(n).alias("table_name"), F.col(SPECS[n].key).alias("row_key")) for n in tables]
    )


def _supplier_product_keys(spark: SparkSession, root: str, supplier_ids: DataFrame) -> DataFrame:
    ids = supplier_ids.select(F.col(supplier_ids.columns[0]).alias("supplier_id")).where(F.col("supplier_id").isNotNull())
    return read_table(spark, root, "products").join(ids.distinct(), "supplier_id").select("product_id", "supplier_id")


def blocked_supplier_deletes(spark: SparkSession, root: str, supplier_ids: DataFrame) -> DataFrame:
    """Shipments naming a product the supplier delete would cascade to."""
    doomed = _supplier_product_keys(spark, root, supplier_ids)
    return read_table(spark, root, "shipments").join(doomed, "product_id").select("shipment_id", "product_id", "supplier_id")


def supplier_delete_with_blocks(spark: SparkSession, root: str, supplier_ids: DataFrame, out: str | None = None) -> DataFrame:
    """Delete suppliers with their cascade unless a shipment blocks it.

    The blocking shipments are written first; the three tables are written
    only when there is none.
    """
    out = _out(spark, "supplier_delete_with_blocks", out)
    blocks = write_table(blocked_supplier_deletes(spark, root, supplier_ids), out, "blocking_shipments")
    blocked = not blocks.isEmpty()
    tables = ["suppliers", "products", "order_items"]
    db = read_tables(spark, root, tables)
    if blocked:
        after = db
    else:
        _, after, _ = _delete_with_cascade(spark, root, "suppliers", supplier_ids, tables, out)
    return _union([_counts(n, db[n], after[n]) for n in tables]).withColumn("blocked", F.lit(blocked))


def close_stores_set_null(spark: SparkSession, root: str, store_ids: tuple[int, ...] = (47, 48), out: str | None = None) -> DataFrame:
    """Delete stores; employees and orders that named them keep their rows
    with an empty store reference.  Lists the changed rows."""
    out = _out(spark, "close_stores_set_null", out)
    db = read_tables(spark, root, ["stores", "employees", "store_orders"])
    keys = spark.createDataFrame([(int(i),) for i in store_ids], "store_id bigint")
    targets = mut.set_null_targets(db, "stores", keys)
    write_table(db["stores"].join(keys, "store_id", "left_anti"), out, "stores")
    for child, (column, _) in targets.items():
        write_table(mut.set_null_on_delete(db[child], column, keys), out, child)
    return _union(
        [hit.select(F.lit(child).alias("table_name"), F.col(SPECS[child].key).alias("row_key")).distinct()
         for child, (_, hit) in targets.items()]
    )


def audit_rows(deleted: DataFrame, audit: DataFrame, as_of: Column) -> DataFrame:
    """Audit rows for deleted employees, numbered after the largest audit id
    in employee_id order; ``hire_date`` is not copied."""
    rows = deleted.select("employee_id", "name", "role", "store_id", "salary", "manager_id")
    numbered = assign_ids(rows, ["employee_id"], next_id_base(audit, "audit_id"), "audit_id")
    return numbered.select(
        "audit_id", "employee_id", "name", "role", "store_id", "salary", "manager_id",
        as_of.cast(SPECS["employee_audit"].dtype("deleted_at")).alias("deleted_at"),
    )


def delete_employees_with_audit(
    spark: SparkSession,
    root: str,
    store_id: int = 12,
    as_of: datetime = datetime(2025, 12, 31, 0, 0, 0),
    out: str | None = None,
) -> DataFrame:
    """Delete one store's employees, audit each one, and make their direct
    reports roots.  Returns the audit rows it appended."""
    out = _out(spark, "delete_employees_with_audit", out)
    employees = read_table(spark, root, "employees")
    audit = read_table(spark, root, "employee_audit") if table_exists(spark, root, "employee_audit") else empty_table(spark, "employee_audit")
    deleted_path = f"{out}/deleted_employees.parquet"
    employees.where(F.col("store_id") == F.lit(store_id)).write.mode("errorifexists").parquet(deleted_path)
    deleted = spark.read.parquet(deleted_path)
    new_audit = write_table(audit_rows(deleted, audit, F.lit(as_of)), out, "employee_audit_added")
    write_table(audit.unionByName(new_audit), out, "employee_audit")
    keep = employees.join(deleted.select("employee_id"), "employee_id", "left_anti")
    write_table(mut.set_null_on_delete(keep, "manager_id", deleted.select("employee_id")), out, "employees")
    return new_audit


def truncate_employee_audit(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Empty the audit table, keeping its schema; the next audit id is 1."""
    audit = read_table(spark, root, "employee_audit")
    return write_table(mut.truncate(audit), _out(spark, "truncate_employee_audit", out), "employee_audit")


def rebuild_monthly_sales(spark: SparkSession, root: str, year: int = 2025, out: str | None = None) -> DataFrame:
    """Replace monthly_sales with one year of order totals per store and month.

    The sum is cast to decimal(10,2) as the table declares; under ANSI mode a
    total that does not fit fails the write, and the old table stays in place.
    """
    orders = read_table(spark, root, "store_orders")
    stores = read_table(spark, root, "stores").select("store_id")
    start = F.make_date(F.lit(year), F.lit(1), F.lit(1))
    in_year = orders.where((F.col("order_date") >= start) & (F.col("order_date") < F.add_months(start, 12)))
    new = (
        in_year.join(stores, "store_id", "left_semi")
        .groupBy("store_id", F.month("order_date").alias("m"))
        .agg(F.sum("total_amount").alias("s"))
        .select("store_id", month_label("m").alias("month"), F.col("s").cast(MONEY).alias("total_sales"))
    )
    return write_table(new, _out(spark, "rebuild_monthly_sales", out), "monthly_sales")


DEDUPLICATED_TABLES = ("customers", "order_items", "payments", "customer_requests", "order_item_imports")


def deduplicate_repeated_rows(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write copies of the raw tables without exact repeated rows."""
    out = _out(spark, "deduplicate_repeated_rows", out)
    parts = []
    for name in DEDUPLICATED_TABLES:
        before = read_table(spark, root, name)
        after = write_table(before.dropDuplicates(), out, name)
        b = before.agg(F.count(F.lit(1)).alias("rows_before"))
        a = after.agg(F.count(F.lit(1)).alias("rows_after"))
        parts.append(
            b.join(a, how="inner").select(
                F.lit(name).alias("table_name"), "rows_before", "rows_after",
                (F.col("rows_before") - F.col("rows_after")).alias("rows_removed"),
            )
        )
    return _union(parts)


def create_retail_tables(spark: SparkSession, root: str) -> DataFrame:
    """Create the missing retail tables under ``root`` typed and empty and
    describe all eleven: one row per column with the table's row count."""
    create_tables(spark, root, RETAIL_TABLES)
    return describe_tables(spark, root, RETAIL_TABLES)


def cluster_orders_by_customer_date(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rewrite store_orders clustered by (customer_id, order_date) and products
    by name, so lookups on those columns skip most files."""
    out = _out(spark, "cluster_orders_by_customer_date", out)
    cluster_table(read_table(spark, root, "products"), ["name"], table_path(out, "products"))
    return cluster_table(read_table(spark, root, "store_orders"), ["customer_id", "order_date"], table_path(out, "store_orders"))


def append_shipments_batch(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Append the shipments table as one batch to an empty shipments table,
    all or nothing, after key, required-column and product checks."""
    out = _out(spark, "append_shipments_batch", out)
    batch = read_table(spark, root, "shipments")
    products = read_table(spark, root, "products").select("product_id").distinct()
    per_key = batch.groupBy("shipment_id").agg(F.count(F.lit(1)).alias("_n"))
    checked = (
        batch.join(per_key, batch["shipment_id"].eqNullSafe(per_key["shipment_id"]), "left")
        .drop(per_key["shipment_id"])
        .join(products.withColumn("_known", F.lit(True)), "product_id", "left")
    )
    bad = (
        F.col("shipment_id").isNull()
        | (F.col("_n") > 1)
        | F.col("product_id").isNull()
        | F.col("_known").isNull()
        | F.col("quantity").isNull()
    )
    violating = write_table(checked.where(bad).select(*batch.columns), out, "violating_shipments")
    stats = batch.agg(F.count(F.lit(1)).alias("batch_rows")).join(
        violating.agg(F.count(F.lit(1)).alias("violating_rows")), how="inner"
    ).first()
    target = empty_table(spark, "shipments")
    appended = stats["violating_rows"] == 0
    write_table(target.unionByName(batch) if appended else target, out, "shipments")
    return spark.createDataFrame(
        [("appended" if appended else "failed", stats["batch_rows"], stats["violating_rows"],
          stats["batch_rows"] if appended else 0)],
        "status string, batch_rows bigint, violating_rows bigint, rows_appended bigint",
    )


def apply_column_defaults(spark: SparkSession, batches: list[DataFrame], as_of: date = AS_OF) -> DataFrame:
    """Give incoming shipment batches the full schema: an omitted date column
    takes ``as_of``, a present one keeps its values, NULL included."""
    return _union([mut.apply_defaults(b, "shipments", F.lit(as_of)) for b in batches])


# Reference SQL (DuckDB dialect) stating what each job above returns.

REPRICE_CATEGORY_SQL = """
SELECT product_id, name, category,
       CASE WHEN category = 'Electronics' THEN CAST(price * 1.10 AS DECIMAL(10,2)) ELSE price END AS price,
       stock, supplier_id
FROM products
"""

PRICE_CHANGE_REPORT_SQL = """
WITH c AS (
  SELECT product_id, price AS price_before, CAST(price * 1.10 AS DECIMAL(10,2)) AS price_after
  FROM products WHERE category = 'Electronics' AND price IS DISTINCT FROM CAST(price * 1.10 AS DECIMAL(10,2)))
SELECT product_id, price_before, price_after, (SELECT COUNT(*) FROM c) AS affected FROM c
"""

RAISE_TENURED_SALARIES_SQL = """
SELECT employee_id, name, role, store_id,
       CASE WHEN hire_date < DATE '2020-12-31' THEN CAST(salary * 1.05 AS DECIMAL(10,2)) ELSE salary END AS salary,
       manager_id, hire_date
FROM employees
"""

APPLY_SHIPMENTS_TO_STOCK_SQL = """
WITH s AS (SELECT product_id, SUM(quantity) AS q FROM shipments WHERE quantity IS NOT NULL GROUP BY product_id)
SELECT p.product_id, p.name, p.category, p.price, CAST(p.stock + COALESCE(s.q, 0) AS INT) AS stock, p.supplier_id
FROM products p LEFT JOIN s ON s.product_id = p.product_id
"""

ADD_HIRE_DATE_COLUMN_SQL = """
SELECT * FROM employees
"""

DELETE_ORDERS_CASCADE_SQL = """
WITH d AS (SELECT order_id FROM store_orders WHERE order_date > DATE '2025-12-31')
SELECT 'store_orders' AS table_name, (SELECT COUNT(*) FROM store_orders) AS rows_before,
       (SELECT COUNT(*) FROM store_orders WHERE order_id IN (SELECT order_id FROM d)) AS rows_removed,
       (SELECT COUNT(*) FROM store_orders WHERE order_id NOT IN (SELECT order_id FROM d)) AS rows_after
UNION ALL
SELECT 'order_items', (SELECT COUNT(*) FROM order_items),
       (SELECT COUNT(*) FROM order_items WHERE order_id IN (SELECT order_id FROM d)),
       (SELECT COUNT(*) FROM order_items WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM d))
UNION ALL
SELECT 'payments', (SELECT COUNT(*) FROM payments),
       (SELECT COUNT(*) FROM payments WHERE order_id IN (SELECT order_id FROM d)),
       (SELECT COUNT(*) FROM payments WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM d))
"""

PURGE_INACTIVE_CUSTOMERS_SQL = """
WITH gone AS (SELECT DISTINCT customer_id FROM customers
              WHERE customer_id NOT IN (SELECT customer_id FROM store_orders WHERE order_date >= DATE '2023-12-31')),
     gone_orders AS (SELECT order_id FROM store_orders WHERE customer_id IN (SELECT customer_id FROM gone))
SELECT 'customers' AS table_name, (SELECT COUNT(*) FROM customers) AS rows_before,
       (SELECT COUNT(*) FROM customers WHERE customer_id IN (SELECT customer_id FROM gone)) AS rows_removed,
       (SELECT COUNT(*) FROM customers WHERE customer_id NOT IN (SELECT customer_id FROM gone)) AS rows_after
UNION ALL
SELECT 'store_orders', (SELECT COUNT(*) FROM store_orders),
       (SELECT COUNT(*) FROM store_orders WHERE order_id IN (SELECT order_id FROM gone_orders)),
       (SELECT COUNT(*) FROM store_orders WHERE order_id NOT IN (SELECT order_id FROM gone_orders))
UNION ALL
SELECT 'order_items', (SELECT COUNT(*) FROM order_items),
       (SELECT COUNT(*) FROM order_items WHERE order_id IN (SELECT order_id FROM gone_orders)),
       (SELECT COUNT(*) FROM order_items WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM gone_orders))
UNION ALL
SELECT 'payments', (SELECT COUNT(*) FROM payments),
       (SELECT COUNT(*) FROM payments WHERE order_id IN (SELECT order_id FROM gone_orders)),
       (SELECT COUNT(*) FROM payments WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM gone_orders))
"""

CLOSE_STORES_SET_NULL_SQL = """
SELECT DISTINCT 'employees' AS table_name, employee_id AS row_key FROM employees WHERE store_id IN (47, 48)
UNION ALL
SELECT DISTINCT 'store_orders', order_id FROM store_orders WHERE store_id IN (47, 48)
"""

REBUILD_MONTHLY_SALES_SQL = """
SELECT o.store_id,
       ['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'][month(o.order_date)] AS month,
       CAST(SUM(o.total_amount) AS DECIMAL(10,2)) AS total_sales
FROM store_orders o
WHERE o.order_date >= DATE '2025-01-01' AND o.order_date < DATE '2026-01-01'
  AND o.store_id IN (SELECT store_id FROM stores)
GROUP BY o.store_id, month(o.order_date)
"""

DEDUPLICATE_REPEATED_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT COUNT(*) FROM {t}) AS rows_before, "
    f"(SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t})) AS rows_after, "
    f"(SELECT COUNT(*) FROM {t}) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t})) AS rows_removed"
    for t in DEDUPLICATED_TABLES
)

CLUSTER_ORDERS_BY_CUSTOMER_DATE_SQL = """
SELECT * FROM store_orders
"""

APPEND_SHIPMENTS_BATCH_SQL = """
WITH k AS (SELECT shipment_id, COUNT(*) AS n FROM shipments GROUP BY shipment_id),
v AS (
  SELECT COUNT(*) AS bad FROM shipments s LEFT JOIN k ON k.shipment_id IS NOT DISTINCT FROM s.shipment_id
  WHERE s.shipment_id IS NULL OR k.n > 1 OR s.product_id IS NULL OR s.quantity IS NULL
     OR s.product_id NOT IN (SELECT product_id FROM products))
SELECT CASE WHEN bad = 0 THEN 'appended' ELSE 'failed' END AS status,
       (SELECT COUNT(*) FROM shipments) AS batch_rows, bad AS violating_rows,
       CASE WHEN bad = 0 THEN (SELECT COUNT(*) FROM shipments) ELSE 0 END AS rows_appended
FROM v
"""
