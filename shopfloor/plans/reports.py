"""Report jobs: each reads the tables under a root folder and returns a report.

Every job takes ``(spark, root)`` and returns a lazy DataFrame; nothing is
collected to the driver.  Parameters default to the business calendar's
as-of date; callers pass their own.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.operators import relations as rel
from shopfloor.operators import reports as rep
from shopfloor.sources.tables import read_table

AS_OF = date(2025, 12, 31)


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def create_views(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Publish the two standing reports as temp views for SQL users.

    Views are re-registered after any job that rewrites their tables.
    """
    views = {
        "top_selling_products": rep.top_selling_products(_t(spark, root, "order_items"), _t(spark, root, "products")),
        "store_revenue": rep.store_revenue(_t(spark, root, "stores"), _t(spark, root, "store_orders")),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return views


def top_selling_products(spark: SparkSession, root: str) -> DataFrame:
    create_views(spark, root)
    return spark.table("top_selling_products")


def store_revenue(spark: SparkSession, root: str) -> DataFrame:
    create_views(spark, root)
    return spark.table("store_revenue")


def monthly_sales_report(spark: SparkSession, root: str, year: int = 2025, month: int = 11) -> DataFrame:
    return rep.monthly_sales_report(
        _t(spark, root, "stores"), _t(spark, root, "store_orders"), _t(spark, root, "order_items"), year, month
    )


def monthly_revenue_by_store(spark: SparkSession, root: str) -> DataFrame:
    return rep.monthly_revenue(_t(spark, root, "stores"), _t(spark, root, "store_orders"), _t(spark, root, "order_items"))


def customer_spending(spark: SparkSession, root: str) -> DataFrame:
    return rep.customer_spending(
        _t(spark, root, "customers"), _t(spark, root, "store_orders"), _t(spark, root, "order_items")
    )


def store_sales_lines(spark: SparkSession, root: str) -> DataFrame:
    return rep.sales_lines(_t(spark, root, "stores"), _t(spark, root, "store_orders"), _t(spark, root, "order_items"))


def customer_orders_inner(spark: SparkSession, root: str) -> DataFrame:
    return rel.join_inner(_t(spark, root, "customers").distinct(), _t(spark, root, "store_orders"))


def customer_orders_left(spark: SparkSession, root: str) -> DataFrame:
    return rel.join_left(_t(spark, root, "customers").distinct(), _t(spark, root, "store_orders"))


def customer_orders_right(spark: SparkSession, root: str) -> DataFrame:
    return rel.join_right(_t(spark, root, "customers").distinct(), _t(spark, root, "store_orders"))


def customer_orders_full(spark: SparkSession, root: str) -> DataFrame:
    return rel.join_full(_t(spark, root, "customers").distinct(), _t(spark, root, "store_orders"))


def employee_manager_pairs(spark: SparkSession, root: str) -> DataFrame:
    return rel.employee_managers(_t(spark, root, "employees"))


def inactive_customers(spark: SparkSession, root: str, as_of: date = AS_OF, years: int = 2) -> DataFrame:
    return rel.inactive_customers(_t(spark, root, "customers"), _t(spark, root, "store_orders"), F.lit(as_of), years)


def customers_without_orders(spark: SparkSession, root: str) -> DataFrame:
    return rel.customers_without_orders(_t(spark, root, "customers"), _t(spark, root, "store_orders"))


def order_line_stock_lookup(spark: SparkSession, root: str) -> DataFrame:
    lines = rel.distinct_rows(_t(spark, root, "order_items"))
    return rel.stock_lookup(lines, _t(spark, root, "products")).select(
        "order_item_id", "product_id", "quantity", "stock"
    )


def products_in_category(spark: SparkSession, root: str, category: str = "Electronics") -> DataFrame:
    return rel.products_in_category(_t(spark, root, "products"), category)


def stock_levels_of_shipped_products(spark: SparkSession, root: str) -> DataFrame:
    ids = _t(spark, root, "shipments").select("product_id")
    return rel.stock_levels(_t(spark, root, "products"), ids)


def employees_missing_hire_date(spark: SparkSession, root: str) -> DataFrame:
    return rel.rows_missing(_t(spark, root, "employees"), "hire_date").select("employee_id", "name", "role", "store_id")


def tenured_employees(spark: SparkSession, root: str, as_of: date = AS_OF, years: int = 5) -> DataFrame:
    return rel.tenured_employees(_t(spark, root, "employees"), F.lit(as_of), years)


def orders_in_month(spark: SparkSession, root: str, year: int = 2025, month: int = 11) -> DataFrame:
    return rel.orders_in_month(_t(spark, root, "store_orders"), year, month)


def customer_order_history(spark: SparkSession, root: str, customer_id: int = 1) -> DataFrame:
    return rel.customer_orders(_t(spark, root, "store_orders"), customer_id)


def payment_order_exists(spark: SparkSession, root: str) -> DataFrame:
    payments = rel.distinct_rows(_t(spark, root, "payments")).select("payment_id", "order_id")
    return rel.keys_exist(payments, _t(spark, root, "store_orders"), "order_id", "order_exists").select(
        "payment_id", "order_id", "order_exists"
    )


def people_directory_union(spark: SparkSession, root: str) -> DataFrame:
    return rel.people_union(_t(spark, root, "customers"), _t(spark, root, "employees"))


def orders_by_recency(spark: SparkSession, root: str, as_of: date = AS_OF) -> DataFrame:
    return rel.orders_by_recency(_t(spark, root, "store_orders"), F.lit(as_of))


def distinct_categories(spark: SparkSession, root: str) -> DataFrame:
    return rel.distinct_values(_t(spark, root, "products"), "category")


def monthly_sales_crosstab(spark: SparkSession, root: str) -> DataFrame:
    return rep.monthly_sales_pivot(_t(spark, root, "monthly_sales"))


def report_labels(spark: SparkSession, root: str) -> DataFrame:
    return rep.monthly_sales_labels(rep.monthly_sales_pivot(_t(spark, root, "monthly_sales")))


def order_total_mismatches(spark: SparkSession, root: str) -> DataFrame:
    return rep.order_total_mismatches(_t(spark, root, "store_orders"), _t(spark, root, "order_items"))


def payment_status_by_order(spark: SparkSession, root: str) -> DataFrame:
    return rep.payment_status(_t(spark, root, "store_orders"), _t(spark, root, "payments"))


def oversold_products(spark: SparkSession, root: str) -> DataFrame:
    return rep.oversold_products(_t(spark, root, "products"), _t(spark, root, "order_items"))


def store_month_summary(spark: SparkSession, root: str) -> DataFrame:
    return rep.store_month_summary(_t(spark, root, "stores"), _t(spark, root, "store_orders"), _t(spark, root, "order_items"))


# Reference SQL over the same tables, as standard SQL (DuckDB dialect), used by
# the tests to check the jobs above.  Each constant states what its job returns.

TOP_SELLING_PRODUCTS_SQL = """
SELECT p.product_id, p.name AS product_name, CAST(SUM(i.quantity) AS BIGINT) AS total_quantity_sold
FROM (SELECT DISTINCT * FROM order_items) i JOIN products p ON p.product_id = i.product_id
GROUP BY p.product_id, p.name
"""

STORE_REVENUE_SQL = """
SELECT s.store_id, s.name AS store_name,
       CAST(COALESCE((SELECT SUM(o.total_amount) FROM store_orders o WHERE o.store_id = s.store_id), 0)
            AS DECIMAL(38,2)) AS total_revenue
FROM stores s
"""

MONTHLY_SALES_REPORT_SQL = """
SELECT s.name AS store_name, CAST(SUM(i.price * i.quantity) AS DECIMAL(38,2)) AS monthly_revenue
FROM (SELECT DISTINCT * FROM order_items) i
JOIN store_orders o ON o.order_id = i.order_id
JOIN stores s ON s.store_id = o.store_id
WHERE o.order_date >= DATE '2025-11-01' AND o.order_date < DATE '2025-12-01'
GROUP BY s.name
"""

MONTHLY_REVENUE_BY_STORE_SQL = """
SELECT s.name AS store_name, CAST(month(o.order_date) AS INT) AS month, CAST(year(o.order_date) AS INT) AS year,
       CAST(SUM(i.price * i.quantity) AS DECIMAL(38,2)) AS monthly_revenue
FROM (SELECT DISTINCT * FROM order_items) i
JOIN store_orders o ON o.order_id = i.order_id
JOIN stores s ON s.store_id = o.store_id
GROUP BY 1, 2, 3
"""

CUSTOMER_SPENDING_SQL = """
SELECT c.name AS customer_name, CAST(SUM(i.price * i.quantity) AS DECIMAL(38,2)) AS total_spending
FROM (SELECT DISTINCT * FROM order_items) i
JOIN store_orders o ON o.order_id = i.order_id
JOIN (SELECT DISTINCT customer_id, name FROM customers) c ON c.customer_id = o.customer_id
GROUP BY c.name
"""

STORE_SALES_LINES_SQL = """
SELECT s.store_id, s.name AS store_name, o.order_id, o.order_date, i.order_item_id, i.product_id, i.quantity, i.price
FROM (SELECT DISTINCT * FROM order_items) i
JOIN store_orders o ON o.order_id = i.order_id
JOIN stores s ON s.store_id = o.store_id
"""

CUSTOMER_ORDERS_INNER_SQL = """
SELECT c.customer_id, c.name, o.order_id, o.order_date
FROM (SELECT DISTINCT * FROM customers) c JOIN store_orders o ON c.customer_id = o.customer_id
"""

CUSTOMER_ORDERS_LEFT_SQL = """
SELECT c.customer_id, c.name, o.order_id, o.order_date
FROM (SELECT DISTINCT * FROM customers) c LEFT JOIN store_orders o ON c.customer_id = o.customer_id
"""

CUSTOMER_ORDERS_RIGHT_SQL = """
SELECT c.customer_id, c.name, o.order_id, o.order_date
FROM (SELECT DISTINCT * FROM customers) c RIGHT JOIN store_orders o ON c.customer_id = o.customer_id
"""

CUSTOMER_ORDERS_FULL_SQL = """
SELECT c.customer_id, c.name, o.order_id, o.order_date
FROM (SELECT DISTINCT * FROM customers) c FULL JOIN store_orders o ON c.customer_id = o.customer_id
"""

EMPLOYEE_MANAGER_PAIRS_SQL = """
SELECT e.employee_id AS employee, e.name AS employeename, m.employee_id AS manager, m.name AS managername
FROM employees e JOIN employees m ON e.manager_id = m.employee_id
"""

INACTIVE_CUSTOMERS_SQL = """
SELECT DISTINCT customer_id, name FROM customers
WHERE customer_id NOT IN (SELECT customer_id FROM store_orders WHERE order_date >= DATE '2023-12-31')
"""

CUSTOMERS_WITHOUT_ORDERS_SQL = """
SELECT DISTINCT c.customer_id, c.name FROM customers c
WHERE NOT EXISTS (SELECT 1 FROM store_orders o WHERE o.customer_id = c.customer_id)
"""

ORDER_LINE_STOCK_LOOKUP_SQL = """
SELECT i.order_item_id, i.product_id, i.quantity, p.stock
FROM (SELECT DISTINCT * FROM order_items) i LEFT JOIN products p ON p.product_id = i.product_id
"""

PRODUCTS_IN_CATEGORY_SQL = """
SELECT product_id, name, price FROM products WHERE category = 'Electronics'
"""

STOCK_LEVELS_OF_SHIPPED_PRODUCTS_SQL = """
SELECT product_id, name, stock FROM products
WHERE product_id IN (SELECT product_id FROM shipments WHERE product_id IS NOT NULL)
"""

EMPLOYEES_MISSING_HIRE_DATE_SQL = """
SELECT employee_id, name, role, store_id FROM employees WHERE hire_date IS NULL
"""

TENURED_EMPLOYEES_SQL = """
SELECT employee_id, name, salary, hire_date FROM employees WHERE hire_date < DATE '2020-12-31'
"""

ORDERS_IN_MONTH_SQL = """
SELECT * FROM store_orders WHERE order_date >= DATE '2025-11-01' AND order_date < DATE '2025-12-01'
"""

CUSTOMER_ORDER_HISTORY_SQL = """
SELECT * FROM store_orders WHERE customer_id = 1
"""

PAYMENT_ORDER_EXISTS_SQL = """
SELECT p.payment_id, p.order_id,
       (p.order_id IS NOT NULL AND EXISTS (SELECT 1 FROM store_orders o WHERE o.order_id = p.order_id)) AS order_exists
FROM (SELECT DISTINCT * FROM payments) p
"""

PEOPLE_DIRECTORY_UNION_SQL = """
SELECT name, 'Customer' AS person_type FROM customers
UNION
SELECT name, 'Employee' AS person_type FROM employees
"""

ORDERS_BY_RECENCY_SQL = """
SELECT order_id, order_date, 'Recent Order' AS order_category FROM store_orders WHERE year(order_date) = 2025
UNION ALL
SELECT order_id, order_date, 'Older Order' AS order_category FROM store_orders WHERE year(order_date) < 2025
"""

DISTINCT_CATEGORIES_SQL = """
SELECT DISTINCT category FROM products
"""

_MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]

MONTHLY_SALES_CROSSTAB_SQL = (
    "SELECT store_id, "
    + ", ".join(
        f"CAST(SUM(CASE WHEN lower(trim(month)) = '{m}' THEN total_sales END) AS DECIMAL(38,2)) AS {m}"
        for m in _MONTHS
    )
    + " FROM monthly_sales WHERE lower(trim(month)) IN ("
    + ", ".join(f"'{m}'" for m in _MONTHS)
    + ") GROUP BY store_id"
)

REPORT_LABELS_SQL = (
    "SELECT store_id, "
    + ", ".join(f"COALESCE(CAST({m} AS VARCHAR), '0.00') AS {m}" for m in _MONTHS)
    + " FROM ("
    + MONTHLY_SALES_CROSSTAB_SQL
    + ")"
)

ORDER_TOTAL_MISMATCHES_SQL = """
WITH t AS (
  SELECT o.order_id, o.total_amount,
         CAST(COALESCE((SELECT SUM(i.price * i.quantity) FROM (SELECT DISTINCT * FROM order_items) i
                        WHERE i.order_id = o.order_id), 0) AS DECIMAL(38,2)) AS line_total
  FROM store_orders o)
SELECT order_id, total_amount, line_total, CAST(total_amount - line_total AS DECIMAL(38,2)) AS difference
FROM t WHERE total_amount IS NULL OR total_amount <> line_total
"""

PAYMENT_STATUS_BY_ORDER_SQL = """
WITH p AS (SELECT order_id, COUNT(*) AS n, SUM(amount) AS s FROM (SELECT DISTINCT * FROM payments) GROUP BY order_id)
SELECT o.order_id, o.total_amount, CAST(COALESCE(p.n, 0) AS BIGINT) AS payments,
       CAST(COALESCE(p.s, 0) AS DECIMAL(38,2)) AS paid,
       CASE WHEN COALESCE(p.n, 0) = 0 THEN 'unpaid'
            WHEN o.total_amount IS NULL THEN 'unknown'
            WHEN COALESCE(p.s, 0) = o.total_amount THEN 'paid'
            WHEN COALESCE(p.s, 0) < o.total_amount THEN 'underpaid'
            ELSE 'overpaid' END AS status
FROM store_orders o LEFT JOIN p ON p.order_id = o.order_id
"""

OVERSOLD_PRODUCTS_SQL = """
SELECT p.product_id, p.stock, CAST(SUM(i.quantity) AS BIGINT) AS total_quantity
FROM products p JOIN (SELECT DISTINCT * FROM order_items) i ON i.product_id = p.product_id
WHERE p.stock IS NOT NULL
GROUP BY p.product_id, p.stock
HAVING SUM(i.quantity) > p.stock
"""

STORE_MONTH_SUMMARY_SQL = """
WITH l AS (SELECT order_id, SUM(price * quantity) AS lines FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id)
SELECT o.store_id, CAST(year(o.order_date) AS INT) AS year, CAST(month(o.order_date) AS INT) AS month,
       COUNT(*) AS orders,
       CAST(COALESCE(SUM(o.total_amount), 0) AS DECIMAL(38,2)) AS order_revenue,
       CAST(COALESCE(SUM(l.lines), 0) AS DECIMAL(38,2)) AS line_revenue,
       COUNT(DISTINCT o.customer_id) AS customers
FROM store_orders o LEFT JOIN l ON l.order_id = o.order_id
WHERE o.store_id IN (SELECT store_id FROM stores)
GROUP BY 1, 2, 3
"""
