"""Filters, joins and set operations over the retail tables.

Each function takes DataFrames and returns a lazy DataFrame.  Equi-joins are
written as joins and left to Catalyst and adaptive execution, which pick a
broadcast join only when a side is measured to be small.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.expr import month_start, years_before
from shopfloor.session import new_output_dir
from shopfloor.sources.tables import write_table


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact repeated rows once.

    Rows are spread by all their columns, so a key that many rows share does
    not gather them in one task.
    """
    return df.dropDuplicates()


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """The non-NULL values of ``key`` that more than one stored row holds.

    Nearly all keys differ, so combining them before the shuffle would only
    fill the memory of the tasks that read the table.
    """
    keys = df.select(key).where(F.col(key).isNotNull()).repartition(key)
    return keys.groupBy(key).agg(F.count("*").alias("_n")).where("_n > 1").select(key)


def keyed_rows(df: DataFrame, key: str, repeated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows that hold a key of their own, and the distinct others, both with ``copies``.

    Only rows with one of the ``repeated`` keys or without a key can be stored
    more than once, so only these are compared.
    """
    single = df.where(F.col(key).isNotNull()).join(repeated, key, "left_anti")
    others = df.join(repeated, key, "left_semi").unionByName(df.where(F.col(key).isNull()))
    copies = F.count("*").alias("copies")
    return single.select(*df.columns, F.lit(1).cast("bigint").alias("copies")), others.groupBy(*df.columns).agg(copies)


def distinct_keyed_rows(df: DataFrame, key: str) -> DataFrame:
    """Exact repeated rows once, in a table in which few rows share a ``key``."""
    # Read back, the keys have the size of their file, and a short list is sent to the rows instead of moving these.
    repeated = write_table(repeated_keys(df, key), new_output_dir(df.sparkSession, "repeated-keys"), "keys")
    single, others = keyed_rows(df, key, repeated)
    return single.unionByName(others).drop("copies")


def missing_values(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """The distinct non-NULL values of ``column`` that ``parent_column`` does not hold, as ``column``."""
    values = child.select(column).where(F.col(column).isNotNull()).distinct()
    return values.join(parent.select(F.col(parent_column).alias(column)), column, "left_anti")


def project_columns(df: DataFrame, *columns: str, **exprs: Column) -> DataFrame:
    """A column list, with aliased expressions and constants after it."""
    return df.select(*columns, *[e.alias(n) for n, e in exprs.items()])


def products_in_category(products: DataFrame, category: str) -> DataFrame:
    """Products whose category equals ``category`` byte for byte."""
    return products.where(F.col("category") == F.lit(category)).select("product_id", "name", "price")


def stock_levels(products: DataFrame, ids: DataFrame | Iterable[int]) -> DataFrame:
    """Stock of the products named by ``ids``, a list or a one-column table."""
    if isinstance(ids, DataFrame):
        keys = ids.select(F.col(ids.columns[0]).alias("product_id")).where(F.col("product_id").isNotNull())
        picked = products.join(keys, "product_id", "left_semi")
    else:
        picked = products.where(F.col("product_id").isin(list(ids)))
    return picked.select("product_id", "name", "stock")


def rows_missing(df: DataFrame, *columns: str) -> DataFrame:
    """Rows where every named column is NULL."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNull()
    return df.where(cond)


def tenured_employees(employees: DataFrame, as_of: Column, years: int = 5) -> DataFrame:
    """Employees hired strictly before ``as_of`` minus ``years``; NULL dates excluded."""
    return employees.where(F.col("hire_date") < years_before(as_of, years)).select(
        "employee_id", "name", "salary", "hire_date"
    )


def orders_in_month(orders: DataFrame, year: int, month: int) -> DataFrame:
    """Orders of one calendar month, as a half-open date range that reaches the scan."""
    start = month_start(year, month)
    return orders.where((F.col("order_date") >= start) & (F.col("order_date") < F.add_months(start, 1)))


def customer_orders(orders: DataFrame, customer_id: int) -> DataFrame:
    return orders.where(F.col("customer_id") == F.lit(customer_id))


def keys_exist(df: DataFrame, keys: DataFrame, on: str, flag: str = "exists") -> DataFrame:
    """``df`` with a boolean column saying whether ``df[on]`` is among ``keys[on]``.

    The keys are reduced to distinct values first, so a key held by many rows
    never multiplies ``df``.
    """
    found = keys.select(on).where(F.col(on).isNotNull()).distinct().withColumn("_found", F.lit(True))
    return df.join(found, on, "left").withColumn(flag, F.coalesce(F.col("_found"), F.lit(False))).drop("_found")


def _customer_order_join(customers: DataFrame, orders: DataFrame, how: str) -> DataFrame:
    c = customers.select("customer_id", "name").alias("c")
    o = orders.select("order_id", "customer_id", "order_date").alias("o")
    return c.join(o, F.col("c.customer_id") == F.col("o.customer_id"), how).select(
        F.col("c.customer_id").alias("customer_id"),
        F.col("c.name").alias("name"),
        F.col("o.order_id").alias("order_id"),
        F.col("o.order_date").alias("order_date"),
    )


def join_inner(customers: DataFrame, orders: DataFrame) -> DataFrame:
    return _customer_order_join(customers, orders, "inner")


def join_left(customers: DataFrame, orders: DataFrame) -> DataFrame:
    return _customer_order_join(customers, orders, "left")


def join_right(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Every order; the customer's columns are NULL when none matches.

    ``customer_id`` comes from the customers side, so it is NULL for an
    unmatched order, as in the SQL the reports were written in.
    """
    return _customer_order_join(customers, orders, "right")


def join_full(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Every customer and every order, joined where they match.

    Orders without a customer match nobody and are added without a join, which
    would send them all to one task.
    """
    guest = F.col("customer_id").isNull()
    matched = _customer_order_join(customers, orders.where(~guest), "full")
    return matched.unionByName(_customer_order_join(customers.where(F.lit(False)), orders.where(guest), "right"))


def employee_managers(employees: DataFrame) -> DataFrame:
    """Each employee with the manager their ``manager_id`` names."""
    e = employees.select("employee_id", "name", "manager_id").alias("e")
    m = employees.select("employee_id", "name").alias("m")
    return e.join(m, F.col("e.manager_id") == F.col("m.employee_id")).select(
        F.col("e.employee_id").alias("employee"),
        F.col("e.name").alias("employeename"),
        F.col("m.employee_id").alias("manager"),
        F.col("m.name").alias("managername"),
    )


def recent_order_guard(orders: DataFrame, cutoff: Column) -> tuple[DataFrame, DataFrame]:
    """The customers with an order on or after ``cutoff``, and a one-row flag
    saying whether any such order has no customer.

    Together they give ``NOT IN`` semantics without a null-aware broadcast
    join: the key set is joined by shuffle like any other table, and the flag
    is a scalar subquery evaluated once.
    """
    recent = orders.where(F.col("order_date") >= cutoff).select("customer_id")
    active = recent.where(F.col("customer_id").isNotNull()).distinct()
    flag = recent.agg(F.count_if(F.col("customer_id").isNull()).alias("null_recent"))
    return active, flag


def inactive_customers(customers: DataFrame, orders: DataFrame, as_of: Column, years: int = 2) -> DataFrame:
    """Customers ``NOT IN`` the customers of recent orders.

    One recent order without a customer makes the ``NOT IN`` list contain
    NULL, and then nobody qualifies; with no recent order everybody does.
    """
    active, flag = recent_order_guard(orders, years_before(as_of, years))
    candidates = customers.select("customer_id", "name").distinct().join(active, "customer_id", "left_anti")
    return candidates.where(flag.scalar() == 0)


def customers_without_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """``NOT EXISTS``: customers no order names; orders without a customer are ignored."""
    return customers.select("customer_id", "name").distinct().join(
        orders.select("customer_id").where(F.col("customer_id").isNotNull()), "customer_id", "left_anti"
    )


def customers_with_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    return customers.join(orders.select("customer_id"), "customer_id", "left_semi")


def stock_lookup(items: DataFrame, products: DataFrame) -> DataFrame:
    """Each line with its product's current stock; NULL for an unknown product."""
    stock = products.select("product_id", "stock")
    return items.join(stock, "product_id", "left")


def people_union(customers: DataFrame, employees: DataFrame) -> DataFrame:
    """``UNION`` of tagged names: a name in both tables appears once per tag."""
    c = customers.select("name", F.lit("Customer").alias("person_type"))
    e = employees.select("name", F.lit("Employee").alias("person_type"))
    return c.unionByName(e).distinct()


def orders_by_recency(orders: DataFrame, as_of: Column) -> DataFrame:
    """Orders of the as-of year as recent, earlier years as older; later ones dropped.

    One scan with a computed tag instead of a union of two scans.
    """
    year = F.year("order_date")
    this_year = F.year(as_of)
    return orders.where(year <= this_year).select(
        "order_id",
        "order_date",
        F.when(year == this_year, F.lit("Recent Order")).otherwise(F.lit("Older Order")).alias("order_category"),
    )


def distinct_values(df: DataFrame, *columns: str) -> DataFrame:
    return df.select(*columns).distinct()
