"""Approximate report jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopfloor.operators import approx
from shopfloor.sources.tables import read_table


def approx_customers_by_store_month(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_customers_by_store_month(read_table(spark, root, "store_orders"))


def approx_order_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_order_value_quantiles(read_table(spark, root, "store_orders"))


def approx_top_products_by_quantity(spark: SparkSession, root: str) -> DataFrame:
    return approx.top_products_by_quantity(read_table(spark, root, "order_items"))
