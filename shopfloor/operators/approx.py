"""Approximate aggregates: distinct counts, quantiles and heavy hitters.

All are single-pass Spark aggregates with map-side partial states
(HyperLogLog registers, quantile summaries, partial sums), so a store or
product holding a third of the rows is combined inside each task before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Registers of the distinct-count sketch, as a power of two.
DISTINCT_REGISTERS = 16
# Quantile summary accuracy: rank error at most 1 / 10000 of the group size.
QUANTILE_ACCURACY = 10000


def approx_customers_by_store_month(orders: DataFrame) -> DataFrame:
    """Distinct customers per store and month, from one sketch for each group.

    The sketch keeps small groups as a plain set of hashes, so their counts
    are exact but for hash collisions; its size is bounded for every group.
    """
    sketch = F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", DISTINCT_REGISTERS))
    return (
        orders.where(F.col("store_id").isNotNull())
        .groupBy("store_id", F.year("order_date").alias("year"), F.month("order_date").alias("month"))
        .agg(F.coalesce(sketch, F.lit(0)).cast("double").alias("approx_customers"))
    )


def approx_order_value_quantiles(orders: DataFrame) -> DataFrame:
    q = F.percentile_approx(F.col("total_amount"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        orders.where(F.col("store_id").isNotNull() & F.col("total_amount").isNotNull())
        .groupBy("store_id")
        .agg(q.alias("q"))
        .select(
            "store_id",
            F.col("q")[0].cast("double").alias("p50"),
            F.col("q")[1].cast("double").alias("p90"),
            F.col("q")[2].cast("double").alias("p99"),
        )
    )


def top_products_by_quantity(order_items: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products with at least ``min_share`` of all positive quantity sold.

    Per-product totals are exact partial sums (one row per product and task
    before the shuffle); the grand total is a scalar subquery over those
    totals, so the data is read once.  Exact totals meet any error bound.
    """
    lines = order_items.dropDuplicates().where(F.col("quantity") > 0)
    totals = lines.groupBy("product_id").agg(F.sum("quantity").cast("double").alias("approx_quantity"))
    grand = totals.agg(F.sum("approx_quantity")).scalar()
    return totals.withColumn("share", F.col("approx_quantity") / grand).where(F.col("share") >= F.lit(min_share))
