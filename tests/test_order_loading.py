"""Files that the loading and merging jobs write, checked on the stored tables."""

import pytest
from pyspark.sql import functions as F

from helpers import data_root
from shopfloor.plans import orders
from shopfloor.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_orders_are_loaded_whole_or_not_at_all(spark, scratch, folder):
    root = str(data_root() / folder)
    outcomes = orders.insert_orders_with_details(spark, root, scratch)
    inserted = outcomes.where("status = 'inserted'")
    loaded = {name: read_table(spark, scratch, name) for name in orders.SALES_TABLES}
    assert loaded["store_orders"].count() == inserted.count() > 0
    sums = inserted.agg(F.sum("lines"), F.sum("payments")).first()
    assert (loaded["order_items"].count(), loaded["payments"].count()) == tuple(sums)
    broken = spark.read.parquet(f"{scratch}/violating_rows.parquet")
    assert broken.select("table_name", "row").distinct().count() == outcomes.agg(F.sum("violating_rows")).first()[0]
    for name, total in (("order_items", "lines"), ("payments", "payments")):
        orderless = spark.read.parquet(f"{scratch}/orderless_{name}.parquet").count()
        assert orderless + outcomes.agg(F.sum(total)).first()[0] == read_table(spark, root, name).distinct().count()
