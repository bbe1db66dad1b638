"""Large tables stay where they are read when only few of their rows are concerned."""

import pytest

from shopfloor.operators import hierarchy
from shopfloor.sources.tables import read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def small_broadcasts(spark):
    """Only short lists are small enough to be sent to all tasks."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "16000")
    yield
    spark.conf.set(name, before)


def test_no_level_of_the_tree_sends_all_employees_to_the_driver(spark, sf001):
    assert "Broadcast" not in plan_of(hierarchy.employee_levels(read_table(spark, sf001, "employees")))
    walk = hierarchy.employee_levels(read_table(spark, sf001, "employees"))
    assert "strategy=merge" in walk._jdf.queryExecution().optimizedPlan().toString()
