"""Loading parent rows with their children, each family all or nothing.

A unit is one parent row with the child rows that name it.  All rules come
from the declared specs; a unit with one row that breaks a rule is refused
whole, as one transaction for each parent would do.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.operators.integrity import annotate_violations


def checked_rows(db: dict[str, DataFrame], name: str, parent: str) -> DataFrame:
    """The distinct rows of ``name`` with ``violations``, the rules that each breaks by itself.

    Keys are not checked, as repeated rows are one row here; neither is the
    reference to ``parent``, which decides what belongs to a unit.
    """
    others = {table: rows for table, rows in db.items() if table not in (name, parent)}
    rows = annotate_violations({**others, name: db[name]}, name)
    return rows.withColumn("violations", F.filter("violations", lambda rule: ~rule.startswith("key:")))


def unit_outcomes(checked: dict[str, DataFrame], parent: str, key: str) -> DataFrame:
    """One row per parent row: its key, ``status``, the number of rows of each child table and of ``violating_rows``.

    Children are counted per parent before they meet it.
    """
    broken = F.when(F.size("violations") > 0, 1).otherwise(0).cast("bigint")
    children = [name for name in checked if name != parent]
    units = checked[parent].select(key, broken.alias(f"_{parent}"))
    for name in children:
        counts = checked[name].groupBy(key).agg(F.count("*").alias(name), F.sum(broken).alias(f"_{name}"))
        units = units.join(counts, key, "left")
    units = units.fillna(0, [*children, *[f"_{name}" for name in children]])
    violating = reduce(lambda a, b: a + b, [F.col(f"_{name}") for name in checked])
    status = F.when(violating > 0, "rejected").otherwise("inserted")
    return units.select(key, status.alias("status"), *children, violating.alias("violating_rows"))


def unloaded_parents(checked: dict[str, DataFrame], outcomes: DataFrame, parent: str, key: str) -> DataFrame:
    """``(key, stored)``: the non-NULL keys in any of the tables under which nothing is inserted, and whether a parent row has them."""
    ids = outcomes.select(key, F.lit(True).alias("stored"), (F.col("status") == "inserted").alias("inserted"))
    for name in checked:
        if name != parent:
            ids = ids.unionByName(checked[name].select(key, F.lit(False).alias("stored"), F.lit(False).alias("inserted")))
    found = ids.where(F.col(key).isNotNull()).groupBy(key).agg(F.bool_or("stored").alias("stored"), F.bool_or("inserted").alias("inserted"))
    return found.where("NOT inserted").drop("inserted")
