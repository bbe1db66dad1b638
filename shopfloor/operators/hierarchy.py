"""The management tree: levels, reporting spans and why employees are missing.

The tree is an adjacency list (``employee_id``, ``manager_id``).  Walking it
uses Spark's recursive CTE, which runs one join per level; the data decides
how many levels there are.  The joins are merge joins, as a broadcast would
send all employees through the driver again for each level.  Employees on a management cycle, under one, or
under a manager who is not on file are never reached from a root.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.expr import indent_label


def _allow_deep_recursion(df: DataFrame) -> None:
    conf = df.sparkSession.conf
    conf.set("spark.sql.cteRecursionLevelLimit", "-1")
    conf.set("spark.sql.cteRecursionRowLimit", "-1")


def employee_levels(employees: DataFrame) -> DataFrame:
    """Every employee reached from a root (NULL manager) with its level.

    Returns ``employee_id, name, role, manager_id, level``.
    """
    _allow_deep_recursion(employees)
    return employees.sparkSession.sql(
        """
        WITH RECURSIVE walk(employee_id, name, role, manager_id, level) AS (
          SELECT employee_id, name, role, manager_id, 0 FROM {emp} WHERE manager_id IS NULL
          UNION ALL
          SELECT /*+ MERGE(e, w) */ e.employee_id, e.name, e.role, e.manager_id, w.level + 1
          FROM {emp} e JOIN walk w ON e.manager_id = w.employee_id
        )
        SELECT employee_id, name, role, manager_id, CAST(level AS INT) AS level FROM walk
        """,
        emp=employees.select("employee_id", "name", "role", "manager_id"),
    )


def employee_hierarchy(employees: DataFrame) -> DataFrame:
    """Reached employees ordered by level, then id."""
    return employee_levels(employees).orderBy("level", "employee_id")


def hierarchy_report(employees: DataFrame) -> DataFrame:
    """Reached employees with a label indented two spaces per level."""
    return (
        employee_levels(employees)
        .withColumn("label", indent_label("name", "level"))
        .orderBy("level", "employee_id")
    )


def reporting_span(employees: DataFrame) -> DataFrame:
    """Direct and total (any depth) reports of each reached employee.

    Total reports come from the ancestor closure: one (employee, ancestor)
    pair per link above each reached employee, built by recursion and counted
    per ancestor with a map-side partial count, so the root's huge group is
    never gathered in one task.
    """
    _allow_deep_recursion(employees)
    # Materialized once: the closure's recursion joins against it every level.
    reached = employee_levels(employees).select("employee_id", "manager_id", "level").checkpoint()
    closure = employees.sparkSession.sql(
        """
        WITH RECURSIVE up(employee_id, ancestor_id) AS (
          SELECT employee_id, manager_id FROM {r} WHERE manager_id IS NOT NULL
          UNION ALL
          SELECT /*+ MERGE(u, r) */ u.employee_id, r.manager_id FROM up u JOIN {r} r ON r.employee_id = u.ancestor_id
          WHERE r.manager_id IS NOT NULL
        )
        SELECT ancestor_id, COUNT(*) AS total_reports FROM up GROUP BY ancestor_id
        """,
        r=reached,
    )
    direct = reached.where(F.col("manager_id").isNotNull()).groupBy(F.col("manager_id").alias("employee_id")).agg(
        F.count(F.lit(1)).alias("direct_reports")
    )
    return (
        reached.join(direct, "employee_id", "left")
        .join(closure.withColumnRenamed("ancestor_id", "employee_id"), "employee_id", "left")
        .select(
            "employee_id",
            "level",
            F.coalesce(F.col("direct_reports"), F.lit(0)).cast("bigint").alias("direct_reports"),
            F.coalesce(F.col("total_reports"), F.lit(0)).cast("bigint").alias("total_reports"),
        )
    )


MISSING = -(2**63)


def unreachable_employees(employees: DataFrame, checkpoint: bool = True) -> DataFrame:
    """Why each unreached employee is unreached: 'cycle', 'under cycle' or
    'missing manager'.

    Pointer doubling over the unreached employees: each points at its manager
    (or at a sentinel when the manager is not on file); after k rounds each
    points 2**k links up.  Once 2**k exceeds the number of unreached
    employees, every chain has either reached the sentinel or landed on a
    cycle, and the landing points are exactly the employees on cycles.  That
    takes log2(n) + 1 self-joins instead of one join per link.
    """
    reached = employee_levels(employees).select("employee_id")
    unreached = employees.select("employee_id", "manager_id").join(reached, "employee_id", "left_anti")
    ids = unreached.select(F.col("employee_id").alias("manager_id"), F.lit(True).alias("_known"))
    ptr = unreached.join(ids, "manager_id", "left").select(
        "employee_id",
        F.when(F.col("_known"), F.col("manager_id")).otherwise(F.lit(MISSING)).alias("ptr"),
    )
    if checkpoint:
        ptr = ptr.checkpoint()
    n = ptr.count()
    rounds = max(1, math.ceil(math.log2(n + 1)) + 1)
    for _ in range(rounds):
        step = ptr.select(F.col("employee_id").alias("ptr"), F.col("ptr").alias("_next"))
        ptr = ptr.join(step, "ptr", "left").select(
            "employee_id", F.coalesce(F.col("_next"), F.col("ptr")).alias("ptr")
        )
        if checkpoint:
            ptr = ptr.checkpoint()
    on_cycle = ptr.where(F.col("ptr") != F.lit(MISSING)).select(F.col("ptr").alias("employee_id")).distinct()
    tagged = ptr.join(on_cycle.withColumn("_cyc", F.lit(True)), "employee_id", "left")
    reason = (
        F.when(F.col("ptr") == F.lit(MISSING), F.lit("missing manager"))
        .when(F.col("_cyc"), F.lit("cycle"))
        .otherwise(F.lit("under cycle"))
    )
    return tagged.select("employee_id", reason.alias("reason"))
