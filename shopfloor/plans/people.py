"""Jobs over the management tree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopfloor.operators import hierarchy as h
from shopfloor.sources.tables import read_table


def employee_hierarchy(spark: SparkSession, root: str) -> DataFrame:
    return h.employee_hierarchy(read_table(spark, root, "employees"))


def employee_hierarchy_report(spark: SparkSession, root: str) -> DataFrame:
    return h.hierarchy_report(read_table(spark, root, "employees"))


def employee_reporting_span(spark: SparkSession, root: str) -> DataFrame:
    return h.reporting_span(read_table(spark, root, "employees"))


def unreachable_employees(spark: SparkSession, root: str) -> DataFrame:
    return h.unreachable_employees(read_table(spark, root, "employees"))


_WALK = """
WITH RECURSIVE walk(employee_id, name, role, manager_id, level) AS (
  SELECT employee_id, name, role, manager_id, 0 FROM employees WHERE manager_id IS NULL
  UNION ALL
  SELECT e.employee_id, e.name, e.role, e.manager_id, w.level + 1
  FROM employees e JOIN walk w ON e.manager_id = w.employee_id)
"""

EMPLOYEE_HIERARCHY_SQL = _WALK + "SELECT employee_id, name, role, manager_id, CAST(level AS INT) AS level FROM walk"

EMPLOYEE_HIERARCHY_REPORT_SQL = (
    _WALK + "SELECT employee_id, name, role, manager_id, CAST(level AS INT) AS level, "
    "repeat('  ', CAST(level AS INT)) || name AS label FROM walk"
)

EMPLOYEE_REPORTING_SPAN_SQL = _WALK + """
, up(employee_id, ancestor_id) AS (
  SELECT employee_id, manager_id FROM walk WHERE manager_id IS NOT NULL
  UNION ALL
  SELECT u.employee_id, w.manager_id FROM up u JOIN walk w ON w.employee_id = u.ancestor_id
  WHERE w.manager_id IS NOT NULL)
SELECT w.employee_id, CAST(w.level AS INT) AS level,
       (SELECT COUNT(*) FROM walk c WHERE c.manager_id = w.employee_id) AS direct_reports,
       (SELECT COUNT(*) FROM up WHERE up.ancestor_id = w.employee_id) AS total_reports
FROM walk w
"""
