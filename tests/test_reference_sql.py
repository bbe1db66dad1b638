"""Every job that has reference SQL beside it returns the same rows as that SQL.

The SQL runs in DuckDB over the same Parquet files; rows are compared as
multisets, so order is checked separately in the ordering tests.
"""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import shopfloor.plans
from helpers import assert_same_rows, duck_rows


def _pairs():
    out = []
    for info in pkgutil.iter_modules(shopfloor.plans.__path__):
        mod = importlib.import_module(f"shopfloor.plans.{info.name}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                job = getattr(mod, attr[: -len("_SQL")].lower(), None)
                if callable(job):
                    out.append(pytest.param(job, getattr(mod, attr), id=attr[:-4].lower()))
    return out


@pytest.mark.parametrize("job,sql", _pairs())
def test_job_matches_reference_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck_rows(sf001, sql))


@pytest.mark.parametrize("job,sql", _pairs())
def test_job_matches_reference_sql_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), duck_rows(odd, sql))
