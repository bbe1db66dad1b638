"""Intermediate tables, kept as Parquet in the cluster's shared folder.

A written table cuts the lineage: when an executor is lost, later stages read
the files again instead of recomputing what led to them.  For the same reason
the shuffle files behind it are of no more use and are dropped right after the
write, so a job of many steps needs the disk of its largest step, not of all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shopfloor.session import new_output_dir

DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace:
    """A fresh shared folder for the intermediate tables of one job run."""

    def __init__(self, spark, job: str):
        self.spark = spark
        self.root = new_output_dir(spark, job)
        self._count = 0

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and return it read back."""
        self._count += 1
        path = f"{self.root}/{self._count:03d}-{name}"
        before = self.spark.conf.get(DROP_SHUFFLES, "false")
        self.spark.conf.set(DROP_SHUFFLES, "true")
        try:
            df.write.parquet(path)
        finally:
            self.spark.conf.set(DROP_SHUFFLES, before)
        return self.spark.read.schema(df.schema).parquet(path)
