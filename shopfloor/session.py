"""Session settings and the shared folder that jobs write to.

Jobs never write next to their input and never into a machine-local
temporary folder: every table a job produces goes under the cluster's shared
checkpoint folder (``spark.checkpoint.dir``) unless the caller names another
folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings a session running these jobs should have.  Adaptive execution
# re-plans joins and coalesces partitions at run time; ANSI mode makes decimal
# overflow and bad casts fail instead of silently producing NULL.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # The management tree has no depth limit; recursion is bounded by the data.
    "spark.sql.cteRecursionLevelLimit": "-1",
    "spark.sql.cteRecursionRowLimit": "-1",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings above to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for job output"
        )
    return root.rstrip("/")


def new_output_dir(spark: SparkSession, job: str, base: str | None = None) -> str:
    """A fresh folder for one run of ``job``; nothing else writes there."""
    root = (base or shared_root(spark)).rstrip("/")
    return f"{root}/shopfloor/{job}-{uuid.uuid4().hex[:12]}"
