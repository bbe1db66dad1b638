"""Intermediate tables leave no shuffle files behind."""

import time

from shopfloor.llm.stored import DROP_SHUFFLES, Workspace


def _shuffle_files(spark) -> int:
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return sum(disk.getAllFiles().apply(i).getName().startswith("shuffle_") for i in range(disk.getAllFiles().size()))


def test_saving_drops_the_shuffle_files_of_the_step(spark):
    before, setting = _shuffle_files(spark), spark.conf.get(DROP_SHUFFLES)
    saved = Workspace(spark, "stored-test").save(spark.range(1000).repartition(4, "id"), "rows")
    until = time.time() + 20  # Spark removes the files in the background
    while _shuffle_files(spark) > before and time.time() < until:
        time.sleep(0.2)
    assert _shuffle_files(spark) <= before
    assert saved.count() == 1000
    assert spark.conf.get(DROP_SHUFFLES) == setting
