"""Reading, creating and writing the retail tables as Parquet.

A table named ``t`` under a root folder lives at ``<root>/t.parquet``, a file
or a folder of part files.  Reads use the declared schema and refuse a file
whose columns differ, so a changed extract never flows on with wrong types.
Writes always go to a new folder: Parquet cannot be updated in place, and
overwriting a path that the same plan reads destroys it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.schema import SPECS, TableSpec


class SchemaMismatch(ValueError):
    """A stored table's columns differ from its declared schema."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder on the file system that Spark reads it from."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isDirectory()


def table_exists(spark: SparkSession, root: str, name: str) -> bool:
    return _exists(spark, table_path(root, name))


def check_schema(df: DataFrame, spec: TableSpec) -> None:
    """Raise unless ``df`` has exactly the declared column names and types."""
    found = [(f.name, f.dataType) for f in df.schema.fields]
    wanted = list(spec.columns)
    if [n for n, _ in found] != [n for n, _ in wanted]:
        raise SchemaMismatch(
            f"{spec.name}: columns {[n for n, _ in found]} != {[n for n, _ in wanted]}"
        )
    for (name, got), (_, want) in zip(found, wanted):
        if got != want:
            raise SchemaMismatch(f"{spec.name}.{name}: {got.simpleString()} != {want.simpleString()}")


def read_table(spark: SparkSession, root: str, name: str, spec: TableSpec | None = None) -> DataFrame:
    """Read a whole table with its declared schema, failing on a mismatch.

    The check reads only the Parquet footer; the scan itself stays lazy so
    Catalyst can still prune columns and push filters into it.
    """
    spec = spec or SPECS[name]
    df = spark.read.parquet(table_path(root, name))
    check_schema(df, spec)
    return df


def read_tables(spark: SparkSession, root: str, names: Iterable[str]) -> dict[str, DataFrame]:
    """A ``db`` mapping of table name to DataFrame."""
    return {n: read_table(spark, root, n) for n in names}


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], SPECS[name].schema)


def write_table(df: DataFrame, root: str, name: str) -> DataFrame:
    """Write ``df`` as table ``name`` under a root that must not hold it yet.

    Returns the table read back, which cuts the lineage of the plan that
    produced it: later steps start from files on shared storage.
    """
    path = table_path(root, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_tables(tables: dict[str, DataFrame], root: str) -> dict[str, DataFrame]:
    return {name: write_table(df, root, name) for name, df in tables.items()}


def create_tables(spark: SparkSession, root: str, names: Iterable[str]) -> list[str]:
    """Create each missing table typed and empty; leave existing ones alone.

    Returns the names of the tables it created.
    """
    created = []
    for name in names:
        path = table_path(root, name)
        if _exists(spark, path):
            continue
        empty_table(spark, name).write.mode("ignore").parquet(path)
        created.append(name)
    return created


def describe_tables(spark: SparkSession, root: str, names: Iterable[str]) -> DataFrame:
    """One row per column of each table: name, position, type and row count.

    Row counts come from one aggregate per table; the column list is metadata.
    """
    rows = []
    counts = []
    for name in names:
        df = spark.read.parquet(table_path(root, name))
        for i, field in enumerate(df.schema.fields, start=1):
            rows.append((name, i, field.name, field.dataType.simpleString()))
        counts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count"))
    columns = spark.createDataFrame(rows, "table_name string, ordinal int, column_name string, data_type string")
    total = counts[0]
    for c in counts[1:]:
        total = total.unionByName(c)
    return columns.join(total, "table_name").select(
        "table_name", "ordinal", "column_name", "data_type", "row_count"
    )


def cluster_table(df: DataFrame, keys: list[str], path: str, files: int | None = None) -> DataFrame:
    """Rewrite ``df`` range-partitioned and sorted by ``keys``.

    Each output file covers one range of the keys, so Parquet min/max
    statistics let a lookup on the leading key skip every other file.  This is
    the storage-side stand-in for a B-tree index on those columns.
    """
    n = files or df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    out = df.repartitionByRange(int(n), *[F.col(k).asc_nulls_first() for k in keys]).sortWithinPartitions(
        *[F.col(k).asc_nulls_first() for k in keys]
    )
    out.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
