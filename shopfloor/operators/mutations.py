"""Set-based updates, inserts and deletes that return new table contents.

Parquet files cannot be updated in place, so every operation here is a pure
function from the current tables to their new contents; the jobs in
``shopfloor.plans`` write those to a fresh folder.  A rule violation raises
before anything is written: decimal overflow fails the write itself under
ANSI mode, and other checks count violations first.
"""

from __future__ import annotations

from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.functions.expr import money_multiply, years_before
from shopfloor.schema import SPECS, children_of
from shopfloor.session import new_output_dir
from shopfloor.sources.tables import write_table


class RuleViolation(ValueError):
    """A change would break a table rule; nothing was written."""


def reprice_category(products: DataFrame, category: str, factor: Decimal | str) -> DataFrame:
    """Multiply the prices of one category, byte-exact match, rounding to cents."""
    hit = F.col("category") == F.lit(category)
    return products.withColumn("price", F.when(hit, money_multiply("price", factor)).otherwise(F.col("price")))


def change_report(before: DataFrame, after: DataFrame, key: str, column: str) -> DataFrame:
    """Rows whose ``column`` differs between two versions of a table, or that
    exist on one side only, with the number of such rows on every row.

    NULL and a value count as different, two NULLs as equal.
    """
    b = before.select(key, F.col(column).alias(f"{column}_before"), F.lit(True).alias("_inb"))
    a = after.select(key, F.col(column).alias(f"{column}_after"), F.lit(True).alias("_ina"))
    changed = (
        b.join(a, key, "full")
        .where(
            F.col("_inb").isNull()
            | F.col("_ina").isNull()
            | ~F.col(f"{column}_before").eqNullSafe(F.col(f"{column}_after"))
        )
        .drop("_inb", "_ina")
    )
    affected = changed.agg(F.count(F.lit(1))).scalar()
    return changed.withColumn("affected", affected)


def add_column_if_missing(df: DataFrame, name: str, dtype: T.DataType) -> DataFrame:
    """Append a NULL column unless the table has it; idempotent."""
    if name in df.columns:
        return df
    return df.withColumn(name, F.lit(None).cast(dtype))


def backfill(df: DataFrame, values: DataFrame, key: str, column: str) -> DataFrame:
    """Fill ``column`` from ``values(key, value)`` only where it is NULL.

    ``values`` is reduced to one value per key (the smallest) before the join,
    so several values for one key cannot multiply rows.
    """
    v = values.groupBy(key).agg(F.min(values.columns[1]).alias("_new"))
    cols = df.columns
    return df.join(v, key, "left").select(
        *[F.coalesce(F.col(c), F.col("_new")).alias(c) if c == column else F.col(c) for c in cols]
    )


def raise_tenured_salaries(employees: DataFrame, as_of: Column, years: int, factor: Decimal | str) -> DataFrame:
    tenured = F.col("hire_date") < years_before(as_of, years)
    return employees.withColumn(
        "salary", F.when(tenured, money_multiply("salary", factor)).otherwise(F.col("salary"))
    )


def shipped_quantities(shipments: DataFrame) -> DataFrame:
    """Total non-NULL shipped quantity per product, pre-aggregated map-side."""
    return (
        shipments.where(F.col("quantity").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("_shipped"))
    )


def apply_shipments(products: DataFrame, shipments: DataFrame) -> DataFrame:
    """Add all shipped quantities to stock in one update.

    The new stock is computed as bigint and flagged when it would be negative
    or beyond int; ``checked_stock_update`` turns a flag into a failure.
    """
    j = products.join(shipped_quantities(shipments), "product_id", "left")
    new = F.when(F.col("_shipped").isNotNull(), F.col("stock").cast("bigint") + F.col("_shipped"))
    return j.withColumn("_new_stock", new).drop("_shipped")


def impossible_stock() -> Column:
    """Whether ``_new_stock`` is below 0 or beyond int."""
    return (F.col("_new_stock") < 0) | (F.col("_new_stock") > 2**31 - 1)


def checked_stock_update(flagged: DataFrame, columns: list[str]) -> DataFrame:
    """Fail unless every ``_new_stock`` lies in 0..int max; else replace ``stock``.

    Products that the update does not touch have a NULL ``_new_stock``; they
    are not checked and keep their stock.

    The check is one aggregate over the flagged rows; the write that follows
    recomputes the cheap projection.
    """
    bad = flagged.where(impossible_stock()).limit(1).count()
    if bad:
        raise RuleViolation("a stock update would leave stock below 0 or beyond int")
    return flagged.withColumn("stock", F.coalesce(F.col("_new_stock").cast("int"), F.col("stock"))).select(*columns)


def cascade_delete(db: dict[str, DataFrame], table: str, keys: DataFrame) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Delete ``keys`` of ``table`` and follow ``cascade`` references.

    Returns ``(survivors, removed)``: the new contents of every table the
    delete reaches, and the distinct key values each one loses.  A child's
    survivors are an anti join on its reference column against the removed
    parent keys; its own removed keys (needed only to go one level deeper,
    or to report them) are the matching semi join.  Parent key sets are small
    next to the child tables, so adaptive execution broadcasts them when they
    measure small and shuffles them otherwise.
    """
    root_key = SPECS[table].key
    removed: dict[str, DataFrame] = {
        table: keys.select(F.col(keys.columns[0]).alias(root_key)).where(F.col(root_key).isNotNull()).distinct()
    }
    survivors: dict[str, DataFrame] = {table: db[table].join(removed[table], root_key, "left_anti")}
    hits: dict[str, list[tuple[str, DataFrame]]] = {}
    order = [table]
    i = 0
    while i < len(order):
        parent = order[i]
        i += 1
        for child, ref in children_of(parent):
            if ref.on_delete != "cascade" or child not in db:
                continue
            gone = removed[parent].select(F.col(ref.parent_column).alias(ref.column))
            hits.setdefault(child, []).append((ref.column, gone))
            if child not in order:
                order.append(child)
            frame = db[child]
            for column, g in hits[child]:
                frame = frame.join(g, column, "left_anti")
            survivors[child] = frame
            parts = [db[child].join(g, column, "left_semi") for column, g in hits[child]]
            hit = parts[0]
            for p in parts[1:]:
                hit = hit.unionByName(p)
            removed[child] = hit.select(SPECS[child].key).distinct()
    return survivors, removed


def set_null_targets(db: dict[str, DataFrame], table: str, keys: DataFrame) -> dict[str, tuple[str, DataFrame]]:
    """For each ``set null`` reference to ``table``: the child rows whose column
    names a deleted key."""
    parent_key = SPECS[table].key
    k = keys.select(F.col(keys.columns[0]).alias(parent_key)).distinct()
    out = {}
    for child, ref in children_of(table):
        if ref.on_delete != "set null" or child not in db:
            continue
        hit = db[child].join(k.select(F.col(parent_key).alias(ref.column)), ref.column, "left_semi")
        out[child] = (ref.column, hit)
    return out


def set_null_on_delete(child: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """``child`` with ``column`` emptied where it names one of ``keys``."""
    k = keys.select(F.col(keys.columns[0]).alias("_gone")).distinct().withColumn("_hit", F.lit(True))
    cols = child.columns
    j = child.join(k, child[column] == k["_gone"], "left")
    return j.select(*[F.when(F.col("_hit"), F.lit(None)).otherwise(F.col(c)).alias(c) if c == column else F.col(c) for c in cols])


def blocked_deletes(db: dict[str, DataFrame], removed: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Rows of ``restrict`` children that reference any removed row."""
    out = {}
    for parent, keys in removed.items():
        for child, ref in children_of(parent):
            if ref.on_delete != "restrict" or child not in db:
                continue
            hit = db[child].join(keys.select(F.col(SPECS[parent].key).alias(ref.column)), ref.column, "left_semi")
            out[f"{child}.{ref.column}"] = hit
    return out


def apply_defaults(batch: DataFrame, table: str, as_of: Column) -> DataFrame:
    """Give a batch the table's full schema: omitted default columns take
    ``as_of``, other omitted columns NULL; present columns keep their values."""
    spec = SPECS[table]
    cols = []
    for name, dtype in spec.columns:
        if name in batch.columns:
            cols.append(F.col(name).cast(dtype).alias(name))
        elif name in spec.defaults:
            cols.append(as_of.cast(dtype).alias(name))
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    return batch.select(*cols)


def insert_ignore_conflicts(target: DataFrame, rows: DataFrame, key: str, order_by: Iterable[str]) -> DataFrame:
    """The rows to add under ``ON CONFLICT (key) DO NOTHING``: keys already in
    the target are skipped and, among new rows sharing a key, the first in
    ``order_by`` order is kept.

    Picking the first row per key is a ``min_by`` aggregate, which combines
    map-side, so a key repeated many times never gathers in one task.
    """
    order = list(order_by)
    # The new keys are held in memory while the target's many keys pass by; only those that conflict are kept.
    keys = rows.select(key).where(F.col(key).isNotNull())
    taken = target.select(key).join(keys.hint("shuffle_hash"), key, "left_semi").distinct()
    taken = write_table(taken, new_output_dir(rows.sparkSession, "conflicts"), "taken_keys")
    fresh = rows.where(F.col(key).isNotNull()).join(taken, key, "left_anti")
    others = [c for c in rows.columns if c != key]
    first = fresh.groupBy(key).agg(
        F.min_by(F.struct(*others), F.struct(*[F.col(c) for c in order])).alias("_row")
    )
    return first.select(key, *[F.col(f"_row.{c}").alias(c) for c in others]).select(*rows.columns)


def truncate(df: DataFrame) -> DataFrame:
    """No rows, the same schema."""
    return df.limit(0)
