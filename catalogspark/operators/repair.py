"""Make stored tables keep their constraints: one row for each key value, no row without its parent."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogspark.schema import FOREIGN_KEYS, NOT_NULL, PRIMARY_KEYS, CatalogTables
from catalogspark.session import cut_lineage, store_step


def as_text(columns: list[str]) -> Column:
    """A row as JSON, so that rows of all tables fit one quarantine table."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


def _match(a: list[str], b: list[str]) -> Column:
    return reduce(Column.__and__, [F.col(x).eqNullSafe(F.col(y)) for x, y in zip(a, b)])


def each_copy(rows: DataFrame, copies: Column) -> DataFrame:
    """Every row as often as ``copies`` says; many copies are dealt to many tasks."""
    blocks = rows.withColumn("__copies", copies.cast("long")).filter("__copies > 0").withColumn(
        "__block", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("__copies") - 1) / 10_000).cast("long"))))
    left = F.least(F.lit(10_000), F.col("__copies") - F.col("__block") * 10_000).cast("int")
    return blocks.withColumn("__copy", F.explode(F.array_repeat(F.lit(0), left))).drop("__copies", "__block", "__copy")


def judge_rows(tables: CatalogTables, name: str) -> tuple[DataFrame, DataFrame]:
    """The rows of a table that stay, and those that go with their ``reason``.

    A row goes as ``missing_value`` if it lacks a required value, as ``orphaned`` if
    it names a parent that does not exist, and as ``repeated`` if another row of
    its key stays; that one is the smallest in column order, so reruns agree.
    Only keys with several rows are sorted out row by row.  They are stored first:
    where they are few, as their size then tells, the table's rows need not be shuffled to find them.
    """
    df, keys = getattr(tables, name), list(PRIMARY_KEYS[name])
    columns, required = df.columns, [c for t, c in NOT_NULL if t == name]
    reason = F.when(reduce(Column.__or__, [F.col(c).isNull() for c in required]), "missing_value")
    for child, column, parent, key in FOREIGN_KEYS:
        if child == name:
            there = f"__{column}"
            parents = getattr(tables, parent).select(F.col(key).alias(there)).distinct()
            df = df.join(parents, F.col(column) == F.col(there), "left")
            reason = reason.when(F.col(there).isNull(), "orphaned")
    judged = store_step(df.select(*columns, reason.alias("reason")))
    sound, unsound = judged.filter("reason is null").drop("reason"), judged.filter("reason is not null")
    crowded = store_step(sound.groupBy(*keys).agg(F.count("*").alias("__rows")).filter("__rows > 1").drop("__rows"))
    alone = sound.join(crowded, keys, "left_anti").select(*columns)
    several = store_step(sound.join(crowded, keys, "left_semi").groupBy(*columns).agg(F.count("*").alias("__copies")))
    stays = several.groupBy(*[F.col(k).alias(f"__{k}") for k in keys]).agg(F.min(F.struct(*columns)).alias("__stays"))
    marked = several.join(stays, _match(keys, [f"__{k}" for k in keys])).withColumn("__stay", F.struct(*columns).eqNullSafe(F.col("__stays")))
    removed = each_copy(marked, F.col("__copies") - F.col("__stay").cast("int")).select(*columns, F.lit("repeated").alias("reason"))
    return alone.unionByName(marked.filter("__stay").select(*columns)), unsound.unionByName(removed)


def key_conflicts(name: str, incoming: DataFrame, stored: DataFrame, order: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Keys that refuse incoming rows, and each row that they refuse.

    A key refuses all incoming rows if it is stored already, else all but the first.

    :param incoming: the table's columns, and ``order`` if the rows have an order; without it the smallest row is the first.
    :return: the keys with ``incoming``, ``stored``, ``refused`` and ``contents`` (distinct rows on both sides), and the refused rows.
    """
    keys, columns = list(PRIMARY_KEYS[name]), stored.columns
    first = F.min(order if order else F.struct(*columns)).alias("first")
    new = incoming.groupBy(*columns).agg(F.count("*").alias("incoming"), first)
    old = stored.join(incoming.select(*keys).distinct(), keys, "left_semi").groupBy(*columns).agg(F.count("*").alias("stored"))
    both = (new.unionByName(old, allowMissingColumns=True).groupBy(*columns)
            .agg(F.sum("incoming").alias("incoming"), F.sum("stored").alias("stored"), F.min("first").alias("first")))
    both = cut_lineage(both)
    count = lambda c: F.coalesce(F.sum(c), F.lit(0))
    met = (both.groupBy(*keys).agg(count("incoming").alias("incoming"), count("stored").alias("stored"), F.count("*").alias("contents"),
                                   F.min("first").alias("first"))
           .filter("incoming > 0 and (stored > 0 or incoming > 1)")
           .withColumn("refused", F.col("incoming") - F.when(F.col("stored") > 0, 0).otherwise(1)))
    taken = F.when((F.col("m.stored") == 0) & F.col("b.first").eqNullSafe(F.col("m.first")), 1).otherwise(0)
    met = cut_lineage(met)
    rows = both.alias("b").filter("incoming > 0").join(met.alias("m"), _match([f"b.{k}" for k in keys], [f"m.{k}" for k in keys]))
    refused = each_copy(rows.select(*[f"b.{c}" for c in columns], (F.col("b.incoming") - taken).alias("__left")), F.col("__left"))
    return met.drop("first"), refused.select(*columns)
