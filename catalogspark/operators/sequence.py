"""Ordered scans that never put a whole file, or a whole table, into one task.

A running maximum or a dense row number in file order is naturally a window
over the entire file.  A single file may hold a large share of the dump, so
both are computed in two levels instead: a window inside fixed-size chunks of
the order column, plus a carry computed over the (much smaller) table of chunk
summaries and joined back on the chunk key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalogspark.session import cut_lineage

CHUNK_ROWS = 1 << 16


def running_max(df: DataFrame, partition: list[str], order: str, values: dict[str, Column],
                chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Add, per name in ``values``, the maximum of that column over all rows of the same
    ``partition`` whose ``order`` is at most this row's.  NULLs are ignored.

    ``order`` must be an integral column; values may be any orderable type.
    """
    chunk = "__chunk"
    staged = df.withColumn(chunk, F.floor(F.col(order) / F.lit(chunk_rows)))
    for name, column in values.items():
        staged = staged.withColumn(f"__v_{name}", column)
    keys = [*partition, chunk]

    inside = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    local = staged
    for name in values:
        local = local.withColumn(f"__l_{name}", F.max(f"__v_{name}").over(inside))

    summary = staged.groupBy(*keys).agg(*[F.max(f"__v_{n}").alias(f"__m_{n}") for n in values])
    before = Window.partitionBy(*partition).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*keys, *[F.max(f"__m_{n}").over(before).alias(f"__c_{n}") for n in values])

    joined = local.join(carry, keys, "left")
    for name in values:
        joined = joined.withColumn(name, F.greatest(f"__l_{name}", f"__c_{name}"))
    return joined.drop(chunk, *[f"__{p}_{n}" for n in values for p in ("v", "l", "c")])


def dense_number(df: DataFrame, partition: list[str], order: str, name: str = "row_id",
                 chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Number all rows 1..n in (``partition``..., ``order``) order.

    Rows are counted per chunk of ``order``; a running sum over the chunk table
    (one row per chunk) gives each chunk's offset, and a row number inside the
    chunk completes the id.  The (partition, order) pairs must be unique.
    """
    chunk = "__chunk"
    staged = df.withColumn(chunk, F.floor(F.col(order) / F.lit(chunk_rows)))
    keys = [*partition, chunk]
    counts = staged.groupBy(*keys).agg(F.count("*").alias("__n"))
    ordered = Window.orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, F.coalesce(F.sum("__n").over(ordered), F.lit(0)).alias("__offset"))
    inside = Window.partitionBy(*keys).orderBy(order)
    numbered = staged.withColumn("__local", F.row_number().over(inside))
    return (numbered.join(offsets, keys, "inner")
            .withColumn(name, (F.col("__offset") + F.col("__local")).cast("bigint"))
            .drop(chunk, "__offset", "__local"))


def sums_before(df: DataFrame, order: list[str], value: str, name: str = "before") -> DataFrame:
    """Add the sum of ``value`` over all rows that come earlier in the order of ``order``, whose values are unique.

    Rows are dealt to tasks by ranges of the order.  Each task sums its own range, and
    the sums of earlier ranges, one number a task, are added.
    """
    ranged = cut_lineage(df.repartitionByRange(*order).withColumn("__range", F.spark_partition_id()))
    inside = Window.partitionBy("__range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("__range").agg(F.sum(value).alias("__sum")).select("__range", F.sum("__sum").over(earlier).alias("__offset"))
    zero = lambda c: F.coalesce(c, F.lit(0))
    return (ranged.withColumn("__inside", F.sum(value).over(inside)).join(offsets, "__range")
            .withColumn(name, zero("__inside") + zero("__offset")).drop("__range", "__inside", "__offset"))


def index_keys(df: DataFrame, column: str, name: str = "index", buckets: int = 1024) -> DataFrame:
    """Give each distinct value of ``column`` a dense integer 0..n-1.

    Values are spread over ``buckets`` hash buckets; each bucket's values are
    numbered in order inside the bucket and shifted by the count of all earlier
    buckets, so no task ever holds more than one bucket and no label list is
    collected to the driver.
    """
    values = df.select(column).distinct().filter(F.col(column).isNotNull())
    staged = values.withColumn("__bucket", F.pmod(F.xxhash64(column), F.lit(buckets)))
    counts = staged.groupBy("__bucket").agg(F.count("*").alias("__n"))
    ordered = Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__bucket", F.coalesce(F.sum("__n").over(ordered), F.lit(0)).alias("__offset"))
    inside = Window.partitionBy("__bucket").orderBy(column)
    return (staged.withColumn("__local", F.row_number().over(inside))
            .join(offsets, "__bucket")
            .select(column, (F.col("__offset") + F.col("__local") - 1).cast("int").alias(name)))
