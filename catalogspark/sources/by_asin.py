"""Tables stored in asin order, so that looking up one product reads few files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogspark.operators.sequence import sums_before
from catalogspark.schema import CatalogTables
from catalogspark.sources.tables import table_path

KEYS = {"product": "asin", "similars": "product_asin", "reviews": "product_asin", "products_per_category": "product_asin"}
FILES = "files_by_asin"


def _stored(root: str, name: str) -> str:
    return table_path(root, f"{name}_by_asin")


def write_by_asin(spark: SparkSession, tables: CatalogTables, root: str, max_rows: int = 100_000) -> DataFrame:
    """Write the four tables that hold asins as sorted files of ``max_rows`` rows each; only a table's last file is shorter.

    Rows get their place in the order from running sums over ranges, so a product
    that fills several files is written by several tasks.  The list of files is
    stored beside the tables and returned.

    :return: ``table_name``, ``file_no`` (from 1), ``first_asin``, ``last_asin``, ``row_count``.
    """
    lists = []
    for name, key in KEYS.items():
        df = getattr(tables, name)
        numbered = df.withColumn("__one", F.lit(1)).withColumn("__tie", F.monotonically_increasing_id())
        placed = sums_before(numbered, [key, "__tie"], "__one", "__place")
        filed = placed.withColumn("file_no", (F.floor(F.col("__place") / max_rows) + 1).cast("long"))
        (filed.repartition("file_no").sortWithinPartitions("file_no", "__place").select(*df.columns, "file_no")
         .write.option("maxRecordsPerFile", 0).partitionBy("file_no").parquet(_stored(root, name)))
        lists.append(spark.read.schema(df.withColumn("file_no", F.lit(0).cast("long")).schema).parquet(_stored(root, name)).groupBy("file_no").agg(
            F.min(key).alias("first_asin"), F.max(key).alias("last_asin"), F.count("*").alias("row_count"))
            .select(F.lit(name).alias("table_name"), F.col("file_no").cast("long").alias("file_no"), "first_asin", "last_asin", "row_count"))
    reduce(DataFrame.unionByName, lists).coalesce(1).write.parquet(table_path(root, FILES))
    return spark.read.parquet(table_path(root, FILES))


def rows_of_product(spark: SparkSession, root: str, name: str, asin: str) -> DataFrame:
    """One product's rows of a table written by :func:`write_by_asin`; files of other products are not opened."""
    holds = (F.col("table_name") == name) & (F.col("first_asin") <= F.lit(asin)) & (F.col("last_asin") >= F.lit(asin))
    first, last = spark.read.parquet(table_path(root, FILES)).filter(holds).agg(F.min("file_no"), F.max("file_no")).first()
    found = spark.read.parquet(_stored(root, name)).filter((F.col(KEYS[name]) == F.lit(asin)) & F.col("file_no").between(first, last))
    return found.drop("file_no")
