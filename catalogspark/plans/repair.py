"""Repair a stored catalogue, and find what the keys of a filled catalogue refuse of a further dump."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogspark.operators import dump as D
from catalogspark.operators.quality import constraint_report
from catalogspark.operators.repair import as_text, judge_rows, key_conflicts
from catalogspark.schema import PRIMARY_KEYS, CatalogTables
from catalogspark.sources import tables as S

REMOVED, REFUSED = "removed_rows", "refused_rows"


def repair_tables(spark: SparkSession, tables: CatalogTables, out_root: str) -> DataFrame:
    """Write the five tables to ``out_root`` so that every key, required value and reference holds.

    Parents are repaired before the rows that refer to them.  Every removed row goes
    to the table ``removed_rows`` with its table and reason.  The written tables are
    checked once more, and the job fails if they break a constraint.

    :return: per table how many rows were ``kept``, removed as ``repeated``, and removed as ``orphaned``; rows
        without a required value count as orphaned too.
    """
    sound = dict(tables.items())
    for name in ("product", "category", "similars", "reviews", "products_per_category"):
        kept, removed = judge_rows(CatalogTables(**sound), name)
        S.write_table(kept, out_root, name)
        removed.select(F.lit(name).alias("table_name"), "reason", as_text(kept.columns).alias("row")).write.mode("append").parquet(S.table_path(out_root, REMOVED))
        sound[name] = S.read_table(spark, out_root, name)
    broken = constraint_report(CatalogTables(**sound)).filter("violations > 0").collect()
    if broken:
        raise RuntimeError(f"the repaired tables still break {broken}")
    gone = spark.read.parquet(S.table_path(out_root, REMOVED)).groupBy("table_name").agg(
        F.count_if(F.col("reason") == "repeated").alias("repeated"), F.count_if(F.col("reason") != "repeated").alias("orphaned"))
    return S.row_counts(spark, out_root).join(gone, "table_name", "left").select(
        "table_name", F.col("row_count").alias("kept"), *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("repeated", "orphaned")])


def second_load_conflicts(lines: DataFrame, stored: CatalogTables, out_root: str) -> DataFrame:
    """One row per key value of a further dump that is stored already or comes more than once.

    Every row that the keys refuse goes to the table ``refused_rows`` under ``out_root``.
    Of several records with a new asin the first in dump order is taken.  Reviews
    never conflict, since they get their ids on loading.

    :return: ``table_name``, ``asin``, ``other_key``, ``incoming``, ``stored``, ``refused``, ``contents``.
    """
    parsed = D.parse_dump(lines).persist()
    new, parts = D.parse_tables(parsed), []
    ordered = D.extract_products(parsed, with_place=True)
    try:
        for name in ("product", "similars", "category", "products_per_category"):
            rows = ordered if name == "product" else getattr(new, name)
            keys, refused = key_conflicts(name, rows, getattr(stored, name).select(*getattr(new, name).columns), "place" if name == "product" else None)
            refused.select(F.lit(name).alias("table_name"), as_text(refused.columns).alias("row")).write.mode("append").parquet(S.table_path(out_root, REFUSED))
            asin, other = (PRIMARY_KEYS[name] + (None,))[:2] if name != "category" else (None, "id")
            text = lambda c: F.col(c).cast("string") if c else F.lit(None).cast("string")
            parts.append(keys.select(F.lit(name).alias("table_name"), text(asin).alias("asin"), text(other).alias("other_key"),
                                     *[F.col(c).cast("bigint").alias(c) for c in ("incoming", "stored", "refused", "contents")]))
    finally:
        parsed.unpersist()
    return reduce(DataFrame.unionByName, parts)


REPAIR_CATALOG_TABLES_SQL = """
WITH s AS (SELECT * FROM similars WHERE product_asin IN (SELECT asin FROM product)),
r AS (SELECT * FROM reviews WHERE product_asin IN (SELECT asin FROM product)),
l AS (SELECT * FROM products_per_category WHERE product_asin IN (SELECT asin FROM product) AND category_id IN (SELECT id FROM category)),
t AS (
    SELECT 'product' AS table_name, count(*) AS total, count(*) AS sound, count(DISTINCT asin) AS kept FROM product
    UNION ALL SELECT 'similars', (SELECT count(*) FROM similars), count(*), count(DISTINCT (product_asin, similar_asin)) FROM s
    UNION ALL SELECT 'reviews', (SELECT count(*) FROM reviews), count(*), count(DISTINCT id) FROM r
    UNION ALL SELECT 'category', count(*), count(*), count(DISTINCT id) FROM category
    UNION ALL SELECT 'products_per_category', (SELECT count(*) FROM products_per_category), count(*), count(DISTINCT (product_asin, category_id)) FROM l)
SELECT table_name, kept, sound - kept AS repeated, total - sound AS orphaned FROM t
"""
