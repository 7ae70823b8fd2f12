"""Integrity checks for the catalogue schema.

Parquet enforces no key, NOT NULL or foreign key, so each constraint is a job
that returns the offending rows or counts.  Every check is a grouped
aggregation or an anti join, so it scales with partial aggregation and hash
partitioning; nothing is collected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogspark.schema import FOREIGN_KEYS, NOT_NULL, PRIMARY_KEYS, CatalogTables

PRODUCT_COLUMNS = ("asin", "title", "product_group", "salesrank")
REVIEW_CONTENT = ("product_asin", "date", "id_client", "rating", "votes", "helpful")


def duplicate_keys(df: DataFrame, keys) -> DataFrame:
    """Key values held by more than one row, with their row count.

    Few keys repeat, so counting before the shuffle would only hold most of a
    file's keys in memory; equal keys are brought together first.
    """
    keys = list(keys)
    return (df.select(*keys).repartition(*keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))
            .filter(F.col("row_count") > 1))


def product_duplicate_asins(product: DataFrame) -> DataFrame:
    """Asins stored more than once, with their number of rows and of distinct rows."""
    # Grouping on the whole row first counts distinct rows with NULL equal to NULL,
    # and keeps the second aggregation to one partial row per distinct row.
    per_row = product.groupBy(*PRODUCT_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return (per_row.groupBy("asin")
            .agg(F.sum("n").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
            .filter(F.col("row_count") > 1))


def category_conflicting_ids(category: DataFrame) -> DataFrame:
    """Category ids stored more than once, with their number of rows and distinct names."""
    per_name = category.groupBy("id", "name").agg(F.count(F.lit(1)).alias("n"))
    return (per_name.groupBy("id")
            .agg(F.sum("n").alias("row_count"), F.count(F.lit(1)).alias("distinct_names"))
            .filter(F.col("row_count") > 1))


def similar_duplicate_edges(similars: DataFrame) -> DataFrame:
    return duplicate_keys(similars, PRIMARY_KEYS["similars"])


def category_link_duplicates(products_per_category: DataFrame) -> DataFrame:
    return duplicate_keys(products_per_category, PRIMARY_KEYS["products_per_category"])


def review_duplicate_ids(reviews: DataFrame) -> DataFrame:
    return duplicate_keys(reviews, PRIMARY_KEYS["reviews"])


def missing_values(df: DataFrame, table: str, columns) -> DataFrame:
    """One row per column: how many rows hold NULL there (one pass over the table)."""
    counts = df.agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in columns])
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    return counts.select(F.lit(table).alias("table_name"),
                         F.expr(f"stack({len(columns)}, {pairs}) AS (column_name, null_rows)"))


def not_null_violations(tables: CatalogTables) -> DataFrame:
    """NULL counts for the ten NOT NULL columns of the schema, zero rows included."""
    parts = []
    for table in dict.fromkeys(t for t, _ in NOT_NULL):
        columns = [c for t, c in NOT_NULL if t == table]
        parts.append(missing_values(getattr(tables, table), table, columns))
    return reduce(DataFrame.unionByName, parts)


def orphans(child: DataFrame, column: str, parent: DataFrame, key: str) -> DataFrame:
    """Rows of ``child`` whose ``column`` matches no ``key`` of ``parent``.

    The distinct keys are hashed and the rows stream past them: a sort would hold
    all rows of a much-used key in one task.
    """
    keys = parent.select(F.col(key).alias("__key")).distinct().hint("shuffle_hash")
    return child.join(keys, child[column] == keys["__key"], "left_anti")


def review_orphans(reviews: DataFrame, product: DataFrame) -> DataFrame:
    return orphans(reviews, "product_asin", product, "asin")


def similar_orphans(similars: DataFrame, product: DataFrame) -> DataFrame:
    """Edges whose source is no product; a dangling target is legal and never checked."""
    return orphans(similars.select("product_asin", "similar_asin"), "product_asin", product, "asin")


def category_link_orphans(products_per_category: DataFrame, product: DataFrame,
                          category: DataFrame) -> DataFrame:
    links = products_per_category.select("product_asin", "category_id")
    no_product = orphans(links, "product_asin", product, "asin").withColumn("missing", F.lit("product"))
    no_category = orphans(links, "category_id", category, "id").withColumn("missing", F.lit("category"))
    return no_product.unionByName(no_category)


def constraint_report(tables: CatalogTables) -> DataFrame:
    """One row per key, NOT NULL and foreign-key constraint with its violation count."""
    parts = []
    for table, keys in PRIMARY_KEYS.items():
        extra = (duplicate_keys(getattr(tables, table), keys)
                 .agg(F.coalesce(F.sum(F.col("row_count") - 1), F.lit(0)).alias("violations")))
        parts.append(extra.select(F.lit(table).alias("table_name"), F.lit("primary_key").alias("constraint_name"),
                                  F.lit(",".join(keys)).alias("column_name"), "violations"))
    parts.append(not_null_violations(tables).select(
        "table_name", F.lit("not_null").alias("constraint_name"), "column_name",
        F.col("null_rows").alias("violations")))
    for child, column, parent, key in FOREIGN_KEYS:
        missing = orphans(getattr(tables, child).select(column), column, getattr(tables, parent), key)
        parts.append(missing.agg(F.count(F.lit(1)).alias("violations")).select(
            F.lit(child).alias("table_name"), F.lit("foreign_key").alias("constraint_name"),
            F.lit(column).alias("column_name"), "violations"))
    return reduce(DataFrame.unionByName, parts).withColumn("violations", F.col("violations").cast("bigint"))


def repeated_reviews(reviews: DataFrame) -> DataFrame:
    """Review contents stored on two or more rows, with the copy count and smallest id.

    Few reviews repeat, so counting before the shuffle would only hold most of a
    file's rows in memory; equal rows are brought together first.
    """
    return (reviews.repartition(*REVIEW_CONTENT).groupBy(*REVIEW_CONTENT)
            .agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("first_id"))
            .filter(F.col("copies") >= 2))


# DuckDB statements stating what each check returns, over views named after the tables.
PRODUCT_DUPLICATE_ASINS_SQL = """
SELECT asin, count(*) AS row_count,
       count(DISTINCT (title, product_group, salesrank)) AS distinct_rows
FROM (SELECT asin, coalesce(title, chr(0)) AS title, coalesce(product_group, chr(0)) AS product_group,
             coalesce(CAST(salesrank AS VARCHAR), chr(0)) AS salesrank FROM product)
GROUP BY asin HAVING count(*) > 1
"""

CATEGORY_CONFLICTING_IDS_SQL = """
SELECT id, count(*) AS row_count,
       count(DISTINCT name) + max(CASE WHEN name IS NULL THEN 1 ELSE 0 END) AS distinct_names
FROM category GROUP BY id HAVING count(*) > 1
"""

SIMILAR_DUPLICATE_EDGES_SQL = """
SELECT product_asin, similar_asin, count(*) AS row_count FROM similars
GROUP BY product_asin, similar_asin HAVING count(*) > 1
"""

CATEGORY_LINK_DUPLICATES_SQL = """
SELECT product_asin, category_id, count(*) AS row_count FROM products_per_category
GROUP BY product_asin, category_id HAVING count(*) > 1
"""

REVIEW_DUPLICATE_IDS_SQL = """
SELECT id, count(*) AS row_count FROM reviews GROUP BY id HAVING count(*) > 1
"""

NOT_NULL_VIOLATIONS_SQL = """
SELECT 'product' AS table_name, 'asin' AS column_name, count(*) FILTER (WHERE asin IS NULL) AS null_rows FROM product
UNION ALL SELECT 'similars', 'product_asin', count(*) FILTER (WHERE product_asin IS NULL) FROM similars
UNION ALL SELECT 'similars', 'similar_asin', count(*) FILTER (WHERE similar_asin IS NULL) FROM similars
UNION ALL SELECT 'reviews', 'id', count(*) FILTER (WHERE id IS NULL) FROM reviews
UNION ALL SELECT 'reviews', 'product_asin', count(*) FILTER (WHERE product_asin IS NULL) FROM reviews
UNION ALL SELECT 'reviews', 'date', count(*) FILTER (WHERE date IS NULL) FROM reviews
UNION ALL SELECT 'reviews', 'id_client', count(*) FILTER (WHERE id_client IS NULL) FROM reviews
UNION ALL SELECT 'category', 'id', count(*) FILTER (WHERE id IS NULL) FROM category
UNION ALL SELECT 'products_per_category', 'product_asin', count(*) FILTER (WHERE product_asin IS NULL)
          FROM products_per_category
UNION ALL SELECT 'products_per_category', 'category_id', count(*) FILTER (WHERE category_id IS NULL)
          FROM products_per_category
"""

REVIEW_ORPHANS_SQL = """
SELECT * FROM reviews r WHERE NOT EXISTS (SELECT 1 FROM product p WHERE p.asin = r.product_asin)
"""

SIMILAR_ORPHANS_SQL = """
SELECT product_asin, similar_asin FROM similars s
WHERE NOT EXISTS (SELECT 1 FROM product p WHERE p.asin = s.product_asin)
"""

CATEGORY_LINK_ORPHANS_SQL = """
SELECT product_asin, category_id, 'product' AS missing FROM products_per_category l
WHERE NOT EXISTS (SELECT 1 FROM product p WHERE p.asin = l.product_asin)
UNION ALL
SELECT product_asin, category_id, 'category' FROM products_per_category l
WHERE NOT EXISTS (SELECT 1 FROM category c WHERE c.id = l.category_id)
"""

CONSTRAINT_REPORT_SQL = """
SELECT 'product' AS table_name, 'primary_key' AS constraint_name, 'asin' AS column_name,
       count(*) - count(DISTINCT coalesce(asin, chr(0))) AS violations FROM product
UNION ALL SELECT 'similars', 'primary_key', 'product_asin,similar_asin',
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT product_asin, similar_asin FROM similars)) FROM similars
UNION ALL SELECT 'reviews', 'primary_key', 'id',
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT id FROM reviews)) FROM reviews
UNION ALL SELECT 'category', 'primary_key', 'id',
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT id FROM category)) FROM category
UNION ALL SELECT 'products_per_category', 'primary_key', 'product_asin,category_id',
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT product_asin, category_id FROM products_per_category))
       FROM products_per_category
UNION ALL SELECT table_name, 'not_null', column_name, null_rows FROM (""" + NOT_NULL_VIOLATIONS_SQL + """)
UNION ALL SELECT 'reviews', 'foreign_key', 'product_asin', count(*) FROM reviews r
          WHERE NOT EXISTS (SELECT 1 FROM product p WHERE p.asin = r.product_asin)
UNION ALL SELECT 'similars', 'foreign_key', 'product_asin', count(*) FROM similars s
          WHERE NOT EXISTS (SELECT 1 FROM product p WHERE p.asin = s.product_asin)
UNION ALL SELECT 'products_per_category', 'foreign_key', 'product_asin', count(*) FROM products_per_category l
          WHERE NOT EXISTS (SELECT 1 FROM product p WHERE p.asin = l.product_asin)
UNION ALL SELECT 'products_per_category', 'foreign_key', 'category_id', count(*) FROM products_per_category l
          WHERE NOT EXISTS (SELECT 1 FROM category c WHERE c.id = l.category_id)
"""

REPEATED_REVIEWS_SQL = """
SELECT product_asin, date, id_client, rating, votes, helpful, count(*) AS copies, min(id) AS first_id
FROM reviews GROUP BY product_asin, date, id_client, rating, votes, helpful HAVING count(*) >= 2
"""
