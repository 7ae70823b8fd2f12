"""Whether products with more reviews, or better ones, sell better: rank correlations per product group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogspark.operators.sequence import sums_before
from catalogspark.session import cut_lineage


def _with_rank(products: DataFrame, column: str) -> DataFrame:
    """Add the rank of ``column`` among its group's products; equal values share their mean rank.

    Products are counted per value, and running sums over the counts give the ranks,
    so a group that holds most products is spread over many tasks.
    """
    counts = products.groupBy("product_group", column).agg(F.count("*").alias("n"))
    placed = sums_before(counts, ["product_group", column], "n")
    ranks = placed.select(F.col("product_group").alias("g"), F.col(column).alias("v"), (F.col("before") + (F.col("n") + 1) / 2).alias(f"{column}_rank"))
    return products.join(ranks, F.col("product_group").eqNullSafe(F.col("g")) & (F.col(column) == F.col("v"))).drop("g", "v")


def _rank_correlation(products: DataFrame, column: str, name: str) -> DataFrame:
    ranked = cut_lineage(_with_rank(_with_rank(products.select("product_group", "salesrank", column), "salesrank"), column))
    # Ranks run on from group to group; counting from the group's first keeps the sums small.
    # A side with a single value has no variance to divide by, so such a group gives no pairs.
    varied = (F.min("salesrank") < F.max("salesrank")) & (F.min(column) < F.max(column))
    first = (ranked.groupBy("product_group").agg(F.min("salesrank_rank").alias("x0"), F.min(f"{column}_rank").alias("y0"), varied.alias("varied"))
             .withColumnRenamed("product_group", "g"))
    x, y = F.when(F.col("varied"), F.col("salesrank_rank") - F.col("x0")), F.col(f"{column}_rank") - F.col("y0")
    return (ranked.join(first, F.col("product_group").eqNullSafe(F.col("g"))).groupBy("product_group")
            .agg(F.count("*").alias(f"{name}_products"), F.corr(x, y).alias(f"{name}_correlation"))
            .withColumnRenamed("product_group", "g"))


def salesrank_review_correlation(product: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per product group, Spearman's correlation of the sales rank with the number of reviews and with the mean rating.

    A smaller sales rank sells better, so negative values mean that more or better
    reviews go with better sales.  Products without a positive sales rank are left
    out, and those without a rating count for the first correlation only.
    """
    products = (product.groupBy("asin").agg(F.max("product_group").alias("product_group"), F.min(F.when(F.col("salesrank") > 0, F.col("salesrank"))).alias("salesrank"))
                .filter("salesrank is not null"))
    per = reviews.groupBy("product_asin").agg(F.count("*").alias("reviews"), F.avg("rating").alias("rating"))
    known = cut_lineage(products.join(per, products["asin"] == per["product_asin"], "left")
                        .select("product_group", "salesrank", F.coalesce("reviews", F.lit(0)).alias("reviews"), "rating"))
    by_number = _rank_correlation(known, "reviews", "reviews")
    by_rating = _rank_correlation(known.filter("rating is not null"), "rating", "rating").withColumnRenamed("g", "h")
    return by_number.join(by_rating, F.col("g").eqNullSafe(F.col("h")), "left").select(
        F.col("g").alias("product_group"), F.col("reviews_products").alias("products"), F.coalesce("rating_products", F.lit(0)).alias("rated"),
        "reviews_correlation", "rating_correlation")


SALESRANK_REVIEW_CORRELATION_SQL = """
WITH p AS (SELECT asin, max(product_group) AS g, min(salesrank) FILTER (WHERE salesrank > 0) AS s FROM product GROUP BY asin),
r AS (SELECT product_asin, count(*) AS n, avg(rating) AS rating FROM reviews GROUP BY 1),
k AS (SELECT g, s, coalesce(n, 0) AS n, rating FROM p LEFT JOIN r ON asin = product_asin WHERE s IS NOT NULL),
a AS (SELECT g, n, s, rank() OVER (PARTITION BY g ORDER BY s) + (count(*) OVER (PARTITION BY g, s) - 1) / 2.0 AS x,
             rank() OVER (PARTITION BY g ORDER BY n) + (count(*) OVER (PARTITION BY g, n) - 1) / 2.0 AS y FROM k),
b AS (SELECT g, rating, s, rank() OVER (PARTITION BY g ORDER BY s) + (count(*) OVER (PARTITION BY g, s) - 1) / 2.0 AS x,
             rank() OVER (PARTITION BY g ORDER BY rating) + (count(*) OVER (PARTITION BY g, rating) - 1) / 2.0 AS y FROM k WHERE rating IS NOT NULL),
c AS (SELECT g, count(*) AS products, CASE WHEN min(n) < max(n) AND min(s) < max(s) THEN corr(x, y) END AS r FROM a GROUP BY g),
d AS (SELECT g, count(*) AS rated, CASE WHEN min(rating) < max(rating) AND min(s) < max(s) THEN corr(x, y) END AS r FROM b GROUP BY g)
SELECT c.g, products, coalesce(rated, 0), c.r, d.r FROM c LEFT JOIN d ON c.g IS NOT DISTINCT FROM d.g
"""
