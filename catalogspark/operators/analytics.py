"""Descriptive analytics over reviews, products, categories and similar links.

Every job is aggregation-first: reviews, the largest table, are reduced per
product or per customer before they meet another table, so hot products and
hot customers shrink to one partial row per task before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F




def product_groups(product: DataFrame) -> DataFrame:
    """Every distinct (asin, product_group) pair; an asin stored under two groups has two."""
    return product.select("asin", "product_group").distinct()


def product_main_group(product: DataFrame) -> DataFrame:
    """One row per asin with its largest non-NULL product_group (NULL if it has none)."""
    return product.groupBy("asin").agg(F.max("product_group").alias("product_group"))


def reviews_with_main_group(reviews: DataFrame, product: DataFrame) -> DataFrame:
    """Reviews with the largest non-NULL group of their product; no product row gives NULL."""
    groups = product_main_group(product)
    return reviews.join(groups, reviews["product_asin"] == groups["asin"], "left").drop("asin")


def product_review_stats(reviews: DataFrame) -> DataFrame:
    """Per product: review rows, rated rows, mean rating, vote sums and first and last day."""
    return reviews.groupBy("product_asin").agg(
        F.count("*").alias("reviews"),
        F.count("rating").alias("rated"),
        F.avg("rating").alias("avg_rating"),
        F.sum("votes").cast("bigint").alias("votes"),
        F.sum("helpful").cast("bigint").alias("helpful"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"))


def customer_review_stats(reviews: DataFrame) -> DataFrame:
    """Per customer: review rows, distinct products, mean rating, active period and days."""
    # Reduce to one row per (customer, product, day) first; both distinct counts
    # then come from small partial aggregates instead of expanding every review.
    daily = (reviews.groupBy("id_client", "product_asin", "date")
             .agg(F.count("*").alias("n"), F.sum("rating").alias("rating_sum"),
                  F.count("rating").alias("rated")))
    per_product = daily.groupBy("id_client", "product_asin").agg(
        F.sum("n").alias("n"), F.sum("rating_sum").alias("rating_sum"), F.sum("rated").alias("rated"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    per_client = per_product.groupBy("id_client").agg(
        F.sum("n").alias("reviews"), F.count("*").alias("products"),
        F.try_divide(F.sum("rating_sum"), F.sum("rated")).alias("avg_rating"),
        F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"))
    days = daily.select("id_client", "date").distinct().groupBy("id_client").agg(
        F.count("*").alias("active_days"))
    return per_client.join(days, "id_client").select(
        "id_client", F.col("reviews").cast("bigint").alias("reviews"), "products", "avg_rating",
        "first_date", "last_date", "active_days")


def _reviews_per_group(reviews: DataFrame, product: DataFrame, keys) -> DataFrame:
    # Pre-aggregate by asin so that the join with product groups carries one row
    # per (asin, key) instead of one per review.
    per_asin = reviews.groupBy("product_asin", *keys).agg(
        F.count("*").alias("n"), F.sum("rating").alias("rating_sum"), F.count("rating").alias("rated"))
    groups = product_groups(product)
    return per_asin.join(groups, per_asin["product_asin"] == groups["asin"], "inner")


def group_monthly_ratings(reviews: DataFrame, product: DataFrame) -> DataFrame:
    """Monthly review count and mean rating per product group."""
    monthly = reviews.withColumn("month", F.trunc("date", "month"))
    joined = _reviews_per_group(monthly, product, ["month"])
    return joined.groupBy("product_group", "month").agg(
        F.sum("n").cast("bigint").alias("reviews"),
        F.try_divide(F.sum("rating_sum"), F.sum("rated")).alias("avg_rating"))


def rating_histogram(reviews: DataFrame, product: DataFrame) -> DataFrame:
    """Review count and share of each rating value (NULL included) within each group."""
    joined = _reviews_per_group(reviews, product, ["rating"])
    counts = joined.groupBy("product_group", "rating").agg(F.sum("n").cast("bigint").alias("reviews"))
    total = F.sum("reviews").over(Window.partitionBy("product_group"))
    return counts.withColumn("share", F.try_divide(F.col("reviews"), total))


def helpfulness_by_rating(reviews: DataFrame) -> DataFrame:
    """Per rating value: review rows, vote sums and the share of votes found helpful."""
    both = F.col("votes").isNotNull() & F.col("helpful").isNotNull()
    agg = reviews.groupBy("rating").agg(
        F.count("*").alias("reviews"),
        F.coalesce(F.sum("votes"), F.lit(0)).cast("bigint").alias("votes"),
        F.coalesce(F.sum("helpful"), F.lit(0)).cast("bigint").alias("helpful"),
        F.sum(F.when(both, F.col("helpful"))).alias("h"),
        F.sum(F.when(both, F.col("votes"))).alias("v"))
    share = F.when(F.col("v") != 0, F.try_divide(F.col("h"), F.col("v")))
    return agg.select("rating", "reviews", "votes", "helpful", share.alias("helpful_share"))


def category_coverage(category: DataFrame, products_per_category: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per category: linked products, how many of them have reviews, and their review rows."""
    review_counts = reviews.groupBy("product_asin").agg(F.count("*").alias("n"))
    ids = category.select("id").distinct()
    links = (products_per_category.select("product_asin", "category_id").distinct()
             .join(ids, F.col("category_id") == F.col("id"), "left_semi"))
    per_category = (links.join(review_counts, "product_asin", "left")
                    .groupBy("category_id")
                    .agg(F.count("*").alias("products"),
                         F.count("n").alias("reviewed"),
                         F.coalesce(F.sum("n"), F.lit(0)).alias("reviews")))
    joined = ids.join(per_category, ids["id"] == per_category["category_id"], "left")
    return joined.select(
        F.col("id").cast("bigint").alias("id"),
        F.coalesce("products", F.lit(0)).cast("bigint").alias("products"),
        F.coalesce("reviewed", F.lit(0)).cast("bigint").alias("reviewed"),
        F.coalesce("reviews", F.lit(0)).cast("bigint").alias("reviews"))


def products_without_reviews(product: DataFrame, reviews: DataFrame) -> DataFrame:
    """Distinct catalogue asins that no review names."""
    reviewed = reviews.select(F.col("product_asin").alias("asin")).distinct()
    return product.select("asin").distinct().join(reviewed, "asin", "left_anti")


def rolling_product_rating(reviews: DataFrame, days: int = 30) -> DataFrame:
    """Per product and review day: review rows and mean rating over that day and the 29 before."""
    daily = reviews.groupBy("product_asin", "date").agg(
        F.count("*").alias("n"), F.sum("rating").alias("rating_sum"), F.count("rating").alias("rated"))
    # The window runs over one row per product and day, so even the busiest product
    # holds at most one row per calendar day.
    w = (Window.partitionBy("product_asin").orderBy(F.unix_date("date"))
         .rangeBetween(-(days - 1), 0))
    return daily.select(
        "product_asin", "date",
        F.sum("n").over(w).cast("bigint").alias("window_reviews"),
        F.try_divide(F.sum("rating_sum").over(w), F.sum("rated").over(w)).alias("window_avg"))


def distinct_edges(similars: DataFrame) -> DataFrame:
    return similars.select("product_asin", "similar_asin").distinct()


def similar_in_degree(similars: DataFrame, product: DataFrame) -> DataFrame:
    """Per named item: distinct products naming it, and whether it is a catalogue product."""
    sources = distinct_edges(similars).groupBy("similar_asin").agg(F.count("*").alias("sources"))
    known = product.select(F.col("asin").alias("similar_asin")).distinct().withColumn("in_catalog", F.lit(True))
    return (sources.join(known, "similar_asin", "left")
            .select("similar_asin", "sources", F.coalesce("in_catalog", F.lit(False)).alias("in_catalog")))


def reciprocal_similars(similars: DataFrame) -> DataFrame:
    """Unordered pairs of distinct products that name each other."""
    edges = distinct_edges(similars).filter(F.col("product_asin") != F.col("similar_asin"))
    forward = edges.filter(F.col("product_asin") < F.col("similar_asin")).select(
        F.col("product_asin").alias("asin_a"), F.col("similar_asin").alias("asin_b"))
    backward = edges.filter(F.col("product_asin") > F.col("similar_asin")).select(
        F.col("similar_asin").alias("asin_a"), F.col("product_asin").alias("asin_b"))
    return forward.join(backward, ["asin_a", "asin_b"], "left_semi")


def similar_group_affinity(similars: DataFrame, product: DataFrame) -> DataFrame:
    """Distinct similar edges counted per (source group, target group)."""
    groups = product_groups(product)
    src = groups.select(F.col("asin").alias("product_asin"), F.col("product_group").alias("source_group"))
    tgt = groups.select(F.col("asin").alias("similar_asin"), F.col("product_group").alias("target_group"))
    # Count per (source group, target asin) before meeting the target groups, so a
    # heavily named target is one partial row per source group, not one per edge.
    per_target = (distinct_edges(similars).join(src, "product_asin")
                  .groupBy("source_group", "similar_asin").agg(F.count("*").alias("n")))
    return (per_target.join(tgt, "similar_asin")
            .groupBy("source_group", "target_group")
            .agg(F.sum("n").cast("bigint").alias("edges")))


def customer_cohort_retention(reviews: DataFrame) -> DataFrame:
    """Per first-review month cohort and later month: active cohort members and cohort size."""
    active = reviews.select("id_client", F.trunc("date", "month").alias("month")).distinct()
    cohorts = active.groupBy("id_client").agg(F.min("month").alias("cohort"))
    sizes = cohorts.groupBy("cohort").agg(F.count("*").alias("cohort_size"))
    per_month = (active.join(cohorts, "id_client")
                 .groupBy("cohort", "month").agg(F.count("*").alias("active")))
    months_after = ((F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort"))
    return (per_month.join(sizes, "cohort")
            .select("cohort", "month", months_after.cast("int").alias("months_after"), "active", "cohort_size"))


def review_group_year_rollup(reviews: DataFrame, product: DataFrame) -> DataFrame:
    """Review rows and mean rating by group and year, with per-group, per-year and grand totals."""
    per_asin = (reviews.groupBy("product_asin", F.year("date").alias("year"))
                .agg(F.count("*").alias("n"), F.sum("rating").alias("rating_sum"),
                     F.count("rating").alias("rated")))
    grouped = reviews_with_main_group(per_asin, product)
    cube = grouped.cube("product_group", "year").agg(
        F.sum("n").cast("bigint").alias("reviews"),
        F.try_divide(F.sum("rating_sum"), F.sum("rated")).alias("avg_rating"),
        (F.grouping("product_group") == 1).alias("all_groups"),
        (F.grouping("year") == 1).alias("all_years"))
    return cube.select("product_group", F.col("year").cast("int").alias("year"),
                       "all_groups", "all_years", "reviews", "avg_rating")


def salesrank_bands(product: DataFrame, reviews: DataFrame) -> DataFrame:
    """Products and their review rows per group and power-of-ten sales-rank band."""
    products = product.groupBy("asin").agg(F.max("product_group").alias("product_group"),
                                           F.min("salesrank").alias("rank"))
    # The band is the number of decimal digits minus one, computed exactly on integers.
    band = F.when(F.col("rank") >= 1, F.length(F.col("rank").cast("string")) - 1).otherwise(F.lit(-1))
    counts = reviews.groupBy("product_asin").agg(F.count("*").alias("n"))
    joined = products.join(counts, products["asin"] == counts["product_asin"], "left")
    return (joined.groupBy("product_group", band.cast("int").alias("band"))
            .agg(F.count("*").alias("products"), F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("reviews")))


def review_gaps(reviews: DataFrame) -> DataFrame:
    """Per product with two or more review days: day count, longest gap and mean gap."""
    days = reviews.select("product_asin", "date").distinct()
    w = Window.partitionBy("product_asin").orderBy("date")
    gaps = days.withColumn("gap", F.datediff("date", F.lag("date").over(w)))
    agg = gaps.groupBy("product_asin").agg(
        F.count("*").alias("dates"), F.max("gap").alias("max_gap"),
        F.min("date").alias("first"), F.max("date").alias("last"))
    return (agg.filter(F.col("dates") >= 2)
            .select("product_asin", "dates", F.col("max_gap").cast("int").alias("max_gap"),
                    F.try_divide(F.datediff("last", "first"), F.col("dates") - 1).alias("mean_gap")))


# DuckDB statements stating what each job returns, over views named after the tables.
PRODUCT_REVIEW_STATS_SQL = """
SELECT product_asin, count(*) AS reviews, count(rating) AS rated, avg(rating)::DOUBLE AS avg_rating,
       sum(votes)::BIGINT AS votes, sum(helpful)::BIGINT AS helpful, min(date) AS first_date, max(date) AS last_date
FROM reviews GROUP BY product_asin
"""

CUSTOMER_REVIEW_STATS_SQL = """
SELECT id_client, count(*) AS reviews, count(DISTINCT product_asin) AS products,
       avg(rating)::DOUBLE AS avg_rating, min(date) AS first_date, max(date) AS last_date,
       count(DISTINCT date) AS active_days
FROM reviews GROUP BY id_client
"""

GROUP_MONTHLY_RATINGS_SQL = """
SELECT g.product_group, date_trunc('month', r.date)::DATE AS month, count(*) AS reviews,
       avg(r.rating)::DOUBLE AS avg_rating
FROM reviews r JOIN (SELECT DISTINCT asin, product_group FROM product) g ON g.asin = r.product_asin
GROUP BY 1, 2
"""

RATING_HISTOGRAM_SQL = """
SELECT product_group, rating, reviews,
       reviews / sum(reviews) OVER (PARTITION BY product_group) AS share
FROM (SELECT g.product_group, r.rating, count(*) AS reviews
      FROM reviews r JOIN (SELECT DISTINCT asin, product_group FROM product) g ON g.asin = r.product_asin
      GROUP BY 1, 2)
"""

HELPFULNESS_BY_RATING_SQL = """
SELECT rating, count(*) AS reviews, coalesce(sum(votes), 0)::BIGINT AS votes,
       coalesce(sum(helpful), 0)::BIGINT AS helpful,
       CASE WHEN sum(votes) FILTER (WHERE votes IS NOT NULL AND helpful IS NOT NULL) = 0 THEN NULL
            ELSE sum(helpful) FILTER (WHERE votes IS NOT NULL AND helpful IS NOT NULL)
                 / sum(votes) FILTER (WHERE votes IS NOT NULL AND helpful IS NOT NULL) END AS helpful_share
FROM reviews GROUP BY rating
"""

CATEGORY_COVERAGE_SQL = """
WITH links AS (SELECT DISTINCT product_asin, category_id FROM products_per_category
               WHERE category_id IN (SELECT id FROM category)),
rc AS (SELECT product_asin, count(*) AS n FROM reviews GROUP BY product_asin),
per AS (SELECT l.category_id, count(*) AS products, count(rc.n) AS reviewed, coalesce(sum(rc.n), 0) AS reviews
        FROM links l LEFT JOIN rc ON rc.product_asin = l.product_asin GROUP BY l.category_id)
SELECT c.id, coalesce(per.products, 0) AS products, coalesce(per.reviewed, 0) AS reviewed,
       coalesce(per.reviews, 0)::BIGINT AS reviews
FROM (SELECT DISTINCT id FROM category) c LEFT JOIN per ON per.category_id = c.id
"""

PRODUCTS_WITHOUT_REVIEWS_SQL = """
SELECT DISTINCT asin FROM product WHERE asin NOT IN (SELECT product_asin FROM reviews)
"""

ROLLING_PRODUCT_RATING_SQL = """
SELECT d.product_asin, d.date, count(*) AS window_reviews, avg(r.rating)::DOUBLE AS window_avg
FROM (SELECT DISTINCT product_asin, date FROM reviews) d
JOIN reviews r ON r.product_asin = d.product_asin AND r.date BETWEEN d.date - 29 AND d.date
GROUP BY d.product_asin, d.date
"""

SIMILAR_IN_DEGREE_SQL = """
SELECT similar_asin, count(DISTINCT product_asin) AS sources,
       similar_asin IN (SELECT asin FROM product) AS in_catalog
FROM similars GROUP BY similar_asin
"""

RECIPROCAL_SIMILARS_SQL = """
SELECT DISTINCT a.product_asin AS asin_a, a.similar_asin AS asin_b
FROM similars a JOIN similars b ON a.product_asin = b.similar_asin AND a.similar_asin = b.product_asin
WHERE a.product_asin < a.similar_asin
"""

SIMILAR_GROUP_AFFINITY_SQL = """
WITH e AS (SELECT DISTINCT product_asin, similar_asin FROM similars),
g AS (SELECT DISTINCT asin, product_group FROM product)
SELECT s.product_group AS source_group, t.product_group AS target_group, count(*) AS edges
FROM e JOIN g s ON s.asin = e.product_asin JOIN g t ON t.asin = e.similar_asin
GROUP BY 1, 2
"""

CUSTOMER_COHORT_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT id_client, date_trunc('month', date)::DATE AS month FROM reviews),
c AS (SELECT id_client, min(month) AS cohort FROM a GROUP BY id_client),
s AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY cohort)
SELECT c.cohort, a.month,
       CAST((year(a.month) - year(c.cohort)) * 12 + month(a.month) - month(c.cohort) AS INTEGER) AS months_after,
       count(*) AS active, s.cohort_size
FROM a JOIN c USING (id_client) JOIN s USING (cohort)
GROUP BY c.cohort, a.month, s.cohort_size
"""

REVIEW_GROUP_YEAR_ROLLUP_SQL = """
WITH g AS (SELECT asin, max(product_group) AS product_group FROM product GROUP BY asin),
r AS (SELECT g.product_group, CAST(year(r.date) AS INTEGER) AS year, r.rating
      FROM reviews r LEFT JOIN g ON g.asin = r.product_asin)
SELECT product_group, year, grouping(product_group) = 1 AS all_groups, grouping(year) = 1 AS all_years,
       count(*) AS reviews, avg(rating)::DOUBLE AS avg_rating
FROM r GROUP BY CUBE (product_group, year)
"""

SALESRANK_BANDS_SQL = """
WITH p AS (SELECT asin, max(product_group) AS product_group, min(salesrank) AS rank FROM product GROUP BY asin),
rc AS (SELECT product_asin, count(*) AS n FROM reviews GROUP BY product_asin)
SELECT p.product_group,
       CAST(CASE WHEN p.rank >= 1 THEN length(CAST(p.rank AS VARCHAR)) - 1 ELSE -1 END AS INTEGER) AS band,
       count(*) AS products, coalesce(sum(rc.n), 0)::BIGINT AS reviews
FROM p LEFT JOIN rc ON rc.product_asin = p.asin GROUP BY 1, 2
"""

REVIEW_GAPS_SQL = """
WITH d AS (SELECT DISTINCT product_asin, date FROM reviews),
g AS (SELECT product_asin, date, date - lag(date) OVER (PARTITION BY product_asin ORDER BY date) AS gap FROM d)
SELECT product_asin, count(*) AS dates, CAST(max(gap) AS INTEGER) AS max_gap,
       (max(date) - min(date)) / (count(*) - 1) AS mean_gap
FROM g GROUP BY product_asin HAVING count(*) >= 2
"""
