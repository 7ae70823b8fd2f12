"""What was known about a review's product and customer before the day it was written."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _record_before(reviews: DataFrame, key: str, name: str) -> DataFrame:
    """Per value of ``key`` and day: its reviews before that day, their mean rating and the last day of them.

    Reviews are summed per day first, so the running sums see at most one row a
    day, however many reviews a product has.
    """
    days = reviews.groupBy(key, "date").agg(F.count("*").alias("n"), F.sum("rating").alias("stars"), F.count("rating").alias("rated"))
    before = Window.partitionBy(key).orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    total = lambda c: F.sum(c).over(before)
    return days.select(key, "date", F.coalesce(total("n"), F.lit(0)).alias(f"{name}_reviews"),
                       F.try_divide(total("stars"), total("rated")).alias(f"{name}_avg"), F.max("date").over(before).alias(f"{name}_last"))


def review_history_features(reviews: DataFrame) -> DataFrame:
    """Each review with the record of its product and of its customer up to the day before.

    Reviews of the same day never count, so nothing a model learns from comes from
    the review's own day or later.  Without earlier reviews the counts are 0 and the
    other features NULL.
    """
    return (reviews.select("id", "product_asin", "id_client", "date", "rating")
            .join(_record_before(reviews, "product_asin", "product"), ["product_asin", "date"])
            .join(_record_before(reviews, "id_client", "client"), ["id_client", "date"])
            .select("id", "product_asin", "id_client", "date", "rating", "product_reviews", "product_avg", "product_last",
                    "client_reviews", "client_avg", "client_last"))


REVIEW_HISTORY_FEATURES_SQL = """
SELECT r.id, r.product_asin, r.id_client, r.date, r.rating,
       (SELECT count(*) FROM reviews e WHERE e.product_asin = r.product_asin AND e.date < r.date) AS product_reviews,
       (SELECT avg(e.rating) FROM reviews e WHERE e.product_asin = r.product_asin AND e.date < r.date) AS product_avg,
       (SELECT max(e.date) FROM reviews e WHERE e.product_asin = r.product_asin AND e.date < r.date) AS product_last,
       (SELECT count(*) FROM reviews e WHERE e.id_client = r.id_client AND e.date < r.date) AS client_reviews,
       (SELECT avg(e.rating) FROM reviews e WHERE e.id_client = r.id_client AND e.date < r.date) AS client_avg,
       (SELECT max(e.date) FROM reviews e WHERE e.id_client = r.id_client AND e.date < r.date) AS client_last
FROM reviews r
"""
