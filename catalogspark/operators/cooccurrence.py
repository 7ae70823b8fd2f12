"""Product pairs by shared reviewers, and recommendations from co-review behaviour.

Counting shared reviewers for every pair means, for each customer, every pair
of products they reviewed; one very active customer alone would produce
billions of pairs.  The exact top-k below avoids that:

1. The exact counts of the pairs among the ``probe`` most-reviewed products
   give T, a lower bound on the k-th largest count of all pairs.  While T is
   below 2 the probe is widened (8 and 64 times as many products).
2. Only products with at least T reviewers can reach T.  Among the customers
   left, the heavy ones are the (at most T-1) with more products than the T-th
   busiest customer.  A pair reaching T shares at least one light customer, so
   pairs are enumerated from light customers only, each bounded by the T-th
   largest product count.
3. For those candidates the heavy customers' share is added by a join, and the
   top k of the exact totals is the answer.

If T is still below 2, hardly any products share two reviewers. No pruning is possible then,
and every customer's pairs are counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalogspark.operators.approx import similar_reviewer_sets
from catalogspark.session import cut_lineage


def _pairs(members: DataFrame) -> DataFrame:
    a, b = members.alias("a"), members.alias("b")
    return (a.join(b, (F.col("a.id_client") == F.col("b.id_client")) & (F.col("a.asin") < F.col("b.asin")))
            .select(F.col("a.asin").alias("asin_a"), F.col("b.asin").alias("asin_b"),
                    F.col("a.id_client").alias("id_client")))


def _top(pairs: DataFrame, k: int) -> DataFrame:
    return pairs.orderBy(F.desc("shared"), "asin_a", "asin_b").limit(k)


def co_reviewed_pairs(reviews: DataFrame, k: int = 100, probe: int = 24) -> DataFrame:
    """The k product pairs (asin_a < asin_b) sharing the most distinct reviewers."""
    members = cut_lineage(reviews.select(F.col("product_asin").alias("asin"), "id_client").distinct())
    degree = members.groupBy("asin").agg(F.count("*").alias("clients"))
    bound = 0
    for size in (probe, probe * 8, probe * 64):
        # At most ``size`` products are probed, so the broadcast list and the probe's pairs are bounded.
        busiest = degree.orderBy(F.desc("clients"), "asin").limit(size).select("asin")
        probed = members.join(F.broadcast(busiest), "asin", "left_semi")
        probe_counts = _pairs(probed).groupBy("asin_a", "asin_b").agg(F.count("*").alias("shared"))
        kth = _top(probe_counts, k).agg(F.count("*").alias("n"), F.min("shared").alias("v")).first()
        bound = kth["v"] if kth["n"] == k else 0
        if bound >= 2:
            break
    if bound < 2:
        counts = _pairs(members).groupBy("asin_a", "asin_b").agg(F.count("*").alias("shared"))
        return _top(counts, k)

    kept = members.join(degree.filter(F.col("clients") >= bound), "asin", "left_semi")
    busy = kept.groupBy("id_client").agg(F.count("*").alias("products")).filter(F.col("products") >= 2)
    cutoff = busy.orderBy(F.desc("products")).limit(bound).agg(F.min("products"), F.count("*")).first()
    limit = cutoff[0] if cutoff[1] == bound else 0
    heavy_ids = busy.filter(F.col("products") > limit).select("id_client")
    # Fewer than ``bound`` heavy customers exist, so broadcasting their ids is bounded.
    heavy = kept.join(F.broadcast(heavy_ids), "id_client", "left_semi")
    light = (kept.join(busy.filter(F.col("products") <= limit).select("id_client"), "id_client", "left_semi"))
    n_heavy = heavy_ids.count()
    light_counts = (_pairs(light).groupBy("asin_a", "asin_b").agg(F.count("*").alias("light"))
                    .filter(F.col("light") >= bound - n_heavy))
    heavy_counts = (light_counts.select("asin_a", "asin_b")
                    .join(heavy.withColumnRenamed("asin", "asin_a"), "asin_a")
                    .join(heavy.withColumnRenamed("asin", "asin_b"), ["asin_b", "id_client"], "left_semi")
                    .groupBy("asin_a", "asin_b").agg(F.count("*").alias("heavy")))
    totals = (light_counts.join(heavy_counts, ["asin_a", "asin_b"], "left")
              .select("asin_a", "asin_b",
                      (F.col("light") + F.coalesce("heavy", F.lit(0))).alias("shared")))
    return _top(totals, k).select("asin_a", "asin_b", "shared")


def similar_item_recommendations(reviews: DataFrame, similars: DataFrame, per_product: int = 5,
                                 threshold: float = 0.2) -> DataFrame:
    """Per product, up to ``per_product`` items with the most similar reviewer sets that the
    product's own similar list does not already name.

    Items count as similar from a Jaccard similarity of ``threshold`` on, and all such items are found.
    Fewer than five reviewers are too little evidence for an item to take part.
    """
    pairs = similar_reviewer_sets(reviews, threshold=threshold, min_clients=5)
    both = (pairs.select(F.col("asin_a").alias("product_asin"), F.col("asin_b").alias("recommended_asin"), "jaccard")
            .union(pairs.select(F.col("asin_b").alias("product_asin"), F.col("asin_a").alias("recommended_asin"),
                                "jaccard")))
    known = similars.select("product_asin", F.col("similar_asin").alias("recommended_asin"))
    fresh = both.join(known, ["product_asin", "recommended_asin"], "left_anti")
    w = Window.partitionBy("product_asin").orderBy(F.desc("jaccard"), "recommended_asin")
    return (fresh.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= per_product)
            .select("product_asin", "recommended_asin", "jaccard", F.col("rank").cast("int").alias("rank")))


CO_REVIEWED_PAIRS_SQL = """
WITH m AS (SELECT DISTINCT product_asin AS asin, id_client FROM reviews)
SELECT a.asin AS asin_a, b.asin AS asin_b, count(*) AS shared
FROM m a JOIN m b ON a.id_client = b.id_client AND a.asin < b.asin
GROUP BY 1, 2 ORDER BY shared DESC, asin_a, asin_b LIMIT 100
"""
