"""Sets of products that many customers reviewed together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogspark.session import cut_lineage


def frequent_product_sets(reviews: DataFrame, per_mille: int = 2) -> DataFrame:
    """Every set of two or more products that at least ``per_mille`` thousandths of the customers reviewed.

    Only products that are frequent themselves can be in such a set, so the others
    leave the baskets before FP-growth looks for sets in parallel.  ``lift`` compares a set's
    share of customers with what chance would give; above 1 means together more often.
    """
    members = reviews.select(F.col("product_asin").alias("asin"), "id_client").distinct()
    members = cut_lineage(members)
    clients = members.select("id_client").distinct().count()
    least = max(1, -(-per_mille * clients // 1000))
    items = cut_lineage(members.groupBy("asin").agg(F.count("*").alias("own")).filter(F.col("own") >= least))
    baskets = cut_lineage(members.join(items, "asin", "left_semi").groupBy("id_client").agg(F.collect_list("asin").alias("items")).filter(F.size("items") > 1))
    none = reviews.sparkSession.createDataFrame([], "products array<string>, size int, customers long, lift double")
    count = baskets.count()
    if count < least:
        return none
    # Half a customer less, so that rounding the share never loses a set.
    found = FPGrowth(itemsCol="items", minSupport=max(0.0, (least - 0.5) / count)).fit(baskets).freqItemsets
    sets = cut_lineage(found.filter(F.size("items") > 1).select(F.array_sort("items").alias("products"), F.col("freq").alias("customers")))
    chance = (sets.select("products", "customers", F.explode("products").alias("asin")).join(items, "asin")
              .groupBy("products", "customers").agg(F.product(F.col("own") / F.lit(float(clients))).alias("chance")))
    return chance.select("products", F.size("products").alias("size"), "customers", (F.col("customers") / F.lit(float(clients)) / F.col("chance")).alias("lift"))
