"""Approximate and sampled answers with stated error bounds.

Each job keeps per-task memory bounded and merges partial summaries through
Spark's shuffle: HyperLogLog sketches for distinct counts, a quantile summary
for percentiles and Misra-Gries counters for heavy hitters.  Similar reviewer
sets are found exactly.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catalogspark.operators.analytics import reviews_with_main_group
from catalogspark.session import cut_lineage

HLL_LG_K = 14
QUANTILE_ACCURACY = 10000


def distinct_reviewer_sketches(reviews: DataFrame, product: DataFrame) -> DataFrame:
    """One mergeable HyperLogLog sketch of customers per (product_group, year)."""
    grouped = reviews_with_main_group(reviews.select("product_asin", "date", "id_client"), product)
    return (grouped.groupBy("product_group", F.year("date").cast("int").alias("year"))
            .agg(F.hll_sketch_agg("id_client", HLL_LG_K).alias("sketch")))


def distinct_reviewers_by_group(reviews: DataFrame, product: DataFrame) -> DataFrame:
    """Estimated distinct customers per (product_group, year)."""
    return distinct_reviewer_sketches(reviews, product).select(
        "product_group", "year", F.hll_sketch_estimate("sketch").cast("bigint").alias("clients"))


def distinct_reviewers_over_years(sketches: DataFrame, years) -> DataFrame:
    """Estimated distinct customers per group over a set of years, merged from stored sketches."""
    return (sketches.filter(F.col("year").isin(list(years)))
            .groupBy("product_group")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("bigint").alias("clients")))


def helpful_quantiles(reviews: DataFrame, product: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of helpful votes per product group."""
    grouped = reviews_with_main_group(reviews.select("product_asin", "helpful"), product)
    q = F.percentile_approx("helpful", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = (grouped.filter(F.col("helpful").isNotNull())
           .groupBy("product_group").agg(F.count("*").alias("n"), q.alias("q")))
    return agg.select("product_group", "n", *[F.col("q")[i].cast("int").alias(name)
                                               for i, name in enumerate(("p50", "p90", "p99"))])


def _misra_gries(capacity: int):
    """Per-partition Misra-Gries summary with ``capacity`` counters, as a mapInPandas function.

    Each Arrow batch is counted, merged into the counters, and the counters are
    cut back to ``capacity`` by subtracting the (capacity+1)-th largest count.
    Every estimate undercounts its key by at most rows/(capacity+1).
    """
    def summarise(batches):
        counters = pd.Series(dtype="int64")
        for batch in batches:
            counts = batch["id_client"].value_counts()
            counters = counters.add(counts, fill_value=0).astype("int64")
            if len(counters) > capacity:
                cut = counters.nlargest(capacity + 1).iloc[-1]
                counters = counters[counters > cut] - cut
        yield pd.DataFrame({"id_client": counters.index.astype(object), "estimate": counters.values})
    return summarise


def heavy_reviewers(reviews: DataFrame, share: float = 0.001) -> DataFrame:
    """Customers with at least ``share`` of all review rows, found with bounded-memory counting.

    Each task keeps ceil(2/share) counters, so merged estimates undercount by at
    most share*N/2.  Keys whose merged estimate reaches share*N/2 (at most
    2/share of them) are then counted exactly; those whose exact count reaches
    share*N/2 are reported, which includes every customer with share*N rows.
    """
    capacity = math.ceil(2 / share)
    clients = reviews.select("id_client")
    total = clients.agg(F.count("*")).scalar()
    floor = F.lit(share / 2) * total
    summary = clients.mapInPandas(_misra_gries(capacity),
                                  T.StructType([T.StructField("id_client", T.StringType()),
                                                T.StructField("estimate", T.LongType())]))
    candidates = (summary.groupBy("id_client").agg(F.sum("estimate").alias("estimate"))
                  .filter(F.col("estimate") >= floor).select("id_client"))
    # At most 2/share candidates pass, since estimates never exceed true counts.
    exact = (clients.join(F.broadcast(candidates), "id_client", "left_semi")
             .groupBy("id_client").agg(F.count("*").alias("reviews")))
    return exact.filter(F.col("reviews") >= floor)


def _rare_members(members: DataFrame, sizes: DataFrame, threshold: float, min_clients: int) -> DataFrame:
    """The members by which similar sets must meet: each set's rarest ones.

    Members stand in one order, rarest first.  Sets of n and m members whose
    similarity is t or more share at least t / (1 + t) * (n + m), and m is at least
    t * n and ``min_clients``.  So they share one of the first n - shared + 1 members
    of each.  Members of equal rarity stay together, so only counts per rarity are
    ordered, never a set.

    :return: ``asin``, ``id_client``, ``clients`` (the set's size), ``last`` (the rarity up to which all
        its members are here) and ``rest`` (how many are not).
    """
    spread = members.groupBy("id_client").agg(F.count("*").alias("products"))
    rated = members.join(spread, "id_client")
    upto = Window.partitionBy("asin").orderBy("products")
    other = F.greatest(F.lit(threshold) * F.col("clients"), F.lit(min_clients))
    need = F.col("clients") - F.ceil(F.lit(threshold / (1 + threshold)) * (F.col("clients") + other) - 1e-6) + 1
    cutoff = (rated.groupBy("asin", "products").agg(F.count("*").alias("n"))
              .withColumn("before", F.sum("n").over(upto) - F.col("n"))
              .join(sizes, "asin").filter(F.col("before") < need)
              .groupBy("asin", "clients").agg(F.max("products").alias("last"), (F.col("clients") - F.sum("n")).alias("rest")))
    return (rated.join(cutoff, "asin").filter((F.col("products") <= F.col("last")) & (F.col("products") > 1))
            .select("asin", "id_client", "clients", "last", "rest"))


def _promising_pairs(rare: DataFrame, threshold: float) -> DataFrame:
    """Pairs of sets that can still reach ``threshold`` given the rare members they share, the smaller set first."""
    a, b = rare.alias("a"), rare.alias("b")
    fits = F.least("a.clients", "b.clients") >= F.lit(threshold - 1e-9) * F.greatest("a.clients", "b.clients")
    a_smaller = F.struct("a.clients", "a.asin") < F.struct("b.clients", "b.asin")
    # Past the lower of both rarities, that set's own rest bounds what can still be shared.
    rest = (F.when(F.col("a.last") < F.col("b.last"), F.col("a.rest")).when(F.col("a.last") > F.col("b.last"), F.col("b.rest"))
            .otherwise(F.least("a.rest", "b.rest")))
    return (a.join(b, (F.col("a.id_client") == F.col("b.id_client")) & (F.col("a.asin") < F.col("b.asin")) & fits)
            .select(F.when(a_smaller, F.col("a.asin")).otherwise(F.col("b.asin")).alias("small"),
                    F.when(a_smaller, F.col("b.asin")).otherwise(F.col("a.asin")).alias("large"),
                    (F.col("a.clients") + F.col("b.clients")).alias("both"), rest.alias("rest"))
            .groupBy("small", "large", "both", "rest").agg(F.count("*").alias("met"))
            .filter(F.col("met") + F.col("rest") >= F.lit(threshold / (1 + threshold)) * F.col("both") - 1e-6))


def similar_reviewer_sets(reviews: DataFrame, threshold: float = 0.5, min_clients: int = 20) -> DataFrame:
    """Product pairs whose distinct-reviewer sets have Jaccard similarity >= ``threshold``.

    The result is exact.  Only products that share one of their rarest reviewers
    meet (see ``_rare_members``), and only if their sizes allow the similarity, so a
    customer who reviewed every product does not pair them up.  Most pairs share too
    few rare reviewers to get there even if all others were shared; the whole sets
    are compared for the remaining pairs only, member by member of the smaller one.
    """
    members = reviews.select(F.col("product_asin").alias("asin"), "id_client").distinct()
    sizes = members.groupBy("asin").agg(F.count("*").alias("clients")).filter(F.col("clients") >= min_clients)
    members = cut_lineage(members.join(sizes.select("asin"), "asin", "left_semi"))
    sizes = members.groupBy("asin").agg(F.count("*").alias("clients"))
    rare = cut_lineage(_rare_members(members, sizes, threshold, min_clients))
    candidates = _promising_pairs(rare, threshold)
    shared = (candidates.select("small", "large", "both").join(members.withColumnRenamed("asin", "small"), "small")
              .join(members.withColumnRenamed("asin", "large"), ["large", "id_client"])
              .groupBy(F.least("small", "large").alias("asin_a"), F.greatest("small", "large").alias("asin_b"), "both")
              .agg(F.count("*").alias("shared")))
    return (shared.withColumn("jaccard", F.col("shared") / (F.col("both") - F.col("shared")))
            .filter(F.col("jaccard") >= threshold).select("asin_a", "asin_b", "jaccard"))


def sample_by_group(reviews: DataFrame, product: DataFrame, fraction: float = 0.01,
                    seed: int = 17) -> DataFrame:
    """The same fraction of every product group's reviews, each row kept independently.

    A row is kept when a seeded hash of its review id, read as a number in
    [0, 1), is below ``fraction``: the sample does not depend on partitioning and
    repeats exactly for the same seed and input.
    """
    unit = F.xxhash64(F.col("id"), F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / float(1 << 53)
    grouped = reviews_with_main_group(reviews, product)
    return grouped.filter(unit < fraction).select(
        "id", "product_asin", "date", "id_client", "rating", "votes", "helpful", "product_group")


# DuckDB statements for the exact parts of these jobs.
APPROX_DISTINCT_REVIEWERS_EXACT_SQL = """
WITH g AS (SELECT asin, max(product_group) AS product_group FROM product GROUP BY asin)
SELECT g.product_group, CAST(year(r.date) AS INTEGER) AS year, count(DISTINCT r.id_client) AS clients
FROM reviews r LEFT JOIN g ON g.asin = r.product_asin GROUP BY 1, 2
"""
