import math
import random

import pytest
from pyspark.sql import functions as F

from catalogspark import jobs
from catalogspark.operators import approx as X
from catalogspark.operators import cooccurrence as C
from conftest import assert_same_rows, data_dir, duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    return data_dir(request.param)


def test_distinct_reviewers_within_bounds(spark, root):
    got = {(r.product_group, r.year): r.clients for r in jobs.approx_distinct_reviewers_by_group_job(spark, root).collect()}
    want = {(g, y): n for g, y, n in duck(root).execute(X.APPROX_DISTINCT_REVIEWERS_EXACT_SQL).fetchall()}
    assert set(got) == set(want)
    for key, exact in want.items():
        allowed = 0.05 * exact if exact >= 1000 else 50
        assert abs(got[key] - exact) <= allowed, key


def test_sketches_merge_over_years(spark, root):
    sketches = X.distinct_reviewer_sketches(spark.read.parquet(f"{root}/reviews.parquet"),
                                            spark.read.parquet(f"{root}/product.parquet"))
    merged = {r.product_group: r.clients for r in X.distinct_reviewers_over_years(sketches, [2003, 2004]).collect()}
    exact = dict(duck(root).execute(
        "WITH g AS (SELECT asin, max(product_group) AS product_group FROM product GROUP BY asin) "
        "SELECT g.product_group, count(DISTINCT r.id_client) FROM reviews r LEFT JOIN g ON g.asin = r.product_asin "
        "WHERE year(r.date) IN (2003, 2004) GROUP BY 1").fetchall())
    assert set(merged) == set(exact)
    for g, n in exact.items():
        assert abs(merged[g] - n) <= max(0.05 * n, 50)


def test_helpful_quantiles_ranks(spark, root):
    rows = jobs.approx_helpful_quantiles_job(spark, root).collect()
    con = duck(root)
    for r in rows:
        cond = "g.product_group IS NULL" if r.product_group is None else f"g.product_group = '{r.product_group}'"
        base = ("WITH g AS (SELECT asin, max(product_group) AS product_group FROM product GROUP BY asin) "
                "SELECT {} FROM reviews r LEFT JOIN g ON g.asin = r.product_asin WHERE helpful IS NOT NULL AND " + cond)
        n = con.execute(base.format("count(*)")).fetchall()[0][0]
        assert r.n == n
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            below = con.execute(base.format(f"count(*) FILTER (WHERE helpful < {value})")).fetchall()[0][0]
            upto = con.execute(base.format(f"count(*) FILTER (WHERE helpful <= {value})")).fetchall()[0][0]
            target = q * n
            assert below - 0.01 * n <= target <= upto + 0.01 * n


def test_heavy_reviewers_bounds(spark, root):
    got = {r.id_client: r.reviews for r in jobs.approx_heavy_reviewers_job(spark, root).collect()}
    con = duck(root)
    total = con.execute("SELECT count(*) FROM reviews").fetchall()[0][0]
    counts = dict(con.execute("SELECT id_client, count(*) FROM reviews GROUP BY 1").fetchall())
    share = 0.001
    assert {c for c, n in counts.items() if n >= share * total} <= set(got)
    assert all(counts[c] >= share * total / 2 for c in got)
    assert all(abs(got[c] - counts[c]) <= share * total / 2 for c in got)


def test_similar_reviewer_sets_bounds(spark, root):
    got = {(r.asin_a, r.asin_b): r.jaccard for r in jobs.approx_similar_reviewer_sets_job(spark, root).collect()}
    exact = {(a, b): j for a, b, j in duck(root).execute("""
        WITH m AS (SELECT DISTINCT product_asin AS asin, id_client FROM reviews),
        s AS (SELECT asin, count(*) AS n FROM m GROUP BY asin HAVING count(*) >= 20),
        e AS (SELECT m.* FROM m JOIN s USING (asin))
        SELECT a.asin, b.asin, count(*) / (sa.n + sb.n - count(*)) AS j
        FROM e a JOIN e b ON a.id_client = b.id_client AND a.asin < b.asin
        JOIN s sa ON sa.asin = a.asin JOIN s sb ON sb.asin = b.asin
        GROUP BY a.asin, b.asin, sa.n, sb.n""").fetchall()}
    assert {p for p, j in exact.items() if j >= 0.6} <= set(got)
    for p, j in got.items():
        assert exact.get(p, 0.0) >= 0.4 and abs(exact[p] - j) <= 0.1


def test_sample_by_group(spark, root):
    first = jobs.review_sample_by_group_job(spark, root)
    rows = first.collect()
    assert len({r.id for r in rows}) == len(rows)
    again = {r.id for r in jobs.review_sample_by_group_job(spark, root).collect()}
    assert again == {r.id for r in rows}
    sizes = dict(duck(root).execute(
        "WITH g AS (SELECT asin, max(product_group) AS product_group FROM product GROUP BY asin) "
        "SELECT g.product_group, count(*) FROM reviews r LEFT JOIN g ON g.asin = r.product_asin GROUP BY 1").fetchall())
    taken = {}
    for r in rows:
        taken[r.product_group] = taken.get(r.product_group, 0) + 1
    for g, n in sizes.items():
        assert abs(taken.get(g, 0) - 0.01 * n) <= 3 * math.sqrt(n * 0.01) + 1, g


def test_co_reviewed_pairs_matches_sql(spark, root):
    assert_same_rows(jobs.co_reviewed_pairs_job(spark, root), C.CO_REVIEWED_PAIRS_SQL, root)


def test_co_reviewed_pairs_without_pruning(spark):
    # Made-up reviews where every shared count is 1, so the plain count runs.
    rows = [(i, f"P{p}", None, f"C{c}", 5, 1, 1) for i, (p, c) in enumerate([(1, 1), (2, 1), (3, 2), (4, 2), (1, 3)])]
    df = spark.createDataFrame(rows, "id long, product_asin string, date date, id_client string, "
                                     "rating int, votes int, helpful int")
    got = sorted(tuple(r) for r in C.co_reviewed_pairs(df).collect())
    assert got == [("P1", "P2", 1), ("P3", "P4", 1)]


def _made_up_members(spark):
    # Made-up reviews: customer H reviewed every product; each product has four
    # customers of its own, except P0 and P1, which share all their customers.
    rows = []
    for p in range(60):
        own = range(100, 104) if p < 2 else range(1000 + 4 * p, 1004 + 4 * p)
        rows += [(f"P{p}", "H")] + [(f"P{p}", f"C{c}") for c in own]
    rows.append(("P1", "H"))  # a repeated review counts once
    return spark.createDataFrame(rows, "product_asin string, id_client string")


def test_similar_sets_match_brute_force(spark):
    # Made-up reviews: H reviewed every product, and many sets differ by a few customers.
    rng = random.Random(4)
    sets = {}
    for p in range(80):
        near = set(sets[f"P{rng.randrange(p)}"]) if p and rng.random() < 0.6 else set()
        own = {c for c in near if rng.random() < 0.9} | {f"C{rng.randrange(400)}" for _ in range(rng.randint(0, 9))}
        sets[f"P{p}"] = own | {"H"}
    known = {}
    for a in sets:
        for b in sets:
            if a < b and min(len(sets[a]), len(sets[b])) >= 5:
                known[a, b] = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
    want = {pair: similarity for pair, similarity in known.items() if similarity >= 0.4}
    reviews = spark.createDataFrame([(p, c) for p, own in sets.items() for c in own], "product_asin string, id_client string")
    got = {(r.asin_a, r.asin_b): r.jaccard for r in X.similar_reviewer_sets(reviews, threshold=0.4, min_clients=5).collect()}
    assert got == want and len(want) > 20
    want = {pair: similarity for pair, similarity in known.items() if similarity >= 0.2}
    wide = X.similar_reviewer_sets(reviews, threshold=0.2, min_clients=5).collect()
    assert {(r.asin_a, r.asin_b): r.jaccard for r in wide} == want
    named = spark.createDataFrame([(a, b) for a, b in want][:3], "product_asin string, similar_asin string")
    advice = C.similar_item_recommendations(reviews, named, per_product=2).collect()
    for r in advice:
        pair = tuple(sorted((r.product_asin, r.recommended_asin)))
        assert r.jaccard == want[pair]
        better = [b for b in sets if b != r.product_asin and want.get(tuple(sorted((r.product_asin, b))), 0) > r.jaccard
                  and (r.product_asin, b) not in list(want)[:3]]
        assert len(better) < r["rank"]
    assert {r.product_asin for r in advice} >= {b for _, b in want}


def test_similar_sets_with_hot_customer_match_brute_force(spark):
    reviews = _made_up_members(spark)
    got = {(r.asin_a, r.asin_b): r.jaccard
           for r in X.similar_reviewer_sets(reviews, threshold=0.5, min_clients=5).collect()}
    assert got == {("P0", "P1"): 1.0}


def test_a_customer_who_reviewed_everything_pairs_up_nothing(spark):
    reviews = _made_up_members(spark)
    members = reviews.select(reviews.product_asin.alias("asin"), "id_client").distinct()
    sizes = members.groupBy("asin").count().withColumnRenamed("count", "clients")
    assert X._rare_members(members, sizes, 0.2, 5).filter("id_client = 'H'").count() == 0


def test_large_sets_that_share_one_rare_reviewer_are_not_compared(spark):
    sets = {"A": range(40), "B": range(39, 79), "C": range(100, 140), "D": range(104, 144)}
    rows = [(asin, str(c)) for asin, clients in sets.items() for c in clients]
    members = spark.createDataFrame(rows, "asin string, id_client string")
    sizes = members.groupBy("asin").agg(F.count("*").alias("clients"))
    pairs = X._promising_pairs(X._rare_members(members, sizes, 0.2, 5), 0.2).collect()
    assert [(r.small, r.large, r.both) for r in pairs] == [("C", "D", 80)]
    got = X.similar_reviewer_sets(members.withColumnRenamed("asin", "product_asin"), 0.2, 5).collect()
    assert [(r.asin_a, r.asin_b, round(r.jaccard, 9)) for r in got] == [("C", "D", round(36 / 44, 9))]
