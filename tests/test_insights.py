"""Communities, adjusted ratings, histories, rating shifts, product sets, titles, correlations and tables in asin order."""

import datetime
import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from catalogspark.operators import correlation, history
from catalogspark.operators.baskets import frequent_product_sets
from catalogspark.operators.shifts import product_rating_shifts
from catalogspark.operators import titles as T
from catalogspark.sources.by_asin import rows_of_product, write_by_asin
from catalogspark.sources.tables import read_table, read_tables
from conftest import assert_same_rows, data_dir

REVIEW = "product_asin string, id_client string, date date, rating int"


def modularity(edges, group):
    inside, degree = Counter(), Counter()
    for a, b in edges:
        degree[group[a]] += 1
        degree[group[b]] += 1
        inside[group[a]] += group[a] == group[b]
    return sum(inside[g] / len(edges) - (degree[g] / 2 / len(edges)) ** 2 for g in degree)


def check_communities(rows, got):
    group = {r.asin: r.community for r in got}
    edges = {tuple(sorted(e)) for e in rows if e[0] != e[1]}
    assert len(got) == len(group) and set(group) == {a for e in rows for a in e}
    near, members = defaultdict(set), defaultdict(set)
    for a, g in group.items():
        members[g].add(a)
    for a, b in edges:
        if group[a] == group[b]:
            near[a].add(b)
            near[b].add(a)
    for g, own in members.items():
        seen, open_ = {g}, [g]
        while open_:
            fresh = near[open_.pop()] - seen
            seen |= fresh
            open_ += fresh
        assert seen == own and g == min(own)
    assert all(r.size == len(members[r.community]) for r in got)
    return edges, group


def test_review_history(spark):
    reviews = read_table(spark, data_dir("sf0.001"), "reviews")
    assert_same_rows(history.review_history_features(reviews), history.REVIEW_HISTORY_FEATURES_SQL, data_dir("sf0.001"))


def test_rank_correlation(spark):
    root = data_dir("odd")
    got = correlation.salesrank_review_correlation(read_table(spark, root, "product"), read_table(spark, root, "reviews"))
    assert_same_rows(got, correlation.SALESRANK_REVIEW_CORRELATION_SQL, root)


def test_rank_correlation_of_groups_with_a_single_value(spark):
    products = [(f"{g}{i}", g, 5 if g == "same rank" else i + 1) for g in ("same rank", "same reviews", "varied") for i in range(3)]
    reviews = [(asin, rating) for asin, g, rank in products for rating in [rank] * (1 if g == "same reviews" else int(asin[-1]) + 1)]
    got = correlation.salesrank_review_correlation(spark.createDataFrame(products, "asin string, product_group string, salesrank int"),
                                                   spark.createDataFrame(reviews, "product_asin string, rating int"))
    want = {("same rank", 3, 3, None, None), ("same reviews", 3, 3, None, 1.0), ("varied", 3, 3, 1.0, 1.0)}
    assert {tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in got.collect()} == want


def cheapest(days, penalty):
    """All cuts of a short series; of equal costs fewer periods win, then earlier starts from the last period on."""
    best = []
    for k in range(len(days)):
        for cuts in itertools.combinations(range(1, len(days)), k):
            edges = [0, *cuts, len(days)]
            parts = [np.array([r for day in days[a:b] for r in day], float) for a, b in zip(edges, edges[1:])]
            best.append((round(sum(((p - p.mean()) ** 2).sum() for p in parts) + penalty * len(parts), 7), len(parts), edges[-2::-1], edges))
    return min(best)[3]


def test_rating_shifts_match_exhaustive_search(spark):
    rng, rows, want = random.Random(3), [], set()
    start = datetime.date(2001, 1, 1)
    for p in range(60):
        days = [[rng.choice([1, 2, 5, 5, 4]) if d < 4 else rng.choice([1, 1, 2]) for _ in range(rng.randint(1, 4))] for d in range(rng.randint(1, 8))]
        rows += [(f"P{p}", None, start + datetime.timedelta(3 * d), r) for d, day in enumerate(days) for r in [*day, None]]
        edges = cheapest(days, 4.0)
        for a, b in zip(edges, edges[1:]):
            own = [r for day in days[a:b] for r in day]
            want.add((f"P{p}", start + datetime.timedelta(3 * a), start + datetime.timedelta(3 * b - 3), len(own), round(sum(own) / len(own), 9)))
    got = product_rating_shifts(spark.createDataFrame(rows, REVIEW).repartition(5), 4.0).collect()
    assert {(*tuple(r)[:4], round(r.avg_rating, 9)) for r in got} == want and len(got) == len(want) > 65
    assert product_rating_shifts(spark.createDataFrame([], REVIEW)).count() == 0


def test_frequent_sets_match_brute_force(spark):
    rng = random.Random(5)
    baskets = {f"C{c}": {f"P{min(rng.randrange(9), rng.randrange(9))}" for _ in range(rng.randint(1, 7))} for c in range(70)}
    rows = [(p, c, None, 5) for c, own in baskets.items() for p in own] * 2
    share = lambda items: sum(set(items) <= own for own in baskets.values())
    want = {}
    for size in range(2, 10):
        for items in itertools.combinations(sorted({r[0] for r in rows}), size):
            if share(items) * 1000 >= 100 * len(baskets):
                want[items] = (size, share(items), share(items) / len(baskets) / np.prod([share([i]) / len(baskets) for i in items]))
    got = {tuple(r.products): tuple(r)[1:] for r in frequent_product_sets(spark.createDataFrame(rows, REVIEW), 100).collect()}
    assert got.keys() == want.keys() and max(map(len, want)) > 2
    assert all(got[k][:2] == want[k][:2] and got[k][2] == pytest.approx(want[k][2]) for k in want)
    assert frequent_product_sets(spark.createDataFrame([], REVIEW)).count() == 0


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_near_identical_titles_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(T, "CROWDED", 5)
    rng, titles = random.Random(7), []
    for length in [8, 9, 12, 22, 23, 24, 25, 26, 27, 28, 40, 61] * 2:
        base = "".join(rng.choice("abé𝒳 c") for _ in range(length)).strip() + "zz"
        for _ in range(5):
            text = list(base)
            for _ in range(rng.randint(0, 3)):
                at = rng.randrange(len(text))
                text[at:at + rng.randint(0, 1)] = rng.choice(["", "q", "é"])
            titles.append("".join(text))
    titles += [f"The complete guide to {x} and all its neighbours" for x in ("ants", "Ants", "bees", "bears", "beers", "cats", "rats", "bats", "oats", "boats")]
    rows = [(f"A{i}", f"  {t.upper() if i % 3 else t}  ", ("Book", "Toy", None)[i % 7 % 3], 1) for i, t in enumerate(titles * 2)] + [("N", None, None, 1), ("S", "short", None, 1)]
    forms = defaultdict(set)
    for asin, title, group, _ in rows:
        form = " ".join((title or "").lower().split())
        if len(form) >= 8:
            forms[group, form].add(asin)
    want = set()
    for (g, a), (h, b) in itertools.combinations(sorted(forms, key=lambda k: (str(k[0]), k[1])), 2):
        if g == h and abs(len(a) - len(b)) < 3 and edits(a, b) <= 2:
            want.add((g, a, b, edits(a, b), min(forms[g, a]), min(forms[g, b]), len(forms[g, a]), len(forms[g, b])))
    got = [tuple(r) for r in T.near_identical_titles(spark.createDataFrame(rows, "asin string, title string, product_group string, salesrank int")).collect()]
    assert set(got) == want and len(got) == len(want) > 50


def test_tables_in_asin_order(spark, tmp_path):
    tables, root = read_tables(spark, data_dir("odd")), str(tmp_path)
    files = write_by_asin(spark, tables, root, max_rows=2000).orderBy("table_name", "file_no").collect()
    for name, key in (("product", "asin"), ("similars", "product_asin"), ("reviews", "product_asin"), ("products_per_category", "product_asin")):
        own = [f for f in files if f.table_name == name]
        assert [f.file_no for f in own] == list(range(1, len(own) + 1))
        assert all(f.row_count == 2000 for f in own[:-1]) and own[-1].row_count <= 2000
        assert all(a.last_asin <= b.first_asin for a, b in zip(own, own[1:]))
        given = getattr(tables, name)
        stored = [pq.ParquetFile(next((tmp_path / f"{name}_by_asin.parquet" / f"file_no={f.file_no}").glob("*.parquet"))).read() for f in own]
        assert all(t.column(key).to_pylist() == sorted(t.column(key).to_pylist()) for t in stored)
        assert Counter(tuple(r.values()) for t in stored for r in t.to_pylist()) == Counter(tuple(r) for r in given.collect())
    hot = tables.reviews.groupBy("product_asin").count().orderBy("count", ascending=False).first()
    found = rows_of_product(spark, root, "reviews", hot.product_asin)
    assert found.count() == hot["count"] > 2000
    rare = tables.product.orderBy("asin").first().asin
    assert len(rows_of_product(spark, root, "reviews", rare).inputFiles()) <= len(files)
    assert rows_of_product(spark, root, "reviews", "no such asin").count() == 0
