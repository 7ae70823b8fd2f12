from collections import defaultdict, deque

import numpy as np
import pyarrow.parquet as pq
import pytest

from catalogspark.operators import dump as D
from catalogspark.operators import graph as G
from conftest import data_dir
from dump_oracle import parse


@pytest.fixture(scope="module")
def similar_rows():
    rows = pq.read_table(f"{data_dir('odd')}/similars.parquet").to_pylist()
    return [(r["product_asin"], r["similar_asin"]) for r in rows]


@pytest.fixture(scope="module")
def similars_df(spark, similar_rows):
    return spark.createDataFrame(similar_rows, "product_asin string, similar_asin string")


def graph(rows):
    nodes = {a for e in rows for a in e}
    out = defaultdict(set)
    for a, b in rows:
        if a != b:
            out[a].add(b)
    return nodes, out


def subject(out):
    return max(sorted(out), key=lambda a: len(out[a]))


def test_two_hop_and_hops(spark, similars_df, similar_rows):
    nodes, out = graph(similar_rows)
    src = subject(out)
    via = defaultdict(set)
    for u in out[src]:
        for v in out.get(u, ()):
            if v != src and v not in out[src]:
                via[v].add(u)
    got = {r.asin: r.via for r in G.two_hop(similars_df, src).collect()}
    assert got == {v: len(us) for v, us in via.items()}
    hops, queue = {src: 0}, deque([src])
    while queue:
        u = queue.popleft()
        for v in out.get(u, ()):
            if v not in hops:
                hops[v] = hops[u] + 1
                queue.append(v)
    assert {r.asin: r.hops for r in G.hops_from(similars_df, src).collect()} == hops
    assert G.hops_from(similars_df, "no such asin").count() == 0


def test_neighborhood_sizes(similars_df, similar_rows):
    _, out = graph(similar_rows)
    want = {}
    for a, near in list(out.items()):
        if near:
            reach = set(near) | {w for v in near for w in out.get(v, ())}
            reach.discard(a)
            want[a] = (len(near), len(reach))
    got = {r.asin: (r.hop1, r.within2) for r in G.neighborhood_sizes(similars_df).collect()}
    assert got == want


def test_components(similars_df, similar_rows):
    nodes, _ = graph(similar_rows)
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in similar_rows:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for n in nodes:
        members[find(n)].append(n)
    want = {n: (min(ms), len(ms)) for ms in members.values() for n in ms}
    got = {r.asin: (r.component, r.size) for r in G.connected_components(similars_df).collect()}
    assert got == want


def test_components_follow_the_links_once_a_round(spark, similars_df, monkeypatch):
    plans, store = [], G.store_step

    def stored(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return store(df)
    monkeypatch.setattr(G, "store_step", stored)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        G.component_labels(G.similar_graph(similars_df)[1])
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    follows = [plan.count("FileScan parquet [a#") for plan in plans[2:]]
    assert 1 in follows and max(follows) == 1


def test_pagerank(similars_df, similar_rows):
    nodes, out = graph(similar_rows)
    order = sorted(nodes)
    index = {a: i for i, a in enumerate(order)}
    n, d = len(order), 0.85
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        nxt = np.full(n, (1 - d) / n)
        dangling = sum(r[index[a]] for a in order if not out.get(a))
        nxt += d * dangling / n
        for a, near in out.items():
            for b in near:
                nxt[index[b]] += d * r[index[a]] / len(near)
        if np.max(np.abs(nxt - r)) < 1e-15:
            r = nxt
            break
        r = nxt
    got = {row.asin: row.pagerank for row in G.pagerank(similars_df).collect()}
    assert set(got) == set(order)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for a in order:
        assert abs(got[a] - r[index[a]]) <= 1e-8 * r[index[a]]


def test_triangles(similars_df, similar_rows):
    nodes, _ = graph(similar_rows)
    adj = defaultdict(set)
    for a, b in similar_rows:
        if a != b:
            adj[a].add(b)
            adj[b].add(a)
    want = {n: sum(1 for v in adj[n] for w in adj[n] if v < w and w in adj[v]) for n in nodes}
    got = {r.asin: r.triangles for r in G.triangles(similars_df).collect()}
    assert got == want
    assert sum(want.values()) > 0


def test_triangles_on_a_made_up_graph(spark):
    # Two triangles sharing the edge a-b, plus a pendant node and a self-loop.
    rows = [("a", "b"), ("b", "c"), ("c", "a"), ("b", "d"), ("d", "a"), ("e", "a"), ("e", "e"), ("a", "b")]
    df = spark.createDataFrame(rows, "product_asin string, similar_asin string")
    got = {r.asin: r.triangles for r in G.triangles(df).collect()}
    assert got == {"a": 2, "b": 2, "c": 1, "d": 1, "e": 0}


def test_ancestor_closure(spark):
    path = f"{data_dir('odd')}/dump_lines.parquet"
    table = pq.read_table(path, columns=["file", "line_no", "text"]).to_pylist()
    tree = parse((r["file"], r["line_no"], r["text"]) for r in table)["category_tree"]
    up = defaultdict(set)
    for child, par, _ in tree:
        if par is not None:
            up[child].add(par)
    want = {}
    for c in list(up):
        dist, queue = {}, deque([(c, 0)])
        while queue:
            x, k = queue.popleft()
            for p in up[x]:
                if p not in dist:
                    dist[p] = k + 1
                    queue.append((p, k + 1))
        for p, k in dist.items():
            want[(c, p)] = k
    got = {(r.category_id, r.ancestor_id): r.distance
           for r in G.ancestor_closure(D.category_tree(D.parse_dump(spark.read.parquet(path)))).collect()}
    assert got == want


def test_ancestor_closure_with_a_cycle(spark):
    # Made-up hierarchy: 1 <- 2 <- 3 and a cycle 4 <-> 5.
    rows = [(2, 1, 2), (3, 2, 3), (1, None, 1), (4, 5, 2), (5, 4, 2)]
    df = spark.createDataFrame(rows, "child_id long, parent_id long, depth int")
    got = {(r.category_id, r.ancestor_id): r.distance for r in G.ancestor_closure(df).collect()}
    assert got == {(2, 1): 1, (3, 2): 1, (3, 1): 2, (4, 5): 1, (5, 4): 1, (4, 4): 2, (5, 5): 2}


def test_planned_size_stays_bounded_however_many_rounds_run(spark):
    """Each round joins the labels with themselves, which must not multiply the size that the planner expects."""
    path = spark.range(40).selectExpr("format_string('%04d', id) AS src", "format_string('%04d', id + 1) AS dst")
    labels = G.component_labels(path)
    assert labels.filter("label = '0000'").count() == labels.count() == 41
    assert int(str(labels._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())) < 2 ** 63
