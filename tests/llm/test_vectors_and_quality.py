"""Whitening, quality rules and hard negatives against plain versions on small rows that the tests build."""

import itertools
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from catalogspark.llm import negatives as N
from catalogspark.llm import quality as Q
from catalogspark.llm.whitening import bidiagonalise, squared_distance, whiten

ODD = [None, [float("nan")] * 6, [float("inf")] * 6, [None] + [1.0] * 5, [1.0], [1e300] * 6, []]


def test_whitening_equals_an_eigendecomposition(spark):
    rng = np.random.default_rng(0)
    # The last entry repeats the first, so one direction has no spread; two others spread alike.
    x = rng.normal(size=(700, 6)) * [5, 3, 1, 1, 0.1, 0] + 50
    x[:, 5] = x[:, 0]
    vectors = [x[i % 650].tolist() for i in range(700)]
    rows = [(i, v, "kept") for i, v in enumerate([*vectors, *ODD])]
    out, fitted, error = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>, whitened string"), 6)
    got = {r.row.vec_id: r for r in out.repartition(3).collect()}
    assert len(got) == 700 and error < 1e-9 and got[0].row.whitened == "kept"
    steps = np.floor(1024 * np.array(vectors)).astype(np.int64)
    away = steps - steps.mean(0)
    values, directions = np.linalg.eigh(away.T @ away / 700)
    values, directions = values[::-1][:5], directions[:, ::-1][:, :5]
    want, mine = away @ directions / np.sqrt(values), np.array([got[i].whitened for i in range(700)])
    assert mine.shape == (700, 5) and np.allclose(np.abs(mine), np.abs(want), atol=1e-8)
    assert np.allclose(fitted.deviations ** 2, values, rtol=1e-11) and fitted.total_variance == pytest.approx(np.trace(away.T @ away) / 700)
    assert all(got[i].deviation == int(((700 * steps[i] - steps.sum(0)) ** 2).sum()) for i in range(700))


def test_whitening_of_few_or_equal_vectors(spark):
    vectors = lambda rows: spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    for rows in ([(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (None, [1.0, 2.0])]):
        assert [(r.whitened, r.deviation) for r in whiten(vectors(rows))[0].collect()] == [([], 0)] * len(rows)
    out, fitted, _ = whiten(vectors([]))
    assert out.count() == 0 and fitted is None
    assert squared_distance(np.array([[1 << 33, 0]]), 1, np.zeros(2, np.int64)).to_pylist() == [None]


def test_equal_singular_values_are_all_found():
    x = np.linalg.qr(np.random.default_rng(2).normal(size=(200, 40)))[0] * ([7.0] * 5 + [2.0] * 35)
    values, directions = bidiagonalise(lambda w: x.T @ (x @ w), 40, 5, np.linalg.norm(x))
    assert np.allclose(values, 7) and np.allclose(directions.T @ directions, np.eye(5))


TEXTS = [None, "", " \n\t ", "one", "a b c d e f g h " * 3, "x y\nx y\n\nx y \nz", "# $%& |<> é ü 中文 𝒳", "w " * 50, "a b c d e f g h i j\u000bk a b c d e f g h", "long line " * 9000 + "\n" + "long line " * 3]


def plain_statistics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    again = {r for r in runs if runs.count(r) > 1} if len(runs) < 100 else set(runs)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    covered = {i + k for i, r in enumerate(runs) if r in again for k in range(8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_text_statistics_equal_a_plain_count():
    found = Q.text_statistics(pa.array(TEXTS))
    got = list(zip(*(found[k].tolist() for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"))))
    assert got == [plain_statistics(t) for t in TEXTS]
    assert all(len(v) == 0 for v in Q.text_statistics(pa.array([], pa.string())).values())


def test_trees_keep_the_asked_order():
    rng = np.random.default_rng(4)
    x = rng.random((3000, 3))
    good = (x[:, 0] + 0.3 * np.sin(9 * x[:, 1]) + 0.2 * rng.normal(size=3000) < 0.6).astype(float)
    trees = Q.train_trees(x, good, np.array([-1, 0, 1]))
    at = np.linspace(0, 1, 60)
    for rest in itertools.product((0.1, 0.5, 0.9), repeat=2):
        down = trees.score(np.stack([at, np.full(60, rest[0]), np.full(60, rest[1])], 1))
        up = trees.score(np.stack([np.full(60, rest[0]), np.full(60, rest[1]), at], 1))
        assert (np.diff(down) <= 1e-12).all() and (np.diff(up) >= -1e-12).all()
    unseen = rng.random((2000, 3))
    assert ((trees.score(unseen) > 0.5) == (unseen[:, 0] + 0.3 * np.sin(9 * unseen[:, 1]) < 0.6)).mean() > 0.9


def test_quality_on_held_out_texts(spark):
    # Made-up texts: good ones are plain words, bad ones are full of symbols.
    rng = np.random.default_rng(5)
    word = lambda: "".join(rng.choice(list("abcdefgh"), 5))
    rows = [(i, " ".join(word() + ("##" if i % 3 == 0 and rng.random() < 0.7 else "") for _ in range(40)), "s") for i in range(400)]
    docs = spark.createDataFrame([*rows, *((1000 + i, t, "s") for i, t in enumerate(TEXTS)), rows[1], (None, rows[2][1], "s")], "doc_id long, text string, kept string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(400)] + [(None, 1), (3, None)], "doc_id long, quality int")
    out = Q.keep_by_quality(docs, docs, labels, F.col("doc_id") % 5 != 0).collect()
    assert len(out) == 412 and out[0].row.kept == "s"
    unseen = [r for r in out if r.row.doc_id is not None and r.row.doc_id < 400 and r.row.doc_id % 5 == 0]
    assert np.mean([r.kept == (r.row.doc_id % 3 > 0) for r in unseen]) > 0.97
    assert all(r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words) and not (r.base_failed and r.kept) for r in out)
    untaught = Q.keep_by_quality(docs, docs, labels.filter("false"), F.lit(True)).collect()
    assert all(r.kept != r.base_failed for r in untaught)
    assert Q.keep_by_quality(docs.filter("false"), docs, labels, F.lit(True)).count() == 0


def plain_negatives(rows, is_anchor, positives, negatives, low, high):
    ids, labels, x = np.array([r[0] for r in rows]), np.array([r[1] for r in rows]), np.floor(256 * np.array([r[2] for r in rows])).astype(np.int64)
    want = set()
    for k in np.flatnonzero(is_anchor(ids)):
        score = x @ x[k]
        order = np.lexsort((ids, -score))
        for p in [j for j in order if labels[j] == labels[k] and j != k][:positives]:
            other = [j for j in order if labels[j] != labels[k] and low * score[p] <= 100 * score[j] <= high * score[p]][:negatives]
            want |= {(int(ids[k]), int(ids[p]), r + 1, int(ids[j]), int(score[p]), int(score[j])) for r, j in enumerate(other)}
    return want


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(N, "ROWS_PER_TREE", 150)
    monkeypatch.setattr(N, "ASKED_PER_TASK", 20)
    rng = np.random.default_rng(6)
    centre = rng.normal(size=(12, 6))
    x = centre[rng.integers(0, 12, 1200)] * rng.uniform(0.3, 2, (1200, 1)) + rng.normal(size=(1200, 6)) * 0.2
    x[300:700] = x[300]  # a crowd of copies under several labels
    x[5] = 0
    rows = [(i, int(rng.integers(0, 4)), v.tolist()) for i, v in enumerate(x)]
    odd = [(5000 + i, 1, v) for i, v in enumerate(ODD)] + [(None, 1, rows[0][2]), (6000, None, rows[0][2]), rows[9]]
    vectors = spark.createDataFrame([*rows, *odd], "vec_id long, label int, embedding array<double>")
    for window in ((50, 95), (0, 100)):
        got = [tuple(r) for r in N.mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0, 5, 3, window).collect()]
        want = plain_negatives(rows, lambda i: i % 10 == 0, 5, 3, *window)
        assert set(got) == want and len(got) == len(want) > 500
    assert N.mine_hard_negatives(vectors.filter("label = 1"), F.lit(True)).count() == 0
    assert N.mine_hard_negatives(vectors.filter("false"), F.lit(True)).count() == 0


def test_cover_tree_skips_balls_outside_the_window():
    rng = np.random.default_rng(8)
    x = np.floor(256 * (rng.normal(size=(8, 16))[rng.integers(0, 8, 4000)] + rng.normal(size=(4000, 16)) * 0.02))
    square, ids = float((x * x).sum(1).max()), np.arange(4000)
    tree = N.CoverTree.of(x, ids, ids % 2, square)
    assert len(tree.radius) > 8 and sorted(tree.head) == list(ids)
    opened, plain = [], tree._opened
    tree._opened = lambda *a: opened.append(len(a[7])) or plain(*a)
    request, head, score = tree.search(x[:20], ids[:20] % 2, np.full(20, -N.FAR), np.full(20, N.FAR), 3, True, square)
    for q in range(20):
        every = x @ x[q]
        every[ids % 2 != q % 2] = -np.inf
        assert head[request == q].tolist() == np.lexsort((ids, -every))[:3].tolist() and (score[request == q] == np.sort(every)[::-1][:3]).all()
    leaves = (tree.children == 0).sum()
    assert sum(opened) < 20 * leaves / 2
