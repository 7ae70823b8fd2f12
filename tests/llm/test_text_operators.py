"""Operators on texts against brute force, on small rows that the tests build."""

import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from catalogspark.llm import leaks, near_dedup, repeated_bytes, unit_dedup
from catalogspark.llm.languages import predict_languages
from catalogspark.llm.leaks import with_leaks
from catalogspark.llm.mixing import mix_sources
from catalogspark.llm.near_dedup import near_duplicate_classes
from catalogspark.llm.repeated_bytes import remove_repeated_bytes
from catalogspark.llm.texts import lowered, sentence_starts, words
from catalogspark.llm.toxicity import score_toxicity
from catalogspark.llm.unit_dedup import remove_repeated_units

DOCS = "doc_id long, text string, lang string, source string, row string, place string, score string, `a b` string"


def made_up(rng, words, letters="abcdefghijklmnop"):
    """Invented words, a sentence end after about ten."""
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) + ("." if rng.random() < 0.1 else "") for _ in range(words))


def frame(spark, rows):
    return spark.createDataFrame([(i, t, lang, s, "r", "p", "s", "c") for i, t, lang, s in rows], DOCS).repartition(3)


ODD = [(900, None, None, None), (901, "", "en", None), (902, " \n\t", None, "s"), (None, "one word", None, "s"), (903, "12 . !", "en", "s"), (903, "12 . !", "en", "s")]


def test_mix_reaches_each_target(spark):
    rng = random.Random(1)
    rows = [(i, made_up(rng, rng.randint(1, 60)), None, rng.choice("aaaaaabcd")) for i in range(600)] + ODD
    got = mix_sources(frame(spark, rows), [3.0, 1.0, 2.0], 1.5).collect()
    assert len(got) == len(rows)
    sizes, taken, target = Counter(), Counter(), {}
    for r in got:
        assert 0 <= r.taken <= 2 * r.size
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
        target[r.source] = r.target, r.source_size
    for s, (t, whole) in target.items():
        assert whole == sizes[s] and t <= 2 * whole + 1e-6
        assert abs(taken[s] - t) <= 130
    assert sum(t for t, _ in target.values()) == pytest.approx(1.5 * sum(sizes.values()))
    again = mix_sources(frame(spark, rows[::-1]), [3.0, 1.0, 2.0], 1.5).collect()
    assert Counter(got) == Counter(again)


def shared_out(sizes, weights, share, cap):
    """Targets by source, worked out one full source after another."""
    order = [*sorted(x for x in sizes if x is not None), *[x for x in sizes if x is None]]
    weight = {x: weights[i % len(weights)] for i, x in enumerate(order)}
    target, left = {}, share * sum(sizes.values())
    while weight:
        part = {x: left * w / sum(weight.values()) for x, w in weight.items()}
        full = [x for x in part if part[x] > cap * sizes[x]] or list(part)
        for x in full:
            target[x] = min(part[x], cap * sizes[x])
            del weight[x]
        left = share * sum(sizes.values()) - sum(target.values())
    return target


def test_mix_targets_follow_the_weights(spark):
    rng = random.Random(7)
    for sources in ("abcdef", "aaaaaaaaaaaab", "éZaz"):
        rows = [(i, "word " * rng.randint(0, 40), None, rng.choice([*sources, None])) for i in range(300)]
        got = {r.source: (r.source_size, r.target) for r in mix_sources(frame(spark, rows), [3.0, 1.0, 2.0], 1.5).collect()}
        want = shared_out({x: size for x, (size, _) in got.items()}, [3.0, 1.0, 2.0], 1.5, 2.0)
        assert {x: t for x, (_, t) in got.items()} == pytest.approx(want)


def test_repeated_units_match_brute_force(spark):
    rng = random.Random(8)
    pool = [[made_up(rng, 1, "abcdefgh").strip(".") for _ in range(rng.randint(1, 14))] for _ in range(60)]
    lines = {i: [rng.choice(pool) if rng.random() < 0.4 else [made_up(rng, 1).strip(".") for _ in range(rng.randint(1, 12))]
                 for _ in range(rng.randint(0, 25))] for i in range(80)}
    # One text is longer than the pieces in which texts are read.
    lines[40] = [[f"w{rng.randrange(10 ** 9)}" for _ in range(10)] for _ in range(3000)] + pool
    keys, first = {}, {}
    for i, own in lines.items():
        for k in range(len(own)):
            back = next((j for j in range(k, -1, -1) if sum(map(len, own[j:k + 1])) >= 8), None)
            if back is not None:
                keys[i, k] = tuple(w for line in own[back:k + 1] for w in line)
                first.setdefault(keys[i, k], (i, k))
    out = remove_repeated_units(frame(spark, [(i, "\n".join(map(" ".join, own)), None, None) for i, own in lines.items()]))
    removed = 0
    for r in out.select("doc_id", "text", "removed_spans").collect():
        kept = [line for k, line in enumerate(lines[r.doc_id]) if first.get(keys.get((r.doc_id, k)), (r.doc_id, k)) == (r.doc_id, k)]
        assert r.text.split() == [w for line in kept for w in line], r.doc_id
        removed += len(r.removed_spans)
    assert removed > 100


def test_repeated_units_keep_the_first(spark):
    rng = random.Random(2)
    shared = "This passage, made up for a test, stands in several documents. It is short. It has one more long sentence that ends here."
    rows = [(1, "Alpha beta gamma delta epsilon zeta eta theta iota. " + shared, None, None), (2, shared.upper() + "\n" + made_up(rng, 40), None, None),
            (3, "Own words stay here. " + shared + " And these stay too.", None, None), *ODD]
    docs = frame(spark, rows)
    out = remove_repeated_units(docs)
    assert out.columns == [*docs.columns, "removed_spans"]
    got = {r.doc_id: r for r in out.collect()}
    assert got[1].text == rows[0][1] and not got[1].removed_spans
    assert got[2].text == rows[1][1].split("\n")[1]
    assert got[3].text == "Own words stay here. And these stay too."
    for s in got[3].removed_spans:
        assert rows[2][1][s.start:s.end] in shared
    assert got[900].text is None and got[901].text == "" and out.count() == len(rows)


def shingle_similarity(a, b):
    x, y = (Counter(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))) for w in (t.lower().replace(".", " ").split() for t in (a, b)))
    return sum((x & y).values()) / sum((x | y).values())


def test_near_copies_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "CHUNK", 16)
    rng = random.Random(3)
    texts = [made_up(rng, 200) for _ in range(40)]
    for _ in range(120):
        words = texts[0 if rng.random() < 0.5 else rng.randrange(len(texts))].split()
        for k in rng.sample(range(len(words)), rng.randint(0, 2)):
            words[k] = "changed"
        texts.append(" ".join(words))
    parent = list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i
    for i in range(len(texts)):
        for j in range(i):
            if shingle_similarity(texts[i], texts[j]) >= 0.8:
                parent[max(root(i), root(j))] = min(root(i), root(j))
    rows = [(i, t, None, None) for i, t in enumerate(texts)] + ODD
    got = near_duplicate_classes(frame(spark, rows)).collect()
    assert len(got) == len(rows)
    classes = {r.doc_id: r.class_id for r in got}
    assert all(classes[i] == root(i) for i in range(len(texts)))
    assert classes[900] == 900 and classes[None] is None


def test_no_link_between_classes_is_missed(spark):
    rng = random.Random(8)
    base, texts = made_up(rng, 120).split(), []
    for i in range(150):
        words = list(base if i % 3 else texts[rng.randrange(len(texts))].split() if texts else base)
        for k in rng.sample(range(len(words)), rng.randint(0, 4)):
            words[k] = f"new{rng.randrange(1000)}"
        texts.append(" ".join(words))
    classes = [rng.randrange(40) for _ in texts]
    near = {(i, j) for j in range(len(texts)) for i in range(j)
            if classes[i] != classes[j] and shingle_similarity(texts[i], texts[j]) >= 0.8}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = near_dedup.links_between(near_dedup.shingle_sets(docs, docs), spark.createDataFrame(list(enumerate(classes)), "doc_id long, class_id long"))
    assert near and near <= {tuple(r) for r in found.collect()}


def test_a_copy_with_an_equal_signature_keeps_its_own_links(spark):
    rng = random.Random(9)
    first = [f"{w}{i}" for i, w in enumerate(made_up(rng, 904).replace(".", "").split())]
    second = [*first[:-1], "changed"]
    third = [f"new{i}" for i in range(100)] + second[100:]
    texts = [" ".join(words) for words in (first, second, third)]
    batch = pa.RecordBatch.from_pydict({"doc_id": [0, 1], "text": texts[:2]})
    signature = [s for b in near_dedup._sign([batch]) for s in b.column("signature").to_pylist()]
    assert signature[0] == signature[1]
    assert shingle_similarity(texts[1], texts[2]) >= 0.8 > shingle_similarity(texts[0], texts[2])
    got = near_duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(r.class_id, r.class_size) for r in got} == {(0, 3)}


def test_leaks_are_found_with_edits_and_nothing_else(spark):
    rng = random.Random(4)
    items = [made_up(rng, rng.randint(15, 60)) for _ in range(60)]
    rows = [(i, made_up(rng, 80), None, None) for i in range(100)]
    for i, item in enumerate(items):
        words = item.split()
        for k in rng.sample(range(len(words)), len(words) // 8):
            words[k] = rng.choice(["", "changed", words[k] + " more"])
        rows.append((1000 + i, f"{made_up(rng, 30)} {' '.join(words)} {made_up(rng, 30)}", None, None))
    bench = spark.createDataFrame([*enumerate(items), (None, "x"), (77, None), (78, "too short")], "item_id long, text string")
    monkey = leaks.BLOCK_WORDS
    leaks.BLOCK_WORDS = 500
    try:
        out = with_leaks(spark, frame(spark, rows + ODD), bench).select("row.doc_id", "row.`a b`", F.col("leaks.item_id").alias("items")).collect()
    finally:
        leaks.BLOCK_WORDS = monkey
    found = {r.doc_id: set(r["items"]) for r in out}
    assert len(out) == len(rows) + len(ODD)
    assert sum(found[1000 + i] == {i} for i in range(60)) >= 59
    assert not any(found[i] for i in [*range(100), 900, 901, None])


def leaks_in(index, texts):
    data, offsets = lowered(pa.array(texts))
    row, start, end, word = words(data, offsets)
    return leaks.find_leaks(index, row, word, sentence_starts(data, row, start, end))


def test_short_items_are_found_at_the_limit_of_edits():
    rng = random.Random(10)
    for size, edits in ((8, 1), (10, 2), (15, 3), (20, 4)):
        items = [made_up(rng, size).replace(".", "") for _ in range(100)]
        index = leaks.ItemIndex.of(list(range(100)), items)
        texts = []
        for item in items:
            words = item.split()
            for k in range(edits):
                words[(k + 1) * size // (edits + 1)] = rng.choice(["", "changed"])
            texts.append(f"{made_up(rng, 20)} {' '.join(words)} {made_up(rng, 20)}")
        assert {r for r, item, *_ in leaks_in(index, texts) if r == item} == set(range(100))


def test_walks_find_copies_at_the_limit_of_edits():
    rng = random.Random(12)
    for size in (8, 10, 14, 15, 19, 25, 40, 80):
        edits = int(leaks.allowed_edits(size))
        items = [made_up(rng, size, "abcdefghij").replace(".", "") for _ in range(500)]
        index = leaks.ItemIndex.of(list(range(500)), items)
        texts = []
        for i, item in enumerate(items):
            words = item.split()
            places = rng.sample(range(size), edits) if i % 2 else [(k + 1) * size // (edits + 1) for k in range(edits)]
            for k in places:
                words[k] = rng.choice(["", "changed", words[k] + " more"])
            texts.append(f"{made_up(rng, 9)} {' '.join(words)} {made_up(rng, 9)}")
        found = {r for r, item, *_ in leaks_in(index, texts) if r == item}
        assert len(found) >= 495, size


def test_texts_without_spaces_are_read_by_character():
    # Made-up lines in Chinese, Japanese and Thai.
    chinese, japanese, thai = "今天的天气非常好我们去公园。", "「昨日は雨が降っていました。」", "วันนี้อากาศดีมากเราไปสวน"
    own = "他昨天买了三本新书和一支笔。"
    batch = pa.RecordBatch.from_pydict({"place": [1, 2], "version": [1, 2], "text": [f"{chinese}{japanese}\n{thai}", f"{own}{japanese}{chinese}\n{thai}"]})
    units = [r for b in unit_dedup._units(8)([batch]) for r in b.to_pylist()]
    found = [{r["high"]: batch["text"][p - 1].as_py()[r["start"]:r["end"]] for r in units if r["place"] == p} for p in (1, 2)]
    assert [list(x.values()) for x in found] == [[chinese, japanese, thai], [own, japanese, chinese, thai]]
    assert len(set(found[0]) & set(found[1])) == 3
    index = leaks.ItemIndex.of([0, 1, 2, 3], [chinese, thai, "Who wrote it?", "Seven"])
    texts = [f"{own}{chinese}", f"x {thai} y", "It is old. Who wrote it? Nobody knows.", "He knows who wrote it now, at seven.", "Six\nseven\neight"]
    assert [(r, item) for r, item, *_ in leaks_in(index, texts)] == [(0, 0), (1, 1), (2, 2), (4, 3)]


def test_repeated_bytes_match_brute_force(spark, monkeypatch):
    rng = random.Random(5)
    base = [made_up(rng, 200, "abé") for _ in range(6)]
    texts = ["x" * 900, "y" * 400, "z" * 399, "z" * 399]
    for _ in range(60):
        parts = [made_up(rng, rng.randint(0, 60), "abé")]
        for _ in range(rng.randint(0, 3)):
            piece = rng.choice(base)
            at = rng.randrange(len(piece) // 2)
            parts += [piece[at:at + rng.randint(100, 900)], made_up(rng, rng.randint(0, 9), "abé")]
        texts.append("".join(parts))
    rows = [(i, t, None, None) for i, t in enumerate(texts)] + [(5, texts[5], None, None)] + ODD
    windows = Counter(t.encode()[p:p + 400] for _, t, *_ in rows for p in range(len((t or "").encode()) - 399) if t)
    got = remove_repeated_bytes(frame(spark, rows)).select("row.doc_id", "size", "kept", "removed").collect()
    assert len(got) == len(rows)
    by_id = {r.doc_id: r for r in got}
    for i, text, *_ in rows:
        raw = (text or "").encode()
        gone = set()
        for p in range(len(raw) - 399):
            if windows[raw[p:p + 400]] > 1:
                gone.update(range(p, p + 400))
        if i != 903:
            assert bytes(by_id[i].kept) == bytes(b for k, b in enumerate(raw) if k not in gone), i
            assert sum(s.end - s.start for s in by_id[i].removed) == len(gone) and by_id[i]["size"] == len(raw)


def test_large_groups_are_dealt_without_losing_a_window(monkeypatch):
    monkeypatch.setattr(repeated_bytes, "LARGE_GROUP", 1)
    rng = random.Random(6)
    middle = "".join(rng.choices("abcd", k=500))
    texts = ["".join(rng.choices("abcd", k=300)) + middle + "".join(rng.choices("abcd", k=300)) for _ in range(8)]
    batch = pa.RecordBatch.from_pydict({"place": range(8), "version": range(8), "text": texts})
    found = [r for b in repeated_bytes._segments([batch]) for r in b.to_pylist()]
    wanted = [{"packed": pa.compress(t.encode(), "zstd", asbytes=True), "size": len(t),
               "wanted": [{**r, "group_size": 8} for r in found if r["place"] == i]} for i, t in enumerate(texts)]
    pieces = pa.Table.from_batches(repeated_bytes._pieces([pa.RecordBatch.from_pylist(wanted)])).sort_by("group").combine_chunks().to_batches()
    ranges = defaultdict(set)
    where = defaultdict(list)
    for r in found:
        where[r["anchor"], r["whole"]].append(r)
    for r in (r for b in repeated_bytes._compared(pieces) for r in b.to_pylist()):
        for own in where[r["anchor"], r["whole"]]:
            ranges[own["place"]].update(range(own["start"] + r["low"], own["start"] + r["high"] + 1))
    assert all(ranges[i] >= set(range(300, 401)) and len(ranges[i]) < 115 for i in range(8))


def test_languages_of_held_out_texts(spark):
    rng = random.Random(7)
    letters = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "éèmnopqr"}
    rows = [(i, made_up(rng, 40, letters[k]), k, None) for i, k in enumerate(rng.choices(list(letters), k=150))] + ODD
    docs = frame(spark, rows)
    got = predict_languages(docs.drop("lang"), docs, F.col("doc_id") % 2 == 0).select("row.doc_id", "lang_pred", "score").collect()
    found = {r.doc_id: r for r in got}
    assert len(got) == len(rows)
    assert sum(found[i].lang_pred == k for i, _, k, _ in rows[:150]) >= 147
    assert all(0 <= r.score <= 1 for r in got)
    assert all((found[i].lang_pred, found[i].score) == ("und", 0.0) for i in (900, 901, 902, 903))
    nothing = predict_languages(docs, docs.filter("false"), F.lit(True)).select("lang_pred").distinct().collect()
    assert [r[0] for r in nothing] == ["und"]


def test_toxicity_of_held_out_texts(spark):
    rng = random.Random(8)
    insults = ["blarg", "snorf", "quux"]  # made-up stand-ins for insults
    rows, labels = [], []
    for i in range(500):
        words, toxic = made_up(rng, rng.randint(20, 200)).split(), int(rng.random() < 0.3)
        for _ in range(toxic * 3):
            words.insert(rng.randrange(len(words)), rng.choice(insults))
        rows.append((i, " ".join(words), None, None)), labels.append((i, toxic))
    docs = frame(spark, rows + ODD)
    marked = spark.createDataFrame([*labels, (900, 1), (901, None), (None, 1)], "doc_id long, toxic int")
    got = score_toxicity(docs, docs, marked, F.col("doc_id") % 2 == 0).select("row.doc_id", "score").collect()
    score = {r.doc_id: r.score for r in got}
    held_out = [(score[i] >= 0.5) == bool(t) for i, t in labels if i % 2]
    assert sum(held_out) >= 0.95 * len(held_out) and len(got) == len(rows) + len(ODD)
    assert score[900] == score[901] == score[902] == 0.0
    unlearnt = score_toxicity(docs, docs, marked.filter("toxic = 0"), F.lit(True)).agg(F.max("score")).first()[0]
    assert unlearnt == 0.0


def test_empty_tables(spark):
    none = frame(spark, ODD).filter("false")
    items = spark.createDataFrame([], "item_id long, text string")
    marked = spark.createDataFrame([], "doc_id long, toxic int")
    for out in (mix_sources(none, [1.0], 1.5), remove_repeated_units(none), near_duplicate_classes(none), with_leaks(spark, none, items),
                remove_repeated_bytes(none), predict_languages(none, none, F.lit(True)), score_toxicity(none, none, marked, F.lit(True))):
        assert out.count() == 0
