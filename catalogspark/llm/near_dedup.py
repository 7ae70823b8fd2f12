"""Find documents that are nearly the same, by weighted MinHash signatures of their word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogspark.llm.texts import lowered, mix, row_slices, shingles, whole_groups, words
from catalogspark.operators.graph import component_labels
from catalogspark.session import cut_lineage, release

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_ROWS = 20, 6
PARTS = BANDS * BAND_ROWS
CHUNK = 64
#: Signatures estimate the similarity with a deviation of about 0.04; pairs this far below still get the exact check.
SLACK = 0.12
#: From this estimate on a pair is as good as any other; the one with the smaller id is taken, so that bands agree.
SURE = 0.92
STEP = np.uint64(0xD1B54A32D192ED03)
SLOT_BITS = 18


def _unit(x: np.ndarray) -> np.ndarray:
    return ((x >> np.uint64(11)).astype(np.float64) + 0.5) / float(1 << 53)


def weighted_items(row: np.ndarray, item: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, item, count) of each distinct item of each row."""
    order = np.argsort(item + row.astype(np.uint64) * STEP)
    row, item = row[order], item[order]
    first = np.flatnonzero(np.concatenate([[True], (row[1:] != row[:-1]) | (item[1:] != item[:-1])]))
    return row[first], item[first], np.diff(np.concatenate([first, [len(row)]]))


def signatures(rows: int, row: np.ndarray, item: np.ndarray, weight: np.ndarray, parts: int = PARTS) -> np.ndarray:
    """A weighted-Jaccard signature of each row: two agree in a part with the probability of their similarity.

    Every item carries a Poisson process over time and weight, the same wherever
    the item occurs.  Weights are cut at 1, 2, 4, 8 and so on; each stretch below
    the item's weight has a process of its own, whose points above the weight are
    passed over.  A point also draws the part it belongs to, and a part keeps the
    earliest point of all items.  Points are drawn in order of time, and an item
    stops as soon as its next point comes later than every part of its row.

    :return: rows x parts; the earliest times, infinite for a row without items.
    """
    best = np.full(rows * parts, np.inf)
    if not len(row):
        return best.reshape(rows, parts)
    levels = np.ceil(np.log2(np.maximum(weight, 1))).astype(np.int64) + 1
    source = np.repeat(np.arange(len(row)), levels)
    level = np.arange(len(source)) - np.repeat(np.cumsum(levels) - levels, levels)
    low = np.where(level > 0, np.exp2(level - 1), 0.0)
    width = np.where(level > 0, low, 1.0)
    row, limit = row[source], weight[source].astype(np.float64)
    state = mix(item[source] + level.astype(np.uint64) * STEP)
    time, latest, drawn = np.zeros(len(row)), np.full(rows, np.inf), 0
    while len(row):
        state = mix(state + STEP)
        time = time - np.log(_unit(state)) / width
        draw = mix(state ^ STEP)
        inside = low + _unit(mix(draw)) * width < limit
        at = row * parts + (draw % np.uint64(parts)).astype(np.int64)
        np.minimum.at(best, at[inside], time[inside])
        drawn += 1
        if drawn <= 8 or drawn % 8 == 0:
            latest = best.reshape(rows, parts).max(1)
        live = time < latest[row]
        row, limit, state, time, low, width = (x[live] for x in (row, limit, state, time, low, width))
    return best.reshape(rows, parts)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = lowered(batch.column("text"))
        for first, last in row_slices(offsets):
            own = offsets[first:last + 1]
            row, _, _, word = words(data[own[0]:own[-1]], own - own[0])
            row, item = shingles(row, word, SHINGLE_WORDS)
            filled = np.flatnonzero(np.bincount(row, minlength=last - first))
            if not len(filled):
                continue
            best = signatures(last - first, *weighted_items(row, item))[filled]
            value = mix(np.ascontiguousarray(best).view(np.uint64))
            bands = value.reshape(len(filled), BANDS, BAND_ROWS)
            key = np.zeros((len(filled), BANDS), np.uint64)
            for k in range(BAND_ROWS):
                key = mix(key * STEP + bands[:, :, k])
            key = mix(key + np.arange(BANDS, dtype=np.uint64))
            # A sum does not depend on the order, so equal digests mean the same shingles, each as often.
            upto = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(item + STEP))])
            cuts = np.searchsorted(row, np.arange(last - first + 1))
            same = mix(upto[cuts[1:]] - upto[cuts[:-1]])[filled]
            short = pa.py_buffer(value.astype(np.uint16))
            edge = pa.py_buffer(np.arange(0, 2 * value.size + 1, 2 * PARTS, dtype=np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(first, last - first).take(pa.array(filled)), pa.array(same.view(np.int64)),
                 pa.ListArray.from_arrays(pa.array(np.arange(0, key.size + 1, BANDS, dtype=np.int32)), pa.array(key.reshape(-1).view(np.int64))),
                 pa.Array.from_buffers(pa.binary(), len(filled), [None, edge, short])],
                ["doc_id", "same", "bands", "signature"])


def _agreement(signature: np.ndarray, other: np.ndarray) -> np.ndarray:
    return (signature == other).mean(-1)


def _groups(table: pa.Table) -> Iterator[tuple[slice, np.ndarray]]:
    bucket, chunk = (table.column(k).to_numpy() for k in ("bucket", "chunk"))
    signature = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint16).reshape(-1, PARTS)
    edge = np.flatnonzero((bucket[1:] != bucket[:-1]) | (chunk[1:] != chunk[:-1])) + 1
    for s, e in zip(np.concatenate([[0], edge]), np.concatenate([edge, [len(bucket)]])):
        if e > s:
            yield slice(s, e), signature[s:e]


def _hubs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of each chunk the document that agrees most with the others."""
    for table in whole_groups(batches, ["bucket", "chunk"]):
        at, score = [], []
        for rows, s in _groups(table):
            mean = np.array([_agreement(s, x).mean() for x in s])
            at.append(rows.start + int(mean.argmax()))
            score.append(float(mean.max()))
        best = table.take(pa.array(at, pa.int64())).combine_chunks()
        for out in best.select(["bucket", "doc_id", "signature"]).append_column("score", pa.array(score, pa.float64())).to_batches():
            yield out


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The strongest tree that joins each chunk's similar documents, by signature."""
    for table in whole_groups(batches, ["bucket", "chunk"]):
        doc = table.column("doc_id").to_numpy()
        left, right = [], []
        for rows, s in _groups(table):
            order = np.argsort(doc[rows], kind="stable")
            ids, s, n = doc[rows][order], s[order], len(s)
            best, near, out = np.full(n, -1.0), np.zeros(n, np.int64), np.ones(n, bool)
            at = 0
            for _ in range(n - 1):
                out[at] = False
                agrees = np.minimum(_agreement(s, s[at]), SURE)
                closer = out & (agrees > best)
                best[closer], near[closer] = agrees[closer], at
                at = int(np.where(out, best, -2.0).argmax())
                if best[at] >= SIMILARITY - SLACK and ids[at] != ids[near[at]]:
                    left.append(min(ids[at], ids[near[at]]))
                    right.append(max(ids[at], ids[near[at]]))
        yield pa.RecordBatch.from_arrays([pa.array(left, pa.int64()), pa.array(right, pa.int64())], ["a", "b"])


def candidate_links(signed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs that join documents which share a band and look similar: no bucket is paired whole.

    A bucket of more than ``CHUNK`` documents is dealt to chunks by hash, anew in
    each band, and every chunk also gets the bucket's hub, the document most like
    the others.  So copies that differ more from each other than from their
    original still meet it, and the work grows in proportion to the bucket.

    :return: the pairs (``a``, ``b``), and the members (``bucket``, ``doc_id``) of every
        bucket in which some pairs were not looked at.
    """
    banded = signed.select("doc_id", F.explode("bands").alias("bucket"))
    sizes = (banded.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1")
             .select("bucket", "n", F.ceil(F.col("n") / CHUNK).cast("int").alias("chunks")))
    member = (banded.join(sizes, "bucket").join(signed.select("doc_id", "signature"), "doc_id")
              .select("bucket", F.pmod(F.xxhash64("bucket", "doc_id"), F.col("chunks")).cast("int").alias("chunk"),
                      "doc_id", "signature", "n"))
    member = cut_lineage(member)
    plain = member.select("bucket", "chunk", "doc_id", "signature")
    hub = (plain.join(sizes.filter("chunks > 1").select("bucket"), "bucket", "left_semi")
           .repartition("bucket", "chunk").sortWithinPartitions("bucket", "chunk")
           .mapInArrow(_hubs, "bucket long, doc_id long, signature binary, score double")
           .groupBy("bucket").agg(F.max(F.struct("score", "doc_id", "signature")).alias("hub")))
    guests = (hub.join(sizes, "bucket").select(
        "bucket", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk"), "hub.doc_id", "hub.signature"))
    links = (plain.unionByName(guests).repartition("bucket", "chunk").sortWithinPartitions("bucket", "chunk")
             .mapInArrow(_links, "a long, b long").distinct())
    return links, member.filter("n > 2").select("bucket", "doc_id")


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = lowered(batch.column("text"))
        for first, last in row_slices(offsets):
            own = offsets[first:last + 1]
            row, _, _, word = words(data[own[0]:own[-1]], own - own[0])
            row, item = shingles(row, word, SHINGLE_WORDS)
            cuts = np.searchsorted(row, np.arange(last - first + 1))
            item = item.astype(np.uint32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(first, last - first),
                 pa.array([np.sort(item[s:e]).tobytes() for s, e in zip(cuts[:-1], cuts[1:])], pa.binary())],
                ["doc_id", "items"])


def multiset_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Shared over all items of two sorted multisets, repeats counted."""
    if not len(a) or not len(b):
        return 0.0
    values, count = np.unique(a, return_counts=True)
    others, other = np.unique(b, return_counts=True)
    _, i, j = np.intersect1d(values, others, assume_unique=True, return_indices=True)
    shared = int(np.minimum(count[i], other[j]).sum())
    return shared / (len(a) + len(b) - shared)


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = [multiset_similarity(np.frombuffer(a.as_py(), np.uint32), np.frombuffer(b.as_py(), np.uint32)) >= SIMILARITY
                for a, b in zip(batch.column("items_a"), batch.column("items_b"))]
        yield batch.filter(pa.array(keep, pa.bool_())).select(["a", "b"])


def shingle_sets(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """``doc_id`` and sorted shingles (``items``) of the documents named in ``wanted``, a row for each."""
    return cut_lineage(texts.join(wanted.select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
                       .mapInArrow(_shingle_sets, "doc_id long, items binary"))


def _verified_links(items: DataFrame, links: DataFrame) -> DataFrame:
    """The pairs whose texts are similar by their exact shingles."""
    return cut_lineage(links.join(items.select(F.col("doc_id").alias("a"), F.col("items").alias("items_a")), "a")
                       .join(items.select(F.col("doc_id").alias("b"), F.col("items").alias("items_b")), "b")
                       .mapInArrow(_verified, "a long, b long"))


def _kinds(packed: bytes) -> np.ndarray:
    """A text's shingles, each a kind of its own: the second and later ones of a kind count as others."""
    item = np.frombuffer(packed, np.uint32)
    again = np.arange(len(item)) - np.searchsorted(item, item, "left")
    return mix(item.astype(np.uint64) + again.astype(np.uint64) * STEP)


def _slot(kind: np.ndarray) -> np.ndarray:
    return (kind >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(1 << SLOT_BITS, np.int64)
    for batch in batches:
        for packed in batch.column("items"):
            np.add.at(total, _slot(_kinds(packed.as_py())), 1)
    found = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), pa.array(total[found])], ["slot", "n"])


def _rarest(counts):
    """The first fifth of each text's shingles in an order common to all texts, about the rarest first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [np.zeros((5, 0), np.int64)]
            for doc, group, packed in zip(*(batch.column(k) for k in ("doc_id", "class_id", "items"))):
                kind = _kinds(packed.as_py())
                order = np.lexsort((kind, counts.value[_slot(kind)]))[:int((1 - SIMILARITY + 1e-9) * len(kind)) + 1]
                same = [np.full(len(order), x, np.int64) for x in (doc.as_py(), group.as_py(), len(kind))]
                out.append(np.stack([*same, np.arange(len(order)), kind[order].view(np.int64)]))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(out, 1)], ["doc_id", "class_id", "size", "before", "member"])
    return run


def links_between(items: DataFrame, groups: DataFrame) -> DataFrame:
    """Every pair of documents in different groups that may be similar; none is missed.

    Each text's shingles stand in one order, about the rarest first: they are counted
    in a table of fixed size, where some share a place.  What two texts hold before
    their first common shingle is not shared, so texts of similarity s find that
    shingle after at most a (1 - s) of either, and after at most a (1 - s) / (1 + s)
    of one of them.  So only the first fifth of each text's shingles travels.  Copies that differ in words of their own
    hold these first and do not meet each other.  Of the texts that share a
    shingle, those in its commonest group are only compared with the others.

    :param items: see :func:`shingle_sets`.
    :param groups: ``doc_id``, ``class_id``; a row for each document to compare.
    """
    slots = items.mapInArrow(_counted, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(1 << SLOT_BITS, np.int64)
    counts[slots["slot"]] = slots["n"]
    rare = cut_lineage(items.join(groups, "doc_id").select("doc_id", "class_id", "items").mapInArrow(
        _rarest(items.sparkSession.sparkContext.broadcast(counts)), "doc_id long, class_id long, size long, before long, member long"))
    main = (rare.groupBy("member", "class_id").agg(F.count("*").alias("n"))
            .groupBy("member").agg(F.max(F.struct("n", "class_id"))["class_id"].alias("main"), F.count("*").alias("classes"))
            .filter("classes > 1").select("member", "main"))
    rare = cut_lineage(rare.join(main, "member").withColumn(
        "early", F.col("before") <= F.lit((1 - SIMILARITY) / (1 + SIMILARITY) + 1e-9) * F.col("size")))
    others = rare.filter("class_id != main")
    least = F.lit(SIMILARITY / (1 + SIMILARITY) - 1e-9) * (F.col("a.size") + F.col("b.size"))
    similar = ((F.col("a.member") == F.col("b.member")) & (F.col("a.class_id") != F.col("b.class_id"))
               & (F.least(F.col("a.size") - F.col("a.before"), F.col("b.size") - F.col("b.before")) >= least))
    met = [x.alias("a").join(y.alias("b"), similar).select(F.least("a.doc_id", "b.doc_id").alias("a"), F.greatest("a.doc_id", "b.doc_id").alias("b"))
           for x, y in ((others, rare.filter("early")), (others.filter("early"), rare))]
    return met[0].unionByName(met[1]).distinct()


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """Put documents that share at least 0.8 of their five-word shingles, repeats counted, into one class.

    Classes follow links: two documents are in one class if a chain of similar
    pairs joins them.  Texts with the same shingles, each as often, are taken
    together first and compared once.  The signature bands find a pair of similarity 0.8 with
    probability 0.998, and every pair found is checked on its exact shingles.
    Where a band's documents still fall into several classes, all pairs between
    these are decided exactly as well, however many documents share the band.

    Texts are compared by their words, without punctuation or case; in scripts
    without spaces between words each character counts as a word.  A text of one to four words is one shingle.  NULL, empty and wordless texts are
    classes of their own, as is a NULL ``doc_id``.  Repeated ids count as one
    document.  An empty table gives an empty result; other columns play no part.

    :param docs: ``doc_id`` (integer), ``text``.
    :return: ``doc_id``, ``class_id`` (smallest id of the class), ``class_size``; a row for each row of ``docs``.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = cut_lineage(texts.filter("doc_id is not null").mapInArrow(
        _sign, "doc_id long, same long, bands array<long>, signature binary"))
    alike = cut_lineage(signed.groupBy("same").agg(F.min("doc_id").alias("head")))
    heads = (signed.join(alike, "same").filter(F.col("doc_id") == F.col("head")).dropDuplicates(["doc_id"])
             .select("doc_id", "bands", "signature"))
    links, crowded = candidate_links(heads)
    links = cut_lineage(links)
    ends = links.select(F.explode(F.array("a", "b")).alias("doc_id"))
    items = shingle_sets(texts, ends.unionByName(crowded.select("doc_id")).distinct())
    sure = _verified_links(items, links)
    classes = component_labels(sure.toDF("src", "dst")).toDF("doc_id", "class_id")
    placed = crowded.join(classes, "doc_id", "left").withColumn("class_id", F.coalesce("class_id", "doc_id"))
    parted = placed.groupBy("bucket").agg(F.min("class_id").alias("low"), F.max("class_id").alias("high")).filter("low < high")
    apart = cut_lineage(placed.join(parted.select("bucket"), "bucket", "left_semi").select("doc_id", "class_id").distinct())
    more = _verified_links(items, cut_lineage(links_between(items, apart)))
    of = {end: apart.select(F.col("doc_id").alias(end), F.col("class_id").alias(name)) for end, name in (("a", "src"), ("b", "dst"))}
    merged = component_labels(more.join(of["a"], "a").join(of["b"], "b")).toDF("class_id", "merged")
    release(links, items, sure, apart, more)
    label = (signed.select("doc_id", "same").join(alike, "same")
             .join(classes.withColumnRenamed("doc_id", "head"), "head", "left")
             .withColumn("class_id", F.coalesce("class_id", "head")).join(merged, "class_id", "left")
             .groupBy("doc_id").agg(F.min(F.coalesce("merged", "class_id")).alias("class_id")))
    whole = texts.select("doc_id").join(label, "doc_id", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))
    sizes = whole.groupBy("class_id").agg(F.count("*").alias("class_size"))
    return whole.join(sizes, "class_id", "left").select("doc_id", "class_id", F.coalesce("class_size", F.lit(1)).alias("class_size"))
