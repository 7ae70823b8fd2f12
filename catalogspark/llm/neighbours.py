"""Approximate search for the vectors with the largest inner product, over balanced posting lists."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalogspark.session import cut_lineage

ROWS_PER_LIST, MAX_LISTS = 200, 1 << 15
SAMPLE_PER_LIST, SAMPLE_FLOATS = 32, 8_000_000
REPLICAS, REPLICA_RATIO = 4, 1.3
REACH, REACH_SHARE, SEARCH_RATIO = 64, 8, 1.4
ROWS_PER_CHUNK = 20_000
LINKS, FAR_LINKS, STEP, AT_ONCE = 16, 8, 4, 512


def balanced_centroids(x: np.ndarray, lists: int, rng: np.random.Generator) -> np.ndarray:
    """Means of groups of equal size: each group is cut at its median along the line between two centres."""
    if lists <= 1 or len(x) < 2:
        return x.mean(0, keepdims=True)
    low, high = x[rng.choice(len(x), 2, replace=False)]
    for _ in range(4):
        order = np.argsort(x @ (high - low), kind="stable")
        cut = len(x) * (lists // 2) // lists
        low, high = x[order[:cut]].mean(0), x[order[cut:]].mean(0)
    return np.concatenate([balanced_centroids(x[order[:cut]], lists // 2, rng), balanced_centroids(x[order[cut:]], lists - lists // 2, rng)])


@dataclass
class CentroidGraph:
    """Centroids that know their neighbours; a search walks from neighbour to neighbour."""
    centre: np.ndarray
    square: np.ndarray
    links: np.ndarray

    @classmethod
    def of(cls, centre: np.ndarray, seed: int = 5) -> CentroidGraph:
        square = (centre * centre).sum(1)
        near = [np.argpartition(square - 2 * centre[i:i + AT_ONCE] @ centre.T, min(LINKS, len(centre) - 1), axis=1)[:, :LINKS + 1]
                for i in range(0, len(centre), AT_ONCE)]
        far = np.random.default_rng(seed).integers(0, len(centre), (len(centre), FAR_LINKS))
        return cls(centre, square, np.concatenate([np.concatenate(near), far], 1))

    def search(self, x: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
        """(centroid, distance) of about the ``reach`` nearest centroids of each row, nearest first; -1 where there are fewer."""
        rows = np.arange(len(x))[:, None]
        own = (x * x).sum(1)[:, None]
        seen = np.zeros((len(x), len(self.centre)), bool)
        best, far = np.full((len(x), reach), -1), np.full((len(x), reach), np.inf, np.float32)
        open_ = np.zeros((len(x), reach), bool)
        fresh = np.broadcast_to(np.unique(np.linspace(0, len(self.centre) - 1, 32).astype(int)), (len(x), min(32, len(self.centre))))
        while True:
            fresh = np.sort(fresh, 1)
            new = ~seen[rows, fresh]
            new[:, 1:] &= fresh[:, 1:] != fresh[:, :-1]
            seen[rows, fresh] = True
            away = own + self.square[fresh] - 2 * np.einsum("bd,bkd->bk", x, self.centre[fresh])
            away = np.where(new, away, np.inf).astype(np.float32)
            best, far, open_ = (np.concatenate(p, 1) for p in ((best, fresh), (far, away), (open_, new)))
            order = np.argsort(far, 1, kind="stable")[:, :reach]
            best, far, open_ = best[rows, order], far[rows, order], open_[rows, order]
            place = np.argsort(~open_, 1, kind="stable")[:, :STEP]
            chosen = open_[rows, place]
            if not chosen.any():
                return np.where(np.isfinite(far), best, -1), np.sqrt(np.maximum(far, 0))
            open_[rows, place] = False
            fresh = self.links[np.where(chosen, best[rows, place], best[:, :1])].reshape(len(x), -1)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _placed(shared, longest: float, reach: int, ratio: float, searched: bool):
    """The posting lists of each vector: the nearest, and others that are hardly farther."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, AT_ONCE):
                batch = whole.slice(first, AT_ONCE)
                x = lifted(_matrix(batch.column("embedding")), longest, searched)
                lists, away = shared.value.search(x, reach)
                row, place = np.nonzero((lists >= 0) & (away <= ratio * away[:, :1] + 1e-6))
                yield pa.RecordBatch.from_arrays([*batch.take(pa.array(row)).columns, pa.array(lists[row, place].astype(np.int32))],
                                                 [*batch.schema.names, "list"])
    return run


def lifted(x: np.ndarray, longest: float, searched: bool) -> np.ndarray:
    """Add a dimension in which the largest inner product becomes the smallest distance."""
    size = np.linalg.norm(x.astype(np.float64), axis=1)
    if searched:
        return np.concatenate([x * (longest / size)[:, None], np.zeros((len(x), 1))], 1).astype(np.float32)
    return np.concatenate([x, np.sqrt(np.maximum(longest ** 2 - size ** 2, 0))[:, None]], 1).astype(np.float32)


def _scored(k: int):
    def run(query: pa.Table, found: pa.Table) -> pa.Table:
        q, x = (_matrix(t.column("embedding").combine_chunks()).astype(np.float64) if t.num_rows else np.zeros((0, 1)) for t in (query, found))
        q_head, x_head = query.column("head").to_numpy(), found.column("head").to_numpy()
        out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        for first in range(0, len(q) if len(x) else 0, AT_ONCE):
            part = q[first:first + AT_ONCE]
            near = part @ x.T
            top = np.argpartition(-near, k - 1, 1)[:, :k] if k < len(x) else np.broadcast_to(np.arange(len(x)), near.shape)
            score = (part[:, None, :] * x[top]).sum(-1)
            out.append((np.repeat(q_head[first:first + AT_ONCE], top.shape[1]), x_head[top].reshape(-1), score.reshape(-1)))
        return pa.table([np.concatenate(c) for c in zip(*out)], names=["head", "other", "score"])
    return run


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """The ``k`` rows whose vectors have the largest inner product with each query row, the row itself aside.

    Equal vectors are stored once, with their ``k + 1`` smallest ids, so copies
    cost nothing and none is lost.  The distinct vectors are dealt to posting
    lists by centroids that split a sample into equal parts.  A vector near a
    border goes to up to four lists.  The centroids, at most 32,768, lie in a graph
    that is searched in memory.  A query reads the lists whose centroids are
    at most 1.4 times as far as its nearest one, among the 64 nearest or an eighth of all.
    Long lists are read in chunks.  On vectors without any clusters this finds
    more than nine in ten of the true neighbours; on clustered ones it reads less.

    NULL and zero vectors and those with NULL or non-finite components take no
    part, nor do rows with a NULL id or of another length than most.  If an id has
    several vectors, the first in order stands.  Fewer than ``k`` others are all
    returned.  An empty table gives an empty result.

    :param vectors: ``vec_id`` (integer), ``embedding`` (array of floats).
    :param is_query: which ids are searched for, over ``vec_id``.
    :return: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``; ties go to the smaller id.
    """
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda v: v.isNotNull() & (v > float("-inf")) & (v < float("inf")))
    usable = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
              .filter(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda v: v != 0)))
    sizes = usable.groupBy(F.size("embedding").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    none = spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    if sizes is None:
        return none
    usable = cut_lineage(usable.filter(F.size("embedding") == sizes["dims"]).groupBy("vec_id").agg(F.min("embedding").alias("embedding")))
    by_vector = Window.partitionBy("embedding").orderBy("vec_id")
    distinct = cut_lineage(usable.withColumn("place", F.row_number().over(by_vector)).filter(F.col("place") <= k + 1)
                           .groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
                           .select(F.col("ids")[0].alias("head"), "embedding", "ids"))
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda a, v: a + v * v))
    count, longest = distinct.agg(F.count("*"), F.max(norm)).first()
    lists = int(min(MAX_LISTS, max(1, count // ROWS_PER_LIST), max(1, SAMPLE_FLOATS // SAMPLE_PER_LIST // sizes["dims"])))
    sample = distinct.orderBy(F.xxhash64("head")).limit(lists * SAMPLE_PER_LIST).select("embedding").toArrow()
    sample = lifted(_matrix(sample.column(0).combine_chunks()), longest, False)
    graph = spark.sparkContext.broadcast(CentroidGraph.of(balanced_centroids(sample, lists, np.random.default_rng(1))))
    stored = cut_lineage(distinct.select("head", "embedding").mapInArrow(
        _placed(graph, longest, REPLICAS, REPLICA_RATIO, False), "head long, embedding array<double>, list int"))
    chunks = stored.groupBy("list").agg(F.ceil(F.count("*") / ROWS_PER_CHUNK).cast("int").alias("chunks"))
    asked = usable.filter(is_query).join(distinct.select("head", "embedding"), "embedding").select(F.col("vec_id").alias("query_id"), "head")
    probes = (distinct.join(asked.select("head").distinct(), "head", "left_semi").select("head", "embedding").mapInArrow(
        _placed(graph, longest, max(REACH, lists // REACH_SHARE), SEARCH_RATIO, True), "head long, embedding array<double>, list int")
        .join(chunks, "list").withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))))
    postings = stored.join(chunks, "list").withColumn("chunk", F.pmod(F.xxhash64("head"), F.col("chunks")).cast("int"))
    pick = ["list", "chunk", "head", "embedding"]
    found = (probes.select(pick).groupBy("list", "chunk").cogroup(postings.select(pick).groupBy("list", "chunk"))
             .applyInArrow(_scored(k + 1), "head long, other long, score double"))
    best = Window.partitionBy("head").orderBy(F.desc("score"), "other")
    nearest = (found.repartition("head").groupBy("head", "other").agg(F.max("score").alias("score"))
               .withColumn("place", F.row_number().over(best)).filter(F.col("place") <= k + 1)
               .join(distinct.select(F.col("head").alias("other"), "ids"), "other")
               .select("head", F.transform("ids", lambda i: F.struct((-F.col("score")).alias("less"), i.alias("vec_id"))).alias("ids"))
               .groupBy("head").agg(F.array_sort(F.flatten(F.collect_list("ids"))).alias("ids")))
    others = F.slice(F.filter("ids", lambda i: i["vec_id"] != F.col("query_id")), 1, k)
    return (asked.join(nearest, "head").select("query_id", F.posexplode(others).alias("place", "hit"))
            .select("query_id", (F.col("place") + 1).cast("int").alias("rank"), "hit.vec_id", (-F.col("hit.less")).alias("score")))
