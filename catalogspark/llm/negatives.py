"""Mine hard negatives: vectors of another label that score high against an anchor, but well below its positives."""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalogspark.session import cut_lineage

ROWS_PER_TREE, MAX_TREES = 8192, 1 << 15
LEAF, SHRINK, CROWD, TRIED = 128, 1.5, 32, 32
ASKED_PER_TASK, AT_ONCE = 20_000, 512
FAR = 1 << 60
LONGEST_SQUARE = float(1 << 52)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def augmented(x: np.ndarray, square: float) -> np.ndarray:
    """Add an entry that gives every vector the same length: then the nearest has the largest inner product."""
    return np.concatenate([x, np.sqrt(np.maximum(square - (x * x).sum(1), 0))[:, None]], 1)


def score_range(a: np.ndarray, centre: np.ndarray, radius: np.ndarray, square: float) -> tuple[np.ndarray, np.ndarray]:
    """The least and largest inner product that each row of ``a`` can have with anything in each ball of augmented vectors."""
    own = (a * a).sum(1)
    grow = np.sqrt(square / np.where(own > 0, own, square or 1.0))[:, None]
    both = (own[:, None] * grow ** 2) + square
    away = np.sqrt(np.maximum(both - 2 * grow * (a @ centre[:, :a.shape[1]].T), 0))
    # Scores are whole numbers, so half a point covers the rounding of these bounds.
    slack = 0.5 + 1e-12 * both
    return ((both - (away + radius) ** 2) / (2 * grow) - slack, (both - np.maximum(away - radius, 0) ** 2) / (2 * grow) + slack)


@dataclass
class CoverTree:
    """Augmented vectors under nested balls.  A ball's children lie farther apart than their common reach; a leaf holds rows ``first`` to ``last``."""
    x: np.ndarray
    head: np.ndarray
    label: np.ndarray
    centre: np.ndarray
    radius: np.ndarray
    first: np.ndarray
    last: np.ndarray
    child: np.ndarray
    children: np.ndarray

    @classmethod
    def of(cls, x: np.ndarray, head: np.ndarray, label: np.ndarray, square: float) -> CoverTree:
        full, order, nodes = augmented(x, square), [], [[0, 0.0, 0, 0, 0, 0]]
        open_ = [(0, np.arange(len(x)))]
        while open_:
            later = []
            for node, rows in open_:
                away = np.linalg.norm(full[rows] - full[nodes[node][0]], axis=1)
                nodes[node][1] = away.max()
                parts = cls._parted(full, rows, away, away.max() / SHRINK) if len(rows) > LEAF and away.max() > 0 else []
                if parts:
                    nodes[node][4:] = [len(nodes), len(parts)]
                    later += [(len(nodes) + k, part) for k, part in enumerate(parts)]
                    nodes += [[part[0], 0.0, 0, 0, 0, 0] for part in parts]
                else:
                    nodes[node][2:4] = [sum(map(len, order)), sum(map(len, order)) + len(rows)]
                    order.append(rows)
            open_ = later
        order = np.concatenate(order)
        centre, radius, first, last, child, children = (np.array(c) for c in zip(*nodes))
        return cls(x[order], head[order], label[order], full[centre], radius, first, last, child, children)

    @staticmethod
    def _parted(full: np.ndarray, rows: np.ndarray, away: np.ndarray, reach: float) -> list[np.ndarray]:
        """Groups within ``reach`` of their first row, which no earlier group reaches, and last all rows that hardly cluster."""
        parts, loose, idle, inside = [], [], 0, away <= reach
        while len(rows) and idle < TRIED:
            own, rows = rows[inside], rows[~inside]
            crowd = len(own) >= CROWD
            (parts if crowd else loose).append(own)
            idle = 0 if crowd else idle + 1
            inside = np.linalg.norm(full[rows] - full[rows[0]], axis=1) <= reach if len(rows) else inside
        loose = np.concatenate([*loose, rows])
        return parts + [loose] * (len(loose) > 0) if parts else []

    def search(self, a: np.ndarray, label: np.ndarray, low: np.ndarray, high: np.ndarray, k: int, same: bool, square: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(request, head, score) of the ``k`` best rows of each request whose score lies from ``low`` to ``high``."""
        asked, node, hope = np.arange(len(a)), np.zeros(len(a), np.int64), np.full(len(a), np.inf)
        leaves = []
        while len(asked):
            least, most = (np.zeros(len(asked)) for _ in range(2))
            for n in np.unique(node):
                at = np.flatnonzero(node == n)
                least[at], most[at] = (r[:, 0] for r in score_range(a[asked[at]], self.centre[n:n + 1], self.radius[n], square))
            within = (most >= low[asked]) & (least <= high[asked])
            asked, node, hope = asked[within], node[within], most[within]
            leaf = self.children[node] == 0
            leaves.append((asked[leaf], node[leaf], hope[leaf]))
            count = self.children[node[~leaf]]
            nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            asked, node = np.repeat(asked[~leaf], count), np.repeat(self.child[node[~leaf]], count) + nth
        asked, node, hope = (np.concatenate(c) for c in zip(*leaves))
        order = np.lexsort((-hope, asked))
        asked, node, hope, low = asked[order], node[order], hope[order], low.astype(np.float64)
        found = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        while len(asked):
            # Every request opens its most promising leaf; what can't beat its k-th best any more is closed.
            best = np.concatenate([[True], asked[1:] != asked[:-1]])
            found = self._opened(a, label, low, high, k, same, asked[best], node[best], found)
            count = np.bincount(found[0], minlength=len(a))
            full = np.flatnonzero(count >= k)
            low[full] = np.maximum(low[full], found[2][np.cumsum(count)[full] - 1])
            rest = ~best & (hope >= low[asked])
            asked, node, hope = asked[rest], node[rest], hope[rest]
        return found

    def _opened(self, a, label, low, high, k, same, asked, node, found):
        """``found`` with the exact scores of one leaf for each request, cut to the ``k`` best."""
        more = [found]
        for n in np.unique(node):
            own, rows = asked[node == n], slice(self.first[n], self.last[n])
            score = a[own] @ self.x[rows].T
            row, column = np.nonzero((score >= low[own][:, None]) & (score <= high[own][:, None]))
            fits = (self.label[rows][column] == label[own][row]) == same
            row, column = row[fits], column[fits]
            more.append((own[row], self.head[rows][column], score[row, column]))
        request, head, score = (np.concatenate(c) for c in zip(*more))
        order = np.lexsort((head, -score, request))
        request, head, score = request[order], head[order], score[order]
        keep = np.arange(len(request)) - np.searchsorted(request, request, "left") < k
        return request[keep], head[keep], score[keep]


def _trees(square: float):
    def build(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        tree = CoverTree.of(_matrix(table.column("x").combine_chunks()), *(table.column(c).to_numpy() for c in ("head", "label")), square)
        return pa.table({"block": table.column("block")[:1], "chunk": table.column("chunk")[:1], "centre": [tree.centre[0].tolist()],
                         "radius": pa.array(tree.radius[:1]), "tree": pa.array([pickle.dumps(tree)], pa.binary())})
    return build


def _nearest(pivots, square: float):
    """The pivot that each vector lies nearest to."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = [np.argmax(augmented(_matrix(batch.column("x").slice(i, AT_ONCE)), square) @ pivots.value.T, 1) for i in range(0, batch.num_rows, AT_ONCE)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate([np.zeros(0, int), *near]).astype(np.int32))], [*batch.schema.names, "block"])
    return run


def _routed(balls, square: float, home: bool):
    """Send each request to the tree with the nearest centre, or else to all others that may hold scores within its bounds."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centre, radius = balls.value
        for whole in batches:
            for start in range(0, whole.num_rows, AT_ONCE):
                batch = whole.slice(start, AT_ONCE)
                a, low, high = _matrix(batch.column("x")), *(batch.column(c).to_numpy() for c in ("low", "high"))
                near = np.arange(len(centre)) == np.argmax(a @ centre[:, :a.shape[1]].T, 1)[:, None]
                least, most = score_range(a, centre, radius, square)
                row, tree = np.nonzero(near if home else ~near & (most >= low[:, None]) & (least <= high[:, None]))
                yield pa.RecordBatch.from_arrays([*batch.take(pa.array(row)).columns, pa.array(tree.astype(np.int32))], [*batch.schema.names, "at"])
    return run


def _searched(k: int, same: bool, square: float):
    def run(asked: pa.Table, trees: pa.Table) -> pa.Table:
        out = [(np.zeros(0, np.int64),) * 3 + (np.zeros(0),)]
        if asked.num_rows and trees.num_rows:
            tree = pickle.loads(trees.column("tree")[0].as_py())
            for start in range(0, asked.num_rows, AT_ONCE):
                part = asked.slice(start, AT_ONCE).combine_chunks()
                head, goal, label, low, high = (part.column(c).to_numpy() for c in ("head", "goal", "label", "low", "high"))
                request, other, score = tree.search(_matrix(part.column("x").combine_chunks()), label, low, high, k, same, square)
                out.append((head[request], goal[request], other, score))
        head, goal, other, score = (np.concatenate(c) for c in zip(*out))
        return pa.table({"head": head, "goal": goal, "other": other, "score": score.astype(np.int64)})
    return run


@dataclass
class Forest:
    """Cover trees of a bounded size over all vectors, one a row, and what tells which trees a request needs."""
    trees: DataFrame
    balls: object
    square: float

    @classmethod
    def of(cls, distinct: DataFrame, count: int, square: float) -> Forest:
        """Deal the vectors to trees by the nearest of some vectors drawn by a hash; crowded places get several trees."""
        spark, size = distinct.sparkSession, max(ROWS_PER_TREE, -(-count // MAX_TREES))
        pivots = distinct.orderBy(F.xxhash64("head"), "head").limit(-(-count // size)).select("x").toArrow().column("x").combine_chunks()
        dealt = cut_lineage(distinct.select("head", "label", "x").mapInArrow(
            _nearest(spark.sparkContext.broadcast(augmented(_matrix(pivots), square)), square), "head long, label long, x array<long>, block int"))
        chunks = dealt.groupBy("block").agg(F.ceil(F.count("*") / size).alias("chunks"))
        dealt = dealt.join(F.broadcast(chunks), "block").withColumn("chunk", F.pmod(F.xxhash64("head"), "chunks").cast("int")).drop("chunks")
        trees = cut_lineage(dealt.groupBy("block", "chunk").applyInArrow(_trees(square), "block int, chunk int, centre array<double>, radius double, tree binary"))
        places = trees.select("block", "chunk", "centre", "radius").orderBy("block", "chunk").toPandas()
        numbers = spark.createDataFrame(places[["block", "chunk"]].assign(at=np.arange(len(places))), "block int, chunk int, at int")
        balls = spark.sparkContext.broadcast((np.array(places["centre"].tolist()), places["radius"].to_numpy()))
        return cls(trees.join(F.broadcast(numbers), ["block", "chunk"]).select("at", "tree"), balls, square)

    def _visit(self, requests: DataFrame, k: int, same: bool, home: bool) -> DataFrame:
        routed = requests.mapInArrow(_routed(self.balls, self.square, home), "head long, goal long, x array<long>, label long, low long, high long, at int")
        routed = cut_lineage(routed)
        parts = routed.groupBy("at").agg(F.ceil(F.count("*") / ASKED_PER_TASK).cast("int").alias("parts"))
        asked = routed.join(F.broadcast(parts), "at").withColumn("part", F.pmod(F.xxhash64("head", "goal"), "parts").cast("int")).drop("parts")
        trees = self.trees.join(F.broadcast(parts), "at").select("at", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "tree")
        return asked.groupBy("at", "part").cogroup(trees.groupBy("at", "part")).applyInArrow(
            _searched(k, same, self.square), "head long, goal long, other long, score long")

    def search(self, requests: DataFrame, k: int, same: bool) -> DataFrame:
        """The ``k`` best vectors of the same or another label for each request, by score and then by ``other``.

        What the nearest tree holds sets how good a vector must be, so few other trees are searched.
        """
        first = cut_lineage(self._visit(requests, k, same, True))
        reached = first.groupBy("head", "goal").agg(F.count("*").alias("n"), F.min("score").alias("least")).filter(F.col("n") >= k)
        rest = requests.join(reached, ["head", "goal"], "left").select(
            "head", "goal", "x", "label", F.greatest("low", F.coalesce("least", "low")).alias("low"), "high")
        return _best(first.unionByName(self._visit(rest, k, same, False)), ["head", "goal"], "other", k)


def _best(found: DataFrame, keys: list[str], ident: str, k: int) -> DataFrame:
    ranked = Window.partitionBy(*keys).orderBy(F.desc("score"), ident)
    return found.withColumn("place", F.row_number().over(ranked)).filter(F.col("place") <= k)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                        window: tuple[int, int] = (50, 95), scale: float = 256.0) -> DataFrame:
    """For each anchor and each of its best ``positives`` of the same label, the best ``negatives`` of other labels.

    A negative's score lies between the ``window``'s percentages of the positive's
    score: lower ones are too easy, higher ones may be unlabelled positives.  Scores
    are inner products of the entries rounded down to steps of 1 / ``scale``, so they
    are whole numbers and the result is exact; ties go to smaller ids.

    The vectors get one more entry that makes them equally long, and lie in cover
    trees of some thousand rows.  A ball's radius bounds the scores of all it holds.
    A search goes down level by level past balls that lie outside its window, opens
    the most promising leaves first and stops when the others can't do better.
    Equal vectors of one label are stored once with their smallest ids, so a
    crowd of copies costs nothing and loses none.

    Rows with a NULL id, label or vector take no part, nor do vectors with a NULL or
    non-finite entry, of another length than most or as long as 2**26 steps.  If an
    id has several rows, the first in order stands.  Anchors without a positive or
    without a negative in the window give no row, nor does an empty table.

    :param vectors: ``vec_id``, ``label`` (integers), ``embedding`` (array of floats).
    :param is_anchor: which ids are anchors, over ``vec_id``.
    :return: ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score``, ``negative_score``.
    """
    steps = F.transform("embedding", lambda v: v.cast("double") * F.lit(float(scale)))
    length = F.aggregate("x", F.lit(0.0), lambda a, v: a + v * v)
    usable = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), steps.alias("x"))
              .filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("x") > 0)
                      & F.forall("x", lambda v: v.isNotNull() & (F.abs(v) < LONGEST_SQUARE)))
              .select("vec_id", "label", F.transform("x", lambda v: F.floor(v)).alias("x"))
              .filter(F.aggregate("x", F.lit(0.0), lambda a, v: a + v.cast("double") * v) < LONGEST_SQUARE))
    size = usable.groupBy(F.size("x").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    if size is None:
        return vectors.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    usable = cut_lineage(usable.filter(F.size("x") == size["dims"]).groupBy("vec_id").agg(F.min(F.struct("x", "label")).alias("row")).select("vec_id", "row.*"))
    kept = max(positives + 1, negatives)
    copies = Window.partitionBy("x", "label").orderBy("vec_id")
    distinct = cut_lineage(usable.withColumn("place", F.row_number().over(copies)).filter(F.col("place") <= kept)
                           .groupBy("x", "label").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")).withColumn("head", F.col("ids")[0]))
    count, square = distinct.agg(F.count("*"), F.max(length)).first()
    forest = Forest.of(distinct, count, square)
    ids = distinct.select(F.col("head").alias("other"), "ids")
    anchors = cut_lineage(usable.filter(is_anchor).join(distinct.select("x", "label", "head"), ["x", "label"]).select(F.col("vec_id").alias("anchor_id"), "head"))

    asked = distinct.join(anchors.select("head").distinct(), "head", "left_semi").select(
        "head", F.lit(0).cast("long").alias("goal"), "x", "label", F.lit(-FAR).alias("low"), F.lit(FAR).alias("high"))
    alike = forest.search(cut_lineage(asked), positives + 1, True).join(ids, "other").select("head", "score", F.explode("ids").alias("positive_id"))
    alike = _best(alike, ["head"], "positive_id", positives + 1).select("head", "positive_id", F.col("score").alias("positive_score"), "place")
    mine = Window.partitionBy("anchor_id").orderBy("place")
    pairs = cut_lineage(anchors.join(alike, "head").filter("anchor_id != positive_id").withColumn("nth", F.row_number().over(mine)).filter(F.col("nth") <= positives))

    low, high = window
    goals = pairs.filter("positive_score >= 0").select("head", F.col("positive_score").alias("goal")).distinct()
    asked = goals.join(distinct, "head").select("head", "goal", "x", "label", F.expr(f"({low} * goal + 99) div 100").alias("low"), F.expr(f"{high} * goal div 100").alias("high"))
    unlike = forest.search(cut_lineage(asked), negatives, False).join(ids, "other").select("head", "goal", "score", F.explode("ids").alias("negative_id"))
    unlike = _best(unlike, ["head", "goal"], "negative_id", negatives)
    return (pairs.join(unlike.withColumnsRenamed({"goal": "positive_score", "place": "rank"}), ["head", "positive_score"])
            .select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), "negative_id", "positive_score", F.col("score").alias("negative_score")))
