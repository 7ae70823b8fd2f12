"""Mix document sources to target weights by systematic sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalogspark.session import cut_lineage

ROWS_PER_BUCKET = 20_000
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words of a text: runs of anything but white space; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def capped_targets(sources: DataFrame, weight: Column, share: float, cap: float) -> DataFrame:
    """Share ``share`` times all words out among sources by weight, none above ``cap`` times its own.

    What a capped source cannot take is shared again by weight.  Sources fill up
    in the order of cap over weight, so one running sum over the sources (one
    row each) finds the level at which the filling stops.

    :param sources: ``source``, ``source_size``; one row per source.
    :return: the same rows with ``target``.
    """
    limits = sources.withColumn("weight", weight).withColumn("limit", F.lit(float(cap)) * F.col("source_size"))
    fill = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    rows = Window.partitionBy()
    stepped = (limits
               .withColumn("before", F.sum("limit").over(fill.rowsBetween(Window.unboundedPreceding, -1)))
               .withColumn("open", F.sum("weight").over(fill.rowsBetween(0, Window.unboundedFollowing)))
               .withColumn("all", F.lit(float(share)) * F.sum("source_size").over(rows))
               .withColumn("level", (F.col("all") - F.coalesce("before", F.lit(0.0))) / F.col("open")))
    stops = F.min(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct(
        F.col("limit") / F.col("weight"), F.col("level")))).over(rows)["level"]
    return (stepped.withColumn("stop", stops)
            .withColumn("target", F.least("limit", F.coalesce(F.col("stop") * F.col("weight"), F.col("limit"))))
            .select("source", "source_size", "target"))


def cyclic_weights(weights: list[float]) -> Column:
    """Weights dealt to the sources in the order of their code points, NULL last, again from the start."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))


def mix_sources(docs: DataFrame, weights: list[float], share: float, cap: float = 2.0, seed: int = 17) -> DataFrame:
    """How often each document enters a mix whose sources have given weights.

    Within a source every document expects the same number of copies, target
    over size.  The documents stand in a fixed order, the expected copies are
    summed up along it from one random offset, and a document is emitted once
    for each whole number its own stretch crosses: the floor or the ceiling of
    what it expects.  The order goes by size, so that neighbours weigh alike and
    the words taken stay near the target.

    A source may hold most rows.  Its running sum is therefore built from
    buckets: counts per size class, and within a class per bucket, give each
    bucket its start, and only a bucket's own rows are ordered together.

    NULL texts and texts without words have size 0 and take no words.  NULL is a
    source of its own.  Repeated rows and ids count as separate documents.
    Columns beyond ``doc_id``, ``text`` and ``source`` play no part.  An empty
    table gives an empty result.

    :param docs: ``doc_id``, ``text``, ``source``.
    :param weights: see :func:`cyclic_weights`.
    :param share: words of the whole mix over words of all documents.
    :param cap: most copies of a document, and target over size of a source.
    :return: ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``copies``, ``taken``.
    """
    buckets = max(1, -(-docs.count() // ROWS_PER_BUCKET))
    # Read every text once; the sums below only need its size.
    sized = cut_lineage(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
             .withColumn("class", F.floor(F.log2(F.col("size") + F.lit(1.0)) * 8).cast("int"))
             .withColumn("bucket", F.pmod(F.xxhash64("doc_id"), F.lit(buckets)).cast("int")))
    group = sized.groupBy("source", "class", "bucket").agg(F.count("*").alias("n"), F.sum("size").alias("words"))
    sources = group.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = capped_targets(sources, cyclic_weights(weights), share, cap)
    earlier = lambda *by: (Window.partitionBy(*by[:-1]).orderBy(by[-1]).rowsBetween(Window.unboundedPreceding, -1))
    classes = (group.groupBy("source", "class").agg(F.sum("n").alias("n"))
               .withColumn("lower", F.coalesce(F.sum("n").over(earlier("source", "class")), F.lit(0))).drop("n"))
    starts = (group.alias("b").join(classes.alias("c"), F.col("b.source").eqNullSafe(F.col("c.source")) & (F.col("b.class") == F.col("c.class")))
              .select("b.*", "c.lower")
              .withColumn("before", F.col("lower") + F.coalesce(F.sum("n").over(earlier("source", "class", "bucket")), F.lit(0))))
    starts = (starts.alias("g").join(targets.alias("t"), F.col("g.source").eqNullSafe(F.col("t.source")))
              .select("g.source", "g.class", "g.bucket", "g.before", "t.source_size", "t.target"))
    placed = (sized.alias("d")
              .join(starts.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source"))
                    & (F.col("d.class") == F.col("s.class")) & (F.col("d.bucket") == F.col("s.bucket")))
              .select("d.*", "s.before", "s.source_size", "s.target"))
    own = Window.partitionBy("source", "class", "bucket").orderBy("size", "doc_id")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 20)) / F.lit(float(1 << 20))
    place = F.col("before") + F.row_number().over(own)
    copies = F.floor(offset + place * rate) - F.floor(offset + (place - 1) * rate)
    return (placed.withColumn("copies", F.least(copies, F.lit(int(cap))).cast("long"))
            .select("doc_id", "source", "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken")))
