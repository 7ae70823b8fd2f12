"""Products that may be one item stored twice: titles that differ by a slip or two."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogspark.functions.text import WHITESPACE_RUN
from catalogspark.session import cut_lineage

SHORT, CROWDED = 24, 200
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _points(form: str) -> np.ndarray:
    return np.frombuffer(form.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)


def _sums(form: str) -> np.ndarray:
    """Prefix sums of a polynomial hash, from which any part's hash follows."""
    points = _points(form)
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(points * np.cumprod(np.full(len(points), BASE)))])


def shortened(form: str, deletions: int) -> np.ndarray:
    """The hashes of a title and of all that remains of it when up to ``deletions`` letters go.

    Two titles at most that many edits apart have one of them in common.
    """
    parts = [(_sums(form), len(form))]
    found, letters = [parts[0][0][-1:]], _points(form)
    # Deleted letters are taken in order: what follows each moves up by one place.
    sums, power = parts[0][0], np.cumprod(np.full(len(letters), BASE))
    state = found[0] - sums[-1], np.zeros(1, np.int64)  # the hash so far, and the first letter not yet placed
    for k in range(deletions):
        head, begin = state
        at = [np.arange(b, len(letters)) for b in begin]
        which, at = np.repeat(np.arange(len(begin)), [len(a) for a in at]), np.concatenate([*at, np.zeros(0, np.int64)]).astype(np.int64)
        shift = np.uint64(pow(int(INVERSE), k, 1 << 64))
        placed = head[which] + (sums[at] - sums[begin[which]]) * shift
        found.append(placed + (sums[-1] - sums[at + 1]) * shift * INVERSE)
        state = placed, at + 1
    return np.unique(np.concatenate(found))


def pieces(form: str, edits: int) -> list[tuple[int, int, int]]:
    """(hash, length, role) of a long title's pieces: of ``edits`` + 1 pieces, that many edits leave one as it is.

    With role 0 a title shows its own pieces.  With role 1 it looks for those of titles
    up to ``edits`` letters shorter, wherever insertions and deletions may have moved them.
    """
    sums, out = _sums(form), []

    def part(begin: int, end: int) -> int:
        return int((sums[end] - sums[begin]) * np.uint64(pow(int(INVERSE), begin, 1 << 64)))
    for less in range(edits + 1):
        length = len(form) - less
        cuts = [length * k // (edits + 1) for k in range(edits + 2)]
        for k, (begin, end) in enumerate(zip(cuts, cuts[1:])):
            for moved in range(-edits, edits + 1):
                if abs(moved) + abs(less - moved) <= edits and begin + moved >= 0 and end + moved <= len(form):
                    key = (part(begin + moved, end + moved) * 31 + k) % (1 << 64)
                    out.append((key, length, 1))
                    if not less and not moved:
                        out.append((key, length, 0))
    return out


def _signed(batches: Iterator[pa.RecordBatch], edits: int, whole: bool) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("id", pa.int64()), ("key", pa.int64()), ("length", pa.int32()), ("role", pa.int32())])
    for batch in batches:
        for first in range(0, batch.num_rows, 256):
            part, columns = batch.slice(first, 256), ([], [], [], [])
            for ident, group, form in zip(*(part.column(c).to_pylist() for c in ("id", "group_key", "form"))):
                if whole:
                    found = [(shortened(form, edits), 0, 0)]
                else:
                    found = [(np.array([key], np.uint64), length, role) for key, length, role in pieces(form, edits)]
                for key, length, role in found:
                    key = (key ^ np.uint64(group % (1 << 64))).view(np.int64)
                    for column, values in zip(columns, (np.full(len(key), ident), key, np.full(len(key), length), np.full(len(key), role))):
                        column.append(values)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c), f.type) for c, f in zip(columns, schema)], schema=schema)


def near_identical_titles(product: DataFrame, max_edits: int = 2, min_length: int = 8) -> DataFrame:
    """Pairs of different titles of one product group that are at most ``max_edits`` letters apart.

    Titles are compared in lower case with white space runs as one space; shorter
    ones than ``min_length`` are left out.  Titles of up to 24 letters meet where they
    agree after deleting letters.  Longer ones meet at a piece that no edit touched,
    and where a piece is crowded, as the beginnings of a series are, they too are compared by
    deleting letters.  All who meet are measured exactly, so no pair is missed and none is wrong.

    :return: ``product_group``, ``title_a``, ``title_b``, ``edits``, and for both titles the smallest asin and the number of products.
    """
    form = F.trim(F.regexp_replace(F.lower("title"), WHITESPACE_RUN, " "))
    forms = (product.filter("title is not null").select("product_group", form.alias("form"), "asin").filter(F.length("form") >= min_length)
             .groupBy("product_group", "form").agg(F.min("asin").alias("asin"), F.count_distinct("asin").alias("products")))
    forms = cut_lineage(forms.withColumn("id", F.xxhash64("product_group", "form")).withColumn("group_key", F.xxhash64("product_group")))
    signed = "id long, key long, length int, role int"
    pick = ["id", "group_key", "form"]
    long_ = cut_lineage(forms.filter(F.length("form") > SHORT).select(pick).mapInArrow(lambda b: _signed(b, max_edits, False), signed))
    place = ["key", "length"]
    crowded = long_.filter("role = 0").groupBy(*place).agg(F.count("*").alias("n")).filter(F.col("n") > CROWDED).select(*place)
    in_crowd = long_.join(crowded, place, "left_semi").select("id").distinct().withColumn("crowd", F.lit(True))
    by_whole = forms.join(in_crowd, "id", "left").filter((F.length("form") <= SHORT + max_edits) | F.col("crowd")).select(pick)
    whole = by_whole.repartition("id").mapInArrow(lambda b: _signed(b, max_edits, True), signed).select("id", "key")
    met = cut_lineage(whole.groupBy("key").agg(F.sort_array(F.collect_set("id")).alias("ids")).filter(F.size("ids") > 1))
    spread = met.select(F.posexplode("ids").alias("at", "a"), "ids").select("a", F.explode(F.slice("ids", F.col("at") + 2, F.size("ids"))).alias("b"))
    own, sought = (long_.filter(F.col("role") == r).join(crowded, place, "left_anti").select(*place, F.col("id").alias(n)) for r, n in ((0, "a"), (1, "b")))
    touched = own.join(sought, place).filter("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    pairs = spread.unionByName(touched).distinct()
    a, b = forms.alias("x"), forms.alias("y")
    near = (pairs.join(a, F.col("a") == F.col("x.id")).join(b, F.col("b") == F.col("y.id"))
            .filter(F.col("x.product_group").eqNullSafe(F.col("y.product_group")) & (F.col("x.form") != F.col("y.form")))
            .withColumn("edits", F.levenshtein("x.form", "y.form", max_edits)).filter("edits >= 0"))
    both = F.array_sort(F.array(*[F.struct(f"{t}.form", f"{t}.asin", f"{t}.products") for t in ("x", "y")]))
    return near.select(F.col("x.product_group").alias("product_group"), both.alias("t"), "edits").select(
        "product_group", F.col("t")[0]["form"].alias("title_a"), F.col("t")[1]["form"].alias("title_b"), "edits",
        F.col("t")[0]["asin"].alias("asin_a"), F.col("t")[1]["asin"].alias("asin_b"),
        F.col("t")[0]["products"].alias("products_a"), F.col("t")[1]["products"].alias("products_b"))
