"""Remove lines and sentences that an earlier document already holds."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from catalogspark.llm.texts import PrefixHash, code_points, full_stops, lowered, mix, row_slices, sentence_starts, words
from catalogspark.session import cut_lineage

MIN_WORDS = 8
OTHER = np.uint64(0xA0761D6478BD642F)


def sentence_units(data: np.ndarray, offsets: np.ndarray, min_words: int) -> dict[str, np.ndarray]:
    """Every sentence or line with enough words around it: its row, byte range and 128-bit digest.

    A sentence of fewer than ``min_words`` words is digested together with the
    ones before it, so a copied passage matches wherever it was inserted.
    """
    row, start, end, word = words(data, offsets)
    empty = {k: np.zeros(0, t) for k, t in (("row", np.int64), ("start", np.int64), ("end", np.int64), ("high", np.uint64), ("low", np.uint64))}
    if not len(row):
        return empty
    space = (data == 32) | ((data >= 9) & (data <= 13))
    starts = sentence_starts(data, row, start, end)
    first, last = starts, np.append(starts[1:], len(row))
    context = np.searchsorted(first, last - min_words, "right") - 1
    long_enough = (last >= min_words) & (context >= 0)
    long_enough &= row[first[np.maximum(context, 0)]] == row[first]
    first, last, context = first[long_enough], last[long_enough], starts[context[long_enough]]
    spaces, stops = np.flatnonzero(space), full_stops(data)[1]
    begins, ends = np.sort(np.concatenate([[0], spaces + 1, stops])), np.sort(np.concatenate([spaces, stops, [len(data)]]))
    begin = begins[np.searchsorted(begins, start[first], "right") - 1]
    finish = ends[np.searchsorted(ends, end[last - 1], "left")]
    return {"row": row[first], "start": np.maximum(begin, offsets[row[first]]), "end": np.minimum(finish, offsets[row[first] + 1]),
            "high": mix(PrefixHash(word).of(context, last)), "low": mix(PrefixHash(mix(word ^ OTHER)).of(context, last))}


def _units(min_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = lowered(batch.column("text"))
            for first, last in row_slices(offsets):
                own = offsets[first:last + 1]
                part = data[own[0]:own[-1]]
                unit = sentence_units(part, own - own[0], min_words)
                order = np.lexsort((unit["start"], unit["low"], unit["high"], unit["row"]))
                again = np.zeros(len(order), bool)
                same = np.ones(max(0, len(order) - 1), bool)
                for k in ("row", "high", "low"):
                    same &= unit[k][order][1:] == unit[k][order][:-1]
                again[order[1:]] = same
                point = code_points(part)
                row = unit["row"]
                zero = point[(own - own[0])[row]]
                ids = batch.slice(first, last - first).select(["place", "version"]).take(pa.array(row))
                yield pa.RecordBatch.from_arrays(
                    [*ids.columns, pa.array((point[unit["start"]] - zero).astype(np.int32)), pa.array((point[unit["end"]] - zero).astype(np.int32)),
                     pa.array(again), pa.array(unit["high"].view(np.int64)), pa.array(unit["low"].view(np.int64))],
                    ["place", "version", "start", "end", "again", "high", "low"])
    return run


def without_spans(text: str | None, spans: list | None) -> str | None:
    """``text`` without the given spans, and without the white space that would be doubled by a cut."""
    if text is None or spans is None or not len(spans):
        return text
    kept, at = [], 0
    for span in sorted(spans, key=lambda s: s["start"]):
        kept.append(text[at:span["start"]])
        at = span["end"]
        before = next((k[-1] for k in reversed(kept) if k), "\n")
        if at < len(text) and text[at].isspace() and before.isspace():
            at += 1
    return "".join([*kept, text[at:]])


@F.pandas_udf(StringType())
def _cut(text: pd.Series, spans: pd.Series) -> pd.Series:
    return pd.Series([without_spans(*x) for x in zip(text, spans)], dtype=object)


def remove_repeated_units(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Keep each line or sentence once in the whole corpus and cut every other occurrence.

    A unit is a sentence, or a line without sentence ends.  Units are compared by
    a 128-bit digest of their words, without regard to case, punctuation and white
    space; a unit of fewer than ``min_words`` words only counts together with the
    sentences before it.  In scripts without spaces between words each character
    counts as a word.  The occurrence in the document with the smallest
    ``doc_id`` stays, and within a document the first.

    Digests are counted before anything is joined, and only repeated ones are
    joined back, so a unit that many documents share costs one row for each task
    in the count and a join that Spark can split.

    NULL and empty texts pass unchanged, with no spans; a NULL ``doc_id`` comes
    first.  Rows that share a ``doc_id`` count as one document: none of them loses
    a unit to another.  Other columns pass through, whatever their names.

    :param docs: ``doc_id`` (integer), ``text`` and any others.
    :return: the columns of ``docs`` with ``text`` cut, and ``removed_spans``: start and end
        of each cut unit, in code points of the original text.
    """
    place = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), place.alias("place"),
                        F.xxhash64("text").alias("version"))
    found = keyed.select("place", "version", F.col("row.text").alias("text")).mapInArrow(
        _units(min_words), "place long, version long, start int, end int, again boolean, high long, low long")
    first = (found.groupBy("high", "low").agg(F.min("place").alias("first"), F.count("*").alias("n"))
             .filter("n > 1").drop("n"))
    first = cut_lineage(first)
    gone = (found.join(first, ["high", "low"]).filter("again or place != first")
            .groupBy("place", "version").agg(F.collect_set(F.struct("start", "end")).alias("spans")))
    spans = F.coalesce(F.array_sort("spans"), F.array().cast("array<struct<start:int,end:int>>"))
    cut = (keyed.join(gone, ["place", "version"], "left").withColumn("spans", spans)
           .withColumn("cut", _cut("row.text", "spans")))
    return cut.select(*[F.col("cut").alias(c) if c == "text" else F.col("row")[c].alias(c)
                        for c in docs.columns if c != "removed_spans"], F.col("spans").alias("removed_spans"))
