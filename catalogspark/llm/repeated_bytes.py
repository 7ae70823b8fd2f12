"""Cut every long stretch of bytes that also stands anywhere else in the corpus."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogspark.llm.texts import PrefixHash, mix, row_and, row_slices, utf8, whole_groups
from catalogspark.session import cut_lineage

LENGTH, GRAM = 400, 200
PLACE_BITS = np.uint64(32)
LARGE_GROUP, FINE = 1000, 16
PAIRS_AT_ONCE = 20_000
STARTS_AT_ONCE, PIECE_BYTES = 100_000, 1 << 22


def window_minimum(x: np.ndarray, width: int) -> np.ndarray:
    """The smallest value of every ``width`` neighbours, by running minima forth and back in blocks."""
    padded = np.full(-(-len(x) // width) * width, x.dtype.type(np.iinfo(x.dtype).max))
    padded[:len(x)] = x
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, 1).reshape(-1)
    back = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].reshape(-1)
    count = len(x) - width + 1
    return np.minimum(back[:count], ahead[width - 1:width - 1 + count])


def segments(data: np.ndarray, offsets: np.ndarray, length: int = LENGTH, gram: int = GRAM) -> dict[str, np.ndarray]:
    """Runs of window starts that share an anchor: the piece of ``gram`` bytes with the smallest hash in the window.

    Equal windows have equal anchors at equal distances, wherever they stand.
    """
    count = len(data) - length + 1
    if count <= 0:
        return {k: np.zeros(0, t) for k, t in (("row", np.int64), ("start", np.int64), ("starts", np.int64), ("shift", np.int64), ("anchor", np.uint64), ("whole", np.uint64))}
    hashes = PrefixHash(data)
    grams = mix(hashes.of(np.arange(len(data) - gram + 1), np.arange(gram, len(data) + 1)))
    place = np.arange(len(grams), dtype=np.uint64)
    least = window_minimum((grams >> PLACE_BITS << PLACE_BITS) | place, length - gram + 1)
    at = (least & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))).astype(np.int64)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:count]
    fits = np.arange(count) + length <= offsets[row + 1]
    cut = np.flatnonzero(np.concatenate([[True], (at[1:] != at[:-1]) | (row[1:] != row[:-1]) | (fits[1:] != fits[:-1])]))
    end = np.concatenate([cut[1:], [count]])
    start, end = cut[fits[cut]], end[fits[cut]]
    shift = at[start] - start
    return {"row": row[start], "start": start - offsets[row[start]], "starts": end - start, "shift": shift, "anchor": grams[at[start]],
            "whole": mix(hashes.of(start, end - 1 + length) + shift.astype(np.uint64))}


SEGMENT = "place long, version long, start int, starts int, shift int, anchor long, whole long"


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = utf8(batch.column("text"))
        for first, last in row_slices(offsets):
            own = offsets[first:last + 1]
            s = segments(data[own[0]:own[-1]], own - own[0])
            ids = batch.slice(first, last - first).select(["place", "version"]).take(pa.array(s["row"]))
            yield pa.RecordBatch.from_arrays(
                [*ids.columns, *(pa.array(s[k].astype(np.int32)) for k in ("start", "starts", "shift")), *(pa.array(s[k].view(np.int64)) for k in ("anchor", "whole"))],
                ["place", "version", "start", "starts", "shift", "anchor", "whole"])


def common_extension(hashes: PrefixHash, a: np.ndarray, b: np.ndarray, most: int = LENGTH) -> np.ndarray:
    """How many bytes from ``a`` and ``b`` on agree, at most ``most``: binary search over hashes of substrings."""
    agree = np.zeros(len(a), np.int64)
    step = 1 << (most.bit_length() - 1)
    while step:
        upto = np.minimum(agree + step, most)
        same = hashes.of(a + agree, a + upto) == hashes.of(b + agree, b + upto)
        agree = np.where(same, upto, agree)
        step >>= 1
    return agree


def sort_suffixes(data: np.ndarray, hashes: PrefixHash, suffix: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Mergesort of many lists of suffixes at once, each by its first ``LENGTH`` bytes.

    :param first: for each suffix the place where its list begins; :param size: how long that list is.
    """
    suffix, width = suffix.copy(), 1
    local = np.arange(len(suffix)) - first
    while width < size.max(initial=0):
        block, half = local // (2 * width) * 2 * width, local // width % 2
        other = block + (1 - half) * width
        low, high = np.zeros(len(suffix), np.int64), np.clip(size - other, 0, width)
        while len(todo := np.flatnonzero(low < high)):
            middle = (low[todo] + high[todo]) // 2
            mine, yours = suffix[todo], suffix[first[todo] + other[todo] + middle]
            agree = common_extension(hashes, mine, yours)
            at = np.minimum(agree, LENGTH - 1)
            before = np.where(agree == LENGTH, half[todo] == 1, data[yours + at] < data[mine + at])
            low[todo] = np.where(before, middle + 1, low[todo])
            high[todo] = np.where(before, high[todo], middle)
        merged = np.empty_like(suffix)
        merged[first + block + local % width + low] = suffix
        suffix, width = merged, 2 * width
    return suffix


def repeated_starts(data: np.ndarray, piece: np.ndarray, starts: np.ndarray, shift: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Of all window starts of all pieces, in order: whether a piece of the same group holds an equal window.

    :param piece: where each piece begins in ``data``.
    """
    owner = np.repeat(np.arange(len(piece)), starts)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(starts) - starts, starts)
    order = np.lexsort((shift[owner] - nth, group[owner]))
    key, distance = group[owner][order], (shift[owner] - nth)[order]
    cut = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]) | (distance[1:] != distance[:-1])])) if len(order) else np.zeros(0, np.int64)
    size = np.diff(np.concatenate([cut, [len(order)]]))
    many = np.repeat(size > 1, size)
    first = np.repeat(cut, size)
    where = np.flatnonzero(many)
    moved = np.cumsum(many) - 1
    suffix = (piece[owner] + nth)[order][where]
    out = np.zeros(len(owner), bool)
    if not len(where):
        return out
    hashes = PrefixHash(data)
    back = np.zeros(len(data) + 1, np.int64)
    back[suffix] = order[where]
    first, size = moved[first[where]], np.repeat(size, size)[where]
    suffix = sort_suffixes(data, hashes, suffix, first, size)
    for begin in range(0, len(suffix) - 1, PAIRS_AT_ONCE):
        a, b = suffix[begin:begin + PAIRS_AT_ONCE], suffix[begin + 1:begin + 1 + PAIRS_AT_ONCE]
        a, f, g = a[:len(b)], first[begin:begin + len(b)], first[begin + 1:begin + 1 + len(b)]
        near = np.flatnonzero(f == g)
        near = near[common_extension(hashes, a[near], b[near]) == LENGTH]
        if len(near):
            windows = np.lib.stride_tricks.sliding_window_view(data, LENGTH)
            near = near[(windows[a[near]] == windows[b[near]]).all(1)]
            out[back[a[near]]] = out[back[b[near]]] = True
    return out


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of chosen segments; those of large groups in finer pieces, dealt by what all windows of a piece share."""
    names = ["group", "anchor", "whole", "nth", "starts", "shift", "bytes"]
    kinds = [pa.int64()] * 3 + [pa.int32()] * 3 + [pa.binary()]
    for batch in batches:
        out, held = [], 0
        for packed, size, wanted in zip(*(batch.column(k).to_pylist() for k in ("packed", "size", "wanted"))):
            text = pa.decompress(packed, size, "zstd", asbytes=True)
            for w in wanted:
                nth = 0
                while nth < w["starts"]:
                    distance = w["shift"] - nth
                    count = w["starts"] - nth
                    if w["group_size"] > LARGE_GROUP:
                        count = min(count, distance % FINE + 1)
                    begin = w["start"] + nth
                    group = w["anchor"]
                    if w["group_size"] > LARGE_GROUP:
                        core = begin + distance % FINE
                        shared = text[core:begin - (FINE - 1 - distance % FINE) + LENGTH]
                        digest = hashlib.blake2b(shared, digest_size=8, salt=(distance // FINE).to_bytes(4)).digest()
                        group = int.from_bytes(digest, "big", signed=True)
                    out.append((group, w["anchor"], w["whole"], nth, count, distance, text[begin:begin + count - 1 + LENGTH]))
                    held, nth = held + len(out[-1][-1]), nth + count
                    if held > PIECE_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)
                        out, held = [], 0
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Whole groups, as many at a time as have some window starts; a larger group stands alone."""
    for table in whole_groups(batches, ["group"]):
        group, starts = (table.column(k).to_numpy() for k in ("group", "starts"))
        edge = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1], [True]]))
        for first, last in row_slices(np.concatenate([[0], np.cumsum(starts)])[edge], STARTS_AT_ONCE):
            yield table.slice(edge[first], edge[last] - edge[first])


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ranges of starts, counted within their segment, whose windows stand in another segment too."""
    for table in _portions(batches):
        table = table.combine_chunks()
        group, nth, starts, shift = (table.column(k).to_numpy().astype(np.int64) for k in ("group", "nth", "starts", "shift"))
        data, offsets = _binary(table.column("bytes").combine_chunks())
        flags = repeated_starts(data, offsets[:-1], starts, shift, group)
        owner = np.repeat(np.arange(len(starts)), starts)
        place = np.arange(len(owner)) - np.repeat(np.cumsum(starts) - starts, starts)
        edge = np.flatnonzero(np.concatenate([[True], (flags[1:] != flags[:-1]) | (owner[1:] != owner[:-1])])) if len(flags) else np.zeros(0, np.int64)
        end = np.concatenate([edge[1:], [len(flags)]]) - 1 if len(edge) else edge
        edge, end = edge[flags[edge]], end[flags[edge]]
        own = table.select(["anchor", "whole"]).take(pa.array(owner[edge]))
        own = own.append_column("low", pa.array((nth[owner[edge]] + place[edge]).astype(np.int32)))
        yield from own.append_column("high", pa.array((nth[owner[edge]] + place[end]).astype(np.int32))).to_batches()


def _binary(column) -> tuple[np.ndarray, np.ndarray]:
    column = column.cast(pa.large_binary())
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.zeros(0, np.uint8), offsets - offsets[0]


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as compressed bytes: they travel twice."""
    for batch in (whole.slice(first, 1000) for whole in batches for first in range(0, whole.num_rows, 1000)):
        raw = [(x.as_py() or "").encode(errors="surrogatepass") for x in batch.column("text")]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(k) for k in ("row", "place", "version")), pa.array([len(x) for x in raw], pa.int64()),
             pa.array([pa.compress(x, "zstd", asbytes=True) for x in raw], pa.binary())], ["row", "place", "version", "size", "packed"])


def merged_spans(ranges: list[dict] | None, length: int = LENGTH) -> list[tuple[int, int]]:
    """The stretches of bytes that windows with the given starts cover."""
    spans: list[tuple[int, int]] = []
    for low, high in sorted((r["low"], r["high"] + length) for r in ranges or []):
        if spans and low <= spans[-1][1]:
            spans[-1] = spans[-1][0], max(spans[-1][1], high)
        else:
            spans.append((low, high))
    return spans


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, removed = [], []
        for packed, size, ranges in zip(*(batch.column(k).to_pylist() for k in ("packed", "size", "ranges"))):
            text, spans = pa.decompress(packed, size, "zstd", asbytes=True), merged_spans(ranges)
            edges = [0, *(x for span in spans for x in span), len(text)]
            kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            removed.append([{"start": a, "end": b} for a, b in spans])
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), batch.column("size"), pa.array(kept, pa.binary()), pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
            ["row", "size", "kept", "removed"])


def remove_repeated_bytes(docs: DataFrame) -> DataFrame:
    """Remove each byte that lies in a string of 400 bytes which also starts anywhere else.

    Every window of 400 bytes has an anchor, the piece of 200 bytes with the
    smallest hash in it, so equal windows meet at equal anchors and only runs of
    windows with a common anchor need to travel.  Anchors are counted first.  Runs
    equal as a whole are settled by their count.  Of the rest, one copy of each is
    sorted with the others of its anchor: a mergesort of suffixes that finds their
    common extension by binary search over prefix hashes.  Equal neighbours are
    compared byte by byte.  Groups of more than a thousand different runs are
    dealt in finer pieces by what their windows share.

    Texts are whole and compared as UTF-8; matches never cross documents, and
    matches within one document count.  All copies of a repeated string go, the
    first too.  NULL is an empty text.  Repeated rows are copies of each other.

    :param docs: ``doc_id`` (integer), ``text`` and any others.
    :return: ``row`` (a struct of the columns of ``docs`` but ``text``), ``size`` in bytes, ``kept`` (the
        remaining bytes) and ``removed`` (the spans, in bytes).
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    keyed = docs.select(F.struct(*kept).alias("row"), F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("place"),
                        F.xxhash64("text").alias("version"), "text")
    found = keyed.select("place", "version", "text").mapInArrow(_segments, SEGMENT)
    repeated = (found.groupBy("anchor").agg(F.count("*").alias("n"), F.min("whole").alias("one"), F.max("whole").alias("other"))
                .filter("n > 1").select("anchor", (F.col("one") == F.col("other")).alias("alike")))
    met = cut_lineage(found.join(repeated, "anchor"))
    runs = (met.filter("not alike").withColumn("doc", F.struct("place", "version", "start", "starts", "shift"))
            .groupBy("anchor", "whole").agg(F.count("*").alias("n"), F.min("doc").alias("doc")))
    runs = cut_lineage(runs)
    sizes = runs.groupBy("anchor").agg(F.count("*").cast("int").alias("group_size"))
    wanted = (runs.join(sizes, "anchor").select("doc.*", "anchor", "whole", "group_size").groupBy("place", "version")
              .agg(F.collect_list(F.struct("start", "starts", "shift", "anchor", "whole", "group_size")).alias("wanted")))
    packed = keyed.mapInArrow(_packed, row_and(docs.select(*kept).schema, "place long, version long, size long, packed binary"))
    pieces = (packed.select("place", "version", "size", "packed").join(wanted, ["place", "version"])
              .select("packed", "size", "wanted").mapInArrow(
                  _pieces, "group long, anchor long, whole long, nth int, starts int, shift int, bytes binary"))
    compared = (pieces.repartition("group").sortWithinPartitions("group")
                .mapInArrow(_compared, "anchor long, whole long, low int, high int"))
    several = runs.filter("n > 1").select("anchor", "whole", F.lit(0).alias("low"), (F.col("doc.starts") - 1).alias("high"))
    settled = met.filter("alike").select("place", "version", F.col("start").alias("low"), (F.col("start") + F.col("starts") - 1).alias("high"))
    ranges = (met.filter("not alike").join(compared.unionByName(several), ["anchor", "whole"])
              .select("place", "version", (F.col("start") + F.col("low")).alias("low"), (F.col("start") + F.col("high")).alias("high"))
              .unionByName(settled).groupBy("place", "version").agg(F.collect_set(F.struct("low", "high")).alias("ranges")))
    return packed.join(ranges, ["place", "version"], "left").select("row", "size", "packed", "ranges").mapInArrow(
        _kept, row_and(docs.select(*kept).schema, "size long, kept binary, removed array<struct<start:bigint,end:bigint>>"))
