"""Find benchmark items inside documents, exact or with a few words changed."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogspark.llm.texts import PrefixHash, lowered, mix, row_and, row_slices, sentence_starts, words

MAX_EDITS = 0.2
MIN_WORDS = 8
BLOCK_WORDS = 2_000_000
STEPS, SAMPLED = 6, 4
MIN_READ = 3
MAX_ROUNDS = 8
FILTER_BITS = 20
WINDOWS = 4096
UNIT = np.int64(1 << 20)
STEP = np.uint64(0x9E3779B97F4A7C15)
LEAKS = "array<struct<item_id:bigint,edits:int,item_words:int,start_word:int,end_word:int>>"


def allowed_edits(size: np.ndarray | int) -> np.ndarray:
    return (MAX_EDITS * np.asarray(size)).astype(np.int64)


def run_keys(word: np.ndarray, width: int) -> np.ndarray:
    """A key of every run of ``width`` words, by its first word."""
    return mix(PrefixHash(word).windows(width) ^ np.uint64(width))


def rounds(size: np.ndarray | int) -> np.ndarray:
    """How many walks an item of ``size`` words needs from each of its words.

    Chosen so that over 99 in 100 copies with as many edits as allowed share a
    walk.  A longer item has more places to start from and needs fewer walks from each.
    """
    return np.clip(-(-80 // np.asarray(size)), 2, MAX_ROUNDS)


def sampled_steps() -> list[np.ndarray]:
    """The steps of each round's walk that make up its key; the first always does."""
    rng = np.random.default_rng(5)
    return [np.sort(np.append(0, rng.choice(np.arange(1, STEPS), SAMPLED - 1, replace=False))) for _ in range(MAX_ROUNDS)]


def walk_keys(word: np.ndarray, round_no: int, sampled: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sample the random walk that starts at every word: (start, key, last word read).

    At each step a walk writes down the word it stands on, and a random bit of round,
    step and word says whether it moves on.  Two texts a few edits apart write mostly
    the same at the same steps, as a walk that meets an edit soon falls back into step.
    Walks that read fewer than three words say too little and are left out.
    """
    at = last = start = np.arange(len(word))
    key, read = np.full(len(word), round_no + 1, np.uint64), np.ones(len(word), np.int8)
    for step in range(int(sampled[-1]) + 1):
        here = word[np.minimum(at, len(word) - 1)]
        if step in sampled:
            key = key * STEP + here
            read += at != last
            last = at
        at = at + ((here >> np.uint64(round_no * STEPS + step)) & np.uint64(1)).astype(np.int64)
    told = np.flatnonzero((read >= MIN_READ) & (last < len(word)))
    return start[told], mix(key[told]), last[told]


@dataclass
class ItemIndex:
    """Sampled walks of a block of items, looked up by key."""
    ids: np.ndarray
    words: list[np.ndarray]
    size: np.ndarray
    keys: np.ndarray
    item: np.ndarray
    offset: np.ndarray
    present: np.ndarray
    members: np.ndarray
    short: dict[int, dict[int, list[int]]]

    @classmethod
    def of(cls, ids: list[int], texts: list[str]) -> ItemIndex:
        data, offsets = lowered(pa.array(texts, pa.string()))
        row, _, _, word = words(data, offsets)
        begins = np.searchsorted(row, np.arange(len(ids) + 1))
        size = np.diff(begins)
        needed = np.where(size >= MIN_WORDS, rounds(np.maximum(size, 1)), 0)
        first, keys = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        for r, sampled in enumerate(sampled_steps()):
            start, key, last = walk_keys(word, r, sampled)
            own = (row[start] == row[last]) & (needed[row[start]] > r)
            first.append(start[own]), keys.append(key[own])
        first, keys = np.concatenate(first), np.concatenate(keys)
        order = np.argsort(keys, kind="stable")
        first, keys = first[order], keys[order]
        present = np.zeros(1 << max(FILTER_BITS, int(len(keys) * 8).bit_length()), bool)
        present[keys & np.uint64(len(present) - 1)] = True
        members = np.zeros(1 << max(FILTER_BITS, int(len(word) * 8).bit_length()), bool)
        members[cls._member(row, word) & np.uint64(len(members) - 1)] = True
        short: dict[int, dict[int, list[int]]] = {}
        for i in np.flatnonzero((size > 0) & (size < MIN_WORDS)):
            key = int(run_keys(word[begins[i]:begins[i + 1]], int(size[i]))[0])
            short.setdefault(int(size[i]), {}).setdefault(key, []).append(int(i))
        return cls(np.array(ids, np.int64), np.split(word, begins[1:-1]), size, keys, row[first], first - begins[row[first]],
                   present, members, short)

    @staticmethod
    def _member(item: np.ndarray, word: np.ndarray) -> np.ndarray:
        return mix(word + item.astype(np.uint64) * STEP)

    def candidates(self, row: np.ndarray, word: np.ndarray) -> np.ndarray:
        """(item, row, word where the item would begin) of every place that shares a walk and enough words with an item."""
        found = [np.zeros((3, 0), np.int64)]
        for r, sampled in enumerate(sampled_steps()):
            start, key, _ = walk_keys(word, r, sampled)
            hit = np.flatnonzero(self.present[key & np.uint64(len(self.present) - 1)])
            low, high = np.searchsorted(self.keys, key[hit], "left"), np.searchsorted(self.keys, key[hit], "right")
            count = high - low
            for part in np.split(np.arange(len(hit)), np.flatnonzero(np.diff(np.cumsum(count) // WINDOWS)) + 1):
                n = count[part]
                entry = np.repeat(low[part] - np.cumsum(n) + n, n) + np.arange(n.sum())
                at = np.repeat(start[hit[part]], n)
                place = np.unique(np.stack([self.item[entry], row[at], at - self.offset[entry]]), axis=1)
                found.append(place[:, self._enough(place[0], place[2], word)])
        return np.unique(np.concatenate(found, axis=1), axis=1)

    def whole_sentences(self, row: np.ndarray, word: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, int]]:
        """(item, first word) wherever one or more whole sentences or lines are an item too short for edits."""
        edge = np.zeros(len(word) + 1, bool)
        edge[starts] = edge[-1] = True
        for width, items in self.short.items():
            at = starts[starts + width <= len(word)]
            at = at[edge[at + width] & (row[at] == row[at + width - 1])]
            key = run_keys(word, width)[at]
            for k in np.flatnonzero(np.isin(key, np.array(list(items), np.uint64))):
                for i in items[int(key[k])]:
                    yield i, int(at[k])

    def _enough(self, item: np.ndarray, start: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Whether as many words around each place belong to its item as must be left unedited."""
        if not len(item):
            return np.zeros(0, bool)
        slack = allowed_edits(self.size[item])
        width = self.size[item] + 2 * slack
        upto = np.cumsum(width)
        place = np.repeat(start - slack - upto + width, width) + np.arange(upto[-1])
        own = self._member(np.repeat(item, width), word[np.clip(place, 0, len(word) - 1)])
        inside = self.members[own & np.uint64(len(self.members) - 1)]
        return np.add.reduceat(inside.astype(np.int64), upto - width) >= self.size[item] - slack


def best_fits(item: np.ndarray, window: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(edits, start, end) of the stretch of each window nearest to ``item`` by exact edit distance over words."""
    width = np.arange(window.shape[1] + 1, dtype=np.int64)
    cost = np.broadcast_to(width, (len(window), len(width))).copy()
    for w in item:
        step = np.empty_like(cost)
        step[:, 0] = cost[:, 0] + UNIT
        step[:, 1:] = np.minimum(cost[:, 1:] + UNIT, cost[:, :-1] + np.where(window == w, 0, UNIT))
        cost = np.minimum.accumulate(step - width * UNIT, axis=1) + width * UNIT
    end = (cost >> np.int64(20)).argmin(1)
    best = cost[np.arange(len(cost)), end]
    return best >> np.int64(20), best & (UNIT - 1), end


def find_leaks(index: ItemIndex, row: np.ndarray, word: np.ndarray, starts: np.ndarray) -> list[tuple[int, int, int, int, int, int]]:
    """(row, item id, edits, item words, first word, end word) for each item that a row holds; its best place.

    :param starts: the words that begin a sentence or line.
    """
    if not len(word):
        return []
    item, doc, start = index.candidates(row, word)
    begins = np.searchsorted(row, np.arange(row[-1] + 2))
    found: dict[tuple[int, int], tuple[int, int, int]] = {}
    for mine in np.split(np.arange(len(item)), np.flatnonzero(np.diff(item)) + 1) if len(item) else []:
        i = item[mine[0]]
        own = index.words[i]
        slack = int(allowed_edits(len(own)))
        for first in range(0, len(mine), WINDOWS):
            at, r = start[mine[first:first + WINDOWS]] - slack, doc[mine[first:first + WINDOWS]]
            place = at[:, None] + np.arange(len(own) + 2 * slack)
            inside = (place >= begins[r][:, None]) & (place < begins[r + 1][:, None])
            window = np.where(inside, word[np.clip(place, 0, len(word) - 1)], np.uint64(0))
            edits, low, high = best_fits(own, window)
            for k in np.flatnonzero(edits <= slack):
                left = int(at[k] - begins[r[k]])
                value = (int(edits[k]), left + int(low[k]), left + int(high[k]))
                found[r[k], i] = min(found.get((r[k], i), value), value)
    for i, at in index.whole_sentences(row, word, starts):
        r = row[at]
        value = (0, int(at - begins[r]), int(at - begins[r]) + len(index.words[i]))
        found[r, i] = min(found.get((r, i), value), value)
    return [(int(r), int(index.ids[i]), e, len(index.words[i]), b, f) for (r, i), (e, b, f) in sorted(found.items())]


def item_blocks(items: DataFrame) -> Iterator[ItemIndex]:
    """The benchmark in blocks of a bounded number of words, so that each can be sent to every task."""
    ids, texts, size = [], [], 0
    for item in items.select(F.col("item_id").cast("long"), "text").filter("item_id is not null and text is not null").toLocalIterator():
        ids.append(item[0]), texts.append(item[1])
        size += len(item[1]) // 4
        if size >= BLOCK_WORDS:
            yield ItemIndex.of(ids, texts)
            ids, texts, size = [], [], 0
    if ids:
        yield ItemIndex.of(ids, texts)


def _search(shared, column: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = lowered(batch.column("row").field("text"))
            leaks: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            for first, last in row_slices(offsets):
                own = offsets[first:last + 1]
                part = data[own[0]:own[-1]]
                row, start, end, word = words(part, own - own[0])
                for r, *leak in find_leaks(shared.value, row, word, sentence_starts(part, row, start, end)):
                    leaks[first + r].append(dict(zip(("item_id", "edits", "item_words", "start_word", "end_word"), leak)))
            kind = pa.list_(pa.struct([("item_id", pa.int64()), *[(k, pa.int32()) for k in ("edits", "item_words", "start_word", "end_word")]]))
            yield batch.append_column(column, pa.array(leaks, kind))
    return run


def with_leaks(spark: SparkSession, docs: DataFrame, items: DataFrame) -> DataFrame:
    """Give each document the benchmark items it holds.

    An item is held if some stretch of the document turns into it by editing at
    most a fifth of its words.  Random walks turn edit distance into agreement step by
    step: copies with edits write mostly the same words at the same steps.  A few
    sampled steps of each walk are looked up, in more rounds the shorter an item
    is.  Places that share a walk and enough words with an item are then checked by
    their exact edit distance.  Over 99 in 100 copies at the limit of edits are found,
    and of those with fewer edits nearly all.

    Documents are read once and never shuffled.  The benchmark goes to the tasks
    in blocks of at most two million words; more blocks mean more passes.

    Case and punctuation do not count.  In scripts without spaces between words each
    character counts as a word.  Items of fewer than eight words are held only where
    they stand unedited as whole sentences or lines.  NULL items and items without
    words match nothing.  NULL and empty texts hold no items.  Repeated rows each get their own result.

    :param docs: ``text`` and any others.
    :param items: ``item_id`` (integer), ``text``.
    :return: ``row`` (a struct of the columns of ``docs``) and ``leaks``: item, edits, words of the
        item, first and end word of the stretch (words count from 0).
    """
    out = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                      F.array().cast(LEAKS).alias("leaks"))
    for block in item_blocks(items):
        out = (out.mapInArrow(_search(spark.sparkContext.broadcast(block), "more"),
                              row_and(docs.schema, f"leaks {LEAKS}, more {LEAKS}"))
               .select("row", F.concat("leaks", "more").alias("leaks")))
    return out
