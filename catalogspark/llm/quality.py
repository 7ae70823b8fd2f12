"""Keep documents by quality: fixed rules on text statistics, then boosted trees over them."""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogspark.llm.texts import row_and, row_slices

WINDOW = 8
LEAST_WORDS, MOST_REPEATED = 20, 30
SAMPLE_EACH = 5000
TREES, DEPTH, RATE, BINS = 60, 3, 0.2, 64
LEAST_IN_LEAF, SHRINK = 10, 1.0
BLANK = r"[\x20\x09-\x0D]+"

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct", "n_upper", "n_digits", "n_marks", "n_stops")
#: What the trees see, and whether more of it may only lower (-1) or raise (1) the score; 0 leaves it free.
FEATURES = {"words": 0, "word_length": 0, "symbols": -1, "repeated_lines": -1, "repeated_words": -1, "line_words": 0, "distinct": 0,
            "upper": -1, "digits": 0, "marks": 0, "stops": 0}


def _per_row(row: np.ndarray, rows: int, weight: np.ndarray | None = None) -> np.ndarray:
    return np.bincount(row, weight, rows).astype(np.int64)


def _codes(values: pa.Array) -> np.ndarray:
    """Equal values get equal numbers."""
    return pc.dictionary_encode(values).indices.to_numpy(zero_copy_only=False).astype(np.int64)


def repeated_windows(row: np.ndarray, word: np.ndarray, width: int = WINDOW) -> np.ndarray:
    """Which words lie in a run of ``width`` words that stands twice or more in their row.

    Runs are numbered by doubling: a run of 2k words is a pair of runs of k, so equal
    numbers mean equal words, without hashing.  ``width`` is a power of two.
    """
    if len(word) < width:
        return np.zeros(len(word), bool)
    code = word
    for half in (1 << k for k in range(width.bit_length() - 1)):
        pair = code[:-half] * (code.max() + 1) + code[half:]
        code = np.unique(pair, return_inverse=True)[1]
    inside = row[:len(code)] == row[width - 1:]
    at = np.flatnonzero(inside)
    _, which, times = np.unique(row[at] * (code.max() + 1) + code[at], return_inverse=True, return_counts=True)
    edge = np.zeros(len(word) + 1, np.int64)
    again = at[times[which] > 1]
    edge[again] += 1
    edge[again + width] -= 1
    return np.cumsum(edge)[:-1] > 0


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """The counts named in ``COUNTS`` for each text; NULL counts as empty."""
    texts, n = pc.fill_null(texts.cast(pa.large_string()), ""), len(texts)
    parts = pc.split_pattern_regex(texts, BLANK)
    row, word = (x.to_numpy(zero_copy_only=False) if k == 0 else x for k, x in enumerate((pc.list_parent_indices(parts), pc.list_flatten(parts))))
    real = pc.not_equal(word, "")
    row, word = row[real.to_numpy(zero_copy_only=False)].astype(np.int64), word.filter(real)
    code = _codes(word)
    lines = pc.split_pattern(texts, "\n")
    line_row, line = pc.list_parent_indices(lines).to_numpy(zero_copy_only=False).astype(np.int64), pc.list_flatten(lines)
    worded = pc.match_substring_regex(line, r"[^\x20\x09-\x0D]")
    line_row, line = line_row[worded.to_numpy(zero_copy_only=False)], line.filter(worded)
    line_code = _codes(line)
    once = np.unique(line_row * (line_code.max(initial=0) + 1) + line_code, return_index=True)[1]
    distinct = np.unique(row * (code.max(initial=0) + 1) + code, return_index=True)[1]
    matched = lambda pattern: pc.count_substring_regex(texts, pattern).to_numpy(zero_copy_only=False).astype(np.int64)
    n_lines = _per_row(line_row, n)
    return {"n_words": _per_row(row, n), "word_chars": _per_row(row, n, pc.utf8_length(word).to_numpy(zero_copy_only=False)),
            "n_symbols": matched(r"[#*$%&|<>]"), "n_dup_lines": n_lines - _per_row(line_row[once], n),
            "n_repeat_words": _per_row(row[repeated_windows(row, code)], n), "n_lines": n_lines, "n_distinct": _per_row(row[distinct], n),
            "n_upper": matched(r"\p{Lu}"), "n_digits": matched(r"\p{Nd}"), "n_marks": matched(r"\p{P}"), "n_stops": matched(r"[.!?。！？]")}


def features(s: dict[str, np.ndarray]) -> np.ndarray:
    """The columns named in ``FEATURES``: shares, so that long texts and short ones compare."""
    words, chars, lines = (np.maximum(s[k], 1).astype(float) for k in ("n_words", "word_chars", "n_lines"))
    return np.stack([np.log(words), chars / words, s["n_symbols"] / chars, s["n_dup_lines"] / lines, s["n_repeat_words"] / words, words / lines,
                     s["n_distinct"] / words, s["n_upper"] / chars, s["n_digits"] / chars, s["n_marks"] / chars, s["n_stops"] / words], 1)


def fails_rules(s: dict[str, np.ndarray]) -> np.ndarray:
    """Texts under 20 words, or with over 30 % of their words in repeated runs of eight."""
    return (s["n_words"] < LEAST_WORDS) | (100 * s["n_repeat_words"] > MOST_REPEATED * s["n_words"])


@dataclass
class Trees:
    """Boosted trees laid out in arrays: a node sends a row to ``left`` if its feature is at most ``cut``, else to the node after it."""
    root: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    value: np.ndarray
    start: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """The chance that each row is good: all rows walk all trees one level at a time."""
        at, rows = np.broadcast_to(self.root, (len(x), len(self.root))), np.arange(len(x))[:, None]
        for _ in range(DEPTH):
            at = self.left[at] + (x[rows, self.feature[at]] > self.cut[at])
        return 1 / (1 + np.exp(-self.start - self.value[at].sum(1)))


def _best_split(bins: np.ndarray, slope: np.ndarray, bend: np.ndarray, signs: np.ndarray, low: float, high: float) -> tuple[float, int, int]:
    """(gain, feature, bin) of the split that helps most without breaking the order that ``signs`` asks for."""
    best = (1e-6, -1, -1)
    whole = slope.sum() ** 2 / (bend.sum() + SHRINK)
    for f, sign in enumerate(signs):
        g, h, n = (np.cumsum(np.bincount(bins[:, f], weight, BINS)) for weight in (slope, bend, None))
        left, right = (np.clip(-a / (b + SHRINK), low, high) for a, b in ((g, h), (g[-1] - g, h[-1] - h)))
        gain = g ** 2 / (h + SHRINK) + (g[-1] - g) ** 2 / (h[-1] - h + SHRINK) - whole
        gain[(n < LEAST_IN_LEAF) | (n[-1] - n < LEAST_IN_LEAF) | (sign * (right - left) < 0)] = -np.inf
        if gain.max() > best[0]:
            best = float(gain.max()), f, int(gain.argmax())
    return best


def train_trees(x: np.ndarray, good: np.ndarray, signs: np.ndarray) -> Trees:
    """Fit trees one after another to what the earlier ones leave, by Newton steps on the logistic loss.

    A constrained split halves the range of values at the mean of its two sides: the
    nodes below one side never reach into the other's range, so the score follows
    ``signs`` everywhere.
    """
    edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, BINS)[1:-1])) for f in range(x.shape[1])]
    bins = np.stack([np.searchsorted(e, x[:, f], "left") for f, e in enumerate(edges)], 1)
    start = float(np.log((good.sum() + 1) / (len(good) - good.sum() + 1)))
    total, nodes, roots = np.full(len(x), start), [], []

    def grow(at: int, rows: np.ndarray, depth: int, low: float, high: float) -> None:
        g, h = slope[rows], bend[rows]
        value = float(np.clip(-g.sum() / (h.sum() + SHRINK), low, high))
        _, f, b = _best_split(bins[rows], g, h, signs, low, high) if depth else (0, -1, -1)
        if f < 0:
            nodes[at] = (0, np.inf, at, RATE * value)
            total[rows] += RATE * value
            return
        left = bins[rows, f] <= b
        middle = float(np.mean([np.clip(-g[side].sum() / (h[side].sum() + SHRINK), low, high) for side in (left, ~left)]))
        first = len(nodes)
        nodes[at] = (f, edges[f][b], first, 0.0)
        nodes.extend([None, None])
        ranges = ((low, middle), (middle, high)) if signs[f] > 0 else ((middle, high), (low, middle)) if signs[f] < 0 else ((low, high),) * 2
        for k, side in enumerate((left, ~left)):
            grow(first + k, rows[side], depth - 1, *ranges[k])

    for _ in range(TREES):
        chance = 1 / (1 + np.exp(-total))
        slope, bend = chance - good, chance * (1 - chance)
        roots.append(len(nodes))
        nodes.append(None)
        grow(roots[-1], np.arange(len(x)), DEPTH, -np.inf, np.inf)
    feature, cut, left, value = (np.array(c) for c in zip(*nodes))
    return Trees(np.array(roots), feature, cut, left, value, start)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, dict[str, np.ndarray]]]:
    """Some texts at a time, with their statistics."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
        for first, last in row_slices(np.concatenate([[0], np.cumsum(size, dtype=np.int64)])):
            part = batch.slice(first, last - first)
            yield part, text_statistics(part.column("text"))


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    x, good = [], []
    for part, s in _slices(batches):
        judged = ~fails_rules(s)
        x.append(features(s)[judged])
        good.append(part.column("quality").to_numpy(zero_copy_only=False)[judged])
    x, good = (np.concatenate(c) if c else np.zeros(0) for c in (x, good))
    if 0 < good.sum() < len(good):
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(train_trees(x, good.astype(float), np.array(list(FEATURES.values()))))])], ["model"])


def keep_by_quality(docs: DataFrame, texts: DataFrame, labels: DataFrame, allowed: Column) -> DataFrame:
    """Measure every whole text and say whether it stays.

    Texts that fail the fixed rules go: fewer than 20 words, or more than 30 % of the
    words in runs of eight that stand in the text more than once.  Boosted trees
    judge the rest by the text's statistics.  They are trained in one task, on at
    most 5000 good and 5000 bad labelled texts chosen by a hash of their id.  More
    symbols, capitals or repetition never make a text better in their eyes.

    Words are whatever stands between ASCII white space.  NULL and empty texts have
    no words and go.  Without both good and bad labelled texts to learn from, only
    the rules decide.  Repeated rows are judged alike; an empty table gives none.
    If an id has several labels, one bad label makes it bad.

    :param docs: the documents to judge: ``text`` and any others.
    :param texts: labelled documents to learn from: ``doc_id``, ``text``.
    :param labels: ``doc_id``, ``quality`` (1 is good, 0 bad).
    :param allowed: which ``doc_id`` may be learnt from.
    :return: ``row`` (a struct of the columns of ``docs`` but ``text``), the counts of ``COUNTS``, ``base_failed``, ``score`` and ``kept``.
    """
    known = (labels.filter("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality")).filter(allowed))
    chosen = [known.filter(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_EACH) for q in (0, 1)]
    sample = (texts.filter("text is not null").select("doc_id", "text").join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")
              .groupBy("doc_id").agg(F.min("text").alias("text"), F.first("quality").alias("quality")).orderBy("doc_id"))
    trained = sample.select("text", "quality").coalesce(1).mapInArrow(_train, "model binary").first()
    shared = docs.sparkSession.sparkContext.broadcast(pickle.loads(trained[0])) if trained else None
    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, s in _slices(batches):
            failed = fails_rules(s)
            score = shared.value.score(features(s)) if shared else np.ones(len(failed))
            yield pa.RecordBatch.from_arrays(
                [part.column("row"), *(pa.array(s[k]) for k in COUNTS), pa.array(failed), pa.array(score), pa.array(~failed & (score >= 0.5))],
                ["row", *COUNTS, "base_failed", "score", "kept"])
    schema = row_and(docs.select(*others).schema, ", ".join(f"{k} long" for k in COUNTS) + ", base_failed boolean, score double, kept boolean")
    return docs.select(F.struct(*others).alias("row"), "text").mapInArrow(run, schema)
