"""Tell the language of a text by how few phrases of a language's sample it takes to spell it."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalogspark.llm.texts import WORD_BYTES, lowered, row_and, row_slices

SAMPLE_TEXTS, SAMPLE_CHARS, SAMPLE_BYTES = 40, 4_000, 20_000
LANE = 256
LETTERS = WORD_BYTES.copy()
LETTERS[ord("0"):ord("9") + 1] = False
UNKNOWN = "und"


def suffix_automaton(codes: list[int]) -> list[dict[int, int]]:
    """The transitions of the smallest automaton that reads exactly the substrings of ``codes``; state 0 is the start."""
    step: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for code in codes:
        new = len(step)
        step.append({}), link.append(0), length.append(length[last] + 1)
        at = last
        while at >= 0 and code not in step[at]:
            step[at][code] = new
            at = link[at]
        if at >= 0:
            known = step[at][code]
            if length[known] == length[at] + 1:
                link[new] = known
            else:
                split = len(step)
                step.append(dict(step[known])), link.append(link[known]), length.append(length[at] + 1)
                link[known] = link[new] = split
                while at >= 0 and step[at].get(code) == known:
                    step[at][code] = split
                    at = link[at]
        last = new
    return step


def letters_only(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Letters, and a 0 for each run of anything else, with the new offsets of the rows."""
    out = np.where(LETTERS[data], data, 0)
    keep = out > 0
    keep[1:] |= out[:-1] > 0
    return out[keep], np.concatenate([[0], np.cumsum(keep)])[offsets]


@dataclass
class LanguageModel:
    """One automaton for each language, as tables over the bytes that occur in the samples."""
    names: list[str]
    code: np.ndarray
    width: int
    start: np.ndarray
    table: np.ndarray

    @classmethod
    def of(cls, samples: dict[str, list[str]]) -> LanguageModel:
        texts = {}
        for name, parts in samples.items():
            texts[name] = letters_only(*lowered(pa.array([" ".join(parts)])))[0][:SAMPLE_BYTES]
        seen = np.unique(np.concatenate([np.zeros(1, np.uint8), *texts.values()]))
        code = np.full(256, len(seen))
        code[seen] = np.arange(len(seen))
        width, tables, start = len(seen) + 1, [], []
        for text in texts.values():
            steps = suffix_automaton(code[text].tolist())
            first = sum(len(t) for t in tables)
            table = np.full((len(steps), width), first, np.int32)
            for state, to in enumerate(steps):
                for c, target in to.items():
                    table[state, c] = first + target
            tables.append(table)
            start.append(first)
        return cls(list(texts), code, width, np.array(start, np.int32), np.concatenate(tables).reshape(-1))

    def phrases(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """(row, language): into how many longest pieces of the language's sample each row falls.

        Long rows are read in lanes side by side; each lane begins a new phrase.
        """
        size = np.diff(offsets)
        lanes = -(-size // LANE)
        row = np.repeat(np.arange(len(size)), lanes)
        begin = offsets[row] + LANE * (np.arange(len(row)) - np.repeat(np.cumsum(lanes) - lanes, lanes))
        length = np.minimum(offsets[row + 1] - begin, LANE)
        order = np.argsort(-length, kind="stable")
        begin, length, codes = begin[order], length[order], self.code[data]
        state = np.repeat(self.start[:, None], len(row), 1)
        count = np.ones(state.shape, np.int32)
        for t in range(int(length[0]) if len(length) else 0):
            live = int(np.searchsorted(-length, -t, "left"))
            now = codes[begin[:live] + t]
            to = self.table[state[:, :live] * self.width + now]
            stuck = to == self.start[:, None]
            count[:, :live] += stuck
            state[:, :live] = np.where(stuck, self.table[self.start[:, None] * self.width + now], to)
        total = np.zeros((len(size), len(self.names)))
        np.add.at(total, row[order], count.T)
        return total

    def predict(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The language of each row and how clearly it wins, from 0 to 1."""
        text, edges = letters_only(data, offsets)
        rate = self.phrases(text, edges) / np.maximum(np.diff(edges), 1)[:, None]
        best = rate.argmin(1)
        least = rate[np.arange(len(rate)), best]
        rate[np.arange(len(rate)), best] = np.inf
        other = rate.min(1)
        return best, np.where(np.isfinite(other) & (other > 0), 1 - least / np.maximum(other, 1e-12), 1.0)


def _predict(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch.column("row").field("text")
            data, offsets = lowered(text)
            name, score = np.full(batch.num_rows, UNKNOWN, object), np.zeros(batch.num_rows)
            model = shared.value
            for first, last in row_slices(offsets) if model.names else ():
                own = offsets[first:last + 1]
                best, sure = model.predict(data[own[0]:own[-1]], own - own[0])
                name[first:last], score[first:last] = np.array(model.names, object)[best], sure
            blank = ~pc.fill_null(pc.match_substring_regex(text, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            name[blank], score[blank] = UNKNOWN, 0.0
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(name, pa.string()), pa.array(score)], ["row", "lang_pred", "score"])
    return run


def predict_languages(docs: DataFrame, labelled: DataFrame, allowed: Column) -> DataFrame:
    """The language of each whole text, among those that labelled texts have.

    Every language gets an automaton of all substrings of a sample: 20,000 letters
    from at most 40 labelled texts, shorter ones first choice.  A text is cut
    greedily into the longest pieces that a sample holds, and the language that
    needs the fewest pieces for each letter wins.  The score is by what share it
    needs fewer than the next.  Memory grows with the number of languages, by
    about 10 MB each.

    Case, digits and punctuation do not count.  NULL and empty texts and those
    without letters are ``und`` with score 0, as is everything if nothing is labelled.
    Repeated rows are treated alike.

    :param docs: ``text`` and any others.
    :param labelled: ``doc_id``, ``text``, ``lang``.
    :param allowed: which ``doc_id`` may be learnt from.
    :return: ``row`` (a struct of the columns of ``docs``), ``lang_pred``, ``score``.
    """
    order = Window.partitionBy("lang").orderBy(F.length("text") > SAMPLE_CHARS, F.xxhash64("doc_id"), "doc_id", F.length("text"))
    sample = (labelled.filter(allowed & F.col("lang").isNotNull() & (F.length("text") > 0))
              .select("lang", F.col("text"), "doc_id").withColumn("place", F.row_number().over(order))
              .filter(F.col("place") <= SAMPLE_TEXTS).select("lang", F.substring("text", 1, SAMPLE_BYTES).alias("text")).orderBy("lang", "text").collect())
    samples: dict[str, list[str]] = {}
    for row in sample:
        samples.setdefault(row["lang"], []).append(row["text"])
    model = LanguageModel.of(samples) if samples else LanguageModel([], np.zeros(256, int), 1, np.zeros(0, np.int32), np.zeros(0, np.int32))
    return (docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
            .mapInArrow(_predict(docs.sparkSession.sparkContext.broadcast(model)), row_and(docs.schema, "lang_pred string, score double")))
