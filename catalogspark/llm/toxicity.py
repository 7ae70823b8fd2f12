"""Score documents for toxicity with a recurrent network over overlapping windows of words."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogspark.llm.recurrent import CHAR_DIMS, WORD_DIMS, WindowNet, sigmoid
from catalogspark.llm.texts import lowered, mix, row_and, row_slices, words

WINDOW, STRIDE = 32, 16
SAMPLE_TOXIC, SAMPLE_CLEAN = 1000, 2000
SAMPLE_CHARS = 10_000
EPOCHS, RATE = 6, 0.01
POOL = 12
MIN_DOCS, DEVIATIONS = 4, 4.0
NOISE = 0.1
AT_ONCE = 512
CODES = np.random.default_rng(3).normal(size=(CHAR_DIMS, 4096)).astype(np.float32)


@dataclass
class Corpus:
    """Words of a batch of texts, and the windows that cover them."""
    row: np.ndarray
    word: np.ndarray
    chars: np.ndarray
    window_row: np.ndarray
    window_start: np.ndarray
    window_end: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, offsets: np.ndarray) -> Corpus:
        row, start, end, word = words(data, offsets)
        gram = np.zeros(len(data) + 1, np.int64)
        gram[:len(data)] = data
        gram[1:-1] += gram[:-2] * 17
        gram[1:-1] = (gram[1:-1] * 31 + gram[2:]) % CODES.shape[1]
        chars = np.zeros((len(row), CHAR_DIMS), np.float32)
        if len(row):
            edges = np.stack([start, end], 1).reshape(-1)
            for k in range(CHAR_DIMS):
                chars[:, k] = np.add.reduceat(CODES[k][gram], edges)[::2]
            chars /= np.sqrt(end - start)[:, None].astype(np.float32)
        begins = np.flatnonzero(np.concatenate([[True], row[1:] != row[:-1]])) if len(row) else np.zeros(0, np.int64)
        ends = np.concatenate([begins[1:], [len(row)]]) if len(row) else begins
        count = np.maximum(1, -(-(ends - begins - WINDOW) // STRIDE) + 1)
        which = np.repeat(np.arange(len(begins)), count)
        first = begins[which] + STRIDE * (np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count))
        return cls(row, word, chars, row[first], first, np.minimum(first + WINDOW, ends[which]))


@dataclass
class ToxicityModel:
    vocabulary: np.ndarray
    net: WindowNet

    def known(self, word: np.ndarray) -> np.ndarray:
        """The place of each word in the vocabulary, 0 for the others."""
        at = np.minimum(np.searchsorted(self.vocabulary, word), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == word, at + 1, 0)

    def windows(self, corpus: Corpus, known: np.ndarray, chosen: np.ndarray):
        place = corpus.window_start[chosen] + np.arange(WINDOW)[:, None]
        mask = place < corpus.window_end[chosen]
        place = np.minimum(place, len(known) - 1)
        return known[place], corpus.chars[place], mask

    def logits(self, corpus: Corpus) -> np.ndarray:
        """The logit of every window."""
        known, out = self.known(corpus.word), [np.zeros(0, np.float32)]
        for first in range(0, len(corpus.window_start), AT_ONCE):
            chosen = np.arange(first, min(first + AT_ONCE, len(corpus.window_start)))
            out.append(self.net.logits(*self.windows(corpus, known, chosen)))
        return np.concatenate(out)


def _top_windows(corpus: Corpus, value: np.ndarray) -> np.ndarray:
    """Of each row the window with the highest value."""
    order = np.lexsort((value, corpus.window_row))
    return order[np.flatnonzero(np.concatenate([corpus.window_row[order][1:] != corpus.window_row[order][:-1], [True]]))]


def train_model(texts: list[str], toxic: np.ndarray, seed: int = 7) -> ToxicityModel:
    """Fit the network on whole texts of which only the label is known.

    A text is as toxic as its worst window, so each epoch learns from the window
    that scores highest, among its dozen with the most telling words.  Words start from how much more often toxic texts hold
    them; those that toxic and clean texts hold about as often share one vector.
    Labels may be wrong: the worst-fitting tenth of the toxic texts is left
    out of the later epochs.
    """
    corpus = Corpus.of(*lowered(pa.array(texts, pa.string())))
    _, once = np.unique(mix(corpus.word) + corpus.row.astype(np.uint64), return_index=True)
    vocabulary, inverse = np.unique(corpus.word[once], return_inverse=True)
    bad = np.bincount(inverse, toxic[corpus.row[once]], len(vocabulary))
    total = np.bincount(inverse, minlength=len(vocabulary))
    expected = total * toxic.mean()
    telling = (total >= MIN_DOCS) & (np.abs(bad - expected) >= DEVIATIONS * np.sqrt(expected * (1 - toxic.mean())))
    vocabulary, bad, good = vocabulary[telling], bad[telling], (total - bad)[telling]
    odds = np.log((bad + 0.5) / (toxic.sum() + 1)) - np.log((good + 0.5) / ((1 - toxic).sum() + 1))
    rng = np.random.default_rng(seed)
    vectors = rng.normal(size=(len(vocabulary) + 1, WORD_DIMS)) * 0.05
    vectors[1:, 0] = odds
    vectors[0, 0] = 0
    model = ToxicityModel(vocabulary if len(vocabulary) else np.zeros(1, np.uint64), WindowNet.fresh(vectors if len(vocabulary) else np.zeros((2, WORD_DIMS))))
    known = model.known(corpus.word)
    running = np.concatenate([[0.0], np.cumsum(np.maximum(model.net.weights["vectors"][known, 0], 0) ** 2)])
    value = running[corpus.window_end] - running[corpus.window_start]
    order = np.lexsort((-value - 1e-6 * rng.random(len(value)), corpus.window_row))
    place = np.arange(len(order)) - np.searchsorted(corpus.window_row[order], corpus.window_row[order], "left")
    pool = np.sort(order[place < POOL])
    corpus, value = replace(corpus, window_row=corpus.window_row[pool], window_start=corpus.window_start[pool], window_end=corpus.window_end[pool]), value[pool]
    for epoch in range(EPOCHS):
        top = _top_windows(corpus, value)
        label = toxic[corpus.window_row[top]]
        if epoch >= EPOCHS // 2 and (label == 1).sum() > 10:
            top = top[(label == 0) | (value[top] > np.quantile(value[top][label == 1], NOISE))]
        clean = np.flatnonzero(toxic[corpus.window_row] == 0)
        chosen = rng.permutation(np.concatenate([top, rng.choice(clean, min(len(clean), len(top) // 2), replace=False)]))
        batch = min(256, max(16, len(chosen) // 16))
        for first in range(0, len(chosen), batch):
            part = chosen[first:first + batch]
            model.net.train(*model.windows(corpus, known, part), toxic[corpus.window_row[part]], RATE * 0.7 ** epoch)
        value = model.logits(corpus)
    model.net.moments.clear()
    return model


def labelled_sample(docs: DataFrame, labels: DataFrame, allowed: Column) -> DataFrame:
    """At most 1000 toxic and 2000 clean labelled texts of up to 10,000 characters, chosen by a hash of their id."""
    short = docs.filter(F.length("text") <= SAMPLE_CHARS).select("doc_id")
    known = (labels.filter("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
             .filter(allowed).join(short, "doc_id", "left_semi"))
    chosen = [known.filter(F.col("toxic") == t).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
              for t, n in ((1, SAMPLE_TOXIC), (0, SAMPLE_CLEAN))]
    return (docs.filter(F.length("text") <= SAMPLE_CHARS).select("doc_id", "text")
            .join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")
            .orderBy(F.xxhash64("doc_id"), "text").limit(SAMPLE_TOXIC + SAMPLE_CLEAN).select("text", "toxic"))


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sample = [x for batch in batches for x in zip(*(batch.column(k).to_pylist() for k in ("text", "toxic")))]
    toxic = np.array([float(x[1] == 1) for x in sample])
    if 0 < toxic.sum() < len(toxic):
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(train_model([x[0] for x in sample], toxic))])], ["model"])


def fit_model(sample: DataFrame) -> ToxicityModel | None:
    """Train in one task on the whole sample, which is bounded; None if it lacks toxic or clean texts."""
    model = sample.coalesce(1).mapInArrow(_train, "model binary").first()
    return pickle.loads(model[0]) if model else None


def _scorer(shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = lowered(batch.column("row").field("text"))
            score = np.zeros(batch.num_rows)
            for first, last in row_slices(offsets):
                own = offsets[first:last + 1]
                corpus = Corpus.of(data[own[0]:own[-1]], own - own[0])
                worst = np.full(last - first, -np.inf)
                if shared is not None:
                    np.maximum.at(worst, corpus.window_row, shared.value.logits(corpus))
                score[first:last] = sigmoid(worst)
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(score)], ["row", "score"])
    return run


def score_toxicity(docs: DataFrame, texts: DataFrame, labels: DataFrame, allowed: Column) -> DataFrame:
    """Score every whole text between 0 and 1; from 0.5 on it is more likely toxic than not.

    The network is trained in one task, on a sample of labelled texts of up to
    10,000 characters: at most 1000 toxic and 2000 clean ones.  It then goes to
    the tasks, which read every text once.  Windows of 32 words overlap by half,
    and a text scores as high as its worst window.

    Case and punctuation do not count.  NULL and empty texts and texts without
    words score 0.  If the sample lacks toxic or clean texts, everything scores 0.
    NULL labels are not used; if an id has several labels, one toxic label makes it
    toxic.  Repeated rows are scored alike.

    :param docs: the documents to score: ``text`` and any others.
    :param texts: labelled documents to learn from: ``doc_id``, ``text``.
    :param labels: ``doc_id``, ``toxic`` (0 or 1).
    :param allowed: which ``doc_id`` may be learnt from.
    :return: ``row`` (a struct of the columns of ``docs``) and ``score``.
    """
    model = fit_model(labelled_sample(texts, labels, allowed))
    shared = docs.sparkSession.sparkContext.broadcast(model) if model else None
    return (docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
            .mapInArrow(_scorer(shared), row_and(docs.schema, "score double")))
