"""Text quality classifier: logistic regression on hashed word n-grams.

Weights are learned with follow-the-regularised-leader updates, example by
example, and a text's score is the sparse dot product of its hashed n-grams
with the weights. N-grams are taken over the words themselves and over their
shapes (letters by case, digits and signs, runs shortened), so words that
training never saw count too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.text_arrays import NOT_BLANK, U64, Texts, Words, find_words, mix, ngram_hashes, text_chunks

BITS = 18
# The classifier is fitted on at most so many labelled texts, those with the smallest hashes of their ids.
TRAINING_TEXTS = 6000

_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[ord("a") : ord("z") + 1] = ord("a")
_SHAPE[ord("A") : ord("Z") + 1] = ord("A")
_SHAPE[ord("0") : ord("9") + 1] = ord("0")
_SHAPE[0x80:] = ord("a")


def _shapes(texts: Texts) -> Words:
    """The words of ``texts`` with every character replaced by its kind, and runs of one kind by a single one."""
    kinds = _SHAPE[texts.data]
    keep = np.ones(len(kinds), bool)
    keep[1:] = (kinds[1:] != kinds[:-1]) | ~NOT_BLANK[kinds[1:]]
    edges = texts.offsets[:-1]
    keep[edges[edges < len(keep)]] = True
    offsets = np.r_[0, np.cumsum(keep)][texts.offsets]
    return find_words(Texts(0, kinds[keep], offsets))


def features(texts: Texts, bits: int = BITS) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of every text, with repeats, and the bounds of each text's own."""
    words, shapes = find_words(texts), _shapes(texts)
    parts = []
    for kind, (source, widths) in enumerate(((words, (1, 2)), (shapes, (1, 2, 3)))):
        for width in widths:
            hashes, at = ngram_hashes(source, width)
            parts.append((mix(hashes + U64(kind * 8 + width)), np.searchsorted(source.bounds, at, "right") - 1))
    # A word right after itself is a 2-gram whose two words are one.
    same = np.flatnonzero(words.hashes[1:] == words.hashes[:-1]) if len(words.hashes) else np.zeros(0, np.int64)
    parts.append((np.full(len(same), U64(0x5AFE)), np.searchsorted(words.bounds, same, "right") - 1))
    hashed = (np.concatenate([h for h, _ in parts]) & U64((1 << bits) - 1)).astype(np.int32)
    owner = np.concatenate([o for _, o in parts])
    order = np.argsort(owner, kind="stable")
    return hashed[order], np.searchsorted(owner[order], np.arange(len(texts) + 1))


@dataclass
class Model:
    weights: np.ndarray
    bias: float
    bits: int

    def scores(self, texts: Texts) -> np.ndarray:
        """Probability of label 1 for every text; one without words gets the bias alone."""
        hashed, bounds = features(texts, self.bits)
        total = np.r_[0.0, np.cumsum(self.weights[hashed], dtype=np.float64)]
        count = np.maximum(np.diff(bounds), 1)
        return 1 / (1 + np.exp(-np.clip((total[bounds[1:]] - total[bounds[:-1]]) / np.sqrt(count) + self.bias, -35, 35)))


def fit_ftrl(examples: list[tuple[np.ndarray, np.ndarray, int]], bits: int = BITS, passes: int = 4, alpha: float = 0.4, beta: float = 1.0, l1: float = 0.02, l2: float = 0.5) -> Model:
    """Follow-the-regularised-leader over (feature numbers, values, label) examples, in a fixed random order each pass."""
    size = 1 << bits
    z, n = np.zeros(size + 1), np.zeros(size + 1)
    order = np.random.default_rng(7)

    def weight(at):
        sums = z[at]
        return np.where(np.abs(sums) <= l1, 0.0, -(sums - np.sign(sums) * l1) / ((beta + np.sqrt(n[at])) / alpha + l2))

    for _ in range(passes):
        for i in order.permutation(len(examples)):
            numbers, values, label = examples[i]
            at, x = np.r_[numbers, size], np.r_[values, 1.0]
            w = weight(at)
            gradient = (1 / (1 + np.exp(-np.clip(w @ x, -35, 35))) - label) * x
            sigma = (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / alpha
            z[at] += gradient - sigma * w
            n[at] += gradient**2
    weights = weight(np.arange(size + 1))
    return Model(weights[:size].astype(np.float32), float(weights[size]), bits)


def _examples(bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_chunks(batch.column(2)):
                hashed, bounds = features(texts, bits)
                numbers, values = [], []
                for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                    distinct, count = np.unique(hashed[a:b], return_counts=True)
                    numbers.append(distinct.astype("<i4").tobytes())
                    values.append((count / np.sqrt(max(1, b - a))).astype("<f4").tobytes())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first_row, len(texts)), batch.column(1).slice(texts.first_row, len(texts)), pa.array(numbers, pa.binary()), pa.array(values, pa.binary())],
                    names=["id", "label", "numbers", "vals"],
                )

    return run


def train_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id", text_col: str = "text", max_texts: int = TRAINING_TEXTS, bits: int = BITS) -> Model:
    """Fits the classifier on labelled texts (label 0 or 1; rows with a null id or label are left out).

    Of more than ``max_texts`` labelled ids, those with the smallest hashes are
    taken, so the sample is the same on every run and its size is bounded. An
    id labelled more than once counts with its smallest label. Without any
    labelled text every score is one half.
    """
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1)).groupBy(F.col(id_col).cast("long").alias("id")).agg(F.min(label_col).cast("int").alias("label"))
    sample = known.orderBy(F.xxhash64("id"), "id").limit(max_texts)
    # The sample has at most max_texts rows of two numbers.
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).join(F.broadcast(sample), "id").select("id", "label", "text")
    rows = sorted(texts.mapInArrow(_examples(bits), "id long, label int, numbers binary, vals binary").toLocalIterator(), key=lambda r: (r["id"], bytes(r["numbers"])))
    return fit_ftrl([(np.frombuffer(r["numbers"], "<i4"), np.frombuffer(r["vals"], "<f4"), r["label"]) for r in rows], bits)


def _score(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_chunks(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(texts.first_row, len(texts)), pa.array(model.value.scores(texts))], names=["id", "score"])

    return run


def score_quality(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (``id_col``, ``score``): the probability that a text is good, for every row of ``docs``. Null counts as empty."""
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(_score(docs.sparkSession.sparkContext.broadcast(model)), "id long, score double").withColumnRenamed("id", id_col)


def _keep(model, place: int, least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_chunks(batch.column(place)):
                yield batch.slice(texts.first_row, len(texts)).filter(pa.array(model.value.scores(texts) >= least))

    return run


def keep_good(docs: DataFrame, model: Model, least: float = 0.3, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores ``least`` or more, with all columns; one pass without a shuffle."""
    return docs.mapInArrow(_keep(docs.sparkSession.sparkContext.broadcast(model), docs.columns.index(text_col), least), docs.schema)
