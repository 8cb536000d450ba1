"""A quality classifier: a factorisation machine over hashed words and the structure of a text."""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD_SLOTS, FACTORS = 1 << 12, 8
#: Words whose slot a worker remembers.
REMEMBERED = 1 << 18
_MARKS = "#*$%&|<>!"


class _Slots(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        slot = self[word] = zlib.crc32(word) % WORD_SLOTS
        return slot


_slots = _Slots()


def structure(text: str, words: list[bytes]) -> list[float]:
    """Length, marks, capitals, digits and repetition of a text."""
    n, size = max(1, len(words)), max(1, len(text))
    kinds = np.bincount(np.frombuffer(text.encode(), dtype=np.uint8), minlength=128)
    lines = text.split("\n")
    return [math.log1p(len(text)), math.log1p(len(words)), size / n if size / n < 50 else 50.0,
            *(min(1.0, text.count(m) / n) for m in _MARKS), kinds[65:91].sum() / size, kinds[48:58].sum() / size,
            len(set(words)) / n, len(set(lines)) / len(lines)]


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """(slots, values): word counts scaled to length 1, then the structure's values in slots of their own."""
    text = text or ""
    words = text.encode().split()
    counts = np.bincount(np.fromiter(map(_slots.__getitem__, words), dtype=np.int64, count=len(words)), minlength=WORD_SLOTS)
    used = np.flatnonzero(counts)
    values = counts[used] / max(1.0, math.sqrt(float((counts[used] ** 2.0).sum())))
    shape = structure(text, words)
    return np.r_[used, WORD_SLOTS + np.arange(len(shape))], np.r_[values, shape]


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray
    mean: np.ndarray
    spread: np.ndarray

    def probability(self, slots: np.ndarray, values: np.ndarray) -> float:
        """The chance of label 1. All pairs of features count, in time linear in their number:
        the sum over pairs is half of the squared sum less the sum of squares."""
        x = np.clip((values - self.mean[slots]) / self.spread[slots], -5, 5)
        v = self.factors[slots]
        raw = self.bias + x @ self.weights[slots] + 0.5 * float(((x @ v) ** 2 - (x**2) @ v**2).sum())
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, raw))))


def train(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int = 20, batch: int = 256, seed: int = 0) -> FactorisationMachine:
    """Fit by Adam on the logistic loss with a small penalty on the squared weights."""
    size = int(max((s.max() for s, _ in rows), default=WORD_SLOTS)) + 1
    shape = np.array([v[s >= WORD_SLOTS] for s, v in rows])
    mean, spread = np.zeros(size), np.ones(size)
    mean[WORD_SLOTS:], spread[WORD_SLOTS:] = shape.mean(axis=0), shape.std(axis=0) + 1e-3
    rng = np.random.default_rng(seed)
    share = min(max(labels.mean(), 1e-3), 1 - 1e-3)
    params = [np.array([math.log(share / (1 - share))]), np.zeros(size), rng.normal(0, 0.01, (size, FACTORS))]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    step = 0
    for _ in range(epochs):
        for at in np.array_split(rng.permutation(len(rows)), max(1, len(rows) // batch)):
            x = np.zeros((len(at), size))
            for i, r in enumerate(at):
                slots, values = rows[r]
                x[i, slots] = np.clip((values - mean[slots]) / spread[slots], -5, 5)
            bias, w, v = params
            sums, squares = x @ v, x**2
            raw = bias + x @ w + 0.5 * (sums**2 - squares @ v**2).sum(axis=1)
            error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[at]) / len(at)
            slopes = [error.sum(keepdims=True), x.T @ error + 1e-5 * w, x.T @ (error[:, None] * sums) - (squares.T @ error)[:, None] * v + 1e-5 * v]
            step += 1
            for p, g, (m, s) in zip(params, slopes, moments):
                m += 0.1 * (g - m)
                s += 0.001 * (g**2 - s)
                p -= 0.02 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return FactorisationMachine(float(params[0][0]), params[1], params[2], mean, spread)


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = 8192) -> FactorisationMachine:
    """Learn quality from the labelled documents: doc_id and text of ``docs``, doc_id and quality (0 or 1) of ``labels``.

    At most ``max_rows`` labels, picked by a hash of their id, are learnt from. Their features are made on the executors, and
    only these reach the driver. Null labels are left out; without any label the model gives 0.5 to every text.
    """
    picked = (labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("quality").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))

    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            made = [features(t) for t in batch["text"]]
            packed = [(s.astype(np.int32).tobytes(), x.astype(np.float32).tobytes()) for s, x in made]
            yield pd.DataFrame({"label": batch["label"], "slots": [s for s, _ in packed], "x": [x for _, x in packed]})

    rows = docs.select("doc_id", "text").join(picked, "doc_id").mapInPandas(of, "label int, slots binary, x binary").toPandas()
    if rows.empty:
        size = WORD_SLOTS + len(structure("", []))
        return FactorisationMachine(0.0, np.zeros(size), np.zeros((size, FACTORS)), np.zeros(size), np.ones(size))
    made = [(np.frombuffer(s, np.int32), np.frombuffer(x, np.float32).astype(float)) for s, x in zip(rows["slots"], rows["x"])]
    return train(made, rows["label"].to_numpy(float))


def score(docs: DataFrame, model: FactorisationMachine, text_col: str = "text", name: str = "score") -> DataFrame:
    """Add each whole text's chance to be good (0 to 1). A null text counts as empty. A column called ``name`` is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def of(column: pd.Series) -> pd.Series:
        return column.map(lambda t: shared.value.probability(*features(t))).astype(float)

    return docs.withColumn(name, of(F.coalesce(F.col(f"`{text_col}`"), F.lit(""))))
