"""A text quality classifier trained on trusted good documents and unlabelled web text.

Positive-unlabelled learning: all text is a mixture of good and bad, in which a share, the class
prior, is good. The risk on bad documents is therefore the risk of calling any text good, less
what its good part adds. That difference can't be below zero, and training keeps it from going
there (the non-negative risk estimator), which is what stops the model from learning the trusted
examples by heart. The prior is estimated from the same two sets; no bad label is read.

The model is logistic regression over measures of form: shares of characters, repeated words
and lines, capitals, lengths. It sees no language, source, id or label. Every document counts
in training: each step adds up its sums over all of them on the cluster.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.shared import filtered, map_column, saved

ACCEPTED = 0.3
HELD_OUT_FOLD, FOLDS = 0, 5

PUNCTUATION = np.frombuffer(string.punctuation.encode(), np.uint8)
# Newton steps at most, how often one may be halved, and the change of all weights that ends them.
STEPS, HALVINGS, SETTLED = 12, 6, 0.01
# Weights shrink by the first of these, and the more the fewer trusted documents there are.
SHRINKAGE, SHRINKAGE_OF_ONE = 1e-3, 10
# The prior is read off histograms of so many bins, which reach this many deviations from the mean.
BINS, REACH = 1200, 6
# Tasks that add up the sums of all others before they go to the driver.
COMBINERS = 32


def measures(text: bytes) -> list[float]:
    """What the model knows of a UTF-8 text. An empty one has no share of anything."""
    size = max(1, len(text))
    bytes_ = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / size
    words, lines = text.split(), text.split(b"\n")
    count = max(1, len(words))
    shares = [
        *bytes_[PUNCTUATION], bytes_[ord("A") : ord("Z") + 1].sum(), bytes_[ord("0") : ord("9") + 1].sum(),
        bytes_[ord("\n")], bytes_[128:].sum(),
        1 - len(set(words)) / count, sum(a == b for a, b in zip(words, words[1:])) / count,
        1 - len(set(lines)) / len(lines),
    ]
    return [*np.sqrt(shares), np.log1p(len(words)), np.log1p(sum(map(len, words)) / count)]


@dataclass
class Model:
    """Weights over standardised measures, the last one constant."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray | None = None

    def scaled(self, rows: np.ndarray) -> np.ndarray:
        return np.c_[np.clip((rows - self.mean) / self.spread, -5, 5), np.ones(len(rows))]

    def score(self, rows: np.ndarray) -> np.ndarray:
        return _sigmoid(self.scaled(rows) @ self.weights)


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -500, 500)))


def is_held_out(doc_id: Column) -> Column:
    """A fifth of all documents, whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == HELD_OUT_FOLD, F.lit(False))


def _sums(measured: DataFrame, compute: Callable[[np.ndarray, np.ndarray, np.ndarray], list[np.ndarray]]) -> list[np.ndarray]:
    """What compute returns for (measures, whether trusted, half) of some rows, added up over all.

    Every task returns one row, and a few tasks add these up, so the driver gets little however
    many tasks there are.
    """

    def of_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                rows = np.frombuffer(b"".join(batch.column("measures").to_pylist())).reshape(batch.num_rows, -1)
                flags = [batch.column(c).to_numpy(zero_copy_only=False) for c in ("trusted", "half")]
                total = _added(total, compute(rows, *flags))
        yield from _as_row(total)

    def of_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for row in batch.column(0).to_pylist():
                total = _added(total, [np.array(part) for part in row])
        yield from _as_row(total)

    kind = "sums array<array<double>>"
    total = None
    for row in measured.mapInArrow(of_rows, kind).repartition(COMBINERS).mapInArrow(of_sums, kind).collect():
        total = _added(total, [np.array(part) for part in row["sums"]])
    return total or []


def _added(total: list[np.ndarray] | None, more: list[np.ndarray]) -> list[np.ndarray]:
    flat = [np.asarray(part, float).ravel() for part in more]
    return flat if total is None else [a + b for a, b in zip(total, flat)]


def _as_row(total: list[np.ndarray] | None) -> Iterator[pa.RecordBatch]:
    if total is not None:
        yield pa.RecordBatch.from_arrays([pa.array([[part.tolist() for part in total]], pa.list_(pa.list_(pa.float64())))], ["sums"])


def estimated_prior(of_trusted: np.ndarray, of_all: np.ndarray) -> float:
    """The share of good documents, from histograms of trusted and of all ones over a measure
    that is high for good documents.

    Among all documents above a threshold are at least the good ones there. So no threshold's share
    of all documents, divided by that of trusted ones, is below the prior, and where only good ones
    are left it is equal to it. The smallest ratio counts, with a margin for small samples.
    """
    trusted, everything = (np.cumsum(h[::-1]) / h.sum() for h in (of_trusted, of_all))
    margin = sum(np.sqrt(np.log(40) / 2 / h.sum()) for h in (of_trusted, of_all))
    seen = trusted > 0
    best = np.argmin((everything[seen] + margin) / trusted[seen])
    return float(min(1.0, everything[seen][best] / trusted[seen][best]))


def _prior(measured: DataFrame, model: Model) -> float:
    """The estimate over all documents. Each half is measured by what the other half taught."""
    size = len(model.mean) + 1

    def products(rows, trusted, half):
        x = model.scaled(rows)
        parts = [(x[half == k], x[(half == k) & trusted]) for k in (0, 1)]
        return [part for x, good in parts for part in ([len(x), len(good)], x.sum(0), x.T @ x, good.sum(0))]

    sums, found = _sums(measured, products), []
    for (rows, good), total, squares, of_good in (sums[:4], sums[4:]):
        if good:
            squares, total = squares.reshape(size, size) / rows, total / rows
            shrink = np.diag(np.r_[np.full(size - 1, SHRINKAGE + SHRINKAGE_OF_ONE / good), 1e-9])
            direction = np.linalg.solve(squares + shrink, of_good / good)
            middle = direction @ total
            direction[-1] -= middle
            found.append(direction / max(np.sqrt(max(direction @ squares @ direction, 0)), 1e-9))
    by_half = np.array([found[-1], found[0]])

    def histograms(rows, trusted, half):
        at = (model.scaled(rows) * by_half[half]).sum(1)
        bins = np.clip((at + REACH) * BINS / (2 * REACH), 0, BINS - 1).astype(int)
        return [np.bincount(bins[trusted], minlength=BINS), np.bincount(bins, minlength=BINS)]

    return estimated_prior(*_sums(measured, histograms))


def _fit(measured: DataFrame, model: Model, prior: float, good: float) -> np.ndarray:
    """The weights with the smallest risk that leaves the risk on bad documents non-negative.

    With logistic loss the risk is convex: Newton's method takes a few steps. One that would turn
    the risk on bad documents negative is shortened, and training ends when none is left.
    """
    size = len(model.mean) + 1
    shrink = np.r_[np.full(size - 1, SHRINKAGE + SHRINKAGE_OF_ONE / good), 1e-6]
    weights = np.zeros(size)
    for _ in range(STEPS):

        def slopes(rows, trusted, half, weights=weights):
            x = model.scaled(rows)
            p = _sigmoid(x @ weights)
            return [[len(x)], x.T @ p, (x.T * (p * (1 - p))) @ x, x[trusted].sum(0)]

        (rows,), of_all, curve, of_good = _sums(measured, slopes)
        slope = of_all / rows - prior * of_good / good + shrink * weights
        step = np.linalg.solve(curve.reshape(size, size) / rows + np.diag(shrink), slope)
        tried = np.array([weights - step / 2**k for k in range(HALVINGS + 1)])

        def risks(rows, trusted, half, tried=tried):
            called_good = np.logaddexp(0, model.scaled(rows) @ tried.T)  # the loss if a row is bad
            return [called_good.sum(0), called_good[trusted].sum(0)]

        of_all, of_good = _sums(measured, risks)
        allowed = np.flatnonzero(of_all / rows - prior * of_good / good >= 0)
        if not len(allowed):
            break
        change = np.abs(tried[allowed[0]] - weights).max()
        weights = tried[allowed[0]]
        if change < SETTLED:
            break
    return weights


def train(documents: DataFrame, labels: DataFrame) -> Model | None:
    """A model from the documents labelled good, outside the held-out fifth, and all documents.

    A null text is an empty one. Without any trusted document there is nothing to learn from: None.
    """
    trusted = labels.where((F.col("quality") == 1) & ~is_held_out(F.col("doc_id"))).select("doc_id").distinct()
    texts = documents.select("doc_id", F.encode("text", "utf-8").alias("measures"))
    rows = map_column(texts, "measures", "binary", lambda t: [np.array(measures(x)).tobytes() for x in t])
    rows = rows.join(trusted.withColumn("trusted", F.lit(True)), "doc_id", "left")
    half = F.pmod(F.xxhash64("measures"), F.lit(2)).cast("int")  # copies are in one half
    measured = saved(rows.select("measures", F.coalesce("trusted", F.lit(False)).alias("trusted"), half.alias("half")), "measures")

    sums = _sums(measured, lambda x, trusted, half: [[len(x), trusted.sum()], x.sum(0), (x**2).sum(0)])
    if not sums or not sums[0][1]:
        return None
    (count, good), total, squares = sums
    spread = np.sqrt(np.maximum(squares / count - (total / count) ** 2, 0))
    model = Model(total / count, np.where(spread > 1e-6, spread, 1.0))
    model.weights = _fit(measured, model, _prior(measured, model), good)
    return model


def with_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """documents with a score from 0 (bad) to 1 (good) for every text, null ones as empty.

    An input column named score is replaced. With nothing to learn from, every score is 1.
    """
    model = train(documents, labels)
    if model is None:
        return documents.withColumn("score", F.lit(1.0))

    def score(texts) -> list[float]:
        rows = np.array([measures(text) for text in texts])
        return model.score(rows) if len(rows) else []

    return map_column(documents.withColumn("score", F.encode("text", "utf-8")), "score", "double", score)


def drop_low_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """documents without those that score below the accepted quality."""
    return filtered(documents, lambda rows: with_quality(rows, labels).where(F.col("score") >= ACCEPTED))
