"""Text quality learned from trusted good texts and unlabelled ones.

Bad text has no complete description, so the classifier never sees a negative label.
It minimises the non-negative unbiased risk of positive-unlabelled learning: the
loss of unlabelled texts as negatives, less what the good texts among them account
for, never letting that difference fall below zero.  The share of good texts among
the unlabelled ones is estimated first, as the smallest ratio at which unlabelled
and good texts pass any threshold of a plain classifier between the two.

Features describe the form of a whole text in any language: how often each class of
character follows another, and how often a word repeats one of the two before it.

With the logistic loss and a linear model, the risk is convex and its derivatives are sums
over texts.  Spark adds these up over all texts, and a few Newton steps lead to the
minimum, which doesn't depend on the order or the files of the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fjordlens.llm.text_bytes import STRETCH, stretches
from fjordlens.operators.materialize import materialize, release

CLASSES = 12
FEATURES = CLASSES ** 2 + 2
BINS = 4096


def _byte_classes() -> np.ndarray:
    table = np.full(256, 8, np.uint8)  # other signs
    table[:32] = 11
    table[0] = 0
    for byte in b"\n\r":
        table[byte] = 1
    for byte in b" \t\v\f":
        table[byte] = 2
    table[ord("a"):ord("z") + 1] = 3
    table[ord("A"):ord("Z") + 1] = 4
    table[ord("0"):ord("9") + 1] = 5
    for byte in b".,;:?":
        table[byte] = 6
    for byte in b"'\"()-":
        table[byte] = 7
    table[0x80:0xC0] = 10  # later bytes of a letter beyond ASCII
    table[0xC0:] = 9
    return table


_CLASS = _byte_classes()
with np.errstate(over="ignore"):
    _POWERS = np.cumprod(np.full(STRETCH + 2, 0x9E3779B97F4A7C15, np.uint64))
    _INVERSES = np.cumprod(np.full(STRETCH + 2, pow(0x9E3779B97F4A7C15, -1, 1 << 64), np.uint64))


def features(texts: pa.Array) -> np.ndarray:
    """A row of square-rooted shares for each text; all zero for empty and null texts."""
    pairs, repeats = np.zeros((len(texts), CLASSES ** 2)), np.zeros((len(texts), 2))
    words = np.zeros(len(texts))
    for data, rows in stretches(texts, overlap=1):
        first, span = rows[0], rows[-1] - rows[0] + 1
        kinds, local = _CLASS[data].astype(np.int64), (rows - first).astype(np.int64)
        codes = (local[:-1] * CLASSES + kinds[:-1]) * CLASSES + kinds[1:]
        codes = codes[kinds[:-1] > 0]
        pairs[first:first + span] += np.bincount(codes, minlength=span * CLASSES ** 2).reshape(span, -1)
        inside = np.concatenate([[False], (kinds > 2), [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        if len(starts):
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(data * _POWERS[:len(data)], dtype=np.uint64)])
            hashes, row = (sums[ends] - sums[starts]) * _INVERSES[starts], local[starts]
            words[first:first + span] += np.bincount(row, minlength=span)
            for lag in (1, 2):
                same = (hashes[lag:] == hashes[:-lag]) & (row[lag:] == row[:-lag])
                repeats[first:first + span, lag - 1] += np.bincount(row[lag:][same], minlength=span)
    return np.sqrt(np.hstack([pairs / np.maximum(pairs.sum(1, keepdims=True), 1),
                              repeats / np.maximum(words, 1)[:, None]]))


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    bias: float
    prior: float

    def score(self, text: Column) -> Column:
        """Probability from 0 to 1 that a text is good; empty and null texts get that of a text without features."""
        model = self

        @F.arrow_udf("double")
        def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                yield pa.array(model.score_features(features(texts)))

        return scored(text.cast("string"))

    def score_features(self, rows: np.ndarray) -> np.ndarray:
        return _sigmoid(rows @ self.weights + self.bias)


def train(docs: DataFrame, trusted: DataFrame, max_trusted: int = 20_000) -> QualityModel:
    """Learn from ``docs`` (``doc_id``, ``text``), of which ``trusted`` lists the ``doc_id`` of good ones.

    All texts count as unlabelled ones.  About ``max_trusted`` of the good ones, chosen by a hash of their id, are
    known as such.  Without a trusted text every score is 0.5.
    """
    trusted = trusted.select("doc_id").dropna().distinct()
    chosen = trusted.where(_share("doc_id", max_trusted, trusted.count())).withColumn("good", F.lit(True))
    rows = (docs.select("doc_id", F.col("text").cast("string").alias("text"))
            .join(F.broadcast(chosen), "doc_id", "left")
            .select(F.coalesce("good", F.lit(False)).alias("good"),
                    (F.pmod(F.xxhash64(F.lit("half"), "doc_id"), F.lit(2)) == 1).alias("second_half"), "text"))

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = pa.array(features(batch.column(2)).astype(np.float32).ravel())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1),
                 pa.ListArray.from_arrays(np.arange(0, len(values) + 1, FEATURES, dtype=np.int32), values)],
                ["good", "second_half", "features"])

    table = materialize(rows.mapInArrow(described, "good boolean, second_half boolean, features array<float>"))
    model = fit(table)
    release(table)
    return model


def _share(column: str, wanted: int, total: int) -> Column:
    """True for about ``wanted`` of ``total`` ids, always the same ones."""
    part = min(1.0, wanted / max(total, 1))
    return F.pmod(F.xxhash64(F.lit("sample"), column), F.lit(1 << 20)) < int(part * (1 << 20))


def fit(table: DataFrame) -> QualityModel:
    """Fit a model to ``good``, ``second_half`` and ``features`` of all texts.

    A plain classifier between good and unlabelled texts of the first half estimates the share of good texts in the second.
    """
    texts, good, first_texts, first_good = table.agg(
        F.count("*"), F.count_if("good"), F.count_if(~F.col("second_half")), F.count_if(F.col("good") & ~F.col("second_half"))).first()
    if not good:
        return QualityModel(np.zeros(FEATURES), 0.0, 0.5)
    moments = _sums(table, np.zeros(FEATURES + 1), 1 / texts, 0, 0)[2] * 4
    mean = moments[-1, :-1]
    scale = np.sqrt(np.maximum(np.diag(moments)[:-1] - mean ** 2, 0)) + 0.01
    prior = 0.5
    if first_good and first_good < good:
        plain = _minimise(table.where("not second_half"), scale, 0.5 / first_texts, 0.5 / first_good, 0.5 / first_good)
        prior = estimate_prior(*_histograms(table.where("second_half"), plain))
    weights = _minimise(table, scale, 1 / texts, 0, prior / good)
    return QualityModel(weights[:-1], float(weights[-1]), prior)


def _matrix(column: pa.Array) -> np.ndarray:
    """Features of a batch with a last column of ones for the bias."""
    rows = column.flatten().to_numpy().reshape(-1, FEATURES)
    return np.hstack([rows, np.ones((len(rows), 1), np.float32)])


def _sums(table: DataFrame, weights: np.ndarray, each: float, each_good: float, pull: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The loss at ``weights`` with its gradient and second derivatives, summed over all texts.

    With a text's margin ``z``, every text adds ``each * log(1 + exp(z))``, its loss as a bad one, and a good text also
    ``each_good * log(1 + exp(z)) - pull * z``.  The first result holds the loss and, second, what remains of the
    unlabelled texts' loss as bad ones without the share ``pull`` of the good.
    """
    size = FEATURES + 1

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        losses, gradient, curvature = np.zeros(2), np.zeros(size), np.zeros((size, size))
        for batch in batches:
            if not len(batch):
                continue
            rows, good = _matrix(batch.column(1)), batch.column(0).to_numpy(zero_copy_only=False).astype(float)
            margins = rows.astype(float) @ weights
            as_bad, chance = np.logaddexp(0, margins), _sigmoid(margins)
            share = each + each_good * good
            losses += (share @ as_bad - pull * good @ margins, each * as_bad.sum() - pull * good @ as_bad)
            gradient += (share * chance - pull * good) @ rows
            bend = np.sqrt(share * chance * (1 - chance))[:, None] * rows
            curvature += bend.T @ bend
        yield packed(np.concatenate([losses, gradient, curvature.ravel()]))

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(2 + size + size ** 2)
        for batch in batches:
            total += batch.column(0).flatten().to_numpy().reshape(-1, len(total)).sum(0)
        yield packed(total)

    def packed(values: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([values], pa.list_(pa.float64()))], ["sums"])

    # Sums of many partitions are added in groups first, so that the driver gets few.
    parts = table.select("good", "features").mapInArrow(summed, "sums array<double>")
    groups = max(1, isqrt(len(table.inputFiles())))
    sums = np.sum([row[0] for row in parts.repartition(groups).mapInArrow(added, "sums array<double>").collect()], axis=0)
    return sums[:2], sums[2:2 + size], sums[2 + size:].reshape(size, size)


def _minimise(table: DataFrame, scale: np.ndarray, each: float, each_good: float, pull: float,
              decay: float = 1e-3, steps: int = 20) -> np.ndarray:
    """Weights with the smallest loss, the bias last.

    A step that raises the loss is halved.  So is one that makes the estimated loss of bad texts negative in
    positive-unlabelled learning, which ends when a tenth of that loss is left: beyond it, only chance is learned.
    """
    penalty = decay * np.append(scale ** 2, 0)
    weights, step, reached, enough = np.zeros(FEATURES + 1), np.zeros(FEATURES + 1), np.inf, -np.inf
    for _ in range(steps):
        (loss, of_bad), gradient, curvature = _sums(table, weights + step, each, each_good, pull)
        loss += penalty @ (weights + step) ** 2 / 2
        if loss > reached + 1e-12 or (not each_good and of_bad < 0):
            step = step / 2
            if np.abs(step[:-1] * scale).max() < 1e-4:
                break
            continue
        weights, reached = weights + step, loss
        if not each_good and of_bad < enough:
            break
        enough = max(enough, of_bad / 10)
        gradient = gradient + penalty * weights
        step = -np.linalg.solve(curvature + np.diag(penalty + 1e-9), gradient)
        if -gradient @ step < 1e-6:
            break
    return weights


def _histograms(table: DataFrame, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many good and how many of all texts have each score, in steps of ``1 / BINS``."""

    @F.arrow_udf("int")
    def step(rows: pa.Array) -> pa.Array:
        return pa.array(np.minimum(_sigmoid(_matrix(rows) @ weights) * BINS, BINS - 1).astype(np.int32))

    good, every = np.zeros(BINS), np.zeros(BINS)
    counts = table.select("good", step("features").alias("bin")).groupBy("bin").agg(F.count_if("good"), F.count("*"))
    for place, of_good, of_all in counts.collect():
        good[place], every[place] = of_good, of_all
    return good, every


def estimate_prior(good: np.ndarray, unlabelled: np.ndarray, delta: float = 0.1) -> float:
    """Share of good texts among unlabelled ones, from the number of both at each score.

    At any threshold, the good among the unlabelled texts pass as often as known good ones, so the
    ratio of passing shares is the wanted share plus what bad texts add.  The threshold with the
    smallest ratio, with an allowance for few texts, is where bad texts add least.
    """
    counts = good.sum(), unlabelled.sum()
    if not all(counts):
        return 0.5
    passing_good, passing = (np.cumsum(rows[::-1])[::-1] / rows.sum() for rows in (good, unlabelled))
    passing_good, passing = passing_good[passing_good > 0], passing[passing_good > 0]
    allowance = sum(np.sqrt(np.log(4 / delta) / (2 * count)) for count in counts)
    best = np.argmin((passing + allowance) / passing_good)
    return float(np.clip(passing[best] / passing_good[best], 0.01, 0.99))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))
