"""Language identification with error-correcting output codes.

Every language has a codeword of +1 and -1 bits.  For each bit a binary classifier
over hashed byte trigrams tells the languages with +1 from those with -1.  A text's
language is the one whose codeword loses least against the classifiers' outputs,
each weighted by how well it separates that language.  When the runner-up is about
as good, the text is flagged as ambiguous.

The classifiers are log-ratios of trigram frequencies, which Spark counts over all
labelled texts, so nothing is sampled and one dominant language can't drown others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fjordlens.llm.text_bytes import stretches

BUCKETS = 1 << 14
UNDETERMINED = "und"
PREDICTION = "lang_pred string, score double, ambiguous boolean"


def _trigram_buckets(data: np.ndarray) -> np.ndarray:
    """Bucket of the trigram that starts at each byte but the last two."""
    x = data.astype(np.uint32)
    return ((x[:-2] | x[1:-1] << 8 | x[2:] << 16) * np.uint32(0x9E3779B1)) >> np.uint32(18)


def codewords(languages: int) -> np.ndarray:
    """A matrix of +1 and -1, a row for each language.

    Up to seven languages get the exhaustive code: every way to split them in two, once.
    More get random balanced bits, of several draws the one whose closest rows differ most.
    """
    if languages <= 7:
        splits = [(1, *rest) for rest in product((1, -1), repeat=max(languages - 1, 0)) if -1 in rest]
        return np.array(splits, np.int8).reshape(len(splits), languages).T
    random, bits = np.random.default_rng(0), int(np.ceil(12 * np.log2(languages)))
    half = np.where(np.arange(languages) % 2, 1, -1).astype(np.int8)
    draws = [np.stack([random.permutation(half) for _ in range(bits)], axis=1) for _ in range(50)]

    def closest(code: np.ndarray) -> int:
        agreement = code.astype(np.int32) @ code.T
        np.fill_diagonal(agreement, -bits)
        return agreement.max()

    return min(draws, key=closest)


@dataclass(frozen=True)
class LanguageModel:
    """Trained classifiers: what each trigram adds to each bit, and how bits weigh for each language."""

    languages: tuple[str, ...]
    codes: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def predict(self, text: Column) -> Column:
        """``lang_pred``, ``score`` from 0 to 1 and ``ambiguous`` for a text column, as one struct.

        Null texts and texts without a letter are ``und`` with score 0, and so is every text if the
        model learned no language.
        """
        model = self

        @F.arrow_udf(PREDICTION)
        def predicted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                yield model.predict_batch(texts)

        return predicted(text.cast("string"))

    def predict_batch(self, texts: pa.Array) -> pa.Array:
        count = len(texts)
        known = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        if not self.languages:
            known = np.zeros(count, bool)
        best, score, close = np.zeros(count, np.int64), np.zeros(count), np.zeros(count, bool)
        if known.any():
            losses = self._losses(texts)
            order = np.sort(losses, axis=1)
            best = losses.argmin(1)
            likelihoods = np.exp(order[:, :1] - losses)
            score = np.where(known, 1 / likelihoods.sum(1), 0)
            close = known & (score < 0.5)
        names = np.array([*self.languages, UNDETERMINED], object)
        return pa.StructArray.from_arrays(
            [pa.array(names[np.where(known, best, -1)], pa.string()), pa.array(score), pa.array(close)],
            ["lang_pred", "score", "ambiguous"])

    def _losses(self, texts: pa.Array) -> np.ndarray:
        """Weighted logistic loss of each text against each codeword."""
        bits = self.codes.shape[1]
        sums, grams = np.zeros((len(texts), bits)), np.zeros(len(texts))
        for data, rows in stretches(pc.utf8_lower(texts), overlap=2):
            if len(data) < 3:
                continue
            buckets, first, last = _trigram_buckets(data), rows[0], rows[-1]
            starts = np.searchsorted(rows[:-2], np.arange(first, last + 1))
            filled = np.diff(np.append(starts, len(buckets))) > 0
            for bit in range(bits):
                sums[first:last + 1][filled, bit] += np.add.reduceat(self.weights[bit][buckets], starts[filled],
                                                                     dtype=np.float64)
            grams += np.bincount(rows[:-2], minlength=len(texts))
        # A text's evidence grows with its length, but trigrams overlap and repeat, so as its square root.
        outputs = sums / np.sqrt(np.maximum(grams, 1))[:, None]
        return np.einsum("lb,nlb->nl", self.trust, np.logaddexp(0, -self.codes * outputs[:, None, :]))


def train(labelled: DataFrame, text_column: str = "text", language_column: str = "lang") -> LanguageModel:
    """Learn from all rows that have a text and a language."""
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            column = batch.column(1)
            for language in column.unique().to_pylist():
                total = totals.setdefault(language, np.zeros(BUCKETS, np.int64))
                for data, _ in stretches(pc.utf8_lower(batch.column(0).filter(pc.equal(column, language))), overlap=2):
                    if len(data) > 2:
                        total += np.bincount(_trigram_buckets(data), minlength=BUCKETS)
        for language, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(used), pa.string()), pa.array(used),
                                              pa.array(total[used])], ["language", "bucket", "count"])

    rows = (labelled.select(F.col(text_column).cast("string").alias("text"),
                            F.col(language_column).cast("string").alias("language"))
            .dropna().mapInArrow(counts, "language string, bucket long, count long")
            .groupBy("language", "bucket").agg(F.sum("count").alias("count"))
            .groupBy("language").agg(F.collect_list(F.struct("bucket", "count")).alias("counts"))
            .orderBy("language").toArrow())
    languages = tuple(rows["language"].to_pylist())
    seen = np.full((len(languages), BUCKETS), 0.5)
    for i in range(len(languages)):
        pairs = rows["counts"][i].values
        seen[i, pairs.field("bucket").to_numpy()] += pairs.field("count").to_numpy()
    shares, codes = seen / seen.sum(1, keepdims=True), codewords(len(languages))
    weights = np.zeros((codes.shape[1], BUCKETS), np.float32)
    for bit, code in enumerate(codes.T):
        weights[bit] = np.log(shares[code > 0].mean(0) / shares[code < 0].mean(0))
    expected = np.maximum(codes * (shares @ weights.T), 1e-6)
    return LanguageModel(languages, codes, weights, expected / expected.sum(1, keepdims=True) * codes.shape[1])
