"""A hashed maximum-entropy language model: the probability of a text, word by word.

The model predicts a word in two steps, ``P(class | history) * P(word | class)``.  Frequent words are grouped into
classes by the company they keep, and all other words, known or not, form one more class.  The class follows a
softmax over hashed features of the history: the last word, the last two, the last but one alone, and the classes of
the last three.  Within its class, a word is as likely as its count says.  Words that the training texts lack share
the probability that words seen once had before they were seen.

Spark counts every word of all training texts.  Only what has a fixed size is collected: the most frequent words,
their classes and the weights.  The counts of rarer words reach a text by a join.  Training goes through all texts
once, in a few rounds.  In each, tasks add up the gradient over their texts, and the weights take one step.

A word is known by 64 bits of hash.  A text without words still has its end, which counts as a word.  Beyond a
megabyte, a text is read in several stretches, each with a history of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fjordlens.operators.materialize import materialize, release

FREQUENT = 1 << 16
CLASSES = 32
RARE = CLASSES - 1
MARKERS = 32  # the most frequent words, whose neighbourhood tells classes apart
BUCKETS = 1 << 12
KINDS = 4  # features that are active at a time
STRETCH = 1 << 20
STEP, SMOOTHING = 0.4, 10.0
_ODD = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])


def _mix(values: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return values ^ (values >> np.uint64(29))


_LETTERS = np.arange(256, dtype=np.uint64)
_LETTERS[65:91] += np.uint64(32)  # A to Z count as a to z
_LETTERS = _mix((_LETTERS + np.uint64(1)) * _ODD)
END = _mix(np.array([1], np.uint64))[0]


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    with np.errstate(over="ignore"):
        return (np.cumprod(np.full(size, _ODD, np.uint64)),
                np.cumprod(np.full(size, pow(int(_ODD), -1, 1 << 64), np.uint64)))


def _hash_words(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first byte of every word."""
    text = np.frombuffer(data, np.uint8)
    inside = np.concatenate([[False], ~_SPACE[text], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    powers, inverses = _powers(1 << max(16, int(len(text)).bit_length()))
    with np.errstate(over="ignore"):
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_LETTERS[text] * powers[:len(text)], dtype=np.uint64)])
        return _mix((sums[ends] - sums[starts]) * inverses[starts]), starts


def _cut(text: bytes) -> Iterator[bytes]:
    """Pieces of about ``STRETCH`` bytes that end at white space."""
    spaces = np.flatnonzero(_SPACE[np.frombuffer(text, np.uint8)])
    start = 0
    while start < len(text):
        after = np.searchsorted(spaces, start + STRETCH)
        end = int(spaces[after]) + 1 if after < len(spaces) else len(text)
        yield text[start:end]
        start = end


def tokens(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(words, their row) for about ``STRETCH`` bytes of texts at a time, each text followed by ``END``."""
    values = texts.cast(pa.large_string()).cast(pa.large_binary()).to_pylist()
    first = 0
    while first < len(values):
        last, size = first, 0
        while last < len(values) and (last == first or size + len(values[last] or b"") <= STRETCH):
            size += len(values[last] or b"") + 1
            last += 1
        if size > STRETCH + 1:
            for piece in _cut(values[first]):
                words, _ = _hash_words(piece)
                yield words, np.full(len(words), first)
            yield np.array([END]), np.array([first])
        else:
            group = [value or b"" for value in values[first:last]]
            words, starts = _hash_words(b" ".join(group))
            begins = np.cumsum([0, *(len(value) + 1 for value in group[:-1])])
            row = np.searchsorted(begins, starts, "right") - 1
            all_words = np.full(len(words) + len(group), END)
            place = np.arange(len(words)) + row
            all_words[place] = words
            rows = np.empty(len(all_words), np.int64)
            rows[place] = row
            rows[np.cumsum(np.bincount(row, minlength=len(group)) + 1) - 1] = np.arange(len(group))
            yield all_words, rows + first
        first = last


@dataclass(frozen=True)
class Vocabulary:
    """The most frequent words in the order of their hashes, with count, class and rank by frequency."""

    words: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    ranks: np.ndarray

    def find(self, words: np.ndarray) -> np.ndarray:
        """The place of each word in the vocabulary; its length for other words."""
        if not len(self.words):
            return np.zeros(len(words), np.int64)
        place = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[place] == words, place, len(self.words))


def _history(words: np.ndarray, rows: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """The (feature kind, word) matrix of hashed features of what comes before each word in its text."""
    def before(values: np.ndarray, lag: int) -> np.ndarray:
        shifted = np.zeros(len(values), np.uint64)
        if len(values) > lag:
            shifted[lag:] = np.where(rows[lag:] == rows[:-lag], values[:-lag], 0)
        return shifted

    with np.errstate(over="ignore"):
        one, two = before(words, 1), before(words, 2)
        kinds = classes.astype(np.uint64) + np.uint64(1)
        groups = (before(kinds, 1) * np.uint64(64) + before(kinds, 2)) * np.uint64(64) + before(kinds, 3)
        hashes = [_mix(one + _ODD), _mix(one * _ODD + two), _mix(two ^ _ODD), _mix(groups * _ODD)]
    return np.stack([(h >> np.uint64(52)).astype(np.int64) + kind * BUCKETS for kind, h in enumerate(hashes)])


def _class_chances(weights: np.ndarray, prior: np.ndarray, features: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """The (class, word) matrix of chances, for a slice of words at a time that fits the processor's cache."""
    for start in range(0, features.shape[1], 4096):
        part = slice(start, start + 4096)
        energy = weights.take(features[0, part], axis=0)
        for kind in features[1:, part]:
            energy += weights.take(kind, axis=0)
        chances = np.exp(energy.T + prior[:, None], order="C")
        chances /= chances.sum(0)
        yield part, chances


def _summed(rows: DataFrame, gather: Callable[[pa.Array], np.ndarray], shape: tuple[int, ...], blocks: int = 16) -> np.ndarray:
    """The sum over all texts of the array that ``gather`` returns for a batch of them.

    Each task adds up its own batches, and the tasks' sums meet block by block, so no task holds more than a few arrays.
    """
    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            total += gather(batch.column(0))
        for block, part in enumerate(np.array_split(total.ravel(), blocks)):
            yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([part.astype(np.float32).tobytes()], pa.binary())], ["block", "part"])

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, part in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums[block] = sums.get(block, 0) + np.frombuffer(part.as_buffer(), np.float32).astype(np.float64)
        for block, part in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([part.tobytes()], pa.binary())], ["block", "part"])

    schema = "block long, part binary"
    parts = rows.mapInArrow(local, schema).repartition(blocks, "block").mapInArrow(added, schema).collect()
    if not parts:
        return np.zeros(shape)
    return np.concatenate([np.frombuffer(row.part) for row in sorted(parts, key=lambda row: row.block)]).reshape(shape)


def _group_words(company: np.ndarray, counts: np.ndarray, steps: int = 12) -> np.ndarray:
    """Classes 0 to ``RARE - 1`` by k-means over which markers come before a word."""
    if not len(company):
        return np.zeros(0, np.int64)
    usual = company.sum(0) + 1
    profile = np.sqrt((company + usual / usual.sum()) / (company.sum(1, keepdims=True) + 1))
    seeds = np.argsort(-counts, kind="stable")[:RARE]
    centres = profile[seeds]
    for _ in range(steps):
        nearest = (profile @ centres.T - (centres ** 2).sum(1) / 2).argmax(1)
        weight = np.bincount(nearest, counts, len(centres))
        sums = np.stack([np.bincount(nearest, counts * column, len(centres)) for column in profile.T], axis=1)
        centres = np.where(weight[:, None] > 0, sums / np.maximum(weight, 1)[:, None], centres)
    return nearest


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` (its hash) and ``n``, for every word of the single text column and for the end of texts."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, _ in tokens(batch.column(0)):
                found, counts = np.unique(words, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts)], ["word", "n"])

    return texts.mapInArrow(counted, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class LanguageModel:
    """``counts`` holds all training words; ``total``, ``different`` and ``once`` sum them up."""

    counts: DataFrame
    total: int
    different: int
    once: int
    vocabulary: Vocabulary
    weights: np.ndarray
    prior: np.ndarray

    def score(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """``docs`` without its text, with ``n_tokens``, ``n_known``, ``base_score`` and ``score`` added.

        ``base_score`` is what smoothed word counts alone give.  Both are decimal logarithms.
        """
        frequent, weights, prior = self.vocabulary, self.weights, self.prior
        size, room = len(frequent.words), self.total + 0.1 * (self.different + 1)
        of_class = np.bincount(frequent.classes, frequent.counts, CLASSES)
        shares = np.append(np.log10(frequent.counts / np.maximum(of_class[frequent.classes], 1)), 0.0)
        plain = np.append(np.log10((frequent.counts + 0.1) / room), 0.0)
        classes = np.append(frequent.classes, RARE)

        def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sums, other = np.zeros((4, len(batch))), [[] for _ in range(len(batch))]
                for words, rows in tokens(batch.column(1)):
                    place = frequent.find(words)
                    features = _history(words, rows, classes[place])
                    chance = np.ones(len(words))
                    for part, chances in _class_chances(weights, prior, features):
                        own = classes[place[part]]
                        chance[part] = chances[own, np.arange(len(own))]
                    for i, value in enumerate((None, (place < size).astype(float), plain[place], np.log10(np.maximum(chance, 1e-30)) + shares[place])):
                        sums[i] += np.bincount(rows, value, len(batch))
                    rare = np.flatnonzero(place == size)
                    for row, found in zip(*_split(rows[rare], words[rare].view(np.int64))):
                        other[row].append(found)
                joined = [np.concatenate(found) if found else np.zeros(0, np.int64) for found in other]
                offsets = np.cumsum([0, *map(len, joined)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([np.zeros(0, np.int64), *joined])))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(sums[0].astype(np.int64)), pa.array(sums[1].astype(np.int64)), pa.array(sums[2]), pa.array(sums[3]), lists],
                    ["row", "tokens", "known", "plain", "score", "rare"])

        rest = F.struct(*[name for name in docs.columns if name != text_column]).alias("doc")
        numbered = docs.select(F.struct(F.monotonically_increasing_id().alias("id"), rest).alias("row"), F.col(text_column).cast("string").alias("text"))
        schema = T.StructType([numbered.schema["row"], *T.StructType.fromDDL("tokens long, known long, plain double, score double, rare array<long>")])
        found = materialize(numbered.mapInArrow(scored, schema))
        # Of the last class, unknown words get the share that words seen once have.
        rare_total = self.total - int(frequent.counts.sum())
        unknown = min(0.9, (self.once + 0.1) / (rare_total + 0.2)) if rare_total else 1.0
        known = F.col("n").isNotNull()
        rare = (found.select(F.col("row.id").alias("row_id"), F.explode("rare").alias("word")).groupBy("row_id", "word").agg(F.count("*").alias("times"))
                .join(self.counts, "word", "left").groupBy("row_id").agg(
                    F.sum(F.when(known, F.col("times")).otherwise(0)).alias("more_known"),
                    F.sum(F.col("times") * F.log10((F.coalesce("n", F.lit(0)) + 0.1) / room)).alias("more_plain"),
                    F.sum(F.col("times") * F.when(known, F.log10(F.col("n") * ((1 - unknown) / max(rare_total, 1)))).otherwise(float(np.log10(unknown)))).alias("more_score")))

        def both(name: str, more: str) -> Column:
            return F.col(name) + F.coalesce(F.col(more), F.lit(0))

        return (found.join(rare, F.col("row.id") == F.col("row_id"), "left")
                .select("row.doc.*", F.col("tokens").alias("n_tokens"), both("known", "more_known").alias("n_known"),
                        both("plain", "more_plain").alias("base_score"), both("score", "more_score").alias("score")))


def _split(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The different rows, which come in order, and the values of each."""
    starts = np.flatnonzero(np.diff(rows, prepend=-1))
    return rows[starts], np.split(values, starts[1:]) if len(starts) else []


def train(docs: DataFrame, text_column: str = "text", rounds: int = 3) -> LanguageModel:
    """Learn from all texts of ``docs``; null texts count as empty ones."""
    texts = docs.select(F.col(text_column).cast("string").alias("text"))
    counts = materialize(count_words(texts))
    total, different, once = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count_if(F.col("n") == 1)).first()
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).toArrow()  # as many words whatever the corpus
    words, numbers = top["word"].to_numpy().view(np.uint64), top["n"].to_numpy()
    order = np.argsort(words)
    seen_once, once = once, once - int((numbers == 1).sum())
    frequent = Vocabulary(words[order], numbers[order], np.zeros(len(words), np.int64), order)
    size = len(words)

    def company(batch: pa.Array) -> np.ndarray:
        """How often each marker is the last one before each frequent word."""
        total, ranks = np.zeros(size * MARKERS), np.append(frequent.ranks, size)
        for words, rows in tokens(batch):
            place = frequent.find(words)
            rank = ranks[place]
            at = np.arange(len(words))
            latest = np.maximum.accumulate(np.where(rank < MARKERS, at, -1))
            latest = np.concatenate([[-1], latest[:-1]])
            used = (latest >= 0) & (place < size)
            used[used] = rows[latest[used]] == rows[used]
            total += np.bincount(place[used] * MARKERS + rank[latest[used]], minlength=size * MARKERS)
        return total.reshape(size, MARKERS)

    classes = _group_words(_summed(texts, company, (size, MARKERS)), frequent.counts)
    frequent = Vocabulary(frequent.words, frequent.counts, classes, frequent.ranks)
    of_class = np.bincount(classes, frequent.counts, CLASSES) + 0.001
    of_class[RARE] = max(total - int(numbers.sum()), seen_once, 1)  # new words may come even if all known ones are frequent
    chance = of_class / of_class.sum()
    prior, weights = np.log(chance).astype(np.float32), np.zeros((KINDS * BUCKETS, CLASSES), np.float32)
    known_classes = np.append(classes, RARE)

    def gradient(batch: pa.Array) -> np.ndarray:
        """Seen and expected classes after each feature."""
        found = np.zeros((2, KINDS, CLASSES, BUCKETS))
        for words, rows in tokens(batch):
            own = known_classes[frequent.find(words)]
            features = _history(words, rows, own)
            places = features - np.arange(KINDS)[:, None] * BUCKETS
            for kind in range(KINDS):
                found[0, kind] += np.bincount(own * BUCKETS + places[kind], minlength=CLASSES * BUCKETS).reshape(CLASSES, BUCKETS)
            for part, chances in _class_chances(weights, prior, features):
                chances = chances.astype(np.float64)
                for kind in range(KINDS):
                    for each in range(CLASSES):
                        found[1, kind, each] += np.bincount(places[kind, part], chances[each], BUCKETS)
        return found

    shard = F.pmod(F.xxhash64("text"), F.lit(rounds))
    for part in range(rounds):
        seen, expected = _summed(texts.where(F.coalesce(shard, F.lit(0)) == part), gradient, (2, KINDS, CLASSES, BUCKETS)).transpose(0, 1, 3, 2).reshape(2, *weights.shape)
        # The gradient on a logarithmic scale (iterative scaling); features of several kinds share the way.
        usual = SMOOTHING * chance
        weights = weights + (STEP * np.log((seen + usual) / (expected + usual))).astype(np.float32)
    return LanguageModel(counts, total, different, once, frequent, weights, prior)
