"""Groups spelling variants: words that differ by one letter inserted, deleted or replaced.

One such edit changes the multiset of a word's letters by at most two.  A multiset is a binary vector: its
dimensions are "first a", "second a", "first b" and so on.  The dimensions are dealt into a few parts, and two vectors
that differ in at most two places agree on all parts but two.  So every word gets one signature for each choice of the
other parts, and near words share at least one.  As an edit also leaves one half of a word as it is, each signature comes
once with either half.  An equi-join on signatures finds all candidates, and the edit distance decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fjordlens.operators.materialize import materialize, release

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LETTER = r"[A-Za-zÀ-ÿ]"
PARTS = 3
DISTANCE = 2  # how many places of the letter vector one edit can change
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def letter_signatures(words: pa.Array, parts: int = PARTS) -> np.ndarray:
    """A row of signatures per word; words whose letter vectors differ in at most two places share one."""
    texts = pc.fill_null(words.cast(pa.string()), "").to_pylist()
    lengths = np.array([len(text) for text in texts], np.int64)
    letters = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(np.uint64)
    word = np.repeat(np.arange(len(texts)), lengths)
    order = np.lexsort((letters, word))
    letters, word = letters[order], word[order]
    fresh = np.ones(len(letters), bool)
    fresh[1:] = (letters[1:] != letters[:-1]) | (word[1:] != word[:-1])
    place = np.arange(len(letters))
    repeat = (place - np.maximum.accumulate(np.where(fresh, place, 0))).astype(np.uint64)
    with np.errstate(over="ignore"):
        dimension = _mix((letters << np.uint64(20)) + repeat + _ODD)
        part = (dimension >> np.uint64(40)) % np.uint64(parts)
        sums = np.zeros((len(texts), parts), np.uint64)
        np.add.at(sums, (word, part.astype(np.int64)), _mix(dimension * _ODD))
        agreeing = [sums[:, list(kept)].sum(1, dtype=np.uint64) for kept in combinations(range(parts), parts - DISTANCE)]
        return _mix(np.stack(agreeing, axis=1) + np.arange(1, len(agreeing) + 1, dtype=np.uint64) * _ODD)


@F.arrow_udf(T.ArrayType(T.LongType()))
def _signatures(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for words in batches:
        found = letter_signatures(words)
        offsets = np.arange(0, found.size + 1, found.shape[1], dtype=np.int32)
        yield pa.ListArray.from_arrays(offsets, found.view(np.int64).ravel())


def near_words(words: DataFrame) -> DataFrame:
    """All ordered pairs (``word``, ``near``) of different words that one edit apart.  ``words`` holds each ``word`` once."""
    # Half of the shorter word of a pair; the longer one may have a letter more.
    halves = F.array_distinct(F.array(F.floor(F.length("word") / 2).cast("int"), F.floor((F.length("word") - 1) / 2).cast("int")))
    signed = materialize(words.select("word", halves.alias("halves"), F.explode(_signatures("word")).alias("signature"))
                         .select("word", "signature", F.explode("halves").alias("half"))
                         .select("word", F.explode(F.array(
                             F.xxhash64("signature", F.lit("start"), F.substring("word", F.lit(1), F.col("half"))),
                             F.xxhash64("signature", F.lit("end"), F.substring("word", -F.col("half"), F.col("half"))))).alias("signature")))
    other = signed.select(F.col("word").alias("near"), "signature")
    # Each pair is checked within the join; those that share several signatures are counted once.
    one_edit = (F.col("word") < F.col("near")) & (F.levenshtein("word", "near", 1) == 1)
    pairs = materialize(signed.join(other, "signature").where(one_edit).select("word", "near").distinct())
    release(signed)
    return pairs.union(pairs.select("near", "word"))


def spelling_forms(words: DataFrame, ratio: int = 10) -> DataFrame:
    """The usual form of every word: its most frequent near word, if that is at least ``ratio`` times as frequent.

    ``words`` has each ``word`` once with its number of occurrences ``n``.  Of equally frequent near words the first in
    code-point order counts.  ``root`` follows the forms to the last one.  Each form is ``ratio`` times as frequent as the
    one before, so a chain has few steps.
    """
    counts = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    best = (near_words(words).join(counts, "near").groupBy("word")
            .agg(F.count("*").alias("n_near"), F.min_by(F.struct("near", "near_n"), F.struct(-F.col("near_n"), F.col("near"))).alias("best")))
    found = words.select("word", "n").join(best, "word", "left")
    usual = F.col("best.near_n") >= F.col("n") * ratio
    found = materialize(found.select("word", F.when(usual, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                     F.when(usual, F.col("best.near_n")).alias("form_n")))
    steps = materialize(found.where("form is not null").select("word", F.col("form").alias("root")))
    while True:
        # Every pass follows twice as many forms at once.
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = materialize(steps.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        release(steps)
        steps = further
        if steps.where("moved").isEmpty():
            break
        steps = steps.drop("moved")
    roots = steps.select("word", "root")
    return (found.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def document_words(docs: DataFrame, shortest: int = 7) -> DataFrame:
    """``doc_id`` and ``word`` for every run of at least ``shortest`` Latin letters in the texts.

    Only A to Z are lower-cased.  Null texts have no words.
    """
    runs = F.regexp_extract_all(F.col("text").cast("string"), F.lit(f"{LETTER}{{{shortest},}}"), F.lit(0))
    found = docs.select("doc_id", F.explode(runs).alias("word"))
    return found.withColumn("word", F.when(F.col("word").rlike("[A-Z]"), F.translate("word", UPPER, LOWER)).otherwise(F.col("word")))


def spelling_variants(occurrences: DataFrame, shortest: int = 7, least: int = 2, ratio: int = 10) -> DataFrame:
    """The spelling forms of all words with enough letters and occurrences.

    ``occurrences`` has a row with a ``word`` for each time that it occurs; null words are left out.  Returns one row per
    word, as ``spelling_forms`` does.
    """
    words = occurrences.groupBy("word").agg(F.count("*").alias("n")).where((F.col("n") >= least) & (F.length("word") >= shortest))
    return spelling_forms(materialize(words), ratio)
