"""Near-duplicate documents by SimHash fingerprints and Golay-code fuzzy keys.

A fingerprint has 64 bits, cut into three segments of 22, 21 and 21 bits.  The
perfect [23, 12, 7] Golay code puts every segment within three bits of exactly
one codeword, and at most six codewords lie within four bits of it.  If two
segments differ in at most one bit, the nearest codeword of one is within four
bits of the other; if they differ in two, some codeword is within four bits of
both.  So codeword numbers serve as join keys that survive bit errors.

Up to four differing bits fall on the segments in one of three ways.  All segments
differ, one of them in at most two bits and the others in one: three codewords are the
key.  Or one segment is equal and another differs in at most one bit, or one is equal and
both others differ in two: the equal segment and one codeword are the key.  So every key
has at least 33 bits, and few fingerprints meet by chance even among billions.  Each pair
belongs to one family of keys only, and the join compares whole fingerprints, so exactly
the pairs within the distance are found.

Documents with equal fingerprints are one node, so a group of copies of any size
costs one row.  Distinct fingerprints that are all within four bits of each other
number at most 2,081 (the ball of radius two), which bounds dense groups too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fjordlens.llm.components import connected_components
from fjordlens.operators.materialize import materialize

SEED = 42
MAX_DISTANCE = 4
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and width
OTHERS = ((1, 2), (0, 2), (0, 1))  # the segments beside each one
PRINTS_PER_TASK = 10_000  # each has about 107 keys in the hash table of the join
FAMILY = 40  # lowest bit of a key's family
GENERATOR = 0b110001110101  # of the Golay code, as a polynomial
_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_PIECE = 1 << 20


def fingerprints(docs: DataFrame, shingle_words: int = 4, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """SimHash of every whole text over shingles of ``shingle_words`` lower-cased words.

    Returns the id column and ``fingerprint`` (a long that holds the 64 bits).  A text
    with fewer words is one shingle; an empty or null text has fingerprint zero.
    """
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [simhash(text, shingle_words) for text in batch.column(1).cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.array(values, np.uint64).view(np.int64))],
                                             ["id", "fingerprint"])

    kind = docs.schema[id_column].dataType.simpleString()
    return (docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
            .mapInArrow(of_batches, f"id {kind}, fingerprint long").withColumnRenamed("id", id_column))


def simhash(text: bytes | None, shingle_words: int) -> int:
    """Fingerprint of one UTF-8 text, read piece by piece so that memory stays bounded."""
    ones, total, tail = np.zeros(64, np.int64), 0, []
    for piece in _pieces((text or b"").lower()):
        words = tail + piece.split()
        if len(words) >= shingle_words:
            joined = b" ".join(words)
            ends = np.cumsum([len(word) + 1 for word in words])
            starts = np.concatenate([[0], ends[:-1]])
            spans = zip(starts[:len(words) - shingle_words + 1].tolist(), (ends[shingle_words - 1:] - 1).tolist())
            hashes = [xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans]
            ones += _ones(hashes)
            total += len(hashes)
            words = words[len(words) - shingle_words + 1:]
        tail = words
    if not total and tail:
        ones, total = _ones([xxhash.xxh64_intdigest(b" ".join(tail), SEED)]), 1
    return int(np.packbits(ones * 2 > total, bitorder="little").view(np.uint64)[0])


def _pieces(text: bytes) -> Iterator[bytes]:
    start = 0
    while start < len(text):
        cut = _SPACE.search(text, start + _PIECE)
        end = cut.start() if cut else len(text)
        yield text[start:end]
        start = end


def _ones(hashes: list[int]) -> np.ndarray:
    return np.unpackbits(np.array(hashes, np.uint64).view(np.uint8).reshape(-1, 8), axis=1,
                         bitorder="little").sum(0, dtype=np.int64)


@lru_cache
def _golay() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Check bits of every message, and for every syndrome the message parts of the error
    patterns of weight four or less, nearest first, with how many there are."""
    def remainder(word: int) -> int:
        for shift in range(11, -1, -1):
            if word >> (shift + 11) & 1:
                word ^= GENERATOR << shift
        return word

    checks = np.array([remainder(message << 11) for message in range(1 << 12)], np.int64)
    patterns: list[list[int]] = [[] for _ in range(1 << 11)]
    for weight in range(5):
        for bits in combinations(range(23), weight):
            error = sum(1 << bit for bit in bits)
            patterns[checks[error >> 11] ^ (error & 0x7FF)].append(error >> 11)
    most = max(map(len, patterns))
    table = np.array([each + each[-1:] * (most - len(each)) for each in patterns], np.int64)
    return checks, table, np.array(list(map(len, patterns)), np.int64)


def near_codewords(segment: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the codewords within four bits of 23-bit words: the nearest first, and a mask of those in use."""
    checks, table, used = _golay()
    message = segment >> 11
    syndrome = checks[message] ^ (segment & 0x7FF)
    return message[:, None] ^ table[syndrome], np.arange(table.shape[1]) < used[syndrome][:, None]


def _keys(prints: np.ndarray, stored: bool) -> tuple[np.ndarray, np.ndarray]:
    """Join keys of fingerprints and the row that each belongs to.

    A key holds its family in the top bits.  Where a segment differs in at most one bit, one
    side of the join has its nearest codeword alone and the other side all near ones.
    """
    unsigned = prints.view(np.uint64)
    segments = [((unsigned >> np.uint64(first)) & np.uint64((1 << width) - 1)).astype(np.int64)
                for first, width in SEGMENTS]
    near = [near_codewords(segment) for segment in segments]
    nearest = [(words[:, :1], used[:, :1]) for words, used in near]
    rows, keys = [], []
    for worst, (i, j) in enumerate(OTHERS):
        one, many = (i, j) if stored else (j, i)
        (a, a_used), (b, b_used), (c, c_used) = near[worst], near[many], nearest[one]
        row, x, y = np.nonzero(a_used[:, :, None] & b_used[:, None, :])
        words = {worst: a[row, x], many: b[row, y], one: c[row, 0]}
        rows.append(row)
        keys.append(worst << FAMILY | words[0] << 24 | words[1] << 12 | words[2])
    for equal, others in enumerate(OTHERS):
        for kind, (segment, lists) in enumerate([(others[0], nearest if stored else near),
                                                 (others[1], nearest if stored else near), (others[0], near)]):
            words, used = lists[segment]
            row, x = np.nonzero(used)
            rows.append(row)
            keys.append((3 + 3 * equal + kind) << FAMILY | segments[equal][row] << 12 | words[row, x])
    return np.concatenate(keys), np.concatenate(rows)


def _family(errors: list[Column]) -> Column:
    """The family of keys by which a pair is found, from the differing bits of each segment."""
    family = F.when(errors[1] == 2, 1).when(errors[2] == 2, 2).otherwise(0)
    for equal in (2, 1, 0):
        i, j = (errors[other] for other in OTHERS[equal])
        found = F.when(i <= 1, 0).when(j <= 1, 1).otherwise(2) + 3 + 3 * equal
        family = F.when(errors[equal] == 0, found).otherwise(family)
    return family


def _keyed(prints: DataFrame, stored: bool) -> DataFrame:
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 2048):
                values = batch.column(0).slice(start, 2048).to_numpy(zero_copy_only=False)
                keys, rows = _keys(values, stored)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(values[rows])], ["key", "fingerprint"])

    return prints.select("fingerprint").mapInArrow(of_batches, "key long, fingerprint long")


def near_links(prints: DataFrame) -> DataFrame:
    """Pairs ``a`` < ``b`` of distinct fingerprints that differ in at most four bits.

    The number of tasks follows the number of fingerprints, so that the keys that a task holds in memory stay few.
    """
    tasks = max(1, -(-prints.count() // PRINTS_PER_TASK))
    stored, probing = (_keyed(prints, side).repartition(tasks, "key").alias(name) for side, name in ((True, "s"), (False, "p")))
    a, b = F.col("s.fingerprint"), F.col("p.fingerprint")
    different = a.bitwiseXOR(b)
    errors = [F.bit_count(different.bitwiseAND(((1 << width) - 1 << start) - (1 << 64) * (start + width > 63)))
              for start, width in SEGMENTS]
    within = (a < b) & (F.bit_count(different) <= MAX_DISTANCE) & (F.shiftright("s.key", FAMILY) == _family(errors))
    return (stored.hint("shuffle_hash").join(probing, (F.col("s.key") == F.col("p.key")) & within)
            .select(a.alias("a"), b.alias("b")))


def near_duplicates(docs: DataFrame, shingle_words: int = 4, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per input row: the id column, ``fingerprint`` as 16 hexadecimal
    digits, and ``component_id``, the smallest id in the group.  A row with a null id
    takes part in the linking but can't name a group that has other ids.
    """
    prints = materialize(fingerprints(docs, shingle_words, id_column, text_column))
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min(id_column).alias("first_id")))
    groups = connected_components(near_links(distinct)).withColumnRenamed("node", "fingerprint")
    named = (distinct.join(groups, "fingerprint", "left")
             .withColumn("component", F.coalesce("component", "fingerprint")))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = named.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(labels, "fingerprint").select(
        id_column, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """The documents without near-duplicates: of each group, one row with the smallest ``doc_id`` stays.

    Rows are told apart by a number of their own, since ids can be null or repeated.
    """
    rows = materialize(docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("number")))
    name = F.struct(F.col("row.doc_id").isNull().alias("unnamed"), F.col("row.doc_id").alias("doc_id"), "number")
    groups = near_duplicates(rows.select(name.alias("name"), F.col("row.text").alias("text")), shingle_words, "name")
    others = groups.where("name.number != component_id.number").select("name.number")
    return rows.join(others, "number", "left_anti").select("row.*")
