"""Packing pieces of documents into as few training sequences as possible.

A grouping genetic algorithm works on whole sequences instead of single pieces.  A
child takes over the fullest sequences of one parent, drops those of the other parent
that would use a piece twice, and puts the displaced pieces where they fit best.

Pieces are dealt to islands of bounded size, one per task, that evolve on their own.
After each epoch, full sequences are final.  The pieces of all others migrate to fewer
new islands, together with the elite: the patterns of lengths that filled most
sequences, which every new island tries to inject.  Pieces of equal length are
interchangeable, so islands evolve patterns of lengths and only then deal out pieces.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fjordlens.llm.tokens import token_pieces
from fjordlens.operators.materialize import materialize, release

Bin = tuple[int, ...]
ELITE = 2_000


def best_fit(bins: list[list[int]], lengths: list[int], capacity: int) -> list[Bin]:
    """Put lengths, the longest first, into the bin that they leave the least room in, or a new one."""
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # a bit for each room that some bin has left
    for number, held in enumerate(bins):
        room = capacity - sum(held)
        by_room[room].append(number)
        rooms |= 1 << room
    for length in sorted(lengths, reverse=True):
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            number = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
            bins[number].append(length)
        else:
            room, number = capacity, len(bins)
            bins.append([length])
        by_room[room - length].append(number)
        rooms |= 1 << room - length
    return [tuple(held) for held in bins]


def inject(chosen: list[Bin], parent: list[Bin], counts: list[int], capacity: int) -> list[Bin]:
    """A child with as many of the chosen bins as its pieces allow, then the parent's bins that remain possible."""
    left, child, displaced = counts.copy(), [], []
    for held in (*chosen, *parent):
        for i, length in enumerate(held):
            if not left[length]:
                for other in held[:i]:
                    left[other] += 1
                break
            left[length] -= 1
        else:
            child.append(list(held))
    for length, count in enumerate(left):
        displaced += [length] * count
    return best_fit(child, displaced, capacity)


def evolve(lengths: list[int], capacity: int, immigrants: list[Bin], population: int = 4, generations: int = 12,
           seed: int = 0) -> list[Bin]:
    """The best packing found: fewest bins, and among those the most uneven ones."""
    chance, counts = random.Random(seed), [0] * (capacity + 1)
    for length in lengths:
        counts[length] += 1
    least = max(-(-sum(lengths) // capacity), sum(2 * length > capacity for length in lengths))

    def cost(bins: list[Bin]) -> tuple[int, int]:
        return len(bins), -sum(sum(held) ** 2 for held in bins)

    start = best_fit([], lengths, capacity)
    living = [start]
    if immigrants:
        living.append(inject([held for held in immigrants for _ in range(counts[max(held)])], [], counts, capacity))
    while len(living) < population and len(start) > least:
        some = chance.sample(start, len(start) // 2)
        living.append(inject(some, [], counts, capacity))
    living.sort(key=cost)
    for _ in range(generations):
        if len(living[0]) <= least:
            break
        first, second = chance.sample(living, 2)
        fullest = sorted(first, key=sum, reverse=True)[:len(first) // 2 + 1]
        child = inject(chance.sample(fullest, len(fullest) * 2 // 3), chance.sample(second, len(second)), counts, capacity)
        living = sorted([*living, child], key=cost)[:population]
    return living[0]


def pack(pieces: DataFrame, capacity: int = 2048, island_size: int = 20_000, epochs: int = 3) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces, which have a ``length`` from 1 to ``capacity``.

    Other columns stay as they are.  Every sequence is filled from offset 0 without gaps.
    """
    todo, done = materialize(pieces), []
    elite: list[Bin] = []
    for epoch in range(epochs):
        count = todo.count()
        islands = -(-count // island_size)
        packed = materialize(_island_epoch(todo, capacity, max(islands, 1), elite, epoch))
        release(todo)
        if islands <= 1 or epoch == epochs - 1:
            done.append(packed.drop("filled", "pattern"))
            break
        done.append(packed.where(F.col("filled") == capacity).drop("filled", "pattern"))
        patterns = (packed.where((F.col("filled") == capacity) & (F.col("offset") == 0) & (F.size("pattern") > 1))
                    .groupBy("pattern").count().orderBy(F.desc("count"), "pattern").limit(ELITE).collect())
        elite = [tuple(row["pattern"]) for row in patterns]
        todo = materialize(packed.where(F.col("filled") < capacity).select(pieces.columns))
    result = done[0]
    for more in done[1:]:
        result = result.unionByName(more)
    return result


def _island_epoch(pieces: DataFrame, capacity: int, islands: int, elite: list[Bin], epoch: int) -> DataFrame:
    place = pieces.columns.index("length")

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not held:
            return
        table = pa.Table.from_batches(held)
        lengths = table.column(place).to_pylist()
        island = TaskContext.get().partitionId()
        bins = evolve([length for length in lengths if length < capacity], capacity, elite, seed=island)
        rows: dict[int, list[int]] = {}
        for row, length in enumerate(lengths):
            rows.setdefault(length, []).append(row)
        bins += [(capacity,)] * len(rows.get(capacity, ()))
        order, sequences, offsets, filled, patterns = [], [], [], [], []
        for number, held_lengths in enumerate(bins):
            offset, total = 0, sum(held_lengths)
            for length in held_lengths:
                order.append(rows[length].pop())
                sequences.append(epoch << 56 | island << 28 | number)
                offsets.append(offset)
                filled.append(total)
                patterns.append(None if offset else held_lengths)
                offset += length
        result = table.take(pa.array(order, pa.int64()))
        for name, values, kind in (("sequence_id", sequences, pa.int64()), ("offset", offsets, pa.int64()),
                                   ("filled", filled, pa.int64()), ("pattern", patterns, pa.list_(pa.int64()))):
            result = result.append_column(name, pa.array(values, kind))
        yield from result.to_batches()

    schema = pieces.schema.simpleString()[len("struct<"):-1]
    return pieces.repartition(islands).mapInArrow(
        packed, f"{schema}, sequence_id: bigint, offset: bigint, filled: bigint, pattern: array<bigint>")


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048) -> DataFrame:
    """Pack all documents: one row per piece with its place in a sequence and the checksum of its token ids.

    Columns: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``.  The ids
    themselves come from ``token_pieces`` and join on ``doc_id`` and ``piece``.
    """
    pieces = token_pieces(docs, tokenizer_file, capacity)
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), capacity)
