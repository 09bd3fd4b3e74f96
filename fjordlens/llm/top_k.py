"""Exact top-k search by inner product, pruned block by block.

Documents are dealt to shards of bounded size and cut into blocks there.  A block keeps
each term's largest and smallest weight, which bound the score that any of its documents
can reach for a query.  Every query visits blocks in the order of these bounds, scores
their documents through the block's forward index, and stops where the next bound falls
below its k-th best score.  Ties need equal scores, so a block with an equal bound is
still visited.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fjordlens.llm.vectors import matrix, widen
from fjordlens.operators.materialize import materialize

SHARD = 16_384
QUERIES = 4_096
BLOCK = 128


def _product(queries: np.ndarray, documents: np.ndarray) -> np.ndarray:
    """Exact scores of whole-number vectors, as doubles where those are exact and as Python's integers elsewhere."""
    largest = np.abs(queries).max(initial=0) * np.abs(documents).max(initial=0) * max(queries.shape[1], 1)
    if largest < 2 ** 53:
        return queries @ documents.T
    limit = 2 ** 63 - 1
    whole = np.frompyfunc(int, 1, 1)
    return np.clip(whole(queries) @ whole(documents).T, -limit, limit)


def search_shard(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, documents: np.ndarray,
                 k: int) -> Iterator[tuple[int, int, int]]:
    """(query id, document id, score) of the best ``k`` documents but the query's own, ties to smaller ids."""
    order = np.argsort(ids, kind="stable")
    ids, documents = ids[order], documents[order]
    blocks = [slice(start, start + BLOCK) for start in range(0, len(ids), BLOCK)]
    highest = np.stack([documents[block].max(0) for block in blocks])
    lowest = np.stack([documents[block].min(0) for block in blocks])
    # Twice as many terms as components: what is above zero, and what is below.
    terms = np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)])
    bounds = _product(terms, np.hstack([highest, lowest]))
    visits = np.argsort(-bounds, axis=1, kind="stable")
    best: list[list[tuple[int, int]]] = [[] for _ in query_ids]  # (-score, id)
    active = np.arange(len(query_ids))
    for step in range(len(blocks)):
        chosen = visits[active, step]
        going = [len(best[q]) < k or bounds[q, block] >= -best[q][-1][0] for q, block in zip(active, chosen)]
        active, chosen = active[going], chosen[going]
        for number in np.unique(chosen):
            block, asking = blocks[number], active[chosen == number]
            scores = _product(queries[asking], documents[block])
            for q, row in zip(asking, scores):
                own = ids[block] == query_ids[q]
                floor = -best[q][-1][0] if len(best[q]) >= k else -np.inf
                good = np.flatnonzero((row >= floor) & ~own)
                if len(good) > k:
                    good = good[np.argsort(-row[good], kind="stable")[:k]]
                best[q] = sorted(best[q] + [(-int(row[i]), int(ids[block][i])) for i in good])[:k]
    for query_id, found in zip(query_ids, best):
        for score, document in found:
            yield int(query_id), document, -score


def top_k(queries: DataFrame, documents: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` documents with the highest inner product for every query.

    Both inputs have ``id`` and ``vector``, an array of whole numbers stored as doubles.  A document with the
    id of the query is left out.  Returns ``query_id``, ``rank`` from 1, ``id`` and ``score``; fewer
    than ``k`` rows if there are fewer documents.  Scores beyond a long end at its limits.
    """
    asked, held = _packed(queries, QUERIES), _packed(documents, SHARD)
    asked, held = materialize(asked), materialize(held)
    groups, shards = ([row["part"] for row in packed.select("part").distinct().collect()] for packed in (asked, held))

    def spread(packed: DataFrame, others: list[int], name: str) -> DataFrame:
        return packed.withColumn(name, F.explode(F.lit(others).cast("array<int>")))

    pairs = (spread(asked, shards, "shard").select(F.col("part").alias("group"), "shard", F.lit(True).alias("asks"), "ids", "vectors", "width")
             .union(spread(held, groups, "group").select("group", F.col("part").alias("shard"), F.lit(False).alias("asks"), "ids", "vectors", "width")))

    def searched(pair: pa.Table) -> pa.Table:
        parts = {part["asks"]: part for part in pair.to_pylist()}
        width = max(part["width"] for part in parts.values())
        (query_ids, asking), (ids, rows) = (
            (np.frombuffer(part["ids"], "<i8"),
             widen(np.frombuffer(part["vectors"], "<f8").reshape(len(part["ids"]) // 8, part["width"]), width))
            for part in (parts[True], parts[False]))
        found = list(search_shard(query_ids, asking, ids, rows, k))
        return pa.table([pa.array(column, pa.int64()) for column in zip(*found)] or [pa.array([], pa.int64())] * 3,
                        names=["query_id", "id", "score"])

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (pairs.groupBy("group", "shard").applyInArrow(searched, "query_id long, id long, score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))


def _packed(rows: DataFrame, size: int) -> DataFrame:
    """Rows dealt to parts of about ``size``, each one row with its ids and its matrix as bytes."""
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if batch.num_rows]
        if held:
            table = pa.Table.from_batches(held)
            values = matrix(table.column(1))
            yield pa.RecordBatch.from_arrays(
                [pa.array([TaskContext.get().partitionId()], pa.int32()),
                 pa.array([table.column(0).to_numpy().astype("<i8").tobytes()], pa.binary()),
                 pa.array([values.astype("<f8").tobytes()], pa.binary()), pa.array([values.shape[1]], pa.int32())],
                ["part", "ids", "vectors", "width"])

    parts = max(1, -(-rows.count() // size))
    return rows.select(F.col("id").cast("long").alias("id"), F.col("vector").cast("array<double>").alias("vector")).repartition(
        parts).mapInArrow(packed, "part int, ids binary, vectors binary, width int")
