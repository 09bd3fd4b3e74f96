"""Near-duplicate embeddings by products of quantised tiles.

Vectors are scaled to length one and rounded to 8-bit integers times a factor of their
own.  The length of what the rounding took away is known exactly for every vector, and
by Cauchy-Schwarz the true cosine of two vectors differs from that of the rounded ones
by at most ``e1 * |r2| + e2``, where ``e`` are these lengths and ``r2`` is the second rounded
vector.  So a product of small integers settles all pairs but those within this margin of
the threshold, and only those are computed again from the full vectors.

Vectors are dealt to tiles of bounded size and every pair of tiles is one group of work.
A group returns link counts and one link per vector to the smallest one connected to it
there, never its pairs, so dense groups of near-copies stay small.  Equal vectors are one
row with a weight.  All pairs of tiles are compared: the work grows with the square of the
number of different vectors, which is the price of missing no link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fjordlens.llm.components import connected_components
from fjordlens.llm.vectors import matrix, usable, widen
from fjordlens.operators.materialize import materialize

TILE = 8192
STRIP = 512
SLACK = 1e-6  # covers rounding in single and double precision


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """8-bit rows, their factors, the lengths of the rounded rows and the lengths of the rounding errors."""
    factor = np.abs(unit).max(1, initial=0) / 127
    whole = np.rint(unit / factor[:, None])
    rounded = whole * factor[:, None]
    return (whole.astype(np.int8), factor, np.linalg.norm(rounded, axis=1), np.linalg.norm(unit - rounded, axis=1))


def tile_links(left: np.ndarray, right: np.ndarray, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of all pairs of unit vectors with a cosine of at least ``threshold``, a strip of rows at a time."""
    (a, a_factor, _, a_error), (b, b_factor, b_length, b_error) = quantise(left), quantise(right)
    b_whole = b.astype(np.float32)
    for start in range(0, len(a), STRIP):
        rows = slice(start, start + STRIP)
        # Sums of up to 1,024 products of such integers are exact in single precision.
        product = sum(a[rows, i:i + 1024].astype(np.float32) @ b_whole[:, i:i + 1024].T
                      for i in range(0, a.shape[1], 1024))
        factors = a_factor[rows].max() * b_factor.max()
        widest = a_error[rows].max() * b_length.max() + b_error.max() + SLACK
        i, j = np.nonzero(product >= (threshold - widest) / factors)
        cosine = product[i, j] * a_factor[rows][i] * b_factor[j]
        margin = a_error[rows][i] * b_length[j] + b_error[j] + SLACK
        linked = cosine >= threshold + margin
        unsure = np.flatnonzero(~linked & (cosine >= threshold - margin))
        for part in np.array_split(unsure, len(unsure) // 100_000 + 1):
            exact = np.einsum("ij,ij->i", left[start + i[part]], right[j[part]])
            linked[part] = exact >= threshold
        yield start + i[linked], j[linked]


def _join_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give connected rows their smallest common label, in place."""
    while True:
        low, high = np.minimum(labels[a], labels[b]), np.maximum(labels[a], labels[b])
        apart = low < high
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(labels, high[apart], low[apart])
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]


def near_vectors(vectors: DataFrame, threshold: float = 0.9, id_column: str = "vec_id",
                 vector_column: str = "embedding") -> DataFrame:
    """Link vectors whose cosine is at least ``threshold``.

    Returns one row per input row: the id, ``n_links`` (how many others it is linked to directly),
    ``component_id`` (the smallest id reachable through links) and ``kept`` (whether that is its own).  Null
    and zero vectors and those with a null or non-finite component have no links.  Ids must be unique whole
    numbers; of vectors of different length the shorter ones count as ending in zeros.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"))
    # The text of a vector shows each component exactly, so equal digests mean equal vectors.
    linkable = usable("vector") & F.exists("vector", lambda x: x != 0)
    rows = materialize(rows.withColumn("digest", F.when(linkable, F.md5(F.col("vector").cast("string").cast("binary")))))
    different = materialize(rows.dropna(subset=["digest"]).groupBy("digest").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector")))
    tiles = max(1, -(-different.count() // TILE))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if batch.num_rows]
        if held:
            table = pa.Table.from_batches(held)
            arrays = [table.column(name).to_numpy().astype("<i8").tobytes() for name in ("id", "copies")]
            values = matrix(table.column("vector"))
            yield pa.RecordBatch.from_arrays(
                [pa.array([TaskContext.get().partitionId()], pa.int32()), *(pa.array([x], pa.binary()) for x in arrays),
                 pa.array([values.astype("<f8").tobytes()], pa.binary()), pa.array([values.shape[1]], pa.int32())],
                ["tile", "ids", "copies", "vectors", "width"])

    dealt = materialize(different.select("id", "copies", "vector").repartition(tiles).mapInArrow(
        packed, "tile int, ids binary, copies binary, vectors binary, width int"))
    pairs = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1)))).select(
        F.least("tile", "other").alias("first"), F.greatest("tile", "other").alias("second"), *dealt.columns)

    def compared(pair: pa.Table) -> pa.Table:
        parts = sorted(pair.to_pylist(), key=lambda part: part["tile"])
        same_tile = pair["first"][0] == pair["second"][0]
        if len(parts) < 2 and not same_tile:  # the other tile got no rows
            parts = []
        width = max((part["width"] for part in parts), default=0)
        units, ids, copies = [], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for part in parts:
            values = widen(np.frombuffer(part["vectors"], "<f8").reshape(-1, part["width"]), width)
            values = values / np.abs(values).max(1, keepdims=True)
            units.append(values / np.linalg.norm(values, axis=1, keepdims=True))
            ids.append(np.frombuffer(part["ids"], "<i8"))
            copies.append(np.frombuffer(part["copies"], "<i8"))
        ids, copies = np.concatenate(ids), np.concatenate(copies)
        links, labels = np.zeros(len(ids), np.int64), np.arange(len(ids))
        if units:
            shift = 0 if same_tile else len(units[0])
            for a, b in tile_links(units[0], units[-1], threshold):
                b = b + shift
                a, b = a[a != b], b[a != b]
                links += np.bincount(a, copies[b], len(ids)).astype(np.int64)
                if not same_tile:
                    links += np.bincount(b, copies[a], len(ids)).astype(np.int64)
                _join_labels(labels, a, b)
        found = np.flatnonzero(links)
        return pa.table({"id": ids[found], "links": links[found], "to": ids[labels[found]]})

    found = materialize(pairs.groupBy("first", "second").applyInArrow(compared, "id long, links long, to long"))
    groups = connected_components(found.select("id", "to")).withColumnRenamed("node", "id")
    counted = found.groupBy("id").agg(F.sum("links").alias("links"))
    joined = (different.select("digest", "id", "copies").join(counted, "id", "left").join(groups, "id", "left")
              .withColumn("component", F.coalesce("component", "id"))
              .select("digest", "component", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    component = F.coalesce("component", "id")
    return rows.select("id", "digest").join(joined, "digest", "left").select(
        F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), (F.col("id") == component).alias("kept"))
