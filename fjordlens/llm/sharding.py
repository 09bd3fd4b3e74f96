"""Shards below a byte limit by extendible hashing.

A shard is a prefix of hash bits.  The directory starts with one shard for everything;
only shards above the limit split, on one more bit, until all fit.  Sizes are summed per
cell of ten further bits at a time, so ten rounds of splitting cost one pass over the
narrow table of hashes and sizes, and only rows of shards still too large go on.

The upper 40 bits hash the key and the lower 24 the row's id and size and its place in the
stored table.  A key that holds a third of all rows thus splits like any other, once
the key's own bits are used up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fjordlens.operators.materialize import materialize, release

STEP = 10
BITS = 60


def shard_rows(rows: DataFrame, limit: int, id_column: str = "doc_id", key_column: str | None = None,
               size: Column | None = None) -> DataFrame:
    """Assign every row to a shard of at most ``limit`` bytes.

    Returns the id column, ``bytes``, ``shard`` (its hash bits; empty if one shard holds all) and
    ``shard_bytes``.  ``key_column`` (by default the id) is what is hashed, so rows with equal keys share a
    shard where the limit allows.  ``size`` is the bytes of a row, by default those of ``text``; null counts
    as 0.  A single row above the limit gets a shard of its own.
    """
    size = F.octet_length(F.col("text").cast("string")) if size is None else size
    narrow = materialize(rows.select(
        F.col(id_column).alias("id"), F.col(key_column or id_column).alias("key"),
        F.coalesce(size, F.lit(0)).cast("long").alias("bytes")))
    key_bits = F.shiftrightunsigned(F.xxhash64("key"), 64 - 36)
    row_bits = F.shiftrightunsigned(F.xxhash64("id", "bytes", F.monotonically_increasing_id()), 64 - 24)
    todo = materialize(narrow.select("id", "bytes", F.shiftleft(key_bits, 24).bitwiseOR(row_bits).alias("hash")))
    release(narrow)
    done = []
    for depth in range(0, BITS, STEP):
        below = depth + STEP
        cell = F.shiftright("hash", BITS - below)
        cells = materialize(_split(todo.groupBy(cell.alias("cell")).agg(F.sum("bytes").alias("bytes"), F.count("*").alias("rows")),
                                   depth, below, limit, last=below == BITS))
        placed = todo.join(cells, cell == F.col("cell"))
        done.append(placed.where("shard_bytes is not null").select(F.col("id").alias(id_column), "bytes", "shard", "shard_bytes"))
        if not cells.where("shard_bytes is null").head(1):
            break
        todo = materialize(placed.where("shard_bytes is null").select("id", "bytes", "hash"))
    result = done[0]
    for more in done[1:]:
        result = result.unionByName(more)
    return result


def _split(cells: DataFrame, depth: int, below: int, limit: int, last: bool) -> DataFrame:
    """The shard of each cell: the shortest prefix of more than ``depth`` bits, or none at the start, that fits the limit.

    A prefix with a single row can't be split further and fits by definition; so do all at the last bits.
    """
    levels = cells.select("cell", "bytes", "rows", F.explode(F.sequence(F.lit(depth + 1 if depth else 0), F.lit(below))).alias("level"))
    prefix = F.expr(f"shiftright(cell, {below} - level)").alias("prefix")
    levels = levels.select("cell", "bytes", "rows", "level", prefix)
    totals = levels.groupBy("level", "prefix").agg(F.sum("bytes").alias("total"), F.sum("rows").alias("held"))
    fits = (F.col("total") <= limit) | (F.col("held") == 1) | (F.lit(last) & (F.col("level") == below))
    best = (levels.join(totals.where(fits), ["level", "prefix"]).groupBy("cell")
            .agg(F.min(F.struct("level", "prefix", "total")).alias("best")))
    bits = F.when(F.col("best.level") == 0, "").otherwise(F.lpad(F.bin("best.prefix"), F.col("best.level"), F.lit("0")))
    return (cells.select("cell").join(best, "cell", "left")
            .select("cell", bits.alias("shard"), F.col("best.total").alias("shard_bytes")))


def write_shards(rows: DataFrame, shards: DataFrame, path: str, id_column: str = "doc_id") -> None:
    """Write full rows in one folder per shard; ids must be unique."""
    (rows.join(shards.select(id_column, "shard"), id_column).repartition("shard")
     .write.partitionBy("shard").parquet(path))
