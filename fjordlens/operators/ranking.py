"""Ranks within groups that may be too large to sort in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BANDS = 1024


def rank_by_score(df: DataFrame, keys: list[str], tie: str, score: str = "score", bands: int = BANDS) -> DataFrame:
    """Add ``rank`` from 1 by descending score within ``keys`` (ties by the smaller ``tie``) and ``group_rows``.

    Rows are sorted within bands of the score, which lies from 0 to 1.  A band starts after the rows of all higher
    bands, which come from a table of counts with at most ``bands + 1`` rows per group; groups are months, so the
    calendar bounds it.
    """
    banded = df.withColumn("_band", F.floor(F.col(score) * bands))
    higher = Window.partitionBy(*keys).orderBy(F.desc("_band")).rowsBetween(Window.unboundedPreceding, -1)
    counts = (banded.groupBy(*keys, "_band").agg(F.count("*").alias("_rows"))
              .withColumn("_before", F.coalesce(F.sum("_rows").over(higher), F.lit(0)))
              .withColumn("group_rows", F.sum("_rows").over(Window.partitionBy(*keys))).drop("_rows"))
    within = Window.partitionBy(*keys, "_band").orderBy(F.desc(score), tie)
    return (banded.join(F.broadcast(counts), [*keys, "_band"])
            .withColumn("rank", (F.col("_before") + F.row_number().over(within)).cast("int")).drop("_band", "_before"))
