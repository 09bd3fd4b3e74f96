"""Exact interpolated percentiles that never hold a whole group in one task.

Spark's exact ``percentile`` aggregate buffers every value of a group in one
aggregation buffer, so a group holding a large share of the rows (every
instrument of a month, every training row of a feature) must fit in one
task.  ``exact_percentile`` gives the same result with bounded memory:

1. Per group, the row count and a ``percentile_approx`` sketch at ``p - d``
   and ``p + d``.  The sketch is mergeable and combined map-side; its rank
   error is at most ``n / accuracy``, so with ``d = 5 / accuracy`` the two
   values bracket the exact target ranks once ``n >= accuracy``.
2. Per group, the count of values below the lower bound, and the distinct
   values inside the bracket with their multiplicities (a map-side-combined
   aggregate, so repeated values collapse before the shuffle).
3. A running count over those few distinct values places each at its exact
   ranks; the two values around position ``(n - 1) * p`` are interpolated as
   Spark's ``percentile`` does.

The bounds, one row per group, go to every task, so values are counted where
they lie and then spread by group and value.  Groups are months, features or
folds, whose number the calendar and the feature list bound.

Groups smaller than ``accuracy`` take all their distinct values as
candidates, which is bounded by ``accuracy``.  A group with no non-null value
gets no row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ACCURACY = 10000


def exact_percentile(df: DataFrame, keys: list[str], value: str, p: float, name: str,
                     accuracy: int = ACCURACY) -> DataFrame:
    """One row per group of ``keys``: the exact interpolated ``p`` percentile of non-null ``value`` as ``name``."""
    if not 0.0 <= p <= 1.0:
        raise ValueError("p must lie in [0, 1]")
    if not keys:
        grouped = exact_percentile(df.withColumn("_all", F.lit(0)), ["_all"], value, p, name, accuracy)
        return grouped.drop("_all")
    d = 5.0 / accuracy
    v = df.select(*keys, F.col(value).cast("double").alias("_v")).filter(
        F.col("_v").isNotNull() & ~F.isnan("_v"))
    sketch = v.groupBy(*keys).agg(
        F.count("*").alias("_n"),
        F.percentile_approx("_v", [max(0.0, p - d), min(1.0, p + d)], accuracy).alias("_b"))
    large = F.col("_n") >= accuracy
    bounds = sketch.select(*keys, "_n", F.when(large, F.col("_b")[0]).alias("_lo"),
                           F.when(large, F.col("_b")[1]).alias("_hi"))
    # One aggregate gives both the values inside the bracket (with their
    # counts) and, under a NULL value, the count of values below it.
    rows = v.join(F.broadcast(bounds), keys).filter(F.col("_hi").isNull() | (F.col("_v") <= F.col("_hi")))
    inside = F.when(F.col("_lo").isNull() | (F.col("_v") >= F.col("_lo")), F.col("_v"))
    counted = rows.groupBy(*keys, inside.alias("_x")).agg(F.count("*").alias("_c"), F.first("_n").alias("_n"))
    below = counted.filter(F.col("_x").isNull()).select(*keys, F.col("_c").alias("_below"))
    cand = counted.filter(F.col("_x").isNotNull()).join(below, keys, "left").fillna(0, ["_below"])
    w = Window.partitionBy(*keys).orderBy("_x").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cand = cand.withColumn("_last", F.col("_below") + F.sum("_c").over(w) - 1)
    cand = cand.withColumn("_first", F.col("_last") - F.col("_c") + 1)
    pos = (F.col("_n") - 1).cast("double") * F.lit(p)

    def at(position):
        return F.max(F.when((F.col("_first") <= position) & (position <= F.col("_last")), F.col("_x")))

    picked = cand.groupBy(*keys).agg(at(F.floor(pos)).alias("_x_lo"), at(F.ceil(pos)).alias("_x_hi"),
                                     F.first(pos).alias("_pos"))
    lo_c, hi_c = F.floor("_pos"), F.ceil("_pos")
    result = F.when(lo_c == hi_c, F.col("_x_lo")).otherwise(
        (hi_c - F.col("_pos")) * F.col("_x_lo") + (F.col("_pos") - lo_c) * F.col("_x_hi"))
    return picked.select(*keys, result.alias(name))
