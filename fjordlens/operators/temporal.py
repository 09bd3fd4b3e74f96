"""Point-in-time joins for panel data keyed by instrument.

Spark has no as-of or range join, so both are expressed with built-ins:

* ``asof_latest`` unions probes and events of one key, sorts them by time
  and carries a running ``max(struct)`` of the events forward.  The window is
  partitioned by instrument, whose history is bounded by the calendar, not
  by the size of the data.
* ``day_window_join`` turns "prices n = a..b days before an anchor" into an
  equi-join: the calendar is cut into spans of ``b - a + 1`` days, so a window
  lies in at most two of them, and anchors meet the rows of their spans only,
  never all rows of an instrument.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def asof_latest(probes: DataFrame, events: DataFrame, key: str, probe_time: str, event_time: str,
                value: Column, value_name: str, inclusive: bool) -> DataFrame:
    """For each probe row, the greatest ``value`` among events of the same key at or before its time.

    ``value`` is a struct expression over ``events`` whose ordering decides
    which event wins (for example ``struct(published, year, ...)``).  With
    ``inclusive`` an event at exactly the probe time is visible; otherwise
    only strictly earlier events are.  Probe columns are kept unchanged.
    """
    probe_cols = probes.columns
    p = probes.select(F.struct(*probe_cols).alias("_probe"), F.col(key).alias("_k"),
                      F.col(probe_time).alias("_t"), F.lit(None).cast(events.select(value).schema[0].dataType).alias("_v"),
                      F.lit(1 if inclusive else 0).alias("_o"))
    e = events.select(F.lit(None).cast(probes.select(F.struct(*probe_cols)).schema[0].dataType).alias("_probe"),
                      F.col(key).alias("_k"), F.col(event_time).alias("_t"), value.alias("_v"),
                      F.lit(0 if inclusive else 1).alias("_o"))
    w = (Window.partitionBy("_k").orderBy("_t", "_o")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    both = p.unionByName(e).withColumn("_best", F.max("_v").over(w))
    return both.filter(F.col("_probe").isNotNull()).select(
        *[F.col(f"_probe.{c}").alias(c) for c in probe_cols], F.col("_best").alias(value_name))


def day_window_join(anchors: DataFrame, series: DataFrame, key: str, anchor_date: str,
                    series_date: str, first_day: int, last_day: int) -> DataFrame:
    """Series rows dated ``n`` days before each anchor, ``first_day <= n <= last_day``.

    Adds column ``n`` (days before the anchor).  Anchor columns are kept.
    """
    days = last_day - first_day + 1

    def span(date: Column) -> Column:
        return F.floor(F.unix_date(date) / days)

    spans = F.array_distinct(F.array(span(F.date_sub(anchor_date, last_day)), span(F.date_sub(anchor_date, first_day))))
    a = anchors.withColumn("_span", F.explode(spans))
    s = (series.withColumnRenamed(series_date, "_sd").withColumnRenamed(key, "_sk")
         .withColumn("_series_span", span(F.col("_sd"))))
    n = F.date_diff(F.col(anchor_date), F.col("_sd"))
    # Both sides grow with the history of all instruments, so neither may be sent to every task as a whole.
    joined = a.join(s.hint("merge"), (F.col(key) == F.col("_sk")) & (F.col("_span") == F.col("_series_span"))
                    & n.between(first_day, last_day))
    return joined.withColumn("n", n).drop("_sk", "_sd", "_span", "_series_span")


def value_years_ahead(df: DataFrame, key: str, year: str, value: str, k: int) -> Column:
    """The ``value`` of the same key exactly ``k`` calendar years later (NULL if that year is absent)."""
    w = Window.partitionBy(key).orderBy(year).rangeBetween(k, k)
    return F.max(value).over(w)
