"""Report dates and short-term price behaviour before reports and month ends.

Both windows count calendar days back from an anchor date.  The windows are
evaluated with ``day_window_join`` (an exact equi-join on spans of
calendar days) and one conditional aggregation per anchor.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fjordlens.functions.columns import date_prefix, dec
from fjordlens.operators.latest import latest_row
from fjordlens.operators.temporal import day_window_join
from fjordlens.plans.prices import valid_closes
from fjordlens.sources import payloads as P


def report_dates(raw: DataFrame) -> DataFrame:
    """Publication date per (instrument, fiscal year, period) from annual-report payloads.

    When snapshots disagree, the newest snapshot (then the greater id) wins.
    """
    elems = P.report_elements(P.report_snapshots(raw, "reports_year"))
    dated = elems.select("instrument_id", "fetch_timestamp", "id", "pos",
                         F.col("r.year").alias("year"), F.col("r.period").alias("period"),
                         date_prefix("r.report_Date").alias("report_date"))
    dated = dated.filter(F.col("year").isNotNull() & F.col("period").isNotNull() & F.col("report_date").isNotNull())
    newest = latest_row(dated, ["instrument_id", "year", "period"], ["fetch_timestamp", "id", "pos"])
    return newest.select("instrument_id", "year", "period", "report_date")


@dataclass(frozen=True)
class Bands:
    """Day bands of one window: ``n`` counts calendar days before the anchor."""
    first_day: int
    anchor_day: int
    p5: tuple[int, int]
    p10: tuple[int, int]
    p20: tuple[int, int]
    p30: tuple[int, int]
    short: int
    long: int


# Before a report: rows n = 1..40, anchor at n = 1.
PRE_REPORT = Bands(1, 1, (4, 6), (9, 11), (19, 21), (29, 31), 5, 20)
# At a month end: rows n = 0..40 with close > 0, anchor at n = 0.
MONTH_END = Bands(0, 0, (4, 7), (9, 14), (18, 25), (28, 35), 7, 25)


def window_stats(joined: DataFrame, keys: list[str], bands: Bands) -> DataFrame:
    """The anchor price and the band statistics of each window."""
    n = F.col("n")

    def band_max(lo_hi):
        return F.max(F.when(n.between(*lo_hi), F.col("close")))

    return joined.groupBy(*keys).agg(
        F.max(F.when(n == bands.anchor_day, F.col("close"))).alias("P"),
        band_max(bands.p5).alias("P5"), band_max(bands.p10).alias("P10"),
        band_max(bands.p20).alias("P20"), band_max(bands.p30).alias("P30"),
        F.avg(F.when(n <= bands.short, F.col("volume"))).alias("vol5"),
        F.avg(F.when(n <= bands.long, F.col("volume"))).alias("vol20"),
        F.stddev_samp(F.when(n <= bands.short, F.col("daily_return"))).alias("sd5"),
        F.stddev_samp(F.when(n <= bands.long, F.col("daily_return"))).alias("sd20"),
        F.max(F.when(n <= bands.long, F.col("close"))).alias("high"),
        F.min(F.when(n <= bands.long, F.col("close"))).alias("low"),
    ).filter(F.col("P").isNotNull())


def indicators(high_from_anchor: bool) -> list:
    """The 12 indicator columns from the window statistics.

    Before a report the distance from the high is ``(high - P) / high``
    (non-negative); at a month end it is ``(P - high) / high`` (non-positive).
    """
    P_ = F.col("P")

    def change(k):
        pk = F.col(f"P{k}")
        return F.when(pk > 0, dec(F.try_divide(P_ - pk, pk) * 100, 10, 4))

    high, low = F.col("high"), F.col("low")
    from_high = (high - P_) if high_from_anchor else (P_ - high)
    return [
        change(5).alias("price_change_5d"), change(10).alias("price_change_10d"),
        change(20).alias("price_change_20d"), change(30).alias("price_change_30d"),
        F.when(F.col("vol20") > 0, dec(F.col("vol5") / F.col("vol20"), 10, 4)).alias("volume_ratio_5d_20d"),
        dec("sd5", 10, 6).alias("volatility_5d"), dec("sd20", 10, 6).alias("volatility_20d"),
        (P_ > F.col("P5")).alias("was_rising_5d"), (P_ > F.col("P10")).alias("was_rising_10d"),
        (P_ > F.col("P20")).alias("was_rising_20d"),
        F.when(high > 0, dec(F.try_divide(from_high, high) * 100, 10, 4)).alias("pct_from_20d_high"),
        F.when(low > 0, dec(F.try_divide(P_ - low, low) * 100, 10, 4)).alias("pct_from_20d_low"),
    ]


PRICE_WINDOW_COLUMNS = ["instrument_id", "date", "close", "volume", "daily_return"]


def pre_report_features(dates: DataFrame, prices: DataFrame) -> DataFrame:
    """Price behaviour in the 40 calendar days before each report date.

    A report without a price on the previous calendar day gives no row.
    """
    anchors = dates.select("instrument_id", F.col("year").alias("report_year"),
                           F.col("period").alias("report_period"), "report_date")
    joined = day_window_join(anchors, prices.select(*PRICE_WINDOW_COLUMNS), "instrument_id",
                             "report_date", "date", 1, 40)
    keys = ["instrument_id", "report_year", "report_period", "report_date"]
    stats = window_stats(joined, keys, PRE_REPORT)
    return stats.select(*keys, *indicators(high_from_anchor=True),
                        dec("vol5", 15, 2).alias("avg_volume_5d"), dec("vol20", 15, 2).alias("avg_volume_20d"),
                        dec("P", 15, 4).alias("price_at_report"), dec("P5", 15, 4).alias("price_5d_before"),
                        dec("P20", 15, 4).alias("price_20d_before"))


def monthly_price_features(month_rows: DataFrame, prices: DataFrame) -> DataFrame:
    """Short-term indicators over the 40 calendar days up to each month end (valid closes only)."""
    anchors = month_rows.select("instrument_id", "year", "month", "month_end_date")
    joined = day_window_join(anchors, valid_closes(prices).select(*PRICE_WINDOW_COLUMNS), "instrument_id",
                             "month_end_date", "date", 0, 40)
    keys = ["instrument_id", "year", "month", "month_end_date"]
    stats = window_stats(joined, keys, MONTH_END)
    return stats.select(*keys, *indicators(high_from_anchor=False))
