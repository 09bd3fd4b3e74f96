"""Annual and monthly labels: dividend growth, forward returns and excess over the market median."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fjordlens.functions.columns import dec
from fjordlens.operators.quantiles import exact_percentile
from fjordlens.operators.temporal import asof_latest, value_years_ahead
from fjordlens.plans.prices import year_end_prices
from fjordlens.plans.reference_data import annual


def market_median(df: DataFrame, value: str, keys: list[str], name: str) -> DataFrame:
    """Exact interpolated median of non-null ``value`` per period.

    A period holds every instrument of the universe, so the median is taken
    with bounded memory (``exact_percentile``).  The result is one small row
    per period (bounded by the calendar), joined back with a broadcast hint.
    """
    return exact_percentile(df, keys, value, 0.5, name)


def dividend_targets(fund: DataFrame) -> DataFrame:
    """Growth of the dividend to the 1st, 3rd and 5th next annual row, and an increase flag.

    Leads count rows, so gaps in the years are stepped over.  Rows with a
    NULL dividend are dropped only after the leads are taken.
    """
    w = Window.partitionBy("instrument_id").orderBy("year")
    d = F.col("dividend_per_share")
    rows = annual(fund).select("instrument_id", "year", d.alias("d"))
    leads = rows.select("instrument_id", "year", "d",
                        *[F.lead("d", k).over(w).alias(f"lead_{k}") for k in (1, 3, 5)])

    def growth(k: int):
        lead = F.col(f"lead_{k}")
        val = F.try_divide(lead - F.col("d"), F.col("d"))
        val = val * 100 if k == 1 else F.try_divide(val, F.lit(k)) * 100
        return F.when((F.col("d") > 0) & lead.isNotNull(), dec(val, 10, 4))

    return (leads.filter(F.col("d").isNotNull())
            .select("instrument_id", "year",
                    growth(1).alias("next_year_dividend_growth"),
                    growth(3).alias("next_3year_avg_dividend_growth"),
                    growth(5).alias("next_5year_avg_dividend_growth"),
                    (F.col("lead_1") > F.col("d")).alias("dividend_increased")))


def return_targets(prices: DataFrame) -> DataFrame:
    """Calendar-year forward price returns and the excess over the yearly median."""
    ye = year_end_prices(prices).withColumn("p", F.col("price").cast("double"))
    for k in (1, 3, 5):
        ye = ye.withColumn(f"p{k}", value_years_ahead(ye, "instrument_id", "year", "p", k))
    r = ye.select("instrument_id", "year",
                  *[((F.col(f"p{k}") - F.col("p")) / F.col("p") * 100).alias(f"r{k}") for k in (1, 3, 5)])
    med = market_median(r, "r1", ["year"], "median")
    out = r.join(F.broadcast(med), "year", "left")
    return out.select(
        "instrument_id", "year",
        dec("r1", 10, 4).alias("next_year_return"), dec("r3", 10, 4).alias("next_3year_return"),
        dec("r5", 10, 4).alias("next_5year_return"), dec("median", 10, 4).alias("market_median_return"),
        dec(F.col("r1") - F.col("median"), 10, 4).alias("next_year_excess_return"),
        (F.col("r1") > F.col("median")).alias("next_year_outperformed"))


def annual_targets(dividend: DataFrame, returns: DataFrame) -> DataFrame:
    """Every dividend-label row, plus return-only rows that have a one-year return."""
    d = dividend.withColumn("_has_div", F.lit(True))
    j = d.join(returns, ["instrument_id", "year"], "full")
    j = j.filter(F.col("_has_div").isNotNull() | F.col("next_year_return").isNotNull())
    return j.select("instrument_id", "year", "next_year_dividend_growth", "next_3year_avg_dividend_growth",
                    "next_5year_avg_dividend_growth", "dividend_increased", "next_year_return",
                    "next_3year_return", "next_5year_return", "market_median_return",
                    "next_year_excess_return", "next_year_outperformed")


def publication_dates(fund: DataFrame, pre_report: DataFrame) -> DataFrame:
    """When each annual report became public: the pre-report date, else 1 April of the next year."""
    rep = (pre_report.filter(F.col("report_period") == 5)
           .select("instrument_id", F.col("report_year").alias("year"), "report_date"))
    a = annual(fund).select("instrument_id", "year")
    j = a.join(rep.hint("merge"), ["instrument_id", "year"], "left")
    return j.select("instrument_id", "year",
                    F.coalesce("report_date", F.make_date(F.col("year") + 1, F.lit(4), F.lit(1))).alias("published"),
                    F.when(F.col("report_date").isNotNull(), "report").otherwise("default").alias("source"))


def dividend_asof(month_ends: DataFrame, fund: DataFrame, published: DataFrame) -> DataFrame:
    """For each month end, the positive dividend of the greatest fiscal year published strictly before it."""
    events = (annual(fund).filter(F.col("dividend_per_share") > 0)
              .select("instrument_id", "year", "dividend_per_share")
              .join(published.select("instrument_id", "year", "published").hint("merge"), ["instrument_id", "year"]))
    probes = month_ends.select("instrument_id", "year", "month", "month_end_date")
    got = asof_latest(probes, events, "instrument_id", "month_end_date", "published",
                      F.struct(F.col("year").alias("y"), F.col("dividend_per_share").alias("dps")),
                      "_div", inclusive=False)
    return got.select("instrument_id", "year", "month", F.col("_div.y").alias("dividend_year"),
                      F.col("_div.dps").alias("dps"))


def next_month_returns(month_ends: DataFrame, dividends: DataFrame) -> DataFrame:
    """Month ends with ``_ret``: the unrounded next-month total return in percent.

    Price change to the next row plus a twelfth of the as-of dividend over
    the price; it exists only when the next row is the next calendar month.
    """
    w = Window.partitionBy("instrument_id").orderBy("year", "month")
    idx = F.col("year") * 12 + F.col("month")
    # Both sides have a row per instrument and month, so neither may be collected to be sent to every task.
    m = month_ends.join(dividends.select("instrument_id", "year", "month", "dps").hint("merge"),
                        ["instrument_id", "year", "month"], "left")
    p = F.col("month_end_price").cast("double")
    m = m.withColumn("_next_idx", F.lead(idx).over(w)).withColumn("_next_p", F.lead(p).over(w))
    ret = F.when(F.col("_next_idx") == idx + 1,
                 (F.col("_next_p") - p) / p * 100
                 + F.coalesce(F.col("dps").cast("double") / (p * 12) * 100, F.lit(0.0)))
    return m.withColumn("_ret", ret)


def monthly_targets(month_ends: DataFrame, dividends: DataFrame) -> DataFrame:
    """Month-end price, next-month total return, the month's market median and the excess."""
    m = next_month_returns(month_ends, dividends)
    med = market_median(m, "_ret", ["year", "month"], "_median")
    out = m.join(F.broadcast(med), ["year", "month"], "left")
    return out.select("instrument_id", "year", "month", "month_end_date", "month_end_price",
                      dec("_ret", 10, 4).alias("next_month_return"),
                      dec("_median", 10, 4).alias("market_median_monthly_return"),
                      dec(F.col("_ret") - F.col("_median"), 10, 4).alias("next_month_excess_return"))


def approx_monthly_median(month_ends: DataFrame, dividends: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Monthly market median by ``percentile_approx`` for very large universes.

    The sketch is mergeable, so each month aggregates map-side; its rank
    error is about ``1 / accuracy`` of the month's count.
    """
    r = next_month_returns(month_ends, dividends).filter(F.col("_ret").isNotNull())
    return r.groupBy("year", "month").agg(
        F.count("*").alias("n_returns"),
        F.percentile_approx("_ret", 0.5, accuracy).alias("approx_median"))
