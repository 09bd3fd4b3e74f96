"""What was known on a given day, and where the monthly data knows too much."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fjordlens.operators.latest import latest_row
from fjordlens.plans.prices import valid_closes
from fjordlens.plans.reference_data import annual


def annual_report_dates(report_dates: DataFrame) -> DataFrame:
    """The real publication date of each full-year report, by instrument and fiscal year."""
    return report_dates.filter(F.col("period") == 5).select("instrument_id", "year", "report_date")


def company_as_of(as_of: Column, prices: DataFrame, fund: DataFrame, report_dates: DataFrame, trades: DataFrame,
                  buybacks: DataFrame, kpis: list[str]) -> DataFrame:
    """Last price, last published annual report and holdings so far of every company on the day ``as_of``.

    A report without a known date counts as published on 1 April of the next year.  All figures of a company come
    from one report, empty ones included.  Companies of which nothing was known have no row.
    """
    close = (valid_closes(prices).filter(F.col("date") <= as_of).groupBy("instrument_id")
             .agg(F.max("date").alias("price_date"), F.max_by("close", "date").alias("close")))
    default = F.make_date(F.col("year") + 1, F.lit(4), F.lit(1))
    reports = (annual(fund).select("instrument_id", "year", *kpis)
               .join(annual_report_dates(report_dates), ["instrument_id", "year"], "left")
               .withColumn("report_date", F.coalesce("report_date", default)).filter(F.col("report_date") <= as_of))
    report = latest_row(reports, ["instrument_id"], ["report_date", "year"]).withColumnRenamed("year", "report_year")
    insiders = (trades.filter(F.col("trade_date") <= as_of).groupBy("instrument_id")
                .agg(F.sum("shares").alias("insider_net_shares")))
    bought = (buybacks.filter((F.col("change") > 0) & (F.col("event_date") <= as_of)).groupBy("instrument_id")
              .agg(F.sum("change").alias("buyback_total_shares")))
    known = close
    for part in (report, insiders, bought):
        known = known.join(part, "instrument_id", "full")
    return known.select("instrument_id", "price_date", "close", "report_year", "report_date", *kpis,
                        "insider_net_shares", "buyback_total_shares")


def lookahead_audit(report_months: DataFrame, dividend_months: DataFrame, month_ends: DataFrame, published: DataFrame,
                    report_dates: DataFrame) -> DataFrame:
    """Every month that uses an annual report, with the date assumed for the report and the real one.

    A report must be out by the first day of the month for its figures, and before the month's last price for its
    dividend.  ``status`` is ``leak`` if it really came later, and ``unknown`` without a real date.
    """
    keys = ["instrument_id", "year", "month"]
    figures = report_months.filter(F.col("report_year").isNotNull()).select(
        *keys, F.lit("fundamentals").alias("source"), F.col("report_year").alias("fiscal_year"),
        F.make_date("year", "month", F.lit(1)).alias("needed_on"))
    dividends = (dividend_months.filter(F.col("dividend_year").isNotNull()).join(month_ends, keys).select(
        *keys, F.lit("dividend").alias("source"), F.col("dividend_year").alias("fiscal_year"),
        F.col("month_end_date").alias("needed_on")))
    assumed = published.select("instrument_id", F.col("year").alias("fiscal_year"), F.col("published").alias("assumed_date"))
    real = annual_report_dates(report_dates).select(
        "instrument_id", F.col("year").alias("fiscal_year"), F.col("report_date").alias("real_date"))
    uses = figures.unionByName(dividends).join(assumed.join(real, ["instrument_id", "fiscal_year"], "full"),
                                               ["instrument_id", "fiscal_year"], "left")
    late = (F.col("real_date") > F.col("needed_on")) | ((F.col("source") == "dividend") & (F.col("real_date") == F.col("needed_on")))
    status = F.when(F.col("real_date").isNull(), "unknown").when(late, "leak").otherwise("ok")
    return uses.select(*keys, "source", "fiscal_year", "needed_on", "assumed_date", "real_date", status.alias("status"))
