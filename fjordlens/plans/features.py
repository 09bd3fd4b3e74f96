"""Point-in-time features and the monthly model matrix.

All history features are windows partitioned by instrument, whose length is
bounded by the calendar.  Reports reach a month only through the as-of join
on their publication date, so no feature looks ahead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fjordlens.catalog import (HOLDINGS_FEATURES, LONG_TERM_FEATURES, NORMALISED_FEATURES, PRICE_INDICATORS,
                               YIELD_FEATURES, ASSET_QUALITY_FEATURES, model_features)
from fjordlens.functions.columns import name_is_index, safe_div
from fjordlens.operators.temporal import asof_latest
from fjordlens.plans.prices import valid_closes
from fjordlens.plans.reference_data import annual



def by_year() -> Window:
    return Window.partitionBy("instrument_id").orderBy("year")


def by_month() -> Window:
    return Window.partitionBy("instrument_id").orderBy("year", "month")


# Balance-sheet figures carried with each report for the size features.
SIZE_INPUTS = ["num_shares", "total_assets", "net_debt", "ocf", "capex"]


def dividend_yield_history(fund: DataFrame) -> DataFrame:
    """Two- and three-report mean dividend yield (NULLs skipped) and the change from the previous report."""
    y = F.col("dividend_yield").cast("double")
    a = annual(fund)
    return a.select(
        "instrument_id", "year",
        F.avg(y).over(by_year().rowsBetween(-1, 0)).alias("div_yield_2y_avg"),
        F.avg(y).over(by_year().rowsBetween(-2, 0)).alias("div_yield_3y_avg"),
        (y - F.lag(y).over(by_year())).alias("div_yield_trend"))


def asset_quality_features(fund: DataFrame) -> DataFrame:
    """Intangibles over assets, price to tangible book, and intangibles growth."""
    ia = F.col("intangible_assets").cast("double")
    prev = F.lag(ia).over(by_year())
    tangible = F.col("total_equity").cast("double") - F.coalesce(ia, F.lit(0.0))
    return annual(fund).select(
        "instrument_id", "year",
        safe_div(ia, F.col("total_assets").cast("double")).alias("intangibles_to_total_assets"),
        safe_div(F.col("market_cap").cast("double"), tangible).alias("price_to_tangible_book"),
        (safe_div(ia - prev, F.abs(prev)) * 100).alias("intangibles_growth"))


def trend_features(fund: DataFrame, cols: list[str] = ("roe", "eps", "dividend_per_share")) -> DataFrame:
    """Previous-year value, three-report mean and an increasing flag per chosen column."""
    out = []
    for c in cols:
        prev = F.lag(c).over(by_year())
        out += [prev.alias(f"{c}_prev"),
                F.avg(F.col(c).cast("double")).over(by_year().rowsBetween(-2, 0)).alias(f"{c}_avg3"),
                (F.col(c) > prev).alias(f"{c}_increasing")]
    return annual(fund).select("instrument_id", "year", *out)


def peer_average(fund: DataFrame, cols: list[str] = ("roe", "pe_ratio")) -> DataFrame:
    """Sector mean of chosen columns per fiscal year beside each annual row (NULL sector is a group)."""
    a = annual(fund)
    means = a.groupBy(F.col("sector").alias("_sector"), F.col("year").alias("_year")).agg(
        *[F.avg(F.col(c).cast("double")).alias(f"{c}_sector_avg") for c in cols])
    j = a.join(means, F.col("sector").eqNullSafe(F.col("_sector")) & (F.col("year") == F.col("_year")), "left")
    return j.select("instrument_id", "year", "sector", *[f"{c}_sector_avg" for c in cols])


def fundamentals_asof_monthly(months: DataFrame, fund: DataFrame, published: DataFrame,
                              carry: list[str], per_report: DataFrame | None = None) -> DataFrame:
    """For each month, the report with the latest publication on or before the month's first day.

    Ties on the date go to the greater fiscal year.  The whole report is
    carried as one struct, so a NULL in the newest report is never filled
    from an older one.  ``per_report`` adds columns keyed by (instrument, year).
    """
    reports = annual(fund).select("instrument_id", "year", *carry)
    if per_report is not None:
        reports = reports.join(per_report.hint("merge"), ["instrument_id", "year"], "left")
    extra = [c for c in reports.columns if c not in ("instrument_id", "year")]
    reports = reports.join(published.select("instrument_id", "year", "published").hint("merge"), ["instrument_id", "year"])
    probes = (months.select("instrument_id", "year", "month")
              .withColumn("_first", F.make_date("year", "month", F.lit(1))))
    value = F.struct(F.col("published").alias("_pub"), F.col("year").alias("report_year"), *extra)
    got = asof_latest(probes, reports, "instrument_id", "_first", "published", value, "_r", inclusive=True)
    return got.select("instrument_id", "year", "month", F.col("_r.report_year").alias("report_year"),
                      *[F.col(f"_r.{c}").alias(c) for c in extra])


def long_term_price_features(monthly: DataFrame) -> DataFrame:
    """Momentum, 52-week range and 52-week volatility from month-end closes (lags count rows)."""
    p = F.col("month_end_price").cast("double")
    frame = by_month().rowsBetween(-11, 0)

    def change(a, b):
        return (safe_div(a, b) - 1) * 100

    base = monthly.select("instrument_id", "year", "month", p.alias("p"),
                          (safe_div(p, F.lag(p, 1).over(by_month())) - 1).alias("_r"))
    pc = F.col("p")
    n = F.count(F.lit(1)).over(frame)
    return base.select(
        "instrument_id", "year", "month",
        change(pc, F.lag(pc, 3).over(by_month())).alias("price_change_3m"),
        change(pc, F.lag(pc, 6).over(by_month())).alias("price_change_6m"),
        change(pc, F.lag(pc, 12).over(by_month())).alias("price_change_12m"),
        change(F.lag(pc, 1).over(by_month()), F.lag(pc, 12).over(by_month())).alias("momentum_2_12m"),
        change(pc, F.lag(pc, 24).over(by_month())).alias("price_change_24m"),
        F.when(n >= 6, change(pc, F.max(pc).over(frame))).alias("pct_from_52w_high"),
        F.when(n >= 6, change(pc, F.min(pc).over(frame))).alias("pct_from_52w_low"),
        F.when(F.count("_r").over(frame) >= 6, F.stddev_samp("_r").over(frame) * 100).alias("volatility_52w"))


def size_and_holdings_features(monthly: DataFrame, asof: DataFrame, holdings: DataFrame) -> DataFrame:
    """Market-cap-normalised figures, share-count ratios, log size and prior-year holdings.

    Every month of year Y uses the holdings of year Y - 1.
    """
    h = holdings.select("instrument_id", (F.col("year") + 1).alias("year"), "insider_net_amount",
                        "insider_net_shares", "buyback_total_shares", *HOLDINGS_FEATURES)
    m = (monthly.select("instrument_id", "year", "month", "month_end_price")
         .join(asof.select("instrument_id", "year", "month", *SIZE_INPUTS).hint("merge"), ["instrument_id", "year", "month"], "left")
         .join(h.hint("merge"), ["instrument_id", "year"], "left"))
    shares = F.col("num_shares").cast("double")
    mcap = shares * F.col("month_end_price").cast("double")

    def per(c, d):
        return safe_div(F.col(c).cast("double"), d)

    return m.select(
        "instrument_id", "year", "month",
        per("total_assets", mcap).alias("total_assets_to_mcap"),
        per("net_debt", mcap).alias("net_debt_to_mcap"),
        per("ocf", mcap).alias("ocf_to_mcap"),
        per("capex", mcap).alias("capex_to_mcap"),
        per("insider_net_amount", mcap).alias("insider_amount_to_mcap"),
        per("insider_net_shares", shares).alias("insider_shares_to_total"),
        per("buyback_total_shares", shares).alias("buyback_shares_to_total"),
        F.log1p(mcap).alias("log_market_cap"),
        *HOLDINGS_FEATURES)


EMA_BLOCK = 500
# Price rows that one task sorts for the daily indicators.
TASK_ROWS = 50_000


def exponential_mean(rows: DataFrame, value: str, terms: int, name: str) -> DataFrame:
    """Add the exponential mean of ``value`` over all rows of an instrument by date, seeded with the first value.

    Within a block of rows, the mean is a weighted running sum plus a share of the value carried into the block;
    the carried value follows from the ends of the few blocks before it.
    """
    alpha = 2.0 / (terms + 1)
    keep = 1 - alpha
    by_date = Window.partitionBy("instrument_id").orderBy("date")
    in_block = Window.partitionBy("instrument_id", "_block").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    before = by_date.rowsBetween(Window.unboundedPreceding, -1)
    row = F.row_number().over(by_date) - 1
    part = F.when(F.col("_row") == 0, F.col(value)).otherwise(F.col(value) * alpha)
    rows = (rows.withColumn("_row", row).withColumn("_block", F.floor(F.col("_row") / EMA_BLOCK))
            .withColumn("_place", F.col("_row") % EMA_BLOCK))
    rows = rows.withColumn("_own", F.sum(part * F.pow(F.lit(keep), -F.col("_place"))).over(in_block) * F.pow(F.lit(keep), F.col("_place")))
    ends = F.collect_list(F.when(F.col("_place") == EMA_BLOCK - 1, F.col("_own"))).over(before)
    carried = F.aggregate(ends, F.lit(0.0), lambda total, end: total * keep ** EMA_BLOCK + end)
    return (rows.withColumn(name, F.col("_own") + carried * F.pow(F.lit(keep), F.col("_place") + 1))
            .drop("_row", "_block", "_place", "_own"))


def technical_indicators(prices: DataFrame) -> DataFrame:
    """Textbook daily indicators over valid closes (rows, not calendar days).

    SMA 50/200, RSI 14 with simple means, MACD (EMA12 - EMA26) with an EMA9
    signal, and 20-row Bollinger bands with the population deviation.  All
    windows lie within an instrument; more prices make more tasks, not larger ones.
    """
    w = Window.partitionBy("instrument_id").orderBy("date")
    base = valid_closes(prices).select("instrument_id", "date", F.col("close").cast("double").alias("c"))
    base = base.repartition(-(-base.count() // TASK_ROWS) or 1, "instrument_id")
    cc = F.col("c")

    def sma(n):
        frame = w.rowsBetween(-(n - 1), 0)
        return F.when(F.count(cc).over(frame) == n, F.avg(cc).over(frame))

    step = base.withColumn("d", cc - F.lag(cc).over(w))
    step = exponential_mean(exponential_mean(step, "c", 12, "e12"), "c", 26, "e26")
    step = exponential_mean(step.withColumn("macd", F.col("e12") - F.col("e26")), "macd", 9, "macd_signal")
    f14 = w.rowsBetween(-13, 0)
    gain = F.avg(F.greatest(F.col("d"), F.lit(0.0))).over(f14)
    loss = F.avg(F.greatest(-F.col("d"), F.lit(0.0))).over(f14)
    ready = F.count("d").over(f14) == 14
    rsi = (F.when(ready & (loss == 0) & (gain > 0), F.lit(100.0))
           .when(ready & (loss > 0), 100 - 100 / (1 + gain / loss)))
    f20 = w.rowsBetween(-19, 0)
    mid = F.avg(cc).over(f20)
    sd = F.stddev_pop(cc).over(f20)
    full20 = F.count(cc).over(f20) == 20
    return step.select("instrument_id", "date", sma(50).alias("sma_50"), sma(200).alias("sma_200"),
                       rsi.alias("rsi_14"), "macd", "macd_signal",
                       F.when(full20, mid + 2 * sd).alias("bb_upper"), F.when(full20, mid - 2 * sd).alias("bb_lower"))


def feature_matrix(monthly: DataFrame, asof: DataFrame, month_price: DataFrame, size: DataFrame,
                   long_term: DataFrame, dimension: DataFrame, fundamental_features: list[str]) -> DataFrame:
    """One row per instrument-month: keys, names, labels, ``report_year`` and the 73 features."""
    keys = ["instrument_id", "year", "month"]
    m = monthly.select(*keys, "month_end_date", "month_end_price", "next_month_return",
                       "market_median_monthly_return", "next_month_excess_return")
    a = asof.select(*keys, "report_year", *fundamental_features, *YIELD_FEATURES, *ASSET_QUALITY_FEATURES)
    mp = month_price.select(*keys, *PRICE_INDICATORS)
    s = size.select(*keys, *HOLDINGS_FEATURES, *NORMALISED_FEATURES, "log_market_cap")
    lt = long_term.select(*keys, *LONG_TERM_FEATURES)
    names = dimension.select("instrument_id", F.col("name").alias("company_name"), "sector")
    # Each of these has a row per instrument and month; stored, repeated values make them look small enough to broadcast.
    j = m
    for part in (a, mp, s, lt):
        j = j.join(part.hint("merge"), keys, "left")
    j = j.join(names, "instrument_id", "left")
    feats = model_features(fundamental_features)
    return j.select(*keys, "company_name", "sector", "month_end_date", "month_end_price", "report_year",
                    "next_month_return", "market_median_monthly_return", "next_month_excess_return",
                    *feats)


def labelled_rows(matrix: DataFrame) -> DataFrame:
    """Rows with a matched report and a known excess return, index names removed."""
    return (matrix.filter(F.col("report_year").isNotNull() & F.col("next_month_excess_return").isNotNull())
            .filter(~name_is_index("company_name")))


def live_universe(matrix: DataFrame, days: int = 10) -> DataFrame:
    """Stocks eligible for the live prediction.

    Unlabelled rows with a matched report, index names dropped, only the
    greatest (year, month), and only rows priced within ``days`` of the
    freshest row (exactly ``days`` stays).
    """
    cand = (matrix.filter(F.col("report_year").isNotNull() & F.col("next_month_excess_return").isNull())
            .filter(~name_is_index("company_name")))
    latest = cand.agg(F.max(F.struct("year", "month")).alias("_m"))
    cand = cand.join(F.broadcast(latest), F.struct("year", "month") == F.col("_m")).drop("_m")
    fresh = cand.agg(F.max("month_end_date").alias("_d"))
    out = cand.join(F.broadcast(fresh), F.datediff(F.col("_d"), F.col("month_end_date")) <= days).drop("_d")
    return out


def annual_training_view(fund: DataFrame, annual_targets: DataFrame, pre_report: DataFrame,
                         holdings: DataFrame) -> DataFrame:
    """Annual rows with their labels, pre-report behaviour and same-year holdings (left joins)."""
    a = annual(fund).drop("period")
    pr = (pre_report.filter(F.col("report_period") == 5)
          .withColumnRenamed("report_year", "year").drop("report_period"))
    return (a.join(annual_targets, ["instrument_id", "year"], "left")
            .join(pr, ["instrument_id", "year"], "left")
            .join(holdings, ["instrument_id", "year"], "left"))
