"""Portfolio analytics over ranked monthly picks.

Tables are long and keyed by (portfolio, ticker, period) so several pick sets
and benchmark indexes share one job.  Per-month and per-year tables are
small (bounded by the calendar); the per-stock work (ranking, pick changes,
holding spells, cost turnover) is partitioned by month or by instrument.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fjordlens.functions.columns import epoch_millis_to_utc_date
from fjordlens.operators.latest import latest_row
from fjordlens.operators.materialize import materialize
from fjordlens.operators.ranking import rank_by_score
from fjordlens.sources import payloads as P

PORTFOLIOS = ["top_n", "top_30", "top_decile"]


def standin_score(instrument="instrument_id", year="year", month="month"):
    """Deterministic stand-in score that uses no future data (and has ties)."""
    return ((F.col(instrument).cast("long") * 37 + (F.col(year) * 12 + F.col(month)) * 11) % 50) / 50.0


def rank_picks(scored: DataFrame, n: int = 20) -> DataFrame:
    """Rank 1..m by descending score within each month (ties: smaller id) and mark the pick sets.

    The top decile is ``rank <= max(1, floor(m / 10))``.
    """
    return (rank_by_score(scored, ["year", "month"], "instrument_id")
            .withColumn("top_n", F.col("rank") <= n)
            .withColumn("top_30", F.col("rank") <= 30)
            .withColumn("top_decile", F.col("rank") <= F.greatest(F.lit(1), F.floor(F.col("group_rows") / 10)))
            .drop("group_rows"))


def index_monthly_returns(raw: DataFrame) -> DataFrame:
    """Monthly % returns of each index from its newest landed bar series (last bar of a month wins)."""
    snaps = P.index_snapshots(raw)
    newest = latest_row(snaps, ["ticker"], ["fetch_timestamp", "id"])
    bars = newest.select("ticker", F.explode("bars").alias("b")).filter(
        F.col("b.timestamp").isNotNull() & F.col("b.close").isNotNull())
    bars = bars.select("ticker", F.col("b.timestamp").alias("ts"), F.col("b.close").cast("double").alias("close"))
    w = Window.partitionBy("ticker").orderBy("ts")
    prev = F.lag("close").over(w)
    day = epoch_millis_to_utc_date(F.col("ts"))
    r = bars.select("ticker", "ts", F.year(day).alias("year"), F.month(day).alias("month"),
                    F.when(prev != 0, (F.col("close") / prev - 1) * 100).alias("return_pct"),
                    prev.isNotNull().alias("_has_prev"))
    r = r.filter("_has_prev")
    return (r.groupBy("ticker", "year", "month").agg(F.max_by("return_pct", "ts").alias("return_pct")))


def _next_month(df: DataFrame, offset: int) -> DataFrame:
    idx = F.col("year") * 12 + (F.col("month") - 1) + offset
    return df.withColumn("_iy", F.floor(idx / 12).cast("int")).withColumn("_im", (idx % 12 + 1).cast("int"))


def portfolio_monthly_returns(picks: DataFrame, index_returns: DataFrame, tickers: list[str],
                              offset: int = 1) -> DataFrame:
    """Equal-weight return and excess of each pick set per month, beside the median and each index.

    Each portfolio-month appears once per ticker and once with ticker NULL;
    the index return is the one of the month ``offset`` months later.
    """
    sets = F.array(*[F.struct(F.lit(p).alias("portfolio"), F.col(p).alias("picked")) for p in PORTFOLIOS])
    long = picks.select("year", "month", "next_month_return", "next_month_excess_return",
                        "market_median_monthly_return", F.inline(sets)).filter("picked")
    monthly = long.groupBy("year", "month", "portfolio").agg(
        F.count("*").alias("n_picks"),
        F.avg(F.col("next_month_return").cast("double")).alias("portfolio_return"),
        F.avg(F.col("next_month_excess_return").cast("double")).alias("excess"),
        F.max(F.col("market_median_monthly_return").cast("double")).alias("median_return"))
    ticks = F.array(F.lit(None).cast("string"), *[F.lit(t) for t in tickers])
    rows = _next_month(monthly.withColumn("ticker", F.explode(ticks)), offset)
    ir = index_returns.select(F.col("ticker").alias("_t"), F.col("year").alias("_ry"),
                              F.col("month").alias("_rm"), "return_pct")
    j = rows.join(F.broadcast(ir), (F.col("ticker") == F.col("_t")) & (F.col("_iy") == F.col("_ry"))
                  & (F.col("_im") == F.col("_rm")), "left")
    return j.select("year", "month", "portfolio", "ticker", "n_picks", "portfolio_return", "excess",
                    "median_return", F.col("return_pct").alias("index_return"))


def compound(c) -> F.Column:
    """``(product(1 + r / 100) - 1) * 100`` over non-null values; NULL when all are NULL."""
    r = F.col(c)
    return F.when(F.count(r) > 0, (F.product(1 + r / 100) - 1) * 100)


def portfolio_yearly(monthly: DataFrame) -> DataFrame:
    """Calendar-year compounded returns; excess is the difference of compounded returns."""
    y = monthly.groupBy("year", "portfolio", "ticker").agg(
        F.count("*").alias("n_months"), compound("portfolio_return").alias("portfolio_return"),
        compound("median_return").alias("median_return"), compound("index_return").alias("index_return"))
    return y.select("year", "portfolio", "ticker", "n_months", "portfolio_return", "median_return", "index_return",
                    (F.col("portfolio_return") - F.col("median_return")).alias("excess_vs_median"),
                    (F.col("portfolio_return") - F.col("index_return")).alias("excess_vs_index"))


def cumulative_growth(yearly: DataFrame) -> DataFrame:
    """Value of 100 invested at the start, year by year; a NULL year counts as flat."""
    w = (Window.partitionBy("portfolio", "ticker").orderBy("year")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))

    def value(c):
        return 100 * F.product(F.coalesce(1 + F.col(c) / 100, F.lit(1.0))).over(w)

    return yearly.select("year", "portfolio", "ticker", value("portfolio_return").alias("portfolio_value"),
                         value("median_return").alias("median_value"), value("index_return").alias("index_value"))


def backtest_summary(yearly: DataFrame, growth: DataFrame) -> DataFrame:
    """Headline figures per portfolio and ticker."""
    j = yearly.join(growth.select("year", "portfolio", "ticker", "portfolio_value"),
                    [yearly["year"] == growth["year"], yearly["portfolio"].eqNullSafe(growth["portfolio"]),
                     yearly["ticker"].eqNullSafe(growth["ticker"])], "left").select(
        yearly["*"], growth["portfolio_value"])
    return j.groupBy("portfolio", "ticker").agg(
        F.count("*").alias("n_years"), F.sum("n_months").alias("n_months"),
        F.avg("portfolio_return").alias("mean_return"), F.avg("excess_vs_median").alias("mean_excess_vs_median"),
        F.max_by("portfolio_value", "year").alias("final_value"),
        F.count_if(F.col("portfolio_return") > F.col("median_return")).alias("years_beating_median"),
        F.count_if(F.col("portfolio_return") > F.col("index_return")).alias("years_beating_index"))


def beat_table(yearly: DataFrame) -> DataFrame:
    """YES / no / N/A per year for each portfolio against each index, and YES / no against the median."""
    p, i, m = F.col("portfolio_return"), F.col("index_return"), F.col("median_return")
    return yearly.select("year", "portfolio", "ticker",
                         F.when(i.isNull(), "N/A").when(p > i, "YES").otherwise("no").alias("beat_index"),
                         F.when(p > m, "YES").otherwise("no").alias("beat_median"))


def tested_months(picks: DataFrame) -> DataFrame:
    """Tested months numbered 1.. in order (a small calendar table)."""
    months = picks.select("year", "month").distinct()
    return months.withColumn("seq", F.row_number().over(Window.orderBy("year", "month")))


def numbered_picks(picks: DataFrame, months: DataFrame, flag: str = "top_n") -> DataFrame:
    return (picks.filter(F.col(flag))
            .join(F.broadcast(months), ["year", "month"])
            .select("instrument_id", "year", "month", "seq", "month_end_price", "next_month_return"))


def pick_changes(picks: DataFrame, months: DataFrame) -> DataFrame:
    """BUY for entrants and SELL for leavers against the previous tested month."""
    cur = numbered_picks(picks, months).select("instrument_id", "seq")
    prev = cur.select("instrument_id", (F.col("seq") + 1).alias("seq"))
    last = months.agg(F.max("seq")).first()[0] or 0
    j = (cur.withColumn("_now", F.lit(True))
         .join(prev.withColumn("_before", F.lit(True)), ["instrument_id", "seq"], "full")
         .filter(F.col("seq") <= last))
    action = F.when(F.col("_now") & F.col("_before").isNull(), "BUY").when(
        F.col("_now").isNull() & F.col("_before"), "SELL")
    out = j.select("instrument_id", "seq", action.alias("action")).filter(F.col("action").isNotNull())
    return out.join(F.broadcast(months), "seq").select("year", "month", "instrument_id", "action")


def holding_spells(picks: DataFrame, months: DataFrame) -> DataFrame:
    """Maximal runs of consecutive tested months in the pick set (gaps and islands)."""
    p = numbered_picks(picks, months)
    island = F.col("seq") - F.row_number().over(Window.partitionBy("instrument_id").orderBy("seq"))
    p = p.withColumn("_island", island)
    g = 1 + F.coalesce(F.col("next_month_return").cast("double"), F.lit(0.0)) / 100
    spells = p.groupBy("instrument_id", "_island").agg(
        F.min_by(F.struct("year", "month"), "seq").alias("_start"),
        F.max_by(F.struct("year", "month"), "seq").alias("_end"),
        F.count("*").cast("int").alias("n_months"),
        F.min_by(F.col("month_end_price").cast("double"), "seq").alias("entry_price"),
        F.product(g).alias("_growth"))
    return spells.select("instrument_id", F.col("_start.year").alias("start_year"),
                         F.col("_start.month").alias("start_month"), F.col("_end.year").alias("end_year"),
                         F.col("_end.month").alias("end_month"), "n_months", "entry_price",
                         (F.col("entry_price") * F.col("_growth")).alias("exit_price"))


def net_of_cost_curve(picks: DataFrame, months: DataFrame, rate: float = 0.0015,
                      capital: float = 100000.0, flag: str = "top_n") -> DataFrame:
    """Equal-weight top-N account value after commissions on entry, swaps and rebalancing.

    Per month: ``gross`` = mean growth factor of the picks (a missing return
    counts as 0), ``entry`` = ``1 - c`` at the start and
    ``1 - s * (1 - (1 - c)^2)`` later with ``s`` the share of last month's
    picks that left, ``rebalance`` = ``1 - 2c * sum(max(0, g / sum g - 1 / n))``.
    """
    p = numbered_picks(picks, months, flag)
    g = p.withColumn("g", 1 + F.coalesce(F.col("next_month_return").cast("double"), F.lit(0.0)) / 100)
    per_month = g.groupBy("seq").agg(F.count("*").alias("n"), F.sum("g").alias("sum_g"))
    drift = (g.join(per_month, "seq")
             .groupBy("seq").agg(F.sum(F.greatest(F.lit(0.0), F.col("g") / F.col("sum_g") - 1 / F.col("n")))
                                 .alias("over")))
    prev = p.select("instrument_id", (F.col("seq") + 1).alias("seq"), F.lit(True).alias("_was"))
    left = (prev.join(p.select("instrument_id", "seq", F.lit(True).alias("_is")), ["instrument_id", "seq"], "left")
            .groupBy("seq").agg(F.count("*").alias("prev_n"), F.count_if(F.col("_is").isNull()).alias("left_n")))
    m = (months.join(per_month, "seq").join(drift, "seq").join(left, "seq", "left"))
    c = float(rate)
    s = F.coalesce(F.col("left_n") / F.col("prev_n"), F.lit(0.0))
    entry = F.when(F.col("seq") == F.lit(1), F.lit(1 - c)).otherwise(1 - s * (1 - (1 - c) ** 2))
    m = m.select("year", "month", "seq", (F.col("sum_g") / F.col("n")).alias("gross_factor"),
                 entry.alias("entry"), (1 - 2 * c * F.col("over")).alias("rebalance"))
    w = Window.orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # one row per month
    m = m.withColumn("value", F.lit(capital) * F.product(F.col("entry") * F.col("gross_factor")
                                                           * F.col("rebalance")).over(w))
    before = F.coalesce(F.lag("value").over(Window.orderBy("seq")), F.lit(capital)) * F.col("gross_factor")
    return m.select("year", "month", "gross_factor", "value", (before - F.col("value")).alias("commission"))


def benchmark_curve(months: DataFrame, index_returns: DataFrame, tickers: list[str], rate: float = 0.0015,
                    capital: float = 100000.0, offset: int = 1) -> DataFrame:
    """Buy-and-hold value of each index over the tested months after one entry commission."""
    rows = _next_month(months.withColumn("ticker", F.explode(F.array(*[F.lit(t) for t in tickers]))), offset)
    ir = index_returns.select(F.col("ticker").alias("_t"), F.col("year").alias("_ry"),
                              F.col("month").alias("_rm"), "return_pct")
    j = rows.join(F.broadcast(ir), (F.col("ticker") == F.col("_t")) & (F.col("_iy") == F.col("_ry"))
                  & (F.col("_im") == F.col("_rm")), "left")
    w = Window.partitionBy("ticker").orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    factor = 1 + F.coalesce(F.col("return_pct"), F.lit(0.0)) / 100
    return j.select("ticker", "year", "month",
                    (F.lit(capital * (1 - rate)) * F.product(factor).over(w)).alias("value"))


def curve_by_year(curve: DataFrame, bench: DataFrame, capital: float = 100000.0) -> DataFrame:
    """Yearly start and end values, return and commission of the net curve against each index curve."""
    wy = Window.orderBy("year")
    net = curve.groupBy("year").agg(F.max_by("value", "month").alias("end_value"),
                                    F.sum("commission").alias("commission"))
    net = net.withColumn("start_value", F.coalesce(F.lag("end_value").over(wy), F.lit(capital)))
    wt = Window.partitionBy("ticker").orderBy("year")
    b = bench.groupBy("ticker", "year").agg(F.max_by("value", "month").alias("_b_end"))
    b = b.withColumn("_b_start", F.coalesce(F.lag("_b_end").over(wt), F.lit(capital)))
    j = net.join(b, "year", "left")
    ret = (F.col("end_value") / F.col("start_value") - 1) * 100
    iret = (F.col("_b_end") / F.col("_b_start") - 1) * 100
    return j.select("year", "ticker", "start_value", "end_value", ret.alias("return_pct"), "commission",
                    iret.alias("index_return"), (ret - iret).alias("excess"), ((ret - iret) > 0).alias("beat"))


def reconcile_costs(yearly: DataFrame, by_year: DataFrame, curve: DataFrame, monthly: DataFrame,
                    capital: float = 100000.0, threshold: float = 5.0) -> DataFrame:
    """Net minus gross return split into commission drag and a residual, per year and in total."""
    gross = (yearly.filter((F.col("portfolio") == "top_n") & F.col("ticker").isNull())
             .select("year", F.col("portfolio_return").alias("gross")))
    net = by_year.groupBy("year").agg(F.first("return_pct").alias("net"), F.first("commission").alias("_c"))
    per_year = gross.join(net, "year", "inner").select(
        F.col("year").cast("int").alias("year"), "gross", "net", (-F.col("_c") / capital * 100).alias("drag"))
    top = monthly.filter((F.col("portfolio") == "top_n") & F.col("ticker").isNull())
    total_gross = top.agg(compound("portfolio_return").alias("gross"))
    total_net = curve.agg(((F.max_by("value", F.struct("year", "month")) / capital - 1) * 100).alias("net"),
                          (-F.sum("commission") / capital * 100).alias("drag"))
    none = F.lit(None).cast("double")
    total = (total_gross.select("gross", none.alias("net"), none.alias("drag"))
             .unionByName(total_net.select(none.alias("gross"), "net", "drag"))
             .agg(F.lit(None).cast("int").alias("year"), F.max("gross").alias("gross"),
                  F.max("net").alias("net"), F.max("drag").alias("drag")))
    both = per_year.unionByName(total)
    resid = F.col("net") - F.col("gross") - F.col("drag")
    return both.select("year", "gross", "net", "drag", resid.alias("residual"),
                       (F.abs(resid) > threshold).alias("flagged"))


def reconcile_monthly(curve: DataFrame, monthly: DataFrame, capital: float = 100000.0) -> DataFrame:
    """Net minus gross per tested month, marking the month with the largest absolute gap (earliest on ties)."""
    w = Window.orderBy("year", "month")
    net = curve.select("year", "month",
                       ((F.col("value") / F.coalesce(F.lag("value").over(w), F.lit(capital)) - 1) * 100).alias("net"))
    gross = (monthly.filter((F.col("portfolio") == "top_n") & F.col("ticker").isNull())
             .select("year", "month", F.col("portfolio_return").alias("gross")))
    j = net.join(gross, ["year", "month"], "left").withColumn("gap", F.col("net") - F.col("gross"))
    order = Window.orderBy(F.abs("gap").desc_nulls_last(), "year", "month")
    return j.withColumn("largest", F.row_number().over(order) == 1).select(
        "year", "month", "net", "gross", "gap", "largest")


def live_track_record(runs: DataFrame, ranked: DataFrame, returns: DataFrame, n: int = 20) -> DataFrame:
    """How the ``n`` best-ranked stocks of every predicted month turned out.

    ``runs`` has one row per live prediction, ``ranked`` the backtest's ranks and ``returns`` each stock's next-month
    return, its excess and the market median.  ``kept_picks`` counts picks that were also picks in the predicted month before.
    Months that the backtest doesn't rank have no picks and no figures.
    """
    order = Window.orderBy("year", "month")  # one row per month
    months = (runs.groupBy("year", "month").agg(F.count("*").alias("runs"), F.max("run_at").alias("last_run"))
              .withColumn("seq", F.row_number().over(order)))
    keys = ["instrument_id", "year", "month"]
    picks = materialize(ranked.filter(F.col("rank") <= n).select(*keys).join(returns.hint("merge"), keys)
                        .join(F.broadcast(months.select("year", "month", "seq")), ["year", "month"]))
    before = picks.select("instrument_id", (F.col("seq") + 1).alias("seq"), F.lit(1).alias("kept"))
    excess = F.col("next_month_excess_return")
    figures = picks.join(before, ["instrument_id", "seq"], "left").groupBy("seq").agg(
        F.count("*").alias("n_picks"), F.count("kept").alias("kept"), F.avg(F.col("next_month_return").cast("double")).alias("pick_return"),
        F.avg(excess.cast("double")).alias("excess_return"), F.avg((excess > 0).cast("double")).alias("hit_rate"),
        F.max("market_median_monthly_return").alias("median_return"))
    rows = months.join(figures, "seq", "left").withColumn("n_picks", F.coalesce("n_picks", F.lit(0)))
    both = (F.col("n_picks") > 0) & (F.lag("n_picks").over(order) > 0)
    return rows.select("year", "month", "runs", "last_run", "n_picks", F.when(both, F.col("kept")).alias("kept_picks"),
                       "pick_return", "excess_return", "hit_rate", "median_return")


def yearly_fold_metrics(metrics: DataFrame, folds: DataFrame) -> DataFrame:
    """Per test year: tested months, unweighted mean metrics and truncated mean train, test and decile sizes."""
    j = metrics.join(folds.select("test_year", "test_month", "train_rows", "test_rows"), ["test_year", "test_month"])
    decile = F.greatest(F.lit(1), F.floor(F.col("test_rows") / 10))
    return j.groupBy(F.col("test_year").alias("year")).agg(
        F.count("*").cast("int").alias("n_months"),
        *[F.avg(m).alias(f"mean_{m}") for m in ("accuracy", "precision", "recall", "f1", "auc")],
        F.floor(F.avg("train_rows")).cast("bigint").alias("avg_train_rows"),
        F.floor(F.avg("test_rows")).cast("bigint").alias("avg_test_rows"),
        F.floor(F.avg(decile)).cast("bigint").alias("avg_decile_size"))


def curve_summary(by_year: DataFrame, capital: float = 100000.0) -> DataFrame:
    """Per benchmark index: final net value, total return, commission (amount and share of capital), years ahead.

    Reads the yearly net-versus-index table, which repeats the net figures
    for each index, so every sum runs over one index's years.
    """
    agg = by_year.groupBy("ticker").agg(
        F.count("*").cast("int").alias("n_years"),
        F.max_by("end_value", "year").alias("final_value"),
        F.sum("commission").alias("commission"),
        F.count_if(F.col("beat")).cast("int").alias("years_ahead"))
    return agg.select("ticker", "n_years", "final_value",
                      ((F.col("final_value") / capital - 1) * 100).alias("total_return_pct"), "commission",
                      (F.col("commission") / capital * 100).alias("commission_pct_of_capital"), "years_ahead")


def compare_curves(a: DataFrame, b: DataFrame, name_a: str, name_b: str, capital: float = 100000.0) -> DataFrame:
    """Two account curves side by side per month and per year, with their return gap.

    ``grain`` is ``month`` or ``year``; a year row has a NULL month and
    compares year-end values.  Curves hold one row per month, so the
    month-ordered windows run over a calendar-sized table.
    """
    def monthly(c: DataFrame, tag: str) -> DataFrame:
        w = Window.orderBy("year", "month")
        prev = F.coalesce(F.lag("value").over(w), F.lit(capital))
        return c.select("year", "month", F.col("value").alias(f"{tag}_value"),
                        ((F.col("value") / prev - 1) * 100).alias(f"{tag}_return"))

    def yearly(c: DataFrame, tag: str) -> DataFrame:
        y = c.groupBy("year").agg(F.max_by("value", "month").alias("value"))
        prev = F.coalesce(F.lag("value").over(Window.orderBy("year")), F.lit(capital))
        return y.select("year", F.lit(None).cast("int").alias("month"), F.col("value").alias(f"{tag}_value"),
                        ((F.col("value") / prev - 1) * 100).alias(f"{tag}_return"))

    cols = [f"{name_a}_value", f"{name_b}_value", f"{name_a}_return", f"{name_b}_return"]
    gap = (F.col(f"{name_a}_return") - F.col(f"{name_b}_return")).alias("return_gap")
    m = monthly(a, name_a).join(monthly(b, name_b), ["year", "month"], "full")
    y = yearly(a, name_a).join(yearly(b, name_b).drop("month"), "year", "full")
    return (m.select(F.lit("month").alias("grain"), "year", "month", *cols, gap)
            .unionByName(y.select(F.lit("year").alias("grain"), "year", "month", *cols, gap)))
