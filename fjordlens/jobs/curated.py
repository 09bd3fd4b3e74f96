"""Jobs over the curated transform.  Each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fjordlens.plans import features, point_in_time, targets
from fjordlens.operators.merge import count_changes
from fjordlens.plans.pipeline import TABLES, Curated, write_table
from fjordlens.session import new_run_dir
from fjordlens.sources.tables import Store


def _written(spark: SparkSession, data_dir: str, output_dir: str | None) -> Curated:
    """Curated tables that are written under their names to ``output_dir``, by default a new shared folder."""
    return Curated.open(spark, data_dir, tables_dir=output_dir or new_run_dir(spark, "curated"))


def instrument_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed instruments with the Nordic-universe flag."""
    return Curated.open(spark, data_dir).dimension


def kpi_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """All KPI batch versions, one row per instrument, KPI, year, period and fetch."""
    return Curated.open(spark, data_dir).kpi_long


def fundamentals(spark: SparkSession, data_dir: str, mode: str = "max", output_dir: str | None = None) -> DataFrame:
    """Wide fundamentals table, one typed column per catalogue KPI."""
    c = _written(spark, data_dir, output_dir)
    return c.fundamentals if mode == "max" else c.fundamentals_latest()


def curated_prices(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Daily prices with the daily return."""
    return _written(spark, data_dir, output_dir).prices


def dividend_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return Curated.open(spark, data_dir).dividend_targets


def return_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return Curated.open(spark, data_dir).return_targets


def annual_targets(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    return _written(spark, data_dir, output_dir).annual_targets


def report_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return Curated.open(spark, data_dir).report_dates


def pre_report_features(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    return _written(spark, data_dir, output_dir).pre_report


def insider_trades(spark: SparkSession, data_dir: str, snapshots: str = "newest") -> DataFrame:
    from fjordlens.plans import holdings
    c = Curated.open(spark, data_dir)
    return c.insider_trades if snapshots == "newest" else holdings.insider_trades(c.raw, snapshots)


def buyback_events(spark: SparkSession, data_dir: str, snapshots: str = "newest") -> DataFrame:
    from fjordlens.plans import holdings
    c = Curated.open(spark, data_dir)
    return c.buyback_events if snapshots == "newest" else holdings.buyback_events(c.raw, snapshots)


def holdings_yearly(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    return _written(spark, data_dir, output_dir).holdings


def report_publication_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return Curated.open(spark, data_dir).publication_dates


def month_end_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return Curated.open(spark, data_dir).month_ends


def dividend_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    return Curated.open(spark, data_dir).dividend_asof


def monthly_targets(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    return _written(spark, data_dir, output_dir).monthly_targets


def monthly_price_features(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    return _written(spark, data_dir, output_dir).monthly_price


def approx_monthly_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly median of next-month returns from a mergeable quantile sketch."""
    c = Curated.open(spark, data_dir)
    return targets.approx_monthly_median(c.month_ends, c.dividend_asof)


def fundamentals_asof_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point-in-time fundamentals of each instrument-month."""
    c = Curated.open(spark, data_dir)
    cols = ["instrument_id", "year", "month", "report_year"] + list(dict.fromkeys(
        c.store.feature_kpis + ["num_shares"]))
    return c.fundamentals_asof.select(*cols)


def dividend_yield_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return Curated.open(spark, data_dir).yield_history


def long_term_price_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return Curated.open(spark, data_dir).long_term


def size_and_holdings_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return Curated.open(spark, data_dir).size_holdings


def asset_quality_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return Curated.open(spark, data_dir).asset_quality


def feature_matrix(spark: SparkSession, data_dir: str, curated_dir: str | None = None) -> DataFrame:
    """The monthly point-in-time matrix of 73 features with labels, from stored curated tables if given."""
    return Curated.open(spark, data_dir, stored_dir=curated_dir).matrix


def live_universe(spark: SparkSession, data_dir: str, days: int = 10) -> DataFrame:
    """Stocks eligible for the live prediction."""
    return Curated.open(spark, data_dir).live(days).select(
        "instrument_id", "year", "month", "month_end_date", "company_name")


def trend_features(spark: SparkSession, data_dir: str, cols: tuple[str, ...] = ("roe", "eps", "dividend_per_share")) -> DataFrame:
    from fjordlens.plans import features
    return features.trend_features(Curated.open(spark, data_dir).fundamentals, list(cols))


def peer_average(spark: SparkSession, data_dir: str, cols: tuple[str, ...] = ("roe", "pe_ratio")) -> DataFrame:
    from fjordlens.plans import features
    return features.peer_average(Curated.open(spark, data_dir).fundamentals, list(cols))


def technical_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    from fjordlens.plans import features
    return features.technical_indicators(Curated.open(spark, data_dir).prices)


def company_as_of(spark: SparkSession, data_dir: str, as_of: str = "2023-04-10") -> DataFrame:
    """What was known about every company on the day ``as_of``: price, annual report and holdings."""
    c = Curated.open(spark, data_dir)
    return point_in_time.company_as_of(F.lit(as_of).cast("date"), c.prices, c.fundamentals, c.report_dates, c.insider_trades,
                                       c.buyback_events, [row["column_name"] for row in c.store.kpi_catalog])


def lookahead_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months whose figures or dividend come from a report that wasn't published yet."""
    c = Curated.open(spark, data_dir)
    used = features.fundamentals_asof_monthly(c.monthly_targets, c.fundamentals, c.publication_dates, [])
    return point_in_time.lookahead_audit(used, c.dividend_asof, c.month_ends, c.publication_dates, c.report_dates)


def curated_refresh(spark: SparkSession, data_dir: str, instruments: list[int] | None = None,
                    output_dir: str | None = None) -> DataFrame:
    """Rebuild all seven curated tables from the stored responses into a new folder.

    With ``instruments`` only their rows are written; market medians are
    still taken over every instrument.  Returns one row per written table.
    """
    out = output_dir or new_run_dir(spark, "curated")
    tables = Curated.open(spark, data_dir, instruments).tables()
    parts = [write_table(df, out, name).agg(F.lit(name).alias("table_name"), F.lit(f"{out}/{name}").alias("path"),
                                            F.count("*").alias("rows")) for name, df in tables.items()]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def incremental_refresh(spark: SparkSession, data_dir: str, since: str = "2024-07-01T00:00:00Z", stored_dir: str | None = None,
                        output_dir: str | None = None) -> DataFrame:
    """Bring stored curated tables up to date with the responses fetched from ``since`` on, and count what changed.

    ``stored_dir`` holds the seven tables built from the earlier responses; without it they are built first.  The updated
    tables go to ``output_dir``.  Returns the inserted, updated, removed and unchanged rows of each table.
    """
    moment = F.lit(since).cast("timestamp")
    current = Curated.open(spark, data_dir)
    if stored_dir is None:
        stored_dir = new_run_dir(spark, "curated")
        earlier = Store(spark, data_dir, raw=current.raw.filter(F.col("fetch_timestamp") < moment))
        Curated(earlier, tables_dir=stored_dir).tables()
    stored = Curated.open(spark, data_dir, stored_dir=stored_dir)
    fresh = current.refresh(stored, moment, output_dir or new_run_dir(spark, "curated"))
    before, after = stored.tables(), fresh.tables()
    changes = [count_changes(before[name], after[name], keys, ignore=("fetch_date",)).select(F.lit(name).alias("table_name"), "*")
               for name, keys in TABLES.items()]
    return reduce(DataFrame.unionByName, changes)
