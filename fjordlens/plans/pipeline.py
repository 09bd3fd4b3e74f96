"""Wiring of the curated transform: each stage is built once per job.

``Curated`` holds the lazily built DataFrame of every curated table for one
data folder.  A job that needs several tables takes them from the same
object, so shared stages are the same plan nodes and Spark can reuse their
exchanges instead of recomputing them.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fjordlens.plans import events, features, holdings, prices, reference_data, targets
from fjordlens.operators.materialize import materialize
from fjordlens.sources.tables import Store


# The curated tables and what identifies a row of each.
TABLES = {
    "fundamentals": ["instrument_id", "year", "period"],
    "prices": ["instrument_id", "date"],
    "annual_targets": ["instrument_id", "year"],
    "pre_report": ["instrument_id", "report_year", "report_period"],
    "holdings": ["instrument_id", "year"],
    "monthly_targets": ["instrument_id", "year", "month"],
    "monthly_price": ["instrument_id", "year", "month"],
}


def write_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a curated table under its name, prices partitioned by year, and return it as stored."""
    path, spark = f"{folder}/{name}", df.sparkSession
    if name == "prices":
        df.withColumn("year", F.year("date")).write.mode("errorifexists").partitionBy("year").parquet(path)
    else:
        df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).select(df.columns)


class Curated:
    """The seven curated tables (and their building blocks) of one store.

    ``tables_dir`` names a folder in which the tables that a job builds are kept under their names.
    ``stored_dir`` names one that holds all seven already: they are then read instead of being built from
    the raw responses.
    """

    def __init__(self, store: Store, instruments: list[int] | None = None, reuse: bool = True,
                 tables_dir: str | None = None, stored_dir: str | None = None):
        self.store = store
        # Stages read by several later stages are materialised once (see
        # ``operators.materialize``); this keeps every later plan small.
        self.reuse = reuse
        # Optional restriction to chosen instruments.  It is applied to the
        # outputs, after market medians are taken over all instruments.
        self.instruments = instruments
        self.tables_dir = tables_dir
        if stored_dir:
            for name in TABLES:
                stored = store.spark.read.parquet(f"{stored_dir}/{name}")
                self.__dict__[name] = stored.drop("year") if name == "prices" else stored

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str, instruments: list[int] | None = None,
             reuse: bool = True, tables_dir: str | None = None, stored_dir: str | None = None) -> "Curated":
        return cls(Store(spark, data_dir), instruments, reuse, tables_dir, stored_dir)

    def refresh(self, stored: "Curated", since: Column, folder: str) -> "Curated":
        """These tables brought up to date from ``stored``, which was built from the responses before ``since``.

        Only newer price responses are parsed and merged into the stored prices; what follows from several tables is
        built again, because one new price can move a whole market's median.
        """
        fresh = Curated(self.store, tables_dir=folder)
        new = self.raw.filter(F.col("fetch_timestamp") >= since)
        fresh.__dict__["prices"] = write_table(prices.refreshed_prices(stored.prices, new), folder, "prices")
        return fresh

    def _keep(self, df: DataFrame, name: str | None = None) -> DataFrame:
        if name and self.tables_dir:
            return write_table(df, self.tables_dir, name)
        return materialize(df) if self.reuse else df

    def _together(self, *names: str) -> None:
        """Build tables that don't need each other at the same time; one alone often leaves most of a cluster idle."""
        missing = [name for name in names if name not in self.__dict__]
        if self.reuse and len(missing) > 1:
            self.raw, self.store.kpi_catalog  # read once for all
            with ThreadPoolExecutor(len(missing)) as pool:
                list(pool.map(lambda name: getattr(self, name), missing))

    @property
    def raw(self) -> DataFrame:
        return self.store.raw

    def scoped(self, df: DataFrame) -> DataFrame:
        if self.instruments is None:
            return df
        return df.filter(F.col("instrument_id").isin(self.instruments))

    @cached_property
    def dimension(self) -> DataFrame:
        return self._keep(reference_data.instrument_dimension(self.raw))

    @cached_property
    def kpi_long(self) -> DataFrame:
        return reference_data.kpi_long(self.raw)

    @cached_property
    def fundamentals(self) -> DataFrame:
        return self._keep(reference_data.fundamentals(self.kpi_long, self.store.kpi_catalog, self.dimension), "fundamentals")

    def fundamentals_latest(self) -> DataFrame:
        return reference_data.fundamentals(self.kpi_long, self.store.kpi_catalog, self.dimension, mode="latest")

    @cached_property
    def prices(self) -> DataFrame:
        return self._keep(prices.curated_prices(self.raw), "prices")

    @cached_property
    def dividend_targets(self) -> DataFrame:
        return targets.dividend_targets(self.fundamentals)

    @cached_property
    def return_targets(self) -> DataFrame:
        return targets.return_targets(self.prices)

    @cached_property
    def annual_targets(self) -> DataFrame:
        return self._keep(targets.annual_targets(self.dividend_targets, self.return_targets), "annual_targets")

    @cached_property
    def report_dates(self) -> DataFrame:
        return events.report_dates(self.raw)

    @cached_property
    def pre_report(self) -> DataFrame:
        return self._keep(events.pre_report_features(self.report_dates, self.prices), "pre_report")

    @cached_property
    def insider_trades(self) -> DataFrame:
        return holdings.insider_trades(self.raw)

    @cached_property
    def buyback_events(self) -> DataFrame:
        return holdings.buyback_events(self.raw)

    @cached_property
    def holdings(self) -> DataFrame:
        return self._keep(holdings.holdings_yearly(self.insider_trades, self.buyback_events), "holdings")

    @cached_property
    def month_ends(self) -> DataFrame:
        return prices.month_end_prices(self.prices)

    @cached_property
    def publication_dates(self) -> DataFrame:
        return targets.publication_dates(self.fundamentals, self.pre_report)

    @cached_property
    def dividend_asof(self) -> DataFrame:
        return targets.dividend_asof(self.month_ends, self.fundamentals, self.publication_dates)

    @cached_property
    def monthly_targets(self) -> DataFrame:
        return self._keep(targets.monthly_targets(self.month_ends, self.dividend_asof), "monthly_targets")

    @cached_property
    def monthly_price(self) -> DataFrame:
        return self._keep(events.monthly_price_features(self.monthly_targets, self.prices), "monthly_price")

    @cached_property
    def yield_history(self) -> DataFrame:
        return features.dividend_yield_history(self.fundamentals)

    @cached_property
    def asset_quality(self) -> DataFrame:
        return features.asset_quality_features(self.fundamentals)

    @cached_property
    def fundamentals_asof(self) -> DataFrame:
        carry = list(dict.fromkeys(self.store.feature_kpis + features.SIZE_INPUTS))
        per_report = self.yield_history.join(self.asset_quality, ["instrument_id", "year"], "full")
        return self._keep(features.fundamentals_asof_monthly(self.monthly_targets, self.fundamentals,
                                                             self.publication_dates, carry, per_report))

    @cached_property
    def long_term(self) -> DataFrame:
        return features.long_term_price_features(self.monthly_targets)

    @cached_property
    def size_holdings(self) -> DataFrame:
        return features.size_and_holdings_features(self.monthly_targets, self.fundamentals_asof, self.holdings)

    @cached_property
    def matrix(self) -> DataFrame:
        self._together("pre_report", "fundamentals", "holdings")
        self.monthly_targets  # both of the next need it
        self._together("fundamentals_asof", "monthly_price")
        return self._keep(features.feature_matrix(self.monthly_targets, self.fundamentals_asof, self.monthly_price,
                                                  self.size_holdings, self.long_term, self.dimension,
                                                  self.store.feature_kpis))

    @cached_property
    def labelled(self) -> DataFrame:
        """The training rows with all model features."""
        return features.labelled_rows(self.matrix)

    @cached_property
    def labels(self) -> DataFrame:
        """The same rows without features, for folds and portfolios."""
        self._together("pre_report", "fundamentals")
        reports = features.fundamentals_asof_monthly(self.monthly_targets, self.fundamentals, self.publication_dates, [])
        names = self.dimension.select("instrument_id", F.col("name").alias("company_name"))
        return self._keep(features.labelled_rows(
            self.monthly_targets.join(reports.hint("merge"), ["instrument_id", "year", "month"], "left").join(names, "instrument_id", "left")))

    def live(self, days: int = 10) -> DataFrame:
        return features.live_universe(self.matrix, days)

    def tables(self) -> dict[str, DataFrame]:
        """The seven curated tables, restricted to the chosen instruments if any."""
        self._together("pre_report", "fundamentals", "holdings")
        return {name: self.scoped(getattr(self, name)) for name in TABLES}
