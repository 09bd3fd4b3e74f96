"""Jobs of the model and portfolio layer.  Each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fjordlens.catalog import HOLDINGS_FEATURES, PRICE_INDICATORS, model_features
from fjordlens.plans import account
from fjordlens.plans import features as feat
from fjordlens.plans import model as M
from fjordlens.plans import portfolio as PF
from fjordlens.plans import predictions
from fjordlens.plans.pipeline import Curated
from fjordlens.operators.materialize import materialize
from fjordlens.session import new_run_dir, path_exists
from fjordlens.sources.tables import Store

CAPITAL = 100000.0
RATE = 0.0015


class Backtest:
    """The labelled rows, their folds and the ranking of one data folder.

    Stocks are ranked by ``scores`` (of each instrument and month) or, without them, by the stand-in score.
    With ``curated_dir``, the curated tables stored there are read instead of being built.  ``responses`` replaces the
    folder's own.
    """

    def __init__(self, spark: SparkSession, data_dir: str, min_train: int = 36, min_test: int = 5, n: int = 20,
                 curated_dir: str | None = None, scores: DataFrame | None = None, responses: DataFrame | None = None):
        self.scores = scores
        self.c = Curated(Store(spark, data_dir, raw=responses), stored_dir=curated_dir)
        self.spark = spark
        self.min_train, self.min_test = min_train, min_test
        self.n = n
        self._picks = None
        self._index = None

    @property
    def labels(self) -> DataFrame:
        return self.c.labels

    @cached_property
    def folds(self) -> DataFrame:
        return M.fold_plan(self.labels, self.min_train, self.min_test)

    @property
    def features(self) -> list[str]:
        return model_features(self.c.store.feature_kpis)

    def test_rows(self) -> DataFrame:
        f = F.broadcast(self.folds.select(F.col("test_year").alias("year"), F.col("test_month").alias("month")))
        return self.labels.join(f, ["year", "month"], "left_semi")

    def picks(self) -> DataFrame:
        if self._picks is None:
            scored = self.test_rows()
            if self.scores is None:
                scored = scored.withColumn("score", PF.standin_score())
            else:
                keys = ["instrument_id", "year", "month"]
                scored = scored.join(self.scores.select(*keys, "score").hint("merge"), keys)
            self._picks = materialize(PF.rank_picks(scored, self.n))
        return self._picks

    def index_returns(self) -> DataFrame:
        if self._index is None:
            self._index = materialize(PF.index_monthly_returns(self.c.raw))
        return self._index

    def tickers(self) -> list[str]:
        # A handful of benchmark indexes; the list fixes the report's columns.
        return sorted(r[0] for r in self.index_returns().select("ticker").distinct().collect())

    def monthly(self) -> DataFrame:
        return PF.portfolio_monthly_returns(self.picks(), self.index_returns(), self.tickers())

    def yearly(self) -> DataFrame:
        return PF.portfolio_yearly(self.monthly())

    def months(self) -> DataFrame:
        return PF.tested_months(self.picks())

    def curve(self) -> DataFrame:
        return PF.net_of_cost_curve(self.picks(), self.months(), RATE, CAPITAL)

    def bench(self) -> DataFrame:
        return PF.benchmark_curve(self.months(), self.index_returns(), self.tickers(), RATE, CAPITAL)


# --- folds and metrics ---------------------------------------------------------------

def fold_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return Backtest(spark, data_dir).folds.drop("seq")


def fold_fill_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training medians, means and scales of the 34 catalogue features for every fold."""
    b = Backtest(spark, data_dir)
    return M.fold_fill_values(b.c.labelled, b.folds, b.c.store.feature_kpis)


def fold_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classification metrics per fold for the deterministic stand-in score."""
    return _standin_fold_metrics(Backtest(spark, data_dir))


def yearly_fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per test year of the stand-in ranking: months tested, mean fold metrics and typical fold sizes."""
    b = Backtest(spark, data_dir)
    return PF.yearly_fold_metrics(_standin_fold_metrics(b), b.folds)


def _standin_fold_metrics(b: Backtest) -> DataFrame:
    scored = b.test_rows().select(
        F.col("year").alias("test_year"), F.col("month").alias("test_month"),
        PF.standin_score().alias("score"),
        (F.col("next_month_excess_return") > 0).cast("int").alias("label"))
    scored = scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
    return M.classification_metrics(scored, ["test_year", "test_month"])


# Output folders of the walk-forward runs of this application, by input snapshot and settings.
_BACKTEST_RUNS: dict[tuple, dict[str, str]] = {}


def backtest_outputs(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                     min_train: int = 36, min_test: int = 5, backtest: Backtest | None = None) -> dict[str, str]:
    """Run the walk-forward forests once per input snapshot; return the scores, metrics and importances folders.

    The forests are the expensive part of every backtest report.  Reports
    that read the same input files with the same settings in one application
    share one run's written outputs; input files with another name, size or
    modification time start a new run.  ``backtest`` lends the tables that a
    caller has built from the same input.
    """
    files = [spark.read.parquet(f"{data_dir}/{name}.parquet").select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
        for name in ("api_responses", "kpi_catalog")]
    inputs = tuple(sorted(tuple(row) for row in files[0].union(files[1]).collect()))
    key = (inputs, min_train, min_test, tuple(sorted(M.FOREST.items())))
    if output_dir is None and key in _BACKTEST_RUNS:
        return _BACKTEST_RUNS[key]
    b = backtest or Backtest(spark, data_dir, min_train, min_test)
    out = output_dir or new_run_dir(spark, "backtest")
    paths = M.walk_forward(b.c.labelled, b.features, out, min_train, min_test)
    _BACKTEST_RUNS[key] = paths
    return paths


def walk_forward_backtest(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                          backtest: Backtest | None = None) -> DataFrame:
    """Forest per fold on the 73-feature matrix; scores, fold metrics and importances go to ``output_dir``."""
    paths = backtest_outputs(spark, data_dir, output_dir, backtest=backtest)
    return M.backtest_scores(spark, paths["scores"])


def forest_fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, precision, recall, F1 and AUC of the walk-forward forests, one row per fold with its size."""
    b = Backtest(spark, data_dir)
    paths = backtest_outputs(spark, data_dir, backtest=b)
    keys = ["test_year", "test_month"]
    positives = spark.read.parquet(paths["scores"]).groupBy(*keys).agg(F.count_if(F.col("label") == 1).alias("positives"))
    return (b.folds.join(positives, keys).join(spark.read.parquet(paths["fold_metrics"]), keys)
            .select(*keys, "train_rows", "test_rows", "positives", "accuracy", "precision", "recall", "f1", "auc"))


def top_features_by_year(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The walk-forward forests' most important features in each test year."""
    paths = backtest_outputs(spark, data_dir)
    return M.top_features_by_year(spark.read.parquet(paths["importances"]), k)


def importance_stability(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Feature importance of the walk-forward forests, averaged per year and across years."""
    paths = backtest_outputs(spark, data_dir, output_dir)
    return M.importance_stability(spark.read.parquet(paths["importances"]))


def live_run(b: Backtest, output_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Train on all labelled rows, rank the live month and store the run; returns its picks and its top features.

    A run adds its rows to ``picks``, ``top_features`` and ``prediction_runs`` under ``output_dir``, all with its
    ``run_at``, and leaves those of earlier runs as they are.
    """
    spark = b.spark
    picks, importances, _ = M.predict_live(b.c.labelled, b.c.live(), b.features)
    out = output_dir or new_run_dir(spark, "live")
    now = spark.range(1).select(F.unix_micros(F.current_timestamp())).first()[0]
    run_at = F.timestamp_micros(F.lit(now)).alias("run_at")
    picks.select(run_at, "*").write.mode("append").parquet(f"{out}/picks")
    saved = spark.read.parquet(f"{out}/picks").filter(F.col("run_at") == run_at)
    month = saved.select("run_at", "year", "month").distinct()  # one row, or none without live stocks
    top = month.crossJoin(F.broadcast(M.top_importances(importances)))
    top.write.mode("append").parquet(f"{out}/top_features")
    month.write.mode("append").parquet(f"{out}/prediction_runs")
    return saved.drop("run_at"), spark.read.parquet(f"{out}/top_features").filter(F.col("run_at") == run_at)


def predict_live(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Rank the live month; the run is logged in ``output_dir``, where ``new_data_trigger`` can find it."""
    return live_run(Backtest(spark, data_dir), output_dir)[0]


def live_top_features(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The 30 most important features of a new live prediction run."""
    return live_run(Backtest(spark, data_dir), output_dir)[1]


def live_track_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, excess and hit rate of the picks of every month that was predicted live."""
    b = Backtest(spark, data_dir)
    returns = b.labels.select("instrument_id", "year", "month", "next_month_return", "next_month_excess_return",
                              "market_median_monthly_return")
    return PF.live_track_record(b.c.store.prediction_runs, walk_forward_backtest(spark, data_dir, backtest=b), returns)


def prediction_changes(spark: SparkSession, data_dir: str, picks: int = 20) -> DataFrame:
    """Each live prediction beside the one before: who entered or left the picks, and how ranks and scores moved."""
    return predictions.prediction_changes(Store(spark, data_dir).prediction_scores, picks)


def feature_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each model feature alone ranks the next month's excess returns."""
    b = Backtest(spark, data_dir)
    return predictions.feature_signals(b.c.labelled, b.features)


def model_selection(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Compare classifiers on later months; the chosen one is saved under ``output_dir``."""
    b = Backtest(spark, data_dir)
    return M.select_model(b.c.labelled, b.features, output_dir or new_run_dir(spark, "model"))


def prediction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scaled model inputs beside each live score and predicted class."""
    b = Backtest(spark, data_dir)
    _, _, audit = M.predict_live(b.c.labelled, b.c.live(), b.features)
    return audit


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    b = Backtest(spark, data_dir)
    return M.feature_profile(b.c.labelled, b.features)


def _annual_view(c: Curated) -> DataFrame:
    return feat.annual_training_view(c.fundamentals, c.annual_targets, c.pre_report, c.holdings)


def annual_training_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return _annual_view(Curated.open(spark, data_dir))


def _annual_features(c: Curated) -> list[str]:
    kpis = [r["column_name"] for r in c.store.kpi_catalog]
    return kpis + PRICE_INDICATORS + ["avg_volume_5d", "avg_volume_20d"] + HOLDINGS_FEATURES + [
        "insider_net_shares", "insider_net_amount", "buyback_total_shares", "buyback_total_amount",
        "buyback_shares_pct"]


def dividend_growth_model(spark: SparkSession, data_dir: str, split_year: int = 2021) -> DataFrame:
    c = Curated.open(spark, data_dir)
    return M.dividend_growth_model(_annual_view(c), _annual_features(c), split_year)


def dividend_increase_model(spark: SparkSession, data_dir: str, split_year: int = 2021) -> DataFrame:
    c = Curated.open(spark, data_dir)
    return M.dividend_increase_model(_annual_view(c), _annual_features(c), split_year)


# --- portfolio --------------------------------------------------------------------------

def index_monthly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return PF.index_monthly_returns(Curated.open(spark, data_dir).raw)


def ranked_picks(spark: SparkSession, data_dir: str, n: int = 20, curated_dir: str | None = None) -> DataFrame:
    return Backtest(spark, data_dir, n=n, curated_dir=curated_dir).picks().select(
        "instrument_id", "year", "month", "score", "rank", "top_n", "top_30", "top_decile",
        "next_month_return", "next_month_excess_return")


def portfolio_monthly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return Backtest(spark, data_dir).monthly()


def portfolio_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    return Backtest(spark, data_dir).yearly()


def cumulative_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return PF.cumulative_growth(Backtest(spark, data_dir).yearly())


def backtest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    y = Backtest(spark, data_dir).yearly()
    return PF.backtest_summary(y, PF.cumulative_growth(y))


def beat_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return PF.beat_table(Backtest(spark, data_dir).yearly())


def pick_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    b = Backtest(spark, data_dir)
    return PF.pick_changes(b.picks(), b.months())


def holding_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    b = Backtest(spark, data_dir)
    return PF.holding_spells(b.picks(), b.months())


def net_of_cost_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return Backtest(spark, data_dir).curve()


def curve_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final value, total return, commission and years ahead of the net-of-cost curve against each index."""
    b = Backtest(spark, data_dir)
    return PF.curve_summary(PF.curve_by_year(b.curve(), b.bench(), CAPITAL), CAPITAL)


def compare_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top-N and top-30 net-of-cost curves side by side, monthly and yearly."""
    b = Backtest(spark, data_dir)
    top_30 = PF.net_of_cost_curve(b.picks(), b.months(), RATE, CAPITAL, flag="top_30")
    return PF.compare_curves(b.curve(), top_30, "top_n", "top_30", CAPITAL)


def trading_account(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every trade of an account that follows the top-N picks, with what the account is worth after the month.

    ``output_dir`` gets a ``statement`` per month and, as ``forest_trades``, the trades of an account that follows the
    walk-forward forests' picks.
    """
    out, b = output_dir or new_run_dir(spark, "account"), Backtest(spark, data_dir)
    picks = b.picks().filter("top_n").select(F.lit("picks").alias("strategy"), "instrument_id", "year", "month", "month_end_price", "next_month_return")
    forest = walk_forward_backtest(spark, data_dir, backtest=b).filter(F.col("rank") <= b.n).select("instrument_id", "year", "month")
    returns = b.labels.select("instrument_id", "year", "month", "month_end_price", "next_month_return")
    both = picks.unionByName(forest.join(returns.hint("merge"), ["instrument_id", "year", "month"]).withColumn("strategy", F.lit("forest")))
    ledger = materialize(account.follow_picks(both, CAPITAL, RATE))
    trades = ledger.filter("action != 'MONTH'")
    account.monthly_statement(ledger, CAPITAL).write.mode("errorifexists").parquet(f"{out}/statement")
    trades.filter("strategy = 'forest'").drop("strategy").write.mode("errorifexists").parquet(f"{out}/forest_trades")
    return trades.filter("strategy = 'picks'").drop("strategy")


def benchmark_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return Backtest(spark, data_dir).bench()


def curve_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    b = Backtest(spark, data_dir)
    return PF.curve_by_year(b.curve(), b.bench(), CAPITAL)


def reconcile_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    b = Backtest(spark, data_dir)
    curve = b.curve()
    monthly = b.monthly()
    return PF.reconcile_costs(PF.portfolio_yearly(monthly), PF.curve_by_year(curve, b.bench(), CAPITAL),
                              curve, monthly, CAPITAL)


def reconcile_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    b = Backtest(spark, data_dir)
    return PF.reconcile_monthly(b.curve(), b.monthly(), CAPITAL)


def write_backtest_reports(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Reports on the walk-forward forests and the live ranking, one folder per kind of sheet, partitioned by year.

    Returns one row per written sheet: ``folds`` (metrics), ``picks``, ``yearly``, ``summary`` and ``live``.
    """
    out = output_dir or new_run_dir(spark, "reports")
    b = Backtest(spark, data_dir)
    paths = backtest_outputs(spark, data_dir, backtest=b)
    b.scores = spark.read.parquet(paths["scores"])
    yearly = materialize(b.yearly())
    sheets = {
        "folds": (spark.read.parquet(paths["fold_metrics"]).withColumnRenamed("test_year", "year"), "year"),
        "picks": (b.picks(), "year"),
        "yearly": (yearly, "year"),
        "summary": (PF.backtest_summary(yearly, PF.cumulative_growth(yearly)), None),
        "live": (live_run(b)[0], "year"),
    }
    for name, (df, part) in sheets.items():
        w = df.write.mode("errorifexists")
        (w.partitionBy(part) if part else w).parquet(f"{out}/{name}")
    written = [spark.read.parquet(f"{out}/{name}").agg(F.lit(name).alias("sheet"), F.lit(f"{out}/{name}").alias("path"),
                                                       F.count("*").alias("rows")) for name in sheets]
    return reduce(DataFrame.unionByName, written)


def new_data_trigger(spark: SparkSession, data_dir: str, force: bool = False, live_dir: str | None = None) -> DataFrame:
    """Whether a new live prediction is due, and why.  ``live_dir`` adds the runs that ``predict_live`` logged there."""
    from fjordlens.streaming.rescore import new_data_reason
    c = Curated.open(spark, data_dir, reuse=False)
    runs = c.store.prediction_runs.select("run_at")
    if live_dir and path_exists(spark, f"{live_dir}/prediction_runs"):
        runs = runs.unionByName(spark.read.parquet(f"{live_dir}/prediction_runs").select("run_at"))
    return new_data_reason(c.insider_trades, c.report_dates, runs, force)


def rescore_live(spark: SparkSession, data_dir: str, responses: DataFrame) -> DataFrame:
    """Rebuild the curated tables from ``responses`` and rank the live month with the forest."""
    c = Curated(Store(spark, data_dir, raw=responses))
    feats = model_features(c.store.feature_kpis)
    picks, _, _ = M.predict_live(c.labelled, c.live(), feats)
    return picks
