"""Indicators, backtests and portfolios on small made-up rows."""

from __future__ import annotations

import random
from datetime import date, timedelta
from decimal import Decimal
from types import SimpleNamespace

import pytest
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import functions as F

from fjordlens.jobs import analytics, curated
from fjordlens.plans import features, model, portfolio, targets
from tests.helpers import Responses


def test_exponential_means_use_every_row(spark):
    chance = random.Random(1)
    closes = [1000.0] + [10 + chance.random() for _ in range(1300)]
    rows = [(1, date(2015, 1, 1) + timedelta(days=i), Decimal(str(round(c, 4)))) for i, c in enumerate(closes)]
    got = features.technical_indicators(spark.createDataFrame(rows, "instrument_id int, date date, close decimal(15,4)")).orderBy("date").collect()

    def means(values, terms):
        out, alpha = [values[0]], 2 / (terms + 1)
        for value in values[1:]:
            out.append(out[-1] * (1 - alpha) + value * alpha)
        return out

    exact = [float(row[2]) for row in rows]
    macd = [a - b for a, b in zip(means(exact, 12), means(exact, 26))]
    for row, value, signal in zip(got, macd, means(macd, 9)):
        assert row.macd == pytest.approx(value, abs=1e-9) and row.macd_signal == pytest.approx(signal, abs=1e-9)


def test_stand_in_score_of_large_ids(spark):
    row = spark.createDataFrame([(60_000_000, 2024, 1)], "instrument_id int, year int, month int").select(portfolio.standin_score()).first()
    assert row[0] == ((60_000_000 * 37 + (2024 * 12 + 1) * 11) % 50) / 50


def labelled(spark, flip_month=None):
    """Eight months of 60 stocks whose excess return follows feature ``a``; ``flip_month`` reverses one month."""
    chance, rows = random.Random(2), []
    for month in range(1, 9):
        for stock in range(60):
            a, noise = chance.random(), chance.random()
            excess = (a - 0.5) * (-1 if month == flip_month else 1)
            rows.append((stock, 2024, month, f"s{stock}", a, noise if stock % 5 else None, excess))
    return spark.createDataFrame(rows, "instrument_id int, year int, month int, company_name string, a double, b double, next_month_excess_return double")


def test_forests_find_a_planted_signal_and_ignore_their_own_test_rows(spark, tmp_path):
    small = dict(trees=30, depth=3)
    outputs = [model.walk_forward(labelled(spark, flip), ["a", "b"], f"{tmp_path}/{flip}", min_train=6, **small) for flip in (None, 7)]
    metrics = [{r.test_month: r.auc for r in spark.read.parquet(out["fold_metrics"]).collect()} for out in outputs]
    assert set(metrics[0]) == {7, 8} and min(metrics[0].values()) > 0.9 and metrics[1][7] < 0.1
    scores = [{(r.instrument_id, r.month): r.score for r in model.backtest_scores(spark, out["scores"]).collect()} for out in outputs]
    own = [{key: score for key, score in found.items() if key[1] == 7} for found in scores]
    assert own[0] == pytest.approx(own[1], abs=1e-9)


def test_audit_shows_inputs_scaled_once(spark):
    rows = labelled(spark)
    live = rows.where("month = 8")
    picks, _, audit = model.predict_live(rows.where("month < 8"), live, ["a", "b"], numTrees=5, maxDepth=3)
    mean, deviation = rows.where("month < 8").agg(F.avg("a"), F.stddev_pop("a")).first()
    raw = {r.instrument_id: r.a for r in live.collect()}
    for row in audit.collect():
        assert row.a == pytest.approx((raw[row.instrument_id] - mean) / deviation)
    assert sorted(r["rank"] for r in picks.collect()) == list(range(1, 61))


def test_a_backtest_without_folds_has_no_rows(spark, tmp_path):
    outputs = model.walk_forward(labelled(spark), ["a", "b"], str(tmp_path), min_train=8)
    assert model.backtest_scores(spark, outputs["scores"]).count() == 0
    assert [spark.read.parquet(outputs[name]).count() for name in ("fold_metrics", "importances")] == [0, 0]


def test_the_chosen_model_never_sees_the_test_months(spark, tmp_path):
    """Month 8 tests, month 7 chooses; reversing month 8 changes the test alone."""
    models = {"b_tree": model.forest_classifier(numTrees=1, maxDepth=3, featureSubsetStrategy="all", bootstrap=False),
              "a_constant": model.forest_classifier(numTrees=1, maxDepth=0)}
    plain, flipped = ({r.model: r for r in model.select_model(labelled(spark, flip), ["a", "b"], f"{tmp_path}/{flip}", models, months=1).collect()}
                      for flip in (None, 8))
    for name in models:
        assert plain[name].validation_auc == pytest.approx(flipped[name].validation_auc) and plain[name].chosen == flipped[name].chosen
    assert plain["b_tree"].chosen and not plain["a_constant"].chosen and plain["a_constant"].test_auc is None
    assert plain["a_constant"].validation_auc == 0.5 and plain["b_tree"].test_auc > 0.9 > 0.1 > flipped["b_tree"].test_auc
    assert plain["b_tree"].validation_rows == plain["b_tree"].test_rows == 60
    assert RandomForestClassificationModel.load(f"{tmp_path}/None/model").numFeatures == 2
    assert model.select_model(labelled(spark), ["a", "b"], f"{tmp_path}/none", models, months=4).count() == 0


def test_top_features_break_ties_by_name(spark):
    rows = spark.createDataFrame([("c", 0.2), ("b", 0.4), ("a", 0.4), ("d", 0.0)], "feature string, importance double")
    assert [tuple(r) for r in model.top_importances(rows, 3).orderBy("rank").collect()] == [(1, "a", 0.4), (2, "b", 0.4), (3, "c", 0.2)]


def test_track_record_of_predicted_months(spark):
    runs = spark.createDataFrame([(date(2024, m, d), 2024, m) for m, d in ((1, 5), (1, 9), (3, 5), (4, 5), (5, 5))], "run_at date, year int, month int")
    ranked = spark.createDataFrame([(i, 2024, m, r) for i, m, r in ((1, 1, 1), (2, 1, 2), (3, 1, 3), (2, 2, 1), (1, 3, 1), (4, 3, 2), (4, 5, 1))],
                                   "instrument_id int, year int, month int, rank int")
    returns = ranked.select("instrument_id", "year", "month", F.col("instrument_id").cast("decimal(10,4)").alias("next_month_return"),
                            (F.col("instrument_id") - 1).cast("decimal(10,4)").alias("next_month_excess_return"),
                            F.lit(1).cast("decimal(10,4)").alias("market_median_monthly_return"))
    got = {r.month: tuple(r)[2:3] + tuple(r)[4:] for r in portfolio.live_track_record(runs, ranked, returns, n=2).collect()}
    assert got == {1: (2, 2, None, 1.5, 0.5, 0.5, 1), 3: (1, 2, 1, 2.5, 1.5, 0.5, 1), 4: (1, 0, None, None, None, None, None),
                   5: (1, 1, None, 4.0, 3.0, 1.0, 1)}


def picks(spark, rows):
    schema = ("instrument_id int, year int, month int, month_end_price decimal(15,4), next_month_return decimal(10,4), "
              "next_month_excess_return decimal(10,4), market_median_monthly_return decimal(10,4), top_n boolean, top_30 boolean, top_decile boolean")
    return spark.createDataFrame([(i, 2024, m, Decimal(100 * i), None if r is None else Decimal(r), None if r is None else Decimal(r - 1),
                                   Decimal(1), True, True, i == 1) for i, m, r in rows], schema)


HELD = [(1, 1, 10), (2, 1, -10), (1, 2, 20), (3, 2, 0), (1, 4, None), (2, 4, 5)]


def test_second_month_pays_for_swaps(spark):
    held = picks(spark, HELD)
    got = portfolio.net_of_cost_curve(held, portfolio.tested_months(held)).orderBy("year", "month").collect()
    c, first = 0.0015, 99835.02
    over = 1.2 / 2.2 - 0.5
    second = first * 1.1 * (1 - 0.5 * (1 - (1 - c) ** 2)) * (1 - 2 * c * over)
    assert got[0].value == pytest.approx(first, abs=0.01)
    assert got[1].value == pytest.approx(second, abs=0.02)
    assert got[1].commission == pytest.approx(got[0].value * 1.1 - got[1].value)


def test_spells_run_over_tested_months(spark):
    held = picks(spark, HELD)
    got = {(r.instrument_id, r.start_month): (r.end_month, r.n_months, r.entry_price, round(r.exit_price, 6))
           for r in portfolio.holding_spells(held, portfolio.tested_months(held)).collect()}
    assert got == {(1, 1): (4, 3, 100.0, 132.0), (2, 1): (1, 1, 200.0, 180.0), (2, 4): (4, 1, 200.0, 210.0), (3, 2): (2, 1, 300.0, 300.0)}


def test_index_returns_and_portfolio_months(spark):
    def bar(year, month, day, close):
        return {"timestamp": int((date(year, month, day) - date(1970, 1, 1)).total_seconds() * 1000), "close": close}

    raw = (Responses().add("index_NDX30", {"ohlc": [bar(2024, 1, 31, 1), bar(2024, 2, 28, 9)]}, "2024-03-01")
           .add("index_NDX30", {"ohlc": [bar(2024, 1, 31, 100), bar(2024, 2, 10, 105), bar(2024, 2, 28, 110), bar(2024, 3, 29, None)]}, "2024-03-02")
           .add("index_OSX", {"ohlc": [bar(2024, 1, 31, 100)]}, "2024-03-02").frame(spark))
    returns = portfolio.index_monthly_returns(raw)
    assert [(r.ticker, r.month, round(r.return_pct, 6)) for r in returns.collect()] == [("NDX30", 2, round((110 / 105 - 1) * 100, 6))]
    monthly = portfolio.portfolio_monthly_returns(picks(spark, HELD), returns, ["NDX30"])
    got = {(r.month, r.portfolio, r.ticker): (r.n_picks, r.portfolio_return, r.excess, r.index_return) for r in monthly.collect()}
    assert got[1, "top_n", None] == (2, 0.0, -1.0, None) and got[1, "top_decile", None][:2] == (1, 10.0)
    assert got[1, "top_n", "NDX30"][3] == pytest.approx(4.761905) and got[2, "top_n", "NDX30"][3] is None
    assert len(got) == 3 * 3 * 2


def test_annual_targets_keep_all_dividend_rows(spark):
    dividends = spark.createDataFrame([(1, 2020, Decimal(5), None, None, True), (1, 2021, None, None, None, None)],
                                      "instrument_id int, year int, next_year_dividend_growth decimal(10,4), next_3year_avg_dividend_growth decimal(10,4), "
                                      "next_5year_avg_dividend_growth decimal(10,4), dividend_increased boolean")
    returns = spark.createDataFrame([(1, 2020, Decimal(7)), (2, 2020, Decimal(8)), (2, 2021, None)], "instrument_id int, year int, next_year_return decimal(10,4)")
    for name in ("next_3year_return", "next_5year_return", "market_median_return", "next_year_excess_return"):
        returns = returns.withColumn(name, F.lit(None).cast("decimal(10,4)"))
    rows = targets.annual_targets(dividends, returns.withColumn("next_year_outperformed", F.lit(None).cast("boolean"))).collect()
    assert {(r.instrument_id, r.year): r.next_year_return for r in rows} == {(1, 2020): 7, (1, 2021): None, (2, 2020): 8}


def test_stored_tables_give_the_same_rows(spark, sf_tiny, tmp_path):
    listing = {r.table_name: r.rows for r in curated.curated_refresh(spark, sf_tiny, output_dir=f"{tmp_path}/curated").collect()}
    assert len(listing) == 7 and list((tmp_path / "curated" / "prices").glob("year=*"))
    stored, built = (analytics.ranked_picks(spark, sf_tiny, curated_dir=folder) for folder in (f"{tmp_path}/curated", None))
    assert stored.columns == built.columns
    assert sorted(map(str, stored.collect())) == sorted(map(str, built.collect()))


def test_reports_lend_their_tables_to_the_backtest(spark, tmp_path, monkeypatch):
    for name in ("api_responses", "kpi_catalog"):
        spark.range(1).write.parquet(f"{tmp_path}/{name}.parquet")
    built, lent = [], SimpleNamespace(c=SimpleNamespace(labelled=None), features=[])
    monkeypatch.setattr(analytics, "_BACKTEST_RUNS", {})
    monkeypatch.setattr(analytics, "Backtest", lambda *settings: built.append(settings))
    monkeypatch.setattr(analytics.M, "walk_forward", lambda *settings: {"scores": "stored"})
    assert analytics.backtest_outputs(spark, str(tmp_path), backtest=lent) == {"scores": "stored"}
    assert analytics.backtest_outputs(spark, str(tmp_path)) == {"scores": "stored"} and not built
