"""Hand-computed cases for the backtest summary reports."""

from __future__ import annotations

import pytest

from fjordlens.plans import model, portfolio


def test_yearly_fold_metrics_truncates_sizes(spark):
    metrics = spark.createDataFrame(
        [(2020, 1, 0.5, 0.4, 0.3, 0.2, 0.6), (2020, 2, 0.7, 0.6, 0.5, 0.4, 0.8), (2021, 1, 1.0, 1.0, 1.0, 1.0, 1.0)],
        "test_year int, test_month int, accuracy double, precision double, recall double, f1 double, auc double")
    folds = spark.createDataFrame([(2020, 1, 100, 9), (2020, 2, 109, 25), (2021, 1, 300, 31)],
                                  "test_year int, test_month int, train_rows bigint, test_rows bigint")
    got = {r["year"]: r for r in portfolio.yearly_fold_metrics(metrics, folds).collect()}
    y = got[2020]
    assert y["n_months"] == 2 and y["mean_accuracy"] == pytest.approx(0.6) and y["mean_auc"] == pytest.approx(0.7)
    # train 104.5 -> 104, test 17 -> 17, deciles max(1, 0) = 1 and 2 -> mean 1.5 -> 1
    assert (y["avg_train_rows"], y["avg_test_rows"], y["avg_decile_size"]) == (104, 17, 1)
    assert (got[2021]["n_months"], got[2021]["avg_decile_size"]) == (1, 3)


def test_curve_summary_per_index(spark):
    by_year = spark.createDataFrame(
        [(2020, "NDX30", 100000.0, 110000.0, 150.0, True), (2021, "NDX30", 110000.0, 99000.0, 120.0, False),
         (2020, "OSX", 100000.0, 110000.0, 150.0, False), (2021, "OSX", 110000.0, 99000.0, 120.0, True)],
        "year int, ticker string, start_value double, end_value double, commission double, beat boolean")
    got = {r["ticker"]: r for r in portfolio.curve_summary(by_year, 100000.0).collect()}
    r = got["NDX30"]
    assert (r["n_years"], r["final_value"], r["commission"], r["years_ahead"]) == (2, 99000.0, 270.0, 1)
    assert r["total_return_pct"] == pytest.approx(-1.0)
    assert r["commission_pct_of_capital"] == pytest.approx(0.27)


def test_compare_curves_monthly_and_yearly(spark):
    a = spark.createDataFrame([(2020, 11, 101000.0), (2020, 12, 102010.0), (2021, 1, 100000.0)],
                              "year int, month int, value double")
    b = spark.createDataFrame([(2020, 11, 100000.0), (2020, 12, 100000.0), (2021, 1, 110000.0)],
                              "year int, month int, value double")
    rows = portfolio.compare_curves(a, b, "x", "y", 100000.0).collect()
    months = {(r["year"], r["month"]): r for r in rows if r["grain"] == "month"}
    years = {r["year"]: r for r in rows if r["grain"] == "year"}
    assert months[(2020, 12)]["x_return"] == pytest.approx(1.0)
    assert months[(2020, 12)]["return_gap"] == pytest.approx(1.0)
    assert months[(2021, 1)]["y_return"] == pytest.approx(10.0)
    assert years[2020]["month"] is None and years[2020]["x_value"] == 102010.0
    assert years[2021]["return_gap"] == pytest.approx((100000 / 102010 - 1) * 100 - 10.0)


def test_top_features_by_year_breaks_ties_by_name(spark):
    imp = spark.createDataFrame(
        [(2020, 1, "b", 0.25), (2020, 2, "b", 0.5), (2020, 1, "a", 0.375), (2020, 1, "c", 0.125), (2021, 1, "c", 0.9)],
        "test_year int, test_month int, feature string, importance double")
    got = [tuple(r) for r in model.top_features_by_year(imp, k=2).orderBy("year", "rank").collect()]
    assert got == [(2020, 1, "a", 0.375), (2020, 2, "b", 0.375),
                   (2021, 1, "c", pytest.approx(0.9))]
