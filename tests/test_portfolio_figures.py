"""Reports on a portfolio's returns and costs, computed by hand."""

from __future__ import annotations

import pytest

from fjordlens.plans import portfolio

YEARLY = ("year int, portfolio string, ticker string, n_months bigint, portfolio_return double, median_return double, "
          "index_return double, excess_vs_median double, excess_vs_index double")
MONTHLY = "year int, month int, portfolio string, ticker string, portfolio_return double"
CURVE = "year int, month int, value double, commission double"


@pytest.fixture(scope="module")
def yearly(spark):
    return spark.createDataFrame([(2022, "top_n", None, 12, 10.0, 0.0, None, 10.0, None),
                                  (2023, "top_n", None, 6, -50.0, 100.0, 10.0, -150.0, -60.0)], YEARLY)


@pytest.fixture(scope="module")
def curve(spark):
    return spark.createDataFrame([(2023, 11, 110.0, 1.0), (2023, 12, 120.0, 1.0), (2024, 1, 90.0, 2.0)], CURVE)


def test_growth_of_a_hundred(yearly):
    found = [tuple(row)[3:] for row in portfolio.cumulative_growth(yearly).orderBy("year").collect()]
    assert found == [pytest.approx((110, 100, 100)), pytest.approx((55, 200, 110))]


def test_summary_of_all_years(yearly):
    row = portfolio.backtest_summary(yearly, portfolio.cumulative_growth(yearly)).first()
    assert tuple(row)[:4] == ("top_n", None, 2, 18)
    assert tuple(row)[4:7] == pytest.approx((-20, -70, 55))
    assert (row.years_beating_median, row.years_beating_index) == (1, 0)


def test_years_that_beat_index_and_median(yearly):
    found = {row.year: (row.beat_index, row.beat_median) for row in portfolio.beat_table(yearly).collect()}
    assert found == {2022: ("N/A", "YES"), 2023: ("no", "no")}


def test_index_is_held_after_one_commission(spark):
    months = spark.createDataFrame([(2023, 12, 1), (2024, 1, 2)], "year int, month int, seq int")
    returns = spark.createDataFrame([("OMX", 2024, 1, 10.0), ("OMX", 2023, 12, 70.0)], "ticker string, year int, month int, return_pct double")
    found = portfolio.benchmark_curve(months, returns, ["OMX"], rate=0.1, capital=1000.0).orderBy("year").collect()
    # Picks of December earn January's return; February's is unknown and counts as none.
    assert [row.value for row in found] == pytest.approx([990, 990])


def test_curve_by_year_starts_where_the_last_year_ended(spark, curve):
    index = spark.createDataFrame([("OMX", 2023, 12, 110.0), ("OMX", 2024, 1, 99.0)], "ticker string, year int, month int, value double")
    found = [tuple(row)[2:] for row in portfolio.curve_by_year(curve, index, capital=100.0).orderBy("year").collect()]
    assert found == [pytest.approx((100, 120, 20, 2, 10, 10, True)), pytest.approx((120, 90, -25, 2, -10, -15, False))]


def test_costs_explain_the_gap_between_net_and_gross(spark, curve):
    yearly = spark.createDataFrame([(2023, "top_n", None, 2, 22.0, 0.0, None, 0.0, None), (2023, "top_n", "OMX", 2, 99.0, 0.0, None, 0.0, None)],
                                   YEARLY)
    by_year = spark.createDataFrame([(2023, 20.0, 2.0)], "year int, return_pct double, commission double")
    monthly = spark.createDataFrame([(2023, 11, "top_n", None, 10.0), (2023, 12, "top_n", None, 10.0), (2023, 12, "top_n", "OMX", 50.0)], MONTHLY)
    found = {row.year: tuple(row)[1:] for row in portfolio.reconcile_costs(yearly, by_year, curve, monthly, capital=100.0).collect()}
    assert found[2023] == pytest.approx((22, 20, -2, 0, False))
    assert found[None] == pytest.approx((21, -10, -4, -27, True))


def test_month_with_the_largest_gap_is_marked(spark, curve):
    monthly = spark.createDataFrame([(2023, 11, "top_n", None, 12.0), (2023, 12, "top_n", None, 10.0), (2024, 1, "top_n", None, -20.0)], MONTHLY)
    found = portfolio.reconcile_monthly(curve, monthly, capital=100.0).orderBy("year", "month").collect()
    assert [row.net for row in found] == pytest.approx([10, 100 / 11, -25])
    assert [row.gap for row in found] == pytest.approx([-2, 100 / 11 - 10, -5])
    assert [row.largest for row in found] == [False, False, True]
