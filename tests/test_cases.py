"""Hand-computed cases for the operators whose meaning is easy to get subtly wrong."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from fjordlens.plans import events, features, holdings, model, portfolio, prices, targets
from tests.helpers import Responses, prices_payload


def rows(df, *cols):
    return [tuple(r) for r in df.select(*cols).collect()]


def test_daily_return_needs_positive_previous_close(spark):
    raw = Responses().add("stockprices_7", prices_payload(
        [("2024-01-01", 100), ("2024-01-02", 110), ("2024-01-03", 0), ("2024-01-04", 50)]),
        "2024-02-01", instrument=7).frame(spark)
    got = rows(prices.curated_prices(raw).orderBy("date"), "daily_return")
    assert got == [(None,), (Decimal("0.100000"),), (Decimal("-1.000000"),), (None,)]


def test_newest_snapshot_wins_per_date_and_old_dates_survive(spark):
    raw = (Responses()
           .add("stockprices_7", prices_payload([("2024-01-01", 10), ("2024-01-02", 11)]), "2024-02-01", instrument=7)
           .add("stockprices_7", prices_payload([("2024-01-02", 12), ("2024-01-03T00:00:00", 13)]), "2024-02-02",
                instrument=7)
           .frame(spark))
    got = rows(prices.curated_prices(raw).orderBy("date"), "date", "close")
    assert got == [(date(2024, 1, 1), Decimal("10.0000")), (date(2024, 1, 2), Decimal("12.0000")),
                   (date(2024, 1, 3), Decimal("13.0000"))]


def test_dividend_targets(spark):
    fund = spark.createDataFrame([(1, 2019, 5, Decimal(2)), (1, 2020, 5, Decimal(3)), (1, 2021, 5, Decimal(0)),
                                  (1, 2022, 5, Decimal(5))],
                                 "instrument_id int, year int, period int, dividend_per_share decimal(10,4)")
    got = rows(targets.dividend_targets(fund).orderBy("year"), "next_year_dividend_growth", "dividend_increased",
               "next_3year_avg_dividend_growth")
    assert got == [(Decimal("50.0000"), True, Decimal("50.0000")), (Decimal("-100.0000"), False, None),
                   (None, True, None), (None, None, None)]


def test_return_targets_follow_the_calendar(spark):
    p = spark.createDataFrame([(1, date(2019, 12, 31), Decimal(100)), (1, date(2020, 12, 30), Decimal(120)),
                               (1, date(2022, 12, 30), Decimal(150))],
                              "instrument_id int, date date, close decimal(15,4)")
    got = {r["year"]: r for r in targets.return_targets(p).collect()}
    assert got[2019]["next_year_return"] == Decimal("20.0000")
    assert got[2019]["next_3year_return"] == Decimal("50.0000")
    assert got[2020]["next_year_return"] is None


def test_monthly_return_needs_the_next_calendar_month(spark):
    me = spark.createDataFrame([(1, 2024, 1, date(2024, 1, 31), Decimal(100)),
                                (1, 2024, 2, date(2024, 2, 29), Decimal(110)),
                                (1, 2024, 4, date(2024, 4, 30), Decimal(121))],
                               "instrument_id int, year int, month int, month_end_date date, month_end_price decimal(15,4)")
    div = spark.createDataFrame([(1, 2024, 1, 2023, Decimal(6)), (1, 2024, 2, 2023, Decimal(6)),
                                 (1, 2024, 4, 2023, Decimal(6))],
                                "instrument_id int, year int, month int, dividend_year int, dps decimal(10,4)")
    got = rows(targets.monthly_targets(me, div).orderBy("month"), "next_month_return")
    assert got == [(Decimal("10.5000"),), (None,), (None,)]


def test_holdings_yearly_counts_and_sums(spark):
    trades = spark.createDataFrame([(1, date(2020, 1, 5), 100, Decimal(1)), (1, date(2020, 2, 5), -40, Decimal(2)),
                                    (1, date(2020, 3, 5), 0, Decimal(0))],
                                   "instrument_id int, trade_date date, shares bigint, amount decimal(20,2)")
    bb = spark.createDataFrame([(1, date(2020, 1, 5), 100, Decimal(5), None), (1, date(2020, 2, 5), -50, Decimal(6), None),
                                (1, date(2020, 3, 5), 20, Decimal(10), None)],
                               "instrument_id int, event_date date, change bigint, price decimal(15,4), shares_pct decimal(10,6)")
    r = holdings.holdings_yearly(trades, bb).collect()[0]
    assert (r["insider_net_shares"], r["insider_buy_count"], r["insider_sell_count"],
            r["insider_transaction_count"], r["insider_buy_ratio"]) == (60, 1, 1, 3, Decimal("0.3333"))
    assert (r["buyback_total_shares"], r["buyback_total_amount"], r["buyback_count"]) == (120, Decimal("700.00"), 2)


def test_trade_repeated_in_snapshots_counts_once(spark):
    payload = {"list": [{"insId": 5, "values": [{"transactionDate": "2020-01-02T00:00:00", "shares": 10,
                                                  "amount": 99.5}]}]}
    raw = (Responses().add("holdings_insider", payload, "2024-01-01")
           .add("holdings_insider", payload, "2024-02-01").frame(spark))
    assert holdings.insider_trades(raw).count() == 1
    assert holdings.insider_trades(raw, snapshots="all").count() == 2


def test_dividend_asof_is_strictly_before_the_month_end(spark):
    me = spark.createDataFrame([(1, 2024, 4, date(2024, 4, 30)), (1, 2024, 5, date(2024, 5, 31))],
                               "instrument_id int, year int, month int, month_end_date date")
    fund = spark.createDataFrame([(1, 2023, 5, Decimal(3))],
                                 "instrument_id int, year int, period int, dividend_per_share decimal(10,4)")
    pub = spark.createDataFrame([(1, 2023, date(2024, 4, 30))], "instrument_id int, year int, published date")
    got = rows(targets.dividend_asof(me, fund, pub).orderBy("month"), "dps")
    assert got == [(None,), (Decimal("3.0000"),)]


def test_fundamentals_asof_first_day_inclusive_and_whole_report(spark):
    months = spark.createDataFrame([(1, 2024, 3), (2, 2024, 3), (2, 2024, 4)],
                                   "instrument_id int, year int, month int")
    fund = spark.createDataFrame([(1, 2023, 5, Decimal(10)), (2, 2022, 5, Decimal(10)), (2, 2023, 5, None)],
                                 "instrument_id int, year int, period int, roe decimal(10,2)")
    pub = spark.createDataFrame([(1, 2023, date(2024, 3, 1)), (2, 2022, date(2023, 3, 1)), (2, 2023, date(2024, 3, 2))],
                                "instrument_id int, year int, published date")
    got = {(r[0], r[2]): (r[3], r[4]) for r in
           features.fundamentals_asof_monthly(months, fund, pub, ["roe"]).collect()}
    assert got[(1, 3)] == (2023, Decimal("10.00"))
    assert got[(2, 3)] == (2022, Decimal("10.00"))
    assert got[(2, 4)] == (2023, None)


@pytest.mark.parametrize("n,picks", [(5, 1), (19, 1), (20, 2)])
def test_top_decile_rounds_down_with_at_least_one(spark, n, picks):
    df = spark.createDataFrame([(i, 2024, 1, float(i)) for i in range(n)],
                               "instrument_id int, year int, month int, score double")
    assert portfolio.rank_picks(df).filter("top_decile").count() == picks


def test_fill_value_is_the_interpolated_median(spark):
    long = spark.createDataFrame([("f", 1.0), ("f", 2.0), ("f", 3.0), ("f", 4.0), ("f", None)],
                                 "feature string, value double")
    r = model.fill_and_scale(long, []).collect()[0]
    assert r["fill_value"] == 2.5


def test_auc_with_ties_and_one_class(spark):
    s = spark.createDataFrame([("a", 0, 0.1), ("a", 0, 0.5), ("a", 1, 0.5), ("a", 1, 0.9), ("b", 1, 0.3)],
                              "g string, label int, score double").withColumn("predicted", F.lit(1))
    got = {r["g"]: r["auc"] for r in model.classification_metrics(s, ["g"]).collect()}
    assert got == {"a": 0.875, "b": 0.0}


def test_compounding_and_excess_of_compounded(spark):
    m = spark.createDataFrame([(2024, 1, "top_n", None, 10.0, 5.0, None), (2024, 2, "top_n", None, -10.0, 5.0, None)],
                              "year int, month int, portfolio string, ticker string, portfolio_return double, "
                              "median_return double, index_return double")
    r = portfolio.portfolio_yearly(m).collect()[0]
    assert r["portfolio_return"] == pytest.approx(-1.0)
    assert r["median_return"] == pytest.approx(10.25)
    assert r["excess_vs_median"] == pytest.approx(-11.25)
    assert r["index_return"] is None


def _picks(spark, rows_):
    return spark.createDataFrame(rows_, "instrument_id int, year int, month int, top_n boolean, "
                                        "month_end_price decimal(15,4), next_month_return decimal(10,4)")


def test_pick_changes_buy_and_sell(spark):
    p = _picks(spark, [(1, 2024, 1, True, Decimal(1), None), (2, 2024, 1, True, Decimal(1), None),
                       (2, 2024, 2, True, Decimal(1), None), (3, 2024, 2, True, Decimal(1), None)])
    got = sorted(rows(portfolio.pick_changes(p, portfolio.tested_months(p)), "month", "instrument_id", "action"))
    assert got == [(1, 1, "BUY"), (1, 2, "BUY"), (2, 1, "SELL"), (2, 3, "BUY")]


def test_net_of_cost_first_month(spark):
    p = _picks(spark, [(1, 2024, 1, True, Decimal(1), Decimal(10)), (2, 2024, 1, True, Decimal(1), Decimal(-10))])
    r = portfolio.net_of_cost_curve(p, portfolio.tested_months(p)).collect()[0]
    assert round(r["value"], 2) == 99835.02


def test_live_universe_drops_stale_prices(spark):
    m = spark.createDataFrame(
        [(1, 2024, 2, date(2024, 2, 28), 2023, None, "A"), (2, 2024, 2, date(2024, 2, 18), 2023, None, "B"),
         (3, 2024, 2, date(2024, 2, 17), 2023, None, "C"), (4, 2024, 2, date(2024, 2, 28), 2023, None, "OMX Stockholm")],
        "instrument_id int, year int, month int, month_end_date date, report_year int, "
        "next_month_excess_return decimal(10,4), company_name string")
    assert sorted(r[0] for r in features.live_universe(m).select("instrument_id").collect()) == [1, 2]


def test_report_on_monday_has_no_pre_report_row(spark):
    dates = spark.createDataFrame([(1, 2023, 5, date(2024, 2, 5))],
                                  "instrument_id int, year int, period int, report_date date")
    p = spark.createDataFrame([(1, date(2024, 2, 2), Decimal(90), 10, None)],
                              "instrument_id int, date date, close decimal(15,4), volume bigint, daily_return decimal(10,6)")
    assert events.pre_report_features(dates, p).count() == 0


def test_distance_from_high_sign(spark):
    dates = spark.createDataFrame([(1, 2023, 5, date(2024, 2, 10))],
                                  "instrument_id int, year int, period int, report_date date")
    p = spark.createDataFrame([(1, date(2024, 2, 9), Decimal(90), 10, None), (1, date(2024, 2, 1), Decimal(100), 10, None)],
                              "instrument_id int, date date, close decimal(15,4), volume bigint, daily_return decimal(10,6)")
    assert events.pre_report_features(dates, p).collect()[0]["pct_from_20d_high"] == Decimal("10.0000")
    months = spark.createDataFrame([(1, 2024, 2, date(2024, 2, 9))],
                                   "instrument_id int, year int, month int, month_end_date date")
    assert events.monthly_price_features(months, p).collect()[0]["pct_from_20d_high"] == Decimal("-10.0000")


def test_yield_history_skips_nulls(spark):
    fund = spark.createDataFrame([(1, 2020, 5, Decimal(2)), (1, 2021, 5, None), (1, 2022, 5, Decimal(4))],
                                 "instrument_id int, year int, period int, dividend_yield decimal(10,4)")
    got = rows(features.dividend_yield_history(fund).orderBy("year"), "div_yield_2y_avg", "div_yield_3y_avg",
               "div_yield_trend")
    assert got == [(2.0, 2.0, None), (2.0, 2.0, None), (4.0, 3.0, None)]


def test_52_week_features_never_mix_instruments(spark):
    data = [(i, 2024, m, date(2024, m, 28), Decimal(100 + m * i)) for i in (1, 2) for m in range(1, 8)]
    mt = spark.createDataFrame(data, "instrument_id int, year int, month int, month_end_date date, "
                                     "month_end_price decimal(15,4)")
    got = features.long_term_price_features(mt).orderBy("instrument_id", "month").collect()
    for i in (1, 2):
        rs = [r for r in got if r["instrument_id"] == i]
        assert [r["pct_from_52w_high"] is not None for r in rs] == [False] * 5 + [True] * 2
        assert [r["volatility_52w"] is not None for r in rs] == [False] * 6 + [True]
