"""Values of the model's features and of the store summaries, computed by hand or with numpy."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal
from math import log
from statistics import stdev

import numpy as np
import pytest

from fjordlens.catalog import HOLDINGS_FEATURES
from fjordlens.plans import features, inventory
from tests.helpers import Responses, prices_payload


def values(df, *columns, order="year"):
    return [tuple(row) for row in df.orderBy(order).select(*columns).collect()]


def test_asset_quality(spark):
    fund = spark.createDataFrame(
        [(1, 2022, 5, 10, 100, 60, 200), (1, 2023, 5, 15, 0, 15, 200), (1, 2024, 5, None, 50, 50, 100), (1, 2024, 3, 99, 99, 99, 99)],
        "instrument_id int, year int, period int, intangible_assets int, total_assets int, total_equity int, market_cap int")
    found = values(features.asset_quality_features(fund), "intangibles_to_total_assets", "price_to_tangible_book", "intangibles_growth")
    assert found == [(0.1, 4.0, None), (None, None, 50.0), (None, 2.0, None)]


def test_trends_compare_with_the_report_before(spark):
    fund = spark.createDataFrame([(1, 2021, 5, 10.0), (1, 2022, 5, 20.0), (1, 2023, 5, None), (2, 2022, 5, 7.0)],
                                 "instrument_id int, year int, period int, roe double")
    found = features.trend_features(fund, ["roe"])
    assert values(found.where("instrument_id = 1"), "roe_prev", "roe_avg3", "roe_increasing") == [
        (None, 10.0, None), (10.0, 15.0, True), (20.0, 15.0, None)]
    assert values(found.where("instrument_id = 2"), "roe_prev") == [(None,)]


def test_peers_share_sector_and_year(spark):
    fund = spark.createDataFrame([(1, 2023, 5, "A", 10.0), (2, 2023, 5, "A", 20.0), (3, 2023, 5, None, 7.0), (4, 2023, 5, None, None),
                                  (5, 2022, 5, "A", 90.0)], "instrument_id int, year int, period int, sector string, roe double")
    found = values(features.peer_average(fund, ["roe"]), "instrument_id", "roe_sector_avg", order="instrument_id")
    assert found == [(1, 15.0), (2, 15.0), (3, 7.0), (4, 7.0), (5, 90.0)]


def test_size_features_use_last_years_holdings(spark):
    monthly = spark.createDataFrame([(1, 2024, 1, 10.0)], "instrument_id int, year int, month int, month_end_price double")
    asof = spark.createDataFrame([(1, 2024, 1, 5.0, 100.0, -50.0, 25.0, None)],
                                 "instrument_id int, year int, month int, num_shares double, total_assets double, net_debt double, "
                                 "ocf double, capex double")
    columns = ["insider_net_amount", "insider_net_shares", "buyback_total_shares", *HOLDINGS_FEATURES]
    holdings = spark.createDataFrame([(1, 2023, 100.0, 10.0, 1.0, *[3.0] * len(HOLDINGS_FEATURES)), (1, 2024, *[77.0] * len(columns))],
                                     "instrument_id int, year int, " + ", ".join(f"{name} double" for name in columns))
    row = features.size_and_holdings_features(monthly, asof, holdings).first()
    assert (row.total_assets_to_mcap, row.net_debt_to_mcap, row.ocf_to_mcap, row.capex_to_mcap) == (2.0, -1.0, 0.5, None)
    assert (row.insider_amount_to_mcap, row.insider_shares_to_total, row.buyback_shares_to_total) == (2.0, 2.0, 0.2)
    assert row.log_market_cap == pytest.approx(log(51))
    assert {row[name] for name in HOLDINGS_FEATURES} == {3.0}


def test_long_term_price_changes(spark):
    closes = [100.0 + month ** 1.5 for month in range(25)]
    monthly = spark.createDataFrame([(1, 2022 + i // 12, i % 12 + 1, close) for i, close in enumerate(closes)],
                                    "instrument_id int, year int, month int, month_end_price double")
    row = features.long_term_price_features(monthly).orderBy("year", "month").collect()[-1]
    last = closes[-1]
    assert (row.price_change_3m, row.price_change_6m, row.price_change_12m, row.price_change_24m) == pytest.approx(
        tuple((last / closes[-1 - lag] - 1) * 100 for lag in (3, 6, 12, 24)))
    assert row.momentum_2_12m == pytest.approx((closes[-2] / closes[-13] - 1) * 100)
    assert (row.pct_from_52w_high, row.pct_from_52w_low) == pytest.approx((0, (last / closes[-12] - 1) * 100))
    assert row.volatility_52w == pytest.approx(stdev(closes[i] / closes[i - 1] - 1 for i in range(13, 25)) * 100)


def test_daily_indicators_match_numpy(spark):
    closes = np.round(100 + np.random.default_rng(1).normal(size=60).cumsum(), 2)
    prices = spark.createDataFrame([(1, date(2024, 1, 1) + timedelta(days=i), Decimal(str(close)), 10, None) for i, close in enumerate(closes)],
                                   "instrument_id int, date date, close decimal(15,4), volume bigint, daily_return decimal(10,6)")
    rows = features.technical_indicators(prices).orderBy("date").collect()
    steps = np.diff(closes)[-14:]
    gain, loss = np.maximum(steps, 0).mean(), np.maximum(-steps, 0).mean()
    middle, width = closes[-20:].mean(), 2 * closes[-20:].std()
    assert rows[-1].sma_50 == pytest.approx(closes[-50:].mean()) and rows[48].sma_50 is None and rows[-1].sma_200 is None
    assert rows[-1].rsi_14 == pytest.approx(100 - 100 / (1 + gain / loss)) and rows[13].rsi_14 is None
    assert (rows[-1].bb_upper, rows[-1].bb_lower) == pytest.approx((middle + width, middle - width)) and rows[18].bb_upper is None


def test_annual_training_rows_carry_what_belongs_to_their_year(spark):
    fund = spark.createDataFrame([(1, 2022, 5, 1.0), (1, 2023, 5, 2.0), (1, 2023, 3, 9.0)], "instrument_id int, year int, period int, roe double")
    targets = spark.createDataFrame([(1, 2022, 12.0)], "instrument_id int, year int, next_year_return double")
    before = spark.createDataFrame([(1, 2023, 5, 0.5), (1, 2023, 3, 0.9)], "instrument_id int, report_year int, report_period int, volatility double")
    holdings = spark.createDataFrame([(1, 2023, 7)], "instrument_id int, year int, insider_trades int")
    found = values(features.annual_training_view(fund, targets, before, holdings), "year", "roe", "next_year_return", "volatility", "insider_trades")
    assert found == [(2022, 1.0, 12.0, None, None), (2023, 2.0, None, 0.5, 7)]


def test_price_summary_reads_the_newest_snapshot(spark):
    raw = (Responses().add("stockprices_1", prices_payload([("2024-01-01", 1.0), ("2024-01-02", 99.0)]), "2024-01-03", 1)
           .add("stockprices_1", prices_payload([("2024-02-03", 5.0), ("2024-02-01", 7.0), ("2024-02-02", 4.0)]), "2024-02-04", 1).frame(spark))
    assert [tuple(row) for row in inventory.price_summary(raw).collect()] == [
        (1, 3, date(2024, 2, 1), date(2024, 2, 3), Decimal("5.0000"), Decimal("4.0000"), Decimal("7.0000"))]


def test_report_summary_counts_each_feed(spark):
    def reports(*years):
        return {"reports": [{"year": year, "period": 5} for year in years]}

    raw = (Responses().add("reports_year_1", reports(2018, 2019, 2020), "2024-01-01", 1).add("reports_year_1", reports(2021, 2020), "2024-01-02", 1)
           .add("reports_quarter_1", reports(2017), "2024-01-01", 1).frame(spark))
    assert [tuple(row) for row in inventory.report_summary(raw).collect()] == [(1, 2, None, 1, 2020, 2021)]


def test_kpi_summary_counts_unnamed_kpis(spark):
    kpis = spark.createDataFrame([(1, 1, 2020), (1, 1, 2021), (1, 2, 2019), (1, 9, 2022)], "instrument_id int, kpi_id int, year int")
    catalog = spark.createDataFrame([(1, "pe"), (2, "debt")], "kpi_id int, column_name string")
    assert [tuple(row) for row in inventory.kpi_summary(kpis, catalog).collect()] == [(1, 3, 4, 2019, 2022, "debt, pe")]


def test_countries_of_the_universe(spark):
    (known, name), *_ = inventory.COUNTRY_NAMES.items()
    dimension = spark.createDataFrame([(1, known, True), (2, known, True), (3, known, False), (4, 99, True)],
                                      "instrument_id int, country_id int, in_universe boolean")
    assert values(inventory.country_counts(dimension), "country_id", "country", "instruments", order="country_id") == [(known, name, 2), (99, None, 1)]


def test_more_prices_make_more_tasks_for_the_daily_indicators(spark, monkeypatch):
    monkeypatch.setattr(features, "TASK_ROWS", 20)
    prices = spark.range(400).selectExpr("int(id % 40) instrument_id", "date_add(date'2024-01-01', int(id / 40)) date", "cast(5 as decimal(15,4)) close")
    found = features.technical_indicators(prices)
    assert found.rdd.getNumPartitions() == 20 and found.count() == 400
