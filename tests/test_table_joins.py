"""Joins of tables with a row per instrument and period, and what jobs build for them."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout
from datetime import date
from decimal import Decimal
from threading import Barrier
from types import SimpleNamespace

import pytest

from fjordlens.jobs.analytics import Backtest
from fjordlens.operators.materialize import materialize
from fjordlens.plans import features, targets
from fjordlens.plans.pipeline import Curated


def _plan(df) -> str:
    text = io.StringIO()
    with redirect_stdout(text):
        df.explain()
    return text.getvalue()


@pytest.fixture(scope="module")
def tables(spark):
    """Stored tables, whose files are far smaller than their rows in memory."""
    month_ends = spark.createDataFrame([(1, 2020, m, date(2020, m, 28), Decimal(m)) for m in (1, 2, 3)],
                                       "instrument_id int, year int, month int, month_end_date date, month_end_price decimal(15,4)")
    dividends = spark.createDataFrame([(1, 2020, 1, Decimal(12))], "instrument_id int, year int, month int, dps decimal(15,4)")
    reports = spark.createDataFrame([(1, 2018, 5, 2.0)], "instrument_id int, year int, period int, roe double")
    published = spark.createDataFrame([(1, 2018, date(2019, 4, 1))], "instrument_id int, year int, published date")
    return [materialize(table) for table in (month_ends, dividends, reports, published)]


def test_monthly_returns_collect_neither_side(tables):
    returns = targets.next_month_returns(*tables[:2])
    assert "Broadcast" not in _plan(returns)
    assert [row["_ret"] for row in returns.orderBy("month").collect()] == [200.0, 50.0, None]


def test_reports_of_months_collect_neither_side(tables):
    months, _, reports, published = tables
    found = features.fundamentals_asof_monthly(months, reports, published, ["roe"], reports.select("instrument_id", "year", "period"))
    assert "Broadcast" not in _plan(found)
    assert [(row["report_year"], row["roe"]) for row in found.collect()] == [(2018, 2.0)] * 3


def test_backtest_builds_its_labels_only_when_asked(spark, tmp_path, monkeypatch):
    built = []
    monkeypatch.setattr("fjordlens.plans.pipeline.Curated.labels", property(lambda tables: built.append(1)))
    backtest = Backtest(spark, str(tmp_path))
    assert not built
    backtest.labels
    assert built


def test_labels_collect_no_table_with_a_row_per_month(spark, tables):
    curated = Curated(SimpleNamespace(), reuse=False)
    months = tables[0].selectExpr("*", "1.0 as next_month_excess_return")
    dimension = spark.createDataFrame([(1, "Made-up AB")], "instrument_id int, name string")
    curated.__dict__ |= {"monthly_targets": months, "fundamentals": tables[2], "publication_dates": tables[3], "dimension": dimension}
    assert not re.search(r"BroadcastHashJoin \[instrument_id#\d+, year", _plan(curated.labels))
    assert curated.labels.count() == 3


def test_independent_tables_are_built_at_the_same_time(monkeypatch):
    meeting = Barrier(3, timeout=20)  # breaks unless all three are under way together
    for name in ("pre_report", "fundamentals", "holdings"):
        monkeypatch.setattr(Curated, name, property(lambda tables: meeting.wait() * 0))
    curated = Curated(SimpleNamespace(raw=None, kpi_catalog=[]))
    curated._together("pre_report", "fundamentals", "holdings")
    assert not meeting.broken
