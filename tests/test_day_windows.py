"""The rows of a window of calendar days, and how they are found."""

from __future__ import annotations

import io
from contextlib import redirect_stdout
from datetime import date, timedelta

import pytest

from fjordlens.operators.materialize import materialize
from fjordlens.operators.temporal import day_window_join

START = date(2020, 1, 1)


@pytest.fixture(scope="module")
def tables(spark):
    anchors = [(k, START + timedelta(days=37 * i + k)) for k in (1, 2) for i in range(12)] + [(1, START), (3, None)]
    series = [(k, START + timedelta(days=i), float(i)) for k in (1, 2) for i in range(-60, 420) if i % 7 != k]
    return anchors, series, spark.createDataFrame(anchors, "id int, day date"), spark.createDataFrame(series + [(1, None, 0.0)], "id int, date date, x double")


@pytest.mark.parametrize("first,last", [(0, 40), (1, 40), (3, 3)])
def test_day_window_holds_exactly_its_days(tables, first, last):
    anchors, series, a, s = tables
    got = sorted(tuple(r) for r in day_window_join(a, s, "id", "day", "date", first, last).select("id", "day", "n", "x").collect())
    want = sorted((k, day, (day - d).days, x) for k, day in anchors if day for j, d, x in series if j == k and first <= (day - d).days <= last)
    assert got == want and want


def test_day_window_sends_no_side_to_every_task(tables):
    a, s = (materialize(table) for table in tables[2:])  # stored tables have a known, here small, size
    text = io.StringIO()
    with redirect_stdout(text):
        day_window_join(a, s, "id", "day", "date", 0, 40).explain()
    assert "Broadcast" not in text.getvalue()
