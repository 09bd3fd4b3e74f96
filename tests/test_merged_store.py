"""Merging landed files into the stored responses, revisions, and what was known on a day.  All data is made up."""

from __future__ import annotations

import json
from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from fjordlens.jobs import store
from fjordlens.plans import point_in_time, revisions
from fjordlens.streaming.ingest_stream import LANDED_SCHEMA
from tests.helpers import Responses, prices_payload, ts


def land(spark, folder, files):
    rows = [(path, ts("2024-03-01"), body if isinstance(body, str) else json.dumps(
        {"timestamp": f"{body[0]}:00Z", "endpoint_name": "stockprices_1", "success": body[1] is not None, "error": None,
         "data": body[1]})) for path, body in files.items()]
    spark.createDataFrame(rows, LANDED_SCHEMA).write.mode("overwrite").parquet(f"{folder}/landed_envelopes.parquet")


def test_landed_payloads_merge_into_the_store(spark, tmp_path):
    a, b, c = {"n": 1}, {"n": 2}, {"n": 3}
    raw = Responses().add("stockprices_1", a, "2024-01-30", instrument=1).add("other", c, "2024-02-01").frame(spark)
    raw.write.parquet(f"{tmp_path}/api_responses.parquet")
    files = {"f1": ("2024-01-31T08:00", {"n": 1.0}), "f2": ("2024-02-02T08:00", b), "f3": ("2024-02-02T09:00", c),
             "f4": ("2024-02-02T07:00", None), "f5": ("2024-01-30T23:00", b), "f6": "{"}
    expected = {"f1": "unchanged", "f2": "appended", "f3": "same_day", "f4": "failure", "f5": "same_day", "f6": "quarantined"}
    land(spark, tmp_path, files)
    out = f"{tmp_path}/store"
    for _ in range(2):
        got = {r.file_path: r.outcome for r in store.update_response_store(spark, str(tmp_path), out).collect()}
        assert got == expected
        rows = store.updated_responses(spark, str(tmp_path), out).collect()
        assert sorted((r.fetch_timestamp.strftime("%m-%d %H"), r.raw_data, r.success) for r in rows) == [
            ("01-31 08", '{"n": 1}', True), ("02-01 00", '{"n": 3}', True), ("02-02 07", None, False), ("02-02 08", '{"n":2}', True)]
    land(spark, tmp_path, {**files, "f7": ("2024-02-03T08:00", b), "f8": ("2024-01-31T09:00", c), "f9": ("2024-02-04T08:00", a)})
    got = {r.file_path: r.outcome for r in store.update_response_store(spark, str(tmp_path), out).collect()}
    assert got == {**expected, "f7": "unchanged", "f8": "same_day", "f9": "appended"}


def test_revisions_compare_with_the_delivery_before(spark):
    rows = Responses()
    for i, close in enumerate((10, 12, 12.0, None, 10)):
        rows.add("stockprices_1", prices_payload([("2024-01-01", close)]), f"2024-02-0{i + 1}", instrument=1)
    for day, value in (("2024-02-01", 1.5), ("2024-02-02", 2)):
        rows.add("kpi_pe_batch", {"kpiId": 2, "kpisList": [{"instrument": 1, "values": [{"y": 2023, "p": 5, "v": value}]}]}, day)
    got = revisions.refetch_revisions(rows.frame(spark)).orderBy("point", "new_id").collect()
    assert [(r.kpi_id, r.point, float(r.old_value), float(r.new_value), r.old_id, r.new_id) for r in got] == [
        (2, "2023-5", 1.5, 2.0, 6, 7), (None, "2024-01-01", 10.0, 12.0, 1, 2), (None, "2024-01-01", 12.0, 10.0, 3, 5)]


def test_nothing_later_is_known(spark):
    prices = spark.createDataFrame([(1, date(2023, 4, 6), Decimal(5)), (1, date(2023, 4, 10), Decimal(0)), (1, date(2023, 4, 11), Decimal(9))],
                                   "instrument_id int, date date, close decimal(15,4)")
    fund = spark.createDataFrame([(1, 2021, 5, 1.0), (1, 2022, 5, None), (2, 2022, 5, 3.0), (2, 2022, 4, 4.0), (3, 2022, 5, 5.0)],
                                 "instrument_id int, year int, period int, roe double")
    dates = spark.createDataFrame([(1, 2022, 5, date(2023, 4, 10)), (3, 2022, 5, date(2023, 4, 11))],
                                  "instrument_id int, year int, period int, report_date date")
    trades = spark.createDataFrame([(4, date(2023, 4, 10), 7), (4, date(2023, 5, 1), 1)], "instrument_id int, trade_date date, shares long")
    bought = spark.createDataFrame([(4, date(2023, 1, 1), 3), (5, date(2023, 1, 1), -3)], "instrument_id int, event_date date, change long")
    got = {r.instrument_id: tuple(r)[1:] for r in point_in_time.company_as_of(F.lit(date(2023, 4, 10)), prices, fund, dates, trades, bought, ["roe"]).collect()}
    assert got == {1: (date(2023, 4, 6), Decimal(5), 2022, date(2023, 4, 10), None, None, None),
                   2: (None, None, 2022, date(2023, 4, 1), 3.0, None, None), 4: (None, None, None, None, None, 7, 3)}


def test_a_late_report_leaks_until_it_is_out(spark):
    used = spark.createDataFrame([(1, 2024, 4, 2023), (1, 2024, 5, 2023), (1, 2024, 3, None), (2, 2024, 4, 2023)],
                                 "instrument_id int, year int, month int, report_year int")
    dividends = spark.createDataFrame([(1, 2024, 4, 2023)], "instrument_id int, year int, month int, dividend_year int")
    ends = spark.createDataFrame([(1, 2024, 4, date(2024, 4, 10))], "instrument_id int, year int, month int, month_end_date date")
    published = spark.createDataFrame([(1, 2023, date(2024, 4, 1)), (2, 2023, date(2024, 4, 1))], "instrument_id int, year int, published date")
    real = spark.createDataFrame([(1, 2023, 5, date(2024, 4, 10)), (2, 2023, 4, date(2024, 9, 1))], "instrument_id int, year int, period int, report_date date")
    got = {(r.instrument_id, r.month, r.source): r.status for r in point_in_time.lookahead_audit(used, dividends, ends, published, real).collect()}
    assert got == {(1, 4, "fundamentals"): "leak", (1, 5, "fundamentals"): "ok", (1, 4, "dividend"): "leak", (2, 4, "fundamentals"): "unknown"}
