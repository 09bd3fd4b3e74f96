"""Rules of the response store: what counts, what is kept and how it is numbered.  All responses are made up."""

from __future__ import annotations

import json
from datetime import date, datetime

import pytest

from fjordlens.jobs import store
from fjordlens.operators.materialize import materialize, release
from fjordlens.plans import events, inventory, reference_data
from fjordlens.session import shared_dir
from fjordlens.sources.tables import Store
from fjordlens.streaming.ingest_stream import LANDED_SCHEMA
from tests.helpers import Responses, ts

BATCH = "kpi_pe_batch"


def batch(*instruments):
    return {"kpiId": 2, "kpisList": [{"instrument": i, "values": [{"y": 2020, "p": 5, "v": 1.0}]} for i in instruments]}


def test_first_array_is_an_array(spark):
    raw = Responses().add("x", '{"b":[1,2],"a":"[x"}', "2024-01-01").add("x", '{"a":[],"b":1}', "2024-01-01").add("x", "[1]", "2024-01-01")
    got = [(r.json_type, r["keys"], r.array_len) for r in inventory.payload_profile(raw.frame(spark)).orderBy("id").collect()]
    assert got == [("object", ["a", "b"], 2), ("object", ["a", "b"], 0), ("array", None, None)]


def test_old_lists_only_lend_names(spark):
    empty = {"dimension": "instrument_id int", "prices": "instrument_id int, days int, first_date date, last_date date",
             "reports": "instrument_id int, annual_reports int, r12_reports int, quarterly_reports int",
             "kpis": "instrument_id int, kpis long, data_points long"}
    frames = {name: spark.createDataFrame([], schema) for name, schema in empty.items()}
    frames["prices"] = spark.createDataFrame([(1, 5, None, None)], empty["prices"])
    names = spark.createDataFrame([(1, "One"), (2, "Gone")], "instrument_id int, name string")
    assert [(r.instrument_id, r.name, r.days) for r in inventory.coverage_report(names, **frames).collect()] == [(1, "One", 5)]


def landed(spark, folder, bodies):
    rows = [(f"f{i}", ts("2024-01-02"), json.dumps(
        {"timestamp": f"2024-01-01T0{i}:00:00Z", "endpoint_name": "stockprices_1", "success": True, "error": None, "data": data}))
        for i, data in bodies]
    spark.createDataFrame([*rows, ("bad", ts("2024-01-02"), "{")], LANDED_SCHEMA).write.mode("overwrite").parquet(f"{folder}/landed_envelopes.parquet")


def test_ingest_keeps_the_text_and_adds_nothing_twice(spark, tmp_path):
    data = {"z": [10.0, 12172362.0], "a": "1e5 "}
    landed(spark, tmp_path, [(1, data), (2, "text")])
    out = f"{tmp_path}/out"
    for _ in range(2):
        rows = store.ingest_landed_envelopes(spark, str(tmp_path), out).collect()
        assert [(r.source_file, r.raw_data) for r in rows] == [("f1", json.dumps(data, separators=(",", ":")))]
    assert [r.file_path for r in spark.read.parquet(f"{out}/quarantine").collect()] == ["bad"]
    assert store.ingest_landed_envelopes(spark, str(tmp_path)).count() == 1


def test_stages_leave_no_folders(spark):
    """Released stages are gone, so repeated runs don't pile up."""
    from pathlib import Path

    stages = Path(shared_dir(spark).removeprefix("file:")) / "stages"
    before = set(stages.iterdir()) if stages.exists() else set()
    for _ in range(3):
        stage = materialize(spark.range(5).toDF("id"))
        assert stage.count() == 5
        release(stage)
    assert set(stages.iterdir()) == before


def test_instruments_come_from_the_newest_list_of_each_page(spark):
    def listed(*rows):
        return {"instruments": [{"insId": i, "name": name, "countryId": country} for i, name, country in rows]}

    raw = (Responses().add("instruments", listed((1, "Old", 1), (9, "Dropped", 1)), "2024-01-01", params={"page": "1"})
           .add("instruments", listed((1, "New ", 4), (None, "x", 1)), "2024-01-02", params={"page": "1"})
           .add("instruments", listed((1, "Older page", 1), (2, "Two", 5), (3, "Three", None)), "2024-01-01").frame(spark))
    got = {r.instrument_id: (r.name, r.in_universe) for r in reference_data.instrument_dimension(raw).collect()}
    assert got == {1: ("New ", True), 2: ("Two", False), 3: ("Three", False)}


def test_fundamentals_by_largest_and_by_newest_value(spark):
    kpis = spark.createDataFrame(
        [(1, 7, 2, 2020, 5, 3.456, datetime(2024, 1, 1)), (2, 7, 2, 2020, 5, 2.0, datetime(2024, 1, 2)),
         (2, 7, 3, 2020, 5, 1e9, datetime(2024, 1, 2)), (2, 7, 99, 2021, 5, 1.0, datetime(2024, 1, 2))],
        "source_id long, instrument_id int, kpi_id int, year int, period int, value double, fetch_timestamp timestamp")
    catalog = [{"kpi_id": 2, "column_name": "pe", "decimal_precision": 10, "decimal_scale": 2},
               {"kpi_id": 3, "column_name": "small", "decimal_precision": 5, "decimal_scale": 2}]
    names = spark.createDataFrame([(7, "Seven", None, None, None)], "instrument_id int, name string, sector string, market string, country string")
    for mode, pe in (("max", 3.46), ("latest", 2.0)):
        rows = reference_data.fundamentals(kpis, catalog, names, mode).collect()
        assert [(r.year, r.company_name, float(r.pe), r.small, r.fetch_date.day) for r in rows] == [(2020, "Seven", pe, None, 2)]


def test_report_dates_follow_the_newest_snapshot(spark):
    def reports(*rows):
        return {"reports": [{"year": year, "period": 5, "report_Date": day} for year, day in rows]}

    raw = (Responses().add("reports_year_3", reports((2020, "2021-02-01T00:00:00"), (2019, "2020-02-01")), "2024-01-01", instrument=3)
           .add("reports_year_3", reports((2020, "2021-02-09T00:00:00"), (2019, None)), "2024-01-02", instrument=3).frame(spark))
    got = {r.year: r.report_date for r in events.report_dates(raw).collect()}
    assert got == {2020: date(2021, 2, 9), 2019: date(2020, 2, 1)}


def test_tiers_follow_the_catalogue(spark, sf_tiny):
    data = Store(spark, sf_tiny)
    tiers = {r.tier: r.kpi_count for r in inventory.kpi_tiers(data.raw, data.kpi_catalog_df).collect()}
    assert set(tiers) <= {"model feature", "stored only", "not in catalogue"}
    assert sum(tiers.values()) >= data.raw.select("kpi_name").dropna().distinct().count() > 0


def test_validation_report_has_a_verdict(spark, sf_tiny):
    rows = store.validation_report(spark, sf_tiny).collect()
    assert len(rows) >= 8 and len({tuple(r) for r in rows}) == len(rows)
