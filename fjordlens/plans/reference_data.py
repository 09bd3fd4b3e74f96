"""Instrument dimension and KPI fundamentals from stored payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fjordlens.functions.columns import dec
from fjordlens.operators.latest import latest_row, newest_version_rows
from fjordlens.sources import payloads as P


def instrument_dimension(raw: DataFrame) -> DataFrame:
    """One row per instrument from the newest ``instruments`` snapshot of each page.

    A ``page`` of NULL is its own page.  When an instrument is listed by
    several pages, the newest snapshot (then the greater id, then the earlier
    list position) wins.  ``in_universe`` marks the Nordic countries 1-4.
    """
    snaps = P.instrument_snapshots(raw)
    newest = newest_version_rows(snaps, ["page"], ["fetch_timestamp", "id"])
    elements = P.instrument_elements(newest).withColumn("_neg_pos", -F.col("pos"))
    cols = ["instrument_id", "name", "ticker", "isin", "country_id", "sector", "market", "country",
            "fetch_timestamp", "id", "_neg_pos"]
    dim = latest_row(elements.select(*cols), ["instrument_id"], ["fetch_timestamp", "id", "_neg_pos"])
    return dim.select(
        "instrument_id", "name", "ticker", "isin", "country_id", "sector", "market", "country",
        F.coalesce(F.col("country_id").between(1, 4), F.lit(False)).alias("in_universe"))


def newest_names(raw: DataFrame) -> DataFrame:
    """The name of each instrument in the newest snapshot listing it, over all pages."""
    elements = P.instrument_elements(P.instrument_snapshots(raw)).withColumn("_neg_pos", -F.col("pos"))
    named = latest_row(elements.select("instrument_id", "name", "fetch_timestamp", "id", "_neg_pos"),
                       ["instrument_id"], ["fetch_timestamp", "id", "_neg_pos"])
    return named.select("instrument_id", "name")


def kpi_long(raw: DataFrame) -> DataFrame:
    """Every KPI batch version unnested to (instrument, KPI, year, period, value, fetch)."""
    rows = P.kpi_long_rows(P.kpi_batches(raw))
    return rows.select("source_id", "instrument_id", "kpi_id", "year", "period", "value", "fetch_timestamp")


def fundamentals(kpi_rows: DataFrame, catalog: list[dict], dimension: DataFrame,
                 mode: str = "max") -> DataFrame:
    """Wide fundamentals: one row per (instrument, year, period), one typed column per KPI.

    ``mode="max"`` keeps the largest value over all stored versions (a
    downward restatement is lost); ``mode="latest"`` keeps the value of the
    newest fetch.  Values are rounded half up to the catalogue type and are
    NULL on overflow.  The conditional aggregation is one hash aggregate with
    a map-side partial step.
    """
    if mode not in ("max", "latest"):
        raise ValueError("mode must be 'max' or 'latest'")
    ids = [r["kpi_id"] for r in catalog]
    rows = kpi_rows.filter(F.col("kpi_id").isin(ids))
    aggs = []
    for r in catalog:
        hit = F.col("kpi_id") == F.lit(r["kpi_id"])
        if mode == "max":
            agg = F.max(F.when(hit, F.col("value")))
        else:
            agg = F.max_by(F.when(hit, F.col("value")),
                           F.when(hit, F.struct("fetch_timestamp", "source_id")))
        aggs.append(dec(agg, r["decimal_precision"], r["decimal_scale"]).alias(r["column_name"]))
    wide = rows.groupBy("instrument_id", "year", "period").agg(
        *aggs, F.max("fetch_timestamp").alias("fetch_date"))
    names = dimension.select("instrument_id", F.col("name").alias("company_name"), "sector", "market", "country")
    out = wide.join(names, "instrument_id", "left")
    return out.select("instrument_id", "year", "period", "company_name", "sector", "market", "country",
                      *[r["column_name"] for r in catalog], "fetch_date")


def annual(fund: DataFrame) -> DataFrame:
    """Full-year rows (``period = 5``)."""
    return fund.filter(F.col("period") == 5)
