"""Filling gaps of the stored daily prices from landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fjordlens.operators.latest import latest_row
from fjordlens.operators.merge import insert_missing, update_from
from fjordlens.plans.ingest import parse_envelopes
from fjordlens.plans.prices import BAR, with_daily_return
from fjordlens.sources import payloads as P

KEYS = ["instrument_id", "date"]
VALUES = ["open", "high", "low", "close", "volume"]


def delivered_bars(landed: DataFrame) -> DataFrame:
    """The newest usable bar per instrument and date in the landed price files, with its ``source_file`` and ``fetch_date``."""
    files = parse_envelopes(landed.filter(F.col("body").contains("stockprices_")))
    rows = files.filter(F.col("reason").isNull() & F.col("success") & P.is_instrument_feed("stockprices") & F.col("instrument_id").isNotNull())
    bars = P.price_bars(P.parse_payload(rows, P.PRICES_PAYLOAD), ["instrument_id", "fetch_timestamp", "file_path"]).filter(F.col("close") > 0)
    newest = latest_row(bars, KEYS, ["fetch_timestamp", "file_path", "pos"])
    return newest.select(*BAR, F.col("file_path").alias("source_file"), F.col("fetch_timestamp").alias("fetch_date"))


def price_repairs(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """Delivered bars that the stored prices lack (``inserted``) or hold without a positive close (``repaired``)."""
    held = stored.select(*KEYS, F.coalesce(F.col("close") > 0, F.lit(False)).alias("_usable"))
    action = F.when(F.col("_usable").isNull(), "inserted").when(~F.col("_usable"), "repaired")
    return delivered.join(held, KEYS, "left").withColumn("action", action).filter("action is not null").drop("_usable")


def completed_prices(stored: DataFrame, repairs: DataFrame) -> DataFrame:
    """The stored prices with the repairs, and daily returns to match."""
    bars, new = stored.select(*BAR, "fetch_date"), repairs.select(*BAR, "fetch_date")
    repaired = update_from(bars, new, KEYS, [*VALUES, "fetch_date"])
    return with_daily_return(insert_missing(repaired, new, KEYS))
