"""Daily price table and the period ends derived from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fjordlens.functions.columns import dec
from fjordlens.operators.latest import latest_row
from fjordlens.sources import payloads as P


BAR = ["instrument_id", "date", "open", "high", "low", "close", "volume"]


def newest_bars(raw: DataFrame) -> DataFrame:
    """Newest fetched OHLCV per (instrument, date) with its ``fetch_date``.

    Overlapping snapshots are reconciled with an aggregate (newest fetch,
    then greater id, wins), so dates found only in older snapshots survive.
    """
    bars = P.price_elements(raw).select(*BAR, "fetch_timestamp", "id", "pos")
    newest = latest_row(bars, ["instrument_id", "date"], ["fetch_timestamp", "id", "pos"])
    return newest.select(*BAR, F.col("fetch_timestamp").alias("fetch_date"))


def with_daily_return(bars: DataFrame) -> DataFrame:
    """Add the fractional change from the previous row, NULL unless the previous close is positive."""
    prev = F.lag("close").over(Window.partitionBy("instrument_id").orderBy("date"))
    ret = F.when((prev > 0) & F.col("close").isNotNull(),
                 dec(F.try_divide(F.col("close") - prev, prev), 10, 6))
    return bars.select(*BAR, ret.alias("daily_return"), "fetch_date")


def curated_prices(raw: DataFrame) -> DataFrame:
    """Daily prices with the daily return."""
    return with_daily_return(newest_bars(raw))


def refreshed_prices(stored: DataFrame, new: DataFrame) -> DataFrame:
    """The stored price table after responses that are all newer than those it was built from."""
    bars = newest_bars(new)
    kept = stored.select(*BAR, "fetch_date").join(bars, ["instrument_id", "date"], "left_anti")
    return with_daily_return(kept.unionByName(bars))


def valid_closes(prices: DataFrame) -> DataFrame:
    """Rows with a positive close."""
    return prices.filter(F.col("close") > 0)


def year_end_prices(prices: DataFrame) -> DataFrame:
    """Last valid close of each calendar year (an unfinished year counts)."""
    return (valid_closes(prices)
            .groupBy("instrument_id", F.year("date").alias("year"))
            .agg(F.max_by("close", "date").alias("price")))


def month_end_prices(prices: DataFrame) -> DataFrame:
    """Last valid close and its date per instrument and calendar month."""
    return (valid_closes(prices)
            .groupBy("instrument_id", F.year("date").alias("year"), F.month("date").alias("month"))
            .agg(F.max("date").alias("month_end_date"), F.max_by("close", "date").alias("month_end_price")))


# Reference SQL (DuckDB, tables registered as views) stating what the price queries return.
_PRICE_BARS_SQL = """
WITH rows AS (
    SELECT id, instrument_id, fetch_timestamp,
           json_transform(raw_data, '{"stockPricesList":[{"d":"VARCHAR","o":"DECIMAL(38,8)","h":"DECIMAL(38,8)","l":"DECIMAL(38,8)","c":"DECIMAL(38,8)","v":"DECIMAL(38,8)"}]}') AS p
    FROM api_responses
    WHERE success AND raw_data IS NOT NULL AND instrument_id IS NOT NULL
      AND regexp_full_match(endpoint_name, 'stockprices_[0-9]+') AND json_valid(raw_data)
), bars AS (
    SELECT id, instrument_id, fetch_timestamp, unnest(p.stockPricesList) AS b FROM rows
), dated AS (
    SELECT id, instrument_id, fetch_timestamp,
           CAST(try_strptime(substr(b.d, 1, 10), '%Y-%m-%d') AS DATE) AS date,
           CAST(b.o AS DECIMAL(15,4)) AS open, CAST(b.h AS DECIMAL(15,4)) AS high,
           CAST(b.l AS DECIMAL(15,4)) AS low, CAST(b.c AS DECIMAL(15,4)) AS close,
           CAST(b.v AS BIGINT) AS volume
    FROM bars
), newest AS (
    SELECT * FROM dated WHERE date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY instrument_id, date ORDER BY fetch_timestamp DESC, id DESC) = 1
), prices AS (
    SELECT instrument_id, date, open, high, low, close, volume,
           CASE WHEN lag(close) OVER w > 0 AND close IS NOT NULL
                THEN CAST((CAST(close AS DOUBLE) - lag(close) OVER w) / lag(close) OVER w AS DECIMAL(10,6)) END
               AS daily_return,
           fetch_timestamp AS fetch_date
    FROM newest
    WINDOW w AS (PARTITION BY instrument_id ORDER BY date)
)
"""

CURATED_PRICES_SQL = _PRICE_BARS_SQL + "SELECT * FROM prices"

MONTH_END_PRICES_SQL = _PRICE_BARS_SQL + """
SELECT instrument_id, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       max(date) AS month_end_date, arg_max(close, date) AS month_end_price
FROM prices WHERE close > 0
GROUP BY ALL
"""
