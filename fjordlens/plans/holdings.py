"""Insider trades, share buybacks and their yearly totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fjordlens.functions.columns import date_prefix, dec
from fjordlens.operators.latest import newest_version_rows
from fjordlens.sources import payloads as P


def _entries(raw: DataFrame, endpoint: str, snapshots: str) -> DataFrame:
    if snapshots not in ("newest", "all"):
        raise ValueError("snapshots must be 'newest' or 'all'")
    entries = P.holdings_entries(raw, endpoint)
    if snapshots == "newest":
        # Each snapshot repeats all earlier events, so only the newest snapshot
        # that lists an instrument is read; summing all would count trades twice.
        entries = newest_version_rows(entries, ["instrument_id"], ["fetch_timestamp", "id"])
    return entries.select("instrument_id", F.explode("values").alias("v"))


def insider_trades(raw: DataFrame, snapshots: str = "newest") -> DataFrame:
    """Dated insider trades: signed shares and unsigned amount."""
    v = _entries(raw, "holdings_insider", snapshots)
    return (v.select("instrument_id", date_prefix("v.transactionDate").alias("trade_date"),
                     F.col("v.shares").try_cast("bigint").alias("shares"), dec("v.amount", 20, 2).alias("amount"))
            .filter(F.col("trade_date").isNotNull()))


def buyback_events(raw: DataFrame, snapshots: str = "newest") -> DataFrame:
    """Dated buyback events: signed share change, price and share of capital."""
    v = _entries(raw, "holdings_buyback", snapshots)
    return (v.select("instrument_id", date_prefix("v.date").alias("event_date"),
                     F.col("v.change").try_cast("bigint").alias("change"), dec("v.price", 15, 4).alias("price"),
                     dec("v.sharesProc", 10, 6).alias("shares_pct"))
            .filter(F.col("event_date").isNotNull()))


def holdings_yearly(trades: DataFrame, buybacks: DataFrame) -> DataFrame:
    """Yearly insider and buyback totals; a side with no events stays NULL, not 0."""
    ins = trades.groupBy("instrument_id", F.year("trade_date").alias("year")).agg(
        F.sum("shares").alias("insider_net_shares"),
        dec(F.sum("amount"), 20, 2).alias("insider_net_amount"),
        F.count_if(F.col("shares") > 0).cast("int").alias("insider_buy_count"),
        F.count_if(F.col("shares") < 0).cast("int").alias("insider_sell_count"),
        F.count("*").cast("int").alias("insider_transaction_count"))
    ins = ins.withColumn("insider_buy_ratio",
                         dec(F.col("insider_buy_count") / F.col("insider_transaction_count"), 5, 4))
    bb = (buybacks.filter(F.col("change") > 0)
          .groupBy("instrument_id", F.year("event_date").alias("year")).agg(
              F.sum("change").alias("buyback_total_shares"),
              dec(F.sum(F.col("change") * F.col("price")), 20, 2).alias("buyback_total_amount"),
              F.count("*").cast("int").alias("buyback_count"),
              F.max("shares_pct").alias("buyback_shares_pct")))
    out = ins.join(bb, ["instrument_id", "year"], "full")
    return out.select("instrument_id", "year", "insider_net_shares", "insider_net_amount", "insider_buy_count",
                      "insider_sell_count", "insider_transaction_count", "insider_buy_ratio",
                      "buyback_total_shares", "buyback_total_amount", "buyback_count", "buyback_shares_pct")


# Reference SQL (DuckDB): yearly insider and buyback totals from the newest snapshot listing each instrument.
HOLDINGS_YEARLY_SQL = """
WITH ins_rows AS (
    SELECT id, fetch_timestamp,
           json_transform(raw_data, '{"list":[{"insId":"INTEGER","values":[{"transactionDate":"VARCHAR","shares":"DECIMAL(38,8)","amount":"DECIMAL(38,8)"}]}]}') AS p
    FROM api_responses
    WHERE success AND endpoint_name = 'holdings_insider' AND raw_data IS NOT NULL AND json_valid(raw_data)
), ins_entries AS (
    SELECT id, fetch_timestamp, e.insId AS instrument_id, e."values" AS vals
    FROM (SELECT id, fetch_timestamp, unnest(p.list) AS e FROM ins_rows) WHERE e.insId IS NOT NULL
), ins_newest AS (
    SELECT * FROM ins_entries
    QUALIFY rank() OVER (PARTITION BY instrument_id ORDER BY fetch_timestamp DESC, id DESC) = 1
), trades AS (
    SELECT instrument_id, CAST(try_strptime(substr(v.transactionDate, 1, 10), '%Y-%m-%d') AS DATE) AS trade_date,
           CAST(trunc(v.shares) AS BIGINT) AS shares, CAST(v.amount AS DECIMAL(20,2)) AS amount
    FROM (SELECT instrument_id, unnest(vals) AS v FROM ins_newest)
), ins AS (
    SELECT instrument_id, CAST(year(trade_date) AS INTEGER) AS year, sum(shares) AS insider_net_shares,
           CAST(sum(amount) AS DECIMAL(20,2)) AS insider_net_amount,
           CAST(count(*) FILTER (WHERE shares > 0) AS INTEGER) AS insider_buy_count,
           CAST(count(*) FILTER (WHERE shares < 0) AS INTEGER) AS insider_sell_count,
           CAST(count(*) AS INTEGER) AS insider_transaction_count,
           CAST(count(*) FILTER (WHERE shares > 0) / count(*) AS DECIMAL(5,4)) AS insider_buy_ratio
    FROM trades WHERE trade_date IS NOT NULL GROUP BY ALL
), bb_rows AS (
    SELECT id, fetch_timestamp,
           json_transform(raw_data, '{"list":[{"insId":"INTEGER","values":[{"date":"VARCHAR","change":"DECIMAL(38,8)","price":"DECIMAL(38,8)","sharesProc":"DECIMAL(38,8)"}]}]}') AS p
    FROM api_responses
    WHERE success AND endpoint_name = 'holdings_buyback' AND raw_data IS NOT NULL AND json_valid(raw_data)
), bb_entries AS (
    SELECT id, fetch_timestamp, e.insId AS instrument_id, e."values" AS vals
    FROM (SELECT id, fetch_timestamp, unnest(p.list) AS e FROM bb_rows) WHERE e.insId IS NOT NULL
), bb_newest AS (
    SELECT * FROM bb_entries
    QUALIFY rank() OVER (PARTITION BY instrument_id ORDER BY fetch_timestamp DESC, id DESC) = 1
), events AS (
    SELECT instrument_id, CAST(try_strptime(substr(v.date, 1, 10), '%Y-%m-%d') AS DATE) AS event_date,
           CAST(trunc(v.change) AS BIGINT) AS change, CAST(v.price AS DECIMAL(15,4)) AS price,
           CAST(v.sharesProc AS DECIMAL(10,6)) AS shares_pct
    FROM (SELECT instrument_id, unnest(vals) AS v FROM bb_newest)
), bb AS (
    SELECT instrument_id, CAST(year(event_date) AS INTEGER) AS year, sum(change) AS buyback_total_shares,
           CAST(sum(change * price) AS DECIMAL(20,2)) AS buyback_total_amount,
           CAST(count(*) AS INTEGER) AS buyback_count, max(shares_pct) AS buyback_shares_pct
    FROM events WHERE event_date IS NOT NULL AND change > 0 GROUP BY ALL
)
SELECT coalesce(ins.instrument_id, bb.instrument_id) AS instrument_id, coalesce(ins.year, bb.year) AS year,
       insider_net_shares, insider_net_amount, insider_buy_count, insider_sell_count, insider_transaction_count,
       insider_buy_ratio, buyback_total_shares, buyback_total_amount, buyback_count, buyback_shares_pct
FROM ins FULL OUTER JOIN bb ON ins.instrument_id = bb.instrument_id AND ins.year = bb.year
"""
