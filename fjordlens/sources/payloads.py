"""Parsing of stored JSON payloads with declared schemas.

Every payload family has a ``StructType`` declared here; nothing is inferred.
Numbers are read as wide decimals so delivered digits stay exact, then cast to
the curated type (rounding half up, NULL on overflow).  Each reader filters on
the endpoint name before parsing, so the name predicate reaches the Parquet
scan and only the needed payloads are parsed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fjordlens.catalog import REPORT_FIELDS
from fjordlens.functions.columns import date_prefix, dec

NUM = T.DecimalType(38, 8)
CORRUPT = "_corrupt_record"


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


INSTRUMENT = _struct([
    ("insId", T.IntegerType()), ("name", T.StringType()), ("ticker", T.StringType()),
    ("isin", T.StringType()), ("instrument", T.IntegerType()), ("countryId", T.IntegerType()),
    ("sector", T.StringType()), ("marketName", T.StringType()), ("countryName", T.StringType()),
])
INSTRUMENTS_PAYLOAD = _struct([("instruments", T.ArrayType(INSTRUMENT))])

KPI_VALUE = _struct([("y", T.IntegerType()), ("p", T.IntegerType()), ("v", NUM)])
KPI_ENTRY = _struct([("instrument", T.IntegerType()), ("values", T.ArrayType(KPI_VALUE))])
KPI_BATCH_PAYLOAD = _struct([("kpiId", T.IntegerType()), ("kpisList", T.ArrayType(KPI_ENTRY))])

PRICE_BAR = _struct([("d", T.StringType()), ("o", NUM), ("h", NUM), ("l", NUM), ("c", NUM), ("v", NUM)])
PRICES_PAYLOAD = _struct([("stockPricesList", T.ArrayType(PRICE_BAR))])

REPORT = _struct([("year", T.IntegerType()), ("period", T.IntegerType()), ("report_Date", T.StringType())]
                 + [(f, NUM) for f in REPORT_FIELDS])
REPORTS_PAYLOAD = _struct([("reports", T.ArrayType(REPORT))])

INSIDER_VALUE = _struct([("transactionDate", T.StringType()), ("shares", NUM), ("amount", NUM)])
BUYBACK_VALUE = _struct([("date", T.StringType()), ("change", NUM), ("price", NUM), ("sharesProc", NUM)])
INSIDER_PAYLOAD = _struct([("list", T.ArrayType(_struct([("insId", T.IntegerType()), ("values", T.ArrayType(INSIDER_VALUE))])))])
BUYBACK_PAYLOAD = _struct([("list", T.ArrayType(_struct([("insId", T.IntegerType()), ("values", T.ArrayType(BUYBACK_VALUE))])))])

INDEX_BAR = _struct([("timestamp", T.LongType()), ("close", NUM)])
INDEX_PAYLOAD = _struct([("ohlc", T.ArrayType(INDEX_BAR))])


def with_corrupt(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(CORRUPT, T.StringType(), True)])


def parse_payload(df: DataFrame, schema: T.StructType, text: str = "raw_data", alias: str = "payload") -> DataFrame:
    """Add ``alias`` = parsed ``text`` and keep only rows whose text is valid JSON.

    Text that does not match the declared types is still parsed field by
    field; the slower validity check runs only for such rows.
    """
    parsed = F.from_json(F.col(text), with_corrupt(schema), {"columnNameOfCorruptRecord": CORRUPT})
    out = df.withColumn(alias, parsed)
    valid = F.when(F.col(f"{alias}.{CORRUPT}").isNull(), F.lit(True)).otherwise(
        F.get_json_object(F.col(text), "$").isNotNull())
    return out.filter(F.col(text).isNotNull() & valid)


FEEDS = ("stockprices", "reports", "kpi", "holdings", "instruments", "index")


def feed_of(name: str = "endpoint_name") -> Column:
    """The feed that an endpoint belongs to: the part of its name before the first ``_`` if one of ``FEEDS``, else ``other``."""
    start = F.substring_index(name, "_", 1)
    return F.when(start.isin(*FEEDS), start).otherwise("other")


def ok_rows(raw: DataFrame, feed: str, name_filter: Column, columns: list[str]) -> DataFrame:
    """Successful responses of a feed matching ``name_filter``, with a pruned column list.

    If the responses are stored by feed, only the files of that feed are read.
    """
    if "feed" in raw.columns:
        raw = raw.filter(F.col("feed") == feed)
    return raw.filter(F.col("success") & name_filter).select(*columns)


BASE = ["id", "endpoint_name", "instrument_id", "kpi_name", "fetch_timestamp", "raw_data"]


def is_kpi_batch(name: str = "endpoint_name") -> Column:
    c = F.col(name)
    return c.startswith("kpi_") & c.endswith("_batch")


def is_instrument_feed(feed: str, name: str = "endpoint_name") -> Column:
    c = F.col(name)
    return c.startswith(f"{feed}_") & c.rlike(f"^{feed}_[0-9]+$")


# --- instruments -------------------------------------------------------------

def instrument_snapshots(raw: DataFrame) -> DataFrame:
    """Successful, parseable ``instruments`` payloads with their ``page`` parameter."""
    rows = ok_rows(raw, "instruments", F.col("endpoint_name") == "instruments",
                   ["id", "fetch_timestamp", "raw_data", "request_params"])
    rows = parse_payload(rows, INSTRUMENTS_PAYLOAD)
    return rows.select("id", "fetch_timestamp",
                       F.col("request_params").getItem("page").alias("page"),
                       F.col("payload.instruments").alias("instruments"))


def instrument_elements(snapshots: DataFrame) -> DataFrame:
    """One row per listed instrument of each snapshot, with its position in the list."""
    return (snapshots
            .select("id", "fetch_timestamp", "page", F.posexplode("instruments").alias("pos", "e"))
            .filter(F.col("e.insId").isNotNull())
            .select("id", "fetch_timestamp", "page", "pos",
                    F.col("e.insId").alias("instrument_id"), F.col("e.name").alias("name"),
                    F.col("e.ticker").alias("ticker"), F.col("e.isin").alias("isin"),
                    F.col("e.countryId").alias("country_id"), F.col("e.sector").alias("sector"),
                    F.col("e.marketName").alias("market"), F.col("e.countryName").alias("country")))


# --- KPI batches -------------------------------------------------------------

def kpi_batches(raw: DataFrame) -> DataFrame:
    rows = ok_rows(raw, "kpi", is_kpi_batch(), BASE + ["request_params"])
    return parse_payload(rows, KPI_BATCH_PAYLOAD)


def kpi_entries(batches: DataFrame) -> DataFrame:
    """One row per ``kpisList`` entry (instrument may be NULL)."""
    return batches.select(
        F.col("id").alias("source_id"), "endpoint_name", "kpi_name", "fetch_timestamp",
        F.col("payload.kpiId").alias("kpi_id"), F.explode("payload.kpisList").alias("entry"))


def kpi_long_rows(batches: DataFrame) -> DataFrame:
    """Two-level unnest of KPI batches: instrument, KPI, year, period, value, fetch."""
    entries = kpi_entries(batches).filter(F.col("entry.instrument").isNotNull())
    values = entries.select(
        "source_id", F.col("entry.instrument").alias("instrument_id"), "kpi_id", "kpi_name",
        "fetch_timestamp", F.explode("entry.values").alias("val"))
    return (values
            .filter(F.col("val.y").isNotNull() & F.col("val.p").isNotNull() & F.col("val.v").isNotNull())
            .select("source_id", "instrument_id", "kpi_id",
                    F.col("val.y").alias("year"), F.col("val.p").alias("period"),
                    dec("val.v", 20, 6).alias("value"), "fetch_timestamp", "kpi_name"))


# --- prices ------------------------------------------------------------------

def price_elements(raw: DataFrame) -> DataFrame:
    """Unnest per-instrument price payloads: one row per bar with a parseable date."""
    rows = ok_rows(raw, "stockprices", is_instrument_feed("stockprices") & F.col("instrument_id").isNotNull(), BASE)
    return price_bars(parse_payload(rows, PRICES_PAYLOAD), ["id", "instrument_id", "fetch_timestamp"])


def price_bars(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """The bars of parsed price payloads that have a readable date, with the columns ``keep`` of their row."""
    bars = parsed.select(*keep, F.posexplode("payload.stockPricesList").alias("pos", "b"))
    return (bars
            .withColumn("date", date_prefix("b.d"))
            .filter(F.col("date").isNotNull())
            .select(*keep, "pos", "date",
                    dec("b.o", 15, 4).alias("open"), dec("b.h", 15, 4).alias("high"),
                    dec("b.l", 15, 4).alias("low"), dec("b.c", 15, 4).alias("close"),
                    F.col("b.v").try_cast("bigint").alias("volume")))


def price_snapshots(raw: DataFrame) -> DataFrame:
    rows = ok_rows(raw, "stockprices", is_instrument_feed("stockprices") & F.col("instrument_id").isNotNull(), BASE)
    return parse_payload(rows, PRICES_PAYLOAD)


# --- reports -----------------------------------------------------------------

def report_snapshots(raw: DataFrame, feed: str = "reports_year") -> DataFrame:
    rows = ok_rows(raw, feed.split("_")[0], is_instrument_feed(feed) & F.col("instrument_id").isNotNull(), BASE)
    return parse_payload(rows, REPORTS_PAYLOAD)


def report_elements(snapshots: DataFrame) -> DataFrame:
    return snapshots.select("id", "instrument_id", "fetch_timestamp",
                            F.posexplode("payload.reports").alias("pos", "r"))


# --- holdings ----------------------------------------------------------------

def holdings_entries(raw: DataFrame, endpoint: str) -> DataFrame:
    """One row per (snapshot, listed instrument) of ``holdings_insider`` / ``holdings_buyback``."""
    schema = INSIDER_PAYLOAD if endpoint == "holdings_insider" else BUYBACK_PAYLOAD
    rows = ok_rows(raw, "holdings", F.col("endpoint_name") == endpoint, BASE)
    rows = parse_payload(rows, schema)
    return (rows.select("id", "fetch_timestamp", F.posexplode("payload.list").alias("pos", "entry"))
            .filter(F.col("entry.insId").isNotNull())
            .select("id", "fetch_timestamp", "pos", F.col("entry.insId").alias("instrument_id"),
                    F.col("entry.values").alias("values")))


# --- index bars --------------------------------------------------------------

def index_snapshots(raw: DataFrame) -> DataFrame:
    rows = ok_rows(raw, "index", F.col("endpoint_name").startswith("index_"), BASE)
    rows = parse_payload(rows, INDEX_PAYLOAD)
    return rows.select("id", "fetch_timestamp",
                       F.expr("substring(endpoint_name, 7)").alias("ticker"),
                       F.col("payload.ohlc").alias("bars"))
