"""What is stored: payload shapes, per-instrument summaries, coverage and exports.

Summaries read the newest snapshot of each feed and compute over its arrays
with higher-order functions, so a full price history is summarised inside
its own row without being exploded and shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fjordlens.catalog import COUNTRY_NAMES, REPORT_FIELDS
from fjordlens.functions.columns import date_prefix, dec, endpoint_family, utc_day
from fjordlens.operators.latest import latest_row, newest_version_rows
from fjordlens.sources import payloads as P


def payload_profile(raw: DataFrame) -> DataFrame:
    """JSON type, UTF-8 size, sorted top-level keys and first array length of every stored payload.

    The first array is taken in the sorted key order.
    """
    rows = raw.filter(F.col("raw_data").isNotNull()).select("id", "raw_data")
    v = F.try_parse_json("raw_data")
    first = F.substring(F.ltrim(F.col("raw_data")), 1, 1)
    kind = (F.when(v.isNull(), "invalid")
            .when(first == "{", "object").when(first == "[", "array").when(first == '"', "string")
            .when(first.isin("t", "f"), "boolean").when(first == "n", "null").otherwise("number"))
    members = F.try_variant_get(v, "$", "map<string,variant>")
    prof = rows.select("id", "raw_data", kind.alias("json_type"), F.when(first == "{", members).alias("_m"))
    keys = F.array_sort(F.map_keys("_m"))
    arrays = F.filter(F.transform(keys, lambda k: F.try_variant_get(F.element_at(F.col("_m"), k), "$", "array<variant>")),
                      lambda member: member.isNotNull())
    return prof.select(
        "id", "json_type", F.octet_length("raw_data").alias("n_bytes"),
        F.when(F.col("json_type") == "object", keys).alias("keys"),
        F.when(F.size(arrays) > 0, F.size(F.element_at(arrays, 1))).alias("array_len"))


def price_summary(raw: DataFrame) -> DataFrame:
    """Per instrument, from its newest price snapshot: day count, date range and latest, lowest, highest close."""
    snaps = P.price_snapshots(raw).select("id", "instrument_id", "fetch_timestamp",
                                          F.col("payload.stockPricesList").alias("bars"))
    newest = latest_row(snaps, ["instrument_id"], ["fetch_timestamp", "id"])
    bars = F.filter(
        F.transform(F.coalesce("bars", F.array()), lambda b: F.struct(
            date_prefix(b["d"]).alias("d"), b["c"].try_cast("decimal(15,4)").alias("c"))),
        lambda x: x["d"].isNotNull())
    closed = F.filter(bars, lambda x: x["c"].isNotNull())
    return newest.select(
        "instrument_id", F.size(bars).alias("days"),
        F.array_min(F.transform(bars, lambda x: x["d"])).alias("first_date"),
        F.array_max(F.transform(bars, lambda x: x["d"])).alias("last_date"),
        F.array_max(closed)["c"].alias("latest_close"),
        F.array_min(F.transform(closed, lambda x: x["c"])).alias("min_close"),
        F.array_max(F.transform(closed, lambda x: x["c"])).alias("max_close"))


REPORT_YEARS = T.StructType([T.StructField("reports", T.ArrayType(
    T.StructType([T.StructField("year", T.IntegerType())])))])


def report_summary(raw: DataFrame) -> DataFrame:
    """Annual, rolling and quarterly report counts per instrument from each feed's newest snapshot."""
    parts = []
    for feed, name in (("reports_year", "annual_reports"), ("reports_r12", "r12_reports"),
                       ("reports_quarter", "quarterly_reports")):
        rows = P.ok_rows(raw, feed.split("_")[0], P.is_instrument_feed(feed) & F.col("instrument_id").isNotNull(), P.BASE)
        rows = P.parse_payload(rows, REPORT_YEARS).select(
            "id", "instrument_id", "fetch_timestamp", F.col("payload.reports").alias("r"))
        newest = latest_row(rows, ["instrument_id"], ["fetch_timestamp", "id"])
        years = F.transform("r", lambda x: x["year"])
        parts.append(newest.select(
            "instrument_id", F.lit(name).alias("feed"), F.size(F.coalesce("r", F.array())).alias("n"),
            F.array_min(years).alias("min_year"), F.array_max(years).alias("max_year")))
    u = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return u.groupBy("instrument_id").agg(
        F.max(F.when(F.col("feed") == "annual_reports", F.col("n"))).alias("annual_reports"),
        F.max(F.when(F.col("feed") == "r12_reports", F.col("n"))).alias("r12_reports"),
        F.max(F.when(F.col("feed") == "quarterly_reports", F.col("n"))).alias("quarterly_reports"),
        F.max(F.when(F.col("feed") == "annual_reports", F.col("min_year"))).alias("min_year"),
        F.max(F.when(F.col("feed") == "annual_reports", F.col("max_year"))).alias("max_year"))


def kpi_summary(kpi_rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per instrument over all KPI versions: distinct KPIs, data points, year range and sorted names."""
    names = F.broadcast(catalog.select("kpi_id", "column_name"))
    j = kpi_rows.join(names, "kpi_id", "left")
    return j.groupBy("instrument_id").agg(
        F.countDistinct("kpi_id").alias("kpis"), F.count("*").alias("data_points"),
        F.min("year").alias("min_year"), F.max("year").alias("max_year"),
        F.array_join(F.array_sort(F.collect_set("column_name")), ", ").alias("names"))


def coverage_report(names: DataFrame, dimension: DataFrame, prices: DataFrame, reports: DataFrame,
                    kpis: DataFrame) -> DataFrame:
    """One row per instrument of the newest list, prices, reports or KPIs, with its name and coverage.

    ``names`` only looks names up: an instrument that is known from nothing but an old list gets no row.

    The sources are stacked and grouped once by instrument instead of being
    full-outer-joined one after another, so the whole report is one shuffle.
    """
    cols = {"name": T.StringType(), "days": T.IntegerType(), "first_date": T.DateType(),
            "last_date": T.DateType(), "annual_reports": T.IntegerType(), "r12_reports": T.IntegerType(),
            "quarterly_reports": T.IntegerType(), "kpis": T.LongType(), "data_points": T.LongType()}

    def part(df: DataFrame, have: list[str], counts: bool = True) -> DataFrame:
        return df.select("instrument_id", F.lit(counts).alias("_counts"), *[
            (F.col(c) if c in have else F.lit(None)).cast(t).alias(c) for c, t in cols.items()])

    stacked = (part(dimension.select("instrument_id"), [])
               .unionByName(part(names, ["name"], counts=False))
               .unionByName(part(prices, ["days", "first_date", "last_date"]))
               .unionByName(part(reports, ["annual_reports", "r12_reports", "quarterly_reports"]))
               .unionByName(part(kpis, ["kpis", "data_points"])))
    return (stacked.groupBy("instrument_id").agg(F.max("_counts").alias("_counts"), *[F.max(c).alias(c) for c in cols])
            .filter("_counts").drop("_counts"))


def kpi_year_values(kpi_rows_named: DataFrame, catalog: DataFrame) -> DataFrame:
    """Newest non-null value per instrument and ``<kpi>_<year>[_q<period>]`` label of mapped KPIs."""
    names = F.broadcast(catalog.select("kpi_id", "column_name"))
    j = kpi_rows_named.join(names, "kpi_id")
    label = F.when(F.col("period") == 5, F.format_string("%s_%d", "column_name", "year")).otherwise(
        F.format_string("%s_%d_q%d", "column_name", "year", "period"))
    newest = latest_row(j.select("instrument_id", label.alias("label"), "value", "fetch_timestamp", "source_id"),
                        ["instrument_id", "label"], ["fetch_timestamp", "source_id"])
    return newest.select("instrument_id", "label", "value")


def report_items(raw: DataFrame) -> DataFrame:
    """The 21 statement fields of each instrument's newest annual report payload, period 5, non-null only."""
    snaps = P.report_snapshots(raw, "reports_year").select(
        "id", "instrument_id", "fetch_timestamp", F.col("payload.reports").alias("reports"))
    newest = latest_row(snaps, ["instrument_id"], ["fetch_timestamp", "id"])
    elems = newest.select("instrument_id", F.explode("reports").alias("r")).filter(F.col("r.period") == 5)
    fields = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"r.{f}").alias("value")) for f in REPORT_FIELDS])
    long = elems.select("instrument_id", F.col("r.year").alias("year"), F.inline(fields))
    return long.filter(F.col("value").isNotNull()).select(
        "instrument_id", "year", "field", dec("value", 20, 4).alias("value"))


def instrument_export(dimension: DataFrame, prices: DataFrame, kpi_values: DataFrame,
                      items: DataFrame) -> DataFrame:
    """Wide per-instrument table: identity, price summary, KPI-year columns and report field-year columns.

    The label lists are bounded by the catalogue and the calendar; they are
    collected once to fix the column order (sorted).
    """
    kpi_labels = sorted(r[0] for r in kpi_values.select("label").distinct().collect())
    items = items.select("instrument_id", F.format_string("rpt_%s_%d", "field", "year").alias("label"), "value")
    rpt_labels = sorted(r[0] for r in items.select("label").distinct().collect())
    kw = kpi_values.groupBy("instrument_id").pivot("label", kpi_labels).agg(F.first("value"))
    rw = items.groupBy("instrument_id").pivot("label", rpt_labels).agg(F.first("value"))
    ident = dimension.select("instrument_id", "name", "ticker", "isin", "sector")
    ids = (ident.select("instrument_id").unionByName(prices.select("instrument_id"))
           .unionByName(kw.select("instrument_id")).unionByName(rw.select("instrument_id")).distinct())
    wide = (ids.join(ident, "instrument_id", "left")
            .join(prices.select("instrument_id", "days", "first_date", "last_date", "latest_close",
                                "min_close", "max_close"), "instrument_id", "left")
            .join(kw, "instrument_id", "left").join(rw, "instrument_id", "left"))
    return wide


def write_csv(wide: DataFrame, path: str) -> None:
    """UTF-8 CSV with a header, sorted by instrument, blank where missing."""
    (wide.orderBy("instrument_id").write.mode("errorifexists")
     .option("header", True).option("encoding", "UTF-8").option("nullValue", "").csv(path))


def kpi_history(kpi_rows_named: DataFrame, instrument: int | None, names: list[str] | None) -> DataFrame:
    """History of chosen KPIs of one instrument by display name over all versions.

    The newest non-null value (then the greater row id) wins per (name, year,
    period).  With ``instrument=None`` the smallest instrument id is used.
    """
    rows = kpi_rows_named.filter(F.col("kpi_name").isNotNull())
    if names is not None:
        rows = rows.filter(F.col("kpi_name").isin(list(names)))
    if instrument is None:
        first = rows.agg(F.min("instrument_id").alias("_i"))
        rows = rows.join(F.broadcast(first), F.col("instrument_id") == F.col("_i"), "left_semi")
    else:
        rows = rows.filter(F.col("instrument_id") == F.lit(instrument))
    newest = latest_row(rows.select("kpi_name", "year", "period", "value", "fetch_timestamp", "source_id"),
                        ["kpi_name", "year", "period"], ["fetch_timestamp", "source_id"])
    return newest.select("kpi_name", "year", "period", "value", "fetch_timestamp")


def kpi_tiers(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct stored KPI display names by what the catalogue uses them for.

    Names that feed the model form the first tier, other catalogued ones the second, and names whose endpoint the
    catalogue doesn't list the third.
    """
    uses = catalog.select(F.concat(F.lit("kpi_"), "endpoint_slug", F.lit("_batch")).alias("endpoint_name"),
                          F.when(F.col("feature_position").isNotNull(), "model feature").otherwise("stored only").alias("tier"))
    named = raw.filter(F.col("kpi_name").isNotNull()).select("endpoint_name", "kpi_name").distinct()
    return (named.join(uses, "endpoint_name", "left").groupBy(F.coalesce("tier", F.lit("not in catalogue")).alias("tier"))
            .agg(F.countDistinct("kpi_name").alias("kpi_count")))


def instrument_counts(raw: DataFrame) -> DataFrame:
    """Distinct instruments in per-instrument rows, inside KPI batches, and in both."""
    direct = raw.filter(F.col("instrument_id").isNotNull()).select("instrument_id", F.lit(1).alias("src"))
    entries = P.kpi_entries(P.kpi_batches(raw)).filter(F.col("entry.instrument").isNotNull())
    batched = entries.select(F.col("entry.instrument").alias("instrument_id"), F.lit(2).alias("src"))
    per_id = direct.unionByName(batched).groupBy("instrument_id").agg(
        F.max(F.col("src") == 1).alias("a"), F.max(F.col("src") == 2).alias("b"))
    return per_id.agg(F.count_if("a").alias("per_instrument"), F.count_if("b").alias("in_batches"),
                      F.count_if(F.col("a") & F.col("b")).alias("both"))


def country_counts(dimension: DataFrame) -> DataFrame:
    """Instruments per country of the Nordic universe."""
    names = F.create_map(*[x for k, v in COUNTRY_NAMES.items() for x in (F.lit(k), F.lit(v))])
    return (dimension.filter("in_universe").groupBy("country_id").agg(F.count("*").alias("instruments"))
            .select("country_id", F.try_element_at(names, F.col("country_id")).alias("country"), "instruments"))


def endpoint_stats(raw: DataFrame, since=None) -> DataFrame:
    """Per endpoint family: total, successful and failed responses, first and last fetch."""
    rows = raw if since is None else raw.filter(F.col("fetch_timestamp") >= F.lit(since))
    return rows.groupBy(endpoint_family().alias("endpoint")).agg(
        F.count("*").alias("total"), F.count_if(F.col("success")).alias("successful"),
        F.count_if(~F.col("success")).alias("failed"),
        F.min("fetch_timestamp").alias("first_fetch"), F.max("fetch_timestamp").alias("last_fetch"))


def approx_distinct_instruments(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and approximate distinct instruments per endpoint family and UTC fetch day (HyperLogLog++)."""
    return raw.groupBy(endpoint_family().alias("endpoint"), utc_day().alias("fetch_day")).agg(
        F.count("*").alias("rows"),
        F.coalesce(F.approx_count_distinct("instrument_id", rsd), F.lit(0)).cast("bigint").alias("approx_instruments"))


def table_stats(tables: dict[str, DataFrame]) -> DataFrame:
    """Row, instrument, year-range and label counts of the curated tables, one global aggregate each."""
    def year_col(name):
        if name == "prices":
            return F.year("date")
        if name == "pre_report":
            return F.col("report_year")
        return F.col("year")

    labels = {"annual_targets": "next_year_return", "monthly_targets": "next_month_excess_return"}
    parts = []
    for name, df in tables.items():
        y = year_col(name)
        lab = F.count(labels[name]) if name in labels else F.lit(None).cast("bigint")
        rising = (F.try_divide(F.count_if(F.col("was_rising_20d")), F.count("*")).cast("double") if name == "pre_report"
                  else F.lit(None).cast("double"))
        parts.append(df.agg(
            F.lit(name).alias("table_name"), F.count("*").alias("rows"),
            F.countDistinct("instrument_id").alias("instruments"),
            F.min(y).cast("int").alias("min_year"), F.max(y).cast("int").alias("max_year"),
            lab.alias("labelled"), rising.alias("rising_share")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB) of the store inventory queries.
ENDPOINT_STATS_SQL = """
SELECT regexp_replace(endpoint_name, '_[0-9]+$', '') AS endpoint,
       count(*) AS total, count(*) FILTER (WHERE success) AS successful,
       count(*) FILTER (WHERE NOT success) AS failed,
       min(fetch_timestamp) AS first_fetch, max(fetch_timestamp) AS last_fetch
FROM api_responses GROUP BY 1
"""

INSTRUMENT_COUNTS_SQL = """
WITH direct AS (SELECT DISTINCT instrument_id AS i FROM api_responses WHERE instrument_id IS NOT NULL),
batches AS (
    SELECT json_transform(raw_data, '{"kpisList":[{"instrument":"INTEGER"}]}') AS p
    FROM api_responses
    WHERE success AND raw_data IS NOT NULL AND json_valid(raw_data)
      AND starts_with(endpoint_name, 'kpi_') AND ends_with(endpoint_name, '_batch')
),
inside AS (SELECT DISTINCT e.instrument AS i FROM (SELECT unnest(p.kpisList) AS e FROM batches) WHERE e.instrument IS NOT NULL)
SELECT (SELECT count(*) FROM direct) AS per_instrument, (SELECT count(*) FROM inside) AS in_batches,
       (SELECT count(*) FROM direct JOIN inside USING (i)) AS both
"""
