"""Jobs over the raw response store: ingest, maintenance, inventory and audits.

Each takes ``(spark, data_dir)`` (plus optional parameters) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fjordlens.operators.materialize import materialize, release
from fjordlens.operators.merge import conform, upsert
from fjordlens.plans import ingest, inventory, quality, revisions
from fjordlens.plans.pipeline import Curated
from fjordlens.session import new_run_dir, path_exists
from fjordlens.sources import payloads as P
from fjordlens.sources.tables import BY_FEED, RAW_COLUMNS, Store


# --- ingest and maintenance ----------------------------------------------------

def ingest_landed_envelopes(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Landed envelope files to raw response rows; unreadable files go to quarantine with the reason.

    New rows are appended to ``<output_dir>/raw`` and ``<output_dir>/quarantine``, by default in a new shared folder.
    Files that a former run stored there are skipped, and so are successes on a day that has one.  Returns all kept rows.
    """
    out = output_dir or new_run_dir(spark, "responses")
    landed = Store(spark, data_dir).landed
    stored = spark.read.parquet(f"{out}/raw") if path_exists(spark, f"{out}/raw") else None
    if stored is not None:
        landed = landed.join(stored.select(F.col("source_file").alias("file_path")), "file_path", "left_anti")
    if path_exists(spark, f"{out}/quarantine"):
        landed = landed.join(spark.read.parquet(f"{out}/quarantine").select("file_path"), "file_path", "left_anti")
    kept, quarantined = ingest.ingest_envelopes(landed, stored)
    kept, quarantined = materialize(kept), materialize(quarantined)  # before the tables that they were compared with grow
    ingest.append_raw(kept, f"{out}/raw")
    quarantined.write.mode("append").parquet(f"{out}/quarantine")
    release(kept, quarantined)
    return spark.read.parquet(f"{out}/raw").select(*ingest.KEPT_COLUMNS)


def _added(spark: SparkSession, folder: str, name: str, schema: str) -> DataFrame:
    """What earlier merges wrote under a name; no rows before the first."""
    if path_exists(spark, f"{folder}/{name}"):
        return spark.read.schema(schema).parquet(f"{folder}/{name}")
    return spark.createDataFrame([], schema)


OUTCOMES = ("file_path string, outcome string, endpoint_name string, instrument_id int, fetch_timestamp timestamp, payload string")
ADDED_ROWS = ("source_file string, endpoint_name string, instrument_id int, kpi_name string, fetch_timestamp timestamp, "
              "success boolean, error_message string, raw_data string")
CONFIRMED = "id long, source_file string, last_fetch timestamp"


def update_response_store(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Merge landed envelopes into the stored responses; returns what became of each landed file.

    Changed payloads and all failures are appended under ``<output_dir>/added`` and invalid files under ``quarantine``.
    A payload that was stored already only gives its stored row a newer date (``confirmed``).  ``outcomes`` remembers every
    file, so another run over the same files changes nothing.  ``updated_responses`` reads the result.
    """
    out = output_dir or new_run_dir(spark, "response-store")
    s = Store(spark, data_dir)
    before = _added(spark, out, "outcomes", OUTCOMES)
    landed = s.landed.join(before.select("file_path"), "file_path", "left_anti")
    parsed = materialize(ingest.parse_envelopes(landed))
    if parsed.head(1):
        feeds = parsed.filter("reason is null").select(*[F.col(c).alias(f"_{c}") for c in ingest.FEED]).distinct()
        same_feed = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ingest.FEED]
        stored = (s.raw.filter(F.col("success")).select("id", *ingest.FEED, "fetch_timestamp", "raw_data")
                  .join(feeds, same_feed, "left_semi")
                  .select("id", F.lit(None).cast("string").alias("source_file"), *ingest.FEED, "fetch_timestamp",
                          ingest.payload_hash(F.col("raw_data")).alias("payload")))
        merged = before.filter(F.col("outcome").isin("appended", "unchanged")).select(
            F.lit(None).cast("long").alias("id"), F.when(F.col("outcome") == "appended", F.col("file_path")).alias("source_file"),
            *ingest.FEED, "fetch_timestamp", "payload")
        outcomes, confirmed = map(materialize, ingest.merge_outcomes(parsed, stored.unionByName(merged)))
        new = outcomes.filter(F.col("outcome").isin("appended", "failure")).select("file_path")
        (parsed.dropDuplicates(["file_path"]).join(new, "file_path", "left_semi").withColumnRenamed("file_path", "source_file")
         .select(*ingest.KEPT_COLUMNS).write.mode("append").parquet(f"{out}/added"))
        ingest.quarantine(parsed).write.mode("append").parquet(f"{out}/quarantine")
        confirmed.write.mode("append").parquet(f"{out}/confirmed")
        outcomes.write.mode("append").parquet(f"{out}/outcomes")  # last, so that a run cut short is done again
        release(outcomes, confirmed)
    release(parsed)
    found = _added(spark, out, "outcomes", OUTCOMES)
    return s.landed.select("file_path").join(found, "file_path").select(
        "file_path", "outcome", "endpoint_name", "instrument_id", "fetch_timestamp")


def updated_responses(spark: SparkSession, data_dir: str, store_dir: str) -> DataFrame:
    """The stored responses with all that ``update_response_store`` added; unchanged payloads carry their newest fetch.

    Added rows have a ``source_file`` but no ``id``, path or request parameters.
    """
    old = Store(spark, data_dir).raw.select(*RAW_COLUMNS).withColumn("source_file", F.lit(None).cast("string"))
    added = conform(_added(spark, store_dir, "added", ADDED_ROWS).dropDuplicates(["source_file"]), old.schema)
    newest = (_added(spark, store_dir, "confirmed", CONFIRMED).groupBy("id", "source_file").agg(F.max("last_fetch").alias("last_fetch"))
              .withColumnsRenamed({"id": "_id", "source_file": "_file"}))
    same_row = F.col("id").eqNullSafe(F.col("_id")) & F.col("source_file").eqNullSafe(F.col("_file"))
    rows = old.unionByName(added)
    return rows.join(newest, same_row, "left").withColumn(
        "fetch_timestamp", F.greatest("fetch_timestamp", "last_fetch")).select(*rows.columns)


def daily_unique_responses(spark: SparkSession, data_dir: str, keep: str = "first") -> DataFrame:
    return ingest.daily_unique(Store(spark, data_dir).raw, keep)


def store_by_feed(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Store the responses partitioned by feed and sorted by instrument, so that jobs read only the files they need.

    Written as ``responses_by_feed`` under ``output_dir``.  Next to the other tables of a data folder, every job reads it
    instead of ``api_responses``.  Returns the rows of each feed.
    """
    path = f"{output_dir or new_run_dir(spark, 'responses')}/{BY_FEED}"
    rows = Store(spark, data_dir).table("api_responses", RAW_COLUMNS).withColumn("feed", P.feed_of())
    # Ranges of time within each feed and instrument split an instrument that is fetched very often.
    (rows.repartitionByRange("feed", "instrument_id", "fetch_timestamp").sortWithinPartitions("feed", "instrument_id", "fetch_timestamp")
     .write.mode("errorifexists").partitionBy("feed").parquet(path))
    return spark.read.parquet(path).groupBy("feed").agg(F.count("*").alias("rows"), F.countDistinct("instrument_id").alias("instruments"))


def payload_versions(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Versions of every payload.  Those that ``output_dir`` doesn't hold yet are appended to its ``versions``."""
    out, raw = output_dir or new_run_dir(spark, "payload-versions"), Store(spark, data_dir).raw
    versions, newest = f"{out}/versions", raw.agg(F.max("id").alias("last_id"))
    if not path_exists(spark, versions):
        ingest.payload_versions(raw).write.mode("errorifexists").parquet(versions)
        newest.write.mode("append").parquet(f"{out}/seen")
        return spark.read.parquet(versions)
    seen = spark.read.parquet(f"{out}/seen").agg(F.max("last_id")).first()[0]
    arrived = ingest.payload_versions(raw.filter(F.col("id") > seen) if seen is not None else raw)
    changed = materialize(ingest.new_versions(spark.read.parquet(versions), arrived))
    changed.write.mode("append").parquet(versions)
    newest.write.mode("append").parquet(f"{out}/seen")
    release(changed)
    return ingest.payload_versions(raw)


def refetch_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closing prices and KPI values that a later fetch delivered differently."""
    return revisions.refetch_revisions(Store(spark, data_dir).raw)


def merge_kpi_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.merge_kpi_chunks(Store(spark, data_dir).raw)


def split_kpi_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.split_kpi_batches(Store(spark, data_dir).raw)


def refresh_worklist(spark: SparkSession, data_dir: str, as_of=None, hours: float = 24) -> DataFrame:
    """Requests due for fetching at ``as_of`` (default: the newest stored fetch)."""
    raw = Store(spark, data_dir).raw
    return ingest.refresh_worklist(raw, quality.resolve_as_of(raw, as_of), hours)


def strip_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.strip_secrets(Store(spark, data_dir).raw)


def run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Store(spark, data_dir)
    return ingest.run_log(s.fetch_runs, s.raw)


def curated_upsert(spark: SparkSession, data_dir: str, stored_before=None) -> DataFrame:
    """Merge a fresh price build into a stored one, overwriting the price columns and adding new days.

    The stored table is the build from responses fetched before
    ``stored_before`` (default: 90 days before the newest fetch); the fresh
    build uses every response.  The result is what the stored table holds
    after the merge.
    """
    from fjordlens.plans.prices import curated_prices
    s = Store(spark, data_dir)
    raw = s.raw
    if stored_before is None:
        end = raw.agg(F.max(F.unix_micros("fetch_timestamp"))).first()[0]
        cutoff = F.timestamp_micros(F.lit(end - 90 * 86_400_000_000))
    else:
        cutoff = F.lit(stored_before).cast("timestamp")
    stored = curated_prices(raw.filter(F.col("fetch_timestamp") < cutoff))
    fresh = curated_prices(raw)
    cols = ["open", "high", "low", "close", "volume", "daily_return", "fetch_date"]
    return upsert(stored, fresh, ["instrument_id", "date"], cols)


# --- inventory -------------------------------------------------------------------

def payload_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.payload_profile(Store(spark, data_dir).raw)


def price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.price_summary(Store(spark, data_dir).raw)


def report_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.report_summary(Store(spark, data_dir).raw)


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Curated.open(spark, data_dir)
    return inventory.kpi_summary(c.kpi_long, c.store.kpi_catalog_df)


def coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    from fjordlens.plans.reference_data import newest_names
    c = Curated.open(spark, data_dir)
    raw = c.raw
    return inventory.coverage_report(newest_names(raw), c.dimension, inventory.price_summary(raw),
                                     inventory.report_summary(raw),
                                     inventory.kpi_summary(c.kpi_long, c.store.kpi_catalog_df))


def report_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.report_items(Store(spark, data_dir).raw)


def instrument_export_csv(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Wide per-instrument table, written as CSV to ``output_path``, by default a new shared folder."""
    c = Curated.open(spark, data_dir)
    raw = c.raw
    kpi_rows = P.kpi_long_rows(P.kpi_batches(raw))
    # The export reads both three times: for its column names, its instruments and its values.
    values = materialize(inventory.kpi_year_values(kpi_rows, c.store.kpi_catalog_df))
    items = materialize(inventory.report_items(raw))
    wide = materialize(inventory.instrument_export(c.dimension, inventory.price_summary(raw), values, items))
    release(values, items)
    inventory.write_csv(wide, output_path or new_run_dir(spark, "export"))
    return wide


def kpi_history(spark: SparkSession, data_dir: str, instrument: int | None = None,
                names: list[str] | None = None) -> DataFrame:
    raw = Store(spark, data_dir).raw
    return inventory.kpi_history(P.kpi_long_rows(P.kpi_batches(raw)), instrument, names)


def kpi_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    store = Store(spark, data_dir)
    return inventory.kpi_tiers(store.raw, store.kpi_catalog_df)


def table_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.table_stats(Curated.open(spark, data_dir).tables())


def instrument_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.instrument_counts(Store(spark, data_dir).raw)


def country_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.country_counts(Curated.open(spark, data_dir).dimension)


def endpoint_stats(spark: SparkSession, data_dir: str, since=None) -> DataFrame:
    return inventory.endpoint_stats(Store(spark, data_dir).raw, since)


def approx_distinct_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.approx_distinct_instruments(Store(spark, data_dir).raw)


# --- audits ----------------------------------------------------------------------

def check_endpoints(spark: SparkSession, data_dir: str, as_of=None, hours: float = 24) -> DataFrame:
    s = Store(spark, data_dir)
    return quality.check_endpoints(s.raw, quality.expected_endpoints(spark, s.kpi_catalog),
                                   quality.resolve_as_of(s.raw, as_of), hours)


def check_kpi_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Curated.open(spark, data_dir)
    return quality.check_kpi_coverage(c.raw, c.store.kpi_catalog, quality.universe_ids(c.dimension))


def check_instrument_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Curated.open(spark, data_dir)
    return quality.check_instrument_feeds(c.raw, quality.universe_ids(c.dimension))


def check_null_payloads(spark: SparkSession, data_dir: str, as_of=None, hours: float = 24) -> DataFrame:
    raw = Store(spark, data_dir).raw
    return quality.check_null_payloads(raw, quality.resolve_as_of(raw, as_of), hours)


def error_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.error_histogram(Store(spark, data_dir).raw)


def check_freshness(spark: SparkSession, data_dir: str, as_of=None, hours: float = 24) -> DataFrame:
    raw = Store(spark, data_dir).raw
    return quality.check_freshness(raw, quality.resolve_as_of(raw, as_of), hours)


def check_last_run(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The newest ingest run's state at ``as_of`` (default: the newest run start)."""
    runs = Store(spark, data_dir).fetch_runs
    if as_of is None:
        micros = runs.agg(F.max(F.unix_micros("run_timestamp"))).first()[0]
        at = F.timestamp_micros(F.lit(micros)) if micros is not None else F.current_timestamp()
    else:
        at = F.lit(as_of).cast("timestamp")
    return quality.check_last_run(runs, at)


def validation_findings(spark: SparkSession, data_dir: str, as_of=None, hours: float = 24) -> DataFrame:
    """All audit findings as (check, item, severity, detail)."""
    c = Curated.open(spark, data_dir)
    raw = c.raw
    at = quality.resolve_as_of(raw, as_of)
    universe = quality.universe_ids(c.dimension)
    return quality.findings(
        quality.check_endpoints(raw, quality.expected_endpoints(spark, c.store.kpi_catalog), at, hours),
        quality.check_kpi_coverage(raw, c.store.kpi_catalog, universe),
        quality.check_instrument_feeds(raw, universe),
        quality.check_null_payloads(raw, at, hours),
        quality.check_last_run(c.store.fetch_runs, at))


def validation_report(spark: SparkSession, data_dir: str, as_of=None, hours: float = 24,
                      findings_path: str | None = None) -> DataFrame:
    """The eight-check completeness report; the findings are written to ``findings_path``
    (default: a new folder under the session's shared folder)."""
    found = validation_findings(spark, data_dir, as_of, hours)
    path = findings_path or f"{new_run_dir(spark, 'validation')}/findings"
    found.write.mode("errorifexists").parquet(path)
    return quality.validation_report(spark.read.parquet(path))


def find_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.find_duplicates(Store(spark, data_dir).raw)
