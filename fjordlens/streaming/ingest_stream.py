"""Continuous envelope ingest with Structured Streaming.

Landed envelope rows (``file_path, arrived_at, body``) are read as a file
stream.  Unreadable envelopes go to a quarantine file sink.  Valid envelopes
go through ``foreachBatch``: within a micro-batch the first success by arrival
(ties by smaller file path) is kept per (endpoint, instrument, UTC fetch day),
and a success whose group is already in the stored output is dropped.

The stored output is the deduplication state.  Copies of one fetch day can
land weeks or months apart (the same body is sometimes landed again much
later), so a watermark-bounded state would let a late copy through once its
key had expired.  Checking the stored table instead holds for any delay, and
each micro-batch reads only the stored partitions of the fetch days it
contains, so the check stays small however large the table grows.

Output layout: ``<out>/raw/batch_id=<n>/fetch_day=<day>/``.  A replayed
micro-batch whose folder is already committed (``_SUCCESS``) is skipped; a
partially written one is appended to again, and ``read_kept`` keeps one row
per source file, so a restart neither repeats nor loses rows.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fjordlens.functions.columns import utc_day
from fjordlens.plans.ingest import KEPT_COLUMNS, parse_envelopes

LANDED_SCHEMA = "file_path string, arrived_at timestamp, body string"
GROUP = ["endpoint_name", "instrument_id", "fetch_day"]


def read_landed_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Landed envelope rows as a stream of Parquet files (oldest file first)."""
    reader = spark.readStream.schema(LANDED_SCHEMA).option("latestFirst", "false")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing_dir)


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None  # nothing written yet


def _committed(spark: SparkSession, folder: str) -> bool:
    try:
        spark.read.text(f"{folder}/_SUCCESS")
        return True
    except AnalysisException:
        return False


def first_arrivals(valid: DataFrame) -> DataFrame:
    """Per (endpoint, instrument, UTC fetch day): the success that arrived first, ties by smaller file path.

    An aggregate, so a hot group is reduced map-side before the shuffle.
    """
    ok = valid.filter(F.col("success")).withColumn("fetch_day", utc_day())
    first = ok.groupBy(*GROUP).agg(
        F.min_by(F.struct(*KEPT_COLUMNS), F.struct("arrived_at", "source_file")).alias("r"))
    return first.select("fetch_day", "r.*")


def drop_stored_groups(first: DataFrame, stored: DataFrame | None, batch_id: int, days: list) -> DataFrame:
    """Successes whose group has no success stored by an earlier micro-batch."""
    if stored is None or not days:
        return first
    seen = (stored.filter((F.col("batch_id") < batch_id) & F.col("fetch_day").isin(days) & F.col("success"))
            .select(*GROUP).distinct())
    cond = [first[c].eqNullSafe(seen[c]) for c in GROUP]
    return first.join(seen, cond, "left_anti")


def write_kept_batch(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Deduplicate one micro-batch of valid envelopes against the stored output and append it."""
    spark = batch.sparkSession
    folder = f"{out_dir}/raw/batch_id={batch_id}"
    if _committed(spark, folder):
        return  # replay of a batch that was fully written before a restart
    batch = batch.persist()
    try:
        first = first_arrivals(batch)
        # The fetch days of one micro-batch: a short calendar list used to prune the stored partitions.
        days = [r[0] for r in first.select("fetch_day").distinct().collect()]
        kept = drop_stored_groups(first, _stored(spark, f"{out_dir}/raw"), batch_id, days)
        failures = batch.filter(~F.col("success")).withColumn("fetch_day", utc_day())
        rows = kept.select(*KEPT_COLUMNS, "fetch_day").unionByName(failures.select(*KEPT_COLUMNS, "fetch_day"))
        rows.write.mode("append").partitionBy("fetch_day").parquet(folder)
    finally:
        batch.unpersist()


def read_kept(spark: SparkSession, out_dir: str) -> DataFrame:
    """The kept rows written by the stream, one per source file."""
    return spark.read.parquet(f"{out_dir}/raw").select(*KEPT_COLUMNS).dropDuplicates(["source_file"])


def start_envelope_ingest(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                          available_now: bool = True, files_per_trigger: int | None = 1) -> list[StreamingQuery]:
    """Start the kept-rows and quarantine sinks; returns both queries."""
    parsed = parse_envelopes(read_landed_stream(spark, landing_dir, files_per_trigger))
    valid = (parsed.filter(F.col("reason").isNull()).withColumnRenamed("file_path", "source_file")
             .select(*KEPT_COLUMNS, "arrived_at"))
    quarantine = parsed.filter(F.col("reason").isNotNull()).select("file_path", "arrived_at", "reason")

    def trigger(w):
        return w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")

    kept_q = trigger(valid.writeStream
                     .foreachBatch(lambda df, batch_id: write_kept_batch(df, batch_id, out_dir))
                     .option("checkpointLocation", f"{checkpoint_dir}/raw")).start()
    quarantine_q = trigger(quarantine.writeStream.format("parquet").outputMode("append")
                           .option("path", f"{out_dir}/quarantine")
                           .option("checkpointLocation", f"{checkpoint_dir}/quarantine")).start()
    return [kept_q, quarantine_q]
