"""Jobs that change stored curated tables in place of building them again.

Each table is a ``VersionedTable``: a job writes its next version, and readers see the old one until that is complete.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fjordlens.operators.materialize import materialize
from fjordlens.operators.merge import conform, replace
from fjordlens.operators.versions import VersionedTable
from fjordlens.plans import backfill
from fjordlens.plans.pipeline import Curated
from fjordlens.session import new_run_dir
from fjordlens.sources.payloads import is_instrument_feed
from fjordlens.sources.tables import Store

RELOADED = ("holdings", "fundamentals", "pre_report")


def responses_about(raw: DataFrame, ids: Sequence[int]) -> DataFrame:
    """The responses that can say something about chosen instruments: prices and reports of others are left out."""
    own = is_instrument_feed("stockprices") | is_instrument_feed("reports_year")
    return raw.filter(~own | F.col("instrument_id").isin(*ids))


def reload_instruments(spark: SparkSession, data_dir: str, ids: Sequence[int] = (97, 100001), since: str = "2024-07-01T00:00:00Z",
                       tables_dir: str | None = None) -> DataFrame:
    """Rebuild the stored holdings, fundamentals and pre-report rows of chosen instruments from all responses.

    All other rows stay as they are stored, and so do rows without an instrument.  Without ``tables_dir``, the tables are
    first stored from the responses before ``since``.  Returns the holdings afterwards; ``reloaded`` marks the chosen ones.
    """
    folder, current = tables_dir or new_run_dir(spark, "tables"), Curated.open(spark, data_dir)
    stored = {name: VersionedTable(spark, f"{folder}/{name}") for name in RELOADED}
    if not all(table.exists for table in stored.values()):
        earlier = Curated(Store(spark, data_dir, raw=current.raw.filter(F.col("fetch_timestamp") < F.lit(since).cast("timestamp"))))
        for name, table in stored.items():
            if not table.exists:
                table.write(getattr(earlier, name))
    chosen = sorted(set(ids))
    if chosen:
        current = Curated(Store(spark, data_dir, raw=responses_about(current.raw, chosen)))
        for name, table in stored.items():
            table.write(replace(table.read(), getattr(current, name), chosen))
    return stored["holdings"].read().withColumn("reloaded", F.coalesce(F.col("instrument_id").isin(chosen), F.lit(False)))


def backfill_prices(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Add missing days to the stored daily prices from landed files and mend closes that can't be used.

    Good prices are left alone, and daily returns follow.  Without a table in ``table_dir``, the prices are first built from
    the stored responses.  Returns the inserted and repaired rows with the file of each.
    """
    table, store = VersionedTable(spark, table_dir or new_run_dir(spark, "prices")), Store(spark, data_dir)
    if not table.exists:
        table.write(Curated(store).prices)
    repairs = materialize(backfill.price_repairs(table.read(), backfill.delivered_bars(store.landed)))
    if repairs.head(1):
        table.write(backfill.completed_prices(table.read(), repairs))
    return repairs.select("instrument_id", "date", "action", *backfill.VALUES, "source_file")


def migrate_table(spark: SparkSession, schema_versions: Sequence[str], schema: T.StructType, output_dir: str) -> DataFrame:
    """One table of the given schema from folders that hold its rows in older and newer schemas.

    ``schema_versions`` lists the folders from the oldest schema on.  Columns that one lacks are NULL in its rows, and
    narrower types are widened.  Types that would lose values are an error.  ``schema_version`` counts from 1.
    """
    parts = []
    for number, folder in enumerate(schema_versions, 1):
        rows = spark.read.parquet(folder)
        if narrowed := [name for name in rows.columns if name in schema.names and not _holds(schema[name].dataType, rows.schema[name].dataType)]:
            raise ValueError(f"{folder}: the new types of {', '.join(narrowed)} can't hold all stored values")
        parts.append(conform(rows, schema).withColumn("schema_version", F.lit(number)))
    return VersionedTable(spark, output_dir).write(reduce(DataFrame.unionByName, parts))


def _holds(wide: T.DataType, narrow: T.DataType) -> bool:
    """Whether a type holds every value of another."""
    if isinstance(wide, T.DecimalType) and isinstance(narrow, T.DecimalType):
        return wide.scale >= narrow.scale and wide.precision - wide.scale >= narrow.precision - narrow.scale
    whole = [T.ByteType(), T.ShortType(), T.IntegerType(), T.LongType()]
    if wide in whole and narrow in whole:
        return whole.index(wide) >= whole.index(narrow)
    return wide == narrow or (isinstance(wide, T.DoubleType) and isinstance(narrow, T.FloatType))
