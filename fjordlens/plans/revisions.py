"""Values that a later fetch delivered differently."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fjordlens.plans.reference_data import kpi_long
from fjordlens.sources import payloads as P


def refetch_revisions(raw: DataFrame) -> DataFrame:
    """Every closing price and KPI value that differs from the delivery just before it.

    Deliveries of a value (``point`` is a date, or a year and period) are ordered by fetch, then response.  If a response
    gives several values for one point, the greatest counts.  ``kpi_id`` is NULL for prices.
    """
    closes = P.price_elements(raw).select(
        "instrument_id", F.lit(None).cast("int").alias("kpi_id"), F.col("date").cast("string").alias("point"),
        F.col("close").cast("decimal(20,6)").alias("value"), "id", "fetch_timestamp")
    kpis = kpi_long(raw).select("instrument_id", "kpi_id", F.concat_ws("-", "year", "period").alias("point"), "value",
                                F.col("source_id").alias("id"), "fetch_timestamp")
    point = ["instrument_id", "kpi_id", "point"]
    delivered = (closes.unionByName(kpis).filter(F.col("value").isNotNull())
                 .groupBy(*point, "id", "fetch_timestamp").agg(F.max("value").alias("new_value")))
    before = Window.partitionBy(*point).orderBy("fetch_timestamp", "id")
    return (delivered.withColumn("old_value", F.lag("new_value").over(before)).withColumn("old_id", F.lag("id").over(before))
            .filter(F.col("old_value") != F.col("new_value"))
            .select(*point, "old_value", "new_value", "old_id", F.col("id").alias("new_id"),
                    F.col("fetch_timestamp").alias("new_fetch")))
