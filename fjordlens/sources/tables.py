"""Scans of the stored tables.

Each scan names the columns it needs, so Parquet reads only those columns,
and filters written after the scan reach the Parquet reader as pushed
filters.  ``Store`` memoises the DataFrames of one data folder so that all
stages of one job share the same scan nodes, which lets Spark reuse
identical exchanges inside one query plan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fjordlens.session import path_exists

RAW_COLUMNS = [
    "id", "endpoint_name", "endpoint_path", "instrument_id", "kpi_name",
    "fetch_timestamp", "success", "error_message", "raw_data", "request_params",
]

BY_FEED = "responses_by_feed"


def read_table(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Scan ``<data_dir>/<name>.parquet`` (a file or a folder of files) with a column list."""
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


class Store:
    """The stored inputs of one data folder: raw responses, runs, catalogue."""

    def __init__(self, spark: SparkSession, data_dir: str, raw: DataFrame | None = None):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")
        if raw is not None:
            # Responses supplied directly (for example, accumulated by a stream).
            self.__dict__["raw"] = raw.select(*RAW_COLUMNS)

    def table(self, name: str, columns: list[str] | None = None) -> DataFrame:
        return read_table(self.spark, self.data_dir, name, columns)

    @cached_property
    def raw(self) -> DataFrame:
        """Stored API responses: ``responses_by_feed`` if the folder has it, else ``api_responses``."""
        if path_exists(self.spark, f"{self.data_dir}/{BY_FEED}"):
            return self.spark.read.parquet(f"{self.data_dir}/{BY_FEED}").select(*RAW_COLUMNS, "feed")
        return self.table("api_responses", RAW_COLUMNS)

    @cached_property
    def fetch_runs(self) -> DataFrame:
        return self.table("fetch_runs")

    @cached_property
    def prediction_runs(self) -> DataFrame:
        return self.table("prediction_runs")

    @cached_property
    def prediction_scores(self) -> DataFrame:
        return self.table("prediction_scores")

    @cached_property
    def landed(self) -> DataFrame:
        return self.table("landed_envelopes", ["file_path", "arrived_at", "body"])

    @cached_property
    def kpi_catalog_df(self) -> DataFrame:
        return self.table("kpi_catalog", [
            "kpi_id", "column_name", "endpoint_slug", "decimal_precision",
            "decimal_scale", "feature_position",
        ])

    @cached_property
    def kpi_catalog(self) -> list[dict]:
        """The catalogue rows in id order, used to name and type the KPI columns."""
        return [r.asDict() for r in self.kpi_catalog_df.orderBy("kpi_id").collect()]

    @cached_property
    def feature_kpis(self) -> list[str]:
        """Catalogue columns that feed the model directly, in feature order."""
        rows = [r for r in self.kpi_catalog if r["feature_position"] is not None]
        return [r["column_name"] for r in sorted(rows, key=lambda r: r["feature_position"])]


def successes(raw: DataFrame) -> DataFrame:
    return raw.filter(F.col("success") & F.col("raw_data").isNotNull())
