"""Stored tables whose readers see every change whole or not at all.

Each write makes a new numbered folder.  Spark marks it as complete with a ``_SUCCESS`` file once all tasks are done, and
readers take the newest complete one.  A write that was cut short is never read, and a reader that has begun keeps its
version.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession


class VersionedTable:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def _numbers(self, complete: bool) -> list[int]:
        path = self.spark._jvm.org.apache.hadoop.fs.Path
        root = path(self.folder)
        files = root.getFileSystem(self.spark._jsc.hadoopConfiguration())
        if not files.exists(root):
            return []
        names = [status.getPath().getName() for status in files.listStatus(root)]
        return sorted(int(name[8:]) for name in names if re.fullmatch(r"version-\d+", name)
                      and (not complete or files.exists(path(f"{self.folder}/{name}/_SUCCESS"))))

    @property
    def exists(self) -> bool:
        return bool(self._numbers(complete=True))

    def read(self) -> DataFrame:
        """The newest complete version."""
        found = self._numbers(complete=True)
        if not found:
            raise FileNotFoundError(f"{self.folder} holds no complete version")
        return self.spark.read.parquet(f"{self.folder}/version-{found[-1]}")

    def write(self, df: DataFrame) -> DataFrame:
        """Store ``df``, which may read the current version, as the next one."""
        number = max(self._numbers(complete=False), default=0) + 1
        df.write.mode("errorifexists").parquet(f"{self.folder}/version-{number}")
        return self.read()
