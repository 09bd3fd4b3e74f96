"""Materialisation of stages that several later stages read.

A stage that several branches reuse is computed once and written as a Parquet
table in the folder that ``spark.checkpoint.dir`` names, which is shared
storage on a cluster.  That cuts the lineage, so a lost executor does not force
a recomputation from the raw input, later plans stay small, and later reads
get columnar scans with column pruning and real sizes for adaptive execution.

Stage folders don't pile up: ``release`` deletes one as soon as a job no longer
needs it, and the file system deletes the others when the application ends.
"""

from __future__ import annotations

import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from fjordlens.session import shared_dir

_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and return it as a table read from the checkpoint folder."""
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/stages/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    file_system, target = _file_system(spark, path)
    file_system.deleteOnExit(target)
    stage = spark.read.schema(df.schema).parquet(path)
    _folders[stage] = path
    return stage


def release(*stages: DataFrame) -> None:
    """Delete the folders of stages that ``materialize`` returned and nothing reads any more."""
    for stage in stages:
        path = _folders.pop(stage, None)
        if path:
            file_system, target = _file_system(stage.sparkSession, path)
            file_system.delete(target, True)


def _file_system(spark: SparkSession, path: str):
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target
