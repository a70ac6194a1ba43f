"""Stage intermediate tables in shared storage so that they survive executor loss."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ridemix.sources.storage import scratch_path

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stage(df: DataFrame, name: str) -> DataFrame:
    """Materialize a DataFrame as compressed Parquet and read it back.

    Upstream shuffle files are cleaned up as soon as the write completes, so a multi-step job keeps
    only one step's shuffle data on disk at a time.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)
    return spark.read.schema(df.schema).parquet(path)
