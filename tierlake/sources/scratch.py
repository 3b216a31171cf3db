"""Scratch storage that is shared by all executors and survives executor loss."""

from functools import cache
from tempfile import TemporaryDirectory
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tierlake.errors import LakeError


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Name a folder, never used before, below the session's `spark.checkpoint.dir`."""
    return f"{_get_shared_root(spark).rstrip('/')}/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write `df` to scratch storage and read it back.

    This avoids recomputation downstream and gives Spark accurate size statistics for join planning.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, prefix)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _get_shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if spark.sparkContext.master.startswith("local"):
        return _get_local_root().name
    raise LakeError("set spark.checkpoint.dir to a folder that all executors share")


@cache
def _get_local_root() -> TemporaryDirectory:
    return TemporaryDirectory(prefix="tierlake-", ignore_cleanup_errors=True)
