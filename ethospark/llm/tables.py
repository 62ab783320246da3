"""Reading the document tables and keeping intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ethospark.session import checkpoint_dir


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and go on from that copy.

    Used where one result feeds several later steps. The copy is replicated by
    the shared store, so a lost executor only repeats its own tasks.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
