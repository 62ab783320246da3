"""Where jobs write their tables when the caller names no folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ethospark.session import checkpoint_dir


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared checkpoint location."""
    return os.path.join(checkpoint_dir(spark), "runs", f"{job}-{uuid.uuid4().hex[:12]}")


def write_counts(spark: SparkSession, path: str, counts: dict[str, int]) -> None:
    """Write a job's row counts, such as those of dropped rows, as JSON beside its results."""
    spark.createDataFrame(list(counts.items()), "name string, n_rows long").write.mode("overwrite").json(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet and return the written table (schema kept even when empty)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    fields = [f for f in df.schema.fields if not partition_by or f.name not in partition_by]
    fields += [f for f in df.schema.fields if partition_by and f.name in partition_by]
    return df.sparkSession.read.schema(T.StructType(fields)).parquet(path)
