"""Land-then-refresh streaming with exactly-once results.

Every micro-batch (``foreachBatch``) does two idempotent writes keyed by the
batch id:

1. **land**: the batch's distinct rows that no earlier batch landed are
   written to ``{landing}/batch_id={id}``, in folders by a hash of the video.  A
   replayed batch (after a crash between the write and the commit of the
   streaming checkpoint) rewrites the same folder, so nothing is lost or doubled.
2. **refresh**: the result groups the batch touched (tracks, videos, hours)
   are recomputed from *all* landed rows of those groups and written to
   ``{output}/batch_id={id}``.  Late rows are therefore handled exactly.

The current result is, per group, the rows of the latest batch that
refreshed it (:func:`latest`).  Both steps read only the landed folders of
videos that the batch holds, so a batch costs as much as its own videos do.  Progress lives in the stream checkpoint
folder; restarting the query with the same folders resumes where it stopped.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Folders that each batch's rows are dealt to by video.
SHARDS = 64


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    try:
        return spark.read.schema(full).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], full)


def landed(spark: SparkSession, landing: str, schema: T.StructType, shards: list[int] | None = None,
           before: int | None = None) -> DataFrame:
    """Rows landed so far: all, or those of some ``shards`` and of batches ``before`` one."""
    rows = _read(spark, landing, T.StructType([*schema.fields, T.StructField("shard", T.IntegerType())]))
    if shards is not None:
        rows = rows.filter(F.col("shard").isin(shards))
    if before is not None:
        rows = rows.filter(F.col("batch_id") < before)
    return rows.select(*schema.names)


def land(batch: DataFrame, batch_id: int, landing: str, cols: list[str]) -> tuple[DataFrame, list[int]]:
    """Write the batch's new distinct rows; return them and the shards that the batch belongs to."""
    spark = batch.sparkSession
    rows = batch.select(*cols)
    schema = rows.schema
    shard = F.pmod(F.xxhash64("video_id"), F.lit(SHARDS)).cast("int").alias("shard")
    shards = [r["shard"] for r in batch.select(shard).distinct().collect()]
    # Equal rows of this batch and of earlier ones meet in one group.
    before = landed(spark, landing, schema, shards, batch_id).withColumn("_known", F.lit(True))
    fresh = (before.unionByName(rows.withColumn("_known", F.lit(False))).groupBy(*cols)
             .agg(F.max("_known").alias("_known")).filter(~F.col("_known")).select(*cols))
    path = os.path.join(landing, f"batch_id={batch_id}")
    fresh.select("*", shard).write.mode("overwrite").partitionBy("shard").parquet(path)
    return spark.read.schema(schema).parquet(path).select(*cols), shards


def append(batch: DataFrame, batch_id: int, landing: str) -> None:
    """Write the batch's rows as they came; whoever reads them has to drop repeats."""
    batch.write.mode("overwrite").parquet(os.path.join(landing, f"batch_id={batch_id}"))


def refresh(spark: SparkSession, batch_id: int, touched: DataFrame, all_rows: DataFrame, group_cols: list[str],
            compute: Callable[[DataFrame], DataFrame], output: str) -> None:
    """Recompute the touched groups from all landed rows and write them for this batch."""
    groups = touched.select(*group_cols).distinct()
    rows = all_rows.join(groups, group_cols, "left_semi")
    compute(rows).write.mode("overwrite").parquet(os.path.join(output, "rows", f"batch_id={batch_id}"))
    groups.write.mode("overwrite").parquet(os.path.join(output, "groups", f"batch_id={batch_id}"))


def latest(spark: SparkSession, output: str, group_cols: list[str], schema: T.StructType,
           group_schema: T.StructType) -> DataFrame:
    """Per group, the rows written by the latest batch that refreshed it."""
    groups = _read(spark, os.path.join(output, "groups"), group_schema)
    rows = _read(spark, os.path.join(output, "rows"), schema)
    last = groups.groupBy(*group_cols).agg(F.max("batch_id").alias("batch_id"))
    return rows.join(last, [*group_cols, "batch_id"], "left_semi").drop("batch_id")


def run_stream(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
               available_now: bool = True, max_batches: int | None = None):
    """Start ``handler`` on every micro-batch; with ``available_now`` drain what exists and stop.

    ``max_batches`` stops the query early (after that many batches of this
    run), leaving the checkpoint for a later restart.
    """
    seen = {"n": 0}

    def wrapped(df: DataFrame, batch_id: int) -> None:
        handler(df, batch_id)
        seen["n"] += 1

    writer = stream.writeStream.foreachBatch(wrapped).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if max_batches is None:
        query.awaitTermination()
    else:
        while query.isActive and seen["n"] < max_batches:
            query.awaitTermination(0.5)
        query.stop()
    return query
