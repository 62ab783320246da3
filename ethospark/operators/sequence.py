"""Scalable row order inside long frame sequences.

Track windows count rows in frame order.  A single recording may hold a
large share of all rows, so neither the row index nor the windows may run as
one task per video or track:

* :func:`index_frames` numbers a video's distinct frames 0..n-1 without a
  per-video window: frames are grouped into fixed frame blocks, block sizes
  are prefix-summed over the (small) block table, and each block numbers its
  own rows in parallel.
* :func:`with_halo` cuts each track into chunks of ``chunk_rows`` rows and
  copies the ``back`` rows before and ``ahead`` rows after every chunk into
  it as read-only context.  Windows partitioned by (track, chunk) then see
  exactly the rows a window over the whole track would, for any frame that
  reaches at most ``back`` rows back and ``ahead`` rows ahead; afterwards only
  the chunk's own rows are kept.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ethospark.session import checkpoint_dir

# Frames per block when numbering frames, and rows per window chunk.  Both
# bound the rows one task handles for one video or track.
FRAME_BLOCK = 1 << 16
CHUNK_ROWS = 1 << 17

# Rows that one task of a shuffle may get, see :func:`shuffle_tasks`.
TASK_ROWS = 1 << 19


def shuffle_tasks(rows: DataFrame, task_rows: int = TASK_ROWS) -> int:
    """Tasks over which to deal out ``rows``, more for a larger table.

    With a fixed number of tasks, what one task sorts and groups would grow with
    the table. Counting a Parquet table reads no columns.
    """
    return max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // task_rows))


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and continue from the copy.

    Used where one intermediate feeds several branches: without the cut, the
    blocked-prefix steps (which read their input twice) would double the plan
    at every step. Parquet is compressed, and each branch reads only the columns
    that it needs.
    """
    path = os.path.join(checkpoint_dir(df.sparkSession), "steps", uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def index_frames(frames: DataFrame, key: str = "video_id", order: str = "video_frame",
                 block: int = FRAME_BLOCK) -> DataFrame:
    """Add ``rn`` (0-based position of ``order`` within ``key``) and ``n_frames``.

    ``frames`` must hold distinct (key, order) rows.
    """
    blocked = frames.withColumn("_block", F.floor(F.col(order) / F.lit(block)).cast("long"))
    sizes = blocked.groupBy(key, "_block").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(key).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(key)
    offsets = sizes.select(
        key, "_block",
        F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"),
        F.sum("_size").over(whole).alias("n_frames"),
    )
    inside = Window.partitionBy(key, "_block").orderBy(order)
    # One row per block of frames, so it is small however many rows a video has.
    return (blocked.join(F.broadcast(offsets), [key, "_block"])
            .withColumn("rn", (F.col("_offset") + F.row_number().over(inside) - 1).cast("long"))
            .drop("_block", "_offset"))


def index_rows(df: DataFrame, keys: list[str], order: list[str], block: F.Column,
               rn: str = "rn", total: str | None = None) -> DataFrame:
    """Number rows 0.. within ``keys`` in ``order`` order, in parallel.

    ``block`` must be monotone in ``order`` within a key (rows of a lower
    block come first).  Block sizes are prefix-summed over the small block
    table; each (key, block) then numbers its own rows.  With no ``keys``
    the numbering is global and the prefix runs over the block table only.
    """
    blocked = df.withColumn("_block", block)
    sizes = blocked.groupBy(*keys, "_block").agg(F.count(F.lit(1)).alias("_size"))
    spec = Window.partitionBy(*keys) if keys else Window.partitionBy()
    before = spec.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    cols = [*keys, "_block", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset")]
    if total:
        cols.append(F.sum("_size").over(spec).alias(total))
    offsets = sizes.select(*cols)
    inside = Window.partitionBy(*keys, "_block").orderBy(*order)
    return (blocked.join(offsets, [*keys, "_block"])
            .withColumn(rn, (F.col("_offset") + F.row_number().over(inside) - 1).cast("long"))
            .drop("_block", "_offset"))


def with_halo(df: DataFrame, back: int, ahead: int, chunk_rows: int = CHUNK_ROWS,
              rn: str = "rn") -> DataFrame:
    """Assign rows to chunks, duplicating context rows into neighbour chunks.

    Adds ``chunk`` and ``_own`` (True for the copy in the row's own chunk).
    """
    chunk_rows = max(int(chunk_rows), back + 1, ahead + 1)
    chunk = F.floor(F.col(rn) / F.lit(chunk_rows)).cast("long")
    pos = F.col(rn) - chunk * F.lit(chunk_rows)
    copies = F.array(
        F.struct(chunk.alias("chunk"), F.lit(True).alias("own")),
        F.when(pos >= F.lit(chunk_rows - back), F.struct((chunk + 1).alias("chunk"), F.lit(False).alias("own"))),
        F.when((pos < F.lit(ahead)) & (chunk > 0), F.struct((chunk - 1).alias("chunk"), F.lit(False).alias("own"))),
    )
    return (df.withColumn("_copy", F.explode(F.filter(copies, lambda c: c.isNotNull())))
            .withColumn("chunk", F.col("_copy.chunk"))
            .withColumn("_own", F.col("_copy.own"))
            .drop("_copy"))


def own_rows(df: DataFrame) -> DataFrame:
    return df.filter(F.col("_own")).drop("_own", "chunk")


def chunk_window(keys: list[str], rn: str = "rn"):
    return Window.partitionBy(*keys, "chunk").orderBy(rn)
