"""Filling of short tracking gaps in body-part positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ethospark.operators.sequence import FRAME_BLOCK

PART = ["video_id", "mouse_id", "bodypart"]


def fill_gaps(known: DataFrame, tasks: int, frame_block: int = FRAME_BLOCK) -> DataFrame:
    """Known positions with straight lines through gaps of up to ``longest`` frame numbers.

    ``known`` has a row per video, mouse, body part and frame with ``x_cm``, ``y_cm``
    and the video's ``longest``. Longer gaps stay empty. Added rows have ``filled``
    set. Frames are dealt out in blocks; a block also sees as many frames of the
    next one as a gap may reach into, so a long recording is filled by many tasks;
    all blocks are dealt out over ``tasks`` tasks.
    """
    block = F.floor(F.col("video_frame") / frame_block).cast("long")
    seen_by = F.when(F.pmod("video_frame", F.lit(frame_block)) <= F.col("longest"), F.array(block, block - 1)).otherwise(F.array(block))
    line = Window.partitionBy(*PART, "_seen").orderBy("video_frame")
    rows = (known.withColumn("_own", block).withColumn("_seen", F.explode(seen_by))
            .repartition(tasks, *PART, "_seen")
            .withColumn("_next", F.lead(F.struct("video_frame", "x_cm", "y_cm")).over(line)).filter("_own = _seen"))
    span = F.col("_next.video_frame") - F.col("video_frame")
    steps = F.when(span.between(2, F.col("longest") + 1), F.sequence(F.lit(0), span - 1)).otherwise(F.array(F.lit(0)))
    at = lambda c: F.when(F.col("_step") == 0, F.col(c)).otherwise(F.col(c) + (F.col(f"_next.{c}") - F.col(c)) * F.col("_step") / span)
    return rows.withColumn("_step", F.explode(steps)).select(
        "video_id", "mouse_id", (F.col("video_frame") + F.col("_step")).cast("int").alias("video_frame"), "bodypart",
        at("x_cm").alias("x_cm"), at("y_cm").alias("y_cm"), (F.col("_step") > 0).alias("filled"))
