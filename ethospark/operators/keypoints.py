"""Keypoint operators: cleaning, pruning, coverage and frame extents.

Keypoints are the long tracker output, one row per (video, frame, mouse,
body part).  Repeated deliveries are exact copies; x and y may be NaN, which
is treated as missing (NULL) so windows skip it and comparisons are false.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ethospark.operators.catalog import PRUNE_ABOVE, PRUNED_PARTS

KEY = ["video_id", "video_frame", "mouse_id", "bodypart"]


def nan_to_null(c: str) -> F.Column:
    return F.when(F.isnan(F.col(c)), F.lit(None).cast("double")).otherwise(F.col(c)).alias(c)


def clean_keypoints(keypoints: DataFrame) -> DataFrame:
    """NaN coordinates become NULL; other columns unchanged."""
    others = [c for c in keypoints.columns if c not in ("x", "y")]
    return keypoints.select(*others, nan_to_null("x"), nan_to_null("y"))


def valid_xy() -> F.Column:
    return F.col("x").isNotNull() & F.col("y").isNotNull() & ~F.isnan("x") & ~F.isnan("y")


def prune_keypoints(keypoints: DataFrame) -> DataFrame:
    """Drop pruned parts from videos that observe more than five distinct parts.

    The videos concerned, one id each, are sent to all tasks, so that keypoints
    stay where they are and a long recording is not gathered in one task.
    """
    crowded = (keypoints.groupBy("video_id").agg(F.countDistinct("bodypart").alias("_n_parts"))
               .filter(F.col("_n_parts") > PRUNE_ABOVE).select("video_id", F.lit(True).alias("_crowded")))
    return (keypoints.join(F.broadcast(crowded), "video_id", "left")
            .filter(F.col("_crowded").isNull() | ~F.col("bodypart").isin(PRUNED_PARTS))
            .drop("_crowded"))


def pruned_keypoints(keypoints: DataFrame) -> DataFrame:
    # Dealt out first: nearly all keys are unique, so collecting them where they are read only fills memory.
    kp = prune_keypoints(clean_keypoints(keypoints)).repartition(*KEY).dropDuplicates(KEY)
    return kp.select("video_id", "video_frame", "mouse_id", "bodypart", "x", "y")


def tracking_coverage(keypoints: DataFrame) -> DataFrame:
    """Share of a video's frames where each mouse and part has a valid position."""
    frames = keypoints.groupBy("video_id").agg(F.countDistinct("video_frame").alias("n_frames"))
    valid = (keypoints.groupBy("video_id", "mouse_id", "bodypart")
             .agg(F.countDistinct(F.when(valid_xy(), F.col("video_frame"))).alias("n_valid")))
    return (valid.join(frames, "video_id")
            .select("video_id", "mouse_id", "bodypart", "n_frames", "n_valid",
                    (F.col("n_valid") / F.col("n_frames")).alias("coverage")))


def video_frame_extent(keypoints: DataFrame) -> DataFrame:
    """First frame, last frame + 1 and distinct frame count per video."""
    return keypoints.groupBy("video_id").agg(
        F.min("video_frame").alias("start_frame"),
        (F.max("video_frame") + 1).cast("int").alias("stop_frame"),
        F.countDistinct("video_frame").alias("n_frames"),
    )


PRUNED_KEYPOINTS_SQL = """
WITH k AS (SELECT DISTINCT video_id, video_frame, mouse_id, bodypart,
                  CASE WHEN isnan(x) THEN NULL ELSE x END AS x,
                  CASE WHEN isnan(y) THEN NULL ELSE y END AS y FROM keypoints),
n AS (SELECT video_id, count(DISTINCT bodypart) AS np FROM k GROUP BY 1)
SELECT video_id, video_frame, mouse_id, bodypart, x, y FROM k JOIN n USING (video_id)
WHERE np <= 5 OR bodypart NOT IN ('headpiece_bottombackleft', 'headpiece_bottombackright',
  'headpiece_bottomfrontleft', 'headpiece_bottomfrontright', 'headpiece_topbackleft',
  'headpiece_topbackright', 'headpiece_topfrontleft', 'headpiece_topfrontright',
  'spine_1', 'spine_2', 'tail_middle_1', 'tail_middle_2', 'tail_midpoint')
"""

TRACKING_COVERAGE_SQL = """
WITH f AS (SELECT video_id, count(DISTINCT video_frame) AS n_frames FROM keypoints GROUP BY 1),
v AS (SELECT video_id, mouse_id, bodypart,
             count(DISTINCT CASE WHEN x IS NOT NULL AND y IS NOT NULL AND NOT isnan(x) AND NOT isnan(y)
                                 THEN video_frame END) AS n_valid
      FROM keypoints GROUP BY 1, 2, 3)
SELECT video_id, mouse_id, bodypart, n_frames, n_valid, n_valid / n_frames AS coverage
FROM v JOIN f USING (video_id)
"""

VIDEO_FRAME_EXTENT_SQL = """
SELECT video_id, min(video_frame) AS start_frame, CAST(max(video_frame) + 1 AS INT) AS stop_frame,
       count(DISTINCT video_frame) AS n_frames
FROM keypoints GROUP BY 1
"""
