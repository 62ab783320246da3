"""Pose grid: keypoints of eligible videos, in centimetres, on a full frame grid.

Every mouse seen in a video gets a row at every frame seen in that video
(any mouse), missing where the tracker lost it.  Two shapes are produced:

* :func:`pose_table` - long, one row per (video, mouse, frame, part).
* :func:`pose_rows` - one row per (video, mouse, frame) with a ``pose``
  struct holding one ``struct<x, y>`` per body part, the mouse's observed part
  list ``parts`` and the frame's row position ``rn`` in the video.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ethospark.operators.catalog import clean_catalog
from ethospark.operators.keypoints import clean_keypoints, prune_keypoints
from ethospark.operators.sequence import FRAME_BLOCK, index_frames, shuffle_tasks


def eligible_catalog(videos: DataFrame) -> DataFrame:
    return clean_catalog(videos).filter(F.col("eligible"))


def eligible_keypoints(videos: DataFrame, keypoints: DataFrame) -> DataFrame:
    """Cleaned, pruned keypoints of eligible videos with x_cm, y_cm."""
    cat = eligible_catalog(videos).select("video_id", "pix_per_cm_approx")
    kp = clean_keypoints(keypoints).join(cat, "video_id")
    kp = prune_keypoints(kp)
    return (kp.withColumn("x_cm", F.try_divide(F.col("x"), F.col("pix_per_cm_approx")))
            .withColumn("y_cm", F.try_divide(F.col("y"), F.col("pix_per_cm_approx"))))


def pose_table(videos: DataFrame, keypoints: DataFrame, tasks: int | None = None) -> DataFrame:
    """Long pose grid M x F x P per eligible video, NULL where untracked.

    Mice and parts are a few names per video. They are sent to all tasks, so that
    the frames of a long recording stay spread out. Grid and positions meet in
    ``tasks`` tasks, by default as many as the keypoints need.
    """
    tasks = tasks or shuffle_tasks(keypoints)
    kp = eligible_keypoints(videos, keypoints)
    frames = kp.select("video_id", "video_frame").distinct()
    mice = kp.select("video_id", "mouse_id").distinct()
    parts = kp.select("video_id", "bodypart").distinct()
    grid = frames.join(F.broadcast(mice), "video_id").join(F.broadcast(parts), "video_id")
    # Dealt out first: nearly all keys are unique, so collecting them where they are read only fills memory.
    key = ["video_id", "mouse_id", "video_frame", "bodypart"]
    values = (kp.select(*key, "x_cm", "y_cm").repartition(tasks, *key).groupBy(*key)
              .agg(F.max("x_cm").alias("x_cm"), F.max("y_cm").alias("y_cm")))
    return grid.repartition(tasks, *key).join(values, key, "left").select(*key, "x_cm", "y_cm")


def part_universe(videos: DataFrame) -> list[str]:
    """All kept part names across eligible layouts (a catalog-sized collect)."""
    rows = (eligible_catalog(videos)
            .select(F.explode("kept_parts").alias("p")).distinct().collect())
    return sorted(r.p for r in rows)


def frames_and_mice(videos: DataFrame, keypoints: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The frames and the mice of every eligible video, without positions."""
    kp = eligible_keypoints(videos, keypoints)
    return kp.select("video_id", "video_frame").distinct(), kp.select("video_id", "mouse_id").distinct()


def pose_rows(videos: DataFrame, keypoints: DataFrame, universe: list[str] | None = None,
              frame_block: int = FRAME_BLOCK) -> DataFrame:
    """One row per (video, mouse, frame) of the eligible grid, with a pose struct.

    Positions come from a pivot of the keypoints by (video, mouse, frame); frames,
    mice and their observed parts from scans of a few columns. With a ``universe``
    of some parts only, the grid is the same and its poses hold just these.
    """
    universe = universe if universe is not None else part_universe(videos)
    kp = eligible_keypoints(videos, keypoints)
    aggs = []
    for p in universe:
        hit = F.col("bodypart") == F.lit(p)
        aggs.append(F.max(F.when(hit, F.col("x_cm"))).alias(f"{p}__x"))
        aggs.append(F.max(F.when(hit, F.col("y_cm"))).alias(f"{p}__y"))
    if not universe:
        aggs.append(F.lit(None).cast("double").alias("_none"))
    # Parts that a mouse lacks leave a row empty, so rows without any of them need no place in the pivot.
    wide = kp.filter(F.col("bodypart").isin(universe)).groupBy("video_id", "mouse_id", "video_frame").agg(*aggs)
    frames = index_frames(kp.select("video_id", "video_frame").distinct(), block=frame_block)
    known = F.when(F.col("bodypart").isin(universe), F.col("bodypart"))
    mice = kp.groupBy("video_id", "mouse_id").agg(F.array_sort(F.collect_set(known)).alias("parts"))
    grid = frames.join(F.broadcast(mice), "video_id")
    pose = F.struct(*[F.struct(F.col(f"{p}__x").alias("x"), F.col(f"{p}__y").alias("y")).alias(p)
                      for p in universe]) if universe else F.struct("_none")
    cat = eligible_catalog(videos).select("video_id", "lab_id", "fps", "body_parts_tracked", "kept_parts")
    return (grid.join(wide, ["video_id", "mouse_id", "video_frame"], "left")
            .select("video_id", "mouse_id", "video_frame", "rn", "n_frames", "parts", pose.alias("pose"))
            .join(cat, "video_id"))


POSE_TABLE_SQL = """
WITH v AS (SELECT DISTINCT video_id, pix_per_cm_approx FROM videos
           WHERE NOT starts_with(lab_id, 'ARCHIVE22_') AND behaviors_labeled IS NOT NULL),
k0 AS (SELECT DISTINCT k.video_id, video_frame, mouse_id, bodypart,
              CASE WHEN isnan(x) THEN NULL ELSE x END AS x, CASE WHEN isnan(y) THEN NULL ELSE y END AS y,
              pix_per_cm_approx AS pix
       FROM keypoints k JOIN v USING (video_id)),
n AS (SELECT video_id, count(DISTINCT bodypart) AS np FROM k0 GROUP BY 1),
k AS (SELECT k0.* FROM k0 JOIN n USING (video_id)
      WHERE np <= 5 OR bodypart NOT IN ('headpiece_bottombackleft', 'headpiece_bottombackright',
        'headpiece_bottomfrontleft', 'headpiece_bottomfrontright', 'headpiece_topbackleft',
        'headpiece_topbackright', 'headpiece_topfrontleft', 'headpiece_topfrontright',
        'spine_1', 'spine_2', 'tail_middle_1', 'tail_middle_2', 'tail_midpoint')),
g AS (SELECT f.video_id, m.mouse_id, f.video_frame, p.bodypart
      FROM (SELECT DISTINCT video_id, video_frame FROM k) f
      JOIN (SELECT DISTINCT video_id, mouse_id FROM k) m USING (video_id)
      JOIN (SELECT DISTINCT video_id, bodypart FROM k) p USING (video_id))
SELECT g.video_id, g.mouse_id, g.video_frame, g.bodypart, k.x / k.pix AS x_cm, k.y / k.pix AS y_cm
FROM g LEFT JOIN k USING (video_id, mouse_id, video_frame, bodypart)
"""
