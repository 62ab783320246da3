"""Frame scores: thresholds and the thresholded per-frame argmax.

Scores are long ``(track key, video_frame, action, probability)`` rows.  A
NULL probability (failed scoring) counts as 0.  Thresholds are looked up by
(kind, layout string, action) with a default of 0.27.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ethospark.operators.catalog import distinct_videos, kind_of
from ethospark.operators.tracks import TRACK_KEY

DEFAULT_THRESHOLD = 0.27
SCORE_KEY = [*TRACK_KEY, "video_frame", "action"]


def clean_scores(frame_scores: DataFrame) -> DataFrame:
    """Repeated deliveries collapse; NULL probability becomes 0."""
    return (frame_scores.dropDuplicates(SCORE_KEY)
            .select(*SCORE_KEY, F.coalesce("probability", F.lit(0.0)).alias("probability")))


def attach_thresholds(df: DataFrame, videos: DataFrame, saved_thresholds: DataFrame,
                      default: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Add ``kind``, ``threshold`` and ``is_default`` to rows with video, target and action.

    Both joined tables are small; how to join them is left to the planner's size checks.
    """
    layouts = distinct_videos(videos).select("video_id", "body_parts_tracked")
    saved = saved_thresholds.select("kind", "body_parts_tracked", "action", F.col("threshold").alias("_saved"))
    return (df.withColumn("kind", kind_of(F.col("target_id")))
            .join(layouts, "video_id", "left")
            .join(saved, ["kind", "body_parts_tracked", "action"], "left")
            .withColumn("is_default", F.col("_saved").isNull())
            .withColumn("threshold", F.coalesce("_saved", F.lit(default)))
            .drop("_saved"))


def threshold_lookup(frame_scores: DataFrame, videos: DataFrame, saved_thresholds: DataFrame) -> DataFrame:
    keys = (frame_scores.select(*TRACK_KEY, "action").distinct()
            .join(distinct_videos(videos).select("video_id"), "video_id", "left_semi"))
    return attach_thresholds(keys, videos, saved_thresholds).select(
        *TRACK_KEY, "action", "kind", "threshold", "is_default")


def thresholded_argmax(scores: DataFrame, videos: DataFrame, saved_thresholds: DataFrame) -> DataFrame:
    """Top action per frame (ties to the alphabetically first), kept at its own threshold.

    ``scores`` are clean scores.  The top is ``min(struct(-p, action))``, a
    plain aggregate; a runner-up is never promoted.
    """
    top = (scores.groupBy(*TRACK_KEY, "video_frame")
           .agg(F.min(F.struct((-F.col("probability")).alias("neg"), F.col("action").alias("action"))).alias("_t"))
           .select(*TRACK_KEY, "video_frame", F.col("_t.action").alias("top_action"),
                   (-F.col("_t.neg")).alias("top_probability")))
    with_t = attach_thresholds(top.withColumn("action", F.col("top_action")), videos, saved_thresholds)
    return with_t.select(
        *TRACK_KEY, "video_frame", "top_action", "top_probability", "threshold",
        F.when(F.col("top_probability") >= F.col("threshold"), F.col("top_action")).alias("action"))


THRESHOLD_LOOKUP_SQL = """
WITH v AS (SELECT DISTINCT video_id, body_parts_tracked FROM videos),
k AS (SELECT DISTINCT video_id, agent_id, target_id, action FROM frame_scores WHERE video_id IN (SELECT video_id FROM v))
SELECT k.video_id, k.agent_id, k.target_id, k.action,
       CASE WHEN k.target_id = 'self' THEN 'single' ELSE 'pair' END AS kind,
       coalesce(s.threshold, 0.27) AS threshold, s.threshold IS NULL AS is_default
FROM k JOIN v USING (video_id)
LEFT JOIN saved_thresholds s ON s.kind = (CASE WHEN k.target_id = 'self' THEN 'single' ELSE 'pair' END)
  AND s.body_parts_tracked = v.body_parts_tracked AND s.action = k.action
"""

THRESHOLDED_ARGMAX_SQL = """
WITH s AS (SELECT DISTINCT video_id, agent_id, target_id, video_frame, action, coalesce(probability, 0.0) AS p
           FROM frame_scores),
r AS (SELECT *, row_number() OVER (PARTITION BY video_id, agent_id, target_id, video_frame
                                   ORDER BY p DESC, action COLLATE "C") AS k FROM s),
t AS (SELECT * FROM r WHERE k = 1),
v AS (SELECT DISTINCT video_id, body_parts_tracked FROM videos)
SELECT t.video_id, t.agent_id, t.target_id, t.video_frame, t.action AS top_action, t.p AS top_probability,
       coalesce(th.threshold, 0.27) AS threshold,
       CASE WHEN t.p >= coalesce(th.threshold, 0.27) THEN t.action END AS action
FROM t LEFT JOIN v USING (video_id)
LEFT JOIN saved_thresholds th ON th.kind = (CASE WHEN t.target_id = 'self' THEN 'single' ELSE 'pair' END)
  AND th.body_parts_tracked = v.body_parts_tracked AND th.action = t.action
"""
