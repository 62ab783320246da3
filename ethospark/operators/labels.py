"""Annotation operators: ground truth, valid intervals and frame labels.

Annotations are bouts ``(agent_id, target_id, action, start_frame,
stop_frame)`` with integer mouse numbers and an inclusive stop.  A video is
annotated when its annotation file is listed, even if the file is empty; a
training video with no listed file has no annotations at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ethospark.operators.catalog import EXCLUDED_LAB_PREFIX, distinct_videos
from ethospark.operators.tracks import PAIR_TRACKS_SQL, SINGLE_TRACKS_SQL, TRACK_KEY, mouse_label


def subject_ids(agent: F.Column, target: F.Column) -> tuple[F.Column, F.Column]:
    """Integer ids to ``mouse{n}`` strings; a target equal to the agent is 'self'."""
    return (mouse_label(agent),
            F.when(target == agent, F.lit("self")).otherwise(mouse_label(target)))


def valid_ground_truth_intervals(annotations: DataFrame, observation: Observation | None = None) -> DataFrame:
    """Distinct bouts as half-open [start, stop + 1); reversed bouts dropped.

    With an ``observation`` the dropped count is reported as ``dropped_invalid``
    (and the kept count as ``kept``) once an action runs.
    """
    agent, target = subject_ids(F.col("agent_id"), F.col("target_id"))
    rows = annotations.select("video_id", agent.alias("agent_id"), target.alias("target_id"), "action",
                              "start_frame", (F.col("stop_frame") + 1).cast("int").alias("stop_frame")).distinct()
    valid = F.col("start_frame") < F.col("stop_frame")
    if observation is not None:
        rows = rows.observe(observation,
                            F.count(F.when(~valid, 1)).alias("dropped_invalid"),
                            F.count(F.when(valid, 1)).alias("kept"))
    return rows.filter(valid)


def listed_annotations(annotations: DataFrame, annotation_files: DataFrame) -> DataFrame:
    """Annotation rows of videos whose annotation file is listed."""
    return annotations.join(annotation_files.select("video_id").distinct(), "video_id", "left_semi")


def build_ground_truth(videos: DataFrame, annotations: DataFrame, annotation_files: DataFrame,
                       prefix: str = EXCLUDED_LAB_PREFIX) -> DataFrame:
    """Ground truth rows with string ids, lab and vocabulary text attached."""
    cat = (distinct_videos(videos).filter(~F.col("lab_id").startswith(prefix))
           .select("video_id", F.col("lab_id").alias("_lab"), "behaviors_labeled"))
    ann = listed_annotations(annotations, annotation_files).join(cat, "video_id")
    agent, target = subject_ids(F.col("agent_id"), F.col("target_id"))
    return ann.select(F.col("_lab").alias("lab_id"), "video_id", agent.alias("agent_id"), target.alias("target_id"),
                      "action", "start_frame", "stop_frame", "behaviors_labeled")


def annotated_videos(videos: DataFrame, annotation_files: DataFrame, annotations: DataFrame) -> DataFrame:
    """Training videos classified as 'no_file', 'empty_file' or 'annotated'."""
    train = distinct_videos(videos).filter(F.col("split") == "train").select("video_id")
    files = annotation_files.select("video_id").distinct().withColumn("has_file", F.lit(True))
    counts = annotations.distinct().groupBy("video_id").agg(F.count(F.lit(1)).alias("n_rows"))
    out = (train.join(files, "video_id", "left").join(counts, "video_id", "left")
           .select("video_id", F.coalesce("has_file", F.lit(False)).alias("has_file"),
                   F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows")))
    status = (F.when(~F.col("has_file"), "no_file").when(F.col("n_rows") == 0, "empty_file")
              .otherwise("annotated"))
    return out.withColumn("status", status)


def annotated_bout_summary(annotations: DataFrame, annotation_files: DataFrame) -> DataFrame:
    bouts = listed_annotations(annotations, annotation_files).distinct().filter(
        F.col("start_frame") <= F.col("stop_frame"))
    kind = F.when(F.col("agent_id") == F.col("target_id"), "single").otherwise("pair")
    return (bouts.groupBy("lab_id", kind.alias("kind"), "action")
            .agg(F.count(F.lit(1)).alias("n_bouts"), F.countDistinct("video_id").alias("n_videos"),
                 F.sum(F.col("stop_frame") - F.col("start_frame") + 1).cast("long").alias("total_frames"))
            .withColumn("mean_frames", F.col("total_frames") / F.col("n_bouts")))


def covered_blocks(annotations: DataFrame) -> DataFrame:
    """Frames covered by some bout, as one row per track, action and block of 64 frames.

    Bit ``k`` of ``covered`` stands for frame ``64 * block + k``. Bouts include
    their stop frame; reversed ones cover nothing. Bouts that overlap meet in the
    same bits, so they add no rows of their own.
    """
    agent, target = subject_ids(F.col("agent_id"), F.col("target_id"))
    block = lambda frame: F.floor(F.col(frame) / 64).cast("long")
    bouts = (annotations.filter(F.col("start_frame") <= F.col("stop_frame"))
             .select("video_id", agent.alias("agent_id"), target.alias("target_id"), "action", "start_frame", "stop_frame",
                     F.explode(F.sequence(block("start_frame"), block("stop_frame"))).alias("block")))
    bits = F.expr("""shiftleft(-1L, cast(greatest(start_frame - 64 * block, 0) AS int))
                     & shiftrightunsigned(-1L, cast(63 - least(stop_frame - 64 * block, 63) AS int))""")
    return bouts.groupBy(*TRACK_KEY, "action", "block").agg(F.bit_or(bits).alias("covered"))


def frame_labels(track_frames: DataFrame, annotations: DataFrame) -> DataFrame:
    """Per-action 0/1 labels on track frames.

    ``track_frames`` has the track key, ``video_frame`` and declared
    ``actions``.  Declared actions get a row on every frame; an annotated but
    undeclared action gets rows only on covered frames, with label 1.
    """
    covered = covered_blocks(annotations)
    place = {"block": F.floor(F.col("video_frame") / 64).cast("long")}
    label = F.coalesce(F.getbit("covered", F.pmod("video_frame", F.lit(64))), F.lit(0)).cast("int").alias("label")
    row = [*TRACK_KEY, "video_frame", "action", label]
    declared = track_frames.select(*TRACK_KEY, "video_frame", F.explode("actions").alias("action")).withColumns(place)
    painted = declared.join(covered, [*TRACK_KEY, "action", "block"], "left").select(*row)
    declared_keys = track_frames.select(*TRACK_KEY, F.explode("actions").alias("action")).distinct()
    frames = track_frames.select(*TRACK_KEY, "video_frame").withColumns(place)
    extra = (covered.join(declared_keys, [*TRACK_KEY, "action"], "left_anti")
             .join(frames, [*TRACK_KEY, "block"]).select(*row).filter("label = 1"))
    return painted.unionByName(extra)


VALID_GROUND_TRUTH_INTERVALS_SQL = """
WITH a AS (SELECT DISTINCT video_id, 'mouse' || agent_id AS agent_id,
                  CASE WHEN target_id = agent_id THEN 'self' ELSE 'mouse' || target_id END AS target_id,
                  action, start_frame, CAST(stop_frame + 1 AS INT) AS stop_frame FROM annotations)
SELECT * FROM a WHERE start_frame < stop_frame
"""

BUILD_GROUND_TRUTH_SQL = """
WITH v AS (SELECT DISTINCT video_id, lab_id, behaviors_labeled FROM videos
           WHERE NOT starts_with(lab_id, 'ARCHIVE22_')),
f AS (SELECT DISTINCT video_id FROM annotation_files)
SELECT v.lab_id, a.video_id, 'mouse' || a.agent_id AS agent_id,
       CASE WHEN a.target_id = a.agent_id THEN 'self' ELSE 'mouse' || a.target_id END AS target_id,
       a.action, a.start_frame, a.stop_frame, v.behaviors_labeled
FROM annotations a JOIN v USING (video_id) JOIN f USING (video_id)
"""

ANNOTATED_VIDEOS_SQL = """
WITH t AS (SELECT DISTINCT video_id FROM videos WHERE split = 'train'),
f AS (SELECT DISTINCT video_id FROM annotation_files),
n AS (SELECT video_id, count(*) AS n_rows FROM (SELECT DISTINCT * FROM annotations) GROUP BY 1)
SELECT t.video_id, f.video_id IS NOT NULL AS has_file, coalesce(n.n_rows, 0) AS n_rows,
       CASE WHEN f.video_id IS NULL THEN 'no_file' WHEN coalesce(n.n_rows, 0) = 0 THEN 'empty_file'
            ELSE 'annotated' END AS status
FROM t LEFT JOIN f USING (video_id) LEFT JOIN n USING (video_id)
"""

ANNOTATED_BOUT_SUMMARY_SQL = """
WITH a AS (SELECT DISTINCT * FROM annotations
           WHERE video_id IN (SELECT video_id FROM annotation_files) AND start_frame <= stop_frame)
SELECT lab_id, CASE WHEN agent_id = target_id THEN 'single' ELSE 'pair' END AS kind, action,
       count(*) AS n_bouts, count(DISTINCT video_id) AS n_videos,
       CAST(sum(stop_frame - start_frame + 1) AS BIGINT) AS total_frames,
       sum(stop_frame - start_frame + 1) / count(*) AS mean_frames
FROM a GROUP BY 1, 2, 3
"""


FRAME_LABELS_SQL = f"""
WITH t AS (SELECT * FROM (({SINGLE_TRACKS_SQL}) UNION ALL ({PAIR_TRACKS_SQL}))
           WHERE video_id IN (SELECT video_id FROM videos WHERE split = 'train') AND video_id IN (SELECT video_id FROM annotation_files)),
b AS (SELECT DISTINCT video_id, 'mouse' || agent_id AS agent_id,
             CASE WHEN target_id = agent_id THEN 'self' ELSE 'mouse' || target_id END AS target_id, action, start_frame, stop_frame
      FROM annotations WHERE start_frame <= stop_frame),
h AS (SELECT DISTINCT t.video_id, t.agent_id, t.target_id, t.video_frame, b.action, list_contains(t.actions, b.action) AS declared
      FROM t JOIN b ON t.video_id = b.video_id AND t.agent_id = b.agent_id AND t.target_id = b.target_id
       AND t.video_frame BETWEEN b.start_frame AND b.stop_frame),
d AS (SELECT video_id, agent_id, target_id, video_frame, unnest(actions) AS action FROM t)
SELECT d.*, CAST(h.action IS NOT NULL AS INT) AS label
FROM d LEFT JOIN h USING (video_id, agent_id, target_id, video_frame, action)
UNION ALL SELECT video_id, agent_id, target_id, video_frame, action, 1 FROM h WHERE NOT declared
"""
