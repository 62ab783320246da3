"""Track cutting: one frame-ordered series per subject or ordered subject pair.

A track is keyed by (video_id, agent_id, target_id).  Single tracks have
``target_id = 'self'`` and exist for each declared self-acting agent that is
tracked in the video.  Pair tracks exist, in videos that declare any social
action, for every ordered pair of distinct tracked mice, even pairs without a
declared action.  Every track has a row at every frame of its video.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ethospark.operators.catalog import BEHAVIOUR_VOCABULARY_SQL, behaviour_vocabulary

TRACK_KEY = ["video_id", "agent_id", "target_id"]


def mouse_number(agent: F.Column) -> F.Column:
    """The trailing digits of a ``mouse{n}`` id as an integer, else NULL."""
    return F.regexp_extract(agent, r"(\d+)$", 1).try_cast("int")


def mouse_label(n: F.Column) -> F.Column:
    return F.concat(F.lit("mouse"), n.cast("string"))


def single_agents(videos: DataFrame) -> DataFrame:
    """(video_id, agent_id, mouse_id, actions) for declared self-acting agents."""
    vocab = behaviour_vocabulary(videos).filter(F.col("target") == "self")
    return (vocab.groupBy("video_id", F.col("agent").alias("agent_id"))
            .agg(F.array_sort(F.collect_set("action")).alias("actions"))
            .withColumn("mouse_id", mouse_number(F.col("agent_id"))))


def pair_actions(videos: DataFrame) -> DataFrame:
    vocab = behaviour_vocabulary(videos).filter(F.col("target") != "self")
    return (vocab.groupBy("video_id", F.col("agent").alias("agent_id"), F.col("target").alias("target_id"))
            .agg(F.array_sort(F.collect_set("action")).alias("actions")))


def social_videos(videos: DataFrame) -> DataFrame:
    return behaviour_vocabulary(videos).filter(F.col("target") != "self").select("video_id").distinct()


def single_tracks(pose: DataFrame, videos: DataFrame) -> DataFrame:
    """Single tracks from :func:`pose_rows` output: agent rows joined to poses."""
    agents = single_agents(videos)
    return (pose.join(agents, ["video_id", "mouse_id"])
            .withColumn("target_id", F.lit("self")))


def pair_tracks(pose: DataFrame, videos: DataFrame) -> DataFrame:
    """Ordered pairs of distinct tracked mice, joined on the shared frame.

    An equi-join on (video_id, video_frame) with the residual
    ``a.mouse_id != b.mouse_id``: at most m(m-1) rows per frame.
    """
    social = social_videos(videos)
    base = pose.join(social, "video_id", "left_semi")
    shared = ["video_id", "video_frame", "rn", "n_frames", "lab_id", "fps", "body_parts_tracked", "kept_parts"]
    a = base.select(*shared, F.col("mouse_id").alias("a_id"), F.col("parts").alias("a_parts"), F.col("pose").alias("a"))
    b = base.select("video_id", "video_frame", F.col("mouse_id").alias("b_id"), F.col("parts").alias("b_parts"),
                    F.col("pose").alias("b"))
    pairs = (a.join(b, ["video_id", "video_frame"])
             .filter(F.col("a_id") != F.col("b_id"))
             .withColumn("agent_id", mouse_label(F.col("a_id")))
             .withColumn("target_id", mouse_label(F.col("b_id"))))
    acts = pair_actions(videos)
    return (pairs.join(acts, TRACK_KEY, "left")
            .withColumn("actions", F.coalesce(F.col("actions"), F.array().cast("array<string>"))))


def track_frames(frames: DataFrame, mice: DataFrame, videos: DataFrame) -> DataFrame:
    """Keys, frames and actions of all single and pair tracks, without poses.

    Tracks are found per video from its ``mice``; each then gets a row at every
    one of the ``frames``. The tracks of a video are few and sent to all tasks.
    """
    single = (mice.join(single_agents(videos), ["video_id", "mouse_id"])
              .select("video_id", "agent_id", F.lit("self").alias("target_id"), "actions"))
    social = mice.join(social_videos(videos), "video_id", "left_semi")
    a, b = social.withColumnRenamed("mouse_id", "a_id"), social.withColumnRenamed("mouse_id", "b_id")
    pair = (a.join(b, "video_id").filter(F.col("a_id") != F.col("b_id"))
            .select("video_id", mouse_label(F.col("a_id")).alias("agent_id"), mouse_label(F.col("b_id")).alias("target_id"))
            .join(pair_actions(videos), TRACK_KEY, "left")
            .withColumn("actions", F.coalesce(F.col("actions"), F.array().cast("array<string>"))))
    return frames.join(F.broadcast(single.unionByName(pair)), "video_id").select(*TRACK_KEY, "video_frame", "actions")


ELIGIBLE_FRAMES_SQL = f"""
voc AS ({BEHAVIOUR_VOCABULARY_SQL}),
k AS (SELECT DISTINCT video_id, video_frame, mouse_id FROM keypoints WHERE video_id IN (
      SELECT video_id FROM videos WHERE NOT starts_with(lab_id, 'ARCHIVE22_') AND behaviors_labeled IS NOT NULL)),
f AS (SELECT DISTINCT video_id, video_frame FROM k),
m AS (SELECT DISTINCT video_id, mouse_id FROM k)"""

SINGLE_TRACKS_SQL = f"""
WITH {ELIGIBLE_FRAMES_SQL},
a AS (SELECT video_id, agent, list_sort(list(DISTINCT action)) AS actions FROM voc WHERE target = 'self' GROUP BY 1, 2)
SELECT f.video_id, a.agent AS agent_id, 'self' AS target_id, f.video_frame, a.actions
FROM f JOIN a USING (video_id) JOIN m
  ON m.video_id = f.video_id AND m.mouse_id = TRY_CAST(regexp_extract(a.agent, '([0-9]+)$', 1) AS INT)
"""

PAIR_TRACKS_SQL = f"""
WITH {ELIGIBLE_FRAMES_SQL},
a AS (SELECT video_id, agent, target, list_sort(list(DISTINCT action)) AS actions FROM voc WHERE target <> 'self' GROUP BY 1, 2, 3),
p AS (SELECT x.video_id, 'mouse' || x.mouse_id AS agent_id, 'mouse' || y.mouse_id AS target_id
      FROM m x JOIN m y ON x.video_id = y.video_id AND x.mouse_id <> y.mouse_id WHERE x.video_id IN (SELECT video_id FROM a))
SELECT f.video_id, p.agent_id, p.target_id, f.video_frame, coalesce(a.actions, []) AS actions
FROM f JOIN p USING (video_id) LEFT JOIN a ON a.video_id = f.video_id AND a.agent = p.agent_id AND a.target = p.target_id
"""
