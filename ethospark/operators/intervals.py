"""Interval decoding and repair.

* :func:`run_length_intervals` collapses per-frame decisions into runs.
* :func:`greedy_overlap_removal` keeps a track's intervals non-overlapping.
* :func:`fallback_tiling` tiles a video's extent among declared actions.
* :func:`number_rows` assigns gap-free 0-based row ids.

All of them work per track, yet none runs a whole track in one task: frames and
intervals are settled in blocks, and small tables of blocks connect them.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ethospark.operators.catalog import BEHAVIOUR_VOCABULARY_SQL
from ethospark.operators.sequence import FRAME_BLOCK, index_rows, materialize
from ethospark.operators.tracks import TRACK_KEY

INTERVAL_COLS = [*TRACK_KEY, "action", "start_frame", "stop_frame"]


def run_length_intervals(decided: DataFrame, value: str = "action", keys: list[str] = TRACK_KEY,
                         frame: str = "video_frame", frame_block: int = FRAME_BLOCK,
                         keep_last_run: bool = False) -> DataFrame:
    """Maximal runs of equal ``value`` (NULL equals NULL) in frame order per track.

    Each run with a non-NULL value gives [first frame, first frame of the next
    run).  The track's last run has no next run and is dropped, unless
    ``keep_last_run`` closes it at its last frame + 1.

    Frames are read once, in blocks: each block finds its own run starts. A table
    with a row per block then tells which blocks open with a run from before, and
    where the run that a block leaves open ends.
    """
    inside = Window.partitionBy(*keys, "_block").orderBy(frame)
    rows = decided.select(*keys, frame, F.col(value).alias("_v"), F.floor(F.col(frame) / frame_block).cast("long").alias("_block"))
    starts = materialize(
        rows.withColumns({"_before": F.lag(F.struct("_v")).over(inside), "_last": F.max(frame).over(Window.partitionBy(*keys, "_block"))})
        .filter(~F.col("_before").eqNullSafe(F.struct("_v"))).withColumn("_next", F.lead(frame).over(inside))
        .select(*keys, "_block", frame, "_v", "_next", "_last", F.col("_before").isNull().alias("_opens")))

    blocks = starts.groupBy(*keys, "_block").agg(
        F.min_by(F.struct("_v"), frame).alias("_enter"), F.max_by(F.struct("_v"), frame).alias("_leave"),
        F.min(frame).alias("_first"), F.min(F.when(~F.col("_opens"), F.col(frame))).alias("_turn"), F.max("_last").alias("_last"))
    forwards = Window.partitionBy(*keys).orderBy("_block")
    later = Window.partitionBy(*keys).orderBy(F.desc("_block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = (blocks.withColumn("_goes_on", F.col("_enter").eqNullSafe(F.lag("_leave").over(forwards)))
              .withColumn("_end", F.when(F.col("_goes_on"), F.col("_turn")).otherwise(F.col("_first")))
              .select(*keys, "_block", "_goes_on", F.last("_end", ignorenulls=True).over(later).alias("_end"),
                      F.max("_last").over(Window.partitionBy(*keys)).alias("_track_end")))
    last_stop = F.col("_track_end") + 1 if keep_last_run else F.lit(None)
    runs = starts.join(blocks, [*keys, "_block"]).filter(~(F.col("_opens") & F.col("_goes_on")))
    return (runs.select(*keys, F.col("_v").alias(value), F.col(frame).alias("start_frame"),
                        F.coalesce("_next", "_end", last_stop).cast("int").alias("stop_frame"))
            .filter(F.col(value).isNotNull() & F.col("stop_frame").isNotNull()))


def _following(start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Index of the interval kept after each of some sorted ones; their count if there is none."""
    return np.maximum(np.searchsorted(start, stop), np.arange(1, len(start) + 1))


def _last_kept(following: np.ndarray) -> np.ndarray:
    """Index of the last interval kept when each is the first one, found by doubling the steps taken."""
    n = len(following)
    jump, last = np.append(following, n), np.arange(n + 1)
    while (jump[:n] < n).any():
        last = np.where(jump < n, last[jump], last)
        jump = jump[jump]
    return last[:n]


def mark_overlaps(intervals: DataFrame, keys: list[str] = TRACK_KEY, frame_block: int = FRAME_BLOCK,
                  value: str = "action") -> DataFrame:
    """Visit a track's intervals by (start, stop, action); ``kept`` are those starting at or
    after the last kept stop (0 before any).  Touching intervals stay.

    ``last_kept`` is the interval kept before, if any.

    What is kept depends on all earlier choices, yet a block of intervals can be
    settled by itself for every stop it may be entered with. These tables, mostly
    a row or two long, are followed from block to block; then each block marks its
    own intervals. One bout that covers a whole recording changes nothing in that.
    """
    order = ["start_frame", "stop_frame", value]
    rows = materialize(intervals.select(*keys, *order, F.floor(F.col("start_frame") / frame_block).cast("long").alias("_block")))
    own = [f for f in rows.schema.fields if f.name in keys]
    bout = T.StructType().add("start_frame", "integer").add("stop_frame", "integer").add("value", "string")
    block = T.StructType([*own, T.StructField("_block", T.LongType())])
    arrow_bout = pa.struct([("start_frame", pa.int32()), ("stop_frame", pa.int32()), ("value", pa.string())])

    def sorted_bouts(table: pa.Table) -> tuple[pa.Table, list[dict], np.ndarray]:
        table = table.sort_by([(c, "ascending") for c in order])
        bouts = [dict(zip(bout.names, v)) for v in zip(*[table[c].to_pylist() for c in order])]
        return table, bouts, _following(table["start_frame"].to_numpy(), table["stop_frame"].to_numpy())

    def ways_through(table: pa.Table) -> pa.Table:
        """The last interval kept in a block for each stop before it: for stops up to ``entry[k]`` it is ``exit[k]``."""
        table, bouts, following = sorted_bouts(table)
        last = _last_kept(following)
        turns = np.flatnonzero(np.append(last[1:] != last[:-1], True))
        at = pa.array([[bouts[k]["start_frame"] for k in turns]], pa.list_(pa.int32()))
        return table.select(block.names).slice(0, 1).append_column("entry", at).append_column(
            "exit", pa.array([[bouts[last[k]] for k in turns]], pa.list_(arrow_bout)))

    def follow(table: pa.Table) -> pa.Table:
        """The last interval kept before each block of a track; one short row in and out per block."""
        table, last, before = table.sort_by("_block"), None, []
        for entry, leave in zip(table["entry"].to_pylist(), table["exit"].to_pylist()):
            before.append(last)
            way = bisect_left(entry, last["stop_frame"] if last else 0)
            last = leave[way] if way < len(entry) else last
        return table.select(block.names).append_column("_before", pa.array(before, arrow_bout))

    def mark(table: pa.Table) -> pa.Table:
        table, bouts, following = sorted_bouts(table)
        before = table["_before"][0].as_py()
        kept, latest = np.zeros(len(bouts), bool), []
        k = int(np.searchsorted(table["start_frame"].to_numpy(), before["stop_frame"] if before else 0))
        while k < len(bouts):
            kept[k], k = True, following[k]
        for stays, this in zip(kept, bouts):
            latest.append(before)
            before = this if stays else before
        return table.select([*keys, *order]).append_column("kept", pa.array(kept)).append_column("last_kept", pa.array(latest, arrow_bout))

    ways = rows.groupBy(*keys, "_block").applyInArrow(
        ways_through, T.StructType([*block.fields]).add("entry", T.ArrayType(T.IntegerType())).add("exit", T.ArrayType(bout)))
    entered = ways.groupBy(*keys).applyInArrow(follow, T.StructType([*block.fields]).add("_before", bout))
    result = T.StructType([f for c in [*keys, *order] for f in rows.schema.fields if f.name == c]).add("kept", "boolean").add("last_kept", bout)
    return rows.join(entered, [*keys, "_block"]).groupBy(*keys, "_block").applyInArrow(mark, result)


def greedy_overlap_removal(intervals: DataFrame, keys: list[str] = TRACK_KEY,
                           frame_block: int = FRAME_BLOCK, observation: Observation | None = None,
                           value: str = "action") -> DataFrame:
    """The intervals that :func:`mark_overlaps` keeps, so that those of a track never overlap.

    With an ``observation`` the others are counted as ``dropped_overlapping``.
    """
    marked = mark_overlaps(intervals, keys, frame_block, value)
    if observation is not None:
        marked = marked.observe(observation, F.count(F.when(~F.col("kept"), 1)).alias("dropped_overlapping"))
    return marked.filter("kept").select(*keys, value, "start_frame", "stop_frame")


def fallback_tiling(extents: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Split [start, stop) evenly among each (agent, target)'s sorted actions.

    ``extents``: (video_id, start_frame, stop_frame); ``vocabulary``: rows of
    (video_id, agent, target, action).  Empty tiles are dropped.
    """
    tracks = (vocabulary.groupBy("video_id", F.col("agent").alias("agent_id"), F.col("target").alias("target_id"))
              .agg(F.array_sort(F.collect_set("action")).alias("_acts")))
    joined = tracks.join(extents.select("video_id", F.col("start_frame").alias("_s"), F.col("stop_frame").alias("_e")),
                         "video_id")
    size = F.ceil((F.col("_e") - F.col("_s")) / F.size("_acts")).cast("int")
    tiles = (joined.withColumn("_len", size)
             .select(*TRACK_KEY, "_s", "_e", "_len", F.posexplode("_acts").alias("_i", "action"))
             .select(*TRACK_KEY, "action",
                     (F.col("_s") + F.col("_i") * F.col("_len")).cast("int").alias("start_frame"),
                     F.least(F.col("_s") + (F.col("_i") + 1) * F.col("_len"), F.col("_e")).cast("int").alias("stop_frame")))
    return tiles.filter(F.col("start_frame") < F.col("stop_frame"))


def number_rows(df: DataFrame, order: list[str], block: str = "video_id", out: str = "row_id") -> DataFrame:
    """Gap-free 0-based ids in ``order``; ``block`` must lead the order.

    Offsets come from per-block counts (one row per video), so no task sees
    more than one video's rows.
    """
    return index_rows(materialize(df), [], order, F.col(block), rn=out)


RUN_LENGTH_INTERVALS_SQL = """
WITH s AS (SELECT DISTINCT video_id, agent_id, target_id, video_frame, action, coalesce(probability, 0.0) AS p
           FROM frame_scores),
r AS (SELECT *, row_number() OVER (PARTITION BY video_id, agent_id, target_id, video_frame
                                   ORDER BY p DESC, action COLLATE "C") AS k FROM s),
t AS (SELECT * FROM r WHERE k = 1),
v AS (SELECT DISTINCT video_id, body_parts_tracked FROM videos),
d AS (SELECT t.video_id, t.agent_id, t.target_id, t.video_frame,
             CASE WHEN t.p >= coalesce(th.threshold, 0.27) THEN t.action END AS action
      FROM t LEFT JOIN v USING (video_id)
      LEFT JOIN saved_thresholds th ON th.kind = (CASE WHEN t.target_id = 'self' THEN 'single' ELSE 'pair' END)
        AND th.body_parts_tracked = v.body_parts_tracked AND th.action = t.action),
m AS (SELECT *, CASE WHEN lag(video_frame) OVER w IS NULL OR (lag(action) OVER w IS DISTINCT FROM action)
                     THEN 1 ELSE 0 END AS st
      FROM d WINDOW w AS (PARTITION BY video_id, agent_id, target_id ORDER BY video_frame)),
g AS (SELECT *, sum(st) OVER (PARTITION BY video_id, agent_id, target_id ORDER BY video_frame) AS run FROM m),
runs AS (SELECT video_id, agent_id, target_id, run, any_value(action) AS action, min(video_frame) AS start_frame
         FROM g GROUP BY 1, 2, 3, 4),
nx AS (SELECT *, lead(start_frame) OVER (PARTITION BY video_id, agent_id, target_id ORDER BY run) AS stop_frame
       FROM runs)
SELECT video_id, agent_id, target_id, action, start_frame, CAST(stop_frame AS INT) AS stop_frame
FROM nx WHERE action IS NOT NULL AND stop_frame IS NOT NULL
"""

GREEDY_OVERLAP_REMOVAL_SQL = """
WITH RECURSIVE a AS (SELECT DISTINCT video_id, 'mouse' || agent_id AS agent_id,
                  CASE WHEN target_id = agent_id THEN 'self' ELSE 'mouse' || target_id END AS target_id,
                  action, start_frame, CAST(stop_frame + 1 AS INT) AS stop_frame FROM annotations),
i AS (SELECT *, row_number() OVER (PARTITION BY video_id, agent_id, target_id
                                   ORDER BY start_frame, stop_frame, action COLLATE "C") AS k
      FROM a WHERE start_frame < stop_frame),
walk AS (
  SELECT video_id, agent_id, target_id, k, action, start_frame, stop_frame,
         (start_frame >= 0) AS kept, CASE WHEN start_frame >= 0 THEN stop_frame ELSE 0 END AS last
  FROM i WHERE k = 1
  UNION ALL
  SELECT i.video_id, i.agent_id, i.target_id, i.k, i.action, i.start_frame, i.stop_frame,
         i.start_frame >= w.last, CASE WHEN i.start_frame >= w.last THEN i.stop_frame ELSE w.last END
  FROM walk w JOIN i ON i.video_id = w.video_id AND i.agent_id = w.agent_id AND i.target_id = w.target_id
   AND i.k = w.k + 1)
SELECT video_id, agent_id, target_id, action, start_frame, stop_frame FROM walk WHERE kept
"""


DECODED_INTERVALS_SQL = f"""
WITH e AS (SELECT DISTINCT video_id, lab_id FROM videos
           WHERE split = 'test' AND NOT starts_with(lab_id, 'ARCHIVE22_') AND behaviors_labeled IS NOT NULL),
r AS (SELECT * FROM ({RUN_LENGTH_INTERVALS_SQL}) WHERE video_id IN (SELECT video_id FROM e)),
x AS (SELECT video_id, min(video_frame) AS s, max(video_frame) + 1 AS e FROM keypoints
      WHERE video_id IN (SELECT video_id FROM e) AND video_id NOT IN (SELECT video_id FROM r) GROUP BY 1),
v AS (SELECT *, row_number() OVER (PARTITION BY video_id, agent, target ORDER BY action COLLATE "C") - 1 AS i,
             count(*) OVER (PARTITION BY video_id, agent, target) AS k FROM (SELECT DISTINCT * FROM ({BEHAVIOUR_VOCABULARY_SQL}))),
t AS (SELECT video_id, agent, target, action, s + i * ceil((e - s) / k) AS a, least(s + (i + 1) * ceil((e - s) / k), e) AS b
      FROM x JOIN v USING (video_id)),
u AS (SELECT * FROM r UNION ALL SELECT video_id, agent, target, action, CAST(a AS INT), CAST(b AS INT) FROM t WHERE a < b)
SELECT row_number() OVER (ORDER BY video_id, agent_id COLLATE "C", target_id COLLATE "C", start_frame) - 1 AS row_id, * FROM u
"""

VIDEOS_WITHOUT_PREDICTIONS_SQL = f"""
SELECT DISTINCT video_id, lab_id FROM videos
WHERE split = 'test' AND NOT starts_with(lab_id, 'ARCHIVE22_') AND behaviors_labeled IS NOT NULL
  AND video_id NOT IN (SELECT video_id FROM ({RUN_LENGTH_INTERVALS_SQL}))
"""
