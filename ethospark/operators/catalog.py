"""Video catalog operators: clean rows, eligibility, vocabulary and layouts.

The catalog is one row per video (delivered with exact repeats).  Two JSON
text columns carry structure: ``body_parts_tracked`` (the video's layout, a
list of part names) and ``behaviors_labeled`` (the declared vocabulary, a list
of ``"agent,target,action"`` strings).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ethospark.functions.rates import effective_fps, scale_col

# Labs whose id starts with this prefix are a legacy set every job excludes.
EXCLUDED_LAB_PREFIX = "ARCHIVE22_"

# Parts dropped from layouts (and keypoints) that track more than five parts:
# headpiece markers, spine points and mid-tail points.
PRUNED_PARTS = [
    "headpiece_bottombackleft", "headpiece_bottombackright",
    "headpiece_bottomfrontleft", "headpiece_bottomfrontright",
    "headpiece_topbackleft", "headpiece_topbackright",
    "headpiece_topfrontleft", "headpiece_topfrontright",
    "spine_1", "spine_2", "tail_middle_1", "tail_middle_2", "tail_midpoint",
]
PRUNE_ABOVE = 5

# Window and lag lengths at 30 fps that the feature jobs use; negative values
# are look-back offsets.
WINDOW_LENGTHS = [-30, -20, -10, 5, 10, 15, 20, 25, 30, 40, 50, 60, 75, 80, 120]

STRAIN_COLUMNS = ["mouse1_strain", "mouse2_strain", "mouse3_strain", "mouse4_strain"]


def distinct_videos(videos: DataFrame) -> DataFrame:
    """One row per video_id; repeated catalog rows are exact copies."""
    return videos.dropDuplicates(["video_id"])


def kind_of(target: F.Column) -> F.Column:
    return F.when(target == F.lit("self"), F.lit("single")).otherwise(F.lit("pair"))


def eligible_flag(lab_id: F.Column, behaviors_labeled: F.Column,
                  prefix: str = EXCLUDED_LAB_PREFIX) -> F.Column:
    return (~lab_id.startswith(prefix)) & behaviors_labeled.isNotNull()


def parsed_parts(col: F.Column) -> F.Column:
    return F.from_json(col, "array<string>")


def parsed_behaviors(col: F.Column) -> F.Column:
    """JSON list, every ``'`` removed, distinct, sorted by code point."""
    raw = F.from_json(col, "array<string>")
    cleaned = F.transform(raw, lambda e: F.regexp_replace(e, "'", ""))
    return F.array_sort(F.array_distinct(cleaned))


def pruned_part_list(parts: F.Column) -> F.Column:
    """Drop the pruned parts from a declared list longer than five."""
    pruned = F.array(*[F.lit(p) for p in PRUNED_PARTS])
    return F.when(F.size(parts) > PRUNE_ABOVE,
                  F.filter(parts, lambda p: ~F.array_contains(pruned, p))).otherwise(parts)


def subject_count(videos: DataFrame) -> DataFrame:
    """Mice declared per video: non-NULL strain columns out of four."""
    n = sum(F.col(c).isNotNull().cast("int") for c in STRAIN_COLUMNS)
    return distinct_videos(videos).select("video_id", n.cast("int").alias("n_mice"))


def eligible_videos(videos: DataFrame, prefix: str = EXCLUDED_LAB_PREFIX) -> DataFrame:
    """Videos jobs process: not a legacy lab, and a vocabulary is declared."""
    return (distinct_videos(videos)
            .filter(eligible_flag(F.col("lab_id"), F.col("behaviors_labeled"), prefix))
            .select("video_id", "lab_id", "split", "body_parts_tracked", "behaviors_labeled"))


def behaviour_vocabulary(videos: DataFrame) -> DataFrame:
    """One row per declared (video, agent, target, action)."""
    entries = (distinct_videos(videos)
               .filter(F.col("behaviors_labeled").isNotNull())
               .select("video_id", F.explode(parsed_behaviors(F.col("behaviors_labeled"))).alias("entry"))
               .select("video_id", F.split("entry", ",").alias("f"))
               .filter(F.size("f") == 3))
    return (entries.select("video_id", F.col("f")[0].alias("agent"), F.col("f")[1].alias("target"),
                           F.col("f")[2].alias("action"))
            .distinct()
            .withColumn("kind", kind_of(F.col("target"))))


def layout_sections(videos: DataFrame) -> DataFrame:
    """Number the distinct training layouts (sorted raw strings) from 0.

    The numbering window has no partition key on purpose: it runs over the
    handful of distinct layout strings, never over video or frame rows.
    """
    layouts = (distinct_videos(videos).filter(F.col("split") == "train")
               .groupBy("body_parts_tracked")
               .agg(F.countDistinct("video_id").alias("n_videos")))
    parts = parsed_parts(F.col("body_parts_tracked"))
    order = Window.orderBy("body_parts_tracked")
    return layouts.select(
        (F.row_number().over(order) - 1).cast("int").alias("section"),
        "body_parts_tracked",
        F.size(parts).cast("int").alias("n_parts"),
        F.array_sort(pruned_part_list(parts)).alias("kept_parts"),
        "n_videos",
    )


def window_sizes(videos: DataFrame, lengths: list[int] = WINDOW_LENGTHS) -> DataFrame:
    """Every window and lag length rescaled to each video's frame rate."""
    fps = effective_fps(F.col("frames_per_second"))
    ns = F.array(*[F.lit(n) for n in lengths])
    return (distinct_videos(videos)
            .select("video_id", fps.alias("fps"), F.explode(ns).alias("n"))
            .select("video_id", F.col("n").cast("int").alias("n"), "fps",
                    scale_col(F.col("n"), F.col("fps")).cast("int").alias("w")))


def frame_rate_lookup(keypoints: DataFrame, videos: DataFrame) -> DataFrame:
    """Frame rate per tracked video: the catalog's, else the default."""
    tracked = keypoints.select("video_id").distinct()
    rates = distinct_videos(videos).select("video_id", "frames_per_second")
    joined = tracked.join(rates, "video_id", "left")
    return joined.select(
        "video_id",
        effective_fps(F.col("frames_per_second")).alias("fps"),
        F.when(F.col("frames_per_second").isNull(), F.lit("default")).otherwise(F.lit("catalog")).alias("source"),
    )


def clean_catalog(videos: DataFrame, prefix: str = EXCLUDED_LAB_PREFIX) -> DataFrame:
    """Parsed catalog with the derived columns later jobs use.

    Adds ``parts`` (declared layout), ``kept_parts`` (pruned, declared order),
    ``behaviors`` (cleaned vocabulary), ``fps`` (default 30), ``eligible`` and
    ``json_ok`` (both JSON fields parse).
    """
    parts = parsed_parts(F.col("body_parts_tracked"))
    behaviors = parsed_behaviors(F.col("behaviors_labeled"))
    n_mice = sum(F.col(c).isNotNull().cast("int") for c in STRAIN_COLUMNS).cast("int")
    return (distinct_videos(videos)
            .withColumn("parts", parts)
            .withColumn("kept_parts", pruned_part_list(F.col("parts")))
            .withColumn("behaviors", behaviors)
            .withColumn("n_mice", n_mice)
            .withColumn("fps", effective_fps(F.col("frames_per_second")))
            .withColumn("eligible", eligible_flag(F.col("lab_id"), F.col("behaviors_labeled"), prefix))
            .withColumn("json_ok", F.col("parts").isNotNull()
                        & (F.col("behaviors_labeled").isNull() | F.col("behaviors").isNotNull())))


SUBJECT_COUNT_SQL = """
SELECT video_id,
       CAST((mouse1_strain IS NOT NULL)::INT + (mouse2_strain IS NOT NULL)::INT
          + (mouse3_strain IS NOT NULL)::INT + (mouse4_strain IS NOT NULL)::INT AS INT) AS n_mice
FROM (SELECT DISTINCT * FROM videos)
"""

ELIGIBLE_VIDEOS_SQL = """
SELECT DISTINCT video_id, lab_id, split, body_parts_tracked, behaviors_labeled
FROM videos
WHERE NOT starts_with(lab_id, 'ARCHIVE22_') AND behaviors_labeled IS NOT NULL
"""

BEHAVIOUR_VOCABULARY_SQL = """
WITH v AS (SELECT DISTINCT video_id, behaviors_labeled FROM videos WHERE behaviors_labeled IS NOT NULL),
e AS (SELECT DISTINCT video_id, replace(unnest(CAST(json(behaviors_labeled) AS VARCHAR[])), '''', '') AS entry FROM v),
s AS (SELECT video_id, string_split(entry, ',') AS f FROM e)
SELECT DISTINCT video_id, f[1] AS agent, f[2] AS target, f[3] AS action,
       CASE WHEN f[2] = 'self' THEN 'single' ELSE 'pair' END AS kind
FROM s WHERE len(f) = 3
"""

WINDOW_SIZES_SQL = """
WITH v AS (SELECT DISTINCT video_id, coalesce(frames_per_second, 30.0) AS fps FROM videos),
n AS (SELECT unnest([-30, -20, -10, 5, 10, 15, 20, 25, 30, 40, 50, 60, 75, 80, 120]) AS n)
SELECT video_id, CAST(n AS INT) AS n, fps,
       CAST(sign(n) * greatest(1, round_even(abs(n) * fps / 30.0, 0)) AS INT) AS w
FROM v, n
"""

FRAME_RATE_LOOKUP_SQL = """
WITH k AS (SELECT DISTINCT video_id FROM keypoints),
v AS (SELECT DISTINCT video_id, frames_per_second FROM videos)
SELECT k.video_id, coalesce(v.frames_per_second, 30.0) AS fps,
       CASE WHEN v.frames_per_second IS NULL THEN 'default' ELSE 'catalog' END AS source
FROM k LEFT JOIN v USING (video_id)
"""

LAYOUT_SECTIONS_SQL = """
WITH t AS (SELECT DISTINCT video_id, body_parts_tracked FROM videos WHERE split = 'train'),
l AS (SELECT body_parts_tracked, count(DISTINCT video_id) AS n_videos FROM t GROUP BY 1),
p AS (SELECT *, CAST(json(body_parts_tracked) AS VARCHAR[]) AS parts FROM l)
SELECT CAST(row_number() OVER (ORDER BY body_parts_tracked COLLATE "C") - 1 AS INT) AS section,
       body_parts_tracked, CAST(len(parts) AS INT) AS n_parts,
       list_sort(CASE WHEN len(parts) > 5 THEN list_filter(parts, lambda x: x NOT IN (
         'headpiece_bottombackleft', 'headpiece_bottombackright', 'headpiece_bottomfrontleft',
         'headpiece_bottomfrontright', 'headpiece_topbackleft', 'headpiece_topbackright',
         'headpiece_topfrontleft', 'headpiece_topfrontright', 'spine_1', 'spine_2',
         'tail_middle_1', 'tail_middle_2', 'tail_midpoint')) ELSE parts END) AS kept_parts,
       n_videos
FROM p
"""
