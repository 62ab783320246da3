"""Ingest jobs: clean the raw deliveries into tables later jobs read.

Each job reads with the fixed schema, writes its clean table and a
quarantine table under ``out_dir`` and returns the clean table read back, so
downstream work starts from written files rather than a long lineage.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ethospark.operators.catalog import clean_catalog
from ethospark.operators.keypoints import KEY as KEYPOINT_KEY
from ethospark.operators.keypoints import clean_keypoints
from ethospark.operators.sequence import FRAME_BLOCK
from ethospark.sources.tables import KEYPOINTS, VIDEOS

CATALOG_COLS = ["video_id", "lab_id", "split", "n_mice", "frames_per_second", "pix_per_cm_approx",
                "body_parts_tracked", "parts", "behaviors", "eligible"]
KEYPOINT_COLS = ["video_id", "lab_id", "video_frame", "mouse_id", "bodypart", "x", "y"]
ANNOTATION_COLS = ["video_id", "lab_id", "agent_id", "target_id", "action", "start_frame", "stop_frame"]


def ingest_video_catalog(spark: SparkSession, videos: DataFrame, out_dir: str) -> DataFrame:
    """Parse the catalog's JSON fields; rows that do not parse go to quarantine."""
    cat = clean_catalog(videos)
    cat.filter(~F.col("json_ok")).drop("json_ok").write.mode("overwrite").parquet(
        os.path.join(out_dir, "catalog_quarantine"))
    cat.filter(F.col("json_ok")).select(*CATALOG_COLS).write.mode("overwrite").parquet(
        os.path.join(out_dir, "catalog"))
    return spark.read.parquet(os.path.join(out_dir, "catalog"))


def keypoint_groups(keypoints: DataFrame) -> DataFrame:
    """One row per key, with ``conflict`` set if the key's rows disagree on x or y.

    NULL and NaN count as equal, both being missing. Rows are dealt out by video
    and block of frames, so several tasks share a long recording. They stay there:
    keys are compared, and can be written by video, without another shuffle.
    """
    kp = clean_keypoints(keypoints).withColumn("_block", F.floor(F.col("video_frame") / FRAME_BLOCK))
    n = F.count(F.lit(1))
    differ = lambda c: (F.min(c) != F.max(c)) | ((F.count(c) > 0) & (F.count(c) < n))
    conflict = F.coalesce(differ("x"), F.lit(False)) | F.coalesce(differ("y"), F.lit(False))
    return kp.repartition("video_id", "_block").groupBy("video_id", "_block", *KEYPOINT_KEY[1:]).agg(
        F.first("lab_id").alias("lab_id"), F.max("x").alias("x"), F.max("y").alias("y"), conflict.alias("conflict"))


def ingest_keypoints(spark: SparkSession, keypoints: DataFrame, out_dir: str) -> DataFrame:
    """Write clean keypoints partitioned by video_id, plus the conflict quarantine.

    All rows of a conflicting key go to the quarantine as they came. Conflicts are
    counted on the way, and the rows are searched for them only if there are any.
    """
    found = Observation()
    groups = keypoint_groups(keypoints)
    (groups.observe(found, F.count(F.when(F.col("conflict"), 1)).alias("conflicts"))
     .filter(~F.col("conflict")).select(*KEYPOINT_COLS).write.mode("overwrite").partitionBy("video_id")
     .parquet(os.path.join(out_dir, "keypoints")))
    quarantine = keypoints.limit(0)
    if found.get["conflicts"]:
        quarantine = keypoints.join(groups.filter("conflict").select(*KEYPOINT_KEY), KEYPOINT_KEY, "left_semi")
    quarantine.write.mode("overwrite").parquet(os.path.join(out_dir, "keypoints_quarantine"))
    return spark.read.schema(KEYPOINTS).parquet(os.path.join(out_dir, "keypoints")).select(*KEYPOINT_COLS)


def ingest_annotations(spark: SparkSession, annotations: DataFrame, annotation_files: DataFrame,
                       out_dir: str) -> DataFrame:
    """Distinct valid bouts, reversed bouts quarantined, annotated videos from the listing."""
    (annotation_files.select("video_id", "lab_id", "file_path").distinct()
     .write.mode("overwrite").parquet(os.path.join(out_dir, "annotated_videos")))
    rows = annotations.select(*ANNOTATION_COLS).distinct()
    reversed_rows = F.col("start_frame") > F.col("stop_frame")
    rows.filter(reversed_rows).write.mode("overwrite").parquet(os.path.join(out_dir, "annotations_quarantine"))
    rows.filter(~reversed_rows).write.mode("overwrite").parquet(os.path.join(out_dir, "annotations"))
    return spark.read.parquet(os.path.join(out_dir, "annotations"))


def upsert_video_catalog(spark: SparkSession, deliveries: DataFrame, table_dir: str) -> DataFrame:
    """Merge deliveries into the catalog table keyed by video_id.

    A new video_id is inserted and a known one replaced by the delivered row.
    The table is stored as numbered versions; each merge writes the next
    version as (current rows whose key was not delivered) + (one delivered row
    per key), so re-applying a delivery yields the same rows.
    """
    cols = [f.name for f in VIDEOS.fields]
    incoming = deliveries.select(*cols).dropDuplicates(["video_id"])
    latest = None
    try:
        stored = spark.read.parquet(table_dir)
        latest = stored.agg(F.max("version")).first()[0]
    except AnalysisException:
        stored = None
    if latest is not None:
        current = stored.filter(F.col("version") == latest).select(*cols)
        merged = current.join(incoming.select("video_id"), "video_id", "left_anti").unionByName(incoming)
        nxt = latest + 1
    else:
        merged, nxt = incoming, 0
    path = os.path.join(table_dir, f"version={nxt}")
    merged.write.mode("errorifexists").parquet(path)
    return spark.read.schema(VIDEOS).parquet(path)


INGESTED_CATALOG_SQL = """
SELECT DISTINCT video_id, lab_id, split,
       CAST((mouse1_strain IS NOT NULL)::INT + (mouse2_strain IS NOT NULL)::INT
          + (mouse3_strain IS NOT NULL)::INT + (mouse4_strain IS NOT NULL)::INT AS INT) AS n_mice,
       frames_per_second, pix_per_cm_approx, body_parts_tracked, CAST(json(body_parts_tracked) AS VARCHAR[]) AS parts,
       list_sort(list_distinct(list_transform(CAST(json(behaviors_labeled) AS VARCHAR[]), lambda x: replace(x, '''', '')))) AS behaviors,
       NOT starts_with(lab_id, 'ARCHIVE22_') AND behaviors_labeled IS NOT NULL AS eligible
FROM videos
"""

INGESTED_KEYPOINTS_SQL = """
WITH k AS (SELECT DISTINCT video_id, lab_id, video_frame, mouse_id, bodypart, CASE WHEN NOT isnan(x) THEN x END AS x,
                  CASE WHEN NOT isnan(y) THEN y END AS y FROM keypoints)
SELECT * FROM k QUALIFY count(*) OVER (PARTITION BY video_id, video_frame, mouse_id, bodypart) = 1
"""

INGESTED_ANNOTATIONS_SQL = """
SELECT DISTINCT video_id, lab_id, agent_id, target_id, action, start_frame, stop_frame FROM annotations WHERE start_frame <= stop_frame
"""
