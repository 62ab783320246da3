"""Fixed schemas and scans of the input tables.

Each input is one Parquet dataset per table inside a folder
(``{folder}/{name}.parquet``).  Scans always pass an explicit schema so a
drifting file cannot silently change a type, and so Spark skips schema
inference on wide listings.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

VIDEOS = T.StructType([
    T.StructField("lab_id", T.StringType()),
    T.StructField("video_id", T.LongType()),
    T.StructField("mouse1_strain", T.StringType()),
    T.StructField("mouse2_strain", T.StringType()),
    T.StructField("mouse3_strain", T.StringType()),
    T.StructField("mouse4_strain", T.StringType()),
    T.StructField("frames_per_second", T.DoubleType()),
    T.StructField("video_duration_sec", T.DoubleType()),
    T.StructField("pix_per_cm_approx", T.DoubleType()),
    T.StructField("video_width_pix", T.IntegerType()),
    T.StructField("video_height_pix", T.IntegerType()),
    T.StructField("tracking_method", T.StringType()),
    T.StructField("body_parts_tracked", T.StringType()),
    T.StructField("behaviors_labeled", T.StringType()),
    T.StructField("split", T.StringType()),
])

KEYPOINTS = T.StructType([
    T.StructField("video_id", T.LongType()),
    T.StructField("lab_id", T.StringType()),
    T.StructField("video_frame", T.IntegerType()),
    T.StructField("mouse_id", T.IntegerType()),
    T.StructField("bodypart", T.StringType()),
    T.StructField("x", T.DoubleType()),
    T.StructField("y", T.DoubleType()),
])

ANNOTATIONS = T.StructType([
    T.StructField("video_id", T.LongType()),
    T.StructField("lab_id", T.StringType()),
    T.StructField("agent_id", T.IntegerType()),
    T.StructField("target_id", T.IntegerType()),
    T.StructField("action", T.StringType()),
    T.StructField("start_frame", T.IntegerType()),
    T.StructField("stop_frame", T.IntegerType()),
])

ANNOTATION_FILES = T.StructType([
    T.StructField("video_id", T.LongType()),
    T.StructField("lab_id", T.StringType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("modified_at", T.TimestampNTZType()),
])

FRAME_SCORES = T.StructType([
    T.StructField("video_id", T.LongType()),
    T.StructField("agent_id", T.StringType()),
    T.StructField("target_id", T.StringType()),
    T.StructField("video_frame", T.IntegerType()),
    T.StructField("action", T.StringType()),
    T.StructField("probability", T.DoubleType()),
    T.StructField("scored_at", T.TimestampNTZType()),
])

SAVED_THRESHOLDS = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("body_parts_tracked", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("threshold", T.DoubleType()),
])

SCHEMAS = {
    "videos": VIDEOS,
    "keypoints": KEYPOINTS,
    "annotations": ANNOTATIONS,
    "annotation_files": ANNOTATION_FILES,
    "frame_scores": FRAME_SCORES,
    "saved_thresholds": SAVED_THRESHOLDS,
}


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


#: Tables that the second study has too, under the same name after ``study_``.
STUDIED = ("videos", "keypoints", "annotations", "annotation_files")


def read_table(spark: SparkSession, folder: str, name: str, with_study: bool = False) -> DataFrame:
    """Scan ``{folder}/{name}.parquet``, and its ``study_`` namesake if asked, with the table's fixed schema."""
    names = [name, f"study_{name}"] if with_study and name in STUDIED else [name]
    return spark.read.schema(SCHEMAS[name]).parquet(*[table_path(folder, n) for n in names])


class Tables:
    """Lazy accessors for the input tables of one folder, with or without the second study."""

    def __init__(self, spark: SparkSession, folder: str, with_study: bool = False):
        self.spark = spark
        self.folder = folder
        self.with_study = with_study

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.folder, name, self.with_study)
        raise AttributeError(name)
