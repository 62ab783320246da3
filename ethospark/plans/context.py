"""Shared building blocks of the jobs over one folder of input tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ethospark.operators import catalog, intervals, labels, pose, scores, tracks
from ethospark.operators.catalog import distinct_videos
from ethospark.operators.keypoints import video_frame_extent
from ethospark.operators.sequence import CHUNK_ROWS, FRAME_BLOCK, materialize
from ethospark.session import checkpoint_dir
from ethospark.sources.tables import Tables


class Job:
    """Lazily built DataFrames shared by the jobs of one input folder.

    Nothing here runs until an action; properties only avoid rebuilding the
    same logical plans (and the catalog-sized collects) twice.  With
    ``with_study`` the videos of the second study belong to the input.
    """

    def __init__(self, spark: SparkSession, folder: str, chunk_rows: int = CHUNK_ROWS,
                 frame_block: int = FRAME_BLOCK, with_study: bool = False):
        self.spark = spark
        self.folder = folder
        checkpoint_dir(spark)
        self.t = Tables(spark, folder, with_study)
        self.chunk_rows = chunk_rows
        self.frame_block = frame_block

    @cached_property
    def videos(self) -> DataFrame:
        """The catalog, one row per video, kept in memory.

        It is a dimension table (one row per video), read by nearly every
        step; caching it hash-partitioned by video_id also makes every later
        de-duplication by video_id shuffle-free.
        """
        return distinct_videos(self.t.videos).cache()

    @cached_property
    def catalog(self) -> DataFrame:
        return catalog.clean_catalog(self.videos)

    @cached_property
    def universe(self) -> list[str]:
        return pose.part_universe(self.videos)

    @cached_property
    def pose(self) -> DataFrame:
        """The pose grid, written once: single and pair tracks both start here."""
        return materialize(pose.pose_rows(self.videos, self.t.keypoints, self.universe, self.frame_block))

    @cached_property
    def single(self) -> DataFrame:
        """Single tracks, read from the written pose grid."""
        return tracks.single_tracks(self.pose, self.videos)

    @cached_property
    def pair(self) -> DataFrame:
        """Pair tracks, written once: joining both poses takes a shuffle of the grid."""
        return materialize(tracks.pair_tracks(self.pose, self.videos))

    @cached_property
    def rates(self) -> list[float]:
        rows = self.catalog.filter(F.col("eligible")).select("fps").distinct().collect()
        return sorted(r.fps for r in rows)

    def annotated_train(self, df: DataFrame) -> DataFrame:
        train = distinct_videos(self.videos).filter(F.col("split") == "train").select("video_id")
        listed = self.t.annotation_files.select("video_id").distinct()
        return df.join(train, "video_id", "left_semi").join(listed, "video_id", "left_semi")

    @cached_property
    def track_frames(self) -> DataFrame:
        """Keys, frames and actions of single and pair tracks; positions are not read for them."""
        frames, mice = pose.frames_and_mice(self.videos, self.t.keypoints)
        return tracks.track_frames(materialize(frames), materialize(mice), self.videos)

    @cached_property
    def labels(self) -> DataFrame:
        return labels.frame_labels(self.annotated_train(self.track_frames), self.t.annotations)

    @cached_property
    def clean_scores(self) -> DataFrame:
        return scores.clean_scores(self.t.frame_scores)

    def decided(self, split: str | None = None) -> DataFrame:
        sc = self.clean_scores
        if split is not None:
            vids = distinct_videos(self.videos).filter(F.col("split") == split).select("video_id")
            sc = sc.join(vids, "video_id", "left_semi")
        return scores.thresholded_argmax(sc, self.videos, self.t.saved_thresholds)

    def decoded(self, split: str | None = None, observation=None) -> DataFrame:
        runs = intervals.run_length_intervals(self.decided(split), frame_block=self.frame_block)
        return intervals.greedy_overlap_removal(runs, frame_block=self.frame_block, observation=observation)

    @cached_property
    def extents(self) -> DataFrame:
        return video_frame_extent(self.t.keypoints)
