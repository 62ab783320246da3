"""ethospark: pose-tracking behaviour analytics on Spark.

Turns per-frame body-part keypoints of multi-animal lab videos into
per-subject and per-pair tracks, frame-rate-aware kinematic features,
frame labels, per-action boosted-tree classifiers and clean,
non-overlapping behaviour intervals.  Every step is a DataFrame -> DataFrame
operator that Spark plans, partitions and shuffles.
"""

__all__ = ["session"]
