"""Rows of a long recording stay spread over tasks, and are shuffled no more often than needed.

Keypoints are made up for these tests.
"""

import pytest
from pyspark.sql import functions as F

from ethospark.operators import keypoints
from ethospark.operators.sequence import materialize, shuffle_tasks
from ethospark.plans import features
from ethospark.plans.context import Job
from ethospark.sources import ingest

PARTS = ["body_center", "ear_left", "ear_right", "nose", "tail_base", "spine_1"]


@pytest.fixture
def points(spark):
    """One video with six parts; mouse 2 has no body centre at odd frames."""
    rows = [(1, "lab", f, m, p, float(f + m), float(f)) for f in range(40) for m in (1, 2) for p in PARTS
            if not (m == 2 and f % 2 and p == "body_center")]
    return spark.createDataFrame(rows, "video_id long, lab_id string, video_frame int, mouse_id int, bodypart string, x double, y double")


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def large_tables(spark):
    """Plans as for tables that are too large to be broadcast unasked."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_pruning_leaves_keypoints_in_place(points, large_tables):
    pruned = keypoints.prune_keypoints(points)
    assert "SortMergeJoin" not in plan(pruned)
    assert {r.bodypart for r in pruned.select("bodypart").distinct().collect()} == set(PARTS) - {"spine_1"}


def test_a_larger_table_takes_more_tasks(spark, points):
    at_least = spark.sparkContext.defaultParallelism
    assert shuffle_tasks(points) == at_least
    assert shuffle_tasks(points, points.count() // (at_least + 5)) >= at_least + 5


def test_clean_keypoints_take_one_shuffle(points):
    assert plan(ingest.keypoint_groups(points)).count("Exchange") == 1


def test_equal_places_are_no_conflict_and_others_are(spark, points, tmp_path):
    key = points.filter("video_frame = 3 and mouse_id = 1 and bodypart = 'nose'")
    other = points.filter("video_frame = 4 and mouse_id = 1 and bodypart = 'nose'").withColumn("y", F.lit(float("nan")))
    found = ingest.ingest_keypoints(spark, points.union(key).union(other), str(tmp_path))
    assert found.count() == points.count() - 1
    held = spark.read.parquet(f"{tmp_path}/keypoints_quarantine").collect()
    assert [r.video_frame for r in held] == [4, 4]


def test_a_written_step_is_read_by_column(points):
    assert "ReadSchema: struct<video_frame:int>" in plan(materialize(points).select("video_frame"))


def test_track_frames_need_no_positions(spark, sf_small):
    job = Job(spark, sf_small)
    cols = ["video_id", "agent_id", "target_id", "video_frame", "actions"]
    whole = job.single.select(*cols).unionByName(job.pair.select(*cols))
    assert job.track_frames.count() == whole.count() > 0
    assert job.track_frames.exceptAll(whole).count() == 0
    assert "__x" not in plan(job.track_frames)


def test_feature_rows_are_not_shuffled_again(spark, sf_small, large_tables):
    """After the windows are computed, the wide rows stay where they are."""
    job = Job(spark, sf_small)
    for rows in (features.single_features(job, job.single)[0], features.pair_features(job, job.pair)[0]):
        above = plan(rows).split("FlatMapGroupsInArrow")[0]
        assert "SortMergeJoin" not in above
