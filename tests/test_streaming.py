"""Streams that are stopped and restarted give the same tables as one pass over all rows."""
from ethospark.sources.ingest import ingest_keypoints
from ethospark.streaming import landing


def test_a_batch_reads_only_the_folders_of_its_videos(spark, tmp_path):
    path = str(tmp_path / "landing")
    rows = lambda videos: spark.createDataFrame([(v, i) for v in videos for i in range(3)], "video_id long, n int")
    landing.land(rows(range(40)), 0, path, ["video_id", "n"])
    fresh, shards = landing.land(rows([3, 99]), 1, path, ["video_id", "n"])
    assert {r.video_id for r in fresh.collect()} == {99} and len(shards) <= 2
    assert landing.landed(spark, path, fresh.schema).count() == 123
    # A file that cannot be read, in a folder of other videos, must stay closed.
    other = next(k for k in range(landing.SHARDS) if k not in shards)
    folder = tmp_path / "landing" / "batch_id=0" / f"shard={other}"
    folder.mkdir(exist_ok=True)
    (folder / "part-9.parquet").write_text("not a table")
    assert {3, 99} <= {r.video_id for r in landing.landed(spark, path, fresh.schema, shards).collect()}
