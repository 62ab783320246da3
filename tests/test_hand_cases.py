"""Small hand-worked cases for decoding, tuning, scaling and speed states."""


from ethospark.functions.rates import scale, scale_signed
from ethospark.operators import intervals, scores

TRACK = "video_id long, agent_id string, target_id string"


def test_frame_rate_scaling_rounds_halves_to_even():
    assert scale(15, 25) == 12
    assert scale(5, 15) == 2
    assert scale_signed(-10, 60) == -20
    assert scale_signed(0, 60) == 0
    assert scale(1, 15) == 1


def test_run_length_drops_no_action_and_last_run(spark):
    acts = ["a", "a", None, "b", "b", "a"]
    df = spark.createDataFrame([(1, "mouse1", "self", i, a) for i, a in enumerate(acts)],
                               f"{TRACK}, video_frame int, action string")
    for block in (1, 2, 3, 1 << 16):
        got = intervals.run_length_intervals(df, frame_block=block).orderBy("start_frame").collect()
        assert [(r.action, r.start_frame, r.stop_frame) for r in got] == [("a", 0, 2), ("b", 3, 5)]
    kept = intervals.run_length_intervals(df, keep_last_run=True).orderBy("start_frame").collect()
    assert [(r.action, r.start_frame, r.stop_frame) for r in kept][-1] == ("a", 5, 6)


def test_run_length_on_random_tracks(spark):
    import random
    from itertools import groupby
    rng = random.Random(2)
    rows, want = [], {False: [], True: []}
    for track in range(12):
        frames = sorted(rng.sample(range(300), rng.choice((1, 20, 200))))
        acts = [a for _ in frames for a in [rng.choice(["a", "b", None])] * rng.choice((1, 1, 4, 60))][:len(frames)]
        rows += [(1, f"mouse{track}", "self", f, a) for f, a in zip(frames, acts)]
        runs = [(a, [f for f, _ in run]) for a, run in groupby(zip(frames, acts), key=lambda x: x[1])]
        stops = [run[0] for _, run in runs[1:]]
        for keep_last in want:
            ends = stops + [frames[-1] + 1] * keep_last
            want[keep_last] += [(f"mouse{track}", a, run[0], stop) for (a, run), stop in zip(runs, ends) if a]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, f"{TRACK}, video_frame int, action string")
    for block in (7, 1 << 16):
        for keep_last, expected in want.items():
            got = intervals.run_length_intervals(df, frame_block=block, keep_last_run=keep_last)
            assert sorted((r.agent_id, r.action, r.start_frame, r.stop_frame) for r in got.collect()) == sorted(expected)


def test_run_length_never_merges_tracks(spark):
    rows = [(1, "mouse1", "self", 0, "a"), (1, "mouse1", "self", 1, "a"),
            (1, "mouse2", "self", 2, "a"), (1, "mouse2", "self", 3, "b")]
    df = spark.createDataFrame(rows, f"{TRACK}, video_frame int, action string")
    got = intervals.run_length_intervals(df).collect()
    assert [(r.agent_id, r.action, r.start_frame, r.stop_frame) for r in got] == [("mouse2", "a", 2, 3)]


def test_greedy_overlap_removal_hand_case(spark):
    rows = [(1, "mouse1", "self", "a", 0, 10), (1, "mouse1", "self", "b", 5, 20),
            (1, "mouse1", "self", "a", 12, 15), (1, "mouse1", "self", "c", 15, 18)]
    df = spark.createDataFrame(rows, f"{TRACK}, action string, start_frame int, stop_frame int")
    got = intervals.greedy_overlap_removal(df, frame_block=4).orderBy("start_frame").collect()
    assert [(r.start_frame, r.stop_frame) for r in got] == [(0, 10), (12, 15), (15, 18)]
    again = intervals.greedy_overlap_removal(intervals.greedy_overlap_removal(df), frame_block=4)
    assert sorted(again.collect()) == sorted(got)


def test_greedy_matches_sequential_fold_on_random_intervals(spark):
    import random
    rng = random.Random(7)
    rows = []
    for track in range(8):
        for _ in range(80):
            s = rng.randrange(-5, 300)
            rows.append((1, f"mouse{track}", "self", rng.choice("abc"), s, s + rng.choice((1, 2, 5, 40, 90))))
    # Bouts that cover a whole track, first kept and then not.
    rows += [(1, "mouse0", "self", "a", 0, 400), (1, "mouse1", "self", "a", 3, 400), (1, "mouse1", "self", "a", 0, 4)]
    rows = sorted(set(rows))
    df = spark.createDataFrame(rows, f"{TRACK}, action string, start_frame int, stop_frame int")
    want = []
    for track in sorted({r[1] for r in rows}):
        last = None
        for r in sorted((r for r in rows if r[1] == track), key=lambda r: (r[4], r[5], r[3])):
            stays = r[4] >= (last[1] if last else 0)
            want.append((r[1], r[3], r[4], r[5], stays, last))
            last = (r[4], r[5], r[3]) if stays else last
    for frame_block in (16, 1 << 16):
        got = [(r.agent_id, r.action, r.start_frame, r.stop_frame, r.kept, r.last_kept and tuple(r.last_kept))
               for r in intervals.mark_overlaps(df, frame_block=frame_block).collect()]
        assert sorted(got, key=str) == sorted(want, key=str)


def test_fallback_tiling_splits_evenly(spark):
    ext = spark.createDataFrame([(1, 0, 10), (2, 0, 5)], "video_id long, start_frame int, stop_frame int")
    vocab = spark.createDataFrame([(1, "mouse1", "self", a) for a in "abc"] + [(2, "mouse1", "self", a) for a in "abcd"],
                                  "video_id long, agent string, target string, action string")
    got = intervals.fallback_tiling(ext, vocab).orderBy("video_id", "start_frame").collect()
    assert [(r.video_id, r.action, r.start_frame, r.stop_frame) for r in got] == [
        (1, "a", 0, 4), (1, "b", 4, 8), (1, "c", 8, 10), (2, "a", 0, 2), (2, "b", 2, 4), (2, "c", 4, 5)]


def test_argmax_never_promotes_runner_up(spark):
    s = spark.createDataFrame([(1, "mouse1", "self", 0, "a", 0.5), (1, "mouse1", "self", 0, "b", 0.4)],
                              f"{TRACK}, video_frame int, action string, probability double")
    videos = spark.createDataFrame([(1, "L")], "video_id long, body_parts_tracked string")
    th = spark.createDataFrame([("single", "L", "a", 0.6), ("single", "L", "b", 0.3)],
                               "kind string, body_parts_tracked string, action string, threshold double")
    row = scores.thresholded_argmax(s, videos, th).collect()[0]
    assert row.top_action == "a" and row.action is None
