"""Window features: hand-worked small cases and chunking invariance on real tracks."""

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ethospark.operators import features_pair as FP
from ethospark.operators import features_single as FS
from ethospark.plans.context import Job


def track_rows(spark, xs, fps=30.0, n_frames=None):
    """A made-up single track whose body centre moves along x only."""
    rows = []
    for i, x in enumerate(xs):
        pt = None if x is None else (float(x), 0.0)
        rows.append((1, "mouse1", "self", i, i, n_frames or len(xs), fps, ["body_center"],
                     (pt, None, None, None, None)))
    point = "struct<x: double, y: double>"
    pose = ", ".join(f"{p}: {point}" for p in ("body_center", "ear_left", "ear_right", "nose", "tail_base"))
    schema = ("video_id long, agent_id string, target_id string, video_frame int, rn long, n_frames long, "
              f"fps double, parts array<string>, pose struct<{pose}>")
    return spark.createDataFrame(rows, schema)


def close(a, b, tol=1e-4):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=tol, abs_tol=tol)


def test_exponential_mean_repeats_last_value_over_missing_rows(spark):
    df = track_rows(spark, [1, 2, None, 4, 4, 8], fps=3.0)
    got = FS.exponential_means(df, [3.0]).orderBy("video_frame").collect()
    # At 3 fps the 30-frame span becomes 3 rows: q = 1 - 2 / 4 = 0.5.
    want = [1, 1.6667, 1.6667, 3.3636, 3.7407, 6.0508]
    assert all(close(r.x_e30, w) for r, w in zip(got, want))


@pytest.mark.parametrize("chunk", [7, 64])
def test_chunked_windows_equal_whole_track_windows(spark, sf_small, chunk):
    j = Job(spark, sf_small)
    keys = ["video_id", "agent_id", "target_id", "video_frame"]
    cols = ["cx_m60", "sp_s80", "s1_40", "trans_80", "x_ml120", "sp_pct60", "curv_mean_75", "ear_o30"]
    whole = FS.single_window_features(j.single, j.rates, chunk_rows=1 << 20).select(*keys, *cols)
    parts = FS.single_window_features(j.single, j.rates, chunk_rows=chunk).select(*keys, *cols)
    a = {tuple(r[k] for k in keys): r for r in whole.collect()}
    b = {tuple(r[k] for k in keys): r for r in parts.collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert all(close(a[k][c], b[k][c], 1e-9) for c in cols), k
    pc = ["d_m60", "co_s30", "va_30", "sp_cor120", "chase_30", "A_ld60"]
    whole = FP.pair_window_features(j.pair, j.rates, chunk_rows=1 << 20).select(*keys, *pc).collect()
    parts = FP.pair_window_features(j.pair, j.rates, chunk_rows=chunk).select(*keys, *pc).collect()
    a = {tuple(r[k] for k in keys): r for r in whole}
    b = {tuple(r[k] for k in keys): r for r in parts}
    assert a.keys() == b.keys()
    for k in a:
        assert all(close(a[k][c], b[k][c], 1e-9) for c in pc), k


def test_speed_states_and_changes(spark):
    xs = [0, 0, 0.5, 1.0, 3.0, 8.0, 13.0, 13.1, 20.0, 20.0, 35.0, 36.0]
    got = FS.single_window_features(track_rows(spark, xs, fps=30.0), [30.0]).orderBy("video_frame").collect()
    speeds = [None] + [abs(b - a) * 30.0 for a, b in zip(xs, xs[1:])]
    states = []
    for i in range(len(xs)):
        window = [v for v in speeds[max(0, i - 14): i + 1] if v is not None]
        if len(window) < 5:
            states.append(None)
            continue
        sm = sum(window) / len(window)
        states.append(0 if sm <= 15 else 1 if sm <= 60 else 2 if sm <= 150 else 3)
    assert [r._state for r in got] == states
    assert [r.trans_20 for r in got] == [None] * len(xs)  # the track is shorter than the window
    long_df = track_rows(spark, xs * 3, fps=30.0)
    # Counts start once a fifth of the window, four rows, has been seen.
    assert FS.single_window_features(long_df, [30.0]).filter("trans_20 IS NOT NULL").count() == len(xs) * 3 - 3


@pytest.mark.parametrize("chunk_rows", [7, 50, 1 << 17])
def test_exponential_mean_is_exact_over_gaps_longer_than_chunks(spark, chunk_rows):
    xs = [None] * 9 + [float(i * i % 17) for i in range(60)] + [None] * 160 + [3.0, 4.0] + [None] * 20
    got = FS.exponential_means(track_rows(spark, xs, fps=30.0), [30.0], chunk_rows).orderBy("video_frame").collect()
    want = pd.Series(xs, dtype="float64").ewm(span=30).mean()
    assert all(close(r.x_e30, None if math.isnan(w) else w, 1e-12) for r, w in zip(got, want))
    assert got[228].x_e30 == pytest.approx(got[68].x_e30)


def test_part_distances_and_bands(spark):
    point = lambda x, y: F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"))
    pose = F.struct(point(0.0, 0.0).alias("nose"), point(3.0, 4.0).alias("tail_base"),
                    F.lit(None).cast("struct<x:double,y:double>").alias("neck"))
    row = spark.range(1).select(pose.alias("pose"), pose.alias("a"), pose.alias("b"))
    parts = ["nose", "tail_base", "neck"]
    single = row.select(*[v.alias(k) for k, v in FS.within_distances(parts).items()]).first().asDict()
    assert single == {"d2_nose_tail_base": 25.0, "d2_nose_neck": None, "d2_tail_base_neck": None}
    pair = row.select(*[v.alias(k) for k, v in FP.cross_distances(parts).items()]).first().asDict()
    assert len(pair) == 9 and pair["d2_tail_base_to_nose"] == 25.0 and pair["d2_neck_to_neck"] is None
    bands = [spark.range(1).select(*[v.alias(k) for k, v in FP.proximity_bands(F.lit(d)).items()]).first() for d in (4.9, 5.0, 15.0, 30.0)]
    assert [list(b).index(1.0) for b in bands] == [0, 1, 2, 3]
