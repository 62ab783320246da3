"""Every window feature against its definition, written out row by row in plain Python.

The tracks are made up: random walks with rests, jumps and missing points, at
several frame rates.
"""

import math
import random
from statistics import mean, median, stdev, variance

import pytest

from ethospark.operators import features_pair as FP
from ethospark.operators import features_single as FS
from ethospark.operators.rolling import one_by_one, rolling_apply

PARTS = ["body_center", "ear_left", "ear_right", "nose", "tail_base"]
POSE = "struct<" + ", ".join(f"{p}: struct<x: double, y: double>" for p in PARTS) + ">"
TRACK = "video_id long, agent_id string, target_id string, video_frame int, rn long, n_frames long, fps double"


def walk(rng, rows, far=0.0):
    """Poses of one mouse: None for a missing point."""
    x, y, poses = far + 20.0, far + 20.0, []
    for i in range(rows):
        if not 40 < i < 60:  # a rest, where nothing changes
            x, y = x + rng.gauss(0, 0.4), y + rng.gauss(0, 0.4)
        if i == 30:
            x += 50
        pose = {p: (x + k + 0.1 * rng.random() * (not 40 < i < 60), y - k) for k, p in enumerate(PARTS)}
        poses.append({p: None if rng.random() < 0.15 or 70 < i < 80 else v for p, v in pose.items()})
    return poses


def rows_around(i, n, w, centred):
    back, ahead = (w // 2, (w - 1) // 2) if centred else (w - 1, 0)
    return range(max(0, i - back), min(n, i + ahead + 1))


class Series(list):
    def over(self, i, w, centred=False, least=1):
        """Values present in the window of row i; none if there are too few."""
        found = [self[k] for k in rows_around(i, len(self), w, centred) if self[k] is not None]
        return found if len(found) >= max(1, least) else []

    def at(self, i):
        return self[i] if 0 <= i < len(self) else None


def calc(f, *values):
    return None if any(v is None for v in values) else f(*values)


def series(f, *others):
    return Series(calc(f, *v) for v in zip(*others))


def steps(values):
    return Series(calc(lambda a, b: b - a, values.at(i - 1), v) for i, v in enumerate(values))


def stat(f, values, least=1):
    return f(values) if len(values) >= least else None


def squared(p, q):
    return (p[0] - q[0]) ** 2 + (p[1] - q[1]) ** 2


def scaled(n, fps):
    return max(1, round(n * fps / 30)) if n > 0 else -max(1, round(-n * fps / 30)) if n else 0


def single_features(poses, fps):
    s = lambda n: scaled(n, fps)
    at = {p: Series(pose[p] for pose in poses) for p in PARTS}
    x, y = (series(lambda p: p[k], at["body_center"]) for k in (0, 1))
    ears = series(lambda p, q: math.sqrt(squared(p, q)), at["ear_left"], at["ear_right"])
    body = series(lambda p, q: math.sqrt(squared(p, q)), at["nose"], at["tail_base"])
    vx, vy = steps(x), steps(y)
    speed = series(lambda a, b: math.hypot(a, b) * fps, vx, vy)
    bend = series(lambda a, b, c, d: abs(a * d - b * c) / (math.hypot(a, b) ** 3 + 1e-6), vx, vy, steps(vx), steps(vy))
    turn = series(abs, steps(series(lambda a, b: math.atan2(b, a), vx, vy)))
    smooth = [stat(mean, speed.over(i, s(15), least=s(15) // 3)) for i in range(len(x))]
    state = Series(calc(lambda v: sum(v > cut * fps for cut in (0.5, 2, 5)), v) for v in smooth)
    changed = [int(i == 0 or state[i] is None or state[i] != state[i - 1]) for i in range(len(x))]

    def angle(nose, centre, tail):
        u, v = ([p[k] - centre[k] for k in (0, 1)] for p in (nose, tail))
        return (u[0] * v[0] + u[1] * v[1]) / (math.hypot(*u) * math.hypot(*v) + 1e-6)

    for i, pose in enumerate(poses):
        row = {"_state": state[i], "_speed": speed[i]}
        row["elong"] = calc(lambda n, t, l, r: squared(n, t) / (squared(l, r) + 1e-6), *(pose[p] for p in ("nose", "tail_base", "ear_left", "ear_right")))
        row["body_ang"] = calc(angle, pose["nose"], pose["body_center"], pose["tail_base"])
        before = lambda p: at[p].at(i - s(10))
        for name, p, q in (("sp_lf", "ear_left", "ear_left"), ("sp_rt", "ear_right", "ear_right"), ("sp_lf2", "ear_left", "tail_base"), ("sp_rt2", "ear_right", "tail_base")):
            row[name] = calc(squared, pose[p], before(q))
        for n in (10, 20, 40):
            row[f"nt_lg{n}"] = body.at(i - s(n))
            row[f"nt_df{n}"] = calc(lambda a, b: a - b, body[i], body.at(i - s(n)))
        for n in (-30, -20, -10, 10, 20, 30):
            row[f"ear_o{n}"] = ears.at(i + s(n))
        row["ear_con"] = stat(lambda v: stdev(v) / (mean(v) + 1e-6), ears.over(i, s(30), True), 2)
        for n in (5, 15, 30, 60):
            for axis, c in (("x", x), ("y", y)):
                near = c.over(i, s(n), True)
                row[f"c{axis}_m{n}"], row[f"c{axis}_s{n}"] = stat(mean, near), stat(stdev, near, 2)
                row[f"{axis}_rng{n}"] = stat(lambda v: max(v) - min(v), near)
            moves = vx.over(i, s(n)), vy.over(i, s(n))
            row[f"disp{n}"] = math.hypot(sum(moves[0]), sum(moves[1])) if moves[0] else None
            row[f"act{n}"] = math.sqrt(variance(moves[0]) + variance(moves[1])) if len(moves[0]) > 1 else None
        for n in (25, 50, 75):
            row[f"curv_mean_{n}"] = stat(mean, bend.over(i, s(n), least=s(n) // 5))
        row["turn_rate_30"] = stat(sum, turn.over(i, s(30), least=s(30) // 5))
        for n in (20, 40, 60, 80):
            found = speed.over(i, s(n), least=s(n) // 4) if len(x) >= s(n) else []
            row[f"sp_m{n}"], row[f"sp_s{n}"] = stat(mean, found), stat(stdev, found, 2)
            window = rows_around(i, len(x), s(n), False) if len(x) >= s(n) and i + 1 >= max(1, s(n) // 5) else None
            row[f"trans_{n}"] = window and sum(changed[k] for k in window)
            for k in range(4):
                row[f"s{k}_{n}"] = window and mean(float(state[j] == k) for j in window)
        row["sp_ratio"] = calc(lambda a, b: a / (b + 1e-6), row["sp_m20"], row["sp_m80"])
        for n in (30, 60, 120):
            long_enough = len(x) >= s(n)
            for axis, c in (("x", x), ("y", y)):
                row[f"{axis}_ml{n}"] = stat(mean, c.over(i, s(n), least=max(5, s(n) // 6))) if long_enough else None
            found = speed.over(i, s(n), least=max(5, s(n) // 6)) if long_enough and speed[i] is not None else []
            row[f"sp_pct{n}"] = stat(lambda v: (sum(u < speed[i] for u in v) + (v.count(speed[i]) + 1) / 2) / len(v), found)
        yield row


def pearson(a, b):
    if len(a) < 2 or len(set(a)) == 1 or len(set(b)) == 1:
        return None
    u, v = mean(a), mean(b)
    return sum((p - u) * (q - v) for p, q in zip(a, b)) / math.sqrt(sum((p - u) ** 2 for p in a) * sum((q - v) ** 2 for q in b))


def pair_features(agent, target, fps):
    s = lambda n: scaled(n, fps)
    a, b = ({p: Series(pose[p] for pose in poses) for p in PARTS} for poses in (agent, target))
    noses = series(lambda p, q: math.sqrt(squared(p, q)), a["nose"], b["nose"])
    apart = series(squared, a["body_center"], b["body_center"])
    (ax, ay), (bx, by) = ([steps(series(lambda p: p[k], m["body_center"])) for k in (0, 1)] for m in (a, b))
    rx, ry = (series(lambda p, q: p[k] - q[k], a["body_center"], b["body_center"]) for k in (0, 1))
    cosine = lambda u, v, p, q: (u * p + v * q) / (math.hypot(u, v) * math.hypot(p, q) + 1e-6)
    together = series(lambda p, q, u, v: p * u + q * v, ax, ay, bx, by)
    aligned = series(cosine, ax, ay, bx, by)
    leaving_a, leaving_b = series(cosine, ax, ay, rx, ry), series(lambda *v: -cosine(*v), bx, by, rx, ry)
    chase = series(lambda d, lead: -d * lead, steps(series(math.sqrt, apart)), leaving_b)
    both = series(lambda p, q, u, v: (math.hypot(p, q), math.hypot(u, v)), ax, ay, bx, by)
    for i in range(len(agent)):
        row, before = {}, i - s(10)
        row["sp_A"], row["sp_B"] = (calc(squared, m["ear_left"][i], m["ear_left"].at(before)) for m in (a, b))
        row["sp_AB"] = calc(squared, a["ear_left"][i], b["ear_left"].at(before))
        row["appr"] = calc(lambda p, q: p ** 2 - q ** 2, noses[i], noses.at(before))
        heading = [calc(lambda n, t: (n[0] - t[0], n[1] - t[1]), m["nose"][i], m["tail_base"][i]) for m in (a, b)]
        row["rel_ori"] = calc(lambda u, v: cosine(*u, *v), *heading)
        for n in (10, 20, 40):
            row[f"nn_lg{n}"], row[f"nn_ch{n}"] = noses.at(i - s(n)), calc(lambda p, q: p - q, noses[i], noses.at(i - s(n)))
            row[f"cl_ps{n}"] = mean(float(noses[k] is not None and noses[k] < 10) for k in rows_around(i, len(agent), s(n), False))
        for n in (5, 15, 30, 60):
            near, moves = apart.over(i, s(n), True), together.over(i, s(n), True)
            row |= {f"d_m{n}": stat(mean, near), f"d_s{n}": stat(stdev, near, 2), f"d_mn{n}": stat(min, near), f"d_mx{n}": stat(max, near),
                    f"int{n}": stat(lambda v: 1 / (1 + variance(v)), near, 2), f"co_m{n}": stat(mean, moves), f"co_s{n}": stat(stdev, moves, 2)}
        row["int_con"] = stat(lambda v: stdev(v) / (mean(v) + 1e-6), apart.over(i, s(30), True), 2)
        for n in (-30, -20, -10, 0, 10, 20, 30):
            row[f"va_{n}"] = aligned.at(i + s(n))
        for n in (30, 60):
            row[f"A_ld{n}"], row[f"B_ld{n}"] = (stat(mean, v.over(i, s(n), least=s(n) // 6)) for v in (leaving_a, leaving_b))
        row["chase_30"] = stat(mean, chase.over(i, s(30), least=s(30) // 6))
        for n in (60, 120):
            row[f"sp_cor{n}"] = stat(lambda v: pearson(*zip(*v)), both.over(i, s(n), least=max(2, s(n) // 6)))
        yield row


def close(got, want):
    return got is None and want is None or got is not None and want is not None and math.isclose(got, want, rel_tol=1e-6, abs_tol=1e-6)


def compare(rows, expected, names):
    assert len(rows) == sum(map(len, expected.values()))
    for r in rows:
        want = expected[r.video_id][r.video_frame]
        assert set(names) <= set(want)
        wrong = {n: (r[n], want[n]) for n in want if not close(r[n], want[n])}
        assert not wrong, (r.video_id, r.video_frame, wrong)


RATES = [(1, 30.0, 150), (2, 15.0, 90), (3, 29.97, 50), (4, 60.0, 260), (5, 2.0, 12), (6, 30.0, 1)]


@pytest.mark.parametrize("chunk_rows", [1 << 17, 300])
def test_single_features_follow_their_definitions(spark, chunk_rows):
    rng = random.Random(5)
    tracks = {v: (fps, walk(rng, n, far=0 if v % 2 else 5000.0)) for v, fps, n in RATES}
    tracks[7] = (15.0, walk(rng, 700))
    rows = [(v, "mouse1", "self", i, i, len(poses), fps, tuple(p[k] for k in PARTS)) for v, (fps, poses) in tracks.items() for i, p in enumerate(poses)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, f"{TRACK}, pose {POSE}")
    got = FS.single_window_features(df, [fps for _, fps, _ in RATES], chunk_rows)
    compare(got.collect(), {v: list(single_features(poses, fps)) for v, (fps, poses) in tracks.items()}, FS.SINGLE_FEATURES)


@pytest.mark.parametrize("chunk_rows", [1 << 17, 300])
def test_pair_features_follow_their_definitions(spark, chunk_rows):
    rng = random.Random(6)
    tracks = {v: (fps, walk(rng, n), walk(rng, n)) for v, fps, n in [*RATES, (7, 15.0, 700)]}
    rows = [(v, "mouse1", "mouse2", i, i, len(a), fps, tuple(a[i][k] for k in PARTS), tuple(b[i][k] for k in PARTS))
            for v, (fps, a, b) in tracks.items() for i in range(len(a))]
    df = spark.createDataFrame(rows, f"{TRACK}, a {POSE}, b {POSE}")
    got = FP.pair_window_features(df, [fps for _, fps, _ in RATES], chunk_rows)
    compare(got.collect(), {v: list(pair_features(a, b, fps)) for v, (fps, a, b) in tracks.items()}, FP.PAIR_FEATURES)


def test_any_function_rolls_over_a_track(spark):
    import numpy as np
    rng = random.Random(7)
    tracks = {1: (30.0, [rng.choice([None, rng.random()]) for _ in range(200)]), 2: (60.0, [1.0, None, 3.0])}
    rows = [(v, "mouse1", "self", i, i, len(xs), fps, x) for v, (fps, xs) in tracks.items() for i, x in enumerate(xs)]
    df = spark.createDataFrame(rows, f"{TRACK}, x double")
    calls = spark.sparkContext.accumulator(0)

    def middle(windows, axis):
        calls.add(1)
        return np.nanmedian(windows, axis=axis)

    for func, plain in ((middle, median), (one_by_one(lambda w: w.max() - w.min()), lambda v: max(v) - min(v))):
        for least in (None, 3):
            got = {(r.video_id, r.video_frame): r.value for r in rolling_apply(df, df.x, func, 10, [30.0, 60.0], min_count=least, chunk_rows=64).collect()}
            for v, (fps, xs) in tracks.items():
                w = scaled(10, fps)
                for i in range(len(xs)):
                    found = Series(xs).over(i, w, True, w // 4 if least is None else least)
                    assert close(got[v, i], stat(plain, found)), (v, i)
    assert 0 < calls.value <= 10
