"""Single-subject kinematic features over frame-ordered tracks.

Input rows are single tracks (one row per track frame) carrying ``pose``
(a struct of ``struct<x, y>`` points in cm), the mouse's observed ``parts``,
``rn`` (row position in the video), ``n_frames`` (track length) and ``fps``.
Window lengths are stated at 30 fps and rescaled to each video's rate. What a
frame shows by itself is a Spark expression; what depends on the frames around
it is computed chunk by chunk (:mod:`ethospark.operators.moving`).
"""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ethospark.functions.geometry import EPS, cosine, dist, sqdist
from ethospark.functions.moving import extremes, moments, percentile_ranks, shifted, step
from ethospark.functions.rates import DEFAULT_FPS, centred_rows, scale, scale_signed
from ethospark.operators.moving import KEYS, add_moving_features
from ethospark.operators.sequence import CHUNK_ROWS, materialize

POSITION_WINDOWS = [5, 15, 30, 60]          # centred position statistics, displacement
CURVATURE_WINDOWS = [25, 50, 75]
TURN_WINDOW = 30
SPEED_WINDOWS = [20, 40, 60, 80]            # multiscale speed, speed states, transitions
SMOOTHING_WINDOW = 15
STATE_CUTS = [0.5, 2.0, 5.0]                # speed-state cut points, times fps (right-closed)
LONG_WINDOWS = [30, 60, 120]                # long-range mean, exponential spans, percentile rank
EAR_LAG = 10
BODY_LENGTH_LAGS = [10, 20, 40]
EAR_OFFSETS = [-30, -20, -10, 10, 20, 30]
EAR_VARIATION_WINDOW = 30


def halo_for(fps: float) -> tuple[int, int]:
    """Rows of context a chunk needs before and after, for the deepest feature chain."""
    s = lambda n: scale(n, fps)
    back = max(max(s(n) for n in LONG_WINDOWS) + 1,
               max(s(n) for n in SPEED_WINDOWS) + s(SMOOTHING_WINDOW) + 2,
               max(s(n) for n in CURVATURE_WINDOWS) + 2,
               s(TURN_WINDOW) + 2,
               max(s(n) for n in POSITION_WINDOWS) + 1,
               max(s(n) for n in BODY_LENGTH_LAGS),
               max(s(abs(o)) for o in EAR_OFFSETS)) + 2
    ahead = max(max(s(n) for n in POSITION_WINDOWS), s(EAR_VARIATION_WINDOW),
                max(s(abs(o)) for o in EAR_OFFSETS)) + 2
    return back, ahead


def has_parts(parts_col: str, *names: str) -> F.Column:
    cond = F.lit(True)
    for n in names:
        cond = cond & F.array_contains(F.col(parts_col), n)
    return cond


def point(name: str, prefix: str = "pose") -> F.Column:
    return F.col(f"{prefix}.{name}")


def _neighbourhood(t: dict[str, np.ndarray], fps: float, n_frames: int) -> dict[str, np.ndarray]:
    """All features of a stretch of one track that look at rows around each row."""
    s = lambda n: scale(n, fps)
    out = {}
    gap = lambda p, q: (t[f"{p}_x"] - shifted(t[f"{q}_x"], -s(EAR_LAG))) ** 2 + (t[f"{p}_y"] - shifted(t[f"{q}_y"], -s(EAR_LAG))) ** 2
    out["sp_lf"], out["sp_rt"] = gap("ear_left", "ear_left"), gap("ear_right", "ear_right")
    out["sp_lf2"], out["sp_rt2"] = gap("ear_left", "tail_base"), gap("ear_right", "tail_base")
    for n in BODY_LENGTH_LAGS:
        out[f"nt_lg{n}"] = shifted(t["body_length"], -s(n))
        out[f"nt_df{n}"] = t["body_length"] - out[f"nt_lg{n}"]
    for off in EAR_OFFSETS:
        out[f"ear_o{off}"] = shifted(t["ear_spread"], scale_signed(off, fps))
    _, mean, variance = moments(t["ear_spread"], *centred_rows(s(EAR_VARIATION_WINDOW)))
    out["ear_con"] = np.sqrt(variance) / (mean + EPS)

    x, y = t["body_center_x"], t["body_center_y"]
    vx, vy = step(x), step(y)
    for n in POSITION_WINDOWS:
        for axis, at in (("x", x), ("y", y)):
            _, out[f"c{axis}_m{n}"], variance = moments(at, *centred_rows(s(n)))
            out[f"c{axis}_s{n}"] = np.sqrt(variance)
            least, most = extremes(at, *centred_rows(s(n)))
            out[f"{axis}_rng{n}"] = most - least
        (sum_x, _, var_x), (sum_y, _, var_y) = (moments(v, s(n) - 1, 0) for v in (vx, vy))
        out[f"disp{n}"], out[f"act{n}"] = np.sqrt(sum_x ** 2 + sum_y ** 2), np.sqrt(var_x + var_y)

    length = np.sqrt(vx * vx + vy * vy)
    bend = np.abs(vx * step(vy) - vy * step(vx)) / (length ** 3 + EPS)
    for n in CURVATURE_WINDOWS:
        out[f"curv_mean_{n}"] = moments(bend, s(n) - 1, 0, s(n) // 5)[1]
    turns = np.abs(step(np.arctan2(vy, vx)))
    out[f"turn_rate_{TURN_WINDOW}"] = moments(turns, s(TURN_WINDOW) - 1, 0, s(TURN_WINDOW) // 5)[0]

    # Statistics of a whole long window are missing in tracks that are shorter than it.
    whole = lambda n, values: values if n_frames >= s(n) else np.full(len(values), np.nan)
    speed = out["_speed"] = length * fps
    for n in SPEED_WINDOWS:
        _, mean, variance = moments(speed, s(n) - 1, 0, s(n) // 4)
        out[f"sp_m{n}"], out[f"sp_s{n}"] = whole(n, mean), whole(n, np.sqrt(variance))
    out["sp_ratio"] = out[f"sp_m{SPEED_WINDOWS[0]}"] / (out[f"sp_m{SPEED_WINDOWS[-1]}"] + EPS)
    ranks = percentile_ranks(speed, {s(n): max(5, s(n) // 6) for n in LONG_WINDOWS})
    for n in LONG_WINDOWS:
        out[f"sp_pct{n}"] = whole(n, ranks[s(n)])
        for axis, at in (("x", x), ("y", y)):
            out[f"{axis}_ml{n}"] = whole(n, moments(at, s(n) - 1, 0, max(5, s(n) // 6))[1])

    smooth = moments(speed, s(SMOOTHING_WINDOW) - 1, 0, s(SMOOTHING_WINDOW) // 3)[1]
    state = np.where(np.isnan(smooth), np.nan, np.digitize(smooth, np.array(STATE_CUTS) * fps, right=True))
    changed = (~(state == shifted(state, -1))).astype(float)
    out["_state"] = state
    for n in SPEED_WINDOWS:
        counted = lambda v: whole(n, np.where(t["rn"] + 1 >= s(n) // 5, v, np.nan))
        out[f"trans_{n}"] = counted(np.round(moments(changed, s(n) - 1, 0)[0]))
        for k in range(len(STATE_CUTS) + 1):
            out[f"s{k}_{n}"] = counted(moments((state == k).astype(float), s(n) - 1, 0)[1])
    return out


SINGLE_FEATURES = (
    ["elong", "body_ang", "sp_lf", "sp_rt", "sp_lf2", "sp_rt2"]
    + [f"{k}{n}" for n in POSITION_WINDOWS for k in ("cx_m", "cy_m", "cx_s", "cy_s", "x_rng", "y_rng", "disp", "act")]
    + [f"curv_mean_{n}" for n in CURVATURE_WINDOWS] + [f"turn_rate_{TURN_WINDOW}"]
    + [f"{k}{n}" for n in SPEED_WINDOWS for k in ("sp_m", "sp_s")] + ["sp_ratio"]
    + [f"s{k}_{n}" for n in SPEED_WINDOWS for k in range(4)] + [f"trans_{n}" for n in SPEED_WINDOWS]
    + [f"{k}{n}" for n in LONG_WINDOWS for k in ("x_ml", "y_ml")]
    + [f"sp_pct{n}" for n in LONG_WINDOWS]
    + [f"{k}{n}" for n in BODY_LENGTH_LAGS for k in ("nt_lg", "nt_df")]
    + [f"ear_o{o}" for o in EAR_OFFSETS] + ["ear_con"]
)


def within_distances(parts: list[str]) -> dict[str, F.Column]:
    """Squared distance of every two parts of one mouse; NULL where a part is absent."""
    return {f"d2_{p}_{q}": sqdist(point(p), point(q)) for p, q in combinations(parts, 2)}


def single_window_features(tracks: DataFrame, rates: list[float], chunk_rows: int = CHUNK_ROWS,
                           carry: dict[str, F.Column] | None = None) -> DataFrame:
    """All single-subject window features, one row per track frame (doubles).

    Besides keys and features the rows hold ``_speed``, ``_state`` (speed state,
    NULL where unknown) and the columns ``carry``.
    """
    points = {f"{p}_{axis}": point(p)[axis] for p in ("body_center", "ear_left", "ear_right", "tail_base") for axis in "xy"}
    series = points | {"body_length": dist(point("nose"), point("tail_base")),
                       "ear_spread": dist(point("ear_left"), point("ear_right"))}
    c, nose, tail = point("body_center"), point("nose"), point("tail_base")
    alone = {
        "elong": sqdist(nose, tail) / (sqdist(point("ear_left"), point("ear_right")) + F.lit(EPS)),
        "body_ang": cosine(nose["x"] - c["x"], nose["y"] - c["y"], tail["x"] - c["x"], tail["y"] - c["y"]),
    }
    rows = tracks.select(*KEYS, "video_frame", "rn", "n_frames", "fps",
                         *[v.alias(k) for k, v in (series | alone | (carry or {})).items()])
    moving = [n for n in SINGLE_FEATURES if n not in alone] + ["_speed", "_state"]
    back, ahead = halo_for(max(rates, default=DEFAULT_FPS))
    out = add_moving_features(rows, _neighbourhood, list(series), moving, back, ahead, chunk_rows)
    return out.withColumn("_state", F.col("_state").cast("int"))


# ----------------------------------------------------------- exponential means
SERIES = [f"{axis}_e{n}" for n in LONG_WINDOWS for axis in ("x", "y")]


def _decay(fps: float, n: int) -> float:
    """Log of the factor by which a weight shrinks per row."""
    return math.log(max(1.0 - 2.0 / (scale(n, fps) + 1.0), 1e-300))


def _chunk_means(pdf: pd.DataFrame) -> pd.DataFrame:
    """Means over one chunk's own rows, with the log of the weight behind each.

    ``_w*`` is missing until the chunk's first value. ``_d*`` is the log of what
    is left, at each row, of weight from before the chunk.
    """
    pdf = pdf.sort_values("rn")
    out = pdf[[*KEYS, "chunk", "video_frame", "rn", "fps"]].copy()
    row = np.arange(len(pdf))
    for n in LONG_WINDOWS:
        decay = _decay(pdf["fps"].iloc[0], n)
        factor = math.exp(decay)
        out[f"_d{n}"] = (row + 1) * decay
        for axis in ("x", "y"):
            series = pdf[f"c{axis}"].astype("float64").reset_index(drop=True)
            present = series.notna().to_numpy()
            out[f"{axis}_e{n}"] = series.ewm(alpha=1 - factor, ignore_na=False, min_periods=1).mean().to_numpy()
            # Sum of weights at each value; it is at least 1 there, so its log is safe.
            first = present[:1].astype(float)
            mean = pd.Series(present.astype(float)).ewm(alpha=1 - factor, adjust=False).mean().to_numpy()
            start = first * np.exp(row * decay)
            weight = np.log(np.maximum((mean - start) / (1 - factor) + start, 1e-12))
            last = np.maximum.accumulate(np.where(present, row, -1))
            out[f"_w{axis}_e{n}"] = np.where(last >= 0, weight[last] + (row - last) * decay, np.nan)
    return out


def _carry(pdf: pd.DataFrame) -> pd.DataFrame:
    """Mean and log weight of all rows before each chunk of a track; one row in and out per chunk."""
    pdf = pdf.sort_values("chunk").reset_index(drop=True)
    out = pdf[[*KEYS, "chunk"]].copy()
    for name in SERIES:
        mean, weight, means, weights = np.nan, np.nan, [], []
        for own, own_weight, left in zip(pdf[name], pdf[f"_w{name}"], pdf[f"_d{name[3:]}"]):
            means.append(mean)
            weights.append(weight)
            weight += left
            if not np.isnan(own_weight):
                both = own_weight if np.isnan(weight) else np.logaddexp(weight, own_weight)
                mean = own if np.isnan(weight) else mean + (own - mean) * math.exp(own_weight - both)
                weight = both
        out[f"_m{name}"], out[f"_c{name}"] = means, weights
    return out


def exponential_means(tracks: DataFrame, rates: list[float], chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Exponentially weighted body-centre means with rate-scaled spans.

    Each (track, chunk) averages its own rows. The state at the chunks' ends is
    carried forward over the small table of chunks and blended in by weight, so
    the values are those of the whole track however long it or a gap in it is.
    Rows without a value repeat the last mean.
    """
    doubles = lambda names: [T.StructField(n, T.DoubleType()) for n in names]
    keys = [T.StructField("video_id", T.LongType()), T.StructField("agent_id", T.StringType()),
            T.StructField("target_id", T.StringType()), T.StructField("chunk", T.LongType())]
    rows = T.StructType(keys + [T.StructField("video_frame", T.IntegerType()), T.StructField("rn", T.LongType())]
                        + doubles(["fps", *[c for n in LONG_WINDOWS for c in
                                            (f"_d{n}", f"x_e{n}", f"_wx_e{n}", f"y_e{n}", f"_wy_e{n}")]]))
    narrow = tracks.select(*KEYS, F.floor(F.col("rn") / chunk_rows).cast("long").alias("chunk"), "video_frame",
                           F.col("rn").cast("long").alias("rn"), F.col("fps").cast("double").alias("fps"),
                           F.col("pose.body_center.x").alias("cx"), F.col("pose.body_center.y").alias("cy"))
    own = materialize(narrow.groupBy(*KEYS, "chunk").applyInPandas(_chunk_means, rows))
    state = [c for c in own.columns if c not in (*KEYS, "chunk", "video_frame", "rn", "fps")]
    ends = own.groupBy(*KEYS, "chunk").agg(F.max_by(F.struct(*state), "rn").alias("_end")).select(*KEYS, "chunk", "_end.*")
    carried = ends.groupBy(*KEYS).applyInPandas(
        _carry, T.StructType(keys + doubles([c for n in SERIES for c in (f"_m{n}", f"_c{n}")])))

    def blended(name: str) -> F.Column:
        mean, before = F.nanvl(name, F.lit(None)), F.nanvl(f"_m{name}", F.lit(None))
        share = 1 / (1 + F.exp(F.col(f"_w{name}") - F.col(f"_c{name}") - F.col(f"_d{name[3:]}")))
        return F.when(before.isNull(), mean).when(mean.isNull(), before).otherwise(mean + (before - mean) * share)

    return own.join(carried, [*KEYS, "chunk"]).select(*KEYS, "video_frame", *[blended(n).alias(n) for n in SERIES])
