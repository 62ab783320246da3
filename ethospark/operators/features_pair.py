"""Pair (agent A, target B) kinematic features over ordered-pair tracks.

Input rows are pair tracks (one row per track frame) with pose structs
``a`` and ``b``, observed parts ``a_parts`` / ``b_parts``, ``rn``,
``n_frames`` and ``fps``.  ``r = A.c - B.c`` and ``d = |r|`` use the body
centres.  As for single tracks, what depends on neighbouring frames is
computed chunk by chunk.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ethospark.functions.geometry import EPS, cosine, dist, sqdist
from ethospark.functions.moving import comoments, extremes, moments, shifted, step
from ethospark.functions.rates import DEFAULT_FPS, centred_rows, scale, scale_signed
from ethospark.operators.moving import KEYS, add_moving_features
from ethospark.operators.sequence import CHUNK_ROWS

DISPLACEMENT_LAG = 10                 # ear displacement and nose approach lag
DISTANCE_WINDOWS = [5, 15, 30, 60]    # centred distance and co-movement statistics
NOSE_LAGS = [10, 20, 40]              # nose-distance history and close-contact share
ALIGNMENT_OFFSETS = [-30, -20, -10, 0, 10, 20, 30]
VARIATION_WINDOW = 30
LEADING_WINDOWS = [30, 60]
CHASE_WINDOW = 30
CORRELATION_WINDOWS = [60, 120]
CLOSE_CM = 10.0


def halo_for(fps: float) -> tuple[int, int]:
    s = lambda n: scale(n, fps)
    back = max(max(s(n) for n in CORRELATION_WINDOWS), max(s(n) for n in LEADING_WINDOWS), s(CHASE_WINDOW),
               max(s(n) for n in NOSE_LAGS), max(s(n) for n in DISTANCE_WINDOWS),
               max(s(abs(o)) for o in ALIGNMENT_OFFSETS if o), s(DISPLACEMENT_LAG)) + 3
    ahead = max(max(s(n) for n in DISTANCE_WINDOWS), s(VARIATION_WINDOW),
                max(s(abs(o)) for o in ALIGNMENT_OFFSETS if o)) + 3
    return back, ahead


def _neighbourhood(t: dict[str, np.ndarray], fps: float, n_frames: int) -> dict[str, np.ndarray]:
    """All features of a stretch of one pair track that look at rows around each row."""
    s = lambda n: scale(n, fps)
    out = {}
    earlier = lambda v: shifted(v, -s(DISPLACEMENT_LAG))
    gap = lambda p, q: (t[f"{p}_ear_x"] - earlier(t[f"{q}_ear_x"])) ** 2 + (t[f"{p}_ear_y"] - earlier(t[f"{q}_ear_y"])) ** 2
    out["sp_A"], out["sp_AB"], out["sp_B"] = gap("a", "a"), gap("a", "b"), gap("b", "b")
    out["appr"] = t["nose_gap"] ** 2 - earlier(t["nose_gap"] ** 2)
    close = (t["nose_gap"] < CLOSE_CM).astype(float)
    for n in NOSE_LAGS:
        out[f"nn_lg{n}"] = shifted(t["nose_gap"], -s(n))
        out[f"nn_ch{n}"] = t["nose_gap"] - out[f"nn_lg{n}"]
        out[f"cl_ps{n}"] = moments(close, s(n) - 1, 0)[1]

    rx, ry = t["a_x"] - t["b_x"], t["a_y"] - t["b_y"]
    apart = rx * rx + ry * ry
    distance = np.sqrt(apart)
    ax, ay, bx, by = (step(t[k]) for k in ("a_x", "a_y", "b_x", "b_y"))
    speed_a, speed_b = np.sqrt(ax * ax + ay * ay), np.sqrt(bx * bx + by * by)
    together = ax * bx + ay * by
    for n in DISTANCE_WINDOWS:
        _, out[f"d_m{n}"], variance = moments(apart, *centred_rows(s(n)))
        out[f"d_s{n}"], out[f"int{n}"] = np.sqrt(variance), 1 / (1 + variance)
        out[f"d_mn{n}"], out[f"d_mx{n}"] = extremes(apart, *centred_rows(s(n)))
        _, out[f"co_m{n}"], variance = moments(together, *centred_rows(s(n)))
        out[f"co_s{n}"] = np.sqrt(variance)
    _, mean, variance = moments(apart, *centred_rows(s(VARIATION_WINDOW)))
    out["int_con"] = np.sqrt(variance) / (mean + EPS)
    aligned = together / (speed_a * speed_b + EPS)
    for off in ALIGNMENT_OFFSETS:
        out[f"va_{off}"] = shifted(aligned, scale_signed(off, fps))

    leaving_a = (ax * rx + ay * ry) / (speed_a * distance + EPS)
    leaving_b = -(bx * rx + by * ry) / (speed_b * distance + EPS)
    for n in LEADING_WINDOWS:
        out[f"A_ld{n}"] = moments(leaving_a, s(n) - 1, 0, s(n) // 6)[1]
        out[f"B_ld{n}"] = moments(leaving_b, s(n) - 1, 0, s(n) // 6)[1]
    out[f"chase_{CHASE_WINDOW}"] = moments(-step(distance) * leaving_b, s(CHASE_WINDOW) - 1, 0, s(CHASE_WINDOW) // 6)[1]

    both_a, both_b = np.where(np.isnan(speed_b), np.nan, speed_a), np.where(np.isnan(speed_a), np.nan, speed_b)
    for n in CORRELATION_WINDOWS:
        count, _, shared = comoments(both_a, both_b, s(n) - 1, 0)
        scatter = np.sqrt(moments(both_a, s(n) - 1, 0)[2]) * np.sqrt(moments(both_b, s(n) - 1, 0)[2])
        known = (count >= max(2, s(n) // 6)) & (scatter > 0)
        out[f"sp_cor{n}"] = np.where(known, np.clip(shared / np.where(known, scatter, 1.0), -1.0, 1.0), np.nan)
    return out


PAIR_FEATURES = (
    ["sp_A", "sp_AB", "sp_B", "rel_ori", "appr"]
    + [f"{k}{n}" for n in DISTANCE_WINDOWS for k in ("d_m", "d_s", "d_mn", "d_mx", "int", "co_m", "co_s")]
    + [f"{k}{n}" for n in NOSE_LAGS for k in ("nn_lg", "nn_ch", "cl_ps")]
    + [f"va_{o}" for o in ALIGNMENT_OFFSETS] + ["int_con"]
    + [f"{k}{n}" for n in LEADING_WINDOWS for k in ("A_ld", "B_ld")] + [f"chase_{CHASE_WINDOW}"]
    + [f"sp_cor{n}" for n in CORRELATION_WINDOWS]
)


def cross_distances(parts: list[str]) -> dict[str, F.Column]:
    """Squared distance from each part of the agent to each of the target; NULL where one is absent."""
    return {f"d2_{p}_to_{q}": sqdist(F.col(f"a.{p}"), F.col(f"b.{q}")) for p in parts for q in parts}


def proximity_bands(distance: F.Column) -> dict[str, F.Column]:
    """One-hot band of the centre distance in cm; all 0 where it is unknown."""
    within = {"v_cls": distance < 5, "cls": (distance >= 5) & (distance < 15),
              "med": (distance >= 15) & (distance < 30), "far": distance >= 30}
    return {name: F.when(held, 1.0).otherwise(0.0) for name, held in within.items()}


def pair_window_features(tracks: DataFrame, rates: list[float], chunk_rows: int = CHUNK_ROWS,
                         carry: dict[str, F.Column] | None = None) -> DataFrame:
    """All pair window features (doubles), one row per track frame, with keys and the columns ``carry``."""
    a, b = (lambda p: F.col(f"a.{p}")), (lambda p: F.col(f"b.{p}"))
    series = {f"{side}_{axis}": F.col(f"{side}.body_center.{axis}") for side in "ab" for axis in "xy"}
    series |= {f"{side}_ear_{axis}": F.col(f"{side}.ear_left.{axis}") for side in "ab" for axis in "xy"}
    series["nose_gap"] = dist(a("nose"), b("nose"))
    facing = cosine(a("nose")["x"] - a("tail_base")["x"], a("nose")["y"] - a("tail_base")["y"],
                    b("nose")["x"] - b("tail_base")["x"], b("nose")["y"] - b("tail_base")["y"])
    rows = tracks.select(*KEYS, "video_frame", "rn", "n_frames", "fps",
                         *[v.alias(k) for k, v in (series | {"rel_ori": facing} | (carry or {})).items()])
    back, ahead = halo_for(max(rates, default=DEFAULT_FPS))
    moving = [n for n in PAIR_FEATURES if n != "rel_ori"]
    return add_moving_features(rows, _neighbourhood, list(series), moving, back, ahead, chunk_rows)
