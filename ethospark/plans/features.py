"""Feature reports: one job per kinematic feature family, plus the full tables.

Each job keeps only tracks whose mice observed the parts the feature needs,
returns one row per track frame (and window length or offset where the
family has several), and casts values to float at the end.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ethospark.functions.geometry import dist, sqdist
from ethospark.operators import features_pair as FP
from ethospark.operators import features_single as FS
from ethospark.operators.rolling import rolling_apply
from ethospark.plans.context import Job

SINGLE_OUT = ["video_id", "agent_id", "video_frame"]
PAIR_OUT = ["video_id", "agent_id", "target_id", "video_frame"]
LAYOUT = ["body_parts_tracked", "lab_id"]


def _single(job: Job, *parts: str) -> DataFrame:
    tr = job.single.filter(FS.has_parts("parts", *parts)) if parts else job.single
    return FS.single_window_features(tr, job.rates, job.chunk_rows, {"lab_id": F.col("lab_id")})


def _pair(job: Job, *parts: str) -> DataFrame:
    tr = job.pair
    if parts:
        tr = tr.filter(FS.has_parts("a_parts", *parts) & FS.has_parts("b_parts", *parts))
    return FP.pair_window_features(tr, job.rates, job.chunk_rows)


def _f(name: str, alias: str | None = None) -> F.Column:
    return F.col(name).cast("float").alias(alias or name)


def _long(df: DataFrame, keys: list[str], label: str, values: list, fields: dict[str, str]) -> DataFrame:
    """Unpivot per-length columns: ``fields`` maps output name -> column pattern with ``{n}``."""
    rows = F.array(*[F.struct(F.lit(v).cast("int").alias(label),
                              *[F.col(p.format(n=v)).alias(o) for o, p in fields.items()]) for v in values])
    out = df.select(*keys, F.explode(rows).alias("_r"))
    return out.select(*keys, F.col(f"_r.{label}").alias(label),
                      *[F.col(f"_r.{o}").cast("float").alias(o) for o in fields])


# ----------------------------------------------------------------- single
def within_body_distances(spark: SparkSession, folder: str) -> DataFrame:
    j = Job(spark, folder)
    tr = j.single.withColumn("_ps", F.filter("kept_parts", lambda p: F.array_contains(F.col("parts"), p)))
    pairs = F.expr("""CASE WHEN size(_ps) >= 2 THEN flatten(transform(sequence(0, size(_ps) - 2),
        i -> transform(sequence(i + 1, size(_ps) - 1), k -> named_struct('p1', _ps[i], 'p2', _ps[k]))))
        ELSE array() END""")
    pmap = F.map_from_arrays(F.array(*[F.lit(p) for p in j.universe]),
                             F.array(*[F.col(f"pose.{p}") for p in j.universe]))
    ex = tr.select(*SINGLE_OUT, pmap.alias("_m"), F.explode(pairs).alias("_p"))
    return ex.select(*SINGLE_OUT, F.col("_p.p1").alias("p1"), F.col("_p.p2").alias("p2"),
                     sqdist(F.try_element_at("_m", F.col("_p.p1")), F.try_element_at("_m", F.col("_p.p2")))
                     .cast("float").alias("dist2"))


def body_elongation(spark, folder):
    return _single(Job(spark, folder), "nose", "tail_base", "ear_left", "ear_right").select(*SINGLE_OUT, _f("elong"))


def body_angle(spark, folder):
    return _single(Job(spark, folder), "nose", "body_center", "tail_base").select(*SINGLE_OUT, _f("body_ang"))


def ear_displacement(spark, folder):
    df = _single(Job(spark, folder), "ear_left", "ear_right", "tail_base")
    return df.select(*SINGLE_OUT, *[_f(c) for c in ("sp_lf", "sp_rt", "sp_lf2", "sp_rt2")])


def position_statistics(spark, folder):
    df = _single(Job(spark, folder), "body_center")
    return _long(df, SINGLE_OUT, "n", FS.POSITION_WINDOWS,
                 {k: f"{k}{{n}}" for k in ("cx_m", "cy_m", "cx_s", "cy_s", "x_rng", "y_rng")})


def displacement_activity(spark, folder):
    df = _single(Job(spark, folder), "body_center")
    return _long(df, SINGLE_OUT, "n", FS.POSITION_WINDOWS, {"disp": "disp{n}", "act": "act{n}"})


def path_curvature(spark, folder):
    df = _single(Job(spark, folder), "body_center")
    return _long(df, SINGLE_OUT, "n", FS.CURVATURE_WINDOWS, {"curv_mean": "curv_mean_{n}"})


def turn_rate(spark, folder):
    return _single(Job(spark, folder), "body_center").select(*SINGLE_OUT, _f("turn_rate_30"))


def multiscale_speed(spark, folder):
    df = _single(Job(spark, folder), "body_center")
    cols = [f"{k}{n}" for n in FS.SPEED_WINDOWS for k in ("sp_m", "sp_s")] + ["sp_ratio"]
    return df.select(*SINGLE_OUT, *[_f(c) for c in cols])


def speed_state_occupancy(spark, folder):
    df = _single(Job(spark, folder), "body_center")
    return _long(df, SINGLE_OUT, "n", FS.SPEED_WINDOWS, {f"s{k}": f"s{k}_{{n}}" for k in range(4)})


def state_transitions(spark, folder):
    df = _single(Job(spark, folder), "body_center")
    return _long(df, SINGLE_OUT, "n", FS.SPEED_WINDOWS, {"trans": "trans_{n}"})


def long_range_position(spark, folder):
    df = _single(Job(spark, folder), "body_center")
    return _long(df, SINGLE_OUT, "n", FS.LONG_WINDOWS, {"x_ml": "x_ml{n}", "y_ml": "y_ml{n}"})


def speed_percentile_rank(spark, folder):
    df = _single(Job(spark, folder), "body_center")
    return _long(df, SINGLE_OUT, "n", FS.LONG_WINDOWS, {"sp_pct": "sp_pct{n}"})


def exponential_position_mean(spark, folder):
    j = Job(spark, folder)
    tr = j.single.filter(FS.has_parts("parts", "body_center"))
    df = FS.exponential_means(tr, j.rates, j.chunk_rows)
    return _long(df, SINGLE_OUT, "n", FS.LONG_WINDOWS, {"x_e": "x_e{n}", "y_e": "y_e{n}"})


def body_length_history(spark, folder):
    df = _single(Job(spark, folder), "nose", "tail_base")
    return _long(df, SINGLE_OUT, "n", FS.BODY_LENGTH_LAGS, {"nt_lg": "nt_lg{n}", "nt_df": "nt_df{n}"})


def ear_spread_context(spark, folder):
    df = _single(Job(spark, folder), "ear_left", "ear_right")
    return _long(df, SINGLE_OUT, "off", FS.EAR_OFFSETS, {"ear_o": "ear_o{n}"})


def ear_spread_variation(spark, folder):
    return _single(Job(spark, folder), "ear_left", "ear_right").select(*SINGLE_OUT, _f("ear_con"))


def speed_state_budget(spark, folder):
    df = _single(Job(spark, folder), "body_center")
    cnt = lambda k: F.count(F.when(F.col("_state") == k, 1)).alias(f"n_s{k}")
    return df.groupBy("video_id", "agent_id").agg(
        F.count(F.lit(1)).alias("n_frames"), *[cnt(k) for k in range(4)],
        F.count(F.when(F.col("_state").isNull(), 1)).alias("n_unknown"))


def approx_speed_quantiles(spark, folder, accuracy: int = 10000):
    """Per-lab speed quantiles from ``percentile_approx`` (rank error about 1/accuracy)."""
    df = _single(Job(spark, folder), "body_center").filter(F.col("_speed").isNotNull())
    qs = [0.5, 0.9, 0.99]
    agg = df.groupBy("lab_id").agg(F.count(F.lit(1)).alias("n"),
                                   F.percentile_approx("_speed", qs, accuracy).alias("_q"))
    return agg.select("lab_id", F.posexplode(F.array(*[F.lit(q) for q in qs])).alias("_i", "q"), "n", "_q").select(
        "lab_id", "q", "n", F.col("_q")[F.col("_i")].alias("speed_q"))


def with_layout(job: Job, rows: DataFrame) -> DataFrame:
    """Add each video's layout and lab; the catalog goes to the wide feature rows, not they to it."""
    return rows.join(F.broadcast(job.videos.select("video_id", *LAYOUT)), "video_id")


def single_features(job: Job, tracks: DataFrame) -> tuple[DataFrame, list[str]]:
    """All features of single tracks as floats, and their names: distances, windows, exponential means."""
    distances = FS.within_distances(job.universe)
    # Joined before the windows, while rows are narrow.
    means = FS.exponential_means(tracks, job.rates, job.chunk_rows).select(*PAIR_OUT, *[_f(c) for c in FS.SERIES])
    carry = {k: v.cast("float") for k, v in distances.items()} | {k: F.col(k) for k in FS.SERIES}
    rows = FS.single_window_features(tracks.join(means, PAIR_OUT, "left"), job.rates, job.chunk_rows, carry)
    return (with_layout(job, rows).select(*PAIR_OUT, *LAYOUT, *distances, *[_f(c) for c in FS.SINGLE_FEATURES], *FS.SERIES),
            [*distances, *FS.SINGLE_FEATURES, *FS.SERIES])


def single_feature_table(spark, folder):
    """Every single-subject feature as one float column per name; NULL for parts a layout lacks."""
    job = Job(spark, folder)
    return single_features(job, job.single)[0]


# ------------------------------------------------------------------- pair
def cross_body_distances(spark, folder):
    j = Job(spark, folder)
    tr = (j.pair.withColumn("_pa", F.filter("kept_parts", lambda p: F.array_contains(F.col("a_parts"), p)))
          .withColumn("_pb", F.filter("kept_parts", lambda p: F.array_contains(F.col("b_parts"), p))))
    mk = lambda prefix: F.map_from_arrays(F.array(*[F.lit(p) for p in j.universe]),
                                          F.array(*[F.col(f"{prefix}.{p}") for p in j.universe]))
    ex = (tr.select(*PAIR_OUT, "_pb", mk("a").alias("_ma"), mk("b").alias("_mb"), F.explode("_pa").alias("pa"))
          .select(*PAIR_OUT, "_ma", "_mb", "pa", F.explode("_pb").alias("pb")))
    return ex.select(*PAIR_OUT, "pa", "pb",
                     sqdist(F.try_element_at("_ma", F.col("pa")), F.try_element_at("_mb", F.col("pb")))
                     .cast("float").alias("dist2"))


def relative_orientation(spark, folder):
    return _pair(Job(spark, folder), "nose", "tail_base").select(*PAIR_OUT, _f("rel_ori"))


def pair_displacement(spark, folder):
    return _pair(Job(spark, folder), "ear_left").select(*PAIR_OUT, _f("sp_A"), _f("sp_AB"), _f("sp_B"))


def nose_approach(spark, folder):
    return _pair(Job(spark, folder), "nose").select(*PAIR_OUT, _f("appr"))


def pair_distance_statistics(spark, folder):
    df = _pair(Job(spark, folder), "body_center")
    return _long(df, PAIR_OUT, "n", FP.DISTANCE_WINDOWS,
                 {"d_m": "d_m{n}", "d_s": "d_s{n}", "d_mn": "d_mn{n}", "d_mx": "d_mx{n}", "int": "int{n}"})


def co_movement(spark, folder):
    df = _pair(Job(spark, folder), "body_center")
    return _long(df, PAIR_OUT, "n", FP.DISTANCE_WINDOWS, {"co_m": "co_m{n}", "co_s": "co_s{n}"})


def nose_distance_history(spark, folder):
    df = _pair(Job(spark, folder), "nose")
    return _long(df, PAIR_OUT, "n", FP.NOSE_LAGS, {"nn_lg": "nn_lg{n}", "nn_ch": "nn_ch{n}"})


def close_contact_share(spark, folder):
    df = _pair(Job(spark, folder), "nose")
    return _long(df, PAIR_OUT, "n", FP.NOSE_LAGS, {"cl_ps": "cl_ps{n}"})


def velocity_alignment(spark, folder):
    df = _pair(Job(spark, folder), "body_center")
    return _long(df, PAIR_OUT, "off", FP.ALIGNMENT_OFFSETS, {"va": "va_{n}"})


def distance_variation(spark, folder):
    return _pair(Job(spark, folder), "body_center").select(*PAIR_OUT, _f("int_con"))


def leading_scores(spark, folder):
    df = _pair(Job(spark, folder), "body_center")
    return _long(df, PAIR_OUT, "n", FP.LEADING_WINDOWS, {"A_ld": "A_ld{n}", "B_ld": "B_ld{n}"})


def chase_score(spark, folder):
    return _pair(Job(spark, folder), "body_center").select(*PAIR_OUT, _f("chase_30"))


def speed_correlation(spark, folder):
    df = _pair(Job(spark, folder), "body_center")
    return _long(df, PAIR_OUT, "n", FP.CORRELATION_WINDOWS, {"sp_cor": "sp_cor{n}"})


def pair_features(job: Job, tracks: DataFrame) -> tuple[DataFrame, list[str]]:
    """All features of pair tracks as floats, and their names: distances, bands and windows."""
    own = FP.cross_distances(job.universe)
    if "body_center" in job.universe:
        own |= FP.proximity_bands(dist(F.col("a.body_center"), F.col("b.body_center")))
    carry = {k: v.cast("float") for k, v in own.items()}
    rows = with_layout(job, FP.pair_window_features(tracks, job.rates, job.chunk_rows, carry)).select(
        *PAIR_OUT, *LAYOUT, *own, *[_f(c) for c in FP.PAIR_FEATURES])
    return rows, [*own, *FP.PAIR_FEATURES]


def pair_feature_table(spark, folder):
    """Every pair feature as one float column per name; NULL for parts a layout lacks."""
    job = Job(spark, folder)
    return pair_features(job, job.pair)[0]


def rolling_custom_aggregate(spark, folder, func=np.nanmedian, n: int = 30):
    """Centred rolling median (or any other ``func`` of windows) of the ear spread per single track."""
    j = Job(spark, folder)
    tr = j.single.filter(FS.has_parts("parts", "ear_left", "ear_right"))
    spread = F.sqrt((F.col("pose.ear_left.x") - F.col("pose.ear_right.x")) ** 2
                    + (F.col("pose.ear_left.y") - F.col("pose.ear_right.y")) ** 2)
    out = rolling_apply(tr, spread, func, n, j.rates, chunk_rows=j.chunk_rows)
    return out.select(*SINGLE_OUT, F.lit(n).alias("n"), F.col("value").cast("float").alias("value"))
