"""Caller-supplied aggregates over centred windows of a track.

Any function from arrays to numbers can be rolled over a series. It is called
once for a chunk of rows, with the chunk's windows as the rows of a matrix, as
NumPy's own aggregates are (``np.nanmedian(windows, axis=1)``).
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame

from ethospark.functions.rates import DEFAULT_FPS, centred_rows, scale
from ethospark.operators.moving import KEYS, add_moving_features
from ethospark.operators.sequence import CHUNK_ROWS


def one_by_one(func: Callable[[np.ndarray], float]) -> Callable[..., np.ndarray]:
    """Make a function of one window usable here; it gets the window without missing values."""
    return lambda windows, axis: np.array([func(w[~np.isnan(w)]) for w in windows], float)


def rolling_apply(tracks: DataFrame, value: Column, func: Callable[..., np.ndarray], n: int,
                  rates: list[float], out: str = "value", min_count: int | None = None,
                  chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Keys, ``video_frame`` and ``out``: ``func`` over the ``n`` frames (at 30 fps) around each row.

    ``func(windows, axis=1)`` gets missing values, and rows beyond the track's
    ends, as NaN. The result is NULL unless a window holds at least ``min_count``
    values (default: a quarter of its length, at least 1).
    """
    def compute(series: dict[str, np.ndarray], fps: float, n_frames: int) -> dict[str, np.ndarray]:
        w = scale(n, fps)
        back, ahead = centred_rows(w)
        need = max(1, w // 4 if min_count is None else min_count)
        padded = np.concatenate([np.full(back, np.nan), series["_v"], np.full(ahead, np.nan)])
        windows = sliding_window_view(padded, w)
        enough = (~np.isnan(windows)).sum(1) >= need
        result = np.full(len(windows), np.nan)
        if enough.any():
            result[enough] = func(windows[enough], axis=1)
        return {out: result}

    rows = tracks.select(*KEYS, "video_frame", "rn", "n_frames", "fps", value.cast("double").alias("_v"))
    back, ahead = centred_rows(scale(n, max(rates, default=DEFAULT_FPS)))
    return add_moving_features(rows, compute, ["_v"], [out], back, ahead, chunk_rows).select(*KEYS, "video_frame", out)
