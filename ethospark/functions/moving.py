"""Moving statistics of long series at a cost that does not depend on the window.

A series is cut into blocks as long as the window. Any window then is the end of
one block and the start of the next, so two running values per row are enough:
one from the left edge of its block and one from the right. Nothing is ever
subtracted when the window moves on, so large values that have left it leave no
rounding error behind.

Series are float arrays in which NaN is missing. A window holds the ``back`` rows
before a row, the row, and the ``ahead`` rows after it, as far as they exist.
"""

from __future__ import annotations

import numpy as np


def shifted(x: np.ndarray, rows: int) -> np.ndarray:
    """The value ``rows`` rows later (earlier if negative), missing beyond the ends."""
    out = np.full(len(x), np.nan)
    if abs(rows) < len(x):
        out[max(0, -rows):len(x) - max(0, rows)] = x[max(0, rows):len(x) - max(0, -rows)]
    return out


def step(x: np.ndarray) -> np.ndarray:
    """Change since the row before."""
    return x - shifted(x, -1)


def _blocks(x: np.ndarray, back: int, ahead: int) -> np.ndarray:
    """Blocks of window length; the window of row i starts at position i and ends at i + back + ahead."""
    width = back + ahead + 1
    rows = -(-(len(x) + width - 1) // width)
    out = np.full(rows * width, np.nan)
    out[back:back + len(x)] = x
    return out.reshape(rows, width)


def _running(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, ...]:
    """Count, means and summed products of deviations from the left edge of each block.

    Values are taken relative to the first one present, so a stretch of equal values has deviation 0.
    """
    present = ~np.isnan(x) if y is x else ~np.isnan(x) & ~np.isnan(y)
    first = present.argmax(1)[:, None]
    count = np.cumsum(present, 1)
    at = np.maximum(count, 1)

    def deviations(v: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        start = np.nan_to_num(np.take_along_axis(v, first, 1))
        d = np.where(present, v - start, 0.0)
        total = np.cumsum(d, 1)
        return d, total, start + total / at

    dx, sx, mean_x = deviations(x)
    dy, sy, mean_y = (dx, sx, mean_x) if y is x else deviations(y)
    return count, mean_x, mean_y, np.cumsum(dx * dy, 1) - sx * sy / at


def comoments(x: np.ndarray, y: np.ndarray, back: int, ahead: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count of rows where both are present, mean of ``x`` over them, and sample covariance."""
    n, width = len(x), back + ahead + 1
    bx = _blocks(x, back, ahead)
    by = bx if y is x else _blocks(y, back, ahead)
    turned = bx[:, ::-1]
    left = [v[:, ::-1].ravel()[:n] for v in _running(turned, turned if y is x else by[:, ::-1])]
    right = [v.ravel()[width - 1:width - 1 + n] for v in _running(bx, by)]
    # A window that is one whole block has no second part.
    own = np.where(np.arange(n) % width == 0, 0, right[0])
    count = left[0] + own
    at = np.maximum(count, 1)
    gap_x, gap_y = right[1] - left[1], right[2] - left[2]
    mean = np.where(left[0] > 0, left[1] + gap_x * own / at, right[1])
    products = left[3] + np.where(own > 0, right[3], 0.0) + np.where((left[0] > 0) & (own > 0), gap_x * gap_y * left[0] * own / at, 0.0)
    with np.errstate(divide="ignore", invalid="ignore"):
        covariance = np.where(count > 1, products / (count - 1), np.nan)
    return count, np.where(count > 0, mean, np.nan), covariance


def moments(x: np.ndarray, back: int, ahead: int, least: int = 1) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sum, mean and sample variance of the values present; missing with fewer than ``least``."""
    count, mean, variance = comoments(x, x, back, ahead)
    enough = count >= max(1, least)
    mean = np.where(enough, mean, np.nan)
    return mean * count, mean, np.where(enough, np.maximum(variance, 0.0), np.nan)


def extremes(x: np.ndarray, back: int, ahead: int) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest value present in each window."""
    n, width = len(x), back + ahead + 1
    blocks = _blocks(x, back, ahead)
    out = []
    for pick in (np.fmin, np.fmax):
        left = pick.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()[:n]
        out.append(pick(left, pick.accumulate(blocks, 1).ravel()[width - 1:width - 1 + n]))
    return out[0], out[1]


def percentile_ranks(x: np.ndarray, windows: dict[int, int]) -> dict[int, np.ndarray]:
    """Mean rank of each value among those present in its trailing window, as a share of their count.

    ``windows`` maps a number of rows to the least count. Rows are compared with
    one earlier row at a time, for all windows together.
    """
    below, equal, count = np.zeros(len(x)), np.zeros(len(x)), np.zeros(len(x))
    out = {}
    for lag in range(max(windows)):
        now, before = x[lag:], x[:max(0, len(x) - lag)]
        below[lag:] += before < now
        equal[lag:] += before == now
        count[lag:] += ~np.isnan(before)
        if lag + 1 in windows:
            known = ~np.isnan(x) & (count >= max(1, windows[lag + 1]))
            out[lag + 1] = np.where(known, (below + (equal + 1) / 2) / np.maximum(count, 1), np.nan)
    return out
