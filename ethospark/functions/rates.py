"""Frame-rate scaling of window and lag lengths.

Window lengths are stated for 30 fps video.  A video recorded at ``fps``
uses ``max(1, round(n * fps / 30))`` rows, rounding halves to even; a signed
offset keeps its sign and 0 stays 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

REFERENCE_FPS = 30.0
DEFAULT_FPS = 30.0


def scale(n: int, fps: float, ref: float = REFERENCE_FPS) -> int:
    """Rows that ``n`` frames at ``ref`` fps span at ``fps`` (halves to even)."""
    return max(1, int(round(n * fps / ref)))


def scale_signed(n: int, fps: float, ref: float = REFERENCE_FPS) -> int:
    if n == 0:
        return 0
    sign = 1 if n > 0 else -1
    return sign * scale(abs(n), fps, ref)


def scale_col(n: Column | int, fps: Column, ref: float = REFERENCE_FPS) -> Column:
    """Column form of :func:`scale_signed` (``bround`` rounds halves to even)."""
    n = n if isinstance(n, Column) else F.lit(n)
    size = F.greatest(F.lit(1), F.bround(F.abs(n) * fps / F.lit(ref)).cast("int"))
    return F.when(n == 0, F.lit(0)).otherwise(F.signum(n).cast("int") * size)


def effective_fps(col: Column) -> Column:
    """The catalog frame rate, or the default when it is missing."""
    return F.coalesce(col, F.lit(DEFAULT_FPS))


def centred_rows(w: int) -> tuple[int, int]:
    """Rows before and after the middle row of a window of ``w`` rows; even sizes lean to the past."""
    return w // 2, (w - 1) // 2
