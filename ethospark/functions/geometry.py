"""Geometry on ``struct<x: double, y: double>`` point columns.

Every helper propagates NULL: a missing coordinate gives a missing result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPS = 1e-6


def sqdist(a: Column, b: Column) -> Column:
    """Squared Euclidean distance between two points."""
    return (a["x"] - b["x"]) ** 2 + (a["y"] - b["y"]) ** 2


def dist(a: Column, b: Column) -> Column:
    return F.sqrt(sqdist(a, b))


def dot(ux: Column, uy: Column, vx: Column, vy: Column) -> Column:
    return ux * vx + uy * vy


def norm(ux: Column, uy: Column) -> Column:
    return F.sqrt(ux * ux + uy * uy)


def cosine(ux: Column, uy: Column, vx: Column, vy: Column, eps: float = EPS) -> Column:
    """``u.v / (|u| |v| + eps)``."""
    return dot(ux, uy, vx, vy) / (norm(ux, uy) * norm(vx, vy) + F.lit(eps))
