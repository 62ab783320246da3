"""Helpers to compare a Spark result with a DuckDB reference query.

Used by the test suite: DuckDB runs the SQL over the same Parquet tables,
registered as views under their table names.
"""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["videos", "keypoints", "annotations", "annotation_files", "frame_scores", "saved_thresholds",
          "study_videos", "study_keypoints", "study_annotations", "study_annotation_files"]


def duckdb_frame(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, np.ndarray):
        return tuple(v.tolist())
    if isinstance(v, np.generic):
        return v.item()
    if isinstance(v, list):
        return tuple(v)
    return v


def rows_of(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = [tuple(_norm(r[c]) for c in cols) for _, r in df[cols].iterrows()]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def same(a, b, rel: float = 1e-5, abs_tol: float = 1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
        except (TypeError, ValueError):
            return False
    return a == b


def compare(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, rel: float = 1e-5) -> str | None:
    """None when equal as multisets of rows (floats within ``rel``), else a message."""
    cols = list(spark_pdf.columns)
    missing = [c for c in cols if c not in duck_pdf.columns]
    if missing:
        return f"reference lacks columns {missing}"
    if len(spark_pdf) != len(duck_pdf):
        return f"row counts differ: spark {len(spark_pdf)} vs reference {len(duck_pdf)}"
    a, b = rows_of(spark_pdf, cols), rows_of(duck_pdf, cols)
    for ra, rb in zip(a, b):
        if not all(same(x, y, rel) for x, y in zip(ra, rb)):
            return f"first differing row: spark {ra} vs reference {rb}"
    return None
