"""Moving statistics over tracks, at any window length and frame rate in one pass.

Tracks are cut into chunks of rows with the context that windows reach into, so
a long recording is spread over many tasks. Each chunk is one group of columns in
Arrow; a function from arrays to arrays computes its features with
:mod:`ethospark.functions.moving`. A chunk knows its own frame rate, so tracks of
all rates go through one plan.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ethospark.operators.sequence import with_halo

KEYS = ["video_id", "agent_id", "target_id"]

# Rows of a chunk that one task holds at a time, with about a hundred features each.
MOVING_ROWS = 1 << 15

Features = Callable[[dict[str, np.ndarray], float, int], dict[str, np.ndarray]]


def add_moving_features(tracks: DataFrame, features: Features, inputs: list[str], names: list[str],
                        back: int, ahead: int, chunk_rows: int) -> DataFrame:
    """Add the columns ``names``, computed by ``features`` from the columns ``inputs``.

    ``features(series, fps, n_frames)`` gets the inputs of consecutive rows of one
    track as float arrays (NaN is missing) along with ``rn``, and returns an array
    for each name. It may look ``back`` rows back and ``ahead`` rows ahead. Inputs
    are dropped; all other columns of ``tracks`` stay.
    """
    chunks = with_halo(tracks, back, ahead, min(chunk_rows, MOVING_ROWS))
    kept = [f for f in tracks.schema.fields if f.name not in inputs]
    schema = T.StructType([*kept, *[T.StructField(n, T.DoubleType()) for n in names]])

    def compute(chunk: pa.Table) -> pa.Table:
        chunk = chunk.sort_by("rn")
        series = {name: chunk[name].to_numpy().astype(np.float64) for name in [*inputs, "rn"]}
        with np.errstate(invalid="ignore"):
            found = features(series, chunk["fps"][0].as_py(), chunk["n_frames"][0].as_py())
        own = chunk["_own"].to_numpy()
        rows = chunk.select([f.name for f in kept]).filter(chunk["_own"])
        for name in names:
            rows = rows.append_column(name, pa.array(found[name][own], pa.float64(), from_pandas=True))
        return rows

    return chunks.groupBy(*KEYS, "chunk").applyInArrow(compute, schema)
