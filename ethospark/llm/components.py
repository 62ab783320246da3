"""Connected components of large graphs, and groups dealt out in bounded blocks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ethospark.llm.tables import stored


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node of its component, for every node that is not itself a root.

    ``edges`` has long columns ``a`` and ``b``. Alternating star contraction:
    neighbours are linked to the least node around them until every component
    is a star. No step collects a component, and hubs are joined, not grouped.
    """
    def distinct(pairs: DataFrame) -> DataFrame:
        return pairs.filter("a <> b").distinct()

    def summary(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.sum(F.pmod(F.xxhash64("a", "b"), F.lit(1 << 40)))).first())

    now = stored(distinct(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))))
    before = None
    while (state := summary(now)) != before:
        before = state
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
        large = distinct(both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        large = stored(large)
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        now = stored(distinct(small))
    return now.select(F.col("a").alias("node"), F.col("b").alias("root"))


def in_block_pairs(rows: DataFrame, key: str, member: str, size: int) -> DataFrame:
    """Deal the members of each key with two or more into blocks, and the blocks into pairs.

    Every two members of a key meet in some ``(key, first, second)``, which
    holds at most about twice ``size`` rows however large the key is. ``block``
    is the member's own. Rows come out sorted and kept together by that triple.
    """
    counts = rows.groupBy(key).agg(F.ceil(F.count("*") / size).cast("int").alias("_blocks"), F.count("*").alias("_n"))
    dealt = (rows.join(counts.filter("_n > 1").drop("_n"), key)
             .withColumn("block", F.pmod(F.xxhash64(member), F.col("_blocks")).cast("int"))
             .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
             .withColumn("first", F.least("block", "_other")).withColumn("second", F.greatest("block", "_other"))
             .drop("_blocks", "_other"))
    return dealt.repartition(key, "first", "second").sortWithinPartitions(key, "first", "second")


def whole_runs(parts: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, list[int]]]:
    """Join sorted batches so that rows with equal ``keys`` come in one table, with the bounds of these runs."""
    held = None
    for part in parts:
        if not part.num_rows:
            continue
        table = pa.Table.from_batches([part])
        table = table if held is None else pa.concat_tables([held, table])
        bounds = _run_starts(table, keys)
        held = table.slice(bounds[-1])
        if bounds[-1]:
            yield table.slice(0, bounds[-1]), bounds
    if held is not None:
        yield held, [0, held.num_rows]


def _run_starts(table: pa.Table, keys: list[str]) -> list[int]:
    fresh = np.zeros(table.num_rows, bool)
    fresh[0] = True
    for key in keys:
        values = table[key].to_numpy()
        fresh[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(fresh).tolist()
