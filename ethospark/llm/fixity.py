"""Fixity audit of web archives with hash trees.

Two replicas of an archive are compared without reading one against the other.
Each record is hashed; records in one range of offsets are hashed together in
order; ranges are hashed in wider ranges, up to one root per archive. Equal
roots settle an archive. Where they differ, only the differing branches are
followed down to the damaged records.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ethospark.llm.tables import stored

RANGE = 1 << 16
FANOUT = 16
LEVELS = 5


def warc_response(url: Column, body: Column) -> Column:
    """A WARC response record; null parts are empty."""
    body = F.coalesce(body, F.lit(""))
    return F.concat(F.lit("WARC/1.1\r\nWARC-Type: response\r\nWARC-Target-URI: "), F.coalesce(url, F.lit("")),
                    F.lit("\r\nContent-Length: "), F.octet_length(body).cast("string"), F.lit("\r\n\r\n"), body,
                    F.lit("\r\n\r\n"))


def locate_records(records: DataFrame, archive: str, order: str, content: str) -> DataFrame:
    """Digest, length and offset of each record of files written in ``order``.

    Contents are hashed where they are read; only digests are sorted. Records
    of equal ``order`` follow by digest.
    """
    body = F.coalesce(F.col(content), F.lit(""))
    hashed = records.select(F.col(archive).alias("archive"), F.col(order).alias("_order"),
                            F.octet_length(body).cast("long").alias("length"), F.sha2(body, 256).alias("digest"))
    before = Window.partitionBy("archive").orderBy("_order", "digest").rowsBetween(Window.unboundedPreceding, -1)
    return hashed.select("archive", F.coalesce(F.sum("length").over(before), F.lit(0)).cast("long").alias("place"),
                         "length", "digest")


def hash_tree(records: DataFrame) -> DataFrame:
    """Digests of records (level 0) and of wider and wider offset ranges above them.

    ``place`` is a record's offset at level 0 and a range's number above. The
    last level has one range for archives below ``RANGE * FANOUT ** (LEVELS - 1)``
    bytes; a larger archive has several roots.
    """
    def above(nodes: DataFrame, width: int) -> DataFrame:
        children = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("place", "digest"))),
                                            lambda c: F.concat_ws(":", c["place"], c["digest"])), "\n")
        return (nodes.groupBy("archive", F.floor(F.col("place") / width).alias("_range"))
                .agg(F.sha2(children, 256).alias("digest"))
                .select("archive", F.col("_range").alias("place"), "digest"))

    levels = [stored(records.select("archive", "place", "digest"))]
    for level in range(LEVELS):
        levels.append(above(levels[-1], FANOUT if level else RANGE))
    return stored(reduce(DataFrame.unionByName, [x.withColumn("level", F.lit(i)) for i, x in enumerate(levels)]))


def differing(ours: DataFrame, theirs: DataFrame) -> DataFrame:
    """Records that differ between two trees: ``changed``, ``missing`` or ``extra`` in the second.

    Goes down level by level and looks only below ranges whose digests differ.
    Damage that changes a record's length moves all records behind it in the
    archive; those are recognised by their digests and not reported. ``offset`` is
    the record's place in the first tree, or in the second if it is extra. Equal
    trees give no rows, and so do empty ones.
    """
    def at(tree: DataFrame, level: int, side: str) -> DataFrame:
        return (tree.filter(F.col("level") == level).groupBy("archive", "place")
                .agg(F.sort_array(F.collect_list("digest")).alias(side)))

    suspects = None
    for level in range(LEVELS, -1, -1):
        sides = [at(ours, level, "ours"), at(theirs, level, "theirs")]
        if suspects is not None:
            parent = F.floor(F.col("place") / (FANOUT if level else RANGE))
            sides = [s.withColumn("_parent", parent).join(suspects, ["archive", "_parent"], "left_semi").drop("_parent")
                     for s in sides]
        found = sides[0].join(sides[1], ["archive", "place"], "full").filter(~F.col("ours").eqNullSafe(F.col("theirs")))
        found = stored(found)
        suspects = found.select("archive", F.col("place").alias("_parent"))
    return _without_moved(found)


def _without_moved(found: DataFrame) -> DataFrame:
    """Drop records that only moved, and pair what is left between the same unharmed neighbours."""
    each = [found.select("archive", "place", F.lit(side).alias("side"), F.explode(side).alias("digest")) for side in ("ours", "theirs")]
    copy = Window.partitionBy("archive", "side", "digest").orderBy("place")
    both = Window.partitionBy("archive", "digest", "copy")
    in_order = Window.partitionBy("archive", "side").orderBy("place", "digest")
    records = (each[0].unionByName(each[1]).withColumn("copy", F.row_number().over(copy))
               .withColumn("moved", F.count("*").over(both) == 2)
               .withColumn("gap", F.count(F.when(F.col("moved"), 1)).over(in_order)).filter("not moved"))
    records = stored(records.withColumn("k", F.row_number().over(Window.partitionBy("archive", "side", "gap").orderBy("place", "digest"))))
    side = lambda name: records.filter(F.col("side") == name).select("archive", "gap", "k", F.col("place").alias(f"{name}_at"), F.col("digest").alias(name))
    kind = F.when(F.col("theirs").isNull(), "missing").when(F.col("ours").isNull(), "extra").otherwise("changed")
    return (side("ours").join(side("theirs"), ["archive", "gap", "k"], "full")
            .select("archive", F.coalesce("ours_at", "theirs_at").alias("offset"), kind.alias("kind"), "ours", "theirs"))
