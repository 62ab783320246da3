"""Sharding by a k-d tree over text metadata.

Every node of the tree is split in two halves of equal bytes at the weighted
median of its widest dimension, until the leaves reach the target size. Texts
that are alike in the chosen dimensions so end up in one shard, and shards are
equally large however the values are distributed.

Medians are found for all nodes of a level at once from weighted histograms
that are narrowed step by step; one row per node reaches the driver. A row's
place in a dimension is its value plus a fraction fixed by its text, so equal
texts stay together. Only a group of copies that outweighs a whole shard is
spread by row key, as no shard can hold it.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ethospark.llm.tables import read, stored
from ethospark.operators.sequence import index_rows

BINS = 1000


def _fraction(value: Column) -> Column:
    return F.pmod(F.xxhash64(value), F.lit(1 << 20)) / float(1 << 20)


def _medians(rows: DataFrame, spans: DataFrame) -> DataFrame:
    """The cut of each node: rows at or below it weigh closest to half of the node.

    ``rows`` has ``node``, ``size`` and ``place``; ``spans`` has a row per node
    with the half weight still to reach (``need``) and the range to look in.
    """
    by_bin = Window.partitionBy("node").orderBy("bin")
    width = F.greatest((F.col("high") - F.col("low")) / BINS, F.lit(1e-12))
    place = F.least(F.floor((F.col("place") - F.col("low")) / width), F.lit(BINS - 1))
    sums = (rows.join(F.broadcast(spans), "node").filter(F.col("place").between(F.col("low"), F.col("high")))
            .groupBy("node", "need", place.alias("bin"))
            .agg(F.sum("size").alias("size"), F.min("place").alias("low"), F.max("place").alias("high"))
            .withColumn("upto", F.sum("size").over(by_bin))
            .withColumn("below", F.lag("high").over(by_bin)))
    holds = F.row_number().over(Window.partitionBy("node").orderBy("bin"))
    return (sums.filter(F.col("upto") >= F.col("need")).withColumn("_first", holds).filter("_first = 1")
            .select("node", (F.col("need") - F.col("upto") + F.col("size")).alias("need"), "low", "high", "size", "below"))


def split_nodes(rows: DataFrame, dims: list[str]) -> DataFrame:
    """Split every node of ``rows`` once; ``node`` becomes ``2 * node`` or ``2 * node + 1``."""
    spark = rows.sparkSession
    total = rows.agg(*[(F.max(d) - F.min(d)).alias(d) for d in dims]).first()
    spread = [((F.max(d) - F.min(d)) / float(total[d] or 1)).alias(d) for d in dims]
    nodes = rows.groupBy("node").agg(F.sum("size").alias("_bytes"), *spread)
    widest = F.greatest(*[F.col(d) for d in dims]) if len(dims) > 1 else F.col(dims[0])
    choice = F.coalesce(*[F.when(F.col(d) == widest, F.lit(i)) for i, d in enumerate(dims)])
    chosen = spark.createDataFrame(nodes.select("node", choice.alias("dim"), "_bytes").collect(),
                                   "node long, dim int, _bytes long")
    value = F.element_at(F.array(*dims), F.col("dim") + 1)
    placed = rows.join(F.broadcast(chosen), "node").withColumn("place", value)
    spans = [r.asDict() for r in placed.groupBy("node").agg(
        (F.first("_bytes") / 2).alias("need"), F.min("place").alias("low"), F.max("place").alias("high")).collect()]
    narrow = "node long, need double, low double, high double"
    cuts = {}
    while spans:
        frame = spark.createDataFrame([(s["node"], s["need"], s["low"], s["high"]) for s in spans], narrow)
        spans = []
        for found in _medians(placed.select("node", "size", "place"), frame).collect():
            if found["low"] < found["high"]:
                cuts.setdefault(found["node"], None)
                if found["below"] is not None:
                    cuts[found["node"]] = found["below"]
                spans.append(found.asDict())
            else:
                # One place is left; it goes to the side that it brings nearer to half.
                below = found["below"] if found["below"] is not None else cuts.get(found["node"])
                takes = found["need"] * 2 >= found["size"] or below is None
                cuts[found["node"]] = found["low"] if takes else below
    table = spark.createDataFrame(list(cuts.items()), "node long, cut double")
    return (placed.join(F.broadcast(table), "node")
            .withColumn("node", F.col("node") * 2 + (F.col("place") > F.col("cut")).cast("long"))
            .drop("dim", "_bytes", "place", "cut"))


def shard_by_tree(rows: DataFrame, dims: list[str], target_bytes: float, key: str = "doc_id",
                  group: str = "text_hash") -> DataFrame:
    """Add ``shard`` and ``slot`` to rows with ``size`` and whole-number columns ``dims``.

    The bytes are halved until they reach ``target_bytes``, so the shards
    number a power of two. Rows with equal ``group`` and dimensions share a
    shard, unless together they outweigh it; there are fewer such groups than
    shards. ``slot`` numbers a shard's rows from 0 in key
    order, null keys first. Rows with a repeated or null key are placed like all
    others. Null dimensions count as 0. An empty table stays empty.
    """
    rows = stored(rows.withColumn("_row", F.monotonically_increasing_id()))
    total = rows.agg(F.sum("size")).first()[0] or 0
    levels = max(0, ceil(log2(max(total / target_bytes, 1)) - 0.01)) if total else 0
    large = (rows.groupBy(group).agg(F.sum("size").alias("_all")).filter(F.col("_all") > target_bytes)
             .select(group, F.lit(True).alias("_large")))
    # Rows with equal keys are told apart by their number, at a finer scale.
    apart = _fraction(F.col(key)) + F.pmod(F.xxhash64("_row"), F.lit(1 << 14)) / float(1 << 34)
    fraction = F.when(F.col("_large"), apart).otherwise(_fraction(F.col(group)))
    tree = rows.join(F.broadcast(large), group, "left").withColumn("node", F.lit(0).cast("long"))
    tree = tree.withColumns({f"_{d}": F.coalesce(F.col(d), F.lit(0)) + fraction for d in dims})
    tree = stored(tree.select("_row", "size", "node", *[f"_{d}" for d in dims])) if levels else tree
    for _ in range(levels):
        tree = stored(split_nodes(tree, [f"_{d}" for d in dims]))
    placed = rows.join(tree.select("_row", F.col("node").cast("int").alias("shard")), "_row")
    block = F.coalesce(F.floor(F.col(key) / 8192), F.floor(F.col("_row") / 8192) - F.lit(1 << 62))
    return index_rows(placed, ["shard"], [key, "_row"], block, rn="slot").drop("_row")


def measure(docs: DataFrame) -> DataFrame:
    """Size in bytes (with an end mark), checksum and dimensions of every text; a null text is empty."""
    text = F.coalesce(F.col("text"), F.lit(""))
    size = F.octet_length(text).cast("long")
    return docs.select(
        "doc_id", (size + 1).alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_hash"),
        F.round(F.log2(size + 1) * 16).alias("magnitude"),
        F.round(size * 200 / F.greatest(F.length(text), F.lit(1))).alias("bytes_per_character"),
        F.round(F.log2(F.length(text) - F.length(F.replace(text, F.lit("\n"))) + 1) * 16).alias("lines"))


def document_shards(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """All documents in eight shards of equal bytes, alike texts together."""
    rows = stored(measure(read(spark, folder, "documents")))
    total = rows.agg(F.sum("size")).first()[0] or 1
    placed = shard_by_tree(rows, ["magnitude", "bytes_per_character", "lines"], total / shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
