"""Lines that repeat across documents, found from hashes and marked in bitmaps.

Text never takes part in the search: each line is a 64-bit hash of its key,
which is the line without white space at its ends and with A-Z lower-cased.
Hashes are partitioned by range and sorted by document and position, so the
occurrences of a line stream past in order and the first one of each document
is counted. What comes back for a document is a bitmap of the lines that stay,
and only those words of it that are not all ones.

A few lines can make up a large share of a corpus. The most frequent ones, as
many as could fill a good part of a task, are counted on their own with sums
formed before the shuffle, and never meet in one partition.

Two different lines share a hash with a chance of 2**-64.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ethospark.llm.tables import read, stored

SPACES = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
DOCUMENT = ["doc_id", "text_hash"]


def _body() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def _line_hashes(min_chars: int) -> Column:
    """One hash per line of the text; null for lines whose key is too short to count."""
    keys = F.transform(F.split(F.translate(_body(), UPPER, LOWER), "\n"), lambda line: F.btrim(line, F.lit(SPACES)))
    return F.transform(keys, lambda key: F.when(F.length(key) >= min_chars, F.xxhash64(key)))


def _most_frequent(lines: DataFrame, items: int) -> DataFrame:
    """Exact document counts and first places of about ``items`` lines, the most frequent ones."""
    top = lines.agg(F.expr(f"approx_top_k(line, {items}, {min(16 * items, 1_000_000)})").alias("top"))
    top = top.select(F.explode("top.item").alias("line"))
    return (lines.join(F.broadcast(top), "line").groupBy("line")
            .agg(F.count_distinct(F.struct(*DOCUMENT)).alias("documents"),
                 F.min(F.struct(*DOCUMENT, "position")).alias("first")))


def keep_bitmaps(docs: DataFrame, min_documents: int = 2, min_chars: int = 1, keep_first: bool = False) -> DataFrame:
    """Which lines of ``docs`` (``doc_id``, ``text``) stay when repeated lines go.

    A line goes if its key has at least ``min_chars`` characters and is found in
    at least ``min_documents`` documents; with ``keep_first`` its first
    occurrence, by document id and position, stays. Rows with equal id and text
    are one document.

    Returns ``doc_id``, ``text_hash`` and ``keep`` for documents that lose a
    line: ``keep`` lists words of 64 lines as (``word``, ``bits``), in order; a
    set bit stays, and so does every line of a word that is not listed. A null
    text is empty, null ids come first. An empty table gives no rows.
    """
    hashes = stored(docs.select("doc_id", F.xxhash64(_body()).alias("text_hash"), _line_hashes(min_chars).alias("lines")))
    lines = hashes.select(*DOCUMENT, F.posexplode("lines").alias("position", "line")).filter("line IS NOT NULL")

    # Any line outside this table fills less than a quarter of an average partition.
    frequent = stored(_most_frequent(lines, 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    counted = lines.join(F.broadcast(frequent), "line")

    order = [*DOCUMENT, "position"]
    sorted_lines = (lines.join(F.broadcast(frequent), "line", "left_anti")
                    .repartitionByRange("line").sortWithinPartitions("line", *order))
    stream = Window.partitionBy("line").orderBy(*order)
    same = F.lag(F.struct(*DOCUMENT)).over(stream).eqNullSafe(F.struct(*DOCUMENT))
    streamed = (sorted_lines.withColumn("new", (~same).cast("int"))
                .withColumn("first", F.first(F.struct(*order)).over(stream))
                .withColumn("documents", F.sum("new").over(Window.partitionBy("line"))))

    found = counted.select(*order, "documents", "first").unionByName(streamed.select(*order, "documents", "first"))
    gone = found.filter(F.col("documents") >= min_documents)
    if keep_first:
        gone = gone.filter(F.struct(*order) != F.col("first"))
    words = (gone.groupBy(*DOCUMENT, F.floor(F.col("position") / 64).cast("int").alias("word"))
             .agg(F.bitwise_not(F.bit_or(F.expr("shiftleft(1L, position % 64)"))).alias("bits")))
    return words.groupBy(*DOCUMENT).agg(F.sort_array(F.collect_list(F.struct("word", "bits"))).alias("keep"))


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Add ``n_lines``, ``n_dropped`` and ``kept_text`` to every row of ``docs``.

    Lines that stay are joined by line feeds, unchanged. Columns of these names
    in ``docs`` are replaced.
    """
    marks = bitmaps.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.col("keep").alias("_keep"))
    rows = docs.withColumn("_text_hash", F.xxhash64(_body()))
    rows = rows.join(marks, F.col("_text_hash").eqNullSafe(F.col("_hash")) & F.col("doc_id").eqNullSafe(F.col("_id")), "left")

    # The listed words with all-ones words in the gaps, so that a line finds its bit by position.
    full = F.flatten(F.transform("_keep", lambda x, i: F.concat(
        F.array_repeat(F.lit(-1).cast("long"),
                       (x["word"] - F.coalesce(F.get("_keep", i - 1)["word"], F.lit(-1)) - 1).cast("int")),
        F.array(x["bits"]))))
    rows = rows.withColumn("_words", full).withColumn("_lines", F.split(_body(), "\n"))
    stays = F.filter("_lines", lambda line, i: F.coalesce(
        F.getbit(F.get("_words", (i / 64).cast("int")), i % 64), F.lit(1)) == 1)
    rows = rows.withColumn("_kept", F.when(F.col("_words").isNull(), F.col("_lines")).otherwise(stays))
    return (rows.withColumn("n_lines", F.size("_lines").cast("long"))
            .withColumn("n_dropped", (F.size("_lines") - F.size("_kept")).cast("long"))
            .withColumn("kept_text", F.array_join("_kept", "\n"))
            .drop("_text_hash", "_id", "_hash", "_keep", "_words", "_lines", "_kept"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines found in ten or more of them, as counts and a digest of what stays."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    kept = apply_bitmaps(docs, keep_bitmaps(docs, min_documents=10))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
