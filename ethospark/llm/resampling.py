"""Quality selection by importance resampling.

Two generative models over hashed n-grams are counted: one of target texts
(documents known to be good), one of the whole raw pool. A document's log
weight is the log ratio of its probability under the two. Adding Gumbel noise
and keeping the k largest keys draws k documents without replacement in
proportion to their weights.

The features are single words and marks, and pairs of neighbours; a pair of
equal neighbours is one feature whatever the word, so that stuttering text
looks alike. Counts are smoothed towards the pool's own shares, so a bucket
with little evidence says little. The ratio is the mean over a text's features
times a fixed length, so that long and short texts of one kind weigh the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ethospark.llm.tables import read, stored
from ethospark.llm.words import MARKS, batches, find_words, mix

BUCKETS = 1 << 16
PRIOR = 30.0
LENGTH = 100.0


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and row of every n-gram feature of a run of texts."""
    words, rows, _, _ = find_words(data, offsets, classes=MARKS)
    same = rows[1:] == rows[:-1]
    pairs = mix(words[:-1] * np.uint64(3) + words[1:])[same]
    pairs[(words[1:] == words[:-1])[same]] = 1
    return ((np.concatenate([words, pairs]) & np.uint64(BUCKETS - 1)).astype(np.int64),
            np.concatenate([rows, rows[1:][same]]))


def count_features(docs: DataFrame, text: str, target: str) -> tuple[np.ndarray, np.ndarray]:
    """Feature counts of the whole pool and of the rows where ``target`` is true."""
    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pool, wanted = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for part in parts:
            chosen = part.column(1).to_numpy(zero_copy_only=False).astype(bool)
            for row, data, offsets in batches(part.column(0)):
                found, rows = features(data, offsets)
                pool += np.bincount(found, minlength=BUCKETS)
                wanted += np.bincount(found[chosen[row + rows]], minlength=BUCKETS)
        seen = np.flatnonzero(pool)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(pool[seen]), pa.array(wanted[seen])],
                                         ["bucket", "pool", "wanted"])

    sums = (docs.select(F.col(text), F.coalesce(F.col(target), F.lit(False)))
            .mapInArrow(count, "bucket long, pool long, wanted long")
            .groupBy("bucket").agg(F.sum("pool"), F.sum("wanted")).collect())
    pool, wanted = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for bucket, p, w in sums:
        pool[bucket], wanted[bucket] = p, w
    return pool, wanted


def log_ratios(pool: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Log of target over pool probability for each bucket; zero without any target text."""
    if not wanted.sum():
        return np.zeros(BUCKETS)
    expected = pool * (wanted.sum() / pool.sum())
    return np.log((wanted + PRIOR) / (expected + PRIOR))


def log_weight(ratios: np.ndarray, text: str = "text") -> Column:
    """Log importance weight of a text column; 0 for null or empty texts."""
    @F.arrow_udf("double")
    def weigh(texts: pa.Array) -> pa.Array:
        total = np.zeros(len(texts))
        for row, data, offsets in batches(texts):
            found, rows = features(data, offsets)
            n = len(offsets) - 1
            total[row:row + n] = (np.bincount(rows, ratios[found], n) * LENGTH
                                  / np.maximum(np.bincount(rows, minlength=n), 1))
        return pa.array(total)

    return weigh(F.col(text))


def gumbel(key: str, seed: int) -> Column:
    """Gumbel noise fixed by a row's key, so that a repeated task draws the same."""
    uniform = (F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return -F.log(-F.log(uniform))


def largest_from(df: DataFrame, column: str, k: int, bins: int = 1000) -> float:
    """The value from which ``column`` holds its ``k`` largest rows.

    The range that holds the k-th largest value is cut into bins again and
    again; only bin counts reach the driver.
    """
    low, high, total = df.agg(F.min(column), F.max(column), F.count(column)).first()
    if k >= total or low is None:
        return float("-inf")
    above = 0
    while high > low:
        width = (high - low) / bins
        place = F.least(F.floor((F.col(column) - low) / width), F.lit(bins - 1))
        inside = df.filter(F.col(column).between(low, high))
        counts = inside.groupBy(place.alias("bin")).agg(F.count("*").alias("n"), F.min(column).alias("least"),
                                                        F.max(column).alias("most")).orderBy(F.desc("bin")).collect()
        for row in counts:
            if above + row["n"] >= k:
                break
            above += row["n"]
        if above + row["n"] == k or (row["least"], row["most"]) == (low, high):
            return row["least"]
        low, high = row["least"], row["most"]
    return low


def resample(docs: DataFrame, target: str, text: str = "text", key: str = "doc_id",
             share: float | None = None, seed: int = 11) -> DataFrame:
    """The rows drawn from ``docs``, with ``log_weight`` added.

    ``target`` names a boolean column that marks known good rows. ``share`` of
    the rows are drawn; by default as many as look like target texts: a third of
    the target rows is kept out of the model, and all rows count that weigh at
    least what all but one in 200 of these do. Equal texts have equal weights and are drawn independently. Without any target
    row all weights are equal and every row is kept.
    """
    spared = F.col(target) & (F.pmod(F.xxhash64(key), F.lit(3)) == 0)
    ratios = log_ratios(*count_features(docs.withColumn("_fit", F.col(target) & ~spared), text, "_fit"))
    weighed = docs.withColumn("log_weight", log_weight(ratios, text))
    draw = F.col("log_weight") + gumbel(key, seed)
    keys = stored(weighed.select("log_weight", spared.alias("_spared"), draw.alias("_key")))
    if share is None:
        least = keys.filter("_spared").agg(F.percentile_approx("log_weight", 0.005, 10_000)).first()[0]
        k = keys.filter(F.col("log_weight") >= least).count() if least is not None else keys.count()
    else:
        k = round(keys.count() * share)
    return weighed.filter(draw >= largest_from(keys, "_key", k))


def mark_targets(docs: DataFrame, labels: DataFrame, most: int = 20_000) -> DataFrame:
    """Add ``is_target``: documents labelled good, at most ``most`` of them, drawn by a hash of their id."""
    good = (labels.filter("quality = 1").select("doc_id").distinct()
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).withColumn("is_target", F.lit(True)))
    return docs.drop("is_target").join(F.broadcast(good), "doc_id", "left")


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents drawn to resemble those labelled good."""
    docs = mark_targets(read(spark, folder, "documents").select("doc_id", "text"), read(spark, folder, "labels"))
    return resample(docs, "is_target").select("doc_id", "log_weight")
