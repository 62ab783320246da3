"""Vector codes: each part of a vector becomes the index of its nearest codebook entry.

Codebooks are fitted by Lloyd's rounds over all vectors, in whole numbers, so
results are the same however the rows are spread. A part remembers its entry and
its exact distance to it. Most entries stand still after a few rounds; a part
whose entry stood still needs to be compared only with those that moved, since
every other entry was no better before. Only parts whose own entry moved look at
all entries again.

A round changes each row on its own and keeps it where it is. The rows are
cached between rounds; a lost block is made again from the table with the
codebooks of the rounds so far, which are constants of the plan.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ethospark.llm.tables import read, stored

# Whole-number components are held within this, so that squared distances fit 64 bits.
LIMIT = 1 << 28

ROUND = "vec_id long, label int, parts array<int>, entries binary, distances array<long>"


def whole_numbers(vectors: DataFrame, scale: int, parts: int) -> DataFrame:
    """Rows with a usable vector, their components as ``floor(scale * x)``.

    Dropped: null and empty vectors, and those with a null or non-finite
    component. Components beyond ``2**28`` after scaling are held there. A length
    that is no multiple of ``parts`` is filled up with zeros.
    """
    x = F.col("embedding")
    finite = F.forall(x, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)))
    number = F.transform(x, lambda v: F.greatest(F.lit(-float(LIMIT)), F.least(
        F.lit(float(LIMIT)), F.floor(v.cast("double") * scale).cast("double"))).cast("int"))
    missing = F.pmod(-F.size(x), F.lit(parts))
    return (vectors.filter(x.isNotNull() & (F.size(x) > 0) & finite)
            .select("vec_id", "label", F.concat(number, F.array_repeat(F.lit(0), missing)).alias("parts")))


def _distances(x: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distance of every row of ``x`` to every entry."""
    out = np.empty((len(x), len(entries)), np.int64)
    for k, entry in enumerate(entries):
        gap = x - entry
        out[:, k] = np.einsum("ij,ij->i", gap, gap)
    return out


def reassign(x: np.ndarray, own: np.ndarray, distance: np.ndarray, entries: np.ndarray, moved: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of each row of ``x`` and its distance, the lower index on ties.

    ``own`` and ``distance`` hold for the entries before; ``moved`` tells which
    have changed since.
    """
    own, distance = own.copy(), distance.copy()
    again = np.flatnonzero(moved[own])
    still = np.flatnonzero(~moved[own])
    if len(again):
        found = _distances(x[again], entries)
        own[again] = found.argmin(1)
        distance[again] = found[np.arange(len(again)), own[again]]
    index = np.flatnonzero(moved)
    if len(still) and len(index):
        found = _distances(x[still], entries[index])
        best = found.argmin(1)
        near, other = found[np.arange(len(still)), best], index[best]
        better = (near < distance[still]) | ((near == distance[still]) & (other < own[still]))
        own[still[better]], distance[still[better]] = other[better], near[better]
    return own, distance


def _assign(rows: DataFrame, books: np.ndarray, moved: np.ndarray) -> DataFrame:
    """Bring every row's entries and distances up to date with the codebooks ``books`` (part, entry, position)."""
    count, _, width = books.shape

    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            x = np.asarray(batch.column("parts").flatten()).reshape(n, count, width).astype(np.int64)
            own = np.frombuffer(b"".join(batch.column("entries").to_pylist()), np.uint8).reshape(n, count).astype(np.int64)
            distances = np.array(batch.column("distances").flatten()).reshape(n, count)
            for p in range(count):
                own[:, p], distances[:, p] = reassign(x[:, p], own[:, p], distances[:, p], books[p], moved[p])
            codes = own.astype(np.uint8)
            yield pa.record_batch(
                [batch.column("vec_id"), batch.column("label"), batch.column("parts"),
                 pa.array([row.tobytes() for row in codes], pa.binary()),
                 pa.ListArray.from_arrays(np.arange(0, n * count + 1, count, dtype=np.int32), distances.ravel())],
                ["vec_id", "label", "parts", "entries", "distances"])

    return rows.mapInArrow(update, ROUND)


def _means(rows: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks with every used entry at the floor of its parts' mean."""
    count, size, width = books.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, used = np.zeros((count, size, width), np.int64), np.zeros((count, size), np.int64)
        for batch in batches:
            x = np.asarray(batch.column("parts").flatten()).reshape(-1, count, width).astype(np.int64)
            own = np.frombuffer(b"".join(batch.column("entries").to_pylist()), np.uint8).reshape(-1, count)
            for p in range(count):
                np.add.at(total[p], own[:, p], x[:, p])
                used[p] += np.bincount(own[:, p], minlength=size)
        p, k = np.nonzero(used)
        yield pa.record_batch([pa.array(p), pa.array(k), pa.array(used[p, k]), pa.array(list(total[p, k]), pa.list_(pa.int64()))],
                              ["part", "entry", "used", "total"])

    each = (rows.select("parts", "entries").mapInArrow(sums, "part long, entry long, used long, total array<long>")
            .select("part", "entry", "used", F.posexplode("total").alias("position", "total")))
    table = (each.groupBy("part", "entry", "position")
             .agg(F.sum("used").alias("used"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total")))
    books = books.copy()
    for r in table.collect():
        books[r["part"], r["entry"], r["position"]] = int(r["total"]) // r["used"]
    return books


def fit_codes(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096) -> tuple[DataFrame, np.ndarray]:
    """Codes of all usable ``vectors`` (``vec_id``, ``label``, ``embedding``) and the codebooks behind them.

    The codebooks start as the parts of the ``entries`` rows with the smallest
    ids (equal ids by their components), or of all rows if there are fewer;
    ``entries`` is 256 at most. Each round assigns every part to its nearest
    entry and moves the entries that are used to the floor of their parts' mean.
    The last codebooks are assigned once more.

    Returns rows of ``vec_id``, ``label``, ``entries`` (a byte per part) and
    ``error`` (squared distances over all parts), and the codebooks as an array
    by part, entry and position. All vectors should have one length; those that
    differ from the most common one are left out. Without usable vectors there are no rows and no entries.
    """
    rows = whole_numbers(vectors, scale, parts)
    lengths = rows.groupBy(F.size("parts").alias("length")).count().orderBy(F.desc("count"), "length").first()
    empty = rows.sparkSession.createDataFrame([], "vec_id long, label int, entries binary, error long")
    if lengths is None:
        return empty, np.zeros((parts, 0, 0), np.int64)
    rows = rows.filter(F.size("parts") == lengths["length"])
    first = rows.select("vec_id", "parts").orderBy("vec_id", "parts").limit(entries).collect()
    books = np.array([r["parts"] for r in first], np.int64).reshape(len(first), parts, -1).swapaxes(0, 1)

    moved = np.ones(books.shape[:2], bool)
    rows = rows.select("vec_id", "label", "parts", F.lit(bytes(parts)).alias("entries"),
                       F.array_repeat(F.lit(0).cast("long"), parts).alias("distances"))
    cached = []
    for _ in range(rounds):
        rows = _assign(rows, books, moved).persist(StorageLevel.MEMORY_AND_DISK)
        cached.append(rows)
        means = _means(rows, books)
        moved, books = (means != books).any(2), means
        for old in cached[:-1]:
            old.unpersist()
    error = F.aggregate("distances", F.lit(0).cast("long"), lambda a, b: a + b)
    coded = stored(_assign(rows, books, moved).select("vec_id", "label", "entries", error.alias("error")))
    for old in cached:
        old.unpersist()
    return coded, books


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """All usable embeddings as codes of eight parts, with the error of each and of all vectors with its label."""
    coded, books = fit_codes(read(spark, folder, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return (coded.join(by_label, F.col("label").eqNullSafe(F.col("_label")))
            .select("vec_id", F.lower(F.hex("entries")).alias("code"), "error", "label_error",
                    F.lit(digest).alias("codebooks_sha256")))
