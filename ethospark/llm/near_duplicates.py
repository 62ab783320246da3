"""Near-duplicate classes of texts: a similarity join on word shingles.

Two texts are linked if the Jaccard similarity of their sets of five-word
shingles is at least 0.8. Classes are the connected components of the links.

1. Texts with the same shingle set are one *set* from here on, so thousands of
   copies cost as much as one.
2. An LSH forest proposes candidates. A set has one label per tree, a row of
   min-hashes. Sets that share a prefix of a label lie under one node of that
   tree. Prefixes are shortened from the full label until two texts at the
   threshold meet in some tree with the target recall.
3. Sets under one node are compared by their signatures; those that may be
   alike form families.
4. Within families every two sets are compared exactly.

Large nodes and families are dealt out as pairs of bounded blocks. Their tasks
return one row per member, never one per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ethospark.llm.components import components, in_block_pairs, whole_runs
from ethospark.llm.tables import read, stored
from ethospark.llm.words import batches, find_words, mix, ngrams

TREES, DEPTH = 16, 6
RECALL = 0.999
_ID_BITS = 44


def prefix_length(threshold: float, recall: float = RECALL) -> int:
    """The longest label prefix by which texts at the threshold meet in some tree often enough."""
    length = DEPTH
    while length > 1 and 1 - (1 - threshold ** length) ** TREES < recall:
        length -= 1
    return length


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text of a run, as 44-bit numbers, and how many each text has.

    A text of fewer words than a shingle has all of them as its only shingle.
    """
    hashes, rows, _, _ = find_words(data, offsets)
    n = len(offsets) - 1
    found, first = ngrams(hashes, rows, words)
    at = rows[first]
    counts = np.bincount(rows, minlength=n)
    short = np.flatnonzero((counts > 0) & (counts < words))
    if len(short):
        starts = np.searchsorted(rows, short)
        whole = hashes[starts]
        for k in range(1, words):
            more = counts[short] > k
            whole[more] = mix(whole[more] * np.uint64(5) + hashes[starts[more] + k])
        found, at = np.concatenate([found, whole]), np.concatenate([at, short])
    keys = np.sort((at.astype(np.uint64) << np.uint64(_ID_BITS)) | (found >> np.uint64(64 - _ID_BITS)))
    keys = keys[np.append(True, keys[1:] != keys[:-1])[:len(keys)]]
    return keys & np.uint64((1 << _ID_BITS) - 1), np.bincount((keys >> np.uint64(_ID_BITS)).astype(np.int64), minlength=n)


def _multipliers() -> np.ndarray:
    return np.random.default_rng(5).integers(0, 1 << 31, TREES * DEPTH, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def signatures(docs: DataFrame, key: str, text: str, words: int, prefix: int) -> DataFrame:
    """Per text: its hash, number of shingles, hash of the set, tree nodes and a byte of each min-hash."""
    multipliers = _multipliers()

    @F.arrow_udf("size int, set_hash long, nodes array<long>, signature binary")
    def sign(texts: pa.Array) -> pa.Array:
        sizes, sums, nodes, marks = [], [], [], []
        for _, data, offsets in batches(texts):
            shingles, counts = shingle_sets(data, offsets, words)
            some = counts > 0
            starts = (np.cumsum(counts) - counts)[some]
            least = np.zeros((len(counts), len(multipliers)), np.uint32)
            total = np.zeros(len(counts), np.uint64)
            if len(starts):
                narrow = (mix(shingles) >> np.uint64(32)).astype(np.uint32)
                for k, m in enumerate(multipliers):
                    least[some, k] = np.minimum.reduceat(narrow * m, starts)
                total[some] = np.add.reduceat(mix(shingles + np.uint64(1)), starts)
            labels = least.reshape(-1, TREES, DEPTH)
            node = np.arange(TREES, dtype=np.uint64) + np.zeros((len(counts), 1), np.uint64)
            for k in range(prefix):
                node = mix(node * np.uint64(7) + labels[:, :, k])
            sizes.append(counts)
            sums.append(total)
            nodes.append(node)
            marks.append((least >> np.uint32(24)).astype(np.uint8))
        width = len(multipliers)
        n = len(texts)
        flat = pa.array(np.concatenate(nodes).ravel().view(np.int64))
        raw = pa.py_buffer(np.concatenate(marks).tobytes())
        ends = pa.array(np.arange(n + 1, dtype=np.int32) * width)
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate(sizes).astype(np.int32)), pa.array(np.concatenate(sums).view(np.int64)),
             pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * TREES), flat),
             pa.Array.from_buffers(pa.binary(), n, [None, ends.buffers()[1], raw])],
            ["size", "set_hash", "nodes", "signature"])

    signed = sign(F.coalesce(F.col(text), F.lit(""))).alias("s")
    return docs.select(F.col(key).alias("id"), F.xxhash64(text).alias("text_hash"), signed).select("id", "text_hash", "s.*")


def _alike(parts: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """One edge per member that connects sets of a tree node whose signatures agree in a share of ``least``."""
    for table, _ in whole_runs(parts, ["node", "first", "second"]):
        ids = table["set"].to_numpy()
        width = len(table["signature"][0].as_py())
        marks = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint8).reshape(-1, width)
        run = np.cumsum(np.append(0, np.any([np.diff(table[k].to_numpy()) != 0 for k in ("node", "first", "second")], 0)))
        root, step = np.arange(len(ids)), 1
        while len(at := np.flatnonzero(run[step:] == run[:-step])):
            at = at[root[at] != root[at + step]]
            at = at[(marks[at] == marks[at + step]).mean(1) >= least]
            while len(at):
                ends = np.sort([root[at], root[at + step]], 0)
                np.minimum.at(root, ends[1], ends[0])
                while (root[root] != root).any():
                    root = root[root]
                at = at[root[at] != root[at + step]]
            step += 1
        joined = np.flatnonzero(root != np.arange(len(ids)))
        yield pa.RecordBatch.from_arrays([pa.array(ids[joined]), pa.array(ids[root[joined]])], ["a", "b"])


def _links(parts: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    """Exact comparison of all members of each family block pair.

    Returns per member how many texts it is linked to, and the least member
    that it is connected with.
    """
    for table, bounds in whole_runs(parts, ["root", "first", "second"]):
        ids, copies = table["set"].to_numpy(), table["copies"].to_numpy()
        blocks, same = table["block"].to_numpy(), table["first"].to_numpy() == table["second"].to_numpy()
        shingles = table["shingles"].combine_chunks()
        values = shingles.flatten().to_numpy()
        ends = np.append(0, np.cumsum(shingles.value_lengths().to_numpy()))
        links, least = np.zeros(len(ids), np.int64), ids.copy()
        for a, b in zip(bounds[:-1], bounds[1:]):
            linked = similar(values[ends[a]:ends[b]], np.diff(ends[a:b + 1]), threshold)
            links[a:b] = (linked & (same[a] | (blocks[a:b, None] != blocks[a:b]))) @ copies[a:b]
            linked |= np.eye(b - a, dtype=bool)
            label, last = ids[a:b], None
            while last is None or (label != last).any():
                last, label = label, np.where(linked, label, np.iinfo(np.int64).max).min(1)
            least[a:b] = label
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(links), pa.array(least)], ["set", "links", "least"])


def similar(values: np.ndarray, sizes: np.ndarray, threshold: float, columns: int = 4096) -> np.ndarray:
    """Which two of several sets, given one after the other, have the similarity; not a set with itself."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    _, which, counts = np.unique(values, return_inverse=True, return_counts=True)
    shared = counts > 1
    place = (np.cumsum(shared) - 1)[which]
    keep = shared[which]
    owner, place = owner[keep], place[keep]
    common = np.zeros((len(sizes), len(sizes)), np.float32)
    for start in range(0, int(shared.sum()), columns):
        here = (place >= start) & (place < start + columns)
        held = np.zeros((len(sizes), min(columns, int(shared.sum()) - start)), np.float32)
        held[owner[here], place[here] - start] = 1
        common += held @ held.T
    linked = common >= threshold * (sizes[:, None] + sizes - common) - 1e-6
    np.fill_diagonal(linked, False)
    return linked


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5,
                    threshold: float = 0.8, block: int = 500) -> DataFrame:
    """Per row of ``docs``: ``key``, ``class_id`` (the least key of its class) and ``links``.

    ``links`` counts the other rows whose text is linked to it, copies
    included. Null texts and texts without a word are alone. Rows with a
    repeated or null key are compared like all others; a class without any key
    has a null ``class_id``. Other columns are ignored; an empty table gives an
    empty result.
    """
    signed = stored(signatures(docs, key, text, words, prefix_length(threshold)))
    sets = stored(signed.filter("size > 0").groupBy("set_hash", "size")
                  .agg(F.min("id").alias("least"), F.count("*").alias("copies"),
                       F.min(F.struct("id", "text_hash", "nodes", "signature")).alias("r"))
                  .select(F.monotonically_increasing_id().alias("set"), "set_hash", "size", "copies", "least", "r.*"))

    nodes = in_block_pairs(sets.select("set", F.explode("nodes").alias("node")), "node", "set", block)
    nodes = nodes.join(sets.select("set", "signature"), "set")
    nodes = nodes.repartition("node", "first", "second").sortWithinPartitions("node", "first", "second")
    spread = (threshold * (1 - threshold) / (TREES * DEPTH)) ** 0.5
    least = threshold - 4 * spread
    near = nodes.mapInArrow(lambda parts: _alike(parts, least), "a long, b long")
    families = components(near)

    members = (families.union(families.select("root", "root").distinct()).withColumnRenamed("node", "set")
               .join(sets.select("set", "id", "text_hash", "copies"), "set"))
    body = docs.select(F.col(key).alias("_id"), F.xxhash64(text).alias("_hash"), F.col(text).alias("_text"))
    texts = (body.join(members, (F.col("_hash") == F.col("text_hash")) & F.col("_id").eqNullSafe(F.col("id")))
             .dropDuplicates(["set"]))

    @F.arrow_udf("array<long>")
    def shingle(column: pa.Array) -> pa.Array:
        found = [shingle_sets(data, offsets, words) for _, data, offsets in batches(column)]
        ends = np.append(0, np.cumsum(np.concatenate([c for _, c in found]))).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([s for s, _ in found]).astype(np.int64)))

    pairs = in_block_pairs(texts.select("set", "root", "copies", shingle("_text").alias("shingles")), "root", "set", block)
    links = stored(pairs.mapInArrow(lambda parts: _links(parts, threshold), "set long, links long, least long"))
    classes = components(links.select(F.col("set").alias("a"), F.col("least").alias("b")))

    totals = links.groupBy("set").agg(F.sum("links").alias("links"))
    joined = (sets.select("set", "set_hash", "size", "copies", "least").join(totals, "set", "left")
              .join(classes.withColumnRenamed("node", "set"), "set", "left").withColumn("root", F.coalesce("root", "set")))
    first = joined.groupBy("root").agg(F.min("least").alias("class_id"))
    placed = joined.join(first, "root").select(
        "set_hash", "size", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    return (signed.select("id", "set_hash", "size").join(placed, ["set_hash", "size"], "left")
            .select(F.col("id").alias(key), F.when(F.col("size") > 0, F.col("class_id")).otherwise(F.col("id")).alias("class_id"),
                    F.coalesce("links", F.lit(0)).alias("links")))


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document and how many others it is linked to."""
    return near_duplicates(read(spark, folder, "documents"))
