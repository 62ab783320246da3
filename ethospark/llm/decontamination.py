"""Find benchmark items in training texts, also when they were edited.

All short word n-grams of the test items are seeds and looked up in every text.
Where enough seeds of an item lie near each other, the item is aligned with the
text by Smith-Waterman over words; the score tells copies with replaced, added
or dropped words from chance. How many seeds are enough follows from the score
wanted: each edit breaks a bounded number of them, so no copy is passed over,
while a common phrase alone starts nothing in a longer item.

Test items are a query set: they are taken in blocks of bounded size, and each
block is held against all texts.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ethospark.llm.tables import read
from ethospark.llm.words import MARKS, batches, find_words, mix, ngrams

SEED = 3
FILTER_BITS = 20
NO_WORD = np.uint64(0)


def plain_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and rows of the words of a run of texts, without marks and case."""
    hashes, rows, starts, _ = find_words(data, offsets, lower=True, classes=MARKS)
    words = MARKS[data[starts]] == 2 if len(starts) else np.zeros(0, bool)
    return hashes[words], rows[words]


@dataclass
class Items:
    """Test items as rows of word hashes, filled up with ``NO_WORD``, and their seeds."""

    words: np.ndarray
    lengths: np.ndarray
    seeds: np.ndarray
    item: np.ndarray
    place: np.ndarray

    @classmethod
    def of(cls, texts: list[str]) -> Items:
        hashes, rows = [], []
        for row, data, offsets in batches(pa.array(texts, pa.string())):
            found, at = plain_words(data, offsets)
            hashes.append(found)
            rows.append(at + row)
        hashes, rows = np.concatenate(hashes), np.concatenate(rows)
        lengths = np.bincount(rows, minlength=len(texts))
        before = np.cumsum(lengths) - lengths
        words = np.full((len(texts), max(1, lengths.max())), NO_WORD)
        words[rows, np.arange(len(rows)) - before[rows]] = hashes
        seeds, first = ngrams(hashes, rows, SEED)
        order = np.argsort(seeds, kind="stable")
        first = first[order]
        return cls(words, lengths, seeds[order], rows[first], first - before[rows[first]])

    def hits(self, hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Word positions where a seed starts, and the seed's first place in ``seeds``."""
        grams, first = ngrams(hashes, rows, SEED)
        mask = np.uint64((1 << FILTER_BITS) - 1)
        present = np.zeros(1 << FILTER_BITS, bool)
        present[(self.seeds & mask).astype(np.int64)] = True
        maybe = np.flatnonzero(present[(grams & mask).astype(np.int64)])
        at = np.searchsorted(self.seeds, grams[maybe])
        found = self.seeds[np.minimum(at, len(self.seeds) - 1)] == grams[maybe]
        return first[maybe[found]], at[found]


def align(items: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best local alignment of each item with its window: score, and the word where it ends.

    A match adds 1; a replaced, added or dropped word costs 1. One item word is
    handled at a time for all pairs; gaps along the window are a running maximum.
    """
    columns = np.arange(windows.shape[1], dtype=np.int16)
    row = np.zeros((len(items), windows.shape[1] + 1), np.int16)
    best, end = np.zeros(len(items), np.int16), np.zeros(len(items), np.int64)
    for word in items.T:
        match = (windows == word[:, None]) & (word != NO_WORD)[:, None]
        step = np.maximum(row[:, :-1] + np.where(match, 1, -1).astype(np.int16), row[:, 1:] - 1)
        step = np.maximum(np.maximum.accumulate(step + columns, 1) - columns, 0)
        row[:, 1:] = step
        top = step.max(1)
        better = top > best
        best[better], end[better] = top[better], step[better].argmax(1)
    return best, end


def _places(items: Items, at: np.ndarray, rows: np.ndarray, seed: np.ndarray,
            least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, item and first word of the places where seeds leave room for a copy.

    A copy of ``n`` words that scores ``least`` has at most ``(1 - least) * n``
    edits. They shift its seeds against each other by no more than that, and
    leave at least ``(2 * least - 1) * n - 2`` of them whole.
    """
    item = items.item[seed]
    margin = np.maximum(items.lengths // 4, 2)
    # Seeds of one copy start near each other; one place covers them.
    found, hits = np.unique(np.stack([rows[at], item, (at - items.place[seed]) // margin[item]], 1), axis=0,
                            return_counts=True)
    row, item, place = found.T
    reach = -(-_edits(items.lengths[item], least) // margin[item])
    room = int(place.max(initial=0) - place.min(initial=0) + 2 * reach.max(initial=0) + 1)
    key = (row * len(items.lengths) + item) * room + place
    upto = np.append(0, np.cumsum(hits))
    near = upto[np.searchsorted(key, key + reach, "right")] - upto[np.searchsorted(key, key - reach)]
    enough = near >= (2 * least - 1) * items.lengths[item] - 2 - 1e-6
    return row[enough], item[enough], (place * margin[item])[enough]


def _edits(lengths: np.ndarray, least: float) -> np.ndarray:
    """The most edits in a copy that still scores ``least``."""
    return np.floor((1 - least) * lengths + 1e-6).astype(np.int64)


def _search(items: Items, data: np.ndarray, offsets: np.ndarray, least: float) -> tuple[np.ndarray, ...]:
    """Row, item, similarity and last word of the items found in a run of texts."""
    hashes, rows = plain_words(data, offsets)
    at, seed = items.hits(hashes, rows)
    repeats = np.searchsorted(items.seeds, items.seeds[seed], "right") - seed
    seed = np.repeat(seed, repeats) + np.arange(repeats.sum()) - np.repeat(np.cumsum(repeats) - repeats, repeats)
    row, item, first = _places(items, np.repeat(at, repeats), rows, seed, least)
    texts = np.searchsorted(rows, np.arange(len(offsets)))
    score, end = np.zeros(len(row)), np.zeros(len(row), np.int64)
    by_length = np.argsort(items.lengths[item], kind="stable")
    for cut in range(0, len(row), 512):
        pick = by_length[cut:cut + 512]
        length = int(items.lengths[item[pick]].max())
        start = first[pick] - _edits(items.lengths[item[pick]], least)
        span = start[:, None] + np.arange(length + max(length // 4, 2) + 2 * int(_edits(length, least)))
        inside = (span >= texts[row[pick], None]) & (span < texts[row[pick] + 1, None])
        windows = np.where(inside, hashes[np.clip(span, 0, len(hashes) - 1)], NO_WORD)
        best, last = align(items.words[item[pick], :length], windows)
        score[pick] = best / items.lengths[item[pick]]
        end[pick] = start + last - texts[row[pick]]
    good = score >= least
    return row[good], item[good], score[good], end[good]


def find_items(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id",
               least: float = 0.6, block: int = 20_000) -> DataFrame:
    """One row per text and item found in it: ``similarity`` and ``last_word``, the best match's end.

    ``similarity`` is the alignment score over the item's length: 1 for a copy,
    less by about two words' worth per replaced word. Null or empty texts match
    nothing, nor do items shorter than a seed (three words). An item of up to ten
    words needs three words in a row left whole. Repeated items are found once
    for each row.
    """
    spark = docs.sparkSession
    items = items.select(F.col(item).alias("item"), F.coalesce(F.col("text"), F.lit("")).alias("text"))
    blocks = max(1, -(-items.count() // block))
    dealt = F.pmod(F.xxhash64("item", "text"), F.lit(blocks))
    found = [_find_block(docs.select(F.col(key).alias("key"), F.col(text).alias("text")),
                         items.filter(dealt == i).collect(), items.schema["item"], least) for i in range(blocks)]
    result = reduce(DataFrame.unionByName, [x for x in found if x is not None] or [
        spark.createDataFrame([], docs.select(F.col(key).alias("key")).schema.add(items.schema["item"])
                              .add("similarity", "double").add("last_word", "long"))])
    return result.withColumnsRenamed({"key": key, "item": item})


def _find_block(docs: DataFrame, rows: list, kind, least: float) -> DataFrame | None:
    items = Items.of([r["text"] for r in rows]) if rows else None
    if items is None or not len(items.seeds):
        return None

    @F.arrow_udf("array<struct<place:int,similarity:double,last_word:long>>")
    def search(texts: pa.Array) -> pa.Array:
        found = [(row + r, i, s, e) for row, data, offsets in batches(texts)
                 for r, i, s, e in [_search(items, data, offsets, least)]]
        row, item, score, end = (np.concatenate([f[k] for f in found]) for k in range(4))
        order = np.lexsort((end, -score, item, row))
        row, item, score, end = row[order], item[order], score[order], end[order]
        first = np.append(True, (row[1:] != row[:-1]) | (item[1:] != item[:-1]))[:len(row)]
        counts = np.bincount(row[first], minlength=len(texts))
        values = pa.StructArray.from_arrays([pa.array(item[first].astype(np.int32)), pa.array(score[first]),
                                             pa.array(end[first])], ["place", "similarity", "last_word"])
        return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)).astype(np.int32)), values)

    names = docs.sparkSession.createDataFrame([(i, r["item"]) for i, r in enumerate(rows)],
                                              f"place int, item {kind.dataType.simpleString()}")
    return (docs.select("key", F.explode(search("text")).alias("f")).select("key", "f.*")
            .join(names, "place").select("key", "item", "similarity", "last_word"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, copied or edited."""
    return find_items(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
