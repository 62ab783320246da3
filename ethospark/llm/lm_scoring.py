"""Language-model scores of texts: a hashed maximum-entropy model.

A word's probability is that of its leaf, given the words before it, times its
share within the leaf. Frequent words have leaves of their own; others share
leaves by how they end. The softmax is factored: leaves hang in a tree of
classes, and each level chooses one of 16 branches. Every choice uses hashed
features of the two words before: each alone (the farther one is a skip
feature) and both together.

The model grows with its texts. Leaves grow with the square root of the number
of distinct words. Weights are kept in parts, and a word belongs to the part of
its context, so there are as many parts as the number of tokens asks for, each
of bounded size. Gradient steps run in all parts at once, and each part then
scores the words that belong to it. A context too frequent for one part is
spread over several, never by the word to be predicted: probabilities sum to 1.

Words are matched by 64-bit hash. A bounded table of the most frequent ones
goes to every task; the counts of all others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ethospark.llm.tables import read, stored
from ethospark.llm.words import batches, find_words, mix

SIDE = 16
ENDINGS = 64
TABLE = 1 << 17
ROWS = 1 << 18
PART_TOKENS = 1 << 21
MOST_TASKS = 20_000
SMOOTH = 0.1
UNUSED = 1e-6
_ONES = np.ones(SIDE, np.float32)
END = np.uint64(0x5851F42D4C957F00)
START = np.uint64(0)


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of every token of a run of texts; each text closes with ``END``.

    The lowest six bits of a hash tell how the word ends.
    """
    hashes, rows, starts, ends = find_words(data, offsets, lower=True)
    n = len(offsets) - 1
    out, owner = np.full(len(hashes) + n, END), np.zeros(len(hashes) + n, np.int64)
    place = np.arange(len(hashes)) + rows
    if len(hashes):
        last = data[ends - 1].astype(np.int64)
        before = data[np.maximum(ends - 2, starts)].astype(np.int64)
        ending = ((last | 32) * 37 + (before | 32) * 101) % ENDINGS
        out[place], owner[place] = hashes & ~np.uint64(ENDINGS - 1) | ending.astype(np.uint64), rows
    close = np.cumsum(np.bincount(rows, minlength=n) + 1) - 1
    owner[close] = np.arange(n)
    return out, owner


def count_words(docs: DataFrame, text: str) -> DataFrame:
    """``word`` and count ``n`` of every distinct token."""
    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            found = [tokens(data, offsets)[0] for _, data, offsets in batches(part.column(0))]
            distinct, n = np.unique(np.concatenate([*found, np.zeros(0, np.uint64)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), pa.array(n)], ["word", "n"])

    return docs.select(text).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """The frequent words, sorted by hash, with counts and leaves; and the size of each leaf."""

    words: np.ndarray
    counts: np.ndarray
    leaf: np.ndarray
    sums: np.ndarray
    total: int
    distinct: int
    slots: np.ndarray | None = None

    @classmethod
    def of(cls, counts: DataFrame) -> Vocabulary:
        total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
        leaves = SIDE ** 2
        while leaves ** 2 < distinct:
            leaves *= SIDE
        top = counts.orderBy(F.desc("n"), "word").limit(TABLE).toArrow()
        words, n = top["word"].to_numpy().view(np.uint64), top["n"].to_numpy()
        leaf = shared_leaves(words, leaves)
        own = min(len(words), own_leaves(leaves))
        # All words are counted in the leaf they would share, then those with leaves of their own move out.
        kinds = leaves // 4 // ENDINGS
        place = F.col("word").bitwiseAND(ENDINGS - 1) * kinds + F.shiftright("word", 6).bitwiseAND(kinds - 1)
        sums = np.full(leaves, UNUSED)
        sums[own_leaves(leaves):] = SMOOTH
        for at, size, different in counts.groupBy(place).agg(F.sum("n"), F.count("*")).collect():
            sums[own_leaves(leaves) + at] += size + SMOOTH * different
        np.subtract.at(sums, leaf[:own], n[:own] + SMOOTH)
        leaf[:own] = np.arange(own)
        sums[:own] = n[:own] + SMOOTH
        order = np.argsort(words)
        return cls(words[order], n[order], leaf[order], np.maximum(sums, UNUSED), int(total), int(distinct))

    def find(self, words: np.ndarray) -> np.ndarray:
        """Place of each word in the table, or -1."""
        if not len(self.words):
            return np.full(len(words), -1)
        if self.slots is None:
            self.slots = np.searchsorted(self.words >> np.uint64(44), np.arange((1 << 20) + 1, dtype=np.uint64))
        slots = self.slots
        first = slots[(words >> np.uint64(44)).astype(np.int64)]
        place = np.full(len(words), -1)
        for k in range(int(np.diff(slots).max())):
            at = np.minimum(first + k, len(self.words) - 1)
            place = np.where(self.words[at] == words, at, place)
        return place

    def leaves(self, place: np.ndarray, words: np.ndarray) -> np.ndarray:
        shared = shared_leaves(words, len(self.sums))
        return np.where(place >= 0, self.leaf[place], shared) if len(self.leaf) else shared


def own_leaves(leaves: int) -> int:
    """How many of the leaves hold a single word; the last quarter is shared."""
    return leaves - leaves // 4


def shared_leaves(words: np.ndarray, leaves: int) -> np.ndarray:
    """The leaf of words without one of their own: by ending, then by hash."""
    kinds = leaves // 4 // ENDINGS
    ending = (words & np.uint64(ENDINGS - 1)).astype(np.int64)
    return own_leaves(leaves) + ending * kinds + (words >> np.uint64(6) & np.uint64(kinds - 1)).astype(np.int64)


class Weights:
    """One part's feature weights for the choices at all levels, over fixed starting shares."""

    def __init__(self, sums: np.ndarray):
        self.shares = []
        while SIDE ** len(self.shares) < len(sums):
            branches = sums.reshape(SIDE ** (len(self.shares) + 1), -1).sum(1).reshape(-1, SIDE)
            self.shares.append(np.log(branches / branches.sum(1, keepdims=True)).astype(np.float32))
        self.weights = np.zeros((ROWS, SIDE), np.float32)
        self.moved = np.ones(ROWS, np.float32)

    def choose(self, level: int, leaf: np.ndarray, features: np.ndarray) -> tuple[np.ndarray, ...]:
        """Weight rows of each feature, the branch taken, unnormalised logs of all branches, and their ``exp``."""
        below = 4 * (len(self.shares) - 1 - level)
        node, branch = leaf >> below + 4, leaf >> below & SIDE - 1
        salt = (node + SIDE ** level).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        rows = (mix(features + salt) & np.uint64(ROWS - 1)).astype(np.int64)
        score = self.shares[level][node]
        for r in rows:
            score += np.take(self.weights, r, 0)
        return rows, branch, score, np.exp(score)

    def log_probability(self, leaf: np.ndarray, features: np.ndarray, block: int = 8192) -> np.ndarray:
        """Natural log of each leaf's probability in its context."""
        out = np.zeros(len(leaf))
        for cut in range(0, len(leaf), block):
            s = slice(cut, cut + block)
            for level in range(len(self.shares)):
                _, branch, score, share = self.choose(level, leaf[s], features[:, s])
                out[s] += score[np.arange(len(branch)), branch] - np.log(share @ _ONES)
        return out

    def step(self, leaf: np.ndarray, features: np.ndarray, rate: float = 0.3) -> None:
        """One gradient step on a batch; a row moves less the more it has moved before."""
        for level in range(len(self.shares)):
            rows, branch, _, error = self.choose(level, leaf, features)
            error /= (error @ _ONES)[:, None]
            error[np.arange(len(leaf)), branch] -= 1
            # Sorted by weight row, with the token in the lower bits.
            order = np.sort((rows << 32 | np.arange(len(leaf))).ravel())
            row, at = order >> 32, order & 0xFFFFFFFF
            first = np.flatnonzero(np.append(True, row[1:] != row[:-1]))
            row, several = row[first], np.diff(first, append=len(order)) > 1
            slope = np.take(error, at[first], 0)
            # Only rows that occur more than once need a sum.
            again = np.repeat(several, np.diff(first, append=len(order)))
            if several.any():
                starts = np.flatnonzero(np.append(True, np.diff(order[again] >> 32) != 0))
                slope[several] = np.add.reduceat(np.take(error, at[again], 0), starts, 0)
            moved = np.take(self.moved, row) + (slope * slope) @ _ONES
            self.moved[row] = moved
            slope *= (rate / np.sqrt(moved))[:, None]
            self.weights[row] = np.take(self.weights, row, 0) - slope

    def train(self, leaf: np.ndarray, features: np.ndarray) -> None:
        """One pass over all tokens in random order; few tokens are taken in small steps."""
        batch = min(8192, 256 + len(leaf) // 200)
        order = np.random.default_rng(1).permutation(len(leaf))
        for cut in range(0, len(order), batch):
            pick = order[cut:cut + batch]
            self.step(leaf[pick], features[:, pick])


def hashed_features(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """The word before, the one before that, and both together."""
    return np.stack([mix(one + np.uint64(1 << 20)), mix(two + np.uint64(1 << 21)), mix(one << np.uint64(22) | two)])


def before(values: np.ndarray, rows: np.ndarray, back: int, start: int) -> np.ndarray:
    """The value ``back`` tokens earlier; ``start`` outside the text."""
    seen = np.full_like(values, start)
    inside = rows[back:] == rows[:-back]
    seen[back:][inside] = values[:-back][inside]
    return seen


def _look_up(vocabulary: Vocabulary, text: Column) -> Column:
    """Per text: its tokens as places in the table of frequent words, and the hashes of those not in it."""
    @F.arrow_udf("n_tokens long, n_known long, counts double, places array<int>, rare array<long>")
    def look_up(texts: pa.Array) -> pa.Array:
        columns, places, rare, sizes = [], [], [], []
        for _, data, offsets in batches(texts):
            words, rows = tokens(data, offsets)
            n = len(offsets) - 1
            place = vocabulary.find(words)
            known = place >= 0
            logs = np.where(known, np.log10((vocabulary.counts[place] if len(vocabulary.counts) else 0) + SMOOTH), 0)
            columns.append([np.bincount(rows, minlength=n), np.bincount(rows, known, n), np.bincount(rows, logs, n)])
            places.append(place)
            rare.append(words[~known])
            sizes.append(np.bincount(rows[~known], minlength=n))
        total = [np.concatenate([c[k] for c in columns]) for k in range(3)]

        def lists(sizes: np.ndarray, values: pa.Array) -> pa.Array:
            return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32)), values)

        return pa.StructArray.from_arrays(
            [pa.array(total[0].astype(np.int64)), pa.array(total[1].astype(np.int64)), pa.array(total[2]),
             lists(total[0], pa.array(np.concatenate(places).astype(np.int32))),
             lists(np.concatenate(sizes), pa.array(np.concatenate(rare).view(np.int64)))],
            ["n_tokens", "n_known", "counts", "places", "rare"])

    return look_up(F.coalesce(text, F.lit("")))


def context_scores(texts: DataFrame, vocabulary: Vocabulary, part_tokens: int = PART_TOKENS) -> DataFrame:
    """``_row`` and ``context``: log10 probability of each text's leaves less the words' leaf sizes.

    ``texts`` has ``_row``, ``learns``, ``places`` and ``rare``. Those that learn train the weights.
    """
    everything = texts.agg(F.coalesce(F.sum("n_tokens"), F.lit(0))).first()[0]
    parts = 1 + everything // part_tokens
    # How many pieces a word's contexts are cut into, so that none outweighs a quarter of a part.
    pieces = 4 * everything / max(1, vocabulary.total) / part_tokens
    record = "part int, run long, learns boolean, rows binary, events binary"

    def deal(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in found:
            for cut in range(0, whole.num_rows, 1 << 15):
                batch = whole.slice(cut, 1 << 15)
                ids, learns = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)
                place = batch.column(2).flatten().to_numpy().astype(np.int64)
                rows = np.repeat(np.arange(len(ids)), np.diff(batch.column(2).offsets.to_numpy()))
                words, count = np.zeros(len(place), np.uint64), np.zeros(len(place), np.int64)
                known = place >= 0
                words[known], count[known] = vocabulary.words[place[known]], vocabulary.counts[place[known]]
                words[~known] = batch.column(3).flatten().to_numpy().view(np.uint64)
                leaf = vocabulary.leaves(place, words)
                one, two = before(words, rows, 1, START), before(words, rows, 2, START)
                texts_seen = int(vocabulary.counts[vocabulary.find(np.array([END]))[0]]) if vocabulary.total else 0
                often, also = before(count, rows, 1, texts_seen), before(count, rows, 2, texts_seen)
                split = (1 + often * pieces).astype(np.uint64)
                again = (1 + np.minimum(often, also) * pieces).astype(np.uint64)
                turn = mix((ids[rows] + np.arange(len(rows)) - np.searchsorted(rows, rows)).astype(np.uint64)) % again
                part = (mix(one + mix(mix(two) % split) + turn) % np.uint64(parts)).astype(np.int64)
                event = leaf.astype(np.uint64) << np.uint64(32) | mix(one) >> np.uint64(48) << np.uint64(16) | mix(two) >> np.uint64(48)
                key = part * 2 + learns[rows]
                order = np.argsort(key, kind="stable")
                keys, first = np.unique(key[order], return_index=True)
                ends = np.append(first[1:], len(order))
                yield pa.RecordBatch.from_arrays(
                    [pa.array((keys // 2).astype(np.int32)), pa.array(np.full(len(keys), ids[0])), pa.array(keys % 2 == 1),
                     pa.array([rows[order[a:b]].astype(np.uint16).tobytes() for a, b in zip(first, ends)], pa.binary()),
                     pa.array([event[order[a:b]].tobytes() for a, b in zip(first, ends)], pa.binary())],
                    ["part", "run", "learns", "rows", "events"])

    def learn_and_score(part: pa.Table) -> pa.Table:
        part = part.sort_by([("run", "ascending"), ("learns", "ascending")])
        raw = part["events"].to_pylist()
        sizes = np.array([len(r) // 8 for r in raw])
        events = np.frombuffer(b"".join(raw), np.uint64)
        leaf = (events >> np.uint64(32)).astype(np.int64)
        low = np.uint64(0xFFFF)
        features = hashed_features(events >> np.uint64(16) & low, events & low)
        model = Weights(vocabulary.sums)
        learns = np.repeat(part["learns"].to_numpy(), sizes)
        model.train(leaf[learns], features[:, learns])
        logs = model.log_probability(leaf, features) / np.log(10) - np.log10(vocabulary.sums)[leaf]
        ends, rows, sums = np.cumsum(sizes), [], []
        for raw, end, size in zip(part["rows"].to_pylist(), ends, sizes):
            own, first = np.unique(np.frombuffer(raw, np.uint16), return_index=True)
            rows.append(own.tobytes())
            sums.append(np.add.reduceat(logs[end - size:end], first).astype(np.float32).tobytes())
        return pa.table({"run": part["run"], "rows": pa.array(rows, pa.binary()), "sums": pa.array(sums, pa.binary())})

    def add(run: pa.Table) -> pa.Table:
        rows = np.frombuffer(b"".join(run["rows"].to_pylist()), np.uint16)
        sums = np.bincount(rows, np.frombuffer(b"".join(run["sums"].to_pylist()), np.float32))
        own = np.unique(rows).astype(np.int64)
        return pa.table({"_row": own + run["run"][0].as_py(), "context": sums[own]})

    # A stated number of tasks: parts hold few bytes but much work, so they are not to be merged by size.
    return (texts.select("_row", "learns", "places", "rare").mapInArrow(deal, record)
            .repartition(min(parts, MOST_TASKS), "part").groupBy("part").applyInArrow(learn_and_score, "run long, rows binary, sums binary")
            .groupBy("run").applyInArrow(add, "_row long, context double"))


def score_texts(docs: DataFrame, training: DataFrame | Column, text: str = "text", keep_text: bool = True,
                part_tokens: int = PART_TOKENS) -> DataFrame:
    """Scores of every row of ``docs`` by a model of the texts of ``training``.

    ``training`` is a table, or a condition that picks rows of ``docs``. Adds
    ``n_tokens`` (words and one end), ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability under smoothed word
    counts) and ``score`` (under the model). Columns of these names are
    replaced; the text itself is left out unless ``keep_text``. Null texts are
    empty. Without training texts every word is unknown. A part of the model
    learns and scores about ``part_tokens`` tokens in one task. Equal texts may score
    slightly apart where their contexts are spread over several parts.
    """
    added = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    rest = F.struct(*[c for c in docs.columns if c not in added and (keep_text or c != text)])
    if isinstance(training, DataFrame):
        rows = docs.select(rest.alias("_rest"), F.col(text).alias("text"), F.lit(False).alias("learns")).unionByName(
            training.select(F.col(text).alias("text"), F.lit(True).alias("learns")), allowMissingColumns=True)
    else:
        rows = docs.select(rest.alias("_rest"), F.col(text).alias("text"), F.coalesce(training, F.lit(False)).alias("learns"))
    counts = stored(count_words(rows.filter("learns"), "text"))
    vocabulary = Vocabulary.of(counts)
    texts = stored(rows.select(F.monotonically_increasing_id().alias("_row"), "_rest", "learns",
                               _look_up(vocabulary, F.col("text")).alias("s")).select("_row", "_rest", "learns", "s.*"))
    contexts = context_scores(texts, vocabulary, part_tokens)
    texts = texts.drop("places").filter("_rest IS NOT NULL")
    rare = (texts.select("_row", F.explode("rare").alias("word")).join(counts, "word", "left").groupBy("_row")
            .agg(F.count("n").alias("_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTH)).alias("_counts")))
    logs = F.col("counts") + F.coalesce("_counts", F.lit(0.0))
    norm = float(np.log10(vocabulary.total + SMOOTH * (vocabulary.distinct + 1)))
    return texts.drop("rare").join(rare, "_row", "left").join(contexts, "_row").select(
        "_rest.*", "n_tokens", (F.col("n_known") + F.coalesce("_known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.total).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * norm).alias("base_score"), (logs + F.col("context")).alias("score"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Model scores of all documents, learned from nine tenths of them."""
    docs = read(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    scores = score_texts(docs.select("doc_id", "text"), ~held_out, keep_text=False)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
