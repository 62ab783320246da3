"""Language identification with a small convolutional network over bytes.

A text is cut into windows of a fixed number of bytes. Filters of several
widths slide over each window, each keeps its strongest response, and a
softmax layer turns the responses into language probabilities. A text's
prediction is the mean over its windows, weighted by how many letters each
holds, so the whole text counts and memory stays bounded for any length.

Because the input is one byte at a time, a filter of width w is w tables with
one row per byte value, and its response is a sum of w looked-up rows. All
filters share the tables; a narrow filter has zeros in the later ones.
"""

from __future__ import annotations

import random
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ethospark.llm.tables import read
from ethospark.llm.words import batches

UNKNOWN = "und"
WINDOW = 128
PAD = 256
# Fewer characters than this cannot be told from chance.
TELLING = 40
WIDTHS = (2, 3, 4)
LETTER = np.zeros(PAD + 1, bool)
LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


@dataclass
class Detector:
    """Filter tables (position, byte, filter), then the output layer."""

    languages: list[str]
    filters: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    def weights(self) -> list[np.ndarray]:
        return [self.filters, self.bias, self.out, self.out_bias]

    def responses(self, windows: np.ndarray) -> np.ndarray:
        """Response at (position, window, filter); ``windows`` is (byte, window)."""
        reach, _, count = self.filters.shape
        last = len(windows) - reach + 1
        total = np.empty((last * windows.shape[1], count), np.float32)
        part = np.empty_like(total)
        for k in range(reach):
            np.take(self.filters[k], windows[k:last + k].ravel(), 0, out=part if k else total, mode="clip")
            if k:
                total += part
        return total.reshape(last, -1, count)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        pooled = self.responses(windows).max(0) + self.bias
        return softmax(np.maximum(pooled, 0) @ self.out + self.out_bias)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def cut_windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, lengths and rows of the windows that cover a run of texts."""
    sizes = np.diff(offsets)
    counts = -(-sizes // WINDOW)
    rows = np.repeat(np.arange(len(sizes)), counts)
    order = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = offsets[rows] + order * WINDOW
    return starts, np.minimum(WINDOW, offsets[rows + 1] - starts), rows


def gather(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Windows as columns of byte values, with ``PAD`` after their end."""
    at = np.arange(WINDOW + max(WIDTHS) - 1)[:, None]
    windows = data[np.minimum(starts + at, len(data) - 1)].astype(np.intp)
    windows[at >= lengths] = PAD
    return windows


def fit(texts: list[bytes], labels: list[str], filters: int = 10, epochs: int = 12, batch: int = 64,
        rate: float = 0.01, seed: int = 3) -> Detector:
    """Train on windows of labelled text with Adam steps; ``filters`` of each width."""
    languages = sorted(set(labels))
    rng = np.random.default_rng(seed)
    total = filters * len(WIDTHS)
    model = Detector(languages, rng.normal(0, 0.1, (max(WIDTHS), PAD + 1, total)).astype(np.float32),
                     np.zeros(total, np.float32), rng.normal(0, 0.1, (total, len(languages))).astype(np.float32),
                     np.zeros(len(languages), np.float32))
    live = live_weights(filters)
    model.filters *= live
    descend(model, texts, labels, live, epochs, batch, rate, rng)
    return model


def live_weights(filters: int) -> np.ndarray:
    """Which filter weights are in use: narrow filters end early, and padding has no weight."""
    live = np.arange(max(WIDTHS))[:, None, None] < np.repeat(WIDTHS, filters)
    return live & (np.arange(PAD + 1) < PAD)[:, None]


def descend(model: Detector, texts: list[bytes], labels: list[str], live: np.ndarray, epochs: int, batch: int,
            rate: float, rng: np.random.Generator) -> int:
    """Train ``model`` in place on all windows of labelled texts; return their number."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    starts, lengths, rows = cut_windows(data, offsets)
    truth = np.searchsorted(model.languages, labels)[rows]
    params = model.weights()
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(starts))
        for at in range(0, len(order), batch):
            pick = order[at:at + batch]
            grads = _gradients(model, gather(data, starts[pick], lengths[pick]), truth[pick])
            grads[0] *= live
            step += 1
            for p, g, (m, v) in zip(params, grads, moments):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return len(starts)


def _gradients(model: Detector, windows: np.ndarray, truth: np.ndarray) -> list[np.ndarray]:
    """Cross-entropy gradients; max pooling passes them to the strongest position only."""
    responses = model.responses(windows)
    best = responses.argmax(0)
    pooled = responses.max(0) + model.bias
    active = np.maximum(pooled, 0)
    error = softmax(active @ model.out + model.out_bias)
    error[np.arange(len(truth)), truth] -= 1
    error /= len(truth)
    back = (error @ model.out.T) * (pooled > 0)
    reach, values, count = model.filters.shape
    grad = np.empty_like(model.filters)
    for k in range(reach):
        byte = windows[best + k, np.arange(len(truth))[:, None]]
        grad[k] = np.bincount((byte * count + np.arange(count)).ravel(), back.ravel(),
                              values * count).reshape(values, count)
    return [grad, back.sum(0), active.T @ error, error.sum(0)]


def predict(model: Detector, texts: pa.Array, block: int = 128) -> tuple[np.ndarray, np.ndarray]:
    """Index of the best language and its mean probability for each text."""
    best, score = np.zeros(len(texts), np.int64), np.zeros(len(texts))
    for row, data, offsets in batches(texts):
        if not len(data):
            continue
        starts, lengths, rows = cut_windows(data, offsets)
        total = np.zeros((len(offsets) - 1, len(model.languages)))
        for at in range(0, len(starts), block):
            cut = slice(at, at + block)
            windows = gather(data, starts[cut], lengths[cut])
            found = model.probabilities(windows) * (LETTER[windows].sum(0) + 1e-3)[:, None]
            for k in range(found.shape[1]):
                total[:, k] += np.bincount(rows[cut], found[:, k], len(total))
        share = total / np.maximum(total.sum(1, keepdims=True), 1e-9)
        here = slice(row, row + len(share))
        best[here], score[here] = share.argmax(1), share.max(1)
    return best, score


def meaningless(parts: list[str], seed: int = 5) -> list[str]:
    """Text in no language, as long as every second of ``parts``: shuffled, or drawn from an alphabet.

    Parts of fewer than ``TELLING`` characters are passed over.
    """
    rng = random.Random(seed)
    own = sorted(set("".join(parts)))
    encoded = string.ascii_letters + string.digits
    alphabets = [own, [c for c in own if c.isalpha()] + [" "] * 5, encoded + "+/", string.hexdigits[:16],
                 encoded + string.punctuation + " " * 8]
    found = []
    for i, part in enumerate(parts[::2]):
        if len(part) >= TELLING:
            found.append("".join(rng.sample(part, len(part)) if i % 2 else
                                 rng.choices(alphabets[i // 2 % len(alphabets)], k=len(part))))
    return found


def train_detector(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
                   per_language: int = 600, max_languages: int = 200, pieces: int = 4,
                   learn_unknown: bool = False) -> Detector | None:
    """Fit a detector on a bounded sample of labelled texts.

    At most ``max_languages`` languages, the most frequent ones, are learned,
    each from about ``per_language`` texts drawn by a hash of their key, with
    ``pieces`` windows spread over each text. Rows without a language or
    without a letter are not used; None if no row is left. With
    ``learn_unknown`` generated text in no language is learned as ``und``.
    """
    rows = labelled.filter(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}")).select(
        F.col(key).alias("_k"), F.col(lang).alias("_lang"), F.col(text).alias("_text"))
    counts = rows.groupBy("_lang").count().orderBy(F.desc("count"), "_lang").limit(max_languages)
    draw = F.pmod(F.xxhash64("_k"), F.lit(1 << 20)) * F.col("count") < F.lit(float(per_language << 20))
    length = F.length("_text")
    parts = F.array(*[F.substring("_text", F.floor(length * i / pieces).cast("int") + 1, F.lit(WINDOW))
                      for i in range(pieces)])
    sample = rows.join(counts, "_lang").filter(draw).select("_lang", F.explode(parts).alias("part")).collect()
    sample = [r for r in sample if r["part"]]
    if not sample:
        return None
    parts, names = [r["part"] for r in sample], [r["_lang"] for r in sample]
    if learn_unknown:
        made = meaningless(parts)
        parts, names = parts + made, names + [UNKNOWN] * len(made)
    return fit([p.encode() for p in parts], names)


def learn_from_all(model: Detector, labelled: DataFrame, text: str = "text", lang: str = "lang",
                   rate: float = 0.001) -> Detector:
    """Train ``model``, which knows ``und``, further on every window of every labelled text.

    Each task goes over its own texts, with text in no language made from them. The
    result is the mean of the tasks' models, weighted by their numbers of windows.
    """
    live = live_weights(model.filters.shape[2] // len(WIDTHS))

    def train(groups: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Detector(model.languages, *[p.copy() for p in model.weights()])
        seen = 0
        for number, rows in enumerate(groups):
            for at in range(0, len(rows), 256):
                part = rows.slice(at, 256)
                cut = [(t[i:i + WINDOW], name) for t, name in zip(part[0].to_pylist(), part[1].to_pylist())
                       for i in range(0, len(t), WINDOW)]
                made = meaningless([t for t, _ in cut], number + at)
                texts = [t.encode() for t in [*[t for t, _ in cut], *made]]
                names = [*[name for _, name in cut], *[UNKNOWN] * len(made)]
                seen += descend(own, texts, names, live, 1, 64, rate, np.random.default_rng(number + at))
        if seen:
            flat = np.concatenate([p.ravel() for p in own.weights()]).astype(np.float64) * seen
            yield pa.RecordBatch.from_pydict({"seen": [seen], "weights": [flat.tobytes()]})

    known = labelled.filter(F.col(lang).isin(model.languages)).select(text, lang)
    sums = known.mapInArrow(train, "seen long, weights binary").rdd.map(lambda r: (r["seen"], np.frombuffer(r["weights"])))
    add = lambda a, b: (a[0] + b[0], a[1] + b[1])
    seen, flat = sums.treeAggregate((0, 0.0), add, add)
    if not seen:
        return model
    ends = np.cumsum([p.size for p in model.weights()])[:-1]
    return Detector(model.languages, *[new.reshape(old.shape).astype(np.float32) for new, old in
                                       zip(np.split(flat / seen, ends), model.weights())])


def language(model: Detector | None, text: str = "text") -> Column:
    """``struct<lang, score>`` of a text column; ``und`` with score 0 for texts without a letter.

    A model that has learned ``und`` also gives it, with its score, to texts in no language.
    """
    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if model is None:
        return unknown

    @F.arrow_udf("lang string, score double")
    def detect(texts: pa.Array) -> pa.Array:
        best, score = predict(model, texts)
        names = pa.array(model.languages).take(pa.array(best))
        return pa.StructArray.from_arrays([names, pa.array(score)], ["lang", "score"])

    lettered = F.when(F.col(text).rlike(r"\p{L}"), F.col(text))
    return F.when(lettered.isNotNull(), detect(lettered)).otherwise(unknown)


def detect_languages(docs: DataFrame, model: Detector | None, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``lang_score``; columns of these names are replaced."""
    found = docs.withColumn("_found", language(model, text))
    return (found.withColumn("lang_pred", F.col("_found.lang")).withColumn("lang_score", F.col("_found.score"))
            .drop("_found"))


def in_some_language(docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
                     lost: float = 0.001, surest: float = 0.95) -> DataFrame:
    """The rows of ``docs`` whose text is in a language; encoded data and random characters go.

    A detector that also knows text in no language is trained on all labelled
    rows, starting from weights fitted to a few of them. How sure it must be to
    reject a text is set on all labelled rows too, so that no more than ``lost`` of
    them would go; ``surest`` is always enough, since some labels stand on encoded
    data. Texts of fewer than ``TELLING`` characters stay if they have a letter, and so do
    all others without labelled rows to learn from. A language of which no text is
    labelled may be taken for none.
    """
    lettered = docs.filter(F.col(text).rlike(r"\p{L}"))
    labelled = lettered.filter(F.col(lang).isNotNull() & (F.col(lang) != UNKNOWN))
    model = train_detector(labelled, text, lang, key, learn_unknown=True)
    if model is None:
        return lettered
    model = learn_from_all(model, labelled, text, lang)
    found = language(model, text)
    unknown = F.when((found["lang"] == UNKNOWN) & (F.length(text) >= TELLING), found["score"]).otherwise(0.0)
    # The labelled rows by score, in steps of a thousandth: at most ``lost`` of them lie above the limit.
    counts = labelled.groupBy(F.ceil(unknown * 1000).alias("step")).count().orderBy(F.desc("step")).collect()
    spare, limit = lost * sum(r["count"] for r in counts), 0.0
    for r in counts:
        spare -= r["count"]
        if spare < 0:
            limit = r["step"] / 1000
            break
    return lettered.filter(unknown <= min(max(limit, 0.5), surest))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train_detector(docs.filter(~held_out))
    return detect_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
