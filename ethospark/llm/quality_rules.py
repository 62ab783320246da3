"""Quality rules: text statistics and a learned, readable decision list.

The statistics are plain column expressions over whole texts. The decision
list is learned from labelled documents by sequential covering: a rule is a
conjunction of thresholds that is grown one condition at a time on one part of
the labelled rows and pruned on the rest; rows that it covers are set aside
and the next rule is grown. The rules come out as one ordered ``CASE WHEN``
expression, so applying them needs no Python on the executors.

Learning never collects documents. Spark counts the good and bad rows for each
combination of threshold bins; the number of combinations is bounded by the
number of thresholds, whatever the size of the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ethospark.llm.tables import read, stored

SPACES = r" \t\n\x0b\f\r"
WINDOW = 8

# What the learned rules may test, as shares that do not depend on text length.
FEATURES = {
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "dup_lines_per_word": "n_dup_lines / greatest(n_words, 1)",
    "chars_per_word": "word_chars / greatest(n_words, 1)",
}


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.expr(FEATURES[self.feature])
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.6g}"


Rule = tuple[Condition, ...]


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add counts over each whole text; a null text counts as empty.

    ``n_words``: runs of characters other than ASCII white space.
    ``word_chars``: code points in words. ``n_symbols``: characters of
    ``#*$%&|<>``. ``n_dup_lines``: lines with a word that equal an earlier
    line. ``n_repeat_words``: words inside 8-word windows that occur at least
    twice in the text, the first occurrence included. Columns of these names
    in ``docs`` are replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    words = F.filter(F.split(body, f"[{SPACES}]+"), lambda w: w != "")
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike(f"[^{SPACES}]"))
    df = (docs.withColumn("_words", words).withColumn("_lines", lines)
          .withColumn("n_words", F.size("_words").cast("long"))
          .withColumn("word_chars", F.length(F.array_join("_words", "")).cast("long"))
          .withColumn("n_symbols", (F.length(body) - F.length(F.regexp_replace(body, "[#*$%&|<>]+", ""))).cast("long"))
          .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long")))
    return (_repeated_words(df).drop("_words", "_lines"))


def _repeated_words(df: DataFrame) -> DataFrame:
    """``n_repeat_words`` from ``_words``.

    Window hashes are built by doubling: pairs of words, then fours, then
    eights. Only texts whose window hashes are not all different go through
    the sort that finds where the repeated windows lie.
    """
    def joined(name: str, step: int) -> Column:
        shifted = F.slice(name, step + 1, F.greatest(F.size(name) - step, F.lit(0)))
        return F.slice(F.zip_with(name, shifted, lambda a, b: F.xxhash64(a, b)), 1,
                       F.greatest(F.size(name) - step, F.lit(0)))

    df = (df.withColumn("_h", F.transform("_words", lambda w: F.xxhash64(w)))
          .withColumn("_h", joined("_h", 1)).withColumn("_h", joined("_h", 2)).withColumn("_h", joined("_h", 4)))
    repeats = F.size(F.array_distinct("_h")) < F.size("_h")
    placed = F.sort_array(F.transform("_h", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    df = df.withColumn("_at", F.when(repeats, placed))
    df = df.withColumn("_same", F.zip_with("_at", F.slice("_at", 2, F.size("_at")),
                                           lambda a, b: F.coalesce(a["h"] == b["h"], F.lit(False))))
    either = F.zip_with("_same", F.concat(F.array(F.lit(False)), "_same"), lambda a, b: a | b)
    found = F.zip_with("_at", F.slice(either, 1, F.size("_at")), lambda a, hit: F.when(hit, a["i"]))
    df = df.withColumn("_starts", F.sort_array(F.filter(found, lambda i: i.isNotNull())))
    covered = F.zip_with("_starts", F.slice("_starts", 2, F.size("_starts")),
                         lambda a, b: F.least(F.lit(WINDOW), F.coalesce(b - a, F.lit(WINDOW))))
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda s, n: s + n)
    return (df.withColumn("n_repeat_words", F.coalesce(total, F.lit(0).cast("long")))
            .drop("_h", "_at", "_same", "_starts"))


def base_failed() -> Column:
    """Fixed floor: fewer than 20 words, or over 30 % of the words repeated in windows."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def learn_rules(stats: DataFrame, label: str = "quality", key: str = "doc_id", cuts: int = 4,
                max_rules: int = 8, max_conditions: int = 3, min_precision: float = 0.9) -> list[Rule]:
    """Learn rules for bad rows (``label`` 0) against good ones (1).

    ``cuts`` thresholds per class and feature are taken at quantiles of that
    class. A rule is kept if, by its add-one estimate on the pruning rows, at
    least ``min_precision`` of what it rejects is bad. Rows without a label are
    not used. Without both classes there is nothing to learn and the list is
    empty.
    """
    rows = stats.filter(F.col(label).isin(0, 1)).select(
        F.col(label).alias("_y"), (F.crc32(F.col(key).cast("string")) % 3 == 0).alias("_prune"),
        *[F.expr(v).alias(k) for k, v in FEATURES.items()])
    shares = [(i + 0.5) / cuts for i in range(cuts)]
    quantiles = rows.groupBy("_y").agg(*[F.percentile_approx(k, shares).alias(k) for k in FEATURES]).collect()
    if len(quantiles) < 2:
        return []
    thresholds = {k: sorted({t for q in quantiles for t in q[k]}) for k in FEATURES}
    bins = [sum(((F.col(k) > t).cast("int") for t in thresholds[k]), F.lit(0)).alias(k) for k in FEATURES]
    cells = (rows.select("_y", "_prune", *bins).groupBy("_prune", *FEATURES)
             .agg(F.sum(1 - F.col("_y")).alias("bad"), F.sum("_y").alias("good")).collect())
    return _cover([c.asDict() for c in cells], thresholds, max_rules, max_conditions, min_precision)


def _cover(cells: list[dict], thresholds: dict[str, list[float]], max_rules: int,
           max_conditions: int, min_precision: float) -> list[Rule]:
    def holds(cell: dict, c: tuple[str, bool, int]) -> bool:
        feature, above, k = c
        return (cell[feature] > k) == above

    def counts(part: list[dict], rule: list) -> tuple[int, int]:
        hit = [c for c in part if all(holds(c, x) for x in rule)]
        return sum(c["bad"] for c in hit), sum(c["good"] for c in hit)

    tests = [(f, above, k) for f in thresholds for k in range(len(thresholds[f])) for above in (True, False)]
    rules: list[Rule] = []
    left = cells
    while len(rules) < max_rules:
        grow = [c for c in left if not c["_prune"]]
        held = [c for c in left if c["_prune"]] or grow
        rule: list = []
        bad, good = counts(grow, rule)
        while bad and good and len(rule) < max_conditions:
            before = log2(bad / (bad + good))
            gains = []
            for test in tests:
                b, g = counts(grow, [*rule, test])
                if b:
                    gains.append((b * (log2(b / (b + g)) - before), test, b, g))
            gain, test, b, g = max(gains, key=lambda x: x[0])
            if gain <= 0:
                break
            rule, bad, good = [*rule, test], b, g

        def worth(r: list) -> float:
            b, g = counts(held, r)
            return (b - g) / (b + g) if b + g else -1.0

        while len(rule) > 1 and worth(rule[:-1]) >= worth(rule):
            rule = rule[:-1]
        b, g = counts(held, rule)
        if not rule or b + 1 < min_precision * (b + g + 2):
            break
        tightest = [x for x in rule if not any(
            y[:2] == x[:2] and (y[2] > x[2] if x[1] else y[2] < x[2]) for y in rule)]
        rules.append(tuple(Condition(f, above, thresholds[f][k]) for f, above, k in tightest))
        left = [c for c in left if not all(holds(c, x) for x in rule)]
    return rules


def passes(rules: list[Rule]) -> Column:
    """The decision list as one ordered expression: the first rule that holds rejects."""
    verdict = F.lit(True)
    for rule in reversed(rules):
        holds = rule[0].column()
        for condition in rule[1:]:
            holds = holds & condition.column()
        verdict = F.when(holds, F.lit(False)).otherwise(verdict)
    return verdict


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics and verdict (``base_failed``, ``kept``) for every row of ``docs``."""
    stats = stored(text_statistics(docs.select("doc_id", "text")).drop("text"))
    known = labels.select("doc_id", "quality").filter(F.col("quality").isNotNull()).dropDuplicates(["doc_id"])
    rules = learn_rules(stats.join(known, "doc_id"))
    return (stats.withColumn("base_failed", base_failed())
            .withColumn("kept", ~F.col("base_failed") & passes(rules)))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are fit for training, judged by learned threshold rules."""
    return judge_quality(read(spark, folder, "documents"), read(spark, folder, "labels"))
