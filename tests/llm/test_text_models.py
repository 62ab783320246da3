import base64
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ethospark.llm import language_id, lm_scoring, quality_rules, resampling

# Invented words of two made-up languages.
WORDS = {"aa": ["lorin", "tesh", "the", "anor", "wisk", "and"], "bb": ["qué", "zoña", "ción", "el", "mizuj", "las"]}


def prose(rng, lang, n):
    return " ".join(rng.choice(WORDS[lang]) for _ in range(n))


def test_language_of_unseen_texts(spark):
    rng = random.Random(1)
    rows = [(i, prose(rng, lang, rng.randint(5, 200)), lang) for i, lang in enumerate(["aa", "bb"] * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train_detector(docs.filter("doc_id < 80"))
    found = language_id.detect_languages(docs.filter("doc_id >= 80"), model).collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 38
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?"), (4, "el qué " * 30_000)], "doc_id long, text string")
    got = {r.doc_id: (r.lang_pred, r.lang_score) for r in language_id.detect_languages(odd, model).collect()}
    assert [got[i] for i in (1, 2, 3)] == [("und", 0.0)] * 3 and got[4][0] == "bb"


def test_no_labelled_text_gives_no_language(docs_table):
    docs = docs_table([(1, "some text")]).withColumn("lang", F.lit(None).cast("string"))
    model = language_id.train_detector(docs)
    assert model is None
    assert language_id.detect_languages(docs, model).first().lang_pred == "und"


def test_only_texts_in_a_language_stay(spark):
    rng = random.Random(9)
    texts = [(i, prose(rng, lang, rng.randint(5, 200)), lang) for i, lang in enumerate(["aa", "bb"] * 200)]
    texts += [(400, "tesh", None), (401, prose(rng, "aa", 50), None)]
    # Encoded data and random letters, made up for this test.
    junk = [base64.b64encode(rng.randbytes(200)).decode() for _ in range(20)] + [rng.randbytes(90).hex() for _ in range(20)]
    junk += ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz    ", k=300)) for _ in range(20)] + ["12 !?", "", None]
    docs = spark.createDataFrame(texts + [(500 + i, t, None) for i, t in enumerate(junk)], "doc_id long, text string, lang string")
    kept = {r.doc_id for r in language_id.in_some_language(docs).collect()}
    assert not [i for i in kept if i >= 500]
    assert len(kept) >= 400 and {400, 401} <= kept
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert language_id.in_some_language(unlabelled).count() == len(texts) + 60


def test_scores(docs_table):
    rng = random.Random(2)
    rows = [(i, prose(rng, "aa" if i % 2 else "bb", 80)) for i in range(300)] + [(900, None), (901, ""), (902, "Xyzzy  THE")]
    docs = docs_table(rows)
    found = {r.doc_id: r for r in lm_scoring.score_texts(docs, docs.filter("doc_id < 250")).collect()}

    def words(text):
        return re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower()) + ["</s>"]

    counts = Counter(w for i, t in rows if i < 250 for w in words(t))
    total, distinct = sum(counts.values()), len(counts)
    for i, text in rows:
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in words(text))
        assert found[i].base_score == pytest.approx(base)
        assert (found[i].n_tokens, found[i].train_tokens) == (len(words(text)), total)
        assert found[i].n_known == sum(counts[w] > 0 for w in words(text))
    unseen = [found[i] for i in range(250, 300)]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)


def test_probabilities_sum_to_one(docs_table):
    rng = random.Random(11)
    texts = [" ".join(f"w{int(rng.paretovariate(0.6)) % 5000}" for _ in range(60)) for _ in range(300)]
    counts = lm_scoring.count_words(docs_table(list(enumerate(texts))), "text").toPandas()
    vocabulary = lm_scoring.Vocabulary.of(docs_table([]).sparkSession.createDataFrame(counts))
    words = counts["word"].to_numpy().view(np.uint64)
    leaf = vocabulary.leaves(vocabulary.find(words), words)
    # An unknown word adds its own small count to the leaves that words share.
    shared = np.arange(len(vocabulary.sums)) >= lm_scoring.own_leaves(len(vocabulary.sums))
    assert np.bincount(leaf, counts["n"] + 0.1, len(shared)) + 0.1 * shared == pytest.approx(vocabulary.sums, abs=1e-5)
    model, context = lm_scoring.Weights(vocabulary.sums), np.random.default_rng(1).integers(0, 40, (2, len(leaf)), np.uint64)
    model.train(leaf, lm_scoring.hashed_features(*context))
    for one, two in context.T[:20]:
        features = lm_scoring.hashed_features(np.full(len(shared), one), np.full(len(shared), two))
        assert np.exp(model.log_probability(np.arange(len(shared)), features)).sum() == pytest.approx(1, abs=1e-4)


def test_words_before_are_learned_in_every_part(docs_table):
    rng = random.Random(12)
    # Each word settles the next one but one; one text repeats a single word, another holds a third of all tokens.
    chain = lambda n: " ".join(f"{a}{k % 7} {b}{k % 7}" for a, b in [rng.choice(["xy", "yx"])] for k in range(n))
    rows = [(i, chain(60)) for i in range(200)] + [(500, "same " * 9000), (501, chain(6000)), (502, None)]
    docs = docs_table(rows)
    whole, dealt = ({r.doc_id: r for r in lm_scoring.score_texts(docs, F.col("doc_id") % 4 > 0, part_tokens=size).collect()}
                    for size in (1 << 21, 3000))
    for i, text in rows:
        assert whole[i].base_score == pytest.approx(dealt[i].base_score)
        assert whole[i].n_tokens == len((text or "").split()) + 1
    for found in (whole, dealt):
        unseen = [found[i] for i in range(0, 200, 4)]
        assert sum(r.score for r in unseen) > 0.5 * sum(r.base_score for r in unseen)


def test_rows_without_a_key_of_their_own_are_scored_once(docs_table):
    docs = docs_table([(None, "a b"), (None, "a new word"), (1, "a"), (1, "b new"), (2, "a b")])
    found = lm_scoring.score_texts(docs, docs_table([(1, "a b"), (2, "a a")])).collect()
    assert sorted((r.doc_id or 0, r.text, r.n_tokens, r.n_known) for r in found) == [
        (0, "a b", 3, 3), (0, "a new word", 4, 2), (1, "a", 2, 2), (1, "b new", 3, 2), (2, "a b", 3, 3)]


def test_scores_without_training_texts(docs_table):
    row = lm_scoring.score_texts(docs_table([(1, "a b")]), docs_table([])).first()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0)


def brute_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = {}
    for i in range(len(words) - 7):
        windows.setdefault(tuple(words[i:i + 8]), []).append(i)
    repeated = {j for at in windows.values() if len(at) > 1 for i in at for j in range(i, i + 8)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated))


def test_statistics_equal_brute_force(docs_table):
    rng = random.Random(3)
    texts = [None, "", "\n \n", "a\na\n a\nb|b\x0b\x0cé😀", "x " * 9, "x " * 8, "x " * 7, "a b c d e f g h " * 2 + "i"]
    texts += ["".join(rng.choice("ab *\n") for _ in range(rng.randint(1, 300))) for _ in range(60)]
    rows = quality_rules.text_statistics(docs_table(list(enumerate(texts)))).collect()
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert {r.doc_id: tuple(r[n] for n in names) for r in rows} == {i: brute_statistics(t) for i, t in enumerate(texts)}


def test_learned_rules_reject_what_was_labelled_bad(spark, docs_table):
    rng = random.Random(4)
    # Texts full of marks are invented as the bad ones.
    rows = [(i, prose(rng, "aa", 60).replace(" ", " ### " if i % 4 == 0 else " ")) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(300)] + [(399, None)], "doc_id long, quality int")
    judged = quality_rules.judge_quality(docs_table(rows), labels).filter("not base_failed").collect()
    assert judged and all(r.kept == (r.doc_id % 4 > 0) for r in judged)
    assert quality_rules.judge_quality(docs_table([]), labels).count() == 0


def test_resampling_leaves_out_other_text(spark, docs_table):
    rng = random.Random(5)
    rows = [(i, prose(rng, "bb" if i % 5 == 0 else "aa", 80)) for i in range(500)] + [(900, None), (901, "")]
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(200)], "doc_id long, quality int")
    kept = {r.doc_id for r in resampling.resample(resampling.mark_targets(docs_table(rows), labels), "is_target").collect()}
    assert not [i for i in kept if i < 500 and i % 5 == 0]
    assert len([i for i in kept if i < 500]) >= 390
    none = labels.filter("false")
    assert resampling.resample(resampling.mark_targets(docs_table(rows), none), "is_target").count() == len(rows)


def test_kth_largest(spark):
    values = [1.0, 5.0, 5.0, 2.5, -3.0, 1e9]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    assert [resampling.largest_from(df, "v", k) for k in (1, 2, 3, 4, 5)] == [1e9, 5.0, 5.0, 2.5, 1.0]
    assert resampling.largest_from(df, "v", 6) == float("-inf")


def test_every_labelled_text_trains_the_language_filter(docs_table):
    # Made-up words. The first weights come from "aa" alone; "bb" is only in the rows gone over afterwards.
    rng = random.Random(8)
    texts = [(i, prose(rng, "aa" if i % 2 else "bb", 60), "aa" if i % 2 else "bb") for i in range(400)]
    docs = docs_table([(i, t) for i, t, _ in texts]).withColumn("lang", F.when(F.col("doc_id") % 2 == 1, "aa").otherwise("bb"))
    first = language_id.train_detector(docs.filter("doc_id < 4"), learn_unknown=True)
    whole = language_id.learn_from_all(first, docs)
    assert whole.languages == first.languages
    right = lambda model: language_id.detect_languages(docs, model).filter("lang_pred = lang").count()
    assert right(whole) > right(first) or right(whole) == len(texts)
    assert any((a != b).any() for a, b in zip(first.weights(), whole.weights()))
