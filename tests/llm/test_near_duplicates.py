import random
from itertools import combinations

import pytest

from ethospark.llm.components import components
from ethospark.llm.near_duplicates import near_duplicates, prefix_length, TREES


def shingles(text, n=5):
    w = (text or "").split()
    return {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if len(w) >= n else ({tuple(w)} if w else set())


def brute_force(rows):
    sets = {i: shingles(t) for i, t in rows}
    cls, links = {i: i for i in sets}, dict.fromkeys(sets, 0)
    for a, b in combinations(sorted(sets), 2):
        union = sets[a] | sets[b]
        if union and len(sets[a] & sets[b]) >= 0.8 * len(union):
            links[a] += 1
            links[b] += 1
            low, high = sorted((cls[a], cls[b]))
            cls = {k: low if v == high else v for k, v in cls.items()}
    return {i: (cls[i], links[i]) for i in sets}


def edited(rng, words, changes):
    out = list(words)
    for at in rng.sample(range(len(out)), changes):
        out[at] = f"new{rng.random()}"
    return " ".join(out)


@pytest.mark.parametrize("block", [500, 7])
def test_classes_equal_brute_force(docs_table, block):
    rng = random.Random(4)
    base = [[f"w{rng.randrange(900)}" for _ in range(120)] for _ in range(12)]
    texts = [edited(rng, base[i % 12], rng.choice([0, 0, 1, 2, 3, 8])) for i in range(150)]
    texts += [None, "", " \n", None, "one two", "one two", "one  two three", "a b c d e", "A b c d e"]
    rows = list(enumerate(texts))
    found = {r.doc_id: (r.class_id, r.links) for r in near_duplicates(docs_table(rows), block=block).collect()}
    assert found == brute_force(rows)


def test_repeated_and_null_keys(docs_table):
    one, two = (" ".join(f"{c}{i}" for i in range(60)) for c in "vw")
    rows = [(1, one), (1, one), (2, one + " end"), (3, one), (3, two), (4, two + " end"), (None, two), (None, "alone"), (5, "q"), (5, "r")]
    found = sorted((r.doc_id or 0, r.class_id or 0, r.links) for r in near_duplicates(docs_table(rows)).collect())
    assert found == [(0, 0, 0), (0, 3, 2), (1, 1, 3), (1, 1, 3), (2, 1, 3), (3, 1, 3), (3, 3, 2), (4, 3, 2), (5, 5, 0), (5, 5, 0)]


def test_empty_table(docs_table):
    assert near_duplicates(docs_table([])).collect() == []


def test_prefix_is_shortened_until_the_recall_is_reached():
    k = prefix_length(0.8, 0.999)
    assert 1 - (1 - 0.8 ** k) ** TREES >= 0.999 > 1 - (1 - 0.8 ** (k + 1)) ** TREES


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(40)]
    star = [(100, i) for i in range(101, 130)]
    found = components(spark.createDataFrame(chain + star + [(7, 7)], "a long, b long")).collect()
    assert {r.node: r.root for r in found} == {**dict.fromkeys(range(1, 41), 0), **dict.fromkeys(range(101, 130), 100)}
