import hashlib
import math
import random

import numpy as np
from pyspark.sql import functions as F

from ethospark.llm import vector_codes

TABLE = "vec_id long, embedding array<float>, label int, parts string, error string"


def coded(vectors, parts=8, entries=16, rounds=6, scale=4096):
    """Entries and errors of (id, vector) pairs, and the codebooks, comparing every part with every entry each round."""
    rows = sorted((i, [math.floor(scale * x) for x in v]) for i, v in vectors)
    width = len(rows[0][1]) // parts
    cut = [(i, [v[p * width:(p + 1) * width] for p in range(parts)]) for i, v in rows]
    books = [[list(v[p]) for _, v in cut[:entries]] for p in range(parts)]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    for step in range(rounds + 1):
        nearest = [[min((distance(v[p], e), k) for k, e in enumerate(books[p])) for p in range(parts)] for _, v in cut]
        if step == rounds:
            break
        for p in range(parts):
            for k in range(len(books[p])):
                own = [v[p] for (_, v), near in zip(cut, nearest) if near[p][1] == k]
                if own:
                    books[p][k] = [sum(x) // len(own) for x in zip(*own)]
    return [(i, bytes(k for _, k in near), sum(d for d, _ in near)) for (i, _), near in zip(cut, nearest)], books


def random_vectors(n, width, seed):
    rng = random.Random(seed)
    # Coarse steps, so that ties between entries and repeated vectors are common.
    return [(i * 3 - 50, [float(np.float32(rng.choice((-1, 0, 1)) * 0.25 + rng.randrange(4) / 64)) for _ in range(width)])
            for i in range(n)]


def test_codes_equal_a_full_search_in_every_round(spark):
    for n, width, options in ((300, 16, {}), (150, 6, {"parts": 3, "entries": 5, "rounds": 4, "scale": 10}), (7, 8, {})):
        vectors = random_vectors(n, width, n)
        odd = [(9000, None), (9001, []), (9002, [1.0] * (width - 1) + [None]), (9003, [float("nan")] * width), (9004, [float("inf")] * width)]
        rows = [(i, v, i % 3 or None, "x", "y") for i, v in vectors + odd]
        random.Random(1).shuffle(rows)
        got, books = vector_codes.fit_codes(spark.createDataFrame(rows, TABLE).repartition(5), **options)
        expected, expected_books = coded(vectors, **options)
        assert sorted((r.vec_id, bytes(r.entries), r.error) for r in got.collect()) == expected
        assert books.tolist() == expected_books


def test_only_moved_entries_change_an_assignment():
    rng = np.random.default_rng(3)
    x = rng.integers(-3, 4, (5000, 3))
    before = rng.integers(-3, 4, (9, 3))
    own, distance = vector_codes.reassign(x, np.zeros(5000, int), np.zeros(5000, int), before, np.ones(9, bool))
    moved = rng.random(9) < 0.4
    after = np.where(moved[:, None], rng.integers(-3, 4, (9, 3)), before)
    full = ((x[:, None] - after) ** 2).sum(2)
    got, near = vector_codes.reassign(x, own, distance, after, moved)
    assert (got == full.argmin(1)).all() and (near == full.min(1)).all()


def test_tables_without_usable_vectors_and_extreme_ones(spark):
    none = spark.createDataFrame([(1, None, 1, "", ""), (2, [float("nan")], None, "", "")], TABLE)
    got, books = vector_codes.fit_codes(none)
    assert got.count() == 0 and books.size == 0
    rows = [(1, [3e38] * 8, 1, "", ""), (1, [-3e38] * 8, 1, "", ""), (2, [0.5] * 8, 1, "", ""), (3, [1.0] * 5, 1, "", "")]
    got, _ = vector_codes.fit_codes(spark.createDataFrame(rows, TABLE), entries=1, rounds=1)
    assert got.filter("vec_id < 3").count() == 3 and got.agg(F.min("error")).first()[0] >= 0


def test_report_of_all_embeddings(spark, sf_small):
    rows = spark.read.parquet(f"{sf_small}/embeddings.parquet").collect()
    expected, books = coded([(r.vec_id, r.embedding) for r in rows])
    label = {r.vec_id: r.label for r in rows}
    errors = {}
    for i, _, e in expected:
        errors[label[i]] = errors.get(label[i], 0) + e
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    got = [tuple(r) for r in vector_codes.embedding_codes(spark, sf_small).collect()]
    assert sorted(got) == [(i, c.hex(), e, errors[label[i]], digest) for i, c, e in expected]
