import hashlib
import random
import zlib

from pyspark.sql import functions as F

from ethospark.llm import chat_format, decontamination, fixity, sharding


def test_items_are_found_copied_and_edited(spark, docs_table):
    rng = random.Random(6)
    word = lambda: f"w{rng.randrange(3000)}"
    items = [[word() for _ in range(30)] for _ in range(20)]
    edited = items[3][:10] + ["other"] + items[3][11:20] + items[3][21:]
    noise = lambda n: [word() for _ in range(n)]
    docs = docs_table([(1, " ".join(noise(200) + items[0] + noise(50))), (2, ", ".join(edited).upper()),
                       (3, " ".join(noise(400))), (4, None), (5, ""), (6, " ".join(items[5][:8] + noise(60))),
                       (7, " ".join(items[1] + noise(9) + items[2]))])
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(90, None), (91, "a")],
                                  "item_id long, text string")
    for block in (20_000, 6):
        found = {(r.doc_id, r.item_id): r.similarity for r in decontamination.find_items(docs, bench, block=block).collect()}
        assert set(found) == {(1, 0), (2, 3), (7, 1), (7, 2)}
        assert found[1, 0] == 1 and found[2, 3] < 1
    assert decontamination.find_items(docs, bench.filter("false")).count() == 0
    assert decontamination.find_items(docs_table([]), bench).count() == 0


def alignment_score(item, text):
    row, best = [0] * (len(text) + 1), 0
    for word in item:
        last, row = row, [0]
        for k, other in enumerate(text):
            row.append(max(0, last[k] + (1 if word == other else -1), last[k + 1] - 1, row[k] - 1))
        best = max(best, *row)
    return best / len(item)


def test_no_edited_copy_is_passed_over(spark, docs_table):
    rng = random.Random(8)
    items = [[f"i{n}w{k}" for k in range(rng.randint(15, 60))] for n in range(300)]
    copies = []
    for n, item in enumerate(items):
        copy = []
        for k, word in enumerate(item):
            edit = rng.random() < (0.1, 0.15, 0.2)[n % 3]
            copy += [f"new{k}"] if edit and rng.random() < 0.5 else [word, f"new{k}"] if edit else [word]
        copies.append(copy)
    # A word after every third one, and a word after every second one up to the allowed score.
    copies[0] = [w for k, word in enumerate(items[0]) for w in ([word, "new"] if k % 3 == 2 else [word])]
    items[1] = items[1][:15]
    copies[1] = [w for k, word in enumerate(items[1]) for w in ([word, "new"] if k % 2 and k < 12 else [word])]
    expected = {n: alignment_score(i, c) for n, (i, c) in enumerate(zip(items, copies))}
    bench = spark.createDataFrame([(n, " ".join(i)) for n, i in enumerate(items)], "item_id long, text string")
    docs = docs_table([(n, " ".join(["before"] * 30 + c + ["after"] * 30)) for n, c in enumerate(copies)])
    found = {(r.doc_id, r.item_id): r.similarity for r in decontamination.find_items(docs, bench).collect()}
    assert found == {(n, n): s for n, s in expected.items() if s >= 0.6}
    assert len(found) > 200


def test_shards_are_equal_and_whole(docs_table):
    rng = random.Random(7)
    texts = ["é" * rng.randint(0, 400) + "\n" * rng.randint(0, 9) for _ in range(3000)] + ["same text"] * 1500 + [None] * 3
    rows = sharding.measure(docs_table(list(enumerate(texts))))
    total = sum(len((t or "").encode()) + 1 for t in texts)
    placed = sharding.shard_by_tree(rows, ["magnitude", "bytes_per_character", "lines"], total / 8).collect()
    assert sorted(r.doc_id for r in placed) == list(range(len(texts)))
    for r in placed:
        body = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32) == (len(body) + 1, zlib.crc32(body))
    for shard in range(8):
        own = [r for r in placed if r.shard == shard]
        assert abs(sum(r["size"] for r in own) - total / 8) < 0.03 * total / 8
        assert sorted(r.slot for r in own) == list(range(len(own)))
    assert len({r.shard for r in placed if texts[r.doc_id] == "same text"}) == 1
    assert sharding.shard_by_tree(rows.filter("false"), ["lines"], 10.0).count() == 0


def test_equal_texts_share_a_shard_unless_they_outweigh_it(docs_table):
    rng = random.Random(4)
    texts = [f"text {i} " + "word " * rng.randint(0, 80) for i in range(400)]
    copies = [[t] * rng.choice((2, 3, 10)) for t in texts[:40]] + [["long " * 700] * 4, ["too much " * 20] * 400]
    texts += [t for group in copies for t in group]
    target = sum(len(t) + 1 for t in texts) / 8
    placed = sharding.shard_by_tree(sharding.measure(docs_table(list(enumerate(texts)))), ["magnitude", "lines"], target).collect()
    shards = {}
    for r in placed:
        shards.setdefault(texts[r.doc_id], set()).add(r.shard)
    assert {len(t) * texts.count(t) > target for t, found in shards.items() if len(found) > 1} == {True}
    assert len(shards) == len(set(texts)) and len(placed) == len(texts)


def test_rows_without_a_key_of_their_own_are_placed_once(docs_table):
    rows = [(None, f"no key {i}") for i in range(50)] + [(7, f"text {i}") for i in range(50)] + [(None, "copy")] * 300
    measured = sharding.measure(docs_table(rows + [(i, "x" * i) for i in range(100, 150)]))
    placed = sharding.shard_by_tree(measured, ["magnitude", "lines"], 1000.0).collect()
    crc = lambda text: zlib.crc32(text.encode())
    assert sorted((r.doc_id or 0, r.text_crc32) for r in placed) == sorted(
        [(i or 0, crc(t)) for i, t in rows] + [(i, crc("x" * i)) for i in range(100, 150)])
    for shard in {r.shard for r in placed}:
        own = sorted((r.slot, r.doc_id or 0) for r in placed if r.shard == shard)
        assert [slot for slot, _ in own] == list(range(len(own))) and [i for _, i in own] == sorted(i for _, i in own)
    assert len({r.shard for r in placed if r.text_crc32 == crc("copy")}) > 1


def test_every_speaker_is_the_assistant_once(spark):
    # An invented dialogue of three people, with a repeated row and odd ones.
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi <|end|>"), (1, 2, "bob", "Yes"), (1, 2, "bob", "Yes"),
             (1, 3, "ann", None), (1, 1200, "eve", "Late"), (2, 0, None, "who"), (3, None, "ann", "")]
    rows = chat_format.rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    got = {(r.conv_id, r.part, r.speaker): r for r in rows.collect()}
    assert set(got) == {(1, part, name) for part in (0, 1) for name in ("ann", "bob", "eve")} | {(3, -1, "ann")}
    assert len(got) == rows.count()
    late = got[1, 1, "bob"]
    assert late.text == "<|system|>\nBe kind.<|end|>\n<|user name=eve|>\nLate<|end|>\n" and not late.trained
    assert got[1, 1, "eve"].text == "<|system|>\nBe kind.<|end|>\n<|assistant|>\nLate<|end|>\n"
    bob = got[1, 0, "bob"]
    assert bob.text == ("<|system|>\nBe kind.<|end|>\n<|user name=ann|>\nHi < |end|><|end|>\n"
                        "<|assistant|>\nYes<|end|>\n<|user name=ann|>\n<|end|>\n")
    assert [bob.text[s.start:s.end] for s in bob.trained] == ["Yes<|end|>\n"]
    assert [got[1, 0, "ann"].text[s.start:s.end] for s in got[1, 0, "ann"].trained] == ["Hi < |end|><|end|>\n", "<|end|>\n"]


def test_damaged_records_are_located(spark):
    # Records of two archives; the second copy is damaged on purpose.
    records = spark.range(4000).select("id", (F.col("id") % 2).alias("file"), F.repeat(F.lit("abc"), F.col("id").cast("int") % 90 + 1).alias("body"))
    records = records.union(spark.createDataFrame([(5000, 1, None)], "id long, file long, body string"))
    damaged = records.withColumn("body", F.when(F.col("id").isin(7, 3001), F.overlay("body", F.lit("X"), 1)).otherwise(F.col("body")))
    tree = lambda df: fixity.hash_tree(fixity.locate_records(df, "file", "id", "body"))
    whole = tree(records)
    found = fixity.differing(whole, tree(damaged)).collect()
    assert [r.kind for r in found] == ["changed"] * 2 and {r.archive for r in found} == {1}
    assert fixity.differing(whole, whole).count() == 0
    last = fixity.differing(whole, tree(records.filter("id <> 3998"))).collect()
    assert [(r.archive, r.kind) for r in last] == [(0, "missing")]
    assert fixity.differing(tree(records.filter("false")), whole).filter("kind = 'extra'").count() > 0


def test_damage_that_moves_later_records_is_one_finding(spark):
    # Records of two archives, damaged on purpose; some are equal.
    rows = [(i, i % 2, f"record {i} " + "x" * (i * 37 % 900)) for i in range(600)] + [(700 + i, 0, "equal") for i in range(5)]
    frame = lambda rows: spark.createDataFrame(rows, "id long, file long, body string")
    tree = lambda rows: fixity.hash_tree(fixity.locate_records(frame(rows), "file", "id", "body"))
    whole, body = tree(rows), {i: b for i, _, b in rows}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()

    def found(change, extra=()):
        damaged = [(i, f, change.get(i, b)) for i, f, b in rows if change.get(i, b) is not None] + list(extra)
        return sorted((r.archive, r.kind, r.ours, r.theirs) for r in fixity.differing(whole, tree(damaged)).collect())

    assert found({10: None}) == [(0, "missing", digest(body[10]), None)]
    assert found({10: body[10][:-1]}) == [(0, "changed", digest(body[10]), digest(body[10][:-1]))]
    assert found({}, [(11, 1, "new")]) == [(1, "extra", None, digest("new"))]
    assert found({702: None}) == [(0, "missing", digest("equal"), None)]
    several = {20: None, 100: "short", 300: body[300] + "!", 301: "y"}
    assert found(several) == sorted(
        (i % 2, "changed" if b else "missing", digest(body[i]), b and digest(b)) for i, b in several.items())
