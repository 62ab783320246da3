import hashlib
import random
from collections import defaultdict

from ethospark.llm import repeated_lines

SPACES = " \t\n\x0b\f\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def key_of(line):
    return line.strip(SPACES).translate(LOWER)


def without_repeats(rows, min_documents, min_chars=1, keep_first=False):
    """Line counts and kept text of every row, by plain Python."""
    found, first = defaultdict(set), {}
    for doc in sorted({(i is not None, i, t or "") for i, t in rows}, key=lambda d: (d[0], d[1] or 0)):
        for place, line in enumerate(doc[2].split("\n")):
            found[key_of(line)].add(doc)
            first.setdefault(key_of(line), (doc, place))
    out = []
    for i, t in rows:
        lines = (t or "").split("\n")
        stays = [line for place, line in enumerate(lines)
                 if len(key_of(line)) < min_chars or len(found[key_of(line)]) < min_documents
                 or keep_first and first[key_of(line)] == ((i is not None, i, t or ""), place)]
        out.append((i, len(lines), len(lines) - len(stays), "\n".join(stays)))
    return sorted(out, key=str)


def marked(docs, **options):
    rows = repeated_lines.apply_bitmaps(docs, repeated_lines.keep_bitmaps(docs, **options)).collect()
    return sorted(((r.doc_id, r.n_lines, r.n_dropped, r.kept_text) for r in rows), key=str)


def test_repeated_lines_go_from_every_document(docs_table):
    # Made-up lines: some shared by all, some by a few, with odd spacing and case.
    rng = random.Random(11)
    shared = [f"Shared line {n}" for n in range(40)]
    rows = []
    for i in range(400):
        lines = [rng.choice([f" {s}\t", s.upper(), s, "", "\r", f"own {i} {k}", "É" + s, "x"])
                 for k, s in enumerate(rng.choices(shared, [1 / (n + 1) ** 2 for n in range(40)], k=rng.randrange(9)))]
        rows.append((i, "\n".join(["Always here", *lines])))
    rows += [(1000, None), (1001, ""), (1002, "\n\n"), (1003, "Always here\nAlways here\n")]
    rows.append((1004, "\n".join(f"long {k}" if k % 70 else "always HERE" for k in range(5000))))
    docs = docs_table(rows)
    for options in ({"min_documents": 10}, {"min_documents": 2, "min_chars": 3}):
        assert marked(docs, **options) == without_repeats(rows, **options)
    assert marked(docs, min_documents=2, keep_first=True) == without_repeats(rows, 2, keep_first=True)


def test_repeated_rows_are_one_document_and_null_ids_come_first(docs_table):
    rows = [(5, "a\nb"), (5, "a\nb"), (None, "b\nc"), (None, "b\nc"), (5, "c\nd"), (None, None)]
    for keep_first in (False, True):
        assert marked(docs_table(rows), keep_first=keep_first) == without_repeats(rows, 2, keep_first=keep_first)
    assert marked(docs_table([])) == []
    assert marked(docs_table([(1, "a\na")])) == [(1, 2, 0, "a\na")]


def test_report_of_all_documents(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text").collect()
    expected = [(i, n, d, hashlib.sha256(t.encode()).hexdigest()) for i, n, d, t in without_repeats([tuple(r) for r in docs], 10)]
    got = [tuple(r) for r in repeated_lines.documents_without_repeated_lines(spark, sf_small).collect()]
    assert sorted(got) == sorted(expected) and sum(r[2] for r in got)
