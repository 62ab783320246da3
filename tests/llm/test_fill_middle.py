import hashlib
import random
import re

from ethospark.llm import fill_middle

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def rearranged(doc_id, text, shares=fill_middle.Shares()):
    """Facts and result of one text, by plain Python over characters."""
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"{shares.seed}:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= shares.rearranged:
        return len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    spm = h[3] % 100 < shares.suffix_first
    result = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(units), "spm" if spm else "psm", len(prefix), len(middle), result


def sha(text):
    return hashlib.sha256((text or "").encode()).hexdigest()


def test_texts_are_rearranged_and_restored(docs_table):
    rng = random.Random(13)
    marks = ["word", "é", "長い", " ", "\n", "\t\r", "\x0b", "\x1c", " ", "<", "P>", "a" * 50, "😀"]
    rows = [(i, "".join(rng.choice(marks) for _ in range(rng.randrange(40)))) for i in range(600)]
    rows += [(i, " ".join(rng.choice(marks) for _ in range(20_000))) for i in range(600, 608)]
    rows += [(608 + i, "é" * 3000) for i in range(8)] + [(700, None), (701, ""), (702, "has <S> inside"), (703, "  ")]
    rows += [(5, "same id, other text"), (5, "twice"), (5, "twice"), (None, "no id at all"), (None, None), (-7, "less than none")]
    shares = fill_middle.Shares(rearranged=80, suffix_first=50)
    expected = sorted(((i, *rearranged(i, t, shares)), sha(t)) for i, t in rows if i is not None)
    for piece_bytes in (100, 1 << 16):
        pieces = fill_middle.cut_documents(docs_table(rows), shares, piece_bytes)
        assert pieces.selectExpr("max(length(piece))").first()[0] <= piece_bytes
        texts = [tuple(r) for r in fill_middle.rearranged_texts(pieces).collect()]
        assert sorted((t for t in texts if t[0] is not None), key=str) == sorted((t for t, _ in expected), key=str)
        assert sorted(t[5] for t in texts if t[0] is None) == sorted(rearranged(None, t, shares)[4] for i, t in rows if i is None)
        got = [tuple(r) for r in fill_middle.digest_results(pieces).collect()]
        assert sorted((g for g in got if g[0] is not None), key=str) == sorted(((*t[:5], sha(t[5]), old) for t, old in expected), key=str)
    assert {t[2] for t, _ in expected} == {"plain", "psm", "spm"}
    assert fill_middle.digest_results(fill_middle.cut_documents(docs_table([]))).count() == 0


def test_report_of_all_documents(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text").collect()
    expected = [(i, *(r := rearranged(i, t))[:4], sha(r[4]), sha(t)) for i, t in docs]
    got = [tuple(r) for r in fill_middle.document_fill_middle(spark, sf_small).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
