import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ethospark.llm.bpe import Bpe, tokenize_documents


@pytest.fixture(scope="module")
def both(word_tokenizer):
    return Bpe.load(word_tokenizer), Tokenizer.from_file(word_tokenizer)


def check(both, texts):
    ours, theirs = both
    values, counts = ours.encode(texts)
    lists, at = [], 0
    for count in counts:
        lists.append(values[at:at + count].tolist())
        at += count
    expected = [theirs.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert lists == expected
    decoded = ours.decode(pa.array(lists, pa.list_(pa.int32()))).to_pylist()
    assert decoded == [theirs.decode(ids, skip_special_tokens=False) for ids in expected]


def test_odd_texts(both):
    check(both, ["it's 're 'x ''s 'str don't I'LL", None, "", " ", "aaaaaaa", "a'<|endoftext|>s <|startoftext|>Hi",
                 "ΑΣ ΣΑΣ İ é Å ½ Ⅷ 12345 一二三 😀😀", "'", "s", "'", "re", "x_y__z--..!!", "ab" * 3000, "a" * 4999])


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(st.sampled_from("'stmdrvel ALÉéßΣσ½0_-<|>\n\t́日😀"), max_size=30), min_size=1, max_size=8))
def test_equals_the_library(both, texts):
    check(both, texts)


def test_documents(docs_table, both):
    rows = tokenize_documents(docs_table([(1, None), (2, "Hello, world"), (3, "Hello, world")]), both[0]).collect()
    by_id = {r.doc_id: r for r in rows}
    assert [by_id[i].n_tokens for i in (1, 2, 3)] == [0, 3, 3]
    assert by_id[2][1:] == by_id[3][1:]
