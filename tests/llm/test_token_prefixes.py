import os

import pytest
from hypothesis import given, settings, strategies as st
from tokenizers import Tokenizer

from pixelsieve.llm.jobs import document_tokens
from pixelsieve.llm.token_prefixes import PrefixCounter, count_tokens

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(PATH), reason="needs byte_bpe_50k.json in TOKENIZER_DIR")
PARTS = st.sampled_from(["the", "The", "'re", "'", "ll", "é", "😀", "  ", " ", "\n", "\t", "\x1c", " ", "　", "12",
                         "345", "!?", "ing", "tion", "zq", "<|endoftext|>", "<|end", "́", "中文", "\x00", "_"])
TEXTS = st.one_of(st.lists(PARTS, max_size=12).map("".join), st.text(max_size=12))


@pytest.fixture(scope="module")
def counters():
    with open(PATH, encoding="utf-8") as file:
        return PrefixCounter(file.read()), Tokenizer.from_file(PATH)


@settings(max_examples=400, deadline=None)
@given(text=TEXTS)
def test_every_prefix_equals_encoding_it(counters, text):
    counter, tokenizer = counters
    exact = [len(tokenizer.encode(text[:end], add_special_tokens=False)) for end in range(len(text) + 1)]
    assert counter.count_all([text]) == exact[-1:]
    if "<|" not in text:  # a cut special token is ordinary text, whose pieces differ
        assert [counter.count_prefix(text, end) for end in range(len(text) + 1)] == exact
        for budget in {0, 1, exact[-1] // 2, exact[-1]}:
            end = counter.longest_prefix(text, budget)
            assert exact[end] <= budget


def test_documents(spark, counters):
    texts = [None, "", "Hello world, it's 2024!\n\n  And so on", "x" * 5000, " " * 3000, "<|endoftext|> a"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    result = {r.doc_id: r for r in count_tokens(rows, PATH, budget=5).collect()}
    for i, text in enumerate(texts):
        encode = lambda x: len(counters[1].encode(x, add_special_tokens=False))
        assert (result[i].n_bytes, result[i].n_tokens) == (len((text or "").encode()), encode(text or ""))
        assert (text or "").startswith(result[i].within) and encode(result[i].within) <= 5
    assert count_tokens(rows.limit(0), PATH).collect() == []


def test_job_reports_the_longest_prefix_within_the_limit(spark, counters, tmp_path):
    texts = [None, "short", "It's 12 cats, \n" * 400, "x" * 9000, "naïve 中文 " * 300]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in document_tokens(spark, str(tmp_path), PATH).collect()}
    encode = lambda x: len(counters[1].encode(x, add_special_tokens=False))
    for i, text in enumerate(x or "" for x in texts):
        row = found[i]
        assert (row.n_tokens, row.over_limit) == (encode(text), encode(text) > 1024)
        # a longer text can take fewer tokens for a while, but not for longer than a token
        fitting = [n for n in range(row.n_chars_within, min(len(text), row.n_chars_within + 130) + 1) if encode(text[:n]) <= 1024]
        assert fitting == [row.n_chars_within]
