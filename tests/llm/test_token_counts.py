import os

import pytest
from tokenizers import Tokenizer

from lakeforge.llm import token_counts as C
from lakeforge.sources import read_input

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_counts_of_odd_texts_equal_the_library(spark, monkeypatch, name):
    monkeypatch.setattr(C, "BLOCK_CHARS", 60)
    # Texts made up for the test: runs of white space of all kinds, joined words, special tokens and long ones.
    texts = ["", " ", "a", " a  b   c\n\n d \t e", "don't we'll  stop  now   x\x1c y\x85 z", "x" * 5000, "多 字 没有空格的文字。 a",
             "one <|endoftext|> two", "<|startoftext|>ab", "  lead", "trail  ", "a \n b", "\r\n a", "12 345,6 -- ...", "same same same same", None]
    tokenizer = Tokenizer.from_file(f"{TOKENIZERS}/{name}")
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)] + [(0, "", "x")], "doc_id long, text string, names string")
    got = sorted((r.doc_id, r.n_bytes, r.n_tokens) for r in C.count_tokens(docs.repartition(3), f"{TOKENIZERS}/{name}").collect())
    want = [(k, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False))) for k, t in enumerate(texts)]
    assert got == sorted([*want, want[0]])


def test_counts_of_all_documents_equal_the_library(spark, sf):
    tokenizer = Tokenizer.from_file(f"{TOKENIZERS}/byte_bpe_50k.json")
    want = {r.doc_id: len(tokenizer.encode(r.text or "", add_special_tokens=False)) for r in read_input(spark, sf, "documents").collect()}
    assert {r.doc_id: r.n_tokens for r in C.document_tokens(spark, sf).collect()} == want


def test_empty_table(spark):
    assert C.count_tokens(spark.createDataFrame([], "doc_id long, text string"), f"{TOKENIZERS}/byte_bpe_50k.json").collect() == []
