"""Encoding and decoding against the ``tokenizers`` library, on odd texts and on stored documents."""

import hashlib
import os

import pytest
from hypothesis import given, settings, strategies as st
from tokenizers import Tokenizer

from conftest import data_dir
from leadmill.llm import bpe, queries

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(PATH), reason="needs a tokenizer file")

# Made up for the test: special tokens in the text, marks, ligatures, final sigma, emoji, controls.
ODD = [None, "", " ", "\n\t\r", "a", "don't STOP's", "x<|endoftext|>y <|startoftext|>", "<|endoftext|><|endoftext|>", "ΟΔΟΣ Σ σας",
       "İstanbul ı", "été", " a b　c", "😀👩‍👩‍👧", "中文字符 テスト", "a\x00b\x1cc\x1fd\x85e", "12345 6½ Ⅷ", "ﬁn", "!!!???...", "a" * 5000,
       "word " * 3000, "<|ENDOFTEXT|>", "​﻿x", "'s 's 'S"]


@pytest.fixture(scope="module")
def library():
    t = Tokenizer.from_file(PATH)
    t.no_truncation()
    t.no_padding()
    return t


def test_odd_texts_round_trip(spark, library):
    docs = spark.createDataFrame([(i, t, t) for i, t in enumerate(ODD)], "id long, text string, _text string")
    rows = bpe.decode(bpe.encode(docs, PATH), PATH).orderBy("id").collect()
    for row, text in zip(rows, ODD, strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert row.token_ids == ids, text
        assert row.decoded == library.decode(ids, skip_special_tokens=False), text
        assert row._text == text


def test_any_text_encodes_like_the_library(library):
    own = bpe.Codec(bpe.read_definition(PATH))

    @settings(max_examples=500, deadline=None)
    @given(st.text(max_size=60))
    def same(text):
        ids = list(memoryview(own.encode(text)).cast("i"))
        assert ids == library.encode(text, add_special_tokens=False).ids

    same()


def test_stored_documents(spark, library):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{data_dir('odd')}/documents.parquet").collect()}
    for row in queries.token_round_trip(spark, data_dir("odd")).collect():
        ids = library.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_empty_table(spark):
    assert bpe.encode(spark.createDataFrame([], "text string"), PATH).collect() == []
