"""Encoding, decoding and counting against the tokenizers library."""

import hashlib
import os
import random
import struct

import pytest
from tokenizers import Tokenizer

from returnlens.llm.bpe_codec import WordCodec, encode_decode
from returnlens.llm.token_counts import token_counts

PARTS = ["a", "the", "ing", "AB", "é", "é", "ΑΣ", "İ", "ß", "中文", "가", "😀", " ", "\t", "\n\n", " ", " ",
         "\x1c", "\x85", "'s", "'RE", "12", "½", "!!", "_", "<|endoftext|>", "<|startoftext|>", "﻿", "aaaa", "\x00"]


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(11)
    made = ["".join(rnd.choices(PARTS, k=rnd.randint(0, 25))) for _ in range(1500)]
    return [*made, None, "", " ", "ab" * 4000, "!" * 5000, "word " * 8000, made[0], made[0]]


def test_ids_and_decoded_texts_equal_the_library(spark, texts):
    library = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = encode_decode(docs, vocabulary("word_bpe_49k.json")).collect()
    assert len(found) == len(texts)
    for row in found:
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert (row.n_tokens, bytes(row.ids), row.decoded) == (len(ids), struct.pack(f"<{len(ids)}I", *ids), decoded)
        assert row.ids_sha256 == hashlib.sha256(row.ids).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()
    assert encode_decode(docs.limit(0), vocabulary("word_bpe_49k.json")).count() == 0


def test_counts_equal_the_library(spark, texts):
    library = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    found = token_counts(docs, vocabulary("byte_bpe_50k.json"), limit=50).collect()
    assert len(found) == len(texts)
    for row in found:
        text = texts[row.doc_id] or ""
        expected = len(library.encode(text, add_special_tokens=False).ids)
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), expected, expected > 50)


def test_a_codec_frees_what_it_remembers(texts):
    with open(vocabulary("word_bpe_49k.json"), encoding="utf-8") as file:
        codec = WordCodec(file.read())
    made = [t or "" for t in texts[:200]]
    encoded = codec.encode_batch(made)
    codec.forget()
    assert not (codec.runs or codec.words or codec.known_moves or codec.stay)
    assert codec.encode_batch(made) == encoded
