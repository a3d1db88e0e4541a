"""Byte-level BPE against the tiktoken library."""

import os
import random

import numpy as np
import pytest

from threadsense.llm import byte_bpe

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def library():
    import tiktoken
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(RANKS), special_tokens={})


def odd_texts():
    # Made-up texts: random mixtures of scripts, signs and white space, a few very long runs, and every kind of white space.
    pick = random.Random(5)
    marks = ["the", " der", "ción", "é", "漢字", "😀", "'s", "'LL", "\n", "\t", "  ", "\x1c", "\x85", " ", "​", "　", "42", "٣", "½", "--", "<|endoftext|>", "Σ", "á", "\x00"]
    mixed = ["".join(pick.choices(marks, k=pick.randint(1, 60))) for _ in range(150)]
    return [None, "", " ", "\n\n  x", "a" * 20000, "ab " * 5000, " " * 3000 + "x", "same text", "same text", *mixed]


def test_merging_follows_the_ranks(library):
    ranks = byte_bpe.read_ranks(RANKS)
    for text in odd_texts():
        for word in byte_bpe.regex.findall(byte_bpe.SPLIT_PATTERN, text or ""):
            assert byte_bpe.merge(word.encode(), ranks) == library.encode_ordinary(word)


@pytest.mark.parametrize("block_bytes", [1, 1 << 24])
def test_round_trip_equals_the_library(spark, library, block_bytes):
    texts = odd_texts()
    rows = [(k if k != 3 else None, text, "x", k, "y") for k, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, word string, block long, token_ids string")
    got = byte_bpe.decode(byte_bpe.encode(docs.unionAll(docs.where("doc_id = 7")), RANKS, block_bytes=block_bytes), RANKS)
    assert got.columns == ["doc_id", "decoded"]
    assert sorted((str(r.doc_id), bytes(r.decoded)) for r in got.collect()) == sorted(
        [(str(row[0]), (row[1] or "").encode()) for row in rows] + [("7", b"same text")])
    for r in byte_bpe.encode(docs, RANKS, decoded=True).where("doc_id is not null").collect():
        assert r.decoded == (texts[r.doc_id] or "").encode()
        assert np.frombuffer(r.token_ids, "<u4").tolist() == library.encode_ordinary(texts[r.doc_id] or "")


def test_an_empty_table_stays_empty(spark):
    docs = spark.createDataFrame([], "doc_id string, text string")
    assert byte_bpe.decode(byte_bpe.encode(docs, RANKS), RANKS).collect() == []


def test_every_character_splits_as_in_the_library(library):
    characters = [chr(c) for c in range(0x30000) if not 0xD800 <= c < 0xE000]
    ranks, apart = byte_bpe.read_ranks(RANKS), []
    for c in characters:
        text = f"a{c} {c}1"
        mine = [t for word in byte_bpe.regex.findall(byte_bpe.SPLIT_PATTERN, text) for t in byte_bpe.merge(word.encode(), ranks)]
        if mine != library.encode_ordinary(text):
            apart.append(c)
    assert not apart, (len(apart), apart[:20])


def test_texts_are_split_once(spark):
    coded = byte_bpe.encode(spark.createDataFrame([(1, "some text")], "doc_id long, text string"), RANKS)
    coded.collect()
    assert "ReusedExchange" in coded._jdf.queryExecution().executedPlan().toString()
