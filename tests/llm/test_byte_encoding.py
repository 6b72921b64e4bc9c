"""Byte-level encoding against the tiktoken library."""

import hashlib
import os
import random
import struct

import pytest
import tiktoken

from layerhouse.llm.byte_encoding import SPLIT_PATTERN, ByteEncoder, decode_bytes, encode_bytes, parse_ranks, read_ranks
from layerhouse.llm.queries import byte_round_trip


def _ranks(name):
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], name))


def _library(ranks):
    return tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=parse_ranks(ranks), special_tokens={})


@pytest.mark.parametrize("name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
def test_ids_equal_the_library_and_decode_to_the_text(spark, name):
    ranks = _ranks(name)
    library = _library(ranks)
    rng = random.Random(5)
    tokens = [t.decode("utf-8", "ignore") for t in parse_ranks(ranks)]
    texts = [None, "", " ", "\n", "a  b\t\n c ", "it's they'LL", "<|endoftext|>", "\x00\x1f\x85 ", "é é 🙂​ﬁ", "१२३ abc४", "a" * 3000]
    texts += ["".join(rng.choice(tokens) for _ in range(25)) for _ in range(600)]
    texts += ["".join(rng.choice(" \n\t'sa1é-。") for _ in range(40)) for _ in range(600)]
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, byte_ids string")
    got = decode_bytes(encode_bytes(table, ranks), ranks).orderBy("doc_id").collect()
    for row, text in zip(got, texts, strict=True):
        assert row.byte_ids == library.encode_ordinary(text or ""), repr(text)
        assert bytes(row.decoded).decode() == (text or "")


def test_every_character_is_split_as_in_the_library():
    ranks = _ranks("byte_bpe_50k.tiktoken")
    library, encoder = _library(ranks), ByteEncoder(ranks, SPLIT_PATTERN)
    characters = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    for first in range(0, len(characters), 4096):
        text = "".join(f"a{c}a 1{c}1 -{c}-  {c} x" for c in characters[first : first + 4096])
        assert encoder.encode([text])[0] == struct.pack(f"<{len(ids := library.encode_ordinary(text))}i", *ids)


def test_a_million_characters_without_a_space(spark):
    ranks = _ranks("byte_bpe_50k.tiktoken")
    rng = random.Random(6)
    text = "".join(rng.choices("abcdefghij", k=1_000_000))
    table = spark.createDataFrame([(text,)], "text string")
    row = decode_bytes(encode_bytes(table, ranks), ranks).first()
    assert row.byte_ids == _library(ranks).encode_ordinary(text)
    assert bytes(row.decoded).decode() == text


def test_an_empty_table(spark):
    ranks = _ranks("byte_bpe_50k.tiktoken")
    assert decode_bytes(encode_bytes(spark.createDataFrame([], "text string"), ranks), ranks).collect() == []


def test_digests_of_odd_documents(spark, data_root):
    library = _library(_ranks("byte_bpe_50k.tiktoken"))
    folder = os.path.join(data_root, "odd")
    expected = []
    for doc_id, text in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect():
        ids = library.encode_ordinary(text or "")
        digests = (hashlib.sha256(data).hexdigest() for data in (struct.pack(f"<{len(ids)}I", *ids), (text or "").encode()))
        expected.append((doc_id, len(ids), *digests))
    assert sorted(map(tuple, byte_round_trip(spark, folder).collect())) == sorted(expected)
