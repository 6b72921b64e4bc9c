"""Piece encoding against the sentencepiece library itself."""

import os
import random

import pytest
import sentencepiece

from layerhouse.llm.piece_encoding import decode_texts, encode_texts, read_model


@pytest.fixture(scope="module")
def model():
    return read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_ids_and_decoded_texts_equal_the_library(spark, model, data_root):
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    rng = random.Random(4)
    pieces = [library.id_to_piece(i).replace("▁", " ") for i in range(300, 32000)]
    texts = [None, "", " ", "a", "  a  b ", "a\r\nb\tc\n\n", "ﬁ Ａ é é", "▁x▁ y", "\x00", "<s></s><0x41>", "🙂​", "a" * 5000]
    texts += ["".join(rng.choice(pieces) for _ in range(30)) for _ in range(500)]
    texts += ["".join(rng.choice("ab <>/=.,ies\n▁é") for _ in range(40)) for _ in range(500)]
    texts += [r.text for r in spark.read.parquet(f"{data_root}/odd/documents.parquet").select("text").limit(300).collect()]
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, piece_ids string")
    got = decode_texts(encode_texts(table, model), model).orderBy("doc_id").collect()
    for row, text in zip(got, texts, strict=True):
        ids = library.encode(text or "")
        assert (row.piece_ids, row.decoded) == (ids, library.decode(ids)), repr(text)


def test_an_empty_table(spark, model):
    table = spark.createDataFrame([], "text string")
    assert decode_texts(encode_texts(table, model), model).collect() == []


def test_a_million_characters_without_a_space(spark, model):
    text = "".join(random.Random(7).choices("abcdefghij", k=1_000_000))
    row = decode_texts(encode_texts(spark.createDataFrame([(text,)], "text string"), model), model).first()
    assert row.piece_ids == sentencepiece.SentencePieceProcessor(model_proto=model).encode(text)
    assert row.decoded == text


def test_null_and_empty_arrays_between_others_decode_to_empty_texts(spark, model):
    texts = ["one two", None, "", "three"] * 100
    encoded = encode_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1), model)
    some = encoded.selectExpr("doc_id", "if(text is null, null, piece_ids) as piece_ids")
    assert [r.decoded for r in decode_texts(some, model).orderBy("doc_id").collect()] == [t or "" for t in texts]
