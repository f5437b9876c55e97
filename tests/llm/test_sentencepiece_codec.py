"""Parity with the SentencePiece library and exact round trips."""

import os
import struct

import pyarrow as pa
import pytest
import sentencepiece

from visitflow.llm import jobs
from visitflow.llm.sentencepiece_codec import BYTE, CONTROL, NORMAL, UNIGRAM, UNKNOWN, Codec, encode_documents

ODD = ["", " ", "  a  b ", "▁x", "a▁▁b", "日本語 😀", "a\nb\t c", "<s> x </s>", "\u0000x", "<0x41>", "x" * 3000, " a ", "héllo wörld", "word " * 5000]


def message(*fields):
    """A protocol buffer message of the given (number, value) fields."""
    out = b""
    for number, value in fields:
        if isinstance(value, float):
            out += bytes([number << 3 | 5]) + struct.pack("<f", value)
        elif isinstance(value, int):
            key = number << 3
            out += (bytes([key]) if key < 128 else bytes([key & 127 | 128, key >> 7])) + bytes([value])
        else:
            size, head = len(value), bytes([number << 3 | 2])
            while size > 127:
                head, size = head + bytes([size & 127 | 128]), size >> 7
            out += head + bytes([size]) + value
    return out


def small_unigram_model():
    """A made-up unigram model with byte fallback."""
    pieces = [("<unk>", 0.0, UNKNOWN), ("<s>", 0.0, CONTROL), ("</s>", 0.0, CONTROL)]
    pieces += [(f"<0x{b:02X}>", 0.0, BYTE) for b in range(256)]
    words = ["▁", "▁the", "▁a", "b", "c", "ab", "abc", "he", "▁t", "a", "▁▁", "h", "e", "t"]
    pieces += [(w, -1.5 - 0.37 * i, NORMAL) for i, w in enumerate(words)]
    body = [(1, message((1, t.encode()), (2, s), (3, k))) for t, s, k in pieces]
    return message(*body, (2, message((3, UNIGRAM), (35, 1))), (3, message((1, b"identity"), (3, 1), (4, 0), (5, 1))))


@pytest.fixture(scope="module", params=["pairs", "unigram"])
def data(request):
    if request.param == "unigram":
        return small_unigram_model()
    with open(jobs.piece_model(), "rb") as file:
        return file.read()


def test_ids_equal_the_librarys_and_decode_to_the_text(data):
    codec = Codec(data)
    original = sentencepiece.SentencePieceProcessor(model_proto=data)
    texts = [t for t in ODD if len(data) > 100_000 or t != "<0x41>"]
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == [original.encode(t) for t in texts]
    assert codec.decode(ids).to_pylist() == [t.replace("▁", " ") for t in texts]
    assert codec.encode(pa.array([None, None], pa.string())).to_pylist() == [[], []]


def test_forgetting_words_changes_nothing(data):
    codec = Codec(data)
    expected = codec.encode(pa.array(ODD))
    codec.REMEMBERED = 0
    assert codec.encode(pa.array(ODD)).equals(expected)


def test_documents_round_trip(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    coded = encode_documents(docs, jobs.piece_model())
    assert coded.where("not lossless or n_tokens = 0 and text != ''").count() == 0
    assert coded.count() == docs.count()


def test_odd_documents(spark):
    rows = spark.createDataFrame([(1, None, "x"), (None, "", "x"), (2, "a b", None)], "doc_id int, text string, token_ids string")
    coded = encode_documents(rows, os.path.join(os.environ["TOKENIZER_DIR"], jobs.PIECE_MODEL)).collect()
    assert [(r.n_tokens, r.lossless) for r in coded] == [(0, True), (0, True), (2, True)]
    assert encode_documents(rows.limit(0), jobs.piece_model()).count() == 0
