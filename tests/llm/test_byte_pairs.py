"""Ids against the tiktoken library, and exact round trips."""

import base64
import os
import random
from hashlib import sha256

import pytest
import tiktoken

from visitflow.llm import byte_pairs, jobs

# Made up for the test: odd texts, long runs and words that no vocabulary holds.
TEXTS = [
    "", " ", "Hello world, it's  12345 fine!\n\n  x", "日本語のテキスト 😀 é", "<|endoftext|> is text", "\x00\x7f ", "don't WON'T 'll",
    " " * 5000, "\n" + " " * 3001, "a" * 4001, "ÃÂ" * 700, "x" + "ÃÂ" * 700, "=-" * 900, "word " * 3000, "1" * 999,
]


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], jobs.RANKS)


@pytest.fixture(scope="module")
def original(rank_file):
    with open(rank_file, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("original", pat_str=byte_pairs.WORDS, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_the_library_and_decode_to_the_text(rank_file, original):
    draw = random.Random(4)
    alphabets = ["ab", "ÃÂa", " \n\t", "etaoin shrdlu", "абвгд漢字かな", "XyZ09.,-"]
    texts = TEXTS + ["".join(draw.choices(alphabet, k=draw.randint(1, 700))) for alphabet in alphabets for _ in range(25)]
    with open(rank_file, "rb") as file:
        pairs = byte_pairs.BytePairs(file.read())
    ids = pairs.encode(texts)
    for text, found in zip(texts, ids.to_pylist(), strict=True):
        assert found == original.encode_ordinary(text), text[:40]
    assert [t.decode() for t in pairs.decode(ids)] == texts


def test_two_million_spaces(rank_file):
    with open(rank_file, "rb") as file:
        pairs = byte_pairs.BytePairs(file.read())
    text = " " * 2_000_000
    assert pairs.decode(pairs.encode([text])) == [text.encode()]


def test_documents(spark, rank_file, original):
    rows = [(i, text, "mine") for i, text in enumerate([*TEXTS, None])] + [(2, TEXTS[2], "mine")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_tokens string").repartition(3)
    coded = byte_pairs.decode_documents(byte_pairs.encode_documents(docs, rank_file), rank_file).collect()
    assert len(coded) == len(rows)
    for row in coded:
        assert row.token_ids == original.encode_ordinary(row.text or "") and row.n_tokens == len(row.token_ids)
        assert bytes(row.decoded) == (row.text or "").encode()
    at_once = byte_pairs.encode_documents(docs, rank_file, decoded=True).select("doc_id", "token_ids", "decoded").collect()
    assert sorted(at_once, key=str) == sorted(((r.doc_id, r.token_ids, r.decoded) for r in coded), key=str)
    empty = byte_pairs.encode_documents(docs.limit(0), rank_file)
    assert byte_pairs.decode_documents(empty, rank_file).count() == 0


def test_unknown_ids_are_an_error(spark, rank_file):
    coded = spark.createDataFrame([([1, 2], ), ([99_999_999], )], "token_ids array<int>")
    with pytest.raises(Exception, match="not in the vocabulary"):
        byte_pairs.decode_documents(coded, rank_file).collect()


def test_digests(spark, data_root, original):
    tables = os.path.join(data_root, "odd")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()}
    for row in jobs.byte_pair_ids(spark, tables).collect():
        ids = original.encode_ordinary(texts[row.doc_id])
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == sha256(texts[row.doc_id].encode()).hexdigest()
