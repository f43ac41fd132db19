"""Chunked byte-level encoding against the tokenizer library."""

import os
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from salesmart.llm import chunked_bpe


@pytest.fixture(scope="module")
def ranks_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def library(ranks_file):
    return tiktoken.Encoding("own", pat_str=chunked_bpe.PATTERN, mergeable_ranks=chunked_bpe.read_ranks(ranks_file),
                             special_tokens={})


def test_pieces_equal_the_library(library, ranks_file):
    pick, ranks = random.Random(1), chunked_bpe.read_ranks(ranks_file)
    for letters in ("ab", "etaoin", "aé中🙂", "\x00\xff "):
        for length in (1, 2, 3, 7, 40, 3000):
            piece = "".join(pick.choices(letters, k=length))
            assert chunked_bpe.merge_pairs(piece.encode(), ranks) == library._core_bpe.encode_single_piece(piece.encode())


def test_chunks_equal_the_library(spark, library, ranks_file):
    pick = random.Random(2)
    kinds = ["the ", "it's", "'ll", "  ", "\n\n", "\n", "42", "...", "été ", "中文", "🙂", "'", "\t", "　", "x" * 30]
    texts = ["".join(pick.choices(kinds, k=pick.randint(1, 400))) for _ in range(60)]
    # No common boundary: one word, or white space, longer than two chunks and their overlap.
    texts += ["a" * 900, "some words " * 20 + "b" * 500 + " and more" * 30, " " * 700 + "end", "", None, "same", "same",
              "<|endoftext|>", "x" * 64, "y " * 32, "'re" * 200]
    rows = [(i if i else None, text, [1], "x") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids array<int>, n string").repartition(3)
    coded = chunked_bpe.encode_texts(docs, ranks_file, chunk=64, overlap=40)
    found = {r["doc_id"]: r for r in chunked_bpe.decode_ids(coded, ranks_file).collect()}
    assert coded.columns == ["doc_id", "ids"] and len(found) == len(texts)
    for i, text in enumerate(texts):
        row = found[i if i else None]
        assert row["ids"] == library.encode_ordinary(text or ""), text
        assert bytes(row["bytes"]).decode() == (text or "")


def test_empty_table(spark, ranks_file):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert chunked_bpe.decode_ids(chunked_bpe.encode_texts(docs, ranks_file), ranks_file).collect() == []


def test_null_ids_decode_to_null(spark, ranks_file):
    coded = spark.createDataFrame([(1, None), (2, [])], "doc_id long, ids array<int>").withColumn("bytes", F.lit("old"))
    assert {r["doc_id"]: r["bytes"] for r in chunked_bpe.decode_ids(coded, ranks_file).collect()} == {1: None, 2: b""}
