"""Runnable corpus jobs: each takes (spark, location) and returns one row per input row or query."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import (bpe_automaton, chunked_bpe, exact_dedup, html_text, near_copies, page_layouts, quality,
                           source_mix, token_files, url_filter, vector_search, whitening)
from salesmart.session import fresh_folder

# Host, path and verdict of the rules that decide which crawled sites are read.
SITE_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
              ("net", "/es/", "block"), ("net", "/fr/", "block")]
# Documents scored below this are rejected.
LEAST_QUALITY = 0.3


def _table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def judge_page_urls(spark: SparkSession, location: str) -> DataFrame:
    """The site rule that decides each page's URL, and its verdict."""
    return url_filter.judge_urls(_table(spark, location, "pages"), url_filter.rule_table(spark, SITE_RULES))


def held_out(key: str = "doc_id"):
    """Every fifth document by a checksum of its id is kept out of training."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0


def document_quality(spark: SparkSession, location: str) -> DataFrame:
    """Quality score of each document by trees that never saw the held-out fifth."""
    docs = _table(spark, location, "documents")
    forest = quality.fit_quality(docs, _table(spark, location, "labels").where(~held_out()))
    return (quality.score_quality(docs, forest)
            .select("doc_id", held_out().alias("held_out"), "score",
                    (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted")))


def exact_copies(spark: SparkSession, location: str) -> DataFrame:
    """For each document, which of the documents with the same text stays."""
    return exact_dedup.find_exact_copies(_table(spark, location, "documents"))


def nearest_embeddings(spark: SparkSession, location: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return vector_search.nearest_vectors(_table(spark, location, "embeddings"), F.col("id") % 20 == 0)


def source_mixture(spark: SparkSession, location: str) -> DataFrame:
    """How many words the training mix takes from each document."""
    return (source_mix.mix_sources(_table(spark, location, "documents"))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")))


def stored_token_ids(spark: SparkSession, location: str) -> DataFrame:
    """Write the corpus as token files; return each document's place and checksum as read back."""
    path = fresh_folder(spark, "llm", "tokens")
    token_files.write_token_files(_table(spark, location, "documents"), path, tokenizer_file("word_bpe_49k.json"))
    return token_files.token_checksums(spark, path)


def byte_pair_round_trip(spark: SparkSession, location: str) -> DataFrame:
    """Digests of each document's byte-pair ids and of the text that they decode to."""
    file = tokenizer_file("byte_bpe_50k.json")
    coded = bpe_automaton.decode_ids(bpe_automaton.encode_texts(_table(spark, location, "documents"), file), file)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                        F.sha2("text", 256).alias("decoded_sha256"))


def near_copy_groups(spark: SparkSession, location: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_copies.near_copy_groups(_table(spark, location, "documents"))


def page_main_text(spark: SparkSession, location: str) -> DataFrame:
    """The main text of each page."""
    pages = _table(spark, location, "pages")
    texts = html_text.extract_text(pages, html_text.train_field(page_layouts.labelled_pages()))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def whitened_embeddings(spark: SparkSession, location: str) -> DataFrame:
    """Every embedding on the four principal components, scaled to unit variance."""
    return whitening.whiten(_table(spark, location, "embeddings"))


def chunked_round_trip(spark: SparkSession, location: str) -> DataFrame:
    """Digests of each document's byte-level ids, encoded in chunks, and of the bytes that they decode to."""
    file = tokenizer_file("byte_bpe_50k.tiktoken")
    coded = chunked_bpe.decode_ids(chunked_bpe.encode_texts(_table(spark, location, "documents"), file), file)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                        F.sha2("bytes", 256).alias("decoded_sha256"))
