"""Token ids of a corpus as Parquet files that can be read in part.

Documents lie in the order of their ids.  Token ids are a dictionary-encoded list column beside
small delta-encoded columns, in row groups and pages of set size with page indexes, so a reader can
fetch counts without tokens, or the tokens of a range of documents, without reading the rest.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm.batches import int_lists, text_slices

# Punctuation between a letter and white space is always a token of its own, and so is the word
# before it.  Parting them leaves fewer different words to encode.  Only ASCII letters surely stay letters
# when the tokenizer normalises them; others may end in a mark that it joins to the punctuation.
END_OF_WORD = r"([A-Za-z])([.,!?;:%$#*&]+)([ \t-\r])"
# Encoded words that a worker remembers before it starts afresh.
REMEMBERED = 1_000_000
# Bytes of text that are encoded at once; the more, the fewer words are looked up twice.
SLICE = 12_000_000

WRITER_OPTIONS = {
    "parquet.writer.version": "v2",  # delta encoding for columns without a dictionary
    "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#n_tokens": "false",
    "parquet.block.size": str(64 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "2000",
}


class WordCoder(dict):
    """Ids of single words by a tokenizer that never joins text across white space."""

    def __init__(self, file: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task for each core
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

        # Words are encoded many at a time with a special token between them, which the tokenizer treats
        # like an end of text.
        self.divider, self.divider_id = min((t.content, i) for i, t in self.tokenizer.get_added_tokens_decoder().items())

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(coded.ids, dtype="<i4") for coded in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode_words(self, words: list[str]) -> list[bytes]:
        new = [w for w in words if w not in self]
        if len(self) + len(new) > REMEMBERED:
            self.clear()
            new = words
        special = [w for w in new if "<|" in w]
        self.update(zip(special, map(np.ndarray.tobytes, self._ids(special))))
        plain = [w for w in new if "<|" not in w]
        for start in range(0, len(plain), 1000):
            part = plain[start:start + 1000]
            ids, = self._ids([self.divider.join(part)])
            ends = np.flatnonzero(ids == self.divider_id).tolist()
            coded = ids.tobytes()
            self.update((w, coded[4 * a + 4:4 * b]) for w, a, b in zip(part, [-1, *ends], [*ends, len(ids)]))
        return [self[w] for w in words]

    def encode(self, texts: pa.Array, end_id: int) -> pa.ListArray:
        """Ids of each text and then ``end_id``; each different word is encoded once."""
        parted = pc.replace_substring_regex(texts, END_OF_WORD, r"\1 \2\3")
        lists = pc.ascii_split_whitespace(parted)
        words = lists.flatten().dictionary_encode()
        spelled = words.dictionary
        # The tokenizer ignores case, except in the strings of its special tokens.
        spelled = pc.if_else(pc.match_substring(spelled, "<|"), spelled, pc.ascii_lower(spelled))
        word = self.encode_words(spelled.to_pylist()).__getitem__
        at, offsets, end = words.indices.to_numpy(), lists.offsets.to_numpy(), np.array([end_id], dtype="<i4").tobytes()
        offsets = offsets - offsets[0]
        coded = [b"".join(map(word, at[a:b].tolist())) + end for a, b in pairwise(offsets.tolist())]
        return int_lists(np.frombuffer(b"".join(coded), "<i4"), np.cumsum([len(c) // 4 for c in coded], dtype=np.int64))


@cache
def coder(tokenizer_file: str) -> WordCoder:
    """The coder of one worker process, which keeps what it has encoded between tasks."""
    return WordCoder(tokenizer_file)


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 2, key: str = "doc_id",
                      text: str = "text") -> None:
    """Write ``shard``, ``doc_id``, ``n_tokens`` and ``ids`` of every document to a new folder ``path``.

    ``tokenizer_file`` is a tokenizer that ignores case, drops white space and never joins text across
    it.  ``end_id`` follows each document's ids; a null or empty text has only that.  Files and their
    rows ascend by ``doc_id``, null first; ``shard`` numbers the files.  Repeated rows are all written.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = coder(tokenizer_file)
        for batch in text_slices(batches, "text", SLICE):
            ids = code.encode(batch["text"], end_id)
            yield pa.record_batch([batch["doc_id"], pc.list_value_length(ids), ids], names=["doc_id", "n_tokens", "ids"])

    # Texts are shuffled rather than ids: Spark runs the input of a range partitioning twice.
    rows = (docs.select(F.col(key).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
            .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    (rows.mapInArrow(encode, f"doc_id {kind}, n_tokens int, ids array<int>")
     .select(F.spark_partition_id().alias("shard"), "doc_id", "n_tokens", "ids")
     .write.options(**WRITER_OPTIONS).parquet(path))


def _with_starts(spark: SparkSession, path: str, rows: DataFrame) -> DataFrame:
    """Add ``start``, the count of all ids before a row, by its ``shard`` and ``position`` in the file."""
    totals = spark.read.parquet(path).groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    # One row for each file.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("shard", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("shard").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("inside", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)))
            .join(totals, "shard").withColumn("start", F.col("offset") + F.col("inside")))


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """``shard``, ``doc_id``, ``start`` and ``n_tokens`` of each document, without reading any token.

    ``start`` counts the ids of all documents before it in the files.
    """
    rows = spark.read.parquet(path).select("shard", F.col("_metadata.row_index").alias("position"), "doc_id", "n_tokens")
    return _with_starts(spark, path, rows).select("shard", "doc_id", "start", "n_tokens")


def token_checksums(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of each document.

    ``start`` is that of :func:`read_token_index`; the checksum is over the stored ids as little-endian
    32-bit integers.
    """
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["ids"]
            values = memoryview(np.ascontiguousarray(ids.flatten().to_numpy(), dtype="<i4")).cast("B")
            ends = (ids.offsets.to_numpy() - ids.offsets[0].as_py()) * 4
            sums = [zlib.crc32(values[a:b]) for a, b in zip(ends, ends[1:])]
            yield pa.record_batch([batch["shard"], batch["position"], batch["doc_id"],
                                   pc.cast(pc.list_value_length(ids), pa.int64()), pa.array(sums, pa.int64())],
                                  names=["shard", "position", "doc_id", "n_tokens", "ids_crc32"])

    rows = spark.read.parquet(path).select("shard", F.col("_metadata.row_index").alias("position"), "doc_id", "ids")
    kind = rows.schema["doc_id"].dataType.simpleString()
    checked = rows.mapInArrow(check, f"shard int, position long, doc_id {kind}, n_tokens long, ids_crc32 long")
    return _with_starts(spark, path, checked).select("doc_id", "start", "n_tokens", "ids_crc32")
