"""Byte-level byte-pair encoding of texts that are cut into overlapping chunks.

A long text is cut into chunks, each with the start of the next one, and all chunks are split into
pieces in parallel.  A chunk may start inside a piece, but from the first boundary that it shares with
the chunk before it both go on alike, so there they are stitched.  Then the pieces are encoded, and the
ids of a text are put together in order.  Decoding joins the bytes of the tokens.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from functools import cache
from heapq import heapify, heappop, heappush
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from salesmart.llm.batches import int_lists, text_slices
from salesmart.llm.storage import stored

# How texts are split for the ranks of the usual byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Characters of a chunk, and of the next one that it holds too.
CHUNK = 1 << 16
OVERLAP = 1 << 10
# A pattern may look this many characters beyond the end of a piece.
LOOKAHEAD = 16
# Encoded pieces that a worker remembers before it starts afresh.
REMEMBERED = 700_000
# Bytes of a piece from which on a heap finds the next pair faster than a search through all pairs.
LONG = 100


def read_ranks(file: str) -> dict[bytes, int]:
    """The rank, which is also the id, of each token in a file of base64 tokens and ranks."""
    with open(file, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one piece: of all neighbours the pair of the lowest rank is joined first, the leftmost of equals."""
    if piece in ranks:
        return [ranks[piece]]
    if len(piece) >= LONG:
        return _merge_by_heap(piece, ranks)
    never = len(ranks) << 8
    cuts = list(range(len(piece) + 1))
    pairs = [ranks.get(piece[i:i + 2], never) for i in range(len(piece) - 1)]
    while pairs and (lowest := min(pairs)) != never:
        i = pairs.index(lowest)
        del cuts[i + 1], pairs[i]
        if i < len(pairs):
            pairs[i] = ranks.get(piece[cuts[i]:cuts[i + 2]], never)
        if i:
            pairs[i - 1] = ranks.get(piece[cuts[i - 1]:cuts[i + 1]], never)
    return [ranks[piece[start:end]] for start, end in pairwise(cuts)]


def _merge_by_heap(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    n = len(piece)
    # Parts are known by where they start; a part that was joined to the one before it ends nowhere.
    ends = list(range(1, n + 1))
    before = list(range(-1, n))
    pairs = [(ranks[piece[i:i + 2]], i, i + 1, i + 2) for i in range(n - 1) if piece[i:i + 2] in ranks]
    heapify(pairs)

    def offer(start: int, middle: int) -> None:
        rank = ranks.get(piece[start:ends[middle]])
        if rank is not None:
            heappush(pairs, (rank, start, middle, ends[middle]))

    while pairs:
        _, start, middle, end = heappop(pairs)
        if ends[start] != middle or ends[middle] != end:
            continue
        ends[start], ends[middle], before[end] = end, 0, start
        if end < n:
            offer(start, end)
        if start:
            offer(before[start], start)
    return [ranks[piece[start:end]] for start, end in enumerate(ends) if end]


class PieceCoder(dict):
    """Ids of pieces as bytes of 32-bit integers, encoded once each."""

    def __init__(self, file: str):
        super().__init__()
        self.ranks = read_ranks(file)

    def __missing__(self, piece: str) -> bytes:
        ids = self[piece] = np.array(merge_pairs(piece.encode(), self.ranks), dtype="<i4").tobytes()
        return ids

    def encode(self, texts: Iterable[list[str]]) -> pa.ListArray:
        """Ids of texts that are given as lists of pieces."""
        if len(self) > REMEMBERED:
            self.clear()
        coded = [b"".join(map(self.__getitem__, pieces)) for pieces in texts]
        return int_lists(np.frombuffer(b"".join(coded), "<i4"), np.cumsum([len(c) // 4 for c in coded], dtype=np.int64))


@cache
def coder(file: str) -> PieceCoder:
    """The coder of one worker process, which keeps what it has encoded between tasks."""
    return PieceCoder(file)


@cache
def token_bytes(file: str) -> dict[int, bytes]:
    """The bytes of each token id, kept by a worker process between tasks."""
    return {rank: token for token, rank in read_ranks(file).items()}


def _encode_whole(texts: DataFrame, file: str, pattern: str) -> DataFrame:
    """``doc_id`` and ``ids`` of texts that are encoded in one go."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, code = regex.compile(pattern).findall, coder(file)
        for batch in text_slices(batches, "text"):
            ids = code.encode(map(split, batch["text"].to_pylist()))
            yield pa.record_batch([batch["doc_id"], ids], names=["doc_id", "ids"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids array<int>")


def _chunks(texts: DataFrame, chunk: int, overlap: int) -> DataFrame:
    """``row``, ``n`` and ``text`` of overlapping chunks, numbered from 0 in each text."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            for row, text in zip(batch["row"].to_pylist(), batch["text"].to_pylist()):
                for n, start in enumerate(range(0, len(text), chunk)):
                    yield pa.record_batch([pa.array([row]), pa.array([n], pa.int32()),
                                           pa.array([text[start:start + chunk + overlap]])], names=["row", "n", "text"])

    return texts.select("row", "text").mapInArrow(cut, "row long, n int, text string")


def _split(chunks: DataFrame, pattern: str) -> DataFrame:
    """Add ``starts``, where the pieces of each chunk start if nothing is known of the text before it."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = regex.compile(pattern).findall
        for batch in text_slices(batches, "text"):
            starts = [list(accumulate(map(len, find(text)), initial=0)) for text in batch["text"].to_pylist()]
            yield pa.record_batch([*batch.columns, pa.array(starts, pa.list_(pa.int32()))], names=["row", "n", "text", "starts"])

    return chunks.mapInArrow(split, "row long, n int, text string, starts array<int>")


def _encode_between(pieces: DataFrame, file: str) -> DataFrame:
    """``row``, ``n`` and the ``ids`` of the pieces from ``first`` to ``last``."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = coder(file)
        for batch in text_slices(batches, "text"):
            texts = []
            for text, starts, first, last in zip(*(batch[c].to_pylist() for c in ("text", "starts", "first", "last"))):
                texts.append([text[a:b] for a, b in pairwise(s for s in starts if first <= s <= last)])
            yield pa.record_batch([batch["row"], batch["n"], code.encode(texts)], names=["row", "n", "ids"])

    return pieces.select("row", "n", "text", "starts", "first", "last").mapInArrow(encode, "row long, n int, ids array<int>")


def encode_texts(docs: DataFrame, ranks_file: str, pattern: str = PATTERN, key: str = "doc_id", text: str = "text",
                 chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` of every row of ``docs``.

    ``ranks_file`` lists tokens and ranks.  ``pattern`` must match any text from its start without gaps, never
    look back, and look at most :data:`LOOKAHEAD` characters beyond a piece.  A null or empty text has no ids.
    Repeated rows and null keys are all returned; other columns are not.  A text in which two chunks share
    no boundary, such as one with a word longer than the overlap, is encoded in one go.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    texts = docs.select(F.col(key).alias("doc_id"), body.alias("text"))
    short = _encode_whole(texts.where(F.length("text") <= chunk), ranks_file, pattern)
    long = stored(texts.where(F.length("text") > chunk).withColumn("row", F.monotonically_increasing_id()), "long-texts")
    # Dealt by chunk, so that many tasks share one text.
    pieces = stored(_split(_chunks(long, chunk, overlap).repartition("row", "n"), pattern), "pieces")

    head = pieces.where("n > 0").select("row", "n", F.filter("starts", lambda s: s <= overlap).alias("head"))
    tail = (pieces.where(F.length("text") > chunk)
            .select("row", (F.col("n") + 1).alias("n"), F.transform(F.filter("starts", lambda s: (s >= chunk) & (
                (s <= F.length("text") - LOOKAHEAD) | (F.length("text") < chunk + overlap))), lambda s: s - chunk).alias("tail")))
    stitches = stored(head.join(tail, ["row", "n"]).select(
        "row", "n", F.array_min(F.array_intersect("tail", "head")).alias("at")), "stitches")
    apart = stitches.where("at is null").select("row").distinct()
    spans = (pieces.join(apart, "row", "left_anti")
             .join(stitches.select("row", "n", F.col("at").alias("first")), ["row", "n"], "left")
             .join(stitches.select("row", (F.col("n") - 1).alias("n"), (F.col("at") + chunk).alias("last")), ["row", "n"], "left")
             .withColumn("first", F.coalesce("first", F.lit(0))).withColumn("last", F.coalesce("last", F.length("text"))))
    joined = (_encode_between(spans, ranks_file).groupBy("row")
              .agg(F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("n", "ids"))), lambda c: c["ids"])).alias("ids")))
    return (short.union(long.select("row", "doc_id").join(joined, "row").select("doc_id", "ids"))
            .union(_encode_whole(long.join(apart, "row", "left_semi"), ranks_file, pattern)))


def decode_ids(coded: DataFrame, ranks_file: str) -> DataFrame:
    """Add ``bytes``, the text of ``ids`` in UTF-8; other columns stay.  Null ids give null."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = token_bytes(ranks_file).__getitem__
        for batch in batches:
            # One text at a time: Python's integers take ten times the memory of the column.
            spelled = [b"".join(map(token, ids.values.to_numpy().tolist())) if ids.is_valid else None for ids in batch["ids"]]
            yield pa.record_batch([*batch.columns, pa.array(spelled, pa.binary())], names=[*batch.schema.names, "bytes"])

    rest = coded.drop("bytes")
    return rest.mapInArrow(decode, StructType([*rest.schema, StructField("bytes", BinaryType())]))
