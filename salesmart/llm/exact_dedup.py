"""Exact duplicates found by exchanging compressed fingerprints instead of texts.

Each sender, some parts of the table, sorts short fingerprints of its texts and sends them, Golomb-coded, to
the owners of fingerprint ranges.  An owner returns to each sender a bitmap of the fingerprints that
another sender holds too.  Only documents with a marked fingerprint are suspects; their texts are
grouped byte by byte, so a fingerprint shared by different texts does no harm.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.storage import stored

# A fingerprint has this many bits more than are needed to number the documents: about one
# document in 2**SPARE_BITS is a suspect by chance.
SPARE_BITS = 10


def golomb_encode(values: np.ndarray) -> tuple[int, bytes, bytes]:
    """Sorted distinct integers as (remainder bits, unary quotients, remainders) of their gaps."""
    gaps = np.diff(values, prepend=0).astype(np.int64)
    width = max(0, int(math.log2(max(1.0, gaps.mean())))) if len(gaps) else 0
    quotients = gaps >> width
    unary = np.zeros(int(quotients.sum()) + len(gaps), dtype=np.uint8)
    unary[np.cumsum(quotients + 1) - 1] = 1
    rest = ((gaps[:, None] >> np.arange(width)) & 1).astype(np.uint8)
    return width, np.packbits(unary).tobytes(), np.packbits(rest).tobytes()


def golomb_decode(n: int, width: int, unary: bytes, rest: bytes) -> np.ndarray:
    """The ``n`` integers that :func:`golomb_encode` was given."""
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(unary, np.uint8)))[:n]
    quotients = np.diff(ends, prepend=-1) - 1
    bits = np.unpackbits(np.frombuffer(rest, np.uint8))[:n * width].reshape(n, width).astype(np.int64)
    return np.cumsum((quotients << width) + bits @ (1 << np.arange(width, dtype=np.int64)))


def deal(rows: int, parts: int) -> tuple[int, int, int]:
    """Bits of a fingerprint, bits of it that name its owner, and number of senders.

    An owner gets about 16 million fingerprints and a sender has 4 million, but small tables are dealt among 16
    owners and up to 64 senders.  So messages hold about a thousand fingerprints in a table of 50 billion rows,
    and more in smaller ones, in however many parts it lies.
    """
    owner_bits = max(4, (rows >> 24).bit_length())
    return min(48, max(owner_bits, rows.bit_length() + SPARE_BITS)), owner_bits, min(parts, max(64, -(-rows >> 22)))


def _send(owner_bits: int, bits: int):
    """Split one sender's fingerprints by owner and code them."""
    def send(rows: pd.DataFrame) -> pd.DataFrame:
        values = np.unique(rows["print"].to_numpy())
        owner = values >> (bits - owner_bits)
        out = []
        for k in np.unique(owner):
            own = values[owner == k]
            out.append((int(rows["part"].iloc[0]), int(k), len(own), *golomb_encode(own)))
        return pd.DataFrame(out, columns=["part", "owner", "n", "width", "unary", "rest"])
    return send


def _reply(messages: pd.DataFrame) -> pd.DataFrame:
    """Mark, for each sender, the fingerprints that another one sent too."""
    sent = [golomb_decode(m.n, m.width, m.unary, m.rest) for m in messages.itertuples()]
    values, counts = np.unique(np.concatenate(sent), return_counts=True)
    shared = values[counts > 1]
    marks = [np.packbits(np.isin(own, shared, assume_unique=True)).tobytes() for own in sent]
    return pd.DataFrame({"part": messages["part"], "owner": messages["owner"], "marks": marks})


def _suspects(rows: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
    """Fingerprints of one sender that it holds twice itself or that an owner has marked."""
    values, counts = np.unique(rows["print"].to_numpy(), return_counts=True)
    marks, start = np.zeros(len(values), dtype=bool), 0
    for reply in replies.sort_values("owner").itertuples():
        n = reply.n
        marks[start:start + n] = np.unpackbits(np.frombuffer(reply.marks, np.uint8))[:n].astype(bool)
        start += n
    return pd.DataFrame({"print": values[marks | (counts > 1)]})


def find_exact_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row of ``docs``.

    Texts are equal when identical byte for byte; a null text counts as empty.  Of equal texts the
    row with the largest key stays.  A null key is smaller than any other, and a group without any
    key has a null ``keep_id`` and keeps its rows.  Rows that repeat key and text count in
    ``group_size`` and share their ``kept`` value.  Other columns are not returned.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    keys = stored(docs.select(F.col(key).alias("doc_id"), F.sha2(body, 256).alias("text_sha256"),
                              F.xxhash64(body).alias("hash"), F.spark_partition_id().alias("part")), "fingerprints")
    rows, parts = keys.agg(F.count(F.lit(1)), F.coalesce(F.max("part"), F.lit(0)) + 1).first()
    bits, owner_bits, senders = deal(rows, parts)

    def fingerprint(hashed):
        return F.shiftrightunsigned(hashed, 64 - bits)

    prints = keys.select((F.col("part") % senders).alias("part"), fingerprint(F.col("hash")).alias("print"))
    sent = stored(prints.groupBy("part").applyInPandas(
        _send(owner_bits, bits), "part int, owner int, n int, width int, unary binary, rest binary"), "messages")
    replies = sent.groupBy("owner").applyInPandas(_reply, "part int, owner int, marks binary")
    answered = sent.select("part", "owner", "n").join(replies, ["part", "owner"])
    suspects = stored(prints.groupBy("part").cogroup(answered.groupBy("part"))
                      .applyInPandas(_suspects, "print long").distinct(), "suspects")
    groups = (docs.select(F.col(key).alias("doc_id"), body.alias("body"))
              .join(suspects, fingerprint(F.xxhash64("body")) == F.col("print"), "left_semi")
              .groupBy("body").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .where("group_size > 1")
              .select(F.sha2("body", 256).alias("text_sha256"), "keep_id", "group_size"))
    kept = F.when(F.col("group_size").isNull() | F.col("keep_id").isNull(), True).otherwise(
        F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(False)))
    return (keys.join(groups, "text_sha256", "left")
            .select("doc_id", F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
                    .alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"), kept.alias("kept"),
                    "text_sha256"))
