"""Approximate nearest neighbours by cross-polytope hashing.

A table of the index turns every unit vector by a fast pseudo-random rotation (sign flips and
Hadamard transforms) and files it under the signed axis it lies nearest to.  A query looks into its
nearest axes in every table.  Vectors of one axis are dealt into blocks of bounded size; each block
meets the queries that probe it in one matrix product, and keeps only the best candidates of each
query.  Scores come from the original vectors in double precision.  Queries whose axes hold too few
candidates then meet all vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.storage import stored

BLOCK_ROWS = 4096


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row; the width is a power of two."""
    n, width, half = len(x), x.shape[1], 1
    while half < width:
        pairs = x.reshape(n, width // (2 * half), 2, half)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, width)
        half *= 2
    return x / np.sqrt(width)


def rotate(x: np.ndarray, table: int, seed: int) -> np.ndarray:
    """Pseudo-random rotation number ``table``, after padding with zeros to a power of two."""
    width = 1 << max(1, (x.shape[1] - 1).bit_length())
    out = np.zeros((len(x), width))
    out[:, :x.shape[1]] = x
    signs = np.random.default_rng([seed, table]).choice([-1.0, 1.0], (3, width))
    for flip in signs:
        out = hadamard(out * flip)
    return out


def nearest_axes(x: np.ndarray, table: int, probes: int, seed: int) -> np.ndarray:
    """For each row the ``probes`` signed axes nearest to it: axis number, plus the width if negative."""
    turned = rotate(x, table, seed)
    both = np.concatenate([turned, -turned], axis=1)
    probes = min(probes, both.shape[1])
    return np.argsort(-both, axis=1, kind="stable")[:, :probes]


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null or zero, and only finite components."""
    finite = F.forall(vector, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)) & ~F.isnan(v))
    return F.coalesce(finite & F.exists(vector, lambda v: v != 0), F.lit(False))


def _match(k: int):
    """Score a block of candidates for a block of queries and keep the ``k`` best keys of each query."""
    def match(asked: pd.DataFrame, filed: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or filed.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        filed = filed.sort_values("id")
        queries, vectors = np.stack(asked["asked"]), np.stack(filed["v"])
        own, ids = asked["asker"].to_numpy(), filed["id"].to_numpy()
        firsts = np.flatnonzero(np.diff(ids, prepend=ids[0] - 1))
        repeats, out = len(firsts) < len(ids), []
        for start in range(0, len(queries), 256):
            part = queries[start:start + 256]
            near = part @ vectors.T
            near[own[start:start + 256, None] == ids] = -np.inf
            by_key = np.maximum.reduceat(near, firsts, axis=1) if repeats else near
            last = np.partition(by_key, max(0, by_key.shape[1] - k), axis=1)[:, max(0, by_key.shape[1] - k)]
            for i, row in enumerate(near):
                # A margin for rounding in the matrix product, so that ties are settled by exact scores.
                pick = np.flatnonzero((row >= last[i] - 1e-9 * max(1.0, abs(last[i]))) & (row > -np.inf)
                                      if last[i] > -np.inf else row > -np.inf)
                score = (vectors[pick] * part[i]).sum(axis=1)
                best = np.lexsort([ids[pick], -score])
                if repeats:
                    best = best[np.sort(np.unique(ids[pick][best], return_index=True)[1])]
                best = best[:k]
                out.append((np.full(len(best), own[start + i]), ids[pick][best], score[best]))
        query, found, score = map(np.concatenate, zip(*out))
        return pd.DataFrame({"query_id": query, "vec_id": found, "score": score})
    return match


def nearest_vectors(vectors: DataFrame, queries: Column, k: int = 20, tables: int = 6, probes: int = 24,
                    seed: int = 11, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` nearest rows found for each query.

    A query has fewer rows only if there are fewer candidates.

    ``queries`` is a condition on column ``id`` (the key) that picks the query rows; a query's candidates
    are all rows with another key.  The score is the inner product.  Vectors are filed by direction, so
    they should be of about one length.  ``tables`` and ``probes`` trade work for recall: random
    directions, the hardest case, need the defaults to find 19 of 20.  Ties go to the smaller key.
    Vectors that are null, zero or hold null or non-finite components take no part, nor do rows with a
    null key.  Where rows repeat a key, its best score counts.  All vectors must have one length.
    """
    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x, asks = np.stack(batch["v"].to_numpy(zero_copy_only=False)), batch["asks"].to_pylist()
            axes = np.stack([nearest_axes(x, table, probes, seed) for table in range(tables)], axis=1)
            looks = [a.tolist() if q else None for a, q in zip(axes, asks)]
            yield pa.record_batch([batch["id"], batch["v"], pa.array(list(axes[:, :, 0]), pa.list_(pa.int32())),
                                   pa.array(looks, pa.list_(pa.list_(pa.int32())))], names=["id", "v", "home", "looks"])

    rows = (vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"))
            .where(F.col("id").isNotNull() & usable(F.col("v"))).withColumn("asks", queries))
    filed = stored(rows.mapInArrow(file, "id long, v array<double>, home array<int>, looks array<array<int>>"), "vectors")
    homes = filed.select("id", "v", F.posexplode("home").alias("table", "axis"))
    looks = (filed.where("looks is not null")
             .select(F.col("id").alias("asker"), F.col("v").alias("asked"), F.posexplode("looks").alias("table", "axes"))
             .select("asker", "asked", "table", F.explode("axes").alias("axis")))

    found = stored(_best(_meet(homes, looks, k), k), "found")
    complete = found.where(F.col("rank") == k).select("query_id")
    # The others meet all vectors, which then count as filed under one axis.
    one = [F.lit(0).alias("table"), F.lit(0).alias("axis")]
    short = (filed.where("looks is not null").select(F.col("id").alias("asker"), F.col("v").alias("asked"), *one)
             .join(complete, F.col("asker") == F.col("query_id"), "left_anti"))
    rest = _best(_meet(filed.select("id", "v", *one), stored(short, "short"), k), k)
    return found.join(complete, "query_id", "left_semi").union(rest)


def _meet(homes: DataFrame, looks: DataFrame, k: int) -> DataFrame:
    """``query_id``, ``vec_id`` and ``score`` of the best candidates in each block that a query looks into."""
    def blocks(entries: DataFrame, name: str) -> DataFrame:
        return entries.groupBy("table", "axis").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias(name))

    # Two numbers for each axis of each table, whatever the number of vectors.
    sizes = F.broadcast(blocks(homes, "home_blocks").join(blocks(looks, "look_blocks"), ["table", "axis"]))
    group = ["table", "axis", "home_block", "look_block"]

    def dealt(entries: DataFrame, own: str, other: str, key: str, vector: str) -> DataFrame:
        """Put each row in one block of its own kind, to meet every block of the other kind."""
        return (entries.join(sizes, ["table", "axis"])
                .withColumn(f"{own}_block", F.pmod(F.xxhash64(key), F.col(f"{own}_blocks")).cast("int"))
                .withColumn(f"{other}_block", F.explode(F.sequence(F.lit(0), F.col(f"{other}_blocks") - 1)))
                .select(*[F.col(c).alias(f"{own}_{c}") for c in group], key, vector))

    asking = dealt(looks, "look", "home", "asker", "asked").groupBy(*[f"look_{c}" for c in group])
    filed_by_group = dealt(homes, "home", "look", "id", "v").groupBy(*[f"home_{c}" for c in group])
    return asking.cogroup(filed_by_group).applyInPandas(_match(k), "query_id long, vec_id long, score double")


def _best(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best candidates of each query with their ranks."""
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
