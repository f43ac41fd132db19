"""Principal components of embeddings, scaled to unit variance.

Spark sums the covariance of the distinct vectors and projects all vectors; only the covariance, whose
size depends on the length of a vector alone, is solved in one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.batches import lists
from salesmart.llm.eigen import largest_eigenvectors
from salesmart.llm.storage import stored

# Rows whose products are added at once.
BLOCK = 4096


def matrix(column: pa.ListArray) -> np.ndarray:
    """A list column of equally long lists as rows."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def covariance(vectors: DataFrame, size: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of rows, sums and covariance of column ``x``, lists of ``size`` numbers, which are centred first.

    Sums of whole numbers are exact as long as they fit 64 bits.
    """
    kind = vectors.schema["x"].dataType.elementType.simpleString()

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, 0
        for batch in batches:
            n += len(batch)
            total = total + matrix(batch["x"]).sum(axis=0)
        if n:
            yield pa.record_batch([pa.array(range(size)), pa.array(total), pa.array([n] * size)], names=["i", "total", "n"])

    sums = (vectors.select("x").mapInArrow(add, f"i long, total {kind}, n long")
            .groupBy("i").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).orderBy("i").collect())
    if not sums:
        return 0, np.zeros(size), np.zeros((size, size))
    n, total = sums[0]["n"], np.array([row["total"] for row in sums])
    mean = total / n

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((size, size))
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                x = matrix(batch.slice(start, BLOCK)["x"]) - mean
                products += x.T @ x
        i, j = np.triu_indices(size)
        yield pa.record_batch([pa.array(i), pa.array(j), pa.array(products[i, j])], names=["i", "j", "product"])

    v = np.zeros((size, size))
    # One row for each pair of dimensions.
    for i, j, product in (vectors.select("x").mapInArrow(multiply, "i long, j long, product double")
                          .groupBy("i", "j").agg(F.sum("product")).collect()):
        v[i, j] = v[j, i] = product / n
    return n, total, v


def whole_numbers(vectors: DataFrame, scale: float, key: str, vector: str) -> DataFrame:
    """``vec_id`` and ``x``, the entries times ``scale`` rounded down, of vectors without missing or infinite entries.

    Of vectors of different lengths those of the most frequent length stay (the longest of equals).
    """
    double = F.col(vector).cast("array<double>")
    finite = F.forall(double, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = vectors.where(F.coalesce(finite & (F.size(vector) > 0), F.lit(False)))
    sizes = rows.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return rows.where(F.size(vector) == (sizes["size"] if sizes else 0)).select(
        F.col(key).alias("vec_id"), F.transform(double, lambda c: F.floor(c * scale)).alias("x"))


def whiten(vectors: DataFrame, components: int = 4, scale: float = 256, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Project every vector on the principal components, scaled to unit variance.

    Entries are first multiplied by ``scale`` and rounded down.  Components are fitted on each distinct result once.
    Returns for each row and each of the first ``components``, numbered from 1: ``vec_id``, ``component``, ``n``
    (distinct vectors), ``deviation`` (sum over dimensions of the squared difference between n times the entry and the
    total; null if it exceeds 64 bits), ``whitened``, ``explained`` (the component's share of the variance) and
    ``identity_error`` (largest difference between the covariance of the result and the identity).

    Rows whose vector is null, empty or holds a null or non-finite entry are left out, and so are components without
    variance.  Null keys and repeated rows are kept; other columns are not returned.
    """
    rows = stored(whole_numbers(vectors, scale, key, vector), "whole-vectors")
    first = rows.first()
    size = len(first["x"]) if first else 0
    fit = stored(rows.select("x").distinct(), "distinct-vectors")
    n, total, v = covariance(fit, size)
    values, directions = largest_eigenvectors(v, components)
    k = len(values)
    project = directions / np.sqrt(values)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                some = batch.slice(start, BLOCK)
                x = matrix(some["x"])
                far = ((n * x.astype(float) - total) ** 2).sum(axis=1) >= 2.0 ** 63
                deviation = pa.array(((n * x - total) ** 2).sum(axis=1), pa.int64(), mask=far)
                scores = lists(((x - total / n) @ project).ravel(), np.arange(1, len(x) + 1) * k)
                yield pa.record_batch([some["vec_id"], deviation, scores], names=["vec_id", "deviation", "x"])

    def whitened(some: DataFrame) -> DataFrame:
        kind = some.schema["vec_id"].dataType.simpleString()
        return some.mapInArrow(apply, f"vec_id {kind}, deviation long, x array<double>")

    _, _, left = covariance(whitened(fit.select(F.lit(0).alias("vec_id"), "x")), k)
    error = float(np.abs(left - np.eye(k)).max(initial=0))
    share = F.array(*[F.lit(float(value / np.trace(v))) for value in values]).cast("array<double>")
    return (whitened(rows).select("vec_id", "deviation", F.posexplode("x").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(share, "at").alias("explained"), F.lit(error).alias("identity_error")))
