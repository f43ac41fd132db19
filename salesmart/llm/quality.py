"""A document quality classifier: gradient-boosted trees over document statistics.

Statistics describe the shape of a text, not its topic.  Trees are grown on histograms of the
statistics, and the finished forest is flattened into arrays, so that a batch of documents walks all
trees at once in numpy.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.batches import text_slices

STATISTICS = ["characters", "words", "word length", "longest word", "different words", "most frequent word",
              "repeated in a row", "letters", "capitals", "digits", "white space", "symbols", "sentence marks",
              "lines", "different lines", "line length", "symbol words", "marked words", "capital words"]
_SYMBOLS = re.compile(r"[^\w\s.,;:'\"()-]")
_LETTERS = re.compile(r"[^\W\d_]+")
_MARKED = re.compile(r"[^\w\s.,;:'\"()-](?=\s|$)")


def text_statistics(text: str) -> list[float]:
    """The values named in ``STATISTICS`` for one whole text; all 0 for an empty one."""
    words = text.split()
    if not words:
        return [float(len(text))] + [0.0] * (len(STATISTICS) - 1)
    size, n = len(text), len(words)
    lengths = list(map(len, words))
    counts = Counter(words)
    lines = [line for line in text.split("\n") if line]
    letters = sum(map(len, _LETTERS.findall(text)))
    return [size, n, sum(lengths) / n, max(lengths), len(counts) / n, max(counts.values()) / n,
            sum(map(str.__eq__, words, words[1:])) / n, letters / size,
            sum(map(str.isupper, text)) / size, sum(map(str.isdigit, text)) / size, 1 - sum(lengths) / size,
            len(_SYMBOLS.findall(text)) / size, (text.count(".") + text.count(",")) / n, len(lines),
            len(set(lines)) / len(lines), size / len(lines),
            sum(not w[0].isalnum() for w in counts) / len(counts), len(_MARKED.findall(text)) / n,
            sum(map(str.isupper, counts)) / len(counts)]


@dataclass
class Forest:
    """All trees in flat arrays: a node holds a statistic, a threshold and its left child, or a value."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray  # the right child follows the left one; a leaf is its own child
    value: np.ndarray
    roots: np.ndarray
    depth: int
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        node = np.tile(self.roots, (len(x), 1))
        row = np.arange(len(x))[:, None]
        for _ in range(self.depth):
            leaf = self.left[node] == node
            node = np.where(leaf, node, self.left[node] + (x[row, self.feature[node]] > self.threshold[node]))
        return 1 / (1 + np.exp(-(self.base + self.value[node].sum(axis=1))))


def train_forest(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.15, bins: int = 64,
                 least: float = 1.0, shrink: float = 1.0) -> Forest:
    """Boost ``trees`` trees on the logistic loss.

    ``least`` is the smallest sum of second derivatives in a leaf and ``shrink`` the L2 penalty on leaf
    values.  Without rows, or with one label only, the forest gives the smoothed share of label 1.
    """
    share = (y.sum() + 1) / (len(y) + 2)
    base = float(np.log(share / (1 - share)))
    nodes: list[list[float]] = []  # feature, threshold, left child, value
    roots = []
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T] if len(x) else []
    binned = np.stack([np.searchsorted(e, c) for e, c in zip(edges, x.T)], axis=1) if len(x) else x
    raw = np.full(len(y), base)
    for _ in range(trees if 0 < y.sum() < len(y) else 0):
        p = 1 / (1 + np.exp(-raw))
        slope, bend = y - p, p * (1 - p)
        roots.append(len(nodes))
        nodes.append([0, 0, len(nodes), 0])
        level = [(len(nodes) - 1, np.arange(len(y)))]
        for at_depth in range(depth + 1):
            following = []
            for node, rows in level:
                g, h = slope[rows].sum(), bend[rows].sum()
                nodes[node][3] = step = rate * g / (h + shrink)
                best = (1e-6, 0, 0)
                for f in range(x.shape[1]) if at_depth < depth else ():
                    left_g = np.bincount(binned[rows, f], slope[rows], bins)[:-1].cumsum()
                    left_h = np.bincount(binned[rows, f], bend[rows], bins)[:-1].cumsum()
                    gain = (left_g**2 / (left_h + shrink) + (g - left_g)**2 / (h - left_h + shrink)
                            - g**2 / (h + shrink))
                    gain[(left_h < least) | (h - left_h < least)] = 0
                    cut = int(gain.argmax())
                    best = max(best, (float(gain[cut]), f, cut))
                if best[0] <= 1e-6:
                    raw[rows] += step
                    continue
                _, f, cut = best
                nodes[node][:3] = [f, edges[f][cut], len(nodes)]
                for side in (rows[binned[rows, f] <= cut], rows[binned[rows, f] > cut]):
                    following.append((len(nodes), side))
                    nodes.append([0, 0, len(nodes), 0])
            level = following
    flat = np.array(nodes).reshape(-1, 4)
    return Forest(flat[:, 0].astype(int), flat[:, 1], flat[:, 2].astype(int), flat[:, 3], np.array(roots, dtype=int),
                  depth, base)


def fit_quality(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000, key: str = "doc_id", text: str = "text",
                label: str = "quality") -> Forest:
    """Train on the labelled documents: all of them, or ``most_rows`` picked evenly by a hash of the key.

    Rows with a null key or label are left out; a null text counts as empty.
    """
    labels = labels.select(F.col(key).alias("doc_id"), F.col(label).cast("int").alias("label")).dropna()
    share = min(1.0, 1.05 * most_rows / max(1, labels.count()))
    labels = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    # The same rows in whatever order they come: the sample is a little too large, and the hash decides which stay.
    labels = labels.orderBy(F.xxhash64("doc_id", F.lit("last")), "doc_id", "label").limit(most_rows)
    rows = (docs.select(F.col(key).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
            .join(labels, "doc_id").select("text", "label"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            values = [text_statistics(t) for t in batch["text"].to_pylist()]
            yield pa.record_batch([pa.array(values, pa.list_(pa.float64())), batch["label"]], names=["x", "label"])

    found = rows.mapInArrow(measure, "x array<double>, label int").toArrow()
    x = np.array(found["x"].to_pylist(), dtype=float).reshape(-1, len(STATISTICS))
    y = found["label"].to_numpy().astype(float)
    order = np.lexsort([*x.T, y])  # the same forest in whatever order Spark returns the rows
    return train_forest(x[order], y[order])


def score_quality(docs: DataFrame, forest: Forest, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Return ``doc_id`` and ``score`` (0 to 1, higher is better) for every row, from its whole text.

    A null text is scored as an empty one.  Equal texts have equal scores.  Repeated rows and null keys
    are kept; other columns are not returned.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            x = np.array([text_statistics(t) for t in batch["text"].to_pylist()], dtype=float)
            yield pa.record_batch([batch["doc_id"], pa.array(forest.score(x))], names=["doc_id", "score"])

    rows = docs.select(F.col(key).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return rows.mapInArrow(score, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")


def keep_good(docs: DataFrame, forest: Forest, least: float, text: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores ``least`` or more."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = text_slices(iter([pa.record_batch([texts], names=["text"])]), "text")
        return pa.concat_arrays([pa.array(forest.score(np.array([text_statistics(t) for t in part["text"].to_pylist()], dtype=float)))
                                 for part in parts])

    # Python gets the text alone and returns a number, so whole rows stay in the JVM.
    return docs.where(score(F.coalesce(F.col(text), F.lit(""))) >= least)
