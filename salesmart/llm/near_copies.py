"""Groups of near copies by an exact join in the metric space of Jaccard distance.

A document is the set of its word shingles.  Two kinds of pivots divide the space:

* Shingles are the first pivots.  A document is nearest to the shingles that it holds, and rare ones
  come first, so its home region is that of its rarest shingle.  The boundary windows follow from the
  distance limit: two sets within it share one of the few rarest shingles of both, so copies of a
  document go to these regions and no others.
* Inside a region documents are pivots in turn, largest first.  By the triangle inequality sizes, which
  are distances to the empty set, and parities of the shingles in each hash bucket bound the distance
  of two documents from below.  Only pairs within the bound are compared on their full sets.

The join is repeated on what its first pass leaves apart.  First each document meets one pivot, which
puts most near copies in one group.  Groups that may still hold a link then form families, and each
family is joined on its full sets, skipping pairs that are in one group by then.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.batches import runs, text_slices
from salesmart.llm.components import connected
from salesmart.llm.storage import stored

# Frequent shingles are those with over one in this many of all; so there are no more than that.
FREQUENT = 1_000_000
# Members of a region that meet in one task.
BLOCK = 1024
# Hash buckets of keys that tell which texts are read again.
KEY_BUCKETS = 1 << 20
# Bytes of text that a task divides into shingles at once.
SLICE = 1_000_000
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def shingle_sets(texts: pa.Array, words: int = 5) -> list[np.ndarray]:
    """For each text the sorted 64-bit hashes of its distinct shingles of ``words`` words.

    Words are split at ASCII white space, with A-Z lower-cased.  A shorter text is one shingle; a text
    without words has none.
    """
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    flat = lists.flatten().dictionary_encode()
    spelled = flat.dictionary.to_numpy(zero_copy_only=False)
    hashed = _mix(pd.util.hash_array(spelled, categorize=False)) if len(spelled) else np.zeros(0, np.uint64)
    real = np.array(spelled != "", dtype=bool)[flat.indices.to_numpy()]  # white space at an end leaves an empty word
    before = np.concatenate([[0], np.cumsum(real)])
    ends = before[lists.offsets.to_numpy() - lists.offsets[0].as_py()]
    word = hashed[flat.indices.to_numpy()[real]]
    rolled = np.zeros(max(0, len(word) - words + 1), np.uint64)
    for k in range(words):
        rolled = rolled * _STEP + word[k:len(rolled) + k]
    rolled = _mix(rolled)
    sets = []
    for start, end in pairwise(ends.tolist()):
        if end - start >= words:
            sets.append(np.unique(rolled[start:end - words + 1]))
        else:
            one = np.full(min(1, end - start), end - start, np.uint64)
            for w in word[start:end]:
                one = one * _STEP + w
            sets.append(_mix(one))
    return sets


def bucket_parity(shingles: np.ndarray) -> bytes:
    """A bit for each hash bucket that holds an odd number of shingles; one to two buckets a shingle.

    Two sets differ in at least as many shingles as these bits differ.
    """
    buckets = max(64, 1 << len(shingles).bit_length())
    counts = np.bincount((shingles & np.uint64(buckets - 1)).astype(np.int64), minlength=buckets)
    return np.packbits((counts & 1).astype(np.uint8)).tobytes()


class FrequentCounter:
    """Counts shingles in bounded memory; rare ones may be forgotten."""

    def __init__(self) -> None:
        self.values, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.waiting: list[np.ndarray] = []
        self.size = self.total = 0

    def add(self, shingles: np.ndarray) -> None:
        self.waiting.append(shingles)
        self.size += len(shingles)
        self.total += len(shingles)
        if self.size > FREQUENT // 2:
            self.merge()

    def merge(self) -> None:
        new, counts = np.unique(np.concatenate([self.values, *self.waiting]), return_counts=True)
        counts[np.searchsorted(new, self.values)] += self.counts - 1
        keep = counts > 1
        if keep.sum() > FREQUENT:
            keep = counts > np.partition(counts, -FREQUENT)[-FREQUENT]
        self.values, self.counts, self.waiting, self.size = new[keep], counts[keep], [], 0

    def frequent(self) -> tuple[np.ndarray, np.ndarray]:
        self.merge()
        often = self.counts >= self.total / FREQUENT
        return self.values[often], self.counts[often]


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each document, then rows for the frequent shingles of this task."""
    names = ["doc_id", "n", "set_id", "buckets", "shingle", "count"]
    seen = FrequentCounter()
    kind = pa.int64()
    for batch in text_slices(batches, "text", SLICE):
        sets = shingle_sets(batch["text"])
        for s in sets:
            seen.add(s)
        kind = batch["doc_id"].type
        empty = pa.nulls(len(sets), pa.int64())
        yield pa.record_batch([batch["doc_id"], pa.array(list(map(len, sets)), pa.int64()), pa.array(map(set_id, sets), pa.int64()),
                               pa.array(map(bucket_parity, sets), pa.binary()), empty, empty], names=names)
    values, counts = seen.frequent()
    empty = pa.nulls(len(values), pa.int64())
    yield pa.record_batch([pa.nulls(len(values), kind), empty, empty, pa.nulls(len(values), pa.binary()),
                           pa.array(values.view(np.int64)), pa.array(counts)], names=names)


def set_id(shingles: np.ndarray) -> int:
    """A 64-bit digest of a set."""
    return int(_mix(_mix(shingles + np.uint64(1)).sum(keepdims=True, dtype=np.uint64) + np.uint64(len(shingles))).view(np.int64)[0])


def _windows(percent: int, frequent):
    """Send each different set to the regions of its rarest shingles."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often, counts = frequent.value
        sent: set[int] = set()
        for batch in text_slices(batches, "text", SLICE):
            regions, ids, sizes = [], [], []
            for s in shingle_sets(batch["text"]):
                own = set_id(s)
                if not len(s) or own in sent:
                    continue
                if len(sent) < 1_000_000:
                    sent.add(own)
                width = len(s) - -(-percent * len(s) // 100) + 1
                if len(often):
                    at = np.minimum(np.searchsorted(often, s), len(often) - 1)
                    s = s[np.argsort(np.where(often[at] == s, counts[at], 0), kind="stable")]
                regions.append(s[:width])
                ids.append(own)
                sizes.append(len(s))
            n = list(map(len, regions))
            if n:
                yield pa.record_batch([pa.array(np.concatenate(regions).view(np.int64)), pa.array(np.repeat(ids, n)),
                                       pa.array(np.repeat(sizes, n).astype(np.int32))], names=["region", "set_id", "n"])
    return send


class _Region:
    """Documents that meet in one region, largest first, with bounds on their distances."""

    def __init__(self, ids: np.ndarray, n: np.ndarray, buckets: list[bytes], percent: int):
        self.ids, self.n, self.percent = ids, n, percent
        # The number of buckets follows from the size, so equal widths lie together.
        widths = np.fromiter(map(len, buckets), int, len(buckets))
        starts = [0, *(np.flatnonzero(np.diff(widths)) + 1).tolist(), len(widths)]
        self.parts = [(a, b, np.frombuffer(b"".join(buckets[a:b]), np.uint64).reshape(b - a, -1))
                      for a, b in pairwise(starts)]
        # The last document that is large enough to be near each one.
        self.reach = np.searchsorted(-100 * n, -percent * n, side="right")

    def near(self, pivot: int) -> np.ndarray:
        """Smaller documents that may lie within the limit of ``pivot``."""
        reach, found, own = self.reach[pivot], [], None
        for start, end, counts in self.parts:
            if start <= pivot < end:
                own = counts[pivot - start]
            low, high = max(start, pivot + 1), min(end, reach)
            if low >= high or own is None:
                continue
            theirs, mine = counts[low - start:high - start], own
            while len(mine) > theirs.shape[1]:
                mine = mine[:len(mine) // 2] ^ mine[len(mine) // 2:]
            apart = np.bitwise_count(theirs ^ mine).sum(axis=1, dtype=np.int64)
            both = self.n[low:high] + self.n[pivot]
            found.append(low + np.flatnonzero((100 + self.percent) * apart <= (100 - self.percent) * both))
        return np.concatenate(found) if found else np.zeros(0, int)


def _pair_batch(pairs: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    a, b = map(np.concatenate, zip(*pairs)) if pairs else (np.zeros(0, np.int64),) * 2
    once = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)], axis=1), axis=0)
    return pa.record_batch([pa.array(once[:, 0]), pa.array(once[:, 1])], names=["a", "b"])


def _to_pivots(percent: int):
    """Pair each member of a region with the first pivot that it may be near to."""
    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for groups in runs(batches, "region"):
            pairs = []
            for rows in groups:
                region = _Region(rows["set_id"], rows["n"], rows["buckets"], percent)
                left = np.ones(len(region.ids), bool)
                for pivot in range(len(left) - 1):
                    if left[pivot] and region.reach[pivot] > pivot + 1:
                        near = region.near(pivot)
                        near = near[left[near]]
                        left[near] = False
                        pairs.append((np.full(len(near), region.ids[pivot]), region.ids[near]))
            yield _pair_batch(pairs)
    return pair


class _Groups:
    """Groups of one region or family as links merge them."""

    def __init__(self) -> None:
        self.above: dict[int, int] = {}

    def top(self, x: int) -> int:
        while (up := self.above.get(x, x)) != x:
            self.above[x] = self.above.get(up, up)
            x = up
        return x

    def join(self, x: int, y: int) -> bool:
        """Merge two groups; false if they were one."""
        x, y = self.top(x), self.top(y)
        self.above[max(x, y)] = min(x, y)
        return x != y


def _families(percent: int):
    """Link the groups of a region that have members which may be near each other."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for regions in runs(batches, "region"):
            pairs = []
            for rows in regions:
                region, merged = _Region(rows["set_id"], rows["n"], rows["buckets"], percent), _Groups()
                group = rows["component"]
                for pivot in range(len(group) - 1):
                    if region.reach[pivot] > pivot + 1:
                        pairs += [(group[[pivot]], np.array([g])) for g in np.unique(group[region.near(pivot)])
                                  if merged.join(int(group[pivot]), int(g))]
            yield _pair_batch(pairs)
    return link


def _join_family(percent: int):
    """Compare the full sets of a family's documents until its groups are merged or known to be apart."""
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for families in runs(batches, "region"):
            pairs = []
            for rows in families:
                region, merged = _Region(rows["set_id"], rows["n"], rows["buckets"], percent), _Groups()
                group = rows["component"].tolist()
                sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
                for pivot in range(len(group) - 1):
                    for other in region.near(pivot) if region.reach[pivot] > pivot + 1 else ():
                        if (merged.top(group[pivot]) != merged.top(group[other])
                                and _linked(sets[pivot], sets[other], percent)):
                            merged.join(group[pivot], group[other])
                            pairs.append((region.ids[[pivot]], region.ids[[other]]))
            yield _pair_batch(pairs)
    return join


def _linked(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets share at least ``percent`` percent of their union."""
    at = np.minimum(np.searchsorted(x, y), len(x) - 1)
    both = int((x[at] == y).sum())
    return 100 * both >= percent * (len(x) + len(y) - both)


def _meet(members: DataFrame, *keys: str) -> DataFrame:
    """Bring the members of each region together, largest first, under one number for ``keys``."""
    return (members.withColumn("region", F.xxhash64(*keys)).repartition("region")
            .sortWithinPartitions("region", F.desc("n"), "set_id"))


def _compare(percent: int):
    """Keep the pairs whose sets are within the limit."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["set_a"], batch["set_b"]):
                keep.append(_linked(*(np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y)), percent))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return compare


def near_copy_groups(docs: DataFrame, percent: int = 75, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    Two documents link when the shingles they share are at least ``percent`` percent of those in either;
    a component is what links connect, named by its smallest key.  Texts with equal shingle sets link.  A
    null or blank text has no shingles and no links.  Keys are integers.  A row with a null key belongs to
    the component of an equal text, else it has a null component.  Rows that repeat a key are compared by
    one of their texts.  Other columns are not returned.  Sets are compared by 64-bit hashes of their shingles.
    """
    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    found = stored(rows.mapInArrow(_describe, "doc_id long, n long, set_id long, buckets binary, shingle long, count long"),
                   "shingles")
    described = found.where("n is not null")
    total = described.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    # At most FREQUENT rows, since their counts add up to the total at most.
    often = (found.where("shingle is not null").groupBy("shingle").agg(F.sum("count").alias("count"))
             .where(F.col("count") > max(1, total / FREQUENT)).toArrow().sort_by("shingle"))
    values = often["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(values)
    frequent = docs.sparkSession.sparkContext.broadcast((values[order], often["count"].to_numpy()[order]))

    whole = Window.partitionBy("region")
    entries = rows.mapInArrow(_windows(percent, frequent), "region long, set_id long, n int")
    # A member stays where the next smaller or larger one is within its reach.  Many regions have the same
    # members; one of them is enough.
    by_size = whole.orderBy("n", "set_id")
    regions = stored(entries.withColumn("others", F.min("set_id").over(whole) != F.max("set_id").over(whole))
                     .withColumn("same", F.sum(F.xxhash64("set_id").cast("decimal(20,0)")).over(whole)).where("others")
                     .withColumn("smaller", F.lag("n").over(by_size)).withColumn("larger", F.lead("n").over(by_size))
                     .where(f"100L * smaller >= {percent}L * n or 100L * n >= {percent}L * larger")
                     .select(F.xxhash64("same").alias("region"), "set_id", "n").distinct(), "regions")
    classes = stored(described.where("n > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.any_value("buckets").alias("buckets"),
        F.any_value("n").cast("int").alias("n")), "sets")
    blocks = F.ceil(F.count(F.lit(1)).over(whole) / BLOCK).cast("int")
    dealt = (regions.withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("set_id"), F.col("blocks")))
             .join(classes.select("set_id", "buckets"), "set_id"))
    pairs = stored(_meet(dealt, "region", "block").select("region", "set_id", "n", "buckets")
                   .mapInArrow(_to_pivots(percent), "a long, b long").distinct(), "pairs")
    ends = pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct()
    sets = _full_sets(rows, classes.join(ends, "set_id"))
    links = stored(pairs.join(sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("set_a")), "a")
                   .join(sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("set_b")), "b")
                   .select("a", "b", "set_a", "set_b").mapInArrow(_compare(percent), "a long, b long"), "links")
    groups = stored(classes.select("set_id").join(connected(links).withColumnRenamed("id", "set_id"), "set_id", "left")
                    .select("set_id", F.coalesce("component", "set_id").alias("component")), "groups")

    apart = (_in_blocks(regions.join(groups, "set_id")
                        .withColumn("open", F.min("component").over(whole) != F.max("component").over(whole))
                        .withColumn("members", F.count(F.lit(1)).over(whole))
                        .where("open and members > 2"))  # two members have met already
             .join(classes.select("set_id", "buckets"), "set_id"))
    families = connected(_meet(apart, "region", "first", "second").select("region", "set_id", "n", "buckets", "component")
                         .mapInArrow(_families(percent), "a long, b long"))
    relatives = stored(groups.join(families.select(F.col("id").alias("component"), F.col("component").alias("region")), "component")
                       .join(classes, "set_id"), "relatives")
    members = _in_blocks(relatives).join(_full_sets(rows, relatives), "set_id")
    more = (_meet(members, "region", "first", "second")
            .select("region", "set_id", "n", "buckets", "component", "shingles")
            .mapInArrow(_join_family(percent), "a long, b long"))
    groups = connected(links.union(more))

    named = (classes.select("set_id", "doc_id").join(groups.withColumnRenamed("id", "set_id"), "set_id")
             .withColumn("component_id", F.min("doc_id").over(Window.partitionBy("component")))
             .select("set_id", "component_id"))
    own = classes.select("set_id", F.col("doc_id").alias("smallest"))
    return (described.select("doc_id", "n", "set_id").join(own, "set_id", "left").join(named, "set_id", "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "smallest", "doc_id").alias("component_id")))


def _in_blocks(members: DataFrame) -> DataFrame:
    """Deal the members of large regions into blocks, and each block to its meetings with all blocks."""
    size = F.count(F.lit(1)).over(Window.partitionBy("region"))
    return (members.withColumn("blocks", F.ceil(size / BLOCK).cast("int"))
            .withColumn("block", F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("first", F.least("block", "other")).withColumn("second", F.greatest("block", "other"))
            .drop("blocks", "block", "other"))


def _full_sets(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """``set_id`` and ``shingles`` of the documents in ``wanted``, each read from one text."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", SLICE):
            sets = [s.tobytes() for s in shingle_sets(batch["text"])]
            yield pa.record_batch([batch["set_id"], pa.array(sets, pa.binary())], names=["set_id", "shingles"])

    wanted = stored(wanted.select("set_id", "doc_id"), "wanted")
    # At most KEY_BUCKETS numbers.  They keep most other texts out of the shuffle that the join may need.
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(KEY_BUCKETS)).alias("bucket")
    few = rows.withColumn("bucket", bucket).join(F.broadcast(wanted.select(bucket).distinct()), "bucket", "left_semi")
    return stored(few.join(wanted, "doc_id").select("set_id", "text")
                  .mapInArrow(read, "set_id long, shingles binary"), "sets")
