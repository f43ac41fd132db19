"""Mix documents of several sources to target weights by systematic sampling.

Every source gets a share of all words by weight, limited to a number of copies of what it has.
Within a source the documents stand in order of size, each with the same expected number of copies.
The running sum of these expectations, shifted by one random offset, crosses integers; a document
is taken once for each integer that its step crosses.  Ordering by size spreads the sample evenly
over short and long documents.  Very long ones are settled first, and the others then share what is
left of the target, so the words taken stay close to it.  Everything runs in built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.storage import stored

# Documents of one source and size are numbered within this many hash buckets, so that no task
# has to order a large group of equal documents by itself.
BUCKETS = 256
# Documents of over one in this many of a source's target words are settled first.
LONG = 200


def word_count(text: Column) -> Column:
    """Number of runs of characters other than space, tab, line feed, VT, FF and CR; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], most_copies: int) -> DataFrame:
    """``source``, ``source_size`` and ``target`` words from a table of ``source`` and ``size``.

    Sources in code point order, null last, take ``weights`` in turn and share all words by them.
    No target exceeds ``most_copies`` times its source's size; what is above is shared again among
    the others.  The shares are found at once as a common level per unit of weight: sources sorted
    by how soon they fill up, the level is what the full ones leave over for the weights of the rest.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(turn) - 1) % len(weights) + 1))
    weighed = (per_source.withColumn("weight", weight.cast("double"))
               .withColumn("most", (F.col("source_size") * most_copies).cast("double"))
               .withColumn("fills_at", F.col("most") / F.col("weight")))
    order = Window.orderBy("fills_at", F.col("source").isNull(), "source")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
             / F.sum("weight").over(onward))
    return (weighed.withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("fills_at"), F.col("level"))).over(everything))
            .select("source", "source_size",
                    F.least("most", F.coalesce("level", F.lit(float("inf"))) * F.col("weight")).alias("target")))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most_copies: int = 3, seed: int = 7,
                key: str = "doc_id", text: str = "text", source: str = "source",
                also: tuple[str, ...] = ()) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` for every document.

    ``copies`` (0 to ``most_copies``) says how often the mix takes the document.  Runs with the same
    rows and ``seed`` agree, however the rows are partitioned.  A null or blank text has size 0 and a
    null source is a source of its own; a source without words takes no copies.  Rows that repeat a
    key are separate documents.  An empty table gives an empty result.  The columns named in ``also``
    are returned too, and order the rows that repeat a key.
    """
    sized = stored(docs.select(F.col(key).alias("doc_id"), F.col(source).alias("source"),
                               word_count(F.col(text)).alias("size"),
                               F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(BUCKETS)).alias("bucket"), *also), "sizes")
    targets = source_targets(sized, weights, most_copies)
    cells = sized.groupBy("source", "size", "bucket").agg(F.count(F.lit(1)).alias("n"))
    of_size = cells.groupBy("source", "size").agg(F.sum("n").alias("n"))
    shorter = Window.partitionBy("source").orderBy("size").rowsBetween(Window.unboundedPreceding, -1)
    of_size = of_size.select(F.col("source").alias("s"), F.col("size").alias("z"),
                             F.coalesce(F.sum("n").over(shorter), F.lit(0)).alias("shorter"))
    earlier = Window.partitionBy("source", "size").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (cells.withColumn("earlier", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
              .join(of_size, F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("z")))
              .select("s", "z", F.col("bucket").alias("b"), (F.col("shorter") + F.col("earlier")).alias("start")))
    place = F.row_number().over(Window.partitionBy("source", "size", "bucket").orderBy("doc_id", *also))
    placed = (sized.withColumn("place", place)
              .join(starts, F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("z"))
                    & (F.col("bucket") == F.col("b")))
              .select("doc_id", "source", "size", (F.col("start") + F.col("place")).alias("rank"), *also))
    rates = targets.select(F.col("source").alias("s"), "source_size", "target",
                           F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size"))
                           .otherwise(0.0).alias("rate"),
                           # A multiple of 2**-20, so that whole rates cross exactly as many integers.
                           (F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 20)) / (1 << 20)).alias("offset"))

    def crossed(rate: str) -> Column:
        """Integers between the running sums of expected copies before and after a document."""
        before, after = (F.floor(F.col("offset") + F.col(rate) * rank) for rank in (F.col("rank") - 1, F.col("rank")))
        return (after - before).cast("int")

    dealt = stored(placed.join(rates, F.col("source").eqNullSafe(F.col("s"))).withColumn("copies", crossed("rate")), "copies")
    # One very long document more or less would miss the target, so the shorter ones make up for what the long ones took.
    long = F.col("size") * LONG > F.col("target")
    short_size = F.sum(F.when(~long, F.col("size")))
    rest = dealt.groupBy(F.col("source").alias("r")).agg(F.when(short_size > 0, F.greatest(F.lit(0.0), F.least(
        F.lit(float(most_copies)), (F.first("target") - F.coalesce(F.sum(F.when(long, F.col("size") * F.col("copies"))), F.lit(0))) / short_size)))
        .otherwise(0.0).alias("rest"))
    return (dealt.join(rest, F.col("source").eqNullSafe(F.col("r")))
            .select("doc_id", "source", "size", "source_size", "target",
                    F.when(long, F.col("copies")).otherwise(crossed("rest")).alias("copies"), *also))
