"""From raw documents to token ids for training, in stages that each work on what the last one kept.

``STAGES`` lists a name and a function of (spark, docs, location) for each stage; ``location`` is the
folder of the input tables.  All stages but the last return the columns of ``docs``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import bpe_automaton, exact_dedup, near_copies, quality, source_mix
from salesmart.llm.queries import LEAST_QUALITY, tokenizer_file
from salesmart.llm.storage import stored

# Column that numbers the rows of a stage's input.  Ids may be missing or repeated, so they cannot tell rows apart.
ROW = "row_number"


def drop_poor(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents that the quality classifier does not reject; a null text is judged as an empty one."""
    forest = quality.fit_quality(docs, spark.read.parquet(f"{location}/labels.parquet"))
    return quality.keep_good(docs, forest, LEAST_QUALITY)


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number for each row, stored so that every reader sees the same numbers."""
    return stored(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered")


def keep_one(rows: DataFrame, groups: DataFrame, best: Callable[[Column], Column]) -> DataFrame:
    """``rows`` without all but the ``best`` id of each group; of rows that share this id, one stays.

    ``groups`` holds row numbers and the ``group`` of each.  Rows that are in no group stay.
    """
    members = stored(groups.join(rows.select(ROW, "doc_id"), ROW), "members")
    staying = members.groupBy("group").agg(best(F.struct("doc_id", ROW)).alias("best")).select(f"best.{ROW}")
    # Stored, so that a small number of copies is known to be small and the texts need no shuffle.
    dropped = stored(members.select(ROW).join(staying, ROW, "left_anti"), "dropped")
    return rows.join(dropped, ROW, "left_anti").drop(ROW)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """One document of each text, that with the largest id; rows without an id stay."""
    rows = numbered(docs)
    copies = exact_dedup.find_exact_copies(rows.where("doc_id is not null"), key=ROW).where("group_size > 1")
    return keep_one(rows, copies.select(F.col("doc_id").alias(ROW), F.col("keep_id").alias("group")), F.max)


def drop_near_copies(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """One document of each group of near copies, that with the smallest id; rows without an id stay."""
    rows = numbered(docs)
    copies = near_copies.near_copy_groups(rows.where("doc_id is not null"), key=ROW)
    return keep_one(rows, copies.select(F.col("doc_id").alias(ROW), F.col("component_id").alias("group")), F.min)


def mix(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents as often as the source mixture takes them, which may be several times or never."""
    rows = numbered(docs)
    # Rows that share an id, or have none, are told apart by their texts, so that the mix is the same in any row order.
    mixed = source_mix.mix_sources(rows.withColumn("content", F.xxhash64("text")), also=("content", ROW))
    return (rows.join(mixed.where("copies > 0").select(ROW, "copies"), ROW)
            .withColumn("copies", F.explode(F.sequence(F.lit(1), "copies"))).select(docs.columns))


def tokenize(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """``doc_id``, byte-pair ``ids`` and the ``text`` that they decode to."""
    file = tokenizer_file("byte_bpe_50k.json")
    return bpe_automaton.decode_ids(bpe_automaton.encode_texts(docs, file), file)


STAGES = [("quality", drop_poor), ("exact copies", drop_exact_copies), ("near copies", drop_near_copies),
          ("mixture", mix), ("tokens", tokenize)]


def run(spark: SparkSession, location: str) -> DataFrame:
    """Apply all stages to the documents; each result is stored before the next stage reads it."""
    docs = spark.read.parquet(f"{location}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, location), name.replace(" ", "-"))
    return docs
