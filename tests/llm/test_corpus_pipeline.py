"""Stages of the corpus pipeline on rows whose ids are missing or repeated."""

from collections import Counter

import pytest

import corpus_pipeline
from salesmart.llm import source_mix

DOCS = "doc_id long, text string, source string"


def kept(stage, docs):
    found = stage(docs.sparkSession, docs, "")
    assert found.columns == docs.columns
    return Counter((r.doc_id, r.text) for r in found.collect())


@pytest.mark.parametrize("stage, stays", [(corpus_pipeline.drop_exact_copies, 9), (corpus_pipeline.drop_near_copies, 3)])
def test_copies_are_dropped_by_row(spark, stage, stays):
    # Id 3 and id 9 each have a second text of their own; id 5 was loaded twice.
    copied, twice, other, more, unnamed = (" ".join(f"{c}{i}" for i in range(20)) for c in "abcde")
    docs = spark.createDataFrame([(3, copied, "s"), (9, copied, "s"), (3, other, "s"), (9, more, "s"), (5, twice, "s"),
                                  (5, twice, "s"), (None, unnamed, "s"), (None, copied, "s")], DOCS).repartition(3)
    assert kept(stage, docs) == Counter([(stays, copied), (3, other), (9, more), (5, twice), (None, unnamed), (None, copied)])


def test_mixture_takes_rows_without_or_with_repeated_ids(spark):
    rows = [(None if i % 3 == 0 else i // 4, f"w{i} " * (1 + i % 5), f"s{i % 2}") for i in range(240)]
    docs = spark.createDataFrame(rows, DOCS)
    planned = source_mix.mix_sources(docs).collect()
    found = kept(corpus_pipeline.mix, docs)
    assert found == kept(corpus_pipeline.mix, docs.repartition(5))
    assert sum(found.values()) == sum(r.copies for r in planned)
    assert any(key is None for key, _ in found)
