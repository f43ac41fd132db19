"""Spelling variants of words, found by an index of grams of different lengths.

Grams that many words share are extended by the next letter, letter by letter, so the lists of the index
stay short.  A word has a gram at each place where one fits.  One edit changes only the grams that cover
its place; so two words one edit apart share all but at most that many, and each word need only be listed
under one more of its rarest grams than an edit can change.  Words that meet in a list are compared.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.batches import text_slices
from salesmart.llm.storage import stored

LETTERS = "A-Za-zÀ-ÿ"
# Grams are frequent when over one in this many of all places in words has them.
FREQUENT = 100_000
LONGEST_GRAM = 8
# Different strings that a task counts before it hands its counts over.
COUNTED = 300_000


def _tally(groups: Iterable[Iterable[str]]) -> Iterator[pa.RecordBatch]:
    """Counts of strings; one that comes often may be counted in several parts."""
    counts: Counter[str] = Counter()

    def batch() -> pa.RecordBatch:
        return pa.record_batch([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

    for group in groups:
        counts.update(group)
        if len(counts) > COUNTED:
            yield batch()
            counts.clear()
    yield batch()


def count_words(docs: DataFrame, least_letters: int = 5, least_count: int = 3, text: str = "text") -> DataFrame:
    """``word`` and ``n`` of all words of ``docs`` that are long and frequent enough.

    Words are runs of the letters A to Z, which are lower-cased, and U+00C0 to U+00FF, which are not.
    A null text has none.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = re.compile(f"[{LETTERS}]{{{least_letters},}}").findall
        yield from _tally(find(text) for batch in text_slices(batches, "text")
                          for text in pc.ascii_lower(batch["text"]).to_pylist() if text)

    return (docs.select(F.col(text).alias("text")).mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count))


def longest_gram(letters: int) -> int:
    """Longest gram in words of ``letters`` and one more letters: wherever an edit is, it leaves two grams."""
    return max(2, min(LONGEST_GRAM, (letters + 1) // 2))


def padded(word: str) -> str:
    """Signs at both ends, so that grams there differ from those inside."""
    return f"^{word}$"


def frequent_grams(words: DataFrame) -> dict[str, int]:
    """Grams of at least two letters that are extended, and how often they occur: at most :data:`FREQUENT` of each length."""
    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _tally((w[p:p + q] for q in range(2, longest_gram(len(w) - 2)) for p in range(len(w) - q + 1))
                          for batch in batches for w in map(padded, batch["word"].to_pylist()))

    places = words.agg(F.sum(F.length("word") + 1)).first()[0] or 0
    found = (words.select("word").mapInArrow(grams, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
             .where(F.col("n") > places / FREQUENT))
    return {row["word"]: row["n"] for row in found.toLocalIterator()}


def decompose(word: str, frequent: dict[str, int], longest: int) -> list[tuple[int, int]]:
    """Start and end of the gram at each place of a padded word: the shortest that is not frequent, or the longest.

    A place where the word ends before its gram does has none.
    """
    grams, n = [], len(word)
    for start in range(n - 1):
        end = start + 2
        while end - start < longest and end <= n and word[start:end] in frequent:
            end += 1
        if end <= n:
            grams.append((start, end))
    return grams


def most_affected(grams: list[tuple[int, int]], n: int) -> int:
    """How many grams one edit can change: the most that cover one place."""
    change = [0] * (n + 1)
    for start, end in grams:
        change[start] += 1
        change[end] -= 1
    most = now = 0
    for step in change:
        now += step
        most = max(most, now)
    return most


def listings(word: str, frequent: dict[str, int]) -> set[tuple[int, bool, str]]:
    """Lists of the index that hold ``word``: letters of the shorter words there, if this word is longer, and shared text.

    An edit that leaves a gram alone lies on one side of it, so the list of a gram is divided by all that lies on its
    other side.  Of the side with the edit one half is left alone as well, which divides the lists of frequent grams again.
    """
    w, lists = padded(word), set()
    for longer in (False, True):
        letters = len(word) - longer
        grams = decompose(w, frequent, longest_gram(letters))
        order = sorted((frequent.get(w[a:b], 0), a - b, w[a:b], a) for a, b in grams)
        for often, length, _, start in order[:most_affected(grams, len(w)) + 1]:
            end = start - length
            shared = [w[:end], w[start:]]
            if often:
                after, before = letters + 2 - end, letters + 2 - (len(w) - start)
                shared = [w[:end + after // 2], f"{w[:end]} {w[len(w) - (after - after // 2):]}",
                          w[start - before // 2:], f"{w[:before - before // 2]} {w[start:]}"]
            lists.update((letters, longer, text) for text in shared)
    return lists


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n``, ``near`` and ``near_n`` for all words one inserted, deleted or replaced letter apart, both ways.

    ``words`` holds each ``word`` once, with at least two letters, and its count ``n``.
    """
    frequent = frequent_grams(words)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in range(0, len(batch), 2000):
                some = batch.slice(part, 2000)
                rows = [(i, *listing) for i, word in enumerate(some["word"].to_pylist()) for listing in listings(word, frequent)]
                at, letters, longer, shared = zip(*rows)
                at = pa.array(at)
                yield pa.record_batch([some["word"].take(at), some["n"].take(at), pa.array(letters, pa.int32()), pa.array(longer),
                                       pa.array(shared)], names=["word", "n", "letters", "longer", "shared"])

    lists = (words.select("word", "n").mapInArrow(index, "word string, n long, letters int, longer boolean, shared string")
             .select(F.xxhash64("letters", "shared").alias("list"), "word", "n", "longer"))
    lists = stored(lists, "word-lists")
    a, b = lists.where("not longer").alias("a"), lists.alias("b")
    near = (F.col("b.longer") | (F.col("a.word") < F.col("b.word"))) & (F.levenshtein("a.word", "b.word", 1) == 1)
    pairs = (a.join(b, (F.col("a.list") == F.col("b.list")) & near)
             .select(F.col("a.word").alias("word"), F.col("a.n").alias("n"), F.col("b.word").alias("near"), F.col("b.n").alias("near_n"))
             .distinct())
    pairs = stored(pairs, "near-words")
    return pairs.union(pairs.select("near", "near_n", "word", "n"))


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow ``form`` from each ``word`` to the end, ``root``.  Each turn doubles the steps taken."""
    heads = forms.select("word", F.col("form").alias("root"))
    while True:
        heads = stored(heads, "roots")
        further = heads.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if heads.join(further, "root", "left_semi").isEmpty():
            return heads
        heads = heads.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))


def spelling_groups(words: DataFrame, ratio: int = 2) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for each of ``words``.

    A word's form is the most frequent word one letter apart (the first in code-point order of equals), if that is
    at least ``ratio`` times as frequent; else null.  ``root`` ends the chain of forms, and is the word itself if it has
    none.  ``n_near`` counts the words one letter apart.  ``ratio`` is over 1, so that chains end.
    """
    words = stored(words.select("word", "n"), "words")
    best = (near_words(words).groupBy("word", "n")
            .agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
            .select("word", "n_near", F.when(-F.col("best.order") >= ratio * F.col("n"), F.struct(
                F.col("best.near").alias("form"), (-F.col("best.order")).alias("form_n"))).alias("best"))
            .select("word", "n_near", "best.form", "best.form_n"))
    best = stored(best, "forms")
    return (words.join(best, "word", "left").join(last_forms(best.where("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"))
