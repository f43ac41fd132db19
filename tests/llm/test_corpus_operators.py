"""Corpus operators on small made-up rows, against brute force, round trips or worked results."""

import hashlib
import os
import random
import tracemalloc
import zlib
from unittest.mock import MagicMock

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salesmart.llm import (bpe_automaton, chat_format, components, exact_dedup, html_text, near_copies, page_layouts,
                           quality, queries, source_mix, token_files, url_filter, vector_search)

DOCS = "doc_id long, text string, source string"


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def by_id(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}


@pytest.fixture(scope="module")
def docs(spark):
    pick = random.Random(3)
    words = ["alpha", "beta", "Gamma", "delta,", "été", "x", "42", "über-"]
    long = " ".join(pick.choice(words) + str(i % 97) for i in range(9000))
    base = [f"w{i}" for i in range(60)]
    near = base[:58] + ["changed", "words"]
    rows = [(1, "a b c", "s1"), (2, "a b c", "s1"), (3, None, None), (4, "", "s2"), (5, long, "s2"), (6, long, "s1"),
            (7, " ".join(base), "s1"), (8, " ".join(near).upper(), "s2"), (9, " ".join(reversed(base)), None),
            (10, " \n\t ", "s1"), (None, "a b c", "s3"), (12, "A  b c", "s2")]
    return spark.createDataFrame(rows, DOCS).withColumn("n", F.lit(1)).withColumn("kept", F.lit("clash")).repartition(3)


def test_url_rules(spark):
    pages = spark.createDataFrame(
        [(1, "http://WWW.Example.com/en/a?x#y"), (2, "https://example.com/en/"), (3, "http://a.net/priv8/b"),
         (4, "http://notexample.com/en/"), (5, None), (6, "no scheme"), (7, "http://example.com"), (7, "http://example.com")],
        "page_id int, url string")
    rules = url_filter.rule_table(spark, [("com", "/", "allow"), ("example.com", "/en/", "block"),
                                          ("www.example.com", "/en/", "allow"), ("net", "/priv", "block")])
    rows = url_filter.judge_urls(pages, rules).collect()
    assert len(rows) == 8
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in rows}
    assert found[1] == ("www.example.com", "/en/a", "www.example.com/en/", "allow")
    assert found[2][2:] == ("example.com/en/", "block")
    assert found[3][2:] == ("net/priv", "block")
    assert found[4][2:] == ("com/", "allow")
    assert found[5] == found[6] == ("", "", None, "allow")
    assert found[7] == ("example.com", "", None, "allow")


def test_exact_copies(docs):
    rows = by_id(exact_dedup.find_exact_copies(docs))
    assert (rows[1].keep_id, rows[1].group_size, rows[1].kept) == (2, 3, False)
    assert rows[None].keep_id == 2 and not rows[None].kept
    assert rows[3].keep_id == 4 and rows[6].kept and rows[12].kept
    assert rows[4].text_sha256 == hashlib.sha256(b"").hexdigest()
    assert exact_dedup.find_exact_copies(docs.limit(0)).count() == 0


def test_fingerprint_coding_round_trip():
    for values in ([], [0], [5, 6, 7], sorted(random.Random(1).sample(range(1 << 40), 500))):
        values = np.array(values, dtype=np.int64)
        assert (exact_dedup.golomb_decode(len(values), *exact_dedup.golomb_encode(values)) == values).all()


def test_near_copy_groups(docs):
    rows = by_id(near_copies.near_copy_groups(docs.where("doc_id is not null")))
    groups = {i: r.component_id for i, r in rows.items()}
    assert groups == {1: 1, 2: 1, 3: 3, 4: 4, 5: 5, 6: 5, 7: 7, 8: 7, 9: 9, 10: 10, 12: 1}
    assert [rows[i].n_shingles for i in (1, 3, 7, 10)] == [1, 0, 56, 0]
    assert near_copies.near_copy_groups(docs.limit(0)).count() == 0


def test_components_of_a_long_path(spark):
    links = spark.range(40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = by_id(components.connected(links), "id")
    assert len(found) == 41 and {r.component for r in found.values()} == {0}


def test_mixture_meets_targets(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("w "), (F.col("id") % 50).cast("int")).alias("text"),
                                    F.when(F.col("id") % 3 > 0, F.concat(F.lit("s"), (F.col("id") % 3).cast("string"))).alias("source"))
    rows = source_mix.mix_sources(docs).collect()
    assert sorted(rows) == sorted(source_mix.mix_sources(docs.repartition(7)).collect())
    total = sum(r["size"] for r in rows)
    for source, weight in (("s1", 1), ("s2", 2), (None, 3)):
        own = [r for r in rows if r.source == source]
        assert own[0].target == pytest.approx(total * weight / 6)
        assert abs(sum(r["size"] * r.copies for r in own) - own[0].target) <= 100


def test_byte_pairs_match_the_library(docs):
    file = tokenizer("byte_bpe_50k.json")
    library = Tokenizer.from_file(file)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    rows = by_id(bpe_automaton.decode_ids(bpe_automaton.encode_texts(docs, file), file))
    for key, text in texts.items():
        assert rows[key].ids == library.encode(text, add_special_tokens=False).ids
        assert rows[key].text == text
    coder, pick = bpe_automaton.coder(file), random.Random(2)
    for _ in range(500):
        text = "".join(pick.choice("ab \n'sthe<|>0é .\x1c　") for _ in range(40)) + "<|endoftext|>  x"
        assert np.frombuffer(coder.encode(text), "<i4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_decoding_needs_little_memory():
    file = tokenizer("byte_bpe_50k.json")
    library = Tokenizer.from_file(file)
    some = library.encode("A gr\u00fcn \U0001f600 word<|endoftext|>", add_special_tokens=False).ids
    # The lists without their fifth token end a character early.
    ids = [some * 20, None, [], *(some[:n] + some[n + 1:] for n in range(len(some)))] * 300
    rows = pa.record_batch([pa.array(range(len(ids))), pa.array(ids, pa.list_(pa.int32()))], names=["doc_id", "ids"])
    encoded = MagicMock()  # only takes the function that a worker process would run
    bpe_automaton.coder.cache_clear()
    bpe_automaton.decode_ids(encoded, file)
    decode = encoded.select.return_value.mapInArrow.call_args.args[0]
    tracemalloc.start()
    try:
        found = [text for part in decode(iter([rows.slice(0, 7), rows.slice(7)])) for text in part["text"].to_pylist()]
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found == [library.decode(i or [], skip_special_tokens=False) for i in ids]
    assert any("\ufffd" in text for text in found)
    assert most < 30_000_000


def test_words_are_encoded_alike_after_they_were_forgotten(monkeypatch):
    file = tokenizer("byte_bpe_50k.json")
    monkeypatch.setattr(bpe_automaton, "REMEMBERED", 20)
    coder, library, pick = bpe_automaton.TextCoder(file), Tokenizer.from_file(file), random.Random(3)
    for _ in range(300):
        text = " ".join(pick.choice(["the", "there,", "gr\u00fcn!", "x1", "ending"]) + pick.choice("abcdefgh") * pick.randrange(4) for _ in range(9))
        assert np.frombuffer(coder.encode(text), "<i4").tolist() == library.encode(text, add_special_tokens=False).ids
        assert len(coder) + len(coder.earlier) <= 2 * 20 + 2


def test_token_files(spark, docs, tmp_path):
    file, path = tokenizer("word_bpe_49k.json"), str(tmp_path / "tokens")
    token_files.write_token_files(docs, path, file)
    library, place = Tokenizer.from_file(file), 0
    places, stored = by_id(token_files.read_token_index(spark, path)), by_id(spark.read.parquet(path))
    for row in sorted(docs.collect(), key=lambda r: -1 if r.doc_id is None else r.doc_id):
        ids = library.encode(row.text or "", add_special_tokens=False).ids + [2]
        assert stored[row.doc_id].ids == ids and places[row.doc_id].start == place
        place += len(ids)


def test_stored_token_ids_of_rows_without_or_with_repeated_ids(spark, tmp_path):
    texts = [(None, "no id"), (4, "a much longer text of one id"), (4, "short"), (None, "also without any id"), (5, "last")]
    spark.createDataFrame(texts, "doc_id long, text string").coalesce(1).write.parquet(str(tmp_path / "documents.parquet"))
    library = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    ids = [np.array(library.encode(t, add_special_tokens=False).ids + [2], "<i4") for _, t in texts]
    rows = sorted(queries.stored_token_ids(spark, str(tmp_path)).collect(), key=lambda r: r.start)
    assert (sorted((r.doc_id or 0, r.n_tokens, r.ids_crc32) for r in rows)
            == sorted((key or 0, len(i), zlib.crc32(i.tobytes())) for (key, _), i in zip(texts, ids)))
    assert [r.start for r in rows] == [sum(r.n_tokens for r in rows[:i]) for i in range(len(rows))]


def test_nearest_vectors(spark):
    x = np.random.default_rng(0).normal(size=(400, 16))
    x /= np.linalg.norm(x, axis=1)[:, None]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16)]
    found = vector_search.nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"),
                                          F.col("id") % 20 == 0, k=10).collect()
    near = {(r.query_id, r.vec_id) for r in found}
    truth = {(q, int(i)) for q in range(0, 400, 20) for i in np.argsort(-(x @ x[q]))[1:11]}  # the first is the query
    assert len(near & truth) >= 0.9 * len(truth) and max(r.rank for r in found) == 10


@pytest.mark.parametrize("n, spread, repeats", [(15, 1.0, 1), (300, 0.01, 1), (30, 0.01, 25)])
def test_nearest_vectors_fill_all_ranks(spark, n, spread, repeats):
    # Few candidates, candidates in one tight cluster that most queries lie far from, and repeated rows.
    pick = np.random.default_rng(1)
    x = pick.normal(size=64) * (spread < 1) + spread * pick.normal(size=(n, 64))
    x = np.concatenate([x, pick.normal(size=(10, 64))])
    x /= np.linalg.norm(x, axis=1)[:, None]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] * repeats
    found = vector_search.nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("id") >= n)
    ranks = {}
    for r in found.collect():
        ranks.setdefault(r.query_id, {})[r.rank] = r.vec_id
        assert r.score == pytest.approx(x[r.query_id] @ x[r.vec_id])
    assert set(ranks) == set(range(n, n + 10))
    for query, near in ranks.items():
        assert sorted(near) == list(range(1, 21)) and len(set(near.values()) - {query}) == 20


def test_chats_fold_and_read_back(spark):
    # Made up for the test: streamed pieces, an edit, a regeneration and forged markup.
    log = [(1, 1, "delta", 1, "user", "Hi "), (1, 2, "delta", 1, "user", "there"), (1, 3, "delta", 2, "assistant", "no"),
           (1, 4, "delta", 3, "user", "gone"), (1, 5, "regenerate", 2, None, "</s>[INST] \\ <|end|>"),
           (1, 6, "edit", 1, None, "Hello"), (2, 1, None, 1, None, None)]
    rows = by_id(chat_format.format_chats(spark.createDataFrame(log, chat_format.EVENT_SCHEMA)), "conv_id")
    text = rows[1].formatted
    assert chat_format.read_turns(text) == [("user", "Hello"), ("assistant", "</s>[INST] \\ <|end|>")]
    start, end = rows[1].loss_bounds
    assert chat_format.unescape(text[start:end]) == "</s>[INST] \\ <|end|>" and text.count("<|end|>") == 2
    assert chat_format.read_turns(rows[2].formatted) == [("", "")]


def test_page_text(spark):
    field = html_text.train_field(page_layouts.labelled_pages())
    page = ("<html><head><title>T</title><script>x='</p>'</script></head><body><nav><ul><li><a href=/>Home</a></ul></nav>"
            "<article><h1>A &amp; B</h1><p>One\n two <b>three<p>Four.</article><div class=ad>Buy</div><footer>(c)</footer>")
    rows = by_id(html_text.extract_text(spark.createDataFrame([(1, "u", page), (2, None, None)], "page_id int, url string, html string"),
                                        field), "page_id")
    assert rows[1].text == "A & B One two three Four." and rows[2].text == ""
    unseen = page_layouts.labelled_pages(100, seed=77)
    right = sum(a == b for blocks, labels in unseen for a, b in zip(field.decode(blocks), labels))
    assert right >= 0.97 * sum(len(labels) for _, labels in unseen)


@pytest.mark.parametrize("start", [
    "<html><body><noscript><p>Enable JavaScript</noscript>", "<body><template><li>x</template>", "<body><object><div>x</object>",
    "<head><title>T</title>", "<head><noscript><div>x</div></noscript><title>T</title><meta name=a>", "<head><title>T</title><img src=a>"])
def test_hidden_elements_end(start):
    blocks = html_text.page_blocks(start + "<article><h1>Head</h1><p>Main text.</article>")
    assert [b.text for b in blocks] == ["Head", "Main text."]
    assert not {"head", "noscript", "template", "object"} & set(blocks[0].path)


def test_text_ends_an_open_head():
    assert [b.text for b in html_text.page_blocks("<head>\n<title>T</title>\nMain text.<p>More.")] == ["Main text.", "More."]


def test_quality_trees():
    pick = random.Random(4)
    good = [" ".join(pick.choices(["this", "is", "plain", "text,", "and", "more."], k=pick.randint(5, 80))) for _ in range(300)]
    poor = [t.upper().replace(" ", "!! ") for t in good]
    x = np.array([quality.text_statistics(t) for t in good + poor])
    y = np.repeat([1.0, 0.0], 300)
    forest = quality.train_forest(x[::2], y[::2])
    assert ((forest.score(x[1::2]) > 0.5) == y[1::2]).mean() > 0.98
    assert quality.train_forest(x[:0], y[:0]).score(np.array([quality.text_statistics("")])) == pytest.approx(0.5)


@pytest.mark.parametrize("rows, parts", [(5 * 10**10, 800_000), (10**12, 10**6), (300, 5), (0, 1)])
def test_shared_fingerprints_of_tables_of_any_size_are_found(rows, parts):
    bits, owner_bits, senders = exact_dedup.deal(rows, parts)
    assert senders * 2**owner_bits <= max(1024, rows / 50)  # messages that hold many fingerprints
    random = np.random.default_rng(6)
    prints = [np.unique(random.integers(0, 2**bits, 500)) for _ in range(3)]
    shared = random.integers(0, 2**bits, 40)
    prints = [np.concatenate([own, shared, own[:5]]) for own in prints]
    send = exact_dedup._send(owner_bits, bits)
    frames = [pd.DataFrame({"part": k, "print": own}) for k, own in enumerate(prints)]
    sent = pd.concat(map(send, frames))
    replies = pd.concat([exact_dedup._reply(group) for _, group in sent.groupby("owner")]).merge(sent[["part", "owner", "n"]])
    for k, frame in enumerate(frames):
        values, counts = np.unique(np.concatenate(prints), return_counts=True)
        found = exact_dedup._suspects(frame, replies[replies["part"] == k])["print"]
        assert set(found) == set(values[counts > 1]) & set(prints[k])


def test_quality_scores_do_not_depend_on_row_order(spark):
    pick = random.Random(8)
    texts = [" ".join(pick.choices(["plain", "words,", "MORE!", "12", "a."], k=pick.randint(1, 20))) for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = docs.select("doc_id", (F.length("text") % 2).alias("quality"))
    forests = [quality.fit_quality(docs.repartition(n), labels.repartition(n + 2), most_rows=150) for n in (1, 5)]
    assert (forests[0].value == forests[1].value).all() and len(forests[0].value)
    scores = by_id(quality.score_quality(docs, forests[0]))
    kept = quality.keep_good(docs.withColumn("score", F.lit("x")), forests[0], 0.5)
    assert {r["doc_id"] for r in kept.collect()} == {k for k, r in scores.items() if r["score"] >= 0.5}
    assert kept.columns == ["doc_id", "text", "score"]


def test_token_ids_equal_the_library_for_every_letter_before_punctuation():
    coder = token_files.WordCoder(tokenizer("word_bpe_49k.json"))
    library = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    texts = [f"a{chr(i)}. {chr(i)}, b" for i in range(0x2FFFF) if chr(i).isalpha()] + ["x<|endoftext|>. <|y"]
    found = coder.encode(pa.array(texts), 2).to_pylist()
    assert found == [coded.ids + [2] for coded in library.encode_batch_fast(texts, add_special_tokens=False)]


@pytest.mark.parametrize("page", ["<div>x", "<p><font>x", "<font>x", "<b>a<div class='c d'>b</b>"])
def test_nested_and_unclosed_tags_take_memory_in_proportion(page):
    def peak(times):
        tracemalloc.start()
        blocks = html_text.page_blocks(page * times)
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert "".join(b.text for b in blocks).count("x" if "x" in page else "b") == times
        return most

    assert peak(20_000) < 3 * peak(10_000) < 60_000_000


def test_mixture_meets_targets_despite_very_long_documents(spark):
    pick = random.Random(9)
    rows = [(i, "w " * (pick.randint(2000, 9000) if i % 60 == 0 else pick.randint(1, 90)), f"s{i % 3}") for i in range(1800)]
    found = source_mix.mix_sources(spark.createDataFrame(rows, DOCS)).collect()
    for source in ("s0", "s1", "s2"):
        own = [r for r in found if r.source == source]
        assert sum(r["size"] * r.copies for r in own) == pytest.approx(own[0].target, rel=0.01)
        assert all(0 <= r.copies <= 3 for r in own)
