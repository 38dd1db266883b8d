"""Operators over small tables with odd rows: nulls, repeats, extra columns, no rows."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from aerolake.llm import byte_bpe, chat, components, decontamination, jobs, language, line_dedup, lsh_forest, ngram_join, pii, samples, sharding, toxicity

SCHEMA = "doc_id long, text string, source string, score double, spans string, shard string"
LONG = " ".join(f"word{i}" for i in range(60))


@pytest.fixture(scope="module")
def documents(spark):
    """Made-up documents; `score`, `spans` and `shard` clash with output columns."""
    menu = "Home | About"
    rows = [(i, f"{menu}\nStory {i} is about thing {i}.", f"s{i % 6}") for i in range(12)]
    rows += [(20, LONG, "s1"), (21, LONG + " more", "s2"), (22, LONG, "s3"), (22, LONG, "s3")]
    rows += [(30, None, None), (31, "", "s1"), (None, "no id here at all today", "s1"), (32, "?! 12", None), (33, "x " * 30_000, "s1")]
    return spark.createDataFrame([(*r, 1.5, "old", "old") for r in rows], SCHEMA)


def every_operator(docs):
    """Each operator's result over a documents table."""
    items = docs.sparkSession.createDataFrame([(1, LONG), (2, None), (None, "Home About")], "item_id long, text string")
    model = language.fit(["the cat and the dog", "le chat et le chien"], ["en", "fr"], sequences=100)
    yield docs.withColumn("ids", byte_bpe.encode(F.col("text")))
    yield line_dedup.remove_boilerplate(docs)
    yield ngram_join.similar_documents(docs)
    yield sharding.assign_shards(docs, ["doc_id", "text"], limit=500)
    yield toxicity.score(docs, toxicity.fit(["bad", "good"] * 20, [1, 0] * 20))
    yield language.identify(docs, model)
    yield pii.find_personal_data(docs)
    yield decontamination.find_matches(docs, items)


def test_every_operator_keeps_every_row(documents):
    for result in every_operator(documents):
        assert result.count() == documents.count()


def test_every_operator_takes_an_empty_table(documents):
    for result in every_operator(documents.limit(0)):
        assert result.count() == 0


def test_repeated_lines_stay_once(documents):
    rows = {(r["doc_id"], r["source"]): r for r in line_dedup.remove_boilerplate(documents).collect()}
    assert rows[0, "s0"]["text"].startswith("Home | About\n")
    assert all(rows[i, f"s{i % 6}"]["text"] == f"Story {i} is about thing {i}." for i in range(1, 12))
    assert rows[30, None]["text"] is None and rows[31, "s1"]["text"] == ""


@pytest.mark.parametrize("sites, stays", [(4, True), (5, False), (6, False)])
def test_the_site_threshold_is_exact(spark, sites, stays):
    docs = spark.createDataFrame([(i, " notice ", f"s{i % sites}") for i in range(40)], "doc_id long, text string, source string")
    assert (line_dedup.remove_boilerplate(docs).where("text != ''").count() == 40) == stays


@pytest.mark.parametrize("frequent", [1, 1_000])
def test_frequent_and_rarer_lines_stay_once(spark, monkeypatch, frequent):
    monkeypatch.setattr(line_dedup, "FREQUENT_LINES", frequent)
    rows = [(i, "menu\nnotice" if i % 2 else "menu", f"s{i % 14}") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r["doc_id"]: r["text"] for r in line_dedup.remove_boilerplate(docs).where("text != ''").collect()}
    assert kept == {0: "menu", 1: "notice"}


def test_near_duplicate_classes(documents):
    rows = {r["doc_id"]: r for r in ngram_join.similar_documents(documents).collect()}
    assert [rows[i]["class_id"] for i in (20, 21, 22)] == [20, 20, 20]
    assert [rows[i]["n_links"] for i in (20, 21, 22, 30, 31)] == [3, 3, 3, 0, 0]
    assert rows[30]["class_id"] == 30 and rows[31]["class_id"] == 31
    kept = [r["doc_id"] for r in ngram_join.keep_one_of_each(documents).collect()]
    assert kept.count(20) == 1 and 21 not in kept and 22 not in kept and {30, 31, None, 32, 33} <= set(kept)


def test_large_groups_are_joined_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "GROUP_TEXTS", 4)
    docs = spark.createDataFrame([(i, f"{LONG} end{i}") for i in range(25)], "doc_id long, text string")
    rows = ngram_join.similar_documents(docs).collect()
    assert {(r["class_id"], r["n_links"]) for r in rows} == {(0, 24)}


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 91)], "a long, b long")
    found = {r["node"]: r["component"] for r in components.connected_components(edges).collect()}
    assert found == {i: 0 for i in range(41)} | {90: 90, 91: 90}


def test_shards_fit_and_are_split_only_where_needed(spark):
    docs = spark.createDataFrame([(i, "x" * (i % 90)) for i in range(3000)] + [(9999, "y" * 9000)], "doc_id long, text string")
    rows = sharding.assign_shards(docs, ["doc_id"], limit=5000).collect()
    sizes, given = defaultdict(int), {}
    for r in rows:
        sizes[r["shard"]] += len(r["text"])
        given[r["shard"]] = r["shard_bytes"]
    assert sizes == given and len(rows) == 3001
    assert sorted(sizes.values())[-2] <= 5000 and max(sizes.values()) >= 9000
    for shard in sizes:
        assert not any(other != shard and other.startswith(shard) for other in sizes)
        assert sum(n for s, n in sizes.items() if s.startswith(shard[:-1])) > 5000


def test_conversations_read_back(spark):
    # Made-up turns with control strings and backslashes inside.
    turns = [
        (1, 2, "assistant", r"a\b <|end|> \\"), (1, 1, "user", "</s>[INST] hi"), (1, 3, "assistant", None), (1, 4, "a|>b<|", "<<SYS>>\n|>"),
        (2, 1, None, "x"), (2, 1, None, "x"), (None, 1, "user", "y<"), (3, None, "assistant", "z\\"), (3, 1, "assistant", "|>"),
    ]
    df = spark.createDataFrame([(*t, 0) for t in turns], "conv_id long, turn long, role string, text string, formatted int")
    made = chat.format_conversations(df).select("conv_id", chat.read_turns(F.col("formatted")).alias("t"), chat.trained_text(F.col("pieces")).alias("loss"), "formatted")
    rows = {r["conv_id"]: r for r in made.collect()}
    want = defaultdict(list)
    for conv, _, role, text in sorted(turns, key=lambda t: (t[0] or 0, t[1] or 0)):
        want[conv].append((role or "unknown", text or ""))
    assert {c: [tuple(t) for t in r["t"]] for c, r in rows.items()} == want
    assert rows[1]["loss"] == r"a\b <|end|> \\" and rows[3]["loss"] == "z\\|>"
    assert "[INST]" not in rows[1]["formatted"] and "</s>" not in rows[1]["formatted"]
    digests = {r["conv_id"]: r for r in jobs.conversation_digests(df).collect()}
    assert digests[2]["turns_sha256"] == hashlib.sha256(b"unknown\nx\n" * 2).hexdigest()
    assert jobs.conversation_digests(df.limit(0)).count() == 0


def test_neighbours_reach_nine_tenths_of_brute_force(spark):
    import numpy as np

    x = np.random.default_rng(2).normal(size=(1500, 16)).astype("float32").astype("float64")
    x[700:1000] = x[700]  # one vector in a fifth of the rows
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [None] * 16), (None, [1.0] * 16), (5004, [1.0, 2.0]), (0, x[0].tolist())]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + odd, "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for r in lsh_forest.nearest_neighbours(df, F.col("vec_id") % 50 == 0, block_rows=600).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append((r["score"], r["vec_id"]))
    hits = 0
    for q, got in found.items():
        distance = np.sqrt(((x - x[q]) ** 2).sum(1))
        best = sorted((d, i) for i, d in enumerate(distance) if i != q)[:10]
        assert got == sorted(got) and all(abs(distance[i] - d) < 1e-12 for d, i in got) and len(got) == 10
        hits += len({i for _, i in best} & {i for _, i in got})
    assert set(found) == set(range(0, 1500, 50)) and hits >= 9 * len(found)
    assert lsh_forest.nearest_neighbours(df.limit(0), F.lit(True)).count() == 0


def test_a_rare_language_is_learned(spark):
    # Made-up documents: one in 3,000 is French.
    docs = spark.range(3000).selectExpr("id", "if(id = 7, 'le chat et le chien', 'the cat and the dog') text", "if(id = 7, 'fr', 'en') lang")
    sample = samples.bounded_sample_of_each(docs, "lang", 50).collect()
    assert len(sample) == 50 and [r["id"] for r in sample if r["lang"] == "fr"] == [7]
    assert language.train(docs, max_docs=50).languages == ["en", "fr"]
    assert samples.fair_shares({"a": 1, "b": 30, "c": 900}, 100) == {"a": 1, "b": 30, "c": 69}


def test_no_operator_loses_a_column(spark):
    # Made-up columns named like those that operators work with, and one of a type without order.
    names = ["cell", "row", "key", "doc", "places", "_places", "_doc", "_key", "_code", "_bytes", "stays", "line", "source_size"]
    docs = spark.createDataFrame([(i, f"{LONG} {i // 2}\nmenu", f"s{i}", {"a": i}, *names) for i in range(8)], ["doc_id", "text", "source", "tags", *names])
    docs = docs.withColumn("lang", F.lit("en"))
    model = language.train(docs)
    for result in [*every_operator(docs.drop("lang")), ngram_join.keep_one_of_each(docs), language.identify(docs, model)]:
        if "class_id" not in result.columns:
            assert {(r["tags"]["a"], *(r[n] for n in names)) for r in result.collect()} <= {(i, *names) for i in range(8)}
            assert result.count() in (1, 8)


def test_toxicity_reads_long_words_to_their_end(spark):
    # Made-up texts without spaces that differ only near their end.
    start = "abcdefghij" * 4
    model = toxicity.fit([start + ("vile" if i % 2 else "kind") + "xy" for i in range(60)], [i % 2 for i in range(60)])
    docs = spark.createDataFrame([(1, start + "vilexy"), (0, start + "kindxy")], "label long, text string")
    scores = {r["label"]: r["score"] for r in toxicity.score(docs, model).collect()}
    assert scores[1] > 0.7 and scores[0] < 0.3


def test_texts_without_letters_have_no_language(spark):
    docs = spark.createDataFrame([(1, "\u00bd"), (2, "\u00b2 7"), (3, "\u2167 the cat")], "doc_id long, text string")
    model = language.fit(["the cat and the dog", "le chat et le chien"], ["en", "fr"], sequences=100)
    assert [r["lang_pred"] for r in language.identify(docs, model).orderBy("doc_id").collect()] == ["und", "und", "en"]
