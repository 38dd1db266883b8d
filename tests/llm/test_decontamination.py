"""The positional index of texts against brute force, on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from aerolake.llm import decontamination, jobs

ITEM = " ".join(f"t{i}" for i in range(15))


def test_phrases_and_near_phrases(spark):
    texts = [f"x {ITEM.upper()} y", ITEM.replace("t6", "extra t6"), None, "", "alpha-beta alpha beta", "t0 " * 50]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    items = spark.createDataFrame([("b", ITEM), ("short", "alpha beta"), ("none", "?!"), ("null", None)], "item_id string, text string")
    rows = decontamination.find_matches(docs, items).orderBy("doc_id").collect()
    phrases = [[tuple(m) for m in r["phrases"]] for r in rows]
    assert [r["n_words"] for r in rows] == [17, 16, 0, 0, 4, 50]
    assert phrases == [[("b", 1, 16)], [], [], [], [("short", 0, 4)], []]
    assert rows[1]["nearby"][0]["item_id"] == "b"


@pytest.mark.parametrize("segment_words, block_words", [(1_000_000, 250_000), (40, 60)])
def test_digests_equal_brute_force(spark, tmp_dir, monkeypatch, segment_words, block_words):
    store, search = decontamination.store_index, decontamination.search_index
    monkeypatch.setattr(decontamination, "store_index", lambda *args: store(*args, segment_words))
    monkeypatch.setattr(decontamination, "search_index", lambda *args: search(*args[:-1], block_words))
    # Made-up texts of few words, so that passages repeat; some are copies, some hold items.
    rng = random.Random(3)
    words = lambda n: " ".join(rng.choices(["a", "B", "\u00e9t\u00e9", "9", "\u6f22"], k=n))
    items = [(f"i{n}", words(n)) for n in (1, 3, 5, 12, 13, 14, 20, 30)] + [("i3", words(16)), ("none", "..."), ("null", None)]
    texts = [words(rng.randint(0, 40)) for _ in range(60)]
    texts += [f"{words(5)}, {text}! {words(300 if i % 2 else 4)}" for i, (_, text) in enumerate(items)] + texts[:5] + [None, ""]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_dir}/documents.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{tmp_dir}/benchmark.parquet")

    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    want = {}
    for doc, text in enumerate(texts):
        have, hit, found = split(text), set(), set()
        for item, item_text in items:
            sought = split(item_text)
            size = min(13, len(sought))
            windows = [sought[i : i + size] for i in range(len(sought) - size + 1)] if sought else []
            for at in range(len(have)):
                if have[at : at + size] in windows:
                    hit.update(range(at, at + size))
                    found.add(item)
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        want[doc] = (len(have), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(have))
    got = jobs.benchmark_contamination(spark, tmp_dir).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["n_items"], r["items_sha256"], r["contaminated"]) for r in got} == want
    assert len(got) == len(texts)


def test_another_benchmark_needs_no_texts(spark, tmp_dir):
    docs = spark.createDataFrame([(1, f"one {ITEM}"), (2, "one two")], "doc_id int, body string")
    decontamination.store_index(docs, f"{tmp_dir}/index", "body")
    for item, hits in (("one two", 1), ("one", 2), ("t3 t4", 1), ("t4 t3", 0)):
        items = spark.createDataFrame([(1, item)], "item_id int, text string")
        assert decontamination.search_index(f"{tmp_dir}/index", items, slop=0).count() == hits
