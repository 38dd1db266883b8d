"""The corpus pipeline's stages on a few made-up documents."""

from __future__ import annotations

import corpus_pipeline

STORY = " ".join(f"the story of day {i} and the night" for i in range(12))
ITEM = "which of these seven rivers flows through the old town and into the northern sea"


def test_stages_keep_clean_documents(spark, tmp_dir):
    rows = [(i, f"Share this page\nthe garden number {i} has {i} trees and the gate is open", "en", f"s{i % 6}") for i in range(10)]
    rows += [(20, STORY, "en", "s1"), (21, STORY, "en", "s2"), (30, "12 % 34", None, "s1"), (31, None, None, "s1")]
    rows += [(40, f"quiz {ITEM}", "en", "s1"), (50, "le jardin de la maison est ouvert pour les enfants", "fr", "s1")]
    docs = spark.createDataFrame([(*r, 0, "own") for r in rows], "doc_id long, text string, lang string, source string, n_chars int, score string")
    docs.write.parquet(f"{tmp_dir}/documents.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{tmp_dir}/benchmark.parquet")
    kept = {r["doc_id"]: r for r in corpus_pipeline.run(spark, tmp_dir).collect()}
    assert set(kept) == {*range(10), 20, 50}
    assert [i for i, r in kept.items() if "Share" in r["text"]] == [0]
    assert all(r["score"] == "own" and r["n_chars"] == len(r["text"]) and r["token_ids"] for r in kept.values())


def test_stages_take_an_empty_table(spark, tmp_dir):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars int")
    docs.write.parquet(f"{tmp_dir}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_dir}/benchmark.parquet")
    assert corpus_pipeline.run(spark, tmp_dir).count() == 0
