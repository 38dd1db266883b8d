"""Similarity join of documents on the Jaccard similarity of their word n-grams.

1. Every distinct text gets MinHash values, joined into bands of rows.  Numbers of bands
   and rows are chosen for a target recall at the similarity threshold (`choose_bands`).
2. Band values are shuffled; texts that share one are candidates.  The smallest text of
   each such bucket is its centre, and buckets with one centre are examined as one group,
   so near copies that share most of their bands meet once or twice and not once a band.
3. Within a group, pairs are verified on their full n-gram sets by a product of
   incidence matrices.  Groups above `GROUP_TEXTS` are cut into blocks, and each pair of
   blocks is a task of its own.  A pair that meets in several groups counts in one.
4. A task returns no pairs, only each text's number of links and one edge to the smallest
   text it is connected with; connected components over these edges give the classes.

Copies of one text take part once, with their number as weight.

Defined results: words are lower-cased runs of letters, digits and underscores; a text of
fewer than `n` words is a single n-gram; documents with a null text or without words link
with nothing and are a class of their own; rows repeated in every column count as copies
of each other; documents without an id take part like others.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.llm.batches import text_slices, worker_state
from aerolake.llm.components import connected_components
from aerolake.session import work_dir

NGRAM_WORDS = 5
THRESHOLD = 0.8
RECALL = 0.99
MAX_HASHES = 128
GROUP_TEXTS = 512
CACHED_WORDS = 100_000
CACHED_CHARS = 32
WORDS = re.compile(r"\w+").findall


def choose_bands(threshold: float, recall: float, max_hashes: int = MAX_HASHES) -> tuple[int, int]:
    """(bands, rows): the most selective split that finds pairs at `threshold` with `recall`."""
    best = (math.ceil(math.log(1 - recall) / math.log(1 - threshold)), 1) if threshold < 1 else (1, 1)
    for rows in range(2, max_hashes + 1):
        if threshold >= 1:
            return 1, max_hashes
        bands = math.ceil(math.log(1 - recall) / math.log1p(-(threshold**rows)))
        if bands * rows > max_hashes:
            return best
        best = (bands, rows)
    return best


class _WordHashes(dict):
    def __missing__(self, word: str) -> int:
        value = xxhash.xxh64_intdigest(word)
        if len(self) < CACHED_WORDS and len(word) <= CACHED_CHARS:
            self[word] = value
        return value


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def ngrams_of(texts: list[str | None], n: int) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the n-grams of all texts, one after the other, and their numbers."""
    hash_of = worker_state("n-gram words", _WordHashes)
    hashes, sizes = [], []
    for text in texts:
        words = WORDS((text or "").lower())
        if words:
            hashes.extend(map(hash_of.__getitem__, words))
            hashes.extend([0] * (n - len(words)))
        sizes.append(max(len(words), n) if words else 0)
    flat, sizes = np.array(hashes, dtype=np.uint64), np.array(sizes, dtype=np.int64)
    if not len(flat):
        return flat, sizes
    grams = np.zeros(max(0, len(flat) - n + 1), dtype=np.uint64)
    for k in range(n):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + flat[k : len(flat) - n + 1 + k]
    starts = np.cumsum(sizes) - sizes
    counts = np.where(sizes > 0, sizes - n + 1, 0)
    inside = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(starts, counts)
    return _mixed(grams[inside]), counts


def band_values(grams: np.ndarray, counts: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """Band values by text: the MinHash values of each band's rows, hashed into one."""
    multipliers = np.random.default_rng(3).integers(1, 1 << 63, size=bands * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    starts = (np.cumsum(counts) - counts)[counts > 0]
    values = np.zeros((len(starts), bands), dtype=np.uint64)
    scratch = np.empty_like(grams)
    for i, m in enumerate(multipliers):
        lowest = np.minimum.reduceat(np.multiply(grams, m, out=scratch), starts)
        values[:, i // rows] = _mixed(values[:, i // rows] + lowest)
    return values.view(np.int64)


def _with_bands(texts: DataFrame, n: int, bands: int, rows: int) -> DataFrame:
    """`key`, `doc` and band values of documents that have words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            grams, counts = ngrams_of(batch.column("text").to_pylist(), n)
            if not len(grams):
                continue
            values = band_values(grams, counts, bands, rows)
            batch = batch.filter(pa.array(counts > 0))
            offsets = pa.array(np.arange(0, values.size + 1, bands), pa.int32())
            lists = pa.ListArray.from_arrays(offsets, pa.array(values.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("doc"), lists], ["key", "doc", "bands"])

    doc = dict(texts.dtypes)["doc"]
    return texts.select("key", "doc", "text").mapInArrow(run, f"key binary, doc {doc}, bands array<bigint>")


def _linked(texts: list[str], n: int, threshold: float) -> np.ndarray:
    """Which pairs of different rows have n-gram sets at least as similar as `threshold`."""
    grams, counts = ngrams_of(texts, n)
    m = len(texts)
    pairs = np.unique(np.stack([grams, np.repeat(np.arange(m), counts).astype(np.uint64)]), axis=1)
    owner = pairs[1].astype(np.int64)
    sizes = np.bincount(owner, minlength=m)
    _, column, uses = np.unique(pairs[0], return_inverse=True, return_counts=True)
    shared = uses[column] > 1
    owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
    common = np.zeros((m, m), dtype=np.float32)
    width = 1 << 13
    edges = np.searchsorted(column, np.arange(0, (column.max() + 1 if len(column) else 0) + width, width))
    for k, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
        incidence = np.zeros((m, width), dtype=np.float32)
        incidence[owner[a:b], column[a:b] - k * width] = 1
        common += incidence @ incidence.T
    linked = common >= threshold * (sizes[:, None] + sizes[None, :] - common) - 1e-6
    np.fill_diagonal(linked, False)
    return linked


def _smallest_connected(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the first row that it is connected with."""
    m = len(linked)
    label = np.arange(m)
    while True:
        heard = np.minimum(label, np.where(linked, label[None, :], m).min(axis=1))
        heard = heard[heard]
        if (heard == label).all():
            return label
        label = heard


def _examine(table: pa.Table, n: int, threshold: float) -> pa.Table:
    """Links within one group, or between two of its blocks: weight and edge by text."""
    rows = {r["key"]: r for r in table.to_pylist()}
    keys = sorted(rows)
    texts = [rows[k] for k in keys]
    linked = _linked([r["text"] for r in texts], n, threshold)
    first = texts[0]
    if first["block_a"] != first["block_b"]:
        block = np.array([r["block"] for r in texts])
        linked &= block[:, None] != block[None, :]
    earlier = {c: i for i, c in enumerate({c for r in texts for c in r["centres"] if c < first["centre"]})}
    if earlier:
        seen = np.zeros((len(texts), len(earlier)), dtype=np.float32)
        for i, r in enumerate(texts):
            seen[i, [earlier[c] for c in r["centres"] if c in earlier]] = 1
        linked &= seen @ seen.T == 0
    links = linked @ np.array([r["copies"] for r in texts], dtype=np.int64)
    label = _smallest_connected(linked)
    some = np.flatnonzero(links)
    return pa.table({
        "key": pa.array([keys[i] for i in some], pa.binary()),
        "links": pa.array(links[some], pa.int64()),
        "smallest": pa.array([keys[label[i]] for i in some], pa.binary()),
    })


def _text_key(text_col: str) -> Column:
    """A digest that stands for a text; null counts as empty."""
    return F.unhex(F.md5(F.coalesce(text_col, F.lit(""))))


def _text_classes(docs: DataFrame, n: int, threshold: float, recall: float) -> DataFrame:
    """For each distinct text with words: `key`, `n_links`, and `head` (doc, key) of its class.

    `docs` has `doc`, `text` and `key`; `head` is the class's document with the smallest id.
    """
    work_dir(docs.sparkSession)
    texts = (
        _with_bands(docs, n, *choose_bands(threshold, recall))
        .groupBy("key", "bands")
        .agg(F.count("*").alias("copies"), F.min("doc").alias("first_doc"))
        .checkpoint()
    )
    banded = texts.select("key", F.posexplode("bands").alias("band", "value"))
    buckets = banded.groupBy("band", "value").agg(F.min("key").alias("centre"), F.count("*").alias("size")).where("size > 1")
    candidates = (
        banded.join(buckets, ["band", "value"]).groupBy("key").agg(F.collect_set("centre").alias("centres")).checkpoint()
    )
    sizes = candidates.select(F.explode("centres").alias("centre")).groupBy("centre").agg(
        F.ceil(F.count("*") / GROUP_TEXTS).alias("blocks")
    )
    # One row carries the text of all its copies.
    placed = (
        candidates.join(texts.select("key", "copies", F.col("first_doc").alias("carrier")), "key")
        .select("*", F.explode("centres").alias("centre"))
        .join(sizes, "centre")
        .withColumn("block", F.pmod(F.xxhash64("key"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
        .select("*", F.least("block", "other").alias("block_a"), F.greatest("block", "other").alias("block_b"))
        .drop("blocks", "other")
    )
    # Texts come last: rows are then dealt by text, so that grouping deals them anew by pair of blocks.
    same = (docs["key"] == placed["key"]) & docs["doc"].eqNullSafe(placed["carrier"])
    members = placed.join(docs.select("key", "doc", "text"), same).select(*[placed[c] for c in placed.columns], "text")
    found = (
        members.groupBy("centre", "block_a", "block_b")
        .applyInArrow(lambda table: _examine(table, n, threshold), "key binary, links bigint, smallest binary")
        .checkpoint()
    )
    links = found.groupBy("key").agg(F.sum("links").alias("links"))
    component = connected_components(found.where("key != smallest").select(F.col("key").alias("a"), F.col("smallest").alias("b")))
    classes = (
        texts.select("key", "copies", "first_doc")
        .join(links, "key", "left")
        .join(component.withColumnRenamed("node", "key"), "key", "left")
        .withColumn("component", F.coalesce("component", "key"))
    )
    head = F.struct(F.col("first_doc").isNull().alias("no_id"), F.col("first_doc").alias("doc"), "key")
    heads = classes.groupBy("component").agg(F.min(head).alias("head"))
    return classes.join(heads, "component").select(
        "key", "head", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")
    )


def similar_documents(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    n: int = NGRAM_WORDS,
    threshold: float = THRESHOLD,
    recall: float = RECALL,
) -> DataFrame:
    """One row per document: its id, `class_id` and `n_links`.

    `class_id` is the smallest document id in its class of directly or indirectly linked
    documents; `n_links` counts the other documents at least as similar as `threshold`.
    """
    docs = documents.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"), _text_key(text_col).alias("key"))
    classes = _text_classes(docs, n, threshold, recall)
    return docs.select("doc", "key").join(classes, "key", "left").select(
        F.col("doc").alias(id_col),
        F.coalesce("head.doc", "doc").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def keep_one_of_each(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    n: int = NGRAM_WORDS,
    threshold: float = THRESHOLD,
    recall: float = RECALL,
) -> DataFrame:
    """`documents` with one row for each class, that of the smallest id; all columns stay.

    Documents without words all stay, but for rows that repeat both id and text.
    """
    docs = documents.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"), _text_key(text_col).alias("key"))
    classes = _text_classes(docs, n, threshold, recall)
    is_head = F.col("head").isNull() | ((F.col("head.key") == F.col("key")) & F.col("head.doc").eqNullSafe(F.col("doc")))
    stays = docs.select("doc", "key").join(classes, "key", "left").where(is_head).select(
        F.col("doc").alias("stays"), F.col("key").alias("stays_key")
    )
    keyed = documents.select(F.struct("*").alias("row"), F.col(id_col).alias("doc"), _text_key(text_col).alias("key"))
    same = (F.col("key") == F.col("stays_key")) & F.col("doc").eqNullSafe(F.col("stays"))
    return keyed.join(stays, same, "left_semi").dropDuplicates(["doc", "key"]).select("row.*")
