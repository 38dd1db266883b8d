"""Jobs over a folder of tables: each applies one operator to its whole table."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.llm import (
    byte_bpe,
    centroid_clusters,
    chat,
    decontamination,
    language,
    line_dedup,
    lsh_forest,
    ngram_join,
    pii,
    sharding,
    source_mixing,
    toxicity,
    vector_codes,
)
from aerolake.llm.samples import bounded_sample
from aerolake.operators.ids import number_rows
from aerolake.session import work_dir
from aerolake.sources.tables import read_table

# A document scores as toxic from here on.
TOXIC_FROM = 0.3
# Every hundredth vector asks for its neighbours.
ASKING_VECTORS = 100
# Weights of sources in order of their names, again and again, and the size of the mix.
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents that models never learn from."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string")), F.lit(4)) == 2, F.lit(False))


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all documents, decode the ids again, and give counts and digests of both."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", byte_bpe.encode(F.col("text")).alias("ids"))
    return docs.select(
        "doc_id",
        byte_bpe.token_count(F.col("ids")).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode(F.col("ids")), 256).alias("decoded_sha256"),
    )


def boilerplate_free_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines that repeat across sites."""
    return line_dedup.remove_boilerplate(read_table(spark, tables_dir, "documents"))


def similar_document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class and number of links of each document."""
    return ngram_join.similar_documents(read_table(spark, tables_dir, "documents"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of each document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return sharding.assign_shards(docs, ["doc_id", "text"]).drop("text")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn toxicity from labelled documents that are not held out, and score all."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "toxic")
    # Labels are sampled before their texts are looked up: the broadcast has at most that many rows.
    chosen = bounded_sample(labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isNotNull()), toxicity.MAX_TRAINING_ROWS)
    model = toxicity.train(docs.join(F.broadcast(chosen), "doc_id"))
    return toxicity.score(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn languages from documents that are not held out, and predict those of all."""
    docs = read_table(spark, tables_dir, "documents")
    model = language.train(docs.where(~held_out(F.col("doc_id"))))
    return language.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "lang_words"
    )


def vector_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return lsh_forest.nearest_neighbours(vectors, F.col("vec_id") % ASKING_VECTORS == 0)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back, and give counts and digests of what was read."""
    read = chat.format_conversations(turns).select(
        "conv_id", "formatted", chat.read_turns(F.col("formatted")).alias("turns"), chat.trained_text(F.col("pieces")).alias("trained")
    )
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("trained").cast("bigint").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of plain identifiers in each document, and the spans of all, disguised ones included."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = pii.find_personal_data(docs)
    count = lambda kind: F.size(F.filter("plain", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *[count(kind) for kind in pii.KINDS],
        F.sha2(pii.joined_spans("plain"), 256).alias("base_sha256"),
        pii.joined_spans("spans").alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document stands in the benchmark, and in which items."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontamination.find_matches(docs, read_table(spark, tables_dir, "benchmark"))
    items = lambda matches: F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["item_id"])))
    counted = found.select(
        "doc_id",
        F.col("n_words").cast("bigint").alias("n_words"),
        decontamination.covered_words(F.col("phrases")).alias("n_hit"),
        items("phrases").alias("items"),
        F.size(items("nearby")).cast("bigint").alias("n_nearby_items"),
    )
    return counted.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        decontamination.is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
        "n_nearby_items",
    )


def _digest(numbers) -> str:
    """Hex digest of whole numbers in decimal, joined by commas."""
    return hashlib.sha256(",".join(map(str, numbers.ravel().tolist())).encode()).hexdigest()


def vector_compression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The code of each vector, its error, and the error by label; with a digest of the codebooks."""
    work_dir(spark)
    coded, codebooks = vector_codes.compress(read_table(spark, tables_dir, "embeddings"))
    coded = coded.select("vec_id", "label", F.lower(F.hex("code")).alias("code"), "error").checkpoint()
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(_digest(codebooks)).alias("codebooks_sha256")
    )


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of each vector, its distance, and the inertia of its cluster and of all."""
    work_dir(spark)
    start_order = F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")), 256)
    assigned, centroids = centroid_clusters.cluster(read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding"), start_order)
    assigned = assigned.checkpoint()
    inertia = {r["cluster"]: r["inertia"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    rows = [(c, inertia[c], sum(inertia.values()), _digest(centroids[c])) for c in inertia]
    clusters = spark.createDataFrame(rows, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return assigned.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the weighted mix takes of each document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    named = number_rows(docs.select("source").distinct(), [F.asc_nulls_last("source")], "place")
    weight = F.get(F.array(*map(F.lit, SOURCE_WEIGHTS)), ((F.col("place") - 1) % len(SOURCE_WEIGHTS)).cast("int"))
    mixed = source_mixing.mix(docs, named.select("source", weight.alias("weight")), MIX_SHARE)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repetitions")).alias("taken"))
