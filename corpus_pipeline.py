"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage takes `(spark, docs, tables_dir)` and returns the documents that go on, with
the columns of `docs`; the last one adds their token ids.  `run` writes every stage's
result to the shared work folder and reads it back, so a lost executor repeats one stage
at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.llm import byte_bpe, decontamination, language, line_dedup, ngram_join
from aerolake.session import scratch_path
from aerolake.sources.tables import read_table

# A document goes if no language holds this share of its words.
LEAST_LANGUAGE_SHARE = 0.3


def _set_aside(docs: DataFrame, outputs: tuple[str, ...]) -> DataFrame:
    """`docs` with columns that share a name with an operator's outputs renamed."""
    return docs.withColumnsRenamed({c: f"_own_{c}" for c in docs.columns if c in outputs})


def _given_back(found: DataFrame, docs: DataFrame, outputs: tuple[str, ...]) -> DataFrame:
    """The columns of `docs`, with those set aside under their names again."""
    return found.select(*[F.col(f"_own_{c}").alias(c) if c in outputs else F.col(c) for c in docs.columns])


def in_known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose text is in one of the corpus's languages."""
    outputs = ("lang_pred", "score", "lang_words")
    found = language.identify(_set_aside(docs, outputs), language.train(docs))
    known = (F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SHARE)
    return _given_back(found.where(known), docs, outputs)


def without_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without lines repeated across sites; those that held nothing else go."""
    outputs = ("lines_removed",)
    cleaned = line_dedup.remove_boilerplate(_set_aside(docs, outputs))
    kept = _given_back(cleaned.where((F.col("lines_removed") == 0) | (F.trim("text") != "")), docs, outputs)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else kept


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return ngram_join.keep_one_of_each(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are not contaminated with benchmark passages."""
    outputs = ("n_words", "phrases", "nearby")
    found = decontamination.find_matches(_set_aside(docs, outputs), read_table(spark, tables_dir, "benchmark"))
    hit = decontamination.covered_words(F.col("phrases"))
    return _given_back(found.where(~decontamination.is_contaminated(hit, F.col("n_words"))), docs, outputs)


def with_token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with their token ids, packed as little-endian 32-bit integers."""
    return docs.withColumn("token_ids", byte_bpe.encode(F.col("text")))


STAGES = [
    ("language identification", in_known_language),
    ("line deduplication", without_boilerplate),
    ("near-duplicate removal", without_near_duplicates),
    ("benchmark decontamination", without_benchmarks),
    ("tokenization", with_token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
