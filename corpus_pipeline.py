"""Turns raw documents into token sequences for training.

Each stage gets the documents that the stage before it kept and decides on its own.
``run`` stores what each stage returns, so a stopped run leaves the finished stages'
results, and a lost executor costs no more than its own stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrel.llm import bpe, decontamination, jobs, language_id, pseudonyms, simhash
from quadrel.llm.shipping import ship_package
from quadrel.sources.storage import save_and_reload

#: Documents that Spark hands to a Python worker at a time. Long texts make its default of
#: 10,000 take hundreds of megabytes.
DOCUMENTS_PER_BATCH = 1_000
#: Below this probability a text's language is a guess among several.
LEAST_CERTAINTY = 0.3


def prepare(spark: SparkSession) -> None:
    """Sends the package to the workers and bounds what they hold at a time."""
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(DOCUMENTS_PER_BATCH))


def with_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without text in any language, such as null texts and bare numbers.

    The model learns from the documents that name their language; if none does, only
    texts without letters go.
    """
    prepare(spark)
    model = language_id.fit(docs)
    found = docs.select(F.struct("*").alias("document"), language_id.predict("text", model).alias("p"))
    if model.languages:
        kept = (F.col("p.lang") != language_id.UNKNOWN) & (F.col("p.score") >= LEAST_CERTAINTY)
    else:
        kept = F.col("document.text").rlike(r"\p{L}")
    return found.where(kept).select("document.*")


def row_digest() -> Column:
    """128 bits that tell rows apart, also those that share an id."""
    return F.struct(F.xxhash64("*").alias("a"), F.xxhash64(F.lit(1), "*").alias("b"))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies: the one with the smallest id."""
    prepare(spark)
    key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", row_digest().alias("row"))
    rows = docs.select(F.struct("*").alias("document"), key.alias("id"))
    found = simhash.near_duplicates(rows.select("id", F.col("document.text").alias("text")), "id", "text", words=3)
    kept = found.where("id = component_id").select("id").distinct()
    return rows.join(kept, "id", "left_semi").dropDuplicates(["id"]).select("document.*")


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold an item of the benchmark table."""
    prepare(spark)
    found = decontamination.matches("text", jobs.table(spark, sf_dir, "benchmark"))
    rows = docs.select(F.struct("*").alias("document"), found.alias("matches"))
    return rows.where(F.size("matches") == 0).select("document.*")


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Puts pseudonyms in the place of personal data, and updates the texts' length."""
    replaced = docs.withColumn("text", pseudonyms.pseudonymized("text", jobs.pseudonym_key()))
    return replaced.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's token ids, and the text that they decode to."""
    prepare(spark)
    words = jobs.vocabulary()
    ids = docs.select("doc_id", "lang", "source", bpe.encode("text", words).alias("token_ids"))
    return ids.withColumn("decoded", bpe.decode("token_ids", words))


STAGES = [
    ("language", with_known_language),
    ("near copies", without_near_copies),
    ("benchmarks", without_benchmarks),
    ("personal data", without_personal_data),
    ("tokens", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, applied to the documents of an export folder."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = save_and_reload(spark, stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
