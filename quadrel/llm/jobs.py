"""One function per text job, taking ``(spark, export_folder)``.

Each reads a whole table of the export, runs an operator with its production
settings and returns the full result.
"""

from __future__ import annotations

import os
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrel.llm import (
    bpe,
    decontamination,
    language_id,
    pseudonyms,
    secrets,
    shards,
    simhash,
    suffixes,
    token_counts,
    top_products,
    url_rules,
)
from quadrel.llm.shipping import ship_package

#: File of the folder TOKENIZER_DIR that the jobs encode with.
VOCABULARY = "word_bpe_49k.json"
#: Byte-pair ranks for token files, and how their texts are split.
RANKS = "byte_bpe_multi_50k.tiktoken"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Hosts and paths with a verdict of their own.
URL_RULES = (
    url_rules.Rule("org", "/", "allow"),
    url_rules.Rule("example.org", "/es/", "block"),
    url_rules.Rule("example.org", "/en/1", "block"),
    url_rules.Rule("com", "/fr/", "allow"),
    url_rules.Rule("com", "/de/", "block"),
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def vocabulary() -> str:
    return bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count per document, with digests of its token ids and of the decoded text."""
    words = vocabulary()
    ids = table(spark, folder, "documents").select("doc_id", bpe.encode("text", words).alias("ids"))
    texts = ids.select("doc_id", "ids", bpe.decode("ids", words).alias("decoded"))
    return texts.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its SimHash and the smallest id among its near copies."""
    found = simhash.near_duplicates(table(spark, folder, "documents"), words=3)
    return found.select(
        "doc_id",
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them."""
    documents = table(spark, folder, "documents").withColumn("held_out", held_out("doc_id"))
    model = language_id.fit(documents.where(~F.col("held_out")))
    found = documents.select("doc_id", "held_out", language_id.predict("text", model).alias("p"))
    return found.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score")


def held_out(id_column: str) -> Column:
    """True for the quarter of the ids that models are judged on, not trained on."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 4 == 2, F.lit(False))


@cache
def _random_key() -> str:
    return os.urandom(32).hex()


def pseudonym_key() -> str:
    """The environment variable PSEUDONYM_KEY, or else a random key for this run alone."""
    return os.environ.get("PSEUDONYM_KEY") or _random_key()


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with personal data replaced."""
    text = pseudonyms.pseudonymized("text", pseudonym_key())
    return table(spark, folder, "documents").select("doc_id", text.alias("text"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with how much of it repeats earlier text, and a digest of the rest."""
    found = suffixes.without_repeats(table(spark, folder, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return found.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document, with where it is and how alike."""
    found = decontamination.matches("text", table(spark, folder, "benchmark"))
    rows = table(spark, folder, "documents").select("doc_id", F.explode(found).alias("m"))
    return rows.select("doc_id", "m.item_id", "m.start", "m.similarity")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten largest inner products of every hundredth vector with all the others.

    Components are taken as whole 1024ths, so that scores are exact.
    """
    rows = table(spark, folder, "embeddings")
    doubles = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall(doubles, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = rows.where(finite).select(
        "vec_id", F.transform(doubles, lambda x: F.floor(x * 1024)).alias("vector")
    )
    return top_products.top_products(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """What every context limit keeps of the documents' tokens and what it cuts off."""
    length = bpe.count_tokens("text", vocabulary())
    histogram = token_counts.length_histogram(table(spark, folder, "documents"), length)
    return token_counts.context_limits(histogram)


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's address, the stated rule that fits it, and whether to allow it."""
    found = url_rules.judged(table(spark, folder, "pages").select("page_id", "url"), URL_RULES)
    return found.select("page_id", "host", "path", "rule", "verdict")


def training_order(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents' tokens in training order; returns where each sequence is."""
    encode = shards.rank_encoder(os.path.join(os.environ["TOKENIZER_DIR"], RANKS), SPLIT)
    return shards.write_shards(table(spark, folder, "documents"), encode, key="training order 1")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds secrets, with a digest of those that stated patterns find."""
    found = table(spark, folder, "documents").select("doc_id", secrets.secrets("text").alias("spans"))
    stated = F.filter("spans", lambda span: span["kind"] != secrets.ENTROPY)
    kinds = F.transform("spans", lambda span: span["kind"])
    counts = [F.size(F.filter(kinds, lambda k: k == kind)).cast("long").alias(f"n_{kind}") for kind in secrets.PATTERNS]
    return found.select(
        "doc_id", *counts, F.sha2(_listed(stated), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans")
    )


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
