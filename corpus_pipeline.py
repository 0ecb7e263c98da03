"""From raw documents to a weighted training corpus, in five stages.

Each stage takes the documents that the one before kept and returns them in the same
columns; the last adds how often each is to appear.  ``run`` writes every stage's result
to the shared folder, so that a lost executor costs a part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargoledger.llm.decontaminate import quoted_items
from cargoledger.llm.language_id import language, learn_languages
from cargoledger.llm.mixing import TARGETS, domain_chances, label_domains, learn_mix
from cargoledger.llm.near_dedup import near_copies
from cargoledger.llm.secret_scan import learn_secrets, secrets
from cargoledger.session import scratch_path
from cargoledger.sources.tables import read_table

LEAST_SCORE = 0.5


def without(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """Documents whose doc_id isn't in ``gone``; those without an id stay.

    The ids are written first, so that Spark knows whether they are few enough to broadcast.
    """
    stored = scratch_path(docs.sparkSession, "gone")
    gone.select(F.col("doc_id").alias("gone_id")).distinct().write.parquet(stored)
    gone = docs.sparkSession.read.parquet(stored)
    return docs.join(gone, docs["doc_id"] == gone["gone_id"], "left_anti")


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language can't be told.

    These are null texts, those without a letter, and those whose likeliest language is less
    probable than all others together.  When no document names its language, nothing can be
    learned about languages, and every text with a letter stays.
    """
    net = learn_languages(docs)
    if net is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(language(F.col("text"), net)["score"] >= LEAST_SCORE)


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group that shares 80 % of its runs of five words.

    Null and empty texts have no copies.  Rows that repeat an id stay or go together.
    """
    return without(docs, near_copies(docs, words=5).where("not kept"))


def unseen_by_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that quote a benchmark item."""
    return without(docs, quoted_items(docs, read_table(spark, data_dir, "benchmark")))


def secrets_masked(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put a mark in the place of each secret, and count the characters of changed texts anew."""
    masked = secrets(F.col("text"), learn_secrets(docs))["masked"]
    changed = {"text": F.coalesce(masked, "text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.coalesce(F.length(masked).cast("long"), "n_chars")
    return docs.withColumns(changed)


def weighted(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add ``rate``, the expected number of copies that brings the domains to their target shares."""
    mix = learn_mix(docs, label_domains(read_table(spark, data_dir, "labels")), TARGETS)
    return docs.withColumn("rate", mix.rate(domain_chances(F.col("text"), mix.weights)["chances"]))


STAGES = [
    ("known language", known_language),
    ("one of each", one_of_each),
    ("unseen by benchmarks", unseen_by_benchmarks),
    ("secrets masked", secrets_masked),
    ("weighted", weighted),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_table(spark, data_dir, "documents")
    stored = scratch_path(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{stored}/{k}")
        docs = spark.read.parquet(f"{stored}/{k}")
    return docs
