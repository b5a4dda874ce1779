"""Corpus reports over stored tables: one function of ``(spark, folder)`` for each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipstats.llm import (
    alignment, bpe, language, lexical, licenses, mixing, page_text, passages, perplexity, quality_net, sharding, simhash, sketch,
)
from clipstats.sources.tables import read_table


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices and identifiers in every document, with the places of the core phrases."""
    return licenses.summary(licenses.scan(read_table(spark, folder, "documents"))).withColumnsRenamed(
        {"n_core": "n_base", "core_labels": "base_labels"}
    )


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints over three-word shingles differ in 3 bits or fewer."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"), width=3, distance=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality, by a network fitted to the labelled ones."""
    docs = read_table(spark, folder, "documents")
    return quality_net.score(docs, quality_net.learn(docs, read_table(spark, folder, "labels")))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document by its letter profile."""
    docs = read_table(spark, folder, "documents")
    return language.identify(docs, language.learn(docs))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes."""
    return mixing.taken_words(read_table(spark, folder, "documents"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page, without the page around it."""
    found = page_text.extract(read_table(spark, folder, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether it is fit for training."""
    return perplexity.judge(read_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 13 words or more from earlier ones."""
    left = passages.drop_earlier_passages(read_table(spark, folder, "documents"), window=13)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's tokens and of the text decoded from them."""
    return bpe.round_trip(read_table(spark, folder, "documents"))


def text_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint, and how near an edited copy and the next document are to it."""
    return sketch.compare_with_next(read_table(spark, folder, "documents"))


def mixed_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and place of every document, such that all shards hold the same mixture of sources."""
    placed = sharding.assign(read_table(spark, folder, "documents"), shards=16)
    return placed.withColumns({"law": F.lit("rows"), "grown_shard": F.lit(None).cast("int")})


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two public vocabularies line up in every document."""
    return alignment.agreement(read_table(spark, folder, "documents"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that rank highest for each benchmark item."""
    return lexical.search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), most=20)
