"""Runnable text jobs over a folder of stored tables.

Each takes ``(spark, root)`` and returns one row per document or page, made by
the operator of the same subject from whole tables and whole texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm import (
    collocations,
    language,
    language_model,
    licenses,
    mixing,
    ngram_join,
    quality_classifier,
    quality_rules,
    secrets,
    suffix_search,
    toxicity,
    warc,
)
from cartwheel.llm.tables import held_out, read_table


def document_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of each document under a model of six sevenths of them."""
    docs = read_table(spark, root, "documents").withColumn("learn", ~held_out("doc_id", 7, 2))
    scored, total = language_model.score_texts(docs, "learn")
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known",
                         F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return ngram_join.near_duplicate_groups(read_table(spark, root, "documents"), size=3, percent=90)


def document_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Which documents to keep by fixed limits and by rules learned from quality labels."""
    return quality_rules.judge_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document that repeat 13-word passages of the benchmark."""
    return suffix_search.benchmark_overlap(
        read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), keep=["doc_id"])


def document_language(spark: SparkSession, root: str) -> DataFrame:
    """Language of each document; a quarter of them is held out from learning."""
    docs = read_table(spark, root, "documents").withColumn("held_out", held_out("doc_id", 4, 2))
    model = language.fit_language_model(docs.where("not held_out"))
    return language.identify_language(docs, model, keep=["doc_id", "held_out"])


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of each document; a third of them is held out from learning."""
    docs = read_table(spark, root, "documents").withColumn("held_out", held_out("doc_id", 3, 1))
    model = toxicity.fit_toxicity_model(docs.where("not held_out"), read_table(spark, root, "labels"))
    return toxicity.score_toxicity(docs, model, keep=["doc_id", "held_out"])


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words the training mix takes of each document, by source weights."""
    return mixing.mix_sources(read_table(spark, root, "documents"))


def document_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each document is good, from its text and from what is known about its page."""
    return quality_classifier.score_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Each web page as a record of the archives written for all of them."""
    return warc.archived_pages(read_table(spark, root, "pages"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Passwords, keys and tokens in each document, plain or encoded."""
    return secrets.secret_spans(read_table(spark, root, "documents"), keep=["doc_id"])


def language_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most closely."""
    return collocations.collocations(read_table(spark, root, "documents"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licenses that each document names or quotes, and where the names stand."""
    found = licenses.license_notices(read_table(spark, root, "documents"), keep=["doc_id"])
    return found.select("doc_id", "n_words", F.col("n_phrases").alias("n_base"), *[
        F.col(c).cast("long") for c in ("first_word", "last_word")],
        F.array_join("phrase_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score")


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Stage: documents without a recognisable language go."""
    return language.keep_known_languages(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Stage: one document of each group of near duplicates, by five-word n-grams and a similarity of 0.8."""
    return ngram_join.keep_one_of_each_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Stage: documents that repeat passages of the benchmark go."""
    return suffix_search.remove_contaminated(docs, read_table(spark, root, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Stage: secrets give way to their kind in angle brackets."""
    return secrets.mask_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Stage: documents repeat or stay out until every source has its share of words."""
    return mixing.mixed_documents(docs)
