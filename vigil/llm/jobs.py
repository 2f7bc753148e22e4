"""Corpus jobs: each applies one operator to a whole table and takes
(spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigil.llm import (
    decontamination,
    exact_dedup,
    html_text,
    language,
    mixing,
    pii,
    quality,
    repeated_passages,
    secret_scan,
    sharding,
    simhash,
)
from vigil.sources.tables import read_table

SHARDS = 8

# Prose of four languages, with long texts preferred; sources weigh alike. A
# text is used twice at most. Any other language, or none, weighs like a small one.
TRAINING_MIX = mixing.Mix(
    weights={"domain": {"long-form": 0.7, "short-form": 0.3}, "lang": {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}},
    budget_share=0.8,
    max_epochs=2,
    unlisted={"lang": 0.15},
)


def quality_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document."""
    docs = read_table(spark, tables_dir, "documents")
    return quality.scored(docs, quality.train(docs, read_table(spark, tables_dir, "labels")))


def exact_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stands for each exact text."""
    return exact_dedup.exact_duplicates(read_table(spark, tables_dir, "documents"))


def personal_data_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document."""
    return pii.find_personal_data(read_table(spark, tables_dir, "documents"))


def shard_plan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and place of every document, and its shard once one is appended."""
    return sharding.shard_plan(read_table(spark, tables_dir, "documents"), SHARDS)


def page_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.main_text(read_table(spark, tables_dir, "pages"))


def benchmark_leaks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, and which."""
    return decontamination.contaminated(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def repeated_passages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages to cut because an earlier document holds them."""
    return repeated_passages.repeated_units(read_table(spark, tables_dir, "documents"))


def secrets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document."""
    return secret_scan.scan_secrets(read_table(spark, tables_dir, "documents"))


def training_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents of the training mix, one row per use."""
    return mixing.mixed(read_table(spark, tables_dir, "documents"), TRAINING_MIX).drop("row")


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"))


def languages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document."""
    docs = read_table(spark, tables_dir, "documents")
    return language.identified(docs, language.train(docs))
