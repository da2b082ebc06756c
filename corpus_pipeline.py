"""Prepare a training corpus from the documents table, stage by stage.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps;
its result is written before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.decontaminate import find_contamination
from tarmac.llm.jobs import DOMAINS, domain_shares
from tarmac.llm.language_id import UNKNOWN, identify_language, learn_languages
from tarmac.llm.line_dedup import dedupe_lines
from tarmac.llm.mixing import fit_rates
from tarmac.llm.ngram_join import similar_documents
from tarmac.llm.shared import settled
from tarmac.sources.tables import read_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _keyed(docs: DataFrame) -> DataFrame:
    """`docs` with `row`, a number of its own for each row; ids may be missing or repeated."""
    return settled(docs.select(*COLUMNS, F.monotonically_increasing_id().alias("row")), "keyed-documents")


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents whose language is clear."""
    found = identify_language(docs, learn_languages(docs))
    return found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= 0.5)).select(*COLUMNS)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep each line's first occurrence; documents of which nothing is left go."""
    found = dedupe_lines(docs).where("removed_lines = 0 OR text IS NOT NULL")
    return found.withColumn("n_chars", F.when(F.col("removed_lines") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(*COLUMNS)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    keyed = _keyed(docs)
    groups = similar_documents(keyed, "row").select(F.col("doc_id").alias("row"), F.col("component_id").alias("component"))
    placed = settled(groups.join(keyed.select("row", "doc_id"), "row"), "near-duplicate-groups")
    first = placed.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))["row"].alias("row"))
    return keyed.join(first, "row", "left_semi").select(*COLUMNS)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that repeat benchmark questions or answers."""
    found = find_contamination(docs, read_table(spark, data_dir, "benchmark"))
    return found.where(F.size("hits") == 0).select(*COLUMNS)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the rate at which each document is used, for the wanted share of each domain."""
    keyed = _keyed(docs)
    shares = settled(domain_shares(keyed, read_table(spark, data_dir, "labels"), ["row"]), "domain-shares")
    rates = fit_rates(shares, list(DOMAINS.values())).where("rate > 0")
    return keyed.join(rates.select("row", "rate"), "row").select(*COLUMNS, "rate")


STAGES = [
    ("language ID", known_language),
    ("line dedup", without_repeated_lines),
    ("n-gram Jaccard join", without_near_duplicates),
    ("benchmark decontamination", without_benchmarks),
    ("mixing to target weights", mixed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prepared corpus: the documents kept by all stages, with their rates."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = settled(stage(spark, docs, data_dir), name.lower().replace(" ", "-"))
    return docs
