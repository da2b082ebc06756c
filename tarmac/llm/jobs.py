"""The corpus operators applied to stored tables, one job for each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.classify import class_shares, learn_classes
from tarmac.llm.collocations import collocations
from tarmac.llm.decontaminate import find_contamination
from tarmac.llm.html_text import extract_main_text
from tarmac.llm.language_id import identify_language, learn_languages
from tarmac.llm.line_dedup import dedupe_lines
from tarmac.llm.manifest import prove_rows, row_digest
from tarmac.llm.mixing import fit_rates
from tarmac.llm.nearest import nearest_neighbours
from tarmac.llm.ngram_join import similar_documents
from tarmac.llm.personal_data import sanitise
from tarmac.llm.quality import site_adjusted_quality
from tarmac.llm.secrets import find_secrets
from tarmac.llm.shared import settled
from tarmac.llm.simhash import simhash_groups
from tarmac.sources.tables import read_table


# Kinds of text told apart by the labels, and the share of all words that a
# training corpus should hold of each.
DOMAINS = {"good": 0.9, "poor": 0.08, "toxic": 0.02}


def _listed(spans: Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _span_columns(spans: str, kinds: tuple[str, ...]) -> list[Column]:
    """Counts of the basic kinds, a digest of their spans, and all spans."""
    every = F.col(spans)

    def only(*chosen: str) -> Column:
        return F.filter(every, lambda s: s["kind"].isin(*chosen))

    return [*(F.size(only(k)).cast("long").alias(f"n_{k}") for k in kinds), F.sha2(_listed(only(*kinds)), 256).alias("base_sha256"), _listed(every).alias("spans")]


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a quarter of them is held out of training to measure accuracy."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = learn_languages(docs.where(~held_out))
    return identify_language(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, a digest of the known formats, all spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_secrets(docs).select("doc_id", *_span_columns("secrets", ("assign", "access", "hex")))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors to every hundredth one."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats benchmark questions or answers, and which ones."""
    found = find_contamination(read_table(spark, data_dir, "documents").select("doc_id", "text"),
                               read_table(spark, data_dir, "benchmark"))
    hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, h: n + h["end_word"] - h["first_word"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every crawled page."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return similar_documents(read_table(spark, data_dir, "documents"))


def domain_shares(docs: DataFrame, labels: DataFrame, keep: list[str]) -> DataFrame:
    """Each document's share in the labelled domains, and its number of words."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor")
    model = learn_classes(docs, labels.select("doc_id", domain.alias("class")), list(DOMAINS))
    return class_shares(docs, settled(model, "class-weights"), list(DOMAINS), keep)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, from its text and its source; sections are a source's languages."""
    rated = domain_shares(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"), ["doc_id", "source", "lang"])
    rated = settled(rated.select("doc_id", "source", "lang", F.col("shares")[0].alias("evidence")), "document-evidence")
    return (site_adjusted_quality(rated, "evidence", "source", "lang")
            .select("doc_id", "source", "evidence", "quality", (F.col("quality") >= 0.5).alias("keep")))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the known formats, all spans."""
    found = sanitise(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", *_span_columns("personal", ("email", "ip", "card", "phone")))


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often to use each document so that the corpus holds the wanted share of each domain."""
    shares = settled(domain_shares(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"),
                                   ["doc_id", "source"]), "domain-shares")
    return fit_rates(shares, list(DOMAINS.values()))


def lines_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the lines that no earlier document or line holds."""
    return dedupe_lines(read_table(spark, data_dir, "documents"))


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document, and the group of those with nearly the same one."""
    return simhash_groups(read_table(spark, data_dir, "documents"))


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest of the documents, and a check of a copy in which a third of the texts lost their capitals.

    The check shows what a reader of a damaged copy would see: those rows no
    longer lead to the root, unless they had no capital to lose.
    """
    docs = read_table(spark, data_dir, "documents")
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    damaged = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    text = F.when(damaged, F.translate("text", capitals, capitals.lower())).otherwise(F.col("text"))
    found = prove_rows(docs, "doc_id", "lang", row_digest("doc_id", "source", "lang", "n_chars", "text"),
                       row_digest("doc_id", "source", "lang", "n_chars", text))
    return found.select(F.col("id").alias("doc_id"), "leaf", "subroot", "root",
                        F.sha2(F.lower(F.hex("proof")), 256).alias("proof_sha256"), "folded_root", "verified")


def telling_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language in the documents whose words belong together most."""
    found = collocations(read_table(spark, data_dir, "documents"))
    return found.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
