"""The corpus operators applied to the tables of a data folder, with production parameters.

Each job takes a session and the folder that holds ``documents``, ``pages``, ``benchmark``,
``labels`` and ``embeddings`` as Parquet tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundingspark.llm.collocations import collocations

from fundingspark.llm.common import labelled, read_table
from fundingspark.llm.decontamination import contaminations
from fundingspark.llm.html_extraction import extract_main_text
from fundingspark.llm.license_scan import scan_licenses
from fundingspark.llm.mixing import mix_to_targets
from fundingspark.llm.neighbours import nearest_neighbours
from fundingspark.llm.quality_model import judge_perplexity
from fundingspark.llm.quality_rules import judge_quality
from fundingspark.llm.secret_scan import secret_report
from fundingspark.llm.simhash_dedup import near_duplicate_groups
from fundingspark.llm.token_alignment import align_tokenizers, byte_level_tokenizer, piece_tokenizer
from fundingspark.llm.toxicity import score_toxicity
from fundingspark.llm.url_filter import Rule, judge_urls

#: Which addresses to crawl, by host and path; more specific rules come before general ones.
URL_RULES = (
    Rule("com", "/", "allow"),
    Rule("example.com", "/en/", "block"),
    Rule("www.example.com", "/en/", "allow"),
    Rule("net", "/es/", "block"),
    Rule("net", "/fr/", "block"),
)

#: Shares of all words that good and poor text should have in the mixed corpus.
DOMAIN_TARGETS = {"good": 0.95, "poor": 0.05}


def url_verdicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict of the crawl rules on every page."""
    rules = spark.createDataFrame(list(URL_RULES), "host string, path string, verdict string")
    return judge_urls(read_table(spark, data_dir, "pages"), rules)


def contaminations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of documents that copy a benchmark item."""
    return contaminations(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def page_texts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def licenses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence texts and notices in documents."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def secrets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document."""
    return secret_report(read_table(spark, data_dir, "documents"))


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint and group of near copies of every document."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), shingle_words=4, max_bits=4)


def quality_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule figures and likeness to trusted text for every document."""
    trusted = read_table(spark, data_dir, "labels").where("quality = 1")
    return judge_quality(read_table(spark, data_dir, "documents"), trusted)


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, with a held-out fifth."""
    return score_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def perplexity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The perplexity of every document under a model of trusted text."""
    return judge_perplexity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def mixing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often to use each document for the target shares of good and poor text."""
    return mixed(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def mixed(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Rates of the documents, with their domains learned from the quality labels."""
    known = labelled(documents, labels, "quality", "text")
    domain = "CASE quality WHEN 1 THEN 'good' WHEN 0 THEN 'poor' END AS domain"
    return mix_to_targets(documents, known.selectExpr("text", domain), DOMAIN_TARGETS)


def neighbours_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def token_alignment_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the byte-level and the piece tokenizer in a folder, by default TOKENIZER_DIR, cut every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return align_tokenizers(
        read_table(spark, data_dir, "documents"),
        byte_level_tokenizer(os.path.join(folder, "byte_bpe_50k.json")),
        piece_tokenizer(os.path.join(folder, "piece_bpe_32k.model")),
    )


def collocations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of two or three words in each language."""
    return collocations(read_table(spark, data_dir, "documents"), longest=3, min_count=10, top=2000)
