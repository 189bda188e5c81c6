"""The package's jobs over the documents and pages tables, each a function of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skytrail.llm import (
    jaccard_join,
    main_text,
    merkle,
    packing,
    piece_encoding,
    quality_grade,
    repetition,
    secret_scan,
    sharding,
    source_divergence,
    spelling,
    toxicity,
    url_filter,
)

#: Rules for web addresses that a crawl of these sites starts with.
URL_RULES = [
    url_filter.rule("allow", "com/"),
    url_filter.rule("block", "example.com/en/"),
    url_filter.rule("allow", "www.example.com/en/"),
    url_filter.rule("block", "net/es/"),
    url_filter.rule("block", "net/fr/"),
]


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def rate_repetition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality rules of every document, with the verdict of each."""
    return repetition.rate_repetition(_documents(spark, data_dir))


def join_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class of every document and its number of links."""
    return jaccard_join.join_near_duplicates(_documents(spark, data_dir))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents tokenised and packed into training sequences."""
    return packing.pack(_documents(spark, data_dir))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard among 40 of near-equal size."""
    return sharding.shard(_documents(spark, data_dir))


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, by form and by randomness."""
    return secret_scan.scan_secrets(_documents(spark, data_dir))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document by a network trained on its labelled ones."""
    docs = _documents(spark, data_dir)
    return toxicity.score_toxicity(docs, toxicity.fit(docs, _labels(spark, data_dir)))


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merkle fingerprints of every document and of an edited version of it."""
    return merkle.fingerprint(_documents(spark, data_dir))


def grade_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected quality grade of every document, learnt from its labelled ones."""
    docs = _documents(spark, data_dir)
    return quality_grade.grade_texts(docs, quality_grade.fit(docs, _labels(spark, data_dir)))


def encode_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document, decoded again as a check."""
    return piece_encoding.encode_texts(_documents(spark, data_dir))


def extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return main_text.extract(spark.read.parquet(f"{data_dir}/pages.parquet"))


def group_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every frequent word of the documents with the spelling that it is a variant of."""
    return spelling.group_variants(_documents(spark, data_dir))


def judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the rules allow the address of every web page, and which rule decides."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return url_filter.judge(pages, spark.createDataFrame(URL_RULES))


def audit_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the sources of the documents differ within each language, and by which terms."""
    return source_divergence.audit(_documents(spark, data_dir))
