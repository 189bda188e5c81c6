"""Turns a documents table into packed training sequences, one stage after the other.

Each stage is a function of (spark, docs, data_dir). Between stages the rows are written to the
shared folder, so a lost executor repeats one stage at most. All stages but the last return the
columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from skytrail.llm import jaccard_join, packing, repetition, secret_scan, toxicity
from skytrail.runtime import fresh_dir


def _keyed(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` as ``document``, each with a number of its own, ``key``: its place in the stored files.

    Ids can be missing or repeated, so rows are told apart by this. Rows that aren't stored yet are.
    Whatever ``docs`` calls its columns, they can't clash with the key, since they lie within ``document``.
    """
    try:
        place = docs.metadataColumn("_metadata")
        rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document"), place["file_path"].alias("file"), place["row_index"].alias("row"))
    except AnalysisException:
        path = fresh_dir(spark, "rows")
        docs.write.parquet(path)
        return _keyed(spark, spark.read.parquet(path))
    names = sorted(r.file for r in rows.select("file").distinct().collect())
    files = spark.createDataFrame(list(enumerate(names)), "number long, file string")
    return rows.join(F.broadcast(files), "file").select("document", (F.shiftleft("number", 40) + F.col("row")).alias("key"))


def _as_id(rows: DataFrame) -> DataFrame:
    """The documents with their key for a doc_id, as the operators take them."""
    read = [c for c in ("text", "lang") if c in rows.schema["document"].dataType.names]
    return rows.select(F.col("key").alias("doc_id"), *(F.col(f"document.{c}") for c in read))


def _without(rows: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose key isn't a doc_id of ``rejected``."""
    return rows.join(rejected.select(F.col("doc_id").alias("key")), "key", "left_anti").select("document.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents whose toxicity reaches their language's threshold; learns from the labels table."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    rows = _keyed(spark, docs)
    return _without(rows, toxicity.score_toxicity(_as_id(rows), toxicity.fit(docs, labels)).where("flagged"))


def drop_poor(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that fail the quality rules."""
    rows = _keyed(spark, docs)
    return _without(rows, repetition.rate_repetition(_as_id(rows)).where("not kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one row of each near-duplicate class, that of smallest doc_id."""
    rows = _keyed(spark, docs)
    classes = jaccard_join.join_near_duplicates(_as_id(rows)).select(F.col("doc_id").alias("key"), "class_id")
    # A row without a doc_id is kept only if its whole class has none.
    doc_id = F.col("document.doc_id")
    first = F.min(F.struct(doc_id.isNull().alias("unnamed"), doc_id.alias("doc_id"), "key"))
    kept = classes.join(rows, "key").groupBy("class_id").agg(first.alias("first"))
    return rows.join(kept.select("first.key"), "key", "left_semi").select("document.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces the secrets in all texts and counts the characters again."""
    masked = secret_scan.mask_secrets(docs)
    return masked.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else masked


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packs what is left into training sequences; each piece comes with its token ids."""
    return packing.pack(docs, with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_poor),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents table of ``data_dir`` and returns the packed pieces."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        path = fresh_dir(spark, "stage")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
