"""Bounded samples of labelled documents, on which the classifiers are trained."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: One in so many documents is held out of all training.
FOLDS = 5


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document serves for tests only; false without a doc_id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, grade: Column, per_grade: int) -> pa.Table:
    """At most ``per_grade`` training documents of each grade, as (text, lang, grade).

    ``grade`` is computed from the columns of ``labels``; rows where it is null are left out. The
    sample is the documents of least hash, so it is the same on every run.
    """
    known = labels.select("doc_id", grade.cast("int").alias("grade")).where("grade is not null and doc_id is not null")
    known = known.where(~held_out())
    chosen = None
    for (value,) in known.select("grade").distinct().orderBy("grade").collect():
        part = known.where(F.col("grade") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_grade)
        chosen = part if chosen is None else chosen.union(part)
    if chosen is None:
        return pa.table({"text": pa.array([], pa.string()), "lang": pa.array([], pa.string()), "grade": pa.array([], pa.int32())})
    lang = F.col("lang") if "lang" in docs.columns else F.lit(None).cast("string")
    # The chosen ids are bounded, so they go to the texts.
    texts = docs.select("doc_id", "text", lang.alias("lang")).join(F.broadcast(chosen), "doc_id")
    return texts.select("text", "lang", "grade").orderBy(F.xxhash64("doc_id"), "doc_id").toArrow()
