"""Compares the vocabulary of the sources within each language.

The texts become sparse count vectors over the terms that enough documents of their language use. The
vectors are summed by source, and sources are compared by how far the shares of their terms lie
apart. All arithmetic is on whole numbers, so results are exact and don't depend on the order of rows.
"""

from __future__ import annotations

import string

from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytrail.runtime import fresh_dir

#: What separates terms: all of ASCII but the letters.
BETWEEN = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
#: Documents of a language that must use a term for it to count.
LEAST_DOCUMENTS = 10
#: The shares of a source or language are counted in parts of this.
WHOLE = 1_000_000_000
TOP_TERMS = 10

GROUP = ["lang", "source"]


def share(count: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term with ``count`` of ``total`` occurrences among ``terms`` kept terms."""
    above = (count + 2).cast("decimal(20,0)") * F.lit(WHOLE).cast("decimal(10,0)")
    below = F.greatest(total + 2 * terms, F.lit(1)).cast("decimal(20,0)")
    return 1 + F.call_function("div", above, below)


def distance(p: Column, q: Column) -> Column:
    """How far two shares lie apart: the squared difference over the sum."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def count_terms(docs: DataFrame, least_documents: int) -> tuple[DataFrame, DataFrame]:
    """Occurrences of the kept terms in each source, and those terms.

    Returns lang, source, index and count (above 0), and lang, index and term. Each language has a vocabulary
    of its own; CountVectorizer gathers it on the driver, which needs room for one language's kept terms.
    """
    spark = docs.sparkSession
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    tokens = docs.select(*GROUP, F.array_remove(F.split(lower, BETWEEN), "").alias("terms"))
    # An empty vocabulary can't be fitted, so each has one empty term.
    filler = spark.range(least_documents).select(F.array(F.lit("")).alias("terms"))
    vectorizer = CountVectorizer(inputCol="terms", outputCol="vector", minDF=least_documents, vocabSize=2**31 - 1)
    path = fresh_dir(spark, "term_counts")
    spark.createDataFrame([], "lang string, source string, index int, count long").write.parquet(f"{path}/counts")
    spark.createDataFrame([], "lang string, index int, term string").write.parquet(f"{path}/terms")
    frequent = docs.groupBy("lang").count().where(F.col("count") >= least_documents)
    for number, lang in enumerate(r.lang for r in frequent.collect()):
        own = tokens.where(F.col("lang") == F.lit(lang))
        model = vectorizer.fit(own.select("terms").union(filler))
        model.save(f"{path}/model-{number}")
        kept = spark.read.parquet(f"{path}/model-{number}/data").select(F.lit(lang).alias("lang"), F.posexplode("vocabulary").alias("index", "term"))
        kept.where("term != ''").write.mode("append").parquet(f"{path}/terms")
        vector = F.unwrap_udt("vector")
        entries = model.transform(own).select("source", F.explode(F.arrays_zip(vector["indices"].alias("index"), vector["values"].alias("n"))).alias("e"))
        counts = entries.groupBy("source", "e.index").agg(F.sum(F.col("e.n").cast("long")).alias("count"))
        counts.select(F.lit(lang).alias("lang"), "source", "index", "count").write.mode("append").parquet(f"{path}/counts")
    return spark.read.parquet(f"{path}/counts"), spark.read.parquet(f"{path}/terms")


def _stored(spark: SparkSession, rows: DataFrame, purpose: str) -> DataFrame:
    path = fresh_dir(spark, purpose)
    rows.write.parquet(path)
    return spark.read.parquet(path)


def compare_sources(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """Distance of every two sources of a language over all its kept terms: lang, source, item, value.

    ``counts`` has lang, source, index and the share p of each term that a source uses, ``groups`` has lang, source,
    terms (kept ones of the language), used (those of the source) and p0, the share of a term that the source lacks.
    A pair is first taken as if no term were in both, which needs no more than each source's distinct shares.
    The terms in both are then put right one by one.
    """
    one, two = (groups.select("lang", *(F.col(c).alias(c + end) for c in ("source", "used", "p0"))) for end in ("", "_b"))
    pairs = one.join(two.join(groups.select("lang", "terms").distinct(), "lang"), "lang").where("source != source_b")
    ends = (F.col("p0"), F.col("p0_b"))
    neither = pairs.select("lang", "source", "source_b", ((F.col("terms") - F.col("used") - F.col("used_b")) * distance(*ends)).alias("value"))
    shares = counts.groupBy(*GROUP, "p").agg(F.count("*").alias("n"))
    only_one = pairs.join(shares, GROUP).groupBy("lang", "source", "source_b").agg(F.sum(F.col("n") * distance(F.col("p"), F.col("p0_b"))).alias("value"))
    known = counts.join(groups.select(*GROUP, "p0"), GROUP)
    other = known.select("lang", "index", *(F.col(c).alias(c + "_b") for c in ("source", "p", "p0")))
    p, q = F.col("p"), F.col("p_b")
    both = (
        known.join(other, ["lang", "index"])
        .where("source < source_b")
        .groupBy("lang", "source", "source_b")
        .agg(F.sum(distance(p, q) - distance(p, ends[1]) - distance(ends[0], q) + distance(*ends)).alias("value"))
    )

    def both_ways(rows: DataFrame) -> DataFrame:
        back = F.struct(F.col("source_b").alias("source"), F.col("source").alias("source_b"))
        return rows.select("lang", F.inline(F.array(F.struct("source", "source_b"), back)), "value")

    parts = neither.union(both_ways(only_one.union(both)))
    return parts.groupBy("lang", "source", F.col("source_b").alias("item")).agg(F.sum("value").alias("value"))


def typical_terms(counts: DataFrame, kept: DataFrame, languages: DataFrame) -> DataFrame:
    """Terms whose share in a source is above that in its language: lang, source, item, value."""
    overall = counts.groupBy("lang", "index").agg(F.sum("count").alias("count")).join(languages, "lang")
    overall = overall.select("lang", "index", share(F.col("count"), F.col("total"), F.col("terms")).alias("q"))
    known = overall.join(kept.withColumnRenamed("term", "item"), ["lang", "index"])
    return (
        counts.join(known, ["lang", "index"])
        .where("p > q")
        .select("lang", "source", "item", distance(F.col("p"), F.col("q")).alias("value"))
    )


def audit(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Tells how the sources of ``docs`` (text, lang, source) differ within each language.

    Returns lang, source, part, item, value and rank. Part ``pair`` has every other source of the language
    with its distance over all kept terms, 0 if there are none. Part ``term`` has the ``top_terms`` terms that set the
    source apart from its language. Ranks start at 1 with the greatest value, ties by item. Null text,
    lang and source count as empty, a source without terms still has its pairs, and repeated rows count again.
    """
    spark = docs.sparkSession
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", *GROUP)))
    counts, kept = count_terms(docs, least_documents)
    sizes = kept.groupBy("lang").agg(F.count("*").alias("terms"))
    used = counts.groupBy(*GROUP).agg(F.count("*").alias("used"), F.sum("count").alias("total"))
    groups = docs.select(*GROUP).distinct().join(sizes, "lang", "left").join(used, GROUP, "left").na.fill(0)
    groups = _stored(spark, groups.withColumn("p0", share(F.lit(0).cast("long"), F.col("total"), F.col("terms"))), "sources")
    languages = groups.groupBy("lang").agg(F.first("terms").alias("terms"), F.sum("total").alias("total"))
    shares = counts.join(groups.select(*GROUP, "total", "terms"), GROUP)
    shares = _stored(spark, shares.select(*GROUP, "index", "count", share(F.col("count"), F.col("total"), F.col("terms")).alias("p")), "shares")
    rank = F.row_number().over(Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item"))
    pairs = compare_sources(shares, groups).withColumn("rank", rank).withColumn("part", F.lit("pair"))
    terms = typical_terms(shares, kept, languages).withColumn("rank", rank).where(F.col("rank") <= top_terms).withColumn("part", F.lit("term"))
    return pairs.unionByName(terms).select("lang", "source", "part", "item", "value", "rank")
