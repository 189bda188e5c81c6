"""Fingerprints of texts as Merkle trees over sections, paragraphs and sentences.

A section is a run of paragraphs up to an empty line, a paragraph is a line, and a leaf is a
sentence or a part of a long one. Every node is the hash of its children's, so equal roots mean equal texts, and an edit
changes only the branches above it. The likeness of two trees is the share of their leaves in common.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A leaf ends behind a sentence's last mark, or after so many characters without one.
LEAF = r"[^.!?\n]{1,32}[.!?\n]*|[.!?\n]+"


def leaves(text: Column) -> Column:
    """Hashes of the leaves of a text, in order."""
    return F.transform(F.regexp_extract_all(text, F.lit(LEAF), F.lit(0)), lambda s: F.xxhash64(s))


def sections(text: Column) -> Column:
    """The nodes of a text's sections, each from the nodes of its paragraphs."""
    return F.transform(F.split(text, "\n\n"), lambda s: F.sha2(F.concat_ws(",", F.transform(F.split(s, "\n"), lambda p: F.sha2(p, 256))), 256))


def root(text: Column) -> Column:
    """The root of a text's tree: 64 hexadecimal digits."""
    return F.sha2(F.concat_ws(",", sections(text)), 256)


def likeness(a: Column, b: Column) -> Column:
    """Share of the distinct leaves of two trees that both have, from 0 to 1."""
    both = 2 * F.size(F.array_intersect(a, b))
    return F.coalesce(F.try_divide(both, F.size(F.array_distinct(a)) + F.size(F.array_distinct(b))), F.lit(1.0))


def first_change(a: Column, b: Column) -> Column:
    """Number of the first leaf in which two trees differ, from 1; 0 if they are equal."""
    return F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), F.lit(False))


def _range_of(key: Column, cuts: list[int], first: int = 0) -> Column:
    """The number of cuts up to the key, found by halving."""
    if not cuts:
        return F.lit(first)
    half = len(cuts) // 2
    return F.when(key < cuts[half], _range_of(key, cuts[:half], first)).otherwise(_range_of(key, cuts[half + 1 :], first + half + 1))


def with_next(docs: DataFrame) -> DataFrame:
    """Adds to each row of ``docs`` (key, text, leaves) the text and leaves of the next row by descending key.

    After the last comes the first. The keys are cut into ranges of about equal size; the row that
    opens a range is also sent to the range before it, so each range is worked on alone.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.percentile_approx("key", [k / parts for k in range(1, parts)] or [0.5], 10_000)).first()[0]
    docs = docs.withColumn("range", _range_of(F.col("key"), sorted(set(cuts or []))))
    # One row a range, so at most as many as there are partitions.
    tops = sorted((r["range"], r.top) for r in docs.groupBy("range").agg(F.max("key").alias("top")).collect())
    sent = [(top, tops[(i + 1) % len(tops)][0]) for i, (_, top) in enumerate(tops)]
    opening = F.broadcast(spark.createDataFrame(sent, "key long, onward int"))
    dealt = docs.join(opening, "key", "left").withColumn(
        "place", F.explode(F.filter(F.array(F.struct(F.lit(False).alias("copy"), F.col("range")), F.struct(F.lit(True).alias("copy"), F.col("onward").alias("range"))), lambda p: p["range"].isNotNull()))
    )
    order = Window.partitionBy("place.range").orderBy("place.copy", F.desc("key"), F.xxhash64("text"))
    following = F.lead(F.struct("text", "leaves")).over(order)
    return dealt.withColumn("following", following).where("not place.copy").drop("place", "range", "onward")


def fingerprint(docs: DataFrame) -> DataFrame:
    """Fingerprints every text of ``docs`` (doc_id, text) and an edited version of it.

    The edited text has its last half of code points replaced by the start of the next document's, by
    descending doc_id. Returns per row: doc_id, n_chars, edited_sha256, fingerprint and
    edited_fingerprint (roots), near_edited and near_next (likeness to the edited text and to the next
    document), and first_change (the first leaf that the edit touched). A null text counts as empty,
    rows without a doc_id come last, and repeated rows follow each other.
    """
    text = F.coalesce("text", F.lit(""))
    docs = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("key"), text.alias("text")
    ).withColumn("leaves", leaves(F.col("text")))
    n = F.char_length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.left("text", n - half), F.left("following.text", half))
    paired = with_next(docs).withColumn("edited", edited).withColumn("edited_leaves", leaves(F.col("edited")))
    return paired.select(
        "doc_id",
        n.cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        root(F.col("text")).alias("fingerprint"),
        root(F.col("edited")).alias("edited_fingerprint"),
        likeness(F.col("leaves"), F.col("edited_leaves")).alias("near_edited"),
        likeness(F.col("leaves"), F.col("following.leaves")).alias("near_next"),
        first_change(F.col("leaves"), F.col("edited_leaves")).alias("first_change"),
    )
