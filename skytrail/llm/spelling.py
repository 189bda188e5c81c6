"""Groups the spelling variants of a corpus' words: those that differ by a single letter.

Near words are found through an index of variable-length grams. A dictionary lists the grams that are
common in a sample of words. From each place of a word a gram grows until the dictionary no longer
lists it, so lists of words by gram stay short however common a syllable is. One edit only touches the grams
that cover its place. A word therefore looks its neighbours up under its rarest grams, taking as many as it
needs to have more of them than one edit can touch: one of these lists holds every near word. What the lists
offer is then compared letter by letter. The dictionary decides how fast this is, never what is found.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrail.runtime import fresh_dir

#: A run of letters that can still have ``SHORTEST`` of them after losing one or none.
LETTERS = r"[A-Za-zÀ-ÿ]{5,}"
SHORTEST = 5
LEAST_COUNT = 3
#: One run in so many, by its checksum with the document's id, loses a letter.
TYPO_EVERY = 97
#: Words of the dictionary's sample, and how often a gram must occur among them to be listed.
SAMPLE_WORDS = 40_000
COMMON = 4
#: Lengths of grams.
GRAM_LENGTHS = range(2, 9)
#: Places at a word's start where its lookups begin. Even the longest grams leave room for several there.
PLACES = 32


def count_words(docs: DataFrame, typo_every: int = TYPO_EVERY, least: int = LEAST_COUNT) -> DataFrame:
    """The words of all texts of ``docs`` (doc_id, text) that occur at least ``least`` times: word, n.

    A word is a whole run of at least five Latin letters; A to Z are lower-cased. For a known share of
    misspellings, a run loses a letter if ``typo_every`` divides the checksum of its document's id and itself.
    """
    run = F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0)))
    lower = F.translate("run", string.ascii_uppercase, string.ascii_lowercase)
    at = (F.col("hash") % F.char_length("run")).cast("int")
    word = F.when(F.col("hash") % typo_every == 0, F.concat(F.left("run", at), F.substr("run", at + 2))).otherwise(F.col("run"))
    return (
        docs.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("doc_id"), run.alias("run"))
        .select("doc_id", lower.alias("run"))
        .select("run", F.crc32(F.concat_ws(":", "doc_id", "run")).alias("hash"))
        .groupBy(word.alias("word"))
        .agg(F.count("*").alias("n"))
        # One condition, which can't be tested before counting: each run's word is then made once.
        .where(F.col("n") >= F.when(F.char_length("word") >= SHORTEST, least))
    )


def common_grams(words: list[str], common: int = COMMON) -> dict[str, int]:
    """The grams that occur more than ``common`` times in ``words``, with their counts.

    A gram is only counted if all its beginnings are common, which keeps the work small.
    """
    marked = [f"^{w}$" for w in words]
    found: dict[str, int] = {}
    for size in GRAM_LENGTHS:
        counts = Counter(
            w[i : i + size] for w in marked for i in range(len(w) - size + 1) if size == GRAM_LENGTHS[0] or w[i : i + size - 1] in found
        )
        found |= {gram: n for gram, n in counts.items() if n > common}
    return found


def longest_gram(length: int) -> int:
    """The longest gram for a word of ``length`` letters: half of it, so that two grams fit side by side."""
    return min((length + 3) // 2, GRAM_LENGTHS[-1])


def grams(word: str, longest: int, common: dict[str, int]) -> list[str]:
    """The gram that starts at each of the first places of ``word``, between marks for its start and end."""
    marked, out = f"^{word}$", []
    for start in range(min(len(marked) - 1, PLACES + 1)):
        size = GRAM_LENGTHS[0]
        while size < longest and start + size < len(marked) and marked[start : start + size] in common:
            size += 1
        out.append(marked[start : start + size])
    return out


def lookups(found: list[str], common: dict[str, int]) -> list[int]:
    """Places of the rarest grams that are more than one edit can touch."""
    covers = [0] * (len(found) + GRAM_LENGTHS[-1])
    most, chosen = 0, []
    for place in sorted(range(min(len(found), PLACES)), key=lambda i: common.get(found[i], 0)):
        chosen.append(place)
        for i in range(place, place + len(found[place])):
            covers[i] += 1
            most = max(most, covers[i])
        if len(chosen) > most:
            break
    return chosen


def _keys(word: str, common: dict[str, int]) -> tuple[list[str], list[str]]:
    """The keys under which a word is listed, and those under which it looks for words as long or one longer."""
    size = len(word)
    longest = longest_gram(size)
    own = grams(word, longest, common)
    listed = [f"{size} {longest} {i} {g}" for i, g in enumerate(own)]
    shorter = longest_gram(size - 1)
    if shorter != longest:
        listed += [f"{size} {shorter} {i} {g}" for i, g in enumerate(grams(word, shorter, common))]
    sought = []
    for i in lookups(own, common):
        sought += [f"{size} {longest} {i} {own[i]}", f"{size + 1} {longest} {i} {own[i]}", f"{size + 1} {longest} {i + 1} {own[i]}"]
    return listed, sought


def near_pairs(spark: SparkSession, words: DataFrame, sample: int = SAMPLE_WORDS, common: int = COMMON) -> DataFrame:
    """Every pair of different ``words`` (word, n) one edit apart, in both orders: word, n, near, near_n.

    The words need at least five letters. At most ``sample`` of them reach the driver, for the dictionary.
    """
    chosen = [r.word for r in words.orderBy(F.xxhash64("word"), "word").select("word").limit(sample).collect()]
    dictionary = spark.sparkContext.broadcast(common_grams(chosen, common))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [_keys(word, dictionary.value) for word in batch["word"].to_pylist()]
            columns = [batch["word"], batch["n"], *(pa.array([k[i] for k in keys], pa.list_(pa.string())) for i in (0, 1))]
            yield pa.RecordBatch.from_arrays(columns, ["word", "n", "listed", "sought"])

    path = fresh_dir(spark, "gram_index")
    keyed = words.select("word", "n").mapInArrow(index, "word string, n long, listed array<string>, sought array<string>")
    keyed.select(
        "word", "n", *(F.transform(c, lambda key: F.xxhash64(key)).alias(c) for c in ("listed", "sought"))
    ).write.parquet(path)
    keyed = spark.read.parquet(path)
    listed = keyed.select(F.explode("listed").alias("key"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    sought = keyed.select(F.explode("sought").alias("key"), "word", "n")
    shorter_first = (F.char_length("word") < F.char_length("near")) | (F.col("word") < F.col("near"))
    pairs = (
        sought.join(listed, "key")
        .where(shorter_first & (F.levenshtein("word", "near", 1) == 1))
        .select("word", "n", "near", "near_n")
        .distinct()
    )
    there = F.struct("word", "n", "near", "near_n")
    back = F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return pairs.select(F.inline(F.array(there, back)))


def follow(spark: SparkSession, forms: DataFrame) -> DataFrame:
    """The last form that each word of ``forms`` (word, form) leads to: word, root.

    Each turn doubles the steps taken. A form is at least twice as frequent as its word, so chains
    are short and have no rings.
    """
    forms.select("word", F.col("form").alias("root")).write.parquet(path := fresh_dir(spark, "forms"))
    while True:
        reached = spark.read.parquet(path)
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = reached.join(onward, "root", "left")
        if further.where("next is not null").isEmpty():
            return reached
        further.select("word", F.coalesce("next", "root").alias("root")).write.parquet(path := fresh_dir(spark, "forms"))


def group_variants(docs: DataFrame, typo_every: int = TYPO_EVERY) -> DataFrame:
    """Leads every frequent word of ``docs`` (doc_id, text) to the form that it is a variant of.

    Two words are near if one letter inserted, deleted or replaced turns one into the other. A word's form is its most
    frequent near word (ties: the smallest in code-point order) if that is at least twice as frequent.
    Returns word, form (null if none), root (the last form reached, or the word itself), n, n_near (number
    of near words) and form_n. Null and empty texts have no words, a missing doc_id counts as empty, and
    repeated rows count again. Other columns are ignored.
    """
    spark = docs.sparkSession
    count_words(docs, typo_every).write.parquet(path := fresh_dir(spark, "words"))
    words = spark.read.parquet(path)
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("form")))
    near = near_pairs(spark, words).groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best"))
    is_form = -F.col("best.order") >= 2 * F.col("n")
    near.select(
        "word", "n_near", F.when(is_form, F.col("best.form")).alias("form"), F.when(is_form, -F.col("best.order")).alias("form_n")
    ).write.parquet(path := fresh_dir(spark, "near_words"))
    near = spark.read.parquet(path)
    roots = follow(spark, near.where("form is not null"))
    return (
        words.join(near, "word", "left")
        .join(roots, "word", "left")
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), "form_n")
    )
