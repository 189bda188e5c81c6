"""Judges web addresses by rules for hosts and paths.

An address is expanded into every combination of a host or parent domain with a leading part of its path that a rule
could name. These expressions meet the rules on the first digits of their digests, which are short to
compare and to ship; the full digest and the rest of the path then confirm a match. Of several
rules that fit, the longest decides.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

#: Hexadecimal digits of a digest that the join compares.
PREFIX = 8
#: Each rule is sent so many times, so that a rule that fits most addresses doesn't gather them in one task.
SALTS = 64
#: What happens to an address that no rule fits.
DEFAULT = "allow"


def host_of(url: Column) -> Column:
    """The host behind the first ``://``, in lower case (A to Z only); empty if there is none."""
    return F.translate(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host, up to a query or fragment."""
    return F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def suffixes(host: Column, most: Column) -> Column:
    """The host and its parent domains of at most ``most`` labels."""
    labels = F.split(host, r"\.")
    lengths = F.sequence(F.lit(1), F.least(F.size(labels), most))
    return F.transform(lengths, lambda n: F.array_join(F.slice(labels, -n, n), "."))


def folders(path: Column, most: Column) -> Column:
    """The leading parts of a path that end with its first, second and later slashes, ``most`` at most, and the empty one."""
    parts = F.split(path, "/")
    depths = F.sequence(F.lit(0), F.least(F.size(parts) - 1, most))
    return F.transform(depths, lambda n: F.when(n == 0, "").otherwise(F.concat(F.array_join(F.slice(parts, F.lit(1), n), "/"), F.lit("/"))))


def _digest(host: Column, folder: Column) -> Column:
    return F.sha2(F.concat_ws("\n", host, folder), 256)


def judge(pages: DataFrame, rules: DataFrame, default: str = DEFAULT) -> DataFrame:
    """Judges every row of ``pages`` (page_id, url) by ``rules`` (host, path, verdict).

    A rule fits its host and all domains below it if the address's path starts with the rule's. The longest
    fitting rule decides, counting host and path; of equally long ones that with the longer host, then
    ``block`` before ``allow``. Returns page_id, host, path, rule (host and path, null if none fits) and
    verdict (``default`` if none fits). An address that is null or lacks ``://`` has an empty host and path. Rules with
    a null host or path are ignored. Repeated rows are judged one by one; other columns are dropped.
    """
    rules = rules.where("host is not null and path is not null")
    labels, slashes = F.size(F.split("host", r"\.")), F.size(F.split("path", "/")) - 1
    # Longer expressions than any rule's can't match, which bounds the work on odd addresses.
    deepest = rules.agg(F.coalesce(F.max(labels), F.lit(1)).alias("labels"), F.coalesce(F.max(slashes), F.lit(0)).alias("slashes")).first()
    folder = F.regexp_extract("path", r"^(?s:(.*/)?)", 0)
    listed = rules.select(
        _digest(F.col("host"), folder).alias("rule_digest"),
        F.struct(
            F.char_length(F.concat("host", "path")).alias("length"), F.char_length("host").alias("host_length"), "verdict", "host", "path"
        ).alias("found"),
        F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"),
    ).withColumn("prefix", F.left("rule_digest", F.lit(PREFIX)))
    url = F.coalesce("url", F.lit(""))
    rows = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"), F.monotonically_increasing_id().alias("row"))
    expressions = F.flatten(
        F.transform(
            suffixes(F.col("host"), F.lit(deepest.labels)),
            lambda h: F.transform(folders(F.col("path"), F.lit(deepest.slashes)), lambda f: _digest(h, f)),
        )
    )
    expanded = rows.withColumn("digest", F.explode(expressions)).withColumns(
        {"prefix": F.left("digest", F.lit(PREFIX)), "salt": (F.col("row") % SALTS).cast("int")}
    )
    fits = (F.col("digest") == F.col("rule_digest")) & F.startswith(expanded["path"], F.col("found.path"))
    matched = expanded.join(listed, ["prefix", "salt"], "left").withColumn("found", F.when(fits, F.col("found")))
    best = matched.groupBy("row").agg(*(F.first(c).alias(c) for c in ("page_id", "host", "path")), F.max("found").alias("found"))
    return best.select(
        "page_id", "host", "path", F.concat("found.host", "found.path").alias("rule"), F.coalesce("found.verdict", F.lit(default)).alias("verdict")
    )


def rule(verdict: str, text: str) -> Row:
    """A rule from its text, such as ``example.com/en/``."""
    host, slash, path = text.partition("/")
    return Row(host=host, path=slash + path, verdict=verdict)
