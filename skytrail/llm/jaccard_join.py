"""Near duplicates: all pairs of texts whose sets of 5-word shingles have a Jaccard similarity of 0.8 or more.

1. Equal texts form a class, and one document stands for it.
2. Texts that agree in a band of MinHash values are candidates. Their other values are compared a
   few at a time; a pair is dropped once the posterior probability that it reaches the threshold
   falls below a tolerance (a uniform prior and one Bernoulli trial a value). What survives joins
   texts to families.
3. Inside a family every pair is verified exactly from the shingles.

No step lists the pairs of a group: a task reports each text's links as a count and a spanning
forest. Groups of any size are dealt to tiles, so that two rows of a group meet in exactly one tile.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrail.llm import spans
from skytrail.llm.components import connected_components
from skytrail.runtime import fresh_dir

SHINGLE = 5
THRESHOLD = 0.8
#: Two texts at the threshold agree in no band with a probability of 3 in a million.
BANDS, ROWS = 24, 4
#: MinHash values compared before the next look at the posterior, and the probability it must keep.
STEP = 16
TOLERANCE = 1e-6
#: Rows of a group that one side of a tile holds on average.
TILE_ROWS = 256
#: Shingles whose occurrence is multiplied out together.
COLUMNS = 1 << 13

_SEEDS = spans.mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)


def least_matches(compared: int, threshold: float, tolerance: float) -> int:
    """The fewest equal values among ``compared`` that leave the pair a probability of ``tolerance``.

    With a uniform prior, P(similarity >= t | m of n equal) is P(Binomial(n + 1, t) <= m).
    """
    below = 0.0
    for m in range(compared + 1):
        below += comb(compared + 1, m) * threshold**m * (1 - threshold) ** (compared + 1 - m)
        if below >= tolerance:
            return m
    return compared


def shingles(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all shingles, the shingles before each text, and a 64-bit key of each text's words.

    A text of one to four words has one shingle, all its words; a text without words has none.
    """
    starts, ends, first = spans.find_words(data, bounds)
    hashes = spans.span_hashes(data, starts, ends)
    n = np.diff(first)
    text = np.repeat(np.arange(len(n)), n)
    place = np.arange(len(hashes)) - first[text]
    # Beyond the last word there are zeros, so that short texts have one window as well.
    padded = np.concatenate([hashes, np.zeros(SHINGLE - 1, np.uint64)])
    out = np.zeros(len(hashes), np.uint64)
    for k in range(SHINGLE):
        out = out * np.uint64(0x9E3779B97F4A7C15) + np.where(place + k < n[text], padded[k : k + len(hashes)], np.uint64(0))
    kept = place <= np.maximum(n[text] - SHINGLE, 0)
    keys = np.concatenate([np.zeros(1, np.uint64), np.cumsum(spans.mix(hashes ^ spans.mix(place.astype(np.uint64))))])
    return spans.mix(out[kept]), np.concatenate([[0], np.cumsum(kept)])[first], keys[first[1:]] - keys[first[:-1]]


def signatures(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """MinHash values (texts x values, uint32); texts without shingles get zeros."""
    out = np.zeros((len(first) - 1, len(_SEEDS)), np.uint32)
    full = np.flatnonzero(np.diff(first))
    if len(full):
        for k, seed in enumerate(_SEEDS):
            out[full, k] = np.minimum.reduceat(((hashes ^ seed) * seed) >> np.uint64(32), first[full])
    return out


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, stop, data, bounds in spans.text_blocks(batch.column("text")):
            hashes, first, keys = shingles(data, bounds)
            values = signatures(hashes, first)
            n = stop - row
            bands = np.zeros((n, BANDS), np.uint64)
            for k in range(ROWS):
                bands = spans.mix(bands + values[:, k::ROWS])
            bands[np.diff(first) == 0] = 0
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column("doc_id").slice(row, n),
                    "words_key": keys.view(np.int64),
                    "n_shingles": np.diff(first).astype(np.int64),
                    "bands": pa.ListArray.from_arrays(np.arange(0, n * BANDS + 1, BANDS, dtype=np.int32), bands.view(np.int64).ravel()),
                    "signature": pa.array([v.tobytes() for v in values.astype(np.uint8)], pa.binary()),
                }
            )


def _tiles(rows: DataFrame, group: str, key: str) -> DataFrame:
    """Deals the rows of each group to tiles in which every two rows of the group meet once.

    A group's rows have one of several sides. A tile holds one side, or two of them and pairs only
    rows of different sides (``cross``). Groups of one row are left out. The rows are spread by tile
    and sorted, so that a task reads one tile after the other.
    """
    sizes = rows.groupBy(group).agg(F.count("*").alias("size")).where("size > 1")
    blocks = F.ceil(F.col("size") / TILE_ROWS)
    dealt = (
        rows.join(sizes, group)
        .withColumn("side", F.pmod(F.xxhash64(key), blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
        .withColumn("tile", F.xxhash64(group, F.least("side", "other"), F.greatest("side", "other")))
        .withColumn("cross", F.col("side") != F.col("other"))
        .drop("size", "other", group)
    )
    return dealt.repartition("tile").sortWithinPartitions("tile", key)


def _each_tile(work: Callable[[pa.Table], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Calls ``work`` with the rows of one tile at a time, from batches sorted by tile."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for batch in batches:
            tiles = batch.column("tile").to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero(tiles[1:] != tiles[:-1]) + 1), len(tiles)]
            for a, b in zip(cuts, cuts[1:]):
                if held and b > a and held[-1].column("tile")[-1].as_py() != tiles[a]:
                    yield from work(pa.concat_tables(held))
                    held = []
                if b > a:
                    held.append(pa.Table.from_batches([batch.slice(a, b - a)]))
        if held:
            yield from work(pa.concat_tables(held))

    return run


def _forest(linked: Callable[[int, np.ndarray], np.ndarray], n: int) -> np.ndarray:
    """The first row that each of n rows is connected to; linked(i, others) marks the links of row i."""
    root = np.full(n, -1)
    for seed in range(n):
        if root[seed] >= 0:
            continue
        root[seed], queue = seed, [seed]
        while queue:
            rest = np.flatnonzero(root < 0)
            if not len(rest):
                break
            found = rest[linked(queue.pop(), rest)]
            root[found] = seed
            queue.extend(found)
    return root


def _families(threshold: float, tolerance: float) -> Callable[[pa.Table], Iterator[pa.RecordBatch]]:
    """Links the rows of a tile whose signatures leave them a chance to reach the threshold."""
    looks = [(k, least_matches(k, threshold, tolerance)) for k in range(STEP, BANDS * ROWS + 1, STEP)]

    def work(tile: pa.Table) -> Iterator[pa.RecordBatch]:
        values = np.frombuffer(b"".join(tile.column("signature").to_pylist()), np.uint8).reshape(len(tile), -1)
        sides, cross = tile.column("side").to_numpy(), tile.column("cross")[0].as_py()

        def linked(i: int, others: np.ndarray) -> np.ndarray:
            alive = np.flatnonzero(sides[others] != sides[i]) if cross else np.arange(len(others))
            matches = np.zeros(len(alive), np.int64)
            for stop, least in looks:
                matches += (values[others[alive], stop - STEP : stop] == values[i, stop - STEP : stop]).sum(1)
                alive, matches = alive[matches >= least], matches[matches >= least]
            out = np.zeros(len(others), bool)
            out[alive] = True
            return out

        root, refs = _forest(linked, len(tile)), tile.column("ref").to_numpy()
        far = root != np.arange(len(root))
        if far.any():
            yield pa.RecordBatch.from_pydict({"a": refs[far], "b": refs[root[far]]})

    return work


def _verify(threshold: float) -> Callable[[pa.Table], Iterator[pa.RecordBatch]]:
    """Counts the links of each row of a tile by the exact similarity of its shingles."""

    def work(tile: pa.Table) -> Iterator[pa.RecordBatch]:
        n = len(tile)
        sets = []
        for chunk in tile.column("text").chunks:
            for _, _, data, bounds in spans.text_blocks(chunk):
                hashes, first, _ = shingles(data, bounds)
                sets += [np.unique(hashes[a:b]) for a, b in zip(first, first[1:])]
        size = np.array([len(s) for s in sets])
        flat, row = np.concatenate(sets), np.repeat(np.arange(n), size)
        shared = spans.repeated(flat)
        _, column = np.unique(flat[shared], return_inverse=True)
        row = row[shared]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        common = np.zeros((n, n), np.float32)
        columns = int(column[-1]) + 1 if len(column) else 0
        for low in range(0, columns, COLUMNS):
            a, b = np.searchsorted(column, [low, low + COLUMNS])
            present = np.zeros((n, min(COLUMNS, columns - low)), np.float32)
            present[row[a:b], column[a:b] - low] = 1
            common += present @ present.T
        links = common >= threshold * (size[:, None] + size[None, :] - common) - 1e-3
        np.fill_diagonal(links, False)
        if tile.column("cross")[0].as_py():
            sides = tile.column("side").to_numpy()
            links &= sides[:, None] != sides[None, :]
        refs = tile.column("ref").to_numpy()
        found = links.any(1)
        if found.any():
            root = _forest(lambda i, others: links[i, others], n)
            copies = tile.column("copies").to_numpy()
            yield pa.RecordBatch.from_pydict({"a": refs[found], "b": refs[root[found]], "links": (links @ copies)[found]})

    return work


def join_near_duplicates(docs: DataFrame, threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> DataFrame:
    """Links the texts of ``docs`` (doc_id, text) and names each document's class.

    Returns per input row: doc_id, class_id (the smallest doc_id connected to it by links, itself if
    it has none), n_links (other documents whose similarity reaches ``threshold``) and copy_of (the
    smallest doc_id with the same words). Texts with the same words in the same order are copies
    whatever their white space; a null text is an empty one, and texts without words are copies of
    each other. A row without a doc_id has null ids and 0 links. Repeated rows count as copies.
    """
    spark = docs.sparkSession
    docs = docs.selectExpr("cast(doc_id as long) doc_id", "text")
    path = fresh_dir(spark, "signatures")
    docs.mapInArrow(_sign, "doc_id long, words_key long, n_shingles long, bands array<long>, signature binary").write.parquet(path)
    signed = spark.read.parquet(path)
    keys = signed.select("doc_id", "words_key", "n_shingles").where("doc_id is not null")
    classes = keys.groupBy("words_key", "n_shingles").agg(F.min("doc_id").alias("ref"), F.count("*").alias("copies"))

    heads = signed.join(classes.where("n_shingles > 0").select(F.col("ref").alias("doc_id")), "doc_id").dropDuplicates(["doc_id"])
    buckets = heads.select(F.col("doc_id").alias("ref"), F.posexplode("bands").alias("band", "value"))
    buckets = buckets.select("ref", F.xxhash64("band", "value").alias("bucket"))
    # Close texts share many bands; buckets with the same members are looked at once.
    crowded = buckets.groupBy("bucket").agg(
        F.count("*").alias("size"), F.min("ref").alias("low"), F.max("ref").alias("high"), F.bit_xor(F.xxhash64("ref")).alias("members")
    )
    crowded = crowded.where("size > 1").groupBy("size", "low", "high", "members").agg(F.min("bucket").alias("bucket")).select("bucket")
    buckets = buckets.join(crowded, "bucket").join(heads.select(F.col("doc_id").alias("ref"), "signature"), "ref")
    near = _tiles(buckets, "bucket", "ref").mapInArrow(_each_tile(_families(threshold, tolerance)), "a long, b long")
    families = connected_components(near)

    members = (
        families.join(classes.select(F.col("ref").alias("node"), "copies"), "node")
        .join(docs.withColumnRenamed("doc_id", "node"), "node")
        .dropDuplicates(["node"])
        .select(F.col("node").alias("ref"), "component", "copies", "text")
    )
    path = fresh_dir(spark, "links")
    _tiles(members, "component", "ref").mapInArrow(_each_tile(_verify(threshold)), "a long, b long, links long").write.parquet(path)
    links = spark.read.parquet(path)
    found = connected_components(links.select("a", "b")).join(
        links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links")), "node"
    )
    classes = classes.join(found.withColumnRenamed("node", "ref"), "ref", "left")
    named = classes.select(
        "words_key", "n_shingles", F.coalesce("component", "ref").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.col("ref").alias("copy_of"),
    )
    return (
        signed.select("doc_id", "words_key", "n_shingles")
        .join(named, ["words_key", "n_shingles"], "left")
        .select(
            "doc_id",
            *(F.when(F.col("doc_id").isNotNull(), F.col(c)).alias(c) for c in ("class_id", "copy_of")),
            F.when(F.col("doc_id").isNotNull(), F.col("n_links")).otherwise(0).alias("n_links"),
        )
    )
