"""Packs tokenised documents into training sequences of a fixed length.

The plan needs only the number of pieces of each length, at most one count per possible length.
Large pieces, over a third of a sequence, are matched greedily, two to a sequence at most; smaller
ones then go, longest first, to the tightest gap that holds them. Pieces of one length are
interchangeable, so each takes the place that its rank among them has in the plan.
"""

from __future__ import annotations

import base64
import os
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytrail.runtime import fresh_dir

CAPACITY = 2048
#: Id that ends every document.
END = 0
#: Text that the vocabulary holds as one id of its own, behind all others.
MARK = "<|endoftext|>"
RANKS_FILE = "byte_bpe_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Parts by which the pieces of one length are counted, at least, and the pieces of such a part.
PARTS, PART_ROWS = 64, 100_000


@lru_cache(maxsize=1)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = {base64.b64decode(a): int(b) for a, b in (line.split() for line in ranks.splitlines() if line)}
    return tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=pairs, special_tokens={MARK: len(pairs)})


def _ids(encoding: tiktoken.Encoding, text: str) -> list[int]:
    return encoding.encode(text, allowed_special="all") if MARK in text else encoding.encode_ordinary(text)


def plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Places ``counts[length]`` pieces of each length.

    Returns runs (length, first rank, first sequence, pieces a sequence, offset): from its first rank
    on, a run puts that many pieces of the length into each next sequence, one behind the other.
    """
    left = {n: c for n, c in counts.items() if c}
    used: dict[int, int] = defaultdict(int)
    out: list[tuple[int, int, int, int, int]] = []
    gaps: list[int] = []
    runs: dict[int, list[tuple[int, int]]] = defaultdict(list)
    sequences = 0

    def put(length: int, first: int, count: int, each: int, offset: int) -> None:
        out.append((length, used[length], first, each, offset))
        used[length] += count * each
        left[length] -= count * each

    def free(gap: int, first: int, count: int) -> None:
        if gap and count:
            if not runs[gap]:
                insort(gaps, gap)
            runs[gap].append((first, count))

    large = sorted(n for n in left if 3 * n > capacity)
    while large:
        a = large[-1]
        k = bisect_left(large, capacity - a + 1) - 1
        b = large[k] if k >= 0 else 0
        if b == a and left[a] == 1:
            b = large[k - 1] if k else 0
        count = left[a] if not b else left[a] // 2 if a == b else min(left[a], left[b])
        if a == b:
            put(a, sequences, count, 2, 0)
        else:
            put(a, sequences, count, 1, 0)
            if b:
                put(b, sequences, count, 1, a)
        free(capacity - a - b, sequences, count)
        sequences += count
        large = [n for n in large if left[n]]

    for length in sorted((n for n in left if left[n]), reverse=True):
        while left[length]:
            k = bisect_left(gaps, length)
            if k == len(gaps):
                count = -(-left[length] // (capacity // length))
                free(capacity, sequences, count)
                sequences += count
                continue
            gap = gaps[k]
            first, count = runs[gap].pop()
            if not runs[gap]:
                gaps.pop(k)
            each = min(gap // length, left[length])
            filled = min(count, left[length] // each)
            put(length, first, filled, each, capacity - gap)
            free(gap - each * length, first, filled)
            free(gap, first + filled, count - filled)
    return out


def pack(docs: DataFrame, capacity: int = CAPACITY, tokenizer_dir: str | None = None, with_ids: bool = False) -> DataFrame:
    """Packs every text of ``docs`` (doc_id, text) into sequences of at most ``capacity`` tokens.

    A document is its token ids and one end id; a null text counts as empty. Longer documents are cut
    into pieces of ``capacity`` tokens, the first of which may be shorter. Returns a row per piece:
    doc_id, piece, start (the document's tokens before it), length, ids_crc32 (of its ids as
    little-endian 32-bit numbers), sequence_id and offset, and ``with_ids`` also ids. Repeated rows are packed each; rows
    without a doc_id too. ``tokenizer_dir`` holds the vocabulary and defaults to ``TOKENIZER_DIR``.
    """
    spark = docs.sparkSession
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as f:
        ranks = spark.sparkContext.broadcast(f.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks.value)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = np.array([*_ids(encoding, text.as_py() or ""), END], "<u4")
                bounds = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)] if len(ids) > capacity else [0, len(ids)]
                rows += [(doc_id, k, a, b - a, crc32(ids[a:b]), ids[a:b])[: len(names)] for k, (a, b) in enumerate(zip(bounds, bounds[1:]))]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32"]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    if with_ids:
        names, types, schema = [*names, "ids"], [*types, pa.list_(pa.int32())], f"{schema}, ids array<int>"
    path = fresh_dir(spark, "pieces")
    docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(cut, schema).write.parquet(path)
    pieces = spark.read.parquet(path)

    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    runs = np.array(sorted(plan(counts, capacity)), np.int64).reshape(-1, 5)
    parts = max(PARTS, sum(counts.values()) // PART_ROWS)
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(parts)))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts_before = pieces.groupBy("length", "part").count().select(
        "length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before")
    )
    inside = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "start", "ids_crc32")
    ranked = pieces.withColumn("rank", F.row_number().over(inside) - 1).join(parts_before, ["length", "part"])
    ranked = ranked.select(*names, (F.col("rank") + F.col("before")).alias("rank"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = lambda length, rank: (length.astype(np.uint64) << np.uint64(44)) | rank.astype(np.uint64)
        starts = key(runs[:, 0], runs[:, 1])
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            run = runs[np.searchsorted(starts, key(length, rank), "right") - 1]
            within = rank - run[:, 1]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in names), pa.array(run[:, 2] + within // run[:, 3]), pa.array(run[:, 4] + within % run[:, 3] * length)],
                [*names, "sequence_id", "offset"],
            )

    placed = ranked.mapInArrow(place, f"{schema}, sequence_id long, offset long")
    return placed.select(*names[:5], "sequence_id", "offset", *names[5:])
