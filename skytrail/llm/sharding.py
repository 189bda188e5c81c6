"""Deals documents to shards of near-equal size through a fixed set of virtual slots.

A record's hash gives its slot for good. The map from slots to shards is a small versioned table:
rebalancing moves whole slots and writes the next version, so few records change their shard.
"""

from __future__ import annotations

from heapq import heapify, heappop, heappush

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytrail.runtime import fresh_dir

SLOTS = 4096
SHARDS = 40
#: Bytes that a record takes beside its text.
RECORD_BYTES = 16
#: Share of the mean by which a shard may exceed it before rebalancing takes slots from it.
SLACK = 0.002


def assign(sizes: dict[int, int], shards: int, current: dict[int, int] | None = None, slack: float = SLACK) -> dict[int, int]:
    """Shard of every slot of ``sizes`` (slot: bytes), starting from the ``current`` one.

    A slot keeps its shard unless that is gone or above the mean; what is free goes, largest first,
    to the emptiest shard.
    """
    current = {slot: shard for slot, shard in (current or {}).items() if shard < shards and slot in sizes}
    most = (1 + slack) * sum(sizes.values()) / shards
    load, out = [0] * shards, {}
    for slot in sorted(current, key=lambda s: (-sizes[s], s)):
        if load[current[slot]] + sizes[slot] <= most:
            out[slot] = current[slot]
            load[current[slot]] += sizes[slot]
    heap = [(size, shard) for shard, size in enumerate(load)]
    heapify(heap)
    for slot in sorted(sizes.keys() - out.keys(), key=lambda s: (-sizes[s], s)):
        size, out[slot] = heappop(heap)
        heappush(heap, (size + sizes[slot], out[slot]))
    return out


def write_map(records: DataFrame, path: str, shards: int, slots: int = SLOTS) -> int:
    """Appends the next version of the slot map at ``path`` and returns its number.

    ``records`` has slot and size. At most ``slots`` sums reach the driver. The table has version,
    slot, shard, bytes, rows and first, the rows of the shard before the slot's.
    """
    spark = records.sparkSession
    found = {r.slot: r for r in records.groupBy("slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).collect()}
    version, current = 0, None
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    if jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jvm_path):
        last = spark.read.parquet(path)
        version = last.agg(F.max("version")).first()[0]
        current = {r.slot: r.shard for r in last.where(F.col("version") == version).collect()}
    chosen = assign({s: found[s].bytes if s in found else 0 for s in range(slots)}, shards, current)
    rows, first = [], [0] * shards
    for slot, shard in sorted(chosen.items()):
        count = found[slot].rows if slot in found else 0
        rows.append((version + 1, slot, shard, found[slot].bytes if slot in found else 0, count, first[shard]))
        first[shard] += count
    schema = "version int, slot long, shard int, bytes long, rows long, first long"
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)
    return version + 1


def shard(docs: DataFrame, shards: int = SHARDS, slots: int = SLOTS, map_path: str | None = None) -> DataFrame:
    """Puts every row of ``docs`` (doc_id, text) into one of ``shards`` shards of near-equal bytes.

    A record's size is the UTF-8 length of its text (null: none) plus 16. Returns doc_id, size,
    text_crc32, law (``bytes``: sizes near equal), shard, slot (the row's place in its shard, gapless
    from 0), grown_shard (null under this law), virtual_slot and map_version. With the ``map_path`` of
    an earlier run its map is edited, otherwise a new one is stored in the shared folder. Repeated
    rows share a virtual slot; rows without a doc_id are dealt by their text.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    path = fresh_dir(spark, "records")
    docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.length(text) + RECORD_BYTES).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
    ).withColumn("slot", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(slots))).write.parquet(path)
    records = spark.read.parquet(path)
    map_path = map_path or fresh_dir(spark, "slot_map")
    version = write_map(records, map_path, shards, slots)
    # One row a slot: its size is fixed.
    slot_map = F.broadcast(spark.read.parquet(map_path).where(F.col("version") == version).select("slot", "shard", "first"))
    place = F.row_number().over(Window.partitionBy("slot").orderBy("doc_id", "text_crc32", "size")) - 1
    return (
        records.withColumn("place", place)
        .join(slot_map, "slot")
        .select(
            "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
            (F.col("first") + F.col("place")).alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
            F.col("slot").alias("virtual_slot"), F.lit(version).alias("map_version"),
        )
    )
