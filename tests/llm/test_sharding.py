import random
from zlib import crc32

from skytrail.llm import sharding
from skytrail.runtime import fresh_dir


def test_shards_are_even_and_places_gapless(spark):
    rng = random.Random(3)
    rows = [(i, "é" * rng.randint(0, 400), "x") for i in range(3000)] + [(None, None, None), (7, "again", "x"), (7, "again", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    got = sharding.shard(docs, shards=10, slots=512).collect()
    assert sorted((r.doc_id or -1, r.size, r.text_crc32) for r in got) == sorted(
        (i or -1, len((t or "").encode()) + 16, crc32((t or "").encode())) for i, t, _ in rows
    )
    sizes = [sum(r.size for r in got if r.shard == s) for s in range(10)]
    assert max(sizes) < 1.01 * min(sizes)
    for s in range(10):
        places = sorted(r.slot for r in got if r.shard == s)
        assert places == list(range(len(places)))
    assert sharding.shard(docs.limit(0)).count() == 0


def test_one_more_shard_takes_few_slots_and_the_map_keeps_its_versions(spark):
    docs = spark.range(4000).selectExpr("id doc_id", "repeat('a', cast(id % 97 as int)) text")
    path = fresh_dir(spark, "slot_map")
    before = {r.doc_id: r.shard for r in sharding.shard(docs, 10, 512, path).collect()}
    after = {r.doc_id: r.shard for r in sharding.shard(docs, 11, 512, path).collect()}
    moved = [i for i in before if before[i] != after[i]]
    assert len(moved) < 0.15 * len(before) and {after[i] for i in moved} >= {10}
    assert [r.version for r in spark.read.parquet(path).select("version").distinct().orderBy("version").collect()] == [1, 2]
