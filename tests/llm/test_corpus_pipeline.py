"""All documents here are made up for the tests."""

import os
import random
from collections import defaultdict

import corpus_pipeline
from conftest import data_root
from skytrail.llm import repetition

#: The extra column has a name that stages might want for themselves.
SCHEMA = "doc_id long, text string, row_key string"


def prose(seed):
    rng = random.Random(seed)
    words = ["".join(rng.choices("aeinorstldhu", k=rng.randint(3, 8))) for _ in range(300)]
    return " ".join(" ".join(["the", *rng.choices(words, k=9), "and", "of", "that"]).capitalize() + "." for _ in range(20))


def left(spark, stage, rows, folder):
    """What a stage keeps of rows in several files, and of the same rows before they are stored."""
    docs = spark.createDataFrame(rows, SCHEMA)
    docs.repartition(3).write.parquet(folder)
    found = [stage(spark, d, folder) for d in (spark.read.parquet(folder), docs)]
    assert all(f.columns == docs.columns for f in found)
    stored, fresh = (sorted(map(tuple, f.collect()), key=repr) for f in found)
    assert stored == fresh
    return stored


def test_poor_rows_go_whatever_their_id(spark, tmp_path):
    good, poor = prose(1), "buy now " * 200
    kept = {r.doc_id: r.kept for r in repetition.rate_repetition(spark.createDataFrame([(1, good), (2, poor)], "doc_id long, text string")).collect()}
    assert kept == {1: True, 2: False}
    rows = [(None, poor, "a"), (None, good, "a"), (7, poor, "a"), (7, good, "b"), (8, good, "a")]
    assert left(spark, corpus_pipeline.drop_poor, rows, f"{tmp_path}/docs") == sorted((r for r in rows if r[1] == good), key=repr)


def test_one_row_of_each_class_is_kept(spark, tmp_path):
    a, b, c, d = map(prose, range(4))
    rows = [(5, a, "x"), (5, a, "x"), (3, a, "x"), (None, a, "x"), (None, b, "x"), (None, b, "x"), (9, c, "x"), (9, d, "x"), (4, c, "x")]
    assert left(spark, corpus_pipeline.drop_near_duplicates, rows, f"{tmp_path}/docs") == sorted([(3, a, "x"), (None, b, "x"), (9, d, "x"), (4, c, "x")], key=repr)


def test_toxic_rows_go_and_secrets_are_masked(spark, tmp_path):
    folder = os.path.join(data_root(), "sf0.01")
    labelled = spark.read.parquet(f"{folder}/documents.parquet").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    rows = labelled.select("doc_id", "text", "lang", "source", "n_chars", "toxic").collect()
    names = ["key", "file", "row"]
    docs = spark.createDataFrame([(*r[:3], "x", r.doc_id, r.toxic) for r in rows], f"doc_id long, text string, lang string, {', '.join(f'{n} {t}' for n, t in zip(names, ('string', 'long', 'int')))}")
    kept = corpus_pipeline.drop_toxic(spark, docs, folder)
    assert kept.columns == docs.columns
    left_over = [r["row"] for r in kept.collect()]
    toxic = sum(r.toxic for r in rows)
    assert sum(left_over) < 0.3 * toxic and left_over.count(0) > 0.9 * (len(rows) - toxic)

    # A made-up credential, a null text and an empty one.
    texts = [(1, "login with password = hunter2hunter2 now", "a"), (1, None, "a"), (None, "", "a")]
    masked = corpus_pipeline.mask_secrets(spark, spark.createDataFrame(texts, SCHEMA), folder)
    assert masked.columns == ["doc_id", "text", "row_key"] and masked.count() == 3
    assert not any("hunter2" in (r.text or "") for r in masked.collect())


def test_run_packs_what_the_stages_keep(spark):
    folder = os.path.join(data_root(), "sf0.001")
    pieces = corpus_pipeline.run(spark, folder).collect()
    known = {r.doc_id for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    ids, lengths = defaultdict(list), defaultdict(int)
    for r in sorted(pieces, key=lambda r: (r.doc_id, r.piece)):
        assert len(r.ids) == r.length
        ids[r.doc_id] += r.ids
        lengths[r.sequence_id] += r.length
    assert 0 < len(ids) < len(known) and set(ids) <= known
    assert all(x[-1] == 0 for x in ids.values()) and max(lengths.values()) <= 2048


def test_stages_take_an_empty_table(spark, tmp_path):
    folder = os.path.join(data_root(), "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0, name
