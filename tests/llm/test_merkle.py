from hashlib import sha256

from skytrail.llm import merkle


def test_edits_follow_descending_ids(spark):
    texts = {3: "First line. Second sentence here!\nMore of it.", 9: "é" * 33, 12: "", 20: None, 21: "x", 40: "First line. Second sentence here!\nMore of it.", 41: "a longer one " * 3000}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, key string")
    got = {r.doc_id: r for r in merkle.fingerprint(docs).collect()}
    ids = sorted(texts, reverse=True)
    for i, j in zip(ids, [*ids[1:], ids[0]]):
        own, following = texts[i] or "", texts[j] or ""
        edited = own[: len(own) - len(own) // 2] + following[: len(own) // 2]
        assert got[i].n_chars == len(own) and got[i].edited_sha256 == sha256(edited.encode()).hexdigest()
        assert (got[i].fingerprint == got[i].edited_fingerprint) == (own == edited)
        assert (got[i].first_change == 0) == (own == edited)
    assert got[3].fingerprint == got[40].fingerprint and got[12].fingerprint == got[20].fingerprint
    assert len({r.fingerprint for r in got.values()}) == 5
    assert got[40].near_edited > 0.3 > got[40].near_next


def test_repeated_rows_no_ids_one_row_and_none(spark):
    docs = spark.createDataFrame([(None, "a b"), (5, "c d"), (5, "c d"), (5, "e f")], "doc_id long, text string")
    assert merkle.fingerprint(docs).count() == 4
    one = merkle.fingerprint(docs.limit(1)).collect()
    assert len(one) == 1 and one[0].near_next == 1
    assert merkle.fingerprint(docs.limit(0)).count() == 0


def test_many_ranges_pair_like_one(spark):
    docs = spark.range(500).selectExpr("id * id doc_id", "repeat(concat('word', id, ' '), 8) text")
    rows = {r.doc_id: r.edited_sha256 for r in merkle.fingerprint(docs).collect()}
    for i in range(500):
        own, following = (f"word{k} " * 8 for k in (i, (i - 1) % 500))
        half = len(own) // 2
        assert rows[i * i] == sha256((own[: len(own) - half] + following[:half]).encode()).hexdigest()
