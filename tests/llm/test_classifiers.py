"""The texts and their labels are made up for the tests."""

import random

import pyarrow as pa

from skytrail.llm import quality_grade, toxicity

WORDS = ["".join(random.Random(k).choices("abcdefghiklmnoprstu", k=6)) for k in range(900)]


def made_up(n, seed):
    """Every third text holds insults of one stem; half of the others break up into symbols."""
    rng = random.Random(seed)
    rows = []
    for k in range(n):
        words = rng.choices(WORDS, k=rng.randint(20, 200))
        if k % 3 == 0:
            for _ in range(3):
                words[rng.randrange(len(words))] = "zorg" + rng.choice(("a", "en", "ito", "lich"))
        if k % 3 == 1 and k % 2:
            words = [w + "###" for w in words]
        rows.append((k, " ".join(words), "xx", int(k % 3 == 0), int(not (k % 3 == 1 and k % 2))))
    return rows


def test_toxicity_on_unseen_texts(spark):
    schema = "doc_id long, text string, lang string, toxic int, quality int"
    rows = made_up(600, 1)
    sample = pa.table({"text": [r[1] for r in rows], "lang": [r[2] for r in rows], "grade": pa.array([r[3] for r in rows], pa.int32())})
    net = toxicity.train(sample)
    odd = [(None, None, None, None, None), (9000, "", "xx", 0, 0), (9001, "word " * 60000, "xx", 0, 0)]
    docs = spark.createDataFrame(made_up(300, 2) + odd, schema)
    got = toxicity.score_toxicity(docs, net).collect()
    assert len(got) == 303 and all(0 <= r.score <= 1 for r in got)
    wrong = sum(r.predicted != (r.doc_id % 3 == 0) for r in got if r.doc_id is not None and r.doc_id < 300)
    assert wrong <= 6
    assert toxicity.score_toxicity(docs.limit(0), net).count() == 0


def test_training_leaves_the_held_out_fold_alone(spark):
    docs = spark.createDataFrame(made_up(300, 3), "doc_id long, text string, lang string, toxic int, quality int")
    labels = docs.select("doc_id", "toxic", "quality")
    grader = quality_grade.fit(docs.drop("toxic", "quality"), labels)
    got = quality_grade.grade_texts(docs, grader).collect()
    held = [r for r in got if r.held_out]
    poor = lambda i: i % 3 == 1 and i % 2 == 1
    assert 30 < len(held) < 90
    assert sum(r.selected == poor(r.doc_id) for r in held) <= 2
    assert all(0 <= r.expected_grade <= 2 for r in got)


def test_no_labels(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    assert toxicity.score_toxicity(docs, toxicity.fit(docs, labels)).count() == 1
    assert quality_grade.grade_texts(docs, quality_grade.fit(docs, labels)).count() == 1
