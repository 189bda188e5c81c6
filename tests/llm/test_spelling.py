import random
import re
from collections import Counter
from zlib import crc32

from skytrail.llm import spelling

LOWER = {c: c + 32 for c in range(65, 91)}


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) <= 1 and a[same + (len(a) == len(b)) :] == b[same + 1 :]


def by_hand(docs, typo_every):
    """Every word against every other."""
    counts = Counter()
    for doc_id, text, *_ in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = run.translate(LOWER)
            h = crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            if h % typo_every == 0:
                run = run[: h % len(run)] + run[h % len(run) + 1 :]
            counts[run] += 1
    n = {w: c for w, c in counts.items() if len(w) >= 5 and c >= 3}
    near = {w: [v for v in n if one_apart(w, v)] for w in n}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 2 * n[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n[w], len(near[w]), n[form[w]] if form[w] else None) for w in n}


def invented_docs(seed, syllables, docs, words):
    rng = random.Random(seed)
    stock = ["".join(rng.choice(syllables) for _ in range(rng.randint(2, 6))) for _ in range(120)]
    weights = [1 / (i + 1) for i in range(len(stock))]
    return [(i, " ".join(rng.choices(stock, weights, k=words)).title() + "!", "x", i) for i in range(docs)]


def test_variants_match_comparing_all_words(spark):
    docs = invented_docs(1, ["tion", "er", "é", "ing", "a", "ß", "th", "ver"], 60, 400)
    docs += [(None, None, None, 0), (None, "", "x", 0), (None, "Lonely lonely lonely", "x", 0), (7, "Twice " * 3, "x", 0), (7, "Twice " * 3, "x", 0)]
    docs += [(900, "z" * 30_000 + " " + ("z" * 30_000 + " ") * 4 + ("z" * 29_999 + " ") * 3, "x", 0)]
    docs += [(i, "Kalimot " * 8 + "kalimet " * 3 + "kalumet ", "x", 0) for i in range(901, 911)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, word string, n long")
    got = spelling.group_variants(frame, typo_every=5)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    rows = [tuple(r) for r in got.collect()]
    want = by_hand(docs, 5)
    assert len(rows) == len(want) > 300 and set(rows) == want
    assert any(r[1] and r[1] != r[2] for r in rows)  # a chain of forms
    assert spelling.group_variants(frame.limit(0)).count() == 0


def test_dictionary_changes_nothing(spark):
    rng = random.Random(4)
    words = sorted({"".join(rng.choice("ab") for _ in range(rng.randint(5, 9))) for _ in range(500)})
    frame = spark.createDataFrame([(w, 3) for w in words], "word string, n long")
    want = {(a, b) for a in words for b in words if one_apart(a, b)}
    for sample, common in ((1000, 0), (1000, 10), (50, 2), (0, 2)):
        got = [(r.word, r.near) for r in spelling.near_pairs(spark, frame, sample, common).collect()]
        assert len(got) == len(want) and set(got) == want
