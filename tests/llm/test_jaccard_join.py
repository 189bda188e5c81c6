import random
from collections import defaultdict

from skytrail.llm import jaccard_join as jj
from skytrail.llm.components import connected_components


def shingle_set(text):
    words = (text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def plain(rows):
    """Class, copy and number of links of each document, from all pairs."""
    sets = {i: shingle_set(t) for i, t in rows}
    words = {i: (t or "").split() for i, t in rows}
    linked = defaultdict(set)
    for i in sets:
        for j in sets:
            union = len(sets[i] | sets[j])
            if i != j and (words[i] == words[j] or union and 5 * len(sets[i] & sets[j]) >= 4 * union):
                linked[i].add(j)
    out = {}
    for i in sets:
        seen, queue = {i}, [i]
        while queue:
            new = linked[queue.pop()] - seen
            seen |= new
            queue += new
        out[i] = min(seen), min(j for j in sets if words[j] == words[i]), len(linked[i])
    return out


def made_up_texts(seed=5):
    """Texts made up for the test: families of edited copies, exact copies, short and empty texts."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdefghij", k=5))
    texts = [None, "", "  ", "one", "one", "one two three four", "one two three four five", None]
    for size in (2, 3, 40, 5, 1, 1):
        base = [word() for _ in range(rng.randint(30, 90))]
        for _ in range(size):
            own = list(base)
            for _ in range(rng.randint(0, 3)):
                own[rng.randrange(len(own))] = word()
            texts.append(" ".join(own))
    texts += texts[10:14] * 3 + [texts[-1].replace(" ", "\n")]
    rng.shuffle(texts)
    return [(7 * i, t) for i, t in enumerate(texts)]


def test_links_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(jj, "TILE_ROWS", 8)  # so that the largest family needs many tiles
    rows = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, class_id string")
    got = {r.doc_id: (r.class_id, r.copy_of, r.n_links) for r in jj.join_near_duplicates(docs).collect()}
    assert got == plain(rows)


def test_rows_without_an_id_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (1, "a b c d e f"), (1, "a b c d e f")], "doc_id long, text string")
    got = sorted(tuple(r) for r in jj.join_near_duplicates(docs).select("n_links", "doc_id", "class_id").collect())
    assert got == [(0, None, None), (1, 1, 1), (1, 1, 1)]
    assert jj.join_near_duplicates(docs.limit(0)).count() == 0


def test_posterior_keeps_pairs_at_the_threshold():
    looks = {k: jj.least_matches(k, 0.8, 1e-6) for k in (16, 48, 96)}
    assert looks[16] < 8 and looks[96] < 0.8 * 96 and looks[96] > 0.5 * 96
    assert jj.least_matches(16, 0.8, 0.5) > looks[16]


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 101), (200, 200), (None, 3)]
    got = dict(connected_components(spark.createDataFrame(chain, "a long, b long")).collect())
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100, 200: 200}
