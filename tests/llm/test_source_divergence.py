import random
import re
from collections import Counter, defaultdict

from skytrail.llm import source_divergence

LOWER = {c: c + 32 for c in range(65, 91)}


def by_hand(docs, least):
    """Every source against every other, term by term."""
    users, counts, groups = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in ((t or "", a or "", s or "") for t, a, s, *_ in docs):
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text.translate(LOWER))
        users[lang].update(set(terms))
        counts[lang, source].update(terms)
        groups.add((lang, source))
    out = set()
    for lang, source in groups:
        kept = [t for t, n in users[lang].items() if n >= least]
        everywhere = sum((counts[g] for g in groups if g[0] == lang), Counter())

        def share(c):
            total = sum(c[t] for t in kept)
            return {t: 1 + 10**9 * (c[t] + 2) // (total + 2 * len(kept)) for t in kept}

        def apart(p, q):
            return (p - q) ** 2 // (p + q)

        p, q = share(counts[lang, source]), share(everywhere)
        others = {s: share(counts[g, s]) for g, s in groups if g == lang and s != source}
        pairs = [(-sum(apart(p[t], o[t]) for t in kept), s) for s, o in others.items()]
        terms = [(-apart(p[t], q[t]), t) for t in kept if counts[lang, source][t] and p[t] > q[t]]
        for part, items in (("pair", sorted(pairs, key=lambda r: (r[0], r[1].encode()))), ("term", sorted(terms, key=lambda r: (r[0], r[1].encode()))[:10])):
            out |= {(lang, source, part, item, -value, i + 1) for i, (value, item) in enumerate(items)}
    return out


def test_audit_matches_counting_term_by_term(spark):
    rng = random.Random(2)
    stock = ["Haus", "MAISON", "été", "ÉTÉ", "x", "the", "a", "日本", "İ", "ß", "naïve"] + [f"w{chr(97 + i)}{chr(97 + j)}" for i in range(8) for j in range(8)]
    docs = []
    for i in range(600):
        lang, source = rng.choice(["en", "de", "fr", None]), rng.choice(["a", "b", "é", "Z", None, ""])
        words = rng.choices(stock[(len(source or "") * 7) :], k=rng.choice([0, 3, 30]))
        docs.append((rng.choice([" ", "1", "-", "\n"]).join(words), lang, source, "x", 1))
    docs += [(None, "en", "a", "x", 1), ("no frequent terms", "rare", "a", "x", 1), ("", "rare", "b", "x", 1), ("alone", "lonely", "a", "x", 1)]
    docs += [("the the " * 50_000, "en", "long", "x", 1)] * 2
    frame = spark.createDataFrame(docs, "text string, lang string, source string, item string, index int")
    got = source_divergence.audit(frame)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    rows = [tuple(r) for r in got.collect()]
    want = by_hand(docs, 10)
    assert len(rows) == len(set(rows)) == len(want) and set(rows) == want
    assert {r[4] for r in rows if r[0] == "rare"} == {0}
    assert source_divergence.audit(frame.limit(0)).count() == 0


def test_counts_beyond_a_long_product_stay_exact(spark):
    n = 10**15
    row = spark.createDataFrame([(n, 3 * n, 7)], "count long, total long, terms long")
    got = row.select(source_divergence.share(row["count"], row.total, row.terms)).first()[0]
    assert got == 1 + 10**9 * (n + 2) // (3 * n + 14)
