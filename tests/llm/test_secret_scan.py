"""All credentials here are made up for the tests."""

import random
import re
import string
from hashlib import sha256

from hypothesis import given, settings
from hypothesis import strategies as st

from skytrail.llm import secret_scan

WORDS = "the quick module returns every reading from a sensor table and writes its mean value to another report".split()
RATIOS = secret_scan.train([*secret_scan.made_up_random(), *secret_scan.identifiers([" ".join(random.Random(k).choices(WORDS, k=300)) for k in range(30)])])


def plain(text):
    """The three forms, each match judged after it was taken."""
    out = []
    for kind, pattern, keep in (
        ("assign", r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 6),
        ("access", r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
        ("hex", r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
    ):
        out += [(m.start(), len(out), kind, m.end()) for m in re.finditer(pattern, text) if keep(m)]
    return [(a, b, k) for a, _, k, b in sorted(out)]


PARTS = ["password=", "Token : ", "api_KEY='", "secret=", "abc", "ſecret=", "é ", " ", "AKIA", "0123456789abcdef", "ABCDEFGH01234567", '"', "=", "passwd", "K"]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(PARTS), max_size=25).map("".join))
def test_forms_match_a_plain_search(text):
    assert [s for s in secret_scan.find_secrets(text, RATIOS) if s[2] != "random"] == plain(text)


def test_random_strings_are_told_from_identifiers():
    rng = random.Random(99)
    strings = ["".join(rng.choices(string.ascii_letters + string.digits, k=32)) for _ in range(500)]
    found = sum(bool(secret_scan.find_secrets(f"use {s} here", RATIOS)) for s in strings)
    names = ["_".join(rng.choices(WORDS, k=4)) for _ in range(500)] + ["".join(w.title() for w in rng.choices(WORDS, k=4)) for _ in range(500)]
    wrong = sum(bool(secret_scan.find_secrets(f"use {s} here", RATIOS)) for s in names)
    assert found > 490 and wrong < 5


def test_scan_and_mask_tables(spark):
    rows = [(1, None, "a"), (2, "", "a"), (3, "é password=hunter22 x", "a"), (3, "é password=hunter22 x", "a"), (None, "plain words " * 20000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    got = {r.doc_id: r for r in secret_scan.scan_secrets(docs, RATIOS).collect()}
    assert got[1].base_sha256 == got[2].base_sha256 == sha256(b"").hexdigest()
    assert got[3].spans == "assign:2:19" and got[3].base_sha256 == sha256(b"assign:2:19").hexdigest()
    masked = secret_scan.mask_secrets(docs, RATIOS).collect()
    assert [r.text for r in masked][:4] == [None, "", "é [secret] x", "é [secret] x"]
    assert secret_scan.scan_secrets(docs.limit(0)).count() == 0


def test_model_learns_from_the_whole_table(spark):
    rng = random.Random(5)
    keys = ["".join(rng.choices(string.ascii_letters + string.digits, k=32)) for _ in range(200)]
    names = ["_".join(rng.choices(WORDS, k=4)) for _ in range(200)]
    other = [(k, "слова без латинских букв " * 5 if k % 2 else "") for k in range(400)]
    english = [(k, " ".join(rng.choices(WORDS, k=200))) for k in range(400, 600)]
    learnt = []
    for rows in (other + english, english[::-1] + other, other):
        ratios = secret_scan.fit(spark.createDataFrame(rows, "doc_id long, text string"))
        assert sum(bool(secret_scan.find_secrets(key, ratios)) for key in keys) > 190
        assert sum(bool(secret_scan.find_secrets(name, ratios)) for name in names) < 5
        learnt.append(ratios)
    assert (learnt[0] == learnt[1]).all()


def test_keys_joined_to_other_secrets_are_found():
    rng = random.Random(8)
    key = "".join(rng.choices(string.ascii_letters + string.digits, k=40))
    access, number = "AKIA" + "Q7RZ" * 4, "0123456789abcdef01234567"
    for text in (f"{access}/{key}", *(f"{number}{joint}{key}" for joint in "-_=/"), f"Z{key}-{number}", f"{key}/{access}/{key}"):
        found = secret_scan.find_secrets(f"use {text} here", RATIOS)
        assert key not in secret_scan.mask(text, secret_scan.find_secrets(text, RATIOS))
        assert all(a[1] <= b[0] for a, b in zip(found, found[1:])) and {"random"} < {kind for *_, kind in found}
