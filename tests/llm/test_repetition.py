import re

from hypothesis import given, settings
from hypothesis import strategies as st

import numpy as np

from skytrail.llm import repetition, spans

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(text):
    words = WORD.findall(text)
    seen, dup_lines = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            dup_lines += line in seen
            seen.add(line)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    failed = len(words) < 20 or 100 * len(inside) > 30 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup_lines, len(inside), failed


def packed(texts):
    data = [t.encode() for t in texts]
    return np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)])


@settings(max_examples=150, deadline=None)
@given(st.lists(st.lists(st.sampled_from(["a", "b", "é", "#x", " ", "  ", "\n", "\t", "\r\n", " ", "long word ", "a b c d e f g h "]), max_size=60).map("".join), min_size=1, max_size=6))
def test_counts_match_a_plain_count(texts):
    got = repetition.measure(*packed(texts))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert [tuple(got[n][i] for n in names) for i in range(len(texts))] == [plain(t) for t in texts]


def test_odd_rows_and_a_repeating_text(spark):
    fresh = " ".join(f"word{i}" for i in range(80))
    rows = [(1, None, "x"), (2, "", "x"), (3, fresh, "x"), (3, fresh, "x"), (4, "the same eight words come again and again " * 30, "x"), (None, fresh, None), (5, fresh * 3000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    got = sorted((r.doc_id or 0, r.n_words, r.kept) for r in repetition.rate_repetition(docs).collect())
    assert [x[0] for x in got] == [0, 1, 2, 3, 3, 4, 5]
    assert [x[2] for x in got] == [True, False, False, True, True, False, False]
    assert repetition.rate_repetition(docs.limit(0)).count() == 0


def test_blocks_do_not_change_results():
    texts = ["one two three four five six seven eight nine " * k for k in range(6)]
    whole = repetition.measure(*packed(texts))
    column = __import__("pyarrow").array(texts)
    parts = [repetition.measure(data, bounds) for _, _, data, bounds in spans.text_blocks(column, 100)]
    assert len(parts) > 2
    for name, values in whole.items():
        assert np.array_equal(np.concatenate([p[name] for p in parts]), values)
