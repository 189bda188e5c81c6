import os
from collections import defaultdict
from zlib import crc32

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from skytrail.llm import packing


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.integers(1, 64), st.integers(1, 40), max_size=30))
def test_plan_places_every_piece_without_overlap(counts):
    runs = sorted(packing.plan(counts, 64))
    taken = defaultdict(int)
    for i, (length, rank, first, each, offset) in enumerate(runs):
        end = runs[i + 1][1] if i + 1 < len(runs) and runs[i + 1][0] == length else counts[length]
        for r in range(end - rank):
            bits = ((1 << length) - 1) << (offset + r % each * length)
            assert bits < 1 << 64 and not taken[first + r // each] & bits
            taken[first + r // each] |= bits
    total = sum(n * c for n, c in counts.items())
    assert sum(b.bit_count() for b in taken.values()) == total
    assert all(b & (b + 1) == 0 for b in taken.values())
    # Two sequences that are half empty would have been one.
    assert sum(2 * b.bit_count() <= 64 for b in taken.values()) <= 1


def test_documents_come_back_from_their_sequences(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [None, "", "héllo wörld", "some words " * 40, "some words " * 40, "x" * 500, "a b  c\n\n d's 12 " * 90, "one<|endoftext|> two <|endoftext|>"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, "no id", 1)], "doc_id long, text string, length int")
    rows = packing.pack(docs, capacity=128, with_ids=True).collect()
    assert packing.pack(docs, capacity=128).columns == packing.pack(docs, capacity=128, with_ids=True).columns[:-1]
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t in [*enumerate(texts), (None, "no id")]}
    ends, pieces = defaultdict(list), defaultdict(int)
    for r in rows:
        part = ids[r.doc_id][r.start : r.start + r.length]
        assert r.ids == part and r.length == len(part) and r.ids_crc32 == crc32(np.array(part, "<u4").tobytes())
        assert r.piece == 0 or r.length == 128
        ends[r.sequence_id].append((r.offset, r.offset + r.length))
        pieces[r.doc_id] += r.length
    assert pieces == {i: len(x) for i, x in ids.items()}
    for spans in ends.values():
        spans.sort()
        assert [a for a, _ in spans] == [0, *(b for _, b in spans[:-1])] and spans[-1][1] <= 128
    assert packing.pack(docs.limit(0)).count() == 0
