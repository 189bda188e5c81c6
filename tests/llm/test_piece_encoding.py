import os
import random

import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from skytrail.llm import piece_encoding as pe

TRANSDUCER = pe.Transducer(pe.read_model())
LIBRARY = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], pe.MODEL_FILE))


@settings(max_examples=400, deadline=None)
@given(st.text(st.sampled_from("abcdefinorstu  \n\tABC.,!19éñßü漢😀▁<>"), max_size=80))
def test_ids_match_the_library(text):
    assert TRANSDUCER.encode(text) == LIBRARY.encode(text)


def test_words_match_the_library_and_come_back():
    rng = random.Random(4)
    parts = ["the", "tion", "er", "ing", "an", "ß", "ción", "eaux", "re", "the re", "  ", " ", "\n", "ly", "ough"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 40)))
        ids = TRANSDUCER.encode(text)
        assert ids == LIBRARY.encode(text) and TRANSDUCER.decode(ids) == text == LIBRARY.decode(ids)


def test_table(spark):
    rows = [(1, None, 1), (2, "", 1), (3, "some words", 1), (3, "some words", 1), (None, "été " * 30000, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    got = pe.encode_texts(docs).collect()
    assert [r.n_ids for r in got][:2] == [0, 0] and all(r.round_trip for r in got)
    assert got[2].ids == got[3].ids == LIBRARY.encode("some words")
    assert pe.encode_texts(docs.limit(0)).count() == 0
