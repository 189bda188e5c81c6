"""SentencePiece encoding and decoding with a weighted transducer.

The normaliser writes each blank as a visible mark; pieces and, for characters outside the
vocabulary, bytes are the arcs over the normalised text. For a vocabulary made by merging pairs, two
neighbouring arcs cost nothing if merging their joint text gives back just these two, and infinitely
much otherwise. The path of finite cost is then unique, and it is the one that merging the whole
text would give. The shortest path is found from left to right, one stretch of text at a time, where
no piece can cross the ends of a stretch.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2

MODEL_FILE = "piece_bpe_32k.model"
BLANK = "▁"
NORMAL, BYTE = 1, 6
#: Stretches and pairs whose result is remembered, at most; then they are forgotten together.
REMEMBERED = 400_000


class Transducer:
    """Compiled from a SentencePiece model of merged pairs with byte fallback and no character map."""

    def __init__(self, model: bytes) -> None:
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        rules = proto.normalizer_spec
        if proto.trainer_spec.model_type != 2 or rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix:
            raise ValueError("only models of merged pairs that keep the text as it is can be compiled")
        self.pieces = [p.piece for p in proto.pieces]
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == NORMAL}
        self.scores = {p.piece: p.score for p in proto.pieces if p.type == NORMAL}
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(proto.pieces) if p.type == BYTE}
        self.values = {i: b for b, i in self.bytes.items()}
        # Yields the arcs that end at each character, from left to right.
        self.arcs = ahocorasick.Automaton()
        for piece in self.ids:
            if len(piece) > 1:
                self.arcs.add_word(piece, piece)
        self.arcs.make_automaton()
        crossing = any(BLANK in p.lstrip(BLANK) for p in self.ids)
        # A stretch is some marks and what follows them up to the next.
        self.stretch = re.compile(r"(?s).+" if crossing else f"{BLANK}*[^{BLANK}]+|{BLANK}+")
        self.paths: dict[str, tuple[int, ...]] = {}
        self.free: dict[tuple[str, str], bool] = {}

    def merged(self, text: str) -> list[str]:
        """Merges the pair of highest score, the leftmost of equal ones, until none is a piece."""
        parts = list(text)
        while True:
            best, at = None, -1
            for k in range(len(parts) - 1):
                score = self.scores.get(parts[k] + parts[k + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, k
            if best is None:
                return parts
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def costs_nothing(self, left: str, right: str) -> bool:
        """Whether an arc may follow another, or begin a stretch if there is none to its left."""
        found = self.free.get((left, right))
        if found is None:
            if len(self.free) >= REMEMBERED:
                self.free.clear()
            found = self.free[left, right] = self.merged(left + right) == ([left, right] if left else [right])
        return found

    def shortest_path(self, text: str) -> tuple[int, ...]:
        """Ids along the path of finite cost through one stretch."""
        # For every prefix the last piece of its own path, which begins as a single character.
        last = ["", *text]
        for end, piece in self.arcs.iter(text):
            left = last[end + 1 - len(piece)]
            if len(piece) > len(last[end + 1]) and self.costs_nothing(left, piece):
                last[end + 1] = piece
        out, end = [], len(text)
        while end:
            piece = last[end]
            if piece in self.ids:
                out.append(self.ids[piece])
            else:
                out.extend(self.bytes[b] for b in reversed(piece.encode()))
            end -= len(piece)
        return tuple(reversed(out))

    def encode(self, text: str) -> list[int]:
        """Ids of a text; an empty one has none."""
        out: list[int] = []
        if text:
            for part in self.stretch.findall(BLANK + text.replace(" ", BLANK)):
                path = self.paths.get(part)
                if path is None:
                    if len(self.paths) >= REMEMBERED:
                        self.paths.clear()
                    path = self.paths[part] = self.shortest_path(part)
                out.extend(path)
        return out

    def decode(self, ids: list[int]) -> str:
        """The text of ids: the reverse of the same arcs."""
        out: list[str] = []
        held = bytearray()
        for i in ids:
            value = self.values.get(i)
            if value is not None:
                held.append(value)
                continue
            if held:
                out.append(held.decode("utf-8", "replace"))
                held.clear()
            out.append(self.pieces[i])
        out.append(held.decode("utf-8", "replace"))
        return "".join(out).replace(BLANK, " ").removeprefix(" ")


@lru_cache(maxsize=1)
def compiled(model: bytes) -> Transducer:
    return Transducer(model)


def read_model(tokenizer_dir: str | None = None) -> bytes:
    """The model's file from a folder that defaults to the environment's ``TOKENIZER_DIR``."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as f:
        return f.read()


def encode_texts(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encodes every text of ``docs`` (doc_id, text) and decodes it again.

    Returns per row: doc_id, n_ids, ids and round_trip, whether the ids give the text back (they
    don't where it holds the mark that stands for a blank). Null and empty texts have no ids; repeated
    rows are encoded alike; other columns are ignored.
    """
    model = docs.sparkSession.sparkContext.broadcast(read_model(tokenizer_dir))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = compiled(model.value)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                texts = [x.as_py() or "" for x in part.column("text")]
                ids = [transducer.encode(t) for t in texts]
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": part.column("doc_id"),
                        "n_ids": pa.array([len(x) for x in ids], pa.int64()),
                        "ids": pa.ListArray.from_arrays(np.cumsum([0, *map(len, ids)], dtype=np.int32), np.array([i for x in ids for i in x], np.int32)),
                        "round_trip": [transducer.decode(x) == t for x, t in zip(ids, texts)],
                    }
                )

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(encode, "doc_id long, n_ids long, ids array<int>, round_trip boolean")
