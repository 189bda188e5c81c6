"""Finds secrets in texts: by their form, and by how random a string looks.

Two character Markov models, one of random strings and one of ordinary identifiers, are trained from
labelled samples. A string is taken for a secret when the log-likelihood ratio of the two outweighs
the rarity of secrets.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds in the order that decides between spans of the same start.
KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Least length of a string that is judged by its randomness.
JUDGED = 16
CANDIDATE = re.compile(rf"[A-Za-z0-9+/_=-]{{{JUDGED},}}")
#: Least length of an assigned value.
ASSIGNED = 6
#: One string in so many is a secret; the log-likelihood ratio must make up for it.
RARITY = 1e6
MASK = "[secret]"

ALPHABET = string.ascii_letters + string.digits + "+/_=-"
_CODE = np.full(128, len(ALPHABET), np.int64)
_CODE[[ord(c) for c in ALPHABET]] = np.arange(len(ALPHABET))

#: Documents whose words are the samples of ordinary identifiers; more are read if their words are too few.
SAMPLE_DOCS = 300
LEAST_IDENTIFIERS = 20_000
RANDOM_SAMPLES = 20_000
#: Three ASCII words, of which identifiers can be made.
WORDS = r"(?s)(?:(?<![A-Za-z0-9_])[A-Za-z]{2,}(?![A-Za-z0-9_]).*?){3}"
#: Make up for the identifiers that a table lacks.
COMMON = """
about access account action active address after agent all amount and another array async author back backup balance base batch before
begin between binary block body branch broker buffer build button bytes cache call category change channel character check child class
clean client clock close cloud code collection color column command comment common company compare complete config connection content
context control copy count country create current customer data database date debug default delete delivery depth description device
directory display distance document domain down draft driver each edge element email empty enable encoding end engine entry error event
every example export failure false feature field file filter final find first flag folder following font for format forward found from
function general get global graph green group handler hash have header height help hidden history home host hour image import inbound
index info initial input insert instance integer interface internal into invoice issue item job join journal json keep kernel key label
language large last layer length level library light limit line link list load local lock log long lookup machine main manager map market
mask master match maximum member memory message method metric minimum minute mode model module month mouse move name network next node
note number object offset open operator option order other output owner package page parameter parent password path pattern payment
people permission person phone picture pipeline place platform point policy position previous price print private process product profile
project property protocol provider public query queue quick random range rate read record reference region register release remote report
request reset resource response result return right role root route rule sample scale schedule schema score screen script search second
section select sequence server service session setting shape share should show signal simple single size small source space special
stack standard start state status step storage store stream string structure style subject summary support switch system table target
task template test text that their this thread time title token total trace track train transaction transfer tree trigger type unique
update upload user utility valid value vector version view visible volume warning water week weight which width window with word work
world write year zone
""".split()


def train(samples: Iterable[tuple[str, bool]]) -> np.ndarray:
    """Log-likelihood ratio of every character pair, from strings labelled True when random."""
    size = len(ALPHABET) + 1
    counts = np.full((2, size, size), 0.5)
    strings: tuple[list[str], list[str]] = ([], [])
    for text, is_random in samples:
        strings[is_random].append(text)
    for table, texts in zip(counts, strings):
        codes = _CODE[np.frombuffer("\n".join(texts).encode("ascii", "replace"), np.uint8)]
        table += np.bincount(codes[:-1] * size + codes[1:], minlength=size * size).reshape(size, size)
    logs = np.log(counts / counts.sum(2, keepdims=True))
    return logs[1] - logs[0]


def made_up_random(n: int = RANDOM_SAMPLES, seed: int = 11) -> list[tuple[str, bool]]:
    """Random strings made up for training, in the alphabets that keys are written in."""
    rng = random.Random(seed)
    alphabets = ("0123456789abcdef", string.ascii_uppercase + "234567", string.ascii_letters + string.digits, ALPHABET)
    return [("".join(rng.choices(alphabets[k % 4], k=rng.randint(16, 48))), True) for k in range(n)]


def identifiers(texts: Iterable[str], seed: int = 12) -> Iterator[tuple[str, bool]]:
    """Ordinary identifiers from the words of texts: as they are and joined in the usual ways."""
    rng = random.Random(seed)
    for text in texts:
        words = [w for w in re.findall(r"(?a)\b[A-Za-z]{2,}\b", text)]
        for k in range(0, len(words) - 2, 3):
            a, b, c = words[k : k + 3]
            yield rng.choice((a + b.title() + c.title(), f"{a}_{b}_{c}", f"{a}-{b}-{c}", f"{a}/{b}/{c}", f"{a.upper()}_{b.upper()}", f"{a}_{b}{rng.randint(0, 2100)}")), False
            yield from ((w, False) for w in (a, b, c))


def find_secrets(text: str, ratios: np.ndarray) -> list[tuple[int, int, str]]:
    """All spans as (start, end, kind), sorted; random ones lie outside the others."""
    found = [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGNED]
    found += [(*m.span(), "access") for m in ACCESS.finditer(text)]
    found += [(*m.span(), "hex") for m in HEX.finditer(text)]
    base, k, reach = sorted(found), 0, 0
    for m in CANDIDATE.finditer(text):
        # What the other spans leave of the string is judged piece by piece.
        pieces, at = [], max(m.start(), reach)
        while k < len(base) and base[k][0] < m.end():
            pieces.append((at, base[k][0]))
            reach = max(reach, base[k][1])
            at = max(at, reach)
            k += 1
        for start, end in (*pieces, (at, m.end())):
            word = text[start:end]
            if end - start < JUDGED or word.isdigit():
                continue
            codes = _CODE[np.frombuffer(word.encode(), np.uint8)]
            if ratios[codes[:-1], codes[1:]].sum() > np.log(RARITY):
                found.append((start, end, "random"))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def _joined(found: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in found)


def mask(text: str, found: list[tuple[int, int, str]]) -> str:
    """The text with every span, or run of overlapping spans, replaced."""
    out, at = [], 0
    for start, end, _ in found:
        if start >= at:
            out += [text[at:start], MASK]
        at = max(at, end)
    return "".join([*out, text[at:]])


def fit(docs: DataFrame, sample_docs: int = SAMPLE_DOCS) -> np.ndarray:
    """Trains on random strings and on the words of ``sample_docs`` different texts.

    These are the texts of least hash among all that have words, so they are the same on every run.
    More are taken while they give too few identifiers; what the table lacks then comes from common words.
    """
    place = F.xxhash64("text")
    usable = docs.where(F.col("text").rlike(WORDS)).select(place.alias("place"), "text")
    while True:
        places = [r.place for r in usable.select("place").distinct().orderBy("place").limit(sample_docs).collect()]
        samples = []
        if places:
            # Only ASCII words are used, so nothing else goes to the driver.
            plain = F.regexp_replace("text", r"[^\x00-\x7F]+", " ").alias("text")
            chosen = usable.where(F.col("place") <= places[-1]).select("place", plain).groupBy("place").agg(F.min("text").alias("text"))
            samples = list(identifiers(r.text for r in chosen.orderBy("place").toLocalIterator()))
        if len(samples) >= LEAST_IDENTIFIERS or len(places) < sample_docs:
            break
        sample_docs *= 8
    if len(samples) < LEAST_IDENTIFIERS:
        # Three words give four identifiers.
        words = random.Random(13).choices(COMMON, k=LEAST_IDENTIFIERS - len(samples))
        samples += identifiers([" ".join(words)])
    return train([*made_up_random(), *samples])


def scan_secrets(docs: DataFrame, ratios: np.ndarray | None = None) -> DataFrame:
    """Finds the secrets in every text of ``docs`` (doc_id, text); a null text counts as empty.

    Returns per row: doc_id, n_assign, n_access, n_hex and n_random, base_sha256 (of the spans of the
    first three kinds) and spans (all of them) as ``kind:start:end``, in code points. Repeated rows
    are scanned alike; other columns are ignored.
    """
    ratios = fit(docs) if ratios is None else ratios

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = {name: [] for name in ("n_assign", "n_access", "n_hex", "n_random", "base_sha256", "spans")}
            for text in batch.column("text"):
                found = find_secrets(text.as_py() or "", ratios)
                for kind in KINDS:
                    out[f"n_{kind}"].append(sum(k == kind for *_, k in found))
                out["base_sha256"].append(sha256(_joined([s for s in found if s[2] != "random"]).encode()).hexdigest())
                out["spans"].append(_joined(found))
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), **out})

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        scan, "doc_id long, n_assign long, n_access long, n_hex long, n_random long, base_sha256 string, spans string"
    )


def mask_secrets(docs: DataFrame, ratios: np.ndarray | None = None) -> DataFrame:
    """``docs`` with every secret in the column text replaced by ``[secret]``; nulls stay null."""
    ratios = fit(docs) if ratios is None else ratios

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            k = batch.schema.get_field_index("text")
            texts = [t if t is None else mask(t, find_secrets(t, ratios)) for t in (x.as_py() for x in batch.column(k))]
            yield batch.set_column(k, batch.schema.field(k), pa.array(texts, batch.schema.field(k).type))

    return docs.mapInArrow(clean, docs.schema)
