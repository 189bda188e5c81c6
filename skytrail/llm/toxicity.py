"""Toxicity of texts by a convolutional network over hashed word embeddings, trained in numpy.

A word's embedding is the mean of the hashed rows of the word and of its beginnings, so that forms
of a stem share what is learnt. Filters of several widths slide over the words; each keeps its
largest response in the whole text, and a logistic layer weighs these. Thresholds are calibrated for
each language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrail.llm import spans
from skytrail.llm.labels import held_out, labelled_sample

ROWS = 1 << 18
SIZE = 8
FILTERS = 6
WIDTHS = (1, 2, 3)
#: Bytes of the beginnings of a word that have rows of their own.
BEGINNINGS = (4, 5, 6)
#: Labelled documents of each class used for training, at most.
SAMPLE = 2000
BATCH, RATE = 32, 0.1
#: Passes over the sample, at least, and gradient steps, at least.
EPOCHS, STEPS = 6, 400
#: Documents that the prior of a row weighs as much as.
PRIOR = 3.0
#: Labelled documents of each class that a language needs for a threshold of its own.
LEAST_CALIBRATED = 20

LETTER = np.zeros(256, bool)
LETTER[[*range(ord("0"), ord("9") + 1), *range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True


def lower(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with the capitals of ASCII and Latin-1 in lower case."""
    capital = (data >= 0x41) & (data <= 0x5A)
    capital[1:] |= (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)
    return data + capital.astype(np.uint8) * np.uint8(0x20)


def word_rows(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Embedding rows of every word (words x 4) and the words before each text."""
    starts, ends, first = spans.runs(LETTER[data], bounds)
    data = lower(data)
    parts = [spans.span_hashes(data, starts, np.minimum(ends, starts + n)) ^ np.uint64(n) for n in BEGINNINGS]
    parts.append(spans.span_hashes(data, starts, ends))
    return np.stack([(spans.mix(p) % np.uint64(ROWS)).astype(np.int32) for p in parts], 1), first


@dataclass
class Network:
    """The trained weights; thresholds by language, 0.5 for others."""

    embedding: np.ndarray
    filters: list[np.ndarray]
    weights: np.ndarray
    bias: float
    thresholds: dict[str, float] = field(default_factory=dict)

    def pooled(self, rows: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Largest response of every filter in every text, where it is, and the words' vectors."""
        words = self.embedding[rows[:, 0]]
        for k in range(1, rows.shape[1]):
            words = words + self.embedding[rows[:, k]]
        words /= rows.shape[1]
        padded = np.concatenate([words, np.zeros((max(WIDTHS), SIZE), np.float32)])
        n = np.diff(first)
        full = np.flatnonzero(n)
        left = np.repeat(first[1:], n) - np.arange(len(rows))
        best = np.zeros((len(n), len(WIDTHS) * FILTERS), np.float32)
        response = np.zeros((len(rows), len(WIDTHS) * FILTERS), np.float32)
        for i, (width, f) in enumerate(zip(WIDTHS, self.filters)):
            part = response[:, i * FILTERS : (i + 1) * FILTERS]
            for k in range(width):
                # A word beyond the text's end counts as nothing.
                part += (padded[k : k + len(rows)] * (left > k)[:, None]) @ f[k]
        if len(full):
            best[full] = np.maximum(np.maximum.reduceat(response, first[full]), 0)
        return best, response, padded

    def score(self, rows: np.ndarray, first: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.pooled(rows, first)[0] @ self.weights + self.bias).astype(np.float64)))


def _odds(rows: np.ndarray, text: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """How much likelier each row is in toxic texts: smoothed log ratio of document frequencies."""
    counts = np.zeros((2, ROWS))
    first = np.searchsorted(text, np.arange(len(toxic) + 1))
    for a, b, label in zip(first, first[1:], toxic):
        if label >= 0:
            counts[label, np.unique(rows[a:b])] += 1
    shares = [max((toxic == c).mean(), 1e-3) for c in (0, 1)]
    clean, bad = ((n + PRIOR * s) / (PRIOR * s) for n, s in zip(counts, shares))
    return np.log(bad / clean).astype(np.float32)


def train(sample: pa.Table, seed: int = 7) -> Network:
    """Trains on (text, lang, grade), where grade 1 is toxic.

    The first number of each row starts as the odds of its words, from one half of the texts; the
    rest is learnt by gradient steps from the other half. Every fifth text only calibrates thresholds.
    """
    rng = np.random.default_rng(seed)
    rows, counts = [np.zeros((0, len(BEGINNINGS) + 1), np.int32)], [np.zeros(0, np.int64)]
    for chunk in sample.column("text").chunks:
        for _, _, data, bounds in spans.text_blocks(chunk):
            found, first = word_rows(data, bounds)
            rows.append(found)
            counts.append(np.diff(first))
    rows, counts = np.concatenate(rows), np.concatenate(counts)
    first = np.concatenate([[0], np.cumsum(counts)])
    toxic = sample.column("grade").to_numpy().astype(np.int64)
    number = np.arange(len(toxic))
    text = np.repeat(number, counts)

    embedding = rng.normal(0, 0.05, (ROWS, SIZE)).astype(np.float32)
    filters = [rng.normal(0, 0.1, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS]
    for f in filters:
        f[:, 0] = np.abs(f[:, 0]) + 0.5
    net = Network(embedding, filters, np.full(len(WIDTHS) * FILTERS, 0.2, np.float32), -1.0)
    learnt = number[(number % 2 == 1) & (number % 5 != 0)]
    if len(set(toxic)) < 2 or not len(learnt):
        net.embedding[:] = 0
        return net
    half = (number % 2 == 0)[text]
    embedding[:, 0] = _odds(rows[half], text[half], np.where(number % 2 == 0, toxic, -1))

    steps = [np.full_like(x, 1e-2) for x in (net.embedding, *filters, net.weights)]
    weight = np.where(toxic == 1, 0.5 / max((toxic == 1).mean(), 1e-3), 0.5 / max((toxic == 0).mean(), 1e-3))
    for _ in range(max(EPOCHS, -(-STEPS * BATCH // len(learnt)))):
        rng.shuffle(learnt)
        for at in range(0, len(learnt), BATCH):
            _step(net, steps, [(rows[first[i] : first[i + 1]], toxic[i], weight[i]) for i in learnt[at : at + BATCH]])
    calibrates = number % 5 == 0
    net.embedding[:, 0] = _odds(rows, text, np.where(calibrates, -1, toxic))

    scores = np.concatenate([net.score(rows[first[a] : first[b]], first[a : b + 1] - first[a]) for a, b in ((a, min(a + 64, len(toxic))) for a in range(0, len(toxic), 64))])
    if len(set(toxic[calibrates])) == 2:
        # From here on 0.5 is the best threshold over all languages.
        middle = np.clip(_threshold(scores[calibrates], toxic[calibrates]), 0.01, 0.99)
        shift = np.log(middle / (1 - middle))
        net.bias -= shift
        scores = 1 / (1 + (1 / np.clip(scores, 1e-9, 1 - 1e-9) - 1) * np.exp(shift))
    langs = np.array([x or "" for x in sample.column("lang").to_pylist()])
    for lang in sorted(set(langs)):
        own = (langs == lang) & calibrates
        if min((toxic[own] == c).sum() for c in (0, 1)) >= LEAST_CALIBRATED:
            net.thresholds[lang] = _threshold(scores[own], toxic[own])
    return net


def _threshold(scores: np.ndarray, toxic: np.ndarray) -> float:
    """The middle of the range of thresholds with the fewest wrong verdicts."""
    cuts = np.unique(np.concatenate([[0.0, 1.0], scores]))
    cuts = (cuts[1:] + cuts[:-1]) / 2
    wrong = np.array([((scores >= c) != toxic).sum() for c in cuts])
    best = cuts[wrong == wrong.min()]
    return float((best[0] + best[-1]) / 2)


def _step(net: Network, steps: list[np.ndarray], batch: list[tuple[np.ndarray, int, float]]) -> None:
    """One gradient step, with a rate of its own for every weight."""
    rows = np.concatenate([r for r, *_ in batch])
    first = np.concatenate([[0], np.cumsum([len(r) for r, *_ in batch])])
    best, response, words = net.pooled(rows, first)
    error = 1 / (1 + np.exp(-(best @ net.weights + net.bias))) - np.array([t for _, t, _ in batch])
    error = (error * np.array([w for *_, w in batch]) / len(batch)).astype(np.float32)
    slopes = [np.zeros_like(f) for f in net.filters]
    touched, changes = [], []
    for i, (a, b) in enumerate(zip(first, first[1:])):
        if a == b:
            continue
        peak = response[a:b].argmax(0)
        for j in np.flatnonzero(best[i] > 0):
            w, f = divmod(j, FILTERS)
            g = error[i] * net.weights[j]
            for k in range(min(WIDTHS[w], b - a - peak[j])):
                at = a + peak[j] + k
                slopes[w][k, :, f] += g * words[at]
                touched.append(rows[at])
                changes.append(g * net.filters[w][k, :, f] / rows.shape[1])
    for x, total, slope in zip((*net.filters, net.weights), steps[1:], (*slopes, error @ best)):
        total += slope**2
        x -= RATE * slope / np.sqrt(total)
    net.bias -= RATE * float(error.sum())
    if touched:
        at = np.concatenate(touched)
        slope = np.repeat(np.array(changes), rows.shape[1], 0)
        slope[:, 0] = 0  # the odds stay
        np.add.at(steps[0], at, slope**2)
        np.add.at(net.embedding, at, -0.1 * RATE * slope / np.sqrt(steps[0][at]))


def score_toxicity(docs: DataFrame, net: Network) -> DataFrame:
    """Scores every whole text of ``docs`` (doc_id, text, and lang for the threshold).

    Returns per row: doc_id, held_out (kept out of training), score from 0 to 1, predicted (1 from
    0.5 on), and flagged: whether the score reaches the threshold of the row's language. Null and
    empty texts get the score of a text without words; repeated rows are scored alike.
    """
    network = docs.sparkSession.sparkContext.broadcast(net)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, stop, data, bounds in spans.text_blocks(batch.column("text")):
                scores = network.value.score(*word_rows(data, bounds))
                langs = batch.column("lang").slice(row, stop - row).to_pylist()
                least = np.array([network.value.thresholds.get(x, 0.5) for x in langs])
                ids = (batch.column(c).slice(row, stop - row) for c in ("doc_id", "held_out"))
                yield pa.RecordBatch.from_arrays(
                    [*ids, pa.array(scores), pa.array((scores >= 0.5).astype(np.int32)), pa.array(scores >= least)],
                    ["doc_id", "held_out", "score", "predicted", "flagged"],
                )

    lang = F.col("lang") if "lang" in docs.columns else F.lit(None).cast("string")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out().alias("held_out"), "text", lang.alias("lang")).mapInArrow(
        score, "doc_id long, held_out boolean, score double, predicted int, flagged boolean"
    )


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Network:
    """Trains on at most ``sample`` toxic and as many clean documents; labels has doc_id and toxic."""
    return train(labelled_sample(docs, labels, F.col("toxic"), sample))
