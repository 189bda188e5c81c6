"""Grades texts by ordinal regression: one weight a hashed word, shared by all grades, and ordered thresholds.

With s the mean weight of a text's words, the chance of a grade above k is the logistic function of
s less the threshold of k. That gives both an expected grade and the probability of a grade that is
good enough for selection.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrail.llm import spans
from skytrail.llm.labels import held_out, labelled_sample

ROWS = 1 << 18
#: Bytes of the end of a word that have a weight of their own, as markup and punctuation sit there.
ENDING = 2
#: Labelled documents of each grade used for training, at most.
SAMPLE = 2000
EPOCHS, BATCH, RATE, DECAY = 10, 64, 0.5, 1e-4
#: A document is selected when the probability of a grade above the lowest reaches this.
SELECT = 0.5


def features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weight rows of all features, and the features before each text.

    Every word gives itself and its ending; every place where the text repeats four words that it
    had before gives one row of its own.
    """
    starts, ends, first = spans.find_words(data, bounds)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    words = spans.span_hashes(data, starts, ends)
    tails = spans.span_hashes(data, np.maximum(starts, ends - ENDING), ends) ^ np.uint64(ENDING)
    again = np.zeros(len(words), bool)
    windows = spans.window_hashes(words ^ spans.mix(text.astype(np.uint64) + np.uint64(1)), 4)
    again[: len(windows)] = spans.repeated(windows)
    rows = np.stack([words % np.uint64(ROWS - 2) + np.uint64(2), tails % np.uint64(ROWS - 2) + np.uint64(2), again.astype(np.uint64)], 1)
    return rows.astype(np.int32).ravel(), 3 * first


@dataclass
class Grader:
    weights: np.ndarray
    thresholds: np.ndarray

    def merit(self, rows: np.ndarray, first: np.ndarray) -> np.ndarray:
        return spans.total(self.weights[rows], first) / np.maximum(np.diff(first), 1)

    def above(self, merit: np.ndarray) -> np.ndarray:
        """Probability of a grade above 0, above 1 and so on (texts x thresholds)."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - merit[:, None], -50, 50)))


def train(sample: pa.Table, grades: int, seed: int = 5) -> Grader:
    """Fits to (text, grade) by gradient steps on the cumulative likelihood of the grades."""
    rng = np.random.default_rng(seed)
    rows, counts = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
    for chunk in sample.column("text").chunks:
        for _, _, data, bounds in spans.text_blocks(chunk):
            found, first = features(data, bounds)
            rows.append(found)
            counts.append(np.diff(first))
    rows, first = np.concatenate(rows), np.concatenate([[0], np.cumsum(np.concatenate(counts))])
    grade = sample.column("grade").to_numpy()
    grader = Grader(np.zeros(ROWS), np.linspace(-1, 1, grades - 1) if grades > 2 else np.zeros(1))
    total, totals = np.full(ROWS, 1e-6), np.full(grades - 1, 1e-2)
    order = np.arange(len(grade))
    for _ in range(EPOCHS):
        rng.shuffle(order)
        for at in range(0, len(order), BATCH):
            batch = order[at : at + BATCH]
            own = np.concatenate([rows[first[i] : first[i + 1]] for i in batch])
            size = first[batch + 1] - first[batch]
            above = grader.above(grader.merit(own, np.concatenate([[0], np.cumsum(size)])))
            # P(grade) is a difference of two tails; this is the slope of its logarithm.
            tails = np.hstack([np.ones((len(batch), 1)), above, np.zeros((len(batch), 1))])
            i, y = np.arange(len(batch)), grade[batch]
            steep = tails * (1 - tails)
            chance = np.maximum(tails[i, y] - tails[i, y + 1], 1e-9)
            slope = (steep[i, y] - steep[i, y + 1]) / chance / len(batch)
            used, place = np.unique(own, return_inverse=True)
            change = np.bincount(place, np.repeat(slope / np.maximum(size, 1), size)) - DECAY * grader.weights[used]
            total[used] += change**2
            grader.weights[used] += RATE * change / np.sqrt(total[used])
            push = np.zeros((len(batch), grades + 1))
            push[i, y] -= steep[i, y] / chance / len(batch)
            push[i, y + 1] += steep[i, y + 1] / chance / len(batch)
            change = push[:, 1:-1].sum(0)
            totals += change**2
            grader.thresholds = np.maximum.accumulate(grader.thresholds + 0.1 * change / np.sqrt(totals))
    return grader


def grade_texts(docs: DataFrame, grader: Grader, select: float = SELECT) -> DataFrame:
    """Grades every whole text of ``docs`` (doc_id, text).

    Returns per row: doc_id, held_out (kept out of training), expected_grade, tail_probability (of a
    grade above the lowest) and selected. Null and empty texts have merit 0 and are never selected;
    repeated rows are graded alike; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(grader)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, stop, data, bounds in spans.text_blocks(batch.column("text")):
                rows, first = features(data, bounds)
                above = shared.value.above(shared.value.merit(rows, first))
                ids = (batch.column(c).slice(row, stop - row) for c in ("doc_id", "held_out"))
                selected = (above[:, 0] >= select) & (np.diff(first) > 0)
                yield pa.RecordBatch.from_arrays(
                    [*ids, pa.array(above.sum(1)), pa.array(above[:, 0]), pa.array(selected)],
                    ["doc_id", "held_out", "expected_grade", "tail_probability", "selected"],
                )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out().alias("held_out"), "text").mapInArrow(
        rate, "doc_id long, held_out boolean, expected_grade double, tail_probability double, selected boolean"
    )


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Grader:
    """Trains on labels (doc_id, quality, toxic): 0 poor, 1 good but toxic, 2 good."""
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("quality") == 1, 2)
    return train(labelled_sample(docs, labels, grade, sample), 3)
