"""Quality rules that measure how much of a text repeats itself.

Rolling hashes of several n-gram lengths find the words that lie in an n-gram occurring twice or
more in the same text; a text fails when such words, or its repeated lines, hold too many of its
characters, or when symbols stand beside half of its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skytrail.llm import spans

#: Largest share of a text's word characters inside repeated n-grams, by n, and inside repeated lines.
NGRAM_LIMITS = {5: 0.35, 8: 0.30, 12: 0.25}
LINE_LIMIT = 0.30
#: Most symbol characters a word; menus and broken markup have more.
SYMBOL_LIMIT = 0.5
#: Fewest words, and the n-gram length and largest percentage of words of the plain repetition rule.
LEAST_WORDS = 20
WINDOW = 8
MOST_REPEATED_PERCENT = 30

SYMBOL = np.zeros(256, bool)
SYMBOL[np.frombuffer(b"#*$%&|<>", np.uint8)] = True

SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "ngram_share double, line_share double, base_failed boolean, kept boolean"
)


def _covered(hashes: np.ndarray, text: np.ndarray, width: int) -> np.ndarray:
    """Marks the words in a window of ``width`` words that its text holds twice or more."""
    if len(hashes) < width:
        return np.zeros(len(hashes), bool)
    windows = spans.window_hashes(hashes, width)
    inside = text[width - 1 :] == text[: len(windows)]
    at = np.flatnonzero(inside)
    at = at[spans.repeated(windows[at])]
    steps = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(steps, at, 1)
    np.add.at(steps, at + width, -1)
    return np.cumsum(steps[:-1]) > 0


def measure(data: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
    """The columns of ``SCHEMA`` but for doc_id, for the texts that lie in ``data`` at ``bounds``."""
    starts, ends, first = spans.find_words(data, bounds)
    n_words = np.diff(first)
    text = np.repeat(np.arange(len(n_words)), n_words)
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    lengths = chars[ends] - chars[starts]
    word_chars = spans.total(lengths, first)
    # The text's number goes into each hash, so that equal windows of two texts differ.
    own = spans.mix(text.astype(np.uint64) + np.uint64(1))
    hashes = spans.span_hashes(data, starts, ends) ^ own
    most = np.maximum(word_chars, 1)

    over = np.zeros(len(n_words), bool)
    ngram_share = np.zeros(len(n_words))
    for width, limit in sorted((NGRAM_LIMITS | {WINDOW: NGRAM_LIMITS.get(WINDOW, 1.0)}).items()):
        covered = _covered(hashes, text, width)
        share = spans.total(lengths * covered, first) / most
        over |= share > limit
        ngram_share = np.maximum(ngram_share, share)
        if width == WINDOW:
            n_repeat_words = spans.total(covered, first)

    line_starts, line_ends, line_first = spans.runs(data != 0x0A, bounds)
    has_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_text = np.repeat(np.arange(len(n_words)), np.diff(line_first))[has_word]
    line_starts, line_ends = line_starts[has_word], line_ends[has_word]
    keys = spans.span_hashes(data, line_starts, line_ends) ^ spans.mix(line_text.astype(np.uint64) + np.uint64(1))
    again = np.ones(len(keys), bool)
    again[np.unique(keys, return_index=True)[1]] = False
    word_char_sums = np.concatenate([[0], np.cumsum(lengths)])
    line_chars = word_char_sums[np.searchsorted(starts, line_ends)] - word_char_sums[np.searchsorted(starts, line_starts)]
    line_share = np.bincount(line_text, line_chars * again, len(n_words)) / most

    n_symbols = spans.total(SYMBOL[data], bounds)
    over |= (line_share > LINE_LIMIT) | (n_symbols > SYMBOL_LIMIT * n_words)
    base_failed = (n_words < LEAST_WORDS) | (100 * n_repeat_words > MOST_REPEATED_PERCENT * n_words)
    return {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": n_symbols,
        "n_dup_lines": np.bincount(line_text, again, len(n_words)).astype(np.int64),
        "n_repeat_words": n_repeat_words,
        "ngram_share": ngram_share,
        "line_share": line_share,
        "base_failed": base_failed,
        "kept": ~(base_failed | over),
    }


def rate_repetition(docs: DataFrame) -> DataFrame:
    """Measures every text of ``docs`` (doc_id, text) and decides whether it is kept.

    Returns one row per input row: counts of words, their characters (code points), symbol
    characters ``#*$%&|<>``, lines equal to an earlier line, and words in repeated 8-word windows;
    the largest share of characters in repeated n-grams and in repeated lines; ``base_failed`` for
    fewer than 20 words or over 30 % of words in repeated windows; and ``kept``. A null or empty text
    has no words and fails. Repeated rows are judged alike; other columns are ignored.
    """

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, stop, data, bounds in spans.text_blocks(batch.column("text")):
                ids = batch.column("doc_id").slice(row, stop - row)
                yield pa.RecordBatch.from_pydict({"doc_id": ids, **measure(data, bounds)})

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(rate, SCHEMA)
