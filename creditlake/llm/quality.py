"""Quality rules: base counts of a text and a trained classifier's verdict.

The classifier is a logistic regression on hashed n-grams: single words, word
pairs and runs of four and five characters. Each group of n-grams enters as
relative frequencies, so a text's length does not matter. It learns from the
labelled rows, and its probabilities are calibrated on rows kept aside (Platt
scaling). Scoring runs over Arrow batches with fixed thresholds.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from creditlake.llm.sampling import bounded_sample
from creditlake.llm.texts import Words, as_bytes, mix, slices, window_names

FEATURE_BITS = 16
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
KEEP_PROBABILITY = 0.5

_SYMBOLS = np.zeros(256, dtype=bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_BLANK_LINE = re.compile(rb"[ \t\v\f\r]*")
_HASHER = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class QualityModel:
    """Weights for each hashed n-gram, one row per n-gram group, and the calibration line."""

    weights: np.ndarray
    bias: float
    slope: float = 1.0
    offset: float = 0.0

    def probability(self, texts: list[bytes], words: Words | None = None) -> np.ndarray:
        """Calibrated probability that each text is of good quality."""
        score = np.full(len(texts), self.bias)
        for group, (slots, text_of) in enumerate(ngram_slots(texts, words)):
            total = np.bincount(text_of, weights=self.weights[group][slots], minlength=len(texts))
            count = np.bincount(text_of, minlength=len(texts))
            score += total / np.maximum(count, 1)
        return 1 / (1 + np.exp(-np.clip(self.slope * score + self.offset, -30, 30)))


def ngram_slots(texts: list[bytes], words: Words | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram group: the hashed slot of every n-gram, and the index of its text."""
    words = words or Words(texts)
    shift = np.uint64(64 - FEATURE_BITS)
    names, text_of = words.names(), words.text_of_word()
    yield (names >> shift).astype(np.int64), text_of
    pairs = window_names(names, 2)
    same = text_of[1:] == text_of[:-1]
    yield (pairs[same] >> shift).astype(np.int64), text_of[1:][same]
    text_of_byte = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(words.text_starts))
    gram = words.data.astype(np.uint64)
    for size in (4, 5):
        run = np.zeros(max(0, len(gram) - size + 1), dtype=np.uint64)
        for k in range(size):
            run = (run << np.uint64(8)) | gram[k : k + len(run)]
        yield ((run * _HASHER) >> shift).astype(np.int64), text_of_byte[: len(run)]


def train_quality_model(labelled: DataFrame, max_rows: int = 1500, rounds: int = 80, seed: int = 7) -> QualityModel:
    """Fit the classifier on at most about ``max_rows`` rows of (doc_id, text, quality).

    Rows with a null text or label are left out, and so are texts that fail the
    base rules, as the classifier judges only the others. Every fifth row is kept
    aside for calibration. With under five rows of
    either kind, the more frequent kind is always predicted.
    """
    rows = bounded_sample(
        labelled.where(F.col("text").isNotNull() & F.col("quality").isNotNull()).select("doc_id", "text", "quality"), max_rows
    )
    texts = [r["text"].encode() for r in rows]
    passed = np.flatnonzero(~_base_failed(base_counts(texts, Words(texts)), MIN_WORDS, MAX_REPEATED_PERCENT))
    texts, good = [texts[i] for i in passed], np.array([float(rows[i]["quality"]) for i in passed])
    if min((good == 1).sum(), (good == 0).sum()) < 5:
        sure = 20.0 if not len(good) or good.mean() >= 0.5 else -20.0
        return QualityModel(np.zeros((4, 1 << FEATURE_BITS), dtype=np.float32), sure)
    order = np.random.default_rng(seed).permutation(len(texts))
    aside = np.zeros(len(texts), dtype=bool)
    aside[order[::5]] = True
    weights, bias = _fit([texts[i] for i in np.flatnonzero(~aside)], good[~aside], rounds)
    model = QualityModel(weights, bias)
    raw = model.probability([texts[i] for i in np.flatnonzero(aside)])
    model.slope, model.offset = _platt(np.log(raw / (1 - raw)), good[aside])
    return model


def _fit(texts: list[bytes], good: np.ndarray, rounds: int) -> tuple[np.ndarray, float]:
    """Logistic regression by adaptive gradient steps; both classes weigh the same."""
    parts = []
    for group, (slots, text_of) in enumerate(ngram_slots(texts)):
        cells, counts = np.unique((text_of.astype(np.int64) << FEATURE_BITS) | slots, return_counts=True)
        rows = cells >> FEATURE_BITS
        share = counts / np.bincount(rows, weights=counts, minlength=len(texts))[rows]
        parts.append((rows, (cells & ((1 << FEATURE_BITS) - 1)) + (group << FEATURE_BITS), share))
    rows, slots, share = (np.concatenate(x) for x in zip(*parts))
    importance = np.where(good == 1, 0.5 / max(1, good.sum()), 0.5 / max(1, (1 - good).sum()))
    weights, squares = np.zeros(4 << FEATURE_BITS), np.full(4 << FEATURE_BITS, 1e-12)
    bias, bias_square = 0.0, 1e-12
    for _ in range(rounds):
        score = np.bincount(rows, weights=weights[slots] * share, minlength=len(texts)) + bias
        error = importance * (1 / (1 + np.exp(-np.clip(score, -30, 30))) - good)
        slope = np.bincount(slots, weights=error[rows] * share, minlength=len(weights)) + 1e-7 * weights
        squares += slope**2
        weights -= 0.5 * slope / np.sqrt(squares)
        bias_square += error.sum() ** 2
        bias -= 0.1 * error.sum() / np.sqrt(bias_square)
    return weights.reshape(4, -1).astype(np.float32), float(bias)


def _platt(score: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn scores into probabilities, with smoothed targets."""
    yes, no = good.sum(), len(good) - good.sum()
    target = np.where(good == 1, (yes + 1) / (yes + 2), 1 / (no + 2))
    slope, offset = 1.0, 0.0
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(slope * score + offset, -30, 30)))
        w = np.maximum(p * (1 - p), 1e-9)
        grad = np.array([((p - target) * score).sum() + 1e-3 * (slope - 1), (p - target).sum()])
        hess = np.array([[(w * score**2).sum() + 1e-3, (w * score).sum()], [(w * score).sum(), w.sum() + 1e-6]])
        step = np.linalg.solve(hess, grad)
        slope, offset = slope - np.clip(step[0], -1, 1), offset - np.clip(step[1], -1, 1)
    return float(max(slope, 1e-3)), float(offset)


def base_counts(texts: list[bytes], words: Words) -> dict[str, np.ndarray]:
    """Per text: words, code points in words, symbols, repeated lines, and words in repeated windows of three."""
    upto = lambda flags: np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[words.text_starts]
    letters = words.inside & ((words.data & 0xC0) != 0x80)
    return {
        "n_words": words.counts.astype(np.int64),
        "word_chars": np.diff(upto(letters)),
        "n_symbols": np.diff(upto(_SYMBOLS[words.data])),
        "n_dup_lines": np.fromiter(map(_repeated_lines, texts), dtype=np.int64, count=len(texts)),
        "n_repeat_words": _words_in_repeats(words),
    }


def _base_failed(counts: dict[str, np.ndarray], min_words: int, max_repeated_percent: int) -> np.ndarray:
    n = counts["n_words"]
    return (n < min_words) | (100 * counts["n_repeat_words"] > max_repeated_percent * n)


def _repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if not _BLANK_LINE.fullmatch(line)]
    return len(lines) - len(set(lines))


def _words_in_repeats(words: Words, size: int = 3) -> np.ndarray:
    text_of = words.text_of_word()
    covered = np.zeros(len(text_of), dtype=bool)
    names = window_names(words.names(), size)
    if len(names):
        at = np.flatnonzero(text_of[size - 1 :] == text_of[: len(names)])
        keys = mix(names[at] + text_of[at].astype(np.uint64) * _HASHER)
        order = np.argsort(keys)
        equal = keys[order][1:] == keys[order][:-1]
        twice = np.zeros(len(at), dtype=bool)
        twice[order[1:][equal]] = True
        twice[order[:-1][equal]] = True
        for k in range(size):
            covered[at[twice] + k] = True
    return np.bincount(text_of[covered], minlength=len(words.counts)).astype(np.int64)


def quality_verdicts(
    docs: DataFrame,
    model: QualityModel,
    min_words: int = MIN_WORDS,
    max_repeated_percent: int = MAX_REPEATED_PERCENT,
    keep_probability: float = KEEP_PROBABILITY,
) -> DataFrame:
    """Counts, base rules and verdict for every row of ``docs`` (doc_id, text; other columns are ignored).

    A text fails the base rules if it has fewer than ``min_words`` words or if more
    than ``max_repeated_percent`` percent of its words lie in repeated windows of
    three. It is kept if it passes them and the model gives at least
    ``keep_probability``. Null and empty texts have no words and fail. Repeated
    rows each get their own result; an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = QualityModel(**shared.value)
        for batch in slices(batches):
            texts = as_bytes(batch.column("text"))
            words = Words(texts)
            out = base_counts(texts, words)
            failed = _base_failed(out, min_words, max_repeated_percent)
            good = model.probability(texts, words)
            out |= {"base_failed": failed, "good_probability": good, "kept": ~failed & (good >= keep_probability)}
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id")} | {k: pa.array(v) for k, v in out.items()})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        score,
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
        " base_failed boolean, good_probability double, kept boolean",
    )
