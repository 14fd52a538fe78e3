"""Language identification from averaged subword embeddings.

A text is lower-cased, ASCII characters other than letters become single spaces, and each run of
three and of four bytes of its UTF-8 form (a subword; the spaces mark word edges) is
hashed to a row of an embedding table. The rows are averaged, and a linear softmax
turns the average into one probability per language. Table and softmax are trained
together by stochastic gradient descent. For scoring, the two are multiplied into
one table with a score per subword and language, which gives the same result.

On rows kept aside, a temperature is fitted so that the probabilities are
calibrated. They only weigh the learned languages against each other, so a text in another
language can have a high one too. What tells it apart is how usual its subwords are in any
learned language: the highest mean logarithm of their frequencies there. Short texts vary
more, so the least value that counts as known is calibrated for each length, on pieces
of that length of the rows kept aside. It lies a multiple of their spread below their
median, which a few wrongly labelled rows don't move.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from creditlake.llm.sampling import bounded_sample
from creditlake.llm.texts import slices

UNDETERMINED = "und"
TABLE_BITS = 16
DIMENSIONS = 8
SUBWORD_BYTES = (3, 4)
#: Numbers of subwords for which the rejection threshold is calibrated. The last holds for all longer
#: texts too, so that a long one on a new subject, with words of its own, is kept.
LENGTHS = (8, 16, 32, 64)
#: How far below the median a known text may be, in distances from the median to the lowest tenth.
MOST_SPREADS = 8
#: Pieces of each length that one text gives at most.
MOST_PIECES = 20

_WORDS = re.compile(r"[^\W\d_]+")  # letters, but also numbers such as a half or a circled one
_TO_SPACE = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))
_HASHER = np.uint32(0x9E3779B1)


@dataclass
class LanguageModel:
    """Score and log frequency of every subword slot in every language, temperature and rejection thresholds."""

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    usual: np.ndarray
    temperature: float = 1.0
    least: np.ndarray | None = None

    def weigh(self, runs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """For runs of subword slots: a row of probabilities each, and how usual it is where it is most usual."""
        both = np.hstack([self.scores, self.usual])
        means = np.empty((len(runs), both.shape[1]))
        for k, own in enumerate(runs):
            means[k] = np.full(len(own), 1 / len(own), dtype=np.float32) @ both[own]
        logits = means[:, : len(self.languages)] + self.bias
        return _softmax(logits / self.temperature), means[:, len(self.languages) :].max(axis=1)

    def judge(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The likeliest language of every text, its probability, and whether the text is rejected."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED, dtype=object), np.zeros(len(texts)), np.ones(len(texts), dtype=bool)
        slots, starts, lettered = subwords(texts)
        chances, usual = self.weigh(np.split(slots, starts[1:-1]))
        least = self.least[np.searchsorted(LENGTHS, np.diff(starts), side="right") - 1]
        names = np.array([*self.languages, UNDETERMINED], dtype=object)
        best = np.where(lettered, chances.argmax(axis=1), len(self.languages))
        return names[best], np.where(lettered, chances.max(axis=1), 0.0), ~lettered | (usual < least)


def subwords(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed subword slots of all texts in order, where each text starts, and which texts have letters."""
    lettered = np.array([bool(text) and any(any(map(str.isalpha, word[0])) for word in _WORDS.finditer(text)) for text in texts], dtype=bool)
    plain = [b" ".join(text.lower().encode().translate(_TO_SPACE).split()) if text else b"" for text in texts]
    edged = [b" %b  " % p for p in plain]
    data = np.frombuffer(b"".join(edged) + b"   ", dtype=np.uint8).astype(np.uint32)
    starts = np.concatenate([[0], np.cumsum([len(p) for p in edged])]).astype(np.int64)
    n = int(starts[-1])
    shift = np.uint32(32 - TABLE_BITS)
    out = np.empty((n, len(SUBWORD_BYTES)), dtype=np.int32)
    for column, size in enumerate(SUBWORD_BYTES):
        run = np.full(n, size, dtype=np.uint32)
        for k in range(size):
            run = run * np.uint32(0x01000193) ^ data[k : k + n]
        out[:, column] = (run * _HASHER) >> shift
    return out.reshape(-1), starts * len(SUBWORD_BYTES), lettered


def _softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


def train_language_model(
    labelled: DataFrame, max_rows: int = 2000, rounds: int = 5, rate: float = 40.0, seed: int = 11
) -> LanguageModel:
    """Learn from at most about ``max_rows`` rows of (doc_id, text, lang).

    Rows with a null text or language, or without a letter, are left out. Every
    fifth row is kept aside for calibration. Without a usable row the model has no
    languages and rejects every text as ``und``.
    """
    rows = bounded_sample(
        labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("doc_id", "text", "lang"), max_rows
    )
    slots, starts, lettered = subwords([r["text"] for r in rows])
    usable = np.flatnonzero(lettered)
    if not len(usable):
        nothing = np.zeros((1 << TABLE_BITS, 0), dtype=np.float32)
        return LanguageModel([], nothing, np.zeros(0), nothing)
    languages = sorted({rows[i]["lang"] for i in usable})
    truth = np.array([languages.index(r["lang"]) if r["lang"] in languages else 0 for r in rows])
    rng = np.random.default_rng(seed)
    usable = rng.permutation(usable)
    aside = usable[::5] if len(usable) >= 50 else usable
    learn = np.setdiff1d(usable, aside) if len(usable) >= 50 else usable

    table = np.zeros((1 << TABLE_BITS, DIMENSIONS), dtype=np.float32)  # a subword never seen speaks for no language
    softmax = rng.normal(0, 0.1, (DIMENSIONS, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), dtype=np.float32)
    for turn in range(rounds):
        step = rate * (1 - turn / rounds)
        for i in rng.permutation(learn):
            own = slots[starts[i] : starts[i + 1]]
            average = table[own].mean(axis=0)
            error = _softmax((average @ softmax + bias)[None, :])[0]
            error[truth[i]] -= 1
            back = softmax @ error
            softmax -= 0.01 * step * np.outer(average, error).astype(np.float32)
            bias -= 0.0005 * step * error
            used, counts = np.unique(own, return_counts=True)
            table[used] -= step * (counts / len(own))[:, None].astype(np.float32) * back.astype(np.float32)

    runs = np.split(slots, starts[1:-1])
    counts = np.zeros((1 << TABLE_BITS, len(languages)))
    for i in learn:
        np.add.at(counts[:, truth[i]], runs[i], 1)
    model = LanguageModel(languages, table @ softmax, bias.astype(np.float64), _log_frequencies(counts))
    raw = np.log(np.maximum(model.weigh([runs[i] for i in aside])[0], 1e-300))
    doubt = 1 / (len(aside) + 2)  # a language seen right every time is still not certain
    wanted = np.full(raw.shape, doubt / raw.shape[1])
    wanted[np.arange(len(aside)), truth[aside]] += 1 - doubt
    loss = lambda t: -(wanted * np.log(np.maximum(_softmax(raw / t), 1e-300))).sum()
    model.temperature = float(min(np.geomspace(0.05, 20, 80), key=loss))
    model.least = _least_usual(model, counts, [(runs[i], truth[i]) for i in aside], learned=len(learn) == len(usable))
    return model


def _log_frequencies(counts: np.ndarray) -> np.ndarray:
    """Logarithm of each slot's share in each column; one never seen counts as half an occurrence."""
    return np.log((counts + 0.5) / (counts + 0.5).sum(axis=0)).astype(np.float32)


def _least_usual(model: LanguageModel, counts: np.ndarray, known: list[tuple[np.ndarray, int]], learned: bool) -> np.ndarray:
    """For each of ``LENGTHS``, the least value that counts as known, by the known texts' pieces of that length.

    If the texts are among those ``counts`` was ``learned`` from, each is measured without its own part.
    """
    found: list[list[np.ndarray]] = [[] for _ in LENGTHS]
    for own, language in known:
        others = model
        if learned:
            rest = counts.copy()
            np.subtract.at(rest[:, language], own, 1)
            others = replace(model, usual=_log_frequencies(rest))
        for values, size in zip(found, LENGTHS):
            values.append(others.weigh([own[k : k + size] for k in range(0, min(len(own), MOST_PIECES * size) - size + 1, size)])[1])
    least, lowest = [], -np.inf
    for values in map(np.concatenate, found):
        if len(values):
            low, middle = np.quantile(values, [0.1, 0.5])
            lowest = middle - MOST_SPREADS * (middle - low)
        least.append(lowest)
    return np.array(least)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The likeliest language of every row of ``docs`` (doc_id, text; other columns are ignored).

    ``score`` is its calibrated probability among the learned languages, and ``rejected`` is
    true where the text is too unusual in all of them to be written in one. A text that is null or has no letter gets the
    language ``und``, score 0, and is rejected. Ties go to the language that sorts
    first. Repeated rows each get their own result; an empty table gives an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = LanguageModel(**shared.value)
        for batch in slices(batches):
            names, score, rejected = model.judge(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(score), pa.array(rejected)],
                ["doc_id", "lang_pred", "score", "rejected"],
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        predict, "doc_id long, lang_pred string, score double, rejected boolean"
    )


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for testing: a fifth of all ids, chosen by checksum; a null id is not."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def keep_known_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs`` whose language the model accepts, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = LanguageModel(**shared.value)
        for batch in slices(batches):
            yield batch.filter(pa.array(~model.judge(batch.column("text").to_pylist())[2]))

    return docs.mapInArrow(keep, docs.schema)
