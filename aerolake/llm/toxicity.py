"""Toxicity scoring with a factorization machine over hashed terms.

A document is the collection of its distinct words; each word gives hashed terms: itself
and its beginnings, and where it is long also the character n-grams inside it.  The model adds a weight for each term and, for each pair of terms,
the inner product of their factors, so a combination (an insult beside a mention of a
group) can count for more than its parts.  Sums over terms are enough for the pairwise
part, so scoring takes one pass over a document's words, whatever its length.

Training: the rows given as labelled are sampled down to at most `max_rows` (a bound that
keeps the fit on one machine; which rows is decided by a hash of the row), and the
`max_terms` terms whose presence differs most between the classes are fitted by Adam
steps on the logistic loss.  Terms outside that list have no weight.

Defined results: null and empty texts have no terms and get the model's base rate; rows
without a label are not learned from; with only one class among the labels every score is
that class's rate.  An input column named like the score column is replaced.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm.batches import text_slices, worker_state
from aerolake.llm.samples import bounded_sample

MAX_TRAINING_ROWS = 8_000
MAX_TERMS = 4_096
FACTORS = 8
TERM_BITS = 20
WORD_CHARS = 16
BEGINNINGS = (4, 5, 6, 8)
LONG_WORD_NGRAM = 5
_POWERS = np.cumprod(np.full(WORD_CHARS, 0x9E3779B97F4A7C15, dtype=np.uint64), dtype=np.uint64)
# A worker's remembered words: how many at most, and how many characters in all.
CACHED_WORDS = 200_000
CACHED_CHARS = 4 << 20
WORDS = re.compile(r"[^\W\d_]+").findall


def _hashed(marks: np.ndarray) -> np.ndarray:
    return ((marks ^ (marks >> np.uint64(31))) * np.uint64(0x94D049BB133111EB) >> np.uint64(64 - TERM_BITS)).astype(np.int64)


def _long_word_terms(word: str) -> np.ndarray:
    """Hashed terms of a long word: its character n-grams from every place."""
    chars = np.frombuffer(word.encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64)
    grams = np.lib.stride_tricks.sliding_window_view(chars, LONG_WORD_NGRAM) * _POWERS[:LONG_WORD_NGRAM]
    return np.unique(_hashed(grams.sum(axis=1, dtype=np.uint64) + np.uint64(LONG_WORD_NGRAM << 32)))


def terms_of(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed terms of lower-case words, and the word that each belongs to.

    A word gives itself and its beginnings.  One of more than `WORD_CHARS` characters, such
    as a sentence written without spaces, also gives the n-grams inside it.
    """
    if not words:
        return np.array([], dtype=np.int64), np.array([], dtype=np.int64)
    chars = np.array(words, dtype=f"U{WORD_CHARS}").view("<u4").reshape(-1, WORD_CHARS).astype(np.uint64)
    sums = np.cumsum(chars * _POWERS, axis=1, dtype=np.uint64)
    length = np.array([len(w) for w in words], dtype=np.uint64)
    marks = np.column_stack([sums[:, -1] + length * np.uint64(0xD6E8FEB86659FD93), *(sums[:, n - 1] + np.uint64(n) for n in BEGINNINGS)])
    terms, owners = [_hashed(marks).ravel()], [np.repeat(np.arange(len(words)), marks.shape[1])]
    for i in np.flatnonzero(length > WORD_CHARS):
        terms.append(_long_word_terms(words[i]))
        owners.append(np.full(len(terms[-1]), i))
    return np.concatenate(terms), np.concatenate(owners)


@dataclass
class FactorizationMachine:
    """Bias, and a weight and factors for each kept term."""

    bias: float
    row_of: np.ndarray  # by hashed term: row in the tables, 0 for terms without weight
    weights: np.ndarray
    factors: np.ndarray

    def word_rows(self, words: list[str]) -> np.ndarray:
        """What each word adds to the sums: weight, factors, squared length of its factors."""
        terms, owner = terms_of(words)
        rows = self.row_of[terms]
        rows, owner = rows[rows > 0], owner[rows > 0]
        v = self.factors[rows]
        parts = np.column_stack([self.weights[rows], v, (v * v).sum(1)])
        return np.stack([np.bincount(owner, part, len(words)) for part in parts.T], axis=1).astype(np.float32)

    def score(self, sums: np.ndarray) -> np.ndarray:
        """Probability of label 1 from the summed word rows of documents."""
        pairs = 0.5 * ((sums[:, 1:-1] ** 2).sum(1) - sums[:, -1])
        return _sigmoid(self.bias + sums[:, 0] + pairs)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _informative_terms(docs: list[np.ndarray], y: np.ndarray, most: int) -> np.ndarray:
    """Terms by how far their documents' share of label 1 is from the base rate."""
    size = 1 << TERM_BITS
    seen, positive = np.zeros(size), np.zeros(size)
    for terms, label in zip(docs, y):
        here = np.unique(terms)
        seen[here] += 1
        positive[here] += label
    rate = y.mean()
    distance = np.abs(positive - rate * seen) / np.sqrt(rate * (1 - rate) * seen + 1)
    distance[seen < 3] = 0
    best = np.argsort(-distance, kind="stable")[:most]
    return best[distance[best] > 2.5]


def fit(
    texts: list[str | None], labels: list[int], max_terms: int = MAX_TERMS, epochs: int = 12, seed: int = 7
) -> FactorizationMachine:
    """Fit the model to labelled texts."""
    y = np.array(labels, dtype=np.float64)
    rate = np.clip(y.mean() if len(y) else 0.0, 1e-3, 1 - 1e-3)
    bias = float(np.log(rate / (1 - rate)))
    docs = [terms_of(sorted(set(WORDS((text or "").lower()))))[0] for text in texts]
    row_of = np.zeros(1 << TERM_BITS, dtype=np.int32)
    kept = _informative_terms(docs, y, max_terms) if len(y) and 0 < y.mean() < 1 else np.array([], dtype=np.int64)
    row_of[kept] = np.arange(1, len(kept) + 1)
    rng = np.random.default_rng(seed)
    w = np.zeros(len(kept) + 1)
    v = rng.normal(scale=0.02, size=(len(kept) + 1, FACTORS))
    v[0] = 0
    if not len(kept):
        return FactorizationMachine(bias, row_of, w, v)
    rows = [r[r > 0] for r in (row_of[d] for d in docs)]
    state = {"b": np.array([bias]), "w": w, "v": v}
    first, second, step = {k: 0 * x for k, x in state.items()}, {k: 0 * x for k, x in state.items()}, 0
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for part in np.array_split(order, max(1, len(order) // 128)):
            flat = np.concatenate([rows[i] for i in part])
            doc = np.repeat(np.arange(len(part)), [len(rows[i]) for i in part])
            factors = v[flat]
            total = np.stack([np.bincount(doc, f, len(part)) for f in factors.T], axis=1)
            square = np.bincount(doc, (factors**2).sum(1), len(part))
            z = state["b"][0] + np.bincount(doc, w[flat], len(part)) + 0.5 * ((total**2).sum(1) - square)
            error = (_sigmoid(z) - y[part]) / len(part)
            pull = error[doc, None] * (total[doc] - factors)
            grad = {
                "b": np.array([error.sum()]),
                "w": np.bincount(flat, error[doc], len(w)) + 1e-5 * w,
                "v": np.stack([np.bincount(flat, p, len(v)) for p in pull.T], axis=1) + 1e-4 * v,
            }
            step += 1
            for k, g in grad.items():
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g * g
                state[k] -= 0.02 * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
            v[0], w[0] = 0, 0
    return FactorizationMachine(float(state["b"][0]), row_of, w, v)


def train(
    labelled: DataFrame, text_col: str = "text", label_col: str = "toxic", max_rows: int = MAX_TRAINING_ROWS
) -> FactorizationMachine:
    """Fit on at most `max_rows` of the labelled rows."""
    known = labelled.where(F.col(label_col).isNotNull())
    rows = bounded_sample(known, max_rows).select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label")).collect()
    return fit([r["text"] for r in rows], [r["label"] for r in rows])


class _WordRows:
    """Rows of the model by word, kept for the words that a Python worker meets first."""

    def __init__(self, model: FactorizationMachine):
        self.model = model
        self.number: dict[str, int] = {}
        self.chars = 0
        self.table = np.zeros((1024, FACTORS + 2), dtype=np.float32)

    def sums(self, texts: list[str | None]) -> np.ndarray:
        if len(self.number) > CACHED_WORDS or self.chars > CACHED_CHARS:
            self.number, self.chars = {}, 0
        number, numbers, sizes = self.number, [], []
        for text in texts:
            words = set(WORDS((text or "").lower()))
            new = [w for w in words if w not in number]
            rows = len(number) + len(new)
            if rows > len(self.table):
                self.table = np.concatenate([self.table, np.zeros((rows, FACTORS + 2), dtype=np.float32)])
            self.table[len(number) : rows] = self.model.word_rows(new)
            number.update(zip(new, range(len(number), rows)))
            self.chars += sum(map(len, new))
            numbers.extend(map(number.__getitem__, words))
            sizes.append(len(words))
        # A zero row in front of each document keeps its sum defined when it has no words.
        flat = self.table[np.array(numbers, dtype=np.int64)].astype(np.float64)
        ends = np.cumsum(sizes)
        total = np.concatenate([np.zeros((1, FACTORS + 2)), np.cumsum(flat, axis=0)])
        return total[ends] - total[ends - sizes]


def score(documents: DataFrame, model: FactorizationMachine, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """`documents` with the probability (DOUBLE) that each whole text is toxic."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    scored = documents.drop(score_col).withColumn(score_col, F.lit(0.0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = worker_state(shared, lambda: _WordRows(shared.value))
        for batch in text_slices(batches, text_col):
            columns = {name: batch.column(name) for name in batch.schema.names}
            columns[score_col] = pa.array(shared.value.score(rows.sums(batch.column(text_col).to_pylist())), pa.float64())
            yield pa.RecordBatch.from_pydict(columns)

    return scored.mapInArrow(run, scored.schema)
