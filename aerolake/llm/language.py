"""Language identification with a linear-chain conditional random field over words.

Each word of a text is labelled with a language.  What a word says for each language
comes from its beginnings and endings, the character n-grams inside it and a lexicon of
words typical of one language; what its neighbours say comes through learned transition
weights.  Forward-backward gives every word its probability of each language, so text
that switches between languages is split where it switches.  A document's language is the
one with the largest share of its words' probabilities, and that share is its score.

Training uses at most `max_docs` of the labelled documents (a bound that keeps the fit on
one machine), drawn by language, so that a rare one is learned too; which ones is decided
by a hash of the row.  Their words are strung into
sequences of stretches from different documents, so that transitions between languages
are seen, and the sequence likelihood is maximised by Adam steps.

Defined results: a text that is null or has no letter is `und` with score 0; with no
labelled document at all, every document is `und`.  Input columns named like the output
columns are replaced.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm.batches import text_slices, worker_state
from aerolake.llm.samples import bounded_sample_of_each

UNDETERMINED = "und"
MAX_TRAINING_DOCS = 2_000
FEATURE_BITS = 16
LONGEST_NGRAM = 4
# A worker's remembered words: how many at most, and how many characters in all.
CACHED_WORDS = 200_000
CACHED_CHARS = 4 << 20
WORDS = re.compile(r"[^\W\d_]+").findall
HAS_LETTER = regex.compile(r"\p{L}").search


def features_of(words: list[str], lexicon: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of lower-case words, and the word that each belongs to.

    Words are laid out with a blank around each, so an n-gram that takes in a blank is a
    beginning or an ending.
    """
    text = np.frombuffer((" " + " ".join(words) + " ").encode("utf-32-le"), dtype="<u4").astype(np.uint64)
    word = np.cumsum(text == 32) - 1
    features, owners, hashed = [], [], text
    for n in range(2, LONGEST_NGRAM + 1):
        hashed = hashed[:-1] * np.uint64(0x9E3779B97F4A7C15) + text[n - 1 :]
        # An n-gram belongs to the word it starts before or in, and may only end with a blank.
        whole = np.concatenate([[0], np.cumsum(text == 32)])
        inside = whole[n - 1 : -1] == whole[1 : len(whole) - n + 1]
        features.append((hashed[inside] ^ (hashed[inside] >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(64 - FEATURE_BITS))
        owners.append(word[: len(hashed)][inside])
    known = [(i, lexicon[w]) for i, w in enumerate(words) if w in lexicon]
    features.append(np.array([(1 << FEATURE_BITS) + label for _, label in known], dtype=np.uint64))
    owners.append(np.array([i for i, _ in known], dtype=np.int64))
    return np.concatenate(features).astype(np.int64), np.concatenate(owners)


@dataclass
class LanguageModel:
    """Learned languages, lexicon, feature weights and transition weights."""

    languages: list[str]
    lexicon: dict[str, int]  # the language, by number, that a word is typical of
    weights: np.ndarray  # by feature and language; the last rows are those of the lexicon
    transitions: np.ndarray  # from language to language

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Summed weights of each word's features by language, scaled to keep short words comparable."""
        feature, word = features_of(words, self.lexicon)
        sums = [np.bincount(word, w, len(words)) for w in self.weights[feature].T]
        return np.stack(sums, axis=1) / np.sqrt(np.bincount(word, minlength=len(words)))[:, None]


def word_marginals(scores: np.ndarray, sizes: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Probability of each language for each word, by forward-backward.

    `scores` holds the words of all sequences one after the other, `sizes` the length of
    each sequence.  All sequences advance together, longest first, so a step is one matrix
    operation over those that still have words.
    """
    order = np.argsort(-sizes, kind="stable")
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    sequence = np.repeat(np.arange(len(sizes)), sizes)
    step = np.arange(len(scores)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    active = np.bincount(step) if len(step) else np.array([], dtype=np.int64)
    first = np.cumsum(active) - active
    place = first[step] + rank[sequence]
    local = np.empty_like(scores)
    local[place] = np.exp(scores - scores.max(axis=1, keepdims=True))
    moves = np.exp(transitions - transitions.max()).astype(scores.dtype)
    ahead = np.empty_like(local)
    for t, n in enumerate(active):
        here = local[first[t] : first[t] + n]
        if t:
            here = here * (ahead[first[t - 1] : first[t - 1] + n] @ moves)
        ahead[first[t] : first[t] + n] = here / here.sum(axis=1, keepdims=True)
    behind = np.ones_like(local)
    for t in range(len(active) - 2, -1, -1):
        n = active[t + 1]
        later = slice(first[t + 1], first[t + 1] + n)
        back = (local[later] * behind[later]) @ moves.T
        behind[first[t] : first[t] + n] = back / back.sum(axis=1, keepdims=True)
    both = ahead * behind
    return (both / both.sum(axis=1, keepdims=True))[place]


def _switching_sequences(
    docs: list[tuple[list[str], int]], n: int, length: int, rng: np.random.Generator
) -> tuple[list[list[str]], np.ndarray]:
    """Word sequences made of stretches of documents, with the label of each word."""
    sequences, labels = [], np.zeros((n, length), dtype=np.int64)
    for i in range(n):
        words: list[str] = []
        while len(words) < length:
            source, label = docs[rng.integers(len(docs))]
            size = min(int(rng.geometric(0.08)), length - len(words), len(source))
            start = rng.integers(len(source) - size + 1)
            labels[i, len(words) : len(words) + size] = label
            words += source[start : start + size]
        sequences.append(words)
    return sequences, labels


def fit(texts: list[str], langs: list[str], sequences: int = 3_000, length: int = 24, epochs: int = 6) -> LanguageModel:
    """Fit the model to texts with known languages."""
    languages = sorted(set(langs))
    k, number = len(languages), {lang: i for i, lang in enumerate(languages)}
    docs = [(WORDS(t.lower()), number[lang]) for t, lang in zip(texts, langs)]
    docs = [d for d in docs if d[0]]
    counts: dict[str, Counter] = {}
    for words, label in docs:
        for w in set(words):
            counts.setdefault(w, Counter())[label] += 1
    lexicon = {
        w: c.most_common(1)[0][0]
        for w, c in counts.items()
        if c.total() >= 5 and c.most_common(1)[0][1] >= 0.9 * c.total()
    }
    model = LanguageModel(languages, lexicon, np.zeros(((1 << FEATURE_BITS) + k, k)), np.zeros((k, k)))
    if k < 2 or not docs:
        return model
    # Documents are drawn so that languages are about equally frequent.
    size = Counter(label for _, label in docs)
    rng = np.random.default_rng(11)
    share = np.array([1 / size[label] for _, label in docs])
    docs = [docs[i] for i in rng.choice(len(docs), size=4 * len(docs), p=share / share.sum())]
    texts_of, labels = _switching_sequences(docs, sequences, length, rng)
    params = [model.weights, model.transitions]
    first, second, step = [0 * p for p in params], [0 * p for p in params], 0
    for _ in range(epochs):
        for part in np.array_split(rng.permutation(sequences), max(1, sequences // 100)):
            words = [w for i in part for w in texts_of[i]]
            flat, word = features_of(words, lexicon)
            scale = 1 / np.sqrt(np.bincount(word, minlength=len(words)))
            scores = model.word_scores(words)
            lengths = np.full(len(part), length)
            marginals = word_marginals(scores, lengths, model.transitions)
            truth = labels[part].ravel()
            error = marginals.copy()
            error[np.arange(len(truth)), truth] -= 1
            pull = (error * scale[:, None])[word]
            grad = np.stack([np.bincount(flat, pull[:, j], len(model.weights)) for j in range(k)], axis=1)
            grads = [grad / len(truth), _transition_error(scores, marginals, labels[part], model.transitions)]
            step += 1
            for p, g, a, b in zip(params, grads, first, second):
                a += 0.1 * (g - a)
                b += 0.001 * (g * g - b)
                p -= 0.05 * (a / (1 - 0.9**step)) / (np.sqrt(b / (1 - 0.999**step)) + 1e-8)
    return model


def _transition_error(scores: np.ndarray, marginals: np.ndarray, labels: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Expected minus observed share of each transition, over sequences of equal length."""
    n, length = labels.shape
    k = len(transitions)
    local = np.exp(scores - scores.max(axis=1, keepdims=True)).reshape(n, length, k)
    moves = np.exp(transitions - transitions.max())
    marginals = marginals.reshape(n, length, k)
    behind = np.ones((n, k))
    expected = np.zeros((k, k))
    for t in range(length - 1, 0, -1):
        # Given the word before, the chance of each label here; the word before has its marginal.
        onward = moves[None] * (local[:, t] * behind)[:, None, :]
        expected += (marginals[:, t - 1, :, None] * onward / onward.sum(axis=2, keepdims=True)).sum(0)
        behind = onward.sum(axis=2)
        behind /= behind.sum(axis=1, keepdims=True)
    observed = np.zeros((k, k))
    np.add.at(observed, (labels[:, :-1].ravel(), labels[:, 1:].ravel()), 1)
    return (expected - observed) / observed.sum()


def train(
    labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", max_docs: int = MAX_TRAINING_DOCS
) -> LanguageModel:
    """Fit on at most `max_docs` of the documents whose language is known, some of each language."""
    known = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    rows = bounded_sample_of_each(known, lang_col, max_docs).select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).collect()
    return fit([r["text"] for r in rows], [r["lang"] for r in rows])


class _WordScores:
    """Scores by word, kept for the words that a Python worker meets first."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.number: dict[str, int] = {}
        self.chars = 0
        self.table = np.zeros((1024, len(model.languages)), dtype=np.float32)

    def of(self, words: list[str]) -> np.ndarray:
        if len(self.number) > CACHED_WORDS or self.chars > CACHED_CHARS:
            self.number, self.chars = {}, 0
        number = self.number
        new = [w for w in set(words) if w not in number]
        if new:
            rows = len(number) + len(new)
            if rows > len(self.table):
                self.table = np.concatenate([self.table, np.zeros((rows, self.table.shape[1]), dtype=np.float32)])
            self.table[len(number) : rows] = self.model.word_scores(new)
            number.update(zip(new, range(len(number), rows)))
            self.chars += sum(map(len, new))
        return self.table[list(map(number.__getitem__, words))]


def identify(documents: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """`documents` with `lang_pred`, `score` and `lang_words`.

    `lang_words` maps each language to the expected number of words in it.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    labelled = documents.drop("lang_pred", "score", "lang_words").withColumns(
        {"lang_pred": F.lit(""), "score": F.lit(0.0), "lang_words": F.lit(None).cast("map<string,double>")}
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, cached = shared.value.languages, worker_state(shared, lambda: _WordScores(shared.value))
        for batch in text_slices(batches, text_col, 1 << 20):
            texts = batch.column(text_col).to_pylist()
            # Some numerals look like words, but a text of nothing else has no language.
            words = [WORDS(t.lower()) if languages and t and HAS_LETTER(t) else [] for t in texts]
            sizes = np.array([len(w) for w in words], dtype=np.int64)
            share = np.zeros((len(words), max(1, len(languages))))
            if sizes.any():
                flat = [w for ws in words for w in ws]
                marginals = word_marginals(cached.of(flat), sizes, shared.value.transitions)
                full = sizes > 0
                share[full] = np.add.reduceat(marginals.astype(np.float64), (np.cumsum(sizes) - sizes)[full])
            best = share.argmax(axis=1)
            score = share.max(axis=1) / np.maximum(sizes, 1)
            columns = {name: batch.column(name) for name in batch.schema.names}
            columns["lang_pred"] = pa.array([languages[b] if n else UNDETERMINED for b, n in zip(best, sizes)], pa.string())
            columns["score"] = pa.array(np.clip(score, 0.0, 1.0), pa.float64())
            expected = [list(zip(languages, s)) if n else [] for s, n in zip(share.tolist(), sizes)]
            columns["lang_words"] = pa.array(expected, pa.map_(pa.string(), pa.float64()))
            yield pa.RecordBatch.from_pydict(columns)

    return labelled.mapInArrow(run, labelled.schema)
