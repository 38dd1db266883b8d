"""Benchmark decontamination by a distributed positional inverted index.

`store_index` keeps the postings of all training texts as a table.  Texts are gathered in
segments of bounded size, and each segment has one row per term with the positions at
which it stands.  So building the index shuffles nothing, and a term that stands
everywhere is spread over as many rows as there are segments.

`search_index` reads only the rows of the benchmark's terms, and brings those of a segment
together.  A benchmark window is looked up from its rarest term there: that term's
postings, shifted back by its offset in the window, are the candidate starts, and the
postings of the other terms, each shifted by its own offset, are intersected with them
from rare to frequent.  A start that survives with all offsets exact is a phrase match;
one whose terms all lie within `slop` words of their offsets is a proximity match.
Another benchmark is searched in the same index, without the texts.

Words are maximal runs of ASCII letters (lower-cased), digits and characters beyond
ASCII.  A window is `window` consecutive words of an item; a shorter item is one window.

The benchmark's windows travel to the executors in blocks of at most about `block_words`
words, one search after the other, so memory is bounded however large the benchmark is.

Defined results: null or empty texts have no words and match nothing; items without words
are ignored; repeated documents each get their own row and repeated items share matches.
An input column named like an output column is replaced.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from aerolake.llm.batches import text_slices
from aerolake.session import scratch_path

WINDOW = 13
SLOP = 2
BLOCK_WORDS = 250_000
CONTAMINATED_SHARE = 0.05
# A segment of the index is closed when it has so many words.
SEGMENT_WORDS = 1_000_000
# Copies of one text meet its matches in so many tasks.
SPREAD = 8
# Free positions between the texts of a segment, so that no match reaches from one into the next.
GAP = 64

# Separators become spaces and A-Z become a-z; all other bytes stand for themselves.
_WORD_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20
    for b in range(256)
)
# A term that is no word: it stands before each text of a segment, and after the last one.
_BORDER = b""
INDEX_SCHEMA = "segment long, term binary, positions binary, texts array<binary>"
MATCH_TYPE = "array<struct<item_id:string,start:int,end:int>>"
FOUND_SCHEMA = f"text_key binary, phrases {MATCH_TYPE}, nearby {MATCH_TYPE}"


def words_of(text: str | None) -> list[bytes]:
    """The words of a text, as UTF-8 bytes."""
    return (text or "").encode("utf-8").translate(_WORD_BYTES).split()


@F.arrow_udf(IntegerType())
def word_count(texts: pa.Array) -> pa.Array:
    """Number of words of each text."""
    return pa.array([len(words_of(text.as_py())) for text in texts], pa.int32())


def _text_key(text: Column) -> Column:
    """Names a text in the index; equal texts share it."""
    return F.unhex(F.sha2(text, 256))


class _Numbers(dict):
    """Numbers terms in the order in which they are first asked for."""

    def __missing__(self, term: bytes) -> int:
        self[term] = number = len(self)
        return number


class _Segment:
    """Texts on their way into the index."""

    def __init__(self):
        self.terms = _Numbers({_BORDER: 0})
        self.keys: dict[bytes, None] = {}
        self.numbers: list[np.ndarray] = []
        self.size = 0

    def add(self, key: bytes, text: str) -> None:
        if key not in self.keys:
            self.keys[key] = None
            self.numbers.append(np.array([0, *map(self.terms.__getitem__, words_of(text))], dtype=np.int32))
            self.size += len(self.numbers[-1])

    def rows(self, segment: int) -> pa.RecordBatch:
        """One row per term; positions are stored as steps from one to the next."""
        numbers = np.concatenate([*self.numbers, np.zeros(1, dtype=np.int32)])
        lengths = [len(n) for n in self.numbers] + [1]
        position = np.arange(len(numbers)) + np.repeat(GAP * np.arange(1, len(lengths) + 1), lengths)
        position = position[np.argsort(numbers, kind="stable")]
        ends = np.cumsum(np.bincount(numbers))
        first = np.concatenate([[0], ends[:-1]])
        steps = np.diff(position, prepend=0)
        steps[first] = position[first]
        offsets = np.concatenate([[0], 4 * ends]).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(steps.astype("<u4"))]
        columns = {
            "segment": pa.array(np.full(len(ends), segment)),
            "term": pa.array(list(self.terms), pa.binary()),
            "positions": pa.Array.from_buffers(pa.binary(), len(ends), buffers),
            "texts": pa.array([list(self.keys)] + [None] * (len(ends) - 1), pa.list_(pa.binary())),
        }
        return pa.RecordBatch.from_pydict(columns)


def _index_with(segment_words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turns a partition's texts into postings, segment by segment."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, segment = TaskContext.get().partitionId() << 32, _Segment()
        for part in text_slices(batches, "text"):
            for key, text in zip(part.column("key").to_pylist(), part.column("text").to_pylist()):
                segment.add(key, text)
                if segment.size >= segment_words:
                    yield segment.rows(number)
                    number, segment = number + 1, _Segment()
        if segment.size:
            yield segment.rows(number)

    return rows


def store_index(documents: DataFrame, path: str, text_col: str = "text", segment_words: int = SEGMENT_WORDS) -> None:
    """Write the positional index of all texts to the new folder `path`."""
    text = F.col(text_col)
    texts = documents.where(text.isNotNull()).select(text.alias("text"), _text_key(text).alias("key"))
    texts.mapInArrow(_index_with(segment_words), INDEX_SCHEMA).write.parquet(path)


class PhraseBook:
    """Benchmark windows as rows of term numbers, with the item that each comes from."""

    def __init__(self, items: list[tuple[str, str | None]], window: int):
        self.terms = {_BORDER: 0}
        self.items = sorted({item for item, _ in items})
        number = {item: i for i, item in enumerate(self.items)}
        rows, owners = [], []
        for item, text in items:
            words = [self.terms.setdefault(w, len(self.terms)) for w in words_of(text)]
            for start in range(max(1, len(words) - window + 1) if words else 0):
                part = words[start : start + window]
                rows.append(part + [-1] * (window - len(part)))
                owners.append(number[item])
        self.windows = np.array(rows, dtype=np.int64).reshape(-1, window)
        self.owners = np.array(owners, dtype=np.int64)
        self.lengths = (self.windows >= 0).sum(1)


class SegmentPostings:
    """Postings of the benchmark's terms in one segment."""

    def __init__(self, rows: pa.Table, terms: int):
        stored = rows["positions"].to_pylist()
        steps = np.frombuffer(b"".join(stored), dtype="<u4").astype(np.int64)
        sizes = np.array([len(p) // 4 for p in stored])
        first = np.cumsum(sizes) - sizes
        walked = np.cumsum(steps)
        position = walked - np.repeat(walked[first] - steps[first], sizes)
        number = np.repeat(rows["number"].to_numpy(), sizes)
        borders = np.sort(position[number == 0])
        self.starts, self.counts = borders[:-1] + 1, np.diff(borders) - 1 - GAP
        self.texts = next(texts for texts in rows["texts"].to_pylist() if texts is not None)
        self.span = int(borders[-1]) + GAP
        self.at = np.full(self.span, -1)
        self.at[position] = number
        # Sorted (term, position) keys: each term's postings are one ascending run.
        self.keys = np.sort(number * self.span + position)
        self.postings = np.bincount(number, minlength=terms)
        self.first = np.concatenate([[0], np.cumsum(self.postings)[:-1]])

    def search(self, book: PhraseBook, slop: int, most: int = 1 << 20) -> Iterator[tuple[np.ndarray, ...]]:
        """(window, start, exact) of all matches; at most about `most` candidates at a time."""
        frequency = np.where(book.windows >= 0, self.postings[book.windows], np.iinfo(np.int64).max)
        alive = np.flatnonzero((frequency.min(axis=1) > 0) & (book.lengths > 0))
        rarest = np.argsort(frequency[alive], axis=1, kind="stable")
        anchors = book.windows[alive, rarest[:, 0]]
        sizes = self.postings[anchors]
        block = np.cumsum(sizes) // most
        for b in np.unique(block):
            rows = np.flatnonzero(block == b)
            row = np.repeat(rows, sizes[rows])
            within = np.arange(len(row)) - np.repeat(np.cumsum(sizes[rows]) - sizes[rows], sizes[rows])
            start = self.keys[self.first[anchors[row]] + within] % self.span - rarest[row, 0]
            exact = np.ones(len(row), dtype=bool)
            for k in range(1, book.windows.shape[1]):
                offset = rarest[row, k]
                term = book.windows[alive[row], offset]
                due = start + offset
                here = (term < 0) | (self.at[np.clip(due, 0, self.span - 1)] == term)
                near = here
                if slop:
                    found = np.searchsorted(self.keys, term * self.span + due - slop)
                    found = self.keys[np.minimum(found, len(self.keys) - 1)] - term * self.span - due
                    near = here | (np.abs(found) <= slop)
                row, start, exact = row[near], start[near], (exact & here)[near]
            yield alive[row], start, exact


def _merged(spans: list[tuple[int, int, int]], items: list[str]) -> list[dict]:
    """Overlapping or touching spans of one item joined, in order of item and start."""
    out: list[dict] = []
    for item, start, end in sorted(spans):
        if out and out[-1]["item_id"] == items[item] and start <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], end)
        else:
            out.append({"item_id": items[item], "start": start, "end": end})
    return out


def _search_with(book: Broadcast, slop: int) -> Callable[[pa.Table], pa.Table]:
    """The search of one segment with the windows in `book`."""

    def search(rows: pa.Table) -> pa.Table:
        return _matches_in(rows, book.value, slop)

    return search


def _matches_in(rows: pa.Table, book: PhraseBook, slop: int) -> pa.Table:
    """Phrase and proximity matches of each text of a segment that has any."""
    index = SegmentPostings(rows, len(book.terms))
    phrases: dict[int, list] = {}
    nearby: dict[int, list] = {}
    for window, start, exact in index.search(book, slop):
        doc = np.maximum(np.searchsorted(index.starts, start + slop, side="right") - 1, 0)
        first = start - index.starts[doc]
        last = np.minimum(first + book.lengths[window], index.counts[doc])
        items = book.owners[window]
        for d, item, s, e, same in zip(doc.tolist(), items.tolist(), first.tolist(), last.tolist(), exact.tolist()):
            (phrases if same else nearby).setdefault(d, []).append((item, max(s, 0), e))
    found = sorted(phrases.keys() | nearby.keys())
    rows = [
        {"text_key": index.texts[d], "phrases": _merged(phrases.get(d, []), book.items), "nearby": _merged(nearby.get(d, []), book.items)}
        for d in found
    ]
    spans = pa.list_(pa.struct([("item_id", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    return pa.Table.from_pylist(rows, pa.schema([("text_key", pa.binary()), ("phrases", spans), ("nearby", spans)]))


def _blocks(benchmark: DataFrame, id_col: str, text_col: str, block_words: int) -> Iterator[list[tuple[str, str]]]:
    """The benchmark's items in groups of about `block_words` words at most."""
    items = benchmark.where(F.col(text_col).isNotNull()).select(
        F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("item"), F.col(text_col).alias("text")
    )
    size = items.agg(F.sum(F.length("text") / 2 + 1)).first()[0] or 0
    n = int(size // block_words) + 1
    for b in range(n):
        part = items if n == 1 else items.where(F.pmod(F.xxhash64("item", "text"), F.lit(n)) == b)
        yield [(r["item"], r["text"]) for r in part.toLocalIterator()]


def search_index(
    path: str,
    benchmark: DataFrame,
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW,
    slop: int = SLOP,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Matches of a benchmark in the index at `path`: `text_key`, `phrases` and `nearby`.

    There is one row per different text with a match; `text_key` is the text's SHA-256.
    """
    if window + slop > GAP:
        raise ValueError(f"window and slop may be {GAP} words together")
    spark = benchmark.sparkSession
    index = spark.read.schema(INDEX_SCHEMA).parquet(path)
    results = scratch_path(spark, "benchmark-matches")
    spark.createDataFrame([], FOUND_SCHEMA).write.parquet(results)
    for items in _blocks(benchmark, item_col, item_text_col, block_words):
        book = PhraseBook(items, window)
        shared = spark.sparkContext.broadcast(book)
        numbers = pa.table({"term": pa.array(list(book.terms), pa.binary()), "number": pa.array(range(len(book.terms)), pa.int64())})
        postings = index.join(F.broadcast(spark.createDataFrame(numbers)), "term")
        postings.groupBy("segment").applyInArrow(_search_with(shared, slop), FOUND_SCHEMA).write.mode("append").parquet(results)
        shared.destroy()
    found = spark.read.schema(FOUND_SCHEMA).parquet(results)
    # Copies of a text in several segments have equal matches; blocks of the benchmark add up.
    found = found.groupBy("text_key").agg(F.collect_set(F.struct("phrases", "nearby")).alias("parts"))
    return found.select("text_key", F.flatten("parts.phrases").alias("phrases"), F.flatten("parts.nearby").alias("nearby"))


def find_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW,
    slop: int = SLOP,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """`documents` with `n_words`, `phrases` and `nearby`.

    The last two are arrays of (item_id, start, end): stretches of words, end exclusive,
    covered by phrase matches and by matches that are only in proximity.
    """
    kept = documents.drop("n_words", "phrases", "nearby")
    if text_col not in kept.columns:
        raise ValueError(f"the text column may not be named {text_col}")
    path = scratch_path(documents.sparkSession, "positional-index")
    store_index(kept, path, text_col)
    found = search_index(path, benchmark, item_col, item_text_col, window, slop, block_words)
    # Keys and counts are made ahead of the join, so texts travel only if they are asked for.
    # The names are longer than any name of the input, and so not among them.
    key, part, count = (max(kept.columns, key=len) + end for end in ("_key", "_part", "_count"))
    text = F.col(f"`{text_col}`")
    keyed = kept.withColumns({key: _text_key(text), part: F.spark_partition_id() % SPREAD, count: word_count(text)})
    spread = found.select(F.col("text_key").alias(key), "phrases", "nearby", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias(part))
    none = F.array().cast(MATCH_TYPE)
    return keyed.join(spread.hint("merge"), [key, part], "left").select(
        *[F.col(f"`{c}`") for c in kept.columns],
        F.col(f"`{count}`").alias("n_words"),
        F.coalesce("phrases", none).alias("phrases"),
        F.coalesce("nearby", none).alias("nearby"),
    )


def covered_words(matches: Column) -> Column:
    """Number of distinct words inside a column of matches."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"))))
    start = F.struct(F.lit(0).alias("upto"), F.lit(0).cast("bigint").alias("words"))
    return F.aggregate(
        spans,
        start,
        lambda acc, m: F.struct(
            F.greatest(acc["upto"], m["end"]).alias("upto"),
            (acc["words"] + F.greatest(m["end"] - F.greatest(acc["upto"], m["start"]), F.lit(0))).alias("words"),
        ),
        lambda acc: acc["words"],
    )


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """True if benchmark passages make up at least a twentieth of a document's words."""
    return (n_hit > 0) & (n_hit * int(1 / CONTAMINATED_SHARE) >= n_words)
