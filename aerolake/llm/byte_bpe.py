"""Byte-level BPE encoding and decoding with a hierarchical-bitmap rank queue.

A text is cut into pre-tokens by the vocabulary's split pattern.  Inside a pre-token,
adjacent pieces merge in order of merge rank, leftmost first.  The pending merges wait
in one bucket per rank, holding positions of a linked list of pieces; a two-level bitmap
marks the non-empty buckets, so the next rank is found by two find-first-set steps
instead of a scan over all pairs.  A merge leaves older entries of its neighbours behind;
they are recognised as stale when they come up and skipped.  The cost of a pre-token of
n bytes is O(n log n), also for texts without any white space.

Short pre-tokens that a worker meets for the first time share one queue for each slice of
texts: when a rank comes up, the leftmost waiting pair of every pre-token merges at once.

Token ids travel as one BINARY value per document: little-endian unsigned 32-bit
integers, the layout of token files for training.  `unpack_ids` gives an integer array.

Defined results: a null text encodes like an empty one, to no ids; `decode` of null or
empty ids gives empty bytes; ids outside the vocabulary raise an error.  Other columns
are untouched, since the functions work on columns.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from heapq import heappop, heappush
from struct import pack

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from aerolake.llm.batches import worker_state

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Memory for pre-tokens whose ids a worker remembers; frequent ones are met early and stay.
CACHED_BYTES = 80 << 20
# What an entry takes beside its text and ids, and how much of both it may have.
ENTRY_BYTES = 150
LONGEST_ENTRY = 4 << 10
# Pre-tokens of up to so many bytes share a queue; longer ones have their own.
SHARED_BYTES = 64
# Characters of text that are split and encoded together.
SLICE_CHARS = 2 << 20

# Ranks per leaf of the bitmap: 2 ** LEAF_BITS.
LEAF_BITS = 8
LEAF_MASK = (1 << LEAF_BITS) - 1


class BytePairCodec:
    """Encoder and decoder for one vocabulary of byte strings with merge ranks."""

    def __init__(self, ranks: dict[bytes, int], split_pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.pieces: list[bytes | None] = [None] * (max(ranks.values()) + 1)
        for piece, rank in ranks.items():
            self.pieces[rank] = piece
        self.leaves = (len(self.pieces) >> LEAF_BITS) + 1
        self.split = regex.compile(split_pattern).findall
        self.byte_ranks = np.array([ranks.get(bytes([b]), -1) for b in range(256)], dtype=np.int64)
        self.pair_ranks = np.array([ranks.get(bytes([a, b]), -1) for a in range(256) for b in range(256)], dtype=np.int64)
        # Packed ids by pre-token.
        self.known: dict[str, bytes] = {}
        self.room = CACHED_BYTES

    @classmethod
    def from_file(cls, content: bytes) -> BytePairCodec:
        """Read ranks stored as lines of `<base64 bytes> <rank>`."""
        lines = (line.split() for line in content.splitlines() if line)
        return cls({base64.b64decode(piece): int(rank) for piece, rank in lines})

    def encode(self, text: str) -> bytes:
        """Packed ids of a whole text."""
        return self.encode_all([text])[0]

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """Packed ids of each whole text."""
        split = [self.split(text) for text in texts]
        new = set().union(*split).difference(self.known)
        passing = self._learn(new) if new else []
        packed = [b"".join(map(self.known.__getitem__, pretokens)) for pretokens in split]
        for pretoken in passing:
            del self.known[pretoken]
        return packed

    def _learn(self, pretokens: set[str]) -> list[str]:
        """Add the ids of new pre-tokens to the known ones; returns those without room to stay."""
        short, passing = {}, []
        for pretoken in pretokens:
            data = pretoken.encode("utf-8")
            if len(data) <= SHARED_BYTES and data not in self.ranks:
                short[pretoken] = data
            else:
                ids = self.merge(data)
                self.known[pretoken] = pack(f"<{len(ids)}I", *ids)
        self.known.update(zip(short, self.merge_together(list(short.values()))))
        for pretoken in pretokens:
            # A character takes up to four bytes.
            size = ENTRY_BYTES + 4 * len(pretoken) + len(self.known[pretoken])
            if size <= min(self.room, LONGEST_ENTRY):
                self.room -= size
            else:
                passing.append(pretoken)
        return passing

    def decode(self, packed: bytes) -> bytes:
        """The bytes that packed ids stand for."""
        pieces = self.pieces
        return b"".join([pieces[i] for i in np.frombuffer(packed, dtype="<u4").tolist()])

    def merge(self, data: bytes) -> list[int]:
        """Ids of one pre-token."""
        ranks, n = self.ranks, len(data)
        whole = ranks.get(data)
        if whole is not None:
            return [whole]
        # A piece starts at i and ends where after[i] starts; pair[i] is the merge rank of it
        # and the next piece, or -1.  Entries of a bucket that differ from it are stale.
        after, before, pair = list(range(1, n + 1)), list(range(-1, n)), [-1] * n
        buckets: dict[int, list[int]] = {}
        leaves, root, mergeable = [0] * self.leaves, 0, 0
        waiting = [(i, i + 2) for i in range(n - 1)]
        while True:
            for i, end in waiting:
                rank = ranks.get(data[i:end])
                if rank is None:
                    pair[i] = -1
                    continue
                pair[i] = rank
                mergeable += 1
                if rank in buckets:
                    heappush(buckets[rank], i)
                else:
                    buckets[rank] = [i]
                    leaf = rank >> LEAF_BITS
                    leaves[leaf] |= 1 << (rank & LEAF_MASK)
                    root |= 1 << leaf
            if not mergeable:
                break
            while True:
                leaf = (root & -root).bit_length() - 1
                bits = leaves[leaf]
                rank = leaf << LEAF_BITS | (bits & -bits).bit_length() - 1
                bucket = buckets[rank]
                i = heappop(bucket)
                if not bucket:
                    del buckets[rank]
                    leaves[leaf] = bits = bits & bits - 1
                    if not bits:
                        root &= root - 1
                if pair[i] == rank:
                    break
            second, previous = after[i], before[i]
            after[i] = end = after[second]
            before[end] = i
            mergeable -= 1 + (pair[second] >= 0)
            pair[i] = pair[second] = -1
            waiting = [(i, after[end])] if end < n else []
            if previous >= 0:
                mergeable -= pair[previous] >= 0
                waiting.append((previous, end))
        ids, i = [], 0
        while i < n:
            ids.append(ranks[data[i : after[i]]])
            i = after[i]
        return ids

    def merge_together(self, pretokens: list[bytes]) -> list[bytes]:
        """Packed ids of many short pre-tokens, none of them a piece as a whole."""
        if not pretokens:
            return []
        get, data = self.ranks.get, b"".join(pretokens)
        n, lengths = len(data), np.array([len(p) for p in pretokens])
        # As in `merge`, over all pre-tokens in a row; no pair reaches from one into the next.
        owner = np.append(np.repeat(np.arange(len(pretokens)), lengths), -1)
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        codes = np.frombuffer(data, dtype=np.uint8).astype(np.int64)
        ids, alive = self.byte_ranks[codes], np.ones(n, dtype=bool)
        pair = np.append(self.pair_ranks[codes[:-1] << 8 | codes[1:]], -1)
        pair[owner[:-1] != owner[1:]] = -1
        buckets: dict[int, list[int]] = {}
        leaves, root = [0] * self.leaves, 0
        places = np.flatnonzero(pair >= 0)
        waiting = zip(places.tolist(), pair[places].tolist())
        while True:
            for i, rank in waiting:
                if rank in buckets:
                    buckets[rank].append(i)
                elif rank >= 0:
                    buckets[rank] = [i]
                    leaf = rank >> LEAF_BITS
                    leaves[leaf] |= 1 << (rank & LEAF_MASK)
                    root |= 1 << leaf
            if not root:
                break
            leaf = (root & -root).bit_length() - 1
            bits = leaves[leaf]
            rank = leaf << LEAF_BITS | (bits & -bits).bit_length() - 1
            first = np.array(buckets[rank])
            first = np.sort(first[pair[first] == rank])
            # A pre-token's further pairs of this rank wait: a new pair may come before them.
            later = np.flatnonzero(owner[first[1:]] == owner[first[:-1]]) + 1
            if len(later):
                buckets[rank] = first[later].tolist()
                first = np.delete(first, later)
            else:
                del buckets[rank]
                leaves[leaf] = bits = bits & bits - 1
                if not bits:
                    root &= root - 1
            second = after[first]
            end = after[second]
            after[first], before[end] = end, first
            ids[first], alive[second] = rank, False
            pair[first] = pair[second] = -1
            previous = before[first]
            right, left = owner[end] == owner[first], owner[previous] == owner[first]
            starts = np.concatenate([first[right], previous[left]])
            stops = np.concatenate([after[end[right]], end[left]])
            ranks = [get(data[i:j], -1) for i, j in zip(starts.tolist(), stops.tolist())]
            pair[starts] = ranks
            waiting = zip(starts.tolist(), ranks)
        packed = ids[alive].astype("<u4").tobytes()
        ends = 4 * np.cumsum(np.bincount(owner[:-1][alive], minlength=len(pretokens)))
        return [packed[i:j] for i, j in zip([0, *ends[:-1].tolist()], ends.tolist())]


def _codec(content: bytes) -> BytePairCodec:
    """The codec of a vocabulary, shared by encoding and decoding."""
    return worker_state(content, lambda: BytePairCodec.from_file(content))


def _slices(texts: pa.Array) -> Iterator[list[str]]:
    """The texts of a batch, null as empty, in lists of about `SLICE_CHARS` characters at most."""
    part, room = [], SLICE_CHARS
    for text in texts:
        part.append(text.as_py() or "")
        room -= len(part[-1])
        if room <= 0:
            yield part
            part, room = [], SLICE_CHARS
    if part:
        yield part


def _vocabulary(ranks_path: str | None):
    """The rank file's bytes (about a megabyte, whatever the input), sent to all executors."""
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as f:
        return SparkSession.active().sparkContext.broadcast(f.read())


def encode(text: Column, ranks_path: str | None = None) -> Column:
    """Packed token ids (BINARY) of a text column, without special tokens."""
    vocabulary = _vocabulary(ranks_path)

    @F.arrow_udf("binary")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(vocabulary.value)
        for texts in batches:
            yield pa.array([ids for part in _slices(texts) for ids in codec.encode_all(part)], pa.binary())

    return encoded(text)


def decode(packed_ids: Column, ranks_path: str | None = None) -> Column:
    """The bytes (BINARY) that packed token ids stand for."""
    vocabulary = _vocabulary(ranks_path)

    @F.arrow_udf("binary")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(vocabulary.value)
        for ids in batches:
            yield pa.array([codec.decode(i.as_py() or b"") for i in ids], pa.binary())

    return decoded(packed_ids)


def unpack_ids(packed_ids: Column) -> Column:
    """Packed token ids as an ARRAY<INT>."""

    @F.arrow_udf("array<int>")
    def unpacked(ids: pa.Array) -> pa.Array:
        return pa.array([np.frombuffer(i.as_py() or b"", dtype="<i4") for i in ids], pa.list_(pa.int32()))

    return unpacked(packed_ids)


def token_count(packed_ids: Column) -> Column:
    """Number of ids in a packed column."""
    return (F.octet_length(packed_ids) / 4).cast("bigint")
