"""Byte-level BPE encoding and decoding.

A text is split by a pattern and every match is encoded on its own: its bytes
start as single-byte tokens, and the adjacent pair with the lowest rank, the
leftmost of equals, is merged until no pair has a rank.  A segment tree over
the byte positions keeps that pair at its root, so a merge costs a logarithmic
number of updates.  The trees of many words are the rows of one array and are merged side
by side.

Repeated words are encoded once per worker: a bounded table remembers them.
Texts are taken a few megabytes at a time, so a worker's memory depends neither
on the number of texts in an Arrow batch nor on how many it has seen.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# How the .tiktoken rank files expect a text to be split.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
DEFAULT_RANKS = "byte_bpe_multi_50k.tiktoken"

NO_PAIR = np.iinfo(np.int64).max
# Bounds of what a worker holds: encoded words (about 250 bytes each) and their length,
# matches waiting, tree leaves, characters of a slice of a text and of texts taken together.
REMEMBERED_WORDS = 200_000
LONGEST_REMEMBERED = 64
HELD_PIECES = 200_000
TREE_CELLS = 1 << 17
SLICE_CHARS = 1 << 19
GATHERED_CHARS = 1 << 21
# Words of this many bytes are merged one at a time.
LONG_WORD = 1024


def default_ranks_path() -> str:
    """The multilingual rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS)


def split_pieces(text: str, size: int = SLICE_CHARS) -> Iterator[list[str]]:
    """Matches of the split pattern, a slice of the text at a time.

    The last two matches of a slice may depend on what follows it, so the next
    slice starts with them again.
    """
    pos = 0
    while pos < len(text):
        end = pos + size
        found = _pattern().findall(text, pos, end)
        if end >= len(text):
            yield found
            return
        if len(found) < 3:
            size *= 2
            continue
        pos = end - len(found[-1]) - len(found[-2])
        yield found[:-2]


@lru_cache(maxsize=1)
def _pattern():
    return regex.compile(SPLIT_PATTERN)


class Vocabulary:
    """The ranks of one file, with the merges they imply."""

    def __init__(self, rank_file: bytes):
        self.ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, rank_file.splitlines())
        }
        self.single = np.array([self.ranks[bytes([b])] for b in range(256)])
        self.size = max(self.ranks.values()) + 1
        self.merges = merges = {
            self.ranks[token[:i]] * self.size + self.ranks[token[i:]]: rank
            for token, rank in self.ranks.items()
            for i in range(1, len(token))
            if token[:i] in self.ranks and token[i:] in self.ranks
        }
        self.pairs = np.array(sorted(merges))
        self.merged = np.array([merges[p] for p in self.pairs.tolist()])
        self.known: dict[str, bytes] = {}

    def cells(self, left: np.ndarray, right: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
        """Tree cells of adjacent tokens: rank and position in one number, so that
        the minimum is the leftmost pair of the lowest rank."""
        keys = left * self.size + right
        found = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        joins = (self.pairs[found] == keys) & (left >= 0) & (right >= 0)
        return np.where(joins, self.merged[found] * width + at, NO_PAIR)

    def merge(self, words: list[bytes]) -> list[bytes]:
        """Token ids of words of similar length, each as consecutive 32-bit integers."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        width = 1 << int(lengths.max() - 1).bit_length()
        column = np.arange(width)
        # One column more than the tree has: it stands for "no neighbour" and holds no token.
        ids = np.full((len(words), width + 1), -1)
        ids[:, :width][column < lengths[:, None]] = self.single[np.frombuffer(b"".join(words), np.uint8)]
        after = np.where(column + 1 < lengths[:, None], column + 1, width)
        before = np.tile(np.r_[column - 1, -1], (len(words), 1))
        before[:, 0] = width

        tree = np.full((len(words), 2 * width), NO_PAIR)
        tree[:, width:] = self.cells(ids[:, :-1], ids[:, 1:], column, width)
        level = width
        while level > 1:
            pairs = tree[:, level : 2 * level].reshape(len(words), -1, 2)
            level //= 2
            tree[:, level : 2 * level] = pairs.min(axis=2)

        live = np.flatnonzero(tree[:, 1] != NO_PAIR)
        while live.size:
            rank, at = np.divmod(tree[live, 1], width)
            gone = after[live, at]
            right, left = after[live, gone], before[live, at]
            ids[live, at], ids[live, gone] = rank, -1
            after[live, at], before[live, right] = right, at

            # Three leaves change; their ancestors are renewed level by level.
            tree[live, width + gone] = NO_PAIR
            tree[live, width + at] = self.cells(rank, ids[live, right], at, width)
            has = left < width
            tree[live[has], width + left[has]] = self.cells(ids[live, left], rank, left, width)[has]
            row = np.concatenate([live, live, live[has]])
            node = width + np.concatenate([at, gone, left[has]])
            for _ in range(width.bit_length() - 1):
                tree[row, node >> 1] = np.minimum(tree[row, node], tree[row, node ^ 1])
                node >>= 1
            live = live[tree[live, 1] != NO_PAIR]

        kept = ids >= 0
        flat = ids[kept].astype(np.int32).tobytes()
        ends = (np.cumsum(kept.sum(axis=1)) * 4).tolist()
        return [flat[a:b] for a, b in zip([0, *ends[:-1]], ends)]

    def merge_long(self, word: bytes) -> bytes:
        """As :meth:`merge`, for one long word: in plain numbers, as arrays of one row would cost more than they save."""
        ids = array("q", self.single[np.frombuffer(word, np.uint8)].tolist())
        size, n = self.size, len(ids)
        width = 1 << (n - 1).bit_length()
        after, before = array("q", range(1, n + 1)), array("q", range(-1, n - 1))

        def cell(at: int, right: int) -> int:
            rank = self.merges.get(ids[at] * size + ids[right]) if right < n else None
            return NO_PAIR if rank is None else rank * width + at

        tree = array("q", [NO_PAIR]) * (2 * width)
        for at in range(n - 1):
            tree[width + at] = cell(at, at + 1)
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

        def renew(at: int, value: int) -> None:
            node = width + at
            while tree[node] != value:
                tree[node] = value
                if node == 1:
                    return
                value = min(value, tree[node ^ 1])
                node >>= 1

        while tree[1] != NO_PAIR:
            rank, at = divmod(tree[1], width)
            gone = after[at]
            right, left = after[gone], before[at]
            ids[at], ids[gone], after[at] = rank, -1, right
            if right < n:
                before[right] = at
            renew(gone, NO_PAIR)
            renew(at, cell(at, right))
            if left >= 0:
                renew(left, cell(left, at))
        merged = np.frombuffer(ids, np.int64)
        return merged[merged >= 0].astype(np.int32).tobytes()

    def learn(self, pieces: set[str]) -> None:
        """Make sure that ``known`` holds the ids of all these matches."""
        new = pieces.difference(self.known)
        if len(self.known) + len(new) > REMEMBERED_WORDS:
            self.known = {p: self.known[p] for p in pieces - new}
        by_width: dict[int, list[tuple[str, bytes]]] = {}
        for piece in new:
            word = piece.encode()
            rank = self.ranks.get(word)
            if rank is not None:
                self.known[piece] = np.int32(rank).tobytes()
            elif len(word) >= LONG_WORD:
                self.known[piece] = self.merge_long(word)
            else:
                by_width.setdefault((len(word) - 1).bit_length(), []).append((piece, word))
        for bits, group in by_width.items():
            step = max(1, TREE_CELLS >> bits)
            for i in range(0, len(group), step):
                names, words = zip(*group[i : i + step])
                self.known.update(zip(names, self.merge(words)))

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """Token ids of whole texts, each as consecutive 32-bit integers.

        Slices of texts are gathered up to a fixed size, so that many new
        words are merged at once while memory stays bounded.
        """
        encoded: list[list[bytes]] = []
        waiting: list[tuple[list[bytes], list[str]]] = []
        held = 0

        def settle() -> None:
            pieces = set().union(*(p for _, p in waiting))
            self.learn(pieces)
            for out, found in waiting:
                out.append(b"".join(map(self.known.__getitem__, found)))
            for piece in pieces:
                if len(piece) > LONGEST_REMEMBERED:
                    del self.known[piece]
            waiting.clear()

        for text in texts:
            encoded.append([])
            for pieces in split_pieces(text):
                waiting.append((encoded[-1], pieces))
                held += len(pieces)
                if held >= HELD_PIECES:
                    settle()
                    held = 0
        settle()
        return [b"".join(parts) for parts in encoded]


class TokenBytes:
    """The bytes of every token of one rank file."""

    def __init__(self, rank_file: bytes):
        ranked = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, rank_file.splitlines())}
        self.tokens = pa.array([ranked.get(rank, b"") for rank in range(max(ranked) + 1)], pa.large_binary())

    def decode(self, lists: pa.ListArray) -> pa.Array:
        """The bytes that each list of token ids stands for; a null list has none."""
        lists = lists.fill_null([]) if lists.null_count else lists
        tokens = self.tokens.take(lists.flatten())
        starts = np.frombuffer(tokens.buffers()[1], np.int64)[: len(tokens) + 1] if len(tokens) else np.zeros(1, np.int64)
        counts = np.cumsum([0, *lists.value_lengths().to_pylist()])
        data = tokens.buffers()[2] if len(tokens) else pa.py_buffer(b"")
        offsets = starts[counts].astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(offsets.tobytes()), data])


# One of each per worker: they are built from the same broadcast file for every task.
@lru_cache(maxsize=1)
def _vocabulary(rank_file: bytes) -> Vocabulary:
    return Vocabulary(rank_file)


@lru_cache(maxsize=1)
def _token_bytes(rank_file: bytes) -> TokenBytes:
    return TokenBytes(rank_file)


def _shared_ranks(ranks_path: str) -> Broadcast:
    """The rank file, about a megabyte, for all tasks."""
    with open(ranks_path, "rb") as file:
        return SparkSession.active().sparkContext.broadcast(file.read())


def _gathered(batches: Iterator[pa.Array]) -> Iterator[list[str]]:
    """Texts of all batches in lists of a bounded total length; a longer text is alone in its list."""
    for texts in batches:
        held, chars = [], 0
        for text in texts:
            text = text.as_py() or ""
            if held and chars + len(text) > GATHERED_CHARS:
                yield held
                held, chars = [], 0
            held.append(text)
            chars += len(text)
        if held:
            yield held


def _id_lists(encoded: list[bytes]) -> pa.ListArray:
    offsets = np.cumsum([0, *(len(e) // 4 for e in encoded)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(encoded), np.int32)))


def encode(text: Column, ranks_path: str) -> Column:
    """Token ids (``array<int>``) of every whole text; a null or empty text has none."""
    ranks = _shared_ranks(ranks_path)

    @F.arrow_udf("array<int>")
    def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in _gathered(batches):
            yield _id_lists(_vocabulary(ranks.value).encode(texts))

    return token_ids(text)


def encode_and_decode(text: Column, ranks_path: str) -> Column:
    """``ids`` of every whole text and ``decoded``, the bytes those ids stand for.

    Both come from one pass through Python, which takes half the workers of
    :func:`decode` after :func:`encode`.
    """
    ranks = _shared_ranks(ranks_path)

    @F.arrow_udf("ids array<int>, decoded binary")
    def round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in _gathered(batches):
            ids = _id_lists(_vocabulary(ranks.value).encode(texts))
            yield pa.StructArray.from_arrays([ids, _token_bytes(ranks.value).decode(ids)], ["ids", "decoded"])

    return round_trip(text)


def count_tokens(text: Column, ranks_path: str) -> Column:
    """Number of tokens of every whole text, without sending the ids back."""
    ranks = _shared_ranks(ranks_path)

    @F.arrow_udf("long")
    def token_count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in _gathered(batches):
            yield pa.array([len(ids) // 4 for ids in _vocabulary(ranks.value).encode(texts)], pa.int64())

    return token_count(text)


def decode(ids: Column, ranks_path: str) -> Column:
    """Bytes (``binary``) that the token ids stand for; null ids decode to no bytes.

    Tokens may end inside a character, so the result is binary; whole texts
    decode to valid UTF-8.
    """
    ranks = _shared_ranks(ranks_path)

    @F.arrow_udf("binary")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            yield _token_bytes(ranks.value).decode(lists)

    return decoded(ids)
