"""Byte-level byte-pair encoding and decoding of whole corpora.

A rank file lists every token with its rank; the rank of a token is also the
order in which the merge that forms it applies.  Encoding does not walk each
text on its own.  All new words of an Arrow batch are laid out side by side,
an inverted index maps every merge to the positions where its pair stands,
and the merges are replayed over the whole layout in rank order.  A merge
touches only the pairs to its left and right.  Words already encoded are
remembered up to a fixed number, so common words cost one lookup.
"""

from __future__ import annotations

import base64
import heapq
import os
import re

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from storepulse.llm.columns import column_function

#: The split pattern that belongs to the byte_bpe rank files: contractions,
#: words, numbers and punctuation with the space before them, white space.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
                 r"""|\s+(?!\S)|\s+""")

#: Encoded words that one Python worker remembers (some 30 MB at most).
REMEMBERED_WORDS = 100_000

#: Longer words are encoded but not remembered.
REMEMBERED_LENGTH = 64

#: Bytes of text that are encoded at once, unless one text alone is longer.  The
#: layout of new words takes some ninety times their size.
RUN_BYTES = 2 << 20

#: A space between two other characters always starts a new match of the split
#: pattern, so texts can be cut into words there before the pattern is applied.
WORD_START = re.compile(r"(?<=\S) (?=\S)")


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        pairs = (line.split() for line in lines if line.strip())
        return {base64.b64decode(token): int(rank) for token, rank in pairs}


def default_rank_file() -> str:
    """The English rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


class Codec:
    """Encoder and decoder of one vocabulary."""

    def __init__(self, ranks: dict[bytes, int], split_pattern: str = SPLIT_PATTERN):
        missing = [b for b in range(256) if bytes([b]) not in ranks]
        if missing:
            raise ValueError(f"the vocabulary lacks the single bytes {missing}")
        self.ranks = ranks
        self.split_pattern = split_pattern
        self._prepare()

    def _prepare(self) -> None:
        self._split = regex.compile(self.split_pattern).findall
        self._wall = max(self.ranks.values()) + 1  # stands between words and never merges
        self._single = np.array([self.ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        pairs = sorted((self._pair(self.ranks[token[:cut]], self.ranks[token[cut:]]), rank)
                       for token, rank in self.ranks.items() for cut in range(1, len(token))
                       if token[:cut] in self.ranks and token[cut:] in self.ranks)
        self._pairs = np.array([pair for pair, _ in pairs] + [np.iinfo(np.int64).max])
        self._merges = np.array([rank for _, rank in pairs] + [-1], dtype=np.int32)
        self._known: dict[str, bytes] = {}

    def __getstate__(self) -> tuple:
        return self.ranks, self.split_pattern

    def __setstate__(self, state: tuple) -> None:
        self.ranks, self.split_pattern = state
        self._prepare()

    def _pair(self, left, right):
        return left * (self._wall + 1) + right

    def _merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the merge of each two neighbours, -1 where there is none."""
        pair = self._pair(left.astype(np.int64), right)
        at = np.searchsorted(self._pairs, pair)
        return np.where(self._pairs[at] == pair, self._merges[at], np.int32(-1))

    def replay(self, parts: list[str]) -> tuple[bytes, np.ndarray]:
        """Replay the merges over all matches of the split pattern at once.

        Returns the packed token ids of all parts in turn, and the byte offset
        at which each part's ids begin, closed by the total length.
        """
        text = np.frombuffer("\0".join(["", *parts, ""]).encode(), dtype=np.uint8)
        characters = np.flatnonzero((text & 0xC0) != 0x80)
        lengths = np.fromiter(map(len, parts), dtype=np.int64, count=len(parts))
        walls = characters[np.concatenate([[0], np.cumsum(lengths + 1)])]
        symbols = self._single[text]
        symbols[walls] = self._wall
        place = np.int64 if len(text) > np.iinfo(np.int32).max else np.int32
        following = np.arange(1, len(text) + 1, dtype=place)
        following[-1] -= 1
        previous = np.arange(-1, len(text) - 1, dtype=place)
        previous[0] = 0
        pending = np.append(self._merge_of(symbols[:-1], symbols[1:]), np.int32(-1))

        order = np.argsort(pending, kind="stable").astype(place)
        ranks, starts = np.unique(pending[order], return_index=True)
        given = dict(zip(ranks.tolist(), np.split(order, starts[1:])))
        given.pop(-1, None)
        formed: dict[int, list[int]] = {}  # places of pairs that merges made
        queue = list(given)
        heapq.heapify(queue)
        while queue:
            rank = heapq.heappop(queue)
            at = given.pop(rank, None)
            if rank in formed:
                more = np.array(formed.pop(rank), dtype=place)
                at = np.sort(more if at is None else np.concatenate([at, more]))
            fresh = pending[at] == rank  # the others have changed meanwhile
            fresh[1:] &= at[1:] != at[:-1]
            at = at[fresh]
            if not len(at):
                continue
            after = following[at]
            chained = after[:-1] == at[1:]
            if chained.any():  # as in "aaa": from the left, every other pair merges
                step = np.arange(len(at))
                begins = np.append(True, ~chained)
                first = np.maximum.accumulate(np.where(begins, step, 0))
                chosen = (step - first) % 2 == 0
                at, after = at[chosen], after[chosen]
            beyond = following[after]
            symbols[at] = rank
            symbols[after] = -1
            pending[after] = -1
            following[at] = beyond
            previous[beyond] = at
            touched = np.concatenate([previous[at], at])
            merges = self._merge_of(symbols[touched], symbols[following[touched]])
            pending[touched] = merges
            some = merges >= 0
            for new, spot in zip(merges[some].tolist(), touched[some].tolist()):
                if new in formed:
                    formed[new].append(spot)
                else:
                    formed[new] = [spot]
                    if new not in given:
                        heapq.heappush(queue, new)
        symbols[walls] = -1
        left = symbols >= 0
        return symbols[left].astype("<u4").tobytes(), 4 * np.cumsum(left)[walls]

    def _encode(self, spaced: list[str], others: list[str]) -> list[bytes]:
        """Packed ids of each word with a space before it, then of each other string.

        The words hold no white space; the other strings may hold any.
        """
        parts = self._split(" ".join(["", *spaced]))
        starts = [at for at, part in enumerate(parts) if part[0] == " "]
        for text in others:
            starts.append(len(parts))
            parts += self._split(text)
        packed, begins = self.replay(parts)
        at = begins[[*starts, len(parts)]].tolist()
        return [packed[start:end] for start, end in zip(at, at[1:])]

    def encode_batch(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        known = self._known
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        split, new, odd = [], set(), set()
        for text in texts:
            head, *words = (text or "").split(" ")
            unseen = set(words).difference(known)
            if head[-1:].isspace() or any(
                    not word or word[0].isspace() or word[-1].isspace() for word in unseen):
                head, *words = WORD_START.split(text)
                unseen = set(words).difference(known)
                odd.update(word for word in unseen if " " in word)
            new |= unseen
            split.append((head, words))
        new -= odd
        heads = self._encode(list(new), [*[" " + word for word in odd], *[head for head, _ in split]])
        words = [*new, *odd]
        known.update(zip(words, heads))
        del heads[:len(words)]
        encoded = [head + b"".join(map(known.__getitem__, words))
                   for head, (_, words) in zip(heads, split)]
        for word in odd:
            del known[word]
        for word in new:
            if len(word) > REMEMBERED_LENGTH:
                del known[word]
        return encoded

    def decode_batch(self, encoded: list[bytes | None]) -> list[bytes]:
        """The bytes that each packed id sequence stands for."""
        token = {rank: token for token, rank in self.ranks.items()}.__getitem__
        return [b"".join(map(token, np.frombuffer(ids or b"", dtype="<u4").tolist()))
                for ids in encoded]


def load_codec(rank_file: str | None = None, split_pattern: str = SPLIT_PATTERN) -> Codec:
    """The codec of a rank file, read where the job is started."""
    return Codec(read_ranks(rank_file or default_rank_file()), split_pattern)


def encoder(spark: SparkSession, codec: Codec):
    """A column function from text to packed token ids.

    A null or empty text has no tokens.  The vocabulary, a file of fixed size,
    is broadcast; every worker builds its codec once and keeps it.
    """
    shared = spark.sparkContext.broadcast(codec)
    return column_function(lambda texts: shared.value.encode_batch(texts), pa.binary(), "binary",
                           RUN_BYTES)


def decoder(spark: SparkSession, codec: Codec):
    """A column function from packed token ids to the bytes of the text."""
    shared = spark.sparkContext.broadcast(codec)
    return column_function(lambda ids: shared.value.decode_batch(ids), pa.binary(), "binary")


def round_trip(spark: SparkSession, codec: Codec):
    """A column function from text to its packed token ids and the bytes they decode to.

    Both steps run in one Python worker, which needs less memory than two.
    """
    shared = spark.sparkContext.broadcast(codec)
    pair = pa.struct([("ids", pa.binary()), ("decoded", pa.binary())])

    def work(texts: list) -> list[dict]:
        ids = shared.value.encode_batch(texts)
        return [{"ids": x, "decoded": y} for x, y in zip(ids, shared.value.decode_batch(ids))]

    return column_function(work, pair, "struct<ids:binary,decoded:binary>", RUN_BYTES)


def token_count(ids: Column) -> Column:
    """Number of tokens in a column of packed ids."""
    return (F.octet_length(ids) / 4).cast("long")
