"""Count the pieces of greedy longest-match tokenization without building them."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable

import pyarrow as pa
import regex
from pyspark.sql import SparkSession

from storepulse.llm.columns import column_function

#: Words whose counts one Python worker remembers, and the longest of them.
REMEMBERED_WORDS = 300_000
REMEMBERED_LENGTH = 64


class PieceCounter:
    """An automaton that reads a word once and counts its longest-match pieces.

    The pieces form a trie over bytes.  Where no child fits the next byte, the
    greedy match has to give up some pieces of what was read.  For every node
    these are known beforehand: how many pieces are popped, and the node that
    spells what is left.  So the time is linear in the length of the word.
    """

    def __init__(self, pieces: Iterable[bytes], split_pattern: str):
        self.pieces, self.split_pattern = sorted(set(pieces) - {b""}), split_pattern
        self._prepare()

    def __getstate__(self) -> tuple:
        return self.pieces, self.split_pattern

    def __setstate__(self, state: tuple) -> None:
        self.pieces, self.split_pattern = state
        self._prepare()

    def _prepare(self) -> None:
        self._split = regex.compile(self.split_pattern).findall
        self._known: dict[str, int] = {}
        children: list[dict[int, int]] = [{}]
        whole = [False]
        for piece in self.pieces:
            node = 0
            for byte in piece:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                    whole.append(False)
                node = children[node][byte]
            whole[node] = True
        failure, popped = [-1] * len(children), [0] * len(children)
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for byte, node in children[parent].items():
                queue.append(node)
                if whole[node]:  # all that was read is one piece
                    failure[node], popped[node] = 0, 1
                    continue
                at, count = failure[parent], popped[parent]
                while at >= 0 and byte not in children[at]:
                    count += popped[at]
                    at = failure[at]
                if at >= 0:
                    failure[node], popped[node] = children[at][byte], count
        self._children, self._failure, self._popped = children, failure, popped

    def count_word(self, word: bytes) -> int:
        """Number of pieces of a word; one if no pieces spell it."""
        children, failure, popped = self._children, self._failure, self._popped
        node = total = 0
        for byte in word:
            while byte not in children[node]:
                total += popped[node]
                node = failure[node]
                if node < 0:
                    return 1
            node = children[node][byte]
        while node:
            total += popped[node]
            node = failure[node]
            if node < 0:
                return 1
        return total

    def count_texts(self, texts: list[str | None]) -> list[int]:
        """Number of pieces in each text, summed over its words; 0 for a null text."""
        known = self._known
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        totals = []
        for text in texts:
            total = 0
            for word in self._split(text or ""):
                count = known.get(word)
                if count is None:
                    count = self.count_word(word.encode())
                    if len(word) <= REMEMBERED_LENGTH:
                        known[word] = count
                total += count
            totals.append(total)
        return totals


def piece_counter(spark: SparkSession, pieces: Iterable[bytes], split_pattern: str):
    """A column function from text to its number of pieces.

    The vocabulary has a fixed size and is broadcast.
    """
    shared = spark.sparkContext.broadcast(PieceCounter(pieces, split_pattern))
    return column_function(lambda texts: shared.value.count_texts(texts), pa.int64(), "long")
