"""Find passages of benchmark items in training documents, and remove them."""

from __future__ import annotations

import re
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.columns import column_function, free_name, text_digest

WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")

#: Lower-cases A-Z and turns every ASCII character that is no letter or digit into a space.
WORDS_ONLY = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()

#: Benchmark text that one scan looks for, in bytes.  Its index is a few times as large.
BLOCK_BYTES = 16 << 20

SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
HITS = pa.struct([("n_words", pa.int64()), ("spans", SPANS), ("items", pa.list_(pa.string()))])
SPANS_DDL = "array<struct<start:int,end:int>>"
HITS_DDL = f"struct<n_words:long,spans:{SPANS_DDL},items:array<string>>"


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words: runs of ASCII letters and digits and of all other characters' bytes."""
    return (text or "").encode().translate(WORDS_ONLY).split()


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans that cover the same words without overlaps, in order."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


class WindowIndex:
    """The word windows of benchmark items, as a hash set of word-number sequences."""

    def __init__(self, items: list[tuple[str | None, str | None]], window_words: int = 10):
        self._numbers: dict[bytes, int] = {}
        by_length: dict[int, list[tuple[np.ndarray, int]]] = {}
        self._items = [name for name, _ in items]
        for at, (_, text) in enumerate(items):
            numbers = np.array([self._numbers.setdefault(word, len(self._numbers))
                                for word in words_of(text)], dtype=np.int32)
            if len(numbers):
                by_length.setdefault(min(len(numbers), window_words), []).append((numbers, at))
        self._windows = {length: self._index(length, texts) for length, texts in by_length.items()}

    def _index(self, length: int, texts: list[tuple[np.ndarray, int]]) -> tuple:
        windows = np.concatenate([np.lib.stride_tricks.sliding_window_view(numbers, length)
                                  for numbers, _ in texts])
        items = np.repeat([at for _, at in texts],
                          [len(numbers) - length + 1 for numbers, _ in texts])
        windows, group = np.unique(windows, axis=0, return_inverse=True)
        order = np.lexsort((items, group))
        first = np.searchsorted(group[order], np.arange(len(windows) + 1))
        factor = 0x9E3779B97F4A7C15
        while True:  # until no two windows share a hash; one try is the rule
            factors = np.array([pow(factor, k + 1, 1 << 64) for k in range(length)], dtype=np.uint64)
            hashes = self._hash(windows, factors)
            by_hash = np.argsort(hashes)
            if (np.diff(hashes[by_hash]) != 0).all():
                return factors, hashes[by_hash], by_hash, windows, first, items[order]
            factor += 2

    @staticmethod
    def _hash(windows: np.ndarray, factors: np.ndarray) -> np.ndarray:
        total = np.zeros(len(windows), dtype=np.uint64)
        for column, factor in enumerate(factors):
            total += (windows[:, column].astype(np.uint64) + np.uint64(1)) * factor
        return total ^ (total >> np.uint64(29))

    def find(self, text: str | None) -> dict:
        """Number of words, spans of words inside a known window, and the items they come from."""
        words = words_of(text)
        numbers = np.fromiter((self._numbers.get(word, -1) for word in words), np.int32, len(words))
        unknown = np.concatenate([[0], np.cumsum(numbers < 0)])
        spans: list[tuple[int, int]] = []
        items: set[int] = set()
        for length, (factors, hashes, by_hash, windows, first, owners) in self._windows.items():
            starts = np.flatnonzero(unknown[length:] == unknown[:-length])
            if not len(starts):
                continue
            here = np.lib.stride_tricks.sliding_window_view(numbers, length)[starts]
            wanted = self._hash(here, factors)
            at = np.minimum(np.searchsorted(hashes, wanted), len(hashes) - 1)
            same = hashes[at] == wanted
            starts, here, found = starts[same], here[same], by_hash[at[same]]
            exact = (windows[found] == here).all(axis=1)
            spans += [(start, start + length) for start in starts[exact].tolist()]
            for window in np.unique(found[exact]):
                items.update(owners[first[window]:first[window + 1]].tolist())
        names = {self._items[at] for at in items} - {None}
        return {"n_words": len(words), "spans": merge_spans(spans), "items": sorted(names)}


def _with_hits(documents: DataFrame, benchmark: DataFrame, window_words: int,
               block_bytes: int) -> tuple[DataFrame, str]:
    """The documents with a struct of their hits, and that column's name."""
    spark = documents.sparkSession
    name = free_name(documents, "hits")
    items = benchmark.select(F.col("item_id").cast("string"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // block_bytes
    finders = []
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        index = spark.sparkContext.broadcast(WindowIndex([tuple(row) for row in rows], window_words))
        finders.append(column_function(
            lambda texts, index=index: [index.value.find(text) for text in texts], HITS, HITS_DDL))
    if blocks == 1:
        return documents.withColumn(name, finders[0]("text")), name
    merge = column_function(
        lambda rows: [merge_spans([(span["start"], span["end"]) for span in spans])
                      for spans in rows], SPANS, SPANS_DDL)
    digest = free_name(documents, "digest")
    documents = documents.withColumn(digest, text_digest())
    # Sets, because rows with the same text have the same hits.
    merged = reduce(DataFrame.unionByName, (
        documents.select(digest, finder("text").alias("hits")).select(digest, "hits.*")
        for finder in finders)).groupBy(digest).agg(
            F.max("n_words").alias("n_words"), F.flatten(F.collect_set("spans")).alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    merged = merged.select(digest, F.struct("n_words", merge("spans").alias("spans"), "items").alias(name))
    return documents.join(merged, digest).drop(digest), name


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id",
                            window_words: int = 10, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Where documents repeat windows of benchmark items: key, n_words, spans and items.

    A window is ``window_words`` consecutive words of an item; a shorter item
    is one window.  ``spans`` are ranges of word numbers inside any occurrence
    of a window, and ``items`` the ids, as text, of the items with a window
    that occurs.  A null or empty text has no words and no hits.  Items
    without an id count for the spans, but can't be named.

    The benchmark's size is checked first.  Up to ``block_bytes`` of text are
    indexed and broadcast.  A larger benchmark is scanned for block by block,
    and the results are merged by text, so ids may be missing or repeated.
    """
    found, name = _with_hits(documents, benchmark, window_words, block_bytes)
    return found.select(key, f"{name}.*")


def cut_spans(text: str, spans: list[dict]) -> str:
    """A text without the given spans of words and the characters between those words."""
    raw = text.encode()
    places = [match.span() for match in WORD.finditer(raw)]
    kept, at = [], 0
    for span in spans:
        kept.append(raw[at:places[span["start"]][0]])
        at = places[span["end"] - 1][1]
    return b"".join([*kept, raw[at:]]).decode()


def decontaminate(documents: DataFrame, benchmark: DataFrame, remove: str = "documents",
                  key: str = "doc_id", window_words: int = 10,
                  block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Documents without benchmark passages, with the columns they came with.

    ``remove`` is "documents" to drop every document with a hit, or "spans" to
    keep it and cut the passages out of its text.  The other parameters are
    those of :func:`find_benchmark_passages`; ``key`` doesn't change the result.
    """
    found, name = _with_hits(documents, benchmark, window_words, block_bytes)
    if remove == "documents":
        return found.filter(F.size(f"{name}.spans") == 0).select(documents.columns)
    if remove != "spans":
        raise ValueError("remove is 'documents' or 'spans'")
    cut = column_function(
        lambda rows: [cut_spans(row["text"], row["spans"]) if row["spans"] else row["text"]
                      for row in rows], pa.string(), "string")
    return found.withColumn("text", cut(F.struct("text", f"{name}.spans"))).select(documents.columns)
