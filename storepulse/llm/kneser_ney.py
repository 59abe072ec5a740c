"""Text quality by the perplexity of a language model trained on trusted documents.

The model is an interpolated modified Kneser-Ney model of character n-grams.
Characters need no tokenizer, work alike in all languages and keep the number
of distinct n-grams far below the size of the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.columns import column_function, free_name, runs, text_digest
from storepulse.scratch import Scratch

#: Stands before the first character of a text.
START = "\x02"

#: Factor of the n-gram hashes; odd, so that no character is lost.
FACTOR = 0x9E3779B97F4A7C15

#: Characters looked at together.
SLICE = 1 << 18

#: Log-probability of a character never seen in training, out of 2^17 likely ones.
UNSEEN = float(np.log(2.0 ** -17))

#: Rows of the model that one scan of the documents looks up (some 16 bytes each).
SHARD_ROWS = 8_000_000


def _characters(texts: list[str], order: int) -> np.ndarray:
    """Code points of all texts in turn, each after order - 1 start marks."""
    start = START * (order - 1)
    return np.frombuffer("".join(start + text for text in texts).encode("utf-32-le"), dtype="<u4")


def _slices(characters: np.ndarray, order: int) -> Iterator[tuple[int, np.ndarray]]:
    """Overlapping slices that hold each n-gram once, so that long texts need little memory."""
    for start in range(0, len(characters) - order + 1, SLICE):
        yield start, characters[start:start + SLICE + order - 1].astype(np.uint64)


def _hash(columns: list[np.ndarray]) -> np.ndarray:
    """Hash n-grams given by the columns of their characters, the last character first."""
    total = np.zeros(len(columns[0]), dtype=np.uint64)
    for back, column in enumerate(columns):
        total += (column + np.uint64(1)) * np.uint64(pow(FACTOR, back + 1, 1 << 64))
    return total.view(np.int64)


def count_ngrams(texts: DataFrame, order: int) -> DataFrame:
    """Every n-gram of the one text column and how often it occurs in all its texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in runs(batch.column(0)):
                characters = _characters([text for text in part.to_pylist() if text], order)
                for _, piece in _slices(characters, order):
                    size = len(piece) - order + 1
                    hashes = _hash([piece[order - 1 - back:][:size] for back in range(order)])
                    _, first, counts = np.unique(hashes, return_index=True, return_counts=True)
                    rows = piece[first[:, None] + np.arange(order)].astype("<u4")
                    inside = rows[:, -1] != ord(START)  # others reach from one text into the next
                    grams = rows[inside].tobytes().decode("utf-32-le")
                    grams = [grams[at:at + order] for at in range(0, len(grams), order)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(grams, pa.string()), pa.array(counts[inside])], ["gram", "n"])

    return (texts.mapInArrow(count, "gram string, n long")
            .groupBy("gram").agg(F.sum("n").alias("n")))


def _discounts(counts: DataFrame) -> list[float]:
    """Modified Kneser-Ney discounts of n-grams seen once, twice and more often."""
    n = counts.agg(*[F.count(F.when(F.col("n") == k, 1)) for k in (1, 2, 3, 4)]).first()
    if not n[0] or not n[1]:
        return [0.5, 0.5, 0.5]
    y = n[0] / (n[0] + 2 * n[1])
    return [min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.1), k - 0.1) if n[k - 1] else k / 2
            for k in (1, 2, 3)]


def _hash_grams(grams: list[str]) -> list[int]:
    """Hashes of n-grams of one length."""
    size = len(grams[0])
    table = np.frombuffer("".join(grams).encode("utf-32-le"), dtype="<u4").reshape(len(grams), size)
    columns = [table[:, -1 - back].astype(np.uint64) for back in range(size)]
    return _hash(columns).tolist() if size else [0] * len(grams)


def _rows(kind: str, grams: DataFrame, last: int) -> DataFrame:
    """Model rows of n-grams of one length; the context ends at the character ``last``."""
    size = F.length("gram")
    before = F.when(size >= -last, F.ascii(F.substring("gram", last, 1)))
    return grams.select(
        F.lit(kind).alias("kind"), size.alias("size"), before.alias("before"),
        column_function(_hash_grams, pa.int64(), "long")("gram").alias("hash"), "value")


def train(texts: DataFrame, scratch: Scratch, order: int = 5) -> DataFrame:
    """Model rows from a one-column table of trusted texts.

    A row has the hash and size of an n-gram, the last character of its
    context, its kind and a value.  For the kind "p", the value is the log-probability of the n-gram's last
    character after the others; for "rest", the log-weight that the n-gram, as
    a context, leaves to shorter contexts.  The highest order counts occurrences, lower orders
    count the different characters before an n-gram.  The counts are joined
    with the sums over their contexts and with the next lower order, all keyed
    by n-gram, so every join is spread over the cluster.
    """
    counts = {order: scratch.write(count_ngrams(texts, order), f"counts-{order}")}
    for k in range(order - 1, 0, -1):
        shorter = counts[k + 1].groupBy(F.substring("gram", 2, k).alias("gram")).agg(
            F.count("*").alias("n"))
        counts[k] = scratch.write(shorter, f"counts-{k}")
    lower = None
    levels = []
    for k in range(1, order + 1):
        once, twice, more = _discounts(counts[k])
        discount = F.when(F.col("n") == 1, once).when(F.col("n") == 2, twice).otherwise(more)
        rows = counts[k].select("gram", "n", F.substring("gram", 1, k - 1).alias("context"),
                                F.substring("gram", 2, k - 1).alias("shorter"),
                                discount.alias("discount"))
        contexts = rows.groupBy("context").agg(
            F.sum("n").alias("total"), (F.sum("discount") / F.sum("n")).alias("rest"))
        rows = rows.join(contexts, "context")
        if lower is None:
            rows = rows.withColumn("lower_p", F.lit(float(np.exp(UNSEEN))))
        else:
            rows = rows.join(lower.select(F.col("gram").alias("shorter"),
                                          F.col("p").alias("lower_p")), "shorter")
        lower = scratch.write(rows.select(
            "gram", ((F.col("n") - F.col("discount")) / F.col("total")
                     + F.col("rest") * F.col("lower_p")).alias("p")), f"p-{k}")
        levels += [_rows("p", lower.select("gram", F.log("p").alias("value")), -2),
                   _rows("rest", contexts.select(F.col("context").alias("gram"),
                                                 F.log("rest").alias("value")), -1)]
    model = scratch.write(reduce(DataFrame.unionByName, levels), "model")
    scratch.drop(*[f"{name}-{k}" for name in ("counts", "p") for k in range(1, order + 1)])
    return model


class Scorer:
    """Looks up the n-grams of texts in the rows of a model, or of a shard of it."""

    def __init__(self, rows: pa.Table, order: int, shard: int, shards: int):
        self.order, self.shard, self.shards = order, shard, shards
        self._levels = {}
        for kind in ("p", "rest"):
            for size in range(order + 1):
                level = rows.filter((pc.field("kind") == kind) & (pc.field("size") == size))
                level = level.sort_by("hash")
                if len(level):
                    self._levels[kind, size] = tuple(
                        level[name].to_numpy() for name in ("hash", "value"))

    def _find(self, kind: str, wanted: np.ndarray, k: int) -> np.ndarray:
        """Values of n-grams by their hashes, NaN where the model has none."""
        keys, values = self._levels.get((kind, k), (np.zeros(1, np.int64), np.full(1, np.nan)))
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return np.where(keys[at] == wanted, values[at], np.nan)

    def _log_p(self, piece: np.ndarray) -> np.ndarray:
        """Log-probability of every character after the first order - 1."""
        size = len(piece) - self.order + 1
        back = [piece[self.order - 1 - k:][:size] for k in range(self.order)]
        total = np.zeros(size)
        mine = back[0] != ord(START)
        if self.shards > 1:
            mine &= back[1] % np.uint64(self.shards) == self.shard
        left = np.flatnonzero(mine)
        for k in range(self.order, 0, -1):
            found = self._find("p", _hash([column[left] for column in back[:k]]), k)
            seen = ~np.isnan(found)
            total[left[seen]] += found[seen]
            left = left[~seen]
            if not len(left):
                return total
            context = (_hash([column[left] for column in back[1:k]]) if k > 1
                       else np.zeros(len(left), np.int64))
            total[left] += np.nan_to_num(self._find("rest", context, k - 1))
        total[left] += UNSEEN
        return total

    def score(self, texts: list[str | None]) -> list[float]:
        """The summed log-probability of each text's characters."""
        texts = [text or "" for text in texts]
        characters = _characters(texts, self.order)
        ends = np.cumsum([len(text) + self.order - 1 for text in texts])
        sums = np.zeros(len(texts))
        for start, piece in _slices(characters, self.order):
            values = self._log_p(piece)
            place = np.arange(len(values)) + start + self.order - 1
            sums += np.bincount(np.searchsorted(ends, place, "right"), values, len(texts))
        return sums.tolist()


def with_perplexity(documents: DataFrame, model: DataFrame, order: int,
                    shard_rows: int) -> tuple[DataFrame, str]:
    """The documents with their perplexity, and that column's name.

    The model's size is checked first.  A model of up to ``shard_rows`` is
    broadcast whole.  A larger one is cut into shards by the character before
    the predicted one; each shard scores its part of every text, and the parts
    are summed by text, so ids may be missing or repeated.
    """
    name = free_name(documents, "perplexity")
    shards = 1 + model.count() // shard_rows
    scorers = []
    for shard in range(shards):
        mine = F.col("before").isNull() | (F.col("before") % shards == shard)
        rows = model.filter(mine).drop("before").toArrow()
        scorer = documents.sparkSession.sparkContext.broadcast(Scorer(rows, order, shard, shards))
        scorers.append(column_function(
            lambda texts, scorer=scorer: scorer.value.score(texts), pa.float64(), "double"))
    length = F.length("text")
    if shards == 1:
        return documents.withColumn(name, F.exp(-scorers[0]("text") / F.nullif(length, F.lit(0)))), name
    digest = free_name(documents, "digest")
    documents = documents.withColumn(digest, text_digest())
    parts = reduce(DataFrame.unionByName, (
        documents.select(digest, length.alias("length"), F.lit(shard).alias("shard"),
                         scorer("text").alias("part"))
        for shard, scorer in enumerate(scorers)))
    # Rows with the same text have the same parts, of which one counts.
    parts = parts.groupBy(digest, "shard").agg(F.max("length").alias("length"), F.max("part").alias("part"))
    summed = parts.groupBy(digest).agg(
        F.exp(-F.sum("part") / F.nullif(F.max("length"), F.lit(0))).alias(name))
    return documents.join(summed, digest).drop(digest), name
