"""Remove lines that repeat an earlier line of the corpus, up to one changed word."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.llm.columns import broadcast_if_small, column_function, free_name
from storepulse.scratch import Scratch

#: Lines of fewer words only match if all their words are equal: one word makes
#: too much of their meaning, and unrelated ones are often a word apart by chance.
LEAST_WORDS = 5

#: Narrow tables of up to this many documents are broadcast instead of moving the texts.
FEW_DOCUMENTS = 300_000

#: Base of the word-sequence hashes.
FACTOR = 0x9E3779B97F4A7C15


def _version() -> Column:
    """Tells rows apart that share an id but not their text."""
    return F.xxhash64("text")


def _digest(words: list[str], tag: str) -> int:
    value = xxhash.xxh3_64_intdigest(f"{tag} {' '.join(words)}")
    return value - (1 << 64) if value >> 63 else value


def line_keys(text: str | None) -> list[dict]:
    """Number, digest and end pieces of every line that has words.

    Two lines of at least LEAST_WORDS words, one of which becomes the other by
    changing, adding or removing one word, agree on the words before or after
    that place, and so on one of their end pieces.
    """
    found = []
    for no, line in enumerate((text or "").split("\n")):
        words = line.split()
        if not words:
            continue
        pieces = set()
        if len(words) >= LEAST_WORDS:
            for shorter in (len(words), len(words) - 1):  # of the two lines compared
                size = 1 << (shorter // 2).bit_length() - 1
                pieces |= {_digest(words[:size], "first"), _digest(words[-size:], "last")}
        found.append({"no": no, "line": xxhash.xxh3_128_digest(" ".join(words)),
                      "pieces": list(pieces)})
    return found


def variants(line: str) -> np.ndarray:
    """Hash of the whole line, followed by its hash without each one of the words.

    A sequence hashes to the sum of its words' hashes times powers of FACTOR,
    so the words before and after a deleted one need adding up only once.
    """
    words = np.array([xxhash.xxh3_64_intdigest(word) for word in line.split()], dtype=np.uint64)
    powers = np.cumprod(np.full(len(words) + 1, FACTOR, dtype=np.uint64))
    none = np.zeros(1, dtype=np.uint64)
    before = np.concatenate([none, np.cumsum(words * powers[1:])])
    after = np.concatenate([np.cumsum((words * powers[:-1])[::-1])[::-1], none])
    return np.concatenate([before[-1:], before[:-1] + after[1:]]).view(np.int64)


def within_one_word(a: str, b: str) -> bool:
    """Whether changing, adding or removing at most one word makes two lines equal."""
    a, b = sorted((a.split(), b.split()), key=len)
    same = next((at for at, word in enumerate(a) if word != b[at]), len(a))
    return a[same:] == b[same + 1:] or a[same + 1:] == b[same + 1:]


def _near_repeats(documents: DataFrame, distinct: DataFrame, key: str, scratch: Scratch) -> DataFrame:
    """Places of different lines that are one word away from an earlier line."""
    pieces = distinct.select("place", F.explode("pieces").alias("piece"))
    shared = scratch.write(pieces.groupBy("piece").count().filter("count > 1").select("piece"), "shared")
    wanted = scratch.write(
        pieces.join(shared, "piece").select("place.*").distinct()
        .groupBy("id", "version").agg(F.collect_list("no").alias("numbers")), "wanted")

    def pick(rows: list[dict]) -> list[list[dict]]:
        split = [(row["text"].split("\n"), row["numbers"]) for row in rows]
        return [[{"no": no, "line": lines[no]} for no in numbers if no < len(lines)]
                for lines, numbers in split]

    numbered = pa.list_(pa.struct([("no", pa.int32()), ("line", pa.string())]))
    pick = column_function(pick, numbered, "array<struct<no:int,line:string>>")
    near = scratch.write(
        documents.select(F.col(key).alias("id"), _version().alias("version"), "text").filter("text is not null")
        .join(broadcast_if_small(wanted, FEW_DOCUMENTS), ["id", "version"])
        .select("id", "version", F.explode(pick(F.struct("text", "numbers"))).alias("at"))
        .select(F.struct("id", "version", "at.no").alias("place"), "at.line"), "near")

    spread = column_function(lambda lines: [variants(line) for line in lines],
                             pa.list_(pa.int64()), "array<long>")
    keys = near.select("place", F.posexplode(spread("line")).alias("at", "variant"))
    # Two lines of equal length match if they lose the same place and the rest is equal.
    groups = scratch.write(keys.filter("at > 0").groupBy("variant", "at").count()
                           .filter("count > 1").select("variant", "at"), "groups")
    changed = scratch.write(keys.join(broadcast_if_small(groups), ["variant", "at"]), "changed")
    first = changed.groupBy("variant", "at").agg(F.min("place").alias("earlier"))
    # A line with one word more matches the line that is left when it loses that word.
    whole = scratch.write(keys.filter("at = 0").select("variant", F.col("place").alias("other")), "whole")
    added = keys.filter("at > 0").join(broadcast_if_small(whole), "variant").select(
        F.greatest("place", "other").alias("place"), F.least("place", "other").alias("earlier"))
    pairs = (changed.join(first, ["variant", "at"]).select("place", "earlier").unionByName(added)
             .filter("earlier < place").distinct())
    verify = column_function(
        lambda rows: [within_one_word(row["line"], row["before"]) for row in rows],
        pa.bool_(), "boolean")
    return (pairs.join(near, "place")
            .join(near.select(F.col("place").alias("earlier"), F.col("line").alias("before")), "earlier")
            .filter(verify(F.struct("line", "before"))).select("place").distinct())


def repeated_lines(documents: DataFrame, key: str = "doc_id") -> DataFrame:
    """For every document with repeated lines: its id and version, and the numbers of those lines, from 0.

    A line repeats another if their words are equal, or if both have at least
    LEAST_WORDS words and one word changed, added or removed makes them equal.
    Of lines that repeat each other the earliest stays, by document id and then
    line number; every other line with an earlier match counts as repeated.

    Only different lines that share an end piece with another are compared.
    Each emits the hashes of all its one-word deletions, equal hashes meet,
    and the edit distance is verified against the earliest line that each meets.

    Lines without words never repeat.  Documents without an id or text are left
    out.  The version is a hash of the text, which tells rows with the same id
    apart; rows with the same id and text are one document.
    """
    scratch = Scratch(documents.sparkSession, "lines")
    keyed = pa.list_(pa.struct([("no", pa.int32()), ("line", pa.binary()),
                                ("pieces", pa.list_(pa.int64()))]))
    scan = column_function(lambda texts: [line_keys(text) for text in texts], keyed,
                           "array<struct<no:int,line:binary,pieces:array<long>>>")
    lines = scratch.write(
        documents.filter(F.col(key).isNotNull())
        .select(F.col(key).alias("id"), _version().alias("version"), F.explode(scan("text")).alias("at"))
        .select(F.struct("id", "version", "at.no").alias("place"), "at.line", "at.pieces"), "lines")
    distinct = scratch.write(lines.groupBy("line").agg(
        F.min("place").alias("place"), F.first("pieces").alias("pieces")), "distinct")
    near = _near_repeats(documents, distinct, key, scratch).withColumn("near", F.lit(True))
    first = distinct.join(near, "place", "left").select("line", F.col("place").alias("first"), "near")
    removed = (lines.select("line", "place").join(first, "line")
               .filter("near or place <> first").select("place.*").distinct()
               .groupBy("id", "version").agg(F.collect_list("no").alias("numbers")))
    removed = scratch.write(removed, "removed").withColumnRenamed("id", key)
    scratch.drop("lines", "distinct", "shared", "wanted", "near", "groups", "changed", "whole")
    return removed


def without_repeated_lines(documents: DataFrame, key: str = "doc_id") -> DataFrame:
    """The documents, each without the lines that :func:`repeated_lines` finds.

    All documents and columns stay; a text of which every line is repeated
    becomes empty.
    """
    numbers, version = free_name(documents, "numbers"), free_name(documents, "version")
    repeated = repeated_lines(documents, key).withColumnsRenamed({"numbers": numbers, "version": version})

    def cut(rows: list[dict]) -> list[str | None]:
        texts = []
        for row in rows:
            text = row["text"]
            if text is not None and row["numbers"]:
                gone = set(row["numbers"])
                text = "\n".join(line for no, line in enumerate(text.split("\n")) if no not in gone)
            texts.append(text)
        return texts

    cut = column_function(cut, pa.string(), "string")
    return (documents.withColumn(version, _version())
            .join(broadcast_if_small(repeated, FEW_DOCUMENTS), [key, version], "left")
            .withColumn("text", cut(F.struct("text", F.col(numbers).alias("numbers"))))
            .select(documents.columns))
