"""Group the spelling variants of a corpus: words that are one letter apart."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.columns import broadcast_if_small, column_function, runs
from storepulse.llm.simhash import LOWER
from storepulse.scratch import Scratch

WORD = re.compile("[A-Za-zÀ-ÿ]+")

#: A word's place in the trie is how many letters it has of each group; all others are the last group.
#: Common letters stand alone and first, so that a search leaves most words behind early.
LETTER_GROUPS = ("e", "t", "a", "o", "i", "n", "s", "r", "h", "ld", "cumwfg")
GROUP_OF = {ord(letter): group for group, letters in enumerate(LETTER_GROUPS) for letter in letters}
DEPTH = len(LETTER_GROUPS) + 1

#: Different words that a task counts before it passes the counts on.
MOST_COUNTED = 500_000


def letter_counts(word: str) -> list[int]:
    """Number of letters of each group."""
    counts = [0] * DEPTH
    for letter in word:
        counts[GROUP_OF.get(ord(letter), DEPTH - 1)] += 1
    return counts


def within_reach(counts: list[int], depth: int) -> list[tuple[int, ...]]:
    """All trie nodes of a depth where words may lie that are one letter away.

    One letter more or less, or in another's place, leaves one letter too many
    in at most one group, and one too few in at most one.
    """
    paths = [((), 1, 1)]
    for count in counts[:depth]:
        paths = ([((*path, count), more, less) for path, more, less in paths]
                 + [((*path, count + 1), 0, less) for path, more, less in paths if more]
                 + [((*path, count - 1), more, 0) for path, more, less in paths if less and count])
    return [path for path, _, _ in paths]


def one_letter_apart(a: str, b: str) -> bool:
    """Whether adding, deleting or replacing exactly one letter makes two words equal."""
    if len(a) > len(b):
        a, b = b, a
    same = 0
    for mine, other in zip(a, b):
        if mine != other:
            break
        same += 1
    if len(a) < len(b):
        return a[same:] == b[same + 1:]
    return same < len(a) and a[same + 1:] == b[same + 1:]


class WordTrie:
    """Words arranged by their letter counts, one group after the other.

    A leaf keeps its words by their first and by their last letters: of two
    words one letter apart, the letters before or after that place are equal.
    """

    def __init__(self, least_length: int):
        self._root: dict = {}
        self._end = least_length // 2

    def _ends(self, word: str) -> tuple[tuple[str, bool], tuple[str, bool]]:
        return (word[:self._end], True), (word[len(word) - self._end:], False)

    def add(self, word: str, count: int) -> None:
        node = self._root
        for letters in letter_counts(word):
            node = node.setdefault(letters, {})
        for end in self._ends(word):
            node.setdefault(end, []).append((-count, word))

    def near(self, word: str) -> set[tuple[int, str]]:
        """The words exactly one letter away, each after its negative count.

        The search goes depth first and may spend one surplus and one missing letter.
        """
        counts, ends = letter_counts(word), self._ends(word)
        found, open_nodes = [], [(self._root, 0, True, True)]
        while open_nodes:
            node, depth, more, less = open_nodes.pop()
            if depth == DEPTH:
                for end in ends:
                    found += node.get(end, ())
                continue
            count = counts[depth]
            if count in node:
                open_nodes.append((node[count], depth + 1, more, less))
            if more and count + 1 in node:
                open_nodes.append((node[count + 1], depth + 1, False, less))
            if less and count - 1 in node:
                open_nodes.append((node[count - 1], depth + 1, more, False))
        return {entry for entry in found if one_letter_apart(word, entry[1])}


def count_words(documents: DataFrame, text_column: str = "text", least_length: int = 6,
                least_count: int = 5) -> DataFrame:
    """The words of all texts and how often each occurs (n).

    A word is a run of Latin letters, A to Z in lower case.  Shorter and rarer
    words are left out.
    """
    def batch(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for texts in batches:
            for part in runs(texts.column(0)):
                for text in part.to_pylist():
                    counts.update(WORD.findall((text or "").encode().translate(LOWER).decode()))
                if len(counts) > MOST_COUNTED:
                    yield batch(counts)
                    counts.clear()
        yield batch(counts)

    return (documents.select(text_column).mapInArrow(count, "word string, n long")
            .filter(F.length("word") >= least_length)
            .groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least_count))


def _path(depth: int, reach: bool):
    """Column function to the nodes of a depth on a word's own path, or within its reach."""
    def paths(words: list[str]) -> list[list[str]]:
        found = [within_reach(letter_counts(word), depth) if reach else [letter_counts(word)[:depth]]
                 for word in words]
        return [[",".join(map(str, path)) for path in paths] for paths in found]

    return column_function(paths, pa.list_(pa.string()), "array<string>")


def _best_near_words(words: DataFrame, least_length: int, most_words: int, scratch: Scratch) -> DataFrame:
    """For each word with near words: their number and the commonest of them.

    The trie is cut into subtrees below one depth, as many as it takes for each
    to hold at most ``most_words`` words.  Every word is looked up in the
    subtrees within its reach.  A task builds a subtree and lets the words to
    look up pass by, so it holds no more than the subtree.
    """
    everyone = words.count()
    depth = 0
    if everyone > most_words:
        def prefixes(batch: list[str]) -> list[list[str]]:
            counts = [letter_counts(word) for word in batch]
            return [[",".join(map(str, its[:at])) for at in range(1, DEPTH + 1)] for its in counts]

        prefixes = column_function(prefixes, pa.list_(pa.string()), "array<string>")
        sizes = (words.select(F.posexplode(prefixes("word")).alias("depth", "path"))
                 .groupBy("depth", "path").count().groupBy("depth").agg(F.max("count").alias("most")))
        largest = {row["depth"] + 1: row["most"] for row in sizes.collect()}  # a row for each depth
        depth = next((at for at in sorted(largest) if largest[at] <= most_words), DEPTH)
        # Words with equal letter counts share a leaf.  If one is too large, each subtree is dealt out.
        pieces = -(-largest[depth] // most_words)
    else:
        pieces = 1
    owners = words.select(F.element_at(_path(depth, False)("word"), 1).alias("subtree"),
                          F.pmod(F.xxhash64("word"), F.lit(pieces)).alias("piece"), "word", "n",
                          F.lit(False).alias("wanted"))
    subtrees = scratch.write(owners.select("subtree", "piece").distinct(), "subtrees")
    wanted = (words.select("word", "n", F.explode(_path(depth, True)("word")).alias("subtree"))
              .join(broadcast_if_small(subtrees), "subtree")
              .select("subtree", "piece", "word", "n", F.lit(True).alias("wanted")))
    tasks = max(words.sparkSession.sparkContext.defaultParallelism, -(-everyone // most_words) * 4)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, trie = None, WordTrie(least_length)
        for batch in batches:
            found = []
            for *subtree, word, count, is_wanted in zip(*(column.to_pylist() for column in batch.columns)):
                if subtree != current:
                    current, trie = subtree, WordTrie(least_length)
                if not is_wanted:
                    trie.add(word, count)
                elif near := trie.near(word):
                    count, form = min(near)
                    found.append({"word": word, "n_near": len(near), "count": count, "form": form})
            yield pa.RecordBatch.from_pylist(found, pa.schema([
                ("word", pa.string()), ("n_near", pa.int64()), ("count", pa.int64()), ("form", pa.string())]))

    found = (owners.unionByName(wanted).repartition(tasks, "subtree", "piece")
             .sortWithinPartitions("subtree", "piece", "wanted")
             .mapInArrow(look_up, "word string, n_near long, count long, form string"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"),
                                     F.min(F.struct("count", "form")).alias("best"))


def _with_roots(variants: DataFrame, scratch: Scratch) -> DataFrame:
    """Add the word at which each word's chain of forms ends.

    Every round doubles the steps taken, and each step multiplies the count, so
    a few rounds reach the end of every chain.
    """
    steps = scratch.write(variants.filter("form is not null").select("word", F.col("form").alias("root")), "roots-0")
    done = 0
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        ahead = steps.join(further, "root", "left")
        following = scratch.write(ahead.select("word", F.coalesce("further", "root").alias("root"),
                                               F.col("further").isNotNull().alias("moved")), f"roots-{done + 1}")
        done += 1
        if following.filter("moved").isEmpty():
            return variants.join(following.drop("moved"), "word", "left").withColumn(
                "root", F.coalesce("root", "word"))
        steps = following.drop("moved")


def spelling_variants(documents: DataFrame, text_column: str = "text", least_length: int = 6,
                      least_count: int = 5, ratio: int = 5, most_words: int = 20_000) -> DataFrame:
    """Every word of the corpus with the standard form that it is probably a variant of.

    Returns word, n (occurrences), n_near (words exactly one added, deleted or
    replaced letter away), form (the commonest of these, the smallest by code
    points in a tie, if it occurs at least ``ratio`` times as often; else null),
    form_n (its occurrences) and root (where the forms lead in the end; the word
    itself if it has no form).

    Only words of ``least_length`` letters and ``least_count`` occurrences
    count.  Null and empty texts have none, repeated rows count each time, and
    other columns are ignored.  An empty table gives an empty one.
    """
    scratch = Scratch(documents.sparkSession, "spelling")
    words = scratch.write(count_words(documents, text_column, least_length, least_count), "words")
    near = _best_near_words(words, least_length, most_words, scratch)
    form_n = -F.col("best.count")
    likely = form_n >= ratio * F.col("n")
    variants = scratch.write(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(likely, F.col("best.form")).alias("form"), F.when(likely, form_n).alias("form_n")), "variants")
    return _with_roots(variants, scratch).select("word", "n", "n_near", "form", "form_n", "root")
