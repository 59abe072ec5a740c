"""Judge documents by simple rules, ordered so that most rejects cost little."""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.llm.columns import free_name
from storepulse.scratch import Scratch

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"

#: Words in a window; windows that occur twice in a text mark repeated words.
WINDOW = 8

#: Documents on which the rules' cost and selectivity are estimated.
SAMPLE_ROWS = 2000

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Rule:
    """A name and the condition under which the rule rejects a document."""

    name: str
    rejects: Column


def standard_rules() -> list[Rule]:
    """Rules over the columns of :func:`measure` and the text."""
    letters = F.length(F.regexp_replace("text", r"[^\p{L}]+", ""))
    capitals = F.length(F.regexp_replace("text", r"[^\p{Lu}]+", ""))
    return [
        Rule("mostly capitals", 2 * capitals > letters),
        Rule("few letters", 2 * letters < F.col("word_chars")),
        Rule("many symbols", 10 * F.col("n_symbols") > 3 * F.col("n_words")),
        Rule("odd word length",
             (F.col("word_chars") < 2 * F.col("n_words")) | (F.col("word_chars") > 20 * F.col("n_words"))),
        Rule("repeated lines", 10 * F.col("n_dup_lines") > 3 * F.size(F.split("text", "\n"))),
    ]


def _repeated_words(windows: str) -> Column:
    """Words covered by windows that occur more than once, from the sorted (hash, start) pairs."""
    def repeated(window: Column, at: Column) -> Column:
        before, after = F.get(windows, at - 1), F.get(windows, at + 1)
        return F.coalesce(window["hash"] == before["hash"], F.lit(False)) | F.coalesce(
            window["hash"] == after["hash"], F.lit(False))

    starts = F.sort_array(F.transform(F.filter(windows, repeated), lambda window: window["start"]))
    nothing = F.struct(F.lit(0).alias("end"), F.lit(0).alias("words"))
    return F.aggregate(starts, nothing, lambda state, start: F.struct(
        (start + WINDOW).alias("end"),
        (state["words"] + start + WINDOW - F.greatest(state["end"], start)).alias("words")),
        lambda state: state["words"])


def measure(documents: DataFrame) -> DataFrame:
    """Add the MEASURES of each text, replacing columns of these names.

    n_words counts runs of characters other than ASCII white space, word_chars
    the characters in them, n_symbols the characters ``#*$%&|<>``, n_dup_lines
    the lines with a word that equal an earlier line, and n_repeat_words the
    words inside eight-word windows that occur at least twice.  A null text
    counts as empty, so all its measures are 0.
    """
    words, hashes, windows = (free_name(documents, name) for name in ("words", "hashes", "windows"))
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.trim(line, F.lit(" \t\n\x0b\f\r")) != "")
    split = documents.withColumn(words, F.array_remove(F.split(text, SPACE), ""))
    starts = F.when(F.size(words) >= WINDOW, F.sequence(F.lit(0), F.size(words) - WINDOW)).otherwise(
        F.array().cast("array<int>"))
    hashed = split.withColumn(hashes, F.transform(
        starts, lambda start: F.xxhash64(F.slice(words, start + 1, WINDOW))))
    # Most texts repeat no window, and need no sorting.
    paired = hashed.withColumn(windows, F.when(
        F.size(F.array_distinct(hashes)) < F.size(hashes),
        F.sort_array(F.transform(hashes, lambda value, at: F.struct(
            value.alias("hash"), at.alias("start"))))).otherwise(
        F.array().cast("array<struct<hash:long,start:int>>")))
    measures = {
        "n_words": F.size(words), "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _repeated_words(windows),
    }
    return paired.withColumns({name: value.cast("long") for name, value in measures.items()}).drop(
        words, hashes, windows)


def order_rules(sample: DataFrame, rules: list[Rule]) -> list[Rule]:
    """Sort rules by how much of a sample they reject per second of work.

    Each rule runs over the sample twice, as the first run also compiles it.
    The time of a run that only reads the texts is taken off.
    """
    def run(rejects: Column) -> tuple[float, int]:
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(rejects), F.max(F.length("text"))).first()[0]
        return time.perf_counter() - began, rejected

    def cost(rejects: Column) -> tuple[float, int]:
        return min(run(rejects), run(rejects))

    reading, _ = cost(F.lit(False))
    gain = {}
    for rule in rules:
        seconds, rejected = cost(rule.rejects)
        gain[rule.name] = rejected / max(seconds - reading, 0.001)
    return sorted(rules, key=lambda rule: -gain[rule.name])


def judge(documents: DataFrame, rules: list[Rule] | None = None,
          sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Add the MEASURES and ``rejected_by``: the first rule that rejects the document, or null.

    The rules form a cascade: a document meets them one after another and stops
    at the first that rejects it.  Their order comes from a sample of about
    ``sample_rows`` documents, so that cheap rules that reject much go first.
    It decides how much work is done and which of several failed rules is
    named, but never whether a document is rejected.
    """
    rules = standard_rules() if rules is None else rules
    share = min(1.0, sample_rows / max(1, documents.count()))
    scratch = Scratch(documents.sparkSession, "rules")
    sample = scratch.write(measure(documents.sample(share, seed=1)), "sample")
    ordered = order_rules(sample, rules)
    scratch.drop("sample")
    verdict = F.lit(None).cast("string")
    for rule in reversed(ordered):
        verdict = F.when(rule.rejects, F.lit(rule.name)).otherwise(verdict)
    return measure(documents).withColumn("rejected_by", verdict)
