"""Accept or reject documents by how well a model of trusted text predicts them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.llm import kneser_ney
from storepulse.llm.columns import broadcast_if_small, free_name
from storepulse.scratch import Scratch

#: Held-out documents that it takes to set a language's limit.
LEAST_HELD_OUT = 30

#: Trusted documents from which on a random tenth surely holds that many.
MANY = 1000

#: Characters of median text that are imagined behind every text.  The perplexity of a
#: few words says little, so this draws short texts towards the median.
IMAGINED = 30


def _by_language(values: dict, kind: str) -> Column:
    """A column with the value of each row's language, null without one.  Null is a language too."""
    named = [F.lit(x) for lang, value in values.items() if lang is not None for x in (lang, value)]
    value = F.create_map(*named)[F.col("lang")] if named else F.lit(None)
    return F.when(F.col("lang").isNull(), F.lit(values.get(None))).otherwise(value).cast(kind)


def _held_out(texts: DataFrame, key: str) -> Column:
    """Whether a trusted document is held out from training.

    That is a tenth of each language, but at least LEAST_HELD_OUT documents.
    Languages with less than twice as many are only trained on.
    """
    place = F.xxhash64(key)
    few = {row["lang"]: True for row in texts.groupBy("lang").count().collect() if row["count"] < MANY}
    last = {}
    if few:
        rows = texts.filter(_by_language(few, "boolean")).groupBy("lang").agg(
            F.sort_array(F.collect_set(place)).alias("places")).collect()
        last = {row["lang"]: row["places"][max(LEAST_HELD_OUT, len(row["places"]) // 10) - 1]
                for row in rows if len(row["places"]) >= 2 * LEAST_HELD_OUT}
    return F.when(_by_language(few, "boolean"), F.coalesce(place <= _by_language(last, "long"), F.lit(False))
                  ).otherwise(F.pmod(place, F.lit(10)) == 0)


def _quantiles(held_out: DataFrame, column: str, share: float) -> Column:
    """An approximate quantile of each row's language, null where too few documents are held out."""
    rows = held_out.filter(F.col(column).isNotNull()).groupBy("lang").agg(
        F.percentile_approx(column, share, 10_000).alias("value"), F.count("*").alias("n")).collect()
    return _by_language({row["lang"]: row["value"] for row in rows if row["n"] >= LEAST_HELD_OUT}, "double")


def _excess(perplexity: str, median: Column) -> Column:
    """How far a text's log-perplexity lies above its language's median, less for short texts."""
    length = F.length("text")
    return (F.log(perplexity) - median) * length / (length + IMAGINED)


def _classified(documents: DataFrame, trusted: DataFrame, key: str, order: int, high: float,
                slack: float, shard_rows: int) -> tuple[DataFrame, str, str]:
    """The documents with their perplexity and whether they are accepted, and those names."""
    scratch = Scratch(documents.sparkSession, "quality")
    chosen = trusted.select(key).filter(F.col(key).isNotNull()).distinct()
    texts = documents.join(broadcast_if_small(chosen), key).select(key, "lang", "text").filter("text <> ''")
    texts = texts.withColumn("held_out", _held_out(texts, key))
    model = kneser_ney.train(texts.filter("not held_out").select("text"), scratch, order)
    score = lambda df: kneser_ney.with_perplexity(df, model, order, shard_rows)
    held_out, perplexity = score(texts.filter("held_out"))
    held_out = scratch.write(held_out.select("lang", "text", F.log(perplexity).alias("score"),
                                             F.col(perplexity).alias("perplexity")), "held-out")
    median = _quantiles(held_out, "score", 0.5)
    held_out = held_out.withColumn("excess", _excess("perplexity", median))
    limit = slack * _quantiles(held_out, "excess", high)

    scored, perplexity = score(documents)
    scratch.drop("model", "held-out")
    accepted = free_name(scored, "accepted")
    verdict = _excess(perplexity, median) <= limit
    # A language with too few held-out documents has no limit.
    verdict = F.when(F.col(perplexity).isNull(), False).otherwise(F.coalesce(verdict, F.lit(True)))
    return scored.withColumn(accepted, verdict), perplexity, accepted


def classify(documents: DataFrame, trusted: DataFrame, key: str = "doc_id", order: int = 5,
             high: float = 0.99, slack: float = 2.0,
             shard_rows: int = kneser_ney.SHARD_ROWS) -> DataFrame:
    """Every document's id, language, perplexity and whether its quality is accepted.

    ``trusted`` lists the ids of documents known to be good.  An interpolated
    modified Kneser-Ney model of their character n-grams is trained on nine
    tenths of them.  The other tenth shows how perplexing good text is that the
    model hasn't seen.  A document is accepted up to a limit for its language:
    its log-perplexity may exceed the held-out median by up to ``slack`` times
    what the held-out quantile ``high`` exceeds it by.

    Each language is judged by its own trusted documents only; documents
    without a language count as one more.  Where they are few, more than a tenth is
    held out, so that LEAST_HELD_OUT documents set the limit.  A language with
    less than twice as many trusted documents can't be judged: all its texts are accepted.

    A null or empty text has no perplexity and isn't accepted.
    """
    scored, perplexity, accepted = _classified(documents, trusted, key, order, high, slack, shard_rows)
    return scored.select(key, "lang", F.col(perplexity).alias("perplexity"),
                         F.col(accepted).alias("accepted"))


def keep_good(documents: DataFrame, trusted: DataFrame, key: str = "doc_id", order: int = 5,
              high: float = 0.99, slack: float = 2.0,
              shard_rows: int = kneser_ney.SHARD_ROWS) -> DataFrame:
    """The documents that :func:`classify` accepts, with the columns they came with."""
    scored, _, accepted = _classified(documents, trusted, key, order, high, slack, shard_rows)
    return scored.filter(accepted).select(documents.columns)
