"""Expected severity of toxic text by ordinal regression on the words it holds."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.columns import column_function
from storepulse.llm.decontaminate import words_of

#: Graded documents that the model is fitted on at most.
SAMPLE_ROWS = 20_000

#: A word must occur in this many documents of the sample to be a feature.
LEAST_DOCUMENTS = 5

#: And its documents' share of grades above 0 must differ from the whole sample's by this
#: many standard deviations; other words would add noise only.
LEAST_DEVIATIONS = 4


@dataclass(frozen=True)
class SeverityModel:
    """Word weights shared by all thresholds, and the ordered thresholds between the grades."""

    weights: dict[str, float]
    thresholds: tuple[float, ...]

    def severity(self, text: str | None) -> float:
        """The expected grade: the sum of the chances that each threshold is passed."""
        weight = self.weights.get
        score = sum(weight(word, 0.0) for word in distinct_words(text))
        return float(sum(1 / (1 + np.exp(np.clip(limit - score, -500, 500)))
                         for limit in self.thresholds))


def distinct_words(text: str | None) -> list[str]:
    """The lower-cased words of a text, each once."""
    return [word.decode() for word in set(words_of(text))]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -500, 500)))


def fit(words: pa.ListArray, grades: np.ndarray, steps: int = 300, rate: float = 0.05,
        penalty: float = 1e-4) -> SeverityModel:
    """Fit a cumulative-link model with a logistic link by adaptive gradient steps.

    ``words`` has each document's distinct words and ``grades`` its grade,
    counted from 0.
    """
    coded = pc.dictionary_encode(words.flatten())
    codes, names = coded.indices.to_numpy(zero_copy_only=False), coded.dictionary.to_pylist()
    documents = pc.list_parent_indices(words).to_numpy(zero_copy_only=False)
    count = np.bincount(codes, minlength=len(names))
    share = (grades > 0).mean()
    surplus = np.bincount(codes, (grades > 0)[documents], len(names)) - share * count
    common = (count >= LEAST_DOCUMENTS) & (
        np.abs(surplus) > LEAST_DEVIATIONS * np.sqrt(count * share * (1 - share)))
    number = np.cumsum(common) - 1
    chosen = common[codes]
    codes, documents = number[codes[chosen]], documents[chosen]
    weights = np.zeros(int(common.sum()))
    top = int(grades.max(initial=0))
    if not top:
        return SeverityModel({}, ())
    passed = np.array([(grades >= k).mean() for k in range(1, top + 1)]).clip(1e-6, 1 - 1e-6)
    first = -np.log(passed / (1 - passed))  # the best thresholds without any features
    start, gaps = first[0], np.log(np.maximum(np.diff(first), 1e-3))
    parameters = np.concatenate([weights, [start], gaps])
    mean, squares = np.zeros(len(parameters)), np.zeros(len(parameters))
    for step in range(1, steps + 1):
        weights, start, gaps = np.split(parameters, [len(weights), len(weights) + 1])
        limits = np.concatenate([[-np.inf], start + np.concatenate([[0], np.cumsum(np.exp(gaps))]), [np.inf]])
        score = np.bincount(documents, weights[codes], len(grades))
        lower, upper = _sigmoid(limits[grades] - score), _sigmoid(limits[grades + 1] - score)
        chance = np.maximum(upper - lower, 1e-12)
        by_score = upper + lower - 1
        by_limit = (np.bincount(grades + 1, upper * (1 - upper) / chance, top + 2)
                    - np.bincount(grades, lower * (1 - lower) / chance, top + 2))[1:-1]
        later = np.cumsum(by_limit[::-1])[::-1]
        gradient = np.concatenate([
            np.bincount(codes, by_score[documents], len(weights)) / len(grades) - penalty * weights,
            later[:1] / len(grades), later[1:] * np.exp(gaps) / len(grades)])
        mean = 0.9 * mean + 0.1 * gradient
        squares = 0.99 * squares + 0.01 * gradient ** 2
        parameters = parameters + rate * (mean / (1 - 0.9 ** step)) / (
            np.sqrt(squares / (1 - 0.99 ** step)) + 1e-6)
    weights, start, gaps = np.split(parameters, [len(weights), len(weights) + 1])
    limits = start + np.concatenate([[0], np.cumsum(np.exp(gaps))])
    kept = [name for name, is_common in zip(names, common) if is_common]
    return SeverityModel(dict(zip(kept, weights.tolist())), tuple(limits.tolist()))


def train(documents: DataFrame, grades: DataFrame, key: str = "doc_id",
          sample_rows: int = SAMPLE_ROWS) -> SeverityModel:
    """Fit the model on a random sample of at most ``sample_rows`` graded documents.

    ``grades`` has the key and a whole-number grade from 0 up.  Rows without
    either are left out.  Where documents or grades share a key, each pair of them
    counts, so repeated keys enlarge the sample.  Without graded documents, every severity is 0.
    """
    sample = (grades.select(key, F.col("grade").cast("int").alias("grade")).dropna()
              .orderBy(F.xxhash64(key), "grade").limit(sample_rows))
    split = column_function(lambda texts: [distinct_words(text) for text in texts],
                            pa.list_(pa.string()), "array<string>")
    rows = (documents.select(key, "text").join(F.broadcast(sample), key)
            .select(split("text").alias("words"), "grade").toArrow().combine_chunks())
    if not len(rows):
        return SeverityModel({}, ())
    return fit(rows["words"].combine_chunks(), rows["grade"].to_numpy())


def score(documents: DataFrame, model: SeverityModel, key: str = "doc_id") -> DataFrame:
    """Every document's key, severity and whether the severity reaches one half.

    The model has a bounded size and is broadcast.  A null text counts as empty.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    severity = column_function(lambda texts: [shared.value.severity(text) for text in texts],
                               pa.float64(), "double")
    return (documents.select(key, severity("text").alias("severity"))
            .withColumn("toxic", F.col("severity") >= 0.5))
