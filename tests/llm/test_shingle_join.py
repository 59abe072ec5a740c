"""The similarity join on made-up texts, against a comparison of all pairs."""

import random

import numpy as np
import pytest

from storepulse.llm import shingle_join

WORDS = [f"w{n}" for n in range(400)]


def plain_set(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    return {tuple(words[at:at + 4]) for at in range(max(1, len(words) - 3))} if words else set()


def plain_groups(texts):
    """Size of each text's set and smallest index reachable over links."""
    sets = [plain_set(text) for text in texts]
    group = list(range(len(texts)))
    for a, mine in enumerate(sets):
        for b, other in enumerate(sets[:a]):
            if mine and 100 * len(mine & other) >= 85 * len(mine | other) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if its == high else its for its in group]
    return {at: (len(its), group[at]) for at, its in enumerate(sets)}


def made_texts(seed):
    """Texts and copies of them with some words changed, in chains, of many lengths."""
    picker = random.Random(seed)
    texts = [None, "", " \n ", "one", "One", "one two three", "one two three ", "word " * 5000]
    for length in (5, 9, 20, 60, 150, 400):
        for _ in range(3):
            words = picker.choices(WORDS, k=length)
            for _ in range(9):
                texts.append(" ".join(words))
                for _ in range(picker.randint(0, 1 + length // 60)):
                    words[picker.randrange(length)] = picker.choice(WORDS)
    return texts


@pytest.mark.parametrize("together", [1000, 2])
def test_groups_equal_all_pairs(spark, together):
    texts = made_texts(together)
    table = spark.createDataFrame([(n, text, n, "x") for n, text in enumerate(texts)],
                                  "doc_id long, text string, node long, Owner string").repartition(3)
    got = {row.doc_id: (row.n_shingles, row.component_id)
           for row in shingle_join.similar_documents(table, together=together).collect()}
    assert got == plain_groups(texts)
    assert len({group for _, group in got.values()}) < len(texts) / 2


def test_similar_sets_share_a_signature():
    picker = np.random.default_rng(4)
    for _ in range(1500):
        size = int(picker.integers(1, 500))
        differing = int(picker.integers(0, size * 30 // 185 + 1))
        both = picker.integers(0, 2**63, size, dtype=np.uint64)
        gone = int(picker.integers(0, differing + 1))
        mine = np.unique(both[gone:])
        other = np.unique(np.append(both, picker.integers(0, 2**63, differing - gone, dtype=np.uint64)))
        common = len(np.intersect1d(mine, other))
        if len(mine) and 100 * common >= 85 * (len(mine) + len(other) - common) and common < len(other):
            assert set(shingle_join.signatures(mine, 85)) & set(shingle_join.signatures(other, 85))


def test_similar_sizes_share_a_band():
    bands = shingle_join.size_bands(3000, 85)
    for larger in range(1, 2000):
        smaller = -(-85 * larger // 100)
        assert any(low <= smaller and larger <= high for low, high, _ in bands)


def test_missing_and_repeated_ids(spark):
    long, other = " ".join(WORDS[:50]), " ".join(WORDS[50:100])
    rows = [(None, long), (7, long), (7, other), (3, other + " more"), (9, long), (5, None), (5, "alone here")]
    got = shingle_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((row.doc_id, row.n_shingles, row.component_id) for row in got) == [
        (3, 48, 3), (5, 0, 5), (5, 1, 5), (7, 47, 3), (7, 47, 3), (9, 47, 3)]
    none = spark.createDataFrame([], "doc_id long, text string")
    assert shingle_join.similar_documents(none).count() == 0
