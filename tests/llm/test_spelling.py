"""Spelling variants on made-up texts, against a plain comparison of all words."""

import random
from collections import Counter

import pytest

from storepulse.llm import spelling


def plain_variants(counts):
    """Word to (n, n_near, form, form_n, root), comparing every word with every other."""
    found = {}
    for word, n in counts.items():
        near = [other for other in counts if spelling.one_letter_apart(word, other)]
        form = min(near, key=lambda other: (-counts[other], other), default=None)
        form = form if form and counts[form] >= 5 * n else None
        found[word] = (n, len(near), form, counts.get(form))
    def root(word):
        return root(found[word][2]) if found[word][2] else word
    return {word: (*rest, root(word)) for word, rest in found.items()}


def edits(word):
    letters = "abé"
    return ({word[:at] + word[at + 1:] for at in range(len(word))}
            | {word[:at] + c + word[at:] for at in range(len(word) + 1) for c in letters}
            | {word[:at] + c + word[at + 1:] for at in range(len(word)) for c in letters}) - {word}


def test_one_letter_apart():
    assert all(spelling.one_letter_apart("abbaé", other) and spelling.one_letter_apart(other, "abbaé")
               for other in edits("abbaé"))
    for a, b in (("abc", "abc"), ("abc", "acb"), ("abc", "abcde"), ("abc", "xbz"), ("", "ab")):
        assert not spelling.one_letter_apart(a, b)
    assert spelling.one_letter_apart("", "a")


def test_the_search_finds_every_word_one_letter_away():
    picker = random.Random(3)
    words = {"".join(picker.choices("aetzé", k=picker.randint(2, 7))) for _ in range(800)}
    trie = spelling.WordTrie(2)
    for word in words:
        trie.add(word, 1)
    for word in words:
        assert {near for _, near in trie.near(word)} == {
            other for other in words if spelling.one_letter_apart(word, other)}


@pytest.mark.parametrize("most_words", [20_000, 7])
def test_variants_equal_all_pairs(spark, most_words):
    picker = random.Random(8)
    words = ["harbour", "harbours", "harbor", "lantern", "lanter", "entlarn", "Küstenweg", "kustenweg", "short"]
    texts = [" ".join(picker.choices(words, [400, 60, 30, 200, 9, 8, 50, 6, 90], k=50)) for _ in range(60)]
    texts += [None, "", "1 harbour2harbour-HARBOUR", "x" * 40_000, texts[0], texts[0]]
    counts = Counter(run.lower() for text in texts for run in spelling.WORD.findall(text or ""))
    counts = {word: n for word, n in counts.items() if len(word) >= 6 and n >= 5}
    table = spark.createDataFrame([(text, "x", 1) for text in texts], "text string, Word string, n long")
    got = {row.word: (row.n, row.n_near, row.form, row.form_n, row.root)
           for row in spelling.spelling_variants(table, most_words=most_words).collect()}
    assert got == plain_variants(counts)
    assert got["harbor"][2] == "harbour" and got["lanter"][2] == "lantern"


def test_forms_lead_to_the_last_one(spark):
    text = " ".join(["abcdef"] * 5 + ["abcdeg"] * 25 + ["abcdhg"] * 125 + ["abcihg"] * 625 + ["ajcihg"] * 3125)
    got = spelling.spelling_variants(spark.createDataFrame([(text,)], "text string")).collect()
    assert {row.root for row in got} == {"ajcihg"} and len(got) == 5


def test_no_texts(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    got = spelling.spelling_variants(none)
    assert got.columns == ["word", "n", "n_near", "form", "form_n", "root"] and got.count() == 0
