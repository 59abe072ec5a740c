"""Conversation repair on made-up turns, against a search over all edits."""

import hashlib
import random
from functools import cache

import pytest

from storepulse.llm import conversation_repair

LEGAL = {"": "su", "s": "u", "u": "a", "a": "u"}


def faults_of(turns):
    faults, seen = [], set()
    for _, role, text in turns:
        said = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not said else "duplicate" if (role, text) in seen
                      else "truncated" if said[-1] not in ".!?" else None)
        seen.add((role, text))
    return faults


def cheapest(turns):
    """Cost, letters and turns of the best repair, by trying every edit everywhere."""
    faults = faults_of(turns)

    @cache
    def best(at, last, inserted):
        found = []
        if at == len(turns) and last in ("", "a"):
            found.append((0, "", ()))
        for name in ("user", "assistant"):
            if name[0] in LEGAL[last] and inserted < 3:
                cost, letters, rest = best(at, name[0], inserted + 1)
                found.append((cost + 5, "I" + letters, ((name, ""), *rest)))
        if at < len(turns):
            _, role, text = turns[at]
            cost, letters, rest = best(at + 1, last, 0)
            found.append((cost + 2, "D" + letters, rest))
            if faults[at] not in ("blank", "duplicate"):
                for letter, name, price in (("K", role, 0), ("R", "user", 1), ("R", "assistant", 1)):
                    if name[:1] and name[0] in LEGAL[last]:
                        cost, letters, rest = best(at + 1, name[0], 0)
                        price += 5 * (faults[at] == "truncated")
                        found.append((cost + price, letter + letters, ((name, text), *rest)))
        return min(found, default=(10**9, "", ()))

    return best(0, "", 0)


def made_turns(picker, length):
    texts = ["Yes.", "No!", "Why?", "cut off", " \n", "", "Ä. \t"]
    return [(turn, picker.choice(["user", "assistant", "system", "tool"]),
             picker.choice(texts) if picker.random() < 0.4 else f"Said {picker.random()}.") for turn in range(length)]


@pytest.fixture(scope="module")
def conversations():
    picker = random.Random(6)
    made = {n: made_turns(picker, n % 9 + 1) for n in range(120)}
    made[500] = made_turns(picker, 150)  # more than one block
    return made


@pytest.fixture(scope="module")
def plan(spark, conversations):
    rows = [(n, turn, role, text, "x", 1) for n, turns in conversations.items() for turn, role, text in turns]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, Fault string, at int")
    planned = conversation_repair.plan_repairs(table.repartition(5))
    return spark.createDataFrame(planned.collect(), planned.schema)


def test_repairs_equal_a_search_over_all_edits(plan, conversations):
    got = {row.conv_id: row for row in conversation_repair.repair_report(plan).collect()}
    assert set(got) == set(conversations)
    for n, turns in conversations.items():
        cost, letters, left = cheapest(tuple(turns))
        text = "\n".join(f"{role}:{text}" for role, text in left)
        row, faults = got[n], faults_of(turns)
        assert (row.cost, row.audit) == (cost, letters), turns
        assert row.repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert [row.blank, row.duplicate, row.truncated] == [
            faults.count(fault) for fault in ("blank", "duplicate", "truncated")]
        initials = [role[0] for _, role, _ in turns]
        assert row.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))


def test_repaired_turns_are_those_of_the_report(plan, conversations):
    got = {}
    for row in conversation_repair.repaired_turns(plan).orderBy("conv_id", "at", "no").collect():
        got.setdefault(row.conv_id, []).append((row.role, row.text))
    for n, turns in conversations.items():
        assert tuple(got.get(n, ())) == cheapest(tuple(turns))[2]


def test_missing_values_and_gaps(spark):
    rows = [(1, None, "user", "Hi."), (1, 3, None, "Hello."), (1, 9, "user", None), (1, 3, None, "Hello."),
            (None, 1, "user", "Lost."), (2, None, None, None)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {row.conv_id: row for row in
           conversation_repair.repair_report(conversation_repair.plan_repairs(table)).collect()}
    assert set(got) == {1, 2}
    assert (got[1].gaps, got[1].blank, got[1].duplicate, got[1].audit, got[1].cost) == (5, 1, 1, "KRDD", 5)
    assert (got[2].gaps, got[2].audit, got[2].repaired_sha256) == (0, "D", hashlib.sha256(b"").hexdigest())
    none = conversation_repair.repair_report(conversation_repair.plan_repairs(table.limit(0)))
    assert none.count() == 0 and "audit" in none.columns
