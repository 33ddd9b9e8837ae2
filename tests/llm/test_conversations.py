"""Conversation repair against a search over all repairs."""

from __future__ import annotations

import heapq
import random
import re

import pytest

from surveylens.llm import conversations

SOUND = re.compile(r"(s?(ua)+)?\Z")
SCHEMA = "conv_id long, turn long, role string, text string, id int, cost string, turns int"


def faults(turns):
    """(role initial, fault) of each (role, text), by the definition."""
    seen, out = set(), []
    for role, text in turns:
        words = re.sub(r"[\x20\x09-\x0D]+", "", text or "")
        fault = "blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else None
        seen.add((role, text))
        out.append(((role or " ")[0], fault))
    return out


def cheapest(judged):
    """Cost and letters of the best repair, by uniform-cost search over all edit sequences."""
    queue = [(0, "", 0, "")]
    while True:
        cost, letters, at, roles = heapq.heappop(queue)
        if at == len(judged) and SOUND.match(roles):
            return cost, letters
        steps = [(2, "I", at, role) for role in "ua"]
        if at < len(judged):
            initial, fault = judged[at]
            steps.append((3, "D", at + 1, ""))
            if fault not in ("blank", "duplicate"):
                more = fault == "truncated"
                steps += [(more, "K", at + 1, initial)] + [(2 + more, "R", at + 1, role) for role in "ua"]
        for price, letter, to, role in steps:
            # What cannot be the beginning of a sound conversation is given up.
            if re.match(r"s?(ua)*u?\Z", roles + role):
                heapq.heappush(queue, (cost + price, letters + letter, to, roles + role))


# Made-up turns: sound, blank, cut short, with unknown or missing roles.
ROLES = ["user", "assistant", "system", "tool", None]
TEXTS = ["Yes.", "No! \n", "Why?", "cut off", "", " \t", None, "Yes", "Ok.)"]


@pytest.fixture(scope="module")
def made_up():
    rng = random.Random(8)
    talks = {i: [(rng.choice(ROLES), rng.choice(TEXTS)) for _ in range(rng.randrange(1, 7))] for i in range(300)}
    talks[300] = [("system", "Be kind."), ("user", "Hi!"), ("assistant", "Hello.")]
    talks[301] = talks[300] * 2
    return talks


@pytest.fixture(scope="module")
def repaired(spark, made_up):
    rows = [(i, n, role, text, 1, "c", 2) for i, turns in made_up.items() for n, (role, text) in enumerate(turns)]
    return {r["conv_id"]: r for r in conversations.repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()}


def test_repairs_are_the_cheapest(made_up, repaired):
    assert set(repaired) == set(made_up)
    for i, turns in made_up.items():
        judged, row = faults(turns), repaired[i]
        assert (row["cost"], row["audit"]) == cheapest(judged), turns
        assert [row[f] for f in ("blank", "duplicate", "truncated")] == [sum(f == x for _, f in judged) for x in ("blank", "duplicate", "truncated")]
        pairs = [a[0] + b[0] for a, b in zip(judged, judged[1:])]
        assert row["illegal"] == sum(p not in ("su", "ua", "au") for p in pairs)


def test_repaired_turns_follow_the_edits(made_up, repaired):
    for i, turns in made_up.items():
        said, left = [], iter(turns)
        for letter in repaired[i]["audit"]:
            role, text = (None, "") if letter == "I" else next(left)
            if letter != "D":
                due = "assistant" if said and said[-1][0] == "user" else "user"
                said.append((role if letter == "K" else due, text))
        assert [tuple(t) for t in repaired[i]["repaired"]] == said
        assert SOUND.match("".join(role[0] for role, _ in said))


def test_endings_are_shared_and_long_conversations_work(monkeypatch):
    built = []
    real = conversations.before
    monkeypatch.setattr(conversations, "before", lambda letter, following: built.append(letter) or real(letter, following))
    endings = conversations.Endings()
    for signature in sorted(["ua", "uaua", "suaua", "Uaua", "xuaua"], key=lambda s: s[::-1]):
        endings.node(signature)
    assert len(built) == 4 + 3
    long = "ua" * 50_000
    assert endings.node(long).cost[conversations.START] == 0
    assert len(conversations.edits(endings.node("x" + long))) == 100_001


def test_gaps_missing_numbers_and_empty_tables(spark):
    # Made-up turns: one without a number, one repeated, and a conversation without an id.
    rows = [(1, None, "user", "A."), (1, 7, "assistant", "B."), (1, 3, "user", "C."), (1, 3, "user", "C."), (2, None, "user", "D."),
            (None, 0, "user", "E."), (None, 5, "assistant", "F.")]
    table = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    got = {r["conv_id"]: r for r in conversations.repair_conversations(table).collect()}
    assert {k: (r["gaps"], r["duplicate"], r["cost"], r["audit"]) for k, r in got.items()} == {
        1: (3, 1, 5, "KIKDK"), 2: (0, 0, 2, "KI"), None: (4, 0, 0, "KK")}
    assert conversations.repair_conversations(table.limit(0)).count() == 0
