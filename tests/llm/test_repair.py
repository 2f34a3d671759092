"""Repairing conversations, against a search through all edits."""

import hashlib
import itertools
import random
import re

from skytrace.llm.repair import Repair, plan_repairs, repair_turns, turn_digests

TURNS = "conv_id long, turn long, role string, text string, conversation string"


def all_repairs(turns):
    """Least cost and first audit over every way to edit a few turns (initial, fault)."""
    ways = {("", ""): 0}
    for place in range(len(turns) + 1):
        for _ in range(2):
            for (audit, left), cost in list(ways.items()):
                for role in "ua":
                    key = audit + "I", left + role
                    if re.fullmatch("s?(ua)*u?", key[1]):
                        ways[key] = min(ways.get(key, 99), cost + 3)
        if place < len(turns):
            initial, fault = turns[place]
            after = {}
            for (audit, left), cost in ways.items():
                steps = [("D", "", 4)]
                if fault not in ("blank", "duplicate"):
                    more = 3 * (fault == "truncated")
                    steps += [("K", initial, more), ("R", "u", 3 + more), ("R", "a", 3 + more)]
                for letter, role, price in steps:
                    key = audit + letter, left + role
                    after[key] = min(after.get(key, 99), cost + price)
            ways = after
        ways = {way: cost for way, cost in ways.items() if re.fullmatch("s?(ua)*u?", way[1])}
    return min((cost, audit) for (audit, left), cost in ways.items() if re.fullmatch("(s?(ua)+)?", left))


def test_cheapest_edits_equal_a_full_search():
    draw = random.Random(5)
    cases = [list(c) for n in range(3) for c in itertools.product(itertools.product("suax", (None, "truncated", "blank")), repeat=n)]
    cases += [[(draw.choice("suauax"), draw.choice((None, None, None, "truncated", "blank"))) for _ in range(4)] for _ in range(150)]
    for turns in cases:
        repair = Repair()
        for turn in turns:
            repair.take(*turn)
        assert repair.result() == all_repairs(turns), turns


def test_audits_do_not_depend_on_where_a_window_ends(monkeypatch):
    draw = random.Random(6)
    for n in (64, 65, 128, 300):
        turns = [(draw.choice("suaxx"), draw.choice((None, None, "truncated", "blank"))) for _ in range(n)]
        found = []
        for window in (64, 512):
            monkeypatch.setattr("skytrace.llm.repair.WINDOW", window)
            monkeypatch.setattr("skytrace.llm.repair.PATHS", 3 * window)
            monkeypatch.setattr("skytrace.llm.repair.COST", 3 * window + 2)
            monkeypatch.setattr("skytrace.llm.repair.AUDIT", (1 << 3 * window + 2) - 1)
            repair = Repair()
            for turn in turns:
                repair.take(*turn)
            found.append(repair.result())
        assert found[0] == found[1]


def test_conversations_are_counted_and_repaired(spark):
    # Made-up turns with one fault each; the last column only clashes with a name of the result.
    rows = [(1, 0, "system", "Be kind.", "x"), (1, 1, "user", "Hi!", "x"), (1, 1, "user", "Hi!", "x"), (1, 4, "assistant", "Yes", "x"),
            (2, None, "assistant", "Hello.", "x"), (3, 0, None, None, None), (None, 7, "user", "Long. " * 20000, "x")]
    turns = spark.createDataFrame(rows, TURNS)
    plans = plan_repairs(turns)
    found = {r["conversation"]: tuple(r)[1:] for r in plans.collect()}
    assert found[1] == (2, 0, 1, 1, 1, 7, "KKDK")
    assert found[2] == (0, 0, 0, 0, 0, 3, "IK")
    assert found[3] == (0, 1, 0, 0, 0, 4, "D")
    assert found[None] == (0, 0, 0, 0, 0, 3, "KI")
    repaired = repair_turns(turns, plans)
    told = sorted((r for r in repaired.collect() if r["conversation"]), key=lambda r: r[:2])
    assert [tuple(r)[2:] for r in told] == [("system", "Be kind.", "K"), ("user", "Hi!", "K"), ("assistant", "Yes", "K"),
                                            ("user", "", "I"), ("assistant", "Hello.", "K")]
    digests = {r["conversation"]: r["sha256"] for r in turn_digests(repaired).collect()}
    assert digests[2] == hashlib.sha256(b"user:\nassistant:Hello.").hexdigest()
    assert set(digests) == {1, 2, None}


def test_no_conversations_give_no_repairs(spark):
    turns = spark.createDataFrame([], TURNS)
    plans = plan_repairs(turns)
    assert plans.count() == 0 and turn_digests(repair_turns(turns, plans)).count() == 0
