"""Conversation repair against a search of all edit sequences. All turns are made up for the tests."""

import itertools
import random
import re
import time

from threadsense.llm import conversations as cv


def brute_force(turns, limit):
    """The best (cost, letters) among all edit sequences with at most ``limit`` insertions."""
    best = []

    def extend(rest, roles, letters, cost, inserted):
        if not rest and re.fullmatch("(s?(ua)+)?", roles):
            best.append((cost, letters))
        if inserted < limit:
            for role in "ua":
                extend(rest, roles + role, letters + "I", cost + 3, inserted + 1)
        if rest:
            (initial, fault), after = rest[0], rest[1:]
            extend(after, roles, letters + "D", cost + 4, inserted)
            if fault not in ("blank", "duplicate"):
                stays = 3 if fault else 0
                extend(after, roles + initial, letters + "K", cost + stays, inserted)
                for role in "ua":
                    extend(after, roles + role, letters + "R", cost + 3 + stays, inserted)

    extend(turns, "", "", 0, 0)
    return min(best)


def test_cheapest_edits_equal_all_sequences():
    pick = random.Random(3)
    kinds = list(itertools.product("suax", [None, None, None, "blank", "duplicate", "truncated"]))
    for _ in range(150):
        turns = pick.choices(kinds, k=pick.randint(0, 3))
        assert cv.cheapest_edits(turns) == brute_force(turns, 3), turns


def test_long_conversations_end_soon():
    pick = random.Random(4)
    turns = [("ua"[k % 2] if pick.random() > .1 else pick.choice("uasx"), pick.choice([None] * 8 + ["blank", "truncated"])) for k in range(5000)]
    start = time.time()
    cost, letters = cv.cheapest_edits(turns)
    assert time.time() - start < 60 and cost > 0 and len(letters) >= 5000


def test_repair(spark):
    rows = [
        (1, 0, "user", "Hello?"), (1, 1, "assistant", "Yes."), (1, 3, "assistant", "Again."),  # turn 2 is missing
        (2, 0, "system", "Be kind."), (2, 1, "user", "Hi!"), (2, 1, "user", "Hi!"), (2, 2, "assistant", "So I thou"),
        (3, None, None, None), (3, 5, "user", " \n"),
        (None, 0, "user", "Whose?"),
        (4, 0, "tool", "Result."), (4, 1, "assistant", "Fine. \n")]
    df = spark.createDataFrame([(*r, "x", 0) for r in rows], "conv_id long, turn long, role string, text string, turns string, cost int")
    got = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit, [tuple(t) for t in r.repaired])
           for r in cv.repair(df).collect()}
    assert got == {
        1: (1, 0, 0, 0, 1, 3, "KKIK", [("user", "Hello?"), ("assistant", "Yes."), ("user", ""), ("assistant", "Again.")]),
        2: (0, 0, 1, 1, 1, 7, "KKDK", [("system", "Be kind."), ("user", "Hi!"), ("assistant", "So I thou")]),
        3: (0, 2, 0, 0, 1, 8, "DD", []),
        4: (0, 0, 0, 0, 1, 3, "RK", [("user", "Result."), ("assistant", "Fine. \n")])}
    assert cv.repair(df.where("false")).collect() == []
