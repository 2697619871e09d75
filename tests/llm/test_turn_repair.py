"""Conversation repair against all possible edits of short conversations. All turns are made up for the tests."""

import random
import re
from itertools import product

import pytest

from tidecast.llm.turn_repair import Costs, apply_edits, cheapest_edits, first_faults, repair_conversations, repair_turns

SOUND = re.compile(r"(s?(ua)+)?")


def brute_force(initials, cut, gone, limit):
    """The cheapest sound repair over all audits with at most two inserted turns in a row."""
    best = (limit, "")
    inserts = ["", "u", "a", "ua", "au"]
    choices = []
    for initial, truncated, must_go in zip(initials, cut, gone):
        options = [("D", "", 2)]
        if must_go == "0":
            extra = 5 * (truncated == "1")
            options += [("K", initial, extra), ("R", "u", 1 + extra), ("R", "a", 1 + extra)]
        choices.append(options)
    found = []
    for edits in product(*choices):
        price = sum(edit[2] for edit in edits)
        if price > best[0]:
            continue
        for added in product(inserts, repeat=len(edits) + 1):
            cost = price + 5 * sum(map(len, added))
            if cost > best[0]:
                continue
            roles = added[0] + "".join(edit[1] + more for edit, more in zip(edits, added[1:]))
            if SOUND.fullmatch(roles):
                audit = "I" * len(added[0]) + "".join(edit[0] + "I" * len(more) for edit, more in zip(edits, added[1:]))
                best = min(best, (cost, "~"))
                found.append((cost, audit))
    return min(found)


def test_cheapest_edits_against_all_edits():
    rng = random.Random(4)
    for _ in range(300):
        n = rng.randrange(0, 5)
        initials = "".join(rng.choices("suat", weights=(1, 4, 4, 1), k=n))
        cut = "".join(rng.choices("01", weights=(3, 1), k=n))
        gone = "".join("0" if c == "1" else rng.choice("0001") for c in cut)
        assert cheapest_edits(initials, cut, gone) == brute_force(initials, cut, gone, 2 * n), (initials, cut, gone)


def test_expensive_deletion_makes_insertion_worthwhile():
    assert cheapest_edits("uua", "000", "000", Costs(rerole=9, delete=9, insert=1)) == (1, "KIKK")
    assert cheapest_edits("a", "0", "0", Costs(rerole=9, delete=9, insert=1)) == (1, "IK")


def test_long_conversations_stay_sound():
    rng = random.Random(5)
    roles = [rng.choice(["system", "user", "assistant", "tool"]) for _ in range(1500)]
    texts = [rng.choice(["", "Fine.", "cut off"]) + str(k) * (k % 7 > 0) + rng.choice(["", "."]) for k in range(1500)]
    done = repair_turns(roles, texts)
    assert SOUND.fullmatch("".join(role[0] for role in done["roles"]))
    assert len(done["audit"]) - done["audit"].count("I") == 1500
    assert done["blank"] + done["duplicate"] + done["truncated"] == sum(f is not None for f in first_faults(roles, texts))


def test_edits_are_applied_in_order():
    assert apply_edits("DKRKI", ["tool", "user", "user", "user"]) == [
        ("user", 1), ("assistant", 2), ("user", 3), ("assistant", None)]
    assert apply_edits("KRK", ["system", "assistant", "assistant"]) == [("system", 0), ("user", 1), ("assistant", 2)]
    assert apply_edits("", []) == []


def test_repaired_table(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hello."), (1, 2, "assistant", "Hi!"),
        (2, 5, "user", "Why?"), (2, 5, "user", "Why?"), (2, 8, "user", "So."), (2, None, "assistant", " \t"),
        (3, None, None, None),
        (None, 1, "user", "Lost."),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 AS audit", "2 AS said")
    ids = spark.createDataFrame([(1,), (4,), (4,)], "conv_id long")
    found = {r.conv_id: r for r in repair_conversations(turns, ids).collect()}
    assert set(found) == {1, 2, 3, 4, None}

    def facts(key):
        r = found[key]
        return (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit, [tuple(t) for t in r.repaired])

    assert facts(1) == (0, 0, 0, 0, 0, 0, "KKK", [("system", "Be brief."), ("user", "Hello."), ("assistant", "Hi!")])
    assert facts(2) == (2, 1, 1, 0, 2, 5, "DKDR", [("user", "Why?"), ("assistant", "So.")])
    assert facts(3) == (0, 1, 0, 0, 0, 2, "D", [])
    assert facts(4) == (0, 0, 0, 0, 0, 0, "", [])
    assert facts(None)[5:7] == (2, "D")
    assert repair_conversations(turns.limit(0)).count() == 0


@pytest.mark.parametrize("text,fault", [("\x0b \r", "blank"), ("\xa0", "truncated"), ("Yes. ", None), ("No", "truncated")])
def test_faults_of_single_turns(text, fault):
    assert first_faults(["user"], [text]) == [fault]
