"""Conversation repair against a search through all edits.  All chat turns are made up for these tests."""

import hashlib
import heapq
import random
import re

from mirrortrade.llm.conversations import cheapest_edits, repair, summarise

SCHEMA = "conv_id long, turn long, role string, text string, step string, edit string"
VALID = re.compile(r"(s?(ua)+)?\Z")


def _all_edits(turns):
    """The cheapest edits, first in ASCII order, from a queue of partial answers."""
    queue = [(0, "", 0, "")]
    while queue:
        cost, edits, at, roles = heapq.heappop(queue)
        if at == len(turns) and VALID.match(roles):
            return edits, cost
        due = "a" if roles.endswith("u") else "u"
        steps = [(5, "I", 0, due)] if len(edits) < 2 * len(turns) + 2 else []
        if at < len(turns):
            initial, fault = turns[at]
            steps.append((2, "D", 1, ""))
            if fault not in ("blank", "duplicate"):
                extra = 5 if fault == "truncated" else 0
                steps += [(extra, "K", 1, initial), (1 + extra, "R", 1, "u"), (1 + extra, "R", 1, "a")]
        for price, edit, used, role in steps:
            if re.match(r"s?(ua)*u?\Z", roles + role):
                heapq.heappush(queue, (cost + price, edits + edit, at + used, roles + role))


def test_edits_are_the_cheapest_and_first_in_order():
    rng = random.Random(3)
    for _ in range(400):
        turns = tuple((rng.choice("suuaa "), rng.choice([None, None, None, "blank", "duplicate", "truncated"])) for _ in range(rng.randrange(0, 7)))
        assert cheapest_edits(turns) == _all_edits(turns)[0], turns


def test_long_conversations():
    rng = random.Random(5)
    turns = tuple((rng.choice("ua"), rng.choice([None] * 6 + ["truncated", "blank"])) for _ in range(2_000))
    assert cheapest_edits(turns).count("I") == 0
    assert cheapest_edits((("u", None),) * 20_000) == "KR" * 10_000


def test_repaired_turns_faults_and_digest(spark):
    rows = [
        (1, 2, "assistant", "Hello.", "x", "x"), (1, 1, "user", "Hi!", "x", "x"), (1, 2, "assistant", "Hello.", "x", "x"), (1, 5, "user", "Bye", "x", "x"),
        (2, 1, None, None, "x", "x"), (None, None, "system", "Be kind.", "x", "x"), (None, 1, "user", "Why?  \n", "x", "x"), (3, 1, "assistant", "long " * 200_000 + ".", "x", "x"),
        (3, 2, "assistant", "Yes.", "x", "x"),
    ]
    repaired = repair(spark.createDataFrame(rows, SCHEMA))
    got = {r.conv_id: r for r in summarise(repaired).collect()}
    assert (got[1].audit, got[1].cost, got[1].gaps, got[1].duplicate, got[1].truncated, got[1].illegal) == ("KKDD", 4, 2, 1, 1, 1)
    assert got[1].repaired_sha256 == hashlib.sha256(b"user:Hi!\nassistant:Hello.").hexdigest()
    assert (got[2].audit, got[2].blank, got[2].repaired_sha256) == ("D", 1, hashlib.sha256(b"").hexdigest())
    assert got[None].audit == "RR" and got[3].audit == "RK"
    kept = [(r.role, r.old_role, len(r.text)) for r in repaired.where("conv_id = 3 AND edit <> 'D'").orderBy("step").collect()]
    assert kept == [("user", "assistant", 1_000_001), ("assistant", "assistant", 4)]


def test_no_conversations(spark):
    assert summarise(repair(spark.createDataFrame([], SCHEMA))).count() == 0
