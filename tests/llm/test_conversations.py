"""Conversation repair against a search over all edits. All messages are made up for the tests."""

import hashlib
import heapq
import random
import re

import pytest
from pyspark.sql import functions as F

from starmart.llm import conversations


def cheapest(rows):
    """The cheapest edits by trying them in order of cost, then of their initials."""
    seen, messages = set(), []
    for role, text in rows:
        bare = text.strip(" \t\n\v\f\r")
        messages.append((role, text, "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None))
        seen.add((role, text))
    queue = [(0, "", 0, "", ())]
    done = set()
    while True:
        cost, audit, i, roles, out = heapq.heappop(queue)
        state = (i, roles[-1:], len(roles) > 0)
        if state in done:
            continue
        done.add(state)
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, "\n".join(out), [m[2] for m in messages]
        follow = lambda r: re.fullmatch("s?(ua)*u?", roles + r)
        for role in ("user", "assistant"):
            if follow(role[0]) and len(roles) < 3 * len(rows) + 3:
                heapq.heappush(queue, (cost + 5, audit + "I", i, roles + role[0], (*out, role + ":")))
        if i < len(rows):
            role, text, fault = messages[i]
            heapq.heappush(queue, (cost + 2, audit + "D", i + 1, roles, out))
            if fault not in ("blank", "duplicate"):
                late = 5 * (fault == "truncated")
                if follow(role[:1] or "x"):
                    heapq.heappush(queue, (cost + late, audit + "K", i + 1, roles + role[0], (*out, f"{role}:{text}")))
                for new in ("user", "assistant"):
                    if follow(new[0]):
                        heapq.heappush(queue, (cost + late + 1, audit + "R", i + 1, roles + new[0], (*out, f"{new}:{text}")))


def made(pick, n):
    return [(pick.choice(["user", "assistant", "system", "tool", ""]) if pick.random() < 0.3 else ("user", "assistant")[i % 2],
             pick.choice(["", " \n", "Yes.", "cut off", "No! ", f"Line {i}.", f"Line\n{i}?"])) for i in range(n)]


@pytest.fixture(scope="module")
def talks():
    pick = random.Random(2)
    return [[], [("user", "Hello.")], [("system", "Be kind.")], *[made(pick, pick.randrange(1, 9)) for _ in range(300)], made(pick, 9_000)]


def test_audit_equals_search(spark, talks):
    rows = [(i, turn, role, text, "k") for i, talk in enumerate(talks) for turn, (role, text) in enumerate(talk)]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, at string")
    every = spark.range(len(talks)).toDF("conv_id")
    out = {r["conv_id"]: r for r in conversations.conversation_audit(table, every).collect()}
    assert len(out) == len(talks)
    for i, talk in enumerate(talks):
        cost, audit, text, faults = cheapest(talk)
        pairs = [a[0][:1] + b[0][:1] for a, b in zip(talk, talk[1:])]
        want = [i, 0, *map(faults.count, ("blank", "duplicate", "truncated")), sum(p not in ("su", "ua", "au") for p in pairs), cost, audit]
        assert list(out[i])[:-1] == want
        assert out[i]["repaired_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_nulls_gaps_and_repeated_rows(spark):
    rows = [(1, None, "user", "First."), (1, 2, "assistant", "Second."), (1, 6, None, None), (1, 6, "user", "Third."), (1, 6, "user", "Third."),
            (None, None, "user", "Alone."), (None, 1, "assistant", "Together.")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    out = {r["conv_id"]: tuple(r)[1:-1] for r in conversations.conversation_audit(table, table).collect()}
    assert out == {1: (3, 1, 1, 0, 3, 6, "KKDDD"), None: (0, 0, 0, 0, 0, 0, "KK")}
    left = conversations.repaired_messages(table).where("conv_id = 1").orderBy("at", "part")
    assert [tuple(r)[3:] for r in left.collect()] == [("user", "First."), ("assistant", "Second.")]
    assert conversations.conversation_audit(table.limit(0), table.limit(0)).count() == 0
