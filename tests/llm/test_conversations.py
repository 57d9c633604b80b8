"""Conversation repair against a search over all edits. All turns are made up for the test, deliberately damaged ones too."""

import random
import re
from collections import defaultdict
from functools import cache

from riverbank.llm.conversations import least_edits, repair_conversations

SPACES = " \t\n\x0b\f\r"


def plain_repair(rows):
    """Report and repaired turns of one conversation, its rows being (turn, role, text)."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))
    seen, faults, initials = set(), [], [r[:1] for _, r, _ in rows]
    for _, role, text in rows:
        bare = text.rstrip(SPACES)
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else "")
        seen.add((role, text))
    after = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}

    @cache
    def best(i, state, inserts=0):
        found = []
        if i == len(rows) and state in ("", "a"):
            found.append((0, "", ()))
        for role in ("user", "assistant") if inserts < 3 else ():
            if (state, role[0]) in after:
                cost, audit, out = best(i, role[0], inserts + 1)
                found.append((5 + cost, "I" + audit, (f"{role}:", *out)))
        if i < len(rows):
            cost, audit, out = best(i + 1, state)
            found.append((2 + cost, "D" + audit, out))
            if faults[i] not in ("blank", "duplicate"):
                stay = 5 * (faults[i] == "truncated")
                for letter, role, price in (("K", rows[i][1], 0), ("R", "user", 1), ("R", "assistant", 1)):
                    if (state, role[:1]) in after:
                        cost, audit, out = best(i + 1, role[0])
                        found.append((stay + price + cost, letter + audit, (f"{role}:{rows[i][2]}", *out)))
        return min(found, default=(10**9, "", ()))

    for i in reversed(range(len(rows))):  # from the end, so that long conversations need no deep recursion
        for state in ("", "s", "u", "a"):
            best(i, state)
    cost, audit, out = best(0, "")
    turns = [t for t, _, _ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    return (gaps, *(faults.count(k) for k in ("blank", "duplicate", "truncated")), illegal, cost, audit), list(out)


def check(spark, conversations):
    rows = [(i, t, r, x, "-") for i, turns in conversations.items() for t, r, x in turns]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, block string")
    report, turns = repair_conversations(spark, frame)
    repaired = defaultdict(list)
    for r in sorted(turns.collect(), key=lambda r: r.place):
        repaired[r.conv_id].append(f"{r.role}:{r.text}")
    found = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for r in report.collect()}
    assert found.keys() == conversations.keys()
    for i, turns in conversations.items():
        assert (found[i], repaired[i]) == plain_repair(turns), i


def test_short_conversations_are_repaired_at_least_cost(spark):
    draw = random.Random(12)
    texts = ["Yes.", "No!", "Well", "", " \n", "What? ", "ok\t", "é…", None]
    roles = ["user", "assistant"] * 4 + ["system", "tool", "", None]
    conversations = {}
    for i in range(400):
        size, odd = draw.randrange(1, 9), draw.random() < 0.3
        turns = [draw.choice([None, 0, 1, 7]) if odd else t for t in range(size)]
        regular = draw.random() < 0.5
        conversations[i] = [(t, roles[k % 2] if regular else draw.choice(roles), f"{k}." if draw.random() < 0.6 else draw.choice(texts)) for k, t in enumerate(turns)]
    check(spark, conversations)


def test_a_conversation_may_span_many_blocks(spark):
    draw = random.Random(2)
    roles, texts = ["user", "assistant", "system"], ["Same.", "", "open", *(f"{i}." for i in range(400))]
    long = [(t // 2 * 2, draw.choice(roles), draw.choice(texts)) for t in range(700)]
    check(spark, {1: [(0, "user", "Hi.")], 2: long, 3: [(0, "assistant", "Hi.")] * 300})


def test_edits_of_a_long_conversation_end_in_a_sound_state():
    edits = least_edits(bytes([3, 5] * 50_000 + [3]))
    assert re.fullmatch("K{100000}D", "".join(e.letters for e in edits))


def test_no_turns(spark):
    report, turns = repair_conversations(spark, spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert report.count() == turns.count() == 0
