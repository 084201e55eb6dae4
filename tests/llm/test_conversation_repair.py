import hashlib
import itertools
import random
import re

import pytest

from playmart.llm import conversation_repair
from playmart.llm.conversation_repair import Edits, Repairs, audit_conversations, before, repair_conversations


def cheapest(turns):
    """The least (cost, edits) of all ways to edit a few turns, each given as (initial, fault)."""
    found = []

    def go_on(i, cost, edits, said):
        if i == len(turns):
            for more in range(3):
                for last in itertools.product("ua", repeat=more):
                    if re.fullmatch("(s?(ua)+)?", said + "".join(last)):
                        found.append((cost + 3 * more, edits + "I" * more))
            return
        initial, fault = turns[i]
        extra = 3 if fault == "truncated" else 0
        for more in range(3):
            for new in itertools.product("ua", repeat=more):
                c, e, s = cost + 3 * more, edits + "I" * more, said + "".join(new)
                go_on(i + 1, c + 4, e + "D", s)
                if fault in (None, "truncated"):
                    go_on(i + 1, c + extra, e + "K", s + initial)
                    go_on(i + 1, c + 3 + extra, e + "R", s + "u")
                    go_on(i + 1, c + 3 + extra, e + "R", s + "a")

    go_on(0, 0, "", "")
    return min(found)


def repair(turns, settle=()):
    repairs, edits = Repairs(), ""
    for i, turn in enumerate(turns):
        repairs.add(*turn)
        if i in settle:
            edits += repairs.settled()
    best = [r for r in (repairs.best[0], repairs.best[3]) if r]
    return min(cost for cost, _ in best), edits + repairs.finish()


def test_repairs_equal_the_least_of_all_edits():
    r = random.Random(3)
    for _ in range(60):
        turns = [(r.choice("suuaax"), r.choice([None, None, None, "truncated", "blank", "duplicate"])) for _ in range(r.randrange(4))]
        assert repair(turns) == cheapest(turns), turns


def plain(turns):
    """The same search with plain strings, for long conversations."""
    infinite = (10**9, "")
    best = {"": (0, "")}

    def insert(best):
        for ends in ("", "s", "a"), ("u",):
            for end in ends:
                if end in best:
                    cost, edits = best[end]
                    new = "a" if end == "u" else "u"
                    best[new] = min(best.get(new, infinite), (cost + 3, edits + "I"))
        return best

    insert(best)
    for initial, fault in turns:
        new = {}
        for end, (cost, edits) in best.items():
            options = [(end, cost + 4, "D")]
            if fault in (None, "truncated"):
                extra, said = 3 * (fault == "truncated"), "a" if end == "u" else "u"
                options.append((said, cost + 3 + extra, "R"))
                if initial == said or (initial == "s" and not end):
                    options.append((initial, cost + extra, "K"))
            for state, c, edit in options:
                new[state] = min(new.get(state, infinite), (c, edits + edit))
        best = insert(new)
    return min(best.get("", infinite), best["a"])


@pytest.mark.parametrize("modulus", [conversation_repair._MODULUS, 3])
def test_long_conversations_and_equal_hashes(monkeypatch, modulus):
    monkeypatch.setattr(conversation_repair, "_MODULUS", modulus)
    r = random.Random(modulus)
    for alphabet in ("suaux", "u", "uua", "ua", "a"):
        turns = [(r.choice(alphabet), r.choice([None] * 6 + ["truncated", "blank"])) for _ in range(300)]
        assert repair(turns) == plain(turns)
        assert repair(turns, settle=range(0, 300, 7)) == plain(turns)


def test_settled_edits_are_forgotten():
    repairs = Repairs()
    for i in range(2000):
        repairs.add("ua"[i % 2], None)
        if i % 50 == 49:
            repairs.settled()
            assert max(edits.length for _, edits in filter(None, repairs.best)) < 10


def test_order_of_edit_strings():
    texts = ["", "D", "DI", "DIK", "DK", "K", "KKKD", "KKKR", "KKKRI"]
    root, nodes = Edits(), []
    for text in texts:
        node = root
        for edit in text:
            node = node.then(edit)
        nodes.append(node)
    for (i, a), (j, b) in itertools.product(enumerate(nodes), repeat=2):
        assert before(a, b) == (i < j)


# Made-up chat turns, with all that can go wrong.
CHATS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hello."),
    (2, 0, "user", "Why?"), (2, 1, "user", "Why?"), (2, 4, "assistant", "Because \n"), (2, 5, "assistant", " \t"),
    (3, None, "user", "No number."), (3, None, "user", "No number."), (3, 7, None, "Whose turn?"),
    (4, 0, "assistant", None), (4, 1, "user", ""),
    (None, 0, "user", "No conversation."),
]


def test_edits_and_audits(spark):
    schema = "conv_id long, turn long, role string, text string"
    frame = spark.createDataFrame(CHATS, schema).selectExpr("*", "'x' as key", "0 as place", "'y' as edit")
    edits = {}
    for row in repair_conversations(frame).collect():
        assert row.place == len(edits.setdefault(row.conv_id, []))
        edits[row.conv_id].append((row.edit, row.fault, row.role, row.text))
    assert [e[0] for e in edits[1]] == ["K", "K", "K"]
    assert edits[2] == [
        ("K", None, "user", "Why?"), ("D", "duplicate", "user", "Why?"),
        ("K", "truncated", "assistant", "Because \n"), ("D", "blank", "assistant", " \t"),
    ]
    assert [(e, role) for e, _, role, _ in edits[3]] == [("K", "user"), ("D", "user"), ("R", "assistant")]
    assert [e[0] for e in edits[4]] == ["D", "D"]
    assert edits[None] == [("K", None, "user", "No conversation."), ("I", None, "assistant", "")]
    audits = {row.conv_id: row for row in audit_conversations(frame).collect()}
    assert audits[2][1:-1] == (2, 1, 1, 1, 2, 11, "KDKD")
    assert audits[2].repaired_sha256 == hashlib.sha256(b"user:Why?\nassistant:Because \n").hexdigest()
    assert (audits[3].gaps, audits[3].illegal, audits[3].cost) == (0, 2, 7)
    assert audits[4].audit == "DD" and audits[4].repaired_sha256 == hashlib.sha256(b"").hexdigest()
    empty = spark.createDataFrame([], schema)
    assert repair_conversations(empty).count() == 0 and audit_conversations(empty).count() == 0


def test_conversations_longer_than_a_batch(spark):
    r = random.Random(8)
    rows = [(i % 3, i, r.choice(["user", "user", "assistant"]), f"Turn {i}.") for i in range(9000)]
    found = {row.conv_id: row for row in audit_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    for conversation in range(3):
        turns = [(role[0], None) for key, _, role, _ in rows if key == conversation]
        assert (found[conversation].cost, found[conversation].audit) == plain(turns)
