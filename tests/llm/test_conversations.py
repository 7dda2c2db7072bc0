import itertools
import re

from roadedits.llm.conversations import NEXT, apply_repair, cheapest_repair, repair_conversations


def repairs(turns, room):
    """Every repair with at most ``room`` insertions, sound or not: cost, audit and roles."""
    if room:
        yield from ((2 + cost, "I" + rest, new + roles) for cost, rest, roles in repairs(turns, room - 1) for new in "ua")
    if not turns:
        yield 0, "", ""
        return
    role, fault = turns[0]
    more = int(fault == "truncated")
    choices = [("D", 3, "")] + [("K", more, role), ("R", 2 + more, "u"), ("R", 2 + more, "a")] * (fault in ("", "truncated"))
    for letter, cost, new in choices:
        yield from ((cost + c, letter + rest, new + roles) for c, rest, roles in repairs(turns[1:], room))


def test_repairs_equal_brute_force():
    kinds = [("s", ""), ("u", ""), ("a", ""), ("a", "truncated"), ("u", "blank"), ("x", "")]
    for size in range(4):
        for turns in itertools.product(kinds, repeat=size):
            cost, audit, roles = min(r for r in repairs(turns, 3) if re.fullmatch("(s?(ua)+)?", r[2]))
            assert cheapest_repair(turns) == (cost, audit), turns
            after = apply_repair([({"u": "user", "a": "assistant"}.get(role, role), "") for role, _ in turns], audit)
            assert "".join(role[0] for role, _ in after) == roles


def test_long_conversations_take_one_pass():
    turns = (("u", ""), ("u", ""), ("a", "truncated"), ("x", "duplicate")) * 20_000
    cost, audit = cheapest_repair(turns)
    assert len(audit) >= len(turns) and cost == 20_000 * 6
    assert set(NEXT.values()) == {"u", "a"}


def test_conversations_with_odd_rows(spark):
    # all turns are made up for the test
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 4, "assistant", "So."), (1, 4, "assistant", "So."),
            (2, None, "user", "Hello"), (2, 3, "user", "Hi!"), (3, None, None, None), (4, 0, "user", "x" * 100_000 + "."),
            (4, 1, "assistant", "Done. \n"), (None, 1, "assistant", "Lost.")]
    messages = spark.createDataFrame([(*row, 1, "y") for row in rows], "conv_id long, turn int, role string, text string, cost int, turns string")
    got = {row.conv_id: row for row in repair_conversations(messages).collect()}
    counts = {i: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for i, r in got.items()}
    assert counts == {1: (2, 0, 1, 0, 1, 3, "KKKD"), 2: (0, 0, 0, 1, 1, 3, "KR"), 3: (0, 1, 0, 0, 0, 3, "D"), 4: (0, 0, 0, 0, 0, 0, "KK"),
                      None: (0, 0, 0, 0, 0, 2, "IK")}
    assert [tuple(t) for t in got[None].repaired] == [("user", ""), ("assistant", "Lost.")]
    assert [t.role for t in got[2].repaired] == ["user", "assistant"]
    assert repair_conversations(messages.limit(0)).count() == 0
