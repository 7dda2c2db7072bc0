"""Repairs the structure of conversations with the cheapest edits, found by branch and bound.

A sound conversation has an optional system turn, and then user and assistant in
turn, the assistant last.  The search goes depth-first over the edits of each
turn, with a stack of its own.  Lower bounds on the cost of every suffix, found
from the back, order and cut the branches; the best repair so far is the
incumbent; and a table for each turn and last role drops prefixes that are no
better than one seen there.  It ends when no branch can beat the incumbent.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 2, 3, 2, 1
NEVER = 1 << 60
# The role that follows each last one; a conversation may start with a system turn, and ends empty or on an answer.
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
ENDINGS = ("", "a")
ROLES = {"u": "user", "a": "assistant"}
SPACE = " \t\n\v\f\r"
COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
RESULT = ", ".join(f"{name} bigint" for name in COUNTS) + ", audit string, repaired array<struct<role: string, text: string>>"
ARROW_RESULT = pa.schema([*((name, pa.int64()) for name in COUNTS), ("audit", pa.string()),
                          ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])


def _edits(turn: tuple[str, str] | None, last: str) -> Iterator[tuple[str, int, str, bool]]:
    """The edits possible after the role ``last``: (letter, cost, last role after it, whether the turn is used up)."""
    if turn:
        role, fault = turn
        yield "D", DELETE, last, True
        if fault not in ("blank", "duplicate"):
            more = CUT_OFF if fault == "truncated" else 0
            if role == NEXT[last] or (role == "s" and not last):
                yield "K", KEEP + more, role, True
            yield "R", REROLE + more, NEXT[last], True
    yield "I", INSERT, NEXT[last], False


def suffix_bounds(turns: tuple[tuple[str, str], ...]) -> list[dict[str, int]]:
    """The least cost of repairing each suffix, for every role that can stand before it."""
    bounds = [dict.fromkeys(NEXT, NEVER) for _ in range(len(turns) + 1)]
    bounds[-1].update(dict.fromkeys(ENDINGS, 0))
    for i in range(len(turns), -1, -1):
        here = bounds[i]
        for last in NEXT if i < len(turns) else ():
            here[last] = min(cost + bounds[i + 1][role] for _, cost, role, used in _edits(turns[i], last) if used)
        for _ in NEXT:  # insertions lead from role to role without using up a turn
            for last, role in NEXT.items():
                here[last] = min(here[last], INSERT + here[role])
    return bounds


@lru_cache(maxsize=1 << 16)
def cheapest_repair(turns: tuple[tuple[str, str], ...]) -> tuple[int, str]:
    """The least cost, and of all repairs that have it the audit that is first in ASCII order.

    A turn is the initial of its role and its fault.  An audit has a letter
    for each edit: K keep, R give another role, D delete, I insert.
    """
    bounds = suffix_bounds(turns)
    best_cost, best_path = NEVER, None
    seen: list[dict[str, int]] = [{} for _ in bounds]
    stack = [(0, 0, "", None)]
    while stack:
        i, cost, last, path = stack.pop()
        # the bounds are exact, so branches of the least cost come first, and these in ASCII order: one that only
        # equals the cost of the incumbent, or of the prefix seen at this turn and role, has the later audit
        if cost + bounds[i][last] >= best_cost or cost >= seen[i].get(last, NEVER):
            continue
        seen[i][last] = cost
        if i == len(turns) and last in ENDINGS:
            best_cost, best_path = cost, path
            continue
        branches = [(cost + more + bounds[i + used][role], letter, (i + used, cost + more, role, (letter, path)))
                    for letter, more, role, used in _edits(turns[i] if i < len(turns) else None, last)]
        stack += [branch for _, _, branch in sorted(branches, key=lambda b: b[:2], reverse=True)]
    letters = []
    while best_path:
        letter, best_path = best_path
        letters.append(letter)
    return best_cost, "".join(reversed(letters))


def apply_repair(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The turns (role, text) that an audit leads to."""
    out, last, rest = [], "", iter(turns)
    for letter in audit:
        role, text = ("", "") if letter == "I" else next(rest)
        if letter != "D":
            last = role[:1] if letter == "K" else NEXT[last]
            out.append((role if letter == "K" else ROLES[last], text))
    return out


def find_faults(turns: list[tuple[str, str]]) -> list[str]:
    """The first fault of each turn (role, text): blank, duplicate, truncated or none."""
    seen, faults = set(), []
    for turn in turns:
        visible = turn[1].rstrip(SPACE)
        faults.append("blank" if not visible else "duplicate" if turn in seen else "truncated" if visible[-1] not in ".!?" else "")
        seen.add(turn)
    return faults


def repair(numbers: list[int | None], turns: list[tuple[str, str]]) -> dict:
    """What :func:`repair_conversations` returns for one conversation, its turns in order."""
    faults, known = find_faults(turns), {n for n in numbers if n is not None}
    initials = [role[:1] for role, _ in turns]
    cost, audit = cheapest_repair(tuple(zip(initials, faults)))
    return {"gaps": max(known) - min(known) + 1 - len(known) if known else 0,
            **{fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")},
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), "cost": cost, "audit": audit,
            "repaired": [{"role": role, "text": text} for role, text in apply_repair(turns, audit)]}


def repair_conversations(messages: DataFrame) -> DataFrame:
    """Find the faults of each conversation and its cheapest repair.

    ``messages`` has conv_id, turn, role and text.  Returns conv_id, gaps
    (turn numbers missing between the first and the last), blank, duplicate,
    truncated, illegal (neighbours whose roles may not follow each other), cost,
    audit and repaired, the turns (role, text) after the repair.

    Turns are taken by number, NULL first, and those with one number by role,
    then text.  A NULL role or text is one space.  A turn has one fault at most:
    it has no visible character, or repeats role and text of an earlier turn,
    or doesn't end with a full stop, question or exclamation mark.  Rows with a NULL
    conv_id form one conversation.
    """
    turn = F.struct(F.col("turn").cast("long").alias("turn"), *(F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text")))
    whole = messages.select("conv_id", turn.alias("turn")).groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [repair([t["turn"] for t in row], [(t["role"], t["text"]) for t in row]) for row in batch["turns"].to_pylist()]
            results = pa.Table.from_pylist(found, ARROW_RESULT).combine_chunks().to_batches()
            yield from (pa.RecordBatch.from_arrays([batch["conv_id"], *part.columns], ["conv_id", *part.schema.names]) for part in results)

    return whole.mapInArrow(run, f"conv_id {whole.schema['conv_id'].dataType.simpleString()}, {RESULT}")
