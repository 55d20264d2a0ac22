"""Repair of conversations, so that they alternate between user and assistant.

A repaired conversation is empty or an optional system turn followed by pairs of user
and assistant.  Every way to repair is a path through a small graph: one layer per turn,
and in it one node per place in that pattern.  The weight of a path is one integer.  Its
high digits are the cost; below them stands the audit, one octal digit per edit from the
left and zeros to the end, so that the smallest integer is the cheapest repair and, of
equally cheap ones, that with the first audit in alphabetical order.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

#: Edits by their digit in a path's weight; the initials are in alphabetical order.
EDITS = "-DIKR"
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1
#: Initials of the roles that may come next at each place, and the place after them.
#: 0: nothing yet, 1: after the system turn, 2: after a user, 3: after an assistant.
NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
ENDS = (0, 3)
ROLES = {"u": "user", "a": "assistant"}


def turn_faults(turns: list[tuple[str, str]]) -> list[str]:
    """First fault of every (role, text): blank, duplicate (of any earlier turn), truncated or none."""
    seen, found = set(), []
    for turn in turns:
        text = turn[1]
        end = text.rstrip("\x20\t\n\x0b\x0c\r")
        found.append(
            "blank" if not end else "duplicate" if turn in seen
            else "truncated" if end[-1] not in ".!?" else ""
        )
        seen.add(turn)
    return found


def cheapest_repair(roles: str, faults: list[str]) -> tuple[int, str]:
    """Cost and audit of the best repair of turns with these role initials and faults."""
    # at most three insertions can stand before each turn and after the last
    width = 3 * (4 * len(roles) + 3)
    audit = (1 << width) - 1
    edit = lambda letter, cost, rest: (
        ((rest >> width) + cost) << width | EDITS.index(letter) << (width - 3) | (rest & audit) >> 3
    )
    worst = 1 << (width + 64)

    def with_insertions(places: list[int]) -> list[int]:
        for _ in range(3):
            places = [
                min(own, *(edit("I", INSERT, places[after]) for role, after in NEXT[at].items() if role in ROLES))
                for at, own in enumerate(places)
            ]
        return places

    places = with_insertions([0 if at in ENDS else worst for at in range(len(NEXT))])
    for role, fault in zip(reversed(roles), reversed(faults)):
        cut, ways = TRUNCATED * (fault == "truncated"), []
        for at in range(len(NEXT)):
            own = [edit("D", DELETE, places[at])]
            if fault not in ("blank", "duplicate"):
                own += [edit("R", REROLE + cut, places[after]) for to, after in NEXT[at].items() if to in ROLES]
                own += [edit("K", KEEP + cut, places[NEXT[at][role]])] if role in NEXT[at] else []
            ways.append(min(own))
        places = with_insertions(ways)
    best = places[0]
    digits = f"{best & audit:0{width // 3}o}".rstrip("0")
    return best >> width, "".join(EDITS[int(d)] for d in digits)


def repaired_turns(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The turns after the edits of ``audit``."""
    left, at, done = iter(turns), 0, []
    for letter in audit:
        role, text = ("", "") if letter == "I" else next(left)
        if letter == "D":
            continue
        if letter != "K":
            role = ROLES[next(r for r in NEXT[at] if r in ROLES)]
        at = NEXT[at][role[0]]
        done.append((role, text))
    return done


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conv_id of ``turns`` (conv_id, turn, role, text) with its faults and repair.

    Turns are taken by number, NULL first, equal numbers by role and text.  ``gaps``
    counts the numbers missing between the first and the last; ``blank``, ``duplicate``
    and ``truncated`` count turns by their first fault, ``illegal`` the neighbours whose
    roles may not follow each other.  ``cost`` and ``audit`` are those of the cheapest
    repair: Keep costs 0, Rerole 2, Insert (an empty turn) 2 and Delete 3, which blank
    and repeated turns need; a truncated turn that stays costs 1 more.  ``repaired``
    holds the resulting (role, text).  A NULL role or text counts as empty; an empty
    table gives no rows.  A conversation, like a text, is worked on as a whole.
    """
    shape = turns.select(
        "conv_id", *(F.lit(0).cast("long").alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
        F.lit("").alias("audit"), F.array().cast("array<struct<role:string,text:string>>").alias("repaired"),
    ).schema
    follows = {"su", "ua", "au"}

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conversation in batch.column("turns"):
                held = [(t["turn"], t["role"] or "", t["text"] or "") for t in conversation.as_py()]
                held.sort(key=lambda t: (t[0] is not None, t[0] or 0, *t[1:]))
                numbers = {t[0] for t in held if t[0] is not None}
                own = [t[1:] for t in held]
                roles, faults = "".join(r[:1] or "-" for r, _ in own), turn_faults(own)
                cost, audit = cheapest_repair(roles, faults)
                rows.append({
                    "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
                    **{fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")},
                    "illegal": sum(a + b not in follows for a, b in zip(roles, roles[1:])),
                    "cost": cost, "audit": audit,
                    "repaired": [{"role": r, "text": t} for r, t in repaired_turns(own, audit)],
                })
            made = pa.RecordBatch.from_pylist(rows, schema)
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *made.columns], ["conv_id", *made.schema.names])

    turn = pa.struct([("role", pa.string()), ("text", pa.string())])
    schema = pa.schema([*((c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string()), ("repaired", pa.list_(turn))])
    return turns.groupBy("conv_id").agg(F.collect_list(F.struct("turn", "role", "text")).alias("turns")).mapInArrow(repair, shape)
