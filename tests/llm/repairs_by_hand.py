"""Slow reference implementation of conversation repair, based on a regex of valid role sequences."""

import heapq
import re
from itertools import pairwise

from oddsmith.llm.turn_edits import EditCosts

LEGAL = re.compile("(s?(ua)+)?")
LEGAL_SO_FAR = re.compile("s?(ua)*u?")


def reference_repair(rows, costs=EditCosts()):
    """Return the counts, audit string and repaired ``(role, text)`` turns for one conversation's ``(turn, role, text)`` rows."""
    rows = [
        (turn, *(" " if value is None else value for value in fields))
        for turn, *fields in rows
    ]
    rows.sort(
        key=lambda row: (
            row[0] is not None,
            row[0] or 0,
            row[1].encode(),
            row[2].encode(),
        )
    )
    messages = [row[1:] for row in rows]
    turn_numbers = {row[0] for row in rows} - {None}
    faults = [_detect_fault(messages, index) for index in range(len(messages))]
    cost, audit, turns = _find_min_cost_repair(messages, faults, costs)
    return {
        "gaps": (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        **{name: faults.count(name) for name in ("blank", "duplicate", "truncated")},
        "illegal": sum(
            a[:1] + b[:1] not in ("su", "ua", "au")
            for (a, _), (b, _) in pairwise(messages)
        ),
        "cost": cost,
        "audit": audit,
        "turns": turns,
    }


def _detect_fault(messages, index):
    stripped = re.sub(r"[\x20\x09-\x0D]", "", messages[index][1])
    if not stripped:
        return "blank"
    return (
        "duplicate"
        if messages[index] in messages[:index]
        else None if stripped[-1] in ".!?" else "truncated"
    )


def _find_min_cost_repair(messages, faults, costs):
    """Find the minimum-cost repair with Dijkstra's algorithm, breaking ties lexicographically by audit string."""
    heap, visited = [(0, "", 0, "", [])], set()
    while True:
        cost, audit, index, role_codes, turns = heapq.heappop(heap)
        if index == len(messages) and LEGAL.fullmatch(role_codes):
            return cost, audit, turns
        if (index, role_codes[-1:]) in visited:
            continue
        visited.add((index, role_codes[-1:]))
        edits = [("I", costs.insert, 0, [(role, "")]) for role in ("user", "assistant")]
        if index < len(messages):
            edits.append(("D", costs.delete, 1, []))
        if index < len(messages) and faults[index] in (None, "truncated"):
            penalty = costs.truncated if faults[index] else 0
            edits.append(("K", penalty, 1, [messages[index]]))
            edits += [
                ("R", costs.rerole + penalty, 1, [(role, messages[index][1])])
                for role in ("user", "assistant")
            ]
        for op, edit_cost, consumed, emitted in edits:
            next_codes = role_codes + "".join(role[:1] or "?" for role, _ in emitted)
            if LEGAL_SO_FAR.fullmatch(next_codes):
                heapq.heappush(
                    heap,
                    (
                        cost + edit_cost,
                        audit + op,
                        index + consumed,
                        next_codes,
                        turns + emitted,
                    ),
                )
