"""Row-by-row pure Python reference implementation of conversation repair, used as a test oracle."""

import re
from collections import defaultdict
from hashlib import sha256
from itertools import pairwise


def find_min_cost_repair(messages, faults):
    """Return the cheapest repair as (cost, audit, turns). Only the cheapest candidate per final role can be optimal."""

    def prune(repairs):
        best_by_last_role = {}
        for repair in sorted(repairs):
            role_initials = "".join(role[:1] or "?" for role, _ in repair[2])
            if re.fullmatch("s?(ua)*u?", role_initials):
                best_by_last_role.setdefault(role_initials[-1:], repair)
        return list(best_by_last_role.values())

    def expand_with_insertions(repairs):
        for _ in range(3):
            extended = [
                (c + 2, a + "I", (*t, (role, "")))
                for c, a, t in repairs
                for role in ("user", "assistant")
            ]
            repairs = prune(repairs + extended)
        return repairs

    repairs = [(0, "", ())]
    for (role, text), fault in zip(messages, faults):
        edits = [(3, "D", ())]
        if fault in (None, "truncated"):
            for cost, edit, new_role in (
                (0, "K", role),
                (2, "R", "user"),
                (2, "R", "assistant"),
            ):
                edits.append((cost + bool(fault), edit, ((new_role, text),)))
        prefixes = [
            prefix for repair in repairs for prefix in expand_with_insertions([repair])
        ]
        repairs = prune(
            [
                (c + cost, a + edit, t + turn)
                for c, a, t in prefixes
                for cost, edit, turn in edits
            ]
        )
    candidates = [
        candidate
        for repair in repairs
        for candidate in expand_with_insertions([repair])
    ]
    return min(
        candidate
        for candidate in candidates
        if not candidate[2] or candidate[2][-1][0].startswith("a")
    )


def reference_repair_reports(rows):
    conversations = defaultdict(list)
    for conv_id, turn, *texts in rows:
        conversations[conv_id].append(
            (turn is not None, turn, *(" " if text is None else text for text in texts))
        )
    for conv_id, conv_rows in conversations.items():
        messages = [row[2:] for row in sorted(conv_rows)]
        faults = []
        for index, (role, text) in enumerate(messages):
            last_char = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
            checks = {
                "blank": not last_char,
                "duplicate": (role, text) in messages[:index],
                "truncated": last_char not in ".!?",
            }
            faults.append(
                next((fault for fault, detected in checks.items() if detected), None)
            )
        turn_numbers = {turn for _, turn, *_ in conv_rows} - {None}
        cost, audit, repaired_turns = find_min_cost_repair(messages, faults)
        yield (
            conv_id,
            (
                max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
                if turn_numbers
                else 0
            ),
            *map(faults.count, ("blank", "duplicate", "truncated")),
            sum(
                a[0][:1] + b[0][:1] not in ("su", "ua", "au")
                for a, b in pairwise(messages)
            ),
            cost,
            audit,
            sha256("\n".join(map(":".join, repaired_turns)).encode()).hexdigest(),
        )
