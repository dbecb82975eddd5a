"""Pure Python reference implementation of conversation repair for tests, independent of the parser."""

from hashlib import sha256
from itertools import pairwise

Message = tuple[int | None, str, str]

# Maps each role initial to the initials that may precede it; the empty string marks the start of a conversation.
ALLOWED_PREVIOUS_ROLES = {"s": [""], "u": ["", "s", "a"], "a": ["u"]}


def find_violations(messages: list[Message]) -> list[str]:
    seen, violations = set(), []
    for _, role, text in messages:
        stripped = text.strip(" \t\n\v\f\r")
        violations.append(
            "b"
            if not stripped
            else "d" if (role, text) in seen else "-" if stripped[-1] in ".!?" else "t"
        )
        seen.add((role, text))
    return violations


def find_min_cost_repair(messages: list[Message]) -> tuple[int, str, tuple[str, ...]]:
    """Return the minimum cost, audit string and repaired lines, using backward dynamic programming on the previous role."""

    def apply_insertions(best: dict) -> dict:
        for prev_role, role in [
            ("u", "assistant"),
            ("a", "user"),
            ("u", "assistant"),
            ("s", "user"),
            ("", "user"),
        ]:
            if role[0] in best:
                cost, audit, lines = best[role[0]]
                candidate = cost + 3, "I" + audit, (f"{role}:", *lines)
                best[prev_role] = min(candidate, best.get(prev_role, candidate))
        return best

    suffix_repairs = apply_insertions({"": (0, "", ()), "a": (0, "", ())})
    for (_, role, text), violation in reversed(
        list(zip(messages, find_violations(messages)))
    ):
        edits = (
            []
            if violation in "bd"
            else [("K", 0, role), ("R", 3, "user"), ("R", 3, "assistant")]
        )
        best = {
            prev_role: (cost + 4, "D" + audit, lines)
            for prev_role, (cost, audit, lines) in suffix_repairs.items()
        }
        for edit, edit_cost, new_role in edits:
            for prev_role in ALLOWED_PREVIOUS_ROLES.get(new_role[:1], []):
                cost, audit, lines = suffix_repairs[new_role[0]]
                candidate = (
                    cost + edit_cost + 3 * (violation == "t"),
                    edit + audit,
                    (f"{new_role}:{text}", *lines),
                )
                best[prev_role] = min(best[prev_role], candidate)
        suffix_repairs = apply_insertions(best)
    return suffix_repairs[""]


def build_reference_report(rows: list[tuple]) -> dict:
    """Compute each conversation's metrics, audit string and digest from (conv_id, turn, role, text) rows."""
    conversations, report = {}, {}
    for conv_id, turn, *fields in rows:
        conversations.setdefault(conv_id, []).append(
            (turn, *(" " if value is None else value for value in fields))
        )
    for conv_id, messages in conversations.items():
        messages.sort(
            key=lambda msg: (
                msg[0] is not None,
                msg[0] or 0,
                msg[1].encode(),
                msg[2].encode(),
            )
        )
        turns = {turn for turn, *_ in messages} - {None}
        violations = find_violations(messages)
        missing_turns = max(turns) - min(turns) + 1 - len(turns) if turns else 0
        illegal_transitions = sum(
            prev[1][:1] + curr[1][:1] not in ("su", "ua", "au")
            for prev, curr in pairwise(messages)
        )
        cost, audit, lines = find_min_cost_repair(messages)
        digest = sha256("\n".join(lines).encode()).hexdigest()
        report[conv_id] = (
            missing_turns,
            *map(violations.count, "bdt"),
            illegal_transitions,
            cost,
            audit,
            digest,
        )
    return report
