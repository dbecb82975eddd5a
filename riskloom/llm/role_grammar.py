"""Minimum-cost repair of message role sequences using generalised LR (GLR) parsing (Tomita, 1985).

The parser explores all edits in parallel: keep a message, change its role, delete it, or insert a missing one.
Stacks are linked nodes that share their tails, forming a graph-structured stack. Stacks with the same top state are
merged, keeping the one with the lowest cost and then the smallest edit script (``audit``). This bounds the number
of stacks and keeps the running time linear in the number of messages.

Merging is exact for grammars that only use left recursion, where the top state determines every valid continuation.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from typing import NamedTuple

# Single-character message defect codes. SOUND means no defect.
SOUND, BLANK, DUPLICATE, TRUNCATED = "-bdt"

# The initial parser state, and a sentinel that stands for any accepting state.
START, ACCEPT = 0, -1

# An optional system message, then alternating user and assistant messages. Terminals are role initials.
CHAT_RULES = {
    "Conversation": ["", "Dialogue"],
    "Dialogue": ["Question a"],
    "Question": ["u", "s u", "Dialogue u"],
}
CHAT_ROLES = ("user", "assistant")


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit, plus a penalty for retaining a truncated message. Keeping a message is otherwise free."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self):
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError("every edit must cost something")


class Stack(NamedTuple):
    """A graph-structured stack node: a parser state and a tail that may be shared with other stacks."""

    state: int
    below: "Stack | tuple[()]" = ()


class ParseState(NamedTuple):
    """A partial parse: its total cost, edit script (``audit``), role initials after editing, and stack."""

    cost: int
    audit: str
    initials: str
    stack: Stack


class _Item(NamedTuple):
    name: str
    body: tuple[str, ...]
    read: int


class RoleGrammar:
    """A grammar over role initials. The first rule is the start symbol; ``roles`` lists the roles edits may assign."""

    def __init__(
        self,
        rules: Mapping[str, Sequence[str]] = CHAT_RULES,
        roles: Sequence[str] = CHAT_ROLES,
        costs: EditCosts = EditCosts(),
    ):
        self.roles = {role[0]: role for role in roles}
        self._costs = costs
        self._goal = next(iter(rules))
        self._rules = {
            name: [tuple(body.split()) for body in bodies]
            for name, bodies in rules.items()
        }
        bodies = [
            body for alternatives in self._rules.values() for body in alternatives
        ]
        if (
            any(self._goal in body or rules.keys() & body[1:] for body in bodies)
            or () not in self._rules[self._goal]
        ):
            raise ValueError(
                "rules may name another only at their start, and the first must allow no message at all"
            )
        self._initials = sorted(
            {symbol for body in bodies for symbol in body} - rules.keys()
        )
        self._build_states()
        self._shifts: dict[tuple[Stack, str], list[Stack]] = {}
        self.stacks = {START: Stack(START)}
        worklist = [Stack(START)]
        for stack in worklist:
            for initial in self._initials:
                self._shifts[stack, initial] = [
                    self._kept(fork, worklist) for fork in self._shift(stack, initial)
                ]

    def _closure(self, items: Iterable[_Item]) -> frozenset[_Item]:
        closure = list(items)
        for _, body, dot in closure:
            if dot < len(body) and body[dot] in self._rules:
                closure += {
                    _Item(body[dot], rhs, 0) for rhs in self._rules[body[dot]]
                }.difference(closure)
        return frozenset(closure)

    def _build_states(self) -> None:
        """Build the LR(0) automaton, leaving conflicts unresolved."""
        states = [
            self._closure(
                _Item(self._goal, body, 0) for body in self._rules[self._goal]
            )
        ]
        self._moves, self._complete = [], []
        for items in states:
            open_items, transitions = [
                item for item in items if item.read < len(item.body)
            ], {}
            for symbol in sorted({body[dot] for _, body, dot in open_items}):
                target = self._closure(
                    _Item(lhs, body, dot + 1)
                    for lhs, body, dot in open_items
                    if body[dot] == symbol
                )
                if target not in states:
                    states.append(target)
                transitions[symbol] = states.index(target)
            self._moves.append(transitions)
            self._complete.append(sorted(items.difference(open_items)))

    def _accepts(self, stack: Stack) -> bool:
        return any(item.name == self._goal for item in self._complete[stack.state])

    def _shift(self, stack: Stack, symbol: str) -> Iterator[Stack]:
        """Shift a symbol, forking at every reduction, and yield the stacks that can shift again or accept."""
        if (state := self._moves[stack.state].get(symbol)) is None:
            return
        stack = Stack(state, stack)
        if self._moves[state] or self._accepts(stack):
            yield stack
        for name, body, _ in self._complete[state]:
            tail = stack
            for _ in body:
                tail = tail.below
            yield from self._shift(tail, name)

    def _kept(self, stack: Stack, worklist: list[Stack]) -> Stack:
        """Return the canonical stack for this top state, registering it and adding it to ``worklist`` if it is new."""
        if stack.state not in self.stacks:
            self.stacks[stack.state] = stack
            worklist.append(stack)
        return self.stacks[stack.state]

    def legal_pairs(self) -> list[str]:
        """Return the pairs of role initials that the grammar allows to be adjacent."""
        successors = (
            (left, stack)
            for (_, left), stacks in self._shifts.items()
            for stack in stacks
        )
        return sorted(
            {
                left + right
                for left, stack in successors
                for right in self._initials
                if self._shifts[stack, right]
            }
        )

    def _edited(
        self, head: ParseState, edit: str, cost: int, initial: str
    ) -> Iterator[ParseState]:
        for stack in self._shifts.get((head.stack, initial), ()):
            yield ParseState(
                head.cost + cost, head.audit + edit, head.initials + initial, stack
            )

    def _with_inserts(self, heads: Iterable[ParseState]) -> Iterable[ParseState]:
        """Return the lowest-cost parse for each state reachable by zero or more insertions."""
        heapify(queue := list(heads))
        best_by_state = {}
        while queue:
            head = heappop(queue)
            if head.stack.state not in best_by_state:
                best_by_state[head.stack.state] = head
                for initial in self.roles:
                    for successor in self._edited(
                        head, "I", self._costs.insert, initial
                    ):
                        heappush(queue, successor)
        return best_by_state.values()

    def _after(
        self, head: ParseState, initial: str, defect: str
    ) -> Iterator[ParseState]:
        yield ParseState(
            head.cost + self._costs.delete, head.audit + "D", head.initials, head.stack
        )
        if defect not in (BLANK, DUPLICATE):
            penalty = self._costs.truncated * (defect == TRUNCATED)
            yield from self._edited(head, "K", penalty, initial)
            for new_initial in self.roles:
                yield from self._edited(
                    head, "R", penalty + self._costs.rerole, new_initial
                )

    def repairs(
        self,
        initials: str,
        defects: str,
        start_state: int = START,
        is_final: bool = True,
    ) -> dict[int, ParseState]:
        """Parse messages from ``start_state`` and return the lowest-cost repair for each reachable end state.

        If ``is_final`` is set, the messages end the conversation and the result has a single entry, keyed ``ACCEPT``.
        """
        heads = {start_state: ParseState(0, "", "", self.stacks[start_state])}
        for initial, defect in zip(initials, defects, strict=True):
            forks = [
                fork
                for head in self._with_inserts(heads.values())
                for fork in self._after(head, initial, defect)
            ]
            heads = {fork.stack.state: fork for fork in sorted(forks, reverse=True)}
        if is_final:
            return {
                ACCEPT: min(
                    head
                    for head in self._with_inserts(heads.values())
                    if self._accepts(head.stack)
                )
            }
        return heads

    def passages(
        self, initials: str, defects: str, is_final: bool
    ) -> list[tuple[int, int, int, int]]:
        """Return every transition over a segment of messages as (start state, end state, cost, edit script rank)."""
        transitions = [
            (state, *repair)
            for state in self.stacks
            for repair in self.repairs(initials, defects, state, is_final).items()
        ]
        edit_scripts = sorted({head.audit for *_, head in transitions})
        return [
            (source, target, head.cost, edit_scripts.index(head.audit))
            for source, target, head in transitions
        ]


def find_best_path(segments: Iterable[Iterable[Sequence[int]]]) -> list[int]:
    """Return the boundary states of the lowest-cost repair, given each segment's :meth:`RoleGrammar.passages`.

    At a segment boundary no edit script is a prefix of another, so comparing ranks is equivalent to comparing scripts.
    """
    frontier, backpointers = {START: (0, 0)}, []
    for transitions in segments:
        paths = (
            (frontier[source][0] + cost, (frontier[source][1], rank), source, target)
            for source, target, cost, rank in transitions
            if source in frontier
        )
        best = {target: path for *path, target in sorted(paths, reverse=True)}
        rank_keys = sorted({rank_key for _, rank_key, _ in best.values()})
        frontier = {
            target: (cost, rank_keys.index(rank_key))
            for target, (cost, rank_key, _) in best.items()
        }
        backpointers.append({target: source for target, (*_, source) in best.items()})
    states = [ACCEPT]
    for predecessors in reversed(backpointers):
        states.append(predecessors[states[-1]])
    return states[::-1]
