"""One deterministic automaton for several search patterns.

Patterns are written as regular expressions of ASCII literals, classes, groups, ``|``, ``?``, ``*``, ``+``,
``{n}`` and escapes.  Each is expanded to the positions of its characters.  The subset
construction follows all patterns together: a state holds, per pattern, the sets of positions reached from
each start still open, oldest first, and whether a match is being extended.  The search of a pattern begins anew
where its match ended, so matches are the leftmost and longest that don't overlap, each pattern for itself.
Equivalent states are merged.

One pass can only decide a pattern if a match, once complete, stays complete until it ends, and if no later
start completes before an earlier one has failed.  Other patterns are rejected when they are compiled.
"""

from __future__ import annotations

import numpy as np

END = 256  # stands for the end of the text
ANY_CASE = {c: {c, c ^ 32} for c in [*range(65, 91), *range(97, 123)]}


class Positions:
    """The character positions of a pattern: their byte sets, which follow which, the first and the last ones."""

    def __init__(self, pattern: str, any_case: bool = False):
        self.text, self.at, self.any_case = pattern, 0, any_case
        self.sets: list[frozenset[int]] = []
        self.follow: list[set[int]] = []
        empty, self.first, self.last = self.choice()
        if empty or self.at < len(pattern):
            raise ValueError(f"cannot search for {pattern!r}")

    def next(self) -> str:
        return self.text[self.at:self.at + 1]

    def take(self) -> str:
        self.at += 1
        return self.text[self.at - 1]

    def choice(self) -> tuple[bool, set[int], set[int]]:
        empty, first, last = self.sequence()
        while self.next() == "|":
            self.take()
            e, f, t = self.sequence()
            empty, first, last = empty or e, first | f, last | t
        return empty, first, last

    def sequence(self) -> tuple[bool, set[int], set[int]]:
        empty, first, last = True, set(), set()
        while self.next() not in ("", "|", ")"):
            begin = self.at
            e, f, t = self.repeated()
            times = 1
            if self.next() == "{":
                self.take()
                end = self.text.index("}", self.at)
                times, after = int(self.text[self.at:end]), end + 1
            for k in range(times):
                if k:  # the same characters again, at positions of their own
                    self.at = begin
                    e, f, t = self.repeated()
                for p in last:
                    self.follow[p] |= f
                first = first | f if empty else first
                last = last | t if e else t
                empty = empty and e
            if times > 1 or self.next() == "{":
                self.at = after
        return empty, first, last

    def repeated(self) -> tuple[bool, set[int], set[int]]:
        empty, first, last = self.atom()
        while self.next() in ("?", "*", "+") and self.next():
            sign = self.take()
            if sign in "*+":
                for p in last:
                    self.follow[p] |= first
            empty = empty or sign in "?*"
        return empty, first, last

    def atom(self) -> tuple[bool, set[int], set[int]]:
        c = self.take()
        if c == "(":
            inner = self.choice()
            self.take()
            return inner
        chars = self.members() if c == "[" else {self.code(c)}
        if self.any_case:
            chars = set().union(*(ANY_CASE.get(b, {b}) for b in chars))
        self.sets.append(frozenset(chars))
        self.follow.append(set())
        return False, {len(self.sets) - 1}, {len(self.sets) - 1}

    def members(self) -> set[int]:
        chars: set[int] = set()
        while self.next() != "]":
            low = high = self.code(self.take())
            if self.next() == "-" and self.text[self.at + 1] != "]":
                self.take()
                high = self.code(self.take())
            chars |= set(range(low, high + 1))
        self.take()
        return chars

    def code(self, c: str) -> int:
        if c == "\\":
            c = self.take()
            if c == "x":
                return int(self.take() + self.take(), 16)
        return ord(c)


#: A pattern's part of a state: whether its match is complete, whether one has just ended, the open starts.
Search = tuple[bool, bool, tuple[frozenset[int], ...]]
IDLE: Search = (False, False, ())


def advance(pattern: Positions, state: Search, byte: int) -> Search:
    complete, _, starts = state
    reached, seen = [], set()
    for start in starts:
        on = {q for p in start for q in pattern.follow[p] if byte in pattern.sets[q]} - seen
        if on:
            reached.append(frozenset(on))
            seen |= on
    if complete and not reached:  # the match ended before this byte, which may begin the next one
        on = advance(pattern, IDLE, byte)
        return on[0], True, on[2]
    if not complete:
        on = {p for p in pattern.first if byte in pattern.sets[p]} - seen
        if on:
            reached.append(frozenset(on))
    done = [k for k, on in enumerate(reached) if on & pattern.last]
    if (complete and not done) or (done and done[0] > 0):
        raise ValueError(f"{pattern.text!r} cannot be decided in one pass")
    return bool(done), False, tuple(reached[:1] if done else reached)


def merge_equal(table: np.ndarray, ended: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge states that report the same on every text (refinement of a partition); state 0 stays first."""
    block = np.unique(ended, axis=0, return_inverse=True)[1].ravel()
    while True:
        _, at, finer = np.unique(np.c_[block, block[table]], axis=0, return_index=True, return_inverse=True)
        finer = finer.ravel()
        if len(at) == block.max() + 1:
            break
        block = finer
    order = np.r_[finer[0], np.delete(np.arange(len(at)), finer[0])]
    name = np.argsort(order)
    return name[finer[table[at[order]]]], ended[at[order]]


def compile_patterns(patterns: list[Positions]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Transitions (state x kind of symbol), each symbol's kind, and the patterns whose match has ended, per state.

    The symbols are the 256 bytes and the end of the text.
    """
    member = np.array([[b in s for p in patterns for s in p.sets] for b in range(257)])
    _, sample, kind = np.unique(member, axis=0, return_index=True, return_inverse=True)
    kind = kind.ravel()
    start = (IDLE,) * len(patterns)
    number, todo, table = {start: 0}, [start], []
    known: dict = {}
    for state in todo:
        row = []
        for byte in sample.tolist():
            after = []
            for k, search in enumerate(state):
                key = (k, search[0], search[2], byte)
                if key not in known:
                    known[key] = advance(patterns[k], search, byte)
                after.append(known[key])
            after = tuple(after)
            if after not in number:
                number[after] = len(todo)
                todo.append(after)
            row.append(number[after])
        table.append(row)
    ended = np.array([[search[1] for search in state] for state in todo])
    table, ended = merge_equal(np.array(table), ended)
    return table, kind, ended
