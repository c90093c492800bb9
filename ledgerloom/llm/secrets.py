"""Secrets in texts: passwords and tokens in assignments, access keys, long hexadecimal strings, provider keys.

The patterns of all rules are compiled into one automaton (``automata``), which reads each text once, byte by byte.
It reports where a match ends; its start is found backwards by the automaton of the reversed
pattern.  A match must then meet the rule's ``keeps``, a regular expression for the whole match, else it is
dropped and its characters are not searched again.

Positions count code points, ends are exclusive.  Null and empty texts have no secrets.  Every row gets its own
result, repeated rows and rows without an id included.  A text is read as a stream, so that its length does not matter.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.automata import END, Positions, compile_patterns


class Rule(NamedTuple):
    """What to search for; ``least`` is the length of the shortest match to report."""

    kind: str
    pattern: str
    least: int = 1
    keeps: str | None = None
    any_case: bool = False


#: General rules, in the order of their spans.  Six characters at least after the sign of an assignment.
GENERAL = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=\-]+""",
         keeps=r"""[^:=]*+[:=]\x20*+["']?+.{6,}""", any_case=True),
    Rule("access", r"AKIA[A-Z0-9]+", least=20),
    Rule("hex", r"[0-9a-f]{23}[0-9a-f]+"),
)
#: Keys that their providers mark by a prefix, signed web tokens and private keys.
PROVIDERS = (
    Rule("provider", r"(gh[pousr]_|github_pat_|glpat-|[sr]k_(live|test)_|xox[abprs]-|AIza)[A-Za-z0-9_\-]+", least=20),
    Rule("web_token", r"eyJ[A-Za-z0-9_.\-]+", least=40, keeps=r"[^.]+\.eyJ[^.]+\.[^.]+"),
    Rule("private_key", r"-----BEGIN\x20([A-Z]+\x20)*PRIVATE\x20KEY-----"),
)
RULES = GENERAL + PROVIDERS
SPANS = "array<struct<kind:string,start:bigint,end:bigint>>"


class Scanner:
    """All rules as one automaton, and the reversed patterns that lead from a match's end to its start."""

    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = rules
        patterns = [Positions(r.pattern, r.any_case) for r in rules]
        self.table, self.kind, self.ended = compile_patterns(patterns)
        self.backward = [backwards(p) for p in patterns]
        self.link()

    def link(self) -> None:
        """Turn the table into lists of successors, each followed by the rules whose match has just ended."""
        self.states: list[list] = [[] for _ in self.table]
        for state, row, over in zip(self.states, self.table[:, self.kind].tolist(), self.ended):
            state += [self.states[k] for k in row]
            state.append(np.flatnonzero(over).tolist())

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "states"}

    def __setstate__(self, held: dict) -> None:
        self.__dict__.update(held)
        self.link()

    def matches(self, text: memoryview | bytes) -> list[tuple[int, int, int]]:
        """Start, rule number and end of all matches to report, in bytes, sorted."""
        found, last = [], [0] * len(self.rules)
        state, over = self.states[0], END + 1

        def close(rules: list[int], end: int) -> None:
            for k in rules:
                start = self.start(k, text, last[k], end)
                last[k] = end
                rule = self.rules[k]
                if end - start >= rule.least and (rule.keeps is None or re.fullmatch(rule.keeps, str(text[start:end], "ascii"))):
                    found.append((start, k, end))

        for at, byte in enumerate(text):
            state = state[byte]
            if state[over]:
                close(state[over], at)
        close(state[END][over], len(text))
        return sorted(found)

    def start(self, rule: int, text: memoryview | bytes, first: int, end: int) -> int:
        """The earliest start, not before ``first``, of a match of ``rule`` that ends at ``end``."""
        table, accepts = self.backward[rule]
        state, best = 0, end
        for at in range(end - 1, first - 1, -1):
            state = table[state][text[at]]
            if state < 0:
                break
            if accepts[state]:
                best = at
        return best


def backwards(pattern: Positions) -> tuple[list[list[int]], list[bool]]:
    """Automaton of the reversed pattern: transitions (-1: none) and whether a state ends a match."""
    before = [{q for q, follow in enumerate(pattern.follow) if p in follow} for p in range(len(pattern.sets))]
    start = frozenset({-1})
    number, todo, table = {start: 0}, [start], []
    for state in todo:
        row = [-1] * 256
        reach = set().union(*(pattern.last if p < 0 else before[p] for p in state))
        for byte in set().union(*(pattern.sets[q] for q in reach)):
            after = frozenset(q for q in reach if byte in pattern.sets[q])
            if after not in number:
                number[after] = len(todo)
                todo.append(after)
            row[byte] = number[after]
        table.append(row)
    return table, [bool(state & pattern.first) for state in todo]


def code_points(text: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Code points before each of the ascending byte ``places``."""
    cuts = np.r_[0, places]
    return np.cumsum([np.count_nonzero((text[a:b] & 0xC0) != 0x80) for a, b in zip(cuts[:-1], cuts[1:])])


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row its ``doc_id`` and the ``spans`` (kind, start, end) of all rules by start, then rule."""
    docs = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    scans = Scanner(tuple(rules))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bounds, kinds, ends = [0], [], []
            for value in batch.column(1):
                text = value.as_buffer()
                found = scans.matches(memoryview(text))
                if found:
                    places = np.unique([p for start, _, end in found for p in (start, end)])
                    point = dict(zip(places.tolist(), code_points(np.frombuffer(text, np.uint8), places).tolist()))
                    kinds += [scans.rules[k].kind for _, k, _ in found]
                    ends += [(point[start], point[end]) for start, _, end in found]
                bounds.append(len(kinds))
            start, end = np.array(ends, np.int64).reshape(-1, 2).T
            spans = pa.StructArray.from_arrays([pa.array(kinds, pa.string()), pa.array(start), pa.array(end)], ["kind", "start", "end"])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), spans)], ["doc_id", "spans"])

    return docs.mapInArrow(scan, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, spans {SPANS}")


def of_kinds(spans: Column, kinds: list[str]) -> Column:
    """Those of the spans that have one of the kinds."""
    return F.filter(spans, lambda s: s.kind.isin(*kinds))
