"""Secrets in text, found by one automaton for all rules.

All rules' regular expressions become a single deterministic automaton: subset
construction over their positions, then minimisation.  Its transitions are an
array, and one pass over the bytes runs all rules at once.  The pass cuts the
text into lanes and advances all of them together, a byte at a time; where a lane
began in the middle of a possible match, it is run again from the state its
predecessor ended in.  A state that accepts says that a secret lies here, and the
rules' own expressions then read off its exact ends nearby.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from re import _constants as op
from re import _parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.llm.columns import slices_of, utf8_bytes

TASK_BYTES = 16 << 20
LANE_BYTES = 2048
END = 255  # never part of UTF-8; stands between texts


@dataclass(frozen=True)
class Rule:
    """``find`` is searched from left to right; a match counts if ``group`` has ``least`` characters."""

    kind: str
    find: str
    least: int
    group: int = 0
    #: What the automaton looks for instead, if set: a rarer expression found in each match that counts.
    signal: str = ""


BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, 2),
    Rule("access", "AKIA[A-Z0-9]+", 18),
    Rule("hex", "[0-9a-f]+", 16, signal="[0-9a-f]{16}"),
)
MORE_RULES = (
    Rule("hosting", "gh[pousr]_[A-Za-z0-9]+", 40),
    Rule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----", 1),
)
RULES = BASE_RULES + MORE_RULES


class _Positions:
    """The rules' expressions as a nondeterministic automaton over bytes."""

    def __init__(self):
        self.steps: list[list[tuple[frozenset[int], int]]] = []
        self.free: list[list[int]] = []

    def new(self) -> int:
        self.steps.append([])
        self.free.append([])
        return len(self.steps) - 1

    def add(self, tree, start: int, fold: bool = False) -> int:
        """Append the parsed expression behind ``start``; returns where it ends."""
        for kind, value in tree:
            if kind in (op.LITERAL, op.IN):
                chars = self._chars([(kind, value)] if kind is op.LITERAL else value)
                if fold:
                    chars |= {ord(chr(c).swapcase()) for c in chars if chr(c).isalpha()}
                end = self.new()
                self.steps[start].append((frozenset(chars), end))
                start = end
            elif kind is op.SUBPATTERN:
                _, flags, _, inner = value
                start = self.add(inner, start, fold or bool(flags & re.IGNORECASE))
            elif kind is op.BRANCH:
                end = self.new()
                for branch in value[1]:
                    self.free[self.add(branch, start, fold)].append(end)
                start = end
            elif kind is op.MAX_REPEAT:
                least, most, inner = value
                for _ in range(least):
                    start = self.add(inner, start, fold)
                if most is op.MAXREPEAT:
                    loop = self.new()
                    self.free[start].append(loop)
                    self.free[self.add(inner, loop, fold)].append(loop)
                    start = loop
                else:
                    end = self.new()
                    self.free[start].append(end)
                    for _ in range(most - least):
                        start = self.add(inner, start, fold)
                        self.free[start].append(end)
                    start = end
            else:
                raise ValueError(f"rules can't use {kind}")
        return start

    @staticmethod
    def _chars(items) -> set[int]:
        found: set[int] = set()
        for kind, value in items:
            if kind is op.LITERAL:
                found.add(value)
            elif kind is op.RANGE:
                found.update(range(value[0], value[1] + 1))
            else:
                raise ValueError(f"rules can't use {kind} in a character class")
        if max(found) > 127:
            raise ValueError("rules are limited to ASCII")
        return found

    def reach(self, states) -> frozenset[int]:
        found, todo = set(states), list(states)
        while todo:
            for s in self.free[todo.pop()]:
                if s not in found:
                    found.add(s)
                    todo.append(s)
        return frozenset(found)


class Automaton:
    """Minimal deterministic automaton that accepts wherever a match of one of the expressions ends."""

    def __init__(self, expressions: list[str]):
        positions = _Positions()
        root = positions.new()
        ends = {positions.add(_parser.parse(e), root) for e in expressions}
        steps = [s for out in positions.steps for s in out]
        alphabet = sorted({c for chars, _ in steps for c in chars})
        self.breaks = np.ones(256, dtype=bool)
        self.breaks[alphabet] = False
        # Bytes that no expression tells apart share a class.
        kinds: dict[tuple, int] = {(): 0}
        self.classes = np.zeros(256, dtype=np.int32)
        for c in alphabet:
            self.classes[c] = kinds.setdefault(tuple(i for i, (chars, _) in enumerate(steps) if c in chars), len(kinds))
        sample = {int(self.classes[c]): c for c in alphabet}
        start = positions.reach([root])
        number, todo, rows = {start: 0}, [start], []
        while todo:
            state, row = todo.pop(0), [0] * len(kinds)
            for k, c in sample.items():
                to = positions.reach([root, *(t for s in state for chars, t in positions.steps[s] if c in chars)])
                if to not in number:
                    number[to] = len(number)
                    todo.append(to)
                row[k] = number[to]
            rows.append(row)
        table = np.array(rows)
        part = np.array([bool(ends & s) for s in number]).astype(np.int64)
        while True:
            _, finer = np.unique(np.c_[part, part[table]], axis=0, return_inverse=True)
            if finer.max() == part.max():
                break
            part = finer
        accepts = np.array([bool(ends & s) for s in number])
        first = np.array([np.flatnonzero(part == p)[0] for p in range(part.max() + 1)])
        # The start comes first and accepting states last, so that one comparison finds them.
        order = np.lexsort((first != 0 if len(first) else first, accepts[first]))
        place = np.empty(len(order), dtype=np.int64)
        place[order] = np.arange(len(order))
        self.width = len(kinds)
        self.table = (place[part[table[first[order]]]] * self.width).astype(np.int32).ravel()
        self.accepting = int(np.count_nonzero(~accepts[first])) * self.width

    def hits(self, data: np.ndarray) -> np.ndarray:
        """Positions of the bytes after which the automaton accepts."""
        lanes = -(-len(data) // LANE_BYTES)
        padded = np.full(lanes * LANE_BYTES, END, dtype=np.uint8)
        padded[: len(data)] = data
        columns = np.ascontiguousarray(self.classes[padded].reshape(lanes, LANE_BYTES).T)
        state, found = np.zeros(lanes, dtype=np.int32), []
        for i, column in enumerate(columns):
            state = self.table[state + column]
            hit = np.flatnonzero(state >= self.accepting)
            if len(hit):
                found.append(hit * LANE_BYTES + i)
        again = np.flatnonzero(state[:-1]) + 1
        while len(again):
            true, assumed = state[again - 1], np.zeros(len(again), dtype=np.int32)
            for i in range(LANE_BYTES):
                true, assumed = self.table[true + columns[i, again]], self.table[assumed + columns[i, again]]
                hit = np.flatnonzero(true >= self.accepting)
                if len(hit):
                    found.append(again[hit] * LANE_BYTES + i)
                if i % 16 == 15 and (true == assumed).all():
                    break
            changed = again[true != state[again]] if i == LANE_BYTES - 1 else again[:0]
            state[again] = np.where(np.isin(again, changed), true, state[again])
            again = changed[changed < lanes - 1] + 1
        return np.unique(np.concatenate(found)) if found else np.zeros(0, dtype=np.int64)


def _spans(rules: tuple[Rule, ...], finders: list[re.Pattern], region: str) -> list[tuple[int, int, int]]:
    return [
        (m.start(), k, m.end())
        for k, (rule, find) in enumerate(zip(rules, finders))
        for m in find.finditer(region)
        if len(m[rule.group]) >= rule.least
    ]


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Secrets of each document: doc_id and spans, an array of start, rank, stop and kind.

    Per rule, matches are the leftmost that don't overlap, over the whole text;
    those too short are dropped.  Positions are in characters, ``stop`` is
    exclusive, ``rank`` is the rule's place in ``rules``; spans are ordered by
    start and rank.  Null and empty texts have none.  Rules are limited to ASCII.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = Automaton([r.signal or r.find for r in rules])
        finders = [re.compile(r.find, re.ASCII) for r in rules]
        allowed = ~Automaton([r.find for r in rules]).breaks
        for batch in batches:
            for part in slices_of(batch, "text", TASK_BYTES):
                data, offsets = utf8_bytes(part.column("text"))
                # A byte between texts keeps matches inside them.
                data = np.insert(data, offsets[1:], END)
                offsets = offsets + np.arange(len(offsets))
                hits, stops = automaton.hits(data), np.flatnonzero(~allowed[data])
                # No match reaches over a byte that no rule knows, so what lies between two of them can be read alone.
                after = np.unique(np.searchsorted(stops, hits))
                characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80, dtype=np.int64)]) if len(after) else None
                found: list[list[dict]] = [[] for _ in range(part.num_rows)]
                for k in after:
                    start, stop = int(stops[k - 1]) + 1 if k else 0, int(stops[k])
                    row = int(np.searchsorted(offsets, start, side="right")) - 1
                    before = int(characters[start] - characters[offsets[row]])
                    for a, rank, b in _spans(rules, finders, data[start:stop].tobytes().decode("ascii")):
                        found[row].append({"start": before + a, "rank": rank, "stop": before + b, "kind": rules[rank].kind})
                for spans in found:
                    spans.sort(key=lambda s: (s["start"], s["rank"]))
                kind = pa.list_(pa.struct([("start", pa.int64()), ("rank", pa.int32()), ("stop", pa.int64()), ("kind", pa.string())]))
                yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "spans": pa.array(found, kind)})

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, "doc_id long, spans array<struct<start:long,rank:int,stop:long,kind:string>>")
