"""Secret scanning with one deterministic automaton for all rules.

The rules' regular expressions are compiled into one table of transitions: a
nondeterministic automaton over bytes, made deterministic by subset construction and then
minimised. A task passes over each byte once, whatever the number of rules. Only texts in
which a rule has matched are read again, to find where each match starts and ends.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from re import _parser as parser

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from estateflow.llm.texts import list_array, slices, text_buffer, with_columns


@dataclass(frozen=True)
class Rule:
    """A kind of secret: ASCII pattern whose longest, leftmost, non-overlapping matches count.

    Matches that ``keep`` doesn't match in full are dropped, but no other match begins in them.
    ``rest`` is a regular expression for what belongs to the secret behind such a match.
    """

    kind: str
    pattern: str
    keep: str | None = None
    rest: str | None = None


_KEY = r"([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])"
_ASSIGN = _KEY + r"""["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]"""
# What may stand between two lines of a key: white space, also escaped, quotes, line marks and tags.
_GAP = r"""(?:\\[nrt]|[\s"'`,;#>*|\\]|\+(?=[\s"'])|</?[A-Za-z]+\s*/?>)*+"""
_LINE_END = r"""(?=[ \t]*+(?:[\r\n"'`\\<]|\Z))"""
# A key goes on to its END line. Without one, it has all lines of nothing but key characters,
# and, where lines are joined by spaces, long words and a last one that isn't spelt like a word.
# Equals signs end it.
_KEY_BODY = (
    r"(?:(?:[^-]++|-(?!----))*+-----END [A-Z ]*PRIVATE KEY-----"
    rf"|(?:{_GAP}(?:Proc-Type|DEK-Info):[^\r\n\\]*+)*+"
    rf"(?:(?<!=){_GAP}(?:[A-Za-z0-9+/=]{{16,}}+|[A-Za-z0-9+/=]++{_LINE_END}))*+"
    rf"(?:(?<=[A-Za-z0-9+/]{{16}}){_GAP}(?=[A-Z]?+[a-z]*+[A-Z0-9+/=])[A-Za-z0-9+/=]++)?+)"
)
RULES = (
    Rule("assign", _ASSIGN + "+", _ASSIGN + "{6,}"),
    Rule("access", "AKIA[A-Z0-9]{16,}"),
    Rule("hex", "[0-9a-f]{24,}"),
    Rule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----", rest=_KEY_BODY),
)


class _Graph:
    """A nondeterministic automaton: edges on sets of bytes, and edges that read nothing."""

    def __init__(self):
        self.edges: list[list[tuple[frozenset[int], int]]] = []
        self.free: list[list[int]] = []

    def node(self) -> int:
        self.edges.append([])
        self.free.append([])
        return len(self.edges) - 1

    def add(self, ops, start: int, backwards: bool) -> int:
        """Append the parsed pattern behind ``start`` and return its last node."""
        for op, arg in reversed(list(ops)) if backwards else ops:
            name = str(op)
            if name in ("LITERAL", "NOT_LITERAL", "IN", "ANY"):
                end = self.node()
                self.edges[start].append((_byte_set(name, arg), end))
            elif name == "SUBPATTERN":
                end = self.add(arg[3], start, backwards)
            elif name == "BRANCH":
                end = self.node()
                for way in arg[1]:
                    self.free[self.add(way, start, backwards)].append(end)
            elif name == "MAX_REPEAT":
                low, high, inner = arg
                at = start
                for _ in range(low):
                    at = self.add(inner, at, backwards)
                end = self.node()
                self.free[at].append(end)
                if high == parser.MAXREPEAT:
                    self.free[self.add(inner, end, backwards)].append(end)
                else:
                    for _ in range(high - low):
                        at = self.add(inner, at, backwards)
                        self.free[at].append(end)
            else:
                raise ValueError(f"Rules can't use {name}")
            start = end
        return start


def _byte_set(name: str, arg) -> frozenset[int]:
    if name == "ANY":
        return frozenset(range(256)) - {10}
    if name == "IN":
        chosen: set[int] = set()
        for op, x in arg:
            if str(op) == "RANGE":
                chosen.update(range(x[0], x[1] + 1))
            elif str(op) == "LITERAL":
                chosen.add(x)
            elif str(op) != "NEGATE":
                raise ValueError(f"Rules can't use {op} in a set")
        if max(chosen) > 127:
            raise ValueError("Rules are written in ASCII")
        return frozenset(range(256)) - chosen if str(arg[0][0]) == "NEGATE" else frozenset(chosen)
    return frozenset({arg}) if name == "LITERAL" else frozenset(range(256)) - {arg}


def compile_rules(patterns: list[str], anywhere: bool, backwards: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The automaton as byte classes, transitions ``[state, class]`` and end marks.

    Bytes that no rule tells apart are in one class. The end mark of a state has a bit for
    each pattern that ends there. State 0 is the start. With ``anywhere``, matches may
    start at every byte.
    """
    graph = _Graph()
    root = graph.node()
    final: dict[int, int] = {}
    for i, pattern in enumerate(patterns):
        begin = graph.node()
        graph.free[root].append(begin)
        final[graph.add(parser.parse(pattern), begin, backwards)] = 1 << i

    sets = sorted({s for edges in graph.edges for s, _ in edges}, key=sorted)
    member = np.array([[b in s for b in range(256)] for s in sets])
    _, sample, byte_class = np.unique(member, axis=1, return_index=True, return_inverse=True)

    def closed(node: int) -> int:
        todo, seen = [node], {node}
        while todo:
            for x in graph.free[todo.pop()]:
                if x not in seen:
                    seen.add(x)
                    todo.append(x)
        return sum(1 << x for x in seen if graph.edges[x] or x in final)

    # Sets of nodes are the bits of an integer.
    start = closed(root)
    moves = [[(k, closed(end)) for s, end in edges for k, b in enumerate(sample.tolist()) if b in s] for edges in graph.edges]
    states, todo, rows = {start: 0}, [start], []
    for now in todo:
        row = [start if anywhere else 0] * len(sample)
        while now:
            low = now & -now
            for k, ends in moves[low.bit_length() - 1]:
                row[k] |= ends
            now ^= low
        for following in row:
            if following not in states:
                states[following] = len(states)
                todo.append(following)
        rows.append([states[following] for following in row])
    table = np.array(rows)
    ends = np.array([sum(mark for x, mark in final.items() if s >> x & 1) for s in states])

    # States are merged while they end the same rules and lead to the same groups.
    group, n_groups = ends, 0
    while True:
        seen: dict[bytes, int] = {}
        rows = np.column_stack([group, group[table]]).astype(np.int32)
        group = np.array([seen.setdefault(row.tobytes(), len(seen)) for row in rows])
        if len(seen) == n_groups:
            break
        n_groups = len(seen)
    kept = np.unique(group, return_index=True)[1]
    return byte_class.reshape(-1).astype(np.uint8), group[table[kept]], ends[kept]


def _linked(table: np.ndarray, ends: np.ndarray) -> list:
    """The start state as a list of the states that follow it by class, with its end mark last."""
    rows = [[None] * (table.shape[1] + 1) for _ in ends]
    for row, following, end in zip(rows, table.tolist(), ends.tolist()):
        row[:-1] = [rows[x] for x in following]
        row[-1] = end
    return rows[0]


class Scanner:
    """Finds the matches of all rules in a text."""

    def __init__(self, rules: tuple[Rule, ...] = RULES):
        patterns = [r.pattern for r in rules]
        self.rules = rules
        self.forward = compile_rules(patterns, anywhere=True)
        self.backward = compile_rules(patterns, anywhere=True, backwards=True)
        self.from_start = compile_rules(patterns, anywhere=False)
        self.keep = [re.compile((r.keep or "").encode()) if r.keep else None for r in rules]
        self.rest = [re.compile(r.rest.encode(), re.S) if r.rest else None for r in rules]
        self.linked: list | None = None

    def __getstate__(self):
        return self.__dict__ | {"linked": None}  # linked lists are too deep to send

    def texts_with_matches(self, data: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Which texts of a flat buffer hold a match of any rule.

        The automaton runs through many stretches of text side by side. A stretch begins
        with a text or behind a byte that leads every state back to the start.
        """
        byte_class, table, ends = self.forward
        code, n = byte_class[data], table.shape[1]
        cut = np.append(True, (table == 0).all(axis=0)[code])
        cut[at] = True
        start = np.flatnonzero(cut[:-1])
        length = np.diff(np.append(start, len(data)))
        order = np.argsort(-length)
        start, length = start[order], length[order]
        following, match = (table * n).astype(np.int32).reshape(-1), (ends > 0)[table].reshape(-1)
        state, found = np.zeros(len(start), np.int32), np.zeros(len(start), bool)
        active = len(start) - np.searchsorted(length[::-1], np.arange(length[0] if len(length) else 0), "right")
        for i, m in enumerate(active.tolist()):
            step = state[:m] + code[start[:m] + i]
            found[:m] |= match[step]
            state[:m] = following[step]
        return np.unique(np.searchsorted(at, start[found], "right") - 1)

    def scan(self, data: bytes) -> list[tuple[int, int, int]]:
        """(start, rule, end) of all matches in bytes, by start and rule."""
        if self.linked is None:
            self.linked = [(t[0].tobytes(), _linked(*t[1:])) for t in (self.forward, self.backward, self.from_start)]
        classes, state = self.linked[0]
        last = -1
        for at, c in enumerate(data.translate(classes)):
            state = state[c]
            if state[-1]:
                last = at
        if last < 0:
            return []
        starts: list[tuple[int, int]] = []
        classes, state = self.linked[1]
        for at, c in zip(range(last, -1, -1), data[last::-1].translate(classes)):
            state = state[c]
            if state[-1]:
                starts.append((at, state[-1]))
        found, free_from = [], [0] * len(self.rules)
        for at, which in reversed(starts):
            for k, rule in enumerate(self.rules):
                if which >> k & 1 and at >= free_from[k]:
                    end = self._longest(data, at, 1 << k)
                    kept = self.keep[k] is None or self.keep[k].fullmatch(data, at, end)
                    if kept and self.rest[k] and (more := self.rest[k].match(data, end)):
                        end = more.end()
                    free_from[k] = end
                    if kept:
                        found.append((at, k, end))
        return found

    def _longest(self, data: bytes, start: int, rule: int) -> int:
        classes, state = self.linked[2]
        end = start
        for at in range(start, len(data)):
            state = state[classes[data[at]]]
            if state[-1] & rule:
                end = at + 1
            elif state[0] is state and all(x is state for x in state[:-1]):
                break  # nothing leads out of this state
        return end


def find_secrets(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES, redact: bool = False) -> DataFrame:
    """Add ``secrets``: kind, start and end of each match in code points, by start, then rule.

    With ``redact``, each secret in ``text`` is also replaced by its kind in brackets,
    overlapping ones together by the kind of the first. Null texts hold no secrets and stay
    null. Other columns are kept; one named ``secrets`` is replaced.
    """
    scanner = docs.sparkSession.sparkContext.broadcast(Scanner(rules))
    span = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
    out = docs.drop("secrets")
    schema = T.StructType([*out.schema.fields, T.StructField("secrets", T.ArrayType(span))])

    def run(batches):
        kinds = [r.kind for r in rules]
        for batch in slices(batches, text):
            column = batch.column(text)
            rows, changed = [], {}
            count = np.zeros(batch.num_rows + 1, np.int64)
            for i in scanner.value.texts_with_matches(*text_buffer(column)).tolist():
                data = column[i].as_buffer().to_pybytes()
                found = scanner.value.scan(data)
                place = _code_points(data, sorted({x for s, _, e in found for x in (s, e)}))
                rows += [(kinds[k], place[s], place[e]) for s, k, e in found]
                count[i + 1] = len(found)
                if redact and found:
                    changed[i] = _redacted(data, found, kinds)
            kind, start, end = zip(*rows) if rows else ((), (), ())
            spans = pa.StructArray.from_arrays([pa.array(kind, pa.string()), pa.array(start, pa.int64()), pa.array(end, pa.int64())], ["kind", "start", "end"])
            if changed:
                mask = np.zeros(batch.num_rows, bool)
                mask[list(changed)] = True
                new = pc.replace_with_mask(column, pa.array(mask), pa.array(changed.values(), column.type))
                batch = batch.set_column(batch.schema.get_field_index(text), text, new)
            yield with_columns(batch, {"secrets": list_array(spans, np.cumsum(count))})

    return out.mapInArrow(run, schema)


def _code_points(data: bytes, places: list[int]) -> dict[int, int]:
    """The number of characters before each of the ascending byte positions."""
    out, before, at = {}, 0, 0
    for x in places:
        before += len(data[at:x].decode())
        out[x], at = before, x
    return out


def _redacted(data: bytes, found: list[tuple[int, int, int]], kinds: list[str]) -> str:
    parts, at = [], 0
    for start, k, end in found:
        if start >= at:
            parts += [data[at:start], f"[{kinds[k]}]".encode()]
        at = max(at, end)
    return b"".join([*parts, data[at:]]).decode()
