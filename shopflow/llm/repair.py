"""Repair of conversation structure at least cost, shared between alike conversations.

A repaired conversation may open with a system turn and then alternates between
user and assistant, closed by an assistant; none at all is also allowed. What a
turn allows depends only on its role and its fault, so a conversation is a short
string of symbols, and many conversations have stretches of that string in
common. Re-Pair turns frequent neighbours into rules. For each rule a min-plus
matrix says what it costs to get from one state of the dialogue to another, and
by which state in the middle: these links are the rope from which the audit of a
whole conversation is read back. Rules are evaluated bottom-up, once each.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.frames import add_columns

RELABEL, DELETE, INSERT, UNFINISHED = 3, 4, 3, 3

#: States of a repaired dialogue: nothing yet, after the system turn, a user waits, an assistant has answered.
EMPTY, SYSTEM, ASKED, ANSWERED = range(4)
STATES = range(4)
#: Turns to insert to get from one state to another.
_INSERTS = {(EMPTY, EMPTY): 0, (EMPTY, ASKED): 1, (EMPTY, ANSWERED): 2,
            (SYSTEM, SYSTEM): 0, (SYSTEM, ASKED): 1, (SYSTEM, ANSWERED): 2,
            (ASKED, ASKED): 0, (ASKED, ANSWERED): 1, (ANSWERED, ANSWERED): 0, (ANSWERED, ASKED): 1}
#: Where a turn with this initial leads from each state that it may follow.
_FOLLOWS = {"s": {EMPTY: SYSTEM}, "u": {EMPTY: ASKED, SYSTEM: ASKED, ANSWERED: ASKED}, "a": {ASKED: ANSWERED}}

#: Turns that are still due in each state before a conversation may end.
_DUE = {EMPTY: 0, SYSTEM: 2, ASKED: 1, ANSWERED: 0}
_SPACES = " \t\n\v\f\r"

Cell = tuple[int, int, int]  # cost, rank of the audit among those of the rule, state in the middle
Matrix = dict[tuple[int, int], Cell]


def faults(turns: list[tuple[str, str]]) -> list[str]:
    """``blank``, ``duplicate``, ``truncated`` or an empty string for each (role, text)."""
    found, seen = [], set()
    for turn in turns:
        said = turn[1].rstrip(_SPACES)
        if not said:
            found.append("blank")
        elif turn in seen:
            found.append("duplicate")
        else:
            found.append("" if said[-1] in ".!?" else "truncated")
        seen.add(turn)
    return found


def symbol(role: str, fault: str) -> str:
    """One character for all that the repair needs to know of a turn; capitals are truncated."""
    if fault in ("blank", "duplicate"):
        return "-"
    initial = role[:1] if role[:1] in _FOLLOWS else "o"
    return initial.upper() if fault else initial


class Grammar:
    """Rules for symbol strings, each with its matrix of cheapest repairs."""

    def __init__(self, strings: set[str]):
        self.parts: list[tuple[int, int] | str] = []  # by rule: its two parts, or the symbol
        self.matrices: list[Matrix] = []
        self.audits: list[dict[tuple[int, int], str]] = []
        self.rules: dict[tuple[int, int] | str, int] = {}
        self.short = self._compress(sorted(strings))

    def rule(self, parts: tuple[int, int] | str) -> int:
        """The number of the rule for a symbol or for two rules in a row."""
        if parts not in self.rules:
            self.rules[parts] = len(self.parts)
            self.parts.append(parts)
            self.audits.append({})
            self.matrices.append(self._leaf(parts) if isinstance(parts, str) else self._join(*parts))
        return self.rules[parts]

    def _leaf(self, kind: str) -> Matrix:
        """Insert turns, then keep, relabel or delete the one at hand."""
        best: dict[tuple[int, int], tuple[int, str]] = {}
        extra = UNFINISHED if kind.isupper() else 0
        for (start, at), inserts in _INSERTS.items():
            edits = [(DELETE, "D", at)]
            if kind != "-":
                edits += [(RELABEL + extra, "R", to[at]) for role, to in _FOLLOWS.items() if role != "s" and at in to]
                edits += [(extra, "K", to[at]) for role, to in _FOLLOWS.items() if role == kind.lower() and at in to]
            for cost, edit, end in edits:
                option = cost + INSERT * inserts, "I" * inserts + edit
                best[start, end] = min(best.get((start, end), option), option)
        ranks = {text: rank for rank, text in enumerate(sorted({text for _, text in best.values()}))}
        self.audits[-1] = {ends: text for ends, (_, text) in best.items()}
        return {ends: (cost, ranks[text], -1) for ends, (cost, text) in best.items()}

    def _join(self, left: int, right: int) -> Matrix:
        """The min-plus product of two matrices.

        The audits of a rule end with an edit of its last turn and edit equally many
        turns, so none begins another. Comparing the ranks of the parts therefore
        compares the joined texts.
        """
        a, b = self.matrices[left], self.matrices[right]
        best: dict[tuple[int, int], tuple[int, int, int, int]] = {}
        for (start, middle), (cost, rank, _) in a.items():
            for end in STATES:
                if (middle, end) in b:
                    more, then, _ = b[middle, end]
                    option = cost + more, rank, then, middle
                    best[start, end] = min(best.get((start, end), option), option)
        ranks = {pair: rank for rank, pair in enumerate(sorted({(r, t) for _, r, t, _ in best.values()}))}
        return {ends: (cost, ranks[r, t], middle) for ends, (cost, r, t, middle) in best.items()}

    def audit(self, rule: int, start: int, end: int) -> str:
        """The edits that lead through a rule, read from its rope."""
        text, open_parts = [], [(rule, start, end)]
        while open_parts:
            rule, start, end = open_parts.pop()
            if isinstance(self.parts[rule], str):
                text.append(self.audits[rule][start, end])
            else:
                left, right = self.parts[rule]
                middle = self.matrices[rule][start, end][2]
                open_parts += [(right, middle, end), (left, start, middle)]
        return "".join(text)

    def _compress(self, strings: list[str]) -> dict[str, list[int]]:
        """Re-Pair: replace the most frequent neighbours by a rule until none comes twice."""
        codes: list[int] = []
        begins = []
        for text in strings:
            begins.append(len(codes))
            codes += [*(self.rule(kind) for kind in text), -1]
        after, before = list(range(1, len(codes) + 1)), list(range(-1, len(codes) - 1))
        places: dict[tuple[int, int], set[int]] = defaultdict(set)
        for at, pair in enumerate(pairwise(codes)):
            if -1 not in pair:
                places[pair].add(at)
        queue = [(-len(where), pair) for pair, where in places.items()]
        heapq.heapify(queue)
        while queue:
            count, pair = heapq.heappop(queue)
            where = places[pair]
            if len(where) < 2:
                continue
            if len(where) != -count:
                heapq.heappush(queue, (-len(where), pair))
                continue
            made, touched = self.rule(pair), set()
            for at in sorted(where):
                gone = after[at]
                if (codes[at], codes[gone]) != pair:
                    continue  # overlaps the pair before it, as in "aaa"
                left, right = before[at], after[gone]
                if left >= 0 and codes[left] != -1:
                    places[codes[left], codes[at]].discard(left)
                    places[codes[left], made].add(left)
                    touched.add((codes[left], made))
                if codes[right] != -1:
                    places[codes[gone], codes[right]].discard(gone)
                    places[made, codes[right]].add(at)
                    touched.add((made, codes[right]))
                codes[at], codes[gone] = made, -2
                after[at], before[right] = right, at
            del places[pair]
            for new in touched:
                heapq.heappush(queue, (-len(places[new]), new))
        short = {}
        for text, at in zip(strings, begins, strict=True):
            short[text] = []
            while codes[at] != -1:
                short[text].append(codes[at])
                at = after[at]
        return short

    def repair(self, text: str) -> tuple[int, str]:
        """Cost and audit of the cheapest repair, the first in ASCII order among equals."""
        if not text:
            return 0, ""
        whole = self.short[text]
        while len(whole) > 1:  # join what is left in pairs, so that ropes stay shallow
            joined = [self.rule(pair) for pair in zip(whole[::2], whole[1::2], strict=False)]
            whole = joined + whole[len(joined) * 2:]
        options = [(cost + INSERT * _DUE[end], rank, end)
                   for (start, end), (cost, rank, _) in self.matrices[whole[0]].items() if start == EMPTY]
        cost, _, end = min(options)
        return cost, self.audit(whole[0], EMPTY, end) + "I" * _DUE[end]


def apply_edits(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The repaired turns; the role of a new or relabelled one follows from the turn before it."""
    repaired: list[tuple[str, str]] = []
    rest = iter(turns)
    for edit in audit:
        due = "assistant" if repaired and repaired[-1][0][:1] == "u" else "user"
        role, text = (due, "") if edit == "I" else next(rest)
        if edit != "D":
            repaired.append((role if edit == "K" else due, text))
    return repaired


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cheapest edits, and the repaired turns.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Turns go
    by number (null first, ties by role and text), and a null role or text counts
    as one space. ``audit`` has one letter per edit: Keep, Relabel, Delete, Insert.
    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles may not
    follow each other. Repeated rows are duplicates, which are deleted. An empty
    table has no rows. A conversation is held whole, as its result is one row.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit(" ")).alias("role"),
                    F.coalesce("text", F.lit(" ")).alias("text"))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def run(batch: pa.RecordBatch) -> list[pa.Array]:
        whole = batch.column(0).to_pylist()
        rows = [[(t["role"], t["text"]) for t in row] for row in whole]
        numbers = [{t["turn"] for t in row} - {None} for row in whole]
        gaps = [max(n) - min(n) + 1 - len(n) if n else 0 for n in numbers]
        found = [faults(row) for row in rows]
        strings = ["".join(symbol(role, fault) for (role, _), fault in zip(*both, strict=True))
                   for both in zip(rows, found, strict=True)]
        grammar = Grammar(set(strings))
        known = {text: grammar.repair(text) for text in set(strings)}
        counts = [[f.count(kind) for f in found] for kind in ("blank", "duplicate", "truncated")]
        illegal = [sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(row)) for row in rows]
        cost, audits = zip(*(known[text] for text in strings), strict=True)
        repaired = [[{"role": role, "text": text} for role, text in apply_edits(row, audit)]
                    for row, audit in zip(rows, audits, strict=True)]
        return [*(pa.array(c, pa.int64()) for c in (gaps, *counts, illegal, cost)), pa.array(audits, pa.string()),
                pa.array(repaired, pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))]

    return add_columns(grouped, ["turns"], "gaps bigint, blank bigint, duplicate bigint, truncated bigint, "
                       "illegal bigint, cost bigint, audit string, repaired array<struct<role:string,text:string>>", run, ("turns",))
