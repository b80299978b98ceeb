"""Chat formatting with a template that is only called, never looked into.

Successive prefixes of a conversation are rendered and each output is compared
with the one before it. What a turn adds at the end is its span. If an output
does not begin with the one before it, the template rewrites history: then no
spans hold for the whole conversation, and the turn that did it is reported.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.frames import add_columns

Turn = tuple[str, str]  # role, text
Render = Callable[[list[Turn]], str]

#: A private-use character that shows where a template puts a turn's text.
PROBE = ""

_CONTROL = r"(/?s>|/?INST\])"
_PLAIN = re.compile(r"([<\[])(\\*)" + _CONTROL)
_ESCAPED = re.compile(r"([<\[])\\(\\*)" + _CONTROL)
_TURN = re.compile(r"<s>([^\n]*)\n(?:\[INST\])?(.*?)(?:\[/INST\])?</s>", re.DOTALL)


def escape(text: str) -> str:
    """Put a backslash into each control string; those already escaped get one more."""
    return _PLAIN.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def render_tagged(turns: list[Turn]) -> str:
    """``<s>role``, a new line, the text and ``</s>``; a user's text stands in [INST] marks."""
    def mark(role: str, text: str) -> str:
        text = escape(text)
        name = escape(role.replace("\\", "\\\\").replace("\n", "\\n"))
        return f"<s>{name}\n" + (f"[INST]{text}[/INST]" if role == "user" else text) + "</s>"
    return "".join(mark(*turn) for turn in turns)


def read_tagged(formatted: str) -> list[Turn]:
    """The turns that ``render_tagged`` was given."""
    def role(name: str) -> str:
        return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(name))
    return [(role(name), unescape(text)) for name, text in _TURN.findall(formatted)]


def locate_turns(render: Render, turns: list[Turn],
                 wanted: str = "assistant") -> tuple[str, list[int], list[tuple[int, int]], int | None]:
    """Output, end of each turn's span, spans of the wanted role's texts, first rewriting turn.

    The place of a text within its turn is found by rendering the turn once
    more with a single probe character for the text.
    """
    output, ends, texts = "", [], []
    for i, (role, text) in enumerate(turns):
        longer = render(turns[:i + 1])
        if not longer.startswith(output):
            return render(turns), [], [], i
        if role == wanted:
            probed = render([*turns[:i], (role, PROBE)])
            begin = probed.find(PROBE, len(output))
            if begin >= 0 and text:
                texts.append((begin, len(longer) - (len(probed) - begin - 1)))
        output = longer
        ends.append(len(output))
    return output, ends, texts, None


def format_conversations(turns: DataFrame, render: Render = render_tagged,
                         wanted: str = "assistant") -> DataFrame:
    """One row per conversation: its formatted text, spans and loss mask.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Turns
    go by number (null first, ties by role and text); a null role or text
    counts as empty and repeated rows as turns of their own. ``turn_ends`` closes
    each turn's span, ``loss_spans`` (begin, end) are the wanted role's texts in
    code points, and ``rewritten_at`` is the first turn whose rendering changed
    earlier output, else null.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def run(batch: pa.RecordBatch) -> list[pa.Array]:
        found = [locate_turns(render, [(t["role"], t["text"]) for t in row.as_py()], wanted)
                 for row in batch.column(0)]
        output, ends, texts, rewritten = zip(*found, strict=True)
        spans = pa.array([[{"begin": a, "end": b} for a, b in t] for t in texts],
                         pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())])))
        return [pa.array(output, pa.string()), pa.array(ends, pa.list_(pa.int64())), spans,
                pa.array(rewritten, pa.int32())]

    return add_columns(grouped, ["turns"], "formatted string, turn_ends array<bigint>, "
                       "loss_spans array<struct<begin:bigint,end:bigint>>, rewritten_at int",
                       run, drop=("turns",))
