"""Format pairs of a preferred and a rejected conversation for preference training.

The turns that both share from the start are rendered once, as the prompt. What follows is rendered for each side, with
the character spans that a model is to learn: the text of the assistant's turns and the marks that end them. Each pair is
read once from its first turn to its last, so the time grows with the number of turns.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|{role}|>\n", "\n<|end|>\n"
LEARNED_ROLE = "assistant"
ROWS_AT_ONCE = 64

Turn = tuple[str, str]
Span = dict[str, int]

_SPANS = "array<struct<start:int,end:int>>"
FORMATTED = f"shared_turns int, prompt string, chosen string, chosen_spans {_SPANS}, rejected string, rejected_spans {_SPANS}"
_SPAN_KIND = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
_KINDS = [pa.int32(), pa.string(), pa.string(), _SPAN_KIND, pa.string(), _SPAN_KIND]


def rendered(turns: list[Turn]) -> tuple[str, list[Span]]:
    """The text of some turns, and where in it stands what the model itself would write."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        opening, body = TURN_START.format(role=role), text + TURN_END
        parts += [opening, body]
        start, at = at + len(opening), at + len(opening) + len(body)
        if role == LEARNED_ROLE:
            spans.append({"start": start, "end": at})
    return "".join(parts), spans


def format_pair(chosen: list[Turn], rejected: list[Turn]) -> tuple[int, str, str, list[Span], str, list[Span]]:
    """``FORMATTED`` for the turns of two conversations."""
    shared = sum(1 for _ in takewhile(lambda pair: pair[0] == pair[1], zip(chosen, rejected)))
    return shared, rendered(chosen[:shared])[0], *rendered(chosen[shared:]), *rendered(rejected[shared:])


def _turns(conversation: list[dict | None] | None) -> list[Turn]:
    return [((turn or {}).get("role") or "", (turn or {}).get("text") or "") for turn in conversation or []]


def format_preferences(pairs: DataFrame) -> DataFrame:
    """(pair_id, shared_turns, prompt, chosen, chosen_spans, rejected, rejected_spans) for each usable pair.

    ``pairs`` has ``pair_id`` and ``chosen`` and ``rejected``, arrays of (role, text) in the order of the turns; other
    columns are ignored. Null texts and roles count as empty and null conversations as having no turns. A pair is left
    out when either side has nothing to learn after the prompt, as with equal conversations. Repeated pairs each give a row.
    """

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                found = [format_pair(*map(_turns, sides)) for sides in zip(part.column("chosen").to_pylist(), part.column("rejected").to_pylist())]
                usable = [i for i, row in enumerate(found) if row[3] and row[5]]
                columns = [pa.array([found[i][k] for i in usable], kind) for k, kind in enumerate(_KINDS)]
                yield pa.record_batch([part.column("pair_id").take(pa.array(usable, pa.int64())), *columns], names=["pair_id", *names])

    names = [field.split()[0] for field in FORMATTED.split(", ")]
    kind = pairs.schema["pair_id"].dataType.simpleString()
    turns = "array<struct<role:string,text:string>>"
    sides = [F.transform(c, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).cast(turns).alias(c) for c in ("chosen", "rejected")]
    return pairs.select("pair_id", *sides).mapInArrow(render, f"pair_id {kind}, {FORMATTED}")
