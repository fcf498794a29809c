"""Chat formatting with a grammar that reads its own output back.

A turn is rendered between control strings:

    user         [INST]text[/INST]
    assistant    text</s>
    any other    [ROLE name]text[/ROLE]

A text that holds such a string could pass for another turn. Each rendered
turn is therefore parsed again and compared with its source; where they
differ, the conflicting control strings are escaped by a backslash after their
first character, until the parser returns the source.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from breakline.session import ship_package

CONTROLS = ("[INST]", "[/INST]", "</s>", "[ROLE ", "[/ROLE]")
_PLAIN = re.compile("|".join(rf"{re.escape(c[0])}(?=\\*{re.escape(c[1:])})" for c in CONTROLS))
_ESCAPED = re.compile("|".join(rf"(?<={re.escape(c[0])})\\(?=\\*{re.escape(c[1:])})" for c in CONTROLS))
_ROLE_CODES = {"%": "%25", "]": "%5D"}

Turn = tuple[str, str]


def escape(text: str) -> str:
    """Add one backslash inside every control string, escaped before or not."""
    return _PLAIN.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    """Take one backslash out of every escaped control string."""
    return _ESCAPED.sub("", text)


def parse(rendered: str) -> list[Turn]:
    """Turns of a rendered conversation, read from left to right without going back."""
    turns, at = [], 0
    while at < len(rendered):
        role, close = "assistant", "</s>"
        if rendered.startswith("[INST]", at):
            role, close, at = "user", "[/INST]", at + len("[INST]")
        elif rendered.startswith("[ROLE ", at):
            end = rendered.find("]", at)
            if end < 0:
                raise ValueError("a role has no end")
            role = rendered[at + len("[ROLE ") : end].replace("%5D", "]").replace("%25", "%")
            close, at = "[/ROLE]", end + 1
        end = rendered.find(close, at)
        if end < 0:
            raise ValueError(f"a turn has no {close}")
        turns.append((role, unescape(rendered[at:end])))
        at = end + len(close)
    return turns


def _wrap(role: str, text: str) -> str:
    if role == "user":
        return f"[INST]{text}[/INST]"
    if role == "assistant":
        return f"{text}</s>"
    return f"[ROLE {re.sub('[]%]', lambda m: _ROLE_CODES[m[0]], role)}]{text}[/ROLE]"


def render(role: str, text: str) -> str:
    """One turn as text that parses back to it."""
    body = text
    while True:
        rendered = _wrap(role, body)
        try:
            if parse(rendered) == [(role, text)]:
                return rendered
        except ValueError:
            pass
        if body != text:
            raise ValueError(f"the turn of role {role!r} can't be told from its template")
        body = escape(text)


def format_turns(rows: DataFrame) -> DataFrame:
    """(conv_id, turn, formatted) for rows (conv_id, turn, role, text).

    The texts of a conversation's rows, joined in order, are the formatted
    conversation. A null role or text counts as empty; repeated rows are
    repeated turns.
    """
    ship_package(rows.sparkSession)

    def batch(roles: pa.Array, texts: pa.Array) -> pa.Array:
        return pa.array([render(r.as_py() or "", t.as_py() or "") for r, t in zip(roles, texts)], pa.string())

    batch.__annotations__ = {"roles": pa.Array, "texts": pa.Array, "return": pa.Array}
    return rows.select("conv_id", "turn", F.arrow_udf(batch, "string")("role", "text").alias("formatted"))


def read_back(formatted: DataFrame) -> DataFrame:
    """Per conversation, what a trainer reads: turns, text under the loss mask, and their digests.

    Turns arrive sorted, and a task keeps only running digests of the current
    conversation, so its memory does not depend on a conversation's length.
    Turns of the same number are read in the order of their text.
    """
    ship_package(formatted.sparkSession)
    kind = formatted.schema["conv_id"].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

        def closed(state) -> tuple:
            conv_id, n, turns, chars, loss, length = state
            return conv_id, n, turns.hexdigest(), chars, loss.hexdigest(), length

        def out(rows: list[tuple], of: pa.DataType) -> pa.RecordBatch:
            kinds = [of, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

        state, of = None, None
        for batch in batches:
            done, of = [], batch.column("conv_id").type
            for conv_id, text in zip(batch.column("conv_id"), batch.column("formatted")):
                conv_id, text = conv_id.as_py(), text.as_py()
                if state is None or state[0] != conv_id:
                    if state:
                        done.append(closed(state))
                    state = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                state[5] += len(text)
                for role, said in parse(text):
                    state[1] += 1
                    state[2].update(f"{role}\n{said}\n".encode())
                    if role == "assistant":
                        state[3] += len(said)
                        state[4].update(said.encode())
            if done:
                yield out(done, of)
        if state:
            yield out([closed(state)], of)

    schema = f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
    return ordered.select("conv_id", "formatted").mapInArrow(digest, schema)


def conversation_report(rows: DataFrame) -> DataFrame:
    """Format all conversations and read them back."""
    return read_back(format_turns(rows))
