"""Chats as training text: typed content parts in, marked turns with a loss mask out.

A turn is written as ``### Role: text</turn>`` and a line end. Its content is a
list of parts; images, audio and documents leave an ordered placeholder like
``<image:1>``. A backslash before every control string and every backslash in a
text makes the format reversible.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from urllib.parse import quote, unquote

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Part kinds that become placeholders, with the tokens that each stands for if the part doesn't say.
ATTACHMENT_TOKENS = {"image": 256, "audio": 128, "document": 512}
_END = "</turn>"
_ESCAPED = re.compile(rf"\\|(?=### |{_END}|<(?:{'|'.join(ATTACHMENT_TOKENS)}):\d)")
_READ = re.compile(rf"\\(.)|### ([^\s:]*): |({_END})|<(?:{'|'.join(ATTACHMENT_TOKENS)}):\d+>", re.S)
PARTS = "array<struct<type: string, text: string, ref: string, tokens: int>>"
TURN = "conv_id long, turn long, formatted string, loss_start long, loss_end long, attachments array<string>, n_tokens long"


def escape(text: str) -> str:
    return _ESCAPED.sub(r"\\\g<0>", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


@dataclass
class PartWriter:
    """Visits the parts of one turn in order and gathers text, attachment references and token counts.

    Text counts a token for each word. Parts of an unknown type are written as
    their text, so nothing is lost.
    """

    written: list[str] = field(default_factory=list)
    attachments: list[str] = field(default_factory=list)
    n_tokens: int = 0

    def visit(self, part: dict) -> None:
        kind = part.get("type")
        if kind in ATTACHMENT_TOKENS:
            self.visit_attachment(kind, part.get("ref") or "", part.get("tokens"))
        else:
            self.visit_text(part.get("text") or "")

    def visit_text(self, text: str) -> None:
        self.written.append(escape(text))
        self.n_tokens += len(text.split())

    def visit_attachment(self, kind: str, ref: str, tokens: int | None) -> None:
        self.attachments.append(ref)
        self.written.append(f"<{kind}:{len(self.attachments)}>")
        self.n_tokens += ATTACHMENT_TOKENS[kind] if tokens is None else int(tokens)


def format_turn(role: str | None, parts: list[dict] | None) -> tuple[str, int, int, list[str], int]:
    """The turn's text, the span of it that is trained on (an assistant's content), attachments and token count."""
    writer = PartWriter()
    for part in parts if parts is not None else []:
        if part is not None:
            writer.visit(part)
    name = quote(role or "", safe="")
    head = f"### {name[:1].upper() + name[1:] if name[:1].islower() else '=' + name}: "
    content = "".join(writer.written)
    start, end = (len(head), len(head) + len(content)) if role == "assistant" else (0, 0)
    return f"{head}{content}{_END}\n", start, end, writer.attachments, writer.n_tokens


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and content, unescaped, of one formatted turn."""
    name, start = "", 0
    for found in _READ.finditer(formatted):
        if found[2] is not None and not start:
            name, start = found[2], found.end()
        elif found[3]:
            role = unquote(name[1:] if name[:1] == "=" else name[:1].lower() + name[1:])
            return role, unescape(formatted[start:found.start()])
    raise ValueError("not a formatted turn")


def format_turns(turns: DataFrame) -> DataFrame:
    """Each row of ``conv_id, turn, role, parts`` as formatted text with its loss span.

    A conversation is its turns' texts in order, so a long one is never held as
    a whole. Null roles and contents are empty; null conversation ids are one
    conversation; repeated rows are repeated turns.
    """
    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            made = [format_turn(role, parts) for role, parts in zip(batch["role"], batch["parts"])]
            out = pd.DataFrame(made, columns=["formatted", "loss_start", "loss_end", "attachments", "n_tokens"])
            yield out.assign(conv_id=batch["conv_id"].array, turn=batch["turn"].array)[
                ["conv_id", "turn", "formatted", "loss_start", "loss_end", "attachments", "n_tokens"]]
    cells = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", F.col("parts").cast(PARTS))
    return cells.mapInPandas(of, TURN)


def text_parts(text: str = "text") -> F.Column:
    """A text column as content of one text part."""
    return F.array(F.struct(F.lit("text").alias("type"), F.col(text).alias("text"), F.lit(None).cast("string").alias("ref"),
                            F.lit(None).cast("int").alias("tokens")))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Checks of whole conversations, read back from their formatted turns.

    ``turns_sha256`` covers role, line end, text, line end of every turn,
    ``loss_sha256`` all text under the loss mask. Turns stream through in order,
    so memory doesn't grow with a conversation.
    """
    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, state = None, None

        def closed() -> tuple:
            n_turns, turns, loss_chars, loss, chars = state
            return (now[0], n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars)

        columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        for batch in batches:
            done = []
            ids = [None if pd.isna(i) else int(i) for i in batch["conv_id"]]
            for conv_id, text, start, end in zip(ids, batch["formatted"], batch["loss_start"], batch["loss_end"]):
                if state is None or now != (conv_id,):
                    if state is not None:
                        done.append(closed())
                    now, state = (conv_id,), [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, content = read_turn(text)
                trained = unescape(text[start:end])
                state[0] += 1
                state[1].update(f"{role}\n{content}\n".encode())
                state[2] += len(trained)
                state[3].update(trained.encode())
                state[4] += len(text)
            yield pd.DataFrame({c: pd.Series([d[i] for d in done], dtype=object) for i, c in enumerate(columns)})
        if state is not None:
            yield pd.DataFrame({c: pd.Series([v], dtype=object) for c, v in zip(columns, closed())})

    ordered = (formatted.select("conv_id", "turn", "formatted", "loss_start", "loss_end").repartition("conv_id")
               .sortWithinPartitions("conv_id", "turn", "formatted"))
    return ordered.mapInPandas(of, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
