"""Conversations as training text: one string each, with the parts to learn marked.

A turn is written as START, its role, a line break, its text and END. All turns
of a batch are put together at once: the pieces' lengths give every piece's
place in the output, and headers and contents are copied there as bytes into
one buffer made for them, which becomes the output column without another copy.

Control strings inside a text are made harmless by a backslash after their
first character. One that already has backslashes there gets one more, so that
the texts can be read back exactly.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.text_arrays import text_bytes
from playmart.session import use_small_batches

START, END = "<|im_start|>", "<|im_end|>\n"

# Strings that chat models read as commands rather than text.
CONTROL = ["<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]"]
_REST = "|".join(re.escape(c[1:]) for c in CONTROL)

FORMATTED = "struct<text:string,loss:array<struct<start:int,end:int>>>"
PARSED = "struct<turns:array<struct<role:string,text:string>>,loss_text:string>"


def escape(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, rf"([<\[])(\\*)({_REST})", r"\1\\\2\3")


def unescape(text: str) -> str:
    return re.sub(rf"([<\[])\\(\\*)({_REST})", r"\1\2\3", text)


def _escape_roles(roles: pa.Array) -> pa.Array:
    roles = pc.replace_substring(pc.replace_substring(roles, "\\", "\\\\"), "\n", "\\n")
    return escape(roles)


def _unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def _format(conversations: pa.Array, learned: str) -> pa.Array:
    turns = conversations.flatten()
    roles, texts = (pc.fill_null(pc.struct_field(turns, name), "") for name in ("role", "text"))
    learn = pc.equal(roles, learned).to_numpy(zero_copy_only=False)
    first = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(conversations), 0).to_numpy())])

    # The pieces of a turn: fixed ones as bytes, those of the columns as (bytes, offsets).
    pieces = [START.encode(), text_bytes(_escape_roles(roles)), b"\n", text_bytes(escape(texts)), END.encode()]
    lengths = np.stack(
        [np.full(len(turns), len(p)) if isinstance(p, bytes) else np.diff(p[1]) for p in pieces], axis=1
    ).astype(np.int64)
    place = np.concatenate([[0], np.cumsum(lengths)])
    starts = place[:-1].reshape(-1, len(pieces))
    out = np.empty(place[-1], dtype=np.uint8)
    for piece, start, length in zip(pieces, starts.T, lengths.T):
        if isinstance(piece, bytes):
            out[start[:, None] + np.arange(len(piece))] = np.frombuffer(piece, dtype=np.uint8)
        else:
            data, offsets = piece
            out[np.repeat(start - offsets[:-1], length) + np.arange(len(data))] = data

    # Learned parts as character positions within their conversation.
    characters = np.concatenate([[0], np.cumsum((out & 0xC0) != 0x80)])
    edges = np.append(starts[:, 0], place[-1])[first]
    conversation = np.repeat(np.arange(len(first) - 1), np.diff(first))
    content = starts[:, 3]
    begin = characters[content] - characters[edges[conversation]]
    end = begin + characters[content + lengths[:, 3]] - characters[content]
    spans = pa.StructArray.from_arrays(
        [pa.array(x[learn].astype(np.int32)) for x in (begin, end)], names=["start", "end"]
    )
    learned_before = np.concatenate([[0], np.cumsum(learn)])[first].astype(np.int32)
    text = pa.Array.from_buffers(
        pa.large_string(), len(first) - 1, [None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(out)]
    )
    loss = pa.ListArray.from_arrays(pa.array(learned_before), spans)
    return pa.StructArray.from_arrays([text.cast(pa.string()), loss], names=["text", "loss"])


def _format_learning(learned: str):
    def format_batch(conversations: pa.Array) -> pa.Array:
        return _format(conversations, learned)

    return F.arrow_udf(format_batch, FORMATTED)


def format_chats(
    rows: DataFrame,
    *,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    learned: str = "assistant",
) -> DataFrame:
    """One row per conversation: its id, `text`, and `loss`, the parts to learn.

    `rows` has one row per turn, put in order of `turn` (then role and text).
    `loss` lists the texts of the role `learned` as character ranges of `text`,
    as escaped there. A null role or text is empty. Repeated rows are repeated
    turns. Rows with a null conversation form one conversation.
    """
    use_small_batches(rows.sparkSession)
    turns = F.sort_array(F.collect_list(F.struct(F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(text).alias("text"))))
    return (
        rows.groupBy(F.col(conversation).alias(conversation))
        .agg(turns.alias("turns"))
        .withColumn("formatted", _format_learning(learned)("turns"))
        .select(conversation, "formatted.text", "formatted.loss")
    )


_TURN = re.compile(f"{re.escape(START)}([^\n]*)\n(.*?){re.escape(END)}", re.DOTALL)


def _parse(texts: pa.Array, losses: pa.Array) -> pa.Array:
    out = []
    for text, loss in zip(texts.to_pylist(), losses.to_pylist()):
        turns = [{"role": _unescape_role(r), "text": unescape(t)} for r, t in _TURN.findall(text)]
        out.append({"turns": turns, "loss_text": "".join(unescape(text[s["start"] : s["end"]]) for s in loss)})
    turn = pa.struct([("role", pa.string()), ("text", pa.string())])
    return pa.array(out, pa.struct([("turns", pa.list_(turn)), ("loss_text", pa.string())]))


def parse_chats(formatted: DataFrame) -> DataFrame:
    """Add to rows of `format_chats` what they say: `turns` (role, text), and `loss_text`, all text to learn."""
    parsed = formatted.withColumn("parsed", F.arrow_udf(_parse, PARSED)("text", "loss"))
    return parsed.select(*formatted.columns, "parsed.turns", "parsed.loss_text")
