"""Chat formatting with loss masks aligned to tokens.

A conversation is rendered as one text and encoded once, with each token's character range.
Turns are sorted ranges of the same text, so the tokens that carry loss are found by binary
search. Every boundary between a turn's text and its marks is a special token of the
tokenizer, so no token spans one.

The template, for each turn: ``<|endoftext|>role<|endoftext|>text``, and a last mark at the
end. Inside roles and texts, ``<`` and ``|`` with any backslashes between get one more, which
no text can undo; reading back removes it.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotflow.llm.texts import slices

MARK = "<|endoftext|>"
#: Conversations that a task holds as tokens at a time.
AT_ONCE = 64


class Chat(NamedTuple):
    """A formatted conversation: text, token ids, token starts and ends, and loss per token."""

    text: str
    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    loss: np.ndarray


def escaped(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescaped(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


@cache
def _tokenizer(path: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def render(turns: list[tuple[str, str]], tokenizer: str, learned: str = "assistant") -> Chat:
    """The turns (role, text) as one text with its tokens; ``learned`` turns carry loss."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{MARK}{escaped(role)}{MARK}", escaped(text)
        if role == learned:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body]
        at += len(head) + len(body)
    text = "".join(parts) + MARK
    encoded = _tokenizer(tokenizer).encode(text, add_special_tokens=False)
    starts, ends = np.array(encoded.offsets, np.int32).T.copy()
    begins, stops = np.array(spans, np.int32).reshape(-1, 2).T
    loss = np.zeros(len(starts), bool)
    for first, after in zip(np.searchsorted(ends, begins, "right"), np.searchsorted(starts, stops), strict=True):
        loss[first:after] = True
    return Chat(text, np.array(encoded.ids, np.int32), starts, ends, loss)


def read_turns(text: str) -> list[tuple[str, str]]:
    """The turns (role, text) of a formatted conversation."""
    parts = [unescaped(part) for part in text.split(MARK)[1:-1]]
    return list(zip(parts[::2], parts[1::2], strict=True))


def read_loss(chat: Chat) -> list[str]:
    """The texts under the loss mask, one for each run of masked tokens."""
    edges = np.flatnonzero(np.diff(chat.loss, prepend=False, append=False))
    return [unescaped(chat.text[chat.starts[first] : chat.ends[after - 1]])
            for first, after in zip(edges[::2], edges[1::2], strict=True)]


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    """A column with one list for each of the arrays."""
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, arrays)], dtype=np.int32), np.concatenate(arrays))


def format_chats(turns: DataFrame, tokenizer: str | None = None, learned: str = "assistant") -> DataFrame:
    """Each conversation (conv_id) as one text with token ids and loss mask.

    Returns ``conv_id, formatted, ids, starts, ends, loss``. Turns stand in order of ``turn``,
    then role and text; rows without a turn number come first and repeated rows stay. A null
    role or text is empty. One conversation is one text, so it must fit into a task. Other
    columns are ignored. ``tokenizer`` is the path of a byte-level tokenizer with the special
    token ``<|endoftext|>``, by default ``byte_bpe_50k.json`` in $TOKENIZER_DIR.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    empty = F.lit("")
    turn = F.struct(F.col("turn").cast("long").alias("turn"), F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    chats = turns.groupBy(F.col("conv_id").alias("conv")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, AT_ONCE):
            made = [render([(t["role"], t["text"]) for t in one], tokenizer, learned) for one in batch.column(1).to_pylist()]
            texts, *tokens = zip(*made, strict=True)
            columns = [pa.array(texts, pa.string()), *map(_lists, tokens)]
            yield pa.record_batch([batch.column(0), *columns], ["conv", "formatted", "ids", "starts", "ends", "loss"])

    schema = f"conv {chats.schema['conv'].dataType.simpleString()}, formatted string, ids array<int>, starts array<int>, ends array<int>, loss array<boolean>"
    return chats.mapInArrow(run, schema).withColumnRenamed("conv", "conv_id")


def chat_report(chats: DataFrame) -> DataFrame:
    """What formatted conversations hold, read back from their texts, tokens and masks.

    Per conversation: ``n_turns``, ``turns_sha256`` (role, line feed, text, line feed of each
    turn), ``loss_chars`` and ``loss_sha256`` (all text under the mask), ``formatted_chars``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, AT_ONCE):
            rows = []
            for text, *tokens in zip(*batch.columns[1:], strict=True):
                text, tokens = text.as_py(), [part.values.to_numpy(zero_copy_only=False) for part in tokens]
                turns, loss = read_turns(text), "".join(read_loss(Chat(text, *tokens)))
                whole = "".join(f"{role}\n{said}\n" for role, said in turns)
                digests = [hashlib.sha256(x.encode()).hexdigest() for x in (whole, loss)]
                rows.append((len(turns), digests[0], len(loss), digests[1], len(text)))
            columns = zip(*rows, strict=True)
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            names = ["conv", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            yield pa.record_batch([batch.column(0), *map(pa.array, columns, kinds)], names)

    kind = chats.schema["conv_id"].dataType.simpleString()
    schema = f"conv {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return chats.mapInArrow(run, schema).withColumnRenamed("conv", "conv_id")
