"""Formats conversations as token ids with a loss mask, and reads them back.

A turn is ``<|turn|>role<|text|>words of the turn<|end|>``.  The three marks are reserved ids beyond
the vocabulary.  Roles and texts are encoded by themselves and the marks put between
them, so no text can produce a mark, and the tokens of a text do not depend on its
neighbours.  Strings that look like marks of this or another chat format are escaped in the texts, so
the formatted conversation is also safe as plain text.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecast.llm.frames import map_rows
from ratecast.llm.packing import token_ids

TURN, TEXT, END = MARKS = ("<|turn|>", "<|text|>", "<|end|>")
# Reserved ids follow the 50,257 of the vocabulary.
FIRST_MARK = 50_257
# What chat formats use as marks: this one's, those of other models and the vocabulary's own.
CONTROLS = (*MARKS, "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|im_start|>", "<|im_end|>", "<|endoftext|>",
            "<|startoftext|>")
# Backslashes after a control string's first character hide it; escaping adds one and unescaping takes one away.
CONTROL = re.compile("|".join(rf"{re.escape(c[0])}\\*{re.escape(c[1:])}" for c in CONTROLS))
ESCAPED = re.compile("|".join(rf"{re.escape(c[0])}\\+{re.escape(c[1:])}" for c in CONTROLS))
# A conversation is one row up to this turn number, and another row for each further so many.
TURNS_IN_ROW = 1024


def escape(text: str) -> str:
    """The text without control strings.  ``unescape`` gives back any text that went in."""
    return CONTROL.sub(lambda found: found[0][0] + "\\" + found[0][1:], text)


def unescape(text: str) -> str:
    return ESCAPED.sub(lambda found: found[0][0] + found[0][2:], text)


def _ranks_file(tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def assembled(turns: Sequence[tuple[str | None, str | None]], learn: Sequence[str] = ("assistant",),
              tokenizer_dir: str | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Ids and loss mask of (role, text) turns.

    The mask covers the text of the roles to ``learn`` and the end mark after it, which a
    model has to predict as well.
    """
    ranks = _ranks_file(tokenizer_dir)
    turn, text_mark, end = ([FIRST_MARK + i] for i in range(3))
    segments, learned = [], []
    for role, text in turns:
        segments += [turn, token_ids(escape(role or ""), ranks), text_mark, token_ids(escape(text or ""), ranks), end]
        learned += [False, False, False, role in learn, role in learn]
    ends = np.cumsum([0, *map(len, segments)])
    # One up where a learned segment starts and one down where it ends: the running sum is the mask.
    steps = np.zeros(ends[-1] + 1, np.int8)
    np.add.at(steps, ends[:-1][learned], 1)
    np.add.at(steps, ends[1:][learned], -1)
    return np.array([i for segment in segments for i in segment], "<u4"), np.cumsum(steps[:-1], dtype=np.int8)


@lru_cache(maxsize=4)
def _token_bytes(ranks_file: str) -> list[bytes]:
    with open(ranks_file, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranks.get(i, b"") for i in range(FIRST_MARK)] + [mark.encode() for mark in MARKS]


def as_text(ids: np.ndarray, tokenizer_dir: str | None = None) -> str:
    """The ids as plain text, with marks and escapes."""
    known = _token_bytes(_ranks_file(tokenizer_dir))
    return b"".join([known[i] for i in ids.tolist()]).decode()


def turns_of(ids: np.ndarray, mask: np.ndarray, tokenizer_dir: str | None = None) -> list[tuple[str, str, str]]:
    """Role, text and the part of the text that the mask covers, of every turn in the ids."""
    starts, texts, ends = (np.flatnonzero(ids == FIRST_MARK + i) for i in range(3))
    found = []
    for start, middle, end in zip(starts, texts, ends, strict=True):
        own, learned = ids[middle + 1:end], mask[middle + 1:end] == 1
        found.append(tuple(unescape(as_text(part, tokenizer_dir)) for part in (ids[start + 1:middle], own, own[learned])))
    return found


def row_of(turn: str | Column) -> Column:
    """Which row of its conversation a turn is in, from 0; turns without a number are in the first."""
    return F.coalesce(F.floor(F.col(turn) / TURNS_IN_ROW) if isinstance(turn, str) else F.floor(turn / TURNS_IN_ROW), F.lit(0))


def formatted(conversations: DataFrame, learn: Sequence[str] = ("assistant",), tokenizer_dir: str | None = None,
              id_column: str = "conv_id") -> DataFrame:
    """(id, part, ids, loss_mask) of every conversation, from a row per turn with ``turn``, ``role`` and ``text``.

    ``ids`` holds ``<u4`` numbers and ``loss_mask`` a byte for each, 1 where the model learns.  Turns are in
    order of number, those without one first, and equal numbers by role and text; repeated rows
    are repeated turns.  NULL roles and texts count as empty.  Turn numbers from 1,024 on go to further
    parts, so a conversation of any length is spread over tasks; parts never cut a turn.
    """
    turns = (conversations.groupBy(id_column, row_of("turn").alias("part"))
             .agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns")))

    def assemble(turns: list[dict]) -> tuple[bytes, bytes]:
        ids, mask = assembled([(t["role"], t["text"]) for t in turns], learn, tokenizer_dir)
        return ids.tobytes(), mask.tobytes()

    return map_rows(turns, ["turns"], assemble, "ids binary, loss_mask binary", keep=[id_column, "part"])
