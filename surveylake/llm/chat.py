"""Chat formatting with loss masks that follow the text, not guesses about tokens.

A conversation is rendered as one string in which control strings mark each turn's role, text and end.
Whatever looks like a control string inside a role or text is escaped reversibly. The string is encoded
once, and the sorted spans of assistant texts are intersected with the token spans by binary search.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: Tokens that a task gathers before it hands them on, so that its memory doesn't grow with the conversations in a batch.
PIECE_TOKENS = 200_000
_TURNS = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.S)


def escape(text: str) -> str:
    r"""No control string is left: every ``<``, backslashes, ``|`` gets one backslash more."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    """What ``escape`` was given."""
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def render(turns: list[tuple[str | None, str | None]], learn_from: str = "assistant") -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation and the span of each text of the role to learn from."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = TURN + escape(role or "") + TEXT, escape(text or "")
        if role == learn_from:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts, read back from a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in _TURNS.findall(formatted)]


def mask_tokens(offsets: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """Which tokens (start, end) overlap a span; both are sorted, and spans don't touch each other."""
    starts, ends = np.array(spans, "int64").reshape(-1, 2).T
    after = np.searchsorted(ends, offsets[:, 0], side="right")  # the first span that ends after the token's start
    inside = after < len(starts)
    inside[inside] = starts[after[inside]] < offsets[inside, 1]
    return inside & (offsets[:, 1] > offsets[:, 0])


def masked_texts(formatted: str, starts: np.ndarray, ends: np.ndarray, mask: np.ndarray) -> list[str]:
    """The text under each unbroken run of masked tokens, without escapes."""
    edges = np.flatnonzero(np.diff(np.r_[False, mask, False]))
    return [unescape(formatted[starts[first]:ends[past - 1]]) for first, past in edges.reshape(-1, 2)]


def load_tokenizer(vocabulary: str) -> Tokenizer:
    """The vocabulary with the three control strings as tokens of their own, numbered after its last."""
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.add_special_tokens([AddedToken(mark, normalized=False, special=True) for mark in (TURN, TEXT, END)])
    return tokenizer


def encode_turns(batches: Iterator[pd.DataFrame], tokenizer: Tokenizer, learn_from: str = "assistant",
                 piece: int = PIECE_TOKENS) -> Iterator[pd.DataFrame]:
    """``_key`` and ``turns`` of conversations, encoded, in pieces that end with the conversation that reaches ``piece`` tokens."""
    for batch in batches:
        keys, rows, tokens = batch["_key"], [], 0
        for past, own in enumerate(batch["turns"], 1):
            formatted, spans = render([(each["role"], each["text"]) for each in own], learn_from)
            encoded = tokenizer.encode(formatted, add_special_tokens=False)
            offsets = np.array(encoded.offsets, "int64").reshape(-1, 2)
            rows.append((formatted, np.array(encoded.ids, "int32"), offsets[:, 0], offsets[:, 1], mask_tokens(offsets, spans)))
            tokens += len(offsets)
            if tokens >= piece or past == len(batch):
                out = pd.DataFrame(rows, columns=["formatted", "ids", "starts", "ends", "loss_mask"])
                out.insert(0, "_key", keys.iloc[past - len(rows):past].array)
                yield out
                rows, tokens = [], 0


def format_conversations(turns: DataFrame, vocabulary_file: str, conversation: str = "conv_id", turn: str = "turn",
                         role: str = "role", text: str = "text", learn_from: str = "assistant") -> DataFrame:
    """One row per conversation: ``formatted``, ``ids``, ``starts`` and ``ends`` of tokens, and ``loss_mask``.

    Turns follow ``turn`` (null first); equal numbers are ordered by role and text, and repeated rows are
    repeated turns. Null roles and texts count as empty. The loss mask covers exactly the texts of
    ``learn_from``, without control strings. Rows with a null conversation form one conversation.
    """
    vocabulary = turns.sparkSession.sparkContext.broadcast(Path(vocabulary_file).read_text(encoding="utf-8"))
    kind = dict(turns.dtypes)[conversation]
    gathered = turns.groupBy(F.col(conversation).alias("_key")).agg(F.sort_array(F.collect_list(F.struct(
        F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(text).alias("text")))).alias("turns"))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return encode_turns(batches, load_tokenizer(vocabulary.value), learn_from)

    return gathered.mapInPandas(encode, f"_key {kind}, formatted string, ids array<int>, starts array<long>, "
                                        "ends array<long>, loss_mask array<boolean>").withColumnRenamed("_key", conversation)
