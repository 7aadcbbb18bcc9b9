"""Conversations as training text, with a mask over the tokens that are learned from.

A conversation is rendered whole and encoded once, with each token's place in the
text.  The places of the learned turns are sorted, and so are the tokens, so the
tokens under the mask are found by binary search.

Turns look like ``<|turn|>role<|text|>text<|end|>``.  The three marks are tokens of their
own, so no token reaches over the edge of a text.  Inside roles and texts, ``<|`` gets a
backslash in between (``<\\|``, and one more where there are some), which leaves no mark or
special token of the vocabulary there and can be undone exactly.
"""

from __future__ import annotations

import hashlib
import re
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.workers import Shipped, prepare, tokenizer_file

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: The role whose texts are learned from.
LEARNED_ROLE = "assistant"

_TURN = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.DOTALL)


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def render(turns: list[tuple[str, str]], learned: str = LEARNED_ROLE) -> tuple[str, list[tuple[int, int]]]:
    """The text of a conversation, and where the learned texts begin and end in it."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = TURN + escape(role) + TEXT, escape(text)
        if role == learned:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def token_mask(starts: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """1 for tokens that start inside one of the sorted spans; ``starts`` is sorted too."""
    mask = np.zeros(len(starts), dtype=np.int8)
    if spans:
        for a, b in np.searchsorted(starts, np.array(spans)):
            mask[a:b] = 1
    return mask


def _tokenizer(data: bytes):
    from tokenizers import Tokenizer, processors

    t = Tokenizer.from_buffer(data)
    t.add_special_tokens([TURN, TEXT, END])
    t.post_processor = processors.ByteLevel(trim_offsets=False)  # tokens keep their leading space
    return t


def format_conversations(turns: DataFrame, tokenizer: str | None = None, learned: str = LEARNED_ROLE) -> DataFrame:
    """``(conv_id, formatted, ids, loss_mask)``: one row per conversation of ``turns``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.  Turns
    follow ``turn``, and equal ones role and text.  A null role or text is empty, and
    repeated rows are turns like others.  Turns without a ``conv_id`` form one conversation.
    """
    spark = turns.sparkSession
    prepare(spark)
    shipped = Shipped(spark, tokenizer_file("byte_bpe_50k.json", tokenizer), _tokenizer)

    @F.pandas_udf("formatted string, ids array<int>, loss_mask array<tinyint>")
    def encode(conversations: pd.Series) -> pd.DataFrame:
        rendered = [render([(t["role"], t["text"]) for t in turns], learned) for turns in conversations]
        coded = shipped.get().encode_batch([text for text, _ in rendered], add_special_tokens=False)
        masks = [token_mask(np.array([a for a, _ in c.offsets], dtype=np.int64), spans)
                 for c, (_, spans) in zip(coded, rendered, strict=True)]
        return pd.DataFrame({"formatted": [text for text, _ in rendered],
                             "ids": [np.array(c.ids, dtype=np.int32) for c in coded], "loss_mask": masks})

    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return whole.select("conv_id", encode("turns").alias("f")).select("conv_id", "f.*")


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a rendered conversation."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def conversation_digests(formatted: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Checksums of what formatted conversations hold, to compare with their source.

    The turns are parsed from the text; what is learned from is decoded from the tokens
    under the mask.
    """
    spark = formatted.sparkSession
    shipped = Shipped(spark, tokenizer_file("byte_bpe_50k.json", tokenizer), _tokenizer)

    @F.pandas_udf("n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string")
    def digest(texts: pd.Series, ids: pd.Series, masks: pd.Series) -> pd.DataFrame:
        decode, rows = shipped.get().decode, []
        for text, tokens, mask in zip(texts, ids, masks, strict=True):
            turns = read_turns(text)
            whole = "".join(f"{role}\n{said}\n" for role, said in turns)
            runs = groupby(zip(tokens.tolist(), mask.tolist(), strict=True), key=lambda x: x[1])
            learned = "".join(unescape(decode([t for t, _ in run], skip_special_tokens=False))
                              for under, run in runs if under)
            rows.append((len(turns), hashlib.sha256(whole.encode()).hexdigest(), len(learned),
                         hashlib.sha256(learned.encode()).hexdigest()))
        return pd.DataFrame(rows, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256"])

    return (formatted.select("conv_id", digest("formatted", "ids", "loss_mask").alias("d"),
                             F.char_length("formatted").cast("long").alias("formatted_chars"))
            .select("conv_id", "d.*", "formatted_chars"))
