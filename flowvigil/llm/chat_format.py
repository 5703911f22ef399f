"""Chat formatting with a loss mask that is aligned to tokens.

Conversations are rendered with turn markers, encoded once with character
offsets, and each token is looked up in the sorted spans of the assistant
turns.  The markers are special tokens and their strings are escaped inside
texts, so no token reaches over a turn's edge and every text can be read back.

``<turn>role<text>text</turn>`` is one turn.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowvigil.llm.storage import map_batches

TURN, TEXT, END = "<turn>", "<text>", "</turn>"
PART_CHARS = 1 << 20

_CONTROL = re.compile(r"<(?=[/t|])")
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_TURN = re.compile(f"{TURN}(.*?){TEXT}(.*?){END}", re.DOTALL)

FORMATTED = (
    "conv_id long, part long, text string, token_ids array<int>, loss_mask array<boolean>, "
    "loss_starts array<long>, loss_ends array<long>"
)
DIGESTS = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long, n_tokens long, n_loss_tokens long"
)


def escape(text: str) -> str:
    """Make sure that no marker and no special token of a vocabulary stands in ``text``."""
    return _CONTROL.sub(r"<\\", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


class _Part(NamedTuple):
    """Consecutive whole turns of one conversation."""

    conv_id: int
    number: int
    text: str
    starts: list[int]
    ends: list[int]


def _render(batches: Iterator[pa.RecordBatch], learn_from: str) -> Iterator[_Part]:
    """Join sorted turns into parts, with the spans of the texts to learn from."""
    conv, number, size, pieces, starts, ends = None, 0, 0, [], [], []
    for batch in batches:
        for conv_id, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if pieces and (conv_id != conv or size >= PART_CHARS):
                yield _Part(conv, number, "".join(pieces), starts, ends)
                number, size, pieces, starts, ends = number + 1, 0, [], [], []
            if conv_id != conv:
                conv, number = conv_id, 0
            head = f"{TURN}{escape(role or '')}{TEXT}"
            body = escape(text or "")
            if role == learn_from:
                starts.append(size + len(head))
                ends.append(size + len(head) + len(body))
            pieces += [head, body, END]
            size += len(head) + len(body) + len(END)
    if pieces:
        yield _Part(conv, number, "".join(pieces), starts, ends)


def _encode(parts: list[_Part], tokenizer) -> pa.RecordBatch:
    rows = []
    for part, coded in zip(
        parts, tokenizer.encode_batch([p.text for p in parts], add_special_tokens=False), strict=True
    ):
        offsets = np.array(coded.offsets, np.int64).reshape(-1, 2)
        starts, ends = np.array([-1, *part.starts]), np.array([-1, *part.ends])
        span = np.searchsorted(starts, offsets[:, 0], "right") - 1
        learned = (offsets[:, 1] <= ends[span]) & (offsets[:, 0] < offsets[:, 1])
        edges = np.flatnonzero(np.diff(np.concatenate([[0], np.where(learned, span, 0), [0]])))
        runs = [(a, b) for a, b in zip(edges, edges[1:], strict=False) if learned[a]]
        rows.append(
            (
                part.conv_id, part.number, part.text, coded.ids, learned.tolist(),
                [int(offsets[a, 0]) for a, _ in runs], [int(offsets[b - 1, 1]) for _, b in runs],
            )
        )
    return pa.RecordBatch.from_pylist(
        [dict(zip(_ARROW.names, row, strict=True)) for row in rows], schema=_ARROW
    )


_ARROW = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.int64(),
        "text": pa.string(),
        "token_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
        "loss_starts": pa.list_(pa.int64()),
        "loss_ends": pa.list_(pa.int64()),
    }
)


def format_conversations(
    conversations: DataFrame, tokenizer_file: str, learn_from: str = "assistant"
) -> DataFrame:
    """Render and encode conversations given as ``conv_id, turn, role, text``.

    Returns ``conv_id, part, text, token_ids, loss_mask, loss_starts, loss_ends``.
    ``loss_mask`` marks the tokens of the turns of role ``learn_from``; the
    starts and ends are the characters of ``text`` that these tokens cover, one
    run for each non-empty turn.  A conversation is one row, or several parts
    of whole turns when it has over a million characters.

    Turns are ordered by ``turn``, nulls last, then by role and text.  Null
    roles and texts count as empty, repeated rows as turns of their own, and
    rows without ``conv_id`` as one conversation.  ``tokenizer_file`` is a
    byte-level tokenizer that every executor can read.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import AddedToken, Tokenizer, processors

        tokenizer = Tokenizer.from_file(tokenizer_file)
        tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)
        tokenizer.add_special_tokens([AddedToken(m, normalized=False) for m in (TURN, TEXT, END)])
        waiting, size = [], 0
        for part in _render(batches, learn_from):
            waiting.append(part)
            size += len(part.text)
            if size >= PART_CHARS:
                yield _encode(waiting, tokenizer)
                waiting, size = [], 0
        if waiting:
            yield _encode(waiting, tokenizer)

    return (
        conversations.select(F.col("conv_id").cast("long"), "turn", "role", "text")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", F.col("turn").asc_nulls_last(), "role", "text")
        .select("conv_id", "role", "text")
        .transform(map_batches, encode, FORMATTED)
    )


def read_turns(text: str) -> list[tuple[str, str]]:
    """The roles and texts behind a formatted text."""
    return [(unescape(role), unescape(body)) for role, body in _TURN.findall(text)]


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back and sum each up in one row.

    Digests cover role, line break, text, line break of every turn, and all
    characters under the loss mask.  Expects the rows as ``format_conversations``
    returns them, with the parts of a conversation in order.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, sums, done = None, None, []
        names = [field.split()[0] for field in DIGESTS.split(", ")]
        for batch in batches:
            for row in batch.to_pylist():
                if sums is None or row["part"] == 0:
                    if sums:
                        done.append(sums)
                    conv, sums = row["conv_id"], [0, hashlib.sha256(), 0, hashlib.sha256(), 0, 0, 0]
                    sums.insert(0, conv)
                for role, body in read_turns(row["text"]):
                    sums[1] += 1
                    sums[2].update(f"{role}\n{body}\n".encode())
                for a, b in zip(row["loss_starts"], row["loss_ends"], strict=True):
                    learned = unescape(row["text"][a:b])
                    sums[3] += len(learned)
                    sums[4].update(learned.encode())
                sums[5] += len(row["text"])
                sums[6] += len(row["token_ids"])
                sums[7] += sum(row["loss_mask"])
            if done:
                yield _digest_rows(done, names)
                done = []
        if sums:
            yield _digest_rows([sums], names)

    return formatted.transform(map_batches, digest, DIGESTS)


def _digest_rows(rows: list[list], names: list[str]) -> pa.RecordBatch:
    plain = [[x if isinstance(x, int | None) else x.hexdigest() for x in row] for row in rows]
    columns = [list(c) for c in zip(*plain, strict=True)]
    types = [pa.string() if name.endswith("sha256") else pa.int64() for name in names]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names
    )
