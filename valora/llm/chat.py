"""Format conversations as token sequences with a loss mask, turn by turn.

A turn reads `<turn>role<says>text</turn>`. The three control strings have token ids of their own, which no text can
produce because role and text are encoded separately. Where a text contains a control string, a backslash is put after
its `<`, so that the decoded sequence can be split into turns again without loss.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CONTROLS = ("<turn>", "<says>", "</turn>")
VOCABULARY = "byte_bpe_50k.tiktoken"
#: How the vocabulary's training text was split.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_TURN = re.compile(r"<turn>(.*?)<says>(.*?)</turn>", re.DOTALL)


@lru_cache(maxsize=2)
def encoding(path: str) -> tiktoken.Encoding:
    """The tokenizer of a rank file, with the control strings as the first free ids."""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    free = max(ranks.values()) + 1
    return tiktoken.Encoding("turns", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={c: free + i for i, c in enumerate(CONTROLS)})


def escape(text: str) -> str:
    return re.sub(r"<(\\*)(turn>|says>|/turn>)", r"<\\\1\2", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)(turn>|says>|/turn>)", r"<\1\2", text)


def format_turns(conversations: DataFrame, vocabulary: str | None = None, trained_role: str = "assistant") -> DataFrame:
    """Encode every turn of `conversations` (conv_id, turn, role, text).

    Returns one row for each input row: conv_id, part (its number in the conversation, from 0), tokens and loss_mask
    (true for the text tokens of `trained_role`). The sequence of a conversation is its parts in order; a conversation
    of any length is thus never held in one row. Turns are ordered by `turn`, nulls first, and by role and text where it
    repeats. Null roles and texts are empty. Other columns are ignored. `vocabulary` is the path of a rank file, by
    default the one in the folder that TOKENIZER_DIR names."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    order = ["conv_id", "turn", "role", "text"]
    rows = conversations.select("conv_id", "turn", *(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")))
    kind = rows.schema["conv_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, last, part = encoding(path), object(), 0
        start, says, end = (tokenizer.encode_single_token(c) for c in CONTROLS)
        for batch in batches:
            tokens, edges, parts = [], [], []
            for conversation, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text")), strict=True):
                part, last = (part + 1 if conversation == last else 0), conversation
                head, body = (tokenizer.encode_ordinary(escape(t)) for t in (role, text))
                tokens.append([start, *head, says, *body, end])
                edges.append((len(head) + 2, len(head) + 2 + len(body) if role == trained_role else len(head) + 2))
                parts.append(part)
            if not tokens:
                continue
            first = np.cumsum([0, *map(len, tokens)])
            change = np.zeros(first[-1] + 1, np.int8)  # +1 where a trained text begins, -1 after its end
            begin, stop = np.array(edges).T + first[:-1]
            np.add.at(change, begin, 1)
            np.add.at(change, stop, -1)
            mask, offsets = np.cumsum(change[:-1]) > 0, pa.array(first, pa.int32())
            yield pa.record_batch({
                "conv_id": batch["conv_id"], "part": pa.array(parts, pa.int64()),
                "tokens": pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(tokens), pa.int32())), "loss_mask": pa.ListArray.from_arrays(offsets, pa.array(mask))})

    return rows.repartition("conv_id").sortWithinPartitions(*order).mapInArrow(encode, f"conv_id {kind}, part long, tokens array<int>, loss_mask array<boolean>")


def read_back(formatted: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Decode formatted conversations and digest what they say, to compare them with their source.

    Returns for each conversation: conv_id, n_turns, turns_sha256 (of role, newline, text, newline for each turn),
    loss_chars and loss_sha256 (length and digest of all text under the loss mask, unescaped) and formatted_chars
    (length of the decoded sequence). Turns are read one after the other, so only one is in memory."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    kind = formatted.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, own = encoding(path), None
        for batch in batches:
            done = []
            for row, conversation in enumerate(batch["conv_id"].to_pylist()):
                if own is None or own[0] != conversation:
                    done += [own] if own else []
                    own = [conversation, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                tokens, mask = (batch[c][row].values.to_numpy(zero_copy_only=False) for c in ("tokens", "loss_mask"))
                text, trained = tokenizer.decode(tokens.tolist()), unescape(tokenizer.decode(tokens[mask].tolist()))
                for role, said in _TURN.findall(text):
                    own[1] += 1
                    own[2].update(f"{unescape(role)}\n{unescape(said)}\n".encode())
                own[3] += len(trained)
                own[4].update(trained.encode())
                own[5] += len(text)
            yield _digests(done)
        yield _digests([own] if own else [])

    def _digests(done: list) -> pa.RecordBatch:
        kinds = [formatted_type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        values = [[v.hexdigest() if hasattr(v, "hexdigest") else v for v in column] for column in zip(*done, strict=True)] or [[]] * len(names)
        return pa.record_batch([pa.array(v, k) for v, k in zip(values, kinds, strict=True)], names)

    formatted_type = pa.string() if kind == "string" else pa.int64() if kind == "bigint" else pa.int32()
    return formatted.repartition("conv_id").sortWithinPartitions("conv_id", "part").mapInArrow(
        digest, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
