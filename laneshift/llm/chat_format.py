"""Write conversations as single texts with marked turns, and read them back.

Each turn becomes ``<|role|>``, a line break, its text, ``<|end|>`` and a line
break. So that no text can imitate a mark, a backslash goes between the two
characters of ``<|`` and ``|>`` wherever they stand in a role or text, and one
more where backslashes already stand between them; reading takes one out again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEARNED_ROLE = "assistant"
_OPEN, _CLOSE = re.compile(r"([<|]\\*)(?=[|>])"), re.compile(r"([<|]\\*)\\(?=[|>])")
_TURN = re.compile(r"<\|(.*?)\|>\n(.*?)<\|end\|>\n", re.DOTALL)

_SPANS = pa.list_(pa.struct([("first", pa.int64()), ("past", pa.int64())]))


def escaped(texts: pa.Array) -> pa.Array:
    """The texts with backslashes where they could be read as marks; null as empty."""
    texts = pc.fill_null(texts, "")
    at = np.flatnonzero(pc.match_substring_regex(texts, r"[<|]\\*[|>]").to_numpy(zero_copy_only=False))
    if not len(at):
        return texts
    new = texts.to_pylist()
    for i in at.tolist():
        new[i] = _OPEN.sub(r"\1\\", new[i])
    return pa.array(new, texts.type)


def unescaped(text: str) -> str:
    return _CLOSE.sub(r"\1", text)


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts one after another, and the length of each."""
    texts = texts.cast(pa.large_binary())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[bounds[0] : bounds[-1]] if raw else np.empty(0, np.uint8)
    return data, np.diff(bounds)


def assemble(conversation: np.ndarray, roles: pa.Array, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Format turns that are sorted by conversation (numbered from 0).

    Returns one text per conversation and the spans of characters to learn.
    All headers, texts and ends are copied at once into one buffer, to places
    that follow from the running sum of their lengths."""
    learned = pc.equal(pc.fill_null(roles, ""), LEARNED_ROLE).to_numpy(zero_copy_only=False)
    texts = escaped(texts)
    mark = [pa.scalar(x, roles.type) for x in ("<|", "|>\n", "")]
    heads = pc.binary_join_element_wise(mark[0], escaped(roles), *mark[1:])
    n, tail = len(texts), np.frombuffer(b"<|end|>\n", np.uint8)
    parts = [_bytes(heads), _bytes(texts), (np.tile(tail, n), np.full(n, len(tail)))]
    source = np.concatenate([data for data, _ in parts])
    length = np.stack([size for _, size in parts], 1)
    before = np.cumsum([0, *(len(data) for data, _ in parts[:-1])])
    begin = np.stack([b + np.append(0, np.cumsum(size)[:-1]) for b, (_, size) in zip(before, parts, strict=True)], 1)
    end = np.cumsum(length.ravel())
    shift = begin.ravel() - (end - length.ravel())
    buffer = source[np.arange(len(source)) + np.repeat(shift, length.ravel())]
    last = np.flatnonzero(np.append(conversation[1:] != conversation[:-1], True))
    offsets = np.append(0, end.reshape(-1, 3)[last, 2])
    formatted = pa.Array.from_buffers(pa.large_string(), len(last), [None, pa.py_buffer(offsets), pa.py_buffer(buffer)])

    # The same sums over characters give the spans to learn.
    chars = np.stack([pc.utf8_length(heads).to_numpy(), pc.utf8_length(texts).to_numpy(), np.full(n, len(tail))], 1).astype(np.int64)
    upto = np.cumsum(chars.ravel()).reshape(-1, 3)
    first_turn = np.append(0, last[:-1] + 1)
    start = np.append(0, upto[:, 2])[first_turn]
    past = upto[:, 1] - start[conversation]
    spans = pa.StructArray.from_arrays([pa.array((past - chars[:, 1])[learned]), pa.array(past[learned])], ["first", "past"])
    bounds = np.append(0, np.cumsum(np.bincount(conversation[learned], minlength=len(last)))).astype(np.int32)
    return formatted, pa.ListArray.from_arrays(pa.array(bounds), spans)


def format_conversations(turns: DataFrame) -> DataFrame:
    """One text per conversation from rows of conv_id, turn, role and text.

    Returns conv_id, ``formatted`` and ``learned``, the spans of characters
    that the assistant wrote. Turns are ordered by number; rows with the same
    number follow by role and text, and repeated rows stay. A null role or text
    is empty; a null turn number comes first; turns without conv_id form one
    conversation. Other columns are left out. An empty table gives no rows.

    Turns are sorted by conversation and stream through the tasks, which hold
    one batch and the conversation in hand.
    """
    order = ["conv_id", "turn", "role", "text"]
    kind = turns.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(table: pa.Table) -> Iterator[pa.RecordBatch]:
            if table.num_rows:
                ids = pa.concat_arrays(table["conv_id"].chunks)
                new = _changes(ids)
                roles, texts = (pa.concat_arrays(table[c].cast(pa.large_string()).chunks) for c in ("role", "text"))
                formatted, learned = assemble(np.cumsum(new) - 1, roles, texts)
                columns = [ids.filter(pa.array(new)), formatted.cast(pa.string()), learned.cast(_SPANS)]
                yield pa.RecordBatch.from_arrays(columns, names=["conv_id", "formatted", "learned"])

        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            if waiting:
                edge = pa.concat_arrays([waiting[-1]["conv_id"].slice(waiting[-1].num_rows - 1), batch["conv_id"].slice(0, 1)])
            starts = np.flatnonzero(_changes(batch["conv_id"]))
            if waiting and not _changes(edge)[1]:
                starts = starts[1:]
            if len(starts):  # all before the last start is complete
                yield from out(pa.Table.from_batches([*waiting, batch.slice(0, starts[-1])], batch.schema))
                waiting, batch = [], batch.slice(starts[-1])
            waiting.append(batch)
        if waiting:
            yield from out(pa.Table.from_batches(waiting))

    rows = turns.select(*order).repartition("conv_id").sortWithinPartitions(*order)
    return rows.mapInArrow(run, f"conv_id {kind}, formatted string, learned array<struct<first:long,past:long>>")


def _changes(ids: pa.Array) -> np.ndarray:
    """True where a value differs from the one before; nulls equal each other."""
    if not len(ids):
        return np.empty(0, bool)
    codes = ids.dictionary_encode("encode").indices.to_numpy()
    return np.append(True, codes[1:] != codes[:-1])


def read_conversation(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted conversation."""
    return [(unescaped(role), unescaped(text)) for role, text in _TURN.findall(formatted)]


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back and sum up turns and texts to learn."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch["formatted"].to_pylist(), batch["learned"].to_pylist(), strict=True):
                turns = read_conversation(text)
                learned = "".join(unescaped(text[s["first"] : s["past"]]) for s in spans)
                whole = "".join(f"{role}\n{said}\n" for role, said in turns)
                digest = [hashlib.sha256(x.encode()).hexdigest() for x in (whole, learned)]
                rows.append((len(turns), digest[0], len(learned), digest[1], len(text)))
            types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True) if rows else [()] * 5, types, strict=True)]
            yield pa.RecordBatch.from_arrays([batch["conv_id"], *columns], names=names)

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.mapInArrow(
        run, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )


def format_and_digest(turns: DataFrame) -> DataFrame:
    """Per conversation what reading its formatted text gives."""
    return conversation_digests(format_conversations(turns))
