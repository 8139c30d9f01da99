"""Fast exact tokenization of many texts with a tokenizer of the tokenizers library.

Texts are cut before words and between ASCII letters and signs, where the
tokenizers used here always start a new piece of their own. Equal pieces of
text give equal tokens, so a worker encodes each distinct piece once and
remembers it.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from laneshift.llm.rows import KEPT

# Distinct pieces that a worker remembers, and the longest one, in bytes.
REMEMBERED = 700_000
LONGEST = 48

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
# ASCII letters are 1, other visible ASCII is 2, except for the apostrophe, which contractions hold.
_SORT = np.zeros(256, np.uint8)
_SORT[0x21:0x7F] = 2
_SORT[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = 1
_SORT[0x27] = 0
# White space and separators beyond ASCII, and the four ASCII separators.
_RARE_SPACE = r"\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"


def piece_starts(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """True at each byte where a piece starts.

    A piece is a word or run of signs with the space before it, or a run of
    white space less the space that belongs to the next word. ``begin`` and ``end`` bound the
    texts within ``data``.
    """
    n = len(data)
    space = np.zeros(n + 2, bool)
    space[1:-1] = _SPACE[data]
    now, before, after = space[1:-1], space[:-2], space[2:]
    starts = now & (~before | ~after)
    starts[1:] |= ~now[1:] & before[1:] & (data[:-1] != 0x20)
    sort = _SORT[data]
    starts[1:] |= (sort[1:] ^ sort[:-1]) == 3
    full = end > begin
    last = end[full] - 1
    starts[last] &= ~(now[last] & before[last])
    starts[begin[full]] = True
    return starts


def _byte_level_ranks(spec: dict) -> dict[bytes, int] | None:
    """Token bytes and ids of a plain byte-level BPE tokenizer, None for another kind."""
    split = spec.get("pre_tokenizer") or {}
    if spec.get("normalizer") or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or not split.get("use_regex"):
        return None
    # The byte-level alphabet: visible Latin-1 characters stand for themselves,
    # the other bytes, in order, for the characters from 256 on.
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(visible)]
    byte = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(others)}
    named = {x["content"] for x in spec.get("added_tokens", [])}
    return {bytes(map(byte.__getitem__, w)): i for w, i in spec["model"]["vocab"].items() if w not in named}


# How byte-level tokenizers split texts before they merge bytes.
_BYTE_LEVEL_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class PieceEncoder:
    """Encodes arrays of texts; ``value`` turns a piece's ids into what is kept of them.

    The tokenizer must split at white space and between letters and signs
    before it merges, as byte-level and word-end BPE tokenizers with a split
    pattern do. Texts that name a special token, or in which ASCII white space
    touches white space of another kind, are encoded whole.
    """

    def __init__(self, path: str, value: Callable[[list[int]], object]):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.value = Tokenizer.from_file(path), value
        self.known: dict[bytes, object] = {}
        special = [re.escape(x.content) for x in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(special or ["(?!)"]).encode())
        self.whole = "|".join([rf"[ \t-\r][{_RARE_SPACE}]|[{_RARE_SPACE}][ \t-\r]", *special])
        with open(path, encoding="utf-8") as f:
            ranks = _byte_level_ranks(json.load(f))
        self.plain = None
        if ranks:  # gives the same ids in a third of the time
            import tiktoken

            self.plain = tiktoken.Encoding(
                "bytes", pat_str=_BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={}
            ).encode_ordinary

    def _encode(self, pieces: list[bytes]) -> list[list[int]]:
        if self.plain and not any(map(self.special.search, pieces)):
            return [self.plain(x.decode()) for x in pieces]
        return [e.ids for e in self.tokenizer.encode_batch_fast([x.decode() for x in pieces], add_special_tokens=False)]

    def _values(self, pieces: list[bytes]) -> list:
        out = list(map(self.known.get, pieces))
        new = [i for i, x in enumerate(out) if x is None]
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
        for at in range(0, len(new), 1024):
            some = new[at : at + 1024]
            for i, ids in zip(some, self._encode([pieces[i] for i in some]), strict=True):
                out[i] = self.value(ids)
                if len(pieces[i]) <= LONGEST:
                    self.known[pieces[i]] = out[i]
        return out

    def __call__(self, texts: pa.Array) -> tuple[list, np.ndarray, np.ndarray]:
        """The values of the distinct pieces; for each piece in order, the
        number of its value; and for each text its first piece (one entry
        more than texts)."""
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        raw = texts.buffers()[2] or pa.py_buffer(b"")
        data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]]
        begin = offsets - offsets[0]
        starts = piece_starts(data, begin[:-1], begin[1:])
        for i in np.flatnonzero(pc.match_substring_regex(texts, self.whole).to_numpy(zero_copy_only=False)):
            starts[begin[i] + 1 : begin[i + 1]] = False
        at = np.flatnonzero(starts)
        bounds = np.append(at, len(data))
        pieces = pa.Array.from_buffers(
            pa.large_binary(), len(at), [None, pa.py_buffer(bounds), pa.py_buffer(data)]
        ).dictionary_encode()
        return (
            self._values(pieces.dictionary.to_pylist()),
            pieces.indices.to_numpy(),
            np.searchsorted(at, begin),
        )


@lru_cache(maxsize=2)
def encoder(path: str, value: Callable[[list[int]], object]) -> PieceEncoder:
    """An encoder that a Python worker keeps, with what it remembers, from task to task."""
    return PieceEncoder(path, value)


KEPT.append(encoder.cache_clear)


def ids_as_bytes(ids: list[int]) -> bytes:
    """Token ids as little-endian unsigned 32-bit numbers."""
    return np.array(ids, "<u4").tobytes()
