"""Words of UTF-8 texts and 64-bit hashes of them and of runs of words, in numpy."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import xxhash

_BYTES = np.arange(256)

# Words between white space: anything but space and \t \n \v \f \r.
BETWEEN_SPACES = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
# Words of lower-case letters, digits and everything beyond ASCII.
ALPHANUMERIC = (
    ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | (_BYTES >= 0x80)
)

_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [(1 << 64) - 1], np.uint64)
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_LONG = 64  # bytes; longer words are rare and hashed one by one


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of each value over all 64 (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def join_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of each pair, in order."""
    return mix(left * _A + right)


def word_spans(text: bytes, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and past-the-last byte of every word."""
    inside = np.zeros(len(text) + 2, bool)
    inside[1:-1] = kind[np.frombuffer(text, np.uint8)]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[0::2], edges[1::2]


def word_hashes(text: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    eight = np.ndarray((len(text) + 1,), "<u8", text + bytes(8), strides=(1,))
    size = ends - starts
    found = mix((eight[starts] & _KEEP[np.minimum(size, 8)]) + size.astype(np.uint64) * _A)
    rest, done = np.flatnonzero((size > 8) & (size <= _LONG)), 8
    while len(rest):
        part = eight[starts[rest] + done] & _KEEP[np.minimum(size[rest] - done, 8)]
        found[rest] = mix(found[rest] * _B + part)
        done += 8
        rest = rest[size[rest] > done]
    for i in np.flatnonzero(size > _LONG):
        found[i] = xxhash.xxh3_64_intdigest(text[starts[i] : ends[i]])
    return found


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` consecutive words, in order.

    Runs are joined from runs of 1, 2, 4, ... words, so the cost grows with
    the logarithm of the width.
    """
    if len(hashes) < width:
        return np.empty(0, np.uint64)
    n = len(hashes) - width + 1
    out, covered, run, length = None, 0, hashes, 1
    while True:
        if width & length:
            part = run[covered : covered + n]
            out = part if out is None else join_hashes(out, part)
            covered += length
        if 2 * length > width:
            return out
        run = join_hashes(run[:-length], run[length:])
        length *= 2


@dataclass
class Words:
    """The words of several texts, which lie one after another in ``text``.

    Words ``first[i]`` to ``first[i + 1]`` are those of the text at place
    ``offset + i`` of the whole list.
    """

    offset: int
    text: bytes
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owners(self) -> np.ndarray:
        """For each word, which of these texts it belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``width`` words within one text."""
        found = window_hashes(self.hashes, width)
        owner = self.owners()
        at = np.flatnonzero(owner[: len(found)] == owner[width - 1 :]) if len(found) else np.empty(0, int)
        return at, found[at]


def read_words(
    texts: Sequence[bytes | None], kind: np.ndarray, lower: bool = True, size: int = 1 << 18
) -> Iterator[Words]:
    """Split texts into words, some ``size`` bytes of text at a time; numpy
    then works on arrays that fit the processor's cache. Null texts have no
    words. ``lower`` lower-cases A to Z."""
    at = 0
    while at < len(texts):
        upto, total = at, 0
        while upto < len(texts) and (total == 0 or total + len(texts[upto] or b"") <= size):
            total += len(texts[upto] or b"") + 1
            upto += 1
        some = [x or b"" for x in texts[at:upto]]
        text = b"\n".join(some)
        if lower:
            text = text.lower()
        starts, ends = word_spans(text, kind)
        begin = np.cumsum([0, *(len(x) + 1 for x in some)])
        yield Words(at, text, starts, ends, word_hashes(text, starts, ends), np.searchsorted(starts, begin))
        at = upto
