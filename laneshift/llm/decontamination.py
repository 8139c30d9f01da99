"""Find passages of benchmark items in documents by multi-pattern search.

Every run of 13 consecutive words of an item is a pattern; an item with fewer
words is one pattern as a whole. The search follows Wu and Manber, with words
as letters: a table tells for each pair of adjacent words how far the end of a
match can lie at least, which rules out most places at one look per stride; at
the places that remain, the last two words select a bucket of patterns, and
comparing the words themselves confirms a match.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laneshift.llm.rows import append_columns, raw_texts, read_documents, stored
from laneshift.llm.words import ALPHANUMERIC, Words, join_hashes, read_words

WINDOW_WORDS = 13
# Benchmark text that one pass over the documents searches for. Larger
# benchmarks take several passes.
BLOCK_BYTES = 2 << 20
# A document is contaminated when at least this share of its words is hit.
LEAST_SHARE = 0.05


class _Patterns:
    """Shift table and suffix buckets of all patterns with ``length`` words."""

    def __init__(self, length: int, phrases: dict[bytes, set[int]]):
        self.length, self.block = length, min(2, length)
        self.phrases, self.items = list(phrases), [sorted(x) for x in phrases.values()]
        hashes = np.concatenate([w.hashes for w in read_words(self.phrases, ALPHANUMERIC)]).reshape(-1, length)
        blocks = join_hashes(hashes[:, :-1], hashes[:, 1:]) if self.block == 2 else hashes
        self.stride = length - self.block + 1
        bits = max(12, math.ceil(math.log2(blocks.size)) + 3)
        self.mask = np.uint64((1 << bits) - 1)
        self.shift = np.full(1 << bits, self.stride, np.uint8)
        for place in range(self.stride):
            np.minimum.at(self.shift, (blocks[:, place] & self.mask).astype(np.int64), np.uint8(self.stride - 1 - place))
        self.order = np.argsort(blocks[:, -1], kind="stable")
        self.suffixes = blocks[self.order, -1]

    def _blocks(self, hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return join_hashes(hashes[ends - 1], hashes[ends]) if self.block == 2 else hashes[ends]

    def find(self, words: Words, owner: np.ndarray) -> list[tuple[int, int]]:
        """First word and pattern number of every occurrence."""
        n = len(words.hashes)
        looks = np.arange(self.length - 1, n, self.stride)
        shift = self.shift[(self._blocks(words.hashes, looks) & self.mask).astype(np.int64)]
        near = shift < self.stride
        steps = np.arange(self.stride)
        ends = (looks[near, None] + steps)[steps >= shift[near, None]]
        ends = ends[ends < n]
        ends = ends[owner[ends - self.length + 1] == owner[ends]]
        blocks = self._blocks(words.hashes, ends)
        possible = self.shift[(blocks & self.mask).astype(np.int64)] == 0
        ends, blocks = ends[possible], blocks[possible]
        low, high = (np.searchsorted(self.suffixes, blocks, side) for side in ("left", "right"))
        found = []
        for end, a, b in zip(ends[high > low].tolist(), low[high > low].tolist(), high[high > low].tolist(), strict=True):
            start = end - self.length + 1
            here = b" ".join(
                words.text[x:y] for x, y in zip(words.starts[start : end + 1], words.ends[start : end + 1], strict=True)
            )
            found += [(start, p) for p in self.order[a:b].tolist() if self.phrases[p] == here]
        return found


class PassageFinder:
    """Finds the passages of a block of benchmark items in texts."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int = WINDOW_WORDS):
        self.ids = [i for i, _ in items]
        by_length: dict[int, dict[bytes, set[int]]] = {}
        texts = [None if t is None else t.encode() for _, t in items]
        for some in read_words(texts, ALPHANUMERIC):
            for i, (a, b) in enumerate(zip(some.first[:-1].tolist(), some.first[1:].tolist(), strict=True)):
                if b == a:
                    continue
                words = [some.text[x:y] for x, y in zip(some.starts[a:b], some.ends[a:b], strict=True)]
                length = min(window, len(words))
                phrases = by_length.setdefault(length, {})
                for k in range(len(words) - length + 1):
                    phrases.setdefault(b" ".join(words[k : k + length]), set()).add(some.offset + i)
        self.patterns = [_Patterns(n, x) for n, x in sorted(by_length.items())]

    def __call__(self, texts: pa.Array) -> list[list]:
        """Per text: number of words, spans of words hit, ids of the items found."""
        counts, spans, found = [], [], []
        for words in read_words(raw_texts(texts), ALPHANUMERIC):
            counts += words.counts().tolist()
            owner = words.owners()
            hits: dict[int, tuple[set, set]] = {}
            for p in self.patterns:
                for start, number in p.find(words, owner):
                    places, items = hits.setdefault(int(owner[start]), (set(), set()))
                    places.add((start, start + p.length))
                    items.update(p.items[number])
            for i, first in enumerate(words.first[:-1].tolist()):
                places, items = hits.get(i, ((), ()))
                spans.append([{"first": a - first, "past": b - first} for a, b in _joined(places)])
                found.append(sorted({self.ids[x] for x in items} - {None}))
        return [counts, spans, found]


def _joined(places) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for a, b in sorted(places):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def _covered(spans: Column) -> Column:
    """Words in at least one of the spans, which may overlap."""
    zero = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("upto"))

    def add(seen: Column, s: Column) -> Column:
        new = F.greatest(F.lit(0), s["past"] - F.greatest(s["first"], seen["upto"]))
        return F.struct((seen["n"] + new).alias("n"), F.greatest(seen["upto"], s["past"]).alias("upto"))

    return F.aggregate(F.array_sort(spans), zero, add)["n"]


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
    name: str = "passages",
) -> DataFrame:
    """Add a struct column ``name`` that tells which benchmark passages each text has.

    Its fields: ``n_words``; ``n_hit``, the words inside any passage;
    ``items``, the ids (as strings, sorted) of the items found; ``spans`` of
    words hit. Texts and items are compared by their words of letters, digits
    and non-ASCII characters, A to Z in lower case.

    Null and empty texts have no words and no hits. Null or empty items match
    nothing; items without an id count as hits but are not listed, and rows
    that repeat an id are one item. An empty benchmark hits nothing. All
    columns of ``docs`` stay, but one called ``name`` is replaced.

    The benchmark is searched for in blocks of about ``block_bytes`` of text,
    one pass over the documents each, so its size is not bounded by memory.
    """
    if name in docs.columns:
        docs = docs.drop(name)
    query = benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text"))
    size = query.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / block_bytes))
    out = docs.withColumn(name, F.lit(None))
    for block in range(blocks):
        items = query.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        finder = PassageFinder([(r["id"], r["text"]) for r in items], window)
        columns = out.columns
        types = [pa.int64(), pa.list_(pa.struct([("first", pa.int64()), ("past", pa.int64())])), pa.list_(pa.string())]
        part = append_columns(
            out.drop(name) if block == 0 else out,
            text,
            "_n long, _spans array<struct<first:long,past:long>>, _items array<string>",
            types,
            lambda finder=finder: finder,
        )
        spans, found = F.col("_spans"), F.col("_items")
        if block:
            spans = F.concat(F.col(name)["spans"], spans)
            found = F.array_sort(F.array_distinct(F.concat(F.col(name)["items"], found)))
        result = F.struct(
            F.col("_n").alias("n_words"), _covered(spans).alias("n_hit"), found.alias("items"), spans.alias("spans")
        )
        out = part.select(*[F.col(c) for c in columns if c != name], result.alias(name))
        if block + 1 < blocks:
            out = stored(out, "passages")
    return out


def contaminated(passages: Column, least_share: float = LEAST_SHARE) -> Column:
    """True where at least ``least_share`` of a text's words, and one at least, are hit."""
    return (passages["n_hit"] > 0) & (passages["n_hit"] >= F.ceil(passages["n_words"] * F.lit(least_share).cast("decimal(9,6)")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents that benchmark passages do not contaminate, columns unchanged."""
    name = "_passages"
    return find_passages(docs, benchmark, text, name=name).where(~contaminated(F.col(name))).drop(name)


def benchmark_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many of its words are benchmark passages, and of which items."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    found = find_passages(docs, read_documents(spark, folder, "benchmark"))
    p = F.col("passages")
    return found.select(
        "doc_id",
        p["n_words"].alias("n_words"),
        p["n_hit"].alias("n_hit"),
        F.size(p["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(p["items"], ","), 256).alias("items_sha256"),
        contaminated(p).alias("contaminated"),
    )
