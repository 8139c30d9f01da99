"""Remove long passages that an earlier document already has.

1. Every run of 50 words contains runs of 25; the one with the smallest hash is
   its anchor. Runs that are equal have equal anchors, and neighbouring runs
   mostly share theirs, so some 7 % of all places suffice to find the documents
   that may repeat something.
2. In these documents, the runs of 50 words around recurring anchors are
   grouped by hash. Runs found in two documents or more form the recurring
   passages of the document with the smallest id that has them.
3. The documents are dealt into shards. Each shard compiles the passages that
   its documents need into an Aho-Corasick automaton and streams the documents
   through it, which confirms and locates every occurrence word by word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from laneshift.llm.rows import numbered, raw_texts, read_documents, settled, slices, stored
from laneshift.llm.words import BETWEEN_SPACES, Words, mix, read_words, window_hashes, word_spans

WINDOW_WORDS = 50
# Text of the documents that one automaton serves.
SHARD_BYTES = 8 << 20

_SPANS = "array<struct<first:int,past:int>>"
_SPANS_ARROW = pa.list_(pa.struct([("first", pa.int32()), ("past", pa.int32())]))


def _anchors(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, hash and anchor of every run of ``window`` words."""
    at, found = words.windows(window)
    least, length, width = window_hashes(words.hashes, window // 2), 1, window - window // 2 + 1
    while 2 * length <= width and len(least) > length:
        least = np.minimum(least[:-length], least[length:])
        length *= 2
    return at, found, np.minimum(least[at], least[at + width - length]) if len(at) else found


def _outline(docs: DataFrame, window: int) -> DataFrame:
    """For each document of ``window`` words or more a hash of all its words and its distinct anchors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                ids, texts = part["doc_id"].to_pylist(), raw_texts(part["text"])
                out: tuple[list, list, list] = ([], [], [])
                for words in read_words(texts, BETWEEN_SPACES, lower=False):
                    at, _, anchors = _anchors(words, window)
                    bounds = np.searchsorted(at, words.first)
                    for i in np.flatnonzero(np.diff(bounds)):
                        own = words.hashes[words.first[i] : words.first[i + 1]]
                        order = np.arange(len(own), dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
                        row = (
                            ids[words.offset + i],
                            mix(own ^ mix(order)).sum(dtype=np.uint64).view(np.int64),
                            np.unique(anchors[bounds[i] : bounds[i + 1]]).view(np.int64),
                        )
                        for column, value in zip(out, row, strict=True):
                            column.append(value)
                if out[0]:
                    types = [pa.int64(), pa.int64(), pa.list_(pa.int64())]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(out, types, strict=True)],
                        names=["doc_id", "all_words", "anchors"],
                    )

    return docs.mapInArrow(run, "doc_id long, all_words long, anchors array<long>")


def _windows(docs: DataFrame, window: int) -> DataFrame:
    """Hash, document and place of the runs of words whose anchor recurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                ids, recurring = part["doc_id"].to_numpy(), part["anchors"]
                for words in read_words(raw_texts(part["text"]), BETWEEN_SPACES, lower=False):
                    at, found, anchors = _anchors(words, window)
                    bounds = np.searchsorted(at, words.first)
                    keep = np.zeros(len(at), bool)
                    for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
                        own = recurring[words.offset + i].values.to_numpy().view(np.uint64)
                        keep[a:b] = np.isin(anchors[a:b], own)
                    owner = words.owners()[at[keep]]
                    columns = [found[keep].view(np.int64), ids[words.offset + owner], (at[keep] - words.first[owner]).astype(np.int32)]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["hash", "doc_id", "at"])

    return docs.mapInArrow(run, "hash long, doc_id long, at int")


def _cut_passages(owners: DataFrame, window: int) -> DataFrame:
    """The text of each run of adjacent recurring windows, words joined by one space."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                rows: list[tuple] = []
                for shard, owner, text, at in zip(
                    part["shard"].to_pylist(), part["owner"].to_pylist(), raw_texts(part["text"]), part["places"], strict=True
                ):
                    words, places = text.split(), np.sort(at.values.to_numpy())
                    for some in np.split(places, np.flatnonzero(np.diff(places) > 1) + 1):
                        rows.append((shard, owner, b" ".join(words[some[0] : some[-1] + window])))
                if rows:
                    shard, owner, passage = zip(*rows, strict=True)
                    columns = [pa.array(shard, pa.int64()), pa.array(owner, pa.int64()), pa.array(passage, pa.binary())]
                    yield pa.RecordBatch.from_arrays(columns, names=["shard", "owner", "passage"])

    return owners.mapInArrow(run, "shard long, owner long, passage binary")


class PassageAutomaton:
    """Finds in texts every run of ``window`` words that a passage contains.

    The patterns are the passages cut into blocks of half a window; every
    window of a passage holds a whole block. A block found in a text is
    extended both ways as far as the words agree.
    """

    def __init__(self, passages: list[tuple[int, bytes]], window: int):
        self.window, self.block = window, window // 2
        self.passages = [(owner, passage.split(b" ")) for owner, passage in passages]
        blocks: dict[bytes, list[tuple[int, int]]] = {}
        for number, (_, words) in enumerate(self.passages):
            for at in range(0, len(words) - self.block + 1, self.block):
                blocks.setdefault(b" ".join([b"", *words[at : at + self.block], b""]), []).append((number, at))
        self.automaton = ahocorasick.Automaton()
        for block, places in blocks.items():
            self.automaton.add_word(block.decode("latin-1"), (len(block), places))
        if blocks:
            self.automaton.make_automaton()

    def find(self, doc_id: int, text: bytes) -> list[tuple[int, int]]:
        """Spans of words that passages of documents with smaller ids cover."""
        if not len(self.automaton):
            return []
        words = text.split()
        begin = np.cumsum([0, *(len(w) + 1 for w in words)])  # of the space before each word
        spans: list[tuple[int, int]] = []
        reached: dict[tuple[int, int], int] = {}
        for end, (size, places) in self.automaton.iter(b" ".join([b"", *words, b""]).decode("latin-1")):
            here = int(np.searchsorted(begin, end + 1 - size))
            for number, at in places:
                owner, passage = self.passages[number]
                if owner >= doc_id or here < reached.get((number, here - at), 0):
                    continue
                a, b = 0, self.block
                while a < min(here, at) and words[here - a - 1] == passage[at - a - 1]:
                    a += 1
                most = min(len(words) - here, len(passage) - at)
                while b < most and words[here + b] == passage[at + b]:
                    b += 1
                reached[number, here - at] = here + b
                if a + b >= self.window:
                    spans.append((here - a, here + b))
        return _joined(spans)


def _joined(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def repeated_passages(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = WINDOW_WORDS, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Where documents repeat runs of ``window`` words of documents with smaller ids.

    Returns doc_id and ``repeated``, spans of words (first, past the last), for
    the documents that have any. A word is covered if some run of ``window``
    consecutive words around it also occurs in a document with a smaller id.
    Words are what white space separates, compared as they are.

    Null, empty and shorter texts and rows without an id repeat nothing. Rows
    with the same id do not count as repeats of each other.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).where("doc_id IS NOT NULL")
    outline = stored(_outline(docs, window), "outline")

    # A copy of a whole document repeats all of it; only first copies go on.
    first = outline.groupBy("all_words").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    copies = outline.join(first.where("first < last"), "all_words").where("doc_id > first").select("doc_id")
    copies = stored(copies.distinct(), "copies")
    rows = outline.join(copies, "doc_id", "left_anti").select("doc_id", F.explode("anchors").alias("anchor"))
    recurring = rows.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    marked = rows.join(recurring, "anchor").groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors"))
    texts = stored(docs.join(marked, "doc_id"), "texts")

    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shard = F.pmod(F.xxhash64("doc_id"), F.lit(1 + size // shard_bytes))
    windows = stored(_windows(texts, window), "windows")
    owners = (
        windows.groupBy("hash")
        .agg(F.min(F.struct("doc_id", "at")).alias("own"), F.max("doc_id").alias("last"))
        .where("own.doc_id < last")
        .select("hash", F.col("own.doc_id").alias("owner"), F.col("own.at").alias("place"))
    )
    needed = (
        windows.join(owners, "hash")
        .where("owner < doc_id")
        .groupBy(shard.alias("shard"), "owner")
        .agg(F.collect_set("place").alias("places"))
    )
    passages = _cut_passages(needed.join(texts.select(F.col("doc_id").alias("owner"), "text").dropDuplicates(["owner"]), "owner"), window)

    def search(key: tuple[pa.Scalar, ...], here: pa.Table, known: pa.Table) -> pa.Table:
        automaton = PassageAutomaton(
            list(zip(known["owner"].to_pylist(), known["passage"].to_pylist(), strict=True)), window
        )
        ids, spans = [], []
        for doc, raw in zip(here["doc_id"].to_pylist(), here["text"].cast(pa.binary()).to_pylist(), strict=True):
            if found := automaton.find(doc, raw):
                ids.append(doc)
                spans.append([{"first": a, "past": b} for a, b in found])
        return pa.table({"doc_id": pa.array(ids, pa.int64()), "repeated": pa.array(spans, _SPANS_ARROW)})

    dealt = texts.select(shard.alias("shard"), "doc_id", "text")
    found = dealt.groupBy("shard").cogroup(passages.groupBy("shard")).applyInArrow(search, f"doc_id long, repeated {_SPANS}")
    whole = F.array(F.struct(F.lit(0).alias("first"), F.lit(2**31 - 1).alias("past"))).cast(_SPANS)
    return found.unionByName(copies.select("doc_id", whole.alias("repeated"))).dropDuplicates(["doc_id"])


def _left(text: bytes, spans: list[dict]) -> bytes:
    """The text without the words in the spans and the white space after them."""
    starts, _ = word_spans(text, BETWEEN_SPACES)
    parts, at = [], 0
    for s in spans:
        parts.append(text[at : starts[s["first"]]])
        at = int(starts[s["past"]]) if s["past"] < len(starts) else len(text)
    return b"".join([*parts, text[at:]])


def remove_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The documents without the words that :func:`repeated_passages` finds.

    All rows and columns stay; what is left of a text keeps its white space. Rows
    count one by one, also when they share an id; those without an id come last.
    """
    rows, number = numbered(docs, doc_id)
    name = "_repeated"
    spans = settled(docs.sparkSession, "repeated-passages", lambda: repeated_passages(rows, number, text, **options))
    joined = rows.join(spans.toDF("_id", name), F.col(number) == F.col("_id"), "left").drop("_id")
    return _rewritten(joined, text, name).select(*[F.col("_left").alias(c) if c == text else c for c in docs.columns])


def _rewritten(docs: DataFrame, text: str, spans: str) -> DataFrame:
    """Add ``_left``, the text less the spans of words."""
    index, place = docs.columns.index(text), docs.columns.index(spans)
    schema = StructType([*docs.schema.fields, StructField("_left", StringType())])
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left = batch.column(index)
            at = np.flatnonzero(batch.column(place).is_valid().to_numpy(zero_copy_only=False))
            if len(at):
                texts = left.to_pylist()
                for i in at.tolist():
                    texts[i] = _left(texts[i].encode(), batch.column(place)[i].as_py()).decode()
                left = pa.array(texts, left.type)
            yield pa.RecordBatch.from_arrays([*batch.columns, left], names=names)

    return docs.mapInArrow(run, schema)


def _digested(docs: DataFrame) -> DataFrame:
    """Words, words removed and the SHA-256 of the words kept, joined by one space."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, digests = [], [], []
            for text, spans in zip(raw_texts(batch["text"]), batch["repeated"].to_pylist(), strict=True):
                words = (text or b"").split()
                counts.append(len(words))
                for s in reversed(spans or []):
                    del words[s["first"] : s["past"]]
                removed.append(counts[-1] - len(words))
                digests.append(hashlib.sha256(b" ".join(words)).hexdigest())
            columns = [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(digests, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "n_removed", "kept_sha256"])

    return docs.select("doc_id", "text", "repeated").mapInArrow(
        run, "doc_id long, n_words long, n_removed long, kept_sha256 string"
    )


def repeated_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its words, how many of them repeat earlier passages, and a digest of the rest."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    return _digested(docs.join(repeated_passages(docs), "doc_id", "left"))
