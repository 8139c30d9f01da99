"""Learn byte contexts and word frequencies from a corpus and score its texts."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laneshift.llm.context_tree import DEPTH, mix, pack_contexts, weigh
from laneshift.llm.rows import raw_texts, read_documents, slices, stored
from laneshift.llm.words import BETWEEN_SPACES, read_words

# Most frequent words whose counts every task gets; the others are looked up by a join.
COMMON_WORDS = 1 << 19
# Distinct keys that a task counts before it hands them on.
HELD = 3_000_000
# Nearest bytes by which contexts are dealt to tasks; shorter contexts are weighed together.
NEAR = 2
# Entries of the byte model that every task gets at a time.
BLOCK = 1 << 22
END = b"\0"


def _laid_out(texts: list[bytes | None], depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts in lower case with an end mark, ``depth`` zeros before each;
    where each starts in an array that lacks the first zeros; its bytes."""
    size = np.array([len(t or b"") + 1 for t in texts], np.int64)
    data = b"".join(x for t in texts for x in (bytes(depth), (t or b"").lower(), END))
    return np.frombuffer(data, np.uint8), np.cumsum(np.append(0, size + depth))[:-1], size


class _Counts:
    """Counts of 64-bit keys, merged when many are held."""

    def __init__(self):
        self.keys, self.counts, self.held = [], [], 0

    def add(self, keys: np.ndarray, times: int = 1) -> None:
        keys, counts = np.unique(keys, return_counts=True)
        self.keys.append(keys)
        self.counts.append(counts * times)
        self.held += len(keys)

    def merged(self) -> tuple[np.ndarray, np.ndarray]:
        keys = np.concatenate([np.empty(0, np.uint64), *self.keys])
        counts = np.concatenate([np.empty(0, np.int64), *self.counts])
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.empty(0, int)
        self.__init__()
        return keys[starts], np.add.reduceat(counts, starts) if len(keys) else counts


def _corpus_counts(rows: DataFrame, depth: int) -> DataFrame:
    """How often each word (kind 0, by hash) and each byte after ``depth`` others (kind 1) occurs in training texts.

    Bytes after others that only the other texts have are listed with 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = [_Counts(), _Counts()]

        def out(kind: int) -> pa.RecordBatch:
            keys, n = counts[kind].merged()
            columns = [pa.array(np.full(len(keys), kind, np.int32)), pa.array(keys.view(np.int64)), pa.array(n)]
            return pa.RecordBatch.from_arrays(columns, names=["kind", "key", "n"])

        for batch in batches:
            for part in slices(batch, "text", 4 << 20):
                for train in (True, False):
                    raw = raw_texts(part["text"].filter(pc.equal(part["train"], train)))
                    if not raw:
                        continue
                    if train:
                        counts[0].add(np.concatenate([w.hashes for w in read_words(raw, BETWEEN_SPACES)]))
                    data, start, size = _laid_out(raw, depth)
                    at = np.repeat(start - np.append(0, np.cumsum(size)[:-1]), size) + np.arange(size.sum())
                    counts[1].add(pack_contexts(data, depth)[at], int(train))
                for kind in (0, 1):
                    if counts[kind].held > HELD:
                        yield out(kind)
        yield out(0)
        yield out(1)

    return rows.select("text", "train").mapInArrow(run, "kind int, key long, n long").groupBy("kind", "key").agg(F.sum("n").alias("n"))


def _byte_model(contexts: DataFrame, depth: int) -> DataFrame:
    """log10 of the probability of each byte after ``depth`` others, from all contexts that training texts have.

    Each task weighs the contexts that end in the same nearest bytes."""
    near = min(NEAR, depth - 1)
    ending = (1 << (8 * near + 8)) - 1  # the byte and the nearest ones before it

    def columns(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return table["key"].to_numpy().view(np.uint64), table["n"].to_numpy().astype(float)

    def likelihoods(table: pa.Table) -> pa.Table:
        keys, times = columns(table)
        refined = weigh(keys, times, range(near, depth + 1))[1]
        short, first, row = np.unique(keys & np.uint64(ending), return_index=True, return_inverse=True)
        values = [short.view(np.int64), np.bincount(row, times).astype(np.int64), list(refined[first])]
        return pa.table(dict(zip(("key", "n", "refined"), values, strict=True)))

    def scores(table: pa.Table) -> pa.Table:
        keys, times = columns(table)
        short, so_far = shared.value
        levels, _ = weigh(keys, times, range(near + 1, depth + 1))
        mixed, _, _ = mix(levels, *so_far[:, np.searchsorted(short, keys & np.uint64(ending))])
        return pa.table({"key": table["key"], "score": np.log10(mixed).sum(1)})

    dealt = contexts.select("key", "n").groupBy(F.shiftright("key", 8).bitwiseAND(F.lit(ending >> 8)).alias("near"))
    top = stored(dealt.applyInArrow(likelihoods, "key long, n long, refined array<double>"), "contexts").toArrow().sort_by("key")
    keys, times = columns(top)
    refined = top["refined"].combine_chunks().flatten().to_numpy().reshape(-1, 8)
    so_far = np.stack(np.broadcast_arrays(*mix(weigh(keys, times, range(near + 1), refined)[0]))) if len(keys) else np.zeros((3, 0, 8))
    shared = contexts.sparkSession.sparkContext.broadcast((keys, so_far.astype(np.float32)))
    return stored(dealt.applyInArrow(scores, "key long, score double"), "byte-model")


def _byte_scores(rows: DataFrame, model: DataFrame, depth: int, block: int) -> DataFrame:
    """Length and score of each text, in one pass over the texts for each ``block`` entries of the model."""

    def scored(shared: Broadcast) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            keys, logs = shared.value
            for batch in batches:
                for part in slices(batch, "text", 4 << 20):
                    data, start, size = _laid_out(raw_texts(part["text"]), depth)
                    found = logs[keys.get_indexer(pack_contexts(data, depth).view(np.int64))]
                    sums = np.append(0, np.cumsum(found))
                    columns = [part["_row"], pa.array(size), pa.array(sums[start + size] - sums[start])]
                    yield pa.RecordBatch.from_arrays(columns, names=["_row", "n_bytes", "score"])

        return stored(rows.select("_row", "text").mapInArrow(run, "_row long, n_bytes long, score double"), "byte-scores")

    blocks = -(-model.count() // block) or 1
    passes = []
    for k in range(blocks):
        part = model.where(F.pmod(F.xxhash64("key"), F.lit(blocks)) == k).toArrow()
        # The last value is for bytes of other blocks, whose index is -1.
        shared = rows.sparkSession.sparkContext.broadcast((pd.Index(part["key"].to_numpy()), np.append(part["score"].to_numpy(), 0)))
        passes.append(scored(shared))
        shared.unpersist()
    return reduce(DataFrame.union, passes).groupBy("_row").agg(F.max("n_bytes").alias("n_bytes"), F.sum("score").alias("score"))


def score_texts(
    docs: DataFrame,
    training: Column,
    doc_id: str = "doc_id",
    text: str = "text",
    depth: int = DEPTH,
    common_words: int = COMMON_WORDS,
    block: int = BLOCK,
) -> DataFrame:
    """Score every text by a byte model and by word frequencies, both learned here.

    ``training`` marks the rows to learn from. Returns doc_id; ``n_bytes``
    (with an end mark); ``score``, log10 of the byte model's probability of
    the text; ``bits_per_byte``; ``n_tokens``, words and one end; ``n_known``,
    tokens that occur in training texts; ``base_score``, the sum of log10 of
    the tokens' frequencies, smoothed by one half; and ``train_tokens``.

    Texts count with A to Z in lower case, null as empty: an end alone.
    Without training rows every byte and word is equally unknown. Repeated
    rows are scored one by one; rows without an id have a null id.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.coalesce(training, F.lit(False)).alias("train"))
    rows = stored(rows.withColumn("_row", F.monotonically_increasing_id()), "texts")
    counts = stored(_corpus_counts(rows, depth), "counts")
    of_bytes = _byte_scores(rows, _byte_model(counts.where("kind = 1"), depth), depth, block)
    words = counts.where("kind = 0").select("key", "n")
    ends = rows.where("train").count()
    seen = words.agg(F.sum("n").alias("n"), F.count("*").alias("distinct")).first()
    total, distinct = (seen["n"] or 0) + ends, seen["distinct"] + bool(ends)
    scale = total + 0.5 * (distinct + 1)

    # The lowest count that at most common_words words reach.
    least, above = 1, 0
    for n, with_n in words.groupBy("n").count().orderBy(F.desc("n")).toLocalIterator():
        above += with_n
        if above > common_words:
            least = n + 1
            break
    common = words.where(F.col("n") >= least).orderBy("key").toArrow()
    keys, times = common["key"].to_numpy().view(np.uint64), common["n"].to_numpy()
    order = np.argsort(keys)
    shared = docs.sparkSession.sparkContext.broadcast((keys[order], np.log10((times[order] + 0.5) / scale)))
    end_score = math.log10((ends + 0.5) / scale)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, logs = shared.value
        for batch in batches:
            for part in slices(batch, "text"):
                raw = raw_texts(part["text"])
                out: list[list] = [[] for _ in range(4)]
                for w in read_words(raw, BETWEEN_SPACES):
                    n = len(w.first) - 1
                    at = np.minimum(np.searchsorted(keys, w.hashes), max(0, len(keys) - 1))
                    known = keys[at] == w.hashes if len(keys) else np.zeros(len(at), bool)
                    owner = w.owners()
                    rare = w.hashes[~known].view(np.int64)
                    for column, values in zip(
                        out,
                        (
                            w.counts() + 1,
                            np.bincount(owner[known], minlength=n) + (ends > 0),
                            np.bincount(owner[known], logs[at[known]], n) + end_score if len(keys) else np.full(n, end_score),
                            np.split(rare, np.cumsum(np.bincount(owner[~known], minlength=n))[:-1]),
                        ),
                        strict=True,
                    ):
                        column.extend(values)
                types = [pa.int64(), pa.int64(), pa.float64(), pa.list_(pa.int64())]
                columns = [part["_row"], part["doc_id"], *(pa.array(c, t) for c, t in zip(out, types, strict=True))]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    names = ["_row", "doc_id", "n_tokens", "n_known", "base_score", "rare"]
    schema = f"_row long, doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_tokens long, n_known long, base_score double, rare array<long>"
    scored = stored(rows.select("_row", "doc_id", "text").mapInArrow(run, schema), "scores")

    rare = scored.select("_row", F.explode("rare").alias("key")).join(words.where(F.col("n") < least), "key", "left")
    found = rare.groupBy("_row").agg(
        F.count("n").alias("known"), F.sum(F.log10((F.coalesce("n", F.lit(0)) + 0.5) / scale)).alias("logs")
    )
    return scored.join(found, "_row", "left").join(of_bytes, "_row").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("logs", F.lit(0.0))).alias("base_score"),
        "score",
        "n_bytes",
        (-F.col("score") * math.log2(10) / F.col("n_bytes")).alias("bits_per_byte"),
    )


def text_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents after learning from four fifths of them, chosen by a hash of the id."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 1
    scored = score_texts(read_documents(spark, folder), ~held_out)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte"
    )
