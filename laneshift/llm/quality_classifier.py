"""Learn from labelled documents to tell good texts from poor ones.

A text is the average of the vectors of its words and of its runs of a few
characters, both found by hash in one table, and a softmax layer turns that
average into a probability. Table and layer are learned together by stochastic
gradient descent in numpy.

Scoring needs no vectors: the layer is linear, so each table entry is reduced
to one number, and a text's score follows from their average.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laneshift.llm.rows import append_columns, raw_texts, read_documents, slices, stored
from laneshift.llm.words import BETWEEN_SPACES, mix, read_words

# Entries of the table, as a power of two, and numbers in each of its vectors.
TABLE_BITS, VECTOR = 18, 16
# Characters in a run.
RUNS = (2, 3)
# Stands for a word that follows itself.
AGAIN = np.uint64(0xA5A5A5A5A5A5A5A5)
# Labelled documents to learn from, and distinct features of all of them together.
SAMPLE_DOCUMENTS, SAMPLE_FEATURES = 6_000, 8_000_000
EPOCHS, RATE = 5, 0.5
# A text is good from this score on.
GOOD = 0.7


def _features(texts: list[bytes | None], bits: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For some texts at a time: the first one's place, all features as table
    entries, and the text that each belongs to.

    Besides words and runs of characters, a word that follows itself is a
    feature, the same for all words. A mark stands before and after every text,
    so empty ones have a feature too."""
    keep = np.uint64((1 << bits) - 1)
    for words in read_words(texts, BETWEEN_SPACES, lower=False):
        n = len(words.first) - 1
        word, owner = mix(words.hashes), words.owners()
        again = (word[1:] == word[:-1]) & (owner[1:] == owner[:-1])
        entries, owners = [word & keep, np.full(again.sum(), AGAIN & keep)], [owner, owner[1:][again]]
        some = ["\0" + (t or b"").decode() + "\0" for t in texts[words.offset : words.offset + n]]
        size = np.array([len(t) for t in some])
        letters = np.frombuffer("".join(some).encode("utf-32-le"), np.uint32).astype(np.uint64)
        owner = np.repeat(np.arange(n), size)
        run = letters
        for length in range(2, max(RUNS) + 1):
            run = mix(run[:-1] * np.uint64(0x9E3779B97F4A7C15) + letters[length - 1 :])
            if length in RUNS:
                inside = owner[: len(run)] == owner[length - 1 :]
                entries.append(run[inside] & keep)
                owners.append(owner[: len(run)][inside])
        yield words.offset, np.concatenate(entries).astype(np.int64), np.concatenate(owners)


def _sample(docs: DataFrame, labels: DataFrame, label: str, documents: int, features: int, bits: int) -> list[tuple]:
    """The features of a sample of labelled documents: label, entries, shares.

    At most ``documents`` labels, chosen by a hash, and of their documents as
    many as have ``features`` distinct features together."""
    known = labels.where(F.col(label).isin(0, 1) & F.col("id").isNotNull())
    chosen = known.select("id", F.col(label).cast("int").alias("label")).orderBy(F.xxhash64("id"), "id", "label").limit(documents)
    chosen = chosen.groupBy("id").agg(F.max("label").alias("label"))  # bounded, so every task can have it

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found, shares = [], []
                for _, entries, owner in _features(raw_texts(part["text"]), bits):
                    pairs, times = np.unique((owner << bits) + entries, return_counts=True)
                    cuts = np.searchsorted(pairs >> bits, np.arange(1, owner.max() + 1))
                    found += np.split((pairs & ((1 << bits) - 1)).astype(np.int32), cuts)
                    shares += [x / x.sum(dtype=np.float32) for x in np.split(times.astype(np.float32), cuts)]
                columns = [part["label"], part["order"], pa.array(map(len, found), pa.int64()), pa.array(found, pa.list_(pa.int32())), pa.array(shares, pa.list_(pa.float32()))]
                yield pa.RecordBatch.from_arrays(columns, names=["label", "order", "size", "entries", "shares"])

    texts = docs.join(F.broadcast(chosen), "id").select("label", "text", F.xxhash64("text", "id").alias("order"))
    rows = stored(texts.mapInArrow(run, "label int, order long, size long, entries array<int>, shares array<float>"), "features")
    sizes = rows.select("order", "size").orderBy("order").limit(documents).collect()
    total = np.cumsum([r["size"] for r in sizes])
    if not len(sizes):
        return []
    last = sizes[max(0, int(np.searchsorted(total, features, "right")) - 1)]["order"]
    table = rows.where(F.col("order") <= last).select("order", "label", "entries", "shares").toArrow().sort_by("order")
    columns = [table["label"].to_pylist(), *([x.values.to_numpy() for x in table[c]] for c in ("entries", "shares"))]
    return list(zip(*columns, strict=True))


def train(sample: list[tuple], bits: int = TABLE_BITS, vector: int = VECTOR, epochs: int = EPOCHS, rate: float = RATE) -> tuple[np.ndarray, float]:
    """Learn vectors and a softmax layer; return what each table entry and the
    layer's constant add to the log odds of label 1.

    Without both labels in the sample, all texts get the same score."""
    count = sum(y for y, _, _ in sample)
    constant = float(np.log((count + 1) / (len(sample) - count + 1)))
    if count in (0, len(sample)):
        return np.zeros(1 << bits, np.float32), constant
    rng = np.random.default_rng(1)
    vectors = rng.uniform(-1 / vector, 1 / vector, (1 << bits, vector)).astype(np.float32)
    layer, bias = np.zeros((2, vector), np.float32), np.array([0, constant], np.float32)
    steps, step = epochs * len(sample), 0
    for _ in range(epochs):
        for i in rng.permutation(len(sample)):
            label, entries, shares = sample[i]
            speed = np.float32(rate * (1 - step / steps))
            step += 1
            text = shares @ vectors[entries]
            odds = layer @ text + bias
            wrong = np.exp(odds - odds.max())
            wrong /= wrong.sum()
            wrong[label] -= 1
            back = speed * (wrong @ layer)
            layer -= speed * np.outer(wrong, text)
            bias -= speed * wrong
            # Entries of one text are distinct, so each is changed once. An average
            # spreads the change thinly; the scale makes up for that, so that texts
            # of all lengths move by the same step.
            vectors[entries] -= np.outer(shares / (shares @ shares), back)
    return vectors @ (layer[1] - layer[0]), float(bias[1] - bias[0])


def _scorer(weights: np.ndarray, constant: float, bits: int) -> Callable[[pa.Array], list]:
    def score(texts: pa.Array) -> list:
        out = []
        for _, entries, owner in _features(raw_texts(texts), bits):
            odds = np.bincount(owner, weights[entries]) / np.bincount(owner) + constant
            out.append(1 / (1 + np.exp(-np.clip(odds, -500, 500))))
        return [pa.array(np.concatenate([np.empty(0), *out]))]

    return score


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    name: str = "score",
    documents: int = SAMPLE_DOCUMENTS,
    features: int = SAMPLE_FEATURES,
    bits: int = TABLE_BITS,
) -> DataFrame:
    """Add a column ``name``: how likely each text's label is 1, from 0 to 1.

    Learns from the texts whose ids ``labels`` marks with 0 or 1, at most
    ``documents`` of them with at most ``features`` distinct features together;
    both bounds keep the driver's memory and time the same at any size of the
    corpus. Only texts are looked at, never ids or other columns.

    Null texts count as empty, and these get a score like any other. Labels
    that are null, other than 0 and 1, or without an id are not learned from;
    of several labels of an id the largest counts. Without labels all texts
    score the same. All columns of ``docs`` stay, but one called ``name`` is
    replaced."""
    rows = docs.drop(name) if name in docs.columns else docs
    known = labels.select(F.col(doc_id).alias("id"), F.col(label).alias("label"))
    sample = _sample(rows.select(F.col(doc_id).alias("id"), F.col(text).alias("text")), known, "label", documents, features, bits)
    weights, constant = train(sample, bits)
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    return append_columns(rows, text, f"`{name}` double", [pa.float64()], lambda: _scorer(shared.value, constant, bits))


def _remainder(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string").cast("binary")) % 4


def document_quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents; a quarter of the ids is held out to test the scores with."""
    held_out = _remainder(F.col("doc_id")) == 2
    docs = read_documents(spark, folder).select("doc_id", "text")
    scored = score_quality(docs, read_documents(spark, folder, "labels").where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
