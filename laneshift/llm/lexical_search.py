"""Rank documents for search queries by the words they share.

Each query's documents are grouped by a bit mask of the query's terms that they
hold. All documents of a mask have at most the score that the mask's terms give
at their best, so masks are looked at by descending best score, and as soon as
no further mask can reach the documents found so far, the rest is left out.

Scores are whole numbers, so they are the same whatever order they are added in.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from laneshift.llm.rows import raw_texts, read_documents, slices
from laneshift.llm.words import ALPHANUMERIC, Words, read_words

BEST = 20
# How soon repeats of a term stop counting, and how much longer documents lose.
SATURATION, LENGTH_PERCENT = 1200, 25
# Text of queries that one pass over the documents answers.
BLOCK_BYTES = 1 << 20
# Cells of the table of terms and documents that a task holds at a time.
CELLS = 4 << 20
# Tasks whose best documents are compared before those of all tasks are.
TASKS_TOGETHER = 1000


class _Queries:
    """The terms of a block of queries, as sorted hashes, and where each query's are."""

    def __init__(self, texts: list[str | None]):
        hashes: list[np.ndarray] = []
        for w in read_words([None if t is None else t.encode() for t in texts], ALPHANUMERIC):
            hashes += np.split(w.hashes, w.first[1:-1])
        self.terms = np.unique(np.concatenate([np.empty(0, np.uint64), *hashes]))
        self.parts = [(np.searchsorted(self.terms, t), n) for t, n in (np.unique(h, return_counts=True) for h in hashes)]

    def counts(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each term that one of these texts holds: term, text, occurrences."""
        n = len(words.first) - 1
        if not len(self.terms):
            return (np.empty(0, np.int64),) * 3
        place = np.minimum(np.searchsorted(self.terms, words.hashes), len(self.terms) - 1)
        known = self.terms[place] == words.hashes
        pairs, times = np.unique(place[known] * n + words.owners()[known], return_counts=True)
        return pairs // n, pairs % n, times


def _statistics(docs: DataFrame, queries: _Queries) -> tuple[int, int, np.ndarray]:
    """Documents with a word, their words, and how many documents hold each term."""
    size = len(queries.terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, some, total = np.zeros(size, np.int64), 0, 0
        for batch in batches:
            for part in slices(batch, "text"):
                for words in read_words(raw_texts(part["text"]), ALPHANUMERIC):
                    some += int((words.counts() > 0).sum())
                    total += len(words.hashes)
                    held += np.bincount(queries.counts(words)[0], minlength=size)
        seen = np.flatnonzero(held)
        columns = [np.append(seen, [-2, -1]), np.append(held[seen], [some, total])]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["term", "n"])

    found = docs.select("text").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    values = dict(map(tuple, found.collect()))  # at most one row for each term of the block, and two
    return values.pop(-2, 0), values.pop(-1, 0), np.array([values.get(i, 0) for i in range(size)], np.int64)


def _by_mask(held: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group columns that are true in the same rows: one column of each group, and each column's group."""
    bits = np.packbits(held, axis=0)
    bits = np.concatenate([bits, np.zeros((-len(bits) % 8, bits.shape[1]), np.uint8)])
    masks = np.ascontiguousarray(bits.T).view(np.uint64)
    group = np.zeros(len(masks), np.int64)
    for mask in masks.T:
        _, part = np.unique(mask, return_inverse=True)
        _, first, group = np.unique(group * len(masks) + part, return_index=True, return_inverse=True)
    return first, group


class _Best:
    """The best documents of one query that a task has seen."""

    def __init__(self, terms: np.ndarray, weights: np.ndarray, k: int):
        self.terms, self.weights, self.k = terms, weights, k
        self.scores, self.ids, self.named = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, bool)

    def least(self) -> int:
        """The score below which no further document is of use."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, gains: np.ndarray, most: np.ndarray, ids: np.ndarray, named: np.ndarray) -> None:
        """``gains``: what each occurring term adds per unit of weight, by term and
        document; ``most``: the largest of each term."""
        top = self.weights * most[self.terms]
        if top.sum() < self.least():
            return
        here = gains[self.terms]
        held = here > 0
        first, group = _by_mask(held)
        # Whole numbers below 2 ** 53 add up exactly as doubles.
        bound = top.astype(float) @ held[:, first]
        order = np.argsort(-bound, kind="stable")
        sizes = np.cumsum(np.bincount(group, minlength=len(first))[order])
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        at = 0
        while at < len(order) and bound[order[at]] >= self.least():
            upto = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + 4 * self.k)))
            upto = min(upto, int(np.searchsorted(-bound[order], -self.least(), "right")))
            new = np.flatnonzero((rank[group] >= at) & (rank[group] < upto))
            scores = self.weights @ here[:, new].astype(np.int64)
            self._keep(scores, ids[new], named[new])
            at = upto

    def _keep(self, scores: np.ndarray, ids: np.ndarray, named: np.ndarray) -> None:
        good = scores > 0
        scores, ids, named = (np.concatenate(x) for x in ((self.scores, scores[good]), (self.ids, ids[good]), (self.named, named[good])))
        best = np.lexsort((ids, ~named, -scores))[: self.k]
        self.scores, self.ids, self.named = scores[best], ids[best], named[best]


def _search(docs: DataFrame, queries: _Queries, statistics: tuple[int, int, np.ndarray], k: int) -> DataFrame:
    """The ``k`` best documents of each task for each query: query, id, score, task."""
    n_docs, n_words, held = statistics
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
    together = max(1, CELLS // max(1, len(queries.terms)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [_Best(terms, weight[terms] * times, k) for terms, times in queries.parts]
        waiting: list[tuple] = []
        size = 0

        def look() -> None:
            term, doc, gain, ids, named = (np.concatenate(x) for x in zip(*waiting, strict=True))
            gains = np.zeros((len(queries.terms), len(ids)), np.int32)
            gains[term, doc] = gain
            most = gains.max(axis=1).astype(np.int64)
            for b in best:
                b.add(gains, most, ids, named)

        for batch in batches:
            for part in slices(batch, "text"):
                ids, named = part["id"].fill_null(0).to_numpy(), part["id"].is_valid().to_numpy(zero_copy_only=False)
                for words in read_words(raw_texts(part["text"]), ALPHANUMERIC):
                    term, doc, times = queries.counts(words)
                    length = 100 - LENGTH_PERCENT + LENGTH_PERCENT * words.counts() * n_docs // max(1, n_words)
                    gain = 10**9 * times // (1000 * times + SATURATION // 100 * length[doc])
                    some = slice(words.offset, words.offset + len(words.first) - 1)
                    if waiting and size + len(ids[some]) > together:
                        look()
                        waiting, size = [], 0
                    waiting.append((term, doc + size, gain, ids[some], named[some]))
                    size += len(ids[some])
        if waiting:
            look()
        rows = [np.concatenate(x) for x in zip(*((np.full(len(b.ids), i), b.ids, b.named, b.scores) for i, b in enumerate(best)), strict=True)]
        if rows:
            columns = [pa.array(rows[0]), pa.array(rows[1], mask=~rows[2]), pa.array(rows[3])]
            yield pa.RecordBatch.from_arrays(columns, names=["query", "id", "score"])

    found = docs.mapInArrow(run, "query long, id long, score long")
    return found.withColumn("task", F.floor(F.spark_partition_id() / TASKS_TOGETHER))


def search_documents(
    docs: DataFrame,
    queries: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    query_id: str = "item_id",
    query_text: str = "text",
    k: int = BEST,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """The ``k`` documents that match each query best: the query's id under its
    own name, ``rank`` from 1, the document's id (long) and ``score`` above 0.

    Terms are runs of letters, digits and non-ASCII characters, A to Z in lower
    case. Rare terms weigh more; repeats in a document count less and less, and
    long documents somewhat less. Terms that a query repeats count again. Equal
    scores are ranked by ascending document id, null last.

    Null and empty texts match nothing. Queries that repeat an id and a text
    are one query; with other texts they are ranked apart. Repeated documents
    are all ranked. Empty tables give no rows.

    The queries are worked on in blocks of about ``block_bytes`` of text, with
    two passes over all documents each."""
    spark = docs.sparkSession
    rows = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    asked = queries.select(F.col(query_id).alias("id"), F.col(query_text).alias("text")).where("text is not null").distinct()
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / block_bytes))
    out = None
    for block in range(blocks):
        items = asked.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        terms = _Queries([r["text"] for r in items])
        found = _search(rows, terms, _statistics(rows, terms), k)
        for keys in (["query", "task"], ["query"]):
            order = Window.partitionBy(*keys).orderBy(F.desc("score"), F.asc_nulls_last("id"))
            found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        names = spark.createDataFrame(
            [(i, r["id"]) for i, r in enumerate(items)], f"query long, item {asked.schema['id'].dataType.simpleString()}"
        )
        named = found.join(F.broadcast(names), "query").select(
            F.col("item").alias(query_id), "rank", F.col("id").alias(doc_id), "score"
        )
        out = named if out is None else out.unionByName(named)
    return out


def ranked_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """The best documents for each benchmark item."""
    return search_documents(read_documents(spark, folder), read_documents(spark, folder, "benchmark"))
