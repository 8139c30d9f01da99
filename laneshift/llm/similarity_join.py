"""Exact Jaccard join of documents on word n-grams by partition signatures.

Two sets with a Jaccard similarity of at least t differ in few elements, at
most k, given their sizes. Split all possible elements into more than k / 2
groups, and the sets differ in at most one element in some group. Split the
groups into parts: then all parts of that group but one are equal. So each set
states, for every group, the ways to leave one part out; similar
sets have at least one of these signatures in common, and sets that are not
similar seldom do. k depends on the sizes, so sets are compared in bands of
similar size.

Copies count once: everything works on distinct sets. Each signature's sets
are first compared with the most central of them only, which connects large
groups of near copies at a cost that grows with their number. Sets that share
such a hub but are not connected by then are compared with each other only
where their differences from the hub leave room for similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from laneshift.llm.graph import components
from laneshift.llm.rows import let_go, numbered, raw_texts, read_documents, settled, slices, stored, without_rows
from laneshift.llm.words import BETWEEN_SPACES, Words, mix, read_words, window_hashes

SHINGLE_WORDS = 4
LEAST_PERCENT = 85
# Largest over smallest size in a band. Wider bands repeat fewer sets in the
# next band; narrower ones make signatures more selective.
BAND_RATIO = 1.25
# Parts of a group; signatures leave one of them out.
PARTS = 4
# Slices of the signatures that are compared one after another to find near duplicates.
SLICES = 3


def shingle_sets(words: Words, width: int) -> list[np.ndarray]:
    """For each text the sorted hashes of its distinct runs of ``width`` words.

    A text with fewer words has them all as its only element."""
    at, found = words.windows(width)
    bounds = np.searchsorted(at, words.first)
    out = []
    for i, n in enumerate(words.counts().tolist()):
        if 0 < n < width:
            out.append(mix(window_hashes(words.hashes[words.first[i] : words.first[i + 1]], n) + np.uint64(n)))
        else:
            out.append(np.unique(found[bounds[i] : bounds[i + 1]]))
    return out


def _set_ids(sets: list[np.ndarray]) -> np.ndarray:
    return np.array([mix(np.array([mix(x).sum(dtype=np.uint64)]) + np.uint64(len(x)))[0] for x in sets], np.uint64)


class _Signatures:
    def __init__(self, percent: int, ratio: float = BAND_RATIO):
        self.percent, self.ratio = percent, ratio
        bounds = [1]
        while bounds[-1] < 1 << 40:
            bounds.append(max(bounds[-1] + 1, -(-bounds[-1] * 100 // percent), int(bounds[-1] * ratio)))
        self.bounds = np.array(bounds)

    def _differ(self, total: np.ndarray) -> np.ndarray:
        """Most elements in which similar sets with so many elements together differ."""
        return total * (100 - self.percent) // (100 + self.percent)

    def __call__(self, sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Number of the set and signature, for all signatures of all sets."""
        sizes = np.array([len(x) for x in sets], np.int64)
        own = np.searchsorted(self.bounds, sizes, "right") - 1
        largest = sizes * 100 // self.percent  # of a similar set
        out = [self._in_band(sets, np.arange(len(sets)), own, np.minimum(largest, self.bounds[own + 1] - 1))]
        up = np.flatnonzero(largest >= self.bounds[own + 1])
        out.append(self._in_band([sets[i] for i in up], up, own[up] + 1, largest[up]))
        return np.concatenate([x for x, _ in out]), np.concatenate([x for _, x in out])

    def _in_band(self, sets, number, band, largest) -> tuple[np.ndarray, np.ndarray]:
        sizes = np.array([len(x) for x in sets], np.int64)
        # Sets that may differ in nothing are equal or not similar.
        use = np.flatnonzero(self._differ(sizes + largest) > 0)
        if not len(use):
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        sets, number, band, sizes, largest = [sets[i] for i in use], number[use], band[use], sizes[use], largest[use]
        # Groups needed, and some more: two sets may agree in a group because
        # both lack the same parts. Such a signature would bring all sparse
        # sets together; it is only stated by sets with more of them than
        # there are groups to spare, and these are rare.
        all_groups = self._differ(2 * (self.bounds[band + 1] - 1)) // 2 + 1
        spare = np.where(all_groups > 1, 2 + all_groups // 20, 0)
        all_groups += spare
        groups = self._differ(sizes + largest) // 2 + 1 + spare
        owner = np.repeat(np.arange(len(sets)), sizes)
        element = np.concatenate(sets)
        n = all_groups[owner].astype(np.uint64)
        group = (element % n).astype(np.int64)
        part = (element // n % np.uint64(PARTS)).astype(np.int64)
        base = np.append(0, np.cumsum(groups))
        keep = group < groups[owner]
        cell = ((base[owner] + group) * PARTS + part)[keep]
        value = mix(element[keep] + np.uint64(1))
        sums = np.zeros(PARTS * base[-1], np.uint64)
        np.add.at(sums, cell, value)
        sums = sums.reshape(-1, PARTS)
        owner = np.repeat(np.arange(len(sets)), groups)
        place = np.arange(len(owner)) - base[owner] + (band[owner] << 40)
        left = sums.sum(1, dtype=np.uint64)[:, None] - sums
        sparse = np.bincount(owner, (left == 0).any(1), len(sets)) > spare
        found = mix(mix(left) + (place[:, None] * PARTS + np.arange(PARTS)).astype(np.uint64))
        stated = (left != 0) | sparse[owner][:, None]
        return np.repeat(number[owner], PARTS)[stated.ravel()], found.ravel()[stated.ravel()]


def _per_document(docs: DataFrame, width: int) -> DataFrame:
    """doc_id, n_shingles and the id of the shingle set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        let_go()
        for batch in batches:
            for part in slices(batch, "text"):
                sets = [x for w in read_words(raw_texts(part["text"]), BETWEEN_SPACES) for x in shingle_sets(w, width)]
                columns = [part["doc_id"], pa.array([len(x) for x in sets], pa.int64()), pa.array(_set_ids(sets).view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "set_id"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, set_id long")


def _signature_rows(docs: DataFrame, width: int, percent: int, n_slices: int, number: int) -> DataFrame:
    """signature and set_id, for one of so many slices of all signatures; a task states each distinct set once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        let_go()
        signatures, seen = _Signatures(percent), set()
        for batch in batches:
            for part in slices(batch, "text"):
                for words in read_words(raw_texts(part["text"]), BETWEEN_SPACES):
                    sets = shingle_sets(words, width)
                    ids = _set_ids(sets)
                    new = []
                    for i, x in enumerate(ids.tolist()):
                        if len(sets[i]) and x not in seen:
                            seen.add(x)
                            new.append(i)
                    if new:
                        owner, found = signatures([sets[i] for i in new])
                        here = found % np.uint64(n_slices) == number
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(found[here].view(np.int64)), pa.array(ids[new][owner[here]].view(np.int64))],
                            names=["signature", "set_id"],
                        )

    return docs.select("text").mapInArrow(run, "signature long, set_id long")


def _contents(docs: DataFrame, width: int) -> DataFrame:
    """set_id and the first 32 bits of its elements, which is enough to count what two sets share."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        let_go()
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                sets = [x for w in read_words(raw_texts(part["text"]), BETWEEN_SPACES) for x in shingle_sets(w, width)]
                elements = pa.array([(x >> np.uint64(32)).astype(np.uint32).view(np.int32) for x in sets], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([part["set_id"], elements], names=["set_id", "elements"])

    return docs.select("set_id", "text").mapInArrow(run, "set_id long, elements array<int>")


def _shared_signatures(rows: DataFrame) -> DataFrame:
    """The rows whose signature other sets have too, and how many have it."""
    by_signature = Window.partitionBy("signature")
    return stored(rows.withColumn("others", F.count("*").over(by_signature) - 1).where("others > 0"), "signatures")


def _hub_pairs(shared: DataFrame) -> DataFrame:
    """Pairs of each set with the most central one (a) that a signature brings it to.

    Central are sets that share their signatures with many others: among edits
    of one text the text itself, or what comes closest to it."""
    central = shared.groupBy("set_id").agg(F.struct(F.sum("others").alias("n"), "set_id").alias("rank"))
    hubs = shared.join(central, "set_id").groupBy("signature").agg(F.max("rank")["set_id"].alias("a"))
    pairs = shared.join(hubs, "signature").where("a <> set_id").select("a", F.col("set_id").alias("b"))
    return stored(pairs.distinct(), "pairs")


def _measured(pairs: DataFrame, contents: DataFrame, percent: int) -> DataFrame:
    """Whether the sets a and b are similar, and the elements that only one of them has.

    ``shared_far`` and ``shared_near`` say how many of those b at least shares
    with a set that is similar to b and differs from a in its own way, if that
    set is far from a (not similar to it) or near."""
    side = lambda c: contents.select(F.col("set_id").alias(c), F.col("elements").alias(f"{c}_set"))
    both, size, size_a = F.size(F.array_intersect("a_set", "b_set")), F.size("b_set"), F.size("a_set")
    differ, less, more = size_a + size - 2 * both, 100 - percent, 100 + percent
    return pairs.join(side("b"), "b").join(side("a"), "a").select(
        "a",
        "b",
        (100 * both >= percent * (size_a + size - both)).alias("similar"),
        size.alias("size"),
        differ.alias("differ"),
        (F.floor((more * differ + less * (size_a - size)) / (2 * more)) + 1).cast("int").alias("shared_far"),
        F.greatest(F.lit(1), F.ceil((more * differ - less * (size_a + size)) / (2 * more))).cast("int").alias("shared_near"),
        F.concat(F.array_except("b_set", "a_set"), F.array_except("a_set", "b_set")).alias("only_one"),
    )


def _across_groups(measured: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """Pairs that may be similar although their groups are still separate.

    Sets with the same hub differ from each other exactly in what only one of
    them adds to the hub or lacks of it. At least one set of such a pair is
    far from the hub: it differs in more elements than similar sets may. So
    the two must share some of their differences, and how many follows from
    the counts. Then, in any fixed order, the first difference they share
    comes early enough in both to leave room for the others. Rare differences
    go first, so few sets agree in an early one."""
    named = measured.join(roots.withColumnRenamed("node", "b"), "b", "left").withColumn("root", F.coalesce("root", "b"))
    mixed = named.groupBy("a").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
    each = named.join(mixed.select("a"), "a", "left_semi").withColumn("element", F.explode("only_one")).drop("only_one")
    each = each.withColumn("sets", F.count("*").over(Window.partitionBy("a", "element")))
    each = each.withColumn("at", F.row_number().over(Window.partitionBy("a", "b").orderBy("sets", "element")) - 1)
    # Differences that one set has alone pair it with none.
    each = each.where("sets > 1 AND at <= differ - if(similar, shared_far, least(shared_far, shared_near))")
    each = stored(each, "differences")

    far = each.where("NOT similar").withColumn(
        "similar", F.explode(F.expr("if(at <= differ - shared_far, array(true, false), array(true))"))
    )
    shown = each.where("at <= differ - shared_far").select("a", "element", "similar", "b", "root", "size", "differ", "at")
    other = far.select("a", "element", "similar", *(F.col(c).alias(f"{c}2") for c in ("b", "root", "size", "differ", "at")))
    less, more = 100 - percent, 100 + percent
    room = f"{2 * more} * least(differ - at, differ2 - at2) >= {more} * (differ + differ2) - {less} * (size + size2)"
    found = shown.join(other, ["a", "element", "similar"]).where(f"root <> root2 AND (similar OR b < b2) AND {room}")
    return stored(found.select(F.least("b", "b2").alias("a"), F.greatest("b", "b2").alias("b")).distinct(), "pairs")


def similar_groups(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    width: int = SHINGLE_WORDS,
    percent: int = LEAST_PERCENT,
    slices: int = 1,
) -> DataFrame:
    """Group documents that are linked by similarity, directly or through others.

    Two documents are linked when the Jaccard similarity of their sets of
    ``width``-word shingles is at least ``percent`` / 100. Words are what
    white space separates, with A to Z in lower case. Returns doc_id,
    n_shingles (size of the set) and component_id (smallest doc_id of the
    group). A text with fewer words has one shingle, the whole of it. Null
    texts and texts without words have none and are linked with nothing.
    Repeated rows give repeated rows; rows without an id are left out.

    Sets are told apart by 64-bit hashes. No pair of similar texts is missed as
    a candidate, and every link is verified on the sets themselves.

    Signatures take the most room. They can be worked through in ``slices``,
    which takes less room at a time and makes them anew for each slice.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).where("doc_id IS NOT NULL")
    documents = stored(_per_document(docs, width), "sets")

    parts = (_signature_rows(docs, width, percent, slices, i).repartition("signature").distinct() for i in range(slices))
    pairs = _hub_pairs(reduce(DataFrame.unionByName, map(_shared_signatures, parts)))
    sets = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    chosen = documents.join(sets, "set_id").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    contents = stored(_contents(docs.join(chosen, "doc_id"), width).dropDuplicates(["set_id"]), "contents")
    measured = stored(_measured(pairs, contents, percent), "measured")
    links = measured.where("similar").select("a", "b")
    roots = components(links)
    more = stored(_measured(_across_groups(measured, roots, percent), contents, percent), "measured").where("similar")
    if more.head(1):
        roots = components(links.unionByName(more.select("a", "b")))

    members = (
        documents.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
        .withColumn("root", F.when(F.col("n_shingles") > 0, F.coalesce("root", "set_id")))
    )
    first = members.where("root IS NOT NULL").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return members.join(first, "root", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", slices: int = SLICES, **options
) -> DataFrame:
    """Keep the document with the smallest id of each group of similar ones.

    Rows count one by one, also when they share an id; those without an id come last.
    """
    rows, number = numbered(docs, doc_id)

    def repeated() -> DataFrame:
        groups = similar_groups(rows, number, text, slices=slices, **options)
        return groups.where("component_id <> doc_id").select(F.col("doc_id").alias(number))

    return without_rows(rows, settled(docs.sparkSession, "repeated-documents", repeated), number).select(*docs.columns)


def similar_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its shingles and the group of documents similar to it."""
    return similar_groups(read_documents(spark, folder))
