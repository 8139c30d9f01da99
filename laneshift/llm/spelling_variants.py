"""Group spelling variants: find the common form of each rarer, nearly equal word.

Two words are near if one character must be put in, left out or replaced. They
are found by asymmetric chunks: the shorter word contributes its two disjoint
halves, the other all pieces of those lengths that lie where a half can have
moved, at most one place on. One edit leaves a half as it was, so near words
share a chunk; comparing the words confirms each pair.

Some chunks are so common that too many pairs share them. Their words
contribute longer chunks instead: all but a quarter of the word, then all but
an eighth, until few enough share them. The edit lies in the part left out,
so no pair is lost.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laneshift.llm.rows import raw_texts, slices, stored

# Letters of Western European languages; A to Z are lower-case by then.
LETTERS = "a-zÀ-ÿ"
LEAST_LENGTH = 6
LEAST_COUNT = 5
# A common form is at least so many times as frequent as its variant.
LEAST_RATIO = 5
# Chunks that more pairs of words share are made longer.
CHUNK_PAIRS = 1024
# Distinct words that a task counts before it hands them on.
HELD = 400_000


def count_words(
    docs: DataFrame, text: str = "text", least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT
) -> DataFrame:
    """Columns ``word`` and ``n``: how often each run of letters occurs in all texts.

    Only words of at least ``least_length`` characters and ``least_count``
    occurrences are listed. Null texts have no words."""
    pattern = re.compile(f"[{LETTERS}]{{{least_length},}}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def out() -> pa.RecordBatch:
            columns = [pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())]
            return pa.RecordBatch.from_arrays(columns, names=["word", "n"])

        for batch in batches:
            for part in slices(batch, "text"):
                for raw in raw_texts(part["text"]):
                    counts.update(pattern.findall((raw or b"").lower().decode()))
                    if len(counts) > HELD:
                        yield out()
                        counts.clear()
        yield out()

    parts = docs.select(F.col(text).alias("text")).mapInArrow(run, "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _chunks(words: DataFrame, longer: Column, gaps: Column) -> DataFrame:
    """What is left of each word without each of its ``gaps``, as a hash.

    A gap is given by its place in the shorter word of a pair, which has
    ``size`` characters; ``longer`` is 1 where the word is one longer."""
    rows = words.withColumn("longer", longer).withColumn("gap", F.explode(gaps))
    past = F.col("gap.past") + F.col("longer")
    rest = F.concat(F.substring("word", F.lit(1), F.col("gap.first")), F.substring("word", past + 1, F.length("word")))
    return rows.withColumn("chunk", F.xxhash64("size", "gap.first", "gap.past", rest))


def _halves(first: Column, past: Column) -> Column:
    middle = F.floor((first + past) / 2).cast("int")
    gap = lambda a, b: F.struct(a.alias("first"), b.alias("past"))
    return F.array(gap(first, middle), gap(middle, past))


def near_words(words: DataFrame, chunk_pairs: int = CHUNK_PAIRS) -> DataFrame:
    """Pairs of ``words`` (columns word, n) that differ by exactly one character
    put in, left out or replaced: word, n, near, near_n, each pair both ways round.

    Words must be distinct and have two characters or more."""
    length = F.length("word")
    sides = F.explode(F.array(*[F.struct(F.lit(a).alias("whole"), F.lit(b).alias("less")) for a, b in ((True, 0), (False, 0), (False, 1))]))
    dealt = words.select("word", "n", sides.alias("side"))
    dealt = dealt.select("word", "n", F.col("side.whole").alias("whole"), F.col("side.less").alias("less"), (length - F.col("side.less")).alias("size"))
    rows = _chunks(dealt.where("size > 1"), F.col("less"), _halves(F.lit(0), F.col("size")))
    found = []
    while True:
        rows = stored(rows.select("word", "n", "whole", "less", "size", "gap", "chunk"), "chunks")
        sharing = rows.groupBy("chunk").agg(
            F.count_if("whole").alias("a"), F.count_if(~F.col("whole")).alias("b"), F.max(F.col("gap.past") - F.col("gap.first")).alias("width")
        )
        common = stored(sharing.where(F.col("a") * F.col("b") > chunk_pairs).where("width > 1").select("chunk"), "common-chunks")
        rare = rows.join(common, "chunk", "left_anti")
        left = rare.where("whole").select("chunk", "word", "n")
        right = rare.where("not whole").select("chunk", F.col("word").alias("near"), F.col("n").alias("near_n"), "less")
        pairs = left.join(right, "chunk").where((F.col("less") == 1) | (F.col("word") < F.col("near")))
        found.append(stored(pairs.where(F.levenshtein("word", "near", 1) == 1).select("word", "n", "near", "near_n"), "near-words"))
        if common.isEmpty():
            break
        again = rows.join(common, "chunk", "left_semi").select("word", "n", "whole", "less", "size", F.col("gap").alias("wide"))
        rows = _chunks(again, F.col("less"), _halves(F.col("wide.first"), F.col("wide.past")))
    once = reduce(DataFrame.unionByName, found).distinct()
    swapped = once.select(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return once.unionByName(swapped)


def _last_forms(forms: DataFrame) -> DataFrame:
    """Follow each word's form to the last one: word, root.

    Each round doubles the steps taken, and a form is always more frequent than
    its variant, so few rounds are needed."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(roots.join(onward, "root", "left"), "roots")
        if moved.where("next is not null").isEmpty():
            return roots
        roots = moved.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(
    docs: DataFrame,
    text: str = "text",
    least_length: int = LEAST_LENGTH,
    least_count: int = LEAST_COUNT,
    least_ratio: int = LEAST_RATIO,
    chunk_pairs: int = CHUNK_PAIRS,
) -> DataFrame:
    """The words of all texts, each with the common form that it may be a variant of.

    Words are runs of letters, A to Z in lower case, as :func:`count_words`
    lists them. The result has one row per word: ``word``; ``form``, its most
    frequent near word (of equal ones the first in code-point order) if that
    occurs at least ``least_ratio`` times as often, else null; ``root``, where
    the forms lead in the end, the word itself if it has none; ``n``, its
    occurrences; ``n_near``, the number of its near words; ``form_n``.

    Null and empty texts have no words, repeated rows count again, and an
    empty table gives no rows. Other columns of ``docs`` are not read."""
    if least_length < 2 or least_ratio < 2:
        raise ValueError("words need two characters, and a form must be more frequent than its variant")
    words = stored(count_words(docs, text, least_length, least_count), "words")
    best = near_words(words, chunk_pairs).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best")
    )
    form_n = -F.col("best.less")
    frequent = form_n >= F.col("n") * least_ratio
    judged = stored(
        words.join(best, "word", "left").select(
            "word",
            F.when(frequent, F.col("best.form")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
            F.when(frequent, form_n).alias("form_n"),
        ),
        "variants",
    )
    roots = _last_forms(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


