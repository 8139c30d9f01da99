"""Ranked search against scoring every document for every query, on texts made up here."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from laneshift.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text: str | None) -> Counter:
    return Counter(re.sub("[A-Z]+", lambda m: m[0].lower(), t) for t in TERM.findall(text or ""))


def _plain(docs, queries, k):
    held = [(i, _terms(t)) for i, t in docs]
    some, total = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    frequency = Counter(t for _, c in held for t in c)
    out = []
    for q, text in set(queries):
        scores = []
        for i, c in held:
            size = 75 + 25 * c.total() * some // max(1, total)
            score = sum(
                n * math.floor(1000 * math.log((2 * some + 2) / (2 * frequency[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * size))
                for t, n in _terms(text).items()
            )
            scores += [(-score, i is None, i)] if score else []
        scores.sort(key=lambda s: (s[0], s[1], s[2] or 0))
        out += [(q, rank, i, -score) for rank, (score, _, i) in enumerate(scores[:k], 1)]
    return Counter(out)


def _tables():
    rng = random.Random(5)
    word = lambda: f"w{int(rng.paretovariate(0.6)) % 400}"
    docs = [(i, " ".join(word() for _ in range(rng.choice((1, 5, 40, 300))))) for i in range(300)]
    docs += [(1000 + i, docs[i % 7][1]) for i in range(60)]  # copies, so equal scores
    docs += [(None, "w1 w2 w3"), (7, None), (8, ""), (9, "W1; É é w1"), (9, "w1"), (5000, "w3 " * 50_000)]
    queries = [(str(q), " ".join(word() for _ in range(rng.choice((1, 4, 20, 150))))) for q in range(25)]
    queries += [("é", "é É é"), ("none", "nowhere"), ("empty", ""), ("null", None), (None, "w7 w7 w9"), queries[0], ("0", "w1 w5")]
    return docs, queries


@pytest.mark.parametrize(("cells", "block_bytes", "k"), [(1 << 22, 1 << 20, 20), (3000, 900, 3)])
def test_same_as_scoring_all_documents(spark, monkeypatch, cells, block_bytes, k):
    """Also with few documents at a time and with several blocks of queries."""
    docs, queries = _tables()
    monkeypatch.setattr(lexical_search, "CELLS", cells)
    rows = spark.createDataFrame(docs, "doc_id long, text string").repartition(4).withColumns({"query": F.lit(1), "id": F.lit(2)})
    asked = spark.createDataFrame(queries, "item_id string, text string").withColumn("score", F.lit(0))
    found = lexical_search.search_documents(rows, asked, k=k, block_bytes=block_bytes)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert Counter(map(tuple, found.collect())) == _plain(docs, queries, k)


def test_empty_tables(spark):
    docs, queries = _tables()
    rows, asked = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(queries, "item_id string, text string")
    assert lexical_search.search_documents(rows.where("false"), asked).count() == 0
    assert lexical_search.search_documents(rows, asked.where("false")).count() == 0
