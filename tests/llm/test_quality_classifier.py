"""The quality classifier on texts made up here, some of which were not learned from."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from laneshift.llm import quality_classifier


def _text(rng: random.Random, good: bool) -> str:
    words = ["".join(rng.choice("abdeiklmnorst") for _ in range(rng.randint(2, 8))) for _ in range(rng.randint(8, 200))]
    if good:
        return " ".join(words).capitalize() + "."
    kind = rng.randrange(3)
    if kind == 0:
        return " ".join(w.upper() + "!!" for w in words)
    if kind == 1:
        return " ".join(w + rng.choice(["$$$", "%%%"]) for w in words)
    return " ".join(w for w in words[:9] for _ in range(20))


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(11)
    good = [rng.random() < 0.7 for _ in range(900)]
    texts = [(i, _text(rng, g)) for i, g in enumerate(good)]
    odd = [(2000, None), (2001, ""), (2002, ""), (None, texts[0][1]), (0, texts[0][1]), (2003, "long " * 200_000)]
    docs = spark.createDataFrame([*texts, *odd], "doc_id long, text string").repartition(4)
    docs = docs.withColumns({"label": F.lit("x"), "order": F.lit(1), "id": F.lit(2)})
    labels = [(i, int(g)) for i, g in enumerate(good) if i % 4] + [(2000, 1), (None, 0), (5, None), (6, 7), (9999, 1)]
    return docs, spark.createDataFrame(labels, "doc_id long, quality int"), good


def test_texts_not_learned_from_are_told_apart(tables):
    docs, labels, good = tables
    scored = quality_classifier.score_quality(docs, labels)
    assert scored.columns == [*docs.columns, "score"]
    rows = scored.collect()
    assert len(rows) == docs.count() and all(0 <= r["score"] <= 1 for r in rows)
    held_out = [r for r in rows if r["doc_id"] is not None and r["doc_id"] < 900 and r["doc_id"] % 4 == 0]
    right = sum((r["score"] >= quality_classifier.GOOD) == good[r["doc_id"]] for r in held_out)
    assert right / len(held_out) > 0.97
    by_text = {}
    for r in rows:  # the score depends on the text alone, and a null text is an empty one
        assert by_text.setdefault(r["text"] or "", r["score"]) == pytest.approx(r["score"], abs=1e-9)


def test_without_both_labels_all_texts_score_the_same(tables):
    docs, labels, _ = tables
    for known in (labels.where("false"), labels.where("quality = 1")):
        scores = {r["score"] for r in quality_classifier.score_quality(docs, known).select("score").collect()}
        assert len(scores) == 1
    assert quality_classifier.score_quality(docs.where("false"), labels).count() == 0


def test_the_sample_is_bounded(tables):
    docs, labels, _ = tables
    known = labels.select(F.col("doc_id").alias("id"), F.col("quality").alias("label"))
    rows = docs.select(F.col("doc_id").alias("id"), "text")
    assert len(quality_classifier._sample(rows, known, "label", 50, 10**9, 12)) <= 51
    few = quality_classifier._sample(rows, known, "label", 500, 5000, 12)
    assert 0 < len(few) and sum(len(entries) for _, entries, _ in few) <= 5000
