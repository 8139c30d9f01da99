"""Spelling variants against a plain comparison of all words, on texts made up here."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from laneshift.llm import spelling_variants


def _words():
    """Words with many common halves, edits at every place, and very long ones."""
    rng = random.Random(3)
    stems = ["stationen", "ciónciónes", "überallhin", "aaaaaaa", "zzzzzzzzzzzz"]
    out = {s: 400 for s in stems}
    for stem in stems:
        for _ in range(120):
            word = stem
            for _ in range(rng.choice((1, 1, 1, 2))):
                at = rng.randrange(len(word) + 1)
                word = rng.choice((word[:at] + word[at + 1 :], word[:at] + rng.choice("aeñzÿ") + word[at:], word[:at] + rng.choice("aeñz") + word[at + 1 :]))
            out.setdefault(word, rng.choice((4, 5, 6, 20, 79, 80, 81)))
    return out | {"x" * 300: 30, "x" * 299: 6, "short": 50, "shorts": 50}


def _near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _plain(words: dict[str, int]) -> set[tuple]:
    words = {w: n for w, n in words.items() if len(w) >= 6 and n >= 5}
    near = {w: [x for x in words if abs(len(x) - len(w)) < 2 and _near(w, x)] for w in words}
    form = {w: min(x, key=lambda v: (-words[v], v)) for w, x in near.items() if x}
    form = {w: f for w, f in form.items() if words[f] >= 5 * words[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()}


@pytest.mark.parametrize("chunk_pairs", [4, 100_000])
def test_same_as_comparing_all_words(spark, chunk_pairs):
    """Also when common chunks are made longer again and again."""
    words = _words()
    texts = [(i, " ".join([w] * min(n, 50))) for i, (w, total) in enumerate(words.items()) for n in range(total, 0, -50)]
    assert Counter(w for _, t in texts for w in t.split()) == words
    rows = spark.createDataFrame([*texts, (None, None), (1, ""), (2, " 12 ; ")], "n long, body string").repartition(3)
    found = spelling_variants.spelling_variants(rows.withColumn("word", F.lit(1)), text="body", chunk_pairs=chunk_pairs)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert set(map(tuple, found.collect())) == _plain(words)


def test_only_letters_count_and_only_a_to_z_lose_their_case(spark):
    text = "STRASSE-Straße straßen'Ünion union's ünion Abcdef7ghijkl"
    rows = spark.createDataFrame([(text,), (text,), (None,)], "text string")
    found = {r["word"]: r["n"] for r in spelling_variants.count_words(rows, least_length=5, least_count=2).collect()}
    assert found == Counter(w for w in re.findall("[a-zß-ÿÀ-Þ]{5,}", re.sub("[A-Z]", lambda m: m[0].lower(), text)) * 2)


def test_no_rows_without_words(spark):
    rows = spark.createDataFrame([(None,), ("",)], "text string")
    assert spelling_variants.spelling_variants(rows).count() == 0
    assert spelling_variants.spelling_variants(rows.where("false")).count() == 0
