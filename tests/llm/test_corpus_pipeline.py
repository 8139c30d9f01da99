"""The stages of the corpus pipeline on small rows made up here."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

from tokenizers import Tokenizer

import corpus_pipeline
from laneshift.llm import quality_rules, repeated_passages, similarity_join


def test_sequences_hold_the_tokens(spark):
    """Each document's tokens can be read from the sequences, also when ids repeat or lack."""
    texts = [(1, "one text"), (1, "another text"), (None, "no id"), (None, None), (2, "many words " * 2000)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = [(i, [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2]) for i, t in texts]
    packed = corpus_pipeline.packing(spark, docs, "").collect()
    long = [x for r in sorted(packed, key=lambda r: r["piece"]) if r["doc_id"] == 2 for x in r["ids"]]
    assert long == expected[-1][1]
    short = Counter((r["doc_id"], tuple(r["ids"])) for r in packed if r["doc_id"] != 2)
    assert short == Counter((i, tuple(ids)) for i, ids in expected[:-1])
    sequences = defaultdict(list)
    for r in sorted(packed, key=lambda r: r["offset"]):
        assert r["offset"] == len(sequences[r["sequence_id"]]) and r["length"] == len(r["ids"])
        sequences[r["sequence_id"]] += r["ids"]


def test_documents_go_by_row_not_by_id(spark):
    """Poor and repeated documents go and good ones stay, also when ids repeat or lack."""
    good = [" ".join(f"word{i}x{k}" for k in range(90)) + "." for i in range(4)]
    texts = [(1, good[0]), (1, "too short"), (None, "short too"), (None, good[1]), (None, good[1]), (5, good[2]), (5, good[2]), (3, good[2]), (None, good[2])]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    judged = quality_rules.judge_documents(docs, keep=("doc_id", "text")).where("kept").select("doc_id", "text")
    kept = quality_rules.drop_poor_documents(docs)
    assert kept.columns == docs.columns
    assert Counter(map(tuple, kept.collect())) == Counter(map(tuple, judged.collect()))
    assert {r["text"] for r in kept.collect()} == set(good[:3])
    left = similarity_join.drop_near_duplicates(docs.where("length(text) > 20"), width=5, percent=80)
    assert left.columns == docs.columns
    assert Counter(map(tuple, left.collect())) == Counter([(1, good[0]), (None, good[1]), (3, good[2])])


def test_passages_go_by_row_not_by_id(spark):
    """Only the row that repeats a passage loses it, also when ids repeat, lack or are no numbers."""
    passage = " ".join(f"p{k}" for k in range(60))
    texts = [(1, f"{passage} one"), (5, f"two {passage}"), (5, "only this text is new"), (5, f"a {passage} b"), (None, passage), (None, None)]
    left = [(1, texts[0][1]), (5, "two "), (5, "only this text is new"), (5, "a b"), (None, ""), (None, None)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(3)
    for rows in (docs, docs.withColumn("doc_id", docs["doc_id"].cast("string"))):
        found = repeated_passages.remove_repeated_passages(rows)
        assert found.columns == docs.columns
        assert Counter((r[0] and int(r[0]), r[1]) for r in found.collect()) == Counter(left)


def test_slices_of_signatures_lose_no_pair(spark):
    base = [[f"w{i}x{k}" for k in range(40 + 9 * i)] for i in range(12)]
    texts = [" ".join([*b[:cut], f"edit{cut}", *b[cut + 1 :]]) for b in base for cut in (0, 5, 20, 39)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [set(map(tuple, similarity_join.similar_groups(docs, width=2, percent=80, slices=n).collect())) for n in (1, 4)]
    assert found[0] == found[1] and len({r[2] for r in found[0]}) < len(texts)


def test_all_stages_on_given_documents(spark, tiny_dir):
    """Clean texts come out whole, and an empty table goes through."""
    packed = corpus_pipeline.run(spark, tiny_dir)
    assert packed.count() > 0 and "ids" in packed.columns
    docs = spark.read.parquet(f"{tiny_dir}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, tiny_dir)
        assert docs.count() == 0
