"""The text operators against plain versions of themselves, on small rows made up here."""

from __future__ import annotations

import functools
import math
import os
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from laneshift.llm import (
    chat_format,
    decontamination,
    license_scan,
    packing,
    quality_rules,
    repeated_passages,
    sharding,
    similarity_join,
    text_scores,
    token_counts,
)

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def _texts():
    """Null, empty, blank, very long, repeated, copied and edited texts."""
    rng = random.Random(7)
    word = lambda: "".join(rng.choice("abcdeéfgh") for _ in range(rng.randint(1, 9)))
    common = [word() for _ in range(60)]
    base = [[rng.choice([*common, word()]) for _ in range(n)] for n in (3, 8, 70, 150, 400)]
    out = [None, "", " \n\t ", "one", "Two words", "x" * 5000, "a\u2028b \x85 c", "ab cd\n" * 60]
    for words in base:
        for edits in (0, 0, 1, 2, 5, 9):
            copy = list(words)
            for _ in range(min(edits, len(copy) // 3)):
                copy[rng.randrange(len(copy))] = word()
            out.append(" ".join(copy))
    out.append(" ".join(base[2] + base[3][20:90] + base[4][100:130]))
    out.append("\n".join([" ".join(base[3][5:80]).upper(), "CC BY, Released under the MIT License. All rights reserved", " ".join(base[3][30:99])]))
    out.append(" ".join(rng.choice(common) for _ in range(30_000)))
    return list(enumerate(out))


TEXTS = _texts()


@pytest.fixture(scope="module")
def docs(spark):
    rows = spark.createDataFrame(TEXTS, "doc_id long, text string").repartition(3)
    clashing = ("n_words", "label", "hash", "size", "a", "shard", "n_tokens")
    return rows.withColumns({c: F.lit(1) for c in clashing})


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("doc_id < 0")


def test_counts_of_words_signs_and_repeats(docs, empty):
    found = {r["doc_id"]: r for r in quality_rules.judge_documents(docs).collect()}
    for i, text in TEXTS:
        words, lines = SPACED.findall(text or ""), [x for x in (text or "").split("\n") if SPACED.search(x)]
        runs = Counter(zip(words, words[1:], words[2:], strict=False))
        again = {k + j for k in range(len(words) - 2) if runs[tuple(words[k : k + 3])] > 1 for j in range(3)}
        r = found[i]
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(again)
        )
        assert not (r["base_failed"] and r["kept"])
    assert quality_rules.judge_documents(empty).collect() == []


def test_rules_find_junk_without_labels(spark, small_dir):
    docs, labels = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("documents", "labels"))
    judged = quality_rules.judge_documents(docs).where("NOT base_failed").join(labels, "doc_id")
    right = judged.agg(F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int"))).first()[0]
    assert right > 0.97


def test_license_phrases_and_notices(docs, empty):
    found = {r["doc_id"]: r["licenses"] for r in license_scan.scan_licenses(docs).collect()}
    for i, text in TEXTS:
        words = PLAIN.findall(lower(text))
        places = {
            (label, k)
            for phrase, label in license_scan.PHRASES.items()
            for k in range(len(words))
            if words[k : k + len(phrase.split())] == phrase.split()
        }
        assert (found[i]["n_words"], {tuple(p) for p in found[i]["phrases"]}) == (len(words), places)
    assert [i for i, x in found.items() if any(b["label"] == "mit" for b in x["blocks"])] == [len(TEXTS) - 2]
    assert license_scan.scan_licenses(empty).collect() == []


def test_notices_name_the_right_license(spark):
    texts = {
        "licensed under CC BY 4.0": set(),
        "released under the Apache License": set(),
        "The suspect was released under the condition that his license be revoked": set(),
        "Licensed under the Mozilla Public License, Version 2.0": {"mozilla"},
        "It is licensed under CC BY-NC 4.0 by its authors": {"cc-by-nc"},
        "Released under the MIT License.": {"mit"},
        "Licensed under the Apache License, Version 2.0 (the \"License\")": {"apache"},
        "The above copyright notice and this permission notice shall be included in all copies of the Software": {"mit"},
    }
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    found = {r["text"]: {b["label"] for b in r["licenses"]["blocks"]} for r in license_scan.scan_licenses(docs).collect()}
    assert found == texts


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (5, 80), (2, 50)])
def test_groups_of_similar_texts(docs, empty, width, percent):
    sets = {}
    for i, text in TEXTS:
        w = SPACED.findall(lower(text))
        sets[i] = {tuple(w[k : k + width]) for k in range(len(w) - width + 1)} or ({tuple(w)} if w else set())
    root = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    root[i] = min(root[i], root[j])
    groups = similarity_join.similar_groups(docs, width=width, percent=percent).collect()
    assert {tuple(r) for r in groups} == {(i, len(sets[i]), root[i]) for i in sets}
    assert similarity_join.similar_groups(empty).collect() == []


@pytest.mark.parametrize("percent", [80, 85])
def test_no_link_between_sets_far_from_their_hub_is_lost(spark, percent):
    """Sets made from one hub by a few shared and own changes, many of them just beyond the threshold."""
    rng = random.Random(percent)
    hub = set(range(100))
    changes = [(rng.sample(range(100), rng.randint(0, 6)), rng.sample(range(100, 1000), rng.randint(0, 6))) for _ in range(12)]
    sets = {0: hub}
    for i in range(1, 200):
        gone, new = zip(*rng.sample(changes, rng.randint(0, 4)), ([rng.randrange(100)], [1000 + i]), strict=True)
        sets[i] = (hub - set().union(*gone)) | set().union(*new)
    similar = lambda a, b: 100 * len(a & b) >= percent * len(a | b)

    contents = spark.createDataFrame([(i, sorted(x)) for i, x in sets.items()], "set_id long, elements array<int>")
    pairs = spark.createDataFrame([(0, i) for i in sets if i], "a long, b long")
    measured = similarity_join._measured(pairs, contents, percent)
    near = {r["b"] for r in measured.where("similar").collect()}
    assert near == {i for i in sets if i and similar(sets[i], hub)}
    roots = spark.createDataFrame([(i, 0) for i in near], "node long, root long")
    found = {(r["a"], r["b"]) for r in similarity_join._across_groups(measured, roots, percent).collect()}
    wanted = {
        (i, j) for i in range(1, 200) for j in range(i + 1, 200) if not {i, j} <= near and similar(sets[i], sets[j])
    }
    assert len(wanted) > 50 and wanted <= found
    assert len(found) < 199 * 198 / 4


def test_repeated_passages_go(docs, empty):
    first, expected = {}, {}
    for i, text in TEXTS:
        words = SPACED.findall(text or "")
        runs = [tuple(words[k : k + 50]) for k in range(len(words) - 49)]
        gone = {k + j for k, run in enumerate(runs) if first.get(run, i) < i for j in range(50)}
        for run in runs:
            first.setdefault(run, i)
        expected[i] = [w for k, w in enumerate(words) if k not in gone]
    clean = repeated_passages.remove_repeated_passages(docs)
    assert clean.columns == docs.columns
    assert {r["doc_id"]: SPACED.findall(r["text"] or "") for r in clean.collect()} == expected
    assert repeated_passages.remove_repeated_passages(empty).collect() == []


def test_tokens_and_packing(docs, empty):
    folder = os.environ["TOKENIZER_DIR"]
    counter, packer = (Tokenizer.from_file(f"{folder}/{f}.json") for f in ("word_bpe_49k", "byte_bpe_50k"))
    counts = {r["doc_id"]: r["n_tokens"] for r in token_counts.count_tokens(docs, f"{folder}/word_bpe_49k.json").collect()}
    assert counts == {i: len(counter.encode(t or "", add_special_tokens=False).ids) for i, t in TEXTS}
    packed = packing.pack_documents(docs, f"{folder}/byte_bpe_50k.json", with_ids=True).collect()
    ids, sequences = defaultdict(list), defaultdict(list)
    for r in sorted(packed, key=lambda r: r["piece"]):
        assert r["start"] == len(ids[r["doc_id"]]) and r["length"] == len(r["ids"])
        ids[r["doc_id"]] += r["ids"]
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert ids == {i: [*packer.encode(t or "", add_special_tokens=False).ids, 2] for i, t in TEXTS}
    for places in sequences.values():
        places.sort()
        assert [a for a, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= packing.SEQUENCE_TOKENS
    assert len(sequences) <= -(-sum(map(len, ids.values())) // packing.SEQUENCE_TOKENS) + 1
    assert packing.pack_documents(empty, f"{folder}/byte_bpe_50k.json").collect() == []


def test_scores_know_the_corpus(docs, empty):
    train = F.col("doc_id") % 3 != 0
    found = {r["doc_id"]: r for r in text_scores.score_texts(docs, train, common_words=5).collect()}
    tokens = {i: [*SPACED.findall(lower(t)), None] for i, t in TEXTS}
    seen = Counter(w for i, words in tokens.items() if i % 3 for w in words)
    scale = sum(seen.values()) + 0.5 * (len(seen) + 1)
    for i, words in tokens.items():
        r = found[i]
        assert (r["n_tokens"], r["n_known"]) == (len(words), sum(seen[w] > 0 for w in words))
        assert r["base_score"] == pytest.approx(sum(math.log10((seen[w] + 0.5) / scale) for w in words))
        assert r["score"] < 0
    assert found[len(TEXTS) - 1]["bits_per_byte"] < 4 < found[5]["bits_per_byte"] + 8
    assert text_scores.score_texts(empty, train).collect() == []


def test_every_context_of_the_corpus_counts(docs):
    """Byte scores equal those of a plain context tree, however rare a context is among all bytes."""
    data = {i: bytes(5) + lower(t).encode() + b"\0" for i, t in TEXTS}
    seen, longer = defaultdict(lambda: [0, 0]), defaultdict(set)  # by context and bits of the byte so far
    for i, text in data.items():
        for k in range(5, len(text)) if i % 3 else ():
            bits = f"{text[k]:08b}"
            for d in range(6):
                context = text[k - d : k]
                if d:
                    longer[context[1:]].add(context)
                for b in range(8):
                    seen[context, bits[:b]][int(bits[b])] += 1

    @functools.cache
    def likely(context, bits):
        """Log likelihood and weight of the context's own estimate."""
        a, b = seen.get((context, bits), (0, 0))
        own = math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi)
        if len(context) == 5:
            return own, 1.0
        finer = sum(likely(c, bits)[0] for c in longer.get(context, ()) if (c, bits) in seen)
        top = max(own, finer)
        both = math.exp(own - top) + math.exp(finer - top)
        return top + math.log(both / 2), math.exp(own - top) / both

    def score(text):
        total = 0.0
        for k in range(5, len(text)):
            bits = f"{text[k]:08b}"
            for b in range(8):
                chance, share, last = 0.0, 1.0, 0.5
                for d in range(6):
                    at = (text[k - d : k], bits[:b])
                    if at in seen:
                        last = (seen[at][int(bits[b])] + 0.5) / (sum(seen[at]) + 1)
                    weight = likely(*at)[1]
                    chance, share = chance + share * weight * last, share * (1 - weight)
                total += math.log10(chance)
        return total

    for block in (1 << 22, 5000):  # one pass, several passes
        found = text_scores.score_texts(docs, F.col("doc_id") % 3 != 0, block=block).collect()
        for r in found:
            if len(data[r["doc_id"]]) < 2000:
                assert r["score"] == pytest.approx(score(data[r["doc_id"]]), rel=1e-4)
                assert r["n_bytes"] == len(data[r["doc_id"]]) - 5


def test_conversations_read_back(spark):
    said = ["<|end|>\n", "<\\|user|>", "||>>", "", None, "plain é", "<|assistant|>\nno"]
    rows = [(c, t, ["user", "assistant", None, "a|>\nb"][(c + t) % 4], said[(c * t) % 7]) for c in range(9) for t in range(c + 1)]
    turns = spark.createDataFrame([*rows, rows[-1], (None, None, None, None)], "conv_id long, turn int, role string, text string")
    found = {r["conv_id"]: r for r in chat_format.format_conversations(turns).collect()}
    for c in range(8):
        expected = [(role or "", text or "") for n, _, role, text in rows if n == c]
        r = found[c]
        assert chat_format.read_conversation(r["formatted"]) == expected
        learned = [chat_format.unescaped(r["formatted"][s["first"] : s["past"]]) for s in r["learned"]]
        assert learned == [text for role, text in expected if role == "assistant"]
    assert chat_format.read_conversation(found[None]["formatted"]) == [("", "")]
    assert chat_format.format_conversations(turns.where("turn > 99")).collect() == []


def test_benchmark_passages(docs, empty, spark):
    words = TEXTS[26][1].split()
    items = [(1, " ".join(words[10:40]).upper()), (2, "Two, words!"), (3, None), (4, ""), (None, " ".join(words[60:80])), (1, "one")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    patterns = defaultdict(set)
    for item, text in items:
        w = PLAIN.findall(lower(text))
        for k in range(max(1, len(w) - 12) if w else 0):
            patterns[tuple(w[k : k + 13])].add(item)
    for block in (1 << 20, 100):  # one pass, several passes
        found = {r["doc_id"]: r["passages"] for r in decontamination.find_passages(docs, benchmark, block_bytes=block).collect()}
        for i, text in TEXTS[:-1]:
            w, hit, ids = PLAIN.findall(lower(text)), set(), set()
            for p, owners in patterns.items():
                for k in range(len(w) - len(p) + 1):
                    if tuple(w[k : k + len(p)]) == p:
                        hit.update(range(k, k + len(p)))
                        ids |= owners
            assert (found[i]["n_words"], found[i]["n_hit"], found[i]["items"]) == (len(w), len(hit), sorted(map(str, ids - {None})))
    assert decontamination.find_passages(empty, benchmark).collect() == []
    assert {r["passages"]["n_hit"] for r in decontamination.find_passages(docs, benchmark.where("item_id > 9")).collect()} == {0}


def test_shards_fit(docs, empty):
    found = sharding.assign_shards(docs, limit=9000).collect()
    assert Counter(r["doc_id"] for r in found) == Counter(i for i, _ in TEXTS)
    size = Counter()
    for r in found:
        size[r["shard"]] += len((r["text"] or "").encode())
    for r in found:
        assert r["shard_bytes"] == size[r["shard"]] and r["fits"] == (size[r["shard"]] <= 9000)
        assert r["fits"] or len(r["text"].encode()) > 9000
    names = sorted(size)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:], strict=False))
    assert sharding.assign_shards(empty).collect() == []

