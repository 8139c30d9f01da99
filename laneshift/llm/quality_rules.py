"""Filter documents by rules that vote, weighed by how reliable they prove to be.

Each rule calls a text good or poor, or abstains. Expectation-maximisation
estimates from all votes together, without labels, how often each rule is
right about good and about poor texts. A text's votes then give the
probability that it is good, and no single rule can reject it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laneshift.llm.rows import numbered, read_documents, settled, stored, without_rows

LEAST_WORDS = 50
MOST_REPEATED = 0.5
LEAST_PROBABILITY = 0.5

_SPACE = r"[ \t-\r]+"
GOOD, POOR, ABSTAIN = 1, 0, 2


def text_counts(docs: DataFrame, keep: Sequence[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """Count words, their characters, signs, and repeated lines and words in each text.

    Words are what white space separates. ``n_dup_lines`` are lines with a
    word that equal an earlier line; ``n_repeat_words`` the words inside any
    three words in a row that occur again in the text. Null counts as empty.

    Runs of three words are compared by the first 64 - b bits of a hash, for a
    text of fewer than 2^b words; each hash carries its place in the last b
    bits, so one sort of plain numbers brings equal runs together.
    """
    keep = [F.col(c) for c in keep]
    words = F.col("_words")
    lines = F.filter(F.split("_text", "\n"), lambda x: x.rlike(r"[^ \t-\r]"))
    zero = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-3).cast("long").alias("last"))
    split = docs.select(*keep, F.coalesce(text, F.lit("")).alias("_text")).withColumn(
        "_words", F.array_remove(F.split("_text", _SPACE), "")
    )
    counted = split.select(
        *keep,
        "_words",
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count("_text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count("_text", F.lit(r"\b[A-Z]{2,}\b")).cast("long").alias("n_capital_words"),
        F.regexp_count("_text", F.lit(r"\p{Punct}+")).cast("long").alias("n_punctuation"),
        lines.alias("_lines"),
        F.expr("-shiftleft(1L, cast(ceil(log2(size(_words) + 1)) as int))").alias("_high"),
    )
    found = counted.withColumns(
        {
            "n_lines": F.size("_lines").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "_keys": F.when(
                F.col("n_words") >= 3,
                F.sort_array(
                    F.transform(
                        F.sequence(F.lit(0), F.size("_words") - 3),
                        lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))
                        .bitwiseAND(F.col("_high"))
                        .bitwiseOR(i.cast("long")),
                    )
                ),
            ).otherwise(F.array().cast("array<long>")),
        }
    ).drop("_words", "_lines")
    again = F.expr(
        "filter(_keys, (k, i) -> ((k ^ get(_keys, i + 1)) & _high) = 0 OR ((k ^ get(_keys, i - 1)) & _high) = 0)"
    )
    places = F.sort_array(F.transform(again, lambda k: k.bitwiseAND(F.bitwise_not("_high"))))
    covered = F.aggregate(
        places,
        zero,
        lambda a, p: F.struct((a["n"] + F.least(F.lit(3), p - a["last"])).alias("n"), p.alias("last")),
    )["n"]
    return found.withColumn("n_repeat_words", covered).drop("_keys", "_high")


def _vote(good: Column, poor: Column) -> Column:
    return F.when(poor, POOR).when(good, GOOD).otherwise(ABSTAIN)


def default_rules() -> dict[str, Column]:
    """Votes on the columns of :func:`text_counts`."""
    n, chars = F.col("n_words"), F.col("word_chars")
    symbols, capitals, repeated = F.col("n_symbols"), F.col("n_capital_words"), F.col("n_repeat_words")
    signs = F.col("n_punctuation")
    lines, again = F.col("n_lines"), F.col("n_dup_lines")
    return {
        "length": _vote(n >= 100, n < 20),
        "word_length": _vote(chars.between(3.5 * n, 9 * n), (chars < 2.5 * n) | (chars > 12 * n)),
        "punctuation": _vote(signs <= 0.3 * n, signs > 0.4 * n),
        "symbols": _vote(symbols <= 0.02 * n, symbols > 0.1 * n),
        "capitals": _vote(capitals <= 0.05 * n, capitals > 0.2 * n),
        "lines": _vote(again <= 0.05 * lines, again > 0.3 * lines),
        "repetition": _vote(repeated <= 0.15 * n, repeated > 0.35 * n),
    }


def _posterior(votes: Sequence[str], model: dict) -> Column:
    """Probability that a text with these votes is good."""
    odds = F.lit(math.log(model["prior"] / (1 - model["prior"])))
    for rule in votes:
        ratio = [math.log(g / p) for g, p in zip(model["good"][rule], model["poor"][rule], strict=True)]
        vote = F.col(rule)
        odds = odds + F.when(vote == POOR, ratio[POOR]).when(vote == GOOD, ratio[GOOD]).otherwise(ratio[ABSTAIN])
    return 1 / (1 + F.exp(-odds))


def fit_rules(votes: DataFrame, rules: Sequence[str], rounds: int = 25, tolerance: float = 1e-3) -> dict:
    """Estimate the share of good texts and how each rule votes on either kind.

    Texts with equal votes count together, so a round reads at most 3 to the
    power of the number of rules rows, whatever the number of texts. Starts
    from the belief that rules seldom call a good text poor, and often miss a
    poor one.
    """
    patterns = stored(votes.groupBy(*rules).agg(F.count("*").alias("n")).coalesce(1), "votes")
    model = {"prior": 0.8, "good": {r: [0.02, 0.78, 0.2] for r in rules}, "poor": {r: [0.4, 0.4, 0.2] for r in rules}}
    for _ in range(rounds):
        weighed = patterns.withColumn("_good", F.col("n") * _posterior(rules, model))
        sums = [F.sum("n").alias("n"), F.sum("_good").alias("good")]
        for r in rules:
            for v in (POOR, GOOD, ABSTAIN):
                here = F.col(r) == v
                sums += [F.sum(F.when(here, F.col("n"))).alias(f"{r}_{v}"), F.sum(F.when(here, F.col("_good"))).alias(f"{r}_{v}_good")]
        s = weighed.agg(*sums).first()
        n, good = s["n"] or 0, s["good"] or 0.0
        before, model = model, {"prior": min(0.999, max(0.001, (good + 1) / (n + 2))), "good": {}, "poor": {}}
        for r in rules:
            all_of, good_of = ([s[f"{r}_{v}{x}"] or 0 for v in (POOR, GOOD, ABSTAIN)] for x in ("", "_good"))
            model["good"][r] = [(g + 1) / (good + 3) for g in good_of]
            model["poor"][r] = [(max(0, a - g) + 1) / (max(0, n - good) + 3) for a, g in zip(all_of, good_of, strict=True)]
        if abs(before["prior"] - model["prior"]) < tolerance:
            break
    return model


def judge_documents(
    docs: DataFrame, rules: dict[str, Column] | None = None, keep: Sequence[str] = ("doc_id",), text: str = "text"
) -> DataFrame:
    """Counts, votes and verdict for every text.

    ``probability`` is that of a good text given all votes. ``base_failed``
    marks texts under 50 words and those of which more than half the words lie
    in repeated runs; ``kept`` is false for these and for texts that are more
    likely poor than good. Null and empty texts fail. Rows are independent:
    repeated rows and null ids get their own results.
    """
    rules = rules or default_rules()
    counts = text_counts(docs, keep, text)
    votes = stored(counts.select("*", *[v.cast("int").alias(f"vote_{r}") for r, v in rules.items()]), "votes")
    names = [f"vote_{r}" for r in rules]
    failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return votes.withColumn("probability", _posterior(names, fit_rules(votes, names))).withColumns(
        {"base_failed": failed, "kept": ~failed & (F.col("probability") >= LEAST_PROBABILITY)}
    )


def drop_poor_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that the rules keep, columns unchanged. Each row is judged by itself, whatever its id."""
    rows, number = numbered(docs, doc_id)

    def poor() -> DataFrame:
        return judge_documents(rows, keep=(number,), text=text).where("NOT kept").select(number)

    return without_rows(rows, settled(docs.sparkSession, "poor-documents", poor), number).select(*docs.columns)


def quality_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its counts and whether it is kept."""
    return judge_documents(read_documents(spark, folder)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "probability"
    )
