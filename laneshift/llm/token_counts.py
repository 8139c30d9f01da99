"""Count the tokens of texts without keeping the tokens."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laneshift.llm.pieces import encoder
from laneshift.llm.rows import append_columns, read_documents

CONTEXT_TOKENS = 2048


def count_tokens(docs: DataFrame, tokenizer: str, text: str = "text", name: str = "n_tokens") -> DataFrame:
    """Add the number of tokens that the tokenizer file gives for each text.

    Counts are those of encoding the whole text, without begin, end or other
    added tokens; the name of a special token inside a text counts as that
    token. Null and empty texts have 0. Batches hold some megabytes of text
    whatever the lengths of the rows, and texts are split only where the
    tokenizer itself always splits. A column called ``name`` is replaced.
    """
    docs = docs.drop(name) if name in docs.columns else docs

    def make():
        encode = encoder(tokenizer, len)

        def count(texts: pa.Array) -> list:
            values, pieces, first = encode(texts)
            total = np.append(0, np.cumsum(np.array(values, np.int64)[pieces]))
            return [np.diff(total[first])]

        return count

    return append_columns(docs, text, f"`{name}` long", [pa.int64()], make)


def token_counts_job(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Per document its bytes and tokens, and whether it exceeds the context length."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = read_documents(spark, folder).select("doc_id", "text")
    return count_tokens(docs, tokenizer).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )
