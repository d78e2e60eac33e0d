"""From raw documents to mixed, encoded training text.

Each stage takes the documents that the one before has written. All but the last
return the columns of `documents`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm import lines, mixing, near_duplicates, quality, tokens
from bazaar.llm.common import read_table, staged

#: Words in a shingle when copies are dropped. Longer ones keep more of the texts that differ in a few places.
SHINGLE_WORDS = 5


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose quality score reaches the threshold; the model learns from `labels`.

    All documents stay if the labels don't tell good from bad.
    """
    model = quality.train(docs, read_table(spark, folder, "labels"))
    if not model.learned:
        return docs
    return quality.score_quality(docs, model).where(F.col("score") >= quality.THRESHOLD).select(docs.columns)


def drop_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that others repeat; a document that loses all its lines stays, empty."""
    return lines.drop_repeated_lines(docs).withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs, SHINGLE_WORDS)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out at random, so that every source has the same share of the text."""
    return mixing.mix_sources(docs).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their tokens and the text decoded from them. TOKENIZER_DIR names the vocabulary's folder."""
    return tokens.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good),
    ("lines", drop_lines),
    ("near duplicates", drop_copies),
    ("mix", mix),
    ("encode", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in `folder`, each written to the shared checkpoint folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
