"""Prepares documents for training in five stages, each written and read again.

Language identification, line deduplication, near-duplicate removal, source
mixing and packing.  Each stage takes (spark, docs, data_dir) and works on all
that the one before it kept; all but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.llm.languages import language_samples, with_languages
from tickforge.llm.line_dedup import drop_repeated_lines
from tickforge.llm.mixing import mix_sources, word_count
from tickforge.llm.near_duplicates import drop_near_duplicates
from tickforge.llm.packing import packed_sequences
from tickforge.llm.tables import read_table
from tickforge.llm.tokens import tokenizer_json
from tickforge.session import stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents whose language is not clear; a missing ``lang`` is filled in."""
    found = with_languages(docs, language_samples(docs)).where("accepted")
    return found.select(F.col("doc").withField("lang", F.coalesce("doc.lang", "lang_pred")).alias("doc")).select("doc.*")


def drop_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Takes repeated lines out of all documents but one, and drops those that others hold whole."""
    return drop_repeated_lines(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats documents of small sources until the mixture is even enough; each stays once at least."""
    return mix_sources(docs, word_count(docs["text"])).select("doc.*")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packs the token ids of all documents into training sequences."""
    return packed_sequences(docs, tokenizer_json("byte_bpe_50k.json"))


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_lines),
    ("near-duplicate removal", keep_one_of_each_group),
    ("source mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents in ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
