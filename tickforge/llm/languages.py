"""Language identification by compression with a dictionary for each language.

A bounded sample of labelled text gives each language a raw-content dictionary
for zstandard.  A text is cut into blocks, each block is compressed with every
dictionary, and the language that makes the whole text smallest is chosen.
When the second is almost as small, the choice is rejected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickforge.llm.tables import read_table

# The sample: so many different texts of each language, and so many characters of each.
SAMPLE_TEXTS = 96
SAMPLE_CHARS = 320
BLOCK_BYTES = 8192
LEVEL = 5
MIN_MARGIN = 0.002
UNKNOWN = "und"


def language_samples(labelled: DataFrame, texts: int = SAMPLE_TEXTS, chars: int = SAMPLE_CHARS) -> dict[str, bytes]:
    """Sample text of each value of ``lang`` in ``labelled`` (text, lang); nulls are passed over.

    The sample is bounded by ``texts`` different texts and ``chars`` characters of each.
    """
    pieces = labelled.where("lang is not null and text is not null").select(
        F.col("lang").cast("string").alias("lang"), F.xxhash64("text").alias("order"), F.left("text", F.lit(chars)).alias("piece"))
    order = F.dense_rank().over(Window.partitionBy("lang").orderBy("order"))
    chosen = pieces.withColumn("rank", order).where(F.col("rank") <= texts).dropDuplicates(["lang", "order"])
    found = chosen.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("order", "piece"))).alias("rows"))
    return {row["lang"]: "\n".join(part["piece"] for part in row["rows"]).lower().encode() for row in found.collect()}


def _sizes(text: str, compressors: list[zstandard.ZstdCompressor]) -> list[int]:
    data = text.lower().encode()
    blocks = [data[start:start + BLOCK_BYTES] for start in range(0, len(data), BLOCK_BYTES)]
    return [sum(len(one.compress(block)) for block in blocks) for one in compressors]


def with_languages(docs: DataFrame, samples: dict[str, bytes], min_margin: float = MIN_MARGIN) -> DataFrame:
    """(doc, lang_pred, score, accepted): each row of ``docs`` as a struct, and the language of its whole text.

    ``samples`` has a text for each language.  ``lang_pred`` is the language
    whose dictionary compresses best (the first by name of equal ones), or
    ``und`` if the text is null or has no letter.  ``score`` runs from 0 to 1:
    how clearly it is ahead.  ``accepted`` is false for ``und`` and when the
    best is ahead of the second by less than ``min_margin`` of its size.
    """
    shared = docs.sparkSession.sparkContext.broadcast(sorted(samples.items()))

    @F.pandas_udf("lang_pred string, score double, accepted boolean")
    def identify(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        compressors = []
        for _, sample in shared.value:
            content = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(level=LEVEL)
            compressors.append(zstandard.ZstdCompressor(
                level=LEVEL, dict_data=content, write_content_size=False, write_dict_id=False))

        def judge(text: str | None) -> tuple[str, float, bool]:
            if not text or not compressors or not any(map(str.isalpha, text)):
                return UNKNOWN, 0.0, False
            sizes = _sizes(text, compressors)
            best, second = sorted([*sizes, 2 * max(sizes)])[:2]
            ahead = (second - best) / second
            return shared.value[sizes.index(best)][0], 1 - math.exp(-50 * ahead), ahead >= min_margin

        for texts in parts:
            yield pd.DataFrame([judge(text) for text in texts], columns=["lang_pred", "score", "accepted"])

    return docs.select(F.struct(*docs.columns).alias("doc"), identify(docs["text"]).alias("found")).select("doc", "found.*")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from three quarters of them; ``held_out`` marks the rest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    found = with_languages(docs.select("doc_id", "text"), language_samples(docs.where(~held_out)))
    return found.select("doc.doc_id", "lang_pred", "score", "accepted").select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")
