"""Document fingerprints that follow edit distance.

A text is embedded by a random walk over its characters: at every step the
current character is written, and a random bit, shared by all texts and chosen
by step and character, says whether the walk moves on.  After an edit two walks
soon fall into step again, so few edits change few steps.  A fingerprint holds
a digit for each of ``DIGITS`` sampled steps.  The samples are the same for all
texts of about one length: each is the last of a fixed series of steps that
lies within the walk.  The share of equal digits is the likeness of two texts.

For near copies, groups of digits serve as band keys, and texts that share one
are compared on all digits.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickforge.llm.grouping import banded_groups, comparison_tasks, connected_components, linked_pairs, spanning_links
from tickforge.llm.tables import id_and_text, public_id
from tickforge.session import stored

DIGITS = 256
BANDS, BAND_DIGITS = 64, 16
MIN_LIKENESS = 0.9
CHUNK = 1 << 16
_PERIOD = 1 << 12
_KINDS = 64

_random = np.random.default_rng(9)


def _dwell_table() -> list[bytes]:
    """For each kind of character and step: how many steps the walk stays."""
    moves = _random.integers(0, 2, (_KINDS, _PERIOD)).astype(bool)
    moves[:, -1] = True
    table = np.zeros((_KINDS, _PERIOD), np.uint8)
    stay = np.zeros(_KINDS, np.uint8)
    for step in range(_PERIOD - 1, -1, -1):
        stay = np.where(moves[:, step], 1, stay + 1)
        table[:, step] = stay
    return [row.tobytes() for row in table]


def _sampled_steps() -> tuple[np.ndarray, np.ndarray]:
    """Steps in order and the digit that each is for.

    The gaps of a digit's series grow so that its last step below any length is
    equally likely to be anywhere below it.
    """
    steps, digits = [], []
    for digit in range(DIGITS):
        step = 0
        while step < 1 << 40:
            steps.append(step)
            digits.append(digit)
            step = int((step + 1) / (1 - _random.random()))
            step = max(step, steps[-1] + 1)
    order = np.argsort(steps, kind="stable")
    return np.array(steps)[order], np.array(digits)[order]


_DWELL = _dwell_table()
_STEPS, _DIGIT = _sampled_steps()
_SALT = _random.integers(0, 2**31, DIGITS, np.uint32) * np.uint32(2) + np.uint32(1)
_HEX = np.frombuffer(b"0123456789abcdef", np.uint8)


def fingerprint_of(text: str | None) -> str:
    """The fingerprint of one text; empty for an empty or null text."""
    step, out = 0, np.zeros(DIGITS, np.uint8)
    for start in range(0, len(text or ""), CHUNK):
        points = np.frombuffer(text[start:start + CHUNK].encode("utf-32-le", "surrogatepass"), np.uint32)
        mixed = (points + np.uint32(1)) * np.uint32(0x9E3779B1)
        first, begins = step, []
        for kind in (mixed >> np.uint32(26)).astype(np.uint8).tobytes():
            begins.append(step)
            step += _DWELL[kind][step & (_PERIOD - 1)]
        low, high = np.searchsorted(_STEPS, [first, step])
        at = np.searchsorted(np.array(begins), _STEPS[low:high], "right") - 1
        digit = _DIGIT[low:high]
        value = (mixed[at] ^ (mixed[at] >> np.uint32(15))) * _SALT[digit]
        out[digit] = _HEX[value >> np.uint32(28)]
    return out.tobytes().decode() if text else ""


@F.pandas_udf(T.StringType())
def edit_fingerprint(texts: pd.Series) -> pd.Series:
    """The fingerprints of a column of texts."""
    return texts.map(fingerprint_of)


@F.pandas_udf(T.DoubleType())
def likeness(one: pd.Series, two: pd.Series) -> pd.Series:
    """The share of equal digits in two columns of fingerprints; empty ones equal only each other."""
    return pd.Series([
        float(np.mean(np.frombuffer(a.encode(), np.uint8) == np.frombuffer(b.encode(), np.uint8))) if a and b else float(a == b)
        for a, b in zip(one, two)], dtype="float64")


def near_text_groups(docs: DataFrame, min_likeness: float = MIN_LIKENESS) -> DataFrame:
    """(doc_id, fingerprint, group_id): documents connected by fingerprints of ``min_likeness`` or more.

    group_id is the smallest doc_id of the group.  Documents with equal
    fingerprints are one group, those without text too.  Other columns are
    ignored.
    """
    signed = stored(id_and_text(docs).select("doc_id", edit_fingerprint("text").alias("fingerprint")), "edit_fingerprints")
    classes = stored(signed.groupBy("fingerprint").agg(F.min("doc_id").alias("item")), "edit_fingerprints")
    chosen = np.random.default_rng(3).permuted(np.tile(np.arange(DIGITS), (BANDS, 1)), axis=1)[:, :BAND_DIGITS]

    @F.pandas_udf("array<long>")
    def band_keys(fingerprints: pd.Series) -> pd.Series:
        digits = np.frombuffer("".join(fingerprints).encode(), np.uint8).reshape(len(fingerprints), DIGITS)
        values = np.searchsorted(_HEX, digits[:, chosen]).astype(np.uint64)
        keys = (values << (np.arange(BAND_DIGITS, dtype=np.uint64) * np.uint64(4))).sum(2, dtype=np.uint64)
        return pd.Series(list((keys * np.uint64(0x9E3779B97F4A7C15) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)))

    items = classes.where("fingerprint != ''").withColumn("bands", band_keys("fingerprint"))
    members = banded_groups(items).join(classes, "item").withColumn("weight", F.lit(1))

    def links_of(rows: pa.Table) -> list[tuple[int, int]]:
        digits = np.frombuffer("".join(rows.column("fingerprint").to_pylist()).encode(), np.uint8).reshape(rows.num_rows, DIGITS)
        ones, twos = [], []
        for start in range(0, len(digits), 16):
            one, two = np.nonzero((digits[start:start + 16, None] == digits[None]).mean(2) >= min_likeness)
            ones.append(one[two > one + start] + start)
            twos.append(two[two > one + start])
        return spanning_links(np.concatenate(ones), np.concatenate(twos), len(digits), lambda one, two: True)

    joined = connected_components(linked_pairs(comparison_tasks(members), links_of)).withColumnRenamed("node", "item")
    found = classes.join(joined, "item", "left").select("fingerprint", F.coalesce("component", "item").alias("group_id"))
    return signed.join(found, "fingerprint").select(public_id(), "fingerprint", public_id("group_id"))
