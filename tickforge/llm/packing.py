"""Best-fit packing of tokenised documents into training sequences by minimum bin slack.

Documents longer than a sequence are cut into full pieces.  Only the number of
pieces of each length decides how sequences are filled, so the fill patterns
come from a histogram with one entry per length: for each pattern, the longest
length left is set and a bitset subset-sum search over the lengths available
finds what fills the rest best.  The pattern is used as often as the counts
allow and its pieces are removed.  Every task numbers its own pieces of each
length as it makes them; with the counts of the tasks before it, a piece's number
gives its place.  So the ids move once, to the task that puts their sequence together.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickforge.llm.tables import id_and_text, offsets, public_id, read_table, text_batches
from tickforge.llm.tokens import TokenizerEncoder, tokenizer_json
from tickforge.session import stored

CAPACITY = 1024
END_ID = 2
NUMBERS = "task_ int, number_ long"
# Up to this many numbers (24 bytes each) are sent to all tasks; more are joined by key.
MAX_BROADCAST_ROWS = 400_000
# What a task keeps of known words, and the text that it encodes at once; its arrays take many times that.
KNOWN_BYTES = 32 << 20
ENCODED_BYTES = 1 << 20


class Pattern(NamedTuple):
    """``times`` sequences filled alike: (length, how many of it) from the longest on."""

    times: int
    parts: tuple[tuple[int, int], ...]


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int = END_ID, capacity: int = CAPACITY) -> DataFrame:
    """Documents as pieces of at most ``capacity`` token ids.

    ``tokenizer`` is the text of a tokenizer file.  Each document is its ids and
    then ``end_id``; a null or empty text is the end id alone.  A longer
    document has full pieces and, if its length is no multiple of ``capacity``,
    a shorter first one.  Returns doc_id, piece (from 0), start (ids of the
    document before it), length, ids, their ids_crc32 (as little-endian unsigned
    32-bit) and what ``numbered`` adds.  If all ids of the tokenizer fit 16 bits,
    ids has them as smallint, to move half as much; ``whole_ids`` turns them back.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer)
    small = max(end_id, *Tokenizer.from_str(tokenizer).get_vocab().values()) < 1 << 16

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TokenizerEncoder(definition.value, KNOWN_BYTES)
        for batch in text_batches(batches, max_bytes=ENCODED_BYTES):
            ids, counts = encoder.encode(batch.column("text"))
            ends = np.cumsum(counts, dtype=np.int64)
            flat = np.insert(ids, ends, end_id).astype("<u4")
            totals = counts.astype(np.int64) + 1
            pieces = -(-totals // capacity)
            document = np.repeat(np.arange(len(totals)), pieces)
            piece = np.arange(len(document)) - np.repeat(offsets(pieces)[:-1], pieces)
            short = (pieces * capacity - totals)[document]
            start = np.maximum(0, piece * capacity - short)
            length = (piece + 1) * capacity - short - start
            first = offsets(totals)[:-1][document] + start
            bounds = np.append(first, len(flat))
            values = flat.astype(np.uint16).view(np.int16) if small else flat.view(np.int32)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id").take(pa.array(document)),
                "piece": pa.array(piece, pa.int32()), "start": pa.array(start, pa.int64()),
                "length": pa.array(length, pa.int64()),
                "ids": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values)),
                "ids_crc32": pa.array([zlib.crc32(flat[a:b]) for a, b in zip(bounds, bounds[1:])], pa.int64())})

    pieces = id_and_text(docs).mapInArrow(
        lambda batches: numbered(cut(batches)),
        f"doc_id long, piece int, start long, length long, ids array<{'smallint' if small else 'int'}>, ids_crc32 long, {NUMBERS}")
    return pieces.withColumn("doc_id", public_id())


def whole_ids(pieces: DataFrame, ids: Column) -> Column:
    """Token ids as int; ``ids`` is an array of the type that ``pieces`` has them in, where ids from 2**15 on are negative smallints."""
    if dict(pieces.dtypes)["ids"] == "array<int>":
        return ids
    return F.transform(ids, lambda x: x.cast("int").bitwiseAND(0xFFFF))


def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches of a task with its number as ``task_`` and each row's, from 0, among the task's rows of equal length."""
    seen = np.zeros(0, np.int64)
    for batch in batches:
        lengths = batch.column("length").to_numpy()
        counts = np.bincount(lengths, minlength=len(seen))
        seen = np.pad(seen, (0, len(counts) - len(seen)))
        order = np.argsort(lengths, kind="stable")
        numbers = np.empty(len(lengths), np.int64)
        numbers[order] = np.arange(len(lengths)) - np.repeat(offsets(counts)[:-1] - seen, counts)
        seen = seen + counts
        yield pa.record_batch(
            [*batch.columns, pa.array(np.full(len(lengths), TaskContext.get().partitionId()), pa.int32()), pa.array(numbers)],
            [*batch.schema.names, "task_", "number_"])


def _fullest(counts: Mapping[int, int], room: int) -> dict[int, int]:
    """The available lengths whose sum comes closest to ``room`` without passing it."""
    reachable, steps = 1, []
    within = (1 << (room + 1)) - 1
    for length in sorted((n for n in counts if n <= room), reverse=True):
        left, size = min(counts[length], room // length), 1
        while left:
            take = min(size, left)
            steps.append((length, take, reachable))
            reachable |= (reachable << (length * take)) & within
            left, size = left - take, size * 2
        if reachable >> room & 1:
            break
    total, chosen = reachable.bit_length() - 1, {}
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + take
            total -= length * take
    return chosen


def fill_patterns(counts: Mapping[int, int], capacity: int = CAPACITY) -> list[Pattern]:
    """Patterns that together use every piece of the length histogram ``counts``."""
    left = {length: count for length, count in counts.items() if count}
    patterns = []
    while left:
        longest = max(left)
        rest = left | {longest: left[longest] - 1}
        parts = _fullest({n: c for n, c in rest.items() if c}, capacity - longest)
        parts[longest] = parts.get(longest, 0) + 1
        times = min(left[length] // many for length, many in parts.items())
        patterns.append(Pattern(times, tuple(sorted(parts.items(), reverse=True))))
        for length, many in parts.items():
            left[length] -= times * many
            if not left[length]:
                del left[length]
    return patterns


def _places(patterns: list[Pattern]) -> dict[int, np.ndarray]:
    """Per length, rows of (first rank, first sequence, pieces in a sequence, offset of the first)."""
    places: dict[int, list[tuple[int, int, int, int]]] = {}
    used: dict[int, int] = {}
    sequence = 0
    for times, parts in patterns:
        offset = 0
        for length, many in parts:
            places.setdefault(length, []).append((used.get(length, 0), sequence, many, offset))
            used[length] = used.get(length, 0) + times * many
            offset += length * many
        sequence += times
    return {length: np.array(rows, np.int64) for length, rows in places.items()}


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with the sequence_id and the offset of each row.

    Needs a column ``length`` from 1 to ``capacity`` and those of ``numbered``,
    which go; all others stay.  Offsets in a sequence have no gaps.  Equal rows are
    separate pieces; an empty input gives an empty result.
    """
    # Stored, so that a repeated task can't number its pieces anew.
    kept = stored(pieces, "packing", compression="zstd")
    tasks = stored(kept.groupBy("length", "task_").count(), "piece_counts")
    counts = {row["length"]: row["count"] for row in tasks.groupBy("length").agg(F.sum("count").alias("count")).collect()}
    places = _places(fill_patterns(counts, capacity))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        out = np.empty((len(length), 2), np.int64)
        for value, rows in length.groupby(length).indices.items():
            ranks, table = rank.to_numpy()[rows], places[value]
            first, sequence, many, offset = table[np.searchsorted(table[:, 0], ranks, "right") - 1].T
            out[rows, 0] = sequence + (ranks - first) // many
            out[rows, 1] = offset + (ranks - first) % many * value
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    before = tasks.select("length", "task_", (
        F.sum("count").over(Window.partitionBy("length").orderBy("task_")) - F.col("count")).alias("before_"))
    if tasks.count() <= MAX_BROADCAST_ROWS:
        before = F.broadcast(before)
    return (kept.join(before, ["length", "task_"]).withColumn("place_", place("length", F.col("number_") + F.col("before_")))
            .select(*pieces.drop("task_", "number_").columns, "place_.sequence_id", "place_.offset"))


def packed_sequences(docs: DataFrame, tokenizer: str, end_id: int = END_ID, capacity: int = CAPACITY) -> DataFrame:
    """Training sequences of up to ``capacity`` token_ids.

    doc_ids, starts and lengths tell, in the order of the ids, which document each
    piece is from, how many of its ids come before the piece, and its length.
    """
    placed = pack_pieces(token_pieces(docs, tokenizer, end_id, capacity).drop("piece", "ids_crc32"), capacity)
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "start", "length", "ids")))

    return placed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.col("parts.doc_id").alias("doc_ids"), F.col("parts.start").alias("starts"),
        F.col("parts.length").alias("lengths"), whole_ids(placed, F.flatten("parts.ids")).alias("token_ids"))


def pack_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """The pieces of ``docs`` and their places in sequences; a checksum stands for the ids of each piece."""
    return pack_pieces(token_pieces(docs, tokenizer).drop("ids"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 ids."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_json("byte_bpe_50k.json"))
