"""Compact token files: canonical length-limited Huffman codes in independent blocks.

Token ids of the whole corpus are counted once; the counts give each id a code
of at most ``MAX_BITS`` bits (package-merge), numbered canonically, so the
table of code lengths is all that a reader needs.  The ids of the documents, in
ascending order of doc_id, are put into blocks of whole documents.  A block
stands alone: it holds its bits, the documents' lengths and a checkpoint, the
bit offset of every ``STRIDE``-th id of a document.  A reader decodes from all
checkpoints of a block at once, by table.

Layout of a folder: ``code/`` has (token_id, bits); ``blocks/`` has the blocks in
files that follow the order of the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickforge.llm.tables import id_and_text, offsets, public_id, read_table, text_batches
from tickforge.llm.tokens import TokenizerEncoder, tokenizer_json
from tickforge.session import run_dir, stored

END_ID = 1
MAX_BITS = 20
STRIDE = 256
BLOCK_BYTES = 1 << 19

BLOCK_FIELDS = "slice int, block int, doc_ids array<long>, counts array<long>, offsets array<long>, bits binary"


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Bits of the optimal prefix code with no code over ``max_bits``; 0 for ids that never occur.

    Package-merge: ``max_bits`` times, the cheapest packages pair up and join
    the single ids; an id's bits are how often it is in the cheapest 2n - 2.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << max_bits:
        raise ValueError(f"{len(used)} ids do not fit codes of {max_bits} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    weights = counts[order].astype(np.float64)
    merged, singles = weights, []
    for _ in range(max_bits - 1):
        pairs = merged[:len(merged) // 2 * 2].reshape(-1, 2).sum(1)
        both = np.concatenate([weights, pairs])
        by_weight = np.argsort(both, kind="stable")
        singles.append(np.cumsum(by_weight < len(weights)))
        merged = both[by_weight]
    take = 2 * len(order) - 2
    for before in reversed(singles):
        single = before[take - 1] if take else 0
        lengths[order[:single]] += 1
        take = 2 * (take - single)
    lengths[order[:take]] += 1
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in the order of (bits, id)."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    bits = lengths[order].astype(np.int64)
    # Left-aligned to the longest code, each code follows the one before it.
    top = int(bits.max()) if len(bits) else 0
    starts = offsets(1 << (top - bits))[:-1]
    codes = np.zeros(len(lengths), np.uint64)
    codes[order] = starts >> (top - bits)
    return codes


def pack_bits(ids: np.ndarray, counts: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray]:
    """The codes of ``ids`` one after another, highest bit first; each document starts a new 32-bit word.

    Also returns where each id begins and at which word each document does.
    """
    sizes = lengths[ids].astype(np.int64)
    ends = offsets(sizes)
    first = ends[offsets(counts)]
    words = offsets(-(-np.diff(first) // 32))
    at = ends[:-1] + np.repeat(words[:-1] * 32 - first[:-1], counts)
    word, shift = at >> 5, 64 - (at & 31) - sizes
    value = codes[ids] << shift.astype(np.uint64)
    change = np.flatnonzero(np.diff(word, prepend=-1))
    joined = np.bitwise_or.reduceat(value, change) if len(ids) else value
    packed = np.zeros(int(words[-1]) + 1, np.uint32)
    packed[word[change]] = joined >> np.uint64(32)
    packed[word[change] + 1] |= joined.astype(np.uint32)
    return packed[:-1].astype(">u4").tobytes(), at, words


def decode_table(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """For every value of the next ``top`` bits: the id and the bits that it takes."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    top = int(lengths.max()) if len(order) else 0
    repeat = 1 << (top - lengths[order].astype(np.int64))
    return np.repeat(order, repeat).astype(np.uint32), np.repeat(lengths[order], repeat).astype(np.int64), top


def checkpoints_of(counts: np.ndarray) -> np.ndarray:
    """How many ids each checkpoint stands for, document after document."""
    many = -(-counts // STRIDE)
    sizes = np.full(int(many.sum()), STRIDE)
    sizes[np.cumsum(many)[many > 0] - 1] = (counts - (many - 1) * STRIDE)[many > 0]
    return sizes


def unpack_bits(bits: bytes, starts: np.ndarray, sizes: np.ndarray, table: tuple[np.ndarray, np.ndarray, int]) -> np.ndarray:
    """The ids of all checkpoints in order: ``sizes`` ids from each of the bits ``starts``."""
    symbols, widths, top = table
    words = np.frombuffer(bits + bytes(4), ">u4").astype(np.uint64)
    pairs = (words[:-1] << np.uint64(32)) | words[1:]
    order = np.argsort(-sizes, kind="stable")
    at, left = starts.astype(np.int64)[order], -sizes[order]
    out = np.zeros((len(starts), STRIDE), np.uint32)
    for step in range(int(sizes.max(initial=0))):
        alive = np.searchsorted(left, -step)
        here = at[:alive]
        found = ((pairs[here >> 5] >> (64 - top - (here & 31)).astype(np.uint64)) & np.uint64((1 << top) - 1)).astype(np.int64)
        out[order[:alive], step] = symbols[found]
        here += widths[found]
    return out[np.arange(STRIDE) < sizes[:, None]]


def token_table(docs: DataFrame, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """(doc_id, ids): the ids of each whole text and ``end_id``, little-endian unsigned 32-bit."""
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TokenizerEncoder(definition.value)
        for batch in text_batches(batches):
            ids, counts = encoder.encode(batch.column("text"))
            flat = np.insert(ids, np.cumsum(counts, dtype=np.int64), end_id).astype("<u4")
            bounds = offsets(counts + 1) * 4
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "ids": pa.Array.from_buffers(
                pa.binary(), len(counts), [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(flat)])})

    return id_and_text(docs).mapInArrow(encode, "doc_id long, ids binary")


def _ids(column: pa.Array) -> np.ndarray:
    """All ids of a binary column, one row after another."""
    return np.frombuffer(b"".join(column.to_pylist()), "<u4")


def count_ids(tokens: DataFrame) -> np.ndarray:
    """How often each id occurs in the whole table (one entry per id of the vocabulary)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in text_batches(batches, "ids"):
            more = np.bincount(_ids(batch.column("ids")), minlength=len(total))
            more[:len(total)] += total
            total = more
        used = np.flatnonzero(total)
        yield pa.record_batch({"token_id": pa.array(used, pa.int64()), "count": pa.array(total[used], pa.int64())})

    rows = tokens.select("ids").mapInArrow(count, "token_id long, count long").groupBy("token_id").agg(
        F.sum("count").alias("count")).toPandas()
    counts = np.zeros(int(rows["token_id"].max()) + 1 if len(rows) else 0, np.int64)
    counts[rows["token_id"].to_numpy(np.int64)] = rows["count"]
    return counts


def write_token_files(tokens: DataFrame, path: str) -> None:
    """Writes (doc_id, ids) rows as a new folder of token files.

    Documents stand in ascending order of doc_id; those with equal ids stay
    next to each other.
    """
    spark = tokens.sparkSession
    lengths = code_lengths(count_ids(tokens))
    used = np.flatnonzero(lengths)
    spark.createDataFrame([(int(i), int(lengths[i])) for i in used], "token_id int, bits int").coalesce(1) \
        .write.parquet(f"{path}/code")
    shared = spark.sparkContext.broadcast(lengths)

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = canonical_codes(shared.value)
        for batch in text_batches(batches, "ids"):
            counts = pc.binary_length(batch.column("ids")).to_numpy() // 4
            bits, at, words = pack_bits(_ids(batch.column("ids")), counts, shared.value, codes)
            first = offsets(counts)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "count": pa.array(counts, pa.int64()),
                "offsets": pa.array([at[a:b:STRIDE] - 32 * word for a, b, word in zip(first, first[1:], words)], pa.list_(pa.int64())),
                "bits": pa.array([bits[4 * a:4 * b] for a, b in zip(words, words[1:])], pa.binary())})

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = 0
        for batch in text_batches(batches, "bits", BLOCK_BYTES):
            before = offsets(pc.binary_length(batch.column("bits")).to_numpy()) * 8
            starts = pc.list_flatten(batch.column("offsets")).to_numpy() + np.repeat(
                before[:-1], pc.list_value_length(batch.column("offsets")).to_numpy())
            yield pa.record_batch({
                "slice": pa.array([TaskContext.get().partitionId()], pa.int32()),
                "block": pa.array([number], pa.int32()),
                "doc_ids": pa.array([batch.column("doc_id").to_numpy()], pa.list_(pa.int64())),
                "counts": pa.array([batch.column("count").to_numpy()], pa.list_(pa.int64())),
                "offsets": pa.array([starts], pa.list_(pa.int64())),
                "bits": pa.array([b"".join(batch.column("bits").to_pylist())], pa.binary())})
            number += 1

    order = [F.col("doc_id"), F.crc32("bits")]
    # Ordering reads its input twice, so documents are compressed once before it.
    packed = stored(tokens.mapInArrow(compress, "doc_id long, count long, offsets array<long>, bits binary"), "compressed")
    packed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(blocks, BLOCK_FIELDS).write.parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a folder: doc_id, start (ids of all documents before it) and ids."""
    code = spark.read.parquet(f"{path}/code").toPandas()
    lengths = np.zeros(int(code["token_id"].max()) + 1 if len(code) else 0, np.uint8)
    lengths[code["token_id"]] = code["bits"]
    shared = spark.sparkContext.broadcast(lengths)
    blocks = spark.read.schema(BLOCK_FIELDS).parquet(f"{path}/blocks")
    size = F.aggregate("counts", F.lit(0).cast("long"), lambda total, count: total + count)
    slices = blocks.groupBy("slice").agg(F.sum(size).alias("size"))
    slices = slices.select("slice", (F.sum("size").over(Window.orderBy("slice")) - F.col("size")).alias("slice_start"))
    starts = blocks.select("slice", "block", size.alias("size")).withColumn(
        "before", F.sum("size").over(Window.partitionBy("slice").orderBy("block")) - F.col("size"))
    starts = starts.join(slices, "slice").select("slice", "block", (F.col("slice_start") + F.col("before")).alias("start"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = decode_table(shared.value)
        for batch in batches:
            for row in batch.to_pylist():
                counts = np.array(row["counts"], np.int64)
                bounds = offsets(counts)
                ids = unpack_bits(row["bits"], np.array(row["offsets"], np.int64), checkpoints_of(counts), table)
                yield pa.record_batch({
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "start": pa.array(row["start"] + bounds[:-1], pa.int64()),
                    "ids": pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [
                        None, pa.py_buffer((bounds * 4).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))])})

    return blocks.join(starts, ["slice", "block"]).mapInArrow(decode, "doc_id long, start long, ids binary")


def token_file_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents as token files and reads them back: place, length and checksum of each."""
    tokens = token_table(read_table(spark, data_dir, "documents"), tokenizer_json("word_bpe_49k.json"))
    path = run_dir(spark, "token_files")
    write_token_files(stored(tokens, "tokens", compression="zstd"), path)
    return read_token_files(spark, path).select(
        public_id(), "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
