"""Product-quantised vectors with exact integer arithmetic.

Vectors of whole numbers are cut into equal parts; each part is replaced by the
nearest entry of its position's codebook.  The codebooks come from a fixed number
of rounds of k-means, each a pass over all vectors that sends only sums per
entry to the driver.  Distances need inner products of parts and entries.  These
are matrix products in float64, exact because every number is split into limbs
so small that no sum of products reaches 2^53; the limbs' products are put together
in 64-bit integers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.llm.tables import offsets, read_table
from tickforge.session import stored

PARTS, ENTRIES, ROUNDS = 8, 16, 6
SCALE = 4096
# Larger components could take squared distances beyond 64 bits.
MAX_COMPONENT = 2.0 ** 14
# Two limbs hold 40 bits; products of limbs stay below 2^53 for parts of up to 2^13 positions.
LIMB_BITS = 20


def _limbs(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The low limb (never negative) and the rest, as floats."""
    return (numbers & ((1 << LIMB_BITS) - 1)).astype(np.float64), (numbers >> LIMB_BITS).astype(np.float64)


def exact_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The matrix product of int64 arrays of up to 40 bits a number."""
    total = np.zeros((left.shape[0], right.shape[1]), np.int64)
    for i, a in enumerate(_limbs(left)):
        for j, b in enumerate(_limbs(right)):
            total += (a @ b).astype(np.int64) << (LIMB_BITS * (i + j))
    return total


def nearest_entries(vectors: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each vector and part, the nearest entry's index (the first on ties) and its squared distance."""
    parts = vectors.reshape(len(vectors), len(codebooks), codebooks.shape[2])
    codes = np.empty(parts.shape[:2], np.int64)
    errors = np.empty(parts.shape[:2], np.int64)
    for number, book in enumerate(codebooks):
        part = parts[:, number]
        distances = (book * book).sum(1) - 2 * exact_product(part, book.T)
        codes[:, number] = distances.argmin(1)
        errors[:, number] = distances.min(1) + (part * part).sum(1)
    return codes, errors


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """List rows as a matrix; short ones are filled up with zeros."""
    lengths = pc.list_value_length(vectors).to_numpy()
    out = np.zeros((len(vectors), width), np.int64)
    row = np.repeat(np.arange(len(vectors)), lengths)
    out[row, np.arange(len(row)) - np.repeat(offsets(lengths)[:-1], lengths)] = pc.list_flatten(vectors).to_numpy()
    return out


def scaled_vectors(table: DataFrame, scale: int = SCALE) -> DataFrame:
    """``table`` with each component x of ``embedding`` as floor(scale * x) in ``vector``.

    Left out are vectors that are null or have a component that is null, not
    finite or beyond ``MAX_COMPONENT``.
    """
    fits = F.forall("embedding", lambda x: F.coalesce(F.abs(x) <= MAX_COMPONENT, F.lit(False)))
    return table.where(F.coalesce(fits, F.lit(False))).withColumn(
        "vector", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))).drop("embedding")


def first_vectors(vectors: DataFrame, count: int) -> list[list[int]]:
    """The vectors of the ``count`` smallest vec_ids, ascending; of rows with one id the least vector."""

    def least(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = np.empty(0, np.int64)
        for batch in batches:
            ids = np.unique(np.concatenate([ids, batch.column(0).to_numpy()]))[:count]
        yield pa.record_batch({"vec_id": ids})

    ids = vectors.select("vec_id").where("vec_id is not null").mapInArrow(least, "vec_id long")
    chosen = [row["vec_id"] for row in ids.distinct().orderBy("vec_id").limit(count).collect()]
    rows = vectors.where(F.col("vec_id").isin(chosen)).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    return [row["vector"] for row in rows.orderBy("vec_id").collect()]


def fit_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks as an array (part, entry, position) of integers.

    They start as the parts of the ``entries`` smallest vec_ids.  Each round
    assigns all vectors and replaces every used entry by its vectors' mean,
    rounded down.  ``vectors`` has vec_id and the whole numbers ``vector``.
    Vectors shorter than the longest count as followed by zeros; fewer ids make
    fewer entries, and an empty table makes none.
    """
    longest = vectors.agg(F.max(F.size("vector"))).first()[0] or 1
    width = -(-longest // parts) * parts
    first = first_vectors(vectors, entries)
    start = _matrix(pa.array(first, pa.list_(pa.int64())), width)
    codebooks = start.reshape(len(first), parts, width // parts).transpose(1, 0, 2).copy()
    for _ in range(rounds if first else 0):
        totals = _sums(vectors, codebooks)
        used = totals[:, :, -1] > 0
        codebooks[used] = totals[used][:, :-1] // totals[used][:, -1:]
    return codebooks


def _sums(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Per part and entry, the sum of the parts nearest to it and, last, their number."""
    parts, entries, size = codebooks.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((parts, entries, size + 1), np.int64)
        for batch in batches:
            rows = _matrix(batch.column("vector"), parts * size)
            codes, _ = nearest_entries(rows, codebooks)
            for part, entry in np.ndindex(parts, entries):
                nearest = rows[codes[:, part] == entry, part * size:(part + 1) * size]
                totals[part, entry] += [*nearest.sum(0), len(nearest)]
        yield pa.record_batch({"place": np.arange(totals.size), "total": totals.ravel()})

    sums = vectors.select("vector").mapInArrow(add_up, "place long, total long").groupBy("place").agg(F.sum("total").alias("total"))
    totals = np.zeros(parts * entries * (size + 1), np.int64)
    for row in sums.collect():
        totals[row["place"]] = row["total"]
    return totals.reshape(parts, entries, size + 1)


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``vectors`` with ``code`` (a byte per part: the nearest entry) and ``error`` (squared distances, summed)
    in place of ``vector``."""
    parts, _, size = codebooks.shape

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            codes, errors = nearest_entries(_matrix(batch.column("vector"), parts * size), codebooks)
            kept = [name for name in batch.schema.names if name != "vector"]
            yield pa.record_batch(
                [*(batch.column(name) for name in kept), pa.array([row.tobytes() for row in codes.astype(np.uint8)], pa.binary()),
                 pa.array(errors.sum(1))], [*kept, "code", "error"])

    kept = vectors.drop("vector")
    return vectors.mapInArrow(encode, kept.withColumns(
        {"code": F.lit(None).cast("binary"), "error": F.lit(None).cast("long")}).schema)


def decode_vectors(coded: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``coded`` with the vector that each ``code`` stands for as ``vector``."""
    places = np.arange(len(codebooks))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.frombuffer(b"".join(batch.column("code").to_pylist()), np.uint8).reshape(batch.num_rows, -1)
            vectors = codebooks[places, codes].reshape(batch.num_rows, -1)
            yield pa.record_batch([*batch.columns, pa.array(list(vectors), pa.list_(pa.int64()))],
                                  [*batch.schema.names, "vector"])

    return coded.mapInArrow(decode, coded.withColumn("vector", F.array(F.lit(0).cast("long"))).schema)


def vector_code_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings as codes of eight bytes, with their errors, the errors' sum per label and a checksum of the codebooks."""
    vectors = stored(scaled_vectors(read_table(spark, data_dir, "embeddings").select(
        F.col("vec_id").cast("long").alias("vec_id"), "label", "embedding")), "vectors")
    codebooks = fit_codebooks(vectors)
    coded = encode_vectors(vectors, codebooks)
    labels = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    checksum = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return coded.join(labels, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(checksum).alias("codebooks_sha256"))
