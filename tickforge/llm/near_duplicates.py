"""Near-duplicate documents by word shingles: MinHash bands, odd sketches, then full sets.

A document's set holds its distinct runs of ``words`` words.  Documents with
equal sets form a class and go on as one.  MinHash samples of each set give
band keys, which put similar sets into candidate groups, and an odd sketch: a
bitmap in which every sample flips one bit.  The number of bits in which two
sketches differ estimates how many samples differ, most precisely when few do.
Pairs whose estimate is near the threshold or above are confirmed on their full
sets, the likeliest first, until nothing more can be connected.

With 48 bands of 6 samples, two sets of similarity 0.8 share no band with a
chance of 5 in 10 million; the sketch's margin is five standard deviations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.llm.grouping import banded_groups, comparison_tasks, connected_components, linked_pairs, spanning_links
from tickforge.llm.tables import id_and_text, offsets, public_id, read_table, text_batches
from tickforge.session import stored

WORDS = 5
PERCENT = 80
BANDS, ROWS = 48, 6
SKETCH_BITS = 1024
SKETCH_MARGIN = 0.15

_random = np.random.default_rng(20)
_BYTE = _random.integers(1, 2**63, 256, np.uint64)
_BYTE[ord("A"):ord("Z") + 1] = _BYTE[ord("a"):ord("z") + 1]
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_POWER = np.uint64(0x9E3779B97F4A7C15)
_SAMPLES = BANDS * ROWS
_FLIP = _random.integers(0, 2**32, _SAMPLES, np.uint32)
_FACTOR = _random.integers(0, 2**31, _SAMPLES, np.uint32) * np.uint32(2) + np.uint32(1)
_JOIN = _random.integers(0, 2**63, (BANDS, ROWS), np.uint64) * np.uint64(2) + np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Every bit of the result depends on every bit of ``x``."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _word_hashes(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word, and where it begins; ``text`` is bytes that end with white space."""
    space = _SPACE[text]
    edges = np.flatnonzero(np.diff(space, prepend=True))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64), starts
    powers = np.multiply.accumulate(np.full(int((ends - starts).max()), _POWER))
    lengths = ends - starts
    at = np.arange(lengths.sum()) - np.repeat(offsets(lengths)[:-1], lengths)
    return np.add.reduceat(_BYTE[text[~space]] * powers[at], offsets(lengths)[:-1]), starts


def shingle_sets(texts: list[bytes], words: int = WORDS, chunk: int = 1 << 18) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text of fewer words is one shingle.

    Words are hashed for about ``chunk`` bytes at once, which takes up to 40 times that.
    """
    joined = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    first = offsets(np.array([len(text) + 1 for text in texts], np.int64))
    hashes, starts, begin = [], [], 0
    while begin < len(joined):
        stop = begin + chunk
        while stop < len(joined) and not _SPACE[joined[stop - 1]]:
            stop += 1
        some, where = _word_hashes(joined[begin:stop])
        hashes.append(some)
        starts.append(where + begin)
        begin = stop
    hashes = np.concatenate([*hashes, np.zeros(words, np.uint64)])
    bounds = np.searchsorted(np.concatenate([np.empty(0, np.int64), *starts]), first)
    for low, high in zip(bounds, bounds[1:]):
        count = max(high - low - words + 1, min(1, high - low))
        total = np.zeros(count, np.uint64)
        for place in range(min(words, high - low)):
            total = _mixed(total + hashes[low + place:low + place + count] + np.uint64(place))
        yield np.unique(total)


def _samples(shingles: np.ndarray) -> np.ndarray:
    """The MinHash samples of one set."""
    low = np.full(_SAMPLES, 2**32 - 1, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(short), 1024):
        low = np.minimum(low, ((short[start:start + 1024, None] ^ _FLIP) * _FACTOR).min(0))
    return low


def _sketches(samples: np.ndarray) -> np.ndarray:
    """Odd sketches, one row of bytes for each row of samples."""
    bit = _mixed((np.arange(_SAMPLES, dtype=np.uint64) << np.uint64(32)) + samples) % np.uint64(SKETCH_BITS)
    flat = (np.arange(len(samples))[:, None] * SKETCH_BITS + bit.astype(np.int64)).ravel()
    odd = np.bincount(flat, minlength=len(samples) * SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).reshape(len(samples), -1)


def most_different_bits(percent: int = PERCENT) -> int:
    """Differing sketch bits beyond which a pair is surely below the threshold."""
    flips = 2 * _SAMPLES * (1 - percent / 100 + SKETCH_MARGIN)
    return int(SKETCH_BITS / 2 * (1 - np.exp(-2 * flips / SKETCH_BITS)))


def signatures(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """(doc_id, n_shingles, set_sum, set_xor, bands, sketch) of each whole text.

    Equal sets have equal n_shingles, set_sum and set_xor.  Without words,
    n_shingles is 0 and bands is empty.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, max_bytes=4 << 20):
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            sizes, sums, xors, samples = [], [], [], []
            for shingles in shingle_sets(texts, words):
                sizes.append(len(shingles))
                sums.append(shingles.sum(dtype=np.uint64))
                xors.append(np.bitwise_xor.reduce(_mixed(shingles + _POWER)) if len(shingles) else 0)
                samples.append(_samples(shingles))
            samples = np.stack(samples)
            keys = _mixed((samples.reshape(-1, BANDS, ROWS) * _JOIN).sum(2, dtype=np.uint64)
                          + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
            counts = np.where(np.array(sizes) > 0, BANDS, 0)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "n_shingles": pa.array(sizes, pa.int64()),
                "set_sum": pa.array(np.array(sums, np.uint64).view(np.int64)),
                "set_xor": pa.array(np.array(xors, np.uint64).view(np.int64)),
                "bands": pa.ListArray.from_arrays(
                    pa.array(offsets(counts), pa.int32()), pa.array(keys[counts > 0].ravel())),
                "sketch": pa.array([row.tobytes() for row in _sketches(samples)], pa.binary())})

    return id_and_text(docs).mapInArrow(
        sign, "doc_id long, n_shingles long, set_sum long, set_xor long, bands array<long>, sketch binary")


def _links_of(words: int, percent: int):
    most = most_different_bits(percent)

    def links_of(rows: pa.Table) -> list[tuple[int, int]]:
        sketches = np.frombuffer(b"".join(rows.column("sketch").to_pylist()), np.uint64).reshape(rows.num_rows, -1)
        ones, twos, bits = [], [], []
        for start in range(0, len(sketches), 64):
            differ = np.bitwise_count(sketches[start:start + 64, None] ^ sketches[None]).sum(2, dtype=np.int32)
            one, two = np.nonzero(differ <= most)
            later = two > one + start
            ones.append((one[later] + start).astype(np.int32))
            twos.append(two[later].astype(np.int32))
            bits.append(differ[one[later], two[later]])
        order = np.argsort(np.concatenate(bits), kind="stable")
        sets = list(shingle_sets(rows.column("text").cast(pa.binary()).to_pylist(), words))

        def linked(one: int, two: int) -> bool:
            a, b = sorted((sets[one], sets[two]), key=len)
            common = int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())
            return 100 * common >= percent * (len(a) + len(b) - common)

        return spanning_links(np.concatenate(ones)[order], np.concatenate(twos)[order], len(sets), linked)

    return links_of


def near_duplicate_groups(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept), one row for each row of ``docs``.

    Two documents are linked if their sets have ``percent`` of their union in
    common; component_id is the smallest doc_id reachable over links, and kept
    marks the document that bears it.  A text without words is linked with
    nothing.  Rows that share a doc_id, or have none, stand or fall together
    where their texts are linked; other columns are ignored.
    """
    signed = stored(signatures(docs, words), "near_duplicates")
    same_set = ["set_sum", "set_xor", "n_shingles"]
    classes = stored(signed.where("n_shingles > 0").groupBy(*same_set).agg(
        F.min(F.struct("doc_id", "bands", "sketch")).alias("one")).select(*same_set, "one.*"), "near_duplicates")
    groups = banded_groups(classes.select(F.col("doc_id").alias("item"), "bands"))
    members = groups.join(classes.select(
        F.col("doc_id").alias("item"), "sketch", F.col("n_shingles").alias("weight")), "item")
    texts = id_and_text(docs).withColumnRenamed("doc_id", "item")
    links = linked_pairs(comparison_tasks(members.join(texts, "item")), _links_of(words, percent))
    components = connected_components(links)
    found = classes.select(*same_set, F.col("doc_id").alias("node")).join(components, "node", "left").select(
        *same_set, F.coalesce("component", "node").alias("component"))
    rows = signed.select("doc_id", *same_set).join(found, same_set, "left")
    return rows.withColumn("component_id", F.coalesce("component", "doc_id")).select(
        public_id(), "n_shingles", public_id("component_id"), (F.col("component_id") == F.col("doc_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``docs`` with the document of the smallest doc_id alone of each near-duplicate group."""
    kept = near_duplicate_groups(docs, words, percent).where("kept").select(F.col("doc_id").alias("kept_id"))
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")


def four_word_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, by runs of four words."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), words=4)
