"""Byte-level BPE as a tree reduction, from a file of ranks.

Encodings form a monoid: those of two neighbouring texts join to that of the
whole.  So a text is halved down to short leaves and joined up again.  At a join
only a window around the seam is encoded anew.  It grows until both of its ends
lie where words part whatever stands around them: before a single space
between other characters.  Words are encoded on their own, so nothing outside the
window can change.  Decoding concatenates the tokens' bytes up a tree.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.llm.tables import id_and_text, offsets, public_id, read_table, slices, text_batches

# Parts a text into the words that are encoded on their own.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# ``PATTERN`` begins a word at the space here, however the text goes on.
_PARTED = re.compile(r"(?<=\S) (?=\S)")
LEAF_CHARS = 1024
WINDOW_CHARS = 32
LONG_CHARS = 50_000
# Text and ids that a task takes up at once: as Python objects they need many times their size.
ENCODED_BYTES = 1 << 20
DECODED_IDS = 1 << 18


def rank_file(name: str, folder: str | None = None) -> bytes:
    """Rank file ``name`` in ``folder`` (``$TOKENIZER_DIR`` if not given): base64 of a token and its rank per line."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def read_ranks(content: bytes) -> dict[bytes, int]:
    pairs = (line.split() for line in content.splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


class TreeEncoder:
    """Ids by the ranks of a file, the same as for the whole text at once."""

    def __init__(self, ranks: dict[bytes, int], leaf_chars: int = LEAF_CHARS):
        self.leaf_chars = max(1, leaf_chars)
        self.words, self.word = (tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
            for pattern in (PATTERN, r"(?s).+"))

    def encode(self, text: str) -> list[int]:
        """The ids of a leaf or window.  Long ones hold a very long word or much
        white space, which the library's own matching can fail on."""
        if len(text) < LONG_CHARS:
            return self.words(text)
        return [token for word in regex.findall(PATTERN, text) for token in self.word(word)]

    def ids(self, text: str) -> list[int]:
        return self._ids(text, 0, len(text))

    def _ids(self, text: str, start: int, stop: int) -> list[int]:
        if stop - start <= self.leaf_chars:
            return self.encode(text[start:stop])
        seam = (start + stop) // 2
        return self._join(text, (start, seam, stop), self._ids(text, start, seam), self._ids(text, seam, stop))

    def _join(self, text: str, places: tuple[int, int, int], left: list[int], right: list[int]) -> list[int]:
        """The ids of two neighbours as one text; ``places`` are the start, the seam and the end."""
        start, seam, stop = places
        first, last = seam, seam
        width = WINDOW_CHARS
        while first == seam and seam - width > start:
            first = max((seam - width + at.start() for at in _PARTED.finditer(text[seam - width:seam])), default=seam)
            width *= 2
        first = start if first == seam else first
        width = WINDOW_CHARS
        while last == seam and seam + width < stop:
            found = _PARTED.search(text[seam:seam + width])
            last = seam + found.start() if found else seam
            width *= 2
        last = stop if last == seam else last
        before, after = self.encode(text[first:seam]), self.encode(text[seam:last])
        return left[:len(left) - len(before)] + self.encode(text[first:last]) + right[len(after):]


def concatenated(parts: list[bytes]) -> bytes:
    """All parts in order, joined in pairs, level by level."""
    while len(parts) > 1:
        parts = [*map(add, parts[::2], parts[1::2]), *parts[len(parts) // 2 * 2:]]
    return parts[0] if parts else b""


def encode_documents(docs: DataFrame, ranks: bytes) -> DataFrame:
    """(doc_id, ids): the ids of each whole text; none for a null or empty one.

    ``ranks`` is the content of a rank file.  Every row gives a row, repeated
    ones and those without an id too.
    """
    content = docs.sparkSession.sparkContext.broadcast(ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TreeEncoder(read_ranks(content.value))
        for batch in text_batches(batches, max_bytes=ENCODED_BYTES):
            ids = [np.array(encoder.ids(text), np.int32) for text in batch.column("text").to_pylist()]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "ids": pa.array(ids, pa.list_(pa.int32()))})

    return id_and_text(docs).mapInArrow(encode, "doc_id long, ids array<int>").withColumn("doc_id", public_id())


def decode_documents(tokens: DataFrame, ranks: bytes) -> DataFrame:
    """``tokens`` with the bytes that the array ``ids`` stands for as ``data``; null ids give null.

    An id that the rank file lacks is an error.
    """
    content = tokens.sparkSession.sparkContext.broadcast(ranks)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_id = {rank: token for token, rank in read_ranks(content.value).items()}
        for whole in batches:
            for batch in slices(whole, pc.list_value_length(whole.column("ids")), DECODED_IDS) if whole.num_rows else ():
                lists = batch.column("ids")
                bounds = offsets(pc.list_value_length(lists).fill_null(0).to_numpy(zero_copy_only=False))
                parts = list(map(by_id.__getitem__, pc.list_flatten(lists).to_pylist()))
                data = [concatenated(parts[a:b]) for a, b in zip(bounds, bounds[1:])]
                data = pa.array(data, pa.binary(), mask=lists.is_null().to_numpy(zero_copy_only=False))
                yield pa.record_batch([*batch.columns, data], [*batch.schema.names, "data"])
        pa.default_memory_pool().release_unused()

    schema = tokens.drop("data").withColumn("data", F.lit(None).cast("binary")).schema
    return tokens.drop("data").mapInArrow(decode, schema)


def byte_pair_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as byte-pair ids and back: number and checksum of the ids, checksum of the decoded bytes."""
    ranks = rank_file("byte_bpe_multi_50k.tiktoken")
    decoded = decode_documents(encode_documents(read_table(spark, data_dir, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("data", 256).alias("decoded_sha256"))
