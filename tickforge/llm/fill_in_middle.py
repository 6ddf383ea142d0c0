"""Fill-in-the-middle examples: texts whose middle is moved behind the rest.

Each text is cut at two places into prefix, middle and suffix.  A sentinel is
inserted before every part, and the parts change places in the same buffer by
block rotation: both blocks are reversed, then all of it.  The same rotation
backwards gives the exact text again.  Cuts and forms follow from the document's
id, so every run makes the same examples.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.llm.tables import read_table, text_batches

PREFIX, SUFFIX, MIDDLE = SENTINELS = (b"<P>", b"<S>", b"<M>")
SEED = 1
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20

_FIELDS = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


def rotate(buffer: bytearray, start: int, middle: int) -> None:
    """Exchanges the blocks ``buffer[start:middle]`` and ``buffer[middle:]``."""
    for begin, end in ((start, middle), (middle, len(buffer)), (start, len(buffer))):
        buffer[begin:end] = buffer[begin:end][::-1]


def move_middle(text: str, first: int, second: int, suffix_first: bool) -> bytearray:
    """``text`` cut before the characters ``first`` and ``second``, its middle last.

    The order is prefix, suffix, middle, or with ``suffix_first`` suffix, prefix, middle.
    """
    buffer = bytearray(text, "utf-8")
    places = (0, first, second) if text.isascii() else (0, len(text[:first].encode()), len(text[:second].encode()))
    for place, sentinel in reversed(list(zip(places, (PREFIX, MIDDLE, SUFFIX)))):
        buffer[place:place] = sentinel
    rotate(buffer, 0 if suffix_first else places[1] + len(PREFIX), places[2] + len(PREFIX) + len(MIDDLE))
    return buffer


def restore(output: bytes, form: str) -> bytearray:
    """The text that ``output`` was made from."""
    buffer = bytearray(output)
    if form != "plain":
        # The suffix goes back behind the middle.
        if form == "spm":
            rotate(buffer, 0, buffer.index(PREFIX))
        else:
            rotate(buffer, buffer.index(SUFFIX), buffer.index(MIDDLE))
        for sentinel in SENTINELS:
            place = buffer.index(sentinel)
            del buffer[place:place + len(sentinel)]
    return buffer


def fill_in_middle(docs: DataFrame, seed: int = SEED, plain_percent: int = PLAIN_PERCENT,
                   suffix_first_percent: int = SUFFIX_FIRST_PERCENT) -> DataFrame:
    """An example from each document: doc_id, n (characters), form, prefix_chars, middle_chars and output.

    ``form`` is 'psm' or 'spm' by the order of prefix, suffix and middle, or
    'plain' for texts left as they are: empty or null ones, those that hold a
    sentinel, and ``plain_percent`` of the others.  Rows with one id are cut by
    the same numbers; a missing id counts as empty text there.
    """

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                key = f"{seed}:{'' if doc_id is None else doc_id}"
                one, two, three, four = struct.unpack(">4I", hashlib.sha256(key.encode()).digest()[:16])
                if not text or three % 100 >= 100 - plain_percent or any(mark.decode() in text for mark in SENTINELS):
                    rows.append((doc_id, len(text), "plain", None, None, text.encode()))
                    continue
                first, second = sorted((one % (len(text) + 1), two % (len(text) + 1)))
                suffix_first = four % 100 < suffix_first_percent
                rows.append((doc_id, len(text), "spm" if suffix_first else "psm", first, second - first,
                             bytes(move_middle(text, first, second, suffix_first))))
            types = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary())
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), types)]
            columns[-1] = columns[-1].cast(pa.string())
            yield pa.record_batch(columns, [field.split()[0] for field in _FIELDS.split(", ")])

    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), F.coalesce(docs["text"], F.lit("")).alias("text")) \
        .mapInArrow(transform, _FIELDS)


def restore_documents(examples: DataFrame) -> DataFrame:
    """``examples`` with the exact text behind each output as ``restored``."""

    def undo(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, "output"):
            outputs = batch.column("output").cast(pa.binary()).to_pylist()
            texts = [bytes(restore(*row)) for row in zip(outputs, batch.column("form").to_pylist())]
            yield pa.record_batch([*batch.columns, pa.array(texts, pa.binary()).cast(pa.string())],
                                  [*batch.schema.names, "restored"])

    return examples.mapInArrow(undo, examples.withColumn("restored", F.lit("x")).schema)


def fill_in_middle_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as fill-in-the-middle examples: cuts, and checksums of the output and of the text rebuilt from it."""
    return restore_documents(fill_in_middle(read_table(spark, data_dir, "documents"))).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"))
