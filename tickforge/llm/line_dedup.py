"""Removes lines that many documents repeat, with levelled sorted runs of line hashes.

Documents come in batches of descending ids.  The lines of a batch are
merge-anti-joined with the runs: those that no earlier batch has form the next
run, each with the number of documents that hold it and the largest of their ids,
which is the largest of all.  When a level has ``FANOUT`` runs, they are merged
into one run of the next level, so a line is rewritten only a few times however
many batches come.  Lines that came before are counted; at the end a line that
enough documents hold stays in the one that its run names.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.llm.tables import NO_ID, read_table
from tickforge.session import stored

MIN_CHARS = 20
MIN_DOCS = 3
BATCHES = 4
FANOUT = 2
_SPACE = " \t\n\v\f\r"


def line_hashes(text: Column, min_chars: int = MIN_CHARS) -> Column:
    """Hash of each line without outer white space and A-Z case; null for lines that are too short."""
    keys = F.transform(F.split(text, "\n"), lambda line: F.translate(
        F.btrim(line, F.lit(_SPACE)), string.ascii_uppercase, string.ascii_lowercase))
    return F.transform(keys, lambda key: F.when(F.char_length(key) >= min_chars, F.xxhash64(key)))


class LineRuns:
    """Runs of (line, docs, keeper) by level; no line is in two runs.  Batches come in descending doc_id."""

    def __init__(self, fanout: int = FANOUT):
        self.fanout = fanout
        self.levels: list[list[DataFrame]] = []
        self.again: list[DataFrame] = []

    def add(self, lines: DataFrame) -> None:
        """Adds a batch of distinct (doc_id, line) rows; all rows of a document are in one batch."""
        found = stored(lines.groupBy("line").agg(F.count("*").alias("docs"), F.max("doc_id").alias("keeper")), "line_counts")
        known = self.runs()
        if known is not None:
            self.again.append(found.join(known, "line", "left_semi").select("line", "docs"))
            found = found.join(known, "line", "left_anti")
        self._put(found, 0)

    def runs(self) -> DataFrame | None:
        """All lines so far."""
        runs = [run for level in self.levels for run in level]
        return reduce(DataFrame.union, runs) if runs else None

    def _put(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(stored(run.repartition("line").sortWithinPartitions("line"), "line_runs"))
        if len(self.levels[level]) == self.fanout:
            full, self.levels[level] = self.levels[level], []
            self._put(reduce(DataFrame.union, full), level + 1)

    def held_by(self, min_docs: int) -> DataFrame:
        """(line, keeper) of the lines that at least ``min_docs`` documents hold."""
        docs, runs = F.col("docs"), self.runs()
        if self.again:
            later = reduce(DataFrame.union, self.again).groupBy("line").agg(F.sum("docs").alias("later"))
            runs, docs = runs.join(later, "line", "left"), docs + F.coalesce("later", F.lit(0))
        return runs.where(docs >= min_docs).select("line", "keeper")


def descending_batches(rows: DataFrame, batches: int = BATCHES) -> list[Column]:
    """Conditions that deal ``rows`` by doc_id into about equal batches, the largest ids first."""
    shares = [number / batches for number in range(1, batches)]
    cuts = sorted(set(rows.agg(F.percentile_approx("doc_id", shares)).first()[0] or []), reverse=True)
    above = [F.col("doc_id") > cut for cut in cuts] + [F.lit(True)]
    below = [F.lit(True)] + [F.col("doc_id") <= cut for cut in cuts]
    return [low & high for low, high in zip(above, below)]


def mark_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """(doc, kept, n_lines, n_dropped): each row of ``docs`` as a struct, and the text that stays of it.

    Lines are the parts of a whole text between newlines; a null or empty text
    is one empty line.  A line of ``min_chars`` or more found in ``min_docs``
    or more documents goes from all but the largest doc_id that holds it.  Rows
    that share a doc_id, or have none, count as one document.
    """
    return _marked(docs, min_chars, min_docs).select("doc", "kept", "n_lines", "n_dropped")


def _marked(docs: DataFrame, min_chars: int, min_docs: int, find_copies: bool = False) -> DataFrame:
    """Adds the column copied: whether lines go and a larger doc_id has the same whole text."""
    rows = docs.select(F.struct(*docs.columns).alias("doc"), F.coalesce(docs["doc_id"].cast("long"), F.lit(NO_ID)).alias("doc_id"),
                       F.coalesce(docs["text"], F.lit("")).alias("text")).withColumn("version", F.xxhash64("text"))
    lines = stored(rows.select("doc_id", "version", F.explode(F.array_distinct(F.array_compact(
        line_hashes(F.col("text"), min_chars)))).alias("line")), "line_dedup")
    runs = LineRuns()
    for batch in descending_batches(rows):
        runs.add(lines.where(batch).select("doc_id", "line").distinct())
    dropped = lines.join(runs.held_by(min_docs), "line").where("doc_id != keeper").groupBy(
        "doc_id", "version").agg(F.collect_set("line").alias("dropped"))
    copied = F.lit(False)
    if find_copies:
        copies = lines.groupBy("version").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")).where(
            "first_id != last_id").drop("first_id")
        dropped = dropped.join(copies, "version", "left")
        copied = F.coalesce(F.col("doc_id") < F.col("last_id"), F.lit(False))
    every = F.split("text", "\n")
    pairs = F.arrays_zip(every.alias("line"), line_hashes(F.col("text"), min_chars).alias("hash"))
    stay = F.when(F.col("dropped").isNull(), every).otherwise(F.transform(F.filter(
        pairs, lambda pair: pair["hash"].isNull() | ~F.array_contains("dropped", pair["hash"])), lambda pair: pair["line"]))
    return rows.join(dropped, ["doc_id", "version"], "left").select(
        "doc", every.alias("every"), stay.alias("stay"), copied.alias("copied")).select(
        "doc", "copied", F.array_join("stay", "\n").alias("kept"), F.size("every").cast("long").alias("n_lines"),
        (F.size("every") - F.size("stay")).cast("long").alias("n_dropped"))


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """``docs`` with the repeated lines taken out of ``text``; a text that loses nothing stays as it is.

    A document that loses lines goes altogether if it has no words left, or if
    a larger doc_id has the same text: others hold all that it had.
    """
    text = F.when(F.col("n_dropped") > 0, F.col("kept")).otherwise(F.col("doc.text"))
    left = _marked(docs, min_chars, min_docs, find_copies=True).where(
        (F.col("n_dropped") == 0) | (~F.col("copied") & F.col("kept").rlike(r"\S")))
    return left.select(F.col("doc").withField("text", text).alias("doc")).select("doc.*")


def repeated_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its lines, how many go, and a checksum of the text that stays."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return mark_repeated_lines(docs).select("doc.doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
