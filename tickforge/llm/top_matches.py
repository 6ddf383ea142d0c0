"""Exact nearest vectors by inner product, one term at a time.

Rows and queries are dealt into blocks by hash, and every block of queries
meets every block of rows in a task of its own.  There the rows are turned into
postings (for each vector position, the rows with a weight there).  For each
query, the postings of its non-zero positions are added, weighted, to an array
with a score for every row; a partition selection takes the best of the block,
and the blocks' best are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickforge.llm.tables import offsets, read_table

BLOCK_ROWS = 16_384
SCALE = 1024
BEST = 10
_OUT = "query_id long, query_key long, vec_id long, score long"


def _terms(vectors: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, position and weight of every non-zero component."""
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    weights = vectors.flatten().to_numpy()
    row = np.repeat(np.arange(len(lengths)), lengths)
    position = np.arange(len(weights)) - np.repeat(offsets(lengths)[:-1], lengths)
    used = weights != 0
    return row[used], position[used], weights[used]


def _best_of_block(rows: pa.Table, queries: pa.Table, best: int) -> pa.Table:
    """The ``best`` rows of a block for each query, ties to the smaller vec_id."""
    ids = rows.column("vec_id").to_numpy()
    row, position, weight = _terms(rows.column("vector"))
    order = np.argsort(position, kind="stable")
    bounds = np.searchsorted(position[order], np.arange(position.max(initial=-1) + 2))
    postings = [(row[order[a:b]], weight[order[a:b]]) for a, b in zip(bounds, bounds[1:])]
    asked, place, factor = _terms(queries.column("vector"))
    first = np.searchsorted(asked, np.arange(queries.num_rows + 1))
    found = []
    for number, query_id in enumerate(queries.column("query_id").to_pylist()):
        scores = np.zeros(len(ids), np.int64)
        for term in range(first[number], first[number + 1]):
            if place[term] < len(postings):
                holders, weights = postings[place[term]]
                scores[holders] += factor[term] * weights
        others = np.flatnonzero(ids != query_id)
        scores = scores[others]
        if len(scores) > best:
            chosen = scores >= np.partition(scores, len(scores) - best)[len(scores) - best]
            others, scores = others[chosen], scores[chosen]
        top = np.lexsort((ids[others], -scores))[:best]
        found.append((np.full(len(top), number), ids[others[top]], scores[top]))
    number, vec_id, score = (np.concatenate([np.empty(0, np.int64), *part]) for part in zip(*found))
    return pa.table({"query_id": queries.column("query_id").take(pa.array(number)),
                     "query_key": queries.column("query_key").take(pa.array(number)), "vec_id": vec_id, "score": score})


def whole_vectors(table: DataFrame, scale: int = SCALE) -> DataFrame:
    """(vec_id, vector): each component as floor(scale * x).

    Rows without an id, and vectors that are null or hold a null or non-finite
    component, are left out.  Sums of products must fit 64 bits.
    """
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return table.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).where(whole).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("vector"))


def top_matches(queries: DataFrame, rows: DataFrame, best: int = BEST) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``best`` rows for each query, all if there are fewer.

    Both inputs are (vec_id, vector); missing positions count as 0.  Rows with
    the query's own id are no candidates.  Ties go to the smaller vec_id.  A
    query that is repeated as a whole counts once.
    """
    asked = queries.select(F.col("vec_id").alias("query_id"), F.xxhash64("vector").alias("query_key"), "vector").distinct()
    row_blocks = -(-rows.count() // BLOCK_ROWS) or 1
    query_blocks = -(-asked.count() // BLOCK_ROWS) or 1

    def dealt(table: DataFrame, key: str, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return table.withColumn(own, F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    left = dealt(rows.select("vec_id", "vector"), "vec_id", "row_block", row_blocks, "query_block", query_blocks)
    right = dealt(asked, "query_id", "query_block", query_blocks, "row_block", row_blocks)

    def score(some: pa.Table, wanted: pa.Table) -> pa.Table:
        if not some.num_rows or not wanted.num_rows:
            return pa.table({name: pa.array([], pa.int64()) for name in ("query_id", "query_key", "vec_id", "score")})
        return _best_of_block(some, wanted, best)

    found = left.groupBy("row_block", "query_block").cogroup(
        right.groupBy("row_block", "query_block")).applyInArrow(score, _OUT)
    order = Window.partitionBy("query_id", "query_key").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).select(
        "query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    rows = whole_vectors(read_table(spark, data_dir, "embeddings"))
    return top_matches(rows.where("vec_id % 100 = 0"), rows)
