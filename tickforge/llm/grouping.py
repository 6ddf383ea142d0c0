"""Groups of linked rows: connected components, and candidate groups from shared band keys."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickforge.session import stored

# A comparison task holds at most about twice so many rows, and twice so much weight.
BLOCK_ROWS = 2048
BLOCK_WEIGHT = 1 << 20


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b): the smallest node that it reaches.

    Alternates two star steps: each node ties its larger neighbours, then its
    smaller ones, to the smallest node it knows, until nothing changes.  Each
    step is an aggregation and a join, so a node with very many links is split
    like any other skewed join key.  Nodes may be of any type that sorts; rows
    with a null are ignored.
    """
    links = stored(edges.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components")
    state = None
    while state != (state := links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()):
        if not state[0]:
            break
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").select(F.explode(F.array(
            F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("link"))
        links = stored(smaller.select("link.*").where("a != b").distinct(), "components")
    centres = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(centres)


def banded_groups(items: DataFrame) -> DataFrame:
    """(item, group) for all of ``items`` (item, bands) that share a band key, directly or through others.

    ``bands`` is an array of keys.  Items in different groups share none.
    """
    keys = items.select("item", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.min("item").alias("low"), F.max("item").alias("high")).where("low != high")
    edges = keys.join(shared, "key").where("item != low").select(F.col("low").alias("a"), F.col("item").alias("b"))
    return connected_components(edges).select(F.col("node").alias("item"), F.col("component").alias("group"))


def comparison_tasks(members: DataFrame) -> DataFrame:
    """``members`` (item, group, weight and others) with the column task: rows to be compared with each other.

    A small group is one task.  A large one is cut into blocks, and each pair
    of blocks is a task, so every two members meet in one at least.
    """
    sizes = members.groupBy("group").agg(F.count("*").alias("rows"), F.sum("weight").alias("total")).select(
        "group", F.greatest(F.ceil(F.col("rows") / BLOCK_ROWS), F.ceil(F.col("total") / BLOCK_WEIGHT)).alias("blocks"))
    own = F.pmod(F.xxhash64("item"), "blocks")
    other = F.explode(F.when(F.col("blocks") < 3, F.array(F.lit(0).cast("long")))
                      .otherwise(F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda x: x != F.col("own"))))
    meeting = F.when(F.col("blocks") < 3, F.struct("group", F.lit(0).cast("long").alias("one"), F.lit(0).cast("long").alias("two")))
    return (members.join(sizes, "group").withColumn("own", own).withColumn("other", other)
            .withColumn("task", meeting.otherwise(F.struct(
                "group", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"))))
            .drop("group", "blocks", "own", "other", "weight"))


def linked_pairs(tasks: DataFrame, links_of: Callable[[pa.Table], np.ndarray]) -> DataFrame:
    """Edges (a, b) that ``links_of`` finds among the rows of each task.

    It gets the rows of one task and returns pairs of row numbers.
    """

    def solve(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows)
        pairs = np.asarray(links_of(table), np.int64).reshape(-1, 2)
        item = table.column("item").combine_chunks()
        return pa.record_batch({"a": item.take(pa.array(pairs[:, 0])), "b": item.take(pa.array(pairs[:, 1]))})

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, current = [], None
        for batch in batches:
            if not batch.num_rows:
                continue
            task = batch.column("task")
            parts = np.stack([task.field(i).to_numpy() for i in range(3)])
            cuts = [0, *(np.flatnonzero((parts[:, 1:] != parts[:, :-1]).any(0)) + 1), batch.num_rows]
            for start, stop in zip(cuts, cuts[1:]):
                key = tuple(parts[:, start])
                if held and key != current:
                    yield solve(held)
                    held = []
                current = key
                held.append(batch.slice(start, stop - start))
        if held:
            yield solve(held)

    return tasks.repartition("task").sortWithinPartitions("task").mapInArrow(walk, "a long, b long")


class Groups:
    """Union-find over row numbers."""

    def __init__(self, size: int):
        self.parent = np.arange(size)

    def find(self, row: int) -> int:
        while self.parent[row] != row:
            self.parent[row] = row = self.parent[self.parent[row]]
        return row

    def join(self, one: int, two: int) -> None:
        self.parent[self.find(one)] = self.find(two)

    def labels(self) -> np.ndarray:
        while True:
            above = self.parent[self.parent]
            if (above == self.parent).all():
                return above
            self.parent = above


def spanning_links(one: np.ndarray, two: np.ndarray, size: int, linked: Callable[[int, int], bool],
                   step: int = 512) -> list[tuple[int, int]]:
    """Confirmed links that connect all that the candidate pairs (one[i], two[i]) can connect.

    Pairs are tried in the given order; those whose rows are connected already are passed over.
    """
    groups, found = Groups(size), []
    while len(one):
        for a, b in zip(one[:step].tolist(), two[:step].tolist()):
            if groups.find(a) != groups.find(b) and linked(a, b):
                groups.join(a, b)
                found.append((a, b))
        labels = groups.labels()
        apart = labels[one[step:]] != labels[two[step:]]
        one, two = one[step:][apart], two[step:][apart]
    return found
