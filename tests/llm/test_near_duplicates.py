"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import tracemalloc

import near_copies
import pytest

from tickforge.llm import grouping
from tickforge.llm.near_duplicates import near_duplicate_groups, shingle_sets

SCHEMA = "doc_id long, text string, item string, component long"


def groups(spark, docs, words):
    rows = near_duplicate_groups(spark.createDataFrame([(*d, "x", 1) for d in docs], SCHEMA), words).collect()
    assert len(rows) == len(docs)
    assert all(r.kept == (r.component_id == r.doc_id) for r in rows)
    return {r.doc_id: (r.n_shingles, r.component_id) for r in rows}


@pytest.mark.parametrize("words", [4, 5])
def test_same_groups_as_all_pairs(spark, words):
    docs = near_copies.made_up_documents()
    assert groups(spark, docs, words) == near_copies.components(docs, words)


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(grouping, "BLOCK_ROWS", 4)
    docs = near_copies.made_up_documents(8)
    assert groups(spark, docs, 4) == near_copies.components(docs, 4)


def test_empty_table_and_missing_ids(spark):
    assert groups(spark, [], 5) == {}
    rows = near_duplicate_groups(spark.createDataFrame(
        [(None, "a b c d e f"), (None, None), (4, "a b c d e f"), (4, "a b c d e f"), (5, "")], "doc_id long, text string")).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0, r.component_id, r.kept) for r in rows) == [
        (False, 4, None, False), (False, 4, None, False), (False, 5, 5, True), (True, 0, None, True), (True, 0, None, True)]


def test_components_of_a_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(1, 40)]
    star = [(100, i) for i in range(101, 140)] + [(50, 139)]
    found = grouping.connected_components(spark.createDataFrame(path + star + [(7, 7), (None, 3)], "a long, b long"))
    assert dict(found.collect()) == {i: 1 for i in range(1, 41)} | {i: 50 for i in [50, *range(100, 140)]}


def test_shingles_of_much_text_need_little_memory():
    texts = [b"some words that come again and again " * 1000] * 100
    tracemalloc.start()
    assert {len(shingles) for shingles in shingle_sets(texts)} == {7}
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 40 << 20
