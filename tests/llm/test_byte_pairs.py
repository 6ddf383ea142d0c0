"""Byte-pair encoding by tree reduction: the same ids as the plain library, exact round trip."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.compute as pc
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tickforge.llm.byte_pairs import (PATTERN, TreeEncoder, concatenated, decode_documents, encode_documents, rank_file,
                                      read_ranks)
from tickforge.llm.tables import slices


@pytest.fixture(scope="module")
def ranks():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return rank_file("byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def plain(ranks):
    return tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=read_ranks(ranks), special_tokens={})


@pytest.fixture(scope="module")
def trees(ranks):
    return [TreeEncoder(read_ranks(ranks), leaf) for leaf in (1, 7, 1024)]


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("ab'stre  \n\t 　é漢🎉1²,."), max_size=300))
def test_joined_halves_equal_the_whole(trees, plain, text):
    for tree in trees:
        assert tree.ids(text) == plain.encode_ordinary(text)


def test_texts_without_a_place_to_part(trees, plain):
    for text in ("a" * 5000, " " * 5000, "x" + " " * 3000 + "y", "\n" * 4000 + " z"):
        assert trees[-1].ids(text) == plain.encode_ordinary(text)


def test_very_long_white_space(ranks):
    ids = TreeEncoder(read_ranks(ranks)).ids("a" + " " * 1_200_000)
    by_id = {rank: token for token, rank in read_ranks(ranks).items()}
    assert concatenated([by_id[token] for token in ids]) == b"a" + b" " * 1_200_000


def test_documents_and_back(spark, ranks, plain):
    texts = [None, "", "It's one\n\n text, it's one text.", "It's one\n\n text, it's one text.", "漢字 é " * 900]
    docs = spark.createDataFrame([(None if i == 2 else i, text, b"x", [1]) for i, text in enumerate(texts)],
                                 "doc_id long, text string, data binary, ids array<int>")
    rows = decode_documents(encode_documents(docs, ranks), ranks).collect()
    found = sorted((row.doc_id or 0, row.ids, bytes(row.data)) for row in rows)
    assert found == sorted((0 if i == 2 else i, plain.encode_ordinary(text or ""), (text or "").encode())
                           for i, text in enumerate(texts))


def test_empty_table(spark, ranks):
    assert decode_documents(encode_documents(spark.createDataFrame([], "doc_id long, text string"), ranks), ranks).count() == 0


def test_ids_are_taken_up_a_few_at_a_time():
    lists = pa.array([[1] * n if n is not None else None for n in (3, 0, None, 4, 9, 1, 1)], pa.list_(pa.int32()))
    batch = pa.record_batch({"ids": lists})
    parts = [part.column("ids") for part in slices(batch, pc.list_value_length(lists), 5)]
    assert pa.chunked_array(parts).to_pylist() == lists.to_pylist() and len(parts) > 2
    # A row that passes the limit begins a new slice.
    assert all(sum(len(ids or ()) for ids in part.to_pylist()[1:]) < 5 for part in parts)
