"""Token files: round trip of odd texts, and optimal code lengths within the limit."""

from __future__ import annotations

import heapq
import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from tickforge.llm import token_files
from tickforge.llm.tokens import tokenizer_json

TEXTS = [None, "", " ", "Hello, world!", "Hello, world!", "é" * 3000, "a b " * 2000, "<|endoftext|>", "a<|endoftext|> b", "a|b | c", "x\n\n  y\t　z", "12 345,678"]


@pytest.fixture(scope="module")
def tokenizer():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return tokenizer_json("word_bpe_49k.json")


def test_round_trip_in_order(spark, tokenizer, tmp_path):
    plain = Tokenizer.from_str(tokenizer)
    docs = spark.createDataFrame([(100 - 7 * i, text, 1) for i, text in enumerate(TEXTS)], "doc_id long, text string, ids int")
    token_files.write_token_files(token_files.token_table(docs, tokenizer), str(tmp_path / "files"))
    rows = token_files.read_token_files(spark, str(tmp_path / "files")).collect()
    start, found = 0, {row.doc_id: (row.start, bytes(row.ids)) for row in rows}
    for i in reversed(range(len(TEXTS))):
        ids = [*plain.encode(TEXTS[i] or "", add_special_tokens=False).ids, token_files.END_ID]
        assert found[100 - 7 * i] == (start, np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_empty_table(spark, tokenizer, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_token_files(token_files.token_table(docs, tokenizer), str(tmp_path / "files"))
    assert token_files.read_token_files(spark, str(tmp_path / "files")).count() == 0


def test_code_lengths_are_optimal_and_limited():
    counts = np.array([0, 5, 9, 12, 13, 16, 45, 0, 1])
    heap = [(int(c), [i]) for i, c in enumerate(counts) if c]
    expected = 0
    heapq.heapify(heap)
    while len(heap) > 1:
        one, two = heapq.heappop(heap), heapq.heappop(heap)
        expected += one[0] + two[0]
        heapq.heappush(heap, (one[0] + two[0], one[1] + two[1]))
    assert int((token_files.code_lengths(counts) * counts).sum()) == expected
    steep = token_files.code_lengths(np.array([2 ** i for i in range(30)]), 6)
    assert steep.max() <= 6 and (0.5 ** steep.astype(float)).sum() <= 1
