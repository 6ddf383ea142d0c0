"""Packed sequences hold every document's token ids, in pieces that can be put together again."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from tickforge.llm.packing import pack_documents, packed_sequences, token_pieces
from tickforge.llm.tokens import tokenizer_json

TEXTS = [None, "", "one two three", "one two three", "<|endoftext|> and on", "é漢🎉 " * 40, "a long text of words " * 60]


@pytest.fixture(scope="module")
def tokenizer():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return tokenizer_json("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def ids_of(tokenizer):
    plain = Tokenizer.from_str(tokenizer)
    return {i: [*plain.encode(text or "", add_special_tokens=False).ids, 2] for i, text in enumerate(TEXTS)}


def test_sequences_give_the_documents_back(spark, tokenizer, ids_of):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    found: dict[int, dict[int, list[int]]] = {}
    for row in packed_sequences(docs, tokenizer, capacity=64).collect():
        assert len(row.token_ids) == sum(row.lengths) <= 64
        at = 0
        for doc_id, start, length in zip(row.doc_ids, row.starts, row.lengths):
            found.setdefault(doc_id, {})[start] = row.token_ids[at:at + length]
            at += length
    assert {doc_id: [i for _, part in sorted(parts.items()) for i in part] for doc_id, parts in found.items()} == ids_of


def test_pieces_against_plain_cutting(spark, tokenizer):
    docs = spark.createDataFrame([(100 + i, (text or "") * 30) for i, text in enumerate(TEXTS)], "doc_id long, text string")
    plain = Tokenizer.from_str(tokenizer)
    expected = set()
    for row in docs.collect():
        ids = [*plain.encode(row.text, add_special_tokens=False).ids, 2]
        first = len(ids) % 1024 or 1024
        cuts = [0, *range(first, len(ids) + 1, 1024)]
        expected |= {(row.doc_id, n, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes()))
                     for n, (a, b) in enumerate(zip(cuts, cuts[1:]))}
    assert {tuple(row)[:5] for row in pack_documents(docs, tokenizer).collect()} == expected


def test_ids_move_in_two_bytes_if_all_fit(spark, tokenizer):
    docs = spark.createDataFrame([(1, "<|endoftext|> and on")], "doc_id long, text string")
    assert dict(token_pieces(docs, tokenizer).dtypes)["ids"] == "array<smallint>"
    ids = packed_sequences(docs, tokenizer).first().token_ids
    assert ids == [*Tokenizer.from_str(tokenizer).encode("<|endoftext|> and on", add_special_tokens=False).ids, 2]
    assert max(ids) >= 2**15


@pytest.mark.parametrize("largest", [2**15 - 1, 2**15, 2**16 - 1, 2**16, 100_000])
def test_ids_of_any_size_stay_as_they_are(spark, largest):
    words = Tokenizer(models.WordLevel({"?": 0, "one": 1, "two": largest}, unk_token="?"))
    words.pre_tokenizer = pre_tokenizers.Whitespace()
    docs = spark.createDataFrame([(1, "two one two three")], "doc_id long, text string")
    assert packed_sequences(docs, words.to_str()).first().token_ids == [largest, 1, largest, 0, 2]
