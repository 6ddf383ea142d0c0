"""Token ids by pieces: the same as for the whole text, with little work for each new word."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest

from tickforge.llm.tokens import TokenizerEncoder, tokenizer_json

# Made up for the test: characters at which words may part, or which change with their neighbours.
CHARS = [*"abXYst'd \n\t\r.,!-|019=", "  ", "\x01", "\x85", "\xa0", " ", "　", "é", "É", "İ", "ı", "ŉ", "×", "́",
         "̸", "Σ", "й", "и", "҃", "日", "한", "“", "😀", "²", "<|endoftext|>"]


@pytest.fixture(params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoder(request):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return TokenizerEncoder(tokenizer_json(request.param), max_bytes=1 << 20)


def test_ids_are_those_of_the_whole_text(encoder):
    chosen = random.Random(5)
    texts = ["".join(chosen.choices(CHARS, k=chosen.randrange(12))) for _ in range(6000)] + ["", "".join(map(chr, range(0x250)))]
    for start in range(0, len(texts), 1000):
        some = texts[start:start + 1000]
        ids, counts = encoder.encode(pa.array(["before", *some]).slice(1))
        plain = [encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in some]
        assert counts.tolist() == [len(part) for part in plain]
        assert ids.tolist() == [token for part in plain for token in part]


def test_new_latin_words_need_the_model_alone(encoder):
    text = "Crème brûlée is\nserved with Apfelmus and piñones"
    expected = encoder.tokenizer.encode(text, add_special_tokens=False).ids
    encoder.encode(pa.array(["\n"]))
    encoder.tokenizer = None
    assert encoder.encode(pa.array([text]))[0].tolist() == expected
