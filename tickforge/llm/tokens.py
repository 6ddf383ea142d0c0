"""Token ids of whole texts at scale: every distinct piece of text is encoded once.

A byte-pair tokenizer first splits a text by a pattern and then encodes the
parts one by one.  Cutting a text only where that pattern always cuts (before
white space that follows other text, after a line break on its own, and between
a letter and the punctuation after it) leaves the ids unchanged, and most pieces
of a corpus repeat.  An encoder keeps the ids of the pieces that it has met;
each task makes its own.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tickforge.llm.tables import offsets

# Letters that stay single letters in lower case.
_LATIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-įı-ž]+")
# What a known piece takes besides its text and ids.
_ENTRY_BYTES = 200

_BYTES = np.arange(256)
_SPACE = np.isin(_BYTES, [0x20, *range(0x09, 0x0E)])
_BREAK = _SPACE & (_BYTES != 0x20)
_PUNCTUATION = np.array([chr(byte).isprintable() and byte < 128 and byte != 0x20 and not chr(byte).isalnum() for byte in _BYTES])
# White space beyond ASCII, as its UTF-8 bytes in one number.
_WIDE_SPACE = np.array([int.from_bytes(chr(code).encode().ljust(3, b"\0")) for code in (
    0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)])
_WIDE_LEAD = np.isin(_BYTES, _WIDE_SPACE >> 16)
# By two bytes: whether a letter (ASCII, other Latin or Cyrillic) ends with them.  A dotted capital I doesn't count:
# in lower case, its dot is a mark that goes with the punctuation after it.
_LETTER = np.zeros((256, 256), bool)
_LETTER[:, [byte for byte in range(128) if chr(byte).isalpha()]] = True
for _code in (*range(0xC0, 0x180), *range(0x400, 0x480)):
    _LETTER[tuple(chr(_code).encode())] = chr(_code).isalpha() and _code != 0x130
_LETTER = _LETTER.ravel()


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """The text of tokenizer file ``name`` in ``folder`` (``$TOKENIZER_DIR`` if not given)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def _piece_starts(text: np.ndarray) -> np.ndarray:
    """Whether a piece starts at each of the UTF-8 bytes ``text``, if the first byte starts one."""
    space = _SPACE[text]
    lead = np.flatnonzero(_WIDE_LEAD[text])
    if len(lead):
        after = np.append(text, [0, 0]).astype(np.int64)
        first, second, third = after[lead], after[lead + 1], after[lead + 2]
        short = first < 0xE0
        wide = np.isin(first << 16 | second << 8 | np.where(short, 0, third), _WIDE_SPACE)
        space[lead[wide]] = space[lead[wide] + 1] = True
        space[lead[wide & ~short] + 2] = True
    starts = np.ones(len(text), bool)
    starts[1:] = space[1:] & ~space[:-1]
    pairs = text[:-1].astype(np.uint16) << 8 | text[1:]
    starts[1:2] |= _LETTER[text[:1]] & _PUNCTUATION[text[1:2]]
    starts[2:] |= _LETTER[pairs[:-1]] & _PUNCTUATION[text[2:]]
    starts[2:] |= _BREAK[text[1:-1]] & ~space[:-2] & ~space[2:]
    return starts


def _gather(values: np.ndarray, starts: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs ``which`` of ``values`` one after another, and the length of each."""
    counts = (starts[1:] - starts[:-1])[which]
    ends = np.cumsum(counts)
    at = np.repeat(starts[which] - (ends - counts), counts) + np.arange(ends[-1] if len(ends) else 0)
    return values[at], counts


def _per_group(counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum of ``counts`` over consecutive groups of the given ``sizes``."""
    return np.diff(offsets(counts)[offsets(sizes)])


class PieceEncoder:
    """Encodes Arrow string arrays; subclasses say how pieces and a whole text are encoded.

    Texts that hold one of the strings ``whole`` (in any case) are never cut.
    Known pieces and their ids take about ``max_bytes`` at most.
    """

    def __init__(self, whole: Iterable[str] = (), max_bytes: int = 64 << 20):
        self.whole = list(whole)
        self.max_bytes = max_bytes
        self._forget()

    def _forget(self) -> None:
        # Each known piece's place in ``starts``, which tells where its ids begin and end.
        self.known: dict[str, int] = {}
        self.ids, self.starts = np.zeros(0, np.uint32), np.zeros(1, np.int64)
        self.size = 0

    def encode_pieces(self, pieces: list[str]) -> tuple[list[int], list[int]]:
        """The ids of all pieces in order, and the number of ids of each piece."""
        raise NotImplementedError

    def encode_text(self, text: str) -> np.ndarray:
        raise NotImplementedError

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All token ids (uint32) of the texts in order, and the number of ids of each text."""
        texts = texts.cast(pa.large_string())
        uncut = np.zeros(len(texts), bool)
        for text in self.whole:
            uncut |= pc.match_substring(texts, text, ignore_case=True).to_numpy(zero_copy_only=False)
        if not uncut.any():
            return self._encode_cut(texts)
        ids, counts = self._encode_cut(pc.if_else(pa.array(uncut), "", texts))
        more = [self.encode_text(text) for text in texts.filter(pa.array(uncut)).to_pylist()]
        sizes = np.array([len(part) for part in more])
        ids = np.insert(ids, np.repeat(offsets(counts)[:-1][uncut], sizes), np.concatenate(more))
        counts[uncut] = sizes
        return ids, counts

    def _encode_cut(self, texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        text = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
        bounds = bounds - bounds[0]
        cut = _piece_starts(text)
        cut[bounds[bounds < len(text)]] = True
        starts = np.append(np.flatnonzero(cut), len(text))
        pieces = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(text))
        codes = pieces.dictionary_encode()
        ids, counts = self._encode_distinct(codes.dictionary.to_numpy(zero_copy_only=False).tolist(), codes.indices.to_numpy())
        return ids, _per_group(counts, np.diff(np.searchsorted(starts, bounds)))

    def _encode_distinct(self, pieces: list[str], which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of ``pieces[i]`` for all i of ``which``, and the number of ids of each."""
        if self.size > self.max_bytes:
            self._forget()
        places = np.fromiter(map(self.known.get, pieces, repeat(-1)), np.int64, len(pieces))
        new = np.flatnonzero(places < 0)
        places[new] = len(self.known) + np.arange(len(new))
        self._learn([pieces[i] for i in new.tolist()])
        return _gather(self.ids, self.starts, places[which])

    def _learn(self, words: list[str]) -> None:
        ids, counts = self.encode_pieces(words)
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.ids = np.concatenate([self.ids, np.array(ids, np.uint32)])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(counts, dtype=np.int64)])
        self.size += _ENTRY_BYTES * len(words) + sum(map(len, words)) + 4 * len(ids)


def _letter_forms(tokenizer: Tokenizer) -> dict[int, str]:
    """What the tokenizer's model gets for a space and for each Latin letter; empty if words are not made letter by letter."""

    def parts(text: str) -> list[str]:
        if tokenizer.normalizer:
            text = tokenizer.normalizer.normalize_str(text)
        return [part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)] if tokenizer.pre_tokenizer else [text]

    letters = "".join(filter(_LATIN_WORD.fullmatch, map(chr, range(0x180))))
    forms = {ord(letter): "".join(parts(letter)) for letter in " " + letters}
    return forms if all(parts(word) == [word.translate(forms)] for word in (letters, " " + letters)) else {}


class TokenizerEncoder(PieceEncoder):
    """Ids of a tokenizer file, given as its text, without added special tokens.

    A special token's own string in a text gives that token's id, as the
    tokenizers library does by default.
    """

    def __init__(self, definition: str, max_bytes: int = 64 << 20):
        # Spark already runs one task on each core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.forms = _letter_forms(self.tokenizer)
        super().__init__([token.content for token in self.tokenizer.get_added_tokens_decoder().values()], max_bytes)

    def encode_text(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    def encode_pieces(self, pieces: list[str]) -> tuple[list[int], list[int]]:
        """Latin words go straight to the tokenizer's model, which spares finding out that each is one word."""
        ids, counts = [], []
        for piece in pieces:
            if self.forms and _LATIN_WORD.fullmatch(piece):
                found = [token.id for token in self.model.tokenize(piece.translate(self.forms))]
            else:
                found = self.tokenizer.encode_batch_fast([piece], add_special_tokens=False)[0].ids
            ids += found
            counts.append(len(found))
        return ids, counts
