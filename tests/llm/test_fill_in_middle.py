"""Fill-in-the-middle: a plain version by slices, and exact restoring."""

from __future__ import annotations

import hashlib

from tickforge.llm.fill_in_middle import fill_in_middle, restore_documents

TEXTS = [None, "", "x", "two words", "two words", "has <M> inside", "ends with <", "é漢🎉 mixed ẞ" * 50, "<P", "S>\n\r\x00 <S", "a" * 100_000]


def plain_version(doc_id, text):
    """Form, cuts and output of one document."""
    text = text or ""
    key = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, two, three, four = (int(key[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or "<P>" in text or "<S>" in text or "<M>" in text or three % 100 >= 90:
        return len(text), "plain", None, None, text
    first, second = sorted((one % (len(text) + 1), two % (len(text) + 1)))
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    if four % 100 < 20:
        return len(text), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(text), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_same_as_slices_and_restored(spark):
    rows = [(doc_id, text, "other") for doc_id in [None, -3, *range(25)] for text in TEXTS]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string")
    found = restore_documents(fill_in_middle(docs)).collect()
    key = lambda row: (row[0] is None, row[0] or 0, str(row[1:]))
    expected = [(doc_id, *plain_version(doc_id, text), text or "") for doc_id, text, _ in rows]
    assert sorted(map(tuple, found), key=key) == sorted(expected, key=key)
    assert {row.form for row in found} == {"plain", "psm", "spm"}


def test_empty_table(spark):
    assert restore_documents(fill_in_middle(spark.createDataFrame([], "doc_id long, text string"))).count() == 0
